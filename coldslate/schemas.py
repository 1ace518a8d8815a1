"""Schemas for input data and the intermediate datasets passed between jobs."""

# One row per slate (a list of items shown to a user). history holds space-separated ids, oldest
# first; impressions holds tokens like N5-1 (clicked) and N5-0 (not clicked).
RAW_SLATES = "slate_id bigint, user_id string, shown_at string, history string, impressions string"

# Unparsed slate log lines; line_id increases in arrival order.
SLATE_LINES = "line_id bigint, raw_line string"

CATALOGUE = (
    "item_id string, category string, subcategory string, title string, abstract string, "
    "url string, title_entities string, abstract_entities string"
)

# Cold-start slates: history and impressions are filtered to the target category; the history_all*
# columns are side features.
PREPARED_SLATES = (
    "slate_id bigint, user_id string, shown_at string, history array<string>, "
    "impressions array<struct<item_id: string, click: int>>, "
    "history_all_categories array<string>, history_all_subcategories array<string>, "
    "history_all array<string>"
)

# Prepared slates as stored in text files, with each array serialised to a string.
PACKED_SLATES = (
    f"{RAW_SLATES}, history_all_categories string, history_all_subcategories string, "
    "history_all string"
)

ITEM_VECTORS = "item_id string, embedding array<float>"
USER_VECTORS = "slate_id bigint, known_items int, user_embedding array<float>"

# Exported ranker weights: dense tensor rows, item embeddings and subcategory embeddings.
RANKER_LAYERS = "model string, tensor string, row_no int, weights array<float>"
RANKER_ITEM_WEIGHTS = "item_id string, model string, weights array<float>"
RANKER_SUBCATEGORY_WEIGHTS = "subcategory string, weights array<float>"

# One row per impression in a live trial. These columns are followed by one score column per model.
TRIAL_SCORES = (
    "slate_id bigint, pos int, user_id string, logged_at timestamp_ntz, history string, "
    "item_id string, click int"
)

RECOMMENDATION_LISTS = "user_id string, model string, item_ids array<string>"

# Prefix for the per-model score columns in a scored table.
SCORE_PREFIX = "pred_"


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string. Struct columns are not supported."""
    return [field.split()[0] for field in schema.split(",")]


# Item-level columns of a candidate; all other columns are user-level.
CANDIDATE_ITEM = ("subcategory", "item_draw", "item_id")
