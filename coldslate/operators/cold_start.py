"""Build a cold-start dataset from a standard click log.

Restricting the log to one target category leaves many users with little or no history in it.
Their history in other categories is kept as side data, so a ranker can still learn preferences.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from coldslate.defaults import SPLITS, TARGET_CATEGORY
from coldslate.functions.text import (
    extract_click_flag,
    shown_id,
    shown_items,
    extract_impression_tokens,
    tokens,
)
from coldslate.operators.catalogue import main_catalogue
from coldslate.operators.element_join import (
    to_item_structs,
    join_elements,
    should_use_element_join,
)
from coldslate.operators.joins import join_table
from coldslate.operators.sequences import (
    collect_ordered,
    regroup_sequence,
    explode_sequence,
)
from coldslate.operators.slates import (
    deduplicate_slates,
    explode_history,
    explode_impressions,
    slate_key,
    split_key,
)

# Maps each side-data sequence of a slate to its source column in the catalogue.
SIDE_DATA_COLUMNS = {
    "history_all_categories": "category",
    "history_all_subcategories": "subcategory",
    "history_all_title": "title",
}

# Rules for dropping a slate from the dataset; the first matching rule sets the reason.
DROP_REASONS = {
    "no_{category}_shown": "targets_shown = 0",
    "no_history": r"NOT coalesce(history_text, '') RLIKE r'\S'",
    "unknown_history": "history_complete IS NULL",
    "incomplete_article": "NOT history_complete",
    "missing_field": "user_id IS NULL OR shown_at IS NULL",
}

PREPARED_COLUMNS = (
    "slate_id",
    "user_id",
    "shown_at",
    "history",
    "impressions",
    "history_all_categories",
    "history_all_subcategories",
    "history_all",
)

# Optional columns of a prepared slate that are excluded from the stored dataset.
DETAIL_COLUMNS = ("impressions_all", "history_all_title")

# Width of the first slate id range that a preview scans.
INITIAL_PREVIEW_RANGE = 64


def restrict_history(
    raw: DataFrame, catalogue: DataFrame, category: str = TARGET_CATEGORY
) -> DataFrame:
    """Filter each ``history`` to ``category`` and add its ``raw_size`` and ``history_size``."""
    key = slate_key(raw)
    history_items = explode_sequence(
        deduplicate_slates(raw), key, tokens("history"), {"item_id": col("token")}
    )
    targets = main_catalogue(catalogue, category).selectExpr(
        "item_id", "item_id AS target_id"
    )
    restricted = regroup_sequence(
        join_table(history_items, targets, ["item_id"], "left"),
        key,
        {
            "history": collect_ordered("target_id"),
            "raw_size": count("item_id").cast("int"),
        },
    )
    return restricted.withColumn("history_size", F.size("history"))


def restrict_impressions(
    raw: DataFrame, catalogue: DataFrame, category: str = TARGET_CATEGORY
) -> DataFrame:
    """Filter ``impressions`` to ``category``, dropping slates with no matching items."""
    targets = main_catalogue(catalogue, category).select("item_id")
    impressions = join_table(explode_impressions(raw), targets, ["item_id"], "semi")
    return impressions.groupBy(slate_key(raw)).agg(
        collect_ordered(struct("item_id", "click")).alias("impressions"),
        count("*").cast("int").alias("shown_items"),
        F.sum("click").cast("int").alias("clicks"),
    )


def enrich_history(raw: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build side-data sequences for slates with at least one history item in the catalogue.

    Ids missing from the catalogue are dropped. A sequence is null if any item lacks the value,
    since it would otherwise be misaligned with the other two.
    """
    described = catalogue.select("item_id", *SIDE_DATA_COLUMNS.values())
    if should_use_element_join(raw, described, ["item_id"]):
        return _enrich_in_place(raw, described)
    sequences = [
        when(count(source) == count("*"), collect_ordered(source)).alias(name)
        for name, source in SIDE_DATA_COLUMNS.items()
    ]
    matched = join_table(explode_history(raw), described, ["item_id"])
    known_count = count("*").cast("int").alias("known_items")
    return matched.groupBy(slate_key(raw)).agg(known_count, *sequences)


def _enrich_in_place(raw: DataFrame, described: DataFrame) -> DataFrame:
    """Build side-data sequences for a large log without exploding its histories."""
    key = slate_key(raw)
    added_fields = {"read": [*SIDE_DATA_COLUMNS.values(), "listed"]}
    slates = deduplicate_slates(raw).select(
        *key, to_item_structs(tokens("history")).alias("read")
    )
    joined = join_elements(
        slates, described.withColumn("listed", lit(True)), ["item_id"], added_fields
    )
    matched = joined.selectExpr(*key, "filter(read, item -> item.listed) AS known")
    sequences = [
        f"IF(forall(known, item -> item.{source} IS NOT NULL), known.{source}, NULL) AS {name}"
        for name, source in SIDE_DATA_COLUMNS.items()
    ]
    return matched.filter("size(known) > 0").selectExpr(
        *key, "size(known) AS known_items", *sequences
    )


def explode_items(raw: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Explode history and impressions into ``(item_id, click)`` rows, so one join covers both.

    ``click`` is null for history items. Use :func:`regroup_sequence` to rebuild the slates.
    """
    slates = deduplicate_slates(raw).withColumn("read", tokens("history"))
    token = col("token")
    is_impression = expr("pos >= size(read)")
    fields = {
        "item_id": when(is_impression, shown_id(token)).otherwise(token),
        "click": when(is_impression, extract_click_flag(token)),
    }
    all_tokens = concat("read", extract_impression_tokens("impressions"))
    return explode_sequence(
        slates, slate_key(raw), all_tokens, fields, passthrough_columns
    )


def classify_slates(
    raw: DataFrame,
    catalogue: DataFrame,
    category: str = TARGET_CATEGORY,
    details: bool = False,
) -> DataFrame:
    """Prepare every slate and add a ``drop_reason``, which is null for valid slates.

    ``details`` adds the raw impressions and the titles of history items.
    """
    described = _select_item_attributes(
        catalogue, "category", "subcategory", *(["title"] if details else [])
    )
    use_element_join = should_use_element_join(raw, described, ["item_id"])
    lookup = _lookup_in_place if use_element_join else _lookup_by_join
    reasons = [
        when(expr(rule), reason.format(category=category))
        for reason, rule in DROP_REASONS.items()
    ]
    classified = lookup(raw, described, category, details).withColumns(
        {
            "history_all": tokens("history_text"),
            "history_all_categories": col("topics.category"),
            "history_all_subcategories": col("topics.subcategory"),
            "drop_reason": coalesce(*reasons),
        }
    )
    columns = PREPARED_COLUMNS + DETAIL_COLUMNS if details else PREPARED_COLUMNS
    return classified.select(*split_key(raw), *columns, "drop_reason")


def _lookup_by_join(
    raw: DataFrame, described: DataFrame, category: str, details: bool
) -> DataFrame:
    """Add catalogue attributes to each distinct slate by exploding, joining and regrouping."""
    slates = raw.selectExpr(
        "*", "history AS history_text", "impressions AS impressions_all"
    )
    items = explode_items(
        slates, ["user_id", "shown_at", "history_text", "impressions_all"]
    )
    joined = join_table(items, described, ["item_id"], "left")
    is_target_history = expr("click IS NULL AND target")
    is_target_impression = expr("click IS NOT NULL AND target")
    is_known_history = expr("click IS NULL AND complete IS NOT NULL")
    titles = (
        {"history_all_title": collect_ordered("title", is_known_history)}
        if details
        else {}
    )
    return regroup_sequence(
        joined.withColumn("target", col("category") == category),
        slate_key(raw),
        {
            "history": collect_ordered("item_id", is_target_history),
            "impressions": collect_ordered(
                struct("item_id", "click"), is_target_impression
            ),
            "topics": collect_ordered(
                struct("category", "subcategory"), is_known_history
            ),
            **titles,
            "targets_shown": count_if(is_target_impression),
            "history_complete": expr("min(IF(click IS NULL, complete, NULL))"),
        },
        needed=is_target_impression | is_known_history,
    )


def _lookup_in_place(
    raw: DataFrame, described: DataFrame, category: str, details: bool
) -> DataFrame:
    """Add catalogue attributes to each distinct slate of a large log without exploding arrays."""
    slates = deduplicate_slates(raw).select(
        *slate_key(raw),
        "user_id",
        "shown_at",
        col("history").alias("history_text"),
        *([col("impressions").alias("impressions_all")] if details else []),
        to_item_structs(tokens("history")).alias("read"),
        shown_items("impressions").alias("shown"),
    )
    described = described.withColumn("target", col("category") == category)
    added_fields = {"read": described.drop("item_id").columns, "shown": ["target"]}
    joined = join_elements(slates, described, ["item_id"], added_fields).withColumns(
        {
            "topics": expr("filter(read, item -> item.complete IS NOT NULL)"),
            "targets": expr("filter(shown, item -> item.target)"),
        }
    )
    impressions = "transform(targets, item -> struct(item.item_id AS item_id, item.click AS click))"
    return joined.withColumns(
        {
            "history": expr("filter(read, item -> item.target).item_id"),
            "impressions": expr(impressions),
            **({"history_all_title": col("topics.title")} if details else {}),
            "targets_shown": F.size("targets"),
            "history_complete": array_min("read.complete"),
        }
    )


def prepare_slates(
    raw: DataFrame,
    catalogue: DataFrame,
    category: str = TARGET_CATEGORY,
    details: bool = False,
) -> DataFrame:
    """Build the cold-start dataset, with one row per slate that has no drop reason.

    ``history`` and ``impressions`` are filtered to ``category``. ``history_all`` has every raw
    history token; side data covers those in the catalogue. Order and duplicates are preserved.
    Preparing test slates against the training catalogue also removes items unknown to training.
    """
    classified = classify_slates(raw, catalogue, category, details)
    return classified.filter("drop_reason IS NULL").drop("drop_reason")


def preview_slates(
    raw: DataFrame, catalogue: DataFrame, category: str = TARGET_CATEGORY, size: int = 5
) -> DataFrame:
    """Return each split's first ``size`` prepared slates, computing details only for those."""
    is_selected = lit(False)
    split_filters = [lit(True)]
    if split_key(raw):
        split_filters = [col("split") == name for name in SPLITS]
    for in_split in split_filters:
        ids = _first_valid_slate_ids(raw.filter(in_split), catalogue, category, size)
        is_selected |= in_split & col("slate_id").isin(ids)
    return prepare_slates(raw.filter(is_selected), catalogue, category, details=True)


def _first_valid_slate_ids(
    raw: DataFrame, catalogue: DataFrame, category: str, size: int
) -> list[int]:
    """Scan growing id ranges in order until ``size`` valid slates are found or the input ends."""
    valid_ids = []
    remaining = raw
    span = INITIAL_PREVIEW_RANGE
    while (
        len(valid_ids) < size
        and (min_id := remaining.agg(F.min("slate_id")).first()[0]) is not None
    ):
        max_id = min(min_id + span, 2**63 - 1)
        slates = prepare_slates(
            remaining.filter(col("slate_id") <= max_id), catalogue, category
        )
        id_rows = (
            slates.select("slate_id").orderBy("slate_id").take(size - len(valid_ids))
        )
        valid_ids += [slate_id for (slate_id,) in id_rows]
        remaining = raw.filter(col("slate_id") > max_id)
        span = 16 * span
    return valid_ids


def slate_outcomes(
    raw: DataFrame, catalogue: DataFrame, category: str = TARGET_CATEGORY
) -> DataFrame:
    """Return each slate's ``outcome``: its drop reason, ``kept_cold`` or ``kept_warm``."""
    return classify_slates(raw, catalogue, category).selectExpr(
        *slate_key(raw),
        "user_id",
        "drop_reason IS NULL AS kept",
        "coalesce(drop_reason, IF(size(history) = 0, 'kept_cold', 'kept_warm')) AS outcome",
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count ``slates`` and distinct ``users`` per split and outcome, with the slate ``share``."""
    counts = outcomes.groupBy("split", "outcome").agg(
        count("*").alias("slates"), count_distinct("user_id").alias("users")
    )
    return counts.withColumn(
        "share", expr("slates / sum(slates) OVER (PARTITION BY split)")
    )


def sweep_categories(raw: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the dataset size and cold-start share for each candidate target category.

    Only the impression and history category checks depend on the target, so one pass covers all.
    """
    items = explode_items(raw.dropna(subset=["user_id", "shown_at"]), ["user_id"])
    valid_slates = regroup_sequence(
        join_table(
            items, _select_item_attributes(catalogue, "category"), ["item_id"], "left"
        ),
        slate_key(raw),
        {
            "read": expr("collect_set(IF(click IS NULL, category, NULL))"),
            "shown": expr("collect_list(IF(click IS NOT NULL, category, NULL))"),
            "clicked": expr("collect_list(IF(click = 1, category, NULL))"),
            "history_complete": expr("min(IF(click IS NULL, complete, NULL))"),
        },
    ).filter("history_complete")
    category_stats = (
        valid_slates.withColumn("category", explode(array_distinct("shown")))
        .groupBy("category")
        .agg(
            count("*").alias("slates"),
            count_distinct("user_id").alias("users"),
            expr("count_if(NOT array_contains(read, category)) AS cold_slates"),
            expr("sum(size(shown) - size(array_remove(shown, category))) AS examples"),
            expr(
                "sum(size(clicked) - size(array_remove(clicked, category))) AS clicks"
            ),
        )
    )
    categories = catalogue.select("category").dropna().distinct()
    return (
        categories.join(category_stats, "category", "left")
        .fillna(0)
        .withColumn("cold_share", try_divide("cold_slates", "slates"))
    )


def _select_item_attributes(catalogue: DataFrame, *columns: str) -> DataFrame:
    """Select each item's ``columns`` and a ``complete`` flag, true if no side data is null."""
    is_complete = " AND ".join(
        f"{source} IS NOT NULL" for source in SIDE_DATA_COLUMNS.values()
    )
    return catalogue.selectExpr("item_id", *columns, f"{is_complete} AS complete")
