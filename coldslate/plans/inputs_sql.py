"""DuckDB SQL fragments shared by the reference queries.

The queries read the input tables as views of the same name. They favour easily verified
correctness over performance and share no logic with the Spark code.
"""


def tokens(expr: str) -> str:
    """Return a SQL expression that splits ``expr`` on whitespace into a list of tokens."""
    return rf"regexp_extract_all(coalesce({expr}, ''), '[^ \t\n\x0B\f\r]+')"


def parse_timestamp_sql(expr: str) -> str:
    """Return a SQL expression that parses ``expr`` as a timestamp, yielding null if invalid."""
    pattern = r"\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"
    parsed = f"try_strptime({expr}, '%m/%d/%Y %I:%M:%S %p')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


# Deduplicated raw slates with their exploded history tokens and impressions.
RAW_CTES = f"""
raw AS (
    SELECT *, {parse_timestamp_sql("shown_at")} AS ts, {tokens("history")} AS history_tokens,
        list_filter({tokens("impressions")}, lambda t: regexp_full_match(t, '.+-[01]')) AS shown
    FROM (SELECT 'train' AS split, * FROM slates_train UNION SELECT 'test', * FROM slates_test)
),
read_items AS (
    SELECT split, slate_id, generate_subscripts(history_tokens, 1) - 1 AS pos, user_id,
        unnest(history_tokens) AS item_id
    FROM raw
),
shown_items AS (
    SELECT split, slate_id, pos, user_id, left(token, -2) AS item_id, right(token, 1)::INT AS click
    FROM (SELECT *, generate_subscripts(shown, 1) - 1 AS pos, unnest(shown) AS token FROM raw)
)"""

# Prepared slates, their upstream CTEs, their examples and each user's first slate.
PREPARED = f"""{RAW_CTES},
side_data AS (
    SELECT split, slate_id,
        count(*) AS known_items,
        bool_and(category || subcategory || title IS NOT NULL) AS complete,
        coalesce(string_agg(item_id, ' ' ORDER BY pos) FILTER (category = 'news'), '') AS news,
        CASE WHEN count(category) = count(*)
            THEN string_agg(category, ' ' ORDER BY pos) END AS history_all_categories,
        CASE WHEN count(subcategory) = count(*)
            THEN string_agg(subcategory, ' ' ORDER BY pos) END AS history_all_subcategories,
        CASE WHEN count(title) = count(*)
            THEN string_agg(title, ';' ORDER BY pos) END AS history_all_title
    FROM read_items JOIN articles USING (item_id)
    GROUP BY split, slate_id
),
shown_news AS (
    SELECT split, slate_id, item_id, click,
        row_number() OVER (PARTITION BY split, slate_id ORDER BY shown_items.pos) - 1 AS pos
    FROM shown_items JOIN articles USING (item_id)
    WHERE category = 'news'
),
news_slates AS (
    SELECT split, slate_id, string_agg(item_id || '-' || click, ' ' ORDER BY pos) AS impressions,
        count(*) AS shown_items, count(*) FILTER (click = 1) AS clicks
    FROM shown_news
    GROUP BY split, slate_id
),
prepared AS (
    SELECT split, slate_id, user_id, shown_at, news AS history, news_slates.impressions,
        history_all_categories, history_all_subcategories,
        array_to_string(history_tokens, ' ') AS history_all
    FROM raw JOIN side_data USING (split, slate_id) JOIN news_slates USING (split, slate_id)
    WHERE complete AND user_id IS NOT NULL AND shown_at IS NOT NULL
),
examples AS (
    SELECT split, slate_id, pos, user_id, history, history_all_categories,
        history_all_subcategories, item_id, click, len({tokens("history")}) AS history_size
    FROM prepared JOIN shown_news USING (split, slate_id)
),
first_slates AS (
    SELECT *, {parse_timestamp_sql("shown_at")} AS ts
    FROM prepared
    QUALIFY row_number() OVER (PARTITION BY split, user_id ORDER BY ts NULLS LAST, slate_id) = 1
),
popularity AS (
    SELECT split, item_id, count(*) AS occurrences
    FROM first_slates JOIN read_items USING (split, slate_id)
    GROUP BY split, item_id
)"""

# L2-normalised pretrained vectors, excluding zero vectors.
NORMALISED_VECTORS = """
unit_vectors AS (
    SELECT item_id, list_transform(v, lambda x: x / norm) AS direction
    FROM (
        SELECT item_id, embedding::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
        FROM pretrained_vectors
    )
    WHERE norm > 0
)"""

# Mean-pooled user vector for each raw slate.
USER_VECTORS = f"""{PREPARED}, {NORMALISED_VECTORS},
element_means AS (
    SELECT split, slate_id, element, avg(x) AS mean, count(*) AS known_items
    FROM (
        SELECT split, slate_id, generate_subscripts(direction, 1) AS element, unnest(direction) AS x
        FROM read_items JOIN unit_vectors USING (item_id)
    )
    GROUP BY split, slate_id, element
),
user_vectors AS (
    SELECT split, slate_id, coalesce(max(known_items), 0) AS known_items,
        coalesce(
            list(mean ORDER BY element) FILTER (mean IS NOT NULL), repeat([0], 100)
        )::FLOAT[] AS user_embedding
    FROM raw LEFT JOIN element_means USING (split, slate_id)
    GROUP BY split, slate_id
)"""

VOCABULARIES = """
vocabularies AS (
    SELECT *, row_number() OVER (PARTITION BY vocabulary ORDER BY token) - 1 AS ord
    FROM (
        SELECT 'item' AS vocabulary, item_id AS token FROM articles WHERE category = 'news'
        UNION SELECT 'category', category FROM articles
        UNION SELECT 'subcategory', subcategory FROM articles
    )
    WHERE token IS NOT NULL
)"""

# One row per side-data token of each prepared slate.
TOPICS = f"""{PREPARED},
topics AS (
    SELECT split, slate_id, 'category' AS level, unnest({tokens("history_all_categories")}) AS token
    FROM prepared
    UNION ALL
    SELECT split, slate_id, 'subcategory', unnest({tokens("history_all_subcategories")})
    FROM prepared
)"""
