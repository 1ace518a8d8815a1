"""DuckDB SQL reference queries for :mod:`coldslate.plans.dataset`."""

from coldslate.plans.inputs_sql import (
    PREPARED,
    RAW_CTES,
    VOCABULARIES,
    parse_timestamp_sql,
    tokens,
)

PARSED_LINES = f"""
WITH cut AS (
    SELECT line_id, string_split(raw_line, chr(9)) AS fields,
        CASE WHEN len(fields) = 5 AND regexp_full_match(fields[1], '[0-9]+')
            THEN try_cast(fields[1] AS BIGINT) END AS slate_id,
        {tokens("fields[5]")} AS impressions,
        len(list_filter(impressions, lambda t: regexp_full_match(t, '.+-[01]'))) AS shown_items
    FROM slate_lines
)
SELECT line_id,
    IF(line_id = min(line_id) OVER (PARTITION BY slate_id), 'ok', 'repeat') AS status,
    slate_id, nullif(fields[2], '') AS user_id, {parse_timestamp_sql("fields[3]")} AS ts,
    len({tokens("fields[4]")}) AS history_items, shown_items,
    len(impressions) - shown_items AS bad_tokens
FROM cut WHERE slate_id IS NOT NULL
UNION ALL BY NAME
SELECT line_id, IF(len(fields) = 5, 'bad_id', 'field_count') AS status
FROM cut WHERE slate_id IS NULL
"""

NUMBERED_VOCABULARIES = f"WITH {VOCABULARIES} SELECT * FROM vocabularies"

MERGED_CATALOGUE = """
SELECT item_id,
    CASE WHEN item_id NOT IN (SELECT item_id FROM articles) THEN 'inserted'
         WHEN item_id IN (SELECT item_id FROM (FROM articles_later EXCEPT FROM articles))
            THEN 'updated'
         ELSE 'unchanged' END AS outcome,
    * EXCLUDE (item_id)
FROM articles_later
UNION ALL
SELECT item_id, 'unchanged', * EXCLUDE (item_id)
FROM articles ANTI JOIN articles_later USING (item_id)
"""

HISTORY_ITEMS = f"WITH {RAW_CTES} SELECT * FROM read_items"

SHOWN_ITEMS = f"WITH {RAW_CTES} SELECT * FROM shown_items"

RESTRICTED_HISTORIES = f"""
WITH {PREPARED}
SELECT split, slate_id, coalesce(news, '') AS history, len({tokens("news")}) AS history_size,
    len(history_tokens) AS raw_size
FROM raw LEFT JOIN side_data USING (split, slate_id)
"""

RESTRICTED_IMPRESSIONS = f"WITH {PREPARED} SELECT * FROM news_slates"

ENRICHED_HISTORIES = f"WITH {PREPARED} SELECT * EXCLUDE (complete, news) FROM side_data"

SLATE_OUTCOMES = f"""
WITH {PREPARED}
SELECT split,
    CASE WHEN shown_items IS NULL THEN 'no_news_shown'
         WHEN len(history_tokens) = 0 THEN 'no_history'
         WHEN known_items IS NULL THEN 'unknown_history'
         WHEN NOT complete THEN 'incomplete_article'
         WHEN user_id IS NULL OR shown_at IS NULL THEN 'missing_field'
         WHEN news = '' THEN 'kept_cold'
         ELSE 'kept_warm' END AS outcome,
    count(*) AS slates, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM raw LEFT JOIN side_data USING (split, slate_id) LEFT JOIN news_slates USING (split, slate_id)
GROUP BY split, outcome
"""

SLATE_PREVIEW = f"""
WITH {PREPARED}
SELECT prepared.*, raw.impressions AS impressions_all, history_all_title
FROM prepared JOIN raw USING (split, slate_id) JOIN side_data USING (split, slate_id)
QUALIFY row_number() OVER (PARTITION BY split ORDER BY slate_id) <= 5
"""

CLICK_SEQUENCES = f"""
WITH {RAW_CTES}
SELECT user_id, string_agg(item_id, ' ' ORDER BY ts NULLS LAST, slate_id, pos) AS clicked,
    count(*) AS clicks, count(DISTINCT slate_id) AS slates
FROM shown_items JOIN raw USING (split, slate_id, user_id)
WHERE split = 'train' AND click = 1
GROUP BY user_id
"""

FIRST_SLATES = f"WITH {PREPARED} SELECT split, user_id, slate_id, ts, history_all FROM first_slates"

_PREPARED_KEYS = f"WITH {PREPARED} SELECT split, slate_id, true AS kept FROM prepared"

TOUCHED_SLATES = f"""
WITH merged AS ({MERGED_CATALOGUE}),
earlier AS ({_PREPARED_KEYS}),
later AS ({_PREPARED_KEYS.replace("JOIN articles", "JOIN merged")}),
revised AS (
    SELECT item_id, category, subcategory, title FROM articles_later
    EXCEPT SELECT item_id, category, subcategory, title FROM articles
),
switched AS (
    SELECT item_id
    FROM (SELECT item_id, category FROM articles UNION ALL SELECT item_id, category FROM merged)
    WHERE category = 'news' GROUP BY item_id HAVING count(*) = 1
),
mentions AS (
    WITH {RAW_CTES}
    SELECT split, slate_id, item_id AS read_id FROM read_items JOIN revised USING (item_id)
    UNION ALL BY NAME
    SELECT split, slate_id, item_id AS shown_id FROM shown_items JOIN switched USING (item_id)
)
SELECT split, slate_id, count(DISTINCT read_id) AS revised_items,
    count(DISTINCT shown_id) AS switched_items,
    earlier.kept IS NOT NULL AS prepared_before, later.kept IS NOT NULL AS prepared_after
FROM mentions LEFT JOIN earlier USING (split, slate_id) LEFT JOIN later USING (split, slate_id)
GROUP BY ALL
"""

APPENDED_SLATES = f"""
WITH {PREPARED}
SELECT split, slate_id,
    CASE WHEN split = 'train' THEN 'known'
         WHEN prepared.user_id IS NULL THEN 'dropped'
         ELSE 'added' END AS outcome,
    prepared.* EXCLUDE (split, slate_id)
FROM raw LEFT JOIN prepared USING (split, slate_id)
"""
