"""DuckDB SQL equivalents of the queries in :mod:`coldslate.plans.exploration`."""

from coldslate.plans.inputs_sql import (
    PREPARED,
    RAW_CTES,
    TOPICS,
    NORMALISED_VECTORS,
    tokens,
)
from coldslate.schemas import CATALOGUE, RAW_SLATES

_STATISTICS_CTES = f"""{TOPICS},
splits AS (SELECT unnest(['train', 'test']) AS split),
user_topics AS (
    SELECT * FROM topics SEMI JOIN (
        SELECT split, min(slate_id) AS slate_id FROM prepared GROUP BY split, user_id
    ) USING (split, slate_id)
),
sizes AS (
    SELECT split, least(size, 48) AS history_size, slate_id
    FROM (SELECT *, len({tokens("history")}) AS size FROM prepared)
    WHERE size <= 49
),
size_distribution AS (
    SELECT split, history_size, count(slate_id) AS slates,
        sum(count(slate_id)) OVER (PARTITION BY split ORDER BY history_size)
            / nullif(sum(count(slate_id)) OVER (PARTITION BY split), 0) AS cumulative_share
    FROM (SELECT split, unnest(range(49)) AS history_size FROM splits)
        LEFT JOIN sizes USING (split, history_size)
    GROUP BY split, history_size
),
used_items AS (
    SELECT split, item_id FROM examples
    UNION SELECT split, unnest({tokens("history")}) FROM prepared
),
universe AS (
    SELECT item_id, bool_or(split = 'train') AS in_train, bool_or(split = 'test') AS in_test,
        in_test AND NOT in_train AS cold
    FROM used_items
    GROUP BY item_id
)"""

DATASET_REPORT = f"""
WITH {_STATISTICS_CTES},
item_counts AS (
    SELECT split, count(item_id) AS items, count(*) FILTER (in_train AND in_test) AS common
    FROM splits LEFT JOIN used_items USING (split) LEFT JOIN universe USING (item_id)
    GROUP BY split
)
SELECT level AS section, split, token AS entry, count(*) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY level, split) AS share
FROM user_topics GROUP BY level, split, token
UNION ALL
SELECT 'history_size', split, history_size::TEXT, slates, cumulative_share FROM size_distribution
UNION ALL
SELECT 'label', split, click::TEXT, count(pos),
    count(pos) / nullif(sum(count(pos)) OVER (PARTITION BY split), 0)
FROM (SELECT split, unnest([0, 1]) AS click FROM splits) LEFT JOIN examples USING (split, click)
GROUP BY split, click
UNION ALL SELECT 'items', split, 'all', items, items / nullif(items, 0) FROM item_counts
UNION ALL SELECT 'items', split, 'common', common, common / nullif(items, 0) FROM item_counts
"""

RAW_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,"
    f" count(*) AS row_count, count({column}) AS non_null FROM {table}"
    for table, schema in [
        ("slates_train", RAW_SLATES),
        ("slates_test", RAW_SLATES),
        ("articles", CATALOGUE),
    ]
    for column, data_type in map(str.split, schema.split(","))
)

TOPIC_COMPARISON = f"""
WITH {_STATISTICS_CTES}
SELECT *,
    train_count / nullif(sum(train_count) OVER (PARTITION BY level), 0) AS train_share,
    test_count / nullif(sum(test_count) OVER (PARTITION BY level), 0) AS test_share,
    row_number() OVER (PARTITION BY level ORDER BY train_count DESC, token) AS train_rank
FROM (
    SELECT level, token, count(*) FILTER (split = 'train') AS train_count,
        count(*) FILTER (split = 'test') AS test_count
    FROM user_topics GROUP BY level, token
)
"""

HISTORY_SIZE_DISTRIBUTION = f"WITH {_STATISTICS_CTES} SELECT * FROM size_distribution"

ITEM_UNIVERSE = f"WITH {_STATISTICS_CTES} SELECT * FROM universe"

ITEM_OVERLAP = f"""
WITH {_STATISTICS_CTES}
SELECT count(*) FILTER (in_train) AS train_items, count(*) FILTER (in_test) AS test_items,
    count(*) FILTER (in_train AND in_test) AS common_items, count(*) FILTER (cold) AS cold_items
FROM universe
"""

ITEM_POPULARITY = f"WITH {PREPARED} SELECT * FROM popularity"

COLD_ITEM_EXPOSURE = f"""
WITH {RAW_CTES},
trained AS (
    SELECT item_id FROM read_items WHERE split = 'train'
    UNION SELECT item_id FROM shown_items WHERE split = 'train'
),
statuses AS (
    SELECT item_id, category, IF(item_id IN (FROM trained), 'seen', 'unseen') AS known_as
    FROM articles
    UNION ALL SELECT item_id, category, 'new' FROM articles_later ANTI JOIN articles USING (item_id)
)
SELECT coalesce(known_as, 'unlisted') AS status, category,
    count(DISTINCT item_id) AS distinct_items, count(*) AS shown,
    count(*) FILTER (click = 1) AS clicks, count(*) / sum(count(*)) OVER () AS share
FROM shown_items LEFT JOIN statuses USING (item_id)
WHERE split = 'test'
GROUP BY status, category
"""

CATEGORY_SWEEP = f"""
WITH {PREPARED},
usable AS (
    SELECT split, slate_id FROM raw JOIN side_data USING (split, slate_id)
    WHERE split = 'train' AND complete AND user_id IS NOT NULL AND shown_at IS NOT NULL
),
kept AS (
    SELECT category, slate_id, user_id, click, warm
    FROM shown_items JOIN usable USING (split, slate_id) JOIN articles USING (item_id)
    LEFT JOIN (
        SELECT DISTINCT split, slate_id, category, true AS warm
        FROM read_items JOIN articles USING (item_id)
    ) USING (split, slate_id, category)
)
SELECT category, count(DISTINCT slate_id) AS slates, count(DISTINCT user_id) AS users,
    count(DISTINCT slate_id) FILTER (warm IS NULL) AS cold_slates, count(click) AS examples,
    count(*) FILTER (click = 1) AS clicks, cold_slates / nullif(slates, 0) AS cold_share
FROM (SELECT DISTINCT category FROM articles WHERE category IS NOT NULL)
    LEFT JOIN kept USING (category)
GROUP BY category
"""

SIDE_DATA_COVERAGE = f"""
WITH {PREPARED}, {NORMALISED_VECTORS},
coverage AS (
    SELECT split, slate_id, count(*) AS items, count(direction) AS covered
    FROM read_items LEFT JOIN unit_vectors USING (item_id)
    GROUP BY split, slate_id
)
SELECT split, history = '' AS cold, count(*) AS slates, count(DISTINCT user_id) AS users,
    avg(items) AS mean_items,
    avg(len(list_distinct({tokens("history_all_subcategories")}))) AS mean_subcategories,
    sum(covered) / sum(items) AS vector_coverage, count(*) FILTER (covered = 0) AS uncovered_slates
FROM prepared JOIN coverage USING (split, slate_id)
GROUP BY split, cold
"""
