"""DuckDB SQL equivalents of the queries in :mod:`coldslate.plans.features`."""

from coldslate.plans.inputs_sql import RAW_CTES, TOPICS, VOCABULARIES, tokens

_VOCABULARY_SIZES_CTES = f"""{VOCABULARIES},
item_numbers AS (SELECT token AS item_id, ord FROM vocabularies WHERE vocabulary = 'item'),
sizes AS (
    SELECT count(*) FILTER (vocabulary = 'item') AS items,
        count(*) FILTER (vocabulary = 'category') AS categories,
        count(*) FILTER (vocabulary = 'subcategory') AS subcategories
    FROM vocabularies
)"""

_TOPIC_COUNTS_CTES = f"""{TOPICS}, {_VOCABULARY_SIZES_CTES},
topic_counts AS (
    SELECT split, slate_id, vocabulary, ord, count(*) AS occurrences
    FROM topics JOIN vocabularies ON level = vocabulary AND topics.token = vocabularies.token
    GROUP BY split, slate_id, vocabulary, ord
)"""

SPARSE_DESIGN_MATRIX = f"""
WITH {_TOPIC_COUNTS_CTES},
read_by_example AS (
    SELECT DISTINCT split, slate_id, pos, unnest({tokens("history")}) AS item_id FROM examples
),
features AS (
    SELECT split, slate_id, pos, ord AS feature, 1 AS amount
    FROM read_by_example JOIN item_numbers USING (item_id)
    UNION ALL
    SELECT split, slate_id, pos, items + ord, 1
    FROM examples JOIN item_numbers USING (item_id), sizes
    UNION ALL
    SELECT split, slate_id, pos, 2 * items, history_size FROM examples, sizes WHERE history_size > 0
    UNION ALL
    SELECT split, slate_id, pos,
        2 * items + 1 + IF(vocabulary = 'category', 0, categories) + ord, occurrences
    FROM examples JOIN topic_counts USING (split, slate_id), sizes
)
SELECT split, slate_id, pos, click, 2 * items + 1 + categories + subcategories AS width,
    list(feature ORDER BY feature) AS feature_indices,
    list(amount::DOUBLE ORDER BY feature) AS feature_values
FROM examples JOIN features USING (split, slate_id, pos), sizes
GROUP BY ALL
"""

MULTI_HOT_BAGS = f"""
WITH {RAW_CTES}, {_VOCABULARY_SIZES_CTES}
SELECT slate_id, items AS width,
    ARRAY(
        SELECT DISTINCT ord FROM read_items AS r JOIN item_numbers USING (item_id)
        WHERE r.split = raw.split AND r.slate_id = raw.slate_id ORDER BY ord
    ) AS history_indices,
    ARRAY(
        SELECT DISTINCT ord FROM shown_items AS s JOIN item_numbers USING (item_id)
        WHERE s.split = raw.split AND s.slate_id = raw.slate_id ORDER BY ord
    ) AS shown_indices
FROM raw, sizes
WHERE split = 'test'
"""

TOPIC_COUNT_VECTORS = f"WITH {_TOPIC_COUNTS_CTES} SELECT * FROM topic_counts"

SUBCATEGORY_TFIDF = f"""
WITH {TOPICS}
SELECT user_id, token AS subcategory, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df,
    tf * ln((SELECT count(*) FROM first_slates WHERE split = 'train') / df) AS tfidf
FROM first_slates JOIN topics USING (split, slate_id)
WHERE split = 'train' AND level = 'subcategory'
GROUP BY user_id, token
"""

EMBEDDING_IDS = f"""
WITH {RAW_CTES}, {_VOCABULARY_SIZES_CTES},
histories AS (
    SELECT split, slate_id, list(coalesce(ord + 2, 1) ORDER BY pos) AS ids
    FROM read_items LEFT JOIN item_numbers USING (item_id) GROUP BY split, slate_id
),
showings AS (
    SELECT split, slate_id, list(coalesce(ord + 2, 1) ORDER BY pos) AS ids
    FROM shown_items LEFT JOIN item_numbers USING (item_id) GROUP BY split, slate_id
),
subjects AS (
    SELECT split, slate_id, list(coalesce(ord + 2, 1) ORDER BY pos) AS ids
    FROM read_items JOIN articles USING (item_id)
        LEFT JOIN vocabularies ON vocabulary = 'subcategory' AND token = subcategory
    GROUP BY split, slate_id
)
SELECT slate_id, coalesce(histories.ids, []) AS history_ids,
    coalesce(showings.ids, []) AS shown_ids, coalesce(subjects.ids, []) AS subcategory_ids
FROM raw LEFT JOIN histories USING (split, slate_id) LEFT JOIN showings USING (split, slate_id)
    LEFT JOIN subjects USING (split, slate_id)
WHERE split = 'test'
"""
