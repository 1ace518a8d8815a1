"""DuckDB SQL reference queries for :mod:`coldslate.plans.embeddings`."""

from coldslate.plans.inputs_sql import PREPARED, NORMALISED_VECTORS, USER_VECTORS

POOLED_USER_VECTORS = f"""
WITH {USER_VECTORS}
SELECT split, slate_id, user_id, known_items, user_embedding
FROM prepared JOIN user_vectors USING (split, slate_id)
"""

VECTOR_LENGTHS = """
SELECT *, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS vector_length
FROM pretrained_vectors
"""

POPULAR_ITEM_VECTORS = f"""
WITH {PREPARED}
SELECT split, item_id, category, occurrences, v.embedding IS NOT NULL AS has_vector,
    coalesce(v.embedding, repeat([0], 100)) AS embedding
FROM popularity JOIN articles USING (item_id) LEFT JOIN pretrained_vectors AS v USING (item_id)
WHERE occurrences >= 5
"""

CATEGORY_COHESION = f"""
WITH {NORMALISED_VECTORS},
items AS (SELECT * FROM unit_vectors JOIN articles USING (item_id) WHERE category IS NOT NULL)
SELECT a.category, count(DISTINCT a.item_id) AS item_count,
    avg(list_dot_product(a.direction, b.direction))
        FILTER (a.category = b.category AND a.item_id != b.item_id) AS within_cosine,
    avg(list_dot_product(a.direction, b.direction))
        FILTER (a.category != b.category) AS across_cosine
FROM items AS a, items AS b
GROUP BY a.category
"""
