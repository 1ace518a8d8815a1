"""DuckDB SQL equivalents of the :mod:`coldslate.plans.ranking` results expressible in SQL."""

TENSOR_CHECKSUMS = """
WITH weight_rows AS (
    SELECT model, tensor, row_no + 1 AS number, weights FROM ranker_layers
    UNION ALL
    SELECT model, 'item_table', row_number() OVER (PARTITION BY model ORDER BY item_id), weights
    FROM ranker_item_weights SEMI JOIN ranker_layers USING (model)
    UNION ALL
    SELECT model, 'subcategory_table',
        row_number() OVER (PARTITION BY model ORDER BY subcategory), weights
    FROM ranker_subcategory_weights,
        (SELECT model FROM ranker_layers WHERE tensor = 'subcategory_pad')
)
SELECT model, tensor, count(*) AS row_count, max(len(weights)) AS width,
    sum(number * list_sum(list_transform(weights, lambda x, i: abs(x::DOUBLE) * i))) AS checksum
FROM weight_rows
GROUP BY model, tensor
"""
