"""DuckDB SQL equivalents of the queries in :mod:`coldslate.plans.examples`."""

from coldslate.plans.inputs_sql import PREPARED, USER_VECTORS

RANKING_EXAMPLES = f"""
WITH {USER_VECTORS}
SELECT split, slate_id, pos, user_id, history, history_all_categories, history_all_subcategories,
    user_embedding, item_id, click, history_size
FROM examples JOIN user_vectors USING (split, slate_id)
"""

DAILY_EXAMPLE_COUNTS = f"""
WITH {PREPARED}
SELECT ts::DATE AS day, count(DISTINCT slate_id) AS slates, count(*) AS examples,
    count(*) FILTER (click = 1) AS clicks, count(*) FILTER (history_size = 0) AS cold_examples
FROM examples JOIN raw USING (split, slate_id)
WHERE split = 'train'
GROUP BY day
"""

EXAMPLE_FEATURES = (
    "SELECT DISTINCT slate_id, pos, history, item_id, click FROM trial_scores"
)

CLICKED_EXAMPLES = """
SELECT DISTINCT slate_id, pos, user_id, history, item_id, click FROM trial_scores WHERE click = 1
"""

CLASS_WEIGHTS = f"""
WITH {PREPARED}
SELECT click, count(*) AS examples, count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM examples
WHERE split = 'train'
GROUP BY click
"""
