"""DuckDB SQL equivalents of the final results of :mod:`coldslate.plans.streams`."""

from coldslate.plans.evaluation_sql import TRIAL_CTES
from coldslate.plans.inputs_sql import PREPARED, USER_VECTORS

PREPARED_TRAIN_SLATES = f"""
WITH {PREPARED} SELECT * EXCLUDE (split) FROM prepared WHERE split = 'train'
"""

LATEST_USER_VECTORS = f"""
WITH {USER_VECTORS}
SELECT user_id, slate_id, ts, known_items, user_embedding
FROM raw JOIN user_vectors USING (split, slate_id)
WHERE split = 'train' AND user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, slate_id DESC) = 1
"""

TRAIN_ITEM_POPULARITY = f"""
WITH {PREPARED}
SELECT item_id, occurrences, occurrences < 5 AS long_tail FROM popularity WHERE split = 'train'
"""

HOURLY_MODEL_QUALITY = f"""
WITH {TRIAL_CTES}
SELECT model, date_trunc('hour', logged_at) AS hour_start, count(*) AS examples,
    count(*) FILTER (click = 1) AS clicks,
    count(*) FILTER (score > 0.5 AND click = 1) AS tp,
    count(*) FILTER (score > 0.5 AND click = 0) AS fp,
    avg(loss) AS log_loss
FROM scores
WHERE score IS NOT NULL
GROUP BY model, hour_start
"""
