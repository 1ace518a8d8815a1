"""DuckDB SQL equivalents of the queries in :mod:`coldslate.plans.evaluation`."""

from coldslate.plans.inputs_sql import PREPARED, tokens


def _binned_sql(relation: str) -> str:
    """Return CTEs that define ``binned`` as ``relation`` plus each row's history-size bin."""
    return f"""
edges AS (
    SELECT 0 AS edge
    UNION SELECT round(unnest(quantile_cont(history_size, [0.2, 0.4, 0.6, 0.8, 1])), 6) FROM {relation}
),
binned AS (
    SELECT *,
        (SELECT count(*) FROM edges WHERE edge < history_size) AS bin,
        (SELECT max(edge) FROM edges WHERE edge < history_size) AS bin_lo,
        (SELECT min(edge) FROM edges WHERE edge >= history_size) AS bin_hi
    FROM {relation}
)"""


def _auc_sql(relation: str, group_by: str) -> str:
    """Return SQL for ROC AUC from the rank sum of clicks, using average ranks for tied scores."""
    return f"""
    SELECT {group_by}, count(score) AS examples, count(score) FILTER (click = 1) AS clicks,
        (sum(mean_rank) FILTER (click = 1 AND score IS NOT NULL) - clicks * (clicks + 1) / 2)
            / nullif(clicks * (examples - clicks), 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
        FROM {relation}
    )
    GROUP BY {group_by}"""


def _list_metrics_sql(relation: str, group_by: str) -> str:
    """Return SQL for the novelty and perplexity of non-empty recommendation lists."""
    return f"""
    SELECT {group_by}, count(*) AS users, max(item_count) AS distinct_items, avg(surprise) AS novelty,
        pow(2, sum(entropy)) / avg(list_length) AS perplexity
    FROM (
        SELECT {group_by}, count(*) AS list_length, max(item_count) AS item_count,
            avg(-log2(popularity / list_count)) AS surprise,
            sum(-log2(popularity / entry_count) / entry_count) AS entropy
        FROM (
            SELECT *, count(*) OVER (PARTITION BY {group_by}, item_id) AS popularity,
                count(*) OVER (PARTITION BY {group_by}) AS entry_count,
                count(DISTINCT item_id) OVER (PARTITION BY {group_by}) AS item_count,
                count(DISTINCT user_id) OVER (PARTITION BY {group_by}) AS list_count
            FROM (SELECT {group_by}, user_id, unnest(item_ids) AS item_id FROM {relation})
        )
        GROUP BY {group_by}, user_id
    )
    GROUP BY {group_by}"""


# Deduplicated and binned trial rows, their scores unpivoted by model, and deduplicated lists.
TRIAL_CTES = f"""
trial AS (SELECT DISTINCT *, len({tokens("history")}) AS history_size FROM trial_scores),
{_binned_sql("trial")},
scores AS (
    SELECT * REPLACE (substr(model, 6) AS model),
        IF(click = 1, score::DOUBLE, 1 - score::DOUBLE) AS likelihood,
        -ln(least(greatest(likelihood, 1e-7), 1 - 1e-7)) AS loss
    FROM binned UNPIVOT INCLUDE NULLS (score FOR model IN (COLUMNS('^pred_')))
),
weighted AS (
    SELECT *, 'none' AS weighting, 1::DOUBLE AS weight FROM scores WHERE score IS NOT NULL
    UNION ALL
    SELECT *, 'balanced',
        count(*) OVER (PARTITION BY model) / (2 * count(*) OVER (PARTITION BY model, click))
    FROM scores WHERE score IS NOT NULL
),
weightings AS (SELECT DISTINCT model, unnest(['none', 'balanced']) AS weighting FROM scores),
first_rows AS (
    SELECT * FROM binned QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY slate_id, pos) = 1
),
lists AS (
    SELECT DISTINCT trial_lists.*, bin FROM trial_lists LEFT JOIN first_rows USING (user_id)
)"""

EVALUATION_REPORT = f"""
WITH {TRIAL_CTES},
report_scores AS (
    SELECT * REPLACE (-1 AS bin) FROM scores UNION ALL SELECT * FROM scores WHERE bin > 0
),
report_lists AS (
    SELECT * REPLACE (-1 AS bin) FROM lists UNION ALL SELECT * FROM lists WHERE bin > 0
)
SELECT model, bin, examples, coalesce(users, 0) AS users, auc, novelty
FROM ({_auc_sql("report_scores", "model, bin")})
    LEFT JOIN ({_list_metrics_sql("report_lists", "model, bin")}) USING (model, bin)
"""

FIRST_ROWS = f"""
WITH {TRIAL_CTES} SELECT user_id, slate_id, pos, item_id, click, history_size FROM first_rows
"""

HISTORY_QUANTILES = f"""
WITH {TRIAL_CTES}
SELECT unnest([20, 40, 60, 80, 100]) AS "percent",
    unnest(quantile_cont(trial.history_size, [0.2, 0.4, 0.6, 0.8, 1])) AS history_size
FROM trial
"""

HISTORY_BINS = f"WITH {TRIAL_CTES} SELECT slate_id, pos, history_size, bin, bin_lo, bin_hi FROM binned"

TOP_ITEMS = f"""
WITH {TRIAL_CTES}
SELECT model, user_id,
    row_number() OVER (PARTITION BY model, user_id ORDER BY max(score) DESC, item_id) AS rank,
    item_id, max(score) AS score
FROM scores
WHERE scores.score IS NOT NULL
GROUP BY model, user_id, item_id
QUALIFY rank <= 20
"""

ROC_AUC = f"WITH {TRIAL_CTES} {_auc_sql('scores', 'model')}"

CONFUSION_METRICS = f"""
WITH {TRIAL_CTES}
SELECT model, weighting,
    coalesce(sum(weight) FILTER (score > 0.5 AND click = 1), 0) AS tp,
    coalesce(sum(weight) FILTER (score > 0.5 AND click = 0), 0) AS fp,
    coalesce(sum(weight) FILTER (score <= 0.5 AND click = 0), 0) AS tn,
    coalesce(sum(weight) FILTER (score <= 0.5 AND click = 1), 0) AS fn,
    IF(tp = 0, 0, tp / (tp + fp)) AS click_precision,
    IF(tp = 0, 0, tp / (tp + fn)) AS click_recall
FROM weightings LEFT JOIN weighted USING (model, weighting)
GROUP BY model, weighting
"""

PR_AUC = f"""
WITH {TRIAL_CTES},
thresholds AS (
    SELECT i, CASE i WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE i / 199 END AS threshold
    FROM range(200) AS numbers(i)
),
points AS (
    SELECT model, weighting, i,
        coalesce(sum(weight) FILTER (score::DOUBLE > threshold), 0) AS p,
        coalesce(sum(weight * click) FILTER (score::DOUBLE > threshold), 0) AS t
    FROM weightings LEFT JOIN weighted USING (model, weighting), thresholds
    GROUP BY model, weighting, i
),
steps AS (
    SELECT *, lead(p) OVER rising AS p2, lead(t) OVER rising AS t2,
        IF(p - p2 > 1e-9, (t - t2) / (p - p2), 0) AS m
    FROM points
    WINDOW rising AS (PARTITION BY model, weighting ORDER BY i)
)
SELECT model, weighting,
    coalesce(
        sum(m * (t - t2 + (t2 - m * p2) * IF(p2 = 0, 0, ln(p / p2)))) / nullif(max(t), 0), 0
    ) AS pr_auc
FROM steps
GROUP BY model, weighting
"""

LOG_LOSS = f"""
WITH {TRIAL_CTES}
SELECT model, weighting, count(score) AS examples, avg(weight * loss) AS log_loss
FROM weightings LEFT JOIN weighted USING (model, weighting)
GROUP BY model, weighting
"""

_MODEL_LIST_METRICS = f"""
(SELECT DISTINCT model FROM lists) LEFT JOIN ({_list_metrics_sql("lists", "model")}) USING (model)
"""

NOVELTY = f"""
WITH {TRIAL_CTES} SELECT model, coalesce(users, 0) AS users, novelty FROM {_MODEL_LIST_METRICS}
"""

PERPLEXITY = f"""
WITH {TRIAL_CTES}
SELECT model, coalesce(users, 0) AS users, coalesce(distinct_items, 0) AS distinct_items, perplexity
FROM {_MODEL_LIST_METRICS}
"""

AUC_BY_BIN = f"""
WITH {TRIAL_CTES}
SELECT bin, bin_lo, bin_hi, row_count AS examples,
    max(auc) FILTER (model = 'control') AS auc_control,
    max(auc) FILTER (model = 'topical') AS auc_topical,
    max(auc) FILTER (model = 'dense') AS auc_dense,
    auc_topical - auc_control AS gain_topical,
    auc_dense - auc_control AS gain_dense
FROM (SELECT bin, bin_lo, bin_hi, count(*) AS row_count FROM binned GROUP BY ALL)
    JOIN ({_auc_sql("scores", "model, bin")}) USING (bin)
GROUP BY bin, bin_lo, bin_hi, row_count
"""

LIST_METRICS_BY_BIN = f"""
WITH {TRIAL_CTES}
SELECT model, bin, users, novelty, perplexity
FROM ({_list_metrics_sql("lists", "model, bin")})
WHERE bin IS NOT NULL
"""

CLICK_RATE_AUC = f"""
WITH {PREPARED},
rates AS (
    SELECT item_id, (sum(click) + 1) / (count(*) + 2) AS rate
    FROM examples WHERE split = 'train' GROUP BY item_id
),
scored AS (
    SELECT history_size, click, coalesce(rate, 0.5) AS score
    FROM examples LEFT JOIN rates USING (item_id) WHERE split = 'test'
),
{_binned_sql("scored")}
{_auc_sql("binned", "bin, bin_lo, bin_hi")}
"""

AVERAGE_PRECISION = f"""
WITH {TRIAL_CTES}
SELECT model, user_id, count(*) AS examples, avg(precision_here) FILTER (click = 1) AS metric_value
FROM (
    SELECT *, avg(click) OVER (PARTITION BY model, user_id ORDER BY score DESC) AS precision_here
    FROM scores WHERE score IS NOT NULL
)
GROUP BY model, user_id
"""

_METRIC_COLUMNS = ", ".join(
    f"max({metric}) FILTER (model = '{model}') AS {metric}_{model}"
    for metric in ("average_precision", "coverage")
    for model in ("control", "topical", "dense")
)

PRECISION_AND_COVERAGE_BY_BIN = f"""
WITH {TRIAL_CTES},
precisions AS (
    SELECT model, bin, avg(precision_here) FILTER (click = 1) AS average_precision
    FROM (
        SELECT *, avg(click) OVER (PARTITION BY model, bin ORDER BY score DESC) AS precision_here
        FROM scores WHERE score IS NOT NULL
    )
    GROUP BY model, bin
),
coverages AS (
    SELECT model, bin, count(DISTINCT item_id) / count(*) AS coverage
    FROM (SELECT model, bin, unnest(item_ids) AS item_id FROM lists)
    GROUP BY model, bin
)
SELECT bin, bin_lo, bin_hi, {_METRIC_COLUMNS}
FROM (SELECT DISTINCT bin, bin_lo, bin_hi FROM binned)
    LEFT JOIN (FROM precisions UNION ALL BY NAME FROM coverages) USING (bin)
GROUP BY bin, bin_lo, bin_hi
"""

CALIBRATION = f"""
WITH {TRIAL_CTES},
bands AS (
    SELECT model, bin, count(*) AS n, sum(p) AS summed_scores, sum(click) AS summed_clicks,
        sum((p - click) ** 2) AS summed_errors
    FROM (SELECT model, unnest([-1, bin]) AS bin, click, score::DOUBLE AS p FROM scores)
    WHERE p IS NOT NULL
    GROUP BY model, bin, least(floor(10 * p), 9)
)
SELECT model, bin, sum(n)::BIGINT AS examples, sum(summed_scores) / examples AS mean_score,
    sum(summed_clicks) / examples AS click_rate, sum(summed_errors) / examples AS brier,
    sum(abs(summed_scores - summed_clicks)) / examples AS calibration_error
FROM bands
GROUP BY model, bin
"""


def _placement_sql(score_col: str) -> str:
    """Return a SQL expression for each row's DeLong placement value.

    A row's overall average rank minus its average rank within its class gives the number of
    opposite-class rows scored below it.
    """
    ranks = [
        f"rank() OVER (PARTITION BY {partition_by} ORDER BY {score_col})"
        f" + count(*) OVER (PARTITION BY {partition_by}, {score_col}) / 2"
        for partition_by in ("model, bin", "model, bin, click")
    ]
    fraction_below = f"({ranks[0]} - ({ranks[1]})) / nullif(examples - alike, 0)"
    return f"IF(click = 1, {fraction_below}, 1 - {fraction_below})"


AUC_GAIN_INTERVALS = f"""
WITH {TRIAL_CTES},
paired AS (
    SELECT own.model, unnest([-1, own.bin]) AS bin, own.user_id, own.click, own.score,
        control.score AS base
    FROM scores AS own JOIN scores AS control USING (slate_id, pos)
    WHERE control.model = 'control' AND own.model != 'control'
        AND own.score IS NOT NULL AND control.score IS NOT NULL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY model, bin) AS examples,
        count(*) OVER (PARTITION BY model, bin, click) AS alike
    FROM paired
),
gaps AS (SELECT *, {_placement_sql("score")} - {_placement_sql("base")} AS d FROM sized),
gains AS (SELECT *, avg(IF(click = 1, d, NULL)) OVER (PARTITION BY model, bin) AS gain FROM gaps),
by_user AS (
    SELECT model, bin, examples, gain, user_id, sum((d - gain) / alike) AS s FROM gains GROUP BY ALL
)
SELECT model, bin, examples, count(*) AS users, gain,
    sqrt(users / nullif(users - 1, 0) * sum(s * s)) AS std_error,
    gain - 1.96 * std_error AS gain_low, gain + 1.96 * std_error AS gain_high
FROM by_user
GROUP BY model, bin, examples, gain
"""
