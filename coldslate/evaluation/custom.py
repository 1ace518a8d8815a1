"""User-defined metrics.

Metrics defined over the score curve (:func:`score_metrics`) or over item exposure
(:func:`coldslate.evaluation.lists.list_metrics`) scale to groups of any size. Existing Python
functions can be used unchanged through :func:`compute_python_metric`, but only on small groups.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide

from coldslate.evaluation.scores import count_labels_by_score
from coldslate.operators.ordering import running_totals


class ScoreCurve(NamedTuple):
    """Input columns of a score metric: one row per distinct score in the group, highest first.

    The curve preserves all information in the group's labels and scores except row order.
    """

    score: Column
    clicks: Column
    skips: Column
    clicks_before: Column
    """Number of clicks with a strictly higher score."""
    skips_before: Column
    clicks_total: Column
    """Total number of clicks in the group."""
    skips_total: Column


ScoreMetric = Callable[[ScoreCurve], Column]


def average_precision(curve: ScoreCurve) -> Column:
    """Return the precision at each click's score threshold (inclusive), averaged over clicks."""
    true_positives = curve.clicks_before + curve.clicks
    precision = true_positives / (true_positives + curve.skips_before + curve.skips)
    return try_divide(F.sum(curve.clicks * precision), F.sum(curve.clicks))


def score_metrics(
    rows: DataFrame, by: Sequence[str] = (), **metrics: ScoreMetric
) -> DataFrame:
    """Compute ``examples`` and each named metric for every group with a non-null ``score``.

    A metric is any function from :class:`ScoreCurve` to an aggregate column.
    """
    label_counts = count_labels_by_score(rows.dropna(subset="score"), by)
    cumulative_counts = running_totals(
        label_counts, by, [desc("score")], ["clicks", "skips"]
    )
    curve = ScoreCurve(*map(col, ScoreCurve._fields))
    return cumulative_counts.groupBy(*by).agg(
        F.sum(curve.clicks + curve.skips).alias("examples"),
        *[metric(curve).alias(name) for name, metric in metrics.items()],
    )


def compute_python_metric(
    rows: DataFrame,
    by: Sequence[str],
    metric: Callable[..., float | None],
    input_cols: Sequence[str] = ("click", "score"),
    max_group_rows: int = 1_000_000,
) -> DataFrame:
    """Compute ``metric_value`` per group by calling ``metric`` with one list per input column.

    Pass ``input_cols=["item_ids"]`` for a metric over recommendation lists. Each group must fit in
    one process, so a ``ValueError`` is raised up front if any group exceeds ``max_group_rows``.
    """
    if not rows.groupBy(*by).count().filter(col("count") > max_group_rows).isEmpty():
        raise ValueError(
            f"a group has more than {max_group_rows} rows; use score_metrics or list_metrics"
        )
    keys = list(by)

    def evaluate_group(group: pa.Table) -> pa.Table:
        value = metric(*(group[name].to_pylist() for name in input_cols))
        return group.select(keys)[:1].append_column(
            "metric_value", pa.array([value], pa.float64())
        )

    schema = rows.select(*keys, lit(None).cast("double").alias("metric_value")).schema
    return (
        rows.select(*keys, *input_cols)
        .groupBy(*keys)
        .applyInArrow(evaluate_group, schema)
    )
