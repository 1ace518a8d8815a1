"""Binary classification metrics for a ``score`` column and a ``click`` label.

Rows with a null score are excluded from all metrics, but their group still appears in the output.
A *skip* is a negative example: an item that was shown but not clicked.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, struct

from coldslate.operators.frames import label_combinations
from coldslate.operators.ordering import cut_into_ranges, sum_before, window_totals
from coldslate.runtime import checkpoint, write_scratch_table
from coldslate.schemas import SCORE_PREFIX

# A click is predicted if the score is strictly above this.
DECISION_THRESHOLD = 0.5

# Scores are clipped to [epsilon, 1 - epsilon] before taking logarithms.
CLIP_EPSILON = 1e-7

# Number of evenly spaced thresholds on the precision-recall curve.
PR_THRESHOLDS = 200

CONFUSION_COUNTS = ("tp", "fp", "tn", "fn")

# Aggregates computed per band, the score interval between two adjacent thresholds.
BAND_SUMS = (
    "clicks",
    "flagged_clicks",
    "click_loss",
    "skips",
    "flagged_skips",
    "skip_loss",
)

# Maximum number of histogram buckets split per refinement pass. These buckets are broadcast.
REFINED_BUCKETS = 1024

_CLIPPED_SCORE_SQL = (
    f"least(greatest(double(score), {CLIP_EPSILON}), 1 - {CLIP_EPSILON})"
)


def get_model_names(scored: DataFrame) -> list[str]:
    """Return the names of the models that have a score column."""
    columns = [name for name in scored.columns if name.startswith(SCORE_PREFIX)]
    if not columns:
        raise ValueError(f"no column starts with {SCORE_PREFIX!r}")
    return [name.removeprefix(SCORE_PREFIX) for name in columns]


def unpivot_scores(scored: DataFrame) -> DataFrame:
    """Unpivot the score columns into ``model`` and ``score``, so one scan covers all models."""
    scores = [
        col(f"`{SCORE_PREFIX}{model}`").alias(model)
        for model in get_model_names(scored)
    ]
    id_columns = [name for name in scored.columns if not name.startswith(SCORE_PREFIX)]
    return scored.unpivot(id_columns, scores, "model", "score")


def scores_by_model(scored: DataFrame) -> DataFrame:
    """Unpivot scores and add a null-score row per model, so empty input is still reported."""
    all_models = label_combinations(scored.sparkSession, model=get_model_names(scored))
    return unpivot_scores(scored).unionByName(all_models, allowMissingColumns=True)


def count_labels_by_score(
    rows: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count ``clicks`` and ``skips`` per group and distinct score, weighted by ``weight``."""
    return rows.groupBy(*by, "score").agg(
        expr(f"sum(IF(score IS NOT NULL AND click = 1, {weight}, 0)) AS clicks"),
        expr(f"sum(IF(score IS NOT NULL AND click = 0, {weight}, 0)) AS skips"),
    )


def roc_auc(rows: DataFrame, by: Sequence[str] = (), weight: str = "1") -> DataFrame:
    """Compute ``examples``, ``clicks`` and the exact ``auc`` (null unless both labels occur).

    AUC is the fraction of (click, skip) pairs in which the click scores higher, with ties counting
    half. These pairs (``wins``) are counted within each score range first and then across ranges
    from their totals, so that no task sorts a whole group.
    """
    range_keys = [*by, "range_no"]
    ranges = (
        cut_into_ranges(count_labels_by_score(rows, by, weight), by, ["score"])
        .withColumn("skips_below", sum_before("skips", range_keys, ["score"]))
        .groupBy(range_keys)
        .agg(
            expr("sum(clicks * (skips_below + skips / 2)) AS wins"),
            F.sum("clicks").alias("clicks"),
            F.sum("skips").alias("skips"),
        )
    )
    return _auc_over_ranges(ranges, by)


def approx_roc_auc(
    rows: DataFrame,
    by: Sequence[str] = (),
    relative_error: float = 0.002,
    steps: int = 512,
) -> DataFrame:
    """Approximate :func:`roc_auc` from a histogram with ``steps`` buckets per unit of log-odds.

    Pairs within a bucket are treated as ties, so the error is bounded by the pairs in buckets with
    more than one distinct score. While a group's bound exceeds ``relative_error``, another pass
    splits the buckets that contribute most to it into ``steps`` sub-buckets each.
    """
    bucket = f"IF(score IS NULL, NULL, floor({steps:d} * ln({_CLIPPED_SCORE_SQL} / (1 - {_CLIPPED_SCORE_SQL}))))"
    # A struct join key is null-safe in the grouping columns.
    keyed = rows.withColumn("bucket", struct(*by, expr(f"{bucket} AS bucket_no")))
    buckets = _build_histogram(keyed)
    while True:
        buckets = write_scratch_table(buckets, "histogram")
        ranges = buckets.select("*", "bucket.*", col("lowest").alias("range_no"))
        error = expr(
            "try_divide(sum(doubt), double(sum(clicks)) * sum(skips)) AS error"
        )
        estimates = _auc_over_ranges(ranges, by, error)
        unconverged = estimates.filter(
            col("error") > expr("auc - error") * relative_error
        )
        if unconverged.isEmpty():
            return estimates.drop("error")

        group = struct(lit(0), *by).alias("group")
        candidates = ranges.select("*", group).join(
            unconverged.select(group), "group", "semi"
        )
        to_split = candidates.filter("doubt > 0").orderBy(
            desc("doubt"), "bucket", "lowest"
        )
        to_split = checkpoint(
            to_split.limit(REFINED_BUCKETS).select("bucket", "lowest", "highest")
        )
        bucket_rows = keyed.join(broadcast(to_split), "bucket")
        bucket_rows = bucket_rows.filter("score BETWEEN lowest AND highest")
        parts = [
            f"width_bucket(score, lowest, highest, {steps:d})",
            "score = lowest",
            "lowest",
        ]
        unchanged = buckets.join(broadcast(to_split), ["bucket", "lowest"], "anti")
        buckets = unchanged.unionByName(
            _build_histogram(bucket_rows, *parts, "score = highest")
        )


def _build_histogram(keyed: DataFrame, *parts: str) -> DataFrame:
    """Aggregate score ranges and label counts per sub-bucket; ``doubt`` bounds ``wins`` error."""
    sub_bucket = struct(lit(0), *map(expr, parts)).alias("part")
    counts = keyed.groupBy("bucket", sub_bucket).agg(
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
        expr("count_if(score IS NOT NULL AND click = 1) AS clicks"),
        expr("count_if(score IS NOT NULL AND click = 0) AS skips"),
    )
    win_exprs = ("clicks / 2 * skips AS wins", "IF(lowest < highest, wins, 0) AS doubt")
    return counts.drop("part").selectExpr("*", *win_exprs)


def cross_entropy() -> Column:
    """Return the per-row cross-entropy loss, clipped to stay finite; null if the score is null."""
    return expr(
        f"IF(isnull(score), NULL, -ln(IF(click = 1, {_CLIPPED_SCORE_SQL}, 1 - {_CLIPPED_SCORE_SQL})))"
    )


def classification_metrics(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute log loss, PR AUC and confusion counts per group and ``weighting`` in one pass.

    With ``none`` every row has weight 1; with ``balanced`` both classes have equal total weight.
    Between thresholds of the precision-recall curve, true positives are interpolated linearly in
    the number of predicted positives (Davis and Goadrich, ICML 2006).
    """
    return compute_metrics_from_bands(_aggregate_threshold_bands(rows, by), by)


def compute_band_sums(scores: np.ndarray, clicks: np.ndarray) -> np.ndarray:
    """Compute ``BAND_SUMS`` for a task's in-memory scores, with one column per band."""
    bands = np.searchsorted(
        np.arange(1, PR_THRESHOLDS - 1) / (PR_THRESHOLDS - 1), scores
    )
    losses = -np.log(
        np.where(clicks, scores, 1 - scores).clip(CLIP_EPSILON, 1 - CLIP_EPSILON)
    )
    return np.array(
        [
            np.bincount(bands, (clicks == label) * weights, PR_THRESHOLDS - 1)
            for label in (1, 0)
            for weights in (1, scores > DECISION_THRESHOLD, losses)
        ]
    )


def compute_metrics_from_bands(bands: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`classification_metrics` from the ``BAND_SUMS`` of each group and ``band``."""
    balanced = "coalesce(try_divide(clicks_total + skips_total, 2 * {}_total), 0)"
    totals = window_totals(["clicks", "skips"], by, [desc("band")])
    weighted = bands.withColumns(totals).selectExpr(
        "*",
        f"stack(2, 'none', 1D, 1D, 'balanced', {balanced.format('clicks')},"
        f" {balanced.format('skips')}) AS (weighting, click_weight, skip_weight)",
    )
    pr_segments = weighted.selectExpr(
        "*",
        "clicks * click_weight AS hits",
        "hits + skips * skip_weight AS predicted",
        "clicks_before * click_weight AS hits_before",
        "hits_before + skips_before * skip_weight AS predicted_before",
        "try_divide(hits, predicted) AS slope",
        "coalesce(log1p(try_divide(predicted, predicted_before)), 0) AS growth",
        "slope * (hits + (hits_before - slope * predicted_before) * growth) AS area",
    )
    sums = pr_segments.groupBy(*by, "weighting").agg(
        expr("sum(clicks + skips) AS examples"),
        expr("sum(click_loss * click_weight + skip_loss * skip_weight) AS loss"),
        expr("coalesce(try_divide(sum(area), sum(hits)), 0) AS pr_auc"),
        expr("sum(flagged_clicks * click_weight) AS tp"),
        expr("sum(flagged_skips * skip_weight) AS fp"),
        expr("sum((skips - flagged_skips) * skip_weight) AS tn"),
        expr("sum((clicks - flagged_clicks) * click_weight) AS fn"),
    )
    return sums.selectExpr(
        *by,
        "weighting",
        "examples",
        "try_divide(loss, examples) AS log_loss",
        "pr_auc",
        *CONFUSION_COUNTS,
        "coalesce(try_divide(tp, tp + fp), 0) AS click_precision",
        "coalesce(try_divide(tp, tp + fn), 0) AS click_recall",
    )


def confusion_metrics(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts, precision and recall from :func:`classification_metrics`."""
    return classification_metrics(rows, by).drop("examples", "log_loss", "pr_auc")


def log_loss(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean cross-entropy from :func:`classification_metrics`."""
    return classification_metrics(rows, by).select(
        *by, "weighting", "examples", "log_loss"
    )


def pr_auc(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the area under the precision-recall curve from :func:`classification_metrics`."""
    return classification_metrics(rows, by).select(*by, "weighting", "pr_auc")


def _aggregate_threshold_bands(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``BAND_SUMS`` per group and threshold band.

    The outer thresholds lie just beyond 0 and 1, so every score is in a band.
    """
    n_bands = PR_THRESHOLDS - 1
    index = f"rint(double(score) * {n_bands})"
    band = expr(
        f"least(greatest({index} - int(score <= {index} / {n_bands}), 0), {n_bands - 1})"
    )
    agg_exprs = []
    for label, name in ((1, "click"), (0, "skip")):
        agg_exprs += [
            f"count_if(click = {label} AND score IS NOT NULL) AS {name}s",
            f"count_if(click = {label} AND score > {DECISION_THRESHOLD}) AS flagged_{name}s",
            f"coalesce(sum(IF(click = {label}, loss, 0)), 0) AS {name}_loss",
        ]
    banded = rows.withColumns({"band": band, "loss": cross_entropy()})
    return banded.groupBy(*by, "band").agg(*map(expr, agg_exprs))


def _auc_over_ranges(ranges: DataFrame, by: Sequence[str], *extra: Column) -> DataFrame:
    """Compute AUC from the ``wins`` within each range plus those over skips in lower ranges."""
    auc = "try_divide(sum(wins + double(clicks) * skips_below), double(sum(clicks)) * sum(skips))"
    return (
        ranges.withColumn("skips_below", sum_before("skips", by, ["range_no"]))
        .groupBy(*by)
        .agg(
            expr("sum(clicks + skips) AS examples"),
            F.sum("clicks").alias("clicks"),
            expr(f"{auc} AS auc"),
            *extra,
        )
    )
