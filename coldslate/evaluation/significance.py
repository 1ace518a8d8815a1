"""Statistical significance of the AUC difference between two models.

AUC is the mean *placement value* of the clicks: the fraction of skips that a click outscores. The
variance of the AUC gain follows from the difference in placement values (DeLong et al., 1988).
Rows from the same user are correlated, so they are summed before squaring (Obuchowski, 1997).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from coldslate.evaluation.scores import count_labels_by_score, unpivot_scores
from coldslate.operators.joins import join_totals
from coldslate.operators.ordering import running_totals
from coldslate.runtime import write_scratch_table
from coldslate.schemas import SCORE_PREFIX

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def compute_auc_gains(
    scored: DataFrame, baseline: str, by: Sequence[str] = (), unit: str = "user_id"
) -> DataFrame:
    """Compute each other model's AUC ``gain`` over ``baseline`` per group, with a 95% interval.

    Models are compared on the ``examples`` that both have scored. ``users`` counts the distinct
    values of ``unit``, which are assumed independent. The gain is null unless both labels occur;
    ``std_error``, ``gain_low`` and ``gain_high`` are also null for a single user. No task sorts a
    whole group, and skew from tied scores or very active users is handled.
    """
    paired = unpivot_scores(scored.withColumnRenamed(SCORE_PREFIX + baseline, "base"))
    # A struct join key is null-safe in the grouping columns.
    stacked = paired.dropna(subset=["score", "base"]).select(
        struct("model", *by).alias("group"),
        col(unit).alias("unit"),
        "click",
        expr("stack(2, 1, double(score), -1, double(base)) AS (sign, score)"),
    )
    counts = write_scratch_table(
        count_labels_by_score(stacked, ["group", "sign", "unit"]), "tallies"
    )
    deltas = write_scratch_table(_compute_placement_deltas(counts), "placements")
    gains = deltas.groupBy("group").agg(
        count("*").alias("users"),
        F.sum("clicks").alias("all_clicks"),
        F.sum("skips").alias("all_skips"),
        expr("try_divide(sum(click_gaps), sum(clicks)) AS gain"),
    )
    influence = "(click_gaps - gain * clicks) / all_clicks + (skip_gaps - gain * skips) / all_skips"
    totals = join_totals(
        deltas, write_scratch_table(gains, "gains"), ["group"], "users", "unit"
    )
    totals = totals.groupBy(gains.columns).agg(
        expr(f"sum(IF(isnull(gain), NULL, pow({influence}, 2))) AS squares")
    )
    return totals.selectExpr(
        "group.*",
        "all_clicks + all_skips AS examples",
        "users",
        "gain",
        "sqrt(try_divide(users, users - 1) * squares) AS std_error",
        f"gain - {CONFIDENCE_Z_SCORE}D * std_error AS gain_low",
        f"gain + {CONFIDENCE_Z_SCORE}D * std_error AS gain_high",
    )


def _compute_placement_deltas(counts: DataFrame) -> DataFrame:
    """Sum label counts and placement differences (model minus baseline) per group and unit."""
    keys = ["group", "sign"]
    label_columns = ["clicks", "skips"]
    score_counts = counts.groupBy(*keys, "score").agg(
        count("*").alias("units"), *[F.sum(name).alias(name) for name in label_columns]
    )
    placements = running_totals(
        score_counts, keys, ["score"], label_columns
    ).selectExpr(
        *keys,
        "score",
        "units",
        "try_divide(skips_before + skips / 2, skips_total) AS click_place",
        "1 - try_divide(clicks_before + clicks / 2, clicks_total) AS skip_place",
    )
    joined = join_totals(
        counts,
        write_scratch_table(placements, "curve"),
        [*keys, "score"],
        "units",
        "unit",
    )
    return joined.groupBy("group", "unit").agg(
        expr("sum(clicks) FILTER (WHERE sign = 1) AS clicks"),
        expr("sum(skips) FILTER (WHERE sign = 1) AS skips"),
        expr("sum(sign * clicks * click_place) AS click_gaps"),
        expr("sum(sign * skips * skip_place) AS skip_gaps"),
    )
