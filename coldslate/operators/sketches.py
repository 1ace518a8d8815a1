"""Approximate statistics from fixed-size, mergeable sketches, for monitoring very large logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_union_agg,
    when,
)

from coldslate.defaults import SPLITS
from coldslate.operators.binning import PERCENTS
from coldslate.operators.slates import explode_history, explode_item_ids

# Per-task sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256


def approx_history_quantiles(
    df: DataFrame, percents: Sequence[int] = PERCENTS, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate history size quantiles to within ``rank_error``. The 100th percentile is exact."""
    probabilities = [percent / 100 for percent in percents]
    summary = df.agg(
        percentile_approx("history_size", probabilities, int(1 / rank_error)).alias(
            "sizes"
        ),
        F.max("history_size").alias("largest"),
    )
    exploded = summary.select(
        "*", posexplode(lit(list(percents))).alias("i", "percent")
    )
    return exploded.selectExpr(
        "percent", "IF(percent = 100, largest, sizes[i]) AS history_size"
    )


def approx_item_overlap(raw_slates: DataFrame, precision: int = 14) -> DataFrame:
    """Return an ``estimate`` of distinct items in ``train``, ``test``, ``either`` and ``both``.

    Theta sketches with ``2**precision`` entries have a relative error of about
    ``2**(-precision / 2)``. Duplicate slates do not affect them, so only sketches are shuffled.
    """
    item_ids = {split: when(col("split") == split, col("item_id")) for split in SPLITS}
    partial = _group_by_partition(explode_item_ids(raw_slates)).agg(
        *[theta_sketch_agg(item_ids[split], precision).alias(split) for split in SPLITS]
    )
    sketches = partial.agg(
        *[theta_union_agg(split, precision).alias(split) for split in SPLITS]
    )
    estimates = sketches.selectExpr(
        "theta_sketch_estimate(train) AS in_train",
        "theta_sketch_estimate(test) AS in_test",
        f"theta_sketch_estimate(theta_union(train, test, {precision:d})) AS in_either",
        "theta_sketch_estimate(theta_intersection(train, test)) AS in_both",
    )
    return estimates.selectExpr("""stack(4,
            'train', in_train,
            'test', in_test,
            'either', greatest(in_either, in_train, in_test),
            'both', least(in_both, in_train, in_test)
        ) AS (measure, estimate)""")


def approx_popular_items(raw_slates: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all items with at least ``min_share`` of raw history tokens, and none below half that.

    A frequent-items sketch with ``n`` counters has an error of at most ``3.5 / n`` of the total,
    which here is below ``min_share / 4``. A threshold of ``0.75 * min_share`` therefore satisfies
    both bounds.
    """
    max_items = int(2 / min_share)
    num_counters = int(16 / min_share)
    partial = _group_by_partition(explode_history(raw_slates)).agg(
        expr(f"approx_top_k_accumulate(item_id, {num_counters}) AS sketch"),
        count("*").alias("n"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
    # Group by a constant so that an empty log, which has no sketches to combine, yields no rows.
    grouped = partial.groupBy(lit("all"))
    summary = grouped.agg(expr(f"{top_k_expr} AS top"), F.sum("n").alias("total"))
    top_items = summary.selectExpr("inline(top) AS (item_id, occurrences)", "total")
    return top_items.filter(col("occurrences") >= col("total") * 0.75 * min_share).drop(
        "total"
    )


def _group_by_partition(df: DataFrame) -> GroupedData:
    return df.withColumn("group", spark_partition_id() % MERGE_GROUPS).groupBy("group")
