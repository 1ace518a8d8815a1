"""Ranking and running totals that stay parallel when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from coldslate.runtime import checkpoint

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based ``rank``.

    For limits up to 1,000, Spark also applies the limit in each task before the shuffle, so a
    large group shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {k:d}")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order, 1).drop("rank")


def cut_into_ranges(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition by ``keys`` and ``order``, and add the partition id as ``range_no``.

    Callers can then process groups of any size by grouping on ``(*keys, range_no)`` and combining
    each group's partial results in ``range_no`` order.
    """
    return df.repartitionByRange(*keys, *order).withColumn(
        "range_no", spark_partition_id()
    )


def sum_before(column: str, keys: Sequence[str], order: Order) -> Column:
    """Sum ``column`` over the preceding rows of the group. Each group must fit in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def window_totals(
    columns: Sequence[str], keys: Sequence[str], order: Order
) -> dict[str, Column]:
    """Build the :func:`running_totals` columns with windows. Each group must fit in one task."""
    totals = {}
    for name in columns:
        totals[f"{name}_before"] = sum_before(name, keys, order)
        totals[f"{name}_total"] = F.sum(name).over(Window.partitionBy(*keys))
    return totals


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add each group's exclusive running sum ``<column>_before`` and total ``<column>_total``.

    Sums are computed within range partitions, then offset by the subtotals of preceding ranges.
    ``order`` must be unique within each group.
    """
    range_df = checkpoint(cut_into_ranges(df, keys, order))
    range_keys = [*keys, "range_no"]
    if range_df.rdd.getNumPartitions() == 1:
        # Spark put all rows in a single partition, so no offsets are needed.
        return range_df.withColumns(window_totals(columns, range_keys, order)).drop(
            "range_no"
        )

    # Wrap the join key in a struct so that null grouping values also match.
    join_key = struct(*range_keys).alias("piece")
    subtotals = range_df.groupBy(range_keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets = window_totals(columns, keys, ["range_no"])
    offsets = subtotals.select(
        join_key, *[total.alias(name) for name, total in offsets.items()]
    )
    running_sums = {
        f"{name}_before": col(f"{name}_before") + sum_before(name, ["piece"], order)
        for name in columns
    }
    joined = range_df.select("*", join_key).join(offsets, "piece")
    return joined.withColumns(running_sums).drop("piece", "range_no")


def number_rows(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add a consecutive, zero-based ``row_no`` within each group, and the group's ``row_count``."""
    with_counts = running_totals(df.withColumn("one", lit(1)), keys, order, ["one"])
    renames = {"one_before": "row_no", "one_total": "row_count"}
    return with_counts.drop("one").withColumnsRenamed(renames)
