"""Bin rows by ``history_size`` to break down results from cold-start to warm users."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit

from coldslate.operators.frames import label_combinations
from coldslate.operators.ordering import sum_before

PERCENTS = (20, 40, 60, 80, 100)

EMPTY_HISTORY_BIN = 0


def history_quantiles(
    df: DataFrame, percents: Sequence[int] = PERCENTS, weight: str | None = None
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``history_size``; null for empty input.

    Only the size histogram is sorted, and its length is bounded by the longest history. Positions
    are integer hundredths, since floating-point error near a whole number could shift a bin edge
    off a size that many rows share. ``weight`` optionally names a column of frequency weights.
    """
    histogram = df.groupBy("history_size").agg(F.sum(weight or lit(1)).alias("amount"))
    cumulative = histogram.withColumn(
        "percent", explode(lit(list(percents)))
    ).withColumns(
        {
            "before": sum_before("amount", ["percent"], ["history_size"]),
            "place": expr("(sum(amount) OVER (PARTITION BY percent) - 1) * percent"),
        }
    )
    all_percents = label_combinations(df.sparkSession, percent=percents)
    return (
        cumulative.unionByName(all_percents, allowMissingColumns=True)
        .groupBy("percent")
        .agg(
            expr("max(IF(before <= place DIV 100, history_size, NULL)) AS low"),
            expr("max(IF(before <= place DIV 100 + 1, history_size, NULL)) AS high"),
            expr("max(place % 100) AS hundredths"),
        )
        .selectExpr(
            "int(percent)", "low + (high - low) * hundredths / 100 AS history_size"
        )
    )


@dataclass(frozen=True)
class HistoryBins:
    """Right-closed bins of history size. Bin 0 contains only empty histories."""

    edges: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        percents: Sequence[int] = PERCENTS,
        weight: str | None = None,
    ) -> "HistoryBins":
        """Fit bins with edges at 0 and the quantiles of ``df``, dropping duplicate edges."""
        quantiles = history_quantiles(df, percents, weight).collect()
        return cls(
            tuple(sorted({0.0, *(row.history_size or 0.0 for row in quantiles)}))
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``bin``: the number of edges below the row's ``history_size``."""
        indicators = [f"int(history_size > {edge!r}D)" for edge in self.edges]
        return df.withColumn("bin", expr(" + ".join(indicators)))

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the bounds ``bin_lo`` (null for bin 0) and ``bin_hi`` of the row's ``bin``."""
        edges = lit(list(self.edges))
        bin_index = col("bin")
        bounds = {"bin_lo": get(edges, bin_index - 1), "bin_hi": get(edges, bin_index)}
        return df.withColumns(bounds)
