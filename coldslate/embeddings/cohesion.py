"""Measure how well item vectors cluster by label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode

from coldslate.functions.vectors import is_non_zero, unit


def compute_label_cohesion(items: DataFrame, label_col: str = "category") -> DataFrame:
    """Compute the mean within-label and cross-label pairwise cosine similarity for each label.

    No self-join is needed: the pairwise cosines between two sets sum to the dot product of their
    summed unit vectors. Items with a null label or a zero ``embedding`` are excluded.
    """
    valid_items = items.dropna(subset=label_col).filter(is_non_zero("embedding"))
    sums = (
        valid_items.select(
            label_col, posexplode(unit("embedding")).alias("element", "value")
        )
        .groupBy(label_col, "element")
        .agg(F.sum("value").alias("own"), count("*").alias("item_count"))
        .selectExpr(
            "*",
            "sum(own) OVER (PARTITION BY element) - own AS others",
            "sum(item_count) OVER (PARTITION BY element) - item_count AS other_count",
        )
    )
    dot_products = sums.groupBy(label_col, "item_count", "other_count").agg(
        expr("sum(own * own) AS within"), expr("sum(own * others) AS across")
    )
    return dot_products.selectExpr(
        label_col,
        "item_count",
        "try_divide(within - item_count, double(item_count) * (item_count - 1)) AS within_cosine",
        "try_divide(across, double(item_count) * other_count) AS across_cosine",
    )
