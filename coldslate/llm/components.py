"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from coldslate.operators.joins import join_totals, salted_join
from coldslate.runtime import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges must satisfy ``node > lower``. Roots have no output row. Each iteration links a node's
    lower neighbours to the smallest of them, then redirects every edge to the smallest neighbour of
    its lower endpoint (the small-star and large-star steps of Kiveris et al., 2014). This halves
    path lengths without increasing the edge count, and repeats until the graph is a star forest.
    """
    while True:
        edges = write_scratch_table(edges.select("node", "lower").distinct(), "edges")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("lower", "root")

        parents = edges.groupBy("node").agg(
            F.min("lower").alias("root"), count("*").alias("fan")
        )
        parents = write_scratch_table(parents, "parents")
        source_node = when(col("lower") == col("root"), col("node")).otherwise(
            col("lower")
        )
        small_star_edges = join_totals(edges, parents, ["node"], "fan", salt_by="lower")
        small_star_edges = write_scratch_table(
            small_star_edges.select(
                source_node.alias("node"), col("root").alias("lower")
            ),
            "hung",
        )
        parent_lookup = parents.select(col("node").alias("lower"), "root")
        edges = salted_join(
            small_star_edges, parent_lookup, ["lower"], "left", salt_by="node"
        )
        edges = edges.withColumn("lower", coalesce("root", "lower"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        (bool_or("is_upper") & (count("*") > 1)).alias("inner")
    )
    return degrees.filter(col("inner")).isEmpty()
