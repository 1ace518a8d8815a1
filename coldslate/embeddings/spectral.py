"""Spectral layout of a weighted graph, computed by power iteration over its edges (Koren, 2005).

The axes are the two leading non-constant eigenvectors of the random-walk matrix. Each iteration is
a join followed by an aggregation. Chebyshev acceleration greatly reduces the number of iterations
needed.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit

from coldslate.functions.hashing import random_bucket
from coldslate.operators.joins import join_totals, rows_per_salt
from coldslate.runtime import checkpoint

AXES = ("x", "y")

# Eigenvalues between -1 and this cutoff are damped.
DAMPING_CUTOFF = 0.8


def compute_spectral_layout(
    edges: DataFrame, initial_layout: DataFrame, passes: int = 2, steps: int = 4
) -> DataFrame:
    """Compute ``item_id``, ``x`` and ``y`` for each item that has an edge.

    ``initial_layout`` has the same columns. ``edges`` has ``item_id``, ``neighbour_id`` and
    ``affinity`` in both directions. After each pass of ``steps`` iterations, the axes are centred,
    decorrelated and scaled to unit variance, with items weighted by degree. Disconnected
    components keep their initial separation.
    """
    degrees = edges.groupBy(col("item_id").alias("neighbour_id")).agg(
        F.sum("affinity").alias("degree"),
        count("*").alias("ties"),
        ceil(count("*") / rows_per_salt(edges.sparkSession)).cast("int").alias("parts"),
    )
    degrees = checkpoint(degrees)
    # Salt the edges of high-degree nodes to avoid skew; coordinates are replicated to each salt.
    edges = join_totals(edges, degrees, ["neighbour_id"], "ties", salt_by="item_id")
    salt = random_bucket(col("parts"), 0, "item_id").alias("part")
    edges = checkpoint(edges.select("item_id", "neighbour_id", salt, "affinity"))

    nodes = degrees.selectExpr("neighbour_id AS item_id", "degree", "parts")
    points = nodes.join(initial_layout.select("item_id", *AXES), "item_id")
    for _ in range(passes):
        points = points.withColumns(
            {f"{axis}_before": lit(None).cast("double") for axis in AXES}
        )
        for _ in range(steps):
            points = _random_walk_step(points, edges)
        points = _standardise(checkpoint(points))
    return points.select("item_id", *AXES)


def _random_walk_step(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one iteration. Each node also messages itself, so the plan reads ``points`` only once."""
    messages = points.withColumnRenamed("item_id", "neighbour_id")
    messages = messages.withColumn("part", expr("explode(sequence(-1, parts - 1))"))
    joined = messages.join(edges.hint("merge"), ["neighbour_id", "part"], "left")
    state_aggs = [
        f"max(IF(part < 0, {name}, NULL)) AS {name}" for name in points.columns[1:]
    ]
    sum_aggs = [f"sum(affinity * {axis}) AS {axis}_pulled" for axis in AXES]
    grouped = joined.groupBy(coalesce("item_id", "neighbour_id").alias("item_id"))

    centre = (DAMPING_CUTOFF - 1) / 2
    radius = (DAMPING_CUTOFF + 1) / 2
    updates = {}
    for axis in AXES:
        propagated = (
            col(f"{axis}_pulled") / col("degree") - centre * col(axis)
        ) / radius
        updates[axis] = coalesce(2 * propagated - col(f"{axis}_before"), propagated)
        updates[f"{axis}_before"] = col(axis)
    return (
        grouped.agg(*map(expr, state_aggs + sum_aggs))
        .withColumns(updates)
        .select(points.columns)
    )


def _standardise(points: DataFrame) -> DataFrame:
    terms = ("x", "y", "x * x", "x * y", "y * y")
    means = points.selectExpr(
        *(f"sum(degree * {term}) / sum(degree)" for term in terms)
    ).first()
    mean_x, mean_y, xx, xy, yy = (mean or 0.0 for mean in means)
    covariance = np.array([[xx, xy], [xy, yy]]) - np.outer(
        [mean_x, mean_y], [mean_x, mean_y]
    )
    # Regularise the covariance so that a zero-variance axis does not blow up when scaled.
    covariance += np.eye(2) * (1e-9 * (xx + yy) or 1)
    (scale_x, _), (shear, scale_y) = np.linalg.inv(
        np.linalg.cholesky(covariance)
    ).tolist()
    x, y = col("x") - mean_x, col("y") - mean_y
    return points.withColumns({"x": scale_x * x, "y": shear * x + scale_y * y})
