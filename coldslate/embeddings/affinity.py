"""The fuzzy neighbourhood graph of UMAP (McInnes et al., 2018).

Each item's distances are offset by its nearest-neighbour distance and scaled by a local bandwidth,
so that dense and sparse regions get comparable edge weights. The two directions of each edge are
then combined by fuzzy union.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
)

from coldslate.defaults import SEED
from coldslate.embeddings.neighbours import NeighbourIndex
from coldslate.functions.batches import flatten
from coldslate.runtime import checkpoint

# Neighbourhood size, including the item itself.
NUM_NEIGHBOURS = 15

# Smaller distances indicate duplicate vectors and are treated as zero.
ZERO_DISTANCE_TOLERANCE = 1e-6

# Minimum bandwidth, as a fraction of the neighbourhood's mean distance.
MIN_BANDWIDTH_SCALE = 1e-3
BISECTION_STEPS = 64


def build_affinity_graph(
    items: DataFrame, size: int = NUM_NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Apply :func:`compute_neighbour_weights` to every item with a non-zero embedding.

    The result is empty if there are fewer than ``size`` such items.
    """
    items = checkpoint(items.select("item_id", "embedding"))
    graph = compute_neighbour_weights(
        NeighbourIndex.fit(items, size - 1, seed=seed).search(items)
    )
    return graph.filter(col("size") == size).drop("size")


def compute_neighbour_weights(neighbours: DataFrame) -> DataFrame:
    """Compute edge weights from a few ``item_id``, ``neighbour_id``, ``cosine`` rows per item.

    Rows get a ``rank`` by cosine ``distance``. ``weight`` decays exponentially beyond the
    ``nearest`` positive distance, using the smallest ``bandwidth`` at which an item's weights sum
    to log2 of its neighbourhood ``size``. ``affinity`` is the probability that the edge exists in
    at least one direction, so it is symmetric.
    """
    distance = when(1 - col("cosine") < ZERO_DISTANCE_TOLERANCE, 0.0).otherwise(
        1 - col("cosine")
    )
    edges = sort_array(collect_list(struct(distance.alias("distance"), "neighbour_id")))
    scales_udf = arrow_udf(_compute_local_scales, "nearest double, bandwidth double")
    neighbourhoods = neighbours.groupBy("item_id").agg(edges.alias("ties"))
    neighbourhoods = neighbourhoods.withColumn("scales", scales_udf("ties.distance"))
    weighted = neighbourhoods.select("*", posexplode("ties")).selectExpr(
        "item_id",
        "pos + 1 AS rank",
        "col.neighbour_id",
        "col.distance",
        "scales.*",
        "size(ties) + 1 AS size",
    )
    weight = expr(
        "coalesce(exp(-try_divide(greatest(distance - nearest, 0), bandwidth)), 1)"
    )
    weighted = checkpoint(weighted.withColumn("weight", weight))

    reverse_exprs = (
        "neighbour_id AS item_id",
        "item_id AS neighbour_id",
        "weight AS reverse",
    )
    joined = weighted.join(
        weighted.selectExpr(*reverse_exprs), ["item_id", "neighbour_id"], "left"
    )
    fuzzy_union = (
        "weight + coalesce(reverse, 0) - weight * coalesce(reverse, 0) AS affinity"
    )
    return joined.selectExpr(*weighted.columns, fuzzy_union)


def symmetrise_edges(graph: DataFrame) -> DataFrame:
    """Return ``item_id``, ``neighbour_id`` and ``affinity`` for every edge, once per direction."""
    stacked = "stack(2, item_id, neighbour_id, neighbour_id, item_id) AS (item_id, neighbour_id)"
    edges = graph.selectExpr(stacked, "affinity").groupBy("item_id", "neighbour_id")
    return edges.agg(F.max("affinity").alias("affinity"))


def _compute_local_scales(neighbourhoods: pa.Array) -> pa.Array:
    """Return each list's smallest positive distance and its bandwidth, found by bisection."""
    distances, row_ids = flatten(neighbourhoods)
    distances = np.asarray(distances)
    num_rows = len(neighbourhoods)
    nearest = np.full(num_rows, math.inf)
    np.minimum.at(nearest, row_ids[distances > 0], distances[distances > 0])
    nearest[np.isinf(nearest)] = 0
    shifted = (distances - nearest[row_ids]).clip(0)
    sizes = np.bincount(row_ids, None, num_rows) + 1

    def meets_target(bandwidths: np.ndarray) -> np.ndarray:
        weights = np.exp(-shifted / np.where(shifted > 0, bandwidths[row_ids], 1))
        return np.bincount(row_ids, weights, num_rows) >= np.log2(sizes)

    low = MIN_BANDWIDTH_SCALE * np.bincount(row_ids, distances, num_rows) / sizes
    # Cosine distances are at most 2, so a bandwidth of 4 always meets the target.
    high = np.where(meets_target(low), low, 4.0)
    for _ in range(BISECTION_STEPS):
        mid = np.sqrt(low * high)
        low, high = np.where(meets_target(mid), (low, mid), (mid, high))
    return pa.StructArray.from_arrays([nearest, high], ["nearest", "bandwidth"])
