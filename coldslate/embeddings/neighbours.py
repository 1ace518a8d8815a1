"""Approximate nearest neighbours by cosine similarity, using an inverted-file (IVF) index.

Items are clustered into about ``sqrt(n)`` cells, and each query probes its nearest cells. The probe
count is tuned by running an exact search for a sample of items and probing enough cells to reach
the target recall on that sample. The same method is used at every data size.

Each query is shuffled to every cell it probes, unless there are many cells and the items fit in a
:class:`.SharedTable`. In that case each query is shuffled once, and its task fetches the cells.
"""

import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from coldslate.defaults import SEED
from coldslate.functions.batches import (
    flatten,
    from_matrix,
    list_sizes,
    positions_in_list,
    to_matrix,
)
from coldslate.functions.hashing import random_bucket, random_share
from coldslate.functions.vectors import is_non_zero, unit
from coldslate.operators.centres import (
    MAX_CENTROIDS,
    nearest_centroids,
    with_nearest_centroids,
)
from coldslate.operators.frames import union_with_label
from coldslate.operators.ordering import top_k
from coldslate.operators.sampling import draw_rows
from coldslate.operators.shared_table import KEY_HASH, SharedTable, sharing_limit
from coldslate.operators.updates import sum_by_key
from coldslate.runtime import (
    checkpoint,
    scratch_folder,
    repartition_across_cores,
    task_count,
)
from coldslate.sources.files import HadoopFiles

log = logging.getLogger(__name__)

# Approximate number of queries, and of items, that a task compares at a time.
TILE_ROWS = 1024

# With at least MIN_BROADCAST_CELLS cells, tasks fetch the items FETCHED_TILES tiles at a time, and
# prune their candidate pairs to the top k whenever new pairs exceed MAX_BUFFERED_PAIRS.
MIN_BROADCAST_CELLS = 128
FETCHED_TILES = 64
MAX_BUFFERED_PAIRS = 500_000

RECALL_SAMPLE_QUERIES = 256
TRAINING_ITEMS_PER_CELL = 64
KMEANS_ITERATIONS = 3

# Round cosine similarities to this many decimals, so that identical vectors tie exactly.
DECIMALS = 12

PAIR_SCHEMA = "item_id string, neighbour_id string, cosine double, cell int"


@dataclass(frozen=True)
class NeighbourIndex:
    """An IVF index of ``items`` by ``cell``, with its ``probes`` per query and measured ``recall``.

    Items and queries have ``item_id`` and ``embedding`` columns. Zero vectors are ignored.
    """

    items: DataFrame
    centres: np.ndarray
    k: int
    probes: int
    recall: float

    @classmethod
    def fit(
        cls,
        items: DataFrame,
        k: int = 15,
        target_recall: float = 0.98,
        seed: int = SEED,
    ) -> "NeighbourIndex":
        # Ties are broken by lowest id, so only a vector's first k + 1 duplicates can be neighbours.
        items = top_k(
            _filter_non_zero_vectors(items), ["embedding"], ["item_id"], k + 1
        ).drop("rank")
        items = checkpoint(items)
        centroids = _fit_centroids(items, seed)
        items = _assign_cells(items, centroids, 1)

        probe_depths = _sample_probe_depths(items, centroids, k, seed)
        # Probe enough cells to find k other items, even if every empty cell is among them.
        min_probes = k + 1 + len(centroids) - items.select("cell").distinct().count()
        recall_probes = (
            int(np.quantile(probe_depths, target_recall, method="higher")) + 1
        )
        probes = min(max(min_probes, recall_probes), len(centroids))
        index = cls(items, centroids, k, probes, float((probe_depths < probes).mean()))
        log.info(
            "%d of %d cells give a recall of %.3f", probes, len(centroids), index.recall
        )
        return index

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``k`` rows per query: ``item_id, rank, neighbour_id, cosine, cell``.

        ``cell`` is the neighbour's cell. Self-matches are excluded, and queries are independent.
        """
        queries, (num_cells, width) = (
            _filter_non_zero_vectors(queries),
            self.centres.shape,
        )
        has_many_cells = num_cells >= MIN_BROADCAST_CELLS
        if has_many_cells and self.items.count() * (32 + 8 * width) <= sharing_limit(
            queries.sparkSession
        ):
            return _search_broadcast(
                _route_to_centroids(queries, self.centres, self.probes),
                self.items,
                self.k,
            )
        routed_queries = _assign_cells(queries, self.centres, self.probes)
        return _search_cells(routed_queries, self.items, self.k)

    def write(self, path: str) -> None:
        spark = self.items.sparkSession
        centroids = {
            "cell": np.arange(len(self.centres)),
            "embedding": from_matrix(self.centres),
        }
        spark.createDataFrame(pa.table(centroids)).write.parquet(f"{path}/centres")
        self.items.write.parquet(f"{path}/items")
        settings = {"k": self.k, "probes": self.probes, "recall": self.recall}
        HadoopFiles(spark, path).write_text(
            f"{path}/settings.json", json.dumps(settings)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        centroids = _to_embedding_matrix(
            spark.read.parquet(f"{path}/centres").toArrow().sort_by("cell")
        )
        settings = json.loads(
            HadoopFiles(spark, path).read_text(f"{path}/settings.json")
        )
        return cls(spark.read.parquet(f"{path}/items"), centroids, **settings)


def find_nearest_neighbours(
    items: DataFrame, k: int = 15, target_recall: float = 0.98, seed: int = SEED
) -> DataFrame:
    """Index the items and find each one's neighbours; ``audited_recall`` is the measured recall."""
    index = NeighbourIndex.fit(items, k, target_recall, seed)
    return index.search(items).withColumn("audited_recall", lit(index.recall))


def _filter_non_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("item_id", "embedding").filter(is_non_zero("embedding"))


def _fit_centroids(items: DataFrame, seed: int) -> np.ndarray:
    """Run spherical k-means. Among unit-length centroids, the nearest has the highest cosine."""
    item_count = items.count()
    if not item_count:
        return np.zeros((0, 0))
    num_cells = min(isqrt(item_count), MAX_CENTROIDS)
    is_sampled = (
        random_share(seed, "item_id") * item_count < num_cells * TRAINING_ITEMS_PER_CELL
    )
    sample = checkpoint(
        items.filter(is_sampled).withColumn("embedding", unit("embedding"))
    )
    centroids = _to_normalised_matrix(
        draw_rows(sample, "item_id", num_cells, seed).toArrow()
    )
    for _ in range(KMEANS_ITERATIONS):
        assignments = with_nearest_centroids(sample, "embedding", centroids)
        sums = sum_by_key(
            assignments.selectExpr("centres[0] AS cell", "embedding"), ["cell"]
        )
        # Round away floating-point noise caused by non-deterministic summation order.
        centroids = _to_normalised_matrix(sums.toArrow().sort_by("cell")).round(6)
    return centroids


def _route_to_centroids(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> DataFrame:
    return checkpoint(
        with_nearest_centroids(
            repartition_across_cores(vectors), "embedding", centroids, count
        )
    )


def _assign_cells(vectors: DataFrame, centroids: np.ndarray, count: int) -> DataFrame:
    if not len(centroids):
        return vectors.withColumn("cell", lit(0)).filter("false")
    assignments = _route_to_centroids(vectors, centroids, count)
    return assignments.select("item_id", "embedding", explode("centres").alias("cell"))


def _sample_probe_depths(
    items: DataFrame, centroids: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the zero-based probe rank of each true neighbour's cell, for a sample of queries."""
    sample_queries = draw_rows(
        items, "item_id", RECALL_SAMPLE_QUERIES, seed + 1
    ).toArrow()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_local_neighbours(
                sample_queries, pa.table(batch), k
            ).to_batches()

    ground_truth = _select_top_k_pairs(
        items.mapInArrow(search_partition, PAIR_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return np.zeros(1)
    probe_order = nearest_centroids(
        _to_embedding_matrix(sample_queries), centroids, len(centroids)
    )
    query_idx = np.asarray(
        pc.index_in(ground_truth["item_id"], sample_queries["item_id"])
    )
    return probe_order.argsort(axis=1)[query_idx, np.asarray(ground_truth["cell"])]


def _search_cells(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search each cell in tiles of bounded size, so that skewed cells are split across tasks."""
    combined = union_with_label({"query": queries, "item": items}, "role")
    part_counts = combined.groupBy("cell").agg(
        expr(f"int(ceil(count_if(role = 'query') / {TILE_ROWS})) AS query_parts"),
        expr(f"int(ceil(count_if(role = 'item') / {TILE_ROWS})) AS item_parts"),
    )
    # Safe to broadcast: one row per cell, so at most MAX_CENTROIDS rows.
    tiled = combined.join(
        broadcast(part_counts.filter("query_parts > 0 AND item_parts > 0")), "cell"
    )
    for role in ("query", "item"):
        count = col(f"{role}_parts")
        salt = array(random_bucket(count, 0, "item_id"))
        all_salts = sequence(lit(0), count - 1)
        part = explode(when(col("role") == role, salt).otherwise(all_salts))
        tiled = tiled.withColumn(f"{role}_part", part)

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = pc.equal(tile["role"], "query")
        return _find_local_neighbours(
            tile.filter(is_query), tile.filter(pc.invert(is_query)), k
        )

    tile_key = ("cell", "query_part", "item_part")
    pairs = (
        repartition_across_cores(tiled, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(search_tile, PAIR_SCHEMA)
    )
    return _select_top_k_pairs(pairs, k).select(
        "item_id", "rank", "neighbour_id", "cosine", "cell"
    )


def _search_broadcast(routed_queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search the cells listed in each query's ``centres``, fetching items from a shared table."""
    spark = items.sparkSession
    part_counts = items.groupBy("cell").agg(
        expr(f"int(ceil(count(*) / {TILE_ROWS})) AS parts")
    )
    tiled = items.join(broadcast(part_counts), "cell")
    tiled = tiled.withColumn("part", random_bucket(col("parts"), 0, "item_id"))
    shared_table = SharedTable.write(
        tiled, ["cell", "part"], scratch_folder(spark, "cells")
    )
    tiles = (
        tiled.selectExpr("cell", "array(xxhash64(cell, part)) AS hashes")
        .distinct()
        .toArrow()
    )

    def generate_candidates(queries: pa.Table) -> Iterator[pa.Table]:
        cells, query_idx = flatten(queries["centres"])
        query_idx = query_idx[np.argsort(cells, kind="stable")]
        cells = np.sort(cells)
        probed_tiles = tiles.filter(np.isin(tiles["cell"], cells))
        for tile_batch in probed_tiles.to_batches(FETCHED_TILES):
            fetched = shared_table.fetch(pa.table(tile_batch), ["hashes"])
            hashes = np.asarray(fetched[KEY_HASH])
            for tile in tile_batch.to_pylist():
                tile_items = fetched[_find_equal_range(tile["hashes"][0], hashes)]
                tile_query_idx = query_idx[_find_equal_range(tile["cell"], cells)]
                for start in range(0, len(tile_query_idx), TILE_ROWS):
                    yield _find_local_neighbours(
                        queries.take(tile_query_idx[start : start + TILE_ROWS]),
                        tile_items,
                        k,
                    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, num_new_pairs = [], 0
            for pairs in generate_candidates(pa.table(batch)):
                buffer.append(pairs)
                num_new_pairs += len(pairs)
                if num_new_pairs > MAX_BUFFERED_PAIRS:
                    buffer = [_prune_to_top_k(buffer, k)]
                    num_new_pairs = 0
            if buffer:
                yield from _prune_to_top_k(buffer, k).to_batches()

    # Queries with the same nearest cell probe similar cells, so co-locating them reduces fetches.
    nearest_cell = col("centres")[0]
    partitioned = routed_queries.repartitionByRange(
        task_count(spark), nearest_cell, "item_id"
    )
    pairs = partitioned.sortWithinPartitions(nearest_cell).mapInArrow(
        search_partition, PAIR_SCHEMA
    )
    return _select_top_k_pairs(pairs, k).select(
        "item_id", "rank", "neighbour_id", "cosine", "cell"
    )


def _find_equal_range(value: int, sorted_values: np.ndarray) -> slice:
    value = sorted_values.dtype.type(value)
    return slice(
        sorted_values.searchsorted(value), sorted_values.searchsorted(value, "right")
    )


def _prune_to_top_k(candidates: list[pa.Table], k: int) -> pa.Table:
    """Keep the top ``k`` pairs per query among a task's buffered candidates."""
    pairs = pa.concat_tables(candidates).combine_chunks()
    query_idx = pc.index_in(pairs["item_id"], pairs["item_id"].unique())
    sort_keys = [
        ("asker", "ascending"),
        ("cosine", "descending"),
        ("neighbour_id", "ascending"),
    ]
    ranked = pairs.append_column("asker", query_idx).sort_by(sort_keys)
    return ranked.filter(
        positions_in_list(np.asarray(ranked["asker"])) < k
    ).drop_columns("asker")


def _select_top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["item_id"], [desc("cosine"), "neighbour_id"], k)


def _find_local_neighbours(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest items, excluding itself; only these pairs are shuffled."""
    items = items.sort_by("item_id")
    query_idx = item_idx = np.empty(0, np.intp)
    cosines = np.empty((0, 0))
    if len(queries) and len(items):
        cosines = (
            _to_normalised_matrix(queries) @ _to_normalised_matrix(items).T
        ).round(DECIMALS)
        self_idx = np.asarray(
            pc.index_in(queries["item_id"], items["item_id"]).fill_null(-1)
        )
        cosines[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
        cutoff = np.partition(cosines, -min(k, len(items)), axis=1)[
            :, [-min(k, len(items))]
        ]
        above = cosines > cutoff
        tied = (cosines == cutoff) & np.isfinite(cutoff)
        remaining = k - above.sum(axis=1, keepdims=True)
        query_idx, item_idx = np.nonzero(
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)
        )
    return pa.table(
        {
            "item_id": queries["item_id"].take(query_idx),
            "neighbour_id": items["item_id"].take(item_idx),
            "cosine": cosines[query_idx, item_idx],
            "cell": items["cell"].take(item_idx),
        }
    )


def _to_embedding_matrix(vectors: pa.Table) -> np.ndarray:
    width = list_sizes(vectors["embedding"]).max(initial=0)
    return to_matrix(vectors["embedding"], width).astype(np.float64)


def _to_normalised_matrix(vectors: pa.Table) -> np.ndarray:
    matrix = _to_embedding_matrix(vectors)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
