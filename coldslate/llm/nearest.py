"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. A query traverses the
tree best-bin-first and is routed only to the leaves it visits. The visit count is calibrated: sample
queries are answered by brute force, and the count is increased until they reach the target recall.

The index is written once, sorted by leaf, and never shuffled again. Queries are broadcast in
*blocks* of bounded size, each of which scans only the leaves it visits. Each task keeps a running
top-k per query, so shuffle volume per query depends on the number of cores, not the index size.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, lit

from coldslate.llm.arrays import (
    columns,
    expand_ranges,
    rows_as_bytes,
    find_runs,
    to_bytes,
)
from coldslate.llm.frames import deduplicate_by_key
from coldslate.llm.kmeans_tree import KMeansTree
from coldslate.llm.vectors import (
    sample_vectors,
    is_finite_nonzero,
    to_padded_matrix,
    paired_dot_products,
    normalize_rows,
)
from coldslate.operators.ordering import number_rows, top_k
from coldslate.runtime import (
    scratch_folder,
    write_scratch_table,
    repartition_across_cores,
    task_count,
)

# Number of scores a task holds in memory at once.
SCORES_PER_BATCH = 2**20

# Cap on the total number of values in the sample, regardless of vector dimension.
MAX_SAMPLE_VALUES = 2**23

HIT_SCHEMA = "query_id long, vec_id long, score double, leaf int"
HIT_BYTES = 28


@dataclass(frozen=True)
class SearchCalibration:
    """The number of leaves visited per query, and the recall measured on the sample queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """All valid ``vectors`` with their ``leaf``, the tree, and the number of vectors per node."""

    vectors: DataFrame
    tree: Broadcast
    leaf_sizes: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        target_recall: float = 0.95,
        calibration_queries: int = 256,
        block_bytes: int = 32 * 2**20,
        seed: int = 42,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, breaking ties by smaller id.

        ``queries`` has ``vec_id`` and ``embedding``, validated as in :func:`build_index`. A query
        never matches its own id. The result has ``query_id``, a 1-based ``rank``, ``vec_id``, the
        exact inner product as ``score``, and the calibrated ``leaf_visits`` and ``measured_recall``.

        ``block_bytes`` limits the size of each broadcast block of queries, including their routes
        and hits. It does not affect the result.
        """
        dim = self.tree.value[0].shape[1]
        embedding = (
            F.slice("embedding", 1, dim).cast("array<double>").alias("embedding")
        )
        queries = write_scratch_table(
            _filter_valid_vectors(queries).select("vec_id", embedding), "queries"
        )
        num_queries = queries.count()
        sample = sample_vectors(
            queries, "vec_id", num_queries, calibration_queries, seed
        )
        calibration = self.calibrate(sample, k, target_recall)

        query_bytes = (
            8 * (dim + 1) + math.ceil(len(self.leaf_sizes) / 8) + HIT_BYTES * k
        )
        block_rows = max(1, block_bytes // query_bytes)
        blocks = _store_query_blocks(
            self._routes(queries, k, calibration.visits), block_rows
        )
        folder = scratch_folder(queries.sparkSession, "neighbours")
        for block_id in range(max(1, math.ceil(num_queries / block_rows))):
            block = _Block.of(
                blocks.filter(col("block") == block_id).toArrow(), self.tree.value[0]
            )
            self._answer(block, k, f"{folder}/block={block_id}")
        neighbours = queries.sparkSession.read.parquet(folder).drop("block")
        return neighbours.withColumns(
            {
                "leaf_visits": lit(calibration.visits),
                "measured_recall": lit(calibration.recall),
            }
        )

    def calibrate(
        self, sample: pa.Table, k: int, target_recall: float
    ) -> SearchCalibration:
        """Increase leaf visits until sample recall minus two standard errors meets the target."""
        if not 0 < target_recall <= 1:
            raise ValueError("target_recall must be above 0 and at most 1")
        tree = KMeansTree(*self.tree.value)
        ids = np.asarray(sample["vec_id"])
        points = to_padded_matrix(sample["embedding"], tree.centres.shape[1])
        scan = partial(_scan_brute_force, ids=ids, points=points, k=k)
        ground_truth = _select_top_k_hits(
            self.vectors.mapInArrow(scan, HIT_SCHEMA), k
        ).toArrow()
        query_ids, true_leaves = columns(ground_truth, "query_id", "leaf")

        # For each sample query, compute the leaf visits needed to reach each true neighbour.
        required_visits = []
        leaf_ranks = np.zeros(len(tree.centres), int)
        for query_id, point in zip(ids, points):
            visit_order = list(_iter_non_empty_leaves(tree, self.leaf_sizes, point))
            leaf_ranks[visit_order] = np.arange(1, len(visit_order) + 1)
            if len(leaves := true_leaves[query_ids == query_id]):
                required_visits.append(leaf_ranks[leaves])
        visits = 1
        while True:
            recalls = np.array(
                [(required <= visits).mean() for required in required_visits] or [1.0]
            )
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= target_recall
            ):
                return SearchCalibration(visits, float(recalls.mean()))
            visits = math.ceil(visits * 1.1)

    def _routes(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Add each query's ``first_leaf`` and ``route``, a bitmap with one bit per tree node."""
        tree, leaf_sizes = self.tree, self.leaf_sizes

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_tree = KMeansTree(*tree.value)
            for batch in filter(len, batches):
                first_leaves, routes = [], []
                for point in to_padded_matrix(
                    batch["embedding"], local_tree.centres.shape[1]
                ):
                    leaves = _choose_leaves(
                        local_tree, leaf_sizes, point, visits, k + 1
                    )
                    first_leaves.append(leaves[0] if len(leaves) else 0)
                    routes.append(
                        np.packbits(np.bincount(leaves, minlength=len(leaf_sizes)))
                    )
                routed = batch.append_column(
                    "first_leaf", pa.array(first_leaves, pa.int64())
                )
                yield routed.append_column("route", rows_as_bytes(np.array(routes)))

        schema = "vec_id long, embedding array<double>, first_leaf long, route binary"
        return write_scratch_table(
            repartition_across_cores(queries, "vec_id").mapInArrow(
                route_queries, schema
            ),
            "routes",
        )

    def _answer(self, block: "_Block", k: int, path: str) -> None:
        """Broadcast a query block, write its top-k neighbours, and destroy the broadcast."""
        spark = self.vectors.sparkSession
        candidates = self.vectors.filter(
            f"leaf IN ({', '.join(map(str, block.leaves())) or 'NULL'})"
        )
        broadcast_block = spark.sparkContext.broadcast(block)
        try:
            scan = partial(_scan_routed_leaves, shared=broadcast_block, k=k)
            hits = candidates.coalesce(task_count(spark)).mapInArrow(scan, HIT_SCHEMA)
            _select_top_k_hits(hits, k).select(
                "query_id", "rank", "vec_id", "score"
            ).write.parquet(path)
        finally:
            broadcast_block.destroy()


def build_index(
    vectors: DataFrame,
    sample_rows: int = 100_000,
    branching: int = 32,
    leaf_sample_rows: int = 24,
    seed: int = 42,
) -> TreeIndex:
    """Fit the tree on at most ``sample_rows`` vectors, and assign every vector to a leaf.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have no id are
    excluded. Rows are deduplicated by id. Shorter vectors are zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_vectors, dim = valid_vectors.agg(count("*"), F.max(F.size("embedding"))).first()
    dim = dim or 1
    sample_limit = min(sample_rows, MAX_SAMPLE_VALUES // dim)
    sample = sample_vectors(valid_vectors, "vec_id", num_vectors, sample_limit, seed)
    points = to_padded_matrix(sample["embedding"], dim)
    fitted_tree = KMeansTree.fit(points, branching, leaf_sample_rows, seed)
    tree = vectors.sparkSession.sparkContext.broadcast(astuple(fitted_tree))

    @arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            KMeansTree(*tree.value).leaves_of(to_padded_matrix(embeddings, dim))
        )

    # Include the id in the partition key so that a skewed leaf is split across several ranges.
    indexed = valid_vectors.withColumn(
        "leaf", assign_leaf("embedding")
    ).repartitionByRange("leaf", "vec_id")
    indexed = write_scratch_table(
        indexed.sortWithinPartitions("leaf", "vec_id"), "index"
    )
    leaves, counts = columns(indexed.groupBy("leaf").count().toArrow(), "leaf", "count")
    return TreeIndex(
        indexed,
        tree,
        np.bincount(leaves, counts, len(fitted_tree.centres)).astype(np.int64),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = deduplicate_by_key(vectors, "vec_id").select(
        col("vec_id").cast("long"), "embedding"
    )
    return rows.filter(col("vec_id").isNotNull() & is_finite_nonzero("embedding"))


def _select_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k(hits, ["query_id"], [desc("score"), "vec_id"], k)


def _store_query_blocks(routed_queries: DataFrame, block_rows: int) -> DataFrame:
    """Write the queries by ``block``, grouped by first leaf so that they share more leaves."""
    numbered = number_rows(routed_queries, [], ["first_leaf", "vec_id"])
    block_expr = f"row_no DIV {block_rows} AS block"
    blocks = numbered.selectExpr("vec_id", "embedding", "route", block_expr)
    return write_scratch_table(blocks, "query-blocks", "block")


def _iter_non_empty_leaves(
    tree: KMeansTree, leaf_sizes: np.ndarray, point: np.ndarray
) -> Iterator[int]:
    direction = normalize_rows(point[None])[0] if point.any() else point
    return filter(leaf_sizes.item, tree.best_bins_first(direction))


def _choose_leaves(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    point: np.ndarray,
    visits: int,
    min_vectors: int,
) -> np.ndarray:
    """Select a query's first ``visits`` leaves, adding more until they contain ``min_vectors``."""
    leaf_iter = _iter_non_empty_leaves(tree, leaf_sizes, point)
    leaves = list(itertools.islice(leaf_iter, visits))
    while (
        leaf_sizes[leaves].sum() < min_vectors
        and (leaf := next(leaf_iter, None)) is not None
    ):
        leaves.append(leaf)
    return np.array(leaves, np.int64)


@dataclass(frozen=True)
class _Block:
    """A block of queries. Each column of ``routes`` is one query's packed leaf bitmap."""

    ids: np.ndarray
    points: np.ndarray
    routes: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table, centres: np.ndarray) -> "_Block":
        num_nodes, dim = centres.shape
        routes = to_bytes(queries["route"].combine_chunks())[0].reshape(
            -1, math.ceil(num_nodes / 8)
        )
        points = to_padded_matrix(queries["embedding"], dim)
        return cls(np.asarray(queries["vec_id"]), points, routes.T.copy())

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(self.routes, axis=1)))

    def visitors(self, leaf: int) -> np.ndarray:
        return np.flatnonzero(self.routes[leaf // 8] & (128 >> leaf % 8))


class _TopKAccumulator:
    """Track the running top ``k`` vectors for each query.

    Matrix products are used only to select candidates, with a tolerance for rounding error. Their
    scores are then recomputed pairwise, so duplicate vectors tie exactly wherever they are stored.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self._ids, self._points, self._k = ids, points, k
        self._leading = np.full((len(ids), k), -np.inf)
        self._rounding = 1e-12 * np.abs(points).sum(axis=1)
        self._largest = 0.0
        self._hits, self._held = [], 0

    def show(self, batch: pa.RecordBatch, query_indices: np.ndarray) -> None:
        """Score a batch of vectors against the queries at ``query_indices``."""
        ids, leaves = columns(batch, "vec_id", "leaf")
        points = to_padded_matrix(batch["embedding"], self._points.shape[1])
        k = self._k
        self._largest = max(self._largest, np.abs(points).max())
        chunk_size = max(1, SCORES_PER_BATCH // len(batch))
        for rows in np.split(
            query_indices, range(chunk_size, len(query_indices), chunk_size)
        ):
            scores = self._points[rows] @ points.T
            not_self = self._ids[rows, None] != ids
            merged = np.hstack(
                [self._leading[rows], np.where(not_self, scores, -np.inf)]
            )
            self._leading[rows] = np.partition(merged, -k, axis=1)[:, -k:]
            thresholds = self._leading[rows, 0] - self._rounding[rows] * self._largest
            query_pos, vector_pos = np.nonzero(
                not_self & ~(scores < thresholds[:, None])
            )
            exact_scores = paired_dot_products(
                self._points, rows[query_pos], points, vector_pos
            )
            self._hits.append(
                [
                    self._ids[rows[query_pos]],
                    ids[vector_pos],
                    exact_scores,
                    leaves[vector_pos],
                ]
            )
            self._held += len(exact_scores)
            if self._held > SCORES_PER_BATCH:
                self._trim()

    def result(self) -> Iterator[pa.RecordBatch]:
        if self._hits:
            self._trim()
            yield pa.record_batch(
                self._hits[0], ["query_id", "vec_id", "score", "leaf"]
            )

    def _trim(self) -> None:
        query_ids, ids, scores, _ = hits = [
            np.concatenate(chunks) for chunks in zip(*self._hits)
        ]
        order = np.lexsort((ids, -scores, query_ids))
        order = order[expand_ranges(0, find_runs(query_ids[order])[1]) < self._k]
        self._hits, self._held = [[values[order] for values in hits]], 0


def _scan_brute_force(
    batches: Iterable[pa.RecordBatch], ids: np.ndarray, points: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    accumulator = _TopKAccumulator(ids, points, k)
    for batch in filter(len, batches):
        accumulator.show(batch, np.arange(len(ids)))
    return accumulator.result()


def _scan_routed_leaves(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    block = shared.value
    accumulator = _TopKAccumulator(block.ids, block.points, k)
    for batch in filter(len, batches):
        leaves = np.asarray(batch["leaf"])
        for start, size in zip(*find_runs(leaves)):
            accumulator.show(
                batch.slice(start, size), block.visitors(leaves.item(start))
            )
    return accumulator.result()
