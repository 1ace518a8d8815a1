"""A similarity self-join that generates pairs inside tasks, without storing them as rows or lists.

A :class:`SimilarityMeasure` defines the sketches, the sketch-based filter and the exact similarity.

1. Exact duplicates are reduced to a *representative*, the duplicate with the smallest id.
2. Representatives are hashed into one *bucket* per sketch band. Large buckets are split into
   parts, and each pair of parts forms a *tile* of bounded size.
3. Representatives that share buckets are assigned to *blocks* of bounded size. Each tile prunes its
   pairs using only the sketches, and emits the blocks that each item must be compared with.
4. An item's content is shuffled once per *block pair* (the ``meeting`` column), regardless of its
   number of candidates there. Each block pair regenerates its candidates and verifies them exactly.
5. Each block pair returns per-item link counts and a spanning forest, which are used to compute
   the connected components.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    signum,
    struct,
    substring,
    xxhash64,
)

from coldslate.functions.batches import splitmix64_mix
from coldslate.functions.hashing import random_share
from coldslate.llm.arrays import (
    HASH_BASE,
    columns,
    expand_ranges,
    modular_powers,
    iter_bounded_slices,
    find_runs,
    to_bytes,
    rebatch_by_group,
)
from coldslate.llm.components import connected_components
from coldslate.llm.frames import repartition_and_sort
from coldslate.operators.joins import join_totals
from coldslate.runtime import write_scratch_table

# Number of pairs a task prunes per batch, and the upper bound on a block's average content size.
PAIRS_PER_BATCH = 2**15
BLOCK_BYTES = 2 * 2**20

# Buckets needing more parts than this grow their parts by up to this factor, to limit replication.
PART_GROWTH = 8

# Approximate block size, in parts.
PARTS_PER_BLOCK = 4


class SimilarityMeasure(Protocol):
    """A similarity measure whose sketches begin with ``bands`` keys of ``band_bytes`` each."""

    threshold: float
    bands: int
    band_bytes: int

    def may_link(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return which row pairs of the sketch byte matrix need exact verification."""

    def similarity(
        self, content: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute the exact similarity of each pair of values."""


@dataclass(frozen=True)
class SimilarityJoin:
    """A prepared join. ``members`` maps each ``id`` to its ``representative`` and ``copies``."""

    members: DataFrame
    meetings: DataFrame
    measure: SimilarityMeasure

    def links(self) -> DataFrame:
        """Return all linked representative pairs, ``left_id < right_id``, with ``similarity``.

        The output is quadratic in the size of a near-duplicate group; :meth:`classes` avoids
        materialising the pairs.
        """
        schema = "left_id long, right_id long, similarity double"
        return self.meetings.mapInArrow(
            partial(_emit_links, measure=self.measure), schema
        )

    def classes(self) -> DataFrame:
        """Return one row per ``id`` with its connected component.

        ``n_links`` counts links to other items, including exact duplicates. ``class_id`` is the
        smallest id in the component, and ``kept`` flags the one item retained per component.
        """
        schema = "representative long, links long, lower long"
        link_stats = self.meetings.mapInArrow(
            partial(_aggregate_links, measure=self.measure), schema
        )
        link_stats = write_scratch_table(link_stats, "link-counts")
        forest = link_stats.withColumnRenamed("representative", "node").filter(
            "lower < node"
        )
        roots = connected_components(forest).withColumnRenamed("node", "representative")
        link_counts = link_stats.groupBy("representative").agg(
            F.sum("links").alias("links")
        )
        representative_stats = (
            self.members.filter("id = representative")
            .select("representative", "copies")
            .join(
                link_counts.join(roots, "representative", "left"),
                "representative",
                "left",
            )
        )
        representative_stats = write_scratch_table(representative_stats, "classes")
        members_with_id = self.members.filter("id IS NOT NULL").drop("copies")
        rows = join_totals(
            members_with_id,
            representative_stats,
            ["representative"],
            "copies",
            salt_by="id",
        )
        rows = rows.unionByName(
            self.members.filter("id IS NULL"), allowMissingColumns=True
        )
        class_id = coalesce("root", "representative")
        return rows.select(
            "id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            class_id.alias("class_id"),
            class_id.eqNullSafe(col("id")).alias("kept"),
        )


def similarity_join(
    items: DataFrame,
    contents: DataFrame,
    measure: SimilarityMeasure,
    part_rows: int = 256,
) -> SimilarityJoin:
    """Prepare a similarity self-join of ``items``.

    ``items`` has a unique ``id``, a ``sketch``, the content size in ``bytes``, a ``scope`` that
    links are restricted to, and a ``fingerprint`` shared by exact duplicates. Items with a null id
    or sketch are never linked. ``contents`` maps each id to its ``content``. ``part_rows`` is the
    size threshold for splitting a bucket, and does not affect the result.
    """
    items = write_scratch_table(items, "sketches")
    is_comparable = col("id").isNotNull() & col("sketch").isNotNull()
    representative_cols = [
        min_by(name, "id").alias(name) for name in ("sketch", "scope", "bytes")
    ]
    representatives = items.filter(is_comparable).groupBy("fingerprint")
    representatives = representatives.agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *representative_cols
    )
    representatives = write_scratch_table(representatives, "representatives")

    groups = representatives.select(
        "fingerprint", col("id").alias("representative"), "copies"
    )
    fingerprints = items.filter(is_comparable).select("id", "fingerprint")
    members = join_totals(fingerprints, groups, ["fingerprint"], "copies", salt_by="id")
    singletons = items.filter(~is_comparable).selectExpr(
        "id", "id AS representative", "1L AS copies"
    )
    members = write_scratch_table(
        members.drop("fingerprint").unionByName(singletons), "members"
    )

    colliding_items = _find_colliding_items(representatives, measure)
    tiles = _replicate_to_tiles(
        _assign_blocks(colliding_items, PARTS_PER_BLOCK * part_rows), part_rows
    )
    assignments = repartition_and_sort(tiles, "tile", "side", "id").mapInArrow(
        partial(_emit_block_assignments, measure=measure),
        "meeting long, side byte, id long",
    )
    candidates = assignments.distinct().join(
        colliding_items.select("id", "copies", "sketch"), "id"
    )
    block_pairs = repartition_and_sort(
        candidates.join(contents, "id"), "meeting", "side", "id"
    )
    return SimilarityJoin(members, block_pairs, measure)


def _find_colliding_items(
    representatives: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Find representatives that share ``buckets``; ``anchor`` is those buckets' smallest id."""
    width = measure.band_bytes
    bucket_keys = [
        xxhash64("scope", lit(band), substring("sketch", band * width + 1, width))
        for band in range(measure.bands)
    ]
    entries = representatives.select(
        "id", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("least")
    )
    buckets = write_scratch_table(buckets.filter("size > 1"), "buckets")
    colliding_items = join_totals(
        entries, buckets, ["bucket"], "size", salt_by="id"
    ).groupBy("id")
    colliding_items = colliding_items.agg(
        F.min("least").alias("anchor"),
        collect_list(struct("band", "bucket", "size")).alias("buckets"),
    )
    colliding_items = colliding_items.join(
        representatives.select("id", "copies", "sketch", "bytes"), "id"
    )
    return write_scratch_table(colliding_items, "crowded")


def _assign_blocks(colliding_items: DataFrame, block_rows: int) -> DataFrame:
    """Partition each anchor's items into blocks bounded in both rows and bytes."""
    row_bytes = greatest(
        lit(BLOCK_BYTES // block_rows), least("bytes", lit(BLOCK_BYTES))
    )
    num_blocks = ceil(F.sum(row_bytes) / BLOCK_BYTES).alias("blocks")
    anchors = colliding_items.groupBy("anchor").agg(
        num_blocks, F.count("*").alias("anchored")
    )
    anchors = write_scratch_table(anchors, "anchors")
    joined = join_totals(colliding_items, anchors, ["anchor"], "anchored", salt_by="id")
    return joined.withColumn("block", xxhash64("anchor", _part_index(col("blocks"))))


def _part_index(num_parts: Column) -> Column:
    """Hash the id to a part index. Blocks use ranges of the same hash, so a part spans only a few."""
    return floor(random_share(0, "id") * num_parts).cast("int")


def _replicate_to_tiles(colliding_items: DataFrame, part_rows: int) -> DataFrame:
    """Replicate each bucket entry to every tile that includes its part."""
    item_cols = ["id", "sketch", "block"]
    target_parts = col("size") / part_rows
    num_parts = ceil(
        greatest(least(target_parts, lit(PART_GROWTH)), target_parts / PART_GROWTH)
    )
    num_parts = num_parts.cast("int")
    replicated = colliding_items.select(*item_cols, inline("buckets")).withColumns(
        {
            "own": _part_index(num_parts),
            "other": explode(sequence(lit(0), num_parts - 1)),
        }
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    side = signum(col("own") - col("other")).cast("byte")
    return replicated.select(tile.alias("tile"), side.alias("side"), "band", *item_cols)


def _iter_pair_indices(groups: np.ndarray, sides: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row indices of all pairs within side 0 of a group, or between its sides -1 and 1."""
    starts, sizes = find_runs(groups)
    group_ends = np.repeat(starts + sizes, sizes)
    starts, sizes = find_runs(groups, sides)
    rows = np.arange(len(groups))
    right_starts = np.where(sides == 0, rows + 1, np.repeat(starts + sizes, sizes))
    counts = group_ends - right_starts
    for chunk in iter_bounded_slices(counts, PAIRS_PER_BATCH):
        yield np.stack(
            [
                np.repeat(rows[chunk], counts[chunk]),
                expand_ranges(right_starts[chunk], counts[chunk]),
            ]
        )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, group_col: str, measure: SimilarityMeasure
) -> Iterator[np.ndarray]:
    """Yield the pairs that share a band and pass the sketch filter, smaller id first.

    Within a tile, a pair is emitted only for its first matching band.
    """
    ids = np.asarray(batch["id"])
    sketches = to_bytes(batch["sketch"])[0].reshape(len(batch), -1)
    band_data = sketches[:, : measure.bands * measure.band_bytes]
    band_keys = band_data.reshape(len(batch), measure.bands, -1) @ modular_powers(
        HASH_BASE, measure.band_bytes
    )
    for pairs in _iter_pair_indices(*columns(batch, group_col, "side")):
        band_matches = band_keys[pairs[0]] == band_keys[pairs[1]]
        if group_col == "tile":
            pairs = pairs[
                :, band_matches.argmax(axis=1) == np.asarray(batch["band"])[pairs[0]]
            ]
        else:
            pairs = pairs[:, band_matches.any(axis=1)]
        pairs = np.where(ids[pairs[0]] < ids[pairs[1]], pairs, pairs[::-1])
        yield pairs[:, measure.may_link(sketches, *pairs)]


def _emit_block_assignments(
    batches: Iterable[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    """Emit one row per item and block in which that item has a candidate match."""
    for tiles in rebatch_by_group(batches, "tile"):
        _, first_rows, item_indices = np.unique(
            tiles["id"], return_index=True, return_inverse=True
        )
        blocks, block_indices = np.unique(
            splitmix64_mix(np.asarray(tiles["block"])), return_inverse=True
        )
        assignment_keys = [
            pa.array(
                (
                    first_rows[item_indices[pairs]] * len(blocks)
                    + block_indices[pairs[::-1]]
                ).ravel()
            ).unique()
            for pairs in _iter_candidate_pairs(tiles, "tile", measure)
        ]
        rows, other_block_indices = np.divmod(
            pa.chunked_array(assignment_keys).unique(), len(blocks)
        )
        block_pair_ids = (
            blocks[block_indices[rows]] + blocks[other_block_indices]
        ).view(np.int64)
        sides = np.sign(block_indices[rows] - other_block_indices).astype(np.int8)
        yield pa.record_batch(
            {"meeting": block_pair_ids, "side": sides, "id": tiles["id"].take(rows)}
        )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block pair's rows, with the row indices and similarities of its linked pairs."""
    for batch in rebatch_by_group(batches, "meeting"):
        starts, sizes = find_runs(np.asarray(batch["meeting"]))
        # Most block pairs have very few rows, so prune several at once.
        for chunk in iter_bounded_slices(sizes**2, PAIRS_PER_BATCH):
            chunk_rows = batch.slice(starts[chunk][0], sizes[chunk].sum())
            pairs = (
                np.hstack(list(_iter_candidate_pairs(chunk_rows, "meeting", measure)))
                + starts[chunk][0]
            )
            group_indices = np.searchsorted(starts, pairs[0], "right") - 1
            for offset, count in zip(*find_runs(group_indices)):
                start = starts[group_indices[offset]]
                size = sizes[group_indices[offset]]
                candidates = batch.slice(start, size)
                left, right = pairs[:, offset : offset + count] - start
                similarities = measure.similarity(candidates["content"], left, right)
                if (is_linked := similarities >= measure.threshold).any():
                    yield candidates, left[is_linked], right[is_linked], similarities[
                        is_linked
                    ]


def _emit_links(
    batches: Iterable[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    for candidates, left, right, similarities in _verify_candidates(batches, measure):
        ids = np.asarray(candidates["id"])
        yield pa.record_batch(
            {"left_id": ids[left], "right_id": ids[right], "similarity": similarities}
        )


def _aggregate_links(
    batches: Iterable[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    for candidates, left, right, _ in _verify_candidates(batches, measure):
        ids, copies = columns(candidates, "id", "copies")
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
        sorted_ids, ranks = np.unique(ids, return_inverse=True)
        root_ids = sorted_ids[
            _find_component_roots(len(ids), ranks[src], ranks[dst])[ranks]
        ]
        link_stats = pa.record_batch(
            {"representative": ids, "links": link_counts, "lower": root_ids}
        )
        yield link_stats.filter(link_counts > 0)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Edges must be given in both directions."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
