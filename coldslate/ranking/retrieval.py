"""Two-stage recommendation: a learned index retrieves candidates, and the ranker scores only those.

The index stores an 8-byte code for each item's vector from :mod:`.distillation`. Items are sorted
by cell, numbered by *slot* and grouped into fixed-size *blocks* (``shelves``). A query scans the
blocks of the best-matching cells and keeps the items with the highest estimated scores. The number
of blocks to scan is calibrated on held-out users, for whom the ranker scores every item.
"""

import json
import logging
import math
import pickle
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, concat, expr, lit
from pyspark.sql.types import StructType

from coldslate.defaults import NUM_RECOMMENDATIONS, SEED
from coldslate.functions.batches import (
    flatten,
    from_matrix,
    positions_in_list,
    to_lists,
    to_matrix,
)
from coldslate.operators.joins import estimate_row_bytes
from coldslate.operators.lookup import Lookup, VectorSlice, add_with_vectors
from coldslate.operators.ordering import number_rows
from coldslate.operators.sampling import draw_rows
from coldslate.operators.sequences import collect_ordered
from coldslate.ranking.distillation import Towers, fit_towers, item_responses
from coldslate.ranking.model import Ranker
from coldslate.ranking.quantiser import SUBSPACES, Quantiser
from coldslate.ranking.recommend import best_offers, recommend
from coldslate.ranking.scoring import user_columns, with_profiles
from coldslate.ranking.settings import SHOWN
from coldslate.runtime import (
    run_concurrently,
    write_scratch_table,
    repartition_across_cores,
)
from coldslate.sources.files import HadoopFiles

log = logging.getLogger(__name__)

ITEMS_PER_BLOCK = 64
MAX_CELLS = 4096

INDEXED_ITEMS = "slot bigint, item_id string, code bigint"
ARRAYS = "name string, shape array<bigint>, values array<double>"


@dataclass(frozen=True)
class IndexSettings:
    """Index dimensions and maximum sample sizes for fitting.

    ``recall`` is the target fraction of held-out users' top ``k`` items covered by scanned blocks.
    """

    k: int = NUM_RECOMMENDATIONS
    shortlist: int = 50
    recall: float = 0.995
    width: int = 32
    probe_users: int = 96
    audited_users: int = 96
    teaching_users: int = 2048
    sampled_items: int = 65_536
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.width < 1 or self.width % SUBSPACES:
            raise ValueError(f"width must be a positive multiple of {SUBSPACES}")
        if not 0 < self.k <= self.shortlist:
            raise ValueError(
                "k must be positive and at most the length of the shortlist"
            )


@dataclass(frozen=True)
class _CoarseIndex:
    """The bounded-size part of an index. Cell ``i`` spans slots ``cell_starts[i]:cell_starts[i + 1]``."""

    towers: Towers
    quantiser: Quantiser
    cell_starts: np.ndarray

    def queries(self, profiles: pa.Array) -> np.ndarray:
        return self.towers.of_users(to_matrix(profiles, len(self.towers.profile_mean)))

    def shelves(self, query: np.ndarray, num_blocks: int) -> np.ndarray:
        """Return the first ``num_blocks`` distinct blocks, ordering cells by descending inner product."""
        cells = np.argsort(-(self.quantiser.centres @ query), kind="stable")
        cells = cells[np.diff(self.cell_starts)[cells] > 0]
        starts = self.cell_starts[cells]
        ends = self.cell_starts[cells + 1]
        num_cells = (
            np.searchsorted(np.cumsum(ends - starts), num_blocks * ITEMS_PER_BLOCK) + 1
        )
        first_blocks = starts[:num_cells] // ITEMS_PER_BLOCK
        last_blocks = (ends[:num_cells] - 1) // ITEMS_PER_BLOCK
        cell_indices = np.repeat(
            np.arange(len(first_blocks)),
            np.minimum(last_blocks - first_blocks + 1, num_blocks),
        )
        blocks = first_blocks[cell_indices] + positions_in_list(cell_indices)
        return blocks[np.sort(np.unique(blocks, return_index=True)[1])][:num_blocks]


@dataclass(frozen=True)
class RetrievalIndex:
    """Encoded ``items``, the number of blocks scanned per user (``visits``) and held-out recall.

    Users must have a ``user_id`` and the ranker's input columns. An empty index has no router.
    """

    items: DataFrame
    router: _CoarseIndex | None
    settings: IndexSettings
    visits: int = 0
    audited_recall: float | None = None

    @classmethod
    def fit(
        cls,
        ranker: Ranker,
        users: DataFrame,
        items: DataFrame,
        settings: IndexSettings = IndexSettings(),
    ) -> "RetrievalIndex":
        """Fit on sampled users and items, index every item, and calibrate on held-out users."""
        seed = settings.seed
        holdout_size = settings.audited_users
        sampled = draw_rows(
            users, "user_id", settings.teaching_users + holdout_size, seed
        )
        sampled = _with_profiles(sampled, ranker)
        holdout = draw_rows(
            sampled, "user_id", min(holdout_size, sampled.count() // 2), seed
        )
        holdout = write_scratch_table(holdout, "audited")
        index, ground_truth = run_concurrently(
            users.sparkSession,
            lambda: cls._learn(
                ranker, sampled.join(holdout, "user_id", "anti"), items, settings
            ),
            lambda: write_scratch_table(
                recommend(holdout, items, [ranker], settings.k), "truth"
            ),
        )
        return index._audited(ranker, holdout, ground_truth) if index.router else index

    @property
    def item_count(self) -> int:
        return int(self.router.cell_starts[-1]) if self.router else 0

    def recommend(self, users: DataFrame, ranker: Ranker) -> DataFrame:
        """Return ``user_id, rank, item_id``, the exact ``score`` and the ``shortlisted`` count.

        The ranker scores only the shortlisted user-item pairs.
        """
        candidates = self._shortlists(users, ranker)
        top_k = best_offers(candidates, [ranker], self.settings.k).drop("model")
        return top_k.withColumn(
            "shortlisted", lit(min(self.settings.shortlist, self.item_count))
        )

    def write(self, folder: str) -> None:
        spark, arrays = self.items.sparkSession, {}
        if router := self.router:
            arrays = (
                vars(router.towers)
                | vars(router.quantiser)
                | {"starts": router.cell_starts}
            )
        rows = [
            (name, x.shape, x.astype(float).ravel().tolist())
            for name, x in arrays.items()
        ]
        spark.createDataFrame(rows, ARRAYS).coalesce(1).write.parquet(
            f"{folder}/arrays"
        )
        self.items.write.parquet(f"{folder}/items")
        metadata = [asdict(self.settings), self.visits, self.audited_recall]
        HadoopFiles(spark, folder).write_text(
            f"{folder}/index.json", json.dumps(metadata)
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RetrievalIndex":
        rows = spark.read.schema(ARRAYS).parquet(f"{folder}/arrays").collect()
        arrays = {name: np.reshape(values, shape) for name, shape, values in rows}
        router = None
        if arrays:
            models = (
                model_cls(*(arrays[x.name] for x in fields(model_cls)))
                for model_cls in (Towers, Quantiser)
            )
            router = _CoarseIndex(*models, arrays["starts"].astype(np.int64))
        settings, *calibration = json.loads(
            HadoopFiles(spark, folder).read_text(f"{folder}/index.json")
        )
        items = spark.read.schema(INDEXED_ITEMS).parquet(f"{folder}/items")
        return cls(items, router, IndexSettings(**settings), *calibration)

    @classmethod
    def _learn(
        cls, ranker: Ranker, users: DataFrame, items: DataFrame, settings: IndexSettings
    ) -> "RetrievalIndex":
        seed = settings.seed
        width = sum(feature.width for feature in ranker.settings.user_features) or 1
        probes = (
            draw_rows(users, "user_id", settings.probe_users, seed)
            .select("profile")
            .toArrow()
        )
        probes = (
            to_matrix(probes["profile"], width) if len(probes) else np.zeros((1, width))
        )
        responses = write_scratch_table(
            item_responses(items, ranker, probes), "responses"
        )
        sample = draw_rows(responses, "item_id", settings.sampled_items, seed).toArrow()
        if not len(sample):
            return cls(
                items.sparkSession.createDataFrame([], INDEXED_ITEMS), None, settings
            )

        towers = fit_towers(ranker, users, probes, sample, settings.width, seed)
        num_probes = len(probes)
        vectors = towers.of_items(to_matrix(sample["responses"], num_probes))
        quantiser = Quantiser.fit(
            vectors, min(math.isqrt(responses.count()), MAX_CELLS)
        )

        @arrow_udf("array<bigint>")
        def encode(response_batch: pa.Array) -> pa.Array:
            cells_and_codes = quantiser.encode(
                towers.of_items(to_matrix(response_batch, num_probes))
            )
            return from_matrix(np.column_stack(cells_and_codes))

        encoded = responses.select("item_id", encode("responses").alias("coded"))
        encoded = encoded.selectExpr("item_id", "coded[0] AS cell", "coded[1] AS code")
        slots = number_rows(
            write_scratch_table(encoded, "codes"), [], ["cell", "item_id"]
        )
        slots = write_scratch_table(slots.withColumnRenamed("row_no", "slot"), "slots")
        cell_sizes = slots.groupBy("cell").count().toArrow()
        cell_sizes = np.bincount(*cell_sizes.columns, minlength=len(quantiser.centres))
        router = _CoarseIndex(
            towers, quantiser, np.cumsum([0, *cell_sizes]).astype(np.int64)
        )
        return cls(slots.select("slot", "item_id", "code"), router, settings)

    def _audited(
        self, ranker: Ranker, users: DataFrame, ground_truth: DataFrame
    ) -> "RetrievalIndex":
        """Tune the number of scanned blocks to the recall target, then measure end-to-end recall."""
        targets = self.items.join(broadcast(ground_truth), "item_id").groupBy("user_id")
        targets = targets.agg(
            expr(f"collect_list(slot DIV {ITEMS_PER_BLOCK}) AS shelves")
        )
        targets = targets.join(users, "user_id").select("profile", "shelves").toArrow()
        cases = list(
            zip(self.router.queries(targets["profile"]), targets["shelves"].to_pylist())
        )

        def compute_block_recall(num_blocks: int) -> float:
            hits = [
                np.isin(expected, self.router.shelves(query, num_blocks))
                for query, expected in cases
            ]
            return np.mean(hits) if hits else 0.0

        # Scan one extra block because the last block may be nearly empty.
        total_blocks = math.ceil(self.item_count / ITEMS_PER_BLOCK)
        num_blocks = math.ceil(self.settings.shortlist / ITEMS_PER_BLOCK) + 1
        while (
            num_blocks < total_blocks
            and compute_block_recall(num_blocks) < self.settings.recall
        ):
            num_blocks = math.ceil(num_blocks * 1.25)
        index = replace(self, visits=min(num_blocks, total_blocks))

        thresholds = ground_truth.groupBy("user_id").agg(F.min("score").alias("bar"))
        retrieved = index.recommend(users, ranker).join(thresholds, "user_id")
        recall = retrieved.selectExpr("avg(double(score >= bar))").first()[0]
        log.info(
            "%d of %d shelves give a recall of %s", index.visits, total_blocks, recall
        )
        return replace(index, audited_recall=recall)

    def _shortlists(self, users: DataFrame, ranker: Ranker) -> DataFrame:
        """Return each user's features and the top ``item_ids`` in their blocks by estimated score.

        Candidates stay in an array on the user's row, so no pairs are joined, shuffled or regrouped.
        The blocks are broadcast if they are small. Otherwise each group of users receives the blocks
        it needs, so a popular block does not become a hot key. Item ids are looked up the same way.
        """
        users = users.select("user_id", *user_columns([ranker])).dropna(
            subset="user_id"
        )
        if not self.router:
            return users.withColumn(SHOWN, array().cast("array<string>")).limit(0)
        # cloudpickle serialises the router's classes by value, as they are not installed on executors.
        router = users.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(self.router)
        )
        num_blocks = self.visits
        item_count = self.item_count
        num_candidates = min(self.settings.shortlist, item_count)

        @arrow_udf("array<bigint>")
        def select_blocks(profiles: pa.Array) -> pa.Array:
            local_router = pickle.loads(router.value)
            blocks = [
                local_router.shelves(query, num_blocks)
                for query in local_router.queries(profiles)
            ]
            return from_matrix(np.array(blocks, np.int64).reshape(-1, num_blocks))

        def scan_blocks(
            batch: pa.Table, vectors: Mapping[str, VectorSlice]
        ) -> pa.Table:
            local_router = pickle.loads(router.value)
            block_codes = vectors["shelves"]
            top_slots = []
            blocks = np.sort(to_matrix(batch["shelves"], num_blocks))
            rows = block_codes.locate(pa.array(blocks.ravel())).reshape(blocks.shape)
            for query, user_blocks, row_indices in zip(
                local_router.queries(batch["profile"]), blocks, rows
            ):
                slots = (
                    user_blocks[:, None] * ITEMS_PER_BLOCK + np.arange(ITEMS_PER_BLOCK)
                ).ravel()
                slots, codes = (
                    slots[slots < item_count],
                    block_codes.matrix[row_indices].ravel()[slots < item_count],
                )
                order = np.argsort(
                    -local_router.quantiser.estimate(query, codes), kind="stable"
                )
                top_slots.append(slots[order[:num_candidates]])
            return pa.table(
                {
                    "slots": from_matrix(
                        np.array(top_slots, np.int64).reshape(-1, num_candidates)
                    )
                }
            )

        def resolve_item_ids(
            batch: pa.Table, vectors: Mapping[str, VectorSlice]
        ) -> pa.Table:
            (slots, _), ids = flatten(batch["slots"]), vectors["ids"]
            item_ids = pa.array(ids.matrix[ids.locate(slots), 0], pa.string())
            return pa.table(
                {SHOWN: to_lists(item_ids, np.full(len(batch), num_candidates))}
            )

        codes = collect_ordered("code", order=["slot"])
        padding = expr(f"array_repeat(0L, {ITEMS_PER_BLOCK})")
        padded_codes = F.slice(concat(codes, padding), 1, ITEMS_PER_BLOCK)
        items_by_block = self.items.groupBy(
            expr(f"slot DIV {ITEMS_PER_BLOCK} AS token")
        )
        lookup = Lookup(
            items_by_block.agg(padded_codes.alias("vector")),
            ITEMS_PER_BLOCK,
            col("shelves"),
        )
        user_profiles = with_profiles(
            repartition_across_cores(users, "user_id"), ranker
        )
        routed = user_profiles.withColumn("shelves", select_blocks("profile"))
        schema = StructType.fromDDL("slots array<bigint>")
        candidates = add_with_vectors(
            routed, {"shelves": lookup}, scan_blocks, schema, ["profile", "shelves"]
        )

        ids = self.items.selectExpr("slot AS token", "array(item_id) AS vector")
        lookups = {
            "ids": Lookup(
                ids, 1, col("slots"), ids.agg(F.sum(estimate_row_bytes())).first()[0]
            )
        }
        schema = StructType.fromDDL(f"{SHOWN} array<string>")
        return add_with_vectors(
            write_scratch_table(candidates, "slots"),
            lookups,
            resolve_item_ids,
            schema,
            ["slots"],
        )


def _with_profiles(users: DataFrame, ranker: Ranker) -> DataFrame:
    features = users.select("user_id", *user_columns([ranker]))
    return write_scratch_table(with_profiles(features, ranker), "profiles")
