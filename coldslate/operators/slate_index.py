"""A persisted inverted index from item ids to the raw slates that reference them."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from coldslate.defaults import TARGET_CATEGORY
from coldslate.functions.hashing import random_bucket
from coldslate.functions.text import shown_id, extract_impression_tokens, tokens
from coldslate.operators.cold_start import SIDE_DATA_COLUMNS
from coldslate.operators.joins import join_table
from coldslate.operators.slates import deduplicate_slates
from coldslate.runtime import estimated_bytes
from coldslate.schemas import RAW_SLATES
from coldslate.sources.files import HadoopFiles

SLATE_KEY = ("split", "slate_id")

STORED_SLATES_SCHEMA = f"split string, {RAW_SLATES}, bucket int"
POSTINGS_SCHEMA = (
    "item_id string, split string, slate_id bigint, shown boolean, bucket int"
)

# Postings and slates are partitioned by a hash bucket of their key, with one bucket per roughly
# BUCKET_BYTES of log data. The count is capped because bucket ids are collected to the driver.
BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 4096

# Target bytes of log data per sort task. The resulting postings are about 35 times larger.
SORTED_BYTES = 4 * 2**20
MAX_SORT_TASKS = 100_000

# Every lookup opens all segments, so they are compacted into one when they exceed this count.
MAX_SEGMENTS = 16


def changed_items(
    catalogue: DataFrame, delivery: DataFrame, category: str = TARGET_CATEGORY
) -> DataFrame:
    """Return the delivered item ids that are new or whose category, subcategory or title changed.

    Only these items can affect a slate through its history. ``switched`` flags items that enter
    or leave the target category, which also affects slates that have them as impressions.
    """
    attributes = struct(*SIDE_DATA_COLUMNS.values())
    joined = delivery.select("item_id", attributes.alias("new"))
    joined = joined.join(
        catalogue.select("item_id", attributes.alias("old")), "item_id", "left"
    )
    was_target, is_target = (
        col(side)["category"].eqNullSafe(category) for side in ("old", "new")
    )
    return joined.filter("NOT old <=> new").select(
        "item_id", (was_target != is_target).alias("switched")
    )


@dataclass(frozen=True)
class SlateIndex:
    """A folder of deduplicated raw slates, with a posting per history or impression item id.

    Ids missing from the catalogue are indexed too, since a later delivery may add them. An
    extended index also covers the ``earlier`` segments, which are stored in sibling folders.
    """

    spark: SparkSession
    folder: str
    buckets: int
    earlier: Sequence[str] = ()

    @classmethod
    def build(
        cls, raw_slates: DataFrame, folder: str, buckets: int | None = None
    ) -> "SlateIndex":
        """Build an index in a new folder from raw slates that have a ``split`` column."""
        buckets = buckets or math.ceil(estimated_bytes(raw_slates) / BUCKET_BYTES)
        index = cls(raw_slates.sparkSession, folder, min(max(buckets, 1), MAX_BUCKETS))
        index._write_segment(raw_slates)
        return index

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "SlateIndex":
        layout = json.loads(
            HadoopFiles(spark, folder).read_text(f"{folder}/layout.json")
        )
        return cls(spark, folder, **layout)

    def mark_known(self, raw_slates: DataFrame) -> DataFrame:
        """Deduplicate raw slates and add a ``known`` flag for keys that are already indexed.

        Only stored keys within the input's id range are read, so none are if ids always increase.
        """
        min_id, max_id = raw_slates.agg(F.min("slate_id"), F.max("slate_id")).first()
        stored = self._table("slates", STORED_SLATES_SCHEMA)
        stored = stored.filter(col("slate_id").between(min_id, max_id))
        keys = stored.select(*SLATE_KEY, lit(True).alias("known"))
        return (
            deduplicate_slates(raw_slates)
            .join(keys, list(SLATE_KEY), "left")
            .fillna(False, "known")
        )

    def extend(self, new_slates: DataFrame, folder: str) -> "SlateIndex":
        """Write distinct, unindexed slates to a new sibling folder and return the extended index.

        Existing segments are reused until there are ``MAX_SEGMENTS``. The whole index is then
        rebuilt, with a bucket count sized for the full log.
        """
        earlier = [*self.earlier, self.folder.rpartition("/")[2]]
        if len(earlier) >= MAX_SEGMENTS:
            stored = self._table("slates", STORED_SLATES_SCHEMA).drop("bucket")
            return self.build(stored.unionByName(new_slates), folder)
        index = replace(self, folder=folder, earlier=earlier)
        index._write_segment(new_slates)
        return index

    def touched_by(self, item_changes: DataFrame) -> DataFrame:
        """Return the keys of slates that :func:`changed_items` can affect, reading only postings.

        ``revised_items`` counts the changed ids in a slate's history, and ``switched_items`` counts
        the switched ids in its impressions.
        """
        postings = self._buckets_for(
            item_changes, "item_id", self._table("postings", POSTINGS_SCHEMA)
        )
        matches = join_table(postings, item_changes, ["item_id"]).filter(
            "switched OR NOT shown"
        )
        return matches.groupBy(*SLATE_KEY).agg(
            expr("int(count_if(NOT shown)) AS revised_items"),
            expr("int(count_if(shown)) AS switched_items"),
        )

    def slates(self, keys: DataFrame) -> DataFrame:
        """Look up the raw slates for the given distinct keys."""
        stored = self._buckets_for(
            keys, "slate_id", self._table("slates", STORED_SLATES_SCHEMA)
        )
        return join_table(stored, keys.select(*SLATE_KEY), SLATE_KEY, "semi")

    def _write_segment(self, slates: DataFrame) -> None:
        def build_postings(ids: Column, shown: bool) -> Column:
            flag = lit(shown).alias("shown")
            return transform(
                array_distinct(ids), lambda x: struct(x.alias("item_id"), flag)
            )

        ranges = self._in_ranges(slates, estimated_bytes(slates), "slate_id")
        self._store(
            ranges.dropDuplicates(["bucket", "slate_id", "split"]), "slates", "slate_id"
        )
        segment_slates = replace(self, earlier=())._table(
            "slates", STORED_SLATES_SCHEMA
        )
        history_ids = tokens("history")
        impression_ids = transform(extract_impression_tokens("impressions"), shown_id)
        posting_cols = inline(
            concat(
                build_postings(history_ids, False), build_postings(impression_ids, True)
            )
        )
        postings = segment_slates.select(*SLATE_KEY, posting_cols)
        order = ("item_id", "slate_id")
        self._store(
            self._in_ranges(postings, estimated_bytes(segment_slates), *order),
            "postings",
            *order,
        )
        layout = json.dumps({"buckets": self.buckets, "earlier": self.earlier})
        HadoopFiles(self.spark, self.folder).write_text(
            f"{self.folder}/layout.json", layout
        )

    def _bucket(self, key: str) -> Column:
        return random_bucket(self.buckets, 0, key).alias("bucket")

    def _in_ranges(
        self, rows: DataFrame, log_bytes: int, key: str, *order: str
    ) -> DataFrame:
        """Range-partition rows to spread hot keys across tasks and limit the files per bucket."""
        num_tasks = max(
            -(-log_bytes // SORTED_BYTES), self.spark.sparkContext.defaultParallelism
        )
        bucketed = rows.select("*", self._bucket(key))
        return bucketed.repartitionByRange(
            min(num_tasks, MAX_SORT_TASKS), "bucket", key, *order
        )

    def _store(self, ranges: DataFrame, name: str, *order: str) -> None:
        sorted_rows = ranges.sortWithinPartitions("bucket", *order)
        sorted_rows.write.parquet(
            f"{self.folder}/{name}", partitionBy="bucket", compression="zstd"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        parent = self.folder.rpartition("/")[0]
        folders = [*(f"{parent}/{segment}" for segment in self.earlier), self.folder]
        segment_dfs = (
            self.spark.read.schema(schema).parquet(f"{folder}/{name}")
            for folder in folders
        )
        return reduce(DataFrame.unionByName, segment_dfs)

    def _buckets_for(
        self, lookup_keys: DataFrame, key: str, table: DataFrame
    ) -> DataFrame:
        """Prune a table to the bucket partitions that can contain the lookup keys."""
        bucket_ids = [
            bucket_id
            for (bucket_id,) in lookup_keys.select(self._bucket(key))
            .distinct()
            .collect()
        ]
        return table.filter(col("bucket").isin(bucket_ids)).drop("bucket")
