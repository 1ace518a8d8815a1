"""Test that incremental updates through the slate index match a full recomputation."""

import pytest
from pyspark.sql.functions import lit
from coldslate.operators.catalogue import build_vocabularies
from coldslate.operators.slate_index import MAX_SEGMENTS, SlateIndex, changed_items
from coldslate.schemas import CATALOGUE, RAW_SLATES
from tests.support.compare import make_dataframe, rows

ARTICLES = [("N1", "news", "local", "One"), ("S1", "sports", "golf", "Two"), ("X1",)]
TRAIN = [(1, "U1", "noon", "S1", "N1-1"), (2, "U2", "noon", "L1 L1", "N1-0 S1-1")]
TEST = [(1, "U3", "noon", "S1", "N1-0 L1-1")]


def test_changed_items_returns_only_relevant_updates(spark):
    updates = [
        ("N1", "News", "local", "One"),
        ("S1", "sports", "golf", "Two", "A new abstract"),
        ("X1", None, None, None),
        ("X2", None, None, None),
        ("N2", "news", None, None),
    ]
    changed_df = changed_items(
        make_dataframe(spark, ARTICLES, CATALOGUE),
        make_dataframe(spark, updates, CATALOGUE),
    )
    assert rows(changed_df) == [("N1", True), ("N2", True), ("X2", False)]


def test_small_update_reads_only_affected_buckets(spark, tmp_path):
    raw_slates = [(i, "U1", "noon", f"N{i} hot", f"M{i}-0") for i in range(60)]
    raw_slates = make_dataframe(spark, raw_slates, RAW_SLATES).withColumn(
        "split", lit("train")
    )
    index = SlateIndex.build(raw_slates, str(tmp_path), buckets=6)
    for name, predicate in (("postings", "item_id = 'N7'"), ("slates", "slate_id = 7")):
        target_bucket = (
            spark.read.parquet(str(tmp_path / name)).filter(predicate).first().bucket
        )
        # Corrupt the files in all other buckets so that reading any of them fails the test.
        for file in (tmp_path / name).glob(f"bucket=[!{target_bucket}]/*.parquet"):
            file.write_bytes(b"unreadable")
    affected_df = index.touched_by(
        make_dataframe(spark, [("N7", False)], "item_id string, switched boolean")
    )
    assert rows(index.slates(affected_df), "slate_id", "history") == [(7, "N7 hot")]


def test_index_is_compacted_when_max_segments_is_exceeded(spark, tmp_path):
    def make_slate(slate_id: int):
        data = [("train", slate_id, "U1", "noon", "hot", None)]
        return make_dataframe(spark, data, f"split string, {RAW_SLATES}")

    index = SlateIndex.build(make_slate(0), f"{tmp_path}/0")
    for i in range(1, MAX_SEGMENTS + 1):
        assert len(index.earlier) == i - 1
        index = index.extend(make_slate(i), f"{tmp_path}/{i}")
    index = SlateIndex.open(spark, index.folder)
    affected_df = index.touched_by(
        make_dataframe(spark, [("hot", False)], "item_id string, switched boolean")
    )
    assert not index.earlier
    assert rows(affected_df, "slate_id", "revised_items") == [
        (n, 1) for n in range(MAX_SEGMENTS + 1)
    ]
