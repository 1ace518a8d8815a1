"""Tests for the Feather data source, bucketed tables and word-vector files."""

import re

import pyarrow as pa
import pytest
from pyarrow import dataset
from pyspark.errors import PySparkException

from coldslate.jobs.colocate import ColocatedSplit
from coldslate.jobs.workspace import Workspace
from coldslate.plans import inputs
from coldslate.sources.feather import read_feather, write_feather
from coldslate.sources.feather_format import register_feather, scan_feather
from coldslate.sources.word_vectors import read_word_vectors
from tests.support.compare import get_executed_plan, rows
from tests.test_retries import fail_first_attempt


@pytest.fixture
def load(spark):
    register_feather(spark)
    return lambda path, **options: spark.read.load(
        str(path), format="feather", **options
    )


def make_sample_df(spark, start: int = 0):
    return spark.range(start, start + 40, numPartitions=4).selectExpr(
        "id",
        "IF(id % 7 = 0 OR id > 29, NULL, concat('N', id)) AS item_id",
        "id / 8 AS score",
    )


def test_reads_and_prunes_hive_partitions_written_by_pyarrow(spark, load, tmp_path):
    table = pa.table(
        {"day": ["mon", "tue"] * 50, "number": range(100), "tags": [["a"]] * 100}
    )
    write_options = {
        "partitioning": ["day"],
        "partitioning_flavor": "hive",
        "max_rows_per_group": 7,
    }
    dataset.write_dataset(table, tmp_path, format="feather", **write_options)
    (tmp_path / "_SUCCESS").touch()
    loaded_df = load(tmp_path, splitBytes=1500)
    assert loaded_df.rdd.getNumPartitions() > 2
    assert rows(loaded_df) == [(n, ["a"], ("mon", "tue")[n % 2]) for n in range(100)]

    # Deliberately corrupt this file to verify that partition pruning skips it.
    next((tmp_path / "day=tue").iterdir()).write_bytes(b"unreadable")
    filtered_df = scan_feather(
        spark, str(tmp_path), "day < 'n' AND number < 3", "day string,number int"
    )
    assert rows(filtered_df) == [("mon", 0), ("mon", 2)]


@pytest.mark.parametrize(
    "conditions",
    [
        ["id = 19", "id > 9 AND id <= 20", "id >= 39", "id < 0"],
        ["item_id IS NULL", "item_id IN ('N3', 'N29', NULL)", "item_id LIKE 'N1%'"],
        ["score > 4 OR id = 1", "NOT id = 3 AND item_id > 'N8'", "true"],
    ],
)
def test_predicate_pushdown_matches_spark_filter(spark, load, tmp_path, conditions):
    make_sample_df(spark).write.save(str(tmp_path), format="feather", mode="append")
    for condition in conditions:
        actual_df = scan_feather(spark, str(tmp_path), condition)
        assert rows(actual_df) == rows(
            make_sample_df(spark).filter(condition)
        ), condition


def test_filters_do_not_leak_between_scans_of_same_table(spark, load, tmp_path):
    make_sample_df(spark).write.save(str(tmp_path), format="feather", mode="append")
    for df in (load(tmp_path), scan_feather(spark, str(tmp_path), "id >= 0")):
        assert rows(df.filter("id = 1").union(df.filter("id = 35")), "id") == [
            (1,),
            (35,),
        ]
        assert df.count() == 40


def test_scan_skips_files_outside_filter_range(spark, load, tmp_path):
    make_sample_df(spark).write.save(
        str(tmp_path), format="feather", mode="append", compression="zstd"
    )
    # Deliberately corrupt the files that the scan should skip.
    for file in tmp_path.glob("part-0000[013]-*"):
        file.write_bytes(b"unreadable")
    assert rows(scan_feather(spark, str(tmp_path), "id IN (20, 29)"), "id") == [
        (20,),
        (29,),
    ]


def test_writes_commit_atomically_and_exactly_once(spark, load, tmp_path):
    path = str(tmp_path / "table")
    write_feather(make_sample_df(spark), path)
    failing_df = make_sample_df(spark).filter(
        "IF(id < 39, true, raise_error('stopped'))"
    )
    with pytest.raises(Exception, match="stopped"):
        failing_df.write.save(path, format="feather", mode="append")
    fail_first_attempt(make_sample_df(spark, 40)).write.save(
        path, format="feather", mode="append"
    )
    for loaded_df in (load(path), read_feather(spark, path)):
        assert rows(loaded_df, "id") == list(zip(range(80)))


def test_existing_table_rejects_overwrite_and_schema_mismatch(spark, load, tmp_path):
    make_sample_df(spark).write.save(str(tmp_path), format="feather", mode="overwrite")
    with pytest.raises(PySparkException, match="none are ever deleted"):
        make_sample_df(spark).write.save(
            str(tmp_path), format="feather", mode="overwrite"
        )
    with pytest.raises(PySparkException, match="other columns"):
        spark.range(1).write.save(str(tmp_path), format="feather", mode="append")


def test_colocated_slates_and_vectors_join_without_shuffle(spark, odd_folder, tmp_path):
    colocated = ColocatedSplit(Workspace(spark, str(tmp_path)), "test", buckets=5)
    slates_df = inputs.load_prepared_slates(spark, odd_folder, "test")
    colocated.store_slates(slates_df, [odd_folder])
    colocated.store_user_vectors(
        inputs.table(spark, odd_folder, "pretrained_vectors"), [odd_folder]
    )

    reopened = ColocatedSplit(
        Workspace(spark.newSession(), str(tmp_path)), "test", buckets=5
    )
    plan = get_executed_plan(reopened.examples())
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert rows(reopened.slates_with_vectors(), "slate_id") == rows(
        slates_df, "slate_id"
    )
    assert not any(
        map(spark.catalog.tableExists, re.findall(r"coldslate_\w{32}", plan))
    )


def test_read_word_vectors_is_independent_of_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "101 2",
        "</s> 1 1 ",
        *(f"é{number} {number}.5 -25E-2 " for number in range(100)),
    ]
    (tmp_path / "items.vec").write_text("\n".join(lines), encoding="utf-8")
    vectors_df = read_word_vectors(spark, str(tmp_path / "items.vec"))
    assert rows(vectors_df) == sorted(
        (f"é{n}", n + 2, [n + 0.5, -0.25]) for n in range(100)
    )


# Synthetic, deliberately malformed file contents mapped to the expected error message.
MALFORMED_FILES = {
    "": "does not start",
    "a 1 2\n": "does not start",
    "2 2\na 1 2\n": "announces 2",
    "2 2\na 1 2\nb 1\n": "line 2",
    "1 2\na 1 NaN\n": "line 1",
    "1 2\na 1 1e39\n": "line 1",
    "1 2\na 1 2f\n": "line 1",
    "2 1\na 1\na 2\n": "'a' more than once",
}


@pytest.mark.parametrize("text", MALFORMED_FILES)
def test_read_word_vectors_rejects_malformed_file(spark, tmp_path, text):
    (tmp_path / "items.vec").write_text(text)
    with pytest.raises(ValueError, match=MALFORMED_FILES[text]):
        read_word_vectors(spark, str(tmp_path / "items.vec"))
