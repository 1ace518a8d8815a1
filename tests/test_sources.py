"""File formats and versioned outputs."""

from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import feather as arrow_feather
from pyspark.errors import PySparkException

from coldslate.operators.catalogue import build_vocabularies
from coldslate.operators.encoding import get_vocabulary
from coldslate.sources import feather, text, tsv
from coldslate.sources.store import StoredTable
from coldslate.sources.tables import InputTables
from coldslate.sources.vector_store import VECTOR_TABLE
from tests.support import small_log
from tests.support.compare import assert_same_rows, make_dataframe, rows
from tests.support.odd_tables import write_raw_text


def read_output_lines(folder: Path) -> list[str]:
    return "".join(
        file.read_text() for file in sorted(folder.glob("part-*"))
    ).splitlines()


def test_raw_files_are_read_verbatim(spark, odd_folder, tmp_path):
    tables = InputTables(spark, odd_folder)
    for name, reader in (
        ("articles", tsv.read_raw_catalogue),
        ("slates_test", tsv.read_raw_slates),
    ):
        assert_same_rows(
            reader(spark, write_raw_text(odd_folder, name, tmp_path)), tables.read(name)
        )


def test_read_raw_catalogue_unquotes_fields_with_quoted_option(
    spark, odd_folder, tmp_path
):
    articles = InputTables(spark, odd_folder).read("articles")
    path = str(tmp_path / "quoted.tsv")
    articles.toPandas().to_csv(path, sep="\t", header=False, index=False)
    assert_same_rows(tsv.read_raw_catalogue(spark, path, quoted=True), articles)


def test_catalogue_round_trips_with_spark_and_pandas(spark, odd_folder, tmp_path):
    articles = InputTables(spark, odd_folder).read("articles")
    tsv.write_catalogue(articles, str(tmp_path / "out"))
    assert_same_rows(tsv.read_catalogue(spark, str(tmp_path / "out")), articles)
    (file,) = (tmp_path / "out").glob("part-*")
    pandas_df = pd.read_csv(
        file, sep="\t", dtype=str, keep_default_na=False, na_values=[""]
    )
    assert_same_rows(pa.Table.from_pandas(pandas_df), articles)


def test_empty_history_is_written_as_single_space_and_round_trips(spark, tmp_path):
    prepared = small_log.prepared_slates(spark)
    tsv.write_slates(prepared, str(tmp_path / "out"))
    cold_start_line = "3|U2|11/12/2019 08:00:00 AM| |N1-1 N2-0|sports finance|football_nfl markets|N3 N5"
    assert cold_start_line.replace("|", "\t") in read_output_lines(tmp_path / "out")
    assert rows(tsv.read_slates(spark, str(tmp_path / "out"))) == rows(prepared)


def test_vocabulary_file_has_unnamed_index_column(spark, tmp_path):
    categories = get_vocabulary(
        build_vocabularies(small_log.catalogue(spark)), "category"
    )
    tsv.vocabulary_format("category").write(categories, str(tmp_path / "out"))
    expected = ["\torder\tcategory", "0\t0\tfinance", "1\t1\tnews", "2\t2\tsports"]
    assert read_output_lines(tmp_path / "out") == expected


def test_user_vector_text_round_trip_is_lossless(spark, tmp_path):
    values = [(2**40, 3, [1 / 3, -1e-30, 3e38]), (-1, 0, [0, 0, 0])]
    vectors = make_dataframe(
        spark, values, "slate_id bigint, known_items int, user_embedding array<float>"
    )
    text.write_user_vectors(vectors, str(tmp_path / "out"))
    assert rows(text.read_user_vectors(spark, str(tmp_path / "out"), width=3)) == rows(
        vectors
    )


def test_keyless_vectors_are_written_in_slate_order(spark, tmp_path):
    vectors = spark.range(200).selectExpr(
        "id * 7 % 200 AS slate_id",
        "array(float(slate_id / 3), float(-1e-9)) AS user_embedding",
    )
    text.write_keyless_vectors(vectors, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out")[3] == "1.00000000e+00,-9.99999972e-10"
    assert rows(
        text.read_keyless_vectors(spark, str(tmp_path / "out"), width=2)
    ) == rows(vectors)


def test_line_numbers_are_independent_of_file_splits(
    spark, tmp_path, configure, as_if_large
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, numbers in (("a.vec", range(20)), ("b.vec", range(20, 300))):
        (tmp_path / name).write_text(
            "".join(f"{number // 2:.6e},0e0\n" for number in numbers)
        )
    vectors = text.read_keyless_vectors(spark, str(tmp_path), width=2)
    assert rows(vectors) == [(number, [number // 2, 0]) for number in range(300)]


@pytest.mark.parametrize("line", ["1.0", "1.0,2.0,3.0", "1.0,x", "1.0,", "", "1.0,NaN"])
def test_read_keyless_vectors_rejects_malformed_lines(spark, tmp_path, line):
    (tmp_path / "broken.vec").write_text(f"1.0,2.0\n{line}\n3.0,4.0\n")
    with pytest.raises(PySparkException, match="expected 2 numbers"):
        text.read_keyless_vectors(spark, str(tmp_path), width=2).collect()


def test_feather_preserves_types_and_ignores_failed_attempt_files(
    spark, odd_folder, tmp_path
):
    scores = InputTables(spark, odd_folder).read("trial_scores").distinct()
    feather.write_feather(scores.repartition(3), str(tmp_path / "out"))
    part_file = next((tmp_path / "out").glob("part-*.feather"))
    part_file.with_name("part-00000-attempt.feather").write_bytes(
        part_file.read_bytes()
    )
    loaded = feather.read_feather(spark, str(tmp_path / "out"))
    assert loaded.dtypes == scores.dtypes
    assert_same_rows(loaded, scores)


def test_read_features_selects_columns_by_name_from_external_file(spark, tmp_path):
    path = str(tmp_path / "examples.feather")
    table = pa.table(
        {"click": [0, 1] * 50, "unused": [0.5] * 100, "number": range(100)}
    )
    arrow_feather.write_feather(table, path, chunksize=3)
    labelled = feather.read_features(spark, path, ["number"])
    assert labelled.dtypes == [("number", "bigint"), ("click", "int")]
    assert rows(labelled) == [(number, number % 2) for number in range(100)]
    assert feather.read_features(spark, path, ["number"], label=None).columns == [
        "number"
    ]
    with pytest.raises(ValueError, match="no column history"):
        feather.read_features(spark, path, ["number", "history"])


def test_empty_feather_table_preserves_columns_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "out")
    feather.write_feather(spark.range(0), path)
    loaded = feather.read_feather(spark, path)
    assert (loaded.columns, loaded.count()) == (["id"], 0)
    with pytest.raises(FileExistsError):
        feather.write_feather(spark.range(1), path)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "numbers"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.write(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert rows(table.read()) == [(0,), (1,)]
    assert rows(table.write(table.read().selectExpr("id + 5")).read()) == [(5,), (6,)]


def test_table_is_rebuilt_only_when_stale_or_overwrite_is_set(spark, tmp_path):
    source = StoredTable(spark, str(tmp_path / "source")).write(spark.range(1))
    derived = StoredTable(spark, str(tmp_path / "derived"))
    versions = []

    def is_rebuilt(seed: int, overwrite: bool = False) -> bool:
        versions.append(
            derived.materialise(source.read, [source, seed], overwrite).current()
        )
        return versions.count(versions[-1]) == 1

    assert is_rebuilt(seed=1)
    assert not is_rebuilt(seed=1)
    assert is_rebuilt(seed=1, overwrite=True)
    assert is_rebuilt(seed=2)
    source.write(spark.range(2))
    assert is_rebuilt(seed=2)


def test_vector_write_is_idempotent_and_rejects_mixed_dimensions(spark, tmp_path):
    schema = "item_id string, embedding array<float>"
    store = StoredTable(spark, str(tmp_path / "vectors"), VECTOR_TABLE)
    vectors = make_dataframe(spark, [("a", [1, 2]), ("b", [0, 0])], schema)
    assert rows(store.write(vectors).write(vectors).read()) == rows(vectors)
    with pytest.raises(ValueError, match="1 to 2 values"):
        store.write(make_dataframe(spark, [("a", [1, 2]), ("b", [3])], schema))


def test_input_tables_are_validated_against_schemas(spark, tmp_path):
    pq.write_table(
        pa.table({"line_id": ["1"], "raw_line": [""]}), tmp_path / "slate_lines.parquet"
    )
    pq.write_table(pa.table({"item_id": ["N1"]}), tmp_path / "articles.parquet")
    tables = InputTables(spark, str(tmp_path))
    with pytest.raises(ValueError, match="line_id must be bigint but is string"):
        tables.check("slate_lines")
    with pytest.raises(ValueError, match="category must be string but is missing"):
        tables.check("articles")
