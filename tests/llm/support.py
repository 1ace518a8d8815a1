"""Synthetic documents and reference implementations for testing the corpus operators."""

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import make_dataframe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
VECTORS = "vec_id long, embedding array<float>, label int"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id",
    "content",
    "score",
    "kept",
    "size",
    "start",
    "runs",
    "count",
    "rank",
    "cell",
    "salt",
    "copies",
    "weight",
    "leaf",
    "shard",
    "topic",
    "n_tokens",
    "removed_spans",
    "odd.name",
)

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vo",
    "dil",
    "an",
    "ster",
    "qué",
    "bür",
)
FUNCTION_WORDS = ("the", "of", "a", "and", "to", "in", "is")


def generate_prose(num_words: int, seed: int) -> str:
    """Generate ``num_words`` words of deterministic prose in a synthetic language."""
    rng, sentences = random.Random(seed), []

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    while num_words > 0:
        length = min(num_words, rng.randint(5, 16))
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        num_words -= length
    return " ".join(sentences)


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    values = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts]
    return make_dataframe(spark, values, DOCUMENTS)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def brute_force_components(
    items: Mapping[int, object], is_linked: Callable[..., bool]
) -> list[tuple]:
    """Find connected components by comparing all pairs; return ``(id, links, class, kept)`` rows."""
    neighbours = {key: [] for key in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            neighbours[left].append(right)
            neighbours[right].append(left)
    components = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in components:
                components[key] = root
                stack += neighbours[key]
    return [
        (key, len(neighbours[key]), components[key], components[key] == key)
        for key in sorted(items)
    ]


def run_corpus_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "conversations"):
            conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        return pa.table(conn.sql(sql))
