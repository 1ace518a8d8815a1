"""Convert prepared slates into labelled training examples for rankers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    format_string,
    lit,
    posexplode,
    raise_error,
    sequence,
    struct,
    when,
)

from coldslate.defaults import BATCH_SIZE, SEED
from coldslate.functions.hashing import random_bucket
from coldslate.operators.ordering import number_rows
from coldslate.operators.sequences import collect_ordered
from coldslate.operators.slates import pack_sequences, slate_key, split_key
from coldslate.runtime import checkpoint

# Columns that an example inherits from its slate, when present.
USER_COLUMNS = (
    "user_id",
    "history",
    "history_all_categories",
    "history_all_subcategories",
    "user_embedding",
)


def attach_user_vectors(slates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join ``user_embedding`` to each slate by key. A missing embedding fails the job."""
    key = slate_key(slates)
    message = format_string("slate %d has no user vector", "slate_id")
    joined = slates.join(vectors.select(*key, "user_embedding"), key, "left")
    return joined.withColumn(
        "user_embedding", coalesce("user_embedding", raise_error(message))
    )


def attach_vectors_by_position(slates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join keyless vectors to slates by matching ``line_no`` to position in ``slate_id`` order."""
    numbered = number_rows(slates, [], ["slate_id"]).withColumnRenamed(
        "row_no", "line_no"
    )
    slate_count = numbered.count()
    line_count = vectors.count()
    if slate_count != line_count:
        raise ValueError(f"there are {line_count} vectors for {slate_count} slates")
    return numbered.drop("row_count").join(vectors, "line_no")


def build_examples(
    slates: DataFrame, extra_columns: Sequence[str] = (), packed: bool = False
) -> DataFrame:
    """Return one row per impression with its ``pos``, ``item_id``, ``click`` and ``history_size``.

    Each example inherits its slate's ``USER_COLUMNS`` (as text if ``packed``) and ``extra_columns``.
    Attach user vectors first, so that the join runs once per slate and not once per example.
    """
    inherited = [name for name in USER_COLUMNS if name in slates.columns]
    with_size = slates.selectExpr(
        "*", "size(history) AS history_size", "impressions AS shown_items"
    )
    with_size = pack_sequences(with_size) if packed else with_size
    return with_size.select(
        "*", posexplode("shown_items").alias("pos", "shown")
    ).select(
        *split_key(slates),
        "slate_id",
        "pos",
        *inherited,
        *extra_columns,
        "shown.*",
        "history_size",
    )


def regroup_examples(examples: DataFrame) -> DataFrame:
    """Regroup stored examples into slates for training; the inverse of :func:`build_examples`.

    Inherited columns only need to be set on one example per slate; the others may be null.
    """
    names = [name for name in USER_COLUMNS if name in examples.columns]
    inherited = [first(name, ignorenulls=True).alias(name) for name in names]
    impressions = collect_ordered(struct("item_id", "click")).alias("impressions")
    return examples.groupBy(slate_key(examples)).agg(impressions, *inherited)


def class_weights(examples: DataFrame) -> DataFrame:
    """Return each label's ``examples`` count, ``share`` and balanced class ``weight``."""
    counts = examples.selectExpr(
        "count_if(click = 0) AS skips",
        "count_if(click = 1) AS clicks",
        "count(*) AS total",
    )
    return (
        counts.selectExpr("stack(2, 0, skips, 1, clicks) AS (click, examples)", "total")
        .filter("examples > 0")
        .selectExpr(
            "click",
            "examples",
            "examples / total AS share",
            "total / (2 * examples) AS weight",
        )
    )


class LabelBalance(NamedTuple):
    """The example count and the loss weights that give both classes equal total weight."""

    examples: int
    skip_weight: float
    click_weight: float

    @classmethod
    def measure(cls, examples: DataFrame) -> "LabelBalance":
        label_stats = class_weights(examples).collect()
        weights = {row.click: row.weight for row in label_stats}
        total = sum(row.examples for row in label_stats)
        return cls(total, weights.get(0, 0.0), weights.get(1, 0.0))

    def weight(self) -> Column:
        return when(col("click") == 1, self.click_weight).otherwise(self.skip_weight)

    def batch_count(self, batch_size: int = BATCH_SIZE) -> int:
        return -(-self.examples // batch_size)


def batch_id(batch_count: int, epoch: int | Column, seed: int = SEED) -> Column:
    """Hash each example to a batch for the given epoch, so that shuffling needs no global sort.

    The standard deviation of batch size is the square root of its mean: about 90 rows for 8,192.
    """
    return random_bucket(max(batch_count, 1), seed, lit(epoch), "slate_id", "pos")


def training_batches(
    examples: DataFrame, epochs: int = 3, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Return the batch id and loss weight of every example per epoch. Epochs start at 1."""
    labels = checkpoint(examples.select("slate_id", "pos", "click"))
    balance = LabelBalance.measure(labels)
    batch_count = balance.batch_count(batch_size)
    return labels.withColumn("epoch", explode(sequence(lit(1), lit(epochs)))).select(
        "epoch",
        "slate_id",
        "pos",
        batch_id(batch_count, col("epoch"), seed).alias("batch_id"),
        lit(batch_count).alias("batch_count"),
        balance.weight().alias("weight"),
    )
