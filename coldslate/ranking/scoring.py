"""Apply rankers to slates and examples. Each row is scored independently."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from coldslate.functions.batches import (
    flatten,
    from_matrix,
    list_sizes,
    positions_in_list,
    to_lists,
)
from coldslate.operators.lookup import (
    Lookup,
    VectorSlice,
    add_with_vectors,
    map_with_vectors,
)
from coldslate.operators.slates import split_key
from coldslate.ranking.model import Ranker
from coldslate.ranking.settings import SHOWN
from coldslate.ranking.task import SharedRanker
from coldslate.runtime import map_concurrently
from coldslate.schemas import SCORE_PREFIX

# Output column name for the pooled embedding of each ranker input.
POOLED_COLUMNS = {
    SHOWN: "item_vector",
    "history": "history_vector",
    "history_all_categories": "category_vector",
    "history_all_subcategories": "subcategory_vector",
}


def user_columns(rankers: Sequence[Ranker]) -> list[str]:
    """Return the user feature columns required by the rankers."""
    feature_lists = (ranker.settings.user_features for ranker in rankers)
    return sorted(
        {feature.column for features in feature_lists for feature in features}
    )


def share(rankers: Sequence[Ranker]) -> tuple[list[SharedRanker], dict[str, Lookup]]:
    """Broadcast the rankers' dense weights and merge their lookups for single-pass scoring."""
    lookups = {
        name: lookup for ranker in rankers for name, lookup in ranker.lookups().items()
    }
    return (
        map_concurrently(rankers[0].weights.sparkSession, SharedRanker.of, rankers),
        lookups,
    )


def slate_inputs(
    slates: DataFrame, rankers: Sequence[Ranker], *extra_exprs: str
) -> DataFrame:
    """Select ``extra_exprs``, user features, item ids and ``clicks`` from prepared slates."""
    impression_exprs = (
        f"impressions.item_id AS {SHOWN}",
        "impressions.click AS clicks",
    )
    return slates.selectExpr(*extra_exprs, *user_columns(rankers), *impression_exprs)


def score_slates(slates: DataFrame, rankers: Sequence[Ranker]) -> DataFrame:
    """Score prepared slates, returning one row per impression with a score column per ranker.

    Slates are scored before being exploded, so each history is transferred and pooled only once.
    """
    keys = [*split_key(slates), "slate_id"]
    df = slate_inputs(
        slates, rankers, *keys, "user_id", "size(history) AS history_size"
    )
    scored = _score_lists(df, rankers).select(
        "*", posexplode(SHOWN).alias("pos", "item_id")
    )
    score_exprs = [
        f"`{column}`[pos] AS `{column}`" for column in _score_columns(rankers)
    ]
    return scored.selectExpr(
        *keys,
        "pos",
        "user_id",
        "history_size",
        "item_id",
        "clicks[pos] AS click",
        *score_exprs,
    )


def score_examples(examples: DataFrame, rankers: Sequence[Ranker]) -> DataFrame:
    """Score flat examples or candidates, replacing user features with a score column per ranker."""
    scored = _score_lists(examples.withColumn(SHOWN, array("item_id")), rankers).drop(
        SHOWN
    )
    return scored.withColumns(
        {name: col(f"`{name}`")[0] for name in _score_columns(rankers)}
    )


def pool_embeddings(slates: DataFrame, ranker: Ranker, pad_to: int = 0) -> DataFrame:
    """Return the ranker's pooled input embeddings, one row per impression in the prepared slates.

    Sequences are mean-pooled over their tokens. Set ``pad_to`` to pad shorter sequences to that
    length before averaging, matching a network that processes padded batches without masking.
    """
    shared_ranker = SharedRanker.of(ranker)
    keys = [*split_key(slates), "slate_id"]
    input_columns = [feature.column for feature in ranker.settings.features]
    aliases = {
        column: name
        for column, name in POOLED_COLUMNS.items()
        if column in input_columns
    }

    def pool(batch: pa.Table, vectors: Mapping[str, VectorSlice]) -> pa.Table:
        _, row_ids = flatten(batch[SHOWN])
        result = (
            batch.select(keys)
            .take(row_ids)
            .append_column("pos", [positions_in_list(row_ids)])
        )
        blocks = dict(
            zip(input_columns, shared_ranker.in_task(vectors).blocks(batch, pad_to))
        )
        for column, name in aliases.items():
            embeddings = blocks[column].vectors.astype(np.float32)[blocks[column].rows]
            result = result.append_column(name, from_matrix(embeddings))
        return result

    vector_fields = [
        StructField(name, ArrayType(FloatType())) for name in aliases.values()
    ]
    schema = StructType([*slates.selectExpr(*keys, "0 AS pos").schema, *vector_fields])
    return map_with_vectors(
        slate_inputs(slates, [ranker], *keys), ranker.lookups(), pool, schema
    )


def with_profiles(users: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a ``profile`` column that concatenates the ranker's pooled user features."""
    shared = SharedRanker.of(ranker)

    def build_profiles(batch: pa.Table, vectors: Mapping[str, VectorSlice]) -> pa.Table:
        model = shared.in_task(vectors, np.float32)
        pooled = [
            model.pool(feat, batch[feat.column])
            for feat in shared.settings.user_features
        ]
        return pa.table(
            {"profile": from_matrix(np.hstack(pooled or [np.zeros((len(batch), 1))]))}
        )

    df = users.withColumn(SHOWN, array().cast("array<string>"))
    profile_schema = StructType.fromDDL("profile array<float>")
    return add_with_vectors(
        df, ranker.lookups(), build_profiles, profile_schema, drop=[SHOWN]
    )


def _score_columns(rankers: Sequence[Ranker]) -> list[str]:
    return [SCORE_PREFIX + ranker.name for ranker in rankers]


def _score_lists(df: DataFrame, rankers: Sequence[Ranker]) -> DataFrame:
    """Replace the user features with one score array per ranker, aligned with the item ids."""
    shared_rankers, lookups = share(rankers)
    columns = _score_columns(rankers)

    def score_batch(batch: pa.Table, vectors: Mapping[str, VectorSlice]) -> pa.Table:
        scores = (ranker.in_task(vectors).score(batch) for ranker in shared_rankers)
        return pa.table(
            [to_lists(values, list_sizes(batch[SHOWN])) for values in scores], columns
        )

    score_schema = StructType(
        [StructField(name, ArrayType(DoubleType())) for name in columns]
    )
    return add_with_vectors(
        df, lookups, score_batch, score_schema, drop=user_columns(rankers)
    )
