"""Distil a ranker into a two-tower model whose inner product approximates the ranker's scores.

The item tower projects an item's ranker logits for a fixed set of *probe* users onto their
principal components (following Yadav et al., 2022). The user tower is a ridge regression on a
user's inputs and their random ReLU features. It is fitted so that the inner product reproduces the
ranker's scores for a set of *anchor* items, and then serves new users without running the ranker.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from coldslate.functions.batches import from_matrix, to_matrix
from coldslate.operators.updates import sum_by_key
from coldslate.ranking.model import TABLE_SUFFIX, Ranker
from coldslate.ranking.network import Network
from coldslate.ranking.settings import SHOWN, Feature
from coldslate.ranking.task import CHUNK_ROWS, SharedRanker
from coldslate.runtime import repartition_across_cores

ANCHOR_ITEMS = 96
HIDDEN_UNITS = 256

# Ridge penalties for the user input weights and the hidden unit weights.
INPUT_PENALTY, HIDDEN_PENALTY = 1e-3, 1.0


@dataclass(frozen=True)
class Teacher:
    """A ranker that scores pooled user profiles against item embeddings."""

    ranker: SharedRanker

    def logits(self, profiles: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return click logits with one row per profile and one column per item."""
        settings = self.ranker.settings
        tensors = {
            name: np.float32(x)
            for name, x in self.ranker.dense.value["weights"].items()
        }
        offset = sum(
            feature.width for feature in takewhile(_is_user_feature, settings.features)
        )
        width = sum(feature.width for feature in settings.user_features)
        logits = np.empty(len(profiles) * len(items), np.float32)
        for start in range(0, len(logits), CHUNK_ROWS):
            pairs = np.arange(start, min(start + CHUNK_ROWS, len(logits)))
            users = profiles[pairs // len(items)]
            candidates = items[pairs % len(items)]
            inputs = np.hstack(
                [users[:, :offset], candidates, users[:, offset:width]],
                dtype=np.float32,
            )
            logits[pairs] = Network(settings, tensors).logits(inputs)
        return logits.reshape(len(profiles), len(items))


@dataclass(frozen=True)
class Towers:
    """Two-tower model that maps user profiles and item probe logits to a shared vector space.

    The axes are scaled so that user vectors have unit mean square on each. An item's Euclidean
    error then equals its typical logit error, which is what a quantiser should minimise.
    """

    profile_mean: np.ndarray
    profile_scale: np.ndarray
    hidden: np.ndarray
    user_weights: np.ndarray
    response_mean: np.ndarray
    item_weights: np.ndarray

    def features(self, profiles: np.ndarray) -> np.ndarray:
        inputs = np.insert(
            (profiles - self.profile_mean) / self.profile_scale, 0, 1.0, axis=1
        )
        return np.hstack([inputs, np.maximum(inputs @ self.hidden, 0)])

    def of_users(self, profiles: np.ndarray) -> np.ndarray:
        return self.features(profiles) @ self.user_weights

    def of_items(self, responses: np.ndarray) -> np.ndarray:
        return (responses - self.response_mean) @ self.item_weights


def item_responses(items: DataFrame, ranker: Ranker, probes: np.ndarray) -> DataFrame:
    """Return each ``item_id`` with its ``embedding`` and ``responses``, one logit per probe user."""
    teacher = Teacher(SharedRanker.of(ranker))
    width = ranker.settings.item_width
    item_weights = ranker.weights.filter(col("tensor") == f"item{TABLE_SUFFIX}")
    oov_embedding = lit(ranker.dense["weights"]["item_unk"][0].astype(np.float32))
    joined = items.select("item_id").join(
        item_weights, col("item_id") == col("key"), "left"
    )
    embedded = joined.select(
        "item_id", coalesce("weights", oov_embedding).alias("embedding")
    )

    @arrow_udf("array<float>")
    def score_probes(embeddings: pa.Array) -> pa.Array:
        return from_matrix(teacher.logits(probes, to_matrix(embeddings, width)).T)

    return repartition_across_cores(embedded, "item_id").withColumn(
        "responses", score_probes("embedding")
    )


def fit_towers(
    ranker: Ranker,
    users: DataFrame,
    probes: np.ndarray,
    sample: pa.Table,
    width: int,
    seed: int,
) -> Towers:
    """Fit the towers on users with a ``profile`` and a non-empty :func:`item_responses` sample."""
    responses = to_matrix(sample["responses"], len(probes)).astype(float)
    centred = responses - responses.mean(axis=0)
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :width]
    axes = np.pad(axes, [(0, 0), (0, width - axes.shape[1])])

    # Half of the anchors are top-ranked items for a probe user, where precision matters most.
    by_best_rank = (
        (-responses).argsort(axis=0).argsort(axis=0).min(axis=1).argsort(kind="stable")
    )
    half = min(ANCHOR_ITEMS // 2, len(sample))
    anchors = np.union1d(by_best_rank[:half], np.arange(half))
    embeddings = to_matrix(sample["embedding"], ranker.settings.item_width)[anchors]
    vectors = centred[anchors] @ axes
    # Centre the vectors to remove the per-user bias, which does not affect the ranking.
    anchor_pinv = np.linalg.pinv(vectors - vectors.mean(axis=0), rtol=1e-4).T

    hidden = np.random.default_rng(seed).standard_normal(
        (probes.shape[1] + 1, HIDDEN_UNITS)
    )
    scale = np.sqrt(probes.var(axis=0).sum(keepdims=True)).clip(1e-6)
    initial_towers = Towers(
        probes.mean(axis=0), scale, hidden, np.empty(0), responses.mean(axis=0), axes
    )
    gram, moments = _normal_equations(
        ranker, users, initial_towers, embeddings, anchor_pinv
    )
    penalties = np.repeat([INPUT_PENALTY, HIDDEN_PENALTY], [len(hidden), HIDDEN_UNITS])
    weights = np.linalg.solve(gram + np.diag(penalties), moments)

    eigenvalues, rotation = np.linalg.eigh(
        weights.T @ gram @ weights / max(gram[0, 0], 1)
    )
    axis_scales = np.sqrt(eigenvalues.clip(1e-9 * eigenvalues.max() or 1))
    scaled_items = centred @ axes @ rotation * axis_scales
    principal_axes = np.linalg.eigh(scaled_items.T @ scaled_items).eigenvectors[:, ::-1]
    return replace(
        initial_towers,
        user_weights=weights @ rotation / axis_scales @ principal_axes,
        item_weights=axes @ rotation * axis_scales @ principal_axes,
    )


def _normal_equations(
    ranker: Ranker,
    users: DataFrame,
    towers: Towers,
    anchors: np.ndarray,
    anchor_pinv: np.ndarray,
) -> list[np.ndarray]:
    """Return ``X.T @ X`` and ``X.T @ Y``, summed over all users.

    ``X`` holds the user features and ``Y`` the target vectors that best fit the anchor logits.
    """
    teacher = Teacher(SharedRanker.of(ranker))
    width = len(towers.profile_mean)
    num_features = width + 1 + HIDDEN_UNITS

    def compute_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = to_matrix(batch["profile"], width)
            features = towers.features(profiles)
            targets = teacher.logits(profiles, anchors) @ anchor_pinv
            products = features.T @ np.hstack([features, targets])
            yield pa.record_batch(
                {"row": np.arange(num_features), "sums": from_matrix(products)}
            )

    partials = repartition_across_cores(users, "user_id").mapInArrow(
        compute_partials, "row long, sums array<double>"
    )
    rows = sum_by_key(partials, ["row"]).toArrow()
    sums = np.zeros((num_features, num_features + anchor_pinv.shape[1]))
    sums[np.asarray(rows["row"])] = to_matrix(rows["sums"], sums.shape[1])
    return np.hsplit(sums, [num_features])


def _is_user_feature(feature: Feature) -> bool:
    return feature.column != SHOWN
