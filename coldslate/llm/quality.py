"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labellers vote on every document. Expectation-maximisation estimates each
labeller's accuracy from their agreement. The resulting soft labels train a logistic regression on
hashed words, word shapes and character defects, which also scores texts on which the labellers
disagree.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from coldslate.functions.batches import (
    from_matrix,
    list_sizes,
    splitmix64_mix,
    to_lists,
    to_matrix,
)
from coldslate.functions.hashing import random_order, random_share
from coldslate.llm.characters import DEFECT_TYPES
from coldslate.llm.frames import map_values, sanitised_text
from coldslate.llm.labellers import (
    LABELLERS,
    WORD_FEATURE_PATTERNS,
    WordFeatures,
    Labeller,
    LabelModel,
    apply_labellers,
)
from coldslate.llm.logistic import Examples, fit_logistic, sigmoid
from coldslate.llm.words import ngram_hashes

# The label model is fitted on the distinct vote patterns, which this limit caps at 4**10.
MAX_LABELLERS = 10

# Words and shapes are hashed into separate index ranges so that words can be regularised more
# strongly: a text should not score low just because its language was missing from the sample.
WORD_SLOTS, SHAPE_SLOTS = 2**13, 2**12
WORD_PENALTY, SHAPE_PENALTY = 1.0, 0.02

# Each combination of character defects is a separate feature with a negative prior, so it lowers
# the score even if it never appeared in the training sample.
FIRST_FAULT_SLOT = WORD_SLOTS + SHAPE_SLOTS
FAULT_PRIOR = -12.0
BIAS_INDEX = FIRST_FAULT_SLOT + 2 ** len(DEFECT_TYPES)

EXAMPLES_PER_BATCH = 256


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights and the estimated accuracy of each labeller."""

    weights: np.ndarray
    accuracies: dict[str, float]

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality; 0 if it is null or has no words."""
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            features = WordFeatures(texts)
            word_counts = features.words.counts
            weight_sums = features.words.total(
                sum(weights[indices] for indices in _compute_feature_indices(features))
            )
            return pa.array(
                sigmoid(weights[BIAS_INDEX] + weight_sums / word_counts.clip(1))
                * (word_counts > 0)
            )

        return map_values(sanitised_text(), lambda: score_texts, "double")


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_docs: int = 10_000,
    seed: int = 42,
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on at most ``max_training_docs``.

    Input rows are not deduplicated. If there is no text to train on, the model accepts any document
    that contains words.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"between 1 and {MAX_LABELLERS} labellers are needed")

    def compute_votes(texts: pa.Array) -> pa.Array:
        return from_matrix(apply_labellers(WordFeatures(texts), labellers))

    texts = docs.select("doc_id", sanitised_text().alias("text")).filter(
        col("text").rlike(r"\S")
    )
    votes = texts.select(
        map_values(col("text"), lambda: compute_votes, "array<tinyint>").alias("votes")
    )
    vote_counts = votes.groupBy("votes").count().toArrow()
    patterns = to_matrix(vote_counts["votes"], len(labellers))
    counts = np.asarray(vote_counts["count"])
    order = np.lexsort(patterns.T)
    label_model = LabelModel.fit(patterns[order], counts[order])

    sample_fraction = max_training_docs / max(int(counts.sum()), 1)
    sample = texts.filter(random_share(seed, "doc_id", "text") < sample_fraction)
    weights = _fit_scorer(
        _build_training_examples(
            sample, labellers, label_model, max_training_docs, seed
        )
    )
    names = [labeller.name for labeller in labellers]
    return QualityModel(weights, dict(zip(names, label_model.accuracies().tolist())))


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and a ``kept`` flag for scores at or above ``threshold``.

    Each row is scored independently on its full text. Null, empty and blank texts score 0. A text
    without spaces counts as one word regardless of length, and is low quality if it is a blob, a
    number or a repeated pattern.
    """
    scored = docs.withColumn("quality_score", model.score())
    return scored.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`classify_quality` keeps, preserving the input schema."""
    return docs.filter(model.score() >= threshold)


def _compute_feature_indices(features: WordFeatures) -> list[np.ndarray]:
    """Return feature indices for each word's hash, defects, patterns, repetition and shape bigram.

    Pattern and repetition flags are also standalone features, so that unseen combinations of known
    problems are still detected.
    """
    pattern_bits = _pack_flags(features.flags[name] for name in WORD_FEATURE_PATTERNS)
    repeat_bits = _pack_flags(
        flag
        for name, flag in features.flags.items()
        if name not in WORD_FEATURE_PATTERNS
    )
    shapes = splitmix64_mix(
        pattern_bits << 16 | repeat_bits << 8 | np.minimum(features.lengths // 4, 4)
    )
    shape_hashes = [
        splitmix64_mix(pattern_bits),
        splitmix64_mix(-repeat_bits),
        ngram_hashes(shapes, features.places, 2),
    ]
    word_indices = features.hashes.view(np.int64) & WORD_SLOTS - 1
    shape_indices = [
        WORD_SLOTS + (hashes.view(np.int64) & SHAPE_SLOTS - 1)
        for hashes in shape_hashes
    ]
    return [
        word_indices,
        FIRST_FAULT_SLOT
        + _pack_flags(features.faults.values()) % 2 ** len(DEFECT_TYPES),
        *shape_indices,
    ]


def _pack_flags(flags: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(lambda bits, flag: bits << 1 | flag, flags, np.int64(1))


def _build_training_examples(
    texts: DataFrame,
    labellers: Sequence[Labeller],
    label_model: LabelModel,
    limit: int,
    seed: int,
) -> pa.Table:
    """Collect up to ``limit`` soft-labelled examples, with feature counts divided by word count."""

    def build_examples(batch: pa.Array) -> pa.Array:
        features = WordFeatures(batch)
        row_offsets = features.words.owners * (BIAS_INDEX + 1)
        flat_indices = np.concatenate(
            [
                row_offsets + indices
                for indices in (*_compute_feature_indices(features), BIAS_INDEX)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        doc_indices, feature_indices = np.divmod(flat_indices, BIAS_INDEX + 1)
        sizes = np.bincount(doc_indices, minlength=len(batch))
        fields = {
            "label": pa.array(
                label_model.posterior(apply_labellers(features, labellers))
            ),
            "slots": to_lists(feature_indices.astype(np.int16), sizes),
            "shares": to_lists(
                (counts / features.words.counts[doc_indices]).astype(np.float32), sizes
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = "label double, slots array<smallint>, shares array<float>"
    example = map_values(col("text"), lambda: build_examples, schema).alias("example")
    examples = texts.select(random_order(seed, "doc_id", "text").alias("draw"), example)
    return examples.orderBy("draw").limit(limit).select("example.*").toArrow()


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    batches = [
        Examples(
            np.asarray(batch["label"]),
            list_sizes(batch["slots"]),
            *(np.asarray(batch[name].flatten()) for name in ("slots", "shares")),
        )
        for batch in examples.to_batches(EXAMPLES_PER_BATCH)
    ]
    prior = np.repeat(
        [0.0, FAULT_PRIOR, 1.0], [FIRST_FAULT_SLOT + 1, 2 ** len(DEFECT_TYPES) - 1, 1]
    )
    penalty = np.where(np.arange(len(prior)) < WORD_SLOTS, WORD_PENALTY, SHAPE_PENALTY)
    return fit_logistic(batches, prior, penalty)
