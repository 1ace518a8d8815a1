"""Heuristic text quality labellers, and a label model that estimates their accuracy."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coldslate.functions.batches import splitmix64_mix
from coldslate.llm.arrays import run_start_mask, find_runs
from coldslate.llm.characters import detect_character_defects
from coldslate.llm.logistic import sigmoid
from coldslate.llm.words import Words, ngram_hashes

# ABSTAIN means a one-sided labeller did not fire, which can be informative. UNSURE carries no
# information: the text is too short for the labeller or falls between its two ranges.
BAD, GOOD, ABSTAIN, UNSURE = range(4)

# Word shape patterns for any script that separates words. Each feature is one bit of the shape.
WORD_FEATURE_PATTERNS = {
    "plain": r"^[\p{Pi}\p{Ps}\"'¿¡]*[\pL\pM\pN]+([-'’.,][\pL\pM\pN]+)*[\p{Pf}\p{Pe}\"']?"
    r"[.,;:!?…।]?[\p{Pi}\p{Pf}\p{Pe}\"']?$|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]{4}",
    "brief": r"^\p{Ll}{1,3}[.,]?$",
    "noisy": r"[^\pL\pM\pN.,\"'\p{Pf}\p{Pe}]{2}|^[^\pL\pM\pN]+$",
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "final": r"[\pL\pM\pN][.!?…。।][\p{Pf}\"')]?$",
}


class WordFeatures:
    """Per-word features for a batch of texts, used by the labellers and the scorer."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        self.places = words.places()
        self.hashes = words.hashes()
        self.lengths = np.asarray(pc.utf8_length(words.spellings))[words.codes]
        self.flags = {
            name: words.spelled_like(pattern)[words.codes]
            for name, pattern in WORD_FEATURE_PATTERNS.items()
        }
        self.faults = detect_character_defects(words)
        self.faulty = np.logical_or.reduce(list(self.faults.values()))
        # Numbers and addresses count as plain words unless most of the text's words are defective.
        mostly_defective = 2 * words.total(self.faulty) > words.counts
        self.flags["plain"] &= ~(
            self.faulty & np.repeat(mostly_defective, words.counts)
        )
        self.flags["stutter"] = ~run_start_mask(self.hashes, words.owners)
        self.flags["echo"] = self._seen_before(
            ngram_hashes(self.hashes, self.places, 3)
        )
        self.flags["known"] = self._seen_before(self.hashes)

    def share(self, flag: str) -> np.ndarray:
        """Return the fraction of each text's words that have ``flag`` set."""
        return self.words.total(self.flags[flag]) / np.maximum(self.words.counts, 1)

    def _seen_before(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that occurred earlier in the same text."""
        keys = hashes + splitmix64_mix(self.words.owners)
        order = np.argsort(keys)
        seen = np.ones(len(keys), bool)
        seen[np.minimum.reduceat(order, find_runs(keys[order])[0])] = False
        return seen


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes bad or good only if its measure is in that closed range."""

    name: str
    measure: Callable[[WordFeatures], np.ndarray]
    bad: tuple[float, float] | None = None
    good: tuple[float, float] | None = None
    min_words: int = 1

    def vote(self, evidence: WordFeatures) -> np.ndarray:
        values = self.measure(evidence)
        votes = np.full(
            len(values), UNSURE if self.good and self.bad else ABSTAIN, np.int8
        )
        for vote, bounds in ((GOOD, self.good), (BAD, self.bad)):
            if bounds:
                votes[(bounds[0] <= values) & (values <= bounds[1])] = vote
        votes[evidence.words.counts < self.min_words] = UNSURE
        return votes


def _non_repeated_word_ratio(evidence: WordFeatures) -> np.ndarray:
    """Return the fraction of words that are plain and repeat no adjacent word or prior trigram."""
    flags, words = evidence.flags, evidence.words
    non_repeated = flags["plain"] & ~flags["stutter"] & ~flags["echo"]
    return words.total(non_repeated) / np.maximum(words.counts, 1)


def _lexical_richness(evidence: WordFeatures) -> np.ndarray:
    """Compute Herdan's C (log type-token ratio), which is largely independent of text length."""
    distinct_counts = evidence.words.total(~evidence.flags["known"])
    return np.log(np.maximum(distinct_counts, 1)) / np.log(
        np.maximum(evidence.words.counts, 2)
    )


def _defective_word_ratio(evidence: WordFeatures) -> np.ndarray:
    return evidence.words.total(evidence.faulty) / np.maximum(evidence.words.counts, 1)


LABELLERS = (
    Labeller(
        "plain_words",
        lambda features: features.share("plain"),
        bad=(0, 0.65),
        good=(0.85, 1),
    ),
    Labeller("symbols", lambda features: features.share("noisy"), bad=(0.25, 1)),
    Labeller(
        "shouting",
        lambda features: features.share("capitals"),
        bad=(0.5, 1),
        min_words=3,
    ),
    Labeller(
        "stutter", lambda features: features.share("stutter"), bad=(0.3, 1), min_words=4
    ),
    Labeller(
        "repeated_phrases",
        lambda features: features.share("echo"),
        (0.5, 1),
        (0, 0.2),
        10,
    ),
    Labeller(
        "vocabulary", _lexical_richness, bad=(0, 0.72), good=(0.85, 1), min_words=10
    ),
    Labeller("fresh_words", _non_repeated_word_ratio, bad=(0, 0.6), good=(0.8, 1)),
    Labeller(
        "function_words",
        lambda features: features.share("brief"),
        (0, 0.06),
        (0.12, 0.7),
        20,
    ),
    Labeller(
        "sentences",
        lambda features: features.share("final"),
        (0, 0.005),
        (0.02, 0.3),
        40,
    ),
    Labeller("characters", _defective_word_ratio, bad=(0.6, 1)),
)


def apply_labellers(
    evidence: WordFeatures, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labeller."""
    votes = np.column_stack([labeller.vote(evidence) for labeller in labellers])
    # Discard GOOD votes on fully defective texts so gibberish isn't rewarded for low repetition.
    votes[(votes == GOOD) & (_defective_word_ratio(evidence) == 1)[:, None]] = UNSURE
    return votes


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: votes are conditionally independent given a text's latent quality.

    ``chances[j, quality, vote]`` is the probability of that vote from labeller ``j``.
    """

    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, steps: int = 200
    ) -> "LabelModel":
        """Fit by expectation-maximisation over distinct vote patterns, weighted by ``counts``.

        Initialises from a soft majority vote in which BAD counts double. Pseudo-counts that assume
        mostly accurate labellers prevent label switching and stabilise the fit on tiny corpora.
        """
        one_hot_votes = np.eye(4, 3)[votes]
        pseudo_counts = np.array([[2.0, 0.5, 1.5], [0.05, 2.45, 1.5]])
        p_good = sigmoid(
            one_hot_votes[:, :, GOOD].sum(axis=1)
            - 2 * one_hot_votes[:, :, BAD].sum(axis=1)
        )
        for _ in range(steps):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("qp,pjv->jqv", class_counts, one_hot_votes) + pseudo_counts
            )
            good_prior = (class_counts[GOOD].sum() + 3) / (counts.sum() + 4)
            model = cls(
                float(good_prior), vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < 1e-9:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each text is good."""
        log_likelihood_ratios = np.pad(
            np.log(self.chances[:, GOOD] / self.chances[:, BAD]), [(0, 0), (0, 1)]
        )
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + log_likelihood_ratios[np.arange(len(log_likelihood_ratios)), votes].sum(
                axis=1
            )
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.chances[:, :, :ABSTAIN] * np.array(
            [[1 - self.good_share], [self.good_share]]
        )
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))
