"""Toxicity scoring with a lexicon, fuzzy matching and context weighting.

The lexicon contains known insults plus the words and word families that are strongly
over-represented in documents labelled toxic. Every word of a text is matched against the lexicon's
Levenshtein automaton. A match is down-weighted as its edit distance grows, inside a quotation, or
after a reporting or negation word, and is up-weighted near a second-person pronoun. A logistic
regression maps a text's matches to a probability and learns a correction for each context type.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expr,
    left,
    lit,
    log,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StructType

from coldslate.functions.batches import from_matrix, to_lists, to_matrix
from coldslate.functions.hashing import random_order, random_share
from coldslate.llm.arrays import (
    columns,
    from_bytes,
    run_start_mask,
    sizes_to_offsets,
    iter_bounded_slices,
    to_bytes,
    value_sizes,
)
from coldslate.llm.copy_groups import deduplicate_similar_texts
from coldslate.llm.frames import (
    TEXT_BYTES_PER_BATCH,
    Kernel,
    map_values,
    spare_name,
    sanitised_text,
)
from coldslate.llm.lexicon import LexiconAutomaton
from coldslate.llm.logistic import Examples, fit_logistic
from coldslate.llm.words import Words
from coldslate.operators.joins import broadcast_limit
from coldslate.operators.lookup import Lookup, VectorSlice, add_with_vectors
from coldslate.runtime import write_scratch_table
from coldslate.schemas import column_names

# Common English insults, treated as toxic unless the labels show them to be harmless.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

# Context cues: words that address the reader, and words that report or negate what follows.
SECOND_PERSON_WORDS = ("you", "your", "you're", "youre", "yourself")
DISTANCING_WORDS = (
    "said",
    "says",
    "wrote",
    "writes",
    "called",
    "calls",
    "quote",
    "quoted",
    "word",
    "term",
    "slur",
    "not",
    "never",
    "isn't",
    "aren't",
)

# Matches within this many words of each other are summed into one window score.
CONTEXT_WINDOW = 8

# Maximum lookback from a match, in words, for a second-person word, distancing word or open quote.
ADDRESSING_WINDOW = 5
DISTANCING_WINDOW = 3
LONGEST_QUOTATION = 40

# Match weight by context, in order of precedence: quoted, distanced, second-person, no context.
CONTEXT_FACTORS = (0.15, 0.3, 2.0, 1.0)

# Prior match weights at edit distances 0, 1 and 2, before fitting to labels.
EDIT_DISCOUNTS = (1.0, 0.9, 0.6)

# Word delimiters. Excludes symbols that can substitute for a letter (@ $ * !).
SEPARATORS = b",.;:?()[]{}</\\|=_~-"

WORD_COUNTS_SCHEMA = "word string, toxic long, clean long"

# Every task holds the full automaton in memory, at a few kilobytes per term.
MAX_TERMS = 100_000

# Words sharing a prefix of one of these lengths form a family, if there are enough of them.
STEM_LENGTHS = (5, 6, 7, 8)
MIN_FAMILY_WORDS = 3

# Default logistic regression weights: the bias, then one coefficient per feature.
PRIOR_WEIGHTS = (-3.5, 3.0, 2.0, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """``strengths[term, edits]`` is the weight of a match. ``exceptions`` overrides it for fuzzy
    matches seen in training, such as a common word one edit from an insult. Exceptions grow with
    the training data, so they stay in a DataFrame of ``token`` and a one-strength ``vector``.
    """

    terms: tuple[str, ...]
    strengths: np.ndarray
    exceptions: DataFrame | None
    weights: np.ndarray

    @classmethod
    def from_terms(cls, terms: Sequence[str] = SEED_TERMS) -> "ToxicityModel":
        """Build a model with default weights, without labelled data."""
        strengths = np.tile(EDIT_DISCOUNTS, (len(terms), 1))
        return cls(
            tuple(term.lower() for term in terms),
            strengths,
            None,
            np.array(PRIOR_WEIGHTS),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` from 0 to 1, and ``predicted``, which is 1 for a score of 0.5 or more.

    Each row is scored independently on its full text; null and empty texts have no matches. A text
    without spaces or punctuation is treated as one word, regardless of length.
    """
    features_col, (bias, *coefs) = spare_name("features"), model.weights.tolist()
    logit = bias + sum(col(features_col)[i] * coef for i, coef in enumerate(coefs))
    scored = _with_features(docs, model, features_col).withColumn(
        "score", 1 / (1 + exp(-logit))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int")).drop(
        features_col
    )


def _with_features(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """Add :meth:`ToxicityDetector.features` as column ``name``. Exceptions are broadcast if they
    fit the broadcast limit; otherwise each batch is joined to those for its own fuzzy matches.
    """
    base_model = replace(model, exceptions=None)
    exceptions = model.exceptions
    size_bytes = (
        exceptions and exceptions.agg(F.sum(octet_length("token") + 100)).first()[0]
    )
    if not size_bytes or size_bytes <= broadcast_limit(docs.sparkSession):
        overrides = (
            {token: value for token, (value,) in exceptions.collect()}
            if size_bytes
            else {}
        )
        broadcast_overrides = docs.sparkSession.sparkContext.broadcast(overrides)

        def make_kernel() -> Kernel:
            return ToxicityDetector(
                base_model, broadcast_overrides.value
            ).listed_features

        return docs.withColumn(
            name, map_values(sanitised_text(), make_kernel, "array<double>")
        )

    def featurize(batch: pa.Table, vectors: Mapping[str, VectorSlice]) -> pa.Table:
        tokens, strengths = vectors["exceptions"]
        detector = ToxicityDetector(
            base_model, dict(zip(tokens.to_pylist(), strengths[:, 0]))
        )
        texts = batch["whole"].combine_chunks()
        chunks = iter_bounded_slices(value_sizes(texts), TEXT_BYTES_PER_BATCH)
        return pa.table(
            {name: pa.chunked_array(detector.listed_features(texts[x]) for x in chunks)}
        )

    fuzzy = map_values(
        sanitised_text(),
        lambda: ToxicityDetector(base_model).near_misses,
        "array<string>",
    )
    df = docs.select(
        struct("*").alias("own"), sanitised_text().alias("whole"), fuzzy.alias("near")
    )
    lookups = {"exceptions": Lookup(exceptions, 1, col("near"), size_bytes)}
    schema = StructType.fromDDL(f"{name} array<double>")
    return add_with_vectors(df, lookups, featurize, schema, ["whole", "near"]).select(
        "own.*", name
    )


def fit_toxicity_model(
    labelled_docs: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_terms: int | None = MAX_TERMS,
    max_exceptions: int | None = None,
    max_training_docs: int = 50_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on rows with ``text`` and a ``toxic`` label, ignoring rows with a null label.

    Word counts cover all rows and words of any length, after exact and near-duplicate texts are
    deduplicated. The model keeps every significant word and every fuzzy match, and its final
    weights are fitted on at most ``max_training_docs`` deduplicated texts. If either class is
    missing, only the seed terms are used. The model is never truncated: more than ``max_terms``
    learned words, or more than ``max_exceptions`` fuzzy matches (if set), raise a ``ValueError``
    before they are collected.
    """
    docs = labelled_docs.filter(col("toxic").isNotNull()).select(
        sanitised_text().alias("text"), (col("toxic").cast("int") > 0).alias("toxic")
    )
    docs = deduplicate_similar_texts(docs, within="toxic")
    counts = write_scratch_table(_count_words(docs), "word-counts")
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return ToxicityModel.from_terms(seed_terms)

    # Derive the base rate from the word counts, not the rows, so it is deduplicated the same way.
    base_rate = toxic_total / (toxic_total + clean_total)
    strengths = _learn_terms(counts, base_rate, seed_terms, max_terms)
    model = _learn_fuzzy_matches(counts, base_rate, strengths, max_exceptions)

    sample = docs.filter(random_share(seed, "text") * docs.count() < max_training_docs)
    sample = _with_features(sample, model, "x")
    sample = sample.select(random_order(seed, "text").alias("draw"), "x", "toxic")
    examples = sample.orderBy("draw", "toxic").limit(max_training_docs).toArrow()
    design_matrix = np.insert(
        to_matrix(examples["x"], len(PRIOR_WEIGHTS) - 1), 0, 1.0, axis=1
    )
    training_data = Examples.dense(
        design_matrix, np.asarray(examples["toxic"]).astype(float)
    )
    return replace(
        model, weights=fit_logistic([training_data], model.weights, penalty=1.0)
    )


def split_words(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Tokenize texts; also return the vocabulary, lowercased and with outer punctuation trimmed."""
    data, offsets = to_bytes(texts)
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[list(SEPARATORS)] = ord(" ")
    words = Words.of(
        from_bytes(byte_map.take(data), np.diff(offsets)).view(pa.string())
    )
    return words, pc.utf8_trim(
        pc.utf8_lower(words.spellings), "\"'“”‘’„«»!¡¿#$%&*+>@^`…—–"
    )


class ToxicityDetector:
    """Per-task state for finding and weighting lexicon matches in batches of texts."""

    def __init__(
        self, model: ToxicityModel, exceptions: Mapping[str, float] | None = None
    ):
        self._model = model
        self._match = LexiconAutomaton(model.terms).match
        self._exceptions = exceptions or {}

    def near_misses(self, texts: pa.Array) -> pa.Array:
        """Return each text's fuzzy matches: words that match a term at a non-zero edit distance."""
        words, vocab = split_words(texts)
        distances = [(self._match(word) or (0, 0))[0] for word in vocab.to_pylist()]
        is_fuzzy = np.array(distances, bool)[words.codes]
        return to_lists(vocab.take(words.codes[is_fuzzy]), words.total(is_fuzzy))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return ``log1p`` of each text's summed match weights: overall, in the highest-scoring
        window, and for quoted, distanced and second-person matches."""
        words, vocab = split_words(texts)
        model = self._model
        strengths = np.zeros(len(vocab))
        for code, word in enumerate(vocab.to_numpy(zero_copy_only=False)):
            if match := self._match(word):
                edits, term_id = match
                strengths[code] = self._exceptions.get(
                    word, model.strengths[term_id, edits]
                )

        hits = np.flatnonzero((strengths > 0)[words.codes])
        contexts = _MatchContext(words, vocab, hits).kinds()
        doc_ids = words.owners[hits]
        weights = strengths[words.codes[hits]] * np.take(CONTEXT_FACTORS, contexts)
        window_sums = weights.copy()
        for lag in range(1, min(CONTEXT_WINDOW, len(hits) - 1) + 1):
            in_window = (hits[lag:] - hits[:-lag] <= CONTEXT_WINDOW) & (
                doc_ids[lag:] == doc_ids[:-lag]
            )
            window_sums[lag:] += in_window * weights[:-lag]
            window_sums[:-lag] += in_window * weights[lag:]
        window_max = np.zeros(len(texts))
        np.maximum.at(window_max, doc_ids, window_sums)
        by_context = np.zeros((len(texts), len(CONTEXT_FACTORS)))
        np.add.at(by_context, (doc_ids, contexts), weights)
        return np.log1p(
            np.column_stack([by_context.sum(axis=1), window_max, by_context[:, :-1]])
        )

    def listed_features(self, texts: pa.Array) -> pa.Array:
        return from_matrix(self.features(texts))


class _MatchContext:
    """Classifies each match by the surrounding words in the same text."""

    def __init__(self, words: Words, vocab: pa.Array, hits: np.ndarray):
        self._words = words
        self._bare = vocab
        self._hits = hits
        offsets = sizes_to_offsets(words.counts)
        self._first = offsets[words.owners[hits]]
        self._last = offsets[words.owners[hits] + 1] - 1

    def kinds(self) -> np.ndarray:
        """Return each match's context type as an index into ``CONTEXT_FACTORS``."""
        second_person = self._among(SECOND_PERSON_WORDS)
        distancing = self._among(DISTANCING_WORDS)
        is_second_person = self._latest(second_person, -ADDRESSING_WINDOW, 1) >= 0
        is_distanced = self._latest(distancing, -DISTANCING_WINDOW, -1) >= 0
        return np.select([self._quoted(), is_distanced, is_second_person], [0, 1, 2], 3)

    def _quoted(self) -> np.ndarray:
        """Return whether a quotation opens before each match and closes only at or after it."""
        opening = self._words.spelled_like("^[\"'“‘„«].|^[“„«]")
        closing = self._words.spelled_like("[\"'”’»]!*$|.“$")
        open_positions = self._latest(opening, -LONGEST_QUOTATION, 0)
        is_open = self._latest(closing, -LONGEST_QUOTATION, -1) < open_positions
        return is_open & (self._latest(closing, 0, LONGEST_QUOTATION) >= 0)

    def _among(self, cue_words: Sequence[str]) -> np.ndarray:
        return np.asarray(pc.is_in(self._bare, pa.array(cue_words)))

    def _latest(
        self, vocab_mask: np.ndarray, min_offset: int, max_offset: int
    ) -> np.ndarray:
        """Return the last position of a ``vocab_mask`` word in each match's offset range, or -1."""
        positions = np.append(-1, np.flatnonzero(vocab_mask[self._words.codes]))
        window_ends = np.minimum(self._hits + max_offset, self._last)
        last_pos = positions[np.searchsorted(positions, window_ends, "right") - 1]
        return np.where(
            last_pos >= np.maximum(self._hits + min_offset, self._first), last_pos, -1
        )


def _count_words(docs: DataFrame) -> DataFrame:
    """Compute each word's document frequency in ``toxic`` and ``clean`` texts."""
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    return (
        docs.mapInArrow(_count_words_in_batches, WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .agg(*sums)
    )


def _count_words_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_bounded_slices(
            value_sizes(batch["text"]), TEXT_BYTES_PER_BATCH
        ):
            words, vocab = split_words(batch["text"][chunk])
            encoded = vocab.dictionary_encode()
            n_docs = len(words.counts)
            keys = np.sort(
                np.asarray(encoded.indices, np.int64)[words.codes] * n_docs
                + words.owners
            )
            codes, doc_ids = np.divmod(keys[run_start_mask(keys)], n_docs)
            labels, tokens = (
                np.asarray(batch["toxic"][chunk])[doc_ids],
                encoded.dictionary,
            )
            counts = [
                np.bincount(codes[mask], minlength=len(tokens))
                for mask in (labels, ~labels)
            ]
            counts_batch = pa.record_batch(
                [tokens, *counts], column_names(WORD_COUNTS_SCHEMA)
            )
            yield counts_batch.filter(value_sizes(tokens) > 0)


def _term_strengths(
    counts: pa.Table, base_rate: float, prior: np.ndarray | float
) -> np.ndarray:
    """Score each word's toxic rate on a scale from the base rate (0) to always toxic (1).

    Rare words are smoothed with one pseudo-document of strength ``prior``. Squaring keeps weakly
    associated words from accumulating in a long text.
    """
    toxic, clean = columns(counts, "toxic", "clean")
    excess = toxic - clean * base_rate / (1 - base_rate)
    return ((excess + np.sqrt(prior)) / (toxic + clean + 1)).clip(0) ** 2


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of the counts against the base rate, or 0 unless the toxic
    rate is more than halfway from the base rate to 1."""
    toxic_rate = col("toxic") / (col("toxic") + col("clean"))
    clean_llr = coalesce(
        col("clean") * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    llr = col("toxic") * log(toxic_rate / base_rate) + clean_llr
    return when(toxic_rate > (1 + base_rate) / 2, llr).otherwise(0.0)


def _learn_terms(
    counts: DataFrame,
    base_rate: float,
    seed_terms: Sequence[str],
    max_terms: int | None,
) -> dict[str, float]:
    """Return strengths for the seed terms and for words that occur mostly in toxic texts.

    A word or its family must be significant enough that fewer than one such result is expected by
    chance across the whole vocabulary.
    """
    llr = _log_likelihood_ratio(base_rate)
    threshold = np.log(counts.count() + 1)

    stems = counts.withColumn("stem", explode(lit(list(STEM_LENGTHS))))
    stems = stems.filter("stem <= length(word)").withColumn(
        "stem", left("word", "stem")
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    families = stems.groupBy("stem").agg(*sums, expr("count_if(toxic > 0) AS members"))
    # One text can contain several members, so double the significance threshold for families.
    families = families.filter(
        (col("members") >= MIN_FAMILY_WORDS) & (llr > 2 * threshold)
    )
    excess = col("toxic") - col("clean") * (base_rate / (1 - base_rate))
    prior = (excess / (col("toxic") + col("clean") + 1)) ** 2
    members = stems.filter("toxic > 0").join(
        families.select("stem", prior.alias("prior")), "stem"
    )

    seeds = [term.lower() for term in seed_terms]
    is_seed = col("word").isin(seeds)
    significant = counts.filter(is_seed | (llr > threshold)).select(
        "*", is_seed.cast("double")
    )
    selected = (
        members.drop("stem").union(significant).groupBy(counts.columns).max("prior")
    )
    _check_size(selected.filter(~is_seed), max_terms, "max_terms")
    terms = selected.orderBy(~is_seed, llr.desc(), "word").toArrow()
    strengths = _term_strengths(terms, base_rate, np.asarray(terms["max(prior)"]))
    return dict.fromkeys(seeds, 1.0) | dict(
        zip(terms["word"].to_pylist(), strengths.tolist())
    )


def _learn_fuzzy_matches(
    counts: DataFrame,
    base_rate: float,
    lexicon: dict[str, float],
    max_exceptions: int | None,
) -> ToxicityModel:
    """Learn fuzzy match strengths by running the training vocabulary through the automaton.

    Observed variants get their own strength. Unseen ones are weighted like the rare variants of
    the same term.
    """
    terms = tuple(term for term, strength in lexicon.items() if strength > 0)

    def find_fuzzy_matches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        match = LexiconAutomaton(terms).match
        for batch in filter(len, batches):
            edits, term = np.array(
                [match(word) or (0, 0) for word in batch["word"].to_pylist()]
            ).T
            annotated = batch.append_column("edits", edits).append_column("term", term)
            yield annotated.filter(edits > 0)

    schema = "word string, toxic long, clean long, edits long, term long"
    variants = counts.mapInArrow(find_fuzzy_matches, schema)
    variants = write_scratch_table(variants, "near-misses")
    doc_frequency = col("toxic") + col("clean")

    strengths = np.outer([lexicon[term] for term in terms], EDIT_DISCOUNTS)
    # Safe to collect: at most two rows per term, and the term count has already been checked.
    rare = variants.filter(doc_frequency <= 2).groupBy("term", "edits")
    rare = rare.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).toArrow()
    strengths[tuple(columns(rare, "term", "edits"))] *= _term_strengths(
        rare, base_rate, 1.0
    )

    _check_size(variants, max_exceptions, "max_exceptions")

    def score_variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _term_strengths(
                batch, base_rate, strengths[tuple(columns(batch, "term", "edits"))]
            )
            yield pa.record_batch(
                {"token": batch["word"], "vector": from_matrix(scores[:, None])}
            )

    exceptions = write_scratch_table(
        variants.mapInArrow(score_variants, "token string, vector array<double>"),
        "seen",
    )
    return ToxicityModel(terms, strengths, exceptions, np.array(PRIOR_WEIGHTS))


def _check_size(words: DataFrame, limit: int | None, limit_name: str) -> None:
    if limit is not None and (count := words.count()) > limit:
        raise ValueError(
            f"the model needs {count} words where {limit_name} allows {limit}"
        )
