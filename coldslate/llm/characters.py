"""Character-level quality checks that also work on texts with few, well-separated words."""

import zlib

import numpy as np
import pyarrow as pa

from coldslate.llm.arrays import to_bytes, value_sizes
from coldslate.llm.words import Words

DEFECT_TYPES = ("numeric", "blob", "monotone", "scrambled")

NUMERIC_PATTERN = r"^\PL*\pN\PL*$"

# A blob is a very long run of ASCII, or a word that alternates between letters and digits or
# between lower and upper case.
BLOB_PATTERN = (
    r"[!-~]{50}|(?:[0-9][A-Za-z]+){2}|(?:[A-Za-z][0-9]+){2}|(?:[a-z]{1,2}[A-Z]+){2}"
)

# A word of at least MONOTONE_BYTES is monotone (repetitive) if it has at most two distinct
# characters, or if it compresses to less than MONOTONE_SHARE of its size.
MONOTONE_BYTES, MONOTONE_SHARE = 20, 0.25

# Vowels outnumber rare consonants in natural Latin-script text; the reverse holds for random
# letters. 0xC3 is the UTF-8 lead byte of accented letters, which are mostly vowels.
VOWELS = b"aeiouyAEIOUY\xc3"
RARE_CONSONANTS = b"bfgjkpqvwxzBFGJKPQVWXZ"
MIN_LETTERS = 24


def detect_character_defects(words: Words) -> dict[str, np.ndarray]:
    """Return a boolean mask of the affected words for each defect type.

    If a defect covers at least half of a text's bytes, all words in that text are flagged, so that
    a single large blob outweighs the few words around it.
    """
    sizes = value_sizes(words.spellings)
    vocab_masks = [
        words.spelled_like(NUMERIC_PATTERN),
        words.spelled_like(BLOB_PATTERN),
        _is_monotone(words.spellings),
    ]
    word_bytes = sizes[words.codes]
    text_bytes = words.total(word_bytes)

    def flag_words(vocab_mask: np.ndarray) -> np.ndarray:
        word_mask = vocab_mask[words.codes]
        defect_bytes = np.bincount(
            words.owners[word_mask], word_bytes[word_mask], len(text_bytes)
        )
        return word_mask | np.repeat(2 * defect_bytes >= text_bytes, words.counts)

    n_vowels, n_rare = (
        words.total(_count_letters(words, letters))
        for letters in (VOWELS, RARE_CONSONANTS)
    )
    is_scrambled = (n_rare > n_vowels) & (
        n_rare + n_vowels >= np.maximum(MIN_LETTERS, text_bytes / 3)
    )
    return dict(
        zip(
            DEFECT_TYPES,
            [*map(flag_words, vocab_masks), np.repeat(is_scrambled, words.counts)],
        )
    )


def _is_monotone(vocabulary: pa.Array) -> np.ndarray:
    def is_repetitive(word: str) -> bool:
        data = word.encode()
        return len(set(word)) <= 2 or len(
            zlib.compress(data, 1)
        ) < MONOTONE_SHARE * len(data)

    mask = value_sizes(vocabulary) >= MONOTONE_BYTES
    mask[np.flatnonzero(mask)] = list(
        map(is_repetitive, vocabulary.filter(mask).to_pylist())
    )
    return mask


def _count_letters(words: Words, letters: bytes) -> np.ndarray:
    """Count the bytes of each word that appear in ``letters``."""
    data, offsets = to_bytes(words.spellings)
    cumulative_counts = np.cumsum(
        np.isin(np.arange(256), list(letters)).take(data), dtype=np.int32
    )
    return np.diff(np.append(0, cumulative_counts)[offsets])[words.codes]
