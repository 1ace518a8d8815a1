"""Array-based word tokenization for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coldslate.functions.batches import flatten, splitmix64_mix
from coldslate.llm.arrays import HASH_BASE, expand_ranges, to_bytes, value_sizes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order, split on Unicode whitespace.

    Word ``i`` is ``spellings[codes[i]]`` and belongs to text ``owners[i]``. Values that depend only
    on the spelling are therefore computed once per distinct word.
    """

    spellings: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens, text_ids = flatten(pc.utf8_split_whitespace(texts))
        encoded = tokens.dictionary_encode()
        non_empty = value_sizes(tokens) > 0
        codes = np.asarray(encoded.indices)[non_empty].astype(np.intp)
        text_ids = text_ids[non_empty]
        return cls(
            encoded.dictionary,
            codes,
            text_ids,
            np.bincount(text_ids, minlength=len(texts)),
        )

    def spelled_like(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the ``spellings`` that contain a match for a regex."""
        return np.asarray(pc.match_substring_regex(self.spellings, pattern))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def places(self) -> np.ndarray:
        """Return each word's zero-based position in its text."""
        return expand_ranges(0, self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        data, offsets = to_bytes(pc.utf8_lower(self.spellings))
        byte_hashes = splitmix64_mix(expand_ranges(1, np.diff(offsets)) << 8 | data)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_hashes)])
        return splitmix64_mix(np.diff(prefix_sums[offsets]))[self.codes]


def ngram_hashes(hashes: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words ending at each word, truncated at the start of a text."""
    ngrams = hashes.copy()
    for lag in range(1, width):
        lagged = hashes[:-lag] * np.uint64(pow(HASH_BASE, lag, 2**64))
        lagged[positions[lag:] < lag] = 0
        ngrams[lag:] += lagged
    return splitmix64_mix(ngrams)
