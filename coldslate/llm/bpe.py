"""Byte-level BPE for corpora: encoding, decoding and incremental re-encoding after edits.

Token ids match those of tiktoken for the same rank file, without special tokens. They are packed
as little-endian unsigned 32-bit integers, the format that training jobs read.
"""

import base64
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    greatest,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    substr,
)

from coldslate.llm.arrays import from_bytes, to_bytes
from coldslate.llm.frames import Kernel, map_values, sanitised_text, with_struct_fields
from coldslate.llm.prefix_encoder import BoundedCache, PrefixEncoder

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used to build the rank files. Tokens never span matches ("pieces").
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The ASCII equivalent, applied after mapping non-ASCII characters to placeholders of the same class.
ASCII_PRETOKENIZE_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?\d+| ?[^\sA-Za-z\d]+|\s+(?!\S)|\s+",
    re.ASCII,
)

# Possible first bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Longer words rarely repeat, and caching them would make memory usage unbounded.
MAX_CACHED_WORD_LENGTH = 48

TOKEN_ID_DTYPE = np.dtype("<u4")


def read_ranks(path: str | None = None) -> list[bytes]:
    """Read a rank file's tokens, indexed by id (default: multilingual, from ``TOKENIZER_DIR``)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    return [by_rank.get(rank, b"") for rank in range(max(by_rank, default=-1) + 1)]


class Tokenizer:
    """Adds token columns to documents. Rows are processed independently; nulls count as empty.

    With ``keep_prefixes``, encoded rows also include ``last_tokens``: for each byte of the text, the
    packed id of the valid last token of the piece prefix ending there. This costs four bytes per
    input byte but lets re-encoding resume mid-word, which benefits text written without spaces.
    """

    def __init__(
        self, spark: SparkSession, tokens: Sequence[bytes], keep_prefixes: bool = False
    ):
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._tokens = spark.sparkContext.broadcast(list(tokens))
        self._keep_prefixes = keep_prefixes

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the full ``text``, adding packed ``token_ids`` and ``n_tokens`` columns."""
        tokens = self._tokens
        if self._keep_prefixes:
            last_tokens = map_values(
                sanitised_text(), lambda: _Codec(tokens.value).last_tokens, "binary"
            )
            docs = docs.withColumn("last_tokens", last_tokens)
        ids = map_values(
            sanitised_text(), lambda: _Codec(tokens.value).encode, "binary"
        )
        return _with_token_count(docs.withColumn("token_ids", ids))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column. Fails on out-of-vocabulary ids."""
        tokens = self._tokens
        ids = coalesce("token_ids", lit(b""))
        decoded = map_values(ids, lambda: _Codec(tokens.value).decode, "binary")
        return encoded_df.withColumn("decoded", decoded)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` in a single Python UDF."""
        tokens = self._tokens

        def make_kernel() -> Kernel:
            codec = _Codec(tokens.value)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = codec.encode(texts)
                fields = [ids, codec.decode(ids)]
                return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

            return encode_and_decode

        result = map_values(
            sanitised_text(), make_kernel, "token_ids binary, decoded binary"
        )
        return _with_token_count(with_struct_fields(docs, result))

    def edit(
        self, encoded_df: DataFrame, start: Column, end: Column, replacement: Column
    ) -> DataFrame:
        """Replace the zero-based character range ``[start, end)`` of ``text`` with ``replacement``.

        Only the affected words are re-encoded, or only the nearby bytes with ``keep_prefixes``. The
        resulting ``token_ids`` match a full encoding of the new text. A position that is null or
        past the end is treated as the end of the text, so the edit appends.
        """
        tokens, text = self._tokens, sanitised_text()
        start = greatest(least(start, length(text)), lit(0))
        end = greatest(least(end, length(text)), start)
        parts = (
            left(text, start),
            substr(text, start + 1, end - start),
            substr(text, end + 1),
        )

        @arrow_udf("text string, token_ids binary, last_tokens binary")
        def splice(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            codec = _Codec(tokens.value)
            binary_type = pa.binary()
            result_type = pa.struct(
                {
                    "text": pa.string(),
                    "token_ids": binary_type,
                    "last_tokens": binary_type,
                }
            )
            for batch in batches:
                rows = zip(*(column.cast(pa.binary()).to_pylist() for column in batch))
                yield pa.array([codec.splice(*row) for row in rows], result_type)

        ids = coalesce("token_ids", lit(b""))
        replacement = coalesce(replacement, lit(""))
        last_tokens = (
            coalesce("last_tokens", lit(b"")) if self._keep_prefixes else lit(b"")
        )
        edited = splice(ids, last_tokens, make_valid_utf8(replacement), *parts)
        if not self._keep_prefixes:
            edited = edited.dropFields("last_tokens")
        return _with_token_count(with_struct_fields(encoded_df, edited))

    def append(self, encoded_df: DataFrame, suffix: Column) -> DataFrame:
        """Append ``suffix`` to each text using :meth:`edit`."""
        null_position = lit(None).cast("int")
        return self.edit(encoded_df, null_position, null_position, suffix)


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    count = (octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return encoded_df.withColumn("n_tokens", count)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces followed by non-whitespace. Each starts a piece regardless of
    context, so the words between them can be encoded independently and cached."""
    is_non_whitespace = np.ones(256, bool)
    is_non_whitespace[list(WHITESPACE_LEAD_BYTES)] = False
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[is_non_whitespace[data[spaces + 1]]]


def _map_distinct_words(
    texts: pa.Array, convert: Callable[[Iterable[bytes]], list[bytes]]
) -> pa.Array:
    """Convert each distinct word once, then concatenate the results for each text."""
    data, offsets = to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[_find_word_boundaries(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    words = from_bytes(data, np.diff(boundaries)).dictionary_encode()
    converted = convert(words.dictionary.to_numpy(zero_copy_only=False))
    ids, word_offsets = to_bytes(pa.array(converted, pa.binary()).take(words.indices))
    return from_bytes(ids, np.diff(word_offsets[np.searchsorted(boundaries, offsets)]))


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _iter_spans(pieces: Iterable[Sized]) -> Iterator[tuple[int, int]]:
    return pairwise(accumulate(map(len, pieces), initial=0))


def _char_class_placeholder(code_point: int) -> str:
    """Return an ASCII character of the same class. Uses Arrow's Unicode tables, which match
    tiktoken's version; those of Python's regex engines differ on thousands of rare letters.
    """
    character = chr(code_point)
    if character.isascii():
        return character
    predicates = {
        "a": pc.utf8_is_alpha,
        "0": pc.utf8_is_numeric,
        "\t": pc.utf8_is_space,
    }
    return next(
        (
            placeholder
            for placeholder, matches in predicates.items()
            if matches(character).as_py()
        ),
        "!",
    )


class _Codec:
    """Per-task encoder and decoder for batches of column values."""

    def __init__(self, tokens: Sequence[bytes]):
        self._encoder = PrefixEncoder(tokens)
        self._spellings = pa.array(tokens, pa.binary())
        self._stand_ins = BoundedCache(_char_class_placeholder)
        self._known_words = BoundedCache(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.Array:
        return _map_distinct_words(texts, self._look_up)

    def last_tokens(self, texts: pa.Array) -> pa.Array:
        def pack_last_tokens(word: bytes) -> bytes:
            return b"".join(
                _pack_token_ids(self._encoder.last_tokens(piece))
                for piece in self._split(word)
            )

        return _map_distinct_words(
            texts, lambda words: list(map(pack_last_tokens, words))
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = to_bytes(packed_ids)
        data, token_offsets = to_bytes(self._spellings.take(ids.view(TOKEN_ID_DTYPE)))
        return from_bytes(
            data, np.diff(token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])
        )

    def splice(
        self,
        ids: bytes,
        last_tokens: bytes,
        replacement: bytes,
        before: bytes,
        removed: bytes,
        after: bytes,
    ) -> tuple[bytes, bytes, bytes]:
        """Apply an edit; return the new text, ids and last tokens. ``last_tokens`` may be empty."""
        word_start = _find_word_boundaries(np.frombuffer(before, np.uint8)).max(
            initial=0
        )
        word_end = _find_word_boundaries(np.frombuffer(after, np.uint8)).min(
            initial=len(after)
        )
        affected_span = np.array([word_start, len(before) + len(removed) + word_end])
        _, token_offsets = to_bytes(
            self._spellings.take(np.frombuffer(ids, TOKEN_ID_DTYPE))
        )
        ids_start, ids_end = TOKEN_ID_DTYPE.itemsize * np.searchsorted(
            token_offsets, affected_span
        )
        last_tokens_start, last_tokens_end = TOKEN_ID_DTYPE.itemsize * affected_span

        old_last_tokens = np.frombuffer(
            last_tokens[last_tokens_start:last_tokens_end], TOKEN_ID_DTYPE
        ).tolist()
        new_ids, new_last_tokens = [], []
        for piece, piece_last_tokens in self._mend(
            old_last_tokens, before[word_start:], removed, replacement, after[:word_end]
        ):
            new_ids += self._encoder.encode(piece, piece_last_tokens)
            new_last_tokens += piece_last_tokens
        return (
            before + replacement + after,
            ids[:ids_start] + _pack_token_ids(new_ids) + ids[ids_end:],
            last_tokens[:last_tokens_start]
            + _pack_token_ids(new_last_tokens)
            + last_tokens[last_tokens_end:],
        )

    def _mend(
        self,
        old_last_tokens: list[int],
        before: bytes,
        removed: bytes,
        replacement: bytes,
        after: bytes,
    ) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each piece of the edited text with its last tokens, reusing ``old_last_tokens``
        where an original piece started or ended at the same position."""
        old_ends = dict(_iter_spans(self._split(before + removed + after)))
        old_starts = {end: start for start, end in old_ends.items()}
        length_delta = len(replacement) - len(removed)
        old_edit_end = len(before) + len(removed)
        pieces = self._split(before + replacement + after)
        for piece, (start, end) in zip(pieces, _iter_spans(pieces)):
            prefix = old_last_tokens[
                start : min(end, old_ends.get(start, 0), len(before))
            ]
            start, end = start - length_delta, end - length_delta
            if start >= old_edit_end:
                prefix = old_last_tokens[start : min(end, old_ends.get(start, 0))]
            suffix_start = max(
                start + len(prefix), old_starts.get(end, end), old_edit_end
            )
            yield piece, self._encoder.mend(
                piece,
                prefix,
                old_last_tokens[suffix_start:end] if suffix_start < end else [],
            )

    def _look_up(self, words: Iterable[bytes]) -> list[bytes]:
        cache = self._known_words
        encode = self._encode_word
        return [
            cache[word] if len(word) <= MAX_CACHED_WORD_LENGTH else encode(word)
            for word in words
        ]

    def _encode_word(self, word: bytes) -> bytes:
        pieces = self._split(word)
        if len(pieces) == 1:
            return _pack_token_ids(self._encoder.encode(word))
        return b"".join(self._look_up(pieces))

    def _split(self, word: bytes) -> list[bytes]:
        text = word.decode()
        pieces = ASCII_PRETOKENIZE_PATTERN.findall(
            text if text.isascii() else text.translate(self._stand_ins)
        )
        if len(pieces) == 1:
            return [word]
        return [text[start:end].encode() for start, end in _iter_spans(pieces)]
