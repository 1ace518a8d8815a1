"""Test that the prefix encoder matches tiktoken, including after appends and edits."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from coldslate.llm import queries
from coldslate.llm.bpe import PRETOKENIZE_PATTERN, Tokenizer, read_ranks
from coldslate.llm.prefix_encoder import PrefixEncoder
from tests.llm.support import documents, generate_prose, with_clashing_columns
from tests.support.compare import make_dataframe, rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [
    *" \n\t 　\x1c\x85'sre1٣é語🙂.-",
    "  ",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]


def build_encoding(tokens: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def packed_ids():
    encoding = build_encoding(read_ranks())
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, read_ranks())


def random_text(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("abc", min_size=1, max_size=40),
    st.integers(0, 40),
)
def test_matches_tiktoken_for_any_vocabulary_including_unreachable_tokens(
    merged_tokens, text, prefix_len
):
    tokens = SINGLE_BYTES + [token.encode() for token in merged_tokens]
    piece = text.encode()
    encoder = PrefixEncoder(tokens)
    assert encoder.encode(piece) == build_encoding(tokens).encode_ordinary(text)
    prefix_tokens = encoder.last_tokens(piece[:prefix_len])
    assert encoder.last_tokens(piece, prefix_tokens) == encoder.last_tokens(piece)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", max_size=60).map(str.encode), min_size=4, max_size=4),
)
def test_incremental_encoding_matches_full_encoding(merged_tokens, segments):
    encoder = PrefixEncoder(SINGLE_BYTES + [token.encode() for token in merged_tokens])
    prefix, removed, inserted, suffix = segments
    old_tokens = encoder.last_tokens(prefix + removed + 3 * suffix)
    piece = prefix + inserted + 3 * suffix
    prefix_tokens = old_tokens[: len(prefix)]
    suffix_tokens = old_tokens[len(prefix + removed) :]
    assert encoder.mend(piece, prefix_tokens, suffix_tokens) == encoder.last_tokens(
        piece
    )


def test_incremental_encoding_only_recomputes_near_edit(monkeypatch):
    encoder = PrefixEncoder(read_ranks())
    piece = "".join(filter(str.isalpha, generate_prose(20_000, 2))).encode()
    edited = piece[:500] + b"new" + piece[505:]
    old_tokens = encoder.last_tokens(piece)
    recomputed_sizes = []
    expected = encoder.last_tokens(edited)
    original_last_tokens = encoder.last_tokens

    def spy_last_tokens(prefix: bytes, cached_tokens: list[int]) -> list[int]:
        recomputed_sizes.append(len(prefix) - len(cached_tokens))
        return original_last_tokens(prefix, cached_tokens)

    monkeypatch.setattr(encoder, "last_tokens", spy_last_tokens)
    assert encoder.mend(edited, old_tokens[:500], old_tokens[505:]) == expected
    assert sum(recomputed_sizes) < len(piece) / 100


def test_encodes_and_decodes_edge_case_texts(spark, tokenizer, packed_ids):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "a" * 30_000,
        " " * 5000 + "x",
        "語" * 4000,
        generate_prose(40_000, 1),
        "\0",
    ]
    texts += [random_text(rng, 30) for _ in range(1500)] + ["same", "same"]
    docs = with_clashing_columns(documents(spark, enumerate(texts)).coalesce(2))
    result = tokenizer.decode(tokenizer.encode(docs))
    assert rows(result, "doc_id", "token_ids", "n_tokens", "decoded", "size") == [
        (
            doc_id,
            packed_ids(text),
            len(packed_ids(text)) // 4,
            (text or "").encode(),
            "mine",
        )
        for doc_id, text in enumerate(texts)
    ]


def test_unicode_pretokenization_matches_tiktoken(spark, tokenizer, packed_ids):
    code_points = [point for point in range(0x34000) if not 0xD800 <= point < 0xE000]
    texts = [
        "".join(f"{chr(point)}'s" for point in code_points[n::64]) for n in range(64)
    ]
    result = tokenizer.encode(documents(spark, enumerate(texts)).coalesce(2))
    assert rows(result, "doc_id", "token_ids") == list(
        enumerate(map(packed_ids, texts))
    )


def test_token_ids_match_tiktoken_after_edit_and_append(spark, tokenizer, packed_ids):
    rng = random.Random(1)
    edits = [(0, None, None, None, None)]
    expected = [(0, "e")]
    for doc_id in range(1, 800):
        text, inserted = random_text(rng, 30), random_text(rng, 4)
        start, end = sorted(rng.randrange(len(text) + 2) for _ in range(2))
        edits.append((doc_id, text, start, end, inserted))
        expected.append((doc_id, text[:start] + inserted + text[end:] + "e"))
    docs = make_dataframe(
        spark, edits, "doc_id long, text string, a int, b int, new string"
    ).coalesce(1)
    edited_df = tokenizer.edit(tokenizer.encode(docs), *map(col, ["a", "b", "new"]))
    result = rows(tokenizer.append(edited_df, lit("e")), "doc_id", "text", "token_ids")
    assert result == [(doc_id, text, packed_ids(text)) for doc_id, text in expected]


def test_edit_and_append_keep_stored_prefixes_consistent(spark, packed_ids):
    rng = random.Random(2)
    edits = [(0, None, None, None, None)]
    for doc_id in range(1, 1500):
        letters = "".join(
            filter(str.isalpha, generate_prose(rng.choice([0, 3, 80]), doc_id))
        )
        text = random_text(rng, 10) + letters + random_text(rng, 10)
        start = rng.randrange(len(text) + 2)
        inserted = rng.choice([random_text(rng, 4), "er", ""])
        edits.append((doc_id, text, start, start + rng.choice([0, 1, 3, 50]), inserted))
    docs = make_dataframe(
        spark, edits, "doc_id long, text string, a int, b int, new string"
    ).coalesce(1)
    prefix_tokenizer = Tokenizer(spark, read_ranks(), keep_prefixes=True)
    edited_df = prefix_tokenizer.edit(
        prefix_tokenizer.encode(docs), *map(col, ["a", "b", "new"])
    )
    result = rows(
        prefix_tokenizer.append(edited_df, lit("e")),
        "doc_id",
        "text",
        "token_ids",
        "last_tokens",
    )

    texts = [
        (0, "e"),
        *((n, text[:a] + new + text[b:] + "e") for n, text, a, b, new in edits[1:]),
    ]
    reencoded = dict(
        rows(
            prefix_tokenizer.encode(documents(spark, texts).coalesce(1)),
            "doc_id",
            "last_tokens",
        )
    )
    assert result == [
        (doc_id, text, packed_ids(text), reencoded[doc_id]) for doc_id, text in texts
    ]
    assert all(
        len(reencoded[doc_id]) == 4 * len(text.encode()) for doc_id, text in texts
    )


def test_accepts_empty_table_and_rejects_incomplete_vocabulary(spark, tokenizer):
    assert tokenizer.round_trip(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer(spark, SINGLE_BYTES[1:])


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, sample_folder, packed_ids
):
    expected = []
    for doc in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        ids = packed_ids(doc["text"])
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        ]
        expected.append((doc["doc_id"], len(ids) // 4, *digests))
    assert rows(queries.token_round_trip(spark, sample_folder)) == sorted(expected)
