"""Test that the suffix sort finds the same duplicate windows as a brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldslate.llm import queries, queries_sql
from coldslate.llm.arrays import expand_ranges, sizes_to_offsets
from coldslate.llm.radix import find_duplicate_suffixes, iter_leading_digit_runs
from coldslate.llm.suffixes import remove_repeated_text, with_deduplicated_bytes
from tests.llm.support import (
    documents,
    generate_prose,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, rows
from tests.test_retries import fail_first_attempt


def brute_force(texts: dict[int, str | None], depth: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        content, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(content) - depth + 1):
            if (window := content[start : start + depth]) in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + depth))
            seen.add(window)
        boundaries = [0, *(offset for span in spans for offset in span), len(content)]
        kept_bytes = b"".join(
            content[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )
        results.append((doc_id, spans, kept_bytes))
    return results


def edge_case_texts() -> dict[int, str | None]:
    passage = generate_prose(60, 1)
    long_text = generate_prose(30_000, 2)
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 101,
        "ab" * 3000,
        "\0" * 300,
        long_text,
    ]
    texts += [
        long_text[1000:70_000] + passage + long_text[5:180],
        passage[:80],
        passage[80:],
        "é" * 200,
    ]
    texts += [
        generate_prose(9, 10 + n) + passage + generate_prose(9, 100 + n)
        for n in range(60)
    ] + [passage] * 120
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("bucket_suffixes", [1_000_000, 150])
def test_edge_cases_and_frequent_passage_match_brute_force(
    spark, either_scale, bucket_suffixes
):
    texts = edge_case_texts()
    result = with_deduplicated_bytes(
        documents(spark, texts.items()), bucket_suffixes=bucket_suffixes
    )
    assert rows(result, "doc_id", "removed_spans", "kept_bytes") == brute_force(
        texts, 100
    )


@pytest.mark.parametrize("depth", [1, 7, 12])
def test_deduplicates_short_windows_of_binary_alphabet_with_task_retries(
    spark, as_if_large, depth
):
    rng = random.Random(depth)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(90))) for n in range(80)}
    docs = fail_first_attempt(documents(spark, texts.items()).repartition(3))
    result = with_deduplicated_bytes(docs, depth, bucket_suffixes=400)
    assert rows(result, "doc_id", "removed_spans", "kept_bytes") == brute_force(
        texts, depth
    )


@settings(deadline=None)
@given(st.text("ab", max_size=120), st.integers(1, 20))
def test_radix_sort_finds_all_duplicates_after_first_occurrence(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    actual = find_duplicate_suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, starts == 0, depth
    )
    assert sorted(actual) == [
        pos for pos in starts if text.find(text[pos : pos + depth]) < pos
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=60), min_size=1, max_size=6), st.integers(1, 12)
)
def test_runs_cover_all_windows_and_equal_windows_share_leading_digit(texts, depth):
    joined = "".join(texts)
    offsets = sizes_to_offsets(list(map(len, texts)))
    data = np.frombuffer(joined.encode(), np.uint8)
    digit_by_window = {}
    covered = []
    for starts, sizes, run_digits in iter_leading_digit_runs(data, offsets, depth):
        for start, digit in zip(
            expand_ranges(starts, sizes), np.repeat(run_digits, sizes)
        ):
            assert (
                digit_by_window.setdefault(joined[start : start + depth], digit)
                == digit
            )
            covered.append(start)
    assert covered == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - depth + 1)
    ]


def test_deduplication_preserves_valid_utf8_and_other_columns(spark):
    # The characters before the passage share their last UTF-8 byte; those after share their first.
    passage = generate_prose(30, 3)
    texts = [
        (1, f"ä{passage}é"),
        (2, f"Start Ĥ{passage}è end"),
        (3, None),
        (None, passage),
    ]
    docs = with_clashing_columns(documents(spark, texts + texts[:1]))
    result = remove_repeated_text(docs)
    assert result.columns == docs.columns
    assert rows(result, "doc_id", "text") == [texts[0], (2, "Start  end"), *texts[2:]]
    assert set(rows(result, "removed_spans", "start", "runs")) == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert with_deduplicated_bytes(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_folder):
    expected = run_corpus_sql(queries_sql.DEDUPLICATED_BYTES_SQL, sample_folder)
    assert_same_rows(queries.repeated_passages(spark, sample_folder), expected)
