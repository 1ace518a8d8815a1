"""Test the Jaccard and cosine similarity joins against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coldslate.llm import queries, queries_sql
from coldslate.llm.arrays import to_bytes
from coldslate.llm.components import connected_components
from coldslate.llm.embedding_dedup import (
    RotatedSignCodes,
    choose_band_bytes,
    find_embedding_duplicates,
)
from coldslate.llm.jaccard import (
    BayesianJaccard,
    posterior_tail_probability,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_classes,
)
from coldslate.llm.vectors import normalize_rows
from tests.llm.support import (
    VECTORS,
    brute_force_components,
    documents,
    generate_prose,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, make_dataframe, rows
from tests.test_retries import fail_first_attempt


def word_ngrams(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def similar(left: frozenset, right: frozenset) -> bool:
    return bool(left) and 5 * len(left & right) >= 4 * len(left | right)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(1)
    base_text = generate_prose(150, 1)
    long_text = generate_prose(40_000, 2)
    texts = [apply_random_edits(base_text, rng.randrange(4), rng) for _ in range(90)]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "Two words",
        "two WORDS",
        "words two",
        generate_prose(120, 3),
    ]
    for _ in range(14):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j k"]
    texts += [
        long_text,
        apply_random_edits(long_text, 300, rng),
        long_text[:100_000] + generate_prose(20_000, 4),
    ]
    texts += [base_text[:400] + generate_prose(40, 10 + n) for n in range(30)]
    return dict(zip(rng.sample(range(-300, 300), len(texts)), texts))


def test_jaccard_join_handles_large_cluster_chain_and_edge_cases(spark, as_if_large):
    texts = edge_case_texts()
    ngrams = {doc_id: word_ngrams(text) for doc_id, text in sorted(texts.items())}
    join = jaccard_join(
        fail_first_attempt(documents(spark, texts.items()).coalesce(2)), part_rows=16
    )
    assert rows(join.classes()) == brute_force_components(ngrams, similar)

    representatives = sorted(
        {ngram_set: doc_id for doc_id, ngram_set in reversed(ngrams.items())}.values()
    )
    pairs = [
        (a, b)
        for a, b in combinations(representatives, 2)
        if similar(ngrams[a], ngrams[b])
    ]
    expected = [
        (a, b, len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        for a, b in pairs
    ]
    assert rows(join.links()) == expected


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_prose(200, 5)
    texts = [
        (3, text),
        (1, text + " More."),
        (1, text + " More."),
        (2, None),
        (None, text),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "kept") == [
        (1, "mine"),
        (2, "mine"),
        (None, "mine"),
    ]


def test_splits_skewed_bucket_into_bounded_comparison_groups(spark):
    text = generate_prose(300, 6)
    docs = documents(
        spark, [(doc_id, f"{text} Page {doc_id}.") for doc_id in range(400)]
    )
    join = jaccard_join(docs, part_rows=10)
    assert max(size for _, size in rows(join.meetings.groupBy("meeting").count())) < 120
    assert rows(join.classes()) == [
        (doc_id, 399, 0, doc_id == 0) for doc_id in range(400)
    ]


def test_posterior_tail_probability_matches_beta_distribution():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (0, 9, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert posterior_tail_probability(0.8, 32)[matches] == pytest.approx(
            expected, rel=1e-4
        )


@pytest.mark.parametrize("shared, surviving", [(80, 1.0), (50, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    measure = BayesianJaccard(width=1)
    pairs = np.arange(1000).reshape(-1, 2)
    texts = [
        " ".join(f"w{doc_id // 2}x{i + doc_id % 2 * (90 - shared)}" for i in range(90))
        for doc_id in pairs.ravel()
    ]
    sketches = to_bytes(measure.sketch(pa.array(texts))[1])[0].reshape(len(texts), -1)
    hashes = sketches.view("u2")
    assert (hashes[::2] == hashes[1::2]).mean() == pytest.approx(
        shared / (180 - shared), abs=0.01
    )
    assert measure.may_link(sketches, *pairs.T).mean() == surviving


def close(left: tuple, right: tuple) -> bool:
    a, b = (
        np.array(vector or [], np.float32).astype(float) for vector, _ in (left, right)
    )
    if left[1] is None or left[1] != right[1] or len(a) != len(b):
        return False
    is_valid = np.isfinite([a, b]).all() and a.any() and b.any()
    return is_valid and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98


def test_embedding_dedup_handles_large_cluster_chain_and_edge_cases(spark, as_if_large):
    rng = np.random.default_rng(0)
    centre, orthogonal = np.eye(24)[:2]
    points = [*(centre + rng.normal(0, 0.03, (150, 24))), *rng.normal(size=(60, 24))]
    points += [
        np.cos(angle) * centre + np.sin(angle) * orthogonal
        for angle in np.arange(1, 3, 0.19)
    ]
    points += [centre] * 30 + [
        centre * 1e30,
        centre * 1e-30,
        -centre,
        centre[:5],
        centre[:5] * 2,
    ]
    items = [(point.tolist(), 1) for point in points]
    items += [(centre.tolist(), label) for label in (2, 2, None, None)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        *([1.0, x, *[0.0] * 22] for x in (None, np.nan, np.inf)),
    ]
    items += [(vector, 1) for vector in invalid_vectors * 2]
    items = dict(zip(rng.permutation(len(items)).tolist(), items))

    values = [(vec_id, *item) for vec_id, item in items.items()]
    vectors = with_clashing_columns(
        make_dataframe(spark, [*values, *values[:9], (None, [1.0], 1)], VECTORS)
    )
    result = rows(find_embedding_duplicates(vectors, part_rows=32))
    assert result == [*brute_force_components(items, close), (None, 0, None, True)]


@pytest.mark.parametrize("band_bytes", [3, 4, None])
def test_wider_bands_preserve_recall_for_anisotropic_vectors(spark, band_bytes):
    rng = np.random.default_rng(band_bytes or 0)
    points = (1.7 + rng.normal(size=(40, 32))).repeat(6, axis=0) + rng.normal(
        0, 0.27, (240, 32)
    )
    items = {vec_id: (point.tolist(), 1) for vec_id, point in enumerate(points)}
    vectors = make_dataframe(
        spark, [(vec_id, *item) for vec_id, item in items.items()], VECTORS
    )
    expected = brute_force_components(items, close)
    assert 200 < sum(degree for _, degree, _, _ in expected) < 1100
    assert rows(find_embedding_duplicates(vectors, band_bytes=band_bytes)) == expected


@pytest.mark.parametrize("mean_cosine", [0.0, 0.5, 0.75])
def test_band_collision_rate_stays_low_regardless_of_anisotropy(mean_cosine):
    shift = np.sqrt(mean_cosine / (1 - mean_cosine))
    unit_vectors = normalize_rows(
        shift + np.random.default_rng(5).normal(size=(1000, 64))
    )
    codes = RotatedSignCodes(
        64, band_bytes=choose_band_bytes(unit_vectors[:500], np.zeros(500), 1000, 0.98)
    )
    bands = codes.sketch(unit_vectors)[:, : codes.bands * codes.band_bytes].reshape(
        1000, codes.bands, -1
    )
    collisions = np.zeros((1000, 1000), bool)
    for band_keys in (bands @ 256 ** np.arange(codes.band_bytes)).T:
        collisions |= band_keys[:, None] == band_keys
    assert collisions[np.triu_indices(1000, 1)].mean() < 0.01


def test_band_width_grows_with_row_count_and_ignores_duplicate_and_cross_scope_pairs():
    rng = np.random.default_rng(6)
    single_scope = np.zeros(600)
    unit_vectors = normalize_rows(rng.normal(size=(600, 64)))
    widths = [
        choose_band_bytes(unit_vectors, single_scope, count, 0.98)
        for count in (10**4, 10**7, 10**9)
    ]
    assert widths == [2, 3, 4]
    assert (
        choose_band_bytes(
            normalize_rows(unit_vectors + 0.2), np.arange(600), 10**4, 0.98
        )
        == 2
    )
    unit_vectors[:200], unit_vectors[200:400] = unit_vectors[0], normalize_rows(
        unit_vectors[200] + rng.normal(0, 0.02, (200, 64))
    )
    assert choose_band_bytes(unit_vectors, single_scope, 10**4, 0.98) == 2


@pytest.mark.parametrize("cosine, surviving", [(0.98, 1.0), (0.6, 0.0)])
def test_cosine_estimates_are_unbiased_and_error_bound_prunes_dissimilar_pairs(
    cosine, surviving
):
    rng = np.random.default_rng(1)
    codes = RotatedSignCodes(64)
    num_pairs = 4000
    base, orthogonal = (
        normalize_rows(rng.normal(size=(num_pairs, 64))) for _ in range(2)
    )
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    sketches = codes.sketch(
        np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    )
    pairs = np.arange(2 * num_pairs).reshape(2, -1)
    estimates, errors = codes.estimate(sketches, *pairs)
    assert estimates.mean() == pytest.approx(cosine, abs=0.003)
    assert codes.may_link(sketches, *pairs).mean() == surviving
    assert cosine < 0.98 or estimates.std() == pytest.approx(errors.mean(), rel=0.3)


def test_connected_components_handles_long_paths_and_star_graph(spark):
    rng = random.Random(2)
    paths = [rng.sample(range(start, start + 60), 60) for start in (0, 100)]
    edges = [pair for path in paths for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(200, 300)]
    edges_df = make_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, lower long"
    )
    expected = [
        (n, n // 100 * 100) for n in range(300) if n % 100 and (n % 100 < 60 or n > 200)
    ]
    assert rows(connected_components(edges_df)) == [*expected, (999, 200)]


def test_empty_tables(spark):
    assert find_near_duplicate_classes(documents(spark, [])).collect() == []
    assert find_embedding_duplicates(make_dataframe(spark, [], VECTORS)).collect() == []


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_documents, queries_sql.JACCARD_CLASSES_SQL),
        (queries.embedding_near_duplicates, queries_sql.COSINE_COMPONENTS_SQL),
    ],
    ids=["documents", "embeddings"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    assert_same_rows(query(spark, sample_folder), run_corpus_sql(sql, sample_folder))
