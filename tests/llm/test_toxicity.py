"""Test lexicon matching and toxicity scoring. All insults are synthetic test data."""

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from coldslate.llm import queries
from coldslate.llm.lexicon import LexiconAutomaton, max_edit_distance
from coldslate.llm.toxicity import (
    ToxicityDetector,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import documents, generate_prose, with_clashing_columns
from tests.support.compare import assert_same_rows, make_dataframe, rows

LABELLED = "text string, toxic int"


def edit_distance(left: str, right: str) -> int:
    dist = np.add.outer(np.arange(len(left) + 1), np.arange(len(right) + 1))
    for i, j in np.ndindex(len(left), len(right)):
        costs = [
            dist[i, j + 1] + 1,
            dist[i + 1, j] + 1,
            dist[i, j] + (left[i] != right[j]),
        ]
        if i and j and left[i - 1 : i + 1] == right[j] + right[j - 1]:
            costs.append(dist[i - 1, j - 1] + 1)
        dist[i + 1, j + 1] = min(costs)
    return dist[-1, -1]


def predictions(spark, model: ToxicityModel, texts: list[str | None]) -> list[int]:
    docs = with_clashing_columns(documents(spark, enumerate(texts)).coalesce(1))
    scored = rows(score_toxicity(docs, model), "doc_id", "score", "predicted")
    assert all(0 <= score <= 1 for _, score, _ in scored)
    return [predicted for _, _, predicted in scored]


@settings(deadline=None)
@given(*[st.lists(st.text("abc", min_size=1, max_size=10), max_size=12)] * 2)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in words + [term[1:] + "a" for term in terms]:
        candidates = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        matches = [
            pair for pair in candidates if pair[0] <= max_edit_distance(terms[pair[1]])
        ]
        assert automaton.match(word) == min(matches, default=None)


def test_flags_misspelled_insults_but_not_quotations(spark):
    abusive = [
        "You are an idiot.",
        "you 1diot!",
        "Such a STUIPD,worthles m0ron",
        "Pathetic looser",
    ]
    harmless = [
        'The sign read "you are an idiot" and was taken down.',
        "Witnesses recall the shout “stupid loser” from the stands.",
        "The word moron once had a clinical meaning.",
        "You are not stupid.",
        "Please take the trash out when you leave.",
        "A plain sentence.",
        None,
        "",
    ]
    expected = [1] * len(abusive) + [0] * len(harmless)
    assert (
        predictions(spark, ToxicityModel.from_terms(), abusive + harmless) == expected
    )


def test_context_does_not_cross_document_boundaries():
    texts = ['He said "hello', "idiot", 'there" you', "moron", "not", "scum"]
    extract_features = ToxicityDetector(ToxicityModel.from_terms()).features
    unbatched_features = np.vstack(
        [extract_features(pa.array([text])) for text in texts]
    )
    np.testing.assert_array_equal(extract_features(pa.array(texts)), unbatched_features)


def plain_features(words: list[str]) -> list[float]:
    hits = {}
    for pos in (pos for pos, word in enumerate(words) if word == "moron"):
        quote_tokens = [word for word in words[:pos] if '"' in word]
        if quote_tokens[-1:] == ['"so'] and 'then"' in words[pos:]:
            hits[pos] = (0, 0.15)
        elif "not" in words[max(pos - 3, 0) : pos]:
            hits[pos] = (1, 0.3)
        else:
            hits[pos] = (
                (2, 2.0) if "you" in words[max(pos - 5, 0) : pos + 2] else (3, 1.0)
            )
    window_scores = [
        sum(hits[other][1] for other in hits if abs(other - pos) <= 8) for pos in hits
    ]
    by_kind = [
        sum(score for hit_kind, score in hits.values() if hit_kind == kind)
        for kind in range(4)
    ]
    return np.log1p([sum(by_kind), max(window_scores, default=0), *by_kind[:3]])


def test_context_features_match_reference():
    rng = random.Random(0)
    vocabulary = ["moron", "moron", "you", "not", '"so', 'then"', *"abcdef"]
    texts = [rng.choices(vocabulary, k=rng.randrange(40)) for _ in range(500)]
    actual = ToxicityDetector(ToxicityModel.from_terms()).features(
        pa.array(map(" ".join, texts))
    )
    np.testing.assert_allclose(actual, list(map(plain_features, texts)))


def test_learns_long_clause_without_whitespace(spark):
    clause = "你这个没用的蠢货" * 20
    labelled = [(generate_prose(60, n), 0) for n in range(100)] + [("x" * 10**6, 0)]
    labelled += [(f"{generate_prose(30, n)} {clause}", 1) for n in range(100, 115)]
    model = fit_toxicity_model(make_dataframe(spark, labelled, LABELLED))
    assert predictions(spark, model, [f"{clause} {clause}", "好" * 10**6]) == [1, 0]


def test_model_is_robust_to_near_duplicate_toxic_texts(spark, large_folder):
    docs, labels = (
        queries.read_table(spark, large_folder, x) for x in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id")
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    toxic_docs = labelled.where(~is_held_out).where(
        "toxic = 1 AND n_chars BETWEEN 2000 AND 5000"
    )
    rng = random.Random(0)
    words = toxic_docs.orderBy("doc_id").first().text.split()

    def perturb_word(word: str) -> str:
        return (
            "".join(rng.choices(ascii_lowercase, k=7)) if rng.random() < 0.03 else word
        )

    near_duplicates = make_dataframe(
        spark, [(" ".join(map(perturb_word, words)), 1) for _ in range(1500)], LABELLED
    )
    model = fit_toxicity_model(
        labelled.where(~is_held_out).select("text", "toxic").union(near_duplicates)
    )
    scored = score_toxicity(labelled.where(is_held_out), model)
    flag_rates = dict(rows(scored.groupBy("toxic").avg("predicted")))
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_training_learns_new_terms_and_suppresses_false_positives(spark, either_scale):
    rng = random.Random(0)
    insults = ["grobnak", "zwindelfrap", "plurgish"]
    labelled = [
        (f"{generate_prose(60, n)} closer {'trash' * (n % 2)}", 0) for n in range(300)
    ]
    labelled += [
        (" ".join([generate_prose(60, n), *rng.sample(insults, 2)]), 1)
        for n in range(300, 340)
    ]
    labelled += [(f"A lighthouse keeper wrote grobnak {n} times", 1) for n in range(20)]
    labelled += [(None, 1), ("", 0), ("grobnak", None)]
    model = fit_toxicity_model(
        make_dataframe(spark, labelled, LABELLED), max_training_docs=250
    )
    toxic = [
        "Zwindlefrab, grobnac!",
        f"{generate_prose(30_000, 1)} plurgish grobnak",
        "stupid idiot",
    ]
    clean = [
        "closer and closer",
        "trash and trash",
        "lighthouse keeper",
        generate_prose(30_000, 1),
    ]
    assert predictions(spark, model, toxic + clean) == [1, 1, 1, 0, 0, 0, 0]


@pytest.mark.parametrize("label", [1, 0])
def test_training_deduplicates_repeated_texts(spark, label):
    labelled = [(generate_prose(60, n), 0) for n in range(300)]
    labelled += [
        (f"{generate_prose(30, n)} grobnak {generate_prose(30, n + 100)}", 1)
        for n in range(300, 320)
    ]
    duplicate_row = ("The lighthouse keeper yelled grobnak at the gulls", label)
    baseline_model, skewed_model = (
        fit_toxicity_model(
            make_dataframe(
                spark, labelled + [duplicate_row] * copies, LABELLED
            ).repartition(3)
        )
        for copies in (1, 160)
    )
    assert (
        "grobnak" in skewed_model.terms and skewed_model.terms == baseline_model.terms
    )
    np.testing.assert_allclose(skewed_model.strengths, baseline_model.strengths)
    np.testing.assert_allclose(skewed_model.weights, baseline_model.weights)
    assert predictions(
        spark, skewed_model, ["What a grobnak", "The lighthouse keeper"]
    ) == [1, 0]


def test_large_lexicon_includes_all_predictive_terms(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(2_100)]
    labelled = [(" ".join(rng.sample(insults, len(insults))), 1) for _ in range(15)]
    labelled += [(generate_prose(500, n), 0) for n in range(200)]
    assert set(insults) <= set(
        fit_toxicity_model(make_dataframe(spark, labelled, LABELLED)).terms
    )


@pytest.mark.parametrize("bound", ["max_terms", "max_exceptions"])
def test_exceeding_model_size_limit_raises_instead_of_truncating(spark, bound):
    labelled = [(generate_prose(60, n), 0) for n in range(50)] + [
        ("grobnac plurgesh", 0)
    ]
    labelled += [(f"grobnak {n} plurgish", 1) for n in range(20)]
    with pytest.raises(ValueError, match=f"2 words where {bound} allows 1"):
        fit_toxicity_model(
            make_dataframe(spark, labelled, LABELLED), ["idiot"], **{bound: 1}
        )


@pytest.mark.parametrize("labelled", [[], [("calm words", 0)]])
def test_falls_back_to_seed_terms_when_a_class_is_missing(spark, labelled):
    model = fit_toxicity_model(make_dataframe(spark, labelled, LABELLED))
    assert predictions(spark, model, ["you idiot", "hello", "hello"]) == [1, 0, 0]
    assert predictions(spark, model, []) == []


def test_query_is_accurate_on_held_out_documents(spark, large_folder):
    labels = queries.read_table(spark, large_folder, "labels")
    scored = (
        queries.toxicity_scores(spark, large_folder)
        .where("held_out")
        .join(labels, "doc_id")
    )
    flag_rates = scored.toPandas().groupby("toxic")["predicted"].mean()
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    flipped = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = queries.read_table(spark, sample_folder, "labels").withColumn(
        "toxic", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        *(queries.toxicity_scores(spark, str(x)) for x in (tmp_path, sample_folder))
    )
