"""Test that the label model recovers known accuracies and the scorer separates prose from junk."""

import random
from string import ascii_letters, ascii_lowercase, digits

import numpy as np
import pytest

from coldslate.llm import queries
from coldslate.llm.labellers import ABSTAIN, LABELLERS, UNSURE, LabelModel
from coldslate.llm.logistic import Examples, fit_logistic, sigmoid
from coldslate.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from tests.llm.support import documents, generate_prose, with_clashing_columns
from tests.support.compare import rows

ENGLISH = (
    "The harbour opened in 1874, and within ten years it handled most of the region's timber. "
    'Its first master (a former pilot) called it "a modest affair". Today, about 3,000 ships '
    "arrive each year; few of them stay longer than a night."
)
OTHER_PROSE = (
    "这座港口在十九世纪末开放，十年之内便承担了当地大部分木材的运输。如今每年约有三千艘船到港，很少停留过夜。",
    "Порт открылся в 1874 году и вскоре стал главным в округе. Суда редко стоят здесь дольше ночи.",
    "Port otwarto w zeszłym wieku i szybko przejął większość przewozów drewna z całej okolicy.",
)


def junk(number: int) -> str:
    """Generate one of four kinds of synthetic corrupted text."""
    words = generate_prose(40 + number % 90, 5000 + number).split()
    return [
        " ".join(word + "#%&"[index % 3] * 3 for index, word in enumerate(words)),
        "!! ".join(words[:12] * 6).upper(),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:3] for _ in range(30)),
    ][number % 4]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_prose(20 + n % 300, n) for n in range(400)] + [
        junk(n) for n in range(80)
    ]
    return fit_quality_model(documents(spark, enumerate(texts)), max_training_docs=300)


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.55])
    y_true = rng.random((40_000, 1)) < 0.7
    votes = np.where(rng.random((len(y_true), 5)) < accuracies, y_true, ~y_true).astype(
        int
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(fitted.accuracies(), accuracies, atol=0.02)
    majority = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((fitted.posterior(votes) > 0.5) == y_true.T).mean() > (
        majority == y_true.T
    ).mean() + 0.03


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(1).normal(size=(300, 4))
    weights = np.array([2, -1, 0, 0.5])
    blocks = [
        Examples.dense(batch, sigmoid(batch @ weights))
        for batch in np.split(features, 3)
    ]
    fitted = fit_logistic(blocks, np.zeros(4), penalty=1e-6)
    np.testing.assert_allclose(fitted, weights, atol=0.01)


def test_classifies_unseen_and_edge_case_texts(spark, model):
    good = [
        ENGLISH,
        generate_prose(5, 900),
        generate_prose(50_000, 901),
        *[generate_prose(80, 902)] * 2,
    ]
    # Only the start of the last text is prose.
    bad = [
        None,
        "",
        " \n",
        *map(junk, range(100, 120)),
        generate_prose(300, 903) + junk(0) * 200,
    ]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(good + bad), (None, ENGLISH)])
    )
    kept_flags = [
        flag for _, flag in rows(classify_quality(docs, model), "doc_id", "kept")
    ]
    assert kept_flags == [True] * len(good) + [False] * len(bad) + [True]
    assert rows(drop_low_quality(docs, model), "kept") == [("mine",)] * (len(good) + 1)
    assert list(model.accuracies) == [labeller.name for labeller in LABELLERS]


def gibberish(number: int) -> str:
    """Generate one of five kinds of gibberish detectable only at the character level."""
    rng, size = random.Random(number), 30 + 7 * number
    return [
        rng.choice(ascii_lowercase) * size**2,
        rng.choice("的一是") * size,
        "".join(rng.choices(ascii_letters + digits, k=10 * size)),
        " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(size)
        ),
        rng.choice([" ", ", "]).join(str(rng.randrange(10**5)) for _ in range(size)),
    ][number % 5]


@pytest.mark.parametrize("seen", [125, 0], ids=["in the corpus", "never seen"])
def test_rejects_gibberish_and_keeps_multilingual_prose(spark, sample_folder, seen):
    extra_docs = documents(
        spark, enumerate([*map(gibberish, range(125)), ENGLISH, *OTHER_PROSE])
    )
    corpus = queries.read_table(spark, sample_folder, "documents")
    fitted = fit_quality_model(corpus.union(extra_docs.where(f"doc_id < {seen}")))
    kept_flags = [
        flag for _, flag in rows(classify_quality(extra_docs, fitted), "doc_id", "kept")
    ]
    assert kept_flags == [False] * 125 + [True] * (1 + len(OTHER_PROSE))


def test_label_model_is_fixed_point_of_reference_expectation_maximisation():
    votes = np.random.default_rng(2).choice(4, (300, 3), p=[0.2, 0.5, 0.2, 0.1])
    votes[:60] = 0
    fitted = LabelModel.fit(votes, np.ones(len(votes)), steps=5000)
    counts = np.tile([[2.0, 0.5, 1.5], [0.05, 2.45, 1.5]], (3, 1, 1))
    for row, posterior in zip(votes, fitted.posterior(votes)):
        observed_votes = [
            (labeller, vote) for labeller, vote in enumerate(row) if vote != UNSURE
        ]
        joint = np.array([1 - fitted.good_share, fitted.good_share])
        for labeller, vote in observed_votes:
            joint = joint * fitted.chances[labeller, :, vote]
        assert posterior == pytest.approx(joint[1] / joint.sum())
        for labeller, vote in observed_votes:
            counts[labeller, :, vote] += joint / joint.sum()
    np.testing.assert_allclose(
        fitted.chances, counts / counts.sum(2, keepdims=True), atol=1e-6
    )


@pytest.mark.parametrize("count", [0, 1, 200])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    docs = documents(spark, [(n, generate_prose(3 + n, n)) for n in range(count)])
    assert drop_low_quality(docs, fit_quality_model(docs)).count() == count


def test_query_agrees_with_unseen_labels(spark, sample_folder):
    labels = queries.read_table(spark, sample_folder, "labels")
    scored = (
        queries.quality_scores(spark, sample_folder).join(labels, "doc_id").toPandas()
    )
    retention_rates = scored.groupby("quality")["kept"].mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
