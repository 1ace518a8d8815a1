"""Retrieval candidates stay nested in user rows, regardless of the item ID lookup strategy."""

import pytest

from coldslate.functions.hashing import random_vector
from coldslate.operators.catalogue import main_catalogue
from coldslate.operators.joins import BROADCAST_CONFIG_KEY
from coldslate.plans import inputs
from coldslate.ranking.retrieval import IndexSettings, RetrievalIndex
from tests.support.compare import assert_same_rows
from tests.support.scratch import ScratchMeter
from tests.support.shuffles import ShuffleMeter


def synthetic_users(spark, num_users):
    users = spark.range(num_users).withColumn(
        "user_embedding", random_vector(100, 0.1, 0, "id")
    )
    history_expr = "array(concat('N', id % 500)) AS history"
    return users.selectExpr(
        "IF(id = 0, NULL, string(id)) AS user_id", history_expr, "user_embedding"
    )


@pytest.fixture(scope="module")
def indexed(spark, sample_folder):
    ranker = inputs.load_saved_ranker(spark, sample_folder, "parallel")
    items = main_catalogue(inputs.articles(spark, sample_folder))
    settings = IndexSettings(k=5, probe_users=32, audited_users=8)
    return (
        RetrievalIndex.fit(ranker, synthetic_users(spark, 100), items, settings),
        ranker,
    )


def test_user_features_are_shuffled_once_and_stored_once(spark, indexed, own_scratch):
    (index, ranker), num_users, vector_bytes = indexed, 3000, 400
    meters = ShuffleMeter(spark), ScratchMeter(spark)
    recommendations = index.recommend(
        synthetic_users(spark, num_users), ranker
    ).toArrow()
    assert len(recommendations) == 5 * (num_users - 1)
    assert sum(meter.bytes() for meter in meters) < 3.5 * vector_bytes * num_users


def test_shared_storage_item_lookup_gives_same_recommendations(
    spark, indexed, configure
):
    (index, ranker), users = indexed, synthetic_users(spark, 50)
    expected = index.recommend(users, ranker).toArrow()
    configure({BROADCAST_CONFIG_KEY: "8000"})
    assert_same_rows(index.recommend(users, ranker), expected)
