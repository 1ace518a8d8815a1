"""Tests for fitting, saving, loading and tuning ``pyspark.ml`` pipeline stages."""

import pytest
from coldslate.operators.cold_start import prepare_slates
from coldslate.plans import ranking
from coldslate.runtime import checkpoint
from coldslate.schemas import ITEM_VECTORS
from tests.support import planted_log
from tests.support.brute_force import load_examples
from tests.support.compare import rows

SMALL_MODEL_SETTINGS = {
    "item_width": 8,
    "deep_layers": (32, 16),
    "normalisation": "batch",
}
TRAINING_PARAMS = {"epochs": 1, "batchSize": 128, "localSteps": 1000}


def synthetic_slates(spark, num_slates: int, seed: int):
    raw_df = planted_log.raw_slates(spark, num_slates, seed)
    return checkpoint(prepare_slates(raw_df, planted_log.catalogue(spark)))


@pytest.mark.parametrize(
    "query", [ranking.train_ranker_pipeline, ranking.train_logistic_pipeline]
)
def test_pipeline_queries_score_every_test_example(spark, sample_folder, query):
    scored_pdf = query(spark, sample_folder).toPandas()
    columns = ["slate_id", "pos", "item_id", "click"]
    expected = load_examples(sample_folder, "test")[columns].values.tolist()
    assert sorted(scored_pdf[columns].values.tolist()) == expected
    assert scored_pdf.score.between(0, 1).all() and scored_pdf.score.nunique() > 1
