"""Training on many shards with few merges: per-merge statistics, block momentum and results."""

import numpy as np
import pytest

from coldslate.operators.catalogue import build_vocabularies
from coldslate.operators.updates import sum_changes
from coldslate.plans import ranking
from coldslate.runtime import checkpoint
from tests.support.brute_force import load_examples
from tests.support.compare import rows

VALUES = "tensor string, key string, weights array<float>, accumulators array<float>"


def test_training_plan_counts_all_examples_and_only_used_embeddings(
    spark, sample_folder
):
    examples = load_examples(sample_folder, "train")
    used_item_ids = {*examples.item_id, *" ".join(examples.history).split()}
    plan = (
        ranking.ranker_training_plan(spark, sample_folder).orderBy("epoch").toPandas()
    )
    expected = [[epoch, 1, len(examples), len(used_item_ids)] for epoch in (1, 2, 3)]
    assert (
        plan[["epoch", "merge", "examples", "touched_rows"]].values.tolist() == expected
    )
    assert np.all(plan.embedding_rows >= len(used_item_ids))
