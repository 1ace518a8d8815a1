"""Resumable full-batch fine-tuning of a saved ranker.

An epoch is one Adagrad step on the exact gradient of the class-weighted train loss. Each task
computes a partial gradient over its slates and Spark sums them, so the result does not
depend on how the slates are partitioned.
"""

import json
from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from coldslate.defaults import SPLITS
from coldslate.evaluation.scores import CLIP_EPSILON
from coldslate.operators.examples import LabelBalance
from coldslate.operators.lookup import VectorSlice, map_with_vectors
from coldslate.operators.updates import sum_by_key
from coldslate.ranking.model import Ranker, weight_rows
from coldslate.ranking.scoring import slate_inputs
from coldslate.ranking.task import SharedRanker, TaskRanker
from coldslate.ranking.training import with_accumulators
from coldslate.runtime import checkpoint
from coldslate.sources.store import VersionedFolder, content_digest

# Each split's loss is summed along with the gradient, as a tensor of this name keyed by split.
LOSS = "loss"

LOSS_SCHEMA = pa.schema(
    {"epoch": pa.int32(), **{f"{name}_loss": pa.float64() for name in SPLITS}}
)


def fine_tune(
    ranker: Ranker,
    slates: DataFrame,
    folder: str,
    epochs: int = 3,
    learning_rate: float = 0.1,
) -> tuple[Ranker, DataFrame]:
    """Return the ranker after ``epochs`` steps and each split's loss per epoch, starting at 0.

    The prepared ``slates`` must have a ``split`` column. Weights, optimiser state and loss history
    are checkpointed under ``folder`` after every epoch. A new run resumes from the latest complete
    checkpoint created from the same initial weights and slates.
    """
    spark = slates.sparkSession
    checkpoints = {
        n: VersionedFolder(spark, f"{folder}/epoch={n}") for n in range(1, epochs + 1)
    }
    rows = checkpoint(slate_inputs(slates, [ranker], "split"))
    digests = [content_digest(table) for table in (ranker.weights, rows)]
    lineage = [ranker.name, ranker.settings, learning_rate, *digests]
    last_epoch = max(
        (epoch for epoch in checkpoints if checkpoints[epoch].is_fresh(lineage)),
        default=0,
    )
    losses = []
    if last_epoch:
        resume_path = checkpoints[last_epoch].current()
        ranker = Ranker.read(spark, resume_path, ranker.name).check_shapes()
        losses = json.loads(
            checkpoints[last_epoch].files.read_text(f"{resume_path}/losses.json")
        )
    ranker = with_accumulators(ranker, "double")

    labels = rows.selectExpr("split", "explode(clicks) AS click")
    balances = {
        name: LabelBalance.measure(labels.filter(labels.split == name))
        for name in SPLITS
    }
    for epoch in range(last_epoch, epochs + 1):
        sums = checkpoint(
            _compute_loss_and_gradient(
                ranker, rows, balances, with_gradient=epoch < epochs
            )
        )
        loss_rows = sums.filter(col("tensor") == LOSS).collect()
        losses.append(
            {"epoch": epoch} | {f"{row.key}_loss": row.weights[0] for row in loss_rows}
        )
        if epoch < epochs:
            with checkpoints[epoch + 1].new_version(lineage) as version_path:
                _adagrad_step(ranker, sums, learning_rate).write(version_path)
                checkpoints[epoch + 1].files.write_text(
                    f"{version_path}/losses.json", json.dumps(losses)
                )
            ranker = Ranker.read(spark, version_path, ranker.name)
    return ranker, spark.createDataFrame(pa.Table.from_pylist(losses, LOSS_SCHEMA))


def _compute_loss_and_gradient(
    ranker: Ranker,
    rows: DataFrame,
    balances: Mapping[str, LabelBalance],
    with_gradient: bool,
) -> DataFrame:
    """Return each split's ``LOSS`` and, optionally, the train loss gradient as weight rows."""
    shared_ranker = SharedRanker.of(ranker)

    def evaluate_batch(batch: pa.Table, vectors: Mapping[str, VectorSlice]) -> pa.Table:
        task_ranker = shared_ranker.in_task(vectors)
        partials = []
        for split in batch["split"].unique().to_pylist():
            split_batch = batch.filter(pc.equal(batch["split"], split))
            balance = balances[split]
            clicks = np.asarray(pc.list_flatten(split_batch["clicks"]))
            sample_weights = (
                np.where(clicks, balance.click_weight, balance.skip_weight)
                / balance.examples
            )
            if with_gradient and split == "train":
                scores, gradient = _gradient_rows(
                    task_ranker, split_batch, clicks, sample_weights
                )
                partials.append(gradient)
            else:
                scores = task_ranker.score(split_batch)
            loss = -sample_weights @ np.log(
                np.where(clicks, scores, 1 - scores).clip(
                    CLIP_EPSILON, 1 - CLIP_EPSILON
                )
            )
            partials.append(
                weight_rows(LOSS, pa.array([split]), weights=np.array([[loss]]))
            )
        return pa.concat_tables(partials, promote_options="default")

    schema = StructType.fromDDL("tensor string, key string, weights array<double>")
    return sum_by_key(
        map_with_vectors(rows, ranker.lookups(), evaluate_batch, schema),
        ["tensor", "key"],
    )


def _gradient_rows(
    ranker: TaskRanker, batch: pa.Table, clicks: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    scores, gradients = ranker.differentiate(batch, clicks, sample_weights)
    dense_gradients = {name: np.zeros(ranker.tensors[name].shape) for name in gradients}
    for name, (rows, values) in gradients.items():
        dense_gradients[name][rows] = values
    return scores, ranker.to_rows(batch, weights=dense_gradients)


def _adagrad_step(ranker: Ranker, gradient: DataFrame, learning_rate: float) -> Ranker:
    gradient_rows = gradient.withColumnRenamed("weights", "slopes").hint("merge")
    updated = ranker.weights.join(gradient_rows, ["tensor", "key"], "left").selectExpr(
        "tensor",
        "key",
        "zip_with(accumulators, slopes, (sum, slope) -> sum + slope * slope) AS sums",
        f"zip_with(slopes, sums, (slope, sum) -> {learning_rate} * slope / sqrt(sum)) AS steps",
        "coalesce(zip_with(weights, steps, (weight, step) -> weight - step), weights) AS weights",
        "coalesce(sums, accumulators) AS accumulators",
    )
    return replace(ranker, weights=updated.drop("sums", "steps"))
