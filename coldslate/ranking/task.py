"""Task-local ranker holding all dense tensors and only the embedding rows its batch needs.

A batch has one row per user or slate, with user feature columns and an ``item_ids`` list.
Results have one value per item, but each history is pooled once regardless of the item count.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from coldslate.evaluation.scores import CLIP_EPSILON
from coldslate.functions.batches import (
    ArrowColumn,
    flatten,
    list_sizes,
    sum_rows,
    to_matrix,
)
from coldslate.operators.encoding import FIRST_TOKEN_ID, PADDING_ID, UNKNOWN_ID
from coldslate.operators.lookup import VectorSlice
from coldslate.ranking.model import (
    STATE_COLUMNS,
    TABLE_SUFFIX,
    Ranker,
    Tensors,
    weight_rows,
)
from coldslate.ranking.network import Network, sigmoid
from coldslate.ranking.settings import SHOWN, Feature, RankerSettings

# Items per forward pass, small enough to fit in the CPU cache.
CHUNK_ROWS = 256

# Round logits to this many decimals to remove floating-point noise from summation order, so
# identical inputs get identical scores regardless of their position in a batch.
LOGIT_DECIMALS = 10


class TokenBags(NamedTuple):
    """Flattened token sequences: embedding ids, each id's sequence index, and sequence lengths."""

    ids: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray


class InputBlock(NamedTuple):
    """Network input for one feature. The vector for item ``i`` is ``vectors[rows[i]]``."""

    vectors: np.ndarray
    rows: np.ndarray


class Gradient(NamedTuple):
    """Gradient values for selected rows of a tensor."""

    rows: np.ndarray | slice
    values: np.ndarray


class TaskRanker:
    """Computes pooled embeddings, scores and gradients for Arrow batches.

    ``tensors`` stores each embedding table under its unsuffixed name, with the padding and unknown
    rows prepended so that embedding ids index it directly.
    """

    def __init__(
        self,
        settings: RankerSettings,
        dense: Tensors,
        tables: Mapping[str, VectorSlice],
        dtype: type = np.float64,
    ):
        self.settings = settings
        self.tables = tables
        self.dtype = dtype
        self.tensors = {name: tensor.astype(dtype) for name, tensor in dense.items()}
        for name, table in tables.items():
            special_embeddings = [
                self.tensors.pop(f"{name}_pad"),
                self.tensors.pop(f"{name}_unk"),
            ]
            self.tensors[name] = np.vstack(
                [*special_embeddings, table.matrix], dtype=dtype
            )

    def pool(
        self, feature: Feature, column: ArrowColumn, pad_to: int = 0
    ) -> np.ndarray:
        """Return a user feature's vector per row, averaging sequences padded to ``pad_to``."""
        if feature.table is None:
            return to_matrix(column, feature.width).astype(self.dtype)
        table = self.tensors[feature.table]
        bags = self._bags(feature, column)
        sums = sum_rows(table, bags.ids, bags.owners, len(column))
        pad_counts = np.maximum(pad_to - bags.sizes, 0)
        return (sums + pad_counts * table[PADDING_ID]) / (bags.sizes + pad_counts)

    def blocks(self, batch: pa.Table, pad_to: int = 0) -> list[InputBlock]:
        """Build the input blocks for all items in the batch, in ``settings.features`` order."""
        _, row_ids = flatten(batch[SHOWN])
        return [
            (
                InputBlock(
                    self.tensors[feature.table], self._bags(feature, batch[SHOWN]).ids
                )
                if feature.column == SHOWN
                else InputBlock(
                    self.pool(feature, batch[feature.column], pad_to), row_ids
                )
            )
            for feature in self.settings.features
        ]

    def sides(self, users: pa.Table, item_ids: pa.Array) -> tuple[np.ndarray, ...]:
        """Return user inputs (item columns zeroed), item embeddings and the item column mask."""
        features = self.settings.features
        blocks = [
            (
                np.zeros((len(users), feature.width), self.dtype)
                if feature.column == SHOWN
                else self.pool(feature, users[feature.column])
            )
            for feature in features
        ]
        item_vectors = self.tensors["item"][
            self.tables["item"].locate(item_ids) + FIRST_TOKEN_ID
        ]
        item_mask = np.concatenate(
            [np.full(feat.width, feat.column == SHOWN) for feat in features]
        )
        return np.hstack(blocks), item_vectors, item_mask

    def logits(self, batch: pa.Table) -> np.ndarray:
        """Return the click logit for each item in the batch."""
        blocks = self.blocks(batch)
        logits = np.empty(len(blocks[0].rows))
        for chunk in _chunk_slices(len(logits)):
            logits[chunk] = Network(self.settings, self.tensors).logits(
                _concat_inputs(blocks, chunk)
            )
        return logits

    def score(self, batch: pa.Table) -> np.ndarray:
        """Return the click probability for each item in the batch."""
        return sigmoid(self.logits(batch).round(LOGIT_DECIMALS))

    def differentiate(
        self,
        batch: pa.Table,
        clicks: np.ndarray,
        weights: np.ndarray,
        training: bool = False,
    ) -> tuple[np.ndarray, dict[str, Gradient]]:
        """Return item scores and the gradients of their weighted, clipped cross-entropy loss.

        With ``training``, batch normalisation uses the full batch and saves its statistics.
        """
        full_batch = training and self.settings.normalisation == "batch"
        blocks = self.blocks(batch)
        chunks = [slice(None)] if full_batch else _chunk_slices(len(clicks))
        scores = np.empty(len(clicks))
        input_grads = []
        grad_sums = defaultdict(float)
        for chunk in chunks:
            network = Network(self.settings, self.tensors, training)
            prob = scores[chunk] = sigmoid(
                network.logits(_concat_inputs(blocks, chunk)).astype(float)
            )
            grad = (
                weights[chunk]
                * (prob - clicks[chunk])
                * (abs(prob - 0.5) < 0.5 - CLIP_EPSILON)
            )
            input_grads.append(network.backward(grad.astype(self.dtype)))
            for name, values in network.gradients.items():
                grad_sums[name] += values
            self.tensors.update(network.statistics)
        gradients = {
            name: Gradient(slice(None), values) for name, values in grad_sums.items()
        }
        return scores, gradients | self._embedding_gradients(
            batch, np.vstack(input_grads)
        )

    def to_rows(self, batch: pa.Table, **columns: Tensors) -> pa.Table:
        """Convert values with the same layout as ``tensors`` to a table of weight rows.

        Only embeddings referenced by the batch are included, with occurrence counts in ``uses``.
        """
        parts = []
        for name in next(iter(columns.values())):
            matrices = {column: tensors[name] for column, tensors in columns.items()}
            if name not in self.tables:
                parts.append(weight_rows(name, **matrices))
                continue
            for suffix, special_id in (("_pad", PADDING_ID), ("_unk", UNKNOWN_ID)):
                parts.append(
                    weight_rows(name + suffix, **_take_rows(matrices, [special_id]))
                )
            ids = np.concatenate(
                [bags.ids for bags in self._bags_of(name, batch).values()]
            )
            unique_ids, counts = np.unique(
                ids[ids >= FIRST_TOKEN_ID], return_counts=True
            )
            tokens = self.tables[name].tokens.take(unique_ids - FIRST_TOKEN_ID)
            rows = weight_rows(
                name + TABLE_SUFFIX, tokens, **_take_rows(matrices, unique_ids)
            )
            parts.append(rows.append_column("uses", pa.array(counts)))
        return pa.concat_tables(parts, promote_options="default")

    def _bags(self, feature: Feature, column: ArrowColumn) -> TokenBags:
        """Build one token bag per item or user sequence. Empty sequences get a padding token."""
        tokens, row_ids = flatten(column)
        ids = self.tables[feature.table].locate(tokens) + FIRST_TOKEN_ID
        if feature.column == SHOWN:
            return TokenBags(
                ids, np.arange(len(ids)), np.ones((len(ids), 1), self.dtype)
            )
        sizes = list_sizes(column)
        empty_row_ids = np.flatnonzero(sizes == 0)
        return TokenBags(
            np.concatenate([ids, np.full(len(empty_row_ids), PADDING_ID)]),
            np.concatenate([row_ids, empty_row_ids]),
            np.maximum(sizes, 1).astype(self.dtype)[:, None],
        )

    def _bags_of(self, table: str, batch: pa.Table) -> dict[Feature, TokenBags]:
        table_features = [
            feature for feature in self.settings.features if feature.table == table
        ]
        return {
            feature: self._bags(feature, batch[feature.column])
            for feature in table_features
        }

    def _embedding_gradients(
        self, batch: pa.Table, input_grads: np.ndarray
    ) -> dict[str, Gradient]:
        """Backpropagate input gradients through mean pooling to the embedding rows."""
        features, (_, row_ids) = self.settings.features, flatten(batch[SHOWN])
        end_offsets = np.cumsum([feature.width for feature in features])
        grads_by_feature = dict(zip(features, np.hsplit(input_grads, end_offsets[:-1])))
        gradients = {}
        for table, dim in self.settings.tables.items():
            bags_by_feature = self._bags_of(table, batch)
            unique_ids = np.unique(
                np.concatenate([bags.ids for bags in bags_by_feature.values()])
            )
            values = np.zeros((len(unique_ids), dim), self.dtype)
            for feature, bags in bags_by_feature.items():
                bag_grads = grads_by_feature[feature]
                if feature.column != SHOWN:
                    bag_grads = sum_rows(
                        bag_grads, np.arange(len(row_ids)), row_ids, len(batch)
                    )
                indices = unique_ids.searchsorted(bags.ids)
                values += sum_rows(
                    bag_grads / bags.sizes, bags.owners, indices, len(unique_ids)
                )
            gradients[table] = Gradient(unique_ids, values)
        return gradients


@dataclass(frozen=True)
class SharedRanker:
    """A ranker's settings and size-bounded broadcast weights, safe to capture in task closures."""

    name: str
    settings: RankerSettings
    dense: Broadcast

    @classmethod
    def of(cls, ranker: Ranker) -> "SharedRanker":
        sc = ranker.weights.sparkSession.sparkContext
        return cls(ranker.name, ranker.settings, sc.broadcast(ranker.dense))

    def in_task(
        self,
        vectors: Mapping[str, VectorSlice],
        dtype: type = np.float64,
        column: str = "weights",
    ) -> TaskRanker:
        """Build a task-local copy using the task's slices of :meth:`Ranker.lookups`."""
        index = STATE_COLUMNS.index(column)
        tables = {}
        for table, dim in self.settings.tables.items():
            tokens, matrix = vectors[f"{self.name}/{table}"]
            tables[table] = VectorSlice(
                tokens, matrix[:, index * dim : (index + 1) * dim]
            )
        return TaskRanker(self.settings, self.dense.value[column], tables, dtype)


def _concat_inputs(blocks: list[InputBlock], chunk: slice) -> np.ndarray:
    return np.hstack([block.vectors[block.rows[chunk]] for block in blocks])


def _chunk_slices(num_rows: int) -> list[slice]:
    """Split ``num_rows`` into nearly equal slices of at most ``CHUNK_ROWS`` rows."""
    bounds = np.linspace(0, num_rows, -(-num_rows // CHUNK_ROWS) + 1).astype(int)
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def _take_rows(matrices: Tensors, indices: np.ndarray | list[int]) -> Tensors:
    return {column: matrix[indices] for column, matrix in matrices.items()}
