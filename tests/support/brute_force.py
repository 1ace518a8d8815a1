"""Brute-force reference implementations of computations that SQL cannot express.

The computations are independent of the library code under test.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from coldslate.plans.examples_sql import RANKING_EXAMPLES
from tests.support.compare import run_sql


def load_examples(folder: str, split: str) -> pd.DataFrame:
    """Load a split's examples using the reference SQL, sorted by key."""
    examples = run_sql(RANKING_EXAMPLES, folder).to_pandas()
    return examples[examples.split == split].sort_values(
        ["slate_id", "pos"], ignore_index=True
    )


def pairwise_auc(clicks, scores) -> float | None:
    """Return the fraction of (click, non-click) pairs ranked correctly, counting ties as half."""
    clicks = np.asarray(clicks)
    scores = np.asarray(scores)
    margins = scores[clicks == 1][:, None] - scores[clicks == 0]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def normalise_rows(vectors) -> np.ndarray:
    matrix = np.stack(list(vectors)).astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def cosine_gap(vectors, related: np.ndarray) -> float:
    """Return the mean cosine similarity of related minus unrelated pairs, after centring."""
    matrix = np.stack(list(vectors))
    unit_vectors = normalise_rows(matrix - matrix.mean(axis=0))
    cosines = unit_vectors @ unit_vectors.T
    off_diagonal = ~np.eye(len(matrix), dtype=bool)
    return (
        cosines[related & off_diagonal].mean() - cosines[~related & off_diagonal].mean()
    )


@dataclass
class PlainRanker:
    """NumPy implementation of an exported ranker, with layers inferred from its tensor names."""

    name: str
    tensors: dict[str, np.ndarray]

    @classmethod
    def load(cls, folder: str, name: str) -> "PlainRanker":
        def read_weights(table: str) -> pd.DataFrame:
            df = pd.read_parquet(f"{folder}/ranker_{table}.parquet")
            return df[df.model == name] if "model" in df else df

        layers = read_weights("layers").sort_values("row_no").groupby("tensor")
        tensors = {tensor: np.stack(list(df.weights)) for tensor, df in layers}
        for feature, key in (("item", "item_id"), ("subcategory", "subcategory")):
            df = read_weights(f"{feature}_weights")
            tensors |= {
                f"{feature} {token}": row[None]
                for token, row in zip(df[key], df.weights)
            }
        return cls(
            name, {key: tensor.astype(np.float64) for key, tensor in tensors.items()}
        )

    def pooled(self, feature: str, text: str) -> np.ndarray:
        unknown = self.tensors[f"{feature}_unk"]
        embeddings = [
            self.tensors.get(f"{feature} {token}", unknown)
            for token in text.split(" ")
            if token
        ]
        return np.mean(embeddings or [self.tensors[f"{feature}_pad"]], axis=0)[0]

    def inputs(self, examples: pd.DataFrame) -> np.ndarray:
        def embed(feature: str, texts: pd.Series) -> np.ndarray:
            means = {text: self.pooled(feature, text) for text in set(texts)}
            return np.stack([means[text] for text in texts])

        features = [embed("item", examples.history), embed("item", examples.item_id)]
        if self.name == "subcategories":
            features.append(embed("subcategory", examples.history_all_subcategories))
        if self.name == "parallel":
            features.append(np.stack(list(examples.user_embedding)))
        return np.hstack(features)

    def scores(self, examples: pd.DataFrame) -> np.ndarray:
        t = self.tensors
        x = x0 = self.inputs(examples)
        for layer in ("cross1", "cross2"):
            if f"{layer}_b" in t:
                w = (
                    t[f"{layer}_w"]
                    if f"{layer}_w" in t
                    else t[f"{layer}_u"] @ t[f"{layer}_v"]
                )
                x = self._normalised(layer, x0 * (x @ w + t[f"{layer}_b"]) + x)
        deep = x0 if self.name == "parallel" else x
        for layer in ("deep1", "deep2"):
            deep = self._normalised(
                layer, np.maximum(0, deep @ t[f"{layer}_w"] + t[f"{layer}_b"])
            )
        head_input = np.hstack([x, deep]) if self.name == "parallel" else deep
        return 1 / (1 + np.exp(-(head_input @ t["out_w"] + t["out_b"])[:, 0]))

    def balanced_loss(self, examples: pd.DataFrame) -> float:
        scores = self.scores(examples)
        likelihoods = np.where(examples.click == 1, scores, 1 - scores).clip(
            1e-7, 1 - 1e-7
        )
        return (
            pd.Series(-np.log(likelihoods)).groupby(examples.click.values).mean().sum()
            / 2
        )

    def _normalised(self, layer: str, x: np.ndarray) -> np.ndarray:
        t = self.tensors
        if f"{layer}_gamma" not in t:
            return x
        mean = t.get(f"{layer}_mean", x.mean(axis=1, keepdims=True))
        variance = t.get(f"{layer}_var", x.var(axis=1, keepdims=True))
        return (
            t[f"{layer}_gamma"] * (x - mean) / np.sqrt(variance + 0.001)
            + t[f"{layer}_beta"]
        )
