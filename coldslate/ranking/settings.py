"""Architecture settings for a deep-and-cross click ranker (Wang et al., "DCN V2", WWW 2021)."""

import json
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from coldslate.defaults import EMBEDDING_DIM

STRUCTURES = ("stacked", "parallel")

# Input column containing the item ids to score for a user.
SHOWN = "item_ids"

# Supported ranker inputs: the item being scored and the slate's user feature columns.
INPUTS = (
    "history",
    "item_id",
    "history_all_categories",
    "history_all_subcategories",
    "user_embedding",
)

# Additional per-layer tensors for each normalisation type.
NORMALISATION_TENSORS = {
    None: (),
    "layer": ("gamma", "beta"),
    "batch": ("gamma", "beta", "mean", "var"),
}

# Cap the number of dense weights because they are broadcast to every task.
MAX_DENSE_WEIGHTS = 16_000_000


class Feature(NamedTuple):
    """An input feature's column, dimension and optional embedding table."""

    column: str
    width: int
    table: str | None = None


@dataclass(frozen=True)
class RankerSettings:
    """Input and layer configuration for a ranker.

    ``stacked`` feeds the cross layers into the deep layers; ``parallel`` runs both on the input
    and concatenates their outputs. Side features in ``inputs`` are skipped if their width is 0.
    Setting ``cross_rank`` factorises each cross layer's weights into two low-rank matrices.
    """

    structure: str = "stacked"
    item_width: int = 64
    subcategory_width: int = 0
    user_vector_width: int = 0
    cross_layers: int = 1
    cross_rank: int | None = None
    deep_layers: tuple[int, ...] = (128, 64)
    normalisation: str | None = None
    category_width: int = 0
    inputs: tuple[str, ...] = INPUTS

    def __post_init__(self) -> None:
        if unknown := set(self.inputs) - set(INPUTS):
            raise ValueError(f"unknown inputs {sorted(unknown)}; choose from {INPUTS}")
        if "item_id" not in self.inputs or len(set(self.inputs)) < len(self.inputs):
            raise ValueError(
                "the inputs must include item_id, and none may be listed twice"
            )
        if self.structure not in STRUCTURES:
            raise ValueError(f"unknown structure {self.structure!r}")
        if self.normalisation not in NORMALISATION_TENSORS:
            raise ValueError(f"unknown normalisation {self.normalisation!r}")
        sizes = [
            num_rows * num_cols for num_rows, num_cols in self.tensor_shapes().values()
        ]
        if min(sizes) <= 0 or sum(sizes) > MAX_DENSE_WEIGHTS:
            raise ValueError(
                f"layers must not be empty or exceed {MAX_DENSE_WEIGHTS} weights"
            )

    def with_inputs(self, *inputs: str) -> "RankerSettings":
        """Return a copy with the given inputs, using defaults for unset side feature widths."""
        return replace(
            self,
            inputs=inputs,
            category_width=self.category_width or 8,
            subcategory_width=self.subcategory_width or 16,
            user_vector_width=self.user_vector_width or EMBEDDING_DIM,
        )

    @property
    def features(self) -> list[Feature]:
        """Enabled features in input order. Those with an embedding table are mean-pooled."""
        available = [
            Feature("history", self.item_width, "item"),
            Feature(SHOWN, self.item_width, "item"),
            Feature("history_all_categories", self.category_width, "category"),
            Feature("history_all_subcategories", self.subcategory_width, "subcategory"),
            Feature("user_embedding", self.user_vector_width),
        ]
        selected = [available[INPUTS.index(name)] for name in self.inputs]
        return [feature for feature in selected if feature.width]

    @property
    def user_features(self) -> list[Feature]:
        """User-level features, shared by all items shown to that user."""
        return [feature for feature in self.features if feature.column != SHOWN]

    @property
    def tables(self) -> dict[str, int]:
        """Embedding dimensions keyed by table name."""
        return {
            feature.table: feature.width for feature in self.features if feature.table
        }

    @property
    def cross_names(self) -> list[str]:
        return [f"cross{index + 1}" for index in range(self.cross_layers)]

    @property
    def deep_names(self) -> list[str]:
        return [f"deep{index + 1}" for index in range(len(self.deep_layers))]

    def tensor_shapes(self) -> dict[str, tuple[int, int]]:
        """Return each dense tensor's shape. Matrices have a row per input; vectors have one row.

        ``<table>_pad`` is the embedding for empty sequences and ``<table>_unk`` for unknown tokens.
        """
        shapes = {
            f"{table}_{special_token}": (1, dim)
            for table, dim in self.tables.items()
            for special_token in ("pad", "unk")
        }
        dim = sum(feature.width for feature in self.features)
        layers = {name: (dim, dim) for name in self.cross_names}
        layers |= zip(self.deep_names, zip([dim, *self.deep_layers], self.deep_layers))
        for name, (in_dim, out_dim) in layers.items():
            if self.cross_rank and name in self.cross_names:
                shapes[f"{name}_u"] = (in_dim, self.cross_rank)
                shapes[f"{name}_v"] = (self.cross_rank, out_dim)
            else:
                shapes[f"{name}_w"] = (in_dim, out_dim)
            for suffix in ("b", *NORMALISATION_TENSORS[self.normalisation]):
                shapes[f"{name}_{suffix}"] = (1, out_dim)
        head_dim = [dim, *self.deep_layers][-1] + (
            dim if self.structure == "parallel" else 0
        )
        return shapes | {"out_w": (head_dim, 1), "out_b": (1, 1)}

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "RankerSettings":
        values = json.loads(text)
        sequences = {
            key: tuple(value)
            for key, value in values.items()
            if isinstance(value, list)
        }
        return cls(**values | sequences)


_LARGE = RankerSettings(deep_layers=(512, 256), normalisation="batch")
_SMALL = RankerSettings(item_width=16)

# Ranker presets. The first three differ in their side features and are used for model comparison.
PRESETS = {
    "stacked": _LARGE,
    "subcategories": replace(_LARGE, subcategory_width=16),
    "parallel": replace(_LARGE, structure="parallel", user_vector_width=EMBEDDING_DIM),
    "low_rank": replace(_SMALL, cross_layers=2, cross_rank=8, normalisation="layer"),
    "unnormalised": _SMALL,
    "subcategories_only": _LARGE.with_inputs("item_id", "history_all_subcategories"),
    "vector_only": replace(_LARGE, structure="parallel").with_inputs(
        "item_id", "user_embedding"
    ),
}
COMPARED_MODELS = ("stacked", "subcategories", "parallel")
SIDE_DATA_MODELS = ("subcategories_only", "vector_only")
