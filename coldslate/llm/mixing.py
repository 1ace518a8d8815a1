"""Resample a corpus to match target token shares by source, language and topic jointly.

Reweighting one dimension alone would skew the others. Iterative proportional fitting (raking)
rescales the tokens of each combination, one dimension at a time, until all marginals match. This
gives the mixture closest to the corpus that meets the targets. Documents are then sampled at the
calibrated rates. Only built-in DataFrame functions are used.
"""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    dense_rank,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import AtomicType

from coldslate.functions.hashing import random_share
from coldslate.llm.frames import evaluate_once, spare_name, sanitised_text
from coldslate.llm.topics import fit_topics
from coldslate.operators.joins import join_table
from coldslate.runtime import write_scratch_table

log = logging.getLogger(__name__)

# Explicit shares per value, or an exponent: 1 keeps the corpus's shares and 0 makes them uniform.
Target = Mapping[object, float] | float

DEFAULT_TARGETS = {"source": 0.7, "lang": 0.7, "topic": 0.7}

# Documents are first aggregated into one cell per combination of values. Cells that share a value
# then go to a single window partition, so the number of cells is capped.
MAX_CELLS = 10_000_000

# Maximum cells to collect into a single row, where one job can run many sweeps, and the
# approximate number of cell updates per such job.
MAX_SINGLE_ROW_CELLS = 50_000
UPDATES_PER_JOB = 5_000_000

# Candidate weight caps, as fractions of the maximum weight. The cap maps to a sampling rate of 1.
WEIGHT_CAP_FACTORS = tuple(0.95**step for step in range(256))


@dataclass(frozen=True)
class Mixture:
    """A fitted ``weight`` per ``cell``, scaled to preserve the total of ``tokens``.

    ``gap`` is the largest difference between a marginal share and its target after ``sweeps``. It
    stays above the tolerance if the corpus lacks the combinations that the targets would need.
    """

    dimensions: tuple[str, ...]
    cells: DataFrame
    gap: float
    sweeps: int


def extract_mixing_columns(
    docs: DataFrame, tokens: str | None = None, seed: int = 42
) -> DataFrame:
    """Return the mixing columns: ``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens``.

    An existing ``topic`` column of atomic type is used as is. Otherwise, topics are learned by
    :func:`~.topics.fit_topics`. Token counts come from the column named by ``tokens``, or else from
    splitting the text on ASCII whitespace. Null text has no tokens.
    """
    token_count = col(tokens) if tokens else regexp_count(sanitised_text(), lit(r"\S+"))
    base_cols = ["doc_id", "source", "lang", token_count.cast("long").alias("n_tokens")]
    if "topic" in docs.columns and isinstance(
        docs.schema["topic"].dataType, AtomicType
    ):
        doc_metadata = docs.select(*base_cols, "topic")
    else:
        doc_metadata = fit_topics(docs, seed=seed).label(docs, *base_cols)
    return doc_metadata.select("doc_id", "source", "lang", "topic", "n_tokens")


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    tolerance: float = 1e-4,
    max_sweeps: int | None = None,
) -> Mixture:
    """Fit weights so that the weighted ``n_tokens`` match the target shares of every column.

    Null is treated as a regular value. Values missing from a mapping get no tokens, and the shares
    of listed values with no tokens are redistributed proportionally. Rows are not deduplicated.

    Sweeps run until the targets are met or prove infeasible for this corpus, or until
    ``max_sweeps`` if given. Logs a warning if the gap remains above ``tolerance``.
    """
    if not targets or (max_sweeps is not None and max_sweeps < 1):
        raise ValueError("raking needs a target and at least one sweep")
    if tolerance <= 0 and max_sweeps is None:
        raise ValueError("raking needs a positive tolerance or max_sweeps")
    dimensions = tuple(targets)
    cells = docs.filter("n_tokens > 0").groupBy(_cell_key(dimensions).alias("cell"))
    cells = cells.agg(F.sum("n_tokens").alias("tokens"))
    for name, target in targets.items():
        if isinstance(target, Mapping):
            cells = cells.filter(_explicit_target_share(col("cell")[name], target) > 0)
    cells = write_scratch_table(cells.withColumn("weight", lit(1.0)), "cells")
    num_cells, total_tokens = cells.agg(
        count("*"), coalesce(F.sum("tokens"), lit(1))
    ).first()
    if num_cells > MAX_CELLS:
        raise ValueError(
            f"{dimensions} have more than {MAX_CELLS} combinations; group some values"
        )
    cells, target_tokens = _with_target_tokens(cells, targets, total_tokens)

    def should_stop(gap: Column, growth: Column) -> Column:
        # If the targets are feasible, every sweep increases some weight by a fraction of at least
        # 2 * gap**2 / len(dimensions), by Pinsker's inequality.
        return (gap <= tolerance) | (
            growth - 1 < gap * (2 * tolerance / len(dimensions))
        )

    gap, sweeps, done = 0.0, 0, not num_cells
    while not done and sweeps != max_sweeps:
        if num_cells <= MAX_SINGLE_ROW_CELLS:
            sweep_limit = min(
                UPDATES_PER_JOB // max(num_cells, 500),
                (max_sweeps or math.inf) - sweeps,
            )
            cells = _sweep_with_arrays(
                cells, target_tokens, total_tokens, sweep_limit, should_stop
            )
        else:
            cells = _sweep_with_windows(cells, target_tokens, total_tokens)
        cells = write_scratch_table(cells, "cells")
        metrics = [
            F.max("gap"),
            F.max("sweeps"),
            should_stop(F.max("gap"), F.max("growth")),
        ]
        gap, job_sweeps, done = cells.agg(*metrics).first()
        sweeps += job_sweeps
    if gap > tolerance:
        log.warning(
            "%s miss a target share by %.3g after %d sweeps", dimensions, gap, sweeps
        )
    return Mixture(dimensions, cells, gap, sweeps)


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    token_budget: int | None = None,
    seed: int = 42,
    shortfall: float = 0.0,
    strays_only: bool = False,
) -> DataFrame:
    """Add each document's ``weight``, sampling ``rate`` (expected copies) and sampled ``copies``.

    Every row also gets the mixture's gap as ``target_gap``, to make missed targets visible.

    ``token_budget`` is the expected number of sampled tokens. It defaults to the largest budget
    that needs no upsampling, in which case the rate is a probability. Documents without tokens or
    outside the mixture are never sampled. The random value depends only on ``seed`` and ``doc_id``,
    so rows with the same id are sampled together.

    With the default budget, the most underrepresented combination, even a single outlier document,
    forces all others to be downsampled. ``shortfall`` is the fraction of target tokens allowed to
    be missing instead: underrepresented combinations are then kept in full, and no marginal share
    is off by more than about that fraction. With ``strays_only``, the allowance applies only to
    values whose entire target share fits within it, so a corpus without such values still meets its
    targets exactly.
    """
    if not 0 <= shortfall < 1:
        raise ValueError("shortfall must be at least 0 and below 1")
    total_tokens, weight_cap = mixture.cells.agg(
        F.sum("tokens"), F.max("weight")
    ).first()
    if token_budget is None and shortfall and total_tokens:
        weight_cap = _find_min_weight_cap(
            mixture.cells, weight_cap, shortfall * total_tokens
        )
        if strays_only:
            weight_cap = max(
                weight_cap, _max_common_cell_weight(mixture, shortfall * total_tokens)
            )
    scale = (
        1 / (weight_cap or 1)
        if token_budget is None
        else token_budget / (total_tokens or 1)
    )
    cell_col = spare_name("cell")
    weight_col = spare_name("weight")
    row_col = spare_name("row")
    keyed = docs.select(
        struct("*").alias(row_col),
        _cell_key(mixture.dimensions).alias(cell_col),
        "doc_id",
    )
    weights = mixture.cells.select(
        col("cell").alias(cell_col), col("weight").alias(weight_col)
    )
    joined = join_table(keyed, weights, [cell_col], "left", salt_by="doc_id").select(
        f"{row_col}.*", weight_col
    )
    weight = coalesce(when(col("n_tokens") > 0, col(weight_col)), lit(0.0))
    rate = least(weight * scale, lit(1.0)) if token_budget is None else weight * scale
    copies = ceil(rate - random_share(seed, "doc_id"))
    new_cols = {
        "weight": weight,
        "rate": rate,
        "copies": copies,
        "target_gap": lit(mixture.gap),
    }
    return joined.withColumns(new_cols).drop(weight_col)


def compute_mixing_decisions(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    token_budget: int | None = None,
    seed: int = 42,
    shortfall: float = 0.0,
    strays_only: bool = False,
    tokens: str | None = None,
) -> DataFrame:
    """Run :func:`extract_mixing_columns`, :func:`rake` and :func:`sample_mixture`, reading the
    document text once."""
    doc_metadata = write_scratch_table(
        extract_mixing_columns(docs, tokens, seed), "described"
    )
    mixture = rake(doc_metadata, targets)
    return sample_mixture(
        doc_metadata, mixture, token_budget, seed, shortfall, strays_only
    )


def mix_corpus(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    token_budget: int | None = None,
    seed: int = 42,
    shortfall: float = 0.0,
    tokens: str | None = None,
) -> DataFrame:
    """Repeat each row by its copy count from :func:`compute_mixing_decisions`. Rows with a null id
    are dropped, and rows that share an id all use the maximum copy count for that id.
    """
    key_col = spare_name("doc_id")
    copies_col = spare_name("copies")
    decisions = compute_mixing_decisions(
        docs, targets, token_budget, seed, shortfall, tokens=tokens
    )
    sampled = decisions.filter("copies > 0").groupBy(col("doc_id").alias(key_col))
    sampled = sampled.agg(F.max("copies").alias(copies_col))
    joined = docs.join(sampled, col("doc_id") == col(key_col))
    return joined.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def _cell_key(dimensions: tuple[str, ...]) -> Column:
    """Build the cell join key as a struct, so that null dimension values also match."""
    return struct(*dimensions)


def _sweep_with_windows(
    cells: DataFrame, target_tokens: Mapping[str, Column], total_tokens: int
) -> DataFrame:
    """Run one sweep, adding each cell's largest remaining ``gap``, ``growth`` and ``sweeps``."""
    cells = cells.withColumn("previous", col("weight"))
    for name, tokens in target_tokens.items():
        cells = cells.withColumn(
            "weight", col("weight") * tokens / _marginal_tokens(name)
        )
    gaps = [
        F.abs(_marginal_tokens(name) - target_tokens[name]) / total_tokens
        for name in reversed(target_tokens)
    ]
    gap = array_max(array(*gaps))
    growth = try_divide("weight", "previous")
    return cells.withColumns({"gap": gap, "growth": growth, "sweeps": lit(1)})


def _sweep_with_arrays(
    cells: DataFrame,
    target_tokens: Mapping[str, Column],
    total_tokens: int,
    max_sweeps: int,
    should_stop: Callable,
) -> DataFrame:
    """Run up to ``max_sweeps`` sweeps as a fold over arrays that hold all cells.

    Adds the same metrics as :func:`_sweep_with_windows`. For each dimension, ``groups`` lists the
    cell indices per value, and a cell's ``values`` are the indices of the groups it belongs to.
    """
    value_indices = [
        dense_rank().over(Window.orderBy(col("cell")[name])) - 1
        for name in target_tokens
    ]
    entry = struct(
        *("cell", "tokens", "weight", "shares"),
        array(*target_tokens.values()).alias("wanted"),
        array(*value_indices).alias("values"),
    )
    collected = cells.select(entry.alias("entry")).selectExpr(
        "sort_array(collect_list(entry)) AS cells"
    )
    cell_array = col("cells")
    dim_indices = range(len(target_tokens))
    collected = collected.withColumn(
        "groups", array(*(_cell_indices_by_value(dim) for dim in dim_indices))
    )

    def map_cells(mass: Column, dim: int, func: Callable) -> Column:
        """Apply ``func`` to each cell's weighted tokens, current marginal and target marginal."""
        marginals = transform(
            col("groups")[dim],
            lambda indices: aggregate(
                indices, lit(0.0), lambda acc, index: acc + mass[index]
            ),
        )
        return evaluate_once(
            marginals,
            lambda actual: zip_with(
                mass,
                cell_array,
                lambda cell_mass, x: func(
                    cell_mass, actual[x["values"][dim]], x["wanted"][dim]
                ),
            ),
        )

    def build_state(
        mass: Column, gap: Column, growth: Column, sweeps: Column
    ) -> Column:
        fields = {"mass": mass, "gap": gap, "growth": growth, "sweeps": sweeps}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def sweep(state: Column, _: Column) -> Column:
        def build_next_state(mass: Column) -> Column:
            gaps = [
                map_cells(mass, i, lambda _, actual, target: F.abs(actual - target))
                for i in dim_indices
            ]
            growth = array_max(zip_with(mass, state["mass"], try_divide))
            return build_state(
                mass,
                array_max(concat(*gaps)) / total_tokens,
                growth,
                state["sweeps"] + 1,
            )

        mass = state["mass"]
        for dim in dim_indices:
            mass = evaluate_once(
                mass,
                lambda x: map_cells(
                    x,
                    dim,
                    lambda cell_mass, actual, target: cell_mass * target / actual,
                ),
            )
        done = should_stop(state["gap"], state["growth"])
        return when(done, state).otherwise(evaluate_once(mass, build_next_state))

    null_double = lit(None).cast("double")
    mass = transform(cell_array, lambda x: x.tokens * x.weight)
    initial_state = build_state(mass, null_double, null_double, lit(0))
    final_state = aggregate(
        array_repeat(size(cell_array), max_sweeps), initial_state, sweep
    )
    result = collected.select("cells", inline(array(final_state)))
    result = result.select(
        "gap", "growth", "sweeps", inline(arrays_zip("cells", "mass"))
    )
    result = result.select("cells.*", "mass", "gap", "growth", "sweeps").drop(
        "wanted", "values"
    )
    return result.withColumn("weight", col("mass") / col("tokens")).drop("mass")


def _cell_indices_by_value(dim: int) -> Column:
    """Group the indices of ``cells`` into one array per value of the given dimension."""
    pairs = transform("cells", lambda cell, index: array(cell["values"][dim], index))

    def split_by_value(sorted_pairs: Column) -> Column:
        def is_boundary(pos: Column) -> Column:
            return ~get(sorted_pairs, pos)[0].eqNullSafe(get(sorted_pairs, pos - 1)[0])

        def get_run_indices(start: Column, end: Column) -> Column:
            return transform(sequence(start, end - 1), lambda pos: sorted_pairs[pos][1])

        boundaries = F.filter(sequence(lit(0), size(sorted_pairs)), is_boundary)
        return array_compact(
            zip_with(boundaries, array_remove(boundaries, 0), get_run_indices)
        )

    return evaluate_once(sort_array(pairs), split_by_value)


def _find_min_weight_cap(
    cells: DataFrame, max_weight: float, shortfall_tokens: float
) -> float:
    """Find the lowest weight cap that removes at most ``shortfall_tokens`` weighted tokens."""
    candidates = cells.withColumn(
        "ceiling", explode(lit([max_weight * factor for factor in WEIGHT_CAP_FACTORS]))
    )
    excess = col("tokens") * greatest(col("weight") - col("ceiling"), lit(0.0))
    costs = candidates.groupBy("ceiling").agg(F.sum(excess).alias("cost"))
    return (
        costs.filter(col("cost") <= shortfall_tokens).agg(F.min("ceiling")).first()[0]
    )


def _max_common_cell_weight(mixture: Mixture, token_threshold: float) -> float:
    """Return the maximum weight of cells whose weighted marginals all exceed ``token_threshold``."""
    min_marginal = array_min(array(*map(_marginal_tokens, mixture.dimensions)))
    common_cells = mixture.cells.withColumn("rarest", min_marginal).filter(
        col("rarest") > token_threshold
    )
    return common_cells.agg(F.max("weight")).first()[0] or 0.0


def _marginal_tokens(name: str) -> Column:
    """Sum the weighted tokens of all cells that share this cell's value in dimension ``name``."""
    return F.sum(col("tokens") * col("weight")).over(
        Window.partitionBy(col("cell")[name])
    )


def _explicit_target_share(value: Column, shares: Mapping[object, float]) -> Column:
    if min(shares.values(), default=0) < 0:
        raise ValueError("shares cannot be negative")
    cases = [when(value.eqNullSafe(key), float(share)) for key, share in shares.items()]
    return coalesce(*cases, lit(0.0))


def _with_target_tokens(
    cells: DataFrame, targets: Mapping[str, Target], total_tokens: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the cells with target shares added, and each dimension's target marginal in tokens."""
    shares, cell_shares = [], []
    for name, target in targets.items():
        if isinstance(target, Mapping):
            shares.append(_explicit_target_share(col("cell")[name], target))
        else:
            shares.append(F.pow(_marginal_tokens(name), float(target)))
        # Split each value's share across its cells so that the sum counts it only once.
        cell_shares.append(shares[-1] * col("tokens") / _marginal_tokens(name))
    cells = cells.withColumns({"shares": array(*shares), "parts": array(*cell_shares)})
    cells = write_scratch_table(cells, "cells")
    share_totals = cells.agg(
        *[F.sum(col("parts")[dim]) for dim in range(len(targets))]
    ).first()
    return cells, {
        name: col("shares")[dim] * (total_tokens / (share_total or 1))
        for dim, (name, share_total) in enumerate(zip(targets, share_totals))
    }
