"""Explode a sequence so that its tokens can be joined, then regroup it by key.

Between :func:`explode_sequence` and :func:`regroup_sequence`, pass-through columns are stored only
on the first token's row, so they are neither duplicated per token nor joined back. If the joined
table is broadcast and the rows are already partitioned by their key, no shuffle is needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

_CARRIED_PREFIX = "_carried_"


def explode_sequence(
    df: DataFrame,
    keys: Sequence[str],
    sequence: Column | str,
    fields: Mapping[str, Column],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode ``sequence`` into one row per element, with the keys, its ``pos`` and ``fields``.

    ``fields`` can reference the element as ``token``, as well as any input column. An empty
    sequence produces a single row with null ``pos`` and ``token``.
    """
    exploded = df.select("*", posexplode_outer(sequence).alias("pos", "token"))
    return exploded.select(
        *keys,
        "pos",
        *[value.alias(name) for name, value in fields.items()],
        *[
            F.expr(f"IF(pos > 0, NULL, {name}) AS {_CARRIED_PREFIX}{name}")
            for name in carry
        ],
    )


def regroup_sequence(
    exploded: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    needed: Column | None = None,
) -> DataFrame:
    """Aggregate back to one row per key, with the pass-through columns and ``aggregations``.

    ``needed`` is a predicate matching the rows that can affect an aggregate. If given, most other
    rows are filtered out before grouping.
    """
    if needed is not None:
        exploded = exploded.filter(needed | F.expr("coalesce(pos, 0) = 0"))
    passthrough_exprs = [
        F.expr(f"first({name}, true) AS {name.removeprefix(_CARRIED_PREFIX)}")
        for name in exploded.columns
        if name.startswith(_CARRIED_PREFIX)
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return exploded.groupBy(*keys).agg(*passthrough_exprs, *agg_exprs)


def collect_ordered(
    value: Column | str, where: Column | None = None, order: Sequence[str] = ("pos",)
) -> Column:
    """Collect a group's values into an array sorted by ``order``. Group size must be bounded.

    Includes the rows matching ``where``, or by default those with a non-null value.
    """
    value = col(value) if isinstance(value, str) else value
    condition = isnotnull(value) if where is None else where
    entries = collect_list(when(condition, struct(*order, value.alias("value"))))
    return sort_array(entries)["value"]
