"""Translate Spark's pushed-down predicates into Arrow row filters and min/max file pruning."""

import operator
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import datasource as pushed

COMPARISONS = {
    pushed.EqualTo: operator.eq,
    pushed.GreaterThan: operator.gt,
    pushed.GreaterThanOrEqual: operator.ge,
    pushed.LessThan: operator.lt,
    pushed.LessThanOrEqual: operator.le,
}
SUPPORTED = (
    *COMPARISONS,
    pushed.In,
    pushed.IsNull,
    pushed.IsNotNull,
    pushed.StringStartsWith,
)


class ValueRange(NamedTuple):
    """A column's min, max and null flag. Both bounds are ``None`` if it has no non-null values."""

    low: object
    high: object
    has_nulls: bool

    def widened(self, column: pa.Array) -> "ValueRange":
        bounds = [self.low, self.high, *pc.min_max(column).as_py().values()]
        bounds = sorted(bound for bound in bounds if bound is not None) or [None]
        return ValueRange(
            bounds[0], bounds[-1], self.has_nulls or column.null_count > 0
        )


def has_consistent_ordering(dtype: pa.DataType) -> bool:
    """Return whether Spark, Arrow and JSON agree on a type's values and order (not for floats)."""
    return (
        pa.types.is_integer(dtype)
        or pa.types.is_string(dtype)
        or pa.types.is_boolean(dtype)
    )


def can_push_down(predicate: pushed.Filter, schema: pa.Schema) -> bool:
    if not isinstance(predicate, SUPPORTED) or len(predicate.attribute) > 1:
        return False
    return has_consistent_ordering(schema.field(predicate.attribute[0]).type)


def to_arrow_filter(predicate: pushed.Filter) -> pc.Expression:
    column = pc.field(predicate.attribute[0])
    match predicate:
        case pushed.IsNull():
            return column.is_null()
        case pushed.IsNotNull():
            return column.is_valid()
        case pushed.In():
            return column.isin(predicate.value) & column.is_valid()
        case pushed.StringStartsWith():
            return pc.starts_with(column, predicate.value)
    return COMPARISONS[type(predicate)](column, predicate.value)


def file_may_match(predicate: pushed.Filter, ranges: Mapping[str, Sequence]) -> bool:
    """Return whether a file may contain matching rows, based on its available column statistics."""
    if predicate.attribute[0] not in ranges:
        return True
    low, high, has_nulls = ranges[predicate.attribute[0]]
    match predicate:
        case pushed.IsNull():
            return has_nulls
        case _ if low is None:
            return False
        case pushed.IsNotNull():
            return True
        case pushed.EqualTo():
            return low <= predicate.value <= high
        case pushed.In():
            return any(
                value is not None and low <= value <= high for value in predicate.value
            )
        case pushed.StringStartsWith():
            return low[: len(predicate.value)] <= predicate.value <= high
    return any(
        COMPARISONS[type(predicate)](bound, predicate.value) for bound in (low, high)
    )
