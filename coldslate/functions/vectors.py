"""Column expressions for dense vectors stored in array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    exists,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)


def zeros(width: int) -> Column:
    """Return a float32 zero vector with ``width`` elements."""
    return array_repeat(lit(0.0).cast("float"), width)


def is_non_zero(vector: Column | str) -> Column:
    """Return whether the vector has any non-zero element."""
    return exists(vector, lambda value: value != 0)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))


def scale(vector: Column | str, factor: Column) -> Column:
    """Multiply the vector by ``factor``, which is evaluated once per row, not per element."""
    factors = array_repeat(factor.cast("double"), size(vector))
    return zip_with(vector, factors, lambda value, multiplier: value * multiplier)


def unit(vector: Column | str) -> Column:
    """L2-normalise the vector in double precision; a zero vector stays zero."""
    return scale(vector, coalesce(try_divide(lit(1.0), l2_norm(vector)), lit(0.0)))
