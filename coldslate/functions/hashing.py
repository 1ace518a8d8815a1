"""Deterministic pseudorandom values from a hash of a seed and a row's key.

Unlike ``rand()``, the values are stable across task retries and changes in input order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)


def random_order(seed: int, *keys: Column | str) -> Column:
    """Return a sort key that orders rows pseudorandomly."""
    return xxhash64(lit(seed), *keys)


def random_bucket(num_buckets: int | Column, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer from 0 to ``num_buckets - 1``."""
    return pmod(random_order(seed, *keys), lit(num_buckets)).cast("int")


def random_share(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_order(seed, *keys), 11) / float(2**53)


def random_vector(width: int, limit: float, seed: int, *keys: Column | str) -> Column:
    """Return ``width`` float32 values uniformly distributed between ``-limit`` and ``limit``."""
    return transform(
        sequence(lit(1), lit(width)),
        lambda index: (random_order(seed, *keys, index) * (limit / 2**63)).cast(
            "float"
        ),
    )
