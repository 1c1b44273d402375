"""Deterministic random values derived from a seed and a row's keys.

Spark's ``rand`` depends on partitioning, so a task retry or a different row order can change its
output. Hashing the keys gives the same value regardless of where or when the row is computed.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    ln,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Generate 64 random bits per key. Different salts give independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def uniform(bits: Column) -> Column:
    """A draw as a number strictly between 0 and 1."""
    return (shiftrightunsigned(bits, 12) + 0.5) / float(1 << 52)


def normal_vector(seed: int, length: int, std: float, *keys: Column | str) -> Column:
    """Generate a vector of independent zero-mean normal samples using the Box-Muller transform."""

    def sample_component(dim: Column) -> Column:
        radius = sqrt(-2.0 * ln(uniform(random_bits(seed, "radius", *keys, dim))))
        return (
            std
            * radius
            * cos(math.tau * uniform(random_bits(seed, "angle", *keys, dim)))
        )

    return transform(sequence(lit(0), lit(length - 1)), sample_component)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys uniformly to a bucket id in ``[0, n_buckets)``."""
    return pmod(xxhash64(*keys), n_buckets).cast("int")
