"""Column expressions for numeric values and factor vectors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, sqrt, when


def is_finite(value: Column) -> Column:
    """Check that a value is finite, using comparisons that allow predicate pushdown.

    NaN fails the check because Spark orders it above infinity.
    """
    return (value > float("-inf")) & (value < float("inf"))


def root_mean_square(value: Column) -> Column:
    """Aggregate the non-null values into their root mean square."""
    return sqrt(avg(value * value))


def exact_sum(value: Column) -> Column:
    """Sum as decimals so the result does not depend on row order."""
    return F.sum(value.try_cast("decimal(28, 15)"))


def power_of_four_floor(count: Column) -> Column:
    """Round ``count`` down to a power of four, or return 0 if it is not positive."""
    exponent = (F.length(F.bin(count)) - 1).bitwiseAND(~1)
    return when(count > 0, F.pow(lit(2), exponent).cast("bigint")).otherwise(0)


def range_index(column: str, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` below an integer column's value, using binary search."""

    def bisect(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({column} <= {boundaries[mid]}L, {bisect(low, mid)}, {bisect(mid + 1, high)})"

    return expr(bisect(0, len(boundaries)))


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns, unrolled so Spark can use codegen."""
    return expr(" + ".join(f"{left}[{dim}] * {right}[{dim}]" for dim in range(length)))


def norm(vector: str) -> Column:
    """Compute the L2 norm of an array column."""
    return expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + x * x))")
