"""Batched ridge regression for many users or games, using additive sufficient statistics.

The *moments* of a user or game are the sums of all pairwise column products over its rows, where
the columns are the features followed by the target. They contain the normal equations, and only
the upper triangle is stored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, expr

from playfactor.functions.arrays import to_list_array, to_matrix
from playfactor.settings import Training


def compute_moments(
    group_ids: np.ndarray, n_groups: int, *columns: np.ndarray
) -> np.ndarray:
    """Compute one row of moments per group."""
    column_pairs = list(zip(*np.triu_indices(len(columns))))
    sums = np.empty((len(column_pairs), n_groups))
    for row, (a, b) in zip(sums, column_pairs):
        row[:] = np.bincount(group_ids, columns[a] * columns[b], n_groups)
    return sums.T


def to_symmetric_matrices(moments: np.ndarray) -> np.ndarray:
    """Expand each row of upper-triangular moments into a symmetric matrix."""
    size = math.isqrt(2 * moments.shape[1])
    rows, columns = np.triu_indices(size)
    packed_indices = np.empty((size, size), np.intp)
    packed_indices[rows, columns] = packed_indices[columns, rows] = np.arange(len(rows))
    return moments[:, packed_indices]


def solve_ridge(
    matrices: np.ndarray, rhs: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve ``(matrix + diag(penalties)) @ w == rhs`` for each group's weights ``w``."""
    regularized = matrices + penalties[..., None] * np.eye(matrices.shape[-1])
    return np.linalg.solve(regularized, rhs[..., None])[..., 0]


def fit_against_fixed(
    ratings: DataFrame, key: str, mean_rating: float, settings: Training
) -> DataFrame:
    """Fit ``factors`` and ``bias`` for each ``key`` and return them with its ``n_ratings``.

    Each row has a ``rating`` and the fixed ``factors`` and ``bias`` of the opposite side. The
    penalties in ``settings`` are relative to the mean squared error. Moments are plain sums, so
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    latent_factors = settings.latent_factors
    columns = [f"factors[{dim}]" for dim in range(latent_factors)]
    columns += ["1D", f"rating - bias - double('{mean_rating}')"]
    moments_sql = ", ".join(
        f"sum(x{a} * x{b})" for a, b in zip(*np.triu_indices(len(columns)))
    )
    penalties = np.array([settings.l2_reg] * latent_factors + [settings.bias_reg])

    @arrow_udf("array<double>")
    def solve_weights(moments: pa.Array) -> pa.Array:
        gram = to_symmetric_matrices(to_matrix(moments))
        counts = gram[:, -2, -2, None]
        return to_list_array(
            solve_ridge(gram[:, :-1, :-1], gram[:, :-1, -1], counts * penalties)
        )

    return (
        ratings.selectExpr(
            key, *(f"{column} AS x{i}" for i, column in enumerate(columns))
        )
        .groupBy(key)
        .agg(count("*").alias("n_ratings"), expr(f"array({moments_sql}) AS moments"))
        .withColumn("weights", solve_weights("moments"))
        .selectExpr(
            key,
            "n_ratings",
            f"slice(weights, 1, {latent_factors}) AS factors",
            f"weights[{latent_factors}] AS bias",
        )
    )
