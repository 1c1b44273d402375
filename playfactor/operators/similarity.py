"""Nearest neighbors by cosine similarity of factors: exact, or approximate for large inputs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, xxhash64

from playfactor.functions.arrays import find_indices, spans, to_list_array, to_matrix
from playfactor.functions.numeric import norm
from playfactor.functions.randomness import random_bits
from playfactor.operators.ranking import top_per_group
from playfactor.operators.search import (
    find_top_matches,
    find_matches_within_cells,
    merge_matches,
)
from playfactor.runtime import checkpoint, checkpoint_with_metrics, run_concurrently
from playfactor.sides import Side

_MIN_PROBES = 11
# Caps the broadcast size; reached at about 17 billion rows.
_MAX_LANDMARKS = 1 << 16
_SCORES_PER_BATCH = 1 << 21


def find_nearest_neighbors(parameters: DataFrame, side: Side, limit: int) -> DataFrame:
    """Return the ``limit`` most similar other rows for each row. Zero vectors are excluded."""
    normalized = _normalize_factors(parameters, side)
    return _drop_self_matches(
        find_top_matches(normalized, normalized, limit + 1), side, limit
    )


def find_approximate_neighbors(
    parameters: DataFrame, side: Side, limit: int, seed: int = 42
) -> DataFrame:
    """Approximate :func:`find_nearest_neighbors` in about ``n ** 1.5`` time instead of ``n ** 2``.

    Builds an inverted file (IVF) index from about ``sqrt(n) / 2`` randomly sampled landmark rows,
    so cells are small in dense regions. Each row is indexed under its nearest landmark and probes
    several cells for neighbors. Every cell contains at least its landmark, so every neighbor list
    is full.
    """
    normalized = _normalize_factors(parameters, side)
    # Ties are broken by key, so only the first few duplicates of a vector can ever be neighbors.
    hashed = normalized.withColumn("hash", xxhash64("vector"))
    top_per_vector = top_per_group(hashed, ["hash", "vector"], ["key"], limit + 1)
    candidates = checkpoint_with_metrics(top_per_vector.select(normalized.columns))

    n_cells = min(max(1, math.isqrt(candidates.n_rows) // 2), _MAX_LANDMARKS)
    n_probes = min(max(_MIN_PROBES, limit + 1), n_cells)
    sample = (
        candidates.rows.orderBy(random_bits(seed, "landmark", "key"), "key")
        .limit(n_cells)
        .toArrow()
    )
    landmarks = normalized.sparkSession.sparkContext.broadcast(
        (np.asarray(sample["key"]), to_matrix(sample["vector"]))
    )

    def assign_cells(rows: DataFrame, n_nearest: int) -> DataFrame:
        @arrow_udf("array<int>")
        def nearest_cells_udf(keys: pa.Array, vectors: pa.Array) -> pa.Array:
            return to_list_array(
                _find_nearest_cells(
                    keys, to_matrix(vectors), *landmarks.value, n_nearest
                )
            )

        with_cells = checkpoint(
            rows.withColumn("cells", nearest_cells_udf("key", "vector"))
        )
        return with_cells.select(*rows.columns, explode("cells").alias("cell"))

    queries, targets = run_concurrently(
        normalized.sparkSession,
        lambda: assign_cells(normalized, n_probes),
        lambda: assign_cells(candidates.rows, 1),
    )
    return _drop_self_matches(
        find_matches_within_cells(queries, targets, n_cells, limit + 1), side, limit
    )


def _find_nearest_cells(
    keys: pa.Array,
    vectors: np.ndarray,
    landmark_keys: np.ndarray,
    landmarks: np.ndarray,
    n_nearest: int,
) -> np.ndarray:
    """Return each vector's ``n_nearest`` closest cells, always including a landmark's own cell."""
    landmark_indices = find_indices(keys, landmark_keys)
    nearest = np.empty((len(vectors), n_nearest), np.int32)
    for batch in spans(len(vectors), _SCORES_PER_BATCH // len(landmarks) + 1):
        scores = vectors[batch] @ landmarks.T
        landmark_rows = np.flatnonzero(landmark_indices[batch] >= 0)
        scores[landmark_rows, landmark_indices[batch][landmark_rows]] = np.inf
        nearest[batch] = np.argpartition(scores, -n_nearest, axis=1)[:, -n_nearest:]
    return nearest


def _normalize_factors(parameters: DataFrame, side: Side) -> DataFrame:
    return (
        parameters.where(expr("exists(factors, x -> x != 0)"))
        .withColumn("length", norm("factors"))
        .selectExpr(
            f"bigint({side.index}) AS key",
            "zip_with(factors, array_repeat(length, size(factors)), (x, n) -> x / n) AS vector",
            "0D AS offset",
        )
    )


def _drop_self_matches(matches: DataFrame, side: Side, limit: int) -> DataFrame:
    return merge_matches(matches.where("query != target"), limit).selectExpr(
        f"query AS {side.index}",
        "place",
        "target AS neighbor_index",
        "score AS similarity",
    )
