"""User segmentation with k-means on latent factors. Results are independent of row order."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, expr, lit

from playfactor.functions.arrays import to_matrix
from playfactor.functions.randomness import random_bits, uniform
from playfactor.runtime import cached, create_small_df
from playfactor.settings import Segmentation

_SEGMENTS_SCHEMA = "segment int, n_users bigint, centre array<double>"
# Sampling is only used to initialize the centroids; every iteration runs over all users.
_SAMPLES_PER_SEGMENT = 64
_INIT_ATTEMPTS = 8


def segment_users(
    users: DataFrame, settings: Segmentation = Segmentation()
) -> tuple[DataFrame, DataFrame]:
    """Return each user's ``segment`` and squared centroid ``distance``, plus a segment summary."""
    with cached(users.groupBy("factors").count()) as vectors:
        segment, summary = (
            (lit(0), []) if vectors.isEmpty() else _run_kmeans(vectors, settings)
        )
    # The summary has at most settings.count rows, so it is safe to broadcast.
    segments = create_small_df(users.sparkSession, summary, _SEGMENTS_SCHEMA)
    assignments = users.withColumn("segment", segment).join(
        broadcast(segments), "segment", "left"
    )
    return (
        assignments.selectExpr(
            "user_index", "segment", f"{_squared_distance_sql('centre')} AS distance"
        ),
        segments,
    )


def _run_kmeans(
    vectors: DataFrame, settings: Segmentation
) -> tuple[Column, list[tuple]]:
    """Run Lloyd's algorithm on distinct vectors weighted by ``count``.

    Return the segment assignment expression and one summary row per segment.
    """
    dims = range(len(vectors.first().factors))
    mean = array(*(expr(f"sum(count * factors[{dim}]) / sum(count)") for dim in dims))
    centroids = _init_centroids(*_weighted_sample(vectors, mean, settings), settings)
    previous_segment, summary = lit(-1), []
    for _ in range(settings.max_passes):
        segment = _find_nearest_centroid(centroids).segment
        segment_stats = sorted(
            vectors.select(
                "*", segment.alias("segment"), previous_segment.alias("before")
            )
            .groupBy("segment")
            .agg(F.sum("count"), mean, expr("sum(IF(segment != before, count, 0))"))
            .collect()
        )
        _, sizes, means, reassigned_counts = zip(*segment_stats)
        if summary and sum(reassigned_counts) <= settings.tolerance * sum(sizes):
            return previous_segment, summary
        if len(segment_stats) == len(centroids):
            previous_segment = segment
            summary = [row[:3] for row in segment_stats]
        n_centroids = len(centroids)
        centroids = np.array(means)
        while len(centroids) < n_centroids:
            farthest = vectors.orderBy(
                _find_nearest_centroid(centroids).gap.desc(), "factors"
            ).first()
            centroids = np.vstack([centroids, farthest.factors])
    raise ArithmeticError(
        "the segments have not settled; raise max_passes or tolerance"
    )


def _squared_distance_sql(centroid_sql: str) -> str:
    return f"aggregate(zip_with(factors, {centroid_sql}, (x, c) -> x - c), 0D, (s, d) -> s + d * d)"


def _find_nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared distance (``gap``) and ``segment``."""
    literals = (
        f"array({', '.join(f'{x!r}D' for x in centroid)})"
        for centroid in centroids.tolist()
    )
    candidates = (
        f"struct({_squared_distance_sql(literal)} AS gap, {i} AS segment)"
        for i, literal in enumerate(literals)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _weighted_sample(
    vectors: DataFrame, mean: Column, settings: Segmentation
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled vectors and their weights, the number of users each one represents.

    Half of the sampling probability is proportional to squared distance from the mean, so small,
    distant segments are represented (Bachem et al., "Scalable k-Means Clustering via Lightweight
    Coresets", 2018).
    """
    squared_distance = _find_nearest_centroid(np.array(vectors.agg(mean).first())).gap
    count = col("count")
    [variance] = vectors.agg(F.sum(count * squared_distance) / F.sum(count)).first()
    weighted = vectors.withColumn(
        "chance", count * (1 + squared_distance / (variance or 1.0))
    )
    priority = col("chance") / uniform(random_bits(settings.seed, "centre", "factors"))
    sample_size = _SAMPLES_PER_SEGMENT * settings.count
    sample = weighted.withColumn("priority", priority).orderBy(desc("priority"))
    sample = sample.limit(sample_size + 1).toArrow()
    threshold = sum(sample["priority"][sample_size:].to_pylist())
    sample = sample[:sample_size]
    weights = np.asarray(sample["count"]) * np.maximum(
        1, threshold / np.asarray(sample["chance"])
    )
    return to_matrix(sample["factors"]), weights


def _init_centroids(
    sample: np.ndarray, weights: np.ndarray, settings: Segmentation
) -> np.ndarray:
    """Return the lowest-inertia centroids from several greedy k-means++ runs.

    A single run can miss a segment.
    """
    rng = np.random.default_rng(settings.seed)

    def sample_centroids() -> np.ndarray:
        centroids = rng.choice(sample, 1, p=weights / weights.sum())
        distances = _squared_distances(sample, centroids)[:, 0]
        while len(centroids) < settings.count and distances.any():
            candidates = rng.choice(
                sample, _INIT_ATTEMPTS, p=weights * distances / (weights @ distances)
            )
            new_distances = np.minimum(
                _squared_distances(sample, candidates), distances[:, None]
            )
            best_idx = (weights @ new_distances).argmin()
            centroids = np.vstack([centroids, candidates[best_idx]])
            distances = new_distances[:, best_idx]
        return centroids

    initializations = (sample_centroids() for _ in range(_INIT_ATTEMPTS))
    return min(
        initializations,
        key=lambda centroids: weights
        @ _squared_distances(sample, centroids).min(axis=1),
    )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(vectors - centroid).sum(axis=1) for centroid in centroids]
    )
