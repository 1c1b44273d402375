"""Tests for approximate aggregates, top-k search and clustering against brute-force results."""

import math

import numpy as np
import pytest

from playfactor.plans import alternating, profiles, recommendations
from playfactor.plans.common_sql import (
    FEED_PLAYS,
    RECOMMENDATION_LISTS,
    LOG_PLAYS,
    LOG_RATINGS,
)
from playfactor.runtime import Limit
from playfactor.settings import DEFAULTS
from tests.helpers import assert_same_rows, read_report, session_conf, collect_tuples


def build_user_model_rows(vectors):
    return [(3 * i, list(vector), 0.0) for i, vector in enumerate(vectors)]


def collect_user_vectors(data):
    rows = sorted(data.rows("user_model"))
    return np.array([row[0] for row in rows]), np.array(
        [row[1] for row in rows]
    ).reshape(-1, 12)


def assert_in_rank_order(rankings, score_col, item_col):
    ordered = rankings.sort_values(
        ["user_index", score_col, item_col], ascending=[True, False, True]
    )
    assert (ordered.groupby("user_index").cumcount() + 1 == ordered.place).all()
    assert not rankings.duplicated(["user_index", item_col]).any()


def test_approx_reach_is_within_tolerance_for_every_game(spark, any_data):
    exact_sql = f"""SELECT game, count(DISTINCT user_id)
        FROM ({LOG_PLAYS} UNION ALL {FEED_PLAYS}) GROUP BY game"""
    expected = dict(collect_tuples(any_data.sql(exact_sql)))
    estimated = dict(collect_tuples(profiles.approx_game_reach(spark, any_data.path)))
    assert estimated == pytest.approx(expected, rel=0.03)


@pytest.mark.parametrize("name", ["large_sample", "odd", "empty"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, name):
    data = request.getfixturevalue(name)
    hours_sql = f"WITH {LOG_RATINGS} SELECT game, list(hours ORDER BY hours) FROM pairs GROUP BY game"
    hours = dict(collect_tuples(data.sql(hours_sql)))

    estimates = collect_tuples(profiles.approx_hours_quantiles(spark, data.path))

    assert {row[:2] for row in estimates} == {
        (game, len(totals)) for game, totals in hours.items()
    }
    for game, n, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * n)
            max_rank = math.ceil((probability + 0.005) * n)
            lower = hours[game][max(min_rank - 1, 0)]
            upper = hours[game][min(max_rank, n - 1)]
            assert lower * (1 - 1e-9) <= estimate <= upper * (1 + 1e-9)


def test_approx_top_games_have_full_length_exact_scores_and_high_recall(
    spark, filled_data
):
    top_games = (
        recommendations.approx_top_games(spark, filled_data.path).toArrow().to_pandas()
    )

    exact_scores = (
        filled_data.frame(f"WITH {RECOMMENDATION_LISTS} FROM lists")
        .groupby("user_index")
        .prediction
    )
    assert top_games.groupby("user_index").size().equals(exact_scores.size())
    assert_in_rank_order(top_games, "prediction", "game_index")
    unrated = filled_data.frame(f"WITH {RECOMMENDATION_LISTS} FROM unrated")
    joined = top_games.merge(unrated, "left", ["user_index", "game_index"])
    np.testing.assert_allclose(joined.prediction_x, joined.prediction_y)
    assert (
        np.mean(
            top_games.prediction >= top_games.user_index.map(exact_scores.min()) - 1e-9
        )
        > 0.95
    )


def assert_neighbor_recall(spark, data, min_recall):
    neighbors = (
        recommendations.approx_similar_users(spark, data.path).toArrow().to_pandas()
    )

    keys, vectors = collect_user_vectors(data)
    keys = keys[vectors.any(axis=1)]
    vectors = vectors[vectors.any(axis=1)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -9)
    k = min(10, len(keys) - 1)
    assert neighbors.groupby("user_index").size().to_dict() == dict.fromkeys(keys, k)
    assert_in_rank_order(neighbors, "similarity", "neighbor_index")
    user_pos = keys.searchsorted(neighbors.user_index)
    neighbor_pos = keys.searchsorted(neighbors.neighbor_index)
    np.testing.assert_allclose(
        neighbors.similarity, similarities[user_pos, neighbor_pos], atol=1e-9
    )
    assert (
        np.mean(neighbors.similarity >= np.sort(similarities)[user_pos, -k] - 1e-9)
        >= min_recall
    )


def test_similar_users_have_high_recall(spark, filled_data):
    assert_neighbor_recall(spark, filled_data, 0.95)


def test_similar_users_are_exact_on_small_input(spark, make_data):
    vectors = [*np.random.default_rng(0).normal(size=(4, 12)), np.zeros(12)]
    assert_neighbor_recall(
        spark, make_data(user_model=build_user_model_rows(vectors)), 1
    )


def test_similar_users_recall_on_unclustered_vectors(spark, make_data):
    vectors = np.random.default_rng(1).normal(size=(6000, 12))
    assert_neighbor_recall(
        spark, make_data(user_model=build_user_model_rows(vectors)), 0.9
    )


def test_similar_users_recall_with_duplicate_vectors_and_split_cells(spark, make_data):
    vectors = np.random.default_rng(2).normal(size=(1800, 12))
    vectors[::3] = vectors[0]
    with session_conf(spark, {Limit.GROUP_ROWS.key: "60"}):
        assert_neighbor_recall(
            spark, make_data(user_model=build_user_model_rows(vectors)), 0.9
        )


def test_clusters_are_compact_and_converged(spark, sample, settings, output):
    segments_df = recommendations.cluster_users(spark, sample.path, settings).orderBy(
        "user_index"
    )

    indices, segments, distances = map(np.array, zip(*collect_tuples(segments_df)))
    keys, vectors = collect_user_vectors(sample)
    assert list(indices) == list(keys) and set(segments) == set(range(8))
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    np.testing.assert_allclose(
        distances, squared_distances[np.arange(len(keys)), segments]
    )
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.98
    assert distances.sum() < 0.5 * np.square(vectors - vectors.mean(axis=0)).sum()
    report = read_report(output / "segments")
    assert [entry["n_users"] for entry in report] == list(np.bincount(segments))
    np.testing.assert_allclose([entry["centre"] for entry in report], centroids)


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 8])
def test_each_distinct_vector_gets_a_cluster_despite_skew(spark, make_data, n_distinct):
    distinct_vectors = list(np.eye(12)[:n_distinct])
    data = make_data(
        user_model=build_user_model_rows(distinct_vectors + distinct_vectors[:1] * 2000)
    )
    rows = collect_tuples(recommendations.cluster_users(spark, data.path))
    assert {row[1:] for row in rows} == {(segment, 0) for segment in range(n_distinct)}


def test_clustering_is_independent_of_row_order(spark, odd, make_data):
    reordered = make_data(user_model=odd.rows("user_model")[::-1])
    expected_df = recommendations.cluster_users(spark, odd.path)
    assert_same_rows(recommendations.cluster_users(spark, reordered.path), expected_df)


def test_detects_small_outlier_cluster(spark, make_data):
    vectors = np.random.default_rng(3).normal(size=(20_000, 12)) * np.eye(12)[0]
    vectors[-2:, 1] = 500
    segments_df = recommendations.cluster_users(
        spark, make_data(user_model=build_user_model_rows(vectors)).path
    )
    assert (
        min(size for _, size in collect_tuples(segments_df.groupBy("segment").count()))
        == 2
    )


def test_raises_when_fit_does_not_converge(spark, odd):
    single_pass_settings = DEFAULTS.changed(
        segments={"max_passes": 1}, least_squares={"max_sweeps": 1}
    )
    for job in (recommendations.cluster_users, alternating.fit_converged_model):
        with pytest.raises(ArithmeticError, match="not settled"):
            job(spark, odd.path, single_pass_settings)


def test_similar_users_on_empty_input(spark, empty):
    assert recommendations.approx_similar_users(spark, empty.path).collect() == []
