"""A large catalogue must not be shuffled in every training wave, nor its pairs in every step."""

import numpy as np
import pytest
from playfactor.operators.training import TrainingSet
from playfactor.plans import end_to_end, release, training
from playfactor.runtime import Limit
from playfactor.settings import DEFAULTS
from playfactor.sources.ledger import RatingLedger
from playfactor.sources.workspace import Workspace
from tests.helpers import DataFolder, assert_same_rows, session_conf

USERS, GAMES, FACTORS = 50, 1000, 96
CATALOGUE_BYTES = 8 * GAMES * FACTORS
SETTINGS = DEFAULTS.changed(
    training={"latent_factors": FACTORS, "epochs": 2, "blocks": 4, "init_std": 0.1},
    least_squares={"bias_sweeps": 1},
)
PAIRS, TITLE_BYTES = 50_000, 512
# Large enough to broadcast a few indices, but not the user or game factors.
TINY_BROADCASTS = {
    Limit.BROADCAST_BYTES.key: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def rare_games(tmp_path_factory):
    """Create tables where each game is rated once and game vectors dominate the data size."""
    rng = np.random.default_rng(0)
    pairs = [(game % USERS, game, game // USERS % 5) for game in range(GAMES)]

    def make_model_rows(count):
        return [
            (index, rng.normal(0, 0.1, FACTORS).tolist(), 0.0) for index in range(count)
        ]

    return DataFolder.create(
        tmp_path_factory.mktemp("rare_games"),
        behavior_log=[(f"u{u}", f"g{g}", "play", 1.0 + n) for u, g, n in pairs],
        stored_ratings=[
            (u, g, f"u{u}", f"g{g}", "train" if n else "val", 1.0 + n)
            for u, g, n in pairs
        ],
        user_model=make_model_rows(USERS),
        game_model=make_model_rows(GAMES),
        model_meta=[("test", 3.0, FACTORS)],
    )


@pytest.fixture
def game_trips(spark, rare_games, shuffled_bytes):
    """Return a function that measures a job's shuffle bytes relative to total game vector size."""
    return (
        lambda job: shuffled_bytes(job, spark, rare_games.path, SETTINGS)
        / CATALOGUE_BYTES
    )


def test_log_to_scores_limits_game_vector_shuffle(game_trips):
    assert game_trips(end_to_end.log_to_scores) < 12


@pytest.fixture
def long_titles(spark):
    """Yield a log dominated by long titles, with a broadcast limit that fits games but not users."""
    title_parts = ", ".join(
        f"sha2(concat(id % 500, '{letter}'), 512)" for letter in "abcd"
    )
    limits = {
        Limit.BROADCAST_BYTES.key: "290000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, limits):
        yield spark.range(PAIRS).selectExpr(
            "string(id DIV 5) AS user_id",
            f"concat({title_parts}) AS game",
            "'play' AS behavior",
            "double(id % 7 + 1) AS hours",
        )


def test_ledger_shuffles_pairs_once_after_aggregation(
    spark, long_titles, shuffled_bytes, output
):
    ledger = RatingLedger(spark, str(output))
    assert (
        shuffled_bytes(ledger.add_plays, long_titles, 0) / (PAIRS * TITLE_BYTES) < 2.4
    )
    assert ledger.ratings().count() == PAIRS
    assert len(ledger.ratings().inputFiles()) == ledger.pairs.buckets


def test_training_limits_game_vector_shuffle(game_trips):
    assert game_trips(training.train_model) < 12


def test_candidate_training_limits_game_vector_shuffle(game_trips):
    assert game_trips(release.promote_model) < 12


def test_resumed_training_limits_game_vector_shuffle(game_trips):
    assert game_trips(training.resume_training) < 12


@pytest.fixture(scope="module")
def many_ratings(tmp_path_factory):
    """Create tables where ratings dominate the data size and the model lacks user 0 and game 0."""
    rng = np.random.default_rng(0)

    def make_model_rows(count):
        return [
            (index, rng.normal(0, 0.1, 2).tolist(), 0.0) for index in range(1, count)
        ]

    return DataFolder.create(
        tmp_path_factory.mktemp("many_ratings"),
        stored_ratings=[
            (
                u,
                g,
                f"u{u}",
                f"g{g}",
                "train" if (u + g) % 5 else "val",
                rng.uniform(1, 10),
            )
            for u in range(USERS)
            for g in range(GAMES)
        ],
        user_model=make_model_rows(USERS),
        game_model=make_model_rows(GAMES),
        model_meta=[("test", 3.0, 2)],
    )


def test_filtering_by_large_model_does_not_shuffle_ratings(
    spark, many_ratings, shuffled_bytes
):
    workspace = Workspace(spark, many_ratings.path)
    results = []
    model = workspace.model()
    ratings = workspace.read("stored_ratings")
    with session_conf(spark, TINY_BROADCASTS):
        n_bytes = shuffled_bytes(
            lambda: results.append(TrainingSet.covered_by(model, ratings))
        )
    assert results[0].ratings.count() == (USERS - 1) * (GAMES - 1)
    assert n_bytes / (USERS * GAMES) < 2


@pytest.mark.parametrize("limit", ["200", "-1"])
def test_filtering_by_model_drops_null_indices_and_keeps_duplicates(
    spark, make_data, limit
):
    expected = [(1, 1, "train", 2.0), (1, 1, "train", 2.0), (1, 2, "val", 3.0)]
    unmatched = [
        (u, g, "train", 4.0) for u, g in [(None, 1), (1, None), (9, 1), (1, 9)]
    ]
    rows = [*expected, *unmatched, (1, 2, "test", 5.0), (1, 2, None, 5.0)]
    model_rows = [(index, [0.5], 0.0) for index in (1, 1, 2, None)]
    data = make_data(
        stored_ratings=[(u, g, "user", "game", *rest) for u, g, *rest in rows],
        user_model=model_rows,
        game_model=model_rows,
        model_meta=[("test", 3.0, 1)],
    )
    workspace = Workspace(spark, data.path)
    with session_conf(spark, TINY_BROADCASTS | {Limit.BROADCAST_BYTES.key: limit}):
        training_set = TrainingSet.covered_by(
            workspace.model(), workspace.read("stored_ratings")
        )
    assert_same_rows(training_set.ratings, expected)


def test_resumed_training_shuffle_is_stable_when_model_exceeds_broadcast_limit(
    spark, many_ratings, shuffled_bytes
):
    fast_settings = DEFAULTS.changed(training={"epochs": 3})
    job = (training.resume_training, spark, many_ratings.path, fast_settings)
    baseline_bytes = shuffled_bytes(*job)
    with session_conf(spark, TINY_BROADCASTS):
        assert shuffled_bytes(*job) / baseline_bytes < 1.2
