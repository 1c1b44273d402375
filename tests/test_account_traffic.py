"""Tests that account recommendations avoid shuffling per-pair titles or fold-in partial sums."""

from hashlib import shake_128

import numpy as np
import pytest

from playfactor.plans import maintenance, release
from playfactor.runtime import Limit
from tests.helpers import assert_same_rows, session_conf

USERS = 2000
GAMES = 400
GAMES_EACH = 10
TITLE_BYTES = 1024
PAIRS = [(u, (7 * u + 37 * n) % GAMES) for n in range(GAMES_EACH) for u in range(USERS)]
NO_AUTO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def tables(titles, n_known_users):
    """Build synthetic plays and a model of all games but only the first `n_known_users` users."""
    rng = np.random.default_rng(0)

    def generate_model_rows(n_rows):
        return [(index, rng.normal(0, 1, 12).tolist(), 0.0) for index in range(n_rows)]

    rated_pairs = {(u, g) for u, g in PAIRS if u < n_known_users} | {
        (0, g) for g in range(GAMES)
    }
    return {
        "behavior_log": [(f"u{u}", titles[g], "play", 1.0 + g) for u, g in PAIRS],
        "stored_ratings": [
            (u, g, f"u{u}", titles[g], "train", 5.0) for u, g in rated_pairs
        ],
        "user_model": generate_model_rows(n_known_users),
        "game_model": generate_model_rows(GAMES),
    }


def test_known_titles_are_not_shuffled_with_every_pair(
    spark, make_data, shuffled_bytes
):
    titles = [
        shake_128(bytes(game)).hexdigest(TITLE_BYTES // 2) for game in range(GAMES)
    ]
    data = make_data(**tables(titles, USERS - 50))
    with session_conf(spark, NO_AUTO_BROADCASTS):
        n_bytes = shuffled_bytes(release.publish_account_lists, spark, data.path)
    assert n_bytes / (len(PAIRS) * TITLE_BYTES) < 0.4


def test_fold_in_does_not_shuffle_partial_sums(spark, make_data, shuffled_bytes):
    data = make_data(**tables([f"g{game}" for game in range(GAMES)], 1))
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        n_bytes = shuffled_bytes(
            lambda: maintenance.fold_in_new_users(spark, data.path).collect()
        )
    assert n_bytes / len(PAIRS) < 100


@pytest.mark.parametrize("limit", ["1000000", "-1"])
def test_handles_nulls_duplicates_shared_indices_and_unknown_titles(
    spark, make_data, limit
):
    log_rows = [
        ("known", "b", "purchase", None),
        ("known", "new", "play", 1.0),
        ("twin", None, "play", 1.0),
        ("light", "new", "play", 1.0),
        ("light", "", "play", 1.0),
        ("light", "a", "play", float("nan")),
        ("", "a", "play", 1.0),
        ("", "c", "play", 1.0),
        ("", "new", "purchase", 1.0),
        (None, "b", "play", 1.0),
    ]
    rated_pairs = [
        (0, 0, "known", "a"),
        (0, 1, "twin", "b"),
        (7, 2, "light", "c"),
        (1, 0, "gone", "a"),
    ]
    data = make_data(
        behavior_log=2 * log_rows,
        stored_ratings=[
            (*row, "train", 5.0) for row in [*rated_pairs, *rated_pairs, (8, 9, "", "")]
        ],
        user_model=[(0, [1.0], 0.0), (1, [1.0], 0.0)],
        game_model=[(index, [float(index)], 0.0) for index in range(3)],
        model_meta=[("test", 3.0, 1)],
    )
    with session_conf(spark, NO_AUTO_BROADCASTS | {Limit.BROADCAST_BYTES.key: limit}):
        recommendations_df = release.publish_account_lists(spark, data.path)
    expected = [
        ("known", 1, "c", "model", 5.0),
        ("twin", 1, "c", "model", 5.0),
        ("twin", 2, "a", "model", 3.0),
        ("light", 1, "a", "popular", 1.0),
    ]
    assert_same_rows(recommendations_df, expected)
