"""Tests that training does not reshuffle user vectors on every wave or epoch."""

import os
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest

from playfactor.plans import end_to_end, live, release, training
from playfactor.runtime import Limit
from playfactor.settings import DEFAULTS
from tests.helpers import DataFolder, session_conf

USERS, GAMES, FACTORS = 1000, 16, 96
FAST_TRAINING_PARAMS = {
    "latent_factors": FACTORS,
    "epochs": 2,
    "blocks": 4,
    "init_std": 0.1,
}
SETTINGS = DEFAULTS.changed(
    **dict.fromkeys(
        ("training", "early_stopping", "warm_start", "online"), FAST_TRAINING_PARAMS
    ),
    selection={"latent_factors": [FACTORS], "init_std": [0.1], "folds": 2},
    least_squares={"bias_sweeps": 1},
)


@pytest.fixture(scope="module")
def long_vectors(tmp_path_factory):
    """Create tables whose total size is dominated by the user factor vectors."""
    rng = np.random.default_rng(0)
    timestamp = datetime(2020, 1, 1, tzinfo=UTC)
    pairs = [
        (user, (user + 3 * n) % GAMES, n) for user in range(USERS) for n in range(5)
    ]
    plays = [(f"u{u}", f"g{g}", "play", 1.0 + n) for u, g, n in pairs]

    def generate_model_rows(count):
        return [
            (index, rng.normal(0, 0.1, FACTORS).tolist(), 0.0) for index in range(count)
        ]

    return DataFolder.create(
        tmp_path_factory.mktemp("long_vectors"),
        behavior_log=plays,
        behavior_feed=[
            (event_id, *play, timestamp, timestamp)
            for event_id, play in enumerate(plays)
        ],
        stored_ratings=[
            (u, g, f"u{u}", f"g{g}", "train" if n else "val", 1.0 + n)
            for u, g, n in pairs
        ],
        user_model=generate_model_rows(USERS),
        game_model=generate_model_rows(GAMES),
        model_meta=[("test", 3.0, FACTORS)],
    )


@pytest.fixture
def user_trips(spark, long_vectors):
    """Return a function that measures a job's shuffle size as a multiple of all user vectors."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        dir_entries = (
            entry
            for root in disk_block_manager.localDirsString()
            for entry in os.walk(root)
        )
        return {
            Path(dirpath, name)
            for dirpath, _, filenames in dir_entries
            for name in filenames
            if "shuffle" in name
        }

    def measure_shuffle_ratio(job, settings=SETTINGS):
        existing_files, n_bytes = list_shuffle_files(), 0
        job(spark, long_vectors.path, settings)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                n_bytes += file.stat().st_size
        return n_bytes / (8 * USERS * FACTORS)

    return measure_shuffle_ratio


def test_tuning_avoids_reshuffling_users_in_both_trials(user_trips):
    assert user_trips(training.tune_hyperparameters) < 2 * 5


def test_cross_validation_avoids_reshuffling_users_in_both_folds(user_trips):
    assert user_trips(training.cross_validate_model) < 2 * 5


def test_epoch_validation_does_not_shuffle_users(spark, user_trips):
    six_epoch_settings = SETTINGS.changed(
        early_stopping={"epochs": 6, "patience": 6, "blocks": 1}
    )
    no_broadcast_conf = {
        Limit.BROADCAST_BYTES.key: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, no_broadcast_conf):
        assert user_trips(training.train_early_stopping, six_epoch_settings) < 5


def test_end_to_end_pipeline_avoids_reshuffling_users(user_trips):
    assert user_trips(end_to_end.log_to_scores) < 5


def test_warm_start_avoids_reshuffling_users(user_trips):
    assert user_trips(training.retrain_warm) < 5


def test_training_avoids_reshuffling_users(user_trips):
    assert user_trips(training.train_model) < 5


def test_candidate_training_avoids_reshuffling_users(user_trips):
    assert user_trips(release.promote_model) < 5


def test_resumed_training_avoids_reshuffling_users(user_trips):
    assert user_trips(training.resume_training) < 5


def test_online_training_shuffles_users_only_to_partition_and_write(user_trips):
    assert user_trips(live.stream_online_training) < 5 + 2
