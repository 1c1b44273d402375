"""Tests that incremental rating updates do not reshuffle (user, game) pairs at every step."""

from datetime import timedelta
from hashlib import shake_128

import pytest

from playfactor.plans import maintenance, maintenance_sql
from playfactor.runtime import Limit
from playfactor.sources.history import RatingHistory
from playfactor.sources.ledger import RatingLedger
from playfactor.sources.workspace import Workspace
from tests.helpers import (
    DataFolder,
    assert_same_rows,
    get_executed_plan,
    session_conf,
    collect_tuples,
)
from tests.odd_tables import START

USERS, GAMES_EACH, TITLE_BYTES = 300, 10, 1024
PAIR_BYTES = USERS * GAMES_EACH * TITLE_BYTES
PLAYS_SCHEMA = "user_id string, game string, behavior string, hours double"
# The broadcast limit fits a few names, but not the full set of users.
TINY_BROADCASTS = {
    Limit.BROADCAST_BYTES.key: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def generate_title(*seed_values):
    """Generate a long synthetic title that compresses poorly."""
    return shake_128(repr(seed_values).encode()).hexdigest(TITLE_BYTES // 2)


@pytest.fixture(scope="module")
def busy_users(tmp_path_factory):
    """Create tables dominated by titles, where each user's maximum playtime rises on two days."""
    return DataFolder.create(
        tmp_path_factory.mktemp("busy_users"),
        behavior_log=[
            (f"u{u}", generate_title(u, g), "play", 1.0 + g)
            for u in range(USERS)
            for g in range(GAMES_EACH)
        ],
        behavior_feed=[
            (
                2 * u + day,
                f"u{u}",
                generate_title(u, 0),
                "play",
                20.0,
                None,
                START + timedelta(day),
            )
            for u in range(USERS)
            for day in range(2)
        ],
    )


@pytest.fixture(scope="module")
def awkward_plays(tmp_path_factory):
    """Create plays with nulls, an empty name, duplicates, a late-qualifying user and a hot user."""
    log = [
        (user, game, "play", 2.0)
        for user in ("", "shared", None)
        for game in [*"abcde", None]
    ]
    log += [("shared", game, "play", 0.5) for game in "aafghijklm"]
    log += [("late", game, "play", 1.0) for game in "abcd"]
    log += [("late", "x", "play", hours) for hours in (None, 0.0, float("nan"))]
    plays = [
        ("late", "a", 0),
        ("", "", 0),
        (None, "a", 1),
        ("shared", "z", 1),
        ("late", "e", 2),
    ]
    plays += [("shared", "b", 3), ("late", None, 3), ("late", "b", 4), ("late", "b", 5)]
    feed = [
        (event_id, user, game, "play", 4.0, None, START + timedelta(day))
        for event_id, (user, game, day) in enumerate(plays)
    ]
    data_dir = tmp_path_factory.mktemp("awkward_plays")
    return DataFolder.create(data_dir, behavior_log=log, behavior_feed=feed + feed[::2])


@pytest.fixture
def repeated_plays(spark):
    """Return 100,000 play events across 140 distinct (user, game) pairs."""
    return spark.range(100_000, numPartitions=4).selectExpr(
        "string(id % 20) user_id",
        "string(id % 7) game",
        "'play' behavior",
        "1 + sqrt(id) hours",
    )


def test_merge_shuffles_pairs_once_per_batch_and_not_on_read(
    spark, busy_users, shuffled_bytes, settings, output
):
    job = (maintenance.merge_feed_into_ratings, spark, busy_users.path, settings)
    with session_conf(spark, TINY_BROADCASTS):
        assert shuffled_bytes(*job) / PAIR_BYTES < 4
        ratings_df = RatingLedger(spark, str(output / "rating_ledger")).ratings()
        assert "Exchange" not in get_executed_plan(ratings_df)
    assert_same_rows(
        ratings_df, busy_users.sql(maintenance_sql.RATINGS_OF_LOG_AND_FEED)
    )


def test_ledger_preaggregates_highly_repeated_pairs(
    spark, repeated_plays, shuffled_bytes, output
):
    ledger = RatingLedger(spark, str(output))
    assert shuffled_bytes(ledger.add_plays, repeated_plays, 0) / 100_000 < 2
    assert ledger.ratings().count() == 140


@pytest.mark.parametrize(("players", "n_layers"), [("u", 2), ("uvw", 1)])
def test_ledger_rewrites_only_for_large_batches_and_reports_changes_consistently(
    spark, output, players, n_layers
):
    log = [
        (user, game, "play", 2.0 + 2 * (game == "a"))
        for user in "uvwx"
        for game in "abcde"
    ]
    with session_conf(spark, {Limit.TABLE_BUCKETS.key: "1"}):
        ledger = RatingLedger(spark, str(output))
    ledger.add_plays(spark.createDataFrame(log, PLAYS_SCHEMA), 0)
    ledger.add_plays(
        spark.createDataFrame([(u, "b", "play", 1.0) for u in players], PLAYS_SCHEMA), 1
    )
    ledger.add_plays(spark.createDataFrame([], PLAYS_SCHEMA), 2)

    assert_same_rows(ledger.changed_by(1), [(user, "b", 3.0, 7.5) for user in players])
    assert not collect_tuples(ledger.changed_by(2))
    assert (
        len({path.rpartition("/")[0] for path in ledger.ratings().inputFiles()})
        == n_layers
    )
    assert ledger.ratings().count() == 20
    assert_same_rows(
        ledger.pairs.read(as_of=0), [(u, g, h, h * 2.5) for u, g, _, h in log]
    )


@pytest.mark.parametrize("group_rows", ["10", "50000"])
def test_merge_handles_edge_cases_with_and_without_hot_user(
    spark, awkward_plays, group_rows
):
    with session_conf(spark, {Limit.GROUP_ROWS.key: group_rows}):
        ratings_df = maintenance.merge_feed_into_ratings(spark, awkward_plays.path)
    assert_same_rows(
        ratings_df, awkward_plays.sql(maintenance_sql.RATINGS_OF_LOG_AND_FEED)
    )


def test_history_shuffles_pairs_once(
    spark, busy_users, shuffled_bytes, settings, output
):
    job = (maintenance.rating_history, spark, busy_users.path, settings)
    with session_conf(spark, TINY_BROADCASTS):
        assert shuffled_bytes(*job) / PAIR_BYTES < 2
    versions_df = RatingHistory(spark, str(output / "rating_history")).versions()
    assert_same_rows(versions_df, busy_users.sql(maintenance_sql.RATING_VERSIONS))


def test_history_preaggregates_highly_repeated_pairs(
    spark, empty, repeated_plays, shuffled_bytes, output
):
    feed_df = Workspace(spark, empty.path).read("behavior_feed")
    history = RatingHistory(spark, str(output))
    assert shuffled_bytes(history.add_days, feed_df, repeated_plays) / 100_000 < 2
    assert history.versions().count() == 140


@pytest.mark.parametrize("group_rows", ["10", "50000"])
def test_incremental_history_handles_edge_cases_with_and_without_hot_user(
    spark, awkward_plays, output, group_rows
):
    workspace = Workspace(spark, awkward_plays.path)
    history = RatingHistory(spark, str(output))
    feed_df = workspace.read("behavior_feed")
    with session_conf(spark, {Limit.GROUP_ROWS.key: group_rows}):
        history.add_days(feed_df.where("event_id < 4"), workspace.read("behavior_log"))
        history.add_days(feed_df)
    assert_same_rows(
        history.versions(), awkward_plays.sql(maintenance_sql.RATING_VERSIONS)
    )
