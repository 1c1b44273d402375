"""Streams that arrive in pieces, out of order and with repeats, and are stopped along the way."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from playfactor.operators.model import initialize_parameters
from playfactor.operators.scoring import Scorer
from playfactor.plans import live, live_sql, maintenance_sql
from playfactor.plans.scoring import score_pairs
from playfactor.runtime import create_small_df
from playfactor.sources.models import load_model
from playfactor.sources.versions import NumberedFolders, VersionedTable
from playfactor.sources.workspace import Workspace
from tests.helpers import (
    assert_same_parameters,
    assert_same_rows,
    collect_parameters,
    session_conf,
    collect_tuples,
    write_rows,
)
from tests.odd_tables import START
from tests.serial import run_serial_epoch

STREAMS = {
    live.stream_ingest_feed: ("behavior_feed", live_sql.INGESTED_PLAYS),
    live.stream_ratings: ("behavior_feed", live_sql.FEED_RATINGS),
    live.stream_trending_games: ("behavior_feed", live_sql.DAILY_CHARTS),
    live.stream_user_activation: ("behavior_feed", live_sql.ACTIVATIONS),
    live.stream_score_requests: ("score_requests", live_sql.TIMESTAMPED_SCORES),
    live.stream_request_coverage: ("score_requests", live_sql.HOURLY_COVERAGE),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_until_commit(run, monkeypatch, *, committed: bool, table: str = ""):
    """Run a stream and stop it just before or just after it first commits to a table."""
    commit = NumberedFolders.commit

    def stopping(folders, number):
        if committed or table not in folders.folder:
            commit(folders, number)
        if table in folders.folder:
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(NumberedFolders, "commit", stopping)
        run()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_batches_and_stops_change_nothing(
    spark, odd, settings, tmp_path, monkeypatch, job
):
    table, definition = STREAMS[job]
    inbox, rows = tmp_path / "inbox", odd.rows(table)
    settings = settings.changed(
        locations={table: str(inbox)}, streaming={"batch_bytes": 1}
    )

    def run():
        return job(spark, odd.path, settings)

    write_rows(inbox / "0.parquet", table, rows[0::3])
    run()
    write_rows(inbox / "1.parquet", table, rows[1::3])
    write_rows(inbox / "2.parquet", table, rows[2::3] + rows[:20])
    run_until_commit(run, monkeypatch, committed=False)
    run_until_commit(run, monkeypatch, committed=True)

    assert_same_rows(run(), odd.sql(definition))


def test_a_stream_with_an_interval_writes_while_it_runs(spark, odd, settings, output):
    settings = settings.changed(streaming={"interval": "1 second"})
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(live.stream_score_requests, spark, odd.path, settings)
        while not (job.done() or list(output.glob("live_scores/progress/commits/0"))):
            time.sleep(0.1)
        [query] = spark.streams.active
        assert list(output.glob("live_scores/answers/changes/*/*.parquet"))
        query.stop()
    assert_same_rows(job.result(), odd.sql(live_sql.TIMESTAMPED_SCORES))


def test_a_horizon_sets_aside_what_is_older(spark, empty, settings, tmp_path, output):
    def event(number, day):
        return number, "u", "g", "play", 1.0, None, START + timedelta(days=day)

    inbox = tmp_path / "inbox"
    settings = settings.changed(
        locations={"behavior_feed": str(inbox)}, streaming={"forget_after": "5 days"}
    )
    write_rows(inbox / "0.parquet", "behavior_feed", [event(1, 0), event(2, 20)])
    live.stream_ingest_feed(spark, empty.path, settings)
    later = [event(1, 0), event(2, 20), event(3, 1), event(4, 17)]
    write_rows(inbox / "1.parquet", "behavior_feed", later)

    landed = live.stream_ingest_feed(spark, empty.path, settings)

    assert sorted(collect_tuples(landed.select("event_id"))) == [(1,), (2,), (4,)]
    aside = VersionedTable(
        spark, f"{output}/landed/set_aside", "event_id bigint, reason string"
    )
    assert_same_rows(
        aside.read(), [(number, "late_or_repeated") for number in (1, 2, 3)]
    )


def test_a_clock_far_ahead_does_not_end_the_charts(
    spark, empty, settings, tmp_path, output
):
    inbox = tmp_path / "inbox"
    settings = settings.changed(
        locations={"behavior_feed": str(inbox)}, streaming={"forget_after": "5 days"}
    )
    for number, ahead in enumerate([timedelta(days=900), timedelta(0)]):
        event = (number, "u", "g", "play", 1.0, START + ahead, START)
        write_rows(inbox / f"{number}.parquet", "behavior_feed", [event])
        charts = live.stream_trending_games(spark, empty.path, settings)

    assert collect_tuples(charts) == [(START.date(), 1, "g", 1)]
    aside = VersionedTable(
        spark, f"{output}/trending/set_aside", "user_id string, reason string"
    )
    assert collect_tuples(aside.read()) == [("u", "dated_ahead")]


def test_scoring_loads_each_online_version_while_the_stream_runs(
    spark, make_data, settings, output
):
    data = make_data(
        behavior_feed=[
            (game, "new", f"g{game}", "play", 1.0, None, START) for game in range(5)
        ],
        score_requests=[(1, "new", "g3", START), (2, "other", "g3", START)],
    )
    scoring = settings.changed(
        locations={"model": f"{output}/online"}, scoring={"names_from_model": True}
    )
    with ThreadPoolExecutor(1) as pool:
        running = settings.changed(streaming={"interval": "1 second"})
        job = pool.submit(live.stream_online_training, spark, data.path, running)
        while not (job.done() or list(output.glob("online/progress/commits/0"))):
            time.sleep(0.1)
        [query] = spark.streams.active or job.result()
        try:
            known = collect_tuples(
                score_pairs(spark, data.path, scoring).select("request_id", "known")
            )
        finally:
            query.stop()
    assert sorted(known) == [(1, True), (2, False)] and job.result().count() == 6


def test_an_online_batch_equals_the_serial_loop_over_changed_ratings(
    spark, make_data, settings
):
    vectors = np.random.default_rng(5).normal(0, 0.5, (7, 12)).tolist()
    plays = [("old", "g0", 4.0)] + [
        ("new", game, 2.0) for game in ("g0", "g1", "g2", "g3", "")
    ]
    data = make_data(
        stored_ratings=[
            (0, g, "old", f"g{g}", "val" if g == 4 else "train", 9) for g in range(5)
        ],
        user_model=[(0, vectors[5], 0.5), (7, vectors[6], 0.0)],
        game_model=[(game, vectors[game], -0.5) for game in range(5)],
        behavior_log=[("old", f"g{game}", "play", 4.0) for game in range(5)],
        behavior_feed=[
            (n, u, g, "play", h, None, START) for n, (u, g, h) in enumerate(plays)
        ]
        * 2,
    )
    newcomers = create_small_df(
        spark, [("user", 8), ("game", 5)], "side string, model_index bigint"
    )
    expected = data.parameters() | collect_parameters(
        initialize_parameters(newcomers, settings.online)
    )
    rescaled = [(0, 0, 10), (0, 1, 5), (0, 2, 5), (0, 3, 5)]
    run_serial_epoch(
        expected,
        data.mean_rating(),
        rescaled + [(8, g, 10) for g in (0, 1, 2, 3, 5)],
        0,
    )

    in_order = settings.changed(online={"schedule": "ordered"})
    rows = live.stream_online_training(spark, data.path, in_order)

    assert_same_parameters(collect_parameters(rows), expected)


def test_online_training_learns_the_feed_and_keeps_the_rest(
    spark, sample, settings, output
):
    rows = live.stream_online_training(spark, sample.path, settings)

    before = sample.parameters()
    untouched = collect_parameters(rows.where("version = 0"))
    assert untouched and before.keys() < collect_parameters(rows).keys()
    assert_same_parameters(untouched, {key: before[key] for key in untouched})
    stored = set(
        collect_tuples(
            sample.sql("SELECT 'user', user_id, user_index FROM stored_ratings")
        )
    )
    named = set(
        collect_tuples(
            rows.where("side = 'user'").dropna().select("side", "name", "model_index")
        )
    )
    assert named & stored
    assert min(index for *_, index in named - stored) > max(
        index for *_, index in stored
    )
    assert not {name for _, name, _ in named - stored} & {name for _, name, _ in stored}

    fresh = f"""FROM ({maintenance_sql.RATINGS_OF_LOG_AND_FEED})
        SEMI JOIN ({live_sql.INGESTED_PLAYS}) USING (user_id, game)
        ANTI JOIN (FROM stored_ratings WHERE dataset = 'val') USING (user_id, game)"""
    pairs = spark.createDataFrame(sample.sql(fresh))
    work = Workspace(spark, sample.path)
    old, new = (
        scorer.score(pairs).orderBy("user_id", "game").toArrow().to_pandas()
        for scorer in (
            Scorer.of(work.model(), work.read("stored_ratings")),
            Scorer.of(load_model(spark, str(output / "model"))),
        )
    )
    assert new.known.all() and not old.known.all()
    losses = [
        np.mean((scores.rating - scores.prediction)[old.known] ** 2)
        for scores in (old, new)
    ]
    assert losses[1] < losses[0]


def test_online_training_after_a_stop_equals_an_unbroken_run(
    spark, odd, settings, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    rows = odd.rows("behavior_feed")

    def run(name="stopped"):
        locations = {"behavior_feed": str(inbox), "output": str(tmp_path / name)}
        return live.stream_online_training(
            spark, odd.path, settings.changed(locations=locations)
        )

    write_rows(inbox / "0.parquet", "behavior_feed", rows[0::2])
    run("unbroken")
    run()
    write_rows(inbox / "1.parquet", "behavior_feed", rows[1::2])
    run_until_commit(run, monkeypatch, committed=False, table="parameters")

    resumed = run()
    assert_same_rows(resumed, run("unbroken"))
    assert {version for (version,) in collect_tuples(resumed.select("version"))} == {
        0,
        1,
        2,
    }
