"""Test promotion, account lists, purges, rating history and title suggestions against references."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit, raise_error

from playfactor.functions.text import clean_title, merged_title
from playfactor.plans import alternating, audits, maintenance, maintenance_sql, release
from playfactor.plans.common_sql import IS_PLAY, KNOWN_NAMES, LOG_PLAYS
from playfactor.runtime import create_small_df
from playfactor.sources import files
from playfactor.sources.history import RatingHistory
from playfactor.sources.models import load_model, read_meta, save_model
from playfactor.sources.service import ModelRegistry
from playfactor.sources.versions import NumberedFolders
from playfactor.sources.workspace import Workspace
from tests.helpers import (
    assert_same_parameters,
    assert_same_rows,
    collect_parameters,
    read_report,
    collect_tuples,
    write_rows,
)
from tests.odd_tables import START
from tests.serial import compute_prediction_error, root_mean_square
from tests.test_training import collect_scorable_ratings, run_serial_training

ZEROS = [0.0] * 12


def test_promotion_decisions_match_reference_rmse(spark, odd, settings, output):
    train_mean = np.mean(
        [row[-1] for row in odd.rows("stored_ratings") if row[4] == "train"]
    )
    biases = alternating.fit_bias_baseline(spark, odd.path).withColumn(
        "factors", lit(ZEROS)
    )
    models = {
        "stored": (odd.parameters(), odd.mean_rating()),
        "resumed": (run_serial_training(odd, 5)[0], odd.mean_rating()),
        "bias_only": (collect_parameters(biases), train_mean),
    }
    val_rows = collect_scorable_ratings(odd, "val")

    def compute_rmse(name, user=None):
        return root_mean_square(
            [
                compute_prediction_error(*models[name], *r)
                for r in val_rows
                if user in (None, r[0])
            ]
        )

    expected, champion, users = [], "stored", {row[0] for row in val_rows}
    for candidate_number, name in enumerate(("resumed", "bias_only"), start=1):
        n_regressed = sum(
            compute_rmse(name, user) > compute_rmse(champion, user) + 1e-6
            for user in users
        )
        comparison = (
            candidate_number,
            name,
            champion,
            len(val_rows),
            compute_rmse(champion),
            compute_rmse(name),
            n_regressed,
        )
        champion = name if compute_rmse(name) < compute_rmse(champion) else champion
        expected.append((*comparison, champion == name, champion))

    assert_same_rows(release.promote_model(spark, odd.path, settings), expected)
    serving_model = load_model(spark, str(output / "service"))
    assert_same_parameters(
        collect_parameters(serving_model.parameters()), models[champion][0]
    )
    assert (
        read_report(output / "service/decisions/00000001")[0]["in_service"] == champion
    )


def test_saved_model_can_be_promoted_and_rolled_back(
    spark, make_data, settings, output, tmp_path
):
    data = make_data(
        stored_ratings=[(0, 0, "u", "g", "val", 5.25)],
        user_model=[(0, ZEROS, 0.0)],
        game_model=[(0, ZEROS, 0.0)],
    )
    model = Workspace(spark, data.path).model()
    registry = ModelRegistry(spark, str(output / "service"))

    def submit_candidate(name, **overrides):
        save_model(replace(model, **overrides), str(tmp_path / name), name)
        candidate_settings = settings.changed(
            release={"candidates": [str(tmp_path / name)]}
        )
        return collect_tuples(
            release.promote_model(spark, data.path, candidate_settings)
        )

    assert submit_candidate("near", mean_rating=5.0) == [
        (1, "near", "stored", 1, 2, 0.25, 0, True, "near")
    ]
    assert submit_candidate("tie", mean_rating=5.5) == [
        (1, "tie", "near", 1, 0.25, 0.25, 0, False, "near")
    ]
    with pytest.raises(ValueError, match="not predicted"):
        submit_candidate("hollow", users=model.users.limit(0))
    registry.restore(registry.terms()[0])
    assert read_meta(spark, registry.folder)[:2] == ("stored", 3.25)


def test_account_lists_match_brute_force_scoring(spark, any_data):
    parameters = any_data.parameters()
    mean = any_data.mean_rating()
    query_prefix = f"WITH {KNOWN_NAMES} FROM known_"
    users, games = (
        {
            row[0]: parameters[side, row[1]]
            for row in collect_tuples(any_data.sql(f"{query_prefix}{side}s"))
        }
        for side in ("user", "game")
    )
    folded_in = defaultdict(lambda: np.zeros(13))
    for user_id, dim, _, factor, bias in collect_tuples(
        maintenance.fold_in_new_users(spark, any_data.path)
    ):
        folded_in[user_id][[dim, 12]] = factor, bias
    owned = f"""SELECT user_id, game FROM behavior_log WHERE behavior = 'purchase' OR {IS_PLAY}
        UNION SELECT user_id, game FROM stored_ratings"""
    owned = set(collect_tuples(any_data.sql(owned)))
    player_counts = Counter(
        game for _, game in {row[:2] for row in collect_tuples(any_data.sql(LOG_PLAYS))}
    )
    matrix = np.array([*games.values()]).reshape(-1, 13)
    expected = []
    for user_id in {row[0] for row in any_data.rows("behavior_log")} - {None}:
        source, scores = "popular", player_counts.items()
        if user_id in users or user_id in folded_in:
            source, user_vector = (
                ("model", users[user_id])
                if user_id in users
                else ("folded", folded_in[user_id])
            )
            dot_products = (matrix[:, :12] * user_vector[:12]).sum(axis=1)
            scores = zip(
                games, (mean + user_vector[12] + matrix[:, 12] + dot_products).tolist()
            )
        top_games = sorted(
            (-score, game) for game, score in scores if (user_id, game) not in owned
        )[:10]
        expected += [
            (user_id, rank, game, source, -score)
            for rank, (score, game) in enumerate(top_games, 1)
        ]

    assert_same_rows(release.publish_account_lists(spark, any_data.path), expected)


def test_failed_publish_preserves_previous_lists(
    spark, make_data, settings, output, monkeypatch
):
    data = make_data(behavior_log=[("a", "g", "play", 1.0), ("b", None, None, None)])
    release.publish_account_lists(spark, data.path, settings)
    failing_df = spark.range(1).select(
        raise_error("cut short").cast("int").alias("place")
    )
    monkeypatch.setattr(release, "account_lists", lambda *args: failing_df)
    with pytest.raises(Exception, match="cut short"):
        release.publish_account_lists(spark, data.path, settings)

    published_path = NumberedFolders(spark, str(output / "account_lists")).latest()
    assert collect_tuples(spark.read.parquet(published_path)) == [
        ("b", 1, "g", "popular", 1.0)
    ]


def test_purge_removes_all_deleted_user_data_atomically(
    spark, make_data, settings, output, monkeypatch
):
    data = make_data(
        behavior_log=[("stays", None, None, None), ("Gone", "g", "play", 1.0)],
        stored_ratings=[
            (3, 0, "gone", "g", "train", 2.0),
            (8, 0, "stays", "g", "val", 4.0),
        ],
        user_model=[(3, ZEROS, 0.5), (5, ZEROS, 0.75), (8, ZEROS, 1.0)],
        game_model=[(0, ZEROS, 0.25)],
    )
    result = maintenance.purge_deleted_users(spark, data.path, settings)

    assert collect_tuples(result) == [(8, 0, 0, "stays", "g", "val", 4.5, 4.0)]
    version_dir = output / "purged" / "00000000"
    assert collect_tuples(load_model(spark, str(version_dir)).users) == [
        (0, None, ZEROS, 1.0)
    ]
    assert read_report(version_dir / "removed") == [
        {"n_users": 2, "n_ratings": 1, "n_model_rows": 2}
    ]
    assert [*read_report(version_dir / "rating_stats")[0].values()] == [1, 1, 4.0, 0, 1]

    rerun_locations = {
        "behavior_log": f"{data.path}/behavior_log.parquet",
        "output": str(output / "again"),
    }
    maintenance.purge_deleted_users(
        spark, str(version_dir), settings.changed(locations=rerun_locations)
    )
    assert not any(read_report(output / "again/purged/00000000/removed")[0].values())

    monkeypatch.setattr(files, "write_report", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        maintenance.purge_deleted_users(spark, data.path, settings)
    assert NumberedFolders(spark, str(output / "purged")).latest() == str(version_dir)


def test_rating_history_supports_incremental_loads_and_point_in_time_reads(
    spark, make_data, settings, output, tmp_path
):
    log = [("u", game, "play", 2.0) for game in "abcd"]
    plays = [
        (0, "a", 2.0),
        (1, "e", 1.0),
        (2, "b", 1.0),
        (2, "c", 1e-12),
        (4, "a", 4.0),
    ]
    feed = [
        (event_id, "u", game, "play", hours, None, START + timedelta(day))
        for event_id, (day, game, hours) in enumerate(plays)
    ]
    data = make_data(behavior_log=log, behavior_feed=feed)
    feed_dir = tmp_path / "inbox"
    settings = settings.changed(locations={"behavior_feed": str(feed_dir)})
    for batch_id, events in enumerate([feed[:1], feed[1:2], feed[2:], feed]):
        write_rows(feed_dir / f"{batch_id}.parquet", "behavior_feed", events)
        versions = maintenance.rating_history(spark, data.path, settings)
        settings = settings.changed(locations={"behavior_log": str(tmp_path / "gone")})

    assert_same_rows(versions, data.sql(maintenance_sql.RATING_VERSIONS))
    history = RatingHistory(spark, str(output / "rating_history"))
    expected_by_day = {
        0: [],
        1: [10, 5, 5, 5, 2.5],
        3: [10, 7.5, 5, 5, 2.5],
        4: [10, 3.75, 2.5, 2.5, 1.25],
    }
    for day, ratings in expected_by_day.items():
        snapshot = history.ratings_on(START.date() + timedelta(day))
        assert_same_rows(
            snapshot, [("u", *game_rating) for game_rating in zip("abcde", ratings)]
        )
    write_rows(feed_dir / "late.parquet", "behavior_feed", [(9, *feed[0][1:])])
    with pytest.raises(ValueError, match="has gained plays"):
        maintenance.rating_history(spark, data.path, settings)


def normalize_title(title):
    normalized = re.sub("[^a-z0-9]+", " ", title.lower()).strip()
    return normalized if re.search("[a-z]", normalized) else title


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_title_suggestions_match_brute_force_search(spark, make_data):
    rng = random.Random(0)
    stored = [
        "".join(rng.choices("aabc É😀", k=rng.randint(1, 16))) for _ in range(120)
    ]

    def add_typos(title):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(title))
            title = (
                title[:pos]
                + rng.choice(["", "a", "B", "😀"])
                + title[pos + rng.randint(0, 1) :]
            )
        return title

    logged = [*map(add_typos, stored * 2), "", None]
    requested = [*map(add_typos, stored), None]
    n_ratings = Counter(stored + stored[::3])
    data = make_data(
        stored_ratings=[
            (n, 0, "u", game, "train", 1.0)
            for n, game in enumerate(n_ratings.elements())
        ],
        behavior_log=[(None, game, None, None) for game in logged],
        score_requests=[
            (request_id, None, game, START) for request_id, game in enumerate(requested)
        ]
        * 2,
    )
    expected = []
    for game in {*logged, *requested} - {None, *stored}:
        candidates = [
            (edit_distance(normalize_title(game), normalize_title(s)), -n, s)
            for s, n in n_ratings.items()
        ]
        distance, _, match = min(candidates)
        suggestion = (
            match,
            distance,
            sum(candidate[0] == distance for candidate in candidates),
        )
        counts = (game, logged.count(game), requested.count(game))
        expected.append(counts + (suggestion if distance <= 2 else (None, None, 0)))

    assert_same_rows(audits.match_unknown_titles(spark, data.path), expected)


def test_title_normalization_is_unaffected_by_turkish_locale(spark):
    titles = ["IRON Café", "İSTANBUL ılık", "K2", "ΟΔΟΣ", "Ì"]
    expected = [
        (re.sub("[^a-z0-9]", " ", title.lower()), normalize_title(title))
        for title in titles
    ]
    df = create_small_df(spark, [*zip(titles)], "game string")
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class("tr"))
    try:
        assert (
            collect_tuples(df.select(clean_title(df.game), merged_title(df.game)))
            == expected
        )
    finally:
        locale_class.setDefault(original_locale)
