"""Tests for model storage, versioned tables and the rating ledger, including interrupted writes."""

from dataclasses import replace
from shutil import rmtree

import pytest
from pyspark.sql.functions import col, raise_error

from playfactor.operators.scoring import Scorer
from playfactor.plans import maintenance_sql
from playfactor.plans.maintenance import merge_feed_into_ratings, upsert_interactions
from playfactor.plans.scoring import score_pairs
from playfactor.plans.training import resume_training
from playfactor.runtime import create_small_df
from playfactor.sources import files
from playfactor.sources.ledger import RatingLedger
from playfactor.sources.models import load_model, save_model
from playfactor.sources.versions import NumberedFolders, VersionedTable
from playfactor.sources.workspace import Workspace
from tests.helpers import (
    assert_same_parameters,
    assert_same_rows,
    collect_parameters,
    collect_tuples,
    write_rows,
)

MODEL_TABLES = ("user_model", "game_model", "model_meta")


def cut_short(*arguments, **keywords):
    raise OSError("cut short")


def test_scorer_rejects_model_without_name_mappings(spark, odd):
    with pytest.raises(ValueError, match="no names"):
        Scorer.of(Workspace(spark, odd.path).model())


def test_save_overwrites_existing_model(spark, odd, output):
    model = Workspace(spark, odd.path).model()
    save_model(model, str(output))
    save_model(replace(model, users=model.users.limit(2), mean_rating=1.5), str(output))

    loaded = load_model(spark, str(output))
    assert (loaded.users.count(), loaded.mean_rating) == (2, 1.5)


@pytest.mark.parametrize("piece", MODEL_TABLES)
def test_task_failure_during_save_preserves_previous_model(
    spark, odd, output, monkeypatch, piece
):
    model = Workspace(spark, odd.path).model()
    original_write = files.write_table
    save_model(model, str(output))

    def write_with_failure(df, path):
        failing_df = df.withColumn("fault", raise_error("cut short").cast("int"))
        return original_write(failing_df if f"{piece}.parquet" in path else df, path)

    monkeypatch.setattr(files, "write_table", write_with_failure)
    with pytest.raises(Exception, match="cut short"):
        save_model(
            replace(model, users=model.users.limit(1), mean_rating=1.5), str(output)
        )

    loaded = load_model(spark, str(output))
    assert loaded.mean_rating == odd.mean_rating()
    assert_same_parameters(collect_parameters(loaded.parameters()), odd.parameters())


@pytest.mark.parametrize("piece", MODEL_TABLES)
def test_missing_part_file_fails_loading_and_scoring(
    spark, odd, tmp_path, settings, piece
):
    model = Workspace(spark, odd.path).model()
    save_model(
        replace(model, users=model.users.repartition(3)), str(tmp_path / "model")
    )
    next(tmp_path.glob(f"model/saves/*/{piece}.parquet/part-*")).unlink()

    with pytest.raises((FileNotFoundError, ValueError), match=piece):
        load_model(spark, str(tmp_path / "model"), verify=False)
    with pytest.raises((FileNotFoundError, ValueError), match=piece):
        score_pairs(
            spark,
            odd.path,
            settings.changed(locations={"model": str(tmp_path / "model")}),
        )


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (resume_training, "stored_ratings"),
        (resume_training, "model"),
        (upsert_interactions, "stored_ratings"),
        (merge_feed_into_ratings, "behavior_log"),
        (merge_feed_into_ratings, "settings"),
    ],
)
def test_persisted_state_rejects_changed_inputs(
    spark, empty, odd, settings, job, changed
):
    settings = settings.changed(training={"epochs": 1})
    job(spark, empty.path, settings)
    if changed == "settings":
        settings = settings.changed(preparation={"max_rating": 5})
    else:
        new_path = odd.path if changed == "model" else f"{odd.path}/{changed}.parquet"
        settings = settings.changed(locations={changed: new_path})
    with pytest.raises(ValueError, match=f"other {changed}"):
        job(spark, empty.path, settings)


def test_batch_reads_and_compacts_only_affected_buckets(spark, output):
    def open_table(n_buckets):
        return VersionedTable(spark, str(output), "id int, n int", ["id"], 2, n_buckets)

    open_table(8).write(spark.range(100).selectExpr("id", "0 AS n"), 0)
    for version in (1, 2):
        open_table(3).write(spark.sql(f"SELECT 7 AS id, {version} AS n"), version)

    matched_df = open_table(3).read(among=spark.range(7, 8))
    assert collect_tuples(matched_df) == [(7, 2)] and len(matched_df.inputFiles()) == 1
    assert len(list(output.glob("snapshots/*/bucket=*"))) == 1
    assert_same_rows(
        open_table(3).read(), [(key, 2 * (key == 7)) for key in range(100)]
    )


def test_load_rejects_incomplete_model_and_wrong_vector_length(
    spark, make_data, tmp_path
):
    write_rows(tmp_path / "model_meta.parquet", "model_meta", [("alone", 3.0, 12)])
    with pytest.raises(FileNotFoundError, match="no user_model"):
        load_model(spark, str(tmp_path))
    with pytest.raises(
        ValueError, match="game_model has a vector whose length is not 12"
    ):
        load_model(
            spark,
            make_data(game_model=[(0, [0.5] * 12, 0.0), (1, [0.5] * 13, 0.0)]).path,
        )
    with pytest.raises(ValueError, match="exactly one"):
        load_model(spark, make_data(model_meta=[]).path)


def test_versioned_table_keeps_latest_row_per_key(spark, output):
    schema = "key int, value string"
    table = VersionedTable(
        spark, str(output), schema, ["key"], compact_after=2, buckets=1
    )
    batches = [{1: "a", 2: "b"}, {2: "c"}, {}, {1: "d", 3: None}, {3: "e"}, {4: "f"}]
    expected_states = [{}]
    assert table.read().isEmpty()
    for version, batch in enumerate(batches):
        table.write(create_small_df(spark, list(batch.items()), schema), version)
        table.write(
            create_small_df(spark, [(9, "a repeated version")], schema), version
        )
        expected_states.append(expected_states[-1] | batch)

    for version, state in enumerate(expected_states[1:]):
        assert sorted(collect_tuples(table.read(as_of=version))) == sorted(
            state.items()
        )
    assert collect_tuples(table.read(among=spark.sql("SELECT 2 AS key"))) == [(2, "c")]
    assert all("snapshots" in path for path in table.read().inputFiles())


@pytest.mark.parametrize("keys", [[], ["id"]])
def test_reads_scan_few_folders_and_skip_expired_ones(spark, output, keys):
    table = VersionedTable(
        spark, str(output), "id bigint", keys, compact_after=2, buckets=1
    )
    for version in range(6):
        table.write(spark.range(version, version + 1), version)

    assert len(table.expired(keep_versions=2)) >= 5
    for folder in table.expired(keep_versions=2):
        rmtree(folder)
    table = VersionedTable(spark, str(output), "id bigint", keys)
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    for version in (4, 5):
        assert sorted(collect_tuples(table.read(as_of=version))) == [
            *zip(range(version + 1))
        ]


def test_feed_merge_is_idempotent_and_does_not_reread_log(
    spark, odd, settings, tmp_path
):
    merge_feed_into_ratings(
        spark, odd.path, settings.changed(merging={"feed_batches": 1})
    )
    missing_log_settings = settings.changed(
        locations={"behavior_log": str(tmp_path / "gone")}
    )

    ratings_df = merge_feed_into_ratings(spark, odd.path, missing_log_settings)

    assert_same_rows(ratings_df, odd.sql(maintenance_sql.RATINGS_OF_LOG_AND_FEED))


def test_ledger_deduplicates_and_compacts_events_across_merges(spark, output):
    play_exprs = (
        "'ann' AS user_id",
        "'Chess' AS game",
        "'play' AS behavior",
        "1D AS hours",
    )
    feed_df = spark.range(5).selectExpr(
        "id AS event_id", *play_exprs, "timestamp_seconds(id) received_at"
    )
    for max_event_id in range(5):
        ledger = RatingLedger(spark, str(output))
        ledger.counted.compact_after = 2
        ledger.merge_events(feed_df.where(col("event_id") <= max_event_id))

    assert collect_tuples(ledger.pairs.read()) == [("ann", "Chess", 5.0, None)]
    assert (
        len({path.rpartition("/")[0] for path in ledger.counted.read().inputFiles()})
        == 1
    )


def test_ledger_handles_failed_commit_and_overlapping_batches(
    spark, odd, output, monkeypatch
):
    workspace = Workspace(spark, odd.path)
    ledger = RatingLedger(spark, str(output))
    feed_df = workspace.read("behavior_feed")
    ledger.add_plays(workspace.read("behavior_log"), 0)
    initial_ratings = ledger.ratings().toArrow()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(NumberedFolders, "commit", cut_short)
        ledger.merge_events(feed_df)
    assert_same_rows(ledger.ratings(), initial_ratings)

    ledger.merge_events(feed_df.where("event_id >= 200"))
    ledger.merge_events(feed_df.where("event_id < 300"))
    assert_same_rows(ledger.ratings(), odd.sql(maintenance_sql.RATINGS_OF_LOG_AND_FEED))
