"""Tests for the end-to-end pipeline (prepare, train, score) and the CLI."""

import json

import pytest

from playfactor import cli
from playfactor.operators.scoring import Scorer
from playfactor.plans import end_to_end, training
from playfactor.plans.common_sql import LOG_RATINGS
from playfactor.settings import DEFAULTS
from playfactor.sources.models import read_meta
from tests.helpers import assert_same_rows, read_report


def get_stage_write_times(output):
    """Return the time each stage last wrote its main output."""
    stage_dirs = {"prepare": "ratings", "train": "history", "score": "scores"}
    return {
        stage: (output / name / "_SUCCESS").stat().st_mtime_ns
        for stage, name in stage_dirs.items()
        if (output / name).exists()
    }


@pytest.mark.parametrize("name", ["sample", "odd"])
def test_scores_correlate_with_log_ratings(spark, request, name, settings, output):
    data = request.getfixturevalue(name)

    scores = end_to_end.log_to_scores(spark, data.path, settings)

    expected_sql = f"""WITH {LOG_RATINGS} SELECT DISTINCT request_id, user_id, game,
        coalesce(user_id IN (SELECT user_id FROM ratings) AND game IN (SELECT game FROM ratings),
            false) AS known
        FROM score_requests"""
    assert_same_rows(scores.drop("prediction"), data.sql(expected_sql))
    scores_pdf = scores.toArrow().to_pandas()
    assert (scores_pdf.prediction[~scores_pdf.known] == -1).all()
    rated_pdf = scores_pdf.merge(data.frame(f"WITH {LOG_RATINGS} FROM ratings"))
    assert rated_pdf.prediction.corr(rated_pdf.rating) > 0.2
    meta = read_meta(spark, str(output / "model"))
    assert meta.mean_rating == read_report(output / "rating_stats")[0]["mean_rating"]


def test_rerun_executes_only_incomplete_or_stale_stages(
    spark, odd, settings, output, monkeypatch
):
    def run_pipeline(**training_settings):
        previous_mtimes = get_stage_write_times(output)
        run_settings = settings.changed(training={"epochs": 1, **training_settings})
        end_to_end.log_to_scores(spark, odd.path, run_settings)
        return {
            stage
            for stage, mtime in get_stage_write_times(output).items()
            if mtime != previous_mtimes.get(stage)
        }

    def raise_os_error(*args):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Scorer, "of", raise_os_error)
        run_pipeline()

    assert run_pipeline() == {"score"}
    assert run_pipeline() == set()
    assert run_pipeline(seed=1) == {"train", "score"}


def test_cli_reads_settings_from_file_and_flags(spark, odd, output, tmp_path, capsys):
    config = tmp_path / "settings.toml"
    config.write_text("[training]\nepochs = 1\nlatent_factors = 2\nseed = 5\n")
    args = (
        f"train_model --data {odd.path} --output {output} --config {config} --save rows"
    )

    cli.main([*args.split(), "--set", "training.seed=6", "--set", "training.keep=best"])

    saved = json.loads((output / "model" / "settings.json").read_text())
    assert (saved["latent_factors"], saved["seed"], saved["keep"]) == (2, 6, "best")
    assert spark.read.parquet(str(output / "results" / "rows")).count() > 0
    assert "model_index" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("assignment", "message"),
    [
        ("training.epoch=3", "unknown setting 'epoch'"),
        ("train.epochs=3", "unknown setting 'train'"),
        ("training.epochs=0", "epochs must be at least 1"),
        ("training.epochs=many", "epochs"),
        ("preparation.val_share=2", "between 0 and 1"),
        ("epochs", "expected section.name=value"),
    ],
)
def test_cli_reports_invalid_setting(capsys, assignment, message):
    with pytest.raises(SystemExit):
        cli.main(["train_model", "--output", "unused", "--set", assignment])
    assert message in capsys.readouterr().err


def test_cli_exposes_only_job_entry_points():
    assert cli.jobs()["resume_training"] is training.resume_training
    assert "continue_training" not in cli.jobs()


def test_settings_repr_hides_connection_details():
    # The URL and password are dummy values.
    database = {
        "url": "jdbc:example://host?secret",
        "properties": {"password": "secret"},
    }
    assert "secret" not in repr(DEFAULTS.changed(database=database))


def test_cli_adds_jdbc_jar_to_session_config(spark, odd, output, monkeypatch):
    captured_conf = {}
    monkeypatch.setattr(
        cli, "open_session", lambda name, conf: captured_conf.update(conf) or spark
    )
    cli.main(
        f"init_model --data {odd.path} --output {output} --set database.jar=x.jar".split()
    )
    assert captured_conf == {
        "spark.jars": "x.jar",
        "spark.driver.extraClassPath": "x.jar",
    }
