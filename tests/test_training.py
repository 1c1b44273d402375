"""Tests for SGD against a serial reference implementation, and for the training jobs."""

import json
import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, expr

from playfactor.functions.randomness import random_bits
from playfactor.operators.blocks import partition_by_user
from playfactor.operators.evaluation import rmse
from playfactor.operators.gradient_steps import step_biases, step_factors
from playfactor.operators.model import FactorModel
from playfactor.operators.selection import tune
from playfactor.operators.sgd import DatasetSizes, build_block_grid, schedule_sort_key
from playfactor.operators.splits import is_train, is_val
from playfactor.operators.training import (
    EpochReport,
    TrainingSet,
    get_best_epoch,
    fit,
    is_finished,
    get_selected_epoch,
    train_epochs,
)
from playfactor.operators.visits import HUB_RATINGS
from playfactor.plans import maintenance_sql, training
from playfactor.runtime import Limit, create_small_df
from playfactor.settings import DEFAULTS, ModelSelection, Training
from playfactor.sides import INDEX_COLUMNS, SIDES, explode_sides
from playfactor.sources.models import load_model
from playfactor.sources.workspace import Workspace
from tests.helpers import (
    assert_same_parameters,
    assert_same_rows,
    collect_parameters,
    read_report,
    session_conf,
    collect_tuples,
)
from tests.serial import compute_prediction_error, root_mean_square, run_serial_epoch

EXPECTED_LEARNING_RATES = [
    0.006,
    0.0059882118,
    0.0059764471,
    0.0059647060,
    0.0059529883,
]


def collect_scorable_ratings(data, dataset):
    return collect_tuples(
        data.sql(f"""SELECT user_index, game_index, rating FROM stored_ratings
            JOIN user_model USING (user_index) JOIN game_model USING (game_index)
            WHERE dataset = '{dataset}' ORDER BY user_index, game_index""")
    )


def run_serial_training(data, epochs):
    parameters = data.parameters()
    mean = data.mean_rating()
    history = []
    for epoch in range(epochs):
        train_rmse = run_serial_epoch(
            parameters, mean, collect_scorable_ratings(data, "train"), epoch
        )
        errors = [
            compute_prediction_error(parameters, mean, *row)
            for row in collect_scorable_ratings(data, "val")
        ]
        history.append(
            (
                epoch,
                EXPECTED_LEARNING_RATES[epoch],
                train_rmse,
                root_mean_square(errors),
            )
        )
    return parameters, history


def spread(data, dataset):
    """Return the baseline RMSE on one split when always predicting the global mean rating."""
    ratings = data.frame("FROM stored_ratings")
    return root_mean_square(
        list(ratings.rating[ratings.dataset == dataset] - ratings.rating.mean())
    )


@pytest.mark.parametrize(
    ("momentum", "user", "game"),
    [
        (0.9, [1.01338, 1.984802], [0.52694, -0.921634]),
        (0.0, [1.01338, 1.97276], [0.52694, -0.94588]),
    ],
)
def test_single_sgd_update_matches_hand_computed_values(spark, momentum, user, game):
    settings = Training(latent_factors=2, epochs=1, momentum=momentum)
    initial_params = [("user", 0, [1.0, 2.0], 0.0), ("game", 0, [0.5, -1.0], 0.0)]
    schema = "side string, model_index bigint, factors array<double>, bias double"
    model = FactorModel.of(create_small_df(spark, initial_params, schema), 5.0, 2)
    rating_df = spark.sql(
        "SELECT 0L user_index, 0L game_index, 'train' dataset, 8D rating"
    )
    expected = {("user", 0): [*user, 0.0225], ("game", 0): [*game, 0.0225]}

    [(trained_model, history)] = train_epochs(
        TrainingSet.of(rating_df), model, settings
    )
    averaged_df = step_factors(model, rating_df, settings).join(
        step_biases(model, rating_df, settings), ["side", "model_index"]
    )

    assert history == [(0, 0.006, 4.5, None)]
    assert_same_parameters(collect_parameters(trained_model.parameters()), expected)
    assert_same_parameters(collect_parameters(averaged_df), expected)


def test_ordered_epoch_matches_serial_sgd(spark, any_data):
    parameters, _ = run_serial_training(any_data, 1)
    expected = [
        (*entity, dim, factor, bias)
        for entity, (*factors, bias) in parameters.items()
        for dim, factor in enumerate(factors)
    ]
    assert_same_rows(training.sgd_epoch(spark, any_data.path), expected)


@pytest.mark.parametrize(("blocks", "block_rows"), [(1, 1000), (6, 1000), (2, 20)])
def test_ordered_schedule_matches_serial_sgd_for_any_block_layout(
    spark, odd, blocks, block_rows
):
    workspace = Workspace(spark, odd.path)
    settings = Training(epochs=2, schedule="ordered", blocks=blocks)
    training_set = TrainingSet.covered_by(
        workspace.model(), workspace.read("stored_ratings")
    )

    with session_conf(spark, {Limit.BLOCK_ROWS.key: str(block_rows)}):
        *_, (model, history) = train_epochs(training_set, workspace.model(), settings)

    expected_params, expected_history = run_serial_training(odd, 2)
    assert_same_parameters(collect_parameters(model.parameters()), expected_params)
    np.testing.assert_allclose(history, expected_history)


def get_visit_sort_keys(settings):
    return [
        key
        for side in SIDES
        for key in (schedule_sort_key(settings, side, side.index), side.index)
    ]


@pytest.mark.parametrize(
    ("schedule", "surplus"),
    [
        ("ordered", (90, 1)),
        ("ordered", (1, 90)),
        ("shuffled", (50, 50)),
        ("averaged", (50, 50)),
    ],
)
def test_training_with_hot_users_and_games_matches_serial_sgd(
    spark, make_data, schedule, surplus
):
    rng = np.random.default_rng(0)
    is_rated = rng.random(HUB_RATINGS + np.array(surplus)) < 0.005
    is_rated[[3, 40]] = is_rated[:, [5, 90]] = True
    rows = [
        (u, g, "", "", "train", rng.uniform(0, 10))
        for u, g in np.argwhere(is_rated).tolist()
    ]
    data_dir = make_data(stored_ratings=rows).path
    training_set = TrainingSet.of(Workspace(spark, data_dir).read("stored_ratings"))
    settings = Training(epochs=1, schedule=schedule, blocks=1)
    hot_key_expr = """CASE WHEN game_index IN (5, 90) THEN 100 + game_index
        WHEN user_index IN (3, 40) THEN user_index END"""
    hot_keys_first = [
        expr(hot_key_expr).desc(),
        random_bits(42, "visit", *INDEX_COLUMNS),
    ]
    sort_keys = (
        hot_keys_first if schedule == "averaged" else get_visit_sort_keys(settings)
    )
    expected = collect_parameters(training.init_model(spark, data_dir))
    ordered_ratings = collect_tuples(
        training_set.ratings.orderBy(sort_keys).select(*INDEX_COLUMNS, "rating")
    )
    expected_rmse = run_serial_epoch(
        expected, training_set.mean_rating, ordered_ratings, 0
    )

    model, [report] = fit(training_set, settings)

    assert_same_parameters(collect_parameters(model.parameters()), expected)
    assert report.train_rmse == pytest.approx(expected_rmse)


@pytest.mark.parametrize(
    ("schedule", "blocks", "block_rows"),
    [
        ("shuffled", None, 500_000),
        ("shuffled", None, 300),
        ("shuffled", 2, 20),
        ("shuffled", 5, 500_000),
        ("averaged", 1, 500_000),
    ],
)
def test_training_from_scratch_matches_serial_sgd_for_any_block_layout(
    spark, odd, settings, output, schedule, blocks, block_rows
):
    settings = settings.changed(
        training={"schedule": schedule, "blocks": blocks, "epochs": 2}
    )
    ratings_df = Workspace(spark, odd.path).read("stored_ratings")
    sort_keys = (
        random_bits(42, "visit", *INDEX_COLUMNS)
        if schedule == "averaged"
        else get_visit_sort_keys(Training())
    )
    ordered_ratings = collect_tuples(
        ratings_df.where(is_train()).orderBy(sort_keys).select(*INDEX_COLUMNS, "rating")
    )
    mean = odd.frame("FROM stored_ratings").rating.mean()
    expected = collect_parameters(training.init_model(spark, odd.path))
    expected_rmses = [
        run_serial_epoch(expected, mean, ordered_ratings, epoch) for epoch in range(2)
    ]

    with session_conf(spark, {Limit.BLOCK_ROWS.key: str(block_rows)}):
        trained_df = training.train_model(spark, odd.path, settings)

    assert_same_parameters(collect_parameters(trained_df), expected)
    assert [e["train_rmse"] for e in read_report(output / "history")] == pytest.approx(
        expected_rmses
    )


def test_grid_width_scales_with_data_and_cohorts_are_pipelined(spark):
    pairs_df = spark.range(600_000).selectExpr(
        "id DIV 100 AS user_index", "id % 1999 AS game_index"
    )
    with session_conf(spark, {Limit.BLOCK_ROWS.key: "100"}):
        grid = build_block_grid(
            pairs_df,
            explode_sides(pairs_df),
            Training(blocks=40),
            DatasetSizes(600_000, 6000, 1999),
        )
    task_counts_df = grid.rows.groupBy("leg", "wave").agg(
        count_distinct(col("block") % grid.width)
    )
    tasks_per_wave = [n_tasks for *_, n_tasks in sorted(collect_tuples(task_counts_df))]
    assert grid.cohorts == 4 and tasks_per_wave == [
        *range(1, 40),
        *[40] * 121,
        *range(39, 0, -1),
    ]
    assert (
        build_block_grid(
            pairs_df,
            explode_sides(pairs_df),
            Training(),
            DatasetSizes(10**10, 10**8, 10**5),
        ).width
        == 283
    )


def test_averaged_rmse_is_close_to_exact_training_with_many_blocks(spark, sample):
    training_set = TrainingSet.of(Workspace(spark, sample.path).read("stored_ratings"))
    exact, averaged = (
        fit(training_set, s)[1][-1]
        for s in (Training(), Training(schedule="averaged", blocks=50))
    )
    assert averaged.val_rmse < 1.05 * exact.val_rmse
    assert averaged.train_rmse < 1.05 * exact.train_rmse


@pytest.mark.parametrize("job", [training.train_model, training.train_averaged_model])
def test_training_beats_baseline_and_writes_loadable_model(
    spark, sample, settings, output, job
):
    trained_df = job(spark, sample.path, settings)

    counts_sql = """SELECT '{0}' AS side, {0}_index AS model_index,
        count(*) FILTER (dataset = 'train') AS n_train FROM stored_ratings GROUP BY 2"""
    expected = sample.sql(
        f"{counts_sql.format('user')} UNION ALL {counts_sql.format('game')}"
    )
    assert_same_rows(trained_df.drop("factors", "bias"), expected)
    model = load_model(spark, str(output / "model"))
    assert_same_parameters(
        collect_parameters(model.parameters()), collect_parameters(trained_df)
    )
    assert model.mean_rating == pytest.approx(
        sample.frame("FROM stored_ratings").rating.mean()
    )
    ratings_df = Workspace(spark, sample.path).read("stored_ratings")
    assert rmse(model, ratings_df.where(is_train())) < spread(sample, "train")
    history = read_report(output / "history")
    assert [epoch["lr"] for epoch in history] == pytest.approx(EXPECTED_LEARNING_RATES)
    assert history[-1]["val_rmse"] == pytest.approx(
        rmse(model, ratings_df.where(is_val()))
    )


@pytest.mark.parametrize(("schedule", "blocks"), [("shuffled", None), ("averaged", 8)])
def test_training_is_independent_of_row_order(
    spark, odd_at_tight_limits, schedule, blocks
):
    ratings_df = Workspace(spark, odd_at_tight_limits.path).read("stored_ratings")
    settings = Training(
        epochs=1, schedule=schedule, blocks=blocks, block_user_ratings=24
    )
    first, _ = fit(TrainingSet.of(ratings_df), settings)
    second, _ = fit(TrainingSet.of(ratings_df.repartition(7)), settings)
    assert_same_parameters(
        collect_parameters(first.parameters()), collect_parameters(second.parameters())
    )


@pytest.mark.parametrize("per_block", [50_000, 24])
def test_replica_merge_scales_deltas_by_update_counts(spark, odd, per_block):
    training_set = TrainingSet.of(Workspace(spark, odd.path).read("stored_ratings"))
    initial_params = collect_parameters(training.init_model(spark, odd.path))
    partitioned = partition_by_user(
        training_set.ratings.where(is_train()), 3, per_block
    )
    assert partitioned.has_wide == (per_block == 24)
    train_df = partitioned.rows.orderBy(random_bits(42, "visit", *INDEX_COLUMNS))
    deltas_by_entity = defaultdict(list)
    convergence_rates = np.array([3 * 0.006] * 12 + [0.005])
    for block in range(3):
        block_ratings = collect_tuples(
            train_df.where(col("block") == block).select(*INDEX_COLUMNS, "rating")
        )
        run_serial_epoch(
            block_params := dict(initial_params),
            training_set.mean_rating,
            block_ratings,
            0,
        )
        counts = Counter(
            entity for u, g, _ in block_ratings for entity in (("user", u), ("game", g))
        )
        for entity, n_updates in counts.items():
            deltas_by_entity[entity].append(
                (n_updates, block_params[entity] - initial_params[entity])
            )
    expected = dict(initial_params)
    for entity, block_deltas in deltas_by_entity.items():
        counts, deltas = map(np.array, zip(*block_deltas))
        scale = (1 - np.exp(-convergence_rates * counts.sum())) / (
            1 - np.exp(-np.outer(counts, convergence_rates))
        ).sum(0)
        expected[entity] = initial_params[entity] + scale * deltas.sum(0)

    model, _ = fit(
        training_set,
        Training(epochs=1, schedule="averaged", blocks=3, block_user_ratings=per_block),
    )

    assert_same_parameters(collect_parameters(model.parameters()), expected)


def test_warm_start_remaps_existing_parameters_by_name(spark, odd, settings, output):
    zero_lr_overrides = {"epochs": 1, "start_lr": 0, "end_lr": 0, "bias_lr": 0}
    training.retrain_warm(
        spark, odd.path, settings.changed(warm_start=zero_lr_overrides)
    )

    initial_params = collect_parameters(
        load_model(spark, str(output / "model")).parameters()
    )
    remapped = collect_tuples(odd.sql(maintenance_sql.REMAPPED_PARAMETERS))
    assert len(initial_params) == len(remapped)
    for side, _, new_index, _, factors, bias in remapped:
        *actual_factors, actual_bias = initial_params[side, new_index]
        assert actual_bias == bias
        assert (
            actual_factors == factors if factors else 0 < np.std(actual_factors) < 0.3
        )


def test_training_recovers_from_cache_eviction(spark, odd):
    workspace = Workspace(spark, odd.path)
    training_set = TrainingSet.covered_by(
        workspace.model(), workspace.read("stored_ratings")
    )
    block_manager_master = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
    )

    for model, _ in train_epochs(
        training_set, workspace.model(), Training(epochs=3, schedule="ordered")
    ):
        for rdd_id in spark._jsc.getPersistentRDDs().keys():
            block_manager_master.removeRdd(rdd_id, True)

    assert_same_parameters(
        collect_parameters(model.parameters()), run_serial_training(odd, 3)[0]
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([("train", 1.0), ("test", 1.0)], "label other than train or val"),
        ([("train", 1.0), (None, 1.0)], "label other than train or val"),
        ([("train", 1.0), ("val", math.nan)], "not finite"),
        ([("val", 1.0)], "no train ratings"),
        ([], "no train ratings"),
    ],
)
def test_training_rejects_invalid_ratings(spark, make_data, rows, message):
    data = make_data(
        stored_ratings=[(0, game, "u", "g", *row) for game, row in enumerate(rows)]
    )
    with pytest.raises(ValueError, match=message):
        training.train_model(spark, data.path)


def test_divergence_raises_and_leaves_cache_empty(spark, odd):
    with pytest.raises(ArithmeticError, match="diverged"):
        training.train_model(
            spark, odd.path, DEFAULTS.changed(training={"start_lr": 5.0})
        )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_initial_factors_are_independent_standard_normal(spark, large_sample):
    parameters = np.array(
        list(collect_parameters(training.init_model(spark, large_sample.path)).values())
    )
    factors = parameters[:, :-1]
    std_error = 1 / math.sqrt(parameters[:, :-1].size)
    assert factors.shape[1] == 12 and not parameters[:, -1].any()
    assert (
        abs(factors.mean()) < 5 * std_error and abs(factors.std() - 1) < 5 * std_error
    )
    assert abs(np.mean(np.abs(factors) < 1) - 0.6827) < 3 * std_error
    assert np.abs(np.corrcoef(factors.T) - np.eye(12)).max() < 5 / math.sqrt(
        len(factors)
    )
    assert len(np.unique(factors, axis=0)) == len(factors)


def test_early_stopping_skips_warmup_and_treats_ties_as_no_improvement():
    settings = Training(epochs=10, patience=2, keep="best")
    history = [
        EpochReport(n, 0, 0, loss)
        for n, loss in enumerate([1.0, 0.9, 5.0, 4.0, 4.0, 4.5])
    ]

    assert [is_finished(history[:n], settings) for n in range(7)] == [False] * 6 + [
        True
    ]
    assert get_selected_epoch(history, settings) == 3
    assert get_selected_epoch(history, replace(settings, keep="last")) == 5
    assert not is_finished(history, replace(settings, early_stopping=False))
    history_without_val = [entry._replace(val_rmse=None) for entry in history]
    assert get_best_epoch(history_without_val, settings) == 5 and not is_finished(
        history_without_val, settings
    )


def test_early_stopping_saves_best_epoch(spark, sample, settings, output):
    history = (
        training.train_early_stopping(spark, sample.path, settings)
        .orderBy("epoch")
        .collect()
    )

    [best] = [row for row in history if row.is_best]
    assert [row.epoch for row in history] == list(range(best.epoch + 3))
    assert (
        best.val_rmse
        == min(row.val_rmse for row in history[3:])
        < spread(sample, "val")
    )
    val_df = Workspace(spark, sample.path).read("stored_ratings").where(is_val())
    assert rmse(load_model(spark, str(output / "model")), val_df) == pytest.approx(
        best.val_rmse
    )


def test_early_stopping_without_validation_runs_all_epochs_and_selects_last(
    spark, odd, make_data
):
    data = make_data(
        stored_ratings=[r for r in odd.rows("stored_ratings") if r[4] == "train"]
    )
    settings = DEFAULTS.changed(early_stopping={"epochs": 4, "patience": 1})
    history_df = training.train_early_stopping(spark, data.path, settings)
    expected = [(epoch, None, epoch == 3) for epoch in range(4)]
    assert_same_rows(history_df.select("epoch", "val_rmse", "is_best"), expected)


def test_training_recovers_synthetic_low_rank_matrix(spark, make_data):
    rng = np.random.default_rng(3)
    true_ratings = 5 + rng.normal(size=(200, 3)) @ rng.normal(size=(3, 100))
    rows = [
        (
            user,
            game,
            "",
            "",
            "val" if rng.random() < 0.2 else "train",
            true_ratings[user, game],
        )
        for user, game in np.argwhere(rng.random(true_ratings.shape) < 0.3).tolist()
    ]
    data = make_data(stored_ratings=rows)
    settings = Training(
        latent_factors=3, epochs=16, init_std=0.3, start_lr=0.03, momentum=0.0
    )

    _, history = fit(
        TrainingSet.of(Workspace(spark, data.path).read("stored_ratings")), settings
    )

    assert history[-1].val_rmse < 0.2 * spread(data, "val")


@pytest.mark.parametrize("name", ["sample", "empty"])
def test_resumed_training_matches_uninterrupted_serial_sgd(
    spark, request, name, settings, output
):
    data = request.getfixturevalue(name)
    expected_params, expected_history = run_serial_training(data, 5)

    assert_same_rows(
        training.resume_training(spark, data.path, settings), expected_history
    )
    saved_model = load_model(spark, str(output / "model"))
    assert_same_parameters(
        collect_parameters(saved_model.parameters()), expected_params
    )


def test_restart_requires_only_completed_epoch_checkpoints(
    spark, odd, settings, output, tmp_path
):
    settings = settings.changed(training={"epochs": 2})
    training.continue_training(Workspace(spark, odd.path, settings), last_epoch=0)
    assert not (output / "model").exists()
    partial_checkpoint = output / "epochs" / "00000001" / "user_model.parquet"
    partial_checkpoint.mkdir(parents=True)
    # Simulate a partial file left by an interrupted write.
    (partial_checkpoint / "part-0.parquet").write_text("cut short")

    missing_model_settings = settings.changed(
        locations={"model": str(tmp_path / "gone")}
    )
    history = training.continue_training(
        Workspace(spark, odd.path, missing_model_settings)
    )

    np.testing.assert_allclose(history, run_serial_training(odd, 2)[1])
    with pytest.raises(ValueError, match="other settings"):
        training.resume_training(
            spark, odd.path, settings.changed(training={"l2_reg": 0.5})
        )


def test_tuning_trials_match_standalone_training(spark, odd):
    training_set = TrainingSet.of(Workspace(spark, odd.path).read("stored_ratings"))
    trials = tune(
        training_set,
        Training(epochs=2),
        ModelSelection(latent_factors=(3, 5), init_std=(0.3,)),
    )

    for trial in (trials[0], trials[-1]):
        model, history = fit(training_set, trial.settings)
        assert_same_parameters(
            *(collect_parameters(m.parameters()) for m in (trial.model, model))
        )
        assert trial.val_rmse == pytest.approx(history[-1].val_rmse)
        assert trial.train_rmse == pytest.approx(
            rmse(model, training_set.ratings.where(is_train()))
        )


def test_tuning_saves_best_of_eight_trials(spark, sample, settings, output):
    trials = training.tune_hyperparameters(spark, sample.path, settings).collect()

    assert len({trial[:3] for trial in trials}) == len(trials) == 8
    [best] = [trial for trial in trials if trial.is_best]
    assert (
        best.val_rmse == min(trial.val_rmse for trial in trials) < spread(sample, "val")
    )
    val_df = Workspace(spark, sample.path).read("stored_ratings").where(is_val())
    assert rmse(load_model(spark, str(output / "model")), val_df) == pytest.approx(
        best.val_rmse
    )
    saved_settings = json.loads((output / "model" / "settings.json").read_text())
    assert (
        saved_settings["latent_factors"],
        saved_settings["l2_reg"],
        saved_settings["init_std"],
    ) == best[:3]


def test_cross_validation_beats_baseline_and_reports_rmse_per_fold(
    spark, sample, settings, output
):
    predictions_df = training.cross_validate_model(spark, sample.path, settings)

    stored_ratings = sample.sql(
        "SELECT user_index, game_index, rating FROM stored_ratings"
    )
    assert_same_rows(predictions_df.select(*INDEX_COLUMNS, "rating"), stored_ratings)
    predictions_pdf = predictions_df.toArrow().to_pandas()
    squared_errors = (predictions_pdf.rating - predictions_pdf.prediction) ** 2
    assert squared_errors.mean() ** 0.5 < predictions_pdf.rating.std()
    rmse_by_fold = {
        entry["fold"]: entry["rmse"] for entry in read_report(output / "fold_errors")
    }
    assert rmse_by_fold == pytest.approx(
        (squared_errors.groupby(predictions_pdf.fold).mean() ** 0.5).to_dict()
    )


def test_held_out_rating_does_not_leak_into_own_fold_predictions(spark, odd, make_data):
    first_row, *other_rows = odd.rows("stored_ratings")
    modified_data = make_data(
        stored_ratings=[(*first_row[:-1], first_row[-1] / 2), *other_rows]
    )
    settings = DEFAULTS.changed(training={"epochs": 1})
    before_df, after_df = (
        training.cross_validate_model(spark, d.path, settings)
        for d in (odd, modified_data)
    )

    joined_df = before_df.join(
        after_df.selectExpr(*INDEX_COLUMNS, "rating AS r", "prediction AS p"),
        INDEX_COLUMNS,
    )
    [(held_out_fold,)] = collect_tuples(joined_df.where("rating != r").select("fold"))
    changed_folds_df = (
        joined_df.where(col("prediction") != col("p")).select("fold").distinct()
    )
    assert {fold for (fold,) in collect_tuples(changed_folds_df)} == set(range(5)) - {
        held_out_fold
    }
