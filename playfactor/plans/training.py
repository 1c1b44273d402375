"""Jobs that train the factor model with gradient descent or run individual training steps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from playfactor.functions.numeric import root_mean_square
from playfactor.operators.gradient_steps import step_biases, step_factors
from playfactor.operators.indexing import transfer_parameters
from playfactor.operators.model import (
    FactorModel,
    explode_factors,
    initialize_parameters,
)
from playfactor.operators.preparation import prepare
from playfactor.operators.selection import select_best_trial, cross_validate, tune
from playfactor.operators.splits import is_train
from playfactor.operators.training import (
    History,
    TrainingSet,
    get_best_epoch,
    fit,
    is_finished,
    get_selected_epoch,
    train_epochs,
)
from playfactor.runtime import create_small_df, run_concurrently
from playfactor.settings import DEFAULTS, Settings, Training, section_to_json
from playfactor.sides import ENTITY_KEY, explode_sides, union_sides
from playfactor.sources import files, schemas
from playfactor.sources.epochs import EpochStore
from playfactor.sources.models import save_model
from playfactor.sources.workspace import Workspace

_AVERAGED_BLOCKS = 8
_TRIALS_SCHEMA = (
    "latent_factors int, l2_reg double, init_std double, train_rmse double, val_rmse double, "
    "is_best boolean"
)


def train_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a new model on the stored ratings with stochastic gradient descent (SGD).

    Writes ``model`` and ``history``. Returns the parameters and training rating count for every
    user and game.
    """
    workspace = Workspace(spark, data_dir, settings)
    data = TrainingSet.of(workspace.read("stored_ratings"))
    model, history = fit(data, settings.training, workspace.published_mean())
    history_df = create_small_df(spark, history, schemas.HISTORY)
    _publish_model(workspace, model, settings.training, "history", history_df)
    params_with_counts = model.parameters().join(data.members.for_join(), ENTITY_KEY)
    return params_with_counts.select(*ENTITY_KEY, "n_train", "factors", "bias")


def train_averaged_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a new model on all user blocks in parallel, for very large inputs.

    Like ``train_model``, but per-block game parameters are merged after each epoch. Blocks run
    independently, so adding executors speeds up an epoch. ``training.blocks`` defaults to 8. It
    affects the result, so it is never derived from the data and is saved with the model.
    """
    overrides = {
        "schedule": "averaged",
        "blocks": settings.training.blocks or _AVERAGED_BLOCKS,
    }
    return train_model(spark, data_dir, settings.changed(training=overrides))


def train_early_stopping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train until the validation loss stops improving, and keep the best epoch.

    Writes that epoch's ``model`` and the ``history``. Returns the history.
    """
    workspace = Workspace(spark, data_dir, settings)
    training = settings.early_stopping
    data = TrainingSet.of(workspace.read("stored_ratings"))
    model, history = fit(data, training, workspace.published_mean())
    is_best = col("epoch") == get_best_epoch(history, training)
    history_df = create_small_df(spark, history, schemas.HISTORY).withColumn(
        "is_best", is_best
    )
    return _publish_model(workspace, model, training, "history", history_df)


def retrain_warm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Prepare the current log and retrain on it, warm-starting from the serving model.

    Writes the new ``ratings``, a ``model`` that uses their indices, and the ``history``. Returns
    the history. Users and games missing from the previous model are initialized randomly.
    """
    workspace = Workspace(spark, data_dir, settings)
    serving_model = workspace.model(verify=True)
    stored_ratings = workspace.read("stored_ratings")
    ratings = workspace.write(
        "ratings", prepare(workspace.read("behavior_log"), settings.preparation)
    )
    initial_params = union_sides(
        lambda side: transfer_parameters(
            serving_model.table(side), stored_ratings, ratings, side
        )
    )
    training = replace(settings.warm_start, latent_factors=serving_model.latent_factors)
    model, history = fit(TrainingSet.of(ratings), training, known=initial_params)
    return _publish_model(
        workspace,
        model,
        training,
        "history",
        create_small_df(spark, history, schemas.HISTORY),
    )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    pause_after: int = 1,
) -> DataFrame:
    """Continue training the serving model with checkpoints, so a failure loses at most one epoch.

    Checkpoints each completed epoch to ``epochs`` and writes ``model`` and ``history`` at the end.
    The job pauses once after epoch ``pause_after`` and resumes from its checkpoint, so storage
    problems surface early rather than after a late crash. Raises an error if existing checkpoints
    were created with different ratings, a different model or different settings.
    """
    workspace = Workspace(spark, data_dir, settings)
    continue_training(workspace, last_epoch=pause_after)
    return create_small_df(spark, continue_training(workspace), schemas.HISTORY)


def continue_training(workspace: Workspace, last_epoch: int | None = None) -> History:
    """Train up to ``last_epoch`` from the latest checkpoint, or else from the serving model."""
    training = replace(workspace.settings.training, schedule="ordered")
    input_stamps = workspace.stamps("stored_ratings", "model")
    checkpoints = EpochStore(
        workspace.spark, workspace.path("epochs"), training, input_stamps
    )
    history = checkpoints.history()
    initial_model = (
        checkpoints.model(history[-1].epoch) if history else workspace.model()
    )
    data = TrainingSet.covered_by(initial_model, workspace.read("stored_ratings"))
    for model, history in train_epochs(
        data, initial_model, training, history, last_epoch
    ):
        checkpoints.save(model, history)
    if is_finished(history, training):
        history_df = create_small_df(workspace.spark, history, schemas.HISTORY)
        _publish_model(
            workspace,
            checkpoints.model(get_selected_epoch(history, training)),
            training,
            "history",
            history_df,
        )
    return history


def tune_hyperparameters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune ``latent_factors``, ``l2_reg`` and ``init_std`` on the validation set.

    Writes the best ``model`` and the ``trials``. Returns the trials.
    """
    workspace = Workspace(spark, data_dir, settings)
    data = TrainingSet.of(workspace.read("stored_ratings"))
    trials = tune(data, settings.training, settings.selection)
    best = select_best_trial(trials)
    rows = [
        (
            config.latent_factors,
            config.l2_reg,
            config.init_std,
            *metrics,
            config == best.settings,
        )
        for config, _, *metrics in trials
    ]
    return _publish_model(
        workspace,
        best.model,
        best.settings,
        "trials",
        create_small_df(spark, rows, _TRIALS_SCHEMA),
    )


def cross_validate_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run k-fold cross-validation for an error estimate that does not depend on a single split.

    Writes ``fold_predictions`` and ``fold_errors``. Returns the out-of-fold prediction for every
    stored rating.
    """
    workspace = Workspace(spark, data_dir, settings)
    selection = settings.selection
    training = replace(settings.training, init_std=selection.fold_init_std)
    predictions = cross_validate(
        workspace.read("stored_ratings"), training, selection.folds
    )
    predictions = workspace.write("fold_predictions", predictions)
    rmse = root_mean_square(col("rating") - col("prediction")).alias("rmse")
    workspace.report(
        "fold_errors",
        predictions.groupBy("fold").agg(count("*").alias("n_ratings"), rmse),
    )
    return predictions


def init_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the seeded initial parameters: normally distributed factors and zero biases."""
    ratings = Workspace(spark, data_dir, settings).read("stored_ratings")
    return initialize_parameters(explode_sides(ratings).distinct(), settings.training)


def bias_step(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply one averaged gradient step to all biases of the serving model."""
    workspace = Workspace(spark, data_dir, settings)
    train = workspace.read("stored_ratings").where(is_train())
    return step_biases(workspace.model(), train, settings.training)


def factor_step(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply one averaged gradient step to all factors of the serving model."""
    workspace = Workspace(spark, data_dir, settings)
    train = workspace.read("stored_ratings").where(is_train())
    return explode_factors(step_factors(workspace.model(), train, settings.training))


def sgd_epoch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run one SGD epoch from the serving model, in index order for reproducibility."""
    workspace = Workspace(spark, data_dir, settings)
    initial_model = workspace.model()
    data = TrainingSet.covered_by(
        initial_model, workspace.read("stored_ratings").where(is_train())
    )
    training = replace(settings.training, schedule="ordered")
    [(model, _)] = train_epochs(data, initial_model, training, last_epoch=0)
    return explode_factors(model.parameters())


def _publish_model(
    workspace: Workspace,
    model: FactorModel,
    training: Training,
    name: str,
    report: DataFrame,
) -> DataFrame:
    """Save a model with its training settings and report, and return the saved report."""
    model_path = workspace.path("model")
    _, saved_report = run_concurrently(
        workspace.spark,
        lambda: save_model(model, model_path),
        lambda: workspace.report(name, report),
    )
    effective_settings = replace(training, latent_factors=model.latent_factors)
    files.write_text_file(
        workspace.spark,
        f"{model_path}/settings.json",
        section_to_json(effective_settings),
    )
    return saved_report
