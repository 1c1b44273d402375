"""Hyperparameter tuning and cross-validation. Each trains all of its models in one SGD run."""

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, expr, lit, when

from playfactor.functions.numeric import exact_sum, root_mean_square
from playfactor.operators.model import FactorModel, initialize_parameters
from playfactor.operators.sgd import EpochState, DatasetSizes, run_sgd
from playfactor.operators.splits import TRAIN, assign_folds, is_train, is_val
from playfactor.operators.training import TrainingSet
from playfactor.runtime import checkpoint, broadcast_if_small
from playfactor.settings import ModelSelection, Training
from playfactor.sides import INDEX_COLUMNS, ENTITY_KEY


class Trial(NamedTuple):
    """A trained model with its settings and final training and validation RMSE."""

    settings: Training
    model: FactorModel
    train_rmse: float | None
    val_rmse: float | None


def tune(
    data: TrainingSet, base_settings: Training, grid: ModelSelection
) -> list[Trial]:
    """Run a grid search and return the trials in ascending order of hyperparameter values."""
    grid_values = (
        sorted(set(options))
        for options in (grid.latent_factors, grid.l2_reg, grid.init_std)
    )
    trials = [
        replace(
            base_settings,
            latent_factors=n_factors,
            l2_reg=float(l2_reg),
            init_std=float(init_std),
        )
        for n_factors, l2_reg, init_std in product(*grid_values)
    ]
    targets = array_repeat(col("rating") - data.mean_rating, len(trials)).alias(
        "targets"
    )
    train_df = data.ratings.where(is_train()).select(*INDEX_COLUMNS, targets)
    state = _train_trials_jointly(train_df, data.members.rows, data.sizes, trials)

    # Zero-pad all vectors to the same length so that every trial can be scored in one pass.
    max_factors = trials[-1].latent_factors
    padded_factors = expr(
        f"concat(factors, array_repeat(0D, {max_factors} - size(factors)))"
    )
    parameters = state.parameters.withColumn("factors", padded_factors)
    models = FactorModel.of(parameters, data.mean_rating, max_factors, state.is_small)
    error = col("rating") - col("prediction")
    rmse_df = (
        _predict_by_trial(models, data.ratings)
        .groupBy("trial")
        .agg(
            *(
                root_mean_square(when(in_split, error))
                for in_split in (is_train(), is_val())
            )
        )
    )
    rmse_by_trial = {trial_id: rmses for trial_id, *rmses in rmse_df.collect()}

    def extract_model(trial_id: int) -> FactorModel:
        parameters = state.parameters.where(col("trial") == trial_id).drop("trial")
        return FactorModel.of(
            parameters, data.mean_rating, trials[trial_id].latent_factors
        )

    return [
        Trial(
            settings,
            extract_model(trial_id),
            *rmse_by_trial.get(trial_id, (None, None)),
        )
        for trial_id, settings in enumerate(trials)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the first trial with the lowest validation RMSE, ignoring diverged trials.

    Fall back to the first trial if none has a finite validation RMSE.
    """
    valid_trials = [
        t for t in trials if t.val_rmse is not None and math.isfinite(t.val_rmse)
    ]
    return min(valid_trials, key=lambda trial: trial.val_rmse, default=trials[0])


def cross_validate(ratings: DataFrame, settings: Training, n_folds: int) -> DataFrame:
    """Return each rating with its ``fold`` and out-of-fold ``prediction``."""
    data = TrainingSet.of(ratings.withColumn("dataset", lit(TRAIN)))
    folds_df = checkpoint(
        assign_folds(data.ratings.drop("dataset"), n_folds, settings.seed)
    )
    fold_stats = (
        folds_df.groupBy("fold").agg(F.count("*"), exact_sum(col("rating"))).collect()
    )

    def compute_train_mean(held_out_fold: int) -> float:
        train_stats = [
            (count, total) for fold, count, total in fold_stats if fold != held_out_fold
        ]
        return float(
            sum(total for _, total in train_stats)
            / max(1, sum(count for count, _ in train_stats))
        )

    train_means = [compute_train_mean(fold) for fold in range(n_folds)]
    targets = [
        when(col("fold") == fold, math.nan).otherwise(col("rating") - mean)
        for fold, mean in enumerate(train_means)
    ]
    train_df = folds_df.select(*INDEX_COLUMNS, array(*targets).alias("targets"))
    state = _train_trials_jointly(
        train_df, data.members.rows, data.sizes, [settings] * n_folds
    )
    if not math.isfinite(state.loss):
        raise ArithmeticError("a fold diverged; lower start_lr or fold_init_std")
    models = FactorModel.of(
        state.parameters, 0.0, settings.latent_factors, state.is_small
    )
    prediction = lit(train_means)[col("fold")] + col("prediction")
    return _predict_by_trial(models, folds_df.withColumn("trial", col("fold"))).select(
        *INDEX_COLUMNS, "fold", "rating", prediction.alias("prediction")
    )


def _predict_by_trial(models: FactorModel, pairs: DataFrame) -> DataFrame:
    """Score pairs per trial, broadcasting the games table if it is small.

    Its size is checked separately from the users table, since broadcasting it avoids shuffling
    pairs along with their user vectors.
    """
    return replace(models, games=broadcast_if_small(models.games)).predict(
        pairs, keys=("trial",)
    )


def _train_trials_jointly(
    train_df: DataFrame,
    entities: DataFrame,
    sizes: DatasetSizes,
    trials: Sequence[Training],
) -> EpochState:
    """Train all trials with a shared seed and epoch count, and return the final epoch state."""
    init_settings = replace(
        trials[0], latent_factors=max(t.latent_factors for t in trials), init_std=1.0
    )
    initial_factors_sql = ", ".join(
        f"transform(slice(factors, 1, {trial.latent_factors}), x -> x * {trial.init_std}D)"
        for trial in trials
    )
    parameters = initialize_parameters(entities, init_settings).selectExpr(
        *ENTITY_KEY,
        f"posexplode(array({initial_factors_sql})) AS (trial, factors)",
        "bias",
    )
    [final_state] = deque(
        run_sgd(train_df, parameters, trials, range(trials[0].epochs), sizes), maxlen=1
    )
    return final_state
