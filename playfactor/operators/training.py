"""The SGD training loop, with per-epoch validation and early stopping."""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, when

from playfactor.functions.numeric import exact_sum, is_finite
from playfactor.operators.evaluation import rmse
from playfactor.operators.model import FactorModel, initialize_parameters
from playfactor.operators.sgd import DatasetSizes, run_sgd
from playfactor.operators.splits import is_train, is_val
from playfactor.runtime import (
    Checkpoint,
    checkpoint,
    broadcast_if_small,
    prefetch,
    checkpoint_with_metrics,
)
from playfactor.settings import Training
from playfactor.sides import (
    INDEX_COLUMNS,
    ENTITY_KEY,
    USER,
    Side,
    explode_sides,
    run_per_side,
)

logger = logging.getLogger(__name__)


class EpochReport(NamedTuple):
    """Metrics for one epoch.

    Training errors are measured just before each update, and validation errors after the last one.
    """

    epoch: int
    lr: float
    train_rmse: float | None
    val_rmse: float | None


History = Sequence[EpochReport]


@dataclass(frozen=True)
class TrainingSet:
    """Validated ratings, their users and games (each with ``n_train``), and dataset sizes."""

    ratings: DataFrame
    members: Checkpoint
    sizes: DatasetSizes
    n_val: int
    mean_rating: float

    @classmethod
    def of(cls, ratings: DataFrame) -> "TrainingSet":
        """Validate and summarize ratings in one pass. The mean includes validation rows."""
        ratings = ratings.select(
            *(col(i).cast("bigint") for i in INDEX_COLUMNS), "dataset", "rating"
        )
        aggregations = {
            "n_ratings": count("*"),
            "n_train": count_if(is_train()),
            "n_val": count_if(is_val()),
            "n_finite": count_if(is_finite(col("rating"))),
            "total": exact_sum(when(USER.matches(), col("rating"))),
        }
        entities = checkpoint_with_metrics(
            explode_sides(ratings, "dataset", "rating")
            .groupBy(ENTITY_KEY)
            .agg(*(expr.alias(name) for name, expr in aggregations.items())),
            **{name: F.sum(when(USER.matches(), col(name))) for name in aggregations},
            n_users=count_if(USER.matches()),
        )
        n_ratings, n_train, n_val, n_finite, rating_sum = (
            entities.measures[name] or 0 for name in aggregations
        )
        if n_invalid_labels := n_ratings - n_train - n_val:
            raise ValueError(
                f"{n_invalid_labels} ratings have a dataset label other than train or val"
            )
        if n_finite < n_ratings:
            raise ValueError(
                f"{n_ratings - n_finite} ratings are missing or not finite"
            )
        n_users = entities.measures["n_users"]
        sizes = DatasetSizes(n_train, n_users, entities.n_rows - n_users)
        return cls(
            ratings, entities, sizes, n_val, float(rating_sum / max(n_ratings, 1))
        )

    @classmethod
    def covered_by(cls, model: FactorModel, ratings: DataFrame) -> "TrainingSet":
        """Return the training and validation ratings whose user and game are both in the model.

        Only distinct indices are joined to the model. Regardless of model size, the ratings are not
        shuffled as long as the indices missing from the model fit within the broadcast limit.
        """
        ratings = ratings.where(is_train() | is_val()).dropna(subset=INDEX_COLUMNS)

        def find_missing_indices(side: Side) -> DataFrame:
            rated_indices = ratings.select(side.index).distinct()
            return broadcast_if_small(
                rated_indices.join(model.table(side), side.index, "left_anti")
            )

        covered = ratings.select(*INDEX_COLUMNS, "dataset", "rating")
        for side, missing_indices in run_per_side(
            ratings.sparkSession, find_missing_indices
        ).items():
            covered = covered.join(missing_indices, side.index, "left_anti")
        return cls.of(checkpoint(covered))


def get_best_epoch(history: History, settings: Training) -> int:
    """Return the first post-warm-up epoch with the lowest validation loss.

    Falls back to the last epoch if no epoch after the warm-up has a validation loss.
    """
    warmup = settings.warmup_share * settings.epochs
    eligible = [
        entry
        for entry in history
        if entry.epoch > warmup and entry.val_rmse is not None
    ]
    return min(eligible, key=lambda entry: entry.val_rmse, default=history[-1]).epoch


def get_selected_epoch(history: History, settings: Training) -> int:
    """Return the epoch to use for the final model: the best or the last, per ``settings.keep``."""
    return (
        get_best_epoch(history, settings)
        if settings.keep == "best"
        else history[-1].epoch
    )


def is_finished(history: History, settings: Training) -> bool:
    """Return whether all epochs have run or the early stopping ``patience`` is exhausted."""
    if not history:
        return False
    epochs_since_best = history[-1].epoch - get_best_epoch(history, settings)
    should_stop_early = (
        settings.early_stopping and epochs_since_best >= settings.patience
    )
    return should_stop_early or len(history) >= settings.epochs


def train_epochs(
    data: TrainingSet,
    model: FactorModel,
    settings: Training,
    history: History = (),
    last_epoch: int | None = None,
) -> Iterator[tuple[FactorModel, History]]:
    """Resume from a model and its history, yielding both after each epoch up to ``last_epoch``."""
    end_epoch = (
        settings.epochs if last_epoch is None else min(settings.epochs, last_epoch + 1)
    )
    epochs = range(len(history), end_epoch)
    if not epochs or is_finished(history, settings):
        return
    model_constants = (model.mean_rating, model.latent_factors)
    targets = array(col("rating") - model.mean_rating).alias("targets")
    train_rows = data.ratings.where(is_train()).select(*INDEX_COLUMNS, targets)
    val_rows = (
        data.ratings.where(is_val()).select(*INDEX_COLUMNS, targets)
        if data.n_val
        else None
    )
    initial_params = model.parameters().withColumn("trial", lit(0))
    trial = replace(settings, latent_factors=model.latent_factors)
    states = run_sgd(train_rows, initial_params, [trial], epochs, data.sizes, val_rows)
    with closing(prefetch(train_rows.sparkSession, states)) as prefetched_states:
        for epoch, state in zip(epochs, prefetched_states):
            loss, n_train = state.loss, data.sizes.ratings
            if not math.isfinite(loss):
                raise ArithmeticError(
                    f"epoch {epoch} diverged; lower start_lr or init_std"
                )
            train_rmse = math.sqrt(loss / n_train) if n_train else None
            model = FactorModel.of(
                state.parameters.drop("trial"), *model_constants, state.is_small
            )
            val_rmse = state.held_out_rmse
            if val_rmse is None and data.n_val:
                val_rmse = rmse(model, data.ratings.where(is_val()))
            report = EpochReport(
                epoch, settings.learning_rate(epoch), train_rmse, val_rmse
            )
            logger.info("%s", report)
            history = [*history, report]
            yield model, history
            if is_finished(history, settings):
                return


def fit(
    data: TrainingSet,
    settings: Training = Training(),
    mean_rating: float | None = None,
    known: DataFrame | None = None,
) -> tuple[FactorModel, History]:
    """Train a model on ratings centered on ``mean_rating``, which defaults to the global mean.

    Users and games are warm-started from their ``known`` parameters where available, and randomly
    initialized otherwise.
    """
    if not data.sizes.ratings:
        raise ValueError("there are no train ratings to learn from")
    selected_model = initial_model = FactorModel.of(
        initialize_parameters(data.members.rows, settings, known),
        data.mean_rating if mean_rating is None else mean_rating,
        settings.latent_factors,
    )
    for model, history in train_epochs(data, initial_model, settings):
        if get_selected_epoch(history, settings) == history[-1].epoch:
            selected_model = model
    return selected_model, history
