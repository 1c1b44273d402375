"""Jobs that fit models by alternating least squares."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators.alternating import (
    fit_biases,
    fit_implicit,
    fit_ratings,
    fit_with_history,
)
from playfactor.operators.recommendations import top_games
from playfactor.operators.splits import is_train, is_val
from playfactor.settings import DEFAULTS, Settings
from playfactor.sides import INDEX_COLUMNS
from playfactor.sources.models import save_model
from playfactor.sources.workspace import Workspace


def fit_bias_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a bias-only model as a cheap baseline and a warm start for training."""
    ratings = Workspace(spark, data_dir, settings).read("stored_ratings")
    return fit_biases(
        ratings, settings.least_squares.bias_sweeps, settings.training.bias_reg
    )


def fit_converged_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the factor model to convergence, which predicts better than a few epochs of SGD.

    Writes ``model`` and returns its predictions for the held-out validation ratings.
    """
    workspace = Workspace(spark, data_dir, settings)
    ratings = workspace.read("stored_ratings")
    model = fit_ratings(ratings, settings.least_squares)
    save_model(model, workspace.path("model"))
    return model.predict(ratings.where(is_val())).select(
        *INDEX_COLUMNS, "rating", "prediction"
    )


def train_with_play_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a model that learns from which games a user played as well as from playtime.

    Writes and returns the full ``parameters``, and writes a ``model`` that scoring can load.
    """
    workspace = Workspace(spark, data_dir, settings)
    parameters, model = fit_with_history(
        workspace.read("stored_ratings"), settings.least_squares
    )
    save_model(model, workspace.path("model"))
    return workspace.write("parameters", parameters)


def train_implicit_ranker(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an implicit-feedback model and return each user's top-ranked unplayed games.

    Writes the factors to ``ranker`` as a model whose mean and biases are 0.
    """
    workspace = Workspace(spark, data_dir, settings)
    interactions = (
        workspace.read("stored_ratings").where(is_train()).select(INDEX_COLUMNS)
    )
    ranker = fit_implicit(interactions, settings.implicit)
    save_model(ranker, workspace.path("ranker"), "ranker")
    return top_games(ranker, interactions, settings.lists.length).withColumnRenamed(
        "prediction", "score"
    )
