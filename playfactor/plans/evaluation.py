"""Jobs that evaluate the serving model and the baselines it should outperform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from playfactor.operators import evaluation, list_quality
from playfactor.operators.cooccurrence import predict_from_neighbors
from playfactor.operators.recommendations import top_games
from playfactor.settings import DEFAULTS, Settings
from playfactor.sides import INDEX_COLUMNS
from playfactor.sources.workspace import Workspace


def rating_residuals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the prediction and error for every stored rating; nulls where the model has no row."""
    workspace = Workspace(spark, data_dir, settings)
    residuals = workspace.model().residuals(workspace.read("stored_ratings"), "left")
    return residuals.select(*INDEX_COLUMNS, "dataset", "rating", "prediction", "error")


def evaluate_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the train and validation loss for the model and a global-mean baseline."""
    workspace = Workspace(spark, data_dir, settings)
    return evaluation.losses(workspace.model(), workspace.read("stored_ratings"))


def error_by_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down validation error by the number of training ratings per user and per game."""
    workspace = Workspace(spark, data_dir, settings)
    return evaluation.errors_by_activity(
        workspace.model(), workspace.read("stored_ratings")
    )


def prediction_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and actual ratings per bucket, and count out-of-range predictions."""
    workspace = Workspace(spark, data_dir, settings)
    ratings = workspace.read("stored_ratings")
    return evaluation.calibration(
        workspace.model(), ratings, settings.preparation.max_rating
    )


def baseline_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the validation errors of the mean baselines that a useful model must outperform."""
    return evaluation.evaluate_mean_baselines(
        Workspace(spark, data_dir, settings).read("stored_ratings")
    )


def neighbor_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict held-out ratings with item-based collaborative filtering, as a baseline."""
    return predict_from_neighbors(
        Workspace(spark, data_dir, settings).read("stored_ratings")
    )


def ranking_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and NDCG at k on each user's held-out games.

    Writes and returns ``user_metrics``, and writes their means to ``mean_metrics``.
    """
    workspace = Workspace(spark, data_dir, settings)
    k = settings.lists.length
    metrics = list_quality.holdout_metrics(
        workspace.model(), workspace.read("stored_ratings"), k
    )
    metrics = workspace.write("user_metrics", metrics)
    metric_names = (f"{metric}_at_{k}" for metric in ("precision", "recall", "ndcg"))
    means = (avg(name).alias(name) for name in metric_names)
    workspace.report("mean_metrics", metrics.agg(count("*").alias("n_users"), *means))
    return metrics


def holdout_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each held-out game against all games that the user has not rated."""
    workspace = Workspace(spark, data_dir, settings)
    return list_quality.holdout_positions(
        workspace.model(), workspace.read("stored_ratings")
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare how often each game is recommended with how often it is rated."""
    workspace = Workspace(spark, data_dir, settings)
    model = workspace.model()
    ratings = workspace.read("stored_ratings")
    return list_quality.exposure(
        top_games(model, ratings, settings.lists.length), model, ratings
    )


def backtest_on_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily hit rate of recommendations against games that users later started playing."""
    workspace = Workspace(spark, data_dir, settings)
    ratings = workspace.read("stored_ratings")
    feed = workspace.read("behavior_feed")
    return list_quality.backtest(
        workspace.model(), ratings, feed, settings.lists.length
    )
