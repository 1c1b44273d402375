"""Jobs that use the serving model to score requests by user ID and game title."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators.scoring import rank_backlog, rank_visits
from playfactor.settings import DEFAULTS, Settings
from playfactor.sides import NAME_COLUMNS
from playfactor.sources.workspace import Workspace


def score_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the rating of every requested pair, or -1 if the user or game is unknown.

    Writes ``scores``, one row per request.
    """
    workspace = Workspace(spark, data_dir, settings)
    return workspace.write(
        "scores", workspace.scorer(verify=True).score(_read_requests(workspace))
    )


def score_with_fallback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every request, clipping predictions to the rating scale.

    Falls back to the global mean plus any known bias if the user or game is unknown.
    """
    workspace = Workspace(spark, data_dir, settings)
    scores = workspace.scorer().score_with_fallback(
        _read_requests(workspace), settings.preparation.max_rating
    )
    return scores.drop(*NAME_COLUMNS)


def rank_requested_games(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the games requested in each visit by predicted rating, highest first."""
    workspace = Workspace(spark, data_dir, settings)
    return rank_visits(workspace.read("score_requests"), workspace.scorer())


def rank_unplayed_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each user's purchased but unplayed games to suggest what to play next."""
    workspace = Workspace(spark, data_dir, settings)
    return rank_backlog(workspace.read("behavior_log"), workspace.scorer())


def _read_requests(workspace: Workspace) -> DataFrame:
    return (
        workspace.read("score_requests").select("request_id", *NAME_COLUMNS).distinct()
    )
