"""Jobs that compute recommendations, game audiences, nearest neighbors and user segments."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators.cooccurrence import most_co_played
from playfactor.operators.ratings import filter_active_users, played_pairs
from playfactor.operators.recommendations import (
    explain,
    popular_for_light_users,
    top_games,
    top_users,
)
from playfactor.operators.segments import segment_users
from playfactor.operators.similarity import (
    find_approximate_neighbors,
    find_nearest_neighbors,
)
from playfactor.settings import DEFAULTS, Settings
from playfactor.sides import GAME, USER
from playfactor.sources.workspace import Workspace


def recommend_top_games(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's top-k unrated games by predicted rating. Writes ``recommendations``."""
    workspace = Workspace(spark, data_dir, settings)
    recommendations = top_games(
        workspace.model(), workspace.read("stored_ratings"), settings.lists.length
    )
    return workspace.write("recommendations", recommendations)


def approx_top_games(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's approximate top-k games.

    Prunes games that could rank only if their factors were very closely aligned with the user's.
    """
    workspace = Workspace(spark, data_dir, settings)
    list_settings = settings.lists
    return top_games(
        workspace.model(),
        workspace.read("stored_ratings"),
        list_settings.length,
        list_settings.alignment,
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain each recommendation with the most similar played game ("because you played ...")."""
    workspace = Workspace(spark, data_dir, settings)
    model = workspace.model()
    ratings = workspace.read("stored_ratings")
    return explain(top_games(model, ratings, settings.lists.length), model, ratings)


def top_users_per_game(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each game's top-k users by predicted rating, excluding users who already rated it."""
    workspace = Workspace(spark, data_dir, settings)
    return top_users(
        workspace.model(), workspace.read("stored_ratings"), settings.lists.audience
    )


def popular_games_for_light_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend the most popular games to users who played too few games to be in the model."""
    log = Workspace(spark, data_dir, settings).read("behavior_log")
    return popular_for_light_users(
        log, settings.preparation.min_games, settings.lists.length
    )


def similar_games(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each game's nearest neighbors by cosine similarity of their factors."""
    games = Workspace(spark, data_dir, settings).parameters(GAME)
    return find_nearest_neighbors(games, GAME, settings.lists.length)


def co_played_games(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each game's nearest neighbors by Jaccard similarity of players. Needs no model."""
    log = Workspace(spark, data_dir, settings).read("behavior_log")
    pairs, _ = filter_active_users(played_pairs(log), settings.preparation)
    return most_co_played(
        pairs, settings.lists.length, settings.lists.min_common_players
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's approximate nearest neighbors, avoiding an all-pairs comparison."""
    users = Workspace(spark, data_dir, settings).parameters(USER)
    return find_approximate_neighbors(users, USER, settings.lists.length)


def cluster_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster users by their factors. Writes each cluster's size and centroid to ``segments``."""
    workspace = Workspace(spark, data_dir, settings)
    assignments, segments = segment_users(workspace.parameters(USER), settings.segments)
    workspace.report("segments", segments)
    return assignments
