"""Jobs that profile the behavior log to guide data preparation."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators import profiles
from playfactor.settings import DEFAULTS, Settings
from playfactor.sources.workspace import Workspace


def normalize_titles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each title's normalized form and the number of spellings that map to it."""
    return profiles.title_spellings(
        Workspace(spark, data_dir, settings).read("behavior_log")
    )


def min_games_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much training data remains at each ``min_games`` threshold from 1 to 20."""
    workspace = Workspace(spark, data_dir, settings)
    return profiles.threshold_sweep(
        workspace.read("behavior_log"), settings.preparation
    )


def game_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute engagement metrics per game: buyers, players, buyers who never played, and hours."""
    return profiles.engagement(
        Workspace(spark, data_dir, settings).read("behavior_log")
    )


def approx_hours_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate playtime quantiles per game to find outliers that compress a user's ratings."""
    return profiles.hours_quantiles(
        Workspace(spark, data_dir, settings).read("behavior_log")
    )


def approx_game_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct players per game using sketches that support incremental updates.

    Writes ``log_sketches``, then updates them with the feed and writes ``current_sketches``.
    """
    workspace = Workspace(spark, data_dir, settings)
    log_sketches = workspace.write(
        "log_sketches", profiles.player_sketches(workspace.read("behavior_log"))
    )
    current_sketches = profiles.update_player_sketches(
        log_sketches, workspace.read("behavior_feed")
    )
    return profiles.estimate_player_counts(
        workspace.write("current_sketches", current_sketches)
    )
