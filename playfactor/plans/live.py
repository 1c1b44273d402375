"""Streaming jobs. Each resumes where it stopped when rerun with the same output directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators.scoring import KnownNames
from playfactor.settings import DEFAULTS, Settings
from playfactor.sources.models import load_model, save_model
from playfactor.sources.workspace import Workspace
from playfactor.streaming import feed, requests
from playfactor.streaming.online import OnlineModel


def stream_ingest_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest each valid play event exactly once and quarantine the rest. Writes ``landed``."""
    workspace = Workspace(spark, data_dir, settings)
    return feed.ingest_plays(
        workspace.stream("behavior_feed"), workspace.path("landed"), settings.streaming
    )


def stream_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each user's ratings as play events arrive. Writes ``live_ratings``."""
    workspace = Workspace(spark, data_dir, settings)
    events = workspace.stream("behavior_feed")
    output_dir = workspace.path("live_ratings")
    return feed.maintain_ratings(
        events, output_dir, settings.preparation, settings.streaming
    )


def stream_trending_games(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each day's most played games as a cold-start fallback. Writes ``trending``."""
    workspace = Workspace(spark, data_dir, settings)
    events = workspace.stream("behavior_feed")
    output_dir = workspace.path("trending")
    return feed.maintain_daily_charts(
        events, output_dir, settings.lists.length, settings.streaming
    )


def stream_user_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect when a user has played enough games to qualify for training. Writes ``activations``."""
    workspace = Workspace(spark, data_dir, settings)
    return feed.detect_activations(
        workspace.stream("behavior_feed"),
        workspace.read("behavior_log"),
        workspace.path("activations"),
        settings.preparation.min_games,
        settings.streaming,
        workspace.stamps("behavior_log"),
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each request once as it arrives. Writes ``live_scores``."""
    workspace = Workspace(spark, data_dir, settings)
    request_stream = workspace.stream("score_requests")
    output_dir = workspace.path("live_scores")
    return requests.serve_predictions(
        request_stream, workspace.scorer(), output_dir, settings.streaming
    )


def stream_request_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count hourly requests for unknown users or games as a retraining signal. Writes ``coverage``."""
    workspace = Workspace(spark, data_dir, settings)
    known_names = KnownNames.indices(
        workspace.read("stored_ratings"), workspace.parameters
    )
    request_stream = workspace.stream("score_requests")
    output_dir = workspace.path("coverage")
    return requests.monitor_coverage(
        request_stream, known_names, output_dir, settings.streaming
    )


def stream_online_training(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally train the serving model on incoming play events, adding new users and games.

    Writes a version per micro-batch to ``online``, a model directory from which scoring loads the
    latest version while the stream runs. When it ends, writes an unversioned copy of the final
    model to ``model``. Returns all parameters with their name and the version that last updated them.
    """
    workspace = Workspace(spark, data_dir, settings)
    initial_model = workspace.model()
    ratings = workspace.read("stored_ratings")
    training_settings = replace(
        settings.online, latent_factors=initial_model.latent_factors
    )
    output_dir = workspace.path("online")
    input_fingerprints = workspace.stamps("model", "stored_ratings", "behavior_log")
    online_model = OnlineModel(
        output_dir,
        initial_model,
        ratings,
        settings.preparation,
        training_settings,
        input_fingerprints,
    )
    online_model.follow(
        workspace.stream("behavior_feed"),
        workspace.read("behavior_log"),
        settings.streaming,
    )
    save_model(load_model(spark, output_dir, verify=False), workspace.path("model"))
    return online_model.rows()
