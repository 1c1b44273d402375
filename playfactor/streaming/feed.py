"""Tables updated from the live activity feed. Each function returns its table when the stream ends."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, unix_micros

from playfactor.functions.times import utc_date, utc_day_start
from playfactor.operators.audits import invalid_play_reason
from playfactor.operators.ranking import top_per_group
from playfactor.operators.ratings import is_play, played_pairs
from playfactor.runtime import checkpoint, broadcast_if_small, run_concurrently
from playfactor.settings import Preparation, Streaming
from playfactor.sides import NAME_COLUMNS
from playfactor.sources import schemas
from playfactor.sources.ledger import RatingLedger
from playfactor.sources.versions import VersionedTable
from playfactor.streaming.batches import run_batches, run_deduplicated_batches

# Deduplication key, shared by all deliveries of the same event.
EVENT_KEY = ["event_id", "received_at"]

_PLAYS_SCHEMA = (
    f"event_id bigint, {schemas.BEHAVIOR}, event_time timestamp, received_day date"
)
_PLAYER_COUNTS_SCHEMA = "play_day date, game string, n_players bigint"
_CHARTS_SCHEMA = "play_day date, place int, game string, n_players bigint"
_FIRST_PLAYS_SCHEMA = "user_id string, game string, in_log boolean, first_at timestamp"
_ACTIVATIONS_SCHEMA = (
    "user_id string, n_log_games bigint, n_games bigint, qualified_at timestamp"
)

# Plays that arrive later than this no longer reflect what is trending.
_STALE_AFTER = timedelta(hours=24)


def ingest_plays(
    feed: DataFrame, folder: str, settings: Streaming = Streaming()
) -> DataFrame:
    """Append deduplicated plays to ``plays``, and all other events to ``quarantine`` with a reason.

    The plays keep the log's columns, so ``plays/changes/*`` can be prepared as a behavior log.
    """
    spark = feed.sparkSession
    plays = VersionedTable(spark, f"{folder}/plays", _PLAYS_SCHEMA)
    quarantine = VersionedTable(
        spark,
        f"{folder}/quarantine",
        f"{schemas.INPUTS['behavior_feed']}, reason string",
    )

    def write_batch(events: DataFrame, version: int) -> None:
        received_day = utc_date(col("received_at"))
        events = events.withColumns(
            {"reason": invalid_play_reason(), "received_day": received_day}
        )
        run_concurrently(
            spark,
            lambda: plays.write(events.where("reason IS NULL"), version),
            lambda: quarantine.write(events.where("reason IS NOT NULL"), version),
        )

    run_deduplicated_batches(feed, EVENT_KEY, write_batch, folder, settings)
    return plays.read().drop("behavior")


def maintain_ratings(
    feed: DataFrame,
    folder: str,
    preparation: Preparation,
    settings: Streaming = Streaming(),
) -> DataFrame:
    """Add each batch's hours to the rating ledger and recompute the affected users' ratings."""
    ledger = RatingLedger(feed.sparkSession, f"{folder}/ratings", preparation)
    run_deduplicated_batches(
        feed.where(is_play()), EVENT_KEY, ledger.add_plays, folder, settings
    )
    return ledger.ratings()


def maintain_daily_charts(
    feed: DataFrame, folder: str, limit: int, settings: Streaming = Streaming()
) -> DataFrame:
    """Maintain each day's top ``limit`` games by distinct player count.

    Counts only increase, so only the previous chart and the changed counts need to be ranked.
    """
    spark = feed.sparkSession
    play_day = utc_date(col("day")).alias("play_day")
    player_counts = VersionedTable(
        spark, f"{folder}/players", _PLAYER_COUNTS_SCHEMA, ["play_day", "game"]
    )
    charts = VersionedTable(
        spark, f"{folder}/charts", _CHARTS_SCHEMA, ["play_day", "place"], buckets=1
    )
    delay = unix_micros("received_at") - unix_micros("event_time")
    max_delay = _STALE_AFTER // timedelta(microseconds=1)
    daily_plays = feed.where(is_play() & (delay <= max_delay)).select(
        *NAME_COLUMNS,
        utc_day_start(col("event_time")).alias("day"),
        (delay < -max_delay).alias("ahead"),
    )

    def update_charts(new_plays: DataFrame, version: int) -> None:
        increments = new_plays.groupBy(play_day, "game").agg(
            count("*").alias("n_players")
        )
        combined = increments.unionByName(
            player_counts.read(among=increments.drop("n_players"))
        )
        totals = combined.groupBy("play_day", "game").agg(
            F.sum("n_players").alias("n_players")
        )
        player_counts.write(totals, version)
        changed = player_counts.written_by(version)
        candidates = (
            changed.unionByName(
                charts.read(among=changed.select("play_day")).drop("place")
            )
            .groupBy("play_day", "game")
            .agg(F.max("n_players").alias("n_players"))
        )
        order = [desc("n_players"), "game"]
        charts.write(top_per_group(candidates, ["play_day"], order, limit), version)

    run_deduplicated_batches(
        daily_plays,
        [*NAME_COLUMNS, "day"],
        update_charts,
        folder,
        settings,
        col("ahead"),
    )
    return charts.read()


def detect_activations(
    feed: DataFrame,
    log: DataFrame,
    folder: str,
    min_games: int,
    settings: Streaming = Streaming(),
    inputs: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Track users below ``min_games`` played games in the log who reach that count via the feed.

    The earliest play per user-game pair is kept in a table seeded from the log. Taking a minimum is
    idempotent, so no deduplication state is needed, and a late play can move a timestamp earlier.
    Resuming with a different ``min_games`` or different ``inputs`` fingerprints raises an error.
    """
    spark = feed.sparkSession
    first_plays = VersionedTable(
        spark, f"{folder}/first_plays", _FIRST_PLAYS_SCHEMA, NAME_COLUMNS
    )
    first_plays.changes.claim({"min_games": str(min_games), **(inputs or {})})
    activations = VersionedTable(
        spark, f"{folder}/qualified", _ACTIVATIONS_SCHEMA, ["user_id"]
    )
    # Keep at most min_games games per user, enough to show that they qualify from the log alone.
    log_pairs = top_per_group(played_pairs(log), ["user_id"], ["game"], min_games)
    first_plays.write(
        log_pairs.selectExpr(*NAME_COLUMNS, "true AS in_log", "NULL AS first_at"), 0
    )

    def update_activations(plays: DataFrame, batch_id: int) -> None:
        existing = first_plays.read(among=plays.select("user_id")).selectExpr(
            "*", "first_at AS was"
        )
        pairs = checkpoint(
            existing.unionByName(plays, allowMissingColumns=True)
            .groupBy(NAME_COLUMNS)
            .agg(
                F.max("in_log").alias("in_log"),
                *(F.min(c).alias(c) for c in ("first_at", "was")),
            )
        )
        candidate_users = broadcast_if_small(
            pairs.groupBy("user_id")
            .agg(count_if("in_log").alias("n_log_games"), count("*").alias("n_games"))
            .where(col("n_log_games") < min_games)
        )
        feed_pairs = pairs.where("NOT in_log")
        changed_pairs = feed_pairs.where("NOT first_at <=> was").join(
            candidate_users, "user_id", "left_semi"
        )
        qualifying_plays = (
            top_per_group(feed_pairs, ["user_id"], ["first_at"], min_games)
            .join(candidate_users, "user_id")
            .where(col("n_log_games") + col("place") == min_games)
            .withColumnRenamed("first_at", "qualified_at")
        )
        run_concurrently(
            spark,
            lambda: first_plays.write(changed_pairs, batch_id + 1),
            lambda: activations.write(qualifying_plays, batch_id),
        )

    timestamped_plays = feed.where(is_play() & col("event_time").isNotNull())
    plays = timestamped_plays.selectExpr(
        *NAME_COLUMNS, "false AS in_log", "event_time AS first_at"
    )
    run_batches(plays, update_activations, folder, settings)
    return activations.read()
