"""SCD Type 2 rating history with validity date ranges, updated incrementally by day."""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from playfactor.functions.times import utc_date
from playfactor.operators.ratings import is_active, is_play, rating
from playfactor.runtime import Groups, checkpoint, broadcast_if_small, union_all
from playfactor.settings import Preparation, section_to_json
from playfactor.sides import NAME_COLUMNS
from playfactor.sources import files
from playfactor.sources.versions import VersionedTable

# The latest row per user-game pair also holds its total hours. Its rating is null until the user
# reaches the minimum number of games.
_HISTORY_SCHEMA = (
    "user_id string, game string, number int, valid_from date, valid_to date, rating double, "
    "hours double"
)
# Days are Python date ordinals. Sentinels sort stored rows first, then the log, then real dates.
_STORED = -1
_LOG = 0
_UNIX_EPOCH = date(1970, 1, 1).toordinal()
# Relative changes within this tolerance are floating-point error and do not create a version.
_RATING_TOLERANCE = 1e-10
# Columns that are only populated for stored rows.
_VERSION_COLUMNS = ("number", "valid_from", "rating")
# The shard goes last because sorting is faster with a high-cardinality leading key.
_USER_IN_SHARD = ["user_id", "shard"]
_PAIR_IN_SHARD = [*NAME_COLUMNS, "shard"]
# Number of sorts a task buffers at once. Rows per task are the block limit divided by this.
_SORTS = 4


class RatingHistory:
    """A history table versioned by the last ingested day. Loads any number of days in one pass."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Preparation = Preparation(),
        inputs: Mapping[str, str | None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.table = VersionedTable(
            spark, folder, _HISTORY_SCHEMA, [*NAME_COLUMNS, "number"]
        )
        self.table.changes.claim(
            {"settings": section_to_json(settings), **(inputs or {})}
        )

    def is_empty(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self.table.has(0)

    def versions(self) -> DataFrame:
        """Return all versions. ``valid_from`` is null if from the log, ``valid_to`` if current."""
        rated_df = self.table.read().dropna(subset="rating")
        return rated_df.withColumnRenamed("number", "version").drop("hours")

    def ratings_on(self, day: date) -> DataFrame:
        """Return a point-in-time snapshot of the ratings as of the end of a UTC day."""
        has_started = isnull("valid_from") | (col("valid_from") <= day)
        not_expired = isnull("valid_to") | (col("valid_to") > day)
        return (
            self.versions()
            .where(has_started & not_expired)
            .select(*NAME_COLUMNS, "rating")
        )

    def add_days(self, feed_df: DataFrame, log_df: DataFrame | None = None) -> None:
        """Ingest feed days (by UTC arrival date) after the last one loaded.

        ``log_df``, if given, seeds the initial load. Days must be complete: replaying a day is a
        no-op, but raises a ValueError if its play count has increased.
        """
        last_day = self.table.next_version() - 1
        arrival_day = (unix_date(utc_date(col("received_at"))) + _UNIX_EPOCH).alias(
            "day"
        )
        plays_df = checkpoint(
            feed_df.where(is_play())
            .distinct()
            .select(*NAME_COLUMNS, "hours", arrival_day)
        )
        feed_counts = dict(plays_df.groupBy("day").count().collect())
        ingested_counts = dict(
            json.loads(files.read_text_file(self.spark, self._note(last_day)) or "[]")
        )
        if late_data_days := [
            day
            for day, n in feed_counts.items()
            if day <= last_day and n > ingested_counts.get(day, 0)
        ]:
            raise ValueError(
                f"{date.fromordinal(min(late_data_days))} has gained plays since it was added"
            )
        version = max(feed_counts, default=_LOG)
        if self.table.has(version):
            return
        plays_df = plays_df.where(col("day") > last_day)
        if log_df is not None and self.is_empty():
            plays_df = plays_df.union(
                log_df.where(is_play()).select(*NAME_COLUMNS, "hours", lit(_LOG))
            )
        current_df = self.table.read(among=plays_df.select("user_id")).where(
            "valid_to IS NULL"
        )
        stored_df = current_df.drop("valid_to").withColumn("day", lit(_STORED))
        records_df = union_all(
            [plays_df, stored_df if self.is_empty() else checkpoint(stored_df)]
        )
        files.write_text_file(
            self.spark,
            self._note(version),
            json.dumps([*(feed_counts | ingested_counts).items()]),
        )
        self.table.write(self._extended(records_df), version, is_spread=True)

    def _extended(self, records_df: DataFrame) -> DataFrame:
        """Build the history rows to upsert from stored versions and new plays.

        Non-skewed users are aggregated, rated, versioned and written with a single shuffle. Users
        that exceed the group row limit have their ratings computed across the cluster instead.
        """
        user_groups = Groups.of(records_df, "user_id", summed_by=[*NAME_COLUMNS, "day"])
        if user_groups.sum_first:
            records_df = checkpoint(_daily_hours(records_df, NAME_COLUMNS))
            user_groups = Groups.of(records_df, "user_id")
        sharded_df = self.table.spread(
            user_groups.ordinary_rows(records_df), _SORTS * user_groups.n_rows
        )
        version_dfs = [
            _build_versions(
                _daily_ratings_in_shards(sharded_df, self.settings), _PAIR_IN_SHARD
            )
        ]
        if user_groups.n_hot:
            version_dfs.append(
                _build_versions(
                    _daily_ratings(user_groups.hot_rows(records_df), self.settings),
                    NAME_COLUMNS,
                )
            )
        return union_all(version_dfs)

    def _note(self, version: int) -> str:
        return f"{self.folder}/plays_per_day/{version}.json"


def _daily_hours(records_df: DataFrame, key_cols: list[str]) -> DataFrame:
    version_aggs = (F.max(c).alias(c) for c in _VERSION_COLUMNS)
    return records_df.groupBy(*key_cols, "day").agg(
        F.sum("hours").alias("hours"), *version_aggs
    )


def _steps(records_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Compute cumulative ``hours`` per user-game pair, for its stored row and each day played."""
    pair_window = Window.partitionBy(key_cols).orderBy("day")
    window_cols = {
        "hours": F.sum("hours").over(pair_window),
        "is_first": row_number().over(pair_window) == 1,
    }
    return _daily_hours(records_df, key_cols).withColumns(window_cols)


def _daily_ratings(records_df: DataFrame, settings: Preparation) -> DataFrame:
    """Compute each pair's ``hours`` and rating (``now``) as stored and on each day they may change.

    These are the days the pair has plays and the days its user becomes active or reaches a new
    maximum in hours. Window partitions hold at most one row per day, however many games a user has.
    """
    pair_window, user_window = (
        Window.partitionBy(keys).orderBy("day") for keys in (NAME_COLUMNS, ["user_id"])
    )
    cumulative_df = checkpoint(_steps(records_df, NAME_COLUMNS))
    scales_df = broadcast_if_small(
        cumulative_df.groupBy("user_id", "day")
        .agg(F.max("hours").alias("most"), count_if("is_first").alias("n_new"))
        .withColumn("top_hours", F.max("most").over(user_window))
        .withColumn("n_games", F.sum("n_new").over(user_window))
        .where(is_active(settings))
        .groupBy("user_id", "top_hours")
        .agg(F.min("day").alias("day"))
    )
    pair_scales_df = (
        cumulative_df.where("is_first").select(NAME_COLUMNS).join(scales_df, "user_id")
    )
    forward_fill_cols = ("hours", "top_hours")
    daily_df = (
        union_all([cumulative_df, pair_scales_df])
        .repartition(*NAME_COLUMNS)
        .groupBy(*NAME_COLUMNS, "day")
    )
    daily_df = daily_df.agg(
        *(F.max(c).alias(c) for c in (*forward_fill_cols, *_VERSION_COLUMNS))
    )
    daily_df = daily_df.withColumns(
        {c: F.max(c).over(pair_window) for c in forward_fill_cols}
    )
    return daily_df.withColumn("now", rating(settings))


def _daily_ratings_in_shards(records_df: DataFrame, settings: Preparation) -> DataFrame:
    """Compute :func:`_daily_ratings` without a shuffle for users whose records are co-located.

    A day with both a play and a rescale for a pair yields two rows with the same rating.
    """
    user_partition = Window.partitionBy(_USER_IN_SHARD)
    day = col("day")
    top_hours = col("top_hours")
    user_window = user_partition.orderBy(day)
    pair_window = Window.partitionBy(_PAIR_IN_SHARD).orderBy(day)
    activity_aggs = {"n_games": count_if("is_first"), "top_hours": F.max("hours")}
    scale = struct(day, top_hours)
    cumulative_df = (
        _steps(records_df, _PAIR_IN_SHARD)
        .withColumns(
            {
                name: agg_expr.over(user_window)
                for name, agg_expr in activity_aggs.items()
            }
        )
        .withColumn("top_hours", when(is_active(settings), top_hours))
        .withColumn("rescales", ~top_hours.eqNullSafe(lag(top_hours).over(user_window)))
        .withColumn(
            "scales", collect_list(when(col("rescales"), scale)).over(user_partition)
        )
    )
    # Replicate each pair's first row for every later day on which its user's ratings are rescaled.
    later_scales = F.filter("scales", lambda x: x["day"] > day)
    scales = when(col("is_first"), array_append(later_scales, scale)).otherwise(
        array(scale)
    )
    return (
        cumulative_df.select(
            *_PAIR_IN_SHARD, "hours", *_VERSION_COLUMNS, inline(scales)
        )
        .withColumns({c: when(day == _STORED, col(c)) for c in _VERSION_COLUMNS})
        .withColumn("hours", F.max("hours").over(pair_window))
        .withColumn("now", rating(settings))
    )


def _build_versions(daily_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the stored and new versions of each pair, or one placeholder row if it is unrated."""
    pair_partition = Window.partitionBy(key_cols)
    day = col("day")
    current_rating = col("now")
    pair_window = pair_partition.orderBy(day)
    prev_rating = lag(current_rating).over(pair_window)
    has_changed = coalesce(
        F.abs(current_rating - prev_rating) > _RATING_TOLERANCE * prev_rating,
        isnotnull(current_rating),
    )
    flagged_df = daily_df.withColumns(
        {
            "starts": has_changed & (day > _STORED),
            "waits": isnull(current_rating) & isnull(lead(day).over(pair_window)),
            "hours": F.max("hours").over(pair_partition),
        }
    )
    stored_version = coalesce(
        F.max(when(isnotnull("rating"), col("number"))).over(pair_partition), lit(0)
    )
    effective_date = when(day > _LOG, date_from_unix_date(day - _UNIX_EPOCH))
    return (
        flagged_df.where("starts OR waits OR rating IS NOT NULL")
        .withColumn(
            "number",
            greatest(stored_version + count_if("starts").over(pair_window), lit(1)),
        )
        .withColumn("valid_from", coalesce("valid_from", effective_date))
        .withColumn("valid_to", lead("valid_from").over(pair_window))
        .withColumn("rating", coalesce("rating", current_rating))
    )
