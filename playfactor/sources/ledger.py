"""A ratings table that is updated incrementally from new plays without rereading the log."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from playfactor.operators.ratings import (
    is_active,
    is_play,
    pair_hours,
    rating,
    user_activity,
)
from playfactor.runtime import (
    Groups,
    checkpoint,
    broadcast_if_small,
    checkpoint_with_metrics,
    union_all,
)
from playfactor.settings import Preparation, section_to_json
from playfactor.sides import NAME_COLUMNS
from playfactor.sources import files
from playfactor.sources.versions import VersionedTable

_PAIRS_SCHEMA = "user_id string, game string, hours double, rating double"
_EVENTS_SCHEMA = "event_id bigint, received_at timestamp"

# Adds a rating column to a DataFrame of total hours per user-game pair.
_RatingFn = Callable[[DataFrame], DataFrame]


class RatingLedger:
    """Total hours for every user-game pair, with ratings for users who have enough games.

    Other users' hours are stored with a null rating, so they count once the user qualifies.
    Resuming with different settings or different ``inputs`` fingerprints raises an error.
    """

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
        self.pairs = VersionedTable(spark, folder, _PAIRS_SCHEMA, NAME_COLUMNS)
        self.counted = VersionedTable(spark, f"{folder}/counted", _EVENTS_SCHEMA)
        self.pairs.changes.claim(
            {"settings": section_to_json(settings), **(inputs or {})}
        )

    def is_empty(self) -> bool:
        """Return True if no version has been committed yet."""
        return not self.pairs.has(0)

    def ratings(self) -> DataFrame:
        """Return the current ratings."""
        return self.pairs.read().where(col("rating").isNotNull())

    def changed_by(self, version: int) -> DataFrame:
        """Return the ratings that a version inserted, rescaled or added hours to."""
        return self.pairs.written_by(version).where(col("rating").isNotNull())

    def add_plays(self, df: DataFrame, version: int) -> None:
        """Merge the plays in ``df`` as a new version. Only their users' ratings can change.

        Pairs of non-skewed users are summed, merged, rated and written with a single shuffle. Hot
        users, who have more rows than the group limit, are rated across the cluster instead.
        """
        if self.pairs.has(version):
            return
        plays = df.where(is_play())
        user_groups = Groups.of(plays, "user_id", summed_by=NAME_COLUMNS)
        if user_groups.sum_first:
            self._merge(checkpoint(pair_hours(plays)), user_groups, version)
        elif self.is_empty():
            self.pairs.write(
                self._by_user(plays, user_groups, _compute_new_ratings),
                version,
                is_spread=True,
            )
        else:
            self._merge(plays.select(*NAME_COLUMNS, "hours"), user_groups, version)

    def merge_events(self, events: DataFrame) -> None:
        """Merge play events from the feed, skipping any that an earlier call processed.

        Event IDs are staged first, under the version that the ratings then commit. The next call
        appends them to the compacted ``counted`` table, or overwrites them if that commit failed.
        """
        version = self.pairs.next_version()
        self._count_staged_events()
        plays = checkpoint_with_metrics(
            events.where(is_play()).distinct(),
            first=unix_micros(F.min("received_at")),
            last=unix_micros(F.max("received_at")),
        )
        if plays.n_rows and self.counted.has(0):
            # Duplicates share the original's timestamp, so files outside this range can be skipped.
            time_range = (
                timestamp_micros(lit(plays.measures[bound]))
                for bound in ("first", "last")
            )
            processed = self.counted.read().where(
                col("received_at").between(*time_range)
            )
            duplicates = checkpoint_with_metrics(
                processed.join(plays.for_join(), "event_id", "left_semi")
            )
            if duplicates.n_rows:
                plays = checkpoint_with_metrics(
                    plays.rows.join(duplicates.for_join(), "event_id", "left_anti")
                )
        if plays.n_rows:
            event_ids = plays.rows.select("event_id", "received_at")
            files.write_table(event_ids, self._staging(version))
            self.add_plays(plays.rows, version)

    def _merge(self, new_hours: DataFrame, user_groups: Groups, version: int) -> None:
        stored, should_rewrite = self.pairs.read_for_update(user_groups.keys)
        # Ratings can be recomputed from the stored hours, so drop them before the shuffle.
        entries = union_all([stored.drop("rating"), new_hours])
        rated = self._by_user(
            entries, Groups.of(entries, "user_id"), _recompute_ratings
        )
        is_changed = expr("added IS NOT NULL OR NOT rating <=> was")
        if should_rewrite:
            row_version = when(is_changed, version).otherwise(col("version"))
            self.pairs.rewrite(rated.withColumn("version", row_version), version)
        else:
            self.pairs.write(rated.where(is_changed), version, is_spread=True)

    def _by_user(
        self, df: DataFrame, user_groups: Groups, transform: Callable
    ) -> DataFrame:
        sharded = self.pairs.spread(user_groups.ordinary_rows(df), user_groups.n_rows)
        rated_dfs = [transform(sharded, ["shard", *NAME_COLUMNS], self._rate_ordinary)]
        if user_groups.n_hot:
            rated_dfs.append(
                transform(user_groups.hot_rows(df), NAME_COLUMNS, self._rate_hot)
            )
        return union_all(rated_dfs)

    def _rate_ordinary(self, totals: DataFrame) -> DataFrame:
        window = Window.partitionBy("shard", "user_id")
        activity = {
            "n_games": count("hours").over(window),
            "top_hours": F.max("hours").over(window),
        }
        rating_if_active = when(is_active(self.settings), rating(self.settings)).alias(
            "rating"
        )
        return totals.withColumns(activity).select(*totals.columns, rating_if_active)

    def _rate_hot(self, totals: DataFrame) -> DataFrame:
        totals = checkpoint(totals)
        played = totals.where("hours IS NOT NULL")
        active_users = broadcast_if_small(
            user_activity(played).where(is_active(self.settings))
        )
        return totals.join(active_users, "user_id", "left").select(
            *totals.columns, rating(self.settings)
        )

    def _staging(self, version: int) -> str:
        return f"{self.folder}/events/{version:08d}"

    def _count_staged_events(self) -> None:
        for version in range(self.counted.next_version(), self.pairs.next_version()):
            if files.exists(self.spark, staging_path := self._staging(version)):
                self.counted.write(
                    self.spark.read.schema(_EVENTS_SCHEMA).parquet(staging_path),
                    version,
                )


def _compute_new_ratings(
    plays: DataFrame, pair: list[str], rate: _RatingFn
) -> DataFrame:
    return rate(pair_hours(plays, keys=pair))


def _recompute_ratings(
    entries: DataFrame, pair: list[str], rate: _RatingFn
) -> DataFrame:
    """Compute each pair's previous rating (``was``) and its rating including the added hours."""
    previous = rate(_aggregate_pair_hours(entries, pair)).withColumnRenamed(
        "rating", "was"
    )
    return rate(
        previous.withColumn("hours", expr("coalesce(hours, 0) + coalesce(added, 0)"))
    )


def _aggregate_pair_hours(entries: DataFrame, pair: list[str]) -> DataFrame:
    """Return each pair's latest ``hours`` and ``version``, summing unversioned hours as ``added``."""
    return entries.groupBy(pair).agg(
        expr("max_by(hours, version) AS hours"),
        expr("max(version) AS version"),
        expr("sum(IF(version IS NULL, hours, NULL)) AS added"),
    )
