"""Profiling statistics for a behavior log, mostly per game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from playfactor.functions.text import clean_title
from playfactor.operators.ranking import rank_in_groups
from playfactor.operators.ratings import (
    is_play,
    owned_pairs,
    pair_hours,
    rating,
    user_activity,
)
from playfactor.runtime import checkpoint, broadcast_if_small, checkpoint_with_metrics
from playfactor.settings import Preparation

# 2^14 registers give a standard error of 0.8% using at most 16 KB per game.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def title_spellings(log: DataFrame) -> DataFrame:
    """Return each title's normalized form, row count and the number of titles sharing that form."""
    titles = checkpoint(
        log.where(col("game").isNotNull())
        .groupBy("game")
        .agg(clean_title(col("game")).alias("clean_title"), count("*").alias("n_rows"))
    )
    spelling_counts = broadcast_if_small(
        titles.groupBy("clean_title").agg(count("*").alias("n_spellings"))
    )
    return titles.join(spelling_counts, "clean_title").select(
        *titles.columns, "n_spellings"
    )


def threshold_sweep(
    log: DataFrame, settings: Preparation, max_threshold: int = 20
) -> DataFrame:
    """Summarize the data available for training at each ``min_games`` from 1 to ``max_threshold``.

    Users and games are counted once, at the highest threshold they pass; only those pre-aggregated
    counts are then summed for each threshold.
    """
    pairs = checkpoint(pair_hours(log))
    level = least("n_games", lit(max_threshold)).cast("int")
    users = checkpoint_with_metrics(user_activity(pairs).withColumn("level", level))
    game_level_stats = checkpoint(
        pairs.join(users.for_join(), "user_id")
        .groupBy("game", "level")
        .agg(count("*").alias("n_ratings"), F.sum(rating(settings)).alias("total"))
    )
    games = game_level_stats.groupBy("game").agg(F.max("level").alias("level"))
    counts = log.sparkSession.range(1, numPartitions=1).select(
        lit(max_threshold).alias("level")
    )
    for level_counts in (
        users.rows.groupBy("level").agg(count("*").alias("n_users")),
        games.groupBy("level").agg(count("*").alias("n_items")),
        game_level_stats.groupBy("level").agg(
            *(F.sum(name).alias(name) for name in ("n_ratings", "total"))
        ),
    ):
        counts = counts.unionByName(level_counts, allowMissingColumns=True)
    count_cols = ("n_users", "n_items", "n_ratings")
    return (
        counts.withColumn("min_games", explode(sequence(lit(1), "level")))
        .groupBy("min_games")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
            expr("sum(total) / sum(n_ratings) AS mean_rating"),
            expr("sum(n_ratings) / (double(sum(n_users)) * sum(n_items)) AS density"),
        )
    )


def engagement(log: DataFrame) -> DataFrame:
    """Compute each game's buyer, player and idle buyer counts, and total and exact median hours."""
    pairs = checkpoint(owned_pairs(log))
    games = checkpoint_with_metrics(
        pairs.groupBy("game").agg(
            count_if("bought").alias("n_buyers"),
            count("hours").alias("n_players"),
            count_if(col("hours").isNull()).alias("n_idle_buyers"),
            coalesce(F.sum("hours"), lit(0.0)).alias("total_hours"),
        )
    )
    # The user hash is a tiebreaker that spreads equal hours across tasks; it doesn't affect the median.
    played = pairs.where(col("hours").isNotNull()).withColumn(
        "user_id", xxhash64("user_id")
    )
    group_sizes = games.rows.select("game", col("n_players").alias("count"))
    medians = (
        rank_in_groups(
            played.drop("bought"), ["game"], ["hours", "user_id"], group_sizes
        )
        .join(games.for_join(), "game")
        .where(expr("2L * place BETWEEN n_players AND n_players + 2"))
        .groupBy("game")
        .agg(avg("hours").alias("median_hours"))
    )
    return games.rows.join(medians, "game", "left")


def hours_quantiles(log: DataFrame) -> DataFrame:
    """Compute each game's player count and approximate quantiles of total hours per player."""
    estimates = percentile_approx(
        "hours", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        pair_hours(log)
        .groupBy("game")
        .agg(count("*").alias("n_players"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(_QUANTILES)})
        .drop("estimates")
    )


def player_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each game's players."""
    # Hash user IDs first because sketches ignore the empty string, which is a valid ID.
    sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    return events.where(is_play()).groupBy("game").agg(sketch.alias("sketch"))


def update_player_sketches(sketches: DataFrame, events: DataFrame) -> DataFrame:
    """Merge new events into the sketches. Replaying events does not double-count players."""
    combined = sketches.unionByName(player_sketches(events))
    return combined.groupBy("game").agg(hll_union_agg("sketch").alias("sketch"))


def estimate_player_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each game's ``n_players`` from its sketch."""
    return sketches.select("game", hll_sketch_estimate("sketch").alias("n_players"))
