"""Implicit ratings from behavior events: a user's hours on a game relative to their most played game.

Per-user statistics are aggregated and joined back rather than computed over a window, which would
shuffle all games of a shared account to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from playfactor.functions.numeric import is_finite
from playfactor.functions.text import merged_title
from playfactor.operators.splits import is_train
from playfactor.runtime import (
    Checkpoint,
    checkpoint,
    broadcast_if_small,
    checkpoint_with_metrics,
)
from playfactor.settings import Preparation
from playfactor.sides import GAME, INDEX_COLUMNS, NAME_COLUMNS, USER

PLAY = "play"
PURCHASE = "purchase"


def has_names() -> Column:
    """Check that ``user_id`` and ``game`` are non-null. Empty strings are valid."""
    return col("user_id").isNotNull() & col("game").isNotNull()


def has_valid_hours() -> Column:
    """Check that ``hours`` is finite and positive."""
    return (col("hours") > 0) & is_finite(col("hours"))


def is_play(behavior: str = PLAY) -> Column:
    """Check whether an event counts towards ratings. May be null if fields are missing."""
    return has_names() & (col("behavior") == behavior) & has_valid_hours()


def pair_hours(
    events: DataFrame, behavior: str = PLAY, keys: list[str] = NAME_COLUMNS
) -> DataFrame:
    """Sum the ``hours`` played for each user-game pair, identified by ``keys``."""
    return (
        events.where(is_play(behavior)).groupBy(keys).agg(F.sum("hours").alias("hours"))
    )


def played_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct user-game pairs with a play event."""
    return events.where(is_play()).select(NAME_COLUMNS).distinct()


def owned_pairs(events: DataFrame, keys: list[str] = NAME_COLUMNS) -> DataFrame:
    """Return purchased or played pairs with a ``bought`` flag and ``hours`` (null if unplayed)."""
    is_purchase = col("behavior") == PURCHASE
    return (
        events.where((has_names() & is_purchase) | is_play())
        .groupBy(keys)
        .agg(
            F.max(is_purchase).alias("bought"),
            F.sum(when(~is_purchase, col("hours"))).alias("hours"),
        )
    )


def user_activity(pairs: DataFrame) -> DataFrame:
    """Compute each user's ``n_games`` and the ``top_hours`` of their most played game."""
    return pairs.groupBy("user_id").agg(
        count("*").alias("n_games"), F.max("hours").alias("top_hours")
    )


def is_active(settings: Preparation) -> Column:
    """Check that a user has played at least ``min_games`` games."""
    return col("n_games") >= settings.min_games


def filter_active_users(
    pairs: DataFrame, settings: Preparation
) -> tuple[DataFrame, Checkpoint]:
    """Return the pairs of active users, and those users with their ``n_games``."""
    pairs = checkpoint(pairs)
    counts = pairs.groupBy("user_id").agg(count("*").alias("n_games"))
    users = checkpoint_with_metrics(counts.where(is_active(settings)))
    return pairs.join(users.for_join(), "user_id", "left_semi"), users


def rating(settings: Preparation) -> Column:
    """Compute a pair's rating. Dividing first gives the most played game exactly ``max_rating``."""
    return (col("hours") / col("top_hours") * float(settings.max_rating)).alias(
        "rating"
    )


def compute_ratings(
    pairs: DataFrame, settings: Preparation = Preparation()
) -> DataFrame:
    """Return the pairs of active users with their ``rating``.

    The pairs are checkpointed because a recomputed floating-point sum can differ in its last
    digit, and a user's ``top_hours`` must exactly equal one of their sums.
    """
    pairs = checkpoint(pairs)
    users = broadcast_if_small(user_activity(pairs).where(is_active(settings)))
    return pairs.join(users, "user_id").select(*pairs.columns, rating(settings))


def compute_merged_title_ratings(events: DataFrame, settings: Preparation) -> DataFrame:
    """Compute ratings per user and ``title``, summing hours across its ``n_spellings`` variants."""
    title_hours = (
        pair_hours(events)
        .groupBy("user_id", merged_title(col("game")).alias("title"))
        .agg(count("*").alias("n_spellings"), F.sum("hours").alias("hours"))
    )
    return compute_ratings(title_hours, settings).drop("hours")


def compute_k_core_ratings(pairs: DataFrame, settings: Preparation) -> DataFrame:
    """Rate the k-core: the largest set of pairs that satisfies ``min_games`` and ``min_users``.

    Users and games below their threshold are pruned alternately. Both constraints hold once pruning
    users leaves no game below its threshold. The pairs are checkpointed once, and each iteration
    carries over only the remaining games, since a pruned user stays below the threshold among those.
    """
    remaining = pairs = checkpoint(pairs)
    while True:
        users = broadcast_if_small(user_activity(remaining).where(is_active(settings)))
        active_pairs = remaining.join(users, USER.name)
        below_min_users = col("n_game_users") < settings.min_users
        counts = active_pairs.groupBy(GAME.name).agg(count("*").alias("n_game_users"))
        games = checkpoint_with_metrics(counts, n_thin=count_if(below_min_users))
        pairs_with_counts = active_pairs.join(games.for_join(), GAME.name)
        if not games.measures["n_thin"]:
            n_user_games = col("n_games").alias("n_user_games")
            return pairs_with_counts.select(
                *NAME_COLUMNS, n_user_games, "n_game_users", rating(settings)
            )
        remaining = pairs.join(
            games.for_join().where(~below_min_users), GAME.name, "left_semi"
        )


def rescale_from_train(ratings: DataFrame, settings: Preparation) -> DataFrame:
    """Rescale ratings by each user's highest train rating and add the new train ``mean_rating``."""
    max_rating = float(settings.max_rating)
    user_stats = checkpoint_with_metrics(
        ratings.where(is_train())
        .groupBy("user_index")
        .agg(
            F.max("rating").alias("best"),
            F.sum("rating").alias("sum"),
            count("*").alias("n"),
        ),
        mean=expr("sum(sum / best) / sum(n)") * max_rating,
    )
    return ratings.join(user_stats.for_join(), "user_index").select(
        *INDEX_COLUMNS,
        "dataset",
        lit(user_stats.measures["mean"]).cast("double").alias("mean_rating"),
        (col("rating") / col("best") * max_rating).alias("rating"),
    )
