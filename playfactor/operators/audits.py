"""Row-level data quality checks for logs, ratings tables and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_add,
    when,
)

from playfactor.operators.indexing import index_to_name
from playfactor.operators.ratings import (
    PLAY,
    has_valid_hours,
    has_names,
    is_play,
    played_pairs,
)
from playfactor.operators.splits import holdout_size, is_train, is_val
from playfactor.runtime import checkpoint, broadcast_if_small
from playfactor.settings import Preparation
from playfactor.sides import GAME, ENTITY_KEY, NAME_COLUMNS, USER, Side, explode_sides

OUTCOME_KEPT = "kept"

# Absolute tolerance for treating two ratings as equal.
_RATING_TOLERANCE = 1e-6


def invalid_play_reason() -> Column:
    """Return the first reason a log row is not a valid play, or null if it is valid."""
    return (
        when(~has_names(), "missing_name")
        .when(~col("behavior").eqNullSafe(PLAY), "not_play")
        .when(~has_valid_hours().eqNullSafe(True), "bad_hours")
    )


def label_outcomes(log: DataFrame, settings: Preparation) -> DataFrame:
    """Label each log row with its preparation ``outcome``: kept, or the reason it is dropped.

    Only valid plays need the per-user game count, so invalid rows bypass the join.
    """
    invalid_rows = log.withColumn("outcome", invalid_play_reason()).where(
        col("outcome").isNotNull()
    )
    low_activity_users = (
        played_pairs(log)
        .groupBy("user_id")
        .count()
        .where(col("count") < settings.min_games)
    )
    plays = log.where(is_play()).join(
        broadcast_if_small(low_activity_users), "user_id", "left"
    )
    outcome = when(col("count").isNull(), OUTCOME_KEPT).otherwise("few_games")
    return invalid_rows.unionByName(plays.withColumn("outcome", outcome).drop("count"))


def count_outcomes(labelled: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct games per outcome."""
    return labelled.groupBy("outcome").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("game").alias("n_games"),
    )


def diff_ratings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the user-game pairs, matched by name, whose rating was added, removed or changed."""
    combined = old.select(*NAME_COLUMNS, col("rating").alias("old_rating")).unionByName(
        new.select(*NAME_COLUMNS, col("rating").alias("new_rating")),
        allowMissingColumns=True,
    )
    old_rating = F.max("old_rating")
    new_rating = F.max("new_rating")
    status = (
        when(old_rating.isNull(), "added")
        .when(new_rating.isNull(), "removed")
        .when(F.abs(new_rating - old_rating) > _RATING_TOLERANCE, "changed")
    )
    return (
        combined.groupBy(NAME_COLUMNS)
        .agg(
            status.alias("status"),
            old_rating.alias("old_rating"),
            new_rating.alias("new_rating"),
        )
        .where(col("status").isNotNull())
    )


def audit_ratings(ratings: DataFrame, settings: Preparation) -> DataFrame:
    """Return one row for each preparation invariant that a user or game violates."""
    entities = checkpoint(
        explode_sides(ratings, "dataset", "rating")
        .groupBy(ENTITY_KEY)
        .agg(
            count("*").alias("n_ratings"),
            count_if(is_train()).alias("n_train"),
            count_if(is_val()).alias("n_val"),
            count_if(col("rating") == settings.max_rating).alias("n_top"),
        )
    )
    next_indices = entities.select(
        "side",
        try_add("model_index", lit(1)).alias("model_index"),
        lit(1).alias("follows"),
    )
    follows_gap = (col("model_index") > 0) & col("follows").isNull()
    is_user = USER.matches()
    is_game = GAME.matches()
    n_ratings = col("n_ratings")
    checks = {
        "user_without_train": is_user & (col("n_train") == 0),
        "user_without_val": is_user & (col("n_val") == 0),
        "wrong_val_count": is_user
        & (col("n_val") != holdout_size(n_ratings, settings)),
        "too_few_games": is_user & (n_ratings < settings.min_games),
        "no_top_rating": is_user & (col("n_top") == 0),
        "user_index_gap": is_user & follows_gap,
        "game_without_train": is_game & (col("n_train") == 0),
        "game_index_gap": is_game & follows_gap,
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return entities.join(next_indices, ENTITY_KEY, "left").select(
        explode(findings).alias("finding"), "model_index", "n_ratings"
    )


def coverage_findings(
    ratings: DataFrame, parameters: DataFrame, side: Side
) -> DataFrame:
    """Return the indices of ``side`` that appear in the ratings or the model, but not both."""
    model_indices = parameters.select(side.index, lit(True).alias("in_model"))
    is_unrated = col("n_ratings").isNull()
    return (
        index_to_name(ratings, side)
        .join(model_indices, side.index, "full")
        .where(is_unrated | col("in_model").isNull())
        .select(
            col(side.index).alias("model_index"),
            when(is_unrated, "no_ratings").otherwise("no_model_row").alias("finding"),
            col(side.name).alias("name"),
            coalesce("n_ratings", lit(0)).alias("n_ratings"),
        )
    )
