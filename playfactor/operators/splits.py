"""Random holdout and k-fold splits, stratified by user with exact counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, when

from playfactor.functions.randomness import random_bits
from playfactor.operators.ranking import rank_in_groups
from playfactor.runtime import Checkpoint, checkpoint_with_metrics
from playfactor.settings import Preparation
from playfactor.sides import INDEX_COLUMNS

TRAIN = "train"
VAL = "val"


def is_train() -> Column:
    """Return whether a rating is in the training set."""
    return col("dataset") == TRAIN


def is_val() -> Column:
    """Return whether a rating is in the validation set."""
    return col("dataset") == VAL


def holdout_size(n_ratings: Column, settings: Preparation) -> Column:
    """Return how many of a user's ratings to hold out: the ``val_share`` fraction, rounded up."""
    return ceil(n_ratings * float(settings.val_share))


def label_holdout(
    ratings: DataFrame, users: Checkpoint, key_columns: list[str], settings: Preparation
) -> DataFrame:
    """Label each rating as training or validation in the ``dataset`` column.

    Each rating must have its user's ``n_games``, matching the value in ``users``. ``key_columns``
    names the user and game columns, the only columns that affect the random order. ``users`` must
    be checkpointed with its maximum count as the ``largest`` metric.
    """
    user_col, game_col = key_columns
    group_sizes = users.rows.select(user_col, col("n_games").alias("count"))
    sort_keys = [random_bits(settings.seed, "holdout", *key_columns), game_col]
    ranked = rank_in_groups(
        ratings, [user_col], sort_keys, group_sizes, users.measures["largest"]
    )
    is_held_out = col("place") <= holdout_size(col("n_games"), settings)
    return ranked.withColumn("dataset", when(is_held_out, VAL).otherwise(TRAIN)).drop(
        "place"
    )


def resplit(ratings: DataFrame, settings: Preparation = Preparation()) -> DataFrame:
    """Split indexed ratings into training and validation sets, replacing any existing split."""
    counts = ratings.groupBy("user_index").agg(count("*").alias("n_games"))
    users = checkpoint_with_metrics(counts, largest=F.max("n_games"))
    with_counts = ratings.join(users.for_join(), "user_index")
    labelled = label_holdout(with_counts, users, INDEX_COLUMNS, settings)
    return labelled.select(*INDEX_COLUMNS, "user_id", "game", "dataset", "rating")


def assign_folds(ratings: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Assign each user's ratings to folds round-robin, in random order from a random first fold."""
    sort_keys = [random_bits(seed, "fold", *INDEX_COLUMNS), "game_index"]
    offset_rank = col("place") + pmod(
        random_bits(seed, "first fold", "user_index"), n_folds
    )
    ranked = rank_in_groups(
        ratings, ["user_index"], sort_keys, ratings.groupBy("user_index").count()
    )
    return ranked.withColumn("fold", pmod(offset_rank, n_folds).cast("int")).drop(
        "place"
    )
