"""Mappings between user and game names and their model indices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from playfactor.operators.ranking import number_rows
from playfactor.operators.ratings import filter_active_users
from playfactor.operators.splits import is_train
from playfactor.runtime import Checkpoint, checkpoint_with_metrics
from playfactor.settings import Preparation
from playfactor.sides import GAME, USER, Side, explode_sides


def index_by_frequency(
    names: DataFrame, side: Side, frequency_col: str, start: int = 0
) -> Checkpoint:
    """Assign consecutive indices to distinct names by descending frequency, then code point order.

    The maximum frequency is recorded as the ``largest`` metric.
    """
    order = [desc(frequency_col), side.name]
    return number_rows(names, order, side.index, start, largest=F.max(frequency_col))


def count_frequencies(pairs: DataFrame, settings: Preparation) -> dict[Side, DataFrame]:
    """Return the active users and their games, each with its pair count as ``frequency``."""
    pairs, users = filter_active_users(pairs, settings)
    return {
        USER: users.rows.withColumnRenamed("n_games", "frequency"),
        GAME: pairs.groupBy("game").agg(count("*").alias("frequency")),
    }


def name_to_index(ratings: DataFrame, side: Side) -> DataFrame:
    """Map each name in indexed ratings to its index, using the smallest if there are several."""
    return ratings.groupBy(side.name).agg(F.min(side.index).alias(side.index))


def index_to_name(ratings: DataFrame, side: Side) -> DataFrame:
    """Map each index to its name (the first in sort order if several) and its ``n_ratings``."""
    # Counting first is a hash aggregate, which leaves few rows for the sort that min() needs.
    name_counts = ratings.groupBy(side.index, side.name).count()
    return name_counts.groupBy(side.index).agg(
        F.min(side.name).alias(side.name), F.sum("count").alias("n_ratings")
    )


def build_vocabularies(ratings: DataFrame) -> DataFrame:
    """Return each side's distinct name-index pairs with their total and training rating counts."""
    return (
        explode_sides(ratings, "dataset", names=True)
        .groupBy("side", "name", "model_index")
        .agg(count("*").alias("n_ratings"), count_if(is_train()).alias("n_train"))
    )


def extend_vocabulary(
    ratings: DataFrame, frequencies: DataFrame, side: Side
) -> DataFrame:
    """Keep existing indices and append new names from ``frequencies`` after the highest index."""
    existing = ratings.groupBy(side.name).agg(
        F.min(side.index).alias(side.index), F.max(side.index).alias("last_index")
    )
    names = checkpoint_with_metrics(
        existing.join(frequencies, side.name, "full"), last=F.max("last_index")
    )
    max_index = names.measures["last"]
    flagged = names.rows.withColumn("is_new", col(side.index).isNull())
    new_names = flagged.where("is_new").drop(side.index)
    indexed = index_by_frequency(
        new_names, side, "frequency", 0 if max_index is None else max_index + 1
    )
    return (
        flagged.where("NOT is_new")
        .unionByName(indexed.rows)
        .select(
            col(side.name).alias("name"),
            col(side.index).alias("model_index"),
            coalesce("frequency", lit(0)).alias("frequency"),
            "is_new",
        )
    )


def remap_parameters(
    parameters: DataFrame, ratings: DataFrame, frequencies: DataFrame, side: Side
) -> DataFrame:
    """Reindex the names in ``frequencies`` and attach any existing model parameters."""
    reindexed = index_by_frequency(frequencies, side, "frequency").rows
    return reindexed.join(
        _parameters_by_name(parameters, ratings, side), side.name, "left"
    ).select(
        col(side.name).alias("name"),
        col(side.index).alias("new_index"),
        "old_index",
        "factors",
        coalesce("bias", lit(0.0)).alias("bias"),
    )


def transfer_parameters(
    parameters: DataFrame, old_ratings: DataFrame, new_ratings: DataFrame, side: Side
) -> DataFrame:
    """Return the parameters of names in both sets of ratings, keyed by their new ``model_index``."""
    old_parameters = _parameters_by_name(parameters, old_ratings, side)
    transferred = name_to_index(new_ratings, side).join(old_parameters, side.name)
    return transferred.selectExpr(
        f"bigint({side.index}) AS model_index", "factors", "bias"
    )


def _parameters_by_name(
    parameters: DataFrame, ratings: DataFrame, side: Side
) -> DataFrame:
    named_parameters = name_to_index(ratings, side).join(
        parameters.drop(side.name), side.index
    )
    return named_parameters.withColumnRenamed(side.index, "old_index")
