"""Recommendation quality: holdout ranking metrics, backtests and catalogue exposure."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    expr,
    least,
    lit,
    try_divide,
)

from playfactor.functions.times import utc_date
from playfactor.operators.model import FactorModel
from playfactor.operators.ratings import is_play
from playfactor.operators.recommendations import (
    to_search_vectors,
    top_games,
    top_games_for_users,
)
from playfactor.operators.scoring import KnownNames
from playfactor.operators.search import count_higher_scores
from playfactor.operators.splits import is_train, is_val
from playfactor.runtime import checkpoint, checkpoint_with_metrics
from playfactor.sides import GAME, INDEX_COLUMNS, NAME_COLUMNS, USER


def holdout_metrics(
    model: FactorModel, ratings: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute per-user precision, recall and NDCG at ``limit`` against the validation set."""
    val_pairs = ratings.where(is_val()).select(INDEX_COLUMNS)
    hits = (
        top_games(model, ratings.where(is_train()), limit)
        .join(val_pairs, INDEX_COLUMNS, "left_semi")
        .groupBy("user_index")
        .agg(count("*").alias("n_hits"), expr("sum(1 / log2(place + 1)) AS gain"))
    )
    ideal_dcgs = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, limit + 1))
    )
    ideal_dcg = element_at(lit(ideal_dcgs), least("n_val", lit(limit)).cast("int"))
    return (
        val_pairs.groupBy("user_index")
        .agg(count("*").alias("n_val"))
        .join(model.users, "user_index", "left_semi")
        .join(hits, "user_index", "left")
        .fillna(0, ["n_hits", "gain"])
        .select(
            "user_index",
            "n_val",
            "n_hits",
            (col("n_hits") / limit).alias(f"precision_at_{limit}"),
            (col("n_hits") / col("n_val")).alias(f"recall_at_{limit}"),
            (col("gain") / ideal_dcg).alias(f"ndcg_at_{limit}"),
        )
    )


def holdout_positions(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """For each validation pair, count the user's unrated games with a higher prediction."""
    pair_exprs = ("bigint(user_index) AS query", "bigint(game_index) AS target")
    val_scores = model.predict(ratings.where(is_val())).selectExpr(
        *pair_exprs, "prediction AS score"
    )
    users = to_search_vectors(model, USER)
    games = to_search_vectors(model, GAME)
    return count_higher_scores(
        users, games, ratings.selectExpr(*pair_exprs), val_scores
    ).selectExpr(
        "query AS user_index",
        "target AS game_index",
        "n_rivals",
        "n_above",
        "try_divide(n_above, n_rivals) AS share_above",
    )


def exposure(
    recommendations: DataFrame, model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """Compare each game's share of all recommendations with its share of all ratings."""
    exposure_counts = recommendations.groupBy("game_index").agg(
        count("*").alias("n_listed"), count_if(col("place") == 1).alias("n_first")
    )
    rating_counts = ratings.groupBy("game_index").agg(count("*").alias("n_ratings"))
    counts = model.games.select("game_index").join(
        exposure_counts, "game_index", "left"
    )
    games = checkpoint_with_metrics(
        counts.join(rating_counts, "game_index", "left").fillna(0),
        n_listed=F.sum("n_listed"),
        n_ratings=F.sum("n_ratings"),
    )

    def share_of_total(count_col: str) -> Column:
        return try_divide(count_col, lit(games.measures[count_col] or 0))

    shares = {
        "exposure_share": share_of_total("n_listed"),
        "rating_share": share_of_total("n_ratings"),
    }
    return games.rows.withColumns(shares)


def backtest(
    model: FactorModel, ratings: DataFrame, feed: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute the daily recommendation hit rate on users' first plays of games they have not rated."""
    names = KnownNames.indices(ratings, model.table)
    first_plays = (
        feed.where(is_play())
        .groupBy(NAME_COLUMNS)
        .agg(F.min("received_at").alias("first_at"))
    )
    new_plays = checkpoint(
        names.resolve(first_plays, "inner")
        .groupBy(INDEX_COLUMNS)
        .agg(utc_date(F.min("first_at")).alias("play_day"))
        .join(ratings, INDEX_COLUMNS, "left_anti")
    )
    recommendations = top_games_for_users(new_plays, model, ratings, limit)
    return (
        new_plays.join(recommendations, INDEX_COLUMNS, "left")
        .groupBy("play_day")
        .agg(count("*").alias("n_discoveries"), count("place").alias("n_hits"))
        .withColumn("hit_rate", col("n_hits") / col("n_discoveries"))
    )
