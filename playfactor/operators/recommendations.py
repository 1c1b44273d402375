"""Top-N game recommendations for users and user recommendations for games."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline_outer,
    isnotnull,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    when,
)

from playfactor.functions.numeric import dot, norm
from playfactor.functions.randomness import hash_bucket
from playfactor.operators.model import FactorModel
from playfactor.operators.ratings import is_play
from playfactor.operators.search import find_top_matches
from playfactor.runtime import (
    Limit,
    checkpoint,
    get_parallelism,
    count_partitions_needed,
    checkpoint_with_metrics,
)
from playfactor.sides import GAME, INDEX_COLUMNS, USER, Side


def to_search_vectors(model: FactorModel, side: Side) -> DataFrame:
    """Convert one side to the search input schema so that a pair's score equals its prediction."""
    offset = model.mean_rating + col("bias") if side == USER else col("bias")
    return model.table(side).select(
        col(side.index).cast("bigint").alias("key"),
        col("factors").alias("vector"),
        offset.alias("offset"),
    )


def top_games(
    model: FactorModel, rated_pairs: DataFrame, limit: int = 10, alignment: float = 1.0
) -> DataFrame:
    """Return each user's top games by ``prediction``, excluding ``rated_pairs``.

    An ``alignment`` below 1 trades some recall for speed; see ``search.find_top_matches``.
    """
    return _top_predictions(model, rated_pairs, USER, GAME, limit, alignment)


def top_users(model: FactorModel, rated_pairs: DataFrame, limit: int = 50) -> DataFrame:
    """Return each game's top users by ``prediction``, excluding ``rated_pairs``."""
    return _top_predictions(model, rated_pairs, GAME, USER, limit, 1.0)


def top_games_for_users(
    users: DataFrame, model: FactorModel, rated_pairs: DataFrame, limit: int
) -> DataFrame:
    """Run :func:`top_games` for only the ``user_index`` values in ``users``."""
    requested_users = checkpoint_with_metrics(users.select(USER.index).distinct())
    filtered_model = replace(
        model,
        users=model.users.join(requested_users.for_join(), USER.index, "left_semi"),
    )
    if requested_users.is_small:
        # Other users' ratings do not affect the result, so filter only if no shuffle is needed.
        rated_pairs = rated_pairs.join(
            requested_users.for_join(), USER.index, "left_semi"
        )
    return top_games(filtered_model, rated_pairs, limit)


def _top_predictions(
    model: FactorModel,
    rated_pairs: DataFrame,
    query_side: Side,
    target_side: Side,
    limit: int,
    alignment: float,
) -> DataFrame:
    excluded_pairs = rated_pairs.selectExpr(
        f"{query_side.index} AS query", f"{target_side.index} AS target"
    )
    queries = to_search_vectors(model, query_side)
    targets = to_search_vectors(model, target_side)
    return find_top_matches(
        queries, targets, limit, excluded_pairs, alignment
    ).selectExpr(
        f"query AS {query_side.index}",
        "place",
        f"target AS {target_side.index}",
        "score AS prediction",
    )


def explain(
    recommendations: DataFrame, model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """For each recommendation, find the user's rated game with the highest cosine similarity.

    Each rating is compared with all of its user's recommendations, so the cost is the number of
    ratings times the list length. The task count is derived from that product, which Spark cannot
    infer from the shuffle size.
    """
    user_recs = recommendations.groupBy("user_index").agg(
        collect_list("game_index").alias("listed")
    )
    user_recs = checkpoint_with_metrics(user_recs, longest=F.max(size("listed")))
    games = model.games.select("game_index", "factors", norm("factors").alias("length"))
    games = checkpoint_with_metrics(games.where("length > 0"))
    n_pairs = (ratings.count() + user_recs.n_rows) * (
        user_recs.measures["longest"] or 0
    )
    n_tasks = max(
        get_parallelism(ratings),
        count_partitions_needed(n_pairs, Limit.BLOCK_ROWS.of(ratings)),
    )
    # Co-locate a user's ratings so partial aggregation finds the best match before the next shuffle.
    n_buckets = count_partitions_needed(games.n_rows, Limit.GROUP_ROWS.of(ratings))
    group_keys = ["user_index", "piece"] if n_buckets > 1 else ["user_index"]
    user_ratings = (
        ratings.join(games.for_join(), "game_index", "left_semi")
        .selectExpr("user_index", "game_index AS because_index", "rating")
        .withColumn("piece", hash_bucket(n_buckets, "because_index"))
        .repartition(n_tasks, *group_keys)
        .groupBy(group_keys)
        .agg(collect_list(struct("because_index", "rating")).alias("rated"))
    )
    rated_games = games.for_join().toDF(
        "because_index", "rated_factors", "rated_length"
    )
    cosine = dot("factors", "rated_factors", model.latent_factors) / expr(
        "length * rated_length"
    )
    # Bitwise NOT reverses the index order, so a single max also breaks ties by smallest index.
    candidate = struct(
        cosine.alias("similarity"), expr("~because_index AS inverted"), "rating"
    )
    has_cosine = isnotnull("length") & isnotnull("rated_length")
    return (
        user_recs.rows.join(user_ratings, "user_index", "left")
        .repartition(n_tasks, *group_keys)
        .select("user_index", "listed", inline_outer("rated"))
        .join(rated_games, "because_index", "left")
        .withColumn("game_index", explode("listed"))
        .join(games.for_join(), "game_index", "left")
        .select(*INDEX_COLUMNS, when(has_cosine, candidate).alias("reason"))
        .groupBy(INDEX_COLUMNS)
        .agg(F.max("reason").alias("best"))
        .selectExpr(
            *INDEX_COLUMNS,
            "~best.inverted AS because_index",
            "best.similarity",
            "best.rating AS because_rating",
        )
    )


def popular_for_light_users(log: DataFrame, min_games: int, limit: int) -> DataFrame:
    """Recommend the most popular unplayed games to users who played fewer than ``min_games``.

    These users have played at most ``min_games - 1`` games, so collecting the top
    ``limit + min_games - 1`` games is enough for all of them.
    """
    played_game = when(is_play(), col("game")).alias("game")
    pairs = checkpoint(
        log.where(col("user_id").isNotNull()).select("user_id", played_game).distinct()
    )
    player_counts = pairs.where(col("game").isNotNull()).groupBy("game").count()
    popular_games = player_counts.orderBy(desc("count"), "game").take(
        limit + min_games - 1
    )
    titles = lit([title for title, _ in popular_games]).cast("array<string>")
    counts = lit([count for _, count in popular_games]).cast("array<bigint>")
    position = nullif(array_position(titles, col("game")), lit(0)).cast("int") - 1
    unplayed_positions = array_except(
        lit(list(range(len(popular_games)))).cast("array<int>"), "charted"
    )
    return (
        pairs.groupBy("user_id")
        .agg(F.count("game").alias("n_games"), collect_list(position).alias("charted"))
        .where(col("n_games") < min_games)
        .select(
            "user_id",
            posexplode(F.slice(unplayed_positions, 1, limit)).alias(
                "before", "position"
            ),
        )
        .select(
            "user_id",
            (col("before") + 1).alias("place"),
            titles[col("position")].alias("game"),
            counts[col("position")].alias("n_players"),
        )
    )
