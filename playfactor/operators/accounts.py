"""Generate recommendations for every account by name, including users unknown to the model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from playfactor.operators.model import FactorModel
from playfactor.operators.ranking import number_rows, top_per_group
from playfactor.operators.ratings import owned_pairs, compute_ratings
from playfactor.operators.ridge import fit_against_fixed
from playfactor.operators.scoring import KnownNames
from playfactor.operators.search import find_top_matches
from playfactor.runtime import (
    Limit,
    checkpoint,
    get_parallelism,
    broadcast_if_small,
    count_partitions_needed,
    checkpoint_with_metrics,
    union_all,
)
from playfactor.settings import Settings
from playfactor.sides import GAME, NAME_COLUMNS, SIDES, USER

# Titles account for most of a user-game row's size. To reduce shuffle volume, known games are
# represented by a numeric ID and only unknown games keep their title.
_COMPACT_GAME_COLUMNS = ["target", "other_title"]


def fold_in(
    pairs: DataFrame, model: FactorModel, known: KnownNames, settings: Settings
) -> DataFrame:
    """Fit factors for active, unknown users in ``pairs``, holding known game factors fixed."""
    users, games = (known.tables[side].for_join() for side in SIDES)
    ratings = compute_ratings(
        pairs.join(users, USER.name, "left_anti"), settings.preparation
    )
    if known.tables[GAME].is_small:
        # The fit's partial aggregates are much wider than the ratings, so repartition the ratings
        # by user first. Each user has at most one rating for each of the few known games.
        valid_ratings = checkpoint_with_metrics(
            ratings.join(games, GAME.name, "left_semi").select(*NAME_COLUMNS, "rating")
        )
        n_partitions = max(
            get_parallelism(pairs),
            count_partitions_needed(valid_ratings.n_rows, Limit.GROUP_ROWS.of(pairs)),
        )
        ratings = valid_ratings.rows.repartition(n_partitions, USER.name)
    training_settings = replace(settings.training, latent_factors=model.latent_factors)
    return fit_against_fixed(
        ratings.join(games, GAME.name), USER.name, model.mean_rating, training_settings
    )


def account_lists(
    log: DataFrame, ratings: DataFrame, model: FactorModel, settings: Settings
) -> DataFrame:
    """Recommend the top games that each account in the log has not played, rated or bought.

    ``basis`` is ``model`` for known users, ``folded`` for folded-in users, or ``popular`` for the
    popularity fallback. Ties are broken by title.
    """
    tables = {side: model.table(side).drop(side.name) for side in SIDES}
    known = KnownNames.of(dict.fromkeys(SIDES, ratings), tables)
    games = number_rows(known.tables[GAME].rows, [GAME.name], "target")
    title_lookup = broadcast_if_small(games.rows.select(GAME.name, "target"))

    known_users = (
        known.tables[USER].rows.drop(USER.index).withColumn("is_known", lit(True))
    )
    accounts = (
        log.select(USER.name).dropna().distinct().join(known_users, USER.name, "left")
    )
    accounts = accounts.fillna({"is_known": False})
    accounts = checkpoint(accounts.withColumn("query", monotonically_increasing_id()))
    users = accounts.select(USER.name, "query", "is_known")

    key_cols = [USER.name, *_COMPACT_GAME_COLUMNS]
    log_pairs = owned_pairs(_encode_titles(log, title_lookup), key_cols).drop("bought")
    owned = union_all(
        [log_pairs, _encode_titles(ratings, title_lookup).select(key_cols)]
    )
    owned = checkpoint(owned.join(users, USER.name))
    unknown_user_pairs = _decode_titles(
        owned.where("NOT is_known"), title_lookup
    ).select(*NAME_COLUMNS, "hours")
    player_counts = _decode_titles(
        owned.dropna(subset="hours").groupBy(_COMPACT_GAME_COLUMNS).count(),
        title_lookup,
    )

    fold_in_factors = fold_in(
        unknown_user_pairs.dropna(subset="hours"), model, known, settings
    )
    unknown_users = accounts.where("NOT is_known").select(USER.name, "query")
    unknown_users = checkpoint(unknown_users.join(fold_in_factors, USER.name, "left"))
    user_factors = union_all(
        [accounts.where("is_known"), unknown_users.where("n_ratings IS NOT NULL")]
    )
    cold_start_users = unknown_users.where("n_ratings IS NULL").select(USER.name)

    top_k = settings.lists.length
    basis_expr = "IF(is_known, 'model', 'folded') AS basis"
    matches = _recommend_by_factors(
        user_factors, games.for_join(), owned, model.mean_rating, top_k
    )
    named_matches = matches.join(users, "query").join(title_lookup, "target")
    personalized = named_matches.selectExpr(
        USER.name, "place", GAME.name, basis_expr, "score"
    )
    return personalized.unionByName(
        _recommend_by_popularity(
            cold_start_users, player_counts, unknown_user_pairs, top_k
        )
    )


def _encode_titles(df: DataFrame, title_lookup: DataFrame) -> DataFrame:
    other_title = when(isnull("target"), col(GAME.name))
    return df.join(title_lookup, GAME.name, "left").withColumn(
        "other_title", other_title
    )


def _decode_titles(df: DataFrame, title_lookup: DataFrame) -> DataFrame:
    title = coalesce(GAME.name, "other_title")
    return (
        df.join(title_lookup, "target", "left")
        .withColumn(GAME.name, title)
        .drop(*_COMPACT_GAME_COLUMNS)
    )


def _recommend_by_factors(
    accounts: DataFrame,
    games: DataFrame,
    owned: DataFrame,
    mean_rating: float,
    top_k: int,
) -> DataFrame:
    vector = col("factors").alias("vector")
    bias = col("bias")
    queries = accounts.select("query", vector, mean_rating + bias).toDF(
        "key", "vector", "offset"
    )
    targets = games.select("target", vector, bias).toDF(*queries.columns)
    return find_top_matches(
        queries, targets, top_k, owned.select("query", "target").dropna()
    )


def _recommend_by_popularity(
    users: DataFrame, player_counts: DataFrame, owned: DataFrame, top_k: int
) -> DataFrame:
    """Recommend the ``top_k`` most popular games that each user does not own.

    For a user who owns n ranked games, only the first n + ``top_k`` need to be considered.
    """
    ranking = number_rows(
        player_counts, [desc("count"), GAME.name], "position"
    ).for_join()
    owned_ranks = owned.join(users, USER.name, "left_semi").join(ranking, GAME.name)
    owned_ranks = checkpoint(owned_ranks.select(USER.name, "position").distinct())
    owned_counts = users.join(
        owned_ranks.groupBy(USER.name).count(), USER.name, "left"
    ).fillna(0)
    positions = explode(sequence(lit(0), col("count") + top_k - 1)).alias("position")
    candidates = owned_counts.select(USER.name, positions).join(
        owned_ranks, [USER.name, "position"], "left_anti"
    )
    recommendations = top_per_group(candidates, [USER.name], ["position"], top_k).join(
        ranking, "position"
    )
    return recommendations.selectExpr(
        *NAME_COLUMNS, "place", "'popular' AS basis", "double(count) AS score"
    )
