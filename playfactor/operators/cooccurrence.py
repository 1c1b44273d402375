"""Game co-occurrence and item-based predictions. Both are exact, however many games a user has."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from playfactor.functions.arrays import find_indices, nonzero_indices
from playfactor.operators.game_tiles import (
    SHARD_KEYS,
    TILE_KEYS,
    Half,
    Tile,
    heavy_user_batches,
    partition_into_tiles,
    assign_game_ids,
    cooccurrence_matrix,
    iter_same_user_pairs,
    sum_shard_products,
)
from playfactor.operators.ranking import top_per_group
from playfactor.operators.splits import is_train, is_val
from playfactor.runtime import broadcast_if_small
from playfactor.sides import INDEX_COLUMNS

_OVERLAP_SCHEMA = "game_id bigint, other_id bigint, n_common bigint"
_NEIGHBOR_SUMS_SCHEMA = (
    "user_index bigint, game_index bigint, n bigint, weight double, weighted double"
)

# A neighbour requires two users: the query user, and one with training ratings for both games.
_USERS_PER_NEIGHBOR = 2


def most_co_played(pairs: DataFrame, limit: int, min_common: int) -> DataFrame:
    """Return each game's most similar games, ranked by the Jaccard similarity of their players.

    ``pairs`` must be unique on ``user_id`` and ``game``, and is scanned several times.
    """
    game_counts = pairs.groupBy("game").count().where(col("count") >= min_common)
    games = assign_game_ids(game_counts, "game").for_join()
    rows = pairs.join(games, "game").selectExpr("user_id AS user", "game_id", "count")
    tiles, oversized = partition_into_tiles(rows, min_common)
    unsharded = tiles.where("shards = 1").groupBy(SHARD_KEYS)
    shards = tiles.where("shards > 1")
    overlaps = unsharded.applyInArrow(
        lambda tile: _top_overlaps(tile, limit, min_common), _OVERLAP_SCHEMA
    )
    if oversized is not None:
        summed = sum_shard_products(
            shards, lambda tile: cooccurrence_matrix(tile.low, tile.high)
        )
        overlaps = overlaps.union(
            summed.selectExpr("game_id", "other_id", "bigint(total)")
        )
    other_games = games.selectExpr(
        "game_id AS other_id", "game AS other_game", "count AS other_count"
    )
    similarities = (
        overlaps.where(col("n_common") >= min_common)
        .join(other_games, "other_id")
        .join(games, "game_id")
        .withColumn("similarity", expr("n_common / (count + other_count - n_common)"))
    )
    top_matches = top_per_group(
        similarities, ["game_id"], [desc("similarity"), "other_game"], limit
    )
    return top_matches.select("game", "place", "other_game", "n_common", "similarity")


def predict_from_neighbors(ratings: DataFrame) -> DataFrame:
    """Predict each validation rating as a similarity-weighted mean of the user's training ratings.

    Games are compared by the cosine similarity of their training ratings across all users.
    """
    ratings = ratings.where(is_train() | is_val())
    l2_norm = sqrt(F.sum(when(is_train(), col("rating") * col("rating"))))
    game_stats = ratings.groupBy("game_index").agg(
        count("*").alias("count"), l2_norm.alias("length")
    )
    eligible_games = game_stats.where(f"count >= {_USERS_PER_NEIGHBOR} AND length > 0")
    rows = ratings.join(
        assign_game_ids(eligible_games, "game_index").for_join(), "game_index"
    ).select(
        col("user_index").alias("user"),
        "game_id",
        *(col(index).cast("bigint") for index in INDEX_COLUMNS),
        is_val().alias("asks"),
        "rating",
        expr("rating / length AS unit"),
    )
    tiles, oversized = partition_into_tiles(rows, _USERS_PER_NEIGHBOR)
    if oversized is None:
        partial_sums = tiles.groupBy(SHARD_KEYS).applyInArrow(
            lambda tile: _neighbor_sums(tile, None), _NEIGHBOR_SUMS_SCHEMA
        )
    else:
        summed = requested_cosines(tiles.where("shards > 1"))
        partial_sums = (
            tiles.groupBy(SHARD_KEYS)
            .cogroup(summed.groupBy(SHARD_KEYS))
            .applyInArrow(_neighbor_sums, _NEIGHBOR_SUMS_SCHEMA)
        )
    return (
        ratings.where(is_val())
        .select(*INDEX_COLUMNS, "rating", lit(0).alias("n"))
        .unionByName(partial_sums, allowMissingColumns=True)
        .groupBy(INDEX_COLUMNS)
        .agg(
            F.max("rating").alias("rating"),
            F.sum("n").alias("n_neighbors"),
            expr("sum(weighted) / sum(weight) AS prediction"),
        )
    )


def requested_cosines(shards: DataFrame) -> DataFrame:
    """For each game a shard queries, return its positive ``cosines`` with the tile's ``others``.

    Cosines are summed across all shards of the tile. Each row lists at most one block of games.
    """
    summed = (
        sum_shard_products(shards, _train_product)
        .groupBy(*TILE_KEYS, "game_id")
        .agg(collect_list(struct("other_id", "total")).alias("listed"))
        .selectExpr(
            *TILE_KEYS,
            "game_id",
            "listed.other_id AS others",
            "listed.total AS cosines",
        )
    )
    queries = shards.selectExpr(
        *SHARD_KEYS, "explode(filter(basket, row -> row.asks).game_id)"
    )
    return (
        queries.toDF(*SHARD_KEYS, "game_id")
        .distinct()
        .join(broadcast_if_small(summed), [*TILE_KEYS, "game_id"])
    )


def _top_overlaps(baskets: pa.Table, limit: int, min_common: int) -> pa.Table:
    """Return the common player counts for each game's most similar games in an unsharded tile."""
    tile, results = Tile(baskets, min_common), []
    for left, right, counts in tile.directions(
        cooccurrence_matrix(tile.low, tile.high).astype(np.int64)
    ):
        is_candidate = (counts >= min_common) & (
            left.game_ids[:, None] != right.game_ids
        )
        union_sizes = left.per_game("count")[:, None] + right.per_game("count") - counts
        i, j = nonzero_indices(
            is_candidate & _top_k_mask(counts * is_candidate / union_sizes, limit)
        )
        results.append((left.game_ids[i], right.game_ids[j], counts[i, j]))
    game_ids, other_ids, n_common = map(np.concatenate, zip(*results))
    return pa.table({"game_id": game_ids, "other_id": other_ids, "n_common": n_common})


def _top_k_mask(scores: np.ndarray, limit: int) -> np.ndarray:
    """Mark each row's top ``limit`` scores without sorting; ties go to the earlier column."""
    if scores.shape[1] <= limit:
        return np.ones(scores.shape, bool)
    threshold = np.partition(scores, -limit, axis=1)[:, -limit, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = limit - is_above.sum(axis=1, keepdims=True)
    return is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)


def _train_product(tile: Tile) -> np.ndarray:
    low, high = (half.where(~half.column("asks")) for half in (tile.low, tile.high))
    return cooccurrence_matrix(low, high, "unit")


def _tile_cosines(
    tile: Tile, summed: pa.Table | None
) -> list[tuple[Half, Half, np.ndarray]]:
    """Return a tile's cosines in both directions: computed if unsharded, else from ``summed``."""
    if tile.is_whole:
        return tile.directions(_train_product(tile))
    other_ids, cosines = (
        summed[name].combine_chunks() for name in ("others", "cosines")
    )
    game_ids = summed["game_id"].take(pc.list_parent_indices(other_ids))
    directions = tile.directions(
        np.zeros((len(tile.low.game_ids), len(tile.high.game_ids)))
    )
    for left, right, matrix in directions:
        i = find_indices(game_ids, left.game_ids)
        j = find_indices(other_ids.flatten(), right.game_ids)
        is_present = (i >= 0) & (j >= 0)
        matrix[i[is_present], j[is_present]] = np.asarray(cosines.flatten())[is_present]
    return directions


def _neighbor_sums(baskets: pa.Table, summed: pa.Table | None) -> pa.Table:
    """Compute a tile's partial neighbour count, weight and weighted rating sum per query pair."""
    if not baskets.num_rows:
        return pa.table({})
    tile = Tile(baskets, _USERS_PER_NEIGHBOR)
    results = []
    for left, right, cosines in _tile_cosines(tile, summed):
        queries, train = left.where(left.column("asks")), right.where(
            ~right.column("asks")
        )
        n, weight, weighted = totals = np.zeros((3, queries.rows.num_rows))
        cosines = np.maximum(cosines, 0)
        for users in heavy_user_batches(queries, train):
            in_batch = queries.is_of(users)
            has_rated = train.dense(users).T
            indices = queries.slots[in_batch], users.searchsorted(
                queries.column("user")[in_batch]
            )
            n[in_batch] = (np.sign(cosines) @ has_rated)[indices]
            weight[in_batch] = (cosines @ has_rated)[indices]
            weighted[in_batch] = (cosines @ train.dense(users, "rating").T)[indices]
            train = train.where(~train.is_of(users))
        ratings = train.column("rating")
        for i, j in iter_same_user_pairs(queries, train):
            cosine = cosines[queries.slots[i], train.slots[j]]
            for total, terms in zip(
                totals, (np.sign(cosine), cosine, cosine * ratings[j])
            ):
                np.add.at(total, i, terms)
        key_columns = {index: queries.rows[index] for index in INDEX_COLUMNS}
        sums = {"n": n.astype(np.int64), "weight": weight, "weighted": weighted}
        results.append(pa.table(key_columns | sums).filter(n > 0))
    return pa.concat_tables(results)
