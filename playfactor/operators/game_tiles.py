"""Tiled computation of the game-by-game product of the ratings matrix with itself.

A self-join on user would produce one row per game pair, which means millions for a shared account.
Instead, games are partitioned into blocks by popularity. A *tile* is a pair of blocks: it receives
the rows of users with games in both, multiplies them in memory and returns only the requested
results. Most users span few blocks; an account with many games is distributed across many tiles.

A tile that exceeds the block row limit is split into *shards* by user. Their partial products are
shuffled as one binary-encoded matrix row per game and summed across the cluster.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
)

from playfactor.functions.arrays import (
    from_binary_array,
    filter_equal,
    spans,
    to_binary_array,
)
from playfactor.functions.randomness import hash_bucket
from playfactor.operators.ranking import number_rows
from playfactor.runtime import Limit, Checkpoint, checkpoint, checkpoint_with_metrics

TILE_KEYS = ["low", "high"]
SHARD_KEYS = [*TILE_KEYS, "shard"]

_PRODUCT_ROW_SCHEMA = "low int, high int, game_id bigint, line binary"
_TOTALS_SCHEMA = "low int, high int, a bigint, b bigint, total double"
_TILE_KEY_EXPRS = ("least(block, other) AS low", "greatest(block, other) AS high")
# Each row pairs with at most one block of games, so this bounds the number of products per batch.
_ROW_BATCH_SIZE = 2048
# Approximate number of cells a dense matrix product computes in the time it takes to process one pair.
_DENSE_SPEEDUP = 50


class Tiling(NamedTuple):
    """Baskets with their tile keys, ``shard`` and ``shards`` count, plus any multi-shard tiles."""

    baskets: DataFrame
    crowded: DataFrame | None


def assign_game_ids(game_counts: DataFrame, game_col: str) -> Checkpoint:
    """Add a ``game_id``, grouping games into blocks by ``count`` and sorting each block by name."""
    block_size = Limit.TILE_GAMES.of(game_counts)
    by_popularity = number_rows(game_counts, [desc("count"), game_col], "game_id").rows
    block = expr(f"game_id DIV {block_size}")
    offset = row_number().over(Window.partitionBy(block).orderBy(game_col)) - 1
    return checkpoint_with_metrics(
        by_popularity.withColumn("game_id", block * block_size + offset)
    )


def partition_into_tiles(df: DataFrame, min_users: int) -> Tiling:
    """Partition rows of ``user`` and ``game_id`` into tiles.

    A user's rows in one block are collected into a ``basket``, bounded by the block size, which is
    replicated to one tile per block the user has games in. Large tiles with fewer than ``min_users``
    users are pruned, which removes nearly all tiles of an account with very many games.
    """
    block_size = Limit.TILE_GAMES.of(df)
    basket = collect_list(struct(df.drop("user").columns)).alias("basket")
    baskets = checkpoint(
        df.groupBy("user", expr(f"int(game_id DIV {block_size}) block")).agg(basket)
    )
    users = checkpoint_with_metrics(
        baskets.groupBy("user")
        .agg(
            collect_list(struct("block", size("basket").alias("count"))).alias(
                "touched"
            )
        )
        .selectExpr("user", "touched.block AS blocks", "touched.count AS counts")
        .withColumn("number", monotonically_increasing_id())
    )
    required_shards = ceil(F.sum("count") / Limit.BLOCK_ROWS.of(df)).cast("int")
    n_shards = when(count_if(expr("block <= other")) < min_users, 0).otherwise(
        required_shards
    )
    shard_overrides = checkpoint_with_metrics(
        users.rows.selectExpr(
            "blocks", "inline(arrays_zip(blocks, counts)) AS (block, count)"
        )
        .selectExpr("block", "count", "explode(blocks) AS other")
        .selectExpr("*", *_TILE_KEY_EXPRS)
        .groupBy(TILE_KEYS)
        .agg(n_shards.alias("shards"), F.sum("count").alias("n_rows"))
        .where(f"shards > 1 OR (shards = 0 AND n_rows > {block_size // 4})")
        .drop("n_rows"),
        n_crowded=count_if(col("shards") > 1),
    )
    tiled_baskets = (
        baskets.join(users.for_join().drop("counts"), "user")
        .withColumn("other", explode("blocks"))
        .selectExpr("number AS user", "block", "basket", *_TILE_KEY_EXPRS)
        .join(shard_overrides.for_join(), TILE_KEYS, "left")
        .fillna(1, ["shards"])
        .where("shards > 0")
        .withColumn("shard", hash_bucket(col("shards"), "user"))
    )
    sharded_tiles = (
        shard_overrides.for_join().where("shards > 1")
        if shard_overrides.measures["n_crowded"]
        else None
    )
    return Tiling(tiled_baskets, sharded_tiles)


class Half(NamedTuple):
    """A tile's rows for one block, sorted by user; ``slots`` is each row's index in ``game_ids``."""

    rows: pa.Table
    game_ids: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, baskets: pa.Table, min_users: int) -> "Half":
        """Flatten baskets into rows, keeping only games with at least ``min_users`` rows."""
        baskets = baskets.sort_by("user")
        contents = baskets["basket"].combine_chunks()
        users = baskets["user"].take(pc.list_parent_indices(contents))
        rows = pa.Table.from_struct_array(contents.flatten()).append_column(
            "user", users
        )
        game_ids, inverse, counts = np.unique(
            rows["game_id"], return_inverse=True, return_counts=True
        )
        keep_mask = counts >= min_users
        return cls(
            rows, game_ids[keep_mask], (np.cumsum(keep_mask) - 1)[inverse]
        ).where(keep_mask[inverse])

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array."""
        return np.asarray(self.rows[name])

    def per_game(self, name: str) -> np.ndarray:
        """Return one value per game from a column that is constant within each game."""
        values = np.empty(len(self.game_ids))
        values[self.slots] = self.column(name)
        return values

    def is_of(self, users: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that belong to ``users``."""
        return np.isin(self.column("user"), users)

    def dense(self, users: np.ndarray, name: str | None = None) -> np.ndarray:
        """Build a dense user-by-game matrix for ``users``, which must be sorted.

        Cells hold the value of column ``name`` (1 if omitted), or 0 where there is no row.
        """
        subset = self.where(self.is_of(users))
        matrix = np.zeros((len(users), len(self.game_ids)))
        matrix[users.searchsorted(subset.column("user")), subset.slots] = (
            subset.column(name) if name else 1
        )
        return matrix

    def where(self, mask: np.ndarray) -> "Half":
        """Filter rows by ``mask``, preserving their slots."""
        return Half(self.rows.filter(mask), self.game_ids, self.slots[mask])


class Tile:
    """An in-memory tile or shard. Unsharded tiles drop games with fewer than ``min_users`` rows."""

    def __init__(self, baskets: pa.Table, min_users: int):
        self.blocks = baskets["low"][0].as_py(), baskets["high"][0].as_py()
        self.is_whole = baskets["shards"][0].as_py() == 1
        self.low, self.high = (
            Half.of(
                filter_equal(baskets, "block", block), min_users if self.is_whole else 1
            )
            for block in self.blocks
        )

    def directions(self, matrix: np.ndarray) -> list[tuple[Half, Half, np.ndarray]]:
        """Return both orientations of a low-by-high matrix, or just one for a diagonal tile."""
        orientations = [(self.low, self.high, matrix), (self.high, self.low, matrix.T)]
        return orientations[: len(set(self.blocks))]


def sum_shard_products(
    shards: DataFrame, multiply: Callable[[Tile], np.ndarray]
) -> DataFrame:
    """Sum each tile's shard products by ``game_id`` and ``other_id``, keeping positive totals.

    Shards emit one matrix row per game instead of individual pairs. A game's rows are summed
    incrementally, so memory use does not grow with the number of shards.
    """
    block_size = Limit.TILE_GAMES.of(shards)

    def compute_partial_product(baskets: pa.Table) -> pa.Table:
        tile = Tile(baskets, 1)
        game_ids = tile.low.game_ids
        other_ids = tile.high.game_ids
        matrix = np.zeros((len(game_ids), block_size))
        matrix[:, other_ids % block_size] = np.where(
            game_ids[:, None] < other_ids, multiply(tile), 0
        )
        key_columns = {
            name: pa.repeat(baskets[name][0], len(game_ids)) for name in TILE_KEYS
        }
        return pa.table(
            {**key_columns, "game_id": game_ids, "line": to_binary_array(matrix)}
        )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(block_size)
        for batch in batches:
            totals += from_binary_array(pa.table(batch)["line"]).sum(axis=0)
        [slots] = np.nonzero(totals > 0)
        low, high, game_id = (
            pa.repeat(batch[name][0], len(slots)) for name in (*TILE_KEYS, "game_id")
        )
        other_ids = batch["high"][0].as_py() * block_size + slots
        yield pa.record_batch(
            [low, high, game_id, other_ids, totals[slots]],
            [*TILE_KEYS, "a", "b", "total"],
        )

    partials = shards.groupBy(SHARD_KEYS).applyInArrow(
        compute_partial_product, _PRODUCT_ROW_SCHEMA
    )
    summed = partials.groupBy(*TILE_KEYS, "game_id").applyInArrow(
        sum_partials, _TOTALS_SCHEMA
    )
    return summed.selectExpr(
        *TILE_KEYS, "stack(2, a, b, b, a) AS (game_id, other_id)", "total"
    )


def iter_same_user_pairs(
    left: Half, right: Half
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of left and right rows that share a user, in bounded batches."""
    left_users = left.column("user")
    right_users = right.column("user")
    for span in spans(len(left_users), _ROW_BATCH_SIZE):
        starts = right_users.searchsorted(left_users[span])
        counts = right_users.searchsorted(left_users[span], "right") - starts
        offsets = np.repeat(starts - (np.cumsum(counts) - counts), counts)
        yield np.repeat(np.arange(span.start, span.stop), counts), np.arange(
            len(offsets)
        ) + offsets


def cooccurrence_matrix(
    left: Half, right: Half, weight_col: str | None = None
) -> np.ndarray:
    """Count the common users of each left-right game pair, or sum the products of their weights."""
    matrix = np.zeros((len(left.game_ids), len(right.game_ids)))
    for users in heavy_user_batches(left, right):
        matrix += left.dense(users, weight_col).T @ right.dense(users, weight_col)
        right = right.where(~right.is_of(users))
    weights = (
        (left.column(weight_col), right.column(weight_col)) if weight_col else None
    )
    for left_idx, right_idx in iter_same_user_pairs(left, right):
        flat_idx = left.slots[left_idx] * matrix.shape[1] + right.slots[right_idx]
        np.add.at(
            matrix.ravel(),
            flat_idx,
            weights[0][left_idx] * weights[1][right_idx] if weights else 1.0,
        )
    return matrix


def heavy_user_batches(left: Half, right: Half) -> list[np.ndarray]:
    """Return bounded batches of users for whom a dense product is cheaper than enumerating pairs."""
    (left_users, n_left), (right_users, n_right) = (
        np.unique(half.column("user"), return_counts=True) for half in (left, right)
    )
    users, left_idx, right_idx = np.intersect1d(
        left_users, right_users, assume_unique=True, return_indices=True
    )
    users = users[
        n_left[left_idx] * n_right[right_idx] * _DENSE_SPEEDUP
        > len(left.game_ids) * len(right.game_ids)
    ]
    return [users[span] for span in spans(len(users), _ROW_BATCH_SIZE)]
