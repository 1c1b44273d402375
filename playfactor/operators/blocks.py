"""Partition ratings into user blocks and run alternating least squares sweeps over them.

Ratings stay cached in their blocks and only per-game rows are shuffled. A sweep has two stages.
First, each block solves its users from the current game vectors and emits one row of partial sums
per game. Then the sums are aggregated by game and solved, and each solution is sent back to the
contributing blocks. A hot game therefore costs one row per block, regardless of its rating count.

A *wide* user, with more ratings than the group limit, is salted across several blocks. Their
partial sums are aggregated and sent back in the same way before the blocks solve them.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count_if, expr, lit

from playfactor.functions.arrays import (
    from_binary_array,
    serialize_arrays,
    find_indices,
    filter_equal,
    spans,
    to_binary_array,
    to_list_array,
    to_matrix,
    deserialize_arrays,
)
from playfactor.functions.randomness import hash_bucket
from playfactor.runtime import (
    Limit,
    cached,
    checkpoint,
    broadcast_if_small,
    count_partitions_needed,
    checkpoint_with_metrics,
)
from playfactor.sides import INDEX_COLUMNS

# Each sums or solution row describes a game, a user, or a partial total over users or games.
# When a solution row is replicated to several blocks, one copy is flagged with is_first.
_SUMS_SCHEMA = "kind string, key bigint, block int, sums binary"
_SOLUTION_SCHEMA = (
    "kind string, key bigint, block int, is_first boolean, values array<double>"
)
_GAME, _USER, _TOTAL = "game", "user", "total"
_PACKED_BLOCK_SCHEMA = (
    "block int, wide_only boolean, games array<bigint>, ratings binary"
)

# Small inputs are split into up to this many blocks before any block reaches its size limit.
_EARLY_BLOCKS = 8
# Each block replicates its partial total to every game bucket, so cap the number of buckets.
_MAX_BUCKETS = 4096
# Solving allocates several matrices per user, so users are batched to bound memory usage.
_USER_BATCH_SIZE = 1024

# One row per user or game, and their contribution to that side's total (empty if there is none).
RowsAndPartialTotal = tuple[np.ndarray, np.ndarray]


class UserBlocks(NamedTuple):
    """Ratings with their assigned ``block`` and their user's ``is_wide`` flag."""

    rows: DataFrame
    n_blocks: int
    has_wide: bool


def partition_by_user(
    ratings: DataFrame, n_blocks: int | None = None, group_rows: int | None = None
) -> UserBlocks:
    """Assign ratings to blocks by user, salting users who exceed the group limit."""
    group_rows = group_rows or Limit.GROUP_ROWS.of(ratings)
    block_rows = Limit.BLOCK_ROWS.of(ratings)
    is_wide = col("count") > group_rows
    users = checkpoint_with_metrics(
        ratings.groupBy("user_index").count(), n=F.sum("count"), wide=count_if(is_wide)
    )
    n_rows = users.measures["n"] or 0
    has_wide = users.measures["wide"] > 0
    min_blocks = min(_EARLY_BLOCKS, 2 * count_partitions_needed(n_rows, group_rows))
    n_blocks = n_blocks or max(
        min_blocks,
        count_partitions_needed(n_rows, block_rows),
        count_partitions_needed(users.n_rows, group_rows),
    )
    if has_wide:
        with_counts = ratings.join(
            broadcast_if_small(users.rows.where(is_wide)), "user_index", "left"
        )
    else:
        with_counts = ratings.withColumn("count", lit(None).cast("bigint"))
    salt = coalesce(hash_bucket(ceil(col("count") / group_rows), "game_index"), lit(0))
    block = (hash_bucket(n_blocks, "user_index") + salt) % n_blocks
    with_blocks = with_counts.withColumns(
        {"block": block, "is_wide": col("count").isNotNull()}
    )
    return UserBlocks(with_blocks.drop("count"), n_blocks, has_wide)


class Block:
    """A deserialised block within a task: each rating's target and local user and game indices.

    ``game_values`` holds each game's current vector. ``game_total`` is the total over all games
    from the previous solve, or 0 before the first.
    """

    def __init__(self, packed_block: pa.Table, solution: pa.Table):
        self.number = packed_block["block"][0].as_py()
        ratings = deserialize_arrays(packed_block["ratings"][0].as_py())
        self.user_keys, self.users, self.game_keys, self.games, self.targets = ratings
        self.n_users, self.n_games = len(self.user_keys), len(self.game_keys)
        games = filter_equal(solution, "kind", _GAME)
        self.game_values = to_matrix(games["values"])[
            find_indices(self.game_keys, games["key"])
        ]
        subtotals = filter_equal(solution, "kind", _TOTAL).sort_by("key")
        self.game_total = (
            to_matrix(subtotals["values"]).sum(axis=0)
            if len(subtotals)
            else np.zeros(1)
        )
        self.wide_users = filter_equal(solution, "kind", _USER)


class Objective(Protocol):
    """An objective whose user and game vectors can be solved from sums over their ratings."""

    def user_sums(self, block: Block) -> np.ndarray:
        """Return one row of sums per user in the block."""

    def solve_users(self, sums: np.ndarray, game_total: np.ndarray) -> np.ndarray:
        """Return one user vector per row of sums."""

    def game_sums(self, block: Block, users: np.ndarray) -> RowsAndPartialTotal:
        """Return one row of sums per game in the block, and its partial total over users."""

    def solve_games(
        self, sums: np.ndarray, user_total: np.ndarray
    ) -> RowsAndPartialTotal:
        """Return one game vector per row of sums, and the partial total over those games."""


@contextmanager
def rating_blocks(ratings: DataFrame) -> Iterator["RatingBlocks"]:
    """Cache the user index, game index and ``target`` columns, packed into one row per block."""
    indices = (col(index).cast("bigint") for index in INDEX_COLUMNS)
    user_blocks = partition_by_user(ratings.select(*indices, "target"))
    packed_blocks = (
        user_blocks.rows.repartitionById(user_blocks.n_blocks, "block")
        .groupBy("block")
        .applyInArrow(_pack_ratings, _PACKED_BLOCK_SCHEMA)
        .repartitionById(user_blocks.n_blocks, "block")
        .sortWithinPartitions("block")
    )
    with cached(packed_blocks):
        yield RatingBlocks(packed_blocks, user_blocks.n_blocks, user_blocks.has_wide)


class RatingBlocks(NamedTuple):
    """Cached rating blocks. Current game vectors are passed separately as a solution DataFrame."""

    cells: DataFrame
    n_blocks: int
    has_wide: bool

    def start(self, values: Column) -> DataFrame:
        """Build the initial solution; ``values`` computes each game's vector from ``game_index``."""
        routes = self.cells.where("NOT wide_only").selectExpr(
            "block", "explode(games) game_index"
        )
        solution = routes.select(lit(_GAME), "game_index", "block", lit(False), values)
        return checkpoint(solution.toDF("kind", "key", "block", "is_first", "values"))

    def sweep(self, solution: DataFrame, objective: Objective) -> DataFrame:
        """Solve all users and then all games. The result is lazy; checkpoint it periodically."""
        compute_sums = partial(
            _game_sums, objective=objective, n_buckets=self._n_buckets()
        )
        sums = self._in_blocks(
            self._with_wide_users(solution, objective), compute_sums, _SUMS_SCHEMA
        )
        return self._add_up(sums, objective.solve_games)

    def users(self, solution: DataFrame, objective: Objective) -> DataFrame:
        """Return each ``user_index`` with its ``values``, solved from the given game vectors."""
        solution = self._with_wide_users(solution, objective)
        schema = "user_index bigint, values array<double>"
        return checkpoint(
            self._in_blocks(
                solution, partial(_user_solutions, objective=objective), schema
            )
        )

    @staticmethod
    def games(solution: DataFrame) -> DataFrame:
        """Return each ``game_index`` with its ``values`` after a sweep."""
        deduplicated = solution.where(f"kind = '{_GAME}' AND is_first")
        return deduplicated.selectExpr("key AS game_index", "values")

    @staticmethod
    def game_total() -> Column:
        """Return an aggregate expression for the first element of a solution's total over games."""
        return expr(f"sum(IF(kind = '{_TOTAL}' AND is_first, values[0], 0))")

    def _n_buckets(self) -> int:
        return min(self.n_blocks, _MAX_BUCKETS)

    def _with_wide_users(self, solution: DataFrame, objective: Objective) -> DataFrame:
        if not self.has_wide:
            return solution
        solution = checkpoint(solution)
        compute_sums = partial(_user_sums, objective=objective)
        sums = self._in_blocks(solution, compute_sums, _SUMS_SCHEMA, wide_only=True)
        return solution.union(self._add_up(sums, lambda sums, total: (sums, total)))

    def _in_blocks(
        self, solution: DataFrame, func: Callable, schema: str, wide_only: bool = False
    ) -> DataFrame:
        def process_block(packed_block: pa.Table, messages: pa.Table) -> pa.Table:
            return (
                func(Block(packed_block, messages))
                if packed_block.num_rows
                else pa.table({})
            )

        packed_blocks = self.cells.where(f"wide_only = {wide_only}").select(
            "block", "ratings"
        )
        repartitioned = solution.repartitionById(self.n_blocks, "block")
        return (
            packed_blocks.groupBy("block")
            .cogroup(repartitioned.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _add_up(self, sums: DataFrame, solve: Callable) -> DataFrame:
        bucket_expr = (
            f"int(IF(kind = '{_TOTAL}', key, pmod(xxhash64(key), {self._n_buckets()})))"
        )
        return (
            sums.selectExpr("*", f"{bucket_expr} AS bucket")
            .repartitionById(self._n_buckets(), "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda messages: _reduce_and_solve(messages, solve), _SOLUTION_SCHEMA
            )
        )


def _pack_ratings(ratings: pa.Table) -> pa.Table:
    """Pack a block into one row, plus a second row with only its wide users' ratings, if any."""
    ratings = ratings.sort_by(
        [("user_index", "ascending"), ("game_index", "ascending")]
    )
    packed_rows = []
    for wide_only, rows in (
        (False, ratings),
        (True, ratings.filter(ratings["is_wide"])),
    ):
        if rows.num_rows:
            users, games = (
                np.unique(rows[index], return_inverse=True) for index in INDEX_COLUMNS
            )
            key_columns = {"block": rows["block"][:1], "wide_only": [wide_only]}
            payload = {
                "games": [games[0]],
                "ratings": [serialize_arrays(*users, *games, rows["target"])],
            }
            packed_rows.append(pa.table(key_columns | payload))
    return pa.concat_tables(packed_rows)


def _build_messages(
    kind: str, keys: np.ndarray, block_ids: np.ndarray | int, **payload
) -> pa.Table:
    key_columns = {"key": keys, "block": np.full(len(keys), block_ids, np.int32)}
    return pa.table({"kind": pa.repeat(kind, len(keys)), **key_columns, **payload})


def _solve_users(block: Block, objective: Objective) -> np.ndarray:
    sums = objective.user_sums(block)
    if block.wide_users.num_rows:
        wide_indices = find_indices(block.wide_users["key"], block.user_keys)
        sums[wide_indices] = to_matrix(block.wide_users["values"])
    batches = spans(len(sums), _USER_BATCH_SIZE)
    return np.concatenate(
        [objective.solve_users(sums[batch], block.game_total) for batch in batches]
    )


def _user_sums(block: Block, objective: Objective) -> pa.Table:
    sums = to_binary_array(objective.user_sums(block))
    return _build_messages(_USER, block.user_keys, block.number, sums=sums)


def _user_solutions(block: Block, objective: Objective) -> pa.Table:
    is_first = np.ones(block.n_users, bool)
    is_first[find_indices(block.wide_users["key"], block.user_keys)] = block.wide_users[
        "is_first"
    ]
    values = to_list_array(_solve_users(block, objective)[is_first])
    return pa.table({"user_index": block.user_keys[is_first], "values": values})


def _game_sums(block: Block, objective: Objective, n_buckets: int) -> pa.Table:
    sums, subtotal = objective.game_sums(block, _solve_users(block, objective))
    messages = [
        _build_messages(
            _GAME, block.game_keys, block.number, sums=to_binary_array(sums)
        )
    ]
    if len(subtotal):
        subtotals = to_binary_array(np.tile(subtotal, (n_buckets, 1)))
        messages.append(
            _build_messages(_TOTAL, np.arange(n_buckets), block.number, sums=subtotals)
        )
    return pa.concat_tables(messages)


def _reduce_and_solve(messages: pa.Table, solve: Callable) -> pa.Table:
    """Reduce sums by key in deterministic order, solve, and reply to each contributing block."""
    messages = messages.sort_by([("key", "ascending"), ("block", "ascending")])
    is_subtotal = np.asarray(pc.equal(messages["kind"], _TOTAL))
    entity_sums = messages.filter(~is_subtotal)
    subtotals = messages.filter(is_subtotal)
    if not entity_sums.num_rows:
        return pa.table({})
    keys = np.asarray(entity_sums["key"])
    is_first = np.r_[True, keys[1:] != keys[:-1]]
    sums = np.add.reduceat(
        from_binary_array(entity_sums["sums"]), np.flatnonzero(is_first)
    )
    values, subtotal = solve(sums, from_binary_array(subtotals["sums"]).sum(axis=0))

    def build_replies(
        recipients: pa.Table, is_first: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        key_columns = {name: recipients[name] for name in ("kind", "key", "block")}
        return pa.table(
            {**key_columns, "is_first": is_first, "values": to_list_array(values)}
        )

    if len(subtotal) and not subtotals.num_rows:
        # No block needs this total, so emit a single copy for metrics collection.
        subtotals = _build_messages(_TOTAL, keys[:1], entity_sums["block"][0].as_py())
    return pa.concat_tables(
        [
            build_replies(entity_sums, is_first, values[np.cumsum(is_first) - 1]),
            build_replies(
                subtotals,
                np.arange(len(subtotals)) == 0,
                np.tile(subtotal, (len(subtotals), 1)),
            ),
        ]
    )
