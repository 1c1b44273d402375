"""Distributed top-k inner product search that avoids materializing a cross join.

*Queries* and *targets* are tables of ``key``, ``vector`` and ``offset``; a pair's score is the dot
product plus both offsets. Queries are hash-partitioned into blocks and targets into shards. Each
*tile* multiplies one block by one shard and returns only the top matches per query, so neither
side has to be small. Each excluded pair is routed to the single tile that would have scored it.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from playfactor.functions.arrays import (
    top_k_per_group,
    find_indices,
    filter_equal,
    spans,
    to_matrix,
    nonzero_indices,
)
from playfactor.functions.randomness import hash_bucket
from playfactor.operators.ranking import top_per_group
from playfactor.runtime import (
    Limit,
    get_parallelism,
    count_partitions_needed,
    checkpoint_with_metrics,
    union_all,
)

_MATCH_SCHEMA = "query bigint, place int, target bigint, score double"
_COUNTS_SCHEMA = "query bigint, target bigint, n_rivals bigint, n_above bigint"
_QUERY, _TARGET, _BLOCKED, _PROBE = range(4)

# Maximum number of queries and of pairs that a task scores per chunk.
_CHUNK_QUERIES = 128
_CHUNK_PAIRS = 1 << 21
# The top (factor * limit) candidates are scored first to get a threshold for pruning the rest.
_INITIAL_SCAN_FACTOR = 12
# Rounding in a matrix product can vary by position. Scores within this relative tolerance
# are recomputed in a fixed summation order before they are compared.
_SCORE_TOLERANCE = 1e-12


def find_top_matches(
    queries: DataFrame,
    targets: DataFrame,
    limit: int,
    excluded_pairs: DataFrame | None = None,
    alignment: float = 1.0,
) -> DataFrame:
    """Return the top matches for each ``query`` as ``place``, ``target`` and ``score``.

    Ties go to the smaller key. ``excluded_pairs`` lists ``query`` and ``target`` pairs to skip.
    A target is pruned if it could not rank in the top ``limit`` even with a cosine similarity of
    ``alignment`` to the query. At 1 the search is exact; lower values prune more and may miss a
    few matches.
    """
    n_blocks, n_shards = _compute_grid_size(queries, targets, excluded_pairs)
    rows = _TileGrid(lit(n_blocks), lit(n_shards)).rows(
        queries, targets, excluded_pairs
    )
    matches = _apply_per_tile(
        rows,
        n_blocks * n_shards,
        lambda t: _search_tile(t, limit, alignment),
        _MATCH_SCHEMA,
    )
    return matches if n_shards == 1 else merge_matches(matches, limit)


def find_matches_within_cells(
    queries: DataFrame, targets: DataFrame, n_cells: int, limit: int
) -> DataFrame:
    """Return each query's top matches in every ``cell`` it is assigned to, without merging them.

    Oversized cells are split into their own tile grid.
    """
    max_group_rows = Limit.GROUP_ROWS.of(queries)
    cell_assignments = queries.selectExpr("cell", "true AS asks").union(
        targets.selectExpr("cell", "false")
    )
    cell_sizes = checkpoint_with_metrics(
        cell_assignments.groupBy("cell").agg(
            expr(f"int(count_if(asks) DIV {max_group_rows} + 1) AS blocks"),
            expr(f"int(count_if(NOT asks) DIV {max_group_rows} + 1) AS shards"),
            count("*").alias("size"),
        ),
        size=F.sum("size"),
    )
    queries, targets = (
        df.join(cell_sizes.for_join(), "cell") for df in (queries, targets)
    )
    rows = _TileGrid(col("blocks"), col("shards")).rows(queries, targets)
    rows = rows.selectExpr(
        "key", "vector", "offset", "role", f"cell + {n_cells}L * tile AS tile"
    )
    n_tasks = max(
        get_parallelism(rows),
        count_partitions_needed(
            cell_sizes.measures["size"] or 0, Limit.BLOCK_ROWS.of(rows)
        ),
    )
    return _apply_per_tile(
        rows, n_tasks, lambda tile: _search_tile(tile, limit, 1.0), _MATCH_SCHEMA
    )


def merge_matches(matches: DataFrame, limit: int) -> DataFrame:
    """Re-rank matches from multiple tiles and keep the top ``limit`` per query."""
    return top_per_group(matches, ["query"], [desc("score"), "target"], limit)


def count_higher_scores(
    queries: DataFrame, targets: DataFrame, excluded_pairs: DataFrame, probes: DataFrame
) -> DataFrame:
    """Count the targets that outscore each probe (``query``, ``target``, ``score``).

    ``n_rivals`` counts the query's non-excluded targets; ``n_above`` counts those scoring higher.
    """
    n_blocks, n_shards = _compute_grid_size(queries, targets, excluded_pairs)
    grid = _TileGrid(lit(n_blocks), lit(n_shards))
    probe_rows = probes.selectExpr("query AS key", "target", "score AS offset")
    rows = union_all(
        [
            grid.rows(queries, targets, excluded_pairs),
            grid.to_every_shard(probe_rows, _PROBE),
        ]
    )
    counts = _apply_per_tile(
        rows, n_blocks * n_shards, _count_higher_in_tile, _COUNTS_SCHEMA
    )
    if n_shards == 1:
        return counts
    totals = (F.sum(column).alias(column) for column in ("n_rivals", "n_above"))
    return counts.groupBy("query", "target").agg(*totals)


def _compute_grid_size(
    queries: DataFrame, targets: DataFrame, excluded_pairs: DataFrame | None
) -> tuple[int, int]:
    """Return block and shard counts that keep tiles within the row limits and use all cores."""
    tables = {_QUERY: queries, _TARGET: targets, _BLOCKED: excluded_pairs}
    role_dfs = [
        df.selectExpr(f"{role} role") for role, df in tables.items() if df is not None
    ]
    counts = (expr(f"count_if(role = {role})") for role in tables)
    n_queries, n_targets, n_excluded = union_all(role_dfs).agg(*counts).first()
    n_shards = count_partitions_needed(n_targets, Limit.GROUP_ROWS.of(targets))
    n_blocks = max(
        count_partitions_needed(n_queries, Limit.GROUP_ROWS.of(queries)),
        count_partitions_needed(n_excluded / n_shards, Limit.BLOCK_ROWS.of(queries)),
        min(
            get_parallelism(queries) // n_shards,
            count_partitions_needed(n_queries, _CHUNK_QUERIES),
        ),
    )
    return n_blocks, n_shards


class _TileGrid(NamedTuple):
    """Tags rows with their ``role`` and the ``tile`` ID for their block and shard."""

    blocks: Column
    shards: Column

    def rows(
        self,
        queries: DataFrame,
        targets: DataFrame,
        excluded_pairs: DataFrame | None = None,
    ) -> DataFrame:
        last_tile = self.blocks * self.shards - 1
        target_tiles = explode(
            sequence(hash_bucket(self.shards, "key"), last_tile, self.shards)
        )
        tiled_dfs = [
            self.to_every_shard(queries, _QUERY),
            self._place(targets, _TARGET, target_tiles),
        ]
        if excluded_pairs is not None:
            # Dropping unknown targets caps a query's exclusions per tile at the shard size.
            matched_pairs = excluded_pairs.join(
                targets.selectExpr("key AS target"), "target", "left_semi"
            )
            pairs = matched_pairs.selectExpr(
                "bigint(query) AS key", "bigint(target) AS target"
            )
            tile = self._first_tile() + hash_bucket(self.shards, "target")
            tiled_dfs.append(self._place(pairs, _BLOCKED, tile))
        return union_all(tiled_dfs)

    def to_every_shard(self, rows: DataFrame, role: int) -> DataFrame:
        first_tile = self._first_tile()
        return self._place(
            rows, role, explode(sequence(first_tile, first_tile + self.shards - 1))
        )

    def _first_tile(self) -> Column:
        return hash_bucket(self.blocks, lit("block"), "key") * self.shards

    @staticmethod
    def _place(rows: DataFrame, role: int, tile: Column) -> DataFrame:
        return rows.select("*", lit(role).alias("role"), tile.alias("tile"))


def _apply_per_tile(
    rows: DataFrame, n_tasks: int, tile_func: Callable, schema: str
) -> DataFrame:
    # Replace null arrays with empty ones: Spark's Arrow writer is quadratic on consecutive nulls.
    vector = coalesce("vector", array())
    task = expr(f"int(tile % {n_tasks})")
    return (
        rows.withColumns({"vector": vector, "task": task})
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(tile_func, schema)
    )


class _TileVectors:
    """A tile's queries or targets, sorted by ascending vector norm."""

    def __init__(self, rows: pa.Table):
        vectors = to_matrix(rows["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((rows["key"], norms))
        self.keys = np.asarray(rows["key"])[order]
        self.offsets = np.asarray(rows["offset"])[order]
        self.vectors = vectors[order]
        self.norms = norms[order]

    def __len__(self) -> int:
        return len(self.keys)


class _Tile:
    """Scores one block of queries against one shard of targets.

    ``slack`` is an upper bound on the rounding difference between two ways of computing a score.
    """

    def __init__(self, rows: pa.Table):
        self.queries = queries = _TileVectors(filter_equal(rows, "role", _QUERY))
        self.targets = targets = _TileVectors(filter_equal(rows, "role", _TARGET))
        self.strip_size = min(_CHUNK_QUERIES, _CHUNK_PAIRS // (len(targets) + 1) + 1)
        score_bound = queries.norms.max(initial=0) * targets.norms.max(initial=0)
        score_bound += sum(
            np.abs(vectors.offsets).max(initial=0) for vectors in (queries, targets)
        )
        self.slack = _SCORE_TOLERANCE * score_bound
        self.blocked = np.empty((2, 0), np.intp)
        if (excluded_pairs := filter_equal(rows, "role", _BLOCKED)).num_rows:
            query_idx = find_indices(excluded_pairs["key"], queries.keys)
            target_idx = find_indices(excluded_pairs["target"], targets.keys)
            self.blocked = np.stack([query_idx, target_idx])[:, np.argsort(query_idx)]

    def scores(self, chunk: slice, candidates: np.ndarray) -> np.ndarray:
        """Score a chunk of queries against candidate targets; excluded pairs score ``-inf``."""
        if not len(candidates):
            return np.empty((chunk.stop - chunk.start, 0))
        scores = self.queries.vectors[chunk] @ self.targets.vectors[candidates].T
        scores += self.targets.offsets[candidates]
        scores += self.queries.offsets[chunk, None]
        target_to_column = np.full(len(self.targets), -1)
        target_to_column[candidates] = np.arange(len(candidates))
        start, end = self.blocked[0].searchsorted([chunk.start, chunk.stop])
        query_idx, target_idx = self.blocked[:, start:end]
        is_scored = target_to_column[target_idx] >= 0
        scores[
            query_idx[is_scored] - chunk.start, target_to_column[target_idx[is_scored]]
        ] = -np.inf
        return scores

    def exact_scores(self, query_idx: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
        """Score individual pairs using the same summation order as the SQL expression."""
        components = zip(self.queries.vectors.T, self.targets.vectors.T)
        dot_product = sum(
            left[query_idx] * right[target_idx] for left, right in components
        )
        return (
            self.queries.offsets[query_idx]
            + self.targets.offsets[target_idx]
            + dot_product
        )

    def contenders(self, chunk: slice, limit: int, alignment: float) -> np.ndarray:
        """Return the targets with the highest score bounds, plus any that could displace them."""
        max_query_norm = self.queries.norms[chunk].max()
        upper_bounds = (
            self.targets.offsets + alignment * max_query_norm * self.targets.norms
        )
        n_initial = min(_INITIAL_SCAN_FACTOR * limit, len(upper_bounds))
        initial_idx = np.argpartition(upper_bounds, -n_initial)[-n_initial:]
        thresholds = (
            _kth_largest(self.scores(chunk, initial_idx), limit)
            - self.queries.offsets[chunk]
        )
        return np.flatnonzero(
            upper_bounds
            >= min(thresholds.min() - self.slack, upper_bounds[initial_idx].min())
        )


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, -k, axis=1)[:, -k]


def _search_tile(rows: pa.Table, limit: int, alignment: float) -> pa.Table:
    tile = _Tile(rows)
    if not len(tile.queries) or not len(tile.targets):
        return pa.table({})
    limit, matches = min(limit, len(tile.targets)), []
    for chunk in spans(len(tile.queries), tile.strip_size):
        candidates = tile.contenders(chunk, limit, alignment)
        scores = tile.scores(chunk, candidates)
        # A finite threshold filters out excluded pairs even when fewer than `limit` others remain.
        thresholds = np.maximum(
            _kth_largest(scores, limit) - tile.slack, np.finfo(float).min
        )
        row, column = nonzero_indices(scores >= thresholds[:, None])
        query = chunk.start + row
        target = candidates[column]
        exact_scores = tile.exact_scores(query, target)
        query = tile.queries.keys[query]
        target = tile.targets.keys[target]
        top_idx, ranks = top_k_per_group(row, exact_scores, target, limit)
        matches.append((query[top_idx], ranks, target[top_idx], exact_scores[top_idx]))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query", "place", "target", "score"]
    )


def _count_higher_in_tile(rows: pa.Table) -> pa.Table:
    probes = filter_equal(rows, "role", _PROBE)
    if not probes.num_rows:
        return pa.table({})
    # Drop queries that have no probe so that a chunk of N probes spans at most N queries.
    is_unprobed = (np.asarray(rows["role"]) == _QUERY) & (
        find_indices(rows["key"], probes["key"]) < 0
    )
    tile = _Tile(rows.filter(~is_unprobed))
    probe_query_idx = find_indices(probes["key"], tile.queries.keys)
    probes = probes.take(np.argsort(probe_query_idx))
    probe_query_idx = np.sort(probe_query_idx)
    probe_scores = np.asarray(probes["offset"])
    n_eligible, n_above = np.zeros((2, len(probe_query_idx)), np.int64)
    for chunk in spans(len(probe_query_idx), tile.strip_size):
        query_idx = probe_query_idx[chunk]
        thresholds = probe_scores[chunk]
        scores = tile.scores(
            slice(query_idx[0], query_idx[-1] + 1), np.arange(len(tile.targets))
        )
        n_eligible[chunk] = np.count_nonzero(scores > -np.inf, axis=1)[
            query_idx - query_idx[0]
        ]
        scores = scores[query_idx - query_idx[0]]
        is_clearly_above = scores > (thresholds + tile.slack)[:, None]
        probe_idx, target_idx = nonzero_indices(
            (scores > (thresholds - tile.slack)[:, None]) ^ is_clearly_above
        )
        confirmed_idx = probe_idx[
            tile.exact_scores(query_idx[probe_idx], target_idx) > thresholds[probe_idx]
        ]
        n_above[chunk] = np.count_nonzero(is_clearly_above, axis=1) + np.bincount(
            confirmed_idx, minlength=len(thresholds)
        )
    counts = {"n_rivals": n_eligible, "n_above": n_above}
    return pa.table({"query": probes["key"], "target": probes["target"], **counts})
