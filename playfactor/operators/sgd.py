"""Distributed per-rating stochastic gradient descent (SGD).

The exact schedules process ratings by user, and by game within each user:

``shuffled``
    Users and games are each in a pseudorandom order that depends only on the seed and their index.
``ordered``
    Users and games are each sorted by ascending index.

Updates that share neither a user nor a game commute. Both orderings are therefore range-partitioned
into blocks, and each anti-diagonal of the resulting grid runs as one *wave* of parallel tasks
(based on Gemulla et al., KDD 2011). The result is the same for any grid. A hot game is spread over
all user blocks and a hot user over all game blocks. Ratings and user weights stay in their
partition, while game weights are shuffled to the tasks that need them; see
:mod:`playfactor.operators.waves`.

User blocks are grouped into *cohorts*, each with as many blocks as there are game blocks. Cohorts
are pipelined: one starts while the previous one finishes, so all tasks stay busy and a user's
weights are held only while they are being trained.

``averaged``
    A single wave: each user block trains its own replica of its games, and the replicas are merged
    (based on McDonald et al., NAACL 2010). This is not equivalent to any serial order, but scales
    to any number of tasks because updates to the most rated game are no longer sequential.
"""

import math
from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    least,
    lit,
    percentile_approx,
    sort_array,
    when,
)

from playfactor.functions.arrays import (
    serialize_arrays,
    to_list_array,
    to_matrix,
    deserialize_arrays,
)
from playfactor.functions.numeric import range_index
from playfactor.functions.randomness import hash_bucket, random_bits, uniform
from playfactor.operators.blocks import partition_by_user
from playfactor.operators.visits import (
    Rule,
    schedule_in_index_order,
    schedule_in_random_order,
)
from playfactor.operators.waves import Lanes, train_cell
from playfactor.runtime import (
    Limit,
    cached,
    checkpoint,
    get_parallelism,
    divided,
    broadcast_if_small,
    count_partitions_needed,
    checkpoint_with_metrics,
)
from playfactor.settings import Training
from playfactor.sides import (
    GAME,
    INDEX_COLUMNS,
    ENTITY_KEY,
    SIDES,
    USER,
    Side,
    explode_sides,
    union_sides,
)

_CELL_SCHEMA = "trial int, block int, wave int, ratings binary"
_BLOCK_SCHEMA = (
    "trial int, side string, block int, is_copy boolean, weights binary, loss double"
)
_UNPACKED_SCHEMA = (
    "trial int, block int, model_index bigint, factors array<double>, bias double"
)

# Always allow this many tasks per wave, since the cluster may not have all its executors yet.
_WAVE_TASKS = 12
# Target average cell size as a fraction of the block limit; task overhead dominates smaller cells.
_CELL_FILL = 0.25
# Momentum across a vector's components raises its effective learning rate by roughly this factor.
_FACTOR_LR_MULTIPLIER = 3


class DatasetSizes(NamedTuple):
    """Counts of training ratings, users and games."""

    ratings: int
    users: int
    games: int


class EpochState(NamedTuple):
    """The parameters after an epoch, whether they fit the broadcast limit, and the squared error.

    ``held_out_rmse`` is None unless the schedule computed it during training.
    """

    parameters: DataFrame
    is_small: bool
    loss: float
    held_out_rmse: float | None = None


def run_sgd(
    rows: DataFrame,
    initial_params: DataFrame,
    trials: Sequence[Training],
    epochs: range,
    sizes: DatasetSizes,
    held_out: DataFrame | None = None,
) -> Generator[EpochState]:
    """Train for the given epochs, yielding each epoch's state once it is checkpointed.

    Multiple trials can share the same waves; the first trial's schedule, blocks and seed apply to
    all. ``rows`` contains both index columns and ``targets``: for each trial, the rating minus that
    trial's mean, or NaN to exclude the row. ``initial_params`` contains each ``trial``'s parameters
    for every index in ``rows``. The exact schedules also evaluate ``held_out`` rows, which have the
    same schema, in the partitions that hold their users.
    """
    if trials[0].schedule == "averaged":
        return _run_averaged_sgd(rows, initial_params, trials, epochs)
    return _run_grid_sgd(rows, initial_params, trials, epochs, sizes, held_out)


class BlockGrid(NamedTuple):
    """Ratings with their user ``block``, ``leg`` and ``wave``; parameters with their ``block``.

    A leg spans the waves from the start of one cohort to the start of the next; the last leg runs
    until every cell is processed. A wave has one task for each of the ``width`` game blocks.
    ``place`` holds the expressions for those three columns, for use on other ratings.
    """

    rows: DataFrame
    parameters: DataFrame
    width: int
    cohorts: int
    place: dict[str, Column]


def build_block_grid(
    rows: DataFrame,
    parameters: DataFrame,
    settings: Training,
    sizes: DatasetSizes,
    max_tasks: float = math.inf,
) -> BlockGrid:
    """Partition ratings and parameters into a grid of blocks, based on the target cell size.

    ``max_tasks`` is the number of tasks that can run concurrently. More game blocks than that would
    only add waves for every user.
    """
    block_rows = Limit.BLOCK_ROWS.of(rows)
    n_cells = sizes.ratings / (_CELL_FILL * block_rows)
    min_height = count_partitions_needed(sizes.users, block_rows)
    target_width = math.ceil(min(math.sqrt(n_cells), n_cells / min_height, max_tasks))
    width = settings.blocks or max(
        target_width, count_partitions_needed(sizes.games, block_rows)
    )
    n_cohorts = count_partitions_needed(
        max(sizes.users, sizes.ratings / width), width * block_rows
    )

    partitioner = _build_range_partitioner(
        rows, parameters, settings, {USER: n_cohorts * width, GAME: width}
    )
    user_block, game_block = (partitioner(side, side.index) for side in SIDES)
    leg = least(((user_block + game_block) / width).cast("int"), lit(n_cohorts - 1))
    grid_columns = {
        "block": user_block,
        "leg": leg,
        "wave": user_block + game_block - leg * width,
    }
    user_param_block, game_param_block = (
        partitioner(side, "model_index") for side in SIDES
    )
    param_block = when(USER.matches(), user_param_block).otherwise(game_param_block)
    parameters = parameters.withColumn("block", param_block)
    return BlockGrid(
        rows.withColumns(grid_columns), parameters, width, n_cohorts, grid_columns
    )


def schedule_sort_key(settings: Training, side: Side, index_col: str) -> Column:
    """Return a side's sort key under an exact schedule. Ties are broken by index."""
    if settings.schedule == "ordered":
        return col(index_col)
    return uniform(
        random_bits(settings.seed, f"{side.label} turn", col(index_col).cast("bigint"))
    )


def _run_grid_sgd(
    rows: DataFrame,
    initial_params: DataFrame,
    trials: Sequence[Training],
    epochs: range,
    sizes: DatasetSizes,
    held_out: DataFrame | None,
) -> Generator[EpochState]:
    grid = build_block_grid(
        rows,
        initial_params,
        trials[0],
        sizes,
        max(get_parallelism(rows), _WAVE_TASKS) / len(trials),
    )
    spark = rows.sparkSession
    width = grid.width
    height = grid.cohorts * grid.width
    lanes = Lanes(len(trials), width)
    cohort_id = floor(col("block") / width)

    def split_and_partition(
        packed: DataFrame, split_key: Column, n_splits: int
    ) -> list[RDD]:
        return [
            lanes.place(split)
            for split in stack.enter_context(divided(packed, split_key, n_splits))
        ]

    def persist_until_exit(rdd: RDD) -> RDD:
        stack.callback(rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        return rdd

    def build_cached_cells(
        ratings: DataFrame, split_key: Column, n_splits: int
    ) -> list[RDD]:
        ratings = ratings.withColumn("wave", expr(f"leg * {width} + wave")).drop("leg")
        cell_id = expr(f"block * {width} + wave - block")
        cell_rdds = split_and_partition(
            _build_cells(ratings, cell_id, height * width, trials[0]),
            split_key,
            n_splits,
        )
        return [persist_until_exit(rdd) for rdd in cell_rdds]

    def to_dataframe(*block_rdds: RDD) -> DataFrame:
        records = spark.sparkContext.union([rdd.values() for rdd in block_rdds])
        return spark.createDataFrame(records, _BLOCK_SCHEMA)

    with ExitStack() as stack:
        train_cells = build_cached_cells(grid.rows, col("wave"), height + width - 1)
        val_cells = []
        if held_out is not None:
            held_out = held_out.dropna(subset=INDEX_COLUMNS).withColumns(grid.place)
            val_cells = build_cached_cells(held_out, cohort_id, grid.cohorts)
        train_routes = persist_until_exit(lanes.calls(train_cells))
        val_routes = [persist_until_exit(lanes.calls([rdd])) for rdd in val_cells]
        blocks = grid.parameters.repartitionById(height, "block").groupBy(
            "block", "trial", "side"
        )
        cohorts = split_and_partition(
            blocks.applyInArrow(_pack_block, _BLOCK_SCHEMA), cohort_id, grid.cohorts
        )
        # The first cohort initially contains the game blocks as well.
        games = cohorts[0]
        for epoch in epochs:
            rules = [Rule.of(trial, epoch) for trial in trials]
            user_states, (games, n_bytes, loss) = lanes.run_epoch(
                train_cells, train_routes, cohorts, games, rules
            )
            cohorts = [state.blocks for state in user_states]
            is_small = n_bytes + sum(
                state.n_bytes for state in user_states
            ) <= Limit.BROADCAST_BYTES.of(rows)
            val_rmse = (
                lanes.rmse(val_cells, val_routes, cohorts, games) if val_cells else None
            )
            parameters = _unpack_parameters(
                to_dataframe(*cohorts), to_dataframe(games)
            ).drop("block")
            yield EpochState(parameters, is_small, loss, val_rmse)


def _build_range_partitioner(
    rows: DataFrame,
    entities: DataFrame,
    settings: Training,
    block_counts: dict[Side, int],
) -> Callable[[Side, str], Column]:
    """Return a function that maps a side's index column to a block, by sort key range.

    Random sort keys are uniform, so equal-width ranges suffice. When sorting by index, half of the
    boundaries are quantiles over ratings and half over entities, so that a range holds at most
    twice the average number of either.
    """
    if settings.schedule != "ordered":
        return lambda side, index_col: (
            schedule_sort_key(settings, side, index_col) * block_counts[side]
        ).cast("int")

    def estimate_bounds(side: Side, by_ratings: bool, n_ranges: int) -> Column:
        index = when(
            side.matches() & (col("is_rating") == by_ratings), col("model_index")
        )
        fractions = [(i + 1) / n_ranges for i in range(n_ranges)]
        quantiles = percentile_approx(index, fractions, 100 * n_ranges)
        return coalesce(F.slice(quantiles, 1, n_ranges - 1), array())

    bounds_exprs = [
        sort_array(
            concat(
                estimate_bounds(side, True, n // 2 + 1),
                estimate_bounds(side, False, (n + 1) // 2),
            )
        )
        for side, n in block_counts.items()
    ]
    rating_keys = explode_sides(rows).withColumn("is_rating", lit(True))
    bounds_row = (
        rating_keys.union(entities.select(*ENTITY_KEY, lit(False)))
        .select(bounds_exprs)
        .first()
    )
    bounds_by_side = dict(zip(block_counts, bounds_row))
    return lambda side, index_col: range_index(index_col, bounds_by_side[side])


def _run_averaged_sgd(
    rows: DataFrame,
    initial_params: DataFrame,
    trials: Sequence[Training],
    epochs: range,
) -> Generator[EpochState]:
    partitioned = partition_by_user(
        rows, trials[0].blocks, trials[0].block_user_ratings
    )
    wave = _SingleWave(trials, partitioned.n_blocks)
    # Replicate only rated games and wide users. Every other entity stays packed in a single block.
    updates = explode_sides(partitioned.rows, "block", "is_wide").where(
        GAME.matches() | col("is_wide")
    )
    update_counts = broadcast_if_small(
        updates.groupBy("block", *ENTITY_KEY).agg(count("*").alias("visits"))
    )
    local_params = initial_params.join(update_counts, ENTITY_KEY, "left_anti")
    local_blocks = wave.packed(
        local_params.withColumn("block", hash_bucket(wave.blocks, "model_index"))
    )

    shared_params = initial_params
    with cached(wave.cells(partitioned.rows)) as cells:
        for epoch in epochs:
            replica_blocks = wave.packed(
                shared_params.join(update_counts, ENTITY_KEY)
            ).withColumn("is_copy", lit(True))
            state = local_blocks.union(replica_blocks).withColumn("loss", lit(0.0))
            trained = checkpoint_with_metrics(
                wave.run(cells, state, epoch), loss=F.sum("loss")
            )
            replicas = _unpack_parameters(trained.rows.where("is_copy")).join(
                update_counts, ["block", *ENTITY_KEY]
            )
            local_blocks = trained.rows.where("NOT is_copy")
            shared_params = checkpoint(_merged(shared_params, replicas, trials, epoch))
            parameters = (
                _unpack_parameters(local_blocks)
                .drop("block")
                .unionByName(shared_params)
            )
            yield EpochState(
                parameters, trained.is_small, trained.measures["loss"] or 0.0
            )


def _merged(
    previous_params: DataFrame,
    replicas: DataFrame,
    trials: Sequence[Training],
    epoch: int,
) -> DataFrame:
    """Merge replicas by adding the scaled sum of their deltas to the previous parameters.

    At learning rate r, n updates close about ``1 - exp(-r * n)`` of the distance to the optimum.
    The sum is scaled to match the progress expected from all updates combined. Deltas are therefore
    effectively summed for a rarely rated game and averaged for a popular one, and the result
    depends little on the number of blocks.
    """
    settings = trials[0]
    max_factors = max(trial.latent_factors for trial in trials)
    learning_rates = {
        "factors": _FACTOR_LR_MULTIPLIER * settings.learning_rate(epoch),
        "bias": settings.bias_lr,
    }
    scales = (
        expr(
            f"coalesce(try_divide(expm1(-{r}D * sum(visits)), sum(expm1(-{r}D * visits))), 0)"
        ).alias(f"{name}_scale")
        for name, r in learning_rates.items()
    )
    factor_sums = ", ".join(f"sum(get(factors, {dim}))" for dim in range(max_factors))
    totals = replicas.groupBy("trial", *ENTITY_KEY).agg(
        *scales,
        *map(expr, ("count(*) n", f"array({factor_sums}) sums", "sum(bias) bias_sum")),
    )
    return previous_params.join(totals, ["trial", *ENTITY_KEY]).selectExpr(
        "trial",
        *ENTITY_KEY,
        "transform(factors, (x, dim) -> x + factors_scale * (sums[dim] - n * x)) AS factors",
        "bias + bias_scale * (bias_sum - n * bias) AS bias",
    )


class _SingleWave(NamedTuple):
    """A wave with ``blocks`` tasks per trial, each holding its own replicas of the games."""

    trials: Sequence[Training]
    blocks: int

    def cells(self, rows: DataFrame) -> DataFrame:
        """Pack the ratings into one row per task."""
        rows = rows.withColumn("wave", lit(0))
        packed_cells = _build_cells(rows, col("block"), self.blocks, self.trials[0])
        return self._sent(packed_cells).sortWithinPartitions("task")

    def packed(self, parameters: DataFrame) -> DataFrame:
        """Pack the parameters into one row per trial, side and ``block``."""
        blocks = self._sent(parameters).groupBy("task", "side", "block")
        return blocks.applyInArrow(_pack_block, _BLOCK_SCHEMA)

    def run(self, cells: DataFrame, state: DataFrame, epoch: int) -> DataFrame:
        """Shuffle each parameter block to its task and train on that task's cell."""
        rules = [Rule.of(trial, epoch) for trial in self.trials]
        return (
            cells.groupBy("task")
            .cogroup(self._sent(state).groupBy("task"))
            .applyInArrow(
                lambda cell, blocks: _train_cell_task(cell, blocks, rules),
                _BLOCK_SCHEMA,
            )
        )

    def _sent(self, rows: DataFrame) -> DataFrame:
        with_task_id = rows.selectExpr("*", f"trial * {self.blocks} + block AS task")
        return with_task_id.repartitionById(len(self.trials) * self.blocks, "task")


def _build_cells(
    rows: DataFrame, cell_id: Column, n_cells: int, settings: Training
) -> DataFrame:
    """Pack the ratings into one row per cell and trial, with a precomputed update schedule."""
    if settings.schedule == "averaged":
        sort_keys = {"draw": random_bits(settings.seed, "visit", *INDEX_COLUMNS)}
    else:
        sort_keys = {
            f"{side.label}_turn": schedule_sort_key(settings, side, side.index)
            for side in SIDES
        }
    partitioned = rows.withColumn("cell", cell_id).repartitionById(n_cells, "cell")
    return (
        partitioned.withColumns(sort_keys)
        .groupBy("cell")
        .applyInArrow(_pack_cell, _CELL_SCHEMA)
    )


def _unpack_parameters(
    blocks: DataFrame, game_blocks: DataFrame | None = None
) -> DataFrame:
    """Unpack parameter blocks into one row per user or game.

    Each side is unpacked separately so that a filter can prune one. Games are read from
    ``game_blocks`` if given, and from ``blocks`` otherwise.
    """
    blocks_by_side = {
        USER: blocks,
        GAME: blocks if game_blocks is None else game_blocks,
    }

    def unpack_side(side: Side) -> DataFrame:
        return (
            blocks_by_side[side]
            .where(side.matches())
            .mapInArrow(_unpack_blocks, _UNPACKED_SCHEMA)
        )

    return union_sides(unpack_side)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        indices, weights = deserialize_arrays(block["weights"])
        key_columns = {
            name: np.full(len(indices), block[name], np.int32)
            for name in ("trial", "block")
        }
        bias = weights[:, -2 if block["side"] == "user" else -1]
        value_columns = {
            "model_index": indices,
            "factors": to_list_array(weights[:, :-2]),
            "bias": bias,
        }
        yield pa.record_batch(key_columns | value_columns)


def _pack_block(rows: pa.Table) -> pa.Table:
    """Serialize a block's sorted indices and weights in the layout the SGD updates expect."""
    rows = rows.sort_by("model_index")
    bias_columns = [np.asarray(rows["bias"]), np.ones(rows.num_rows)]
    is_user = rows["side"][0].as_py() == "user"
    weights = np.column_stack(
        [to_matrix(rows["factors"]), *(bias_columns if is_user else bias_columns[::-1])]
    )
    key_columns = {name: rows[name][:1] for name in ("trial", "side", "block")}
    value_columns = {
        "is_copy": [False],
        "weights": [serialize_arrays(rows["model_index"], weights)],
        "loss": [0.0],
    }
    return pa.table(key_columns | value_columns)


def _index_in_schedule_order(
    ratings: pa.Table, side: Side
) -> tuple[np.ndarray, np.ndarray]:
    """Return a side's distinct indices and each rating's position among them.

    Indices are ordered by the schedule's sort key if present, and ascending otherwise.
    """
    indices, first_rows, positions = np.unique(
        ratings[side.index], return_index=True, return_inverse=True
    )
    if f"{side.label}_turn" not in ratings.column_names:
        return indices, positions
    order = np.argsort(
        np.asarray(ratings[f"{side.label}_turn"])[first_rows], kind="stable"
    )
    return indices[order], np.argsort(order)[positions]


def _pack_cell(ratings: pa.Table) -> pa.Table:
    """Serialize a cell's users, games and ratings for each trial, with ratings sorted by step."""
    (users, user_positions), (games, game_positions) = (
        _index_in_schedule_order(ratings, side) for side in SIDES
    )
    index_pairs = np.column_stack([user_positions, len(users) + game_positions])
    random_keys = (
        [np.asarray(ratings["draw"])] if "draw" in ratings.column_names else []
    )
    steps = (
        schedule_in_random_order(index_pairs, *random_keys)
        if random_keys
        else schedule_in_index_order(index_pairs)
    )
    order = np.lexsort((*index_pairs.T, *random_keys, steps))
    packed = []
    for targets in to_matrix(ratings["targets"]).T:
        trial_rows = order[~np.isnan(targets[order])]
        step_starts = np.flatnonzero(np.diff(steps[trial_rows], prepend=-1))
        packed.append(
            serialize_arrays(
                users,
                games,
                index_pairs[trial_rows].astype(np.int32),
                targets[trial_rows],
                step_starts,
            )
        )
    key_columns = {
        name: pa.repeat(ratings[name][0], len(packed)) for name in ("block", "wave")
    }
    return pa.table(
        {
            "trial": np.arange(len(packed), dtype=np.int32),
            **key_columns,
            "ratings": packed,
        }
    )


def _train_cell_task(
    cell: pa.Table, blocks: pa.Table, rules: Sequence[Rule]
) -> pa.Table:
    """Train on a task's cell and return its updated user and game blocks."""
    blocks = blocks.drop_columns("task")
    if not cell.num_rows:
        return blocks
    records = blocks.to_pylist()
    train_cell(cell["ratings"][0].as_py(), records, rules[cell["trial"][0].as_py()])
    return pa.Table.from_pylist(records, blocks.schema)
