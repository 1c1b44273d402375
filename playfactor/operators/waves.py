"""Run an exact SGD epoch in waves, keeping user blocks in place and shuffling only game weights.

Each trial has one partition (a *lane*) per game block. User block ``a`` is assigned to partition
``a % width`` and is trained with game block ``w - a`` in wave ``w``. Pair RDDs are used because
they preserve their partitioner through Python code, which makes their unions partition-aware. A
DataFrame would have to reshuffle all users for every wave.

Partition ``g`` is the home partition of game block ``g``. During an epoch the block is split into
fragments, each routed directly to the next user block that rates its games, and finally back to
the home partition. Shuffle volume is therefore bounded by the number of ratings, however many
waves and rarely rated games there are.

A record is a dict: a cell with serialized ``ratings``, or a block with serialized ``weights``.
A cell's request (a *call*) lists the games it needs in ``wanted``. Fragments are buffered at their
destination, ``stop``, along with routing records that hold their next destinations in ``onward``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from playfactor.functions.arrays import serialize_arrays, spans, deserialize_arrays
from playfactor.operators.visits import Rule, apply_sgd_updates

# Intervals for unpersisting cached waves and truncating lineage; the latter is a multiple of the former.
_WAVES_PER_JOB = 4
_WAVES_PER_CHECKPOINT = 24
_ERROR_BATCH_SIZE = 1 << 14
_HOME_LANE = -1

_Records = Iterable[tuple[int, dict]]


class Saved(NamedTuple):
    """Checkpointed blocks, with their total weight size in bytes and accumulated squared error."""

    blocks: RDD
    n_bytes: int
    loss: float

    @classmethod
    def of(cls, blocks: RDD) -> "Saved":
        """Checkpoint blocks to the shared directory, preserving their partitioning."""
        blocks.checkpoint()
        stats = (
            blocks.values()
            .map(lambda block: (len(block["weights"]), block["loss"]))
            .collect()
        )
        return cls(
            blocks, sum(size for size, _ in stats), sum(loss for _, loss in stats)
        )


class Lanes(NamedTuple):
    """Partition layout with ``width`` partitions per trial."""

    n_trials: int
    width: int

    def place(self, packed_df: DataFrame) -> RDD:
        """Convert rows to records partitioned by ``trial`` and ``block``."""
        return self._send(packed_df.rdd.map(lambda row: row.asDict()))

    def calls(self, cells: Sequence[RDD]) -> RDD:
        """Build a request for each cell's games and route it to their home partition."""

        def build_request(cell: dict) -> dict:
            block_key = {"trial": cell["trial"], "block": cell["wave"] - cell["block"]}
            return block_key | {
                "caller": cell["block"],
                "wanted": np.sort(deserialize_arrays(cell["ratings"])[1]),
            }

        return self._send(cells[0].context.union(cells).values().map(build_request))

    def run_epoch(
        self,
        cells: Sequence[RDD],
        calls: RDD,
        cohorts: Sequence[RDD],
        games: RDD,
        rules: Sequence[Rule],
    ) -> tuple[list[Saved], Saved]:
        """Train on every wave's ``cells`` and return the checkpointed user cohorts and games."""
        saved_cohorts = []
        cached_states = []
        sc = games.context
        outgoing = _serve_block_requests(calls, games, _dispatch_games)
        try:
            for wave, wave_cells in enumerate(cells):
                cohort_index, offset = divmod(wave, self.width)
                new_cohorts = [] if offset else cohorts[cohort_index : cohort_index + 1]
                first_block = len(saved_cohorts) * self.width
                state = sc.union(
                    [
                        *cached_states[-1:],
                        *new_cohorts,
                        self._send(outgoing),
                        wave_cells,
                    ]
                )
                train_partition = partial(
                    _train_lane, rules=rules, first_block=first_block
                )
                state = state.mapPartitions(train_partition, preservesPartitioning=True)
                cached_states.append(state.persist(StorageLevel.MEMORY_AND_DISK))
                outgoing = state.flatMap(lambda pair: pair[1].get("leaving", []))
                if (wave + 1) % _WAVES_PER_CHECKPOINT == 0:
                    state.checkpoint()
                if (wave + 1) % _WAVES_PER_JOB == 0:
                    state.count()
                    while len(cached_states) > 1:
                        cached_states.pop(0).unpersist()
                last_block = first_block + self.width - 1
                if wave - last_block == self.width - 1:
                    saved_cohorts.append(
                        Saved.of(_filter_blocks_by_side(state, "user", last_block))
                    )
            final_state = sc.union([state, self._send(outgoing)])
            return saved_cohorts, Saved.of(
                final_state.mapPartitions(
                    _reassemble_game_block, preservesPartitioning=True
                )
            )
        finally:
            for state in cached_states:
                state.unpersist()

    def rmse(
        self,
        cells: Sequence[RDD],
        calls: Sequence[RDD],
        cohorts: Sequence[RDD],
        games: RDD,
    ) -> float | None:
        """Return the RMSE over the ratings in ``cells`` that the blocks cover, or None if none are."""
        sc = games.context
        game_copies = (
            self._send(_serve_block_requests(requests, games, _copy_requested_games))
            for requests in calls
        )
        cohort_rdds = [sc.union(rdds) for rdds in zip(cells, cohorts, game_copies)]
        partial_sums = sc.union(
            [rdd.mapPartitions(_squared_errors) for rdd in cohort_rdds]
        ).collect()
        count = sum(n_errors for _, n_errors in partial_sums)
        return (
            math.sqrt(sum(total for total, _ in partial_sums) / count)
            if count
            else None
        )

    def _send(self, records: RDD) -> RDD:
        """Shuffle each record to the partition of its ``stop``, falling back to its ``block``."""
        n_trials, width = self

        def key_by_partition(record: dict) -> tuple[int, dict]:
            block = (
                record["block"]
                if record.get("stop", _HOME_LANE) == _HOME_LANE
                else record["stop"]
            )
            return record["trial"] * width + block % width, record

        # mapValues matches the serializer of the wave RDDs, so unions don't reserialize cached data.
        return (
            records.map(key_by_partition).partitionBy(n_trials * width).mapValues(dict)
        )


def train_cell(ratings: bytes, blocks: Sequence[dict], rule: Rule) -> None:
    """Update a cell's user and game blocks in place, adding the cell's loss to the first block."""
    users, games, index_pairs, targets, starts = deserialize_arrays(ratings)
    if not len(index_pairs):
        return
    cell_weights, sources = _lookup_weights(users, games, blocks)
    with np.errstate(over="ignore", invalid="ignore"):
        blocks[0]["loss"] += apply_sgd_updates(
            cell_weights, index_pairs.astype(np.intp), targets, starts, rule
        )
    for block, (indices, weights, block_rows, cell_rows) in zip(blocks, sources):
        weights[block_rows] = cell_weights[cell_rows]
        block["weights"] = serialize_arrays(indices, weights)


def _lookup_weights(
    users: np.ndarray, games: np.ndarray, blocks: Sequence[dict]
) -> tuple[np.ndarray, list[tuple]]:
    """Return the given users' and games' weights (NaN if missing) and their source positions."""
    cell_weights, sources = None, []
    for block in blocks:
        indices, weights = deserialize_arrays(block["weights"])
        if cell_weights is None:
            cell_weights = np.full((len(users) + len(games), weights.shape[1]), np.nan)
        requested, offset = (
            (users, 0) if block["side"] == "user" else (games, len(users))
        )
        _, block_rows, cell_rows = np.intersect1d(
            indices, requested, assume_unique=True, return_indices=True
        )
        cell_weights[offset + cell_rows] = weights[block_rows]
        sources.append((indices, weights, block_rows, offset + cell_rows))
    return cell_weights, sources


def _filter_blocks_by_side(blocks: RDD, side: str, last_block: float = math.inf) -> RDD:
    return blocks.filter(
        lambda pair: pair[1].get("side") == side and pair[1]["block"] <= last_block
    )


def _serve_block_requests(
    calls: RDD, games: RDD, handler: Callable[[dict, list[dict]], Iterator[dict]]
) -> RDD:
    """Apply ``handler`` to each game block and the requests in its home partition."""

    def serve_partition(records: _Records) -> Iterator[dict]:
        local_records = [record for _, record in records]
        for block in (record for record in local_records if "weights" in record):
            yield from handler(
                block, [record for record in local_records if "wanted" in record]
            )

    return games.context.union(
        [calls, _filter_blocks_by_side(games, "game")]
    ).mapPartitions(serve_partition)


def _dispatch_games(block: dict, calls: list[dict]) -> Iterator[dict]:
    """Yield a routing record per request, then the block's games split by first destination."""
    indices, _ = deserialize_arrays(block["weights"])
    block_key = {name: block[name] for name in ("trial", "block")}
    destinations = np.full(len(indices), _HOME_LANE, np.int32)
    for request in sorted(calls, key=lambda request: -request["caller"]):
        positions = _find_requested_positions(indices, request)
        yield block_key | {"stop": request["caller"], "onward": destinations[positions]}
        destinations[positions] = request["caller"]
    yield from _split_by_destination(block, destinations, {})


def _copy_requested_games(block: dict, calls: list[dict]) -> Iterator[dict]:
    """Yield a fragment per request with a copy of the requested games' weights."""
    indices, weights = deserialize_arrays(block["weights"])
    for request in calls:
        positions = _find_requested_positions(indices, request)
        yield block | {
            "stop": request["caller"],
            "weights": serialize_arrays(indices[positions], weights[positions]),
        }


def _find_requested_positions(indices: np.ndarray, request: dict) -> np.ndarray:
    """Return the requested games' positions in a block's sorted indices, skipping missing games."""
    positions = np.searchsorted(indices, request["wanted"])
    return positions[indices.take(positions, mode="clip") == request["wanted"]]


def _split_by_destination(
    block: dict, destinations: np.ndarray, losses: dict[int, float]
) -> Iterator[dict]:
    """Split games by next destination, always emitting a home fragment with the per-wave losses."""
    indices, weights = deserialize_arrays(block["weights"])
    for dest in np.union1d(destinations, _HOME_LANE).tolist():
        payload = serialize_arrays(
            indices[destinations == dest], weights[destinations == dest]
        )
        yield block | {
            "stop": dest,
            "weights": payload,
            "losses": losses if dest == _HOME_LANE else {},
        }


def _merge_fragments(fragments: Sequence[dict]) -> dict:
    """Merge fragments into one block sorted by index, summing their losses in wave order."""
    indices, weights = map(
        np.concatenate,
        zip(*(deserialize_arrays(fragment["weights"]) for fragment in fragments)),
    )
    order, loss = np.argsort(indices), 0.0
    for _, wave_loss in sorted(
        item for fragment in fragments for item in fragment["losses"].items()
    ):
        loss += wave_loss
    metadata = {
        name: fragments[0][name] for name in ("trial", "side", "block", "is_copy")
    }
    return metadata | {
        "weights": serialize_arrays(indices[order], weights[order]),
        "loss": loss,
    }


def _reassemble_game_block(records: _Records) -> _Records:
    """Rebuild a game block from the fragments returned to its home partition."""
    returned = [
        (key, record) for key, record in records if record.get("stop") == _HOME_LANE
    ]
    return (
        [(returned[0][0], _merge_fragments([fragment for _, fragment in returned]))]
        if returned
        else []
    )


def _train_lane(records: _Records, rules: Sequence[Rule], first_block: int) -> _Records:
    """Train a partition's cell and yield the new state, dropping sent fragments and saved users."""
    cells, users, pending = [], [], {}
    for key, record in records:
        if "ratings" in record:
            cells.append((key, record))
        elif "stop" in record:
            pending.setdefault((record["stop"], record["block"]), []).append(
                (key, record)
            )
        elif record.get("side") == "user" and record["block"] >= first_block:
            users.append((key, record))
    for key, cell in cells:
        incoming = [
            record
            for _, record in pending.pop((cell["block"], cell["wave"] - cell["block"]))
        ]
        [destinations] = (record["onward"] for record in incoming if "onward" in record)
        games = _merge_fragments([record for record in incoming if "weights" in record])
        cell_blocks = [
            games,
            *(block for _, block in users if block["block"] == cell["block"]),
        ]
        train_cell(cell["ratings"], cell_blocks, rules[cell["trial"]])
        yield key, {
            "leaving": list(
                _split_by_destination(
                    games, destinations, {cell["wave"]: games["loss"]}
                )
            )
        }
    yield from users
    for pending_records in pending.values():
        yield from pending_records


def _squared_errors(records: _Records) -> Iterator[tuple[float, int]]:
    """Yield the squared error sum and count per batch. Cells and users must precede game blocks."""
    cells, users = {}, []
    for _, record in records:
        if "ratings" in record:
            cells[record["wave"] - record["block"]] = record["ratings"]
        elif record["side"] == "user":
            users.append(record)
        elif record["block"] in cells:
            *side_indices, index_pairs, targets, _ = deserialize_arrays(
                cells[record["block"]]
            )
            weights, _ = _lookup_weights(*side_indices, [record, *users])
            scorable = np.flatnonzero(
                ~np.isnan(weights).all(axis=1)[index_pairs].any(axis=1)
            )
            for rows in (
                scorable[span] for span in spans(len(scorable), _ERROR_BATCH_SIZE)
            ):
                with np.errstate(over="ignore", invalid="ignore"):
                    squared_errors = (
                        targets[rows] - np.vecdot(*weights[index_pairs[rows].T])
                    ) ** 2
                yield float(squared_errors.sum()), len(rows)
