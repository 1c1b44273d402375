"""N-best text segmentation using a forward Viterbi pass and a backward A* search.

A piece cannot span a byte pair that never occurs in the vocabulary, so a text's lattice splits into
a chain of short independent units, mostly words. The forward pass runs once per distinct unit in a
batch. The n best paths of a text can differ from its best path only in the n - 1 units with the
smallest gap to their second-best path, so A* searches only those (Nagata, "A Stochastic Japanese
Morphological Analyzer Using a Forward-DP Backward-A* N-Best Search Algorithm", 1994).
"""

from bisect import insort
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from playfactor.llm.batches import unflatten_bytes, flatten_bytes, sizes_to_offsets
from playfactor.llm.merges import BpeEncoder
from playfactor.llm.pieces import Vocabulary

SEGMENTATION_SCHEMA = (
    "token_ids array<int>, score double, alternatives array<struct<score: double, "
    "edits: array<struct<start: int, end: int, token_ids: array<int>>>>>"
)

# Scores are fixed-point multiples of this unit, so sums and ties don't depend on summation order.
_SCORE_UNIT = 2.0**-20
_INFINITY = 1 << 61


class PieceTrie:
    """Vectorized trie that matches and scores vocabulary pieces at every position of a buffer."""

    def __init__(self, vocabulary: Vocabulary, follow_merges: bool = False):
        self._merges = (
            BpeEncoder(vocabulary)
            if follow_merges and not vocabulary.is_unigram
            else None
        )
        self.scores = np.rint(vocabulary.log_probabilities() / _SCORE_UNIT).astype(
            np.int64
        )
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._is_character = np.zeros(len(self.scores), bool)
        self._is_adjacent = np.zeros(1 << 16, bool)
        transitions, terminals = {}, {}
        for piece, piece_id in vocabulary.ids.items():
            encoded, node = piece.encode(), 0
            for byte in encoded:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminals[node], self._is_character[piece_id] = piece_id, len(piece) == 1
            for byte, next_byte in zip(encoded, encoded[1:]):
                self._is_adjacent[byte << 8 | next_byte] = True
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [terminals.get(node, -1) for node in range(len(transitions) + 1)], np.int32
        )

    def unit_borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that no piece can span, including the boundaries between texts."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_adjacent[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def edges(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of each piece that ends at or before ``limits[start]``.

        Out-of-vocabulary characters get one byte-fallback edge per byte.
        """
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        length = 0
        matches = []
        is_unknown = np.ones(len(data), bool)
        while len(start):
            node = self._steps.get_indexer(node << 8 | data[start + length]) + 1
            length = length + 1
            piece = self._piece_at[node]
            positions = start[piece >= 0]
            piece = piece[piece >= 0]
            matches.append((positions, np.full(len(positions), length), piece))
            is_unknown[
                positions[self._is_character[piece], None] + np.arange(length)
            ] = False
            can_extend = (node > 0) & (start + length < limits[start])
            start, node = start[can_extend], node[can_extend]
        positions = np.flatnonzero(is_unknown)
        matches.append(
            (positions, np.ones_like(positions), self._byte_ids[data[positions]])
        )
        return tuple(np.concatenate(column) for column in zip(*matches))

    def edge_scores(
        self, units: pa.Array, start: np.ndarray, end: np.ndarray, piece: np.ndarray
    ) -> np.ndarray:
        """Return each edge's log probability. With ``follow_merges``, BPE output tokens score 0."""
        if self._merges is None:
            return self.scores[piece]
        is_boundary = self._merges.borders(units, start, end, piece)
        token_index = np.cumsum(is_boundary)
        is_token = (
            is_boundary[start]
            & is_boundary[end]
            & (token_index[end] - token_index[start] == 1)
        )
        return np.where(is_token, 0, self.scores[piece])


class Lattice:
    """The concatenated lattices of a batch of units, after the forward Viterbi pass.

    Each unit has its best ``token_ids`` and ``score``, and the ``gap`` to its second-best path.
    """

    def __init__(self, units: pa.Array, trie: PieceTrie):
        data, offsets = flatten_bytes(units)
        byte_to_unit = np.repeat(np.arange(len(units)), np.diff(offsets))
        start, length, piece = trie.edges(data, offsets[1:][byte_to_unit])
        # A unit of n bytes has n + 1 nodes.
        node_offsets = offsets + np.arange(len(offsets))
        source = start + byte_to_unit[start]
        target = source + length
        score = trie.edge_scores(units, start, start + length, piece)

        forward = np.full(node_offsets[-1], -_INFINITY)
        forward[node_offsets[:-1]] = 0
        depth = target - node_offsets[byte_to_unit[start]]
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        depth_offsets = sizes_to_offsets(np.bincount(depth)).tolist()
        for low, high in zip(depth_offsets, depth_offsets[1:]):
            edges = depth_order[low:high]
            np.maximum.at(forward, target[edges], forward[source[edges]] + score[edges])

        # An edge's slack is the best score at its target minus the best score via that edge.
        order = np.argsort(target, kind="stable")
        slack = (forward[target] - forward[source] - score)[order]
        source = source[order]
        target = target[order]
        piece = piece[order]
        best_edge = np.zeros(len(forward), np.int64)
        np.maximum.at(best_edge, target[slack == 0], np.flatnonzero(slack == 0))
        in_degree = np.bincount(target, minlength=len(forward))
        is_on_path = np.zeros(len(forward), bool)
        nodes = node_offsets[1:] - 1
        while len(nodes):
            is_on_path[nodes] = True
            nodes = source[best_edge[nodes]]
            nodes = nodes[in_degree[nodes] > 0]

        token_offsets = sizes_to_offsets(is_on_path)[node_offsets].astype(np.int32)
        self.token_ids = pa.ListArray.from_arrays(
            token_offsets, piece[best_edge[is_on_path]]
        )
        self.score = forward[node_offsets[1:] - 1]
        self.gap = np.full(len(units), _INFINITY)
        is_alternative = is_on_path[target] & (
            best_edge[target] != np.arange(len(target))
        )
        np.minimum.at(
            self.gap, byte_to_unit[start[order[is_alternative]]], slack[is_alternative]
        )
        self._first_node = node_offsets.data
        self._first_edge = sizes_to_offsets(in_degree).data
        self._source = source.data
        self._slack = slack.data
        self._piece = piece.data

    def search(
        self, unit_ids: list[int], n: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the n best paths through a chain of units as (score loss, token ids per unit).

        Partial paths grow backwards and are ranked by their score plus the forward score of their
        first node, which equals the best total minus their summed slack. This heuristic is exact,
        so the priority queue never needs more entries than the number of paths still to yield.
        """
        queue = [(0, len(unit_ids) - 1, self._first_node[unit_ids[-1] + 1] - 1, None)]
        while queue:
            priority, position, node, suffix = queue.pop()
            if node > self._first_node[unit_ids[position]]:
                for edge in range(self._first_edge[node], self._first_edge[node + 1]):
                    path = (position, self._piece[edge], suffix)
                    entry = (
                        priority - self._slack[edge],
                        position,
                        self._source[edge],
                        path,
                    )
                    insort(queue, entry, key=itemgetter(0))
                del queue[:-n]
            elif position:
                queue.append(
                    (
                        priority,
                        position - 1,
                        self._first_node[unit_ids[position - 1] + 1] - 1,
                        suffix,
                    )
                )
            else:
                token_ids, n = [[] for _ in unit_ids], n - 1
                while suffix:
                    position, piece, suffix = suffix
                    token_ids[position].append(piece)
                yield -priority, token_ids


def segment(texts: pa.Array, trie: PieceTrie, n_best: int) -> dict[str, pa.Array]:
    """Return each text's best path, with alternatives as edits to it (``SEGMENTATION_SCHEMA``)."""
    is_empty = pc.equal(pc.binary_length(texts), 0)
    texts = pc.if_else(is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " "))
    data, offsets = flatten_bytes(texts)
    boundaries = trie.unit_borders(data, offsets)
    units = unflatten_bytes(data, boundaries).dictionary_encode()
    lattice = Lattice(units.dictionary, trie)
    unit_ids = units.indices.to_numpy()

    tokens = lattice.token_ids.take(unit_ids)
    unit_offsets = np.searchsorted(boundaries, offsets)
    token_offsets = tokens.offsets.to_numpy()
    best_ids = tokens.values.to_numpy()
    scores = np.diff(sizes_to_offsets(lattice.score[unit_ids])[unit_offsets])
    gaps = lattice.gap[unit_ids]

    def iter_alternatives(low: int, high: int, score: int) -> Iterator[tuple]:
        candidates = low + np.argsort(gaps[low:high], kind="stable")[: n_best - 1]
        candidates.sort()
        starts = token_offsets[candidates].tolist()
        ends = token_offsets[candidates + 1].tolist()
        best_path = [best_ids[a:b].tolist() for a, b in zip(starts, ends)]
        base = int(token_offsets[low])
        for loss, path in (
            lattice.search(unit_ids[candidates].tolist(), n_best) if best_path else ()
        ):
            if path != best_path:
                spans = zip(starts, ends, path, best_path)
                edits = [
                    (a - base, b - base, new) for a, b, new, old in spans if new != old
                ]
                yield (score - loss) * _SCORE_UNIT, edits

    edit_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "token_ids": pa.list_(pa.int32())}
    )
    alternatives_type = pa.list_(
        pa.struct({"score": pa.float64(), "edits": pa.list_(edit_type)})
    )
    alternatives = [
        list(iter_alternatives(*args))
        for args in zip(unit_offsets, unit_offsets[1:], scores.tolist())
    ]
    return {
        "token_ids": pa.ListArray.from_arrays(
            token_offsets[unit_offsets], tokens.values
        ),
        "score": pa.array(scores * _SCORE_UNIT),
        "alternatives": pa.array(alternatives, alternatives_type),
    }
