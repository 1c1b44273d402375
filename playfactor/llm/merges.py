"""Compute token boundaries by applying byte-pair encoding (BPE) merges."""

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

from playfactor.llm.batches import flatten_bytes
from playfactor.llm.pieces import Vocabulary

# Each vectorized pass applies one merge per word. Words with more bytes would need too many passes.
_LONG_WORD_THRESHOLD = 64
_NO_MERGE = np.iinfo(np.int64).max


class BpeEncoder:
    """Splits text into tokens using the vocabulary's BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._priorities = {
            piece: vocabulary.scores[i] for piece, i in vocabulary.ids.items()
        }
        self._ranks = np.unique(np.negative(vocabulary.scores), return_inverse=True)[1]

    def _split(self, text: str) -> list[str]:
        """Merge adjacent tokens, highest priority first, breaking ties by leftmost position."""
        ends = [*range(1, len(text) + 1)]
        prev_starts = [*range(-1, len(text))]
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < len(text):
                priority = self._priorities.get(text[start : ends[middle]])
                if priority is not None:
                    heappush(heap, (-priority, start, middle, ends[middle]))

        for start in range(len(text)):
            push_candidate(start)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [text[start:end] for start, end in enumerate(ends) if end]

    def borders(
        self, words: pa.Array, start: np.ndarray, end: np.ndarray, piece: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token boundaries over the byte offsets of the concatenated words.

        ``start``, ``end`` and ``piece`` describe the lattice edges of the words. An edge that spans
        exactly two tokens is a merge candidate.
        """
        data, offsets = flatten_bytes(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        sizes = np.diff(offsets)
        is_boundary[start] = is_boundary[-1] = True
        char_offsets = np.flatnonzero(is_boundary)
        next_boundary = np.zeros(len(is_boundary), np.int64)
        next_boundary[char_offsets[:-1]] = char_offsets[1:]
        word_ids = np.repeat(np.arange(len(words)), sizes)[start]
        sort_keys = self._ranks[piece] << 32 | start
        is_active = (sizes[word_ids] <= _LONG_WORD_THRESHOLD) & (
            next_boundary[start] < end
        )
        while len(active := np.flatnonzero(is_active)):
            start = start[active]
            end = end[active]
            word_ids = word_ids[active]
            sort_keys = sort_keys[active]
            candidates = np.flatnonzero(next_boundary[next_boundary[start]] == end)
            min_keys = np.full(len(words), _NO_MERGE)
            np.minimum.at(min_keys, word_ids[candidates], sort_keys[candidates])
            selected = candidates[
                sort_keys[candidates] == min_keys[word_ids[candidates]]
            ]
            is_boundary[next_boundary[start[selected]]] = False
            next_boundary[start[selected]] = end[selected]
            is_active = (
                (min_keys[word_ids] < _NO_MERGE) & is_boundary[start] & is_boundary[end]
            )
        for i in np.flatnonzero(sizes > _LONG_WORD_THRESHOLD):
            is_boundary[offsets[i] : offsets[i + 1]] = self._token_starts(
                words[i].as_py()
            )
        return is_boundary

    def _token_starts(self, word: bytes) -> np.ndarray:
        """Return a per-byte mask of token starts. Unknown characters get one token per byte."""
        mask = bytearray()
        for token in self._split(word.decode(errors="surrogateescape")):
            n_bytes = len(token.encode(errors="surrogateescape"))
            mask += b"\1".ljust(n_bytes, b"\0" if token in self._priorities else b"\1")
        return np.frombuffer(mask, bool)
