"""A BPE tokenizer implemented as a deterministic transducer that emits token counts.

A state is the text read since the last finalized token, one that no further input can change. A
transition consumes one character and outputs the number of tokens it finalizes. Each token needs
only bounded lookahead, so the state space is finite (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). It is too large to enumerate, however, so transitions are compiled lazily.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np

from playfactor.llm.pieces import SPACE_MARK, Vocabulary

# Chunk size in symbols, and the end-of-text sentinel. A symbol is either a code point or END.
CHUNK, END = 128, 0x110000

_SYMBOL_BITS, _COUNT_BITS, _SLOT_BITS = 21, 16, 21
# Fibonacci hashing constant: the odd integer nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of preceding symbols used to predict a chunk's entry state; almost always sufficient.
_LOOK_BACK = 16


class Transducer:
    """Counts tokens by chunk. Clears its transition cache once it exceeds ``max_transitions``."""

    def __init__(self, vocabulary: Vocabulary, max_transitions: int = 1 << 20):
        if vocabulary.is_unigram:
            raise ValueError("only a byte-pair model compiles to a transducer")
        self._priority = {
            piece: vocabulary.scores[i] for piece, i in vocabulary.ids.items()
        }
        self._prefixes = {
            piece[:size] for piece in self._priority for size in range(len(piece))
        }
        self._max_transitions = max_transitions
        self._reset()

    def count(self, chunks: np.ndarray, pending: str) -> tuple[np.ndarray, str]:
        """Return the cumulative finalized token count after each chunk and the final pending text.

        Each chunk maps entry states to an exit state and a count. Map composition is associative,
        so a prefix scan (Hillis and Steele, 1986) computes all totals in log n steps.
        """
        if len(self._transitions) > self._max_transitions:
            self._reset()
        entries, exits, counts = self._state_maps(chunks, self._state(pending))
        # From here on, identify each state by its column index in the next chunk's entry states.
        next_col = (exits[:-1, :, None] == entries[1:, None, :]).argmax(axis=2)
        next_col = np.vstack([next_col, np.arange(entries.shape[1])])
        stride = 1
        while stride < len(chunks):
            left_exits = next_col[:-stride]
            right_counts = np.take_along_axis(counts[stride:], left_exits, axis=1)
            counts[stride:] = counts[:-stride] + right_counts
            next_col[stride:] = np.take_along_axis(
                next_col[stride:], left_exits, axis=1
            )
            stride *= 2
        return counts[:, 0], self._pending[exits[-1, next_col[-1, 0]]]

    def _state_maps(
        self, chunks: np.ndarray, start_state: int
    ) -> tuple[np.ndarray, ...]:
        """Return each chunk's entry states, exit states and counts, with -1 in unused columns.

        Each chunk first runs speculatively from a state predicted by the preceding symbols. Any
        other exit state of the previous chunk is added to all chunks with the same prediction.
        """
        lookback = chunks[:-1, -_LOOK_BACK:]
        predicted = np.append(
            start_state, self._run(np.zeros(len(lookback), np.int64), lookback)[0]
        )
        maps = np.stack([predicted, *self._run(predicted, chunks)])[:, :, None]
        while True:
            entries, exits, counts = maps
            is_new = (exits[:-1, :, None] != entries[1:, None, :]).all(axis=2) & (
                exits[:-1] >= 0
            )
            if not is_new.any():
                return entries, exits, counts
            alternatives = np.full(predicted.max() + 1, -1)
            alternatives[predicted[np.nonzero(is_new)[0] + 1]] = exits[:-1][is_new]
            rows = np.flatnonzero(alternatives[predicted] >= 0)
            new_maps = np.full((3, len(chunks), 1), -1)
            states = alternatives[predicted[rows]]
            new_maps[:, rows, 0] = states, *self._run(states, chunks[rows])
            maps = np.concatenate([maps, new_maps], axis=2)

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer, vectorized across chunks, and return exit states and token counts."""
        (keys, values), counts = self._recent, np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            key = states << _SYMBOL_BITS | symbols
            slot = (
                key.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
            ).view(np.int64)
            value, misses = values[slot], np.flatnonzero(keys[slot] != key)
            if len(misses):
                value[misses] = [self._transition(k) for k in key[misses].tolist()]
                misses = misses[np.unique(slot[misses], return_index=True)[1]]
                keys[slot[misses]], values[slot[misses]] = key[misses], value[misses]
            states = value >> _COUNT_BITS
            counts += value & (1 << _COUNT_BITS) - 1
        return states, counts

    @cached_property
    def _recent(self) -> np.ndarray:
        """Direct-mapped cache of the latest transition per hash slot, for vectorized lookups."""
        return np.full((2, 1 << _SLOT_BITS), -1)

    def _reset(self) -> None:
        self._pending, self._states, self._transitions = [""], {"": 0}, {}
        vars(self).pop("_recent", None)

    def _state(self, pending: str) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending]

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state, symbol = divmod(key, 1 << _SYMBOL_BITS)
            pending, count = self._compile(self._pending[state], symbol)
            self._transitions[key] = self._state(pending) << _COUNT_BITS | count
        return self._transitions[key]

    def _compile(self, pending: str, symbol: int) -> tuple[str, int]:
        """Consume a symbol and return the new pending text and the number of tokens finalized.

        A token extending past the text must start where the remainder is a prefix of a piece. Text
        before a token is tokenized independently, so the leading tokens common to all such
        tokenizations are final.
        """
        text = pending + _decode_symbol(symbol)
        tokens = self._split(text)
        for start in range(len(text)) if symbol != END else ():
            if tokens and text[start:] in self._prefixes:
                prefix_tokens = self._split(text[:start])
                while tokens != prefix_tokens[: len(tokens)]:
                    tokens.pop()
        count = sum(
            1 if token in self._priority else len(token.encode()) for token in tokens
        )
        return text[sum(map(len, tokens)) :], count

    def _split(self, text: str) -> list[str]:
        """Tokenize by applying BPE merges in priority order, taking the leftmost pair on ties."""
        tokens = list(text)
        while len(tokens) > 1:
            priorities = [
                self._priority.get(a + b, -np.inf) for a, b in pairwise(tokens)
            ]
            if (max_priority := max(priorities)) == -np.inf:
                break
            pos = priorities.index(max_priority)
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        return tokens


def _decode_symbol(symbol: int) -> str:
    """Decode like SentencePiece: map its space marker to a space and invalid bytes to U+FFFD."""
    if symbol == END:
        return ""
    return (
        "\ufffd" if 0xD800 <= symbol < 0xE000 else chr(symbol).replace(SPACE_MARK, " ")
    )
