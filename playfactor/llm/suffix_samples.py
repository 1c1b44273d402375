"""Suffix sampling and the byte comparisons used to extend suffix matches.

Each sliding window of ``window`` positions selects the position whose next ``gram`` bytes have the
minimum hash (Schleimer et al., "Winnowing", 2003). Selection depends only on content, so identical
strings are sampled at the same relative offsets wherever they occur.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from playfactor.llm.batches import binary_to_matrix, flatten_bytes, matrix_to_binary

PREFIX_SCHEMA = (
    "left bigint, right bigint, text_no bigint, start int, end int, next int"
)
MARGIN_SCHEMA = (
    "rank bigint, rest binary, text_no bigint, start int, n_after int, margins binary"
)
MATCH_SCHEMA = "left bigint, right bigint, text_no bigint, start int, end int"

_POSITION_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
# Fibonacci hashing constant: the odd integer nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class SuffixSampler:
    """Samples enough suffixes to find every repeated substring of at least ``min_bytes``."""

    min_bytes: int

    def __post_init__(self) -> None:
        if self.min_bytes < 2:
            raise ValueError("min_bytes must be at least 2")

    @property
    def gram(self) -> int:
        """Length in bytes of the n-gram hashed at each position."""
        return min(8, max(1, self.min_bytes // 50))

    @property
    def window(self) -> int:
        """Winnowing window size. Every window contains at least one sampled position."""
        return min(64, max(1, self.min_bytes // 6))

    @property
    def core(self) -> int:
        """Minimum number of bytes from the first sample of a ``min_bytes`` string to its end."""
        return self.min_bytes - self.window + 1

    @property
    def seed(self) -> int:
        """Initial prefix length, chosen so that two rounds of prefix doubling fit in the core."""
        return max(self.window + self.gram, min(96, (self.core + 3 * self.gram) // 4))

    def prefixes(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the seed prefix of every sampled suffix, fingerprinted as a pair of integers.

        ``next`` is the last sample determined by the seed's bytes, where its continuation starts.
        """
        data, offsets = flatten_bytes(batch["text"])
        text_ids = batch["text_no"].to_numpy()
        seed = self.seed
        for batch_start in range(0, len(data) - seed + 1, _POSITION_BATCH_SIZE):
            batch_end, base = batch_start + _POSITION_BATCH_SIZE, max(
                0, batch_start - self.window
            )
            block = data[base : batch_end + seed].tobytes()
            minimizers = self._picks(block) + base
            start = minimizers[np.append(True, minimizers[1:] != minimizers[:-1])]
            start = start[(batch_start <= start) & (start < batch_end)]
            row = np.searchsorted(offsets, start, "right") - 1
            in_bounds = start + seed <= offsets[row + 1]
            start, row = start[in_bounds], row[in_bounds]
            last_sample = minimizers[start - base + seed - self.window - self.gram + 1]
            hashes = _fingerprints(
                [block[pos : pos + seed] for pos in (start - base).tolist()]
            )
            positions = {"start": start, "end": start + seed, "next": last_sample}
            positions = {
                name: (pos - offsets[row]).astype(np.int32)
                for name, pos in positions.items()
            }
            yield pa.record_batch({**hashes, "text_no": text_ids[row], **positions})

    def _picks(self, block: bytes) -> np.ndarray:
        """Return the rightmost position with the minimum hash in each window of a block."""
        n_grams = len(block) - self.gram + 1
        grams = np.ndarray(n_grams, "<u8", block + bytes(8), strides=1)
        keys = (
            grams << np.uint64(64 - 8 * self.gram)
        ) * _HASH_MULTIPLIER | _POSITION_MASK
        keys -= np.arange(n_grams, dtype=np.uint64)
        width = 1
        while width < self.window:
            step = min(width, self.window - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        return (~keys & _POSITION_MASK).view(np.int64)

    def margins(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the context needed to verify matches for the ranked ``prefixes`` of each text.

        ``rest`` is a hash of the core beyond the prefix. ``margins`` holds the bytes immediately
        before and after the core, padded at text boundaries.
        """
        margin, core = self.window - 1, self.core
        prefixes = batch["prefixes"].flatten()
        parent_rows = batch["prefixes"].value_parent_indices()
        texts = batch["text"].to_pylist()
        for batch_start in range(0, len(prefixes), _ROW_BATCH_SIZE):
            rank, start, end = prefixes[
                batch_start : batch_start + _ROW_BATCH_SIZE
            ].flatten()
            rows = parent_rows[batch_start : batch_start + _ROW_BATCH_SIZE]
            rest_hashes, n_after, margins = [], [], []
            for row, pos, prefix_end in zip(
                rows.to_pylist(), start.to_pylist(), end.to_pylist()
            ):
                text = texts[row]
                before = text[max(0, pos - margin) : pos]
                after = text[pos + core : pos + core + margin]
                rest_hashes.append(
                    xxhash.xxh3_128_digest(text[prefix_end : pos + core])
                )
                n_after.append(min(margin, len(text) - pos - core))
                margins.append(before.rjust(margin) + after.ljust(margin))
            columns = [
                rank,
                rest_hashes,
                batch["text_no"].take(rows),
                start,
                np.int32(n_after),
                margins,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in MARGIN_SCHEMA.split(",")]
            )

    def matches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compare the margins of identical cores at every shift, given a batch sorted by core.

        Confirmed duplicate spans have null ``left`` and ``right``. The first and last core groups
        may span batches, so their distinct strings are also emitted as candidates, with a
        fingerprint in those columns.
        """
        cores = np.column_stack(
            [batch["rank"].to_numpy(), binary_to_matrix(batch["rest"], np.int64)]
        )
        group = np.append(0, np.cumsum((cores[1:] != cores[:-1]).any(axis=1)))
        is_boundary = (group == 0) | (group == group[-1])
        may_match = is_boundary | (np.bincount(group)[group] > 1)
        text_ids, start, n_after = (
            batch[c].to_numpy() for c in ("text_no", "start", "n_after")
        )
        margin = self.window - 1
        margins = binary_to_matrix(batch["margins"], np.uint8)

        def build_spans(
            hashes: dict, rows: np.ndarray, first: np.ndarray, last: np.ndarray
        ):
            positions = {"start": first, "end": last + self.min_bytes}
            return pa.record_batch({**hashes, "text_no": text_ids[rows], **positions})

        first = start.copy()
        last = np.full_like(start, -1)
        candidates = []
        for shift in range(margin + 1):
            pos = start - margin + shift
            rows = np.flatnonzero(may_match & (pos >= 0) & (shift <= n_after))
            key_parts = [
                cores[rows].view(np.uint8),
                margins[rows, shift : shift + margin],
            ]
            encoded = matrix_to_binary(np.hstack(key_parts)).dictionary_encode()
            codes = encoded.indices.to_numpy()
            matched = rows[np.bincount(codes)[codes] > 1]
            first[matched], last[matched] = (
                np.minimum(first[matched], pos[matched]),
                pos[matched],
            )
            codes, unique_indices = np.unique(
                codes[is_boundary[rows]], return_index=True
            )
            rows = rows[is_boundary[rows]][unique_indices]
            # Salt the hash with the shift, or a string would match itself via another of its cores.
            salt = bytes([shift])
            hashes = _fingerprints(
                salt + key for key in encoded.dictionary.take(codes).to_pylist()
            )
            # Flush early: a very frequent core fills the batch and emits that many rows per shift.
            if sum(map(len, candidates)) >= _ROW_BATCH_SIZE:
                yield from _rebatch(candidates)
                candidates = []
            candidates.append(build_spans(hashes, rows, pos[rows], pos[rows]))
        rows = np.flatnonzero(last >= 0)
        null_hashes = dict.fromkeys(("left", "right"), pa.nulls(len(rows), pa.int64()))
        yield build_spans(null_hashes, rows, first[rows], last[rows])
        yield from _rebatch(candidates)


def _rebatch(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    return pa.Table.from_batches(batches).combine_chunks().to_batches(_ROW_BATCH_SIZE)


def _fingerprints(strings: Iterable[bytes]) -> dict[str, np.ndarray]:
    """Return a 128-bit hash of each string, split into two int64 columns."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), np.int64)
    return {"left": hashes[0::2], "right": hashes[1::2]}
