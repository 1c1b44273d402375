"""Arrow and NumPy helpers for code that runs on executors."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(matrix.ravel())
    )


def to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Encode each matrix row as a binary value, for wide rows that only other tasks read."""
    row_type = pa.binary(8 * matrix.shape[1])
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, np.float64))
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def from_binary_array(blobs: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`to_binary_array` back into a matrix."""
    values = np.frombuffer(b"".join(blobs.to_numpy()))
    return values.reshape(len(blobs), len(values) // max(len(blobs), 1))


def serialize_arrays(*arrays: np.ndarray | pa.ChunkedArray) -> bytes:
    """Serialize arrays into one binary value to avoid per-element overhead in Spark."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by :func:`serialize_arrays`."""
    buffer, arrays = io.BytesIO(payload), []
    while buffer.tell() < len(payload):
        arrays.append(np.load(buffer))
    return arrays


def filter_equal(table: pa.Table, column: str, value: str | int) -> pa.Table:
    """Return the rows where ``column`` equals ``value``."""
    return table.filter(pc.equal(table[column], value))


def find_indices(
    keys: pa.ChunkedArray, value_set: pa.ChunkedArray | np.ndarray
) -> np.ndarray:
    """Return the index of each key in ``value_set``, or -1 if it is missing."""
    value_set = pa.array(value_set) if isinstance(value_set, np.ndarray) else value_set
    return np.asarray(
        pc.index_in(keys, value_set=value_set).fill_null(-1), dtype=np.intp
    )


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of true entries; several times faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), max(mask.shape[1], 1))


def sum_by_group(
    group_ids: np.ndarray, n_groups: int, values: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``values`` by group id."""
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )


def top_k_per_group(
    group_ids: np.ndarray, scores: np.ndarray, tiebreakers: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of the ``k`` highest scores in each group."""
    order = np.lexsort((tiebreakers, -scores, group_ids))
    sorted_groups = group_ids[order]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(sorted_groups, sorted_groups)
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)


def spans(length: int, step: int) -> Iterator[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``step`` elements."""
    return (slice(start, min(start + step, length)) for start in range(0, length, step))
