"""Helpers for processing text with NumPy on executors, in batches limited by byte size."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playfactor.llm.columns import utf8_bytes
from playfactor.session import set_if_unset

T = TypeVar("T")

# Text lengths vary widely, so Arrow batches must be limited by bytes as well as by row count.
TEXT_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
_SLICE_BYTES = 1 << 20


def broadcast_cached(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a fixed-size object and return a getter that unpickles it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]

    return get_value


def map_texts(
    func: Callable[[pa.Array], pa.Array | list],
    result_ddl: str,
    text: Column | str = "text",
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of whole texts, passing about ``slice_bytes`` per call.

    Results are streamed to Spark after each call, so a worker never buffers a full batch's output.
    """
    set_if_unset(SparkSession.active(), TEXT_BATCH_CONF)
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in _iter_slices(texts, slice_bytes):
                yield pa.array(func(batch_slice), arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(utf8_bytes(text))


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1,
        )
        yield texts[start:stop]
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets: the start of each text, then the final end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a binary value."""
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return unflatten_bytes(data.ravel(), np.arange(len(data) + 1) * data.shape[1])


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of :func:`matrix_to_binary`. ``values`` must not be empty."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
