"""Utilities for vectorised text processing in Spark tasks, using size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymill.session import overridden

SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Apply `slice_by_size` to the texts' byte lengths. Individual texts are never split."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle to include its class definitions."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size without requiring this package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int = SLICE_BYTES
) -> AbstractContextManager:
    """Temporarily cap Arrow batches at about `max_bytes` to avoid buffering whole partitions."""
    return overridden(spark, {_BATCH_BYTES_SETTING: str(max_bytes)})


def set_default_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set the session's Arrow batch limit to `SLICE_BYTES` unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def map_texts(
    text: Column | str,
    result_type: str,
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorised transform to a text column using an Arrow UDF.

    Each task calls `transform_factory` once to create a function that maps a binary array of texts
    to an array of results. That function receives whole texts, about `max_bytes` bytes at a time.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            for batch_slice in slice_texts_by_bytes(texts, max_bytes):
                yield transform(texts[batch_slice])

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(transform_batches, result_type)(column.cast("binary"))
