"""Utilities for passing texts and models to Spark's Python workers with bounded memory use."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20

# Kernels allocate several arrays with an entry per byte of text; at this size they fit in CPU cache.
SLICE_BYTES = 2**18

ROW_KEY = ["id_hash", "text_hash"]


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's default suits narrow rows. A batch of ten thousand documents plus their tokens would
    not fit in a Python worker's memory. The setting never affects results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(docs: DataFrame, column: str = "text") -> Column:
    """Prepare a text column for a kernel: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def doc_id() -> Column:
    """Return the `doc_id` column cast to BIGINT."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> list[Column]:
    """Return the non-null `ROW_KEY` hash columns, which identify a row by its id and text."""
    return [
        xxhash64(column).alias(name)
        for column, name in zip((doc_id(), "text"), ROW_KEY)
    ]


def apply_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    size: int = SLICE_BYTES
) -> Column:
    """Run `kernel` as an Arrow UDF on slices with about `size` bytes or items in the first column."""

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = slice_by_size(lengths_of(arrays[0]), size)
        return pa.concat_arrays(
            [kernel(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return arrow_udf(apply, result_type)(*columns)


def lengths_of(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the item count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most `max_size`. An oversized row gets its own slice."""
    offsets, start = offsets_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(np.asarray(counts, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    offsets = offsets_of(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the segments of `values` delimited by `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the segments of `values` delimited by `offsets`."""
    buffers = (values.itemsize * offsets).astype(np.int32), values
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code.

    Each Python worker deserialises it once and caches it for as long as its tasks use it.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
