"""Batch sizing and Arrow/NumPy conversion helpers for Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 2_200_000


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless a limit is already configured.

    The text operators allocate intermediate arrays several times the size of their input batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "8m")


def cpu_bound_partition_count(df: DataFrame) -> int:
    """Return the partition count for shuffles whose rows are small but expensive to process.

    An explicit count stops adaptive query execution from coalescing the partitions by byte size.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slices_of(values: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield slices of about 2 MB each, then release unused memory from Arrow's pool."""
    slice_length = max(1, -(-len(values) // (values.nbytes // _SLICE_BYTES + 1)))
    for start in range(0, len(values) or 1, slice_length):
        yield values[start : start + slice_length]
    pa.default_memory_pool().release_unused()


def apply_in_slices(
    function: Callable[..., pa.Array], values: pa.Array | pa.RecordBatch
) -> pa.Array:
    """Apply a function to each slice from :func:`slices_of` and concatenate the results."""
    return pa.concat_arrays(list(map(function, slices_of(values))))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the offsets of its values within them."""
    large_array = values.cast(pa.large_binary())
    _, offset_buffer, data = large_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of each list in ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array with one list per row. Inverse of :func:`lists_to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
