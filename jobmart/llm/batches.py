"""Helpers for passing texts to Python in size-bounded Arrow slices and converting ragged arrays to and from NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Intermediate arrays are tens of times larger than their input texts, so this determines Python worker memory usage.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices, unless the session already sets a limit.

    Spark defaults to 64 MB batches, and the JVM and the Python worker each hold several off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4_000_000)


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null to an empty string and invalid UTF-8 to the replacement character, as the operators expect."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices by the byte size of ``column``, which must not contain nulls."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch[column]).to_numpy()):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable, return_type: str, text: Column | str, *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of whole texts and the same rows of ``extra_columns``."""

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_size(pc.binary_length(columns[0]).to_numpy())
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(apply, return_type)(sanitize_text(text), *extra_columns)


def to_python_strings(values: pa.Array) -> list:
    """Convert Arrow strings or bytes to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each array after concatenation (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
