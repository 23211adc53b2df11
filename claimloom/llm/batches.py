"""Helpers for processing text with NumPy inside Spark tasks, in batches of bounded byte size."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Small enough that intermediate arrays using eight bytes per input byte still fit in the CPU cache.
SLICE_BYTES = 1 << 18


def configure_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` and cap the Arrow batch size unless it is already configured.

    Spark's default batch of 10,000 rows is sized for short records. Setting ``PYTHONPATH`` covers local sessions and
    shared installations; other clusters need the package shipped with ``--py-files``.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    python_paths = [
        *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(python_paths))


def map_text_batches(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of the non-null column ``text`` using an Arrow UDF."""
    configure_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(get_bytes_and_offsets(batch)[1], slice_bytes):
                yield func(batch[row_slice])
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(text)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and each value's start offset plus the end offset."""
    _, offset_buffer, data = strings.buffers()
    is_large_type = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    dtype = np.dtype(np.int64 if is_large_type else np.int32)
    offsets = np.frombuffer(
        offset_buffer, dtype, len(strings) + 1, strings.offset * dtype.itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive values to their start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
        )
    )


def iter_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split the values delimited by ``offsets`` into slices, each no larger than ``max_size`` plus its last value."""
    return runs(offsets[:-1] // max_size)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
