"""Size-bounded text chunking and array helpers for Arrow UDFs."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Sized so that the intermediate arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**17


def to_utf8(text: Column | str) -> Column:
    """Cast a string column to UTF-8 bytes, aliased as `text`. Nulls become empty values."""
    return F.coalesce(text, F.lit("")).cast("binary").alias("text")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of whole UTF-8 texts, with one result per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        bounds = iter_chunk_bounds(flatten_binary(texts)[1], CHUNK_BYTES)
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in bounds])

    return F.arrow_udf(process_batch, return_type)(to_utf8(text))


def group_count(spark: SparkSession, total_size: float, group_size: float) -> int:
    """Return the number of hash buckets needed to fit each in a task and keep all cores busy."""
    return max(
        math.ceil(total_size / group_size), 2 * spark.sparkContext.defaultParallelism
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` of `text`. An oversized row is yielded alone."""
    for batch in batches:
        _, offsets = flatten_binary(batch["text"])
        for start, stop in iter_chunk_bounds(offsets, max_bytes):
            yield batch.slice(start, stop - start)


def iter_chunk_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) item indices for chunks of at most `max_size`, or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to strings. Invalid bytes become replacement characters."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer, along with its value offsets."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. Inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each flattened element to the index of the item that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, stops: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into parts of at most `max_size`. Return starts, stops and per-range offsets."""
    offsets = lengths_to_offsets((stops - starts + max_size - 1) // max_size)
    range_idx = offsets_to_parent_indices(offsets)
    part_starts = starts[range_idx] + max_size * (
        np.arange(len(range_idx)) - offsets[range_idx]
    )
    return part_starts, np.minimum(part_starts + max_size, stops[range_idx]), offsets


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def range_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` over each range, independently of values outside that range."""
    if len(starts) == 0:
        return values[:0]
    if stops[-1] == len(values):
        values = np.concatenate(
            [values, np.zeros((1, *values.shape[1:]), values.dtype)]
        )
    sums = np.add.reduceat(values, np.column_stack([starts, stops]).ravel())[::2]
    sums[starts == stops] = 0
    return sums
