"""Array utilities for processing Arrow batches within a Spark task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from tagloom.models.ragged import Ragged
from tagloom.runtime import session_settings, ship_package

T = TypeVar("T")

# An odd constant with well-mixed bits (2^64 divided by the golden ratio), for multiplicative hashing.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Spark's default batch sizes suit small rows. With full documents, each task would buffer hundreds of megabytes.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and configure small batch sizes unless they are already set.

    Spark reads these settings at execution time, so they remain set unless this is called in ``use_small_batches``.
    """
    ship_package(spark)
    for key, value in _missing_settings(spark).items():
        spark.conf.set(key, value)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to small batch sizes in a ``with`` block. Build and materialize results before the block exits."""
    return session_settings(spark, _missing_settings(spark))


def _missing_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, value in _BATCH_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_values(column: pa.Array) -> Iterator:
    """Iterate lazily over a column's values to avoid copying a whole batch of long texts."""
    return (value.as_py() for value in column)


def to_byte_rows(texts: pa.Array) -> Ragged:
    """Return a zero-copy ragged view of the bytes in a string or binary column."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        offsets - offsets[0],
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_column(rows: Ragged) -> pa.Array:
    """Return a zero-copy view of each row's values as a binary column."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)


def mixed_hash(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine uint64 columns into one hash per row. The high bits are the best mixed."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes ^= hashes >> 32
        hashes += column
        hashes *= HASH_FACTOR
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_bounds(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` for consecutive chunks whose total weight, excluding the last row, is below ``limit``."""
    return pairwise(run_bounds((np.cumsum(weights) - weights) // limit).tolist())


def chunk_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield chunks of items whose total weight, excluding the last item, is below ``limit``."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        if (weight := weight + weight_fn(item)) >= limit:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices in row order, each with about ``target_bytes`` of ``text_col``, which must have no nulls."""
    for batch in batches:
        for start, stop in chunk_bounds(
            pc.binary_length(batch[text_col]).to_numpy(), target_bytes
        ):
            yield batch[start:stop]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer ``keys`` so no group spans batches. Yield each batch with its group bounds."""

    def concat_with_bounds(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = parts[0] if len(parts) == 1 else pa.concat_batches(parts)
        return combined, run_bounds(*[combined[key].to_numpy() for key in keys])

    pending = []
    for batch in filter(len, batches):
        if last_group_start := concat_with_bounds([batch])[1][-2]:
            yield concat_with_bounds([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_with_bounds(pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from batches sorted by integer ``keys``. Every group must be of bounded size."""
    for batch, bounds in align_batches_to_groups(batches, keys):
        for start, stop in pairwise(bounds):
            yield batch[start:stop]
