"""Distributed summation of one model-sized vector per task, such as a gradient.

Vectors are shuffled in slices and summed by tree aggregation, which bounds the number of vectors
any process receives regardless of the task count. The summation order is deterministic.
Gradients over a large vocabulary are sparse, so a bitmask encodes each zero as a single bit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.runtime import share

T = TypeVar("T")

FAN_IN = 64

_SLICE_VALUES = 1 << 16
_FETCH_BYTES = 256 << 20
_SLICE_SCHEMA = "source bigint, start bigint, is_sent binary, content binary"


def flatten(matrices: Mapping[str, np.ndarray]) -> np.ndarray:
    """Flatten and concatenate the matrices into a single vector."""
    return np.concatenate([matrix.ravel() for matrix in matrices.values()])


def unflatten(
    vector: np.ndarray, template: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Split ``vector`` into views with the names and shapes of ``template``."""
    segments = np.split(
        vector, np.cumsum([matrix.size for matrix in template.values()])[:-1]
    )
    return {
        name: segment.reshape(matrix.shape)
        for (name, matrix), segment in zip(template.items(), segments)
    }


def sum_over_partitions(
    df: DataFrame,
    n_partitions: int,
    shared_value: T,
    partition_fn: Callable[[T, Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``partition_fn(shared_value, batches)``, a vector of length ``size``, over all partitions."""
    broadcast = share(df.sparkSession, shared_value)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(broadcast.value, batches).astype(np.float64, copy=False)
        for start in range(0, size, _SLICE_VALUES):
            yield _make_slice_batch(
                TaskContext.get().partitionId(),
                start,
                vector[start : start + _SLICE_VALUES],
            )

    def sum_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        parent, start = (part.as_py() for part in key)
        return pa.table(
            _make_slice_batch(parent, start, _sum_slices(rows, start, _SLICE_VALUES))
        )

    slices = df.mapInArrow(map_partition, _SLICE_SCHEMA)
    n_sources = n_partitions
    while n_sources > min(FAN_IN, max(1, _FETCH_BYTES // (1 + 8 * size))):
        with_parent = slices.withColumn("parent", expr(f"source div {FAN_IN}"))
        slices = with_parent.groupBy("parent", "start").applyInArrow(
            sum_group, _SLICE_SCHEMA
        )
        n_sources = math.ceil(n_sources / FAN_IN)
    try:
        collected = slices.toArrow()
    finally:
        broadcast.destroy()
    return _sum_slices(collected, 0, size)


def _make_slice_batch(source: int, start: int, values: np.ndarray) -> pa.RecordBatch:
    nonzero_mask = values != 0
    packed = {
        "is_sent": [np.packbits(nonzero_mask).tobytes()],
        "content": [values[nonzero_mask].tobytes()],
    }
    return pa.record_batch({"source": [source], "start": [start], **packed})


def _sum_slices(slices: pa.Table, offset: int, size: int) -> np.ndarray:
    """Sum the slices in source order and return ``size`` entries starting at ``offset``."""
    total = np.zeros(size)
    for row in np.argsort(slices["source"].to_numpy(), kind="stable"):
        segment = total[slices["start"][row].as_py() - offset :][:_SLICE_VALUES]
        nonzero_mask = np.unpackbits(
            np.frombuffer(slices["is_sent"][row].as_buffer(), np.uint8),
            count=len(segment),
        )
        segment[nonzero_mask.view(bool)] += np.frombuffer(
            slices["content"][row].as_buffer()
        )
    return total
