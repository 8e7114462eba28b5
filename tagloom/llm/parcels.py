"""Shuffle many small records as compressed columnar blocks ("parcels") to avoid per-row overhead.

Each sender packs one parcel per destination task. With a very large number of tasks, parcels would degenerate into
single records, so senders partition by task range instead, and later shuffles split each range into smaller ones.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tagloom.llm.batches import chunk_by_weight, run_bounds, iter_values

SCHEMA = "task int, is_direct boolean, columns array<binary>"
FAN_OUT = 2048

_ARROW_SCHEMA = pa.schema(
    {"task": pa.int32(), "is_direct": pa.bool_(), "columns": pa.list_(pa.binary())}
)
_REPACKED_BYTES = 32 << 20

Columns = Sequence[np.ndarray]


def _pack(
    columns: Iterable[np.ndarray], compressor: zstandard.ZstdCompressor
) -> list[bytes]:
    """Serialize each column's dtype and values. Values are split into byte planes so the high bytes compress well."""
    planes = (
        (column.dtype.str, column.view(np.uint8).reshape(-1, column.itemsize).T)
        for column in columns
    )
    return [
        f"{dtype} ".encode() + compressor.compress(values.tobytes())
        for dtype, values in planes
    ]


def unpack(parcel: Sequence[bytes]) -> Columns:
    """Deserialize one parcel into its columns."""
    columns = []
    for dtype, _, compressed in (column.partition(b" ") for column in parcel):
        planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
            np.dtype(dtype).itemsize, -1
        )
        columns.append(np.frombuffer(planes.T.tobytes(), dtype))
    return columns


def _joined(chunks: Iterable[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*chunks)]


def unpack_all(parcels: Iterable[Sequence[bytes]]) -> Columns:
    """Deserialize and concatenate parcels from ``Route.send``. Return no columns if there are no parcels."""
    return _joined(unpack(parcel[1:]) for parcel in parcels)


def iter_payloads(
    batches: Iterable[pa.RecordBatch], direct: bool = False
) -> Iterator[Sequence[bytes]]:
    """Yield a task's parcels from ``Route.send``, or from ``Route.send_direct`` if ``direct`` is true."""
    for batch in batches:
        yield from iter_values(
            batch["columns"].filter(pc.equal(batch["is_direct"], direct))
        )


class Route(NamedTuple):
    """A multi-stage shuffle plan for ``n_tasks`` tasks. ``strides`` holds the decreasing task range size per stage."""

    n_tasks: int
    strides: Sequence[int]

    @classmethod
    def to(cls, n_tasks: int) -> "Route":
        """Build the route with the fewest shuffles that limits each sender to ``FAN_OUT`` task ranges."""
        n_shuffles = max(math.ceil(math.log(n_tasks, FAN_OUT)), 1)
        fan_out = math.ceil(n_tasks ** (1 / n_shuffles))
        return cls(n_tasks, [fan_out**power for power in reversed(range(n_shuffles))])

    def send(
        self, task_ids: np.ndarray, columns: Columns, sender_id: int
    ) -> pa.RecordBatch:
        """Pack records into parcels by destination task. ``sender_id`` spreads senders across each task range."""
        return self._parcels(
            [task_ids.astype(np.int32), *columns], self.strides[0], sender_id
        )

    def send_direct(self, task: int, columns: Columns) -> pa.RecordBatch:
        """Build a single parcel that is never repacked. Its columns may differ in length."""
        return pa.record_batch(
            [[task], [True], [_pack(columns, zstandard.ZstdCompressor(1))]],
            schema=_ARROW_SCHEMA,
        )

    def deliver(self, parcels: DataFrame, direct: DataFrame | None = None) -> DataFrame:
        """Shuffle the parcels into one partition per destination task."""
        for stride in self.strides[1:]:
            parcels = parcels.repartitionById(self.n_tasks, "task").mapInArrow(
                partial(self._repack, stride), SCHEMA
            )
        return (parcels if direct is None else parcels.union(direct)).repartitionById(
            self.n_tasks, "task"
        )

    def waves(self, n_waves: int) -> list[Column]:
        """Return filters that split parcels into at most ``n_waves`` waves, keeping each task's parcels together."""
        n_waves = min(max(n_waves, 1), math.ceil(self.n_tasks / self.strides[0]))
        return [
            expr(f"task div {self.strides[0]:d}") % n_waves == wave
            for wave in range(n_waves)
        ]

    def _repack(
        self, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        unpacked = map(unpack, iter_payloads(batches))
        for chunks in chunk_by_weight(
            unpacked,
            lambda columns: sum(column.nbytes for column in columns),
            _REPACKED_BYTES,
        ):
            # A record's next hop depends only on its current partition, so task retries route it the same way.
            yield self._parcels(
                _joined(chunks), stride, TaskContext.get().partitionId()
            )

    def _parcels(self, columns: Columns, stride: int, sender_id: int) -> pa.RecordBatch:
        range_starts = columns[0] // stride * stride
        order = np.argsort(
            range_starts.astype(np.min_scalar_type(self.n_tasks)), kind="stable"
        )
        compressor, rows = zstandard.ZstdCompressor(1), []
        for start, stop in pairwise(run_bounds(range_starts[order]).tolist()):
            range_start = int(range_starts[order[start]])
            packed = _pack(
                (column[order[start:stop]] for column in columns), compressor
            )
            rows.append(
                (
                    range_start + sender_id % min(stride, self.n_tasks - range_start),
                    False,
                    packed,
                )
            )
        return pa.record_batch(list(zip(*rows)) or [[], [], []], schema=_ARROW_SCHEMA)
