"""Find candidate duplicate spans across documents, along with the first location of each.

A *window* is any ``width`` consecutive bytes of a text. Each window has a key derived only from its bytes, and a
key's *owner* is the first section of the first document containing it. Equal windows therefore have the same owner.

There are too many keys to store one per row. Each task deduplicates the keys in a slice of the corpus and shuffles
them to hash buckets in packed batches (parcels). The buckets respond to each slice with the owners of its shared keys.
Even a hot key covering a third of the corpus is sent only once per slice, and its occurrences stay in their slices.

Once hash-partitioned, keys can be many times larger than the text. They are therefore stored in text order, where
overlapping windows compress well, and shuffled in *waves*, each releasing its shuffle data before the next starts.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tagloom.llm import parcels
from tagloom.llm.batches import (
    chunk_by_weight,
    mixed_hash,
    concat_ranges,
    run_bounds,
    iter_values,
)
from tagloom.runtime import Scratch, session_settings, shuffle_partitions

SECTION_BYTES = 1 << 17

_SLICE_KEY_BYTES = 4 << 20
_BUCKET_KEY_BYTES = 8 << 20
_SEND_BUFFER_BYTES = 12 << 20
_MERGE_BATCH_KEYS = 1 << 20
# Approximate combined size of a key's serialized response and run.
_RESPONSE_BYTES = 12

# Each slice is a multi-megabyte row, and by default Parquet buffers 100 rows before checking their size.
_SLICE_LAYOUT = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_SPAN_SCHEMA = "doc_id bigint, start bigint, length bigint, section_start bigint, owner bigint, owner_section bigint"


class MinimizerKeys(NamedTuple):
    """Keys each window by the minimum hash of its roughly half-width substrings; adjacent windows usually share it."""

    width: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(np.uint64)

    @property
    def keys_per_byte(self) -> float:
        return 4 / self.width

    def keys(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """Return the keys of the windows at ``starts``."""
        shingle_bytes = self.width // 16 * 8
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        min_hashes = mixed_hash(
            [
                words[offset : len(words) - (shingle_bytes - 8 - offset)]
                for offset in range(0, shingle_bytes, 8)
            ]
        )
        n_covered = 1
        while step := min(n_covered, self.width - shingle_bytes + 1 - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes[starts]


class ExactWindowKeys(NamedTuple):
    """Keys each window by its raw bytes, so equal keys guarantee an exact match."""

    width: int
    keys_per_byte: float = 1.0

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"S{8 * math.ceil(self.width / 8)}")

    def keys(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """Return the keys of the windows at ``starts``."""
        windows = sliding_window_view(np.frombuffer(data, np.uint8), self.width)[starts]
        return windows.view(f"S{self.width}").ravel().astype(self.dtype)


KeyStrategy = MinimizerKeys | ExactWindowKeys


def find_shared_spans(
    texts: DataFrame,
    n_windows: int,
    keying: KeyStrategy,
    wave_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Find maximal runs of windows whose keys occur in multiple documents and have the same owner.

    ``texts`` has columns ``doc_id``, ``start`` (the offset in that document) and binary ``text``, and contains about
    ``n_windows`` windows in total. The result is staged in ``scratch``. Each span has a ``doc_id``, a byte ``start``
    and ``length``, the ``section_start`` of its enclosing text or section, an ``owner`` and an ``owner_section``.
    Each wave shuffles about ``wave_bytes`` of keys.
    """
    spark = texts.sparkSession
    n_keys = n_windows * keying.keys_per_byte
    key_bytes = n_keys * keying.dtype.itemsize
    n_waves = max(1, math.ceil(key_bytes / wave_bytes))
    request_route = parcels.Route.to(
        max(
            shuffle_partitions(spark),
            math.ceil(key_bytes / n_waves / _BUCKET_KEY_BYTES),
        )
    )
    response_route = parcels.Route.to(
        max(shuffle_partitions(spark), math.ceil(n_keys / _MERGE_BATCH_KEYS))
    )
    with Scratch(spark, "window-keys") as key_scratch:
        # Materialize the slices so that keys and runs stay consistent even if tasks are retried.
        with session_settings(spark, _SLICE_LAYOUT):
            slices = key_scratch.stage(
                texts.mapInArrow(
                    partial(_build_slices, keying, response_route), parcels.SCHEMA
                )
            )
        runs = slices.withColumn("columns", F.slice("columns", 2, size("columns")))

        def resolve_wave(wave: int) -> DataFrame:
            requests = slices.mapInArrow(
                partial(_send_keys_to_buckets, keying, request_route, wave, n_waves),
                parcels.SCHEMA,
            )
            return request_route.deliver(requests).mapInArrow(
                partial(_resolve_key_owners, response_route), parcels.SCHEMA
            )

        def merge_wave(in_wave: Column) -> DataFrame:
            shuffled = response_route.deliver(
                responses.filter(in_wave), direct=runs.filter(in_wave)
            )
            return shuffled.mapInArrow(partial(_merge_runs, keying.width), _SPAN_SCHEMA)

        responses = key_scratch.stage_in_turn(map(resolve_wave, range(n_waves)))
        return scratch.stage_in_turn(
            map(
                merge_wave,
                response_route.waves(math.ceil(n_keys * _RESPONSE_BYTES / wave_bytes)),
            )
        )


class _Runs(NamedTuple):
    """Run-length encoded window keys: each section's location and run count, and each run's window count and key."""

    doc_ids: np.ndarray
    starts: np.ndarray
    n_runs: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray

    def first_sections(self) -> np.ndarray:
        """Return the index of the first section containing each key. Keys must be numbered consecutively from 0."""
        order = np.lexsort((self.starts, self.doc_ids))
        min_ranks = np.full(self.keys.max() + 1, len(order))
        np.minimum.at(min_ranks, self.keys, np.repeat(np.argsort(order), self.n_runs))
        return order[min_ranks]


def _split_into_sections(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Split texts into overlapping sections so that each window falls in exactly one section."""
    for batch in batches:
        for doc_id, start, text in zip(
            *[iter_values(batch[name]) for name in ("doc_id", "start", "text")]
        ):
            for offset in range(0, len(text) - width + 1, SECTION_BYTES):
                yield doc_id, start + offset, text[
                    offset : offset + SECTION_BYTES + width - 1
                ]


def _compute_key_runs(
    sections: list[tuple[int, int, bytes]], keying: KeyStrategy
) -> _Runs:
    doc_ids, starts, texts = zip(*sections)
    sizes = np.array(list(map(len, texts)))
    n_windows = sizes - keying.width + 1
    keys = keying.keys(
        b"".join(texts), concat_ranges(np.cumsum(sizes) - sizes, n_windows)
    )
    section_bounds = np.append(0, np.cumsum(n_windows))
    is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    is_boundary[section_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    n_runs = np.diff(np.searchsorted(bounds, section_bounds))
    return _Runs(
        np.array(doc_ids), np.array(starts), n_runs, np.diff(bounds), keys[bounds[:-1]]
    )


Batches = Iterator[pa.RecordBatch]


def _slice_hashes(slice_ids: np.ndarray) -> np.ndarray:
    return mixed_hash([slice_ids.view(np.uint64)]) >> 32


def _build_slices(
    keying: KeyStrategy, route: parcels.Route, batches: Batches
) -> Batches:
    """Yield one parcel per slice (distinct keys in text order, ID and runs) for the task receiving its responses."""
    section_batches = chunk_by_weight(
        _split_into_sections(batches, keying.width),
        lambda section: len(section[2]),
        SECTION_BYTES,
    )
    all_runs = (_compute_key_runs(sections, keying) for sections in section_batches)
    for slice_idx, parts in enumerate(
        chunk_by_weight(all_runs, lambda runs: runs.keys.nbytes, _SLICE_KEY_BYTES)
    ):
        slice_id = np.array([slice_idx << 32 | TaskContext.get().partitionId()])
        runs = _Runs(*map(np.concatenate, zip(*parts)))
        distinct_keys, inverse = np.unique(runs.keys, return_inverse=True)
        first_idx = np.full(len(distinct_keys), len(inverse))
        is_first = np.zeros(len(inverse), bool)
        np.minimum.at(first_idx, inverse, np.arange(len(inverse)))
        is_first[first_idx] = True
        keys = runs.keys[is_first].view(np.uint8)
        key_ids = (np.cumsum(is_first, dtype=np.int32) - 1)[first_idx][inverse]
        target_task = _slice_hashes(slice_id).item() % route.n_tasks
        yield route.send_direct(
            target_task, [keys, slice_id, *runs._replace(keys=key_ids)]
        )


def _send_keys_to_buckets(
    keying: KeyStrategy, route: parcels.Route, wave: int, n_waves: int, batches: Batches
) -> Batches:
    """Send this wave's keys to their hash buckets, along with each key's first location in its slice."""

    def select_wave_keys(parcel: Sequence[bytes]) -> parcels.Columns:
        key_buffer, slice_id, *columns = parcels.unpack(parcel)
        keys = key_buffer.view(keying.dtype)
        runs = _Runs(*columns)
        hashes = mixed_hash(key_buffer.view(np.uint64).reshape(len(keys), -1).T) >> 24
        key_ids = np.flatnonzero(hashes % n_waves == wave).astype(np.int32)
        buckets = (hashes[key_ids] // n_waves % route.n_tasks).astype(np.int32)
        first_sections = runs.first_sections()[key_ids]
        owners = (
            runs.doc_ids[first_sections],
            (runs.starts // SECTION_BYTES).astype(np.int16)[first_sections],
        )
        return [buckets, keys[key_ids], slice_id.repeat(len(key_ids)), key_ids, *owners]

    requests = map(select_wave_keys, parcels.iter_payloads(batches, direct=True))
    for parts in chunk_by_weight(
        requests,
        lambda columns: sum(column.nbytes for column in columns),
        _SEND_BUFFER_BYTES,
    ):
        buckets, *columns = map(np.concatenate, zip(*parts))
        yield route.send(buckets, columns, TaskContext.get().partitionId())


def _resolve_key_owners(route: parcels.Route, batches: Batches) -> Batches:
    """Resolve the owner of each key found in multiple slices and send it back to those slices."""
    if not (columns := parcels.unpack_all(parcels.iter_payloads(batches))):
        return
    order = np.argsort(columns[0])
    counts = np.diff(run_bounds(columns[0][order]))
    shared_idx, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
    slice_ids, key_ids, doc_ids, sections = (
        column[shared_idx] for column in columns[1:]
    )

    def min_per_key(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, np.cumsum(counts) - counts), counts
        )

    owners = min_per_key(doc_ids)
    sections = min_per_key(
        np.where(doc_ids == owners, sections, np.iinfo(sections.dtype).max)
    )
    # Responses compress best in the original request order.
    request_order = np.argsort(shared_idx)
    responses = [
        column[request_order] for column in (slice_ids, key_ids, owners, sections)
    ]
    yield route.send(
        _slice_hashes(responses[0]) % route.n_tasks,
        responses,
        TaskContext.get().partitionId(),
    )


def _merge_runs(width: int, batches: Batches) -> Batches:
    batches = list(batches)
    slice_ids, *responses = parcels.unpack_all(
        parcels.iter_payloads(batches)
    ) or np.empty((4, 0), np.int64)
    for slice_id, *columns in map(
        parcels.unpack, parcels.iter_payloads(batches, direct=True)
    ):
        runs = _Runs(*columns)
        first_sections = runs.first_sections()
        section_idx = np.repeat(np.arange(len(runs.n_runs)), runs.n_runs)
        owners = runs.doc_ids[first_sections]
        owner_sections = (runs.starts // SECTION_BYTES)[first_sections]
        is_shared = np.zeros(len(first_sections), bool)
        is_shared[runs.keys[runs.doc_ids[section_idx] != owners[runs.keys]]] = True
        key_ids, *resolved_owners = (
            column[slice_ids == slice_id] for column in responses
        )
        is_shared[key_ids], owners[key_ids], owner_sections[key_ids] = (
            True,
            *resolved_owners,
        )

        bounds = run_bounds(
            section_idx,
            is_shared[runs.keys],
            owners[runs.keys],
            owner_sections[runs.keys],
        )
        is_span = is_shared[runs.keys[bounds[:-1]]]
        start_idx = bounds[:-1][is_span]
        stop_idx = bounds[1:][is_span]
        window_offsets = np.append(0, np.cumsum(runs.n_windows))
        base_offsets = (
            runs.starts - window_offsets[np.cumsum(runs.n_runs) - runs.n_runs]
        )
        yield pa.record_batch(
            {
                "doc_id": runs.doc_ids[section_idx[start_idx]],
                "start": base_offsets[section_idx[start_idx]]
                + window_offsets[start_idx],
                "length": window_offsets[stop_idx]
                - window_offsets[start_idx]
                + width
                - 1,
                "section_start": runs.starts[section_idx[start_idx]],
                "owner": owners[runs.keys[start_idx]],
                "owner_section": owner_sections[runs.keys[start_idx]],
            }
        )
