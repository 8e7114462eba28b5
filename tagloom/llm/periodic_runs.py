"""Detect periodic runs: consecutive exact repeats of words, as produced by looping generators and broken scrapers.

A run with period q overlaps itself, shifted by q, in a guaranteed number of words, so its first k-gram of that length
occurs again q words later. The search uses seed-and-extend: it indexes a document's k-grams, treats each pair of
occurrences as a seed, and compares words along the diagonal for that lag. Tracking how far each lag has been covered
lets it skip later seeds in the same run.

Enumerating all pairs for a frequent k-gram would be quadratic. When k is at least the period, no third occurrence
can lie between the two, so consecutive occurrences are enough. Longer periods guarantee longer overlaps and get their
own index, built only from the repeated k-grams in the previous one. A text of n words thus has O(n log n) seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from tagloom.llm.batches import (
    to_binary_column,
    to_byte_rows,
    mixed_hash,
    chunk_bounds,
    run_bounds,
    utf8_bytes,
)
from tagloom.llm.words import split_words
from tagloom.models.ragged import Ragged
from tagloom.runtime import ship_package

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SLICE_BYTES = 1 << 18
_UNIQUE = -1
_RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>"


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run needs at least ``min_length`` words and ``min_repeats`` full periods."""

    min_length: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_repeats < 3:
            raise ValueError(f"a run needs at least one word and three periods: {self}")

    def shortest_run(self, period: int) -> int:
        return max(self.min_length, self.min_repeats * period)

    def guaranteed_overlap(self, min_period: int) -> int:
        """Return the minimum overlap, in words, between a run and its shifted copy for periods >= ``min_period``."""
        periods = range(min_period, min_period + self.min_length)
        return min(self.shortest_run(period) - period for period in periods)


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return each row's ``doc_id``, its ``runs`` sorted by start and period, and its ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, a ``length`` and its smallest
    ``period``. Runs are maximal and may overlap or nest. ``collapsed`` omits every word after the first period of a
    run, along with the whitespace before that word.

    Null text is treated as empty and has no runs. Each text is searched in full, using memory proportional to its
    length. Rows are processed independently, including duplicates, without a shuffle. Other columns are ignored
    regardless of their names, and empty input produces an empty result.
    """
    return docs.select(
        "doc_id", _run_analysis_column("text", rule).alias("found")
    ).select(
        "doc_id", "found.runs", col("found.collapsed").cast("string").alias("collapsed")
    )


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse the runs in ``text`` as in ``find_runs``, leaving null texts and all other columns unchanged."""
    collapsed = _run_analysis_column("text", rule)["collapsed"].cast("string")
    return docs.withColumn("text", when(col("text").isNotNull(), collapsed))


def find_sequence_runs(words: np.ndarray, rule: RunRule) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run in a sequence of word IDs, sorted by start and period."""
    covered_until, runs = {}, []
    for start, lag in find_seeds(words, rule):
        if start >= covered_until.get(lag, 0):
            # A run's first seed is at its start, so the match only needs to be extended to the right.
            covered_until[lag] = _first_mismatch(words, start, lag)
            if (length := covered_until[lag] + lag - start) >= rule.shortest_run(lag):
                runs.append((start, length, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_seeds(words: np.ndarray, rule: RunRule) -> Iterator[tuple[int, int]]:
    """Yield ``(position, lag)`` for consecutive occurrences of a k-gram, in text order within each lag."""
    ngram_ids, width, searched_lag = words, 1, 0
    while (next_width := rule.guaranteed_overlap(searched_lag + 1)) < len(words):
        positions, repeated_ids = _index_repeated_ngrams(ngram_ids, width, next_width)
        if not len(positions):
            return
        lags = np.zeros(len(words), np.int64)
        lags[positions[:-1]] = np.diff(positions) * (
            repeated_ids[1:] == repeated_ids[:-1]
        )
        seed_positions = np.flatnonzero((searched_lag < lags) & (lags <= next_width))
        yield from zip(seed_positions.tolist(), lags[seed_positions].tolist())
        ngram_ids = np.full(len(words), _UNIQUE)
        width = next_width
        searched_lag = next_width
        ngram_ids[positions] = repeated_ids


def _index_repeated_ngrams(
    ngram_ids: np.ndarray, width: int, next_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index the repeated n-grams of ``next_width`` words, given the IDs of the n-grams of ``width`` words.

    Return the position and new n-gram ID of each occurrence, sorted by ID and then position.
    """
    n_positions = len(ngram_ids) - next_width + 1
    subgrams = [
        ngram_ids[i : i + n_positions]
        for i in (*range(0, next_width - width, width), next_width - width)
    ]
    positions = np.flatnonzero(
        np.logical_and.reduce([subgram != _UNIQUE for subgram in subgrams])
    )

    # Hashing cheaply filters out most n-grams. The rest are compared by sub-gram IDs, so collisions are harmless.
    hashes = mixed_hash([subgram[positions].view(np.uint64) for subgram in subgrams])
    order = np.argsort(hashes)
    counts = np.diff(run_bounds(hashes[order]))
    positions = np.sort(positions[order[np.repeat(counts > 1, counts)]])

    positions = positions[np.lexsort([subgram[positions] for subgram in subgrams])]
    counts = np.diff(run_bounds(*[subgram[positions] for subgram in subgrams]))
    return positions[np.repeat(counts > 1, counts)], np.repeat(
        np.flatnonzero(counts > 1), counts[counts > 1]
    )


def _first_mismatch(words: np.ndarray, place: int, lag: int) -> int:
    """Return the first index at or after ``place`` whose word does not repeat ``lag`` words later."""
    block_size = 64
    while len(shifted := words[place + lag : place + lag + block_size]):
        is_mismatch = words[place : place + len(shifted)] != shifted
        if is_mismatch.any():
            return place + int(is_mismatch.argmax())
        place = place + len(shifted)
        block_size = 2 * block_size
    return place


def _run_analysis_column(text: Column | str, rule: RunRule) -> Column:
    ship_package(SparkSession.active())

    def periodic_runs(texts: pa.Array) -> pa.Array:
        bounds = chunk_bounds(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
        return pa.concat_arrays(
            [
                _analyse_texts(to_byte_rows(texts[start:stop]), rule)
                for start, stop in bounds
            ]
        )

    return arrow_udf(periodic_runs, _RESULT)(utf8_bytes(text))


def _analyse_texts(texts: Ragged, rule: RunRule) -> pa.StructArray:
    words = split_words(texts, _IS_WORD_BYTE)
    row_indices = words.ids.row_of_values()
    row_offsets = words.ids.offsets
    # Give each text a disjoint range of word IDs so the batch can be searched at once without cross-text matches.
    batch_runs = find_sequence_runs(
        row_indices * len(words.distinct) + words.ids.values, rule
    )
    start, length, period = np.array(batch_runs, np.int64).reshape(-1, 3).T

    relative_start = start - row_offsets[row_indices[start]]
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )
    row_runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(start, row_offsets), pa.int32()), runs
    )
    collapsed = _remove_byte_ranges(
        texts, words.stops[start + period - 1], words.stops[start + length - 1]
    )
    return pa.StructArray.from_arrays(
        [row_runs, to_binary_column(collapsed).cast(pa.binary())], ["runs", "collapsed"]
    )


def _remove_byte_ranges(texts: Ragged, starts: np.ndarray, stops: np.ndarray) -> Ragged:
    """Remove the given byte ranges from the texts. Ranges may overlap."""
    range_stops = np.zeros(len(texts.values), np.int32)
    np.maximum.at(range_stops, starts, stops.astype(np.int32))
    keep_indices = np.flatnonzero(
        np.maximum.accumulate(range_stops)
        <= np.arange(len(range_stops), dtype=np.int32)
    )
    return Ragged(
        np.searchsorted(keep_indices, texts.offsets), texts.values[keep_indices]
    )
