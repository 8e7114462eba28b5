"""Maximal repeat detection in a bounded set of passages with an enhanced suffix array (Abouelhoda et al., 2004).

Suffixes with a common prefix form an interval of the suffix array. These intervals nest as a tree, built in one
stack-based pass over the longest common prefix (LCP) array. An interval's prefix is right-maximal: extending it
loses an occurrence. It is a maximal repeat if it is also left-maximal, i.e. the bytes before its occurrences differ.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tagloom.llm.batches import concat_ranges, run_bounds

_ROOT = 0


def enhanced_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with the LCP length of each suffix and its successor.

    Symbols must be non-negative, and the last one must be a unique sentinel.
    """
    size = len(symbols)
    position_bits = len(symbols).bit_length()
    ranks, span, levels, order = symbols, 1, [], np.arange(len(symbols))
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((63 - position_bits) // rank_bits, 2)
        levels.append((ranks, span, ranks_per_key))
        keys = ranks.astype(np.int64)
        for shifted_ranks in (ranks[step * span :] for step in range(1, ranks_per_key)):
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        # After the first pass the keys are nearly sorted, which makes a merge sort cheap.
        keys = keys.take(order)
        kind = "stable" if span > 1 else "quicksort"
        if ranks_per_key * rank_bits + position_bits < 64:
            # Packing positions into the keys and sorting directly is faster than argsort.
            keys = np.sort(keys << position_bits | order, kind=kind)
            order = keys & (1 << position_bits) - 1
            keys = keys >> position_bits
        else:
            sort_idx = np.argsort(keys, kind=kind)
            order, keys = order[sort_idx], keys[sort_idx]
        new_ranks = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        if size == 1 or new_ranks[-1] == size - 1:
            break
        ranks, span = np.zeros(size, np.int32), span * ranks_per_key
        ranks[order[1:]] = new_ranks

    left, right = order[:-1].copy(), order[1:].copy()
    for ranks, span, ranks_per_key in reversed(levels):
        for _ in range(ranks_per_key - 1):
            step = (ranks.take(left) == ranks.take(right)) * span
            left += step
            right += step
    return order, np.append(left - order[:-1], 0)


class _LcpIntervals(NamedTuple):
    """LCP interval tree nodes: prefix length, first and last suffix index, minimum document id and parent."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_doc: np.ndarray
    parent: np.ndarray


def _scan_intervals(
    lcp: np.ndarray, docs: np.ndarray
) -> tuple[_LcpIntervals, np.ndarray]:
    """Return the interval tree and the deepest interval covering each adjacent suffix pair. ``lcp`` must end with 0."""
    bounds = run_bounds(lcp)
    min_docs = np.minimum.reduceat(np.minimum(docs, np.roll(docs, -1)), bounds[:-1])
    length, low, high, first_doc, parent = columns = [0], [0], [0], [0], [_ROOT]
    stack, deepest = [_ROOT], []
    for idx, lcp_len, doc in zip(
        bounds.tolist(), lcp[bounds[:-1]].tolist(), min_docs.tolist()
    ):
        child = None
        while length[stack[-1]] > lcp_len:
            child = stack.pop()
            high[child], parent[child] = idx, stack[-1]
            first_doc[stack[-1]] = min(first_doc[stack[-1]], first_doc[child])
        if length[stack[-1]] < lcp_len:
            stack.append(len(length))
            new_node = (
                (lcp_len, low[child], 0, first_doc[child], _ROOT)
                if child
                else (lcp_len, idx, 0, doc, _ROOT)
            )
            for column, value in zip(columns, new_node):
                column.append(value)
            if child:
                parent[child] = stack[-1]
        first_doc[stack[-1]] = min(first_doc[stack[-1]], doc)
        deepest.append(stack[-1])
    return _LcpIntervals(*map(np.array, columns)), np.repeat(
        np.array(deepest, np.int64), np.diff(bounds)
    )


def _cumulative_changes(values: np.ndarray) -> np.ndarray:
    """Return a running count of value changes, equal at two indices if and only if that range is constant."""
    return np.cumsum(values != np.roll(values, 1))


class Occurrences(NamedTuple):
    """Maximal repeat occurrences: the repeat's id, length and first document, plus the passage index and offset."""

    repeat: np.ndarray
    length: np.ndarray
    first_doc: np.ndarray
    passage: np.ndarray
    offset: np.ndarray


class RepeatTree:
    """Index of the maximal repeats of at least ``min_length`` bytes found in passages of two or more documents."""

    def __init__(self, passages: Sequence[bytes], doc_ids: np.ndarray, min_length: int):
        sizes = np.fromiter(map(len, passages), np.int64, len(passages)) + 1
        self._starts = np.cumsum(sizes) - sizes
        # End each passage with a unique sentinel so that matches cannot cross passage boundaries.
        symbols = np.frombuffer(b"\0".join([*passages, b""]), np.uint8).astype(np.int32)
        symbols[self._starts + sizes - 1] = 256 + np.arange(len(passages))
        order, lcp = enhanced_suffix_array(symbols)
        lcp[lcp < min_length] = 0
        docs = np.repeat(doc_ids, sizes)[order]
        bwt_runs, doc_runs = _cumulative_changes(
            symbols[order - 1]
        ), _cumulative_changes(docs)

        # Prune top-level intervals with only one preceding (BWT) symbol or document, as their descendants do too.
        last = np.flatnonzero(lcp == 0)
        first = np.append(0, last[:-1] + 1)
        is_candidate = (bwt_runs[first] != bwt_runs[last]) & (
            doc_runs[first] != doc_runs[last]
        )
        idx = concat_ranges(first[is_candidate], (last - first + 1)[is_candidate])
        self._order, self._docs, lcp, bwt_runs, doc_runs = (
            arr[idx] for arr in (order, docs, lcp, bwt_runs, doc_runs)
        )

        self._tree, pair_intervals = _scan_intervals(lcp, self._docs)
        self._deepest = np.where(
            lcp >= np.roll(lcp, 1), pair_intervals, np.roll(pair_intervals, 1)
        )
        low = self._tree.low[1:]
        high = self._tree.high[1:]
        self._is_maximal = np.append(
            False, (bwt_runs[low] != bwt_runs[high]) & (doc_runs[low] != doc_runs[high])
        )

    def all_occurrences(self) -> Occurrences:
        """Return all occurrences of every maximal repeat."""
        repeats = np.flatnonzero(self._is_maximal)
        counts = self._tree.high[repeats] - self._tree.low[repeats] + 1
        return self._located(
            np.repeat(repeats, counts),
            self._order[concat_ranges(self._tree.low[repeats], counts)],
        )

    def later_occurrences(self) -> Occurrences:
        """Return occurrences outside each repeat's first document in text order, omitting any within a longer one."""
        length, _, _, first_doc, parent = self._tree
        ancestor = parent.copy()
        while (
            same_first_doc := (ancestor != _ROOT) & (first_doc[ancestor] == first_doc)
        ).any():
            ancestor[same_first_doc] = ancestor[ancestor[same_first_doc]]
        repeats = np.where(
            first_doc[self._deepest] < self._docs,
            self._deepest,
            ancestor[self._deepest],
        )
        suffixes = np.flatnonzero(self._is_maximal[repeats])
        suffixes = suffixes[np.argsort(self._order[suffixes])]
        max_ends = np.maximum.accumulate(
            self._order[suffixes] + length[repeats[suffixes]]
        )
        suffixes = suffixes[run_bounds(max_ends)[:-1]]
        return self._located(repeats[suffixes], self._order[suffixes])

    def _located(self, repeats: np.ndarray, positions: np.ndarray) -> Occurrences:
        passages = np.searchsorted(self._starts, positions, "right") - 1
        lengths = self._tree.length[repeats]
        first_docs = self._tree.first_doc[repeats]
        return Occurrences(
            repeats, lengths, first_docs, passages, positions - self._starts[passages]
        )
