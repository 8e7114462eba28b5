"""Batched Viterbi search, in the max-plus semiring, over the lattice of all segmentations of a text into pieces.

In a unigram model, a transition's weight is its piece's log-probability. The same search works for BPE: a sequence of
pieces is the BPE encoding if and only if each adjacent pair stays separate when encoded on its own (Berglund and van
der Merwe, 2023). Transitions have weight 0 for such pairs and negative infinity otherwise, which leaves a single path.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tagloom.llm.batches import HASH_FACTOR, chunk_bounds

LATTICE_CHARS = 1 << 17

_CHAR_BITS = 21
_TEXT_END = (1 << _CHAR_BITS) - 1
_MEMO_BITS = 20


class TextChunk(NamedTuple):
    """The chunk ``window[begin:end]``, with enough context in ``window`` for any piece crossing either boundary."""

    window: str
    begin: int
    end: int


class ViterbiPaths(NamedTuple):
    """The score and last piece of the best path to each position in a batch of texts, including end positions."""

    starts: np.ndarray
    ends: np.ndarray
    chars: np.ndarray
    scores: np.ndarray
    last_pieces: np.ndarray


class _SortedMap:
    """An integer-keyed mapping with vectorized lookups."""

    def __init__(self, items: Mapping[int, float], default: float):
        keys = sorted(items)
        self._keys = np.array([*keys, np.iinfo(np.int64).max])
        self._values = np.array([*(items[key] for key in keys), default])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


class UnigramSteps:
    """Unigram transitions, weighted by the piece's score regardless of the previous piece."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, unk_id: int):
        self.pieces, self._scores = ids, scores.copy()
        self._scores[unk_id] = scores[list(ids.values())].min() - 10

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the weight of each transition from ``prev_ids`` to ``piece_ids``."""
        return self._scores[piece_ids]


class MergeSteps:
    """BPE transitions, allowed only between pieces that BPE merging would leave separate."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, unk_id: int):
        self._size = len(scores)
        self._stride = max(map(len, ids))
        self._memo = None
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        # For each stage of merging a piece from its characters, store the next merge score and the first/last symbols.
        self._next_scores = np.full(self._size * self._stride, -np.inf)
        self._firsts, self._lasts = np.full(
            (2, self._size * self._stride), unk_id, np.int32
        )
        self.pieces, merges = {}, {}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self._size + ids[piece[split:]]] = (
                        piece_scores[piece]
                    )
            symbols = list(piece)
            for stage in range(piece_id * self._stride, (piece_id + 1) * self._stride):
                self._firsts[stage], self._lasts[stage] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._next_scores[stage], pos = best_score, merge_scores.index(
                    best_score
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.pieces[piece] = piece_id
        self._merges = _SortedMap(merges, -np.inf)

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the weight of each transition from ``prev_ids`` to ``piece_ids``."""
        if self._memo is None:
            self._memo = np.full(1 << _MEMO_BITS, -1)
        keys = prev_ids.astype(np.int64) * self._size + piece_ids
        slots = (keys.view(np.uint64) * HASH_FACTOR >> 64 - _MEMO_BITS).view(np.int64)
        cached = self._memo[slots]
        if len(miss := np.flatnonzero(cached >> 1 != keys)):
            self._memo[slots[miss]] = cached[miss] = keys[miss] << 1 | self._stay_apart(
                prev_ids[miss], piece_ids[miss]
            )
        return np.where(cached & 1, 0.0, -np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of pieces separate.

        Replay both pieces' merges by highest score, then leftmost position. Reject the pair if a merge across
        their boundary would take priority.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._stride
        right = right * self._stride
        while len(pending):
            left_score = self._next_scores[left]
            right_score = self._next_scores[right]
            cross_score = self._merges[
                self._lasts[left].astype(np.int64) * self._size + self._firsts[right]
            ]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            is_left_next = left_score >= right_score
            is_separate[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            pending = pending[active]
            left = (left + is_left_next)[active]
            right = (right + ~is_left_next)[active]
        return is_separate


class PieceLattice:
    """Compute Viterbi paths and transfer matrices. Out-of-vocabulary characters map to ``unk_id``."""

    def __init__(self, steps: UnigramSteps | MergeSteps, vocab_size: int, unk_id: int):
        self._steps = steps
        self._unknown = unk_id
        self.longest = max(map(len, steps.pieces))
        self._lengths = np.ones(vocab_size, np.int64)
        self._lengths[list(steps.pieces.values())] = list(map(len, steps.pieces))
        prefixes = sorted(
            {
                piece[:length]
                for piece in steps.pieces
                for length in range(len(piece) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = {
            nodes[prefix[:-1]] << _CHAR_BITS | ord(prefix[-1]): nodes[prefix]
            for prefix in prefixes[1:]
        }
        self._trie = _SortedMap(children, 0)
        self._piece_of_node = np.array(
            [steps.pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def best_paths(
        self, texts: Sequence[str], prev_ids: np.ndarray | None = None
    ) -> ViterbiPaths:
        """Run the Viterbi forward pass on all texts. ``prev_ids`` optionally gives the piece preceding each text."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        chars = np.frombuffer(
            "\0".join([*texts, ""]).encode("utf-32-le"), np.int32
        ).copy()
        chars[ends] = _TEXT_END
        pieces_at = self._pieces_at(chars)
        is_piece = pieces_at >= 0
        scores = np.full(len(chars), -np.inf)
        last_pieces = np.full(len(chars), self._unknown, np.int32)
        scores[starts], last_pieces[starts] = 0.0, (
            self._unknown if prev_ids is None else prev_ids
        )
        sorted_starts = starts[np.argsort(-lengths, kind="stable")]
        for offset, n_active in enumerate(
            len(texts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            rows, length_idx = np.divmod(
                np.flatnonzero(is_piece[sorted_starts[:n_active] + offset]),
                self.longest,
            )
            source = sorted_starts[rows] + offset
            piece_ids = pieces_at[source, length_idx]
            target = source + length_idx + 1
            path_scores = scores[source] + self._steps.weights(
                last_pieces[source], piece_ids
            )
            improved = np.flatnonzero(path_scores > scores[target])
            scores[target[improved]], last_pieces[target[improved]] = (
                path_scores[improved],
                piece_ids[improved],
            )
        return ViterbiPaths(starts, ends, chars, scores, last_pieces)

    def backtrace(self, paths: ViterbiPaths) -> np.ndarray:
        """Return the end positions of the pieces on each text's best path, in ascending order."""
        is_end = np.zeros(len(paths.chars), bool)
        starts = paths.starts
        positions = paths.ends
        while (active := positions > starts).any():
            starts = starts[active]
            positions = positions[active]
            is_end[positions] = True
            positions = positions - self._lengths[paths.last_pieces[positions]]
        return np.flatnonzero(is_end)

    def states(self, window: str, boundary: int) -> np.ndarray:
        """Return the states at a boundary: ``(start, end, id)`` for each piece covering the preceding character."""
        if not boundary:
            return np.array([(0, 0, self._unknown)])
        return np.array(
            [
                (start, end, self._steps.pieces.get(window[start:end], self._unknown))
                for start in range(max(boundary - self.longest, 0), boundary)
                for end in range(boundary, min(start + self.longest, len(window)) + 1)
                if end - start == 1 or window[start:end] in self._steps.pieces
            ]
        )

    def transfer_matrices(self, chunks: Sequence[TextChunk]) -> list[np.ndarray]:
        """Return a matrix per chunk with the best score from each entry state to each exit state."""
        states = [
            (self.states(window, begin), self.states(window, end))
            for window, begin, end in chunks
        ]
        searches = [
            (chunk.window, entry, exits)
            for chunk, (entries, exits) in zip(chunks, states)
            for entry in entries
        ]
        scores = []
        for start, stop in chunk_bounds(
            np.array([len(search[0]) + 1 for search in searches]), LATTICE_CHARS
        ):
            windows, entries, exits = zip(*searches[start:stop])
            entries, search_idx = np.array(entries), np.repeat(
                np.arange(stop - start), list(map(len, exits))
            )
            paths = self.best_paths(
                [window[end:] for window, end in zip(windows, entries[:, 1])],
                entries[:, 2],
            )
            entries, exits = entries[search_idx], np.concatenate(exits)
            gap = exits[:, 0] - entries[:, 1]
            positions = paths.starts[search_idx] + np.maximum(gap, 0)
            path_scores = paths.scores[positions] + self._steps.weights(
                paths.last_pieces[positions], exits[:, 2]
            )
            # Overlapping entry and exit states are incompatible unless a single piece spans the whole chunk.
            scores.append(
                np.where(
                    gap >= 0,
                    path_scores,
                    np.where((entries == exits).all(axis=1), 0.0, -np.inf),
                )
            )
        offsets = np.cumsum([len(entries) * len(exits) for entries, exits in states])
        return [
            flat.reshape(len(pair[0]), -1)
            for flat, pair in zip(np.split(np.concatenate(scores), offsets), states)
        ]

    def _pieces_at(self, chars: np.ndarray) -> np.ndarray:
        """Return piece IDs indexed by ``[start position, length - 1]``, with -1 where no piece matches."""
        piece_ids = np.full((len(chars), self.longest), -1, np.int32)
        starts = np.arange(len(chars))
        nodes = np.zeros(len(chars), np.int64)
        for length_idx in range(self.longest):
            nodes = self._trie[nodes << _CHAR_BITS | chars[starts + length_idx]]
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            piece_ids[starts, length_idx] = self._piece_of_node[nodes]
        piece_ids[piece_ids[:, 0] < 0, 0] = self._unknown
        return piece_ids


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two consecutive chunks using the associative max-plus product."""
    return (left[:, :, None] + right).max(axis=1)


def best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's exit state for each chunk, using a balanced tree reduction and a top-down backtrace."""
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [*map(max_plus, level[::2], level[1::2]), *level[len(level) // 2 * 2 :]]
        )
    states = [int(levels.pop()[0].argmax())]
    for level in reversed(levels):
        child_states = []
        for left, (entry_state, exit_state) in zip(
            range(0, len(level), 2), pairwise([0, *states])
        ):
            if left + 1 < len(level):
                child_states.append(
                    int(
                        (
                            level[left][entry_state] + level[left + 1][:, exit_state]
                        ).argmax()
                    )
                )
            child_states.append(exit_state)
        states = child_states
    return states
