"""A word-level tokenization cache, so that each worker runs the tokenizer only on cache misses."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tagloom.llm.batches import (
    to_binary_column,
    to_byte_rows,
    mixed_hash,
    concat_ranges,
)
from tagloom.models.ragged import Ragged

SLICE_BYTES = 1 << 20

# A key is a word's zero-padded bytes followed by a length byte. Words that do not fit always miss the cache.
_KEY_BYTES = 24
_KEY_MASKS = np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * np.uint8(0xFF)
_SLOT_BITS = 21
_POOLED_IDS = 1 << 23


class WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words. A collision evicts the existing entry."""

    def __init__(self) -> None:
        # Each slot holds a key, plus the offset and count of the word's token ids in the pool.
        self._slots = np.zeros(
            1 << _SLOT_BITS,
            [("key", f"S{_KEY_BYTES}"), ("start", "i4"), ("count", "i4")],
        )
        self._pool = np.empty(_POOLED_IDS, np.int32)
        self._n_pooled = 0

    def __reduce__(self):
        return WordCache, ()

    def encode(
        self,
        texts: pa.Array,
        can_split: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], Ragged],
    ) -> Ragged:
        """Encode each text as int32 token ids.

        ``can_split`` returns, for each pair of adjacent bytes, whether the tokenizer treats the two sides
        independently. ``encode_words`` returns the token ids of the words between those boundaries.
        """
        rows = to_byte_rows(texts)
        is_boundary = np.zeros(len(rows.values) + 1, bool)
        is_boundary[1:-1] = can_split(rows.values)
        is_boundary[rows.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_column(Ragged(bounds, rows.values)).dictionary_encode()
        packed = to_byte_rows(
            self._packed_ids(words.dictionary, encode_words).take(words.indices)
        )
        return Ragged(
            packed.offsets[np.searchsorted(bounds, rows.offsets)] // 4,
            packed.values.view(np.int32),
        )

    def _packed_ids(
        self, distinct_words: pa.Array, encode_words: Callable[[pa.Array], Ragged]
    ) -> pa.Array:
        words = to_byte_rows(distinct_words)
        lengths = np.where(words.lengths < _KEY_BYTES, words.lengths, 0)
        keys = sliding_window_view(np.pad(words.values, (0, _KEY_BYTES)), _KEY_BYTES)[
            words.offsets[:-1]
        ]
        keys &= _KEY_MASKS.take(lengths, axis=0)
        keys[:, -1] = lengths
        slot_indices = (mixed_hash(keys.view(np.uint64).T) >> 64 - _SLOT_BITS).view(
            np.int64
        )
        keys = keys.view(f"S{_KEY_BYTES}").ravel()
        slots = self._slots.take(slot_indices)
        is_hit = (slots["key"] == keys) & (lengths > 0)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        counts = slots["count"][hits]
        cached = Ragged.from_lengths(
            counts, self._pool.take(concat_ranges(slots["start"][hits], counts))
        )
        encoded = encode_words(distinct_words.take(misses))
        self._remember(slot_indices[misses], keys[misses], encoded)
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays(
            [to_binary_column(cached), to_binary_column(encoded)]
        ).take(order)

    def _remember(
        self, slot_indices: np.ndarray, keys: np.ndarray, ids: Ragged
    ) -> None:
        if self._n_pooled + len(ids.values) > _POOLED_IDS:
            self._slots["key"], self._n_pooled = b"", 0
        if len(ids.values) <= _POOLED_IDS:
            entries = np.empty(len(keys), self._slots.dtype)
            entries["key"], entries["start"], entries["count"] = (
                keys,
                self._n_pooled + ids.offsets[:-1],
                ids.lengths,
            )
            self._slots[slot_indices] = entries
            self._pool[self._n_pooled : self._n_pooled + len(ids.values)] = ids.values
            self._n_pooled += len(ids.values)
