"""Vectorized word splitting for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagloom.llm.batches import to_binary_column
from tagloom.models.ragged import Ragged


class Words(NamedTuple):
    """The words of a batch, in order. ``ids`` index into ``distinct``; ``starts`` and ``stops`` are byte offsets."""

    ids: Ragged
    distinct: pa.Array
    starts: np.ndarray
    stops: np.ndarray


def split_words(texts: Ragged, is_word_byte: np.ndarray) -> Words:
    """Split texts into maximal runs of bytes accepted by a 256-entry lookup table. Words never span two texts."""
    in_word = is_word_byte[texts.values]
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_word = in_word[bounds[:-1]]
    starts = bounds[:-1][is_word]
    stops = bounds[1:][is_word]
    encoded = to_binary_column(
        Ragged.from_lengths(stops - starts, texts.values[in_word])
    ).dictionary_encode()
    ids = Ragged(
        np.searchsorted(starts, texts.offsets),
        encoded.indices.to_numpy().astype(np.int64),
    )
    return Words(ids, encoded.dictionary, starts, stops)
