"""A batch of variable-length rows stored in two flat arrays, matching the layout of an Arrow list column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def _contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True, eq=False)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Convert an Arrow list column; a null list becomes an empty row."""
        lists = _contiguous(lists)
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(_offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False))

    @classmethod
    def from_lengths(cls, lengths: np.ndarray, values: np.ndarray) -> Ragged:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(_offsets(lengths), values)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Ragged:
        return Ragged(self.offsets, values)

    def slice(self, start: int, stop: int) -> Ragged:
        """Return the rows from ``start`` (inclusive) to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(offsets - offsets[0], self.values[offsets[0] : offsets[-1]])

    def truncated(self, length: int) -> Ragged:
        """Truncate each row to at most ``length`` values."""
        lengths = np.minimum(self.lengths, length)
        offsets = _offsets(lengths)
        shifts = np.repeat((self.offsets - offsets)[:-1], lengths)
        return Ragged(offsets, self.values[shifts + np.arange(offsets[-1])])

    def prepended(self, value: int) -> Ragged:
        return self._inserted(self.offsets[:-1], value)

    def appended(self, value: int) -> Ragged:
        return self._inserted(self.offsets[1:], value)

    def value_counts(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        width = int(self.values.max(initial=0)) + 1
        keys, counts = np.unique(
            self.row_of_values() * width + self.values, return_counts=True
        )
        return (
            Ragged(
                np.searchsorted(keys, np.arange(len(self) + 1) * width), keys % width
            ),
            counts,
        )

    def sum_lookups(
        self, table: np.ndarray, scale: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``table[value]`` over each row's values, optionally weighted by ``scale``.

        Rows are sorted longest first and accumulated together, one position at a time. Each sum is therefore
        computed left to right and does not depend on the other rows in the batch.
        """
        order = np.argsort(-self.lengths, kind="stable")
        starts = self.offsets[order]
        active_row_counts = len(self) - np.cumsum(np.bincount(self.lengths))
        sums = np.zeros((len(self), table.shape[1]))
        for position, n_rows in enumerate(active_row_counts[:-1]):
            indices = starts[:n_rows] + position
            gathered = table.take(self.values[indices], axis=0)
            sums[:n_rows] += (
                gathered if scale is None else gathered * scale[indices, None]
            )
        return sums[np.argsort(order)]

    def _inserted(self, indices: np.ndarray, value: int) -> Ragged:
        return Ragged(
            self.offsets + np.arange(len(self) + 1),
            np.insert(self.values, indices, value),
        )


def matrix_from_arrow(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix. Every list must have ``width`` elements."""
    return _contiguous(lists).flatten().to_numpy().reshape(len(lists), width)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, width = matrix.shape
    return Ragged(np.arange(n_rows + 1) * width, matrix.ravel()).to_arrow()
