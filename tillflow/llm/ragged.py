"""Ragged arrays stored as flat values plus offsets, matching Arrow's list and string layout."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


@dataclass(frozen=True)
class Ragged:
    """A ragged array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[ArrayLike], dtype: DTypeLike) -> Ragged:
        return cls.of_lists(pa.array(rows, pa.large_list(pa.from_numpy_dtype(dtype))))

    @classmethod
    def of_lists(cls, lists: ArrowColumn) -> Ragged:
        """Build from an Arrow column of numeric lists. Null lists become empty rows."""
        lists = to_contiguous_array(lists)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(values, lists.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def of_binary(cls, column: ArrowColumn, dtype: DTypeLike = np.uint8) -> Ragged:
        """Reinterpret a string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stacked(cls, parts: Sequence[Ragged]) -> Ragged:
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return per-row sums of ``values``, which must be aligned with ``self.values``."""
        non_empty = self.lengths > 0
        totals = np.zeros(
            len(self), np.float64 if values.dtype.kind == "f" else np.int64
        )
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged.of_lengths(self.values[mask], self.sums(mask))

    def ending_with(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to each row."""
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        return Ragged.of_binary(self.to_binary().take(indices), self.values.dtype)

    def expand(self, lookup_table: Ragged) -> Ragged:
        """Replace each value with the contents of the ``lookup_table`` row at that index."""
        expanded = lookup_table.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
