"""Ragged numeric arrays, stored as flat values and offsets for vectorised NumPy operations within a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class Ragged(NamedTuple):
    """A ragged array with one variable-length list per row. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Read an Arrow list column, which must not contain nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Read an Arrow string or binary column as packed `dtype` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays, in order."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list column that Spark reads as `array<bigint>`."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow binary column, which Spark transfers without decoding individual values."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), self.rows, buffers)

    @property
    def rows(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.rows), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the row at `index`."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at the given indices."""
        sizes = self.sizes[indices]
        return Ragged(
            self.values[spans(self.offsets[indices], sizes)], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def total(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per value. Empty rows sum to 0."""
        non_empty = self.sizes > 0
        sums = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        totals = np.zeros(self.rows, sums.dtype)
        totals[non_empty] = sums
        return totals

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for index in range(self.rows):
            sorted_rows.row(index).sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )
