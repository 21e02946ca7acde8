"""Ragged arrays: variable-length rows in one flat array, for vectorized NumPy batch operations."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array | pa.ChunkedArray, dtype: str = "u1") -> Self:
        """Read the bytes of a string or binary array as ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing each row's bytes."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``values`` to their row indices."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        nonempty_rows = np.flatnonzero(self.lengths)
        nonempty_sums = np.add.reduceat(self.values, self.offsets[nonempty_rows])
        sums = np.zeros(len(self), dtype=nonempty_sums.dtype)
        sums[nonempty_rows] = nonempty_sums
        return sums

    def padded(self, counts: np.ndarray | int, value: int) -> Self:
        """Return the rows right-padded with ``counts`` copies of ``value``."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], counts), value)
        return type(self)(values, lengths_to_offsets(self.lengths + counts))

    def trimmed(self, lengths: np.ndarray) -> Self:
        """Return the rows truncated to ``lengths``."""
        drop_indices = concat_ranges(
            self.offsets[:-1] + lengths, self.lengths - lengths
        )
        return type(self)(
            np.delete(self.values, drop_indices), lengths_to_offsets(lengths)
        )
