"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorized processing of blocks of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run, restarting wherever ``is_run_start`` is true."""
    positions = np.arange(len(is_run_start))
    return positions - np.maximum.accumulate(np.where(is_run_start, positions, 0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at zero."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Build a ragged array from values that are already sorted by row index."""
        return cls(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(rows), dtype),
            np.fromiter(map(len, rows), np.int64),
        )

    @classmethod
    def from_arrays(cls, rows: Sequence[np.ndarray], dtype: type) -> "Ragged":
        return cls.from_lengths(
            np.concatenate([np.empty(0, dtype), *rows]),
            np.fromiter(map(len, rows), np.int64),
        )

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a string or binary column's bytes, or a list column's elements. Nulls are not supported."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if pa.types.is_list(array.type):
            values = array.values.to_numpy(zero_copy_only=False)
            offsets = array.offsets.to_numpy().astype(np.int64)
        else:
            array = array.cast(pa.large_binary())
            _, offset_buffer, data_buffer = array.buffers()
            values = np.frombuffer(data_buffer or b"", np.uint8)
            offsets = np.frombuffer(
                offset_buffer, np.int64, len(array) + 1, 8 * array.offset
            )
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged.from_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Serialize each row's values as little-endian bytes."""
        values = np.ascontiguousarray(self.values, self.values.dtype.newbyteorder("<"))
        offsets = pa.array(self.offsets * values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], pa.py_buffer(values)]
        )


def block_bounds(offsets: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
    """Return row ranges for blocks of about ``block_size`` values. An oversized row is never split and ends its block."""
    block_starts = np.flatnonzero(mark_run_starts(offsets[:-1] // block_size))
    return pairwise([*block_starts.tolist(), len(offsets) - 1])
