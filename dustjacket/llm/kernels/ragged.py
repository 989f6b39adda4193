"""Ragged arrays: variable-length rows stored in one flat array."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_ids: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build a ragged array from values and their row indices, which must be ascending."""
        return cls(
            values, np.searchsorted(row_ids, np.arange(n_rows + 1, dtype=row_ids.dtype))
        )

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        lengths = np.asarray(pc.list_value_length(list_array))
        return cls.from_lengths(np.asarray(pc.list_flatten(list_array)), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged.from_lengths(
            self.values[ranges(self.offsets[indices], lengths)], lengths
        )

    def sums(self, terms: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Return the per-row sums of ``terms``, which must be aligned with ``values``."""
        is_nonempty = self.lengths > 0
        sums = np.zeros(len(self), dtype)
        sums[is_nonempty] = np.add.reduceat(
            terms, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return sums

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_bounded_slices(
    sizes: np.ndarray, max_total: int, max_count: int
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_count`` items and ``max_total`` total size.

    An item larger than ``max_total`` gets its own slice.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_total, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_count)
        yield slice(start, stop)
        start = stop
