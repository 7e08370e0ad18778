"""Ragged arrays backed by flat NumPy buffers, with conversions to and from Arrow."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

Column = pa.Array | pa.ChunkedArray
Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> Self:
        return cls(values, offsets(sizes))

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        """Concatenate the rows of one or more ragged arrays."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls.of_sizes(np.concatenate([part.values for part in parts]), sizes)

    @classmethod
    def from_lists(cls, column: Column) -> Self:
        lists = _combine_chunks(column)
        return cls.of_sizes(
            to_numpy(lists.flatten()), to_numpy(lists.value_lengths().fill_null(0))
        )

    @classmethod
    def from_binary(cls, column: Column, dtype: type = np.uint8) -> Self:
        """Interpret each string or binary value as a row of ``dtype`` values. The column must not contain nulls."""
        blobs = _combine_chunks(column.cast(pa.large_binary()))
        if not len(blobs):
            return cls.of_sizes(np.empty(0, dtype), [])
        _, offset_buffer, data = blobs.buffers()
        bounds = np.frombuffer(
            offset_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        offset_buffer = pa.array(
            self.bounds * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offset_buffer, data]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.bounds[:-1])

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.sizes, axis=0)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same row lengths and the given values."""
        return type(self)(values, self.bounds)

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> Self:
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return self.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``ufunc``. Empty rows reduce to zero."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def windows(
        self, width: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Self:
        """Aggregate sliding windows of ``width`` values per row. Windows grow by doubling; halves may overlap."""
        values, current_width = self.values, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            values = combine(values[:-step], values[step:])
            current_width = current_width + step
        counts = np.maximum(self.sizes - width + 1, 0)
        return self.of_sizes(values[concat_ranges(self.bounds[:-1], counts)], counts)


def to_numpy(column: Column) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from its predecessor in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_slices(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each run in which all columns are constant."""
    bounds = [*np.flatnonzero(is_run_start(*columns)).tolist(), len(columns[0])]
    return [slice(start, end) for start, end in pairwise(bounds)]


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split elements into contiguous chunks whose total size, excluding the last element, is below ``limit``."""
    return run_slices(offsets(sizes)[:-1] // limit)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in the same table."""
    buffered = []
    for batch in filter(len, batches):
        keys = to_numpy(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or buffered and buffered[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def encode_varints(rows: Ragged) -> pa.Array:
    """Encode rows of non-negative integers as varints (seven bits per byte) to store small values compactly."""
    values = rows.values.astype(np.int64)
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    bounds = offsets(widths)
    data = np.empty(bounds[-1], np.uint8)
    positions = bounds[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return Ragged(data, bounds[rows.bounds]).to_binary()


def decode_varints(column: Column) -> Ragged:
    """Decode the output of `encode_varints`, reading each varint backwards from its last byte."""
    encoded = Ragged.from_binary(column)
    data = encoded.values
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    indices = np.arange(len(ends))
    positions = ends
    while len(remaining := np.flatnonzero(data[positions - 1] > 127)):
        indices = indices[remaining]
        positions = positions[remaining] - 1
        values[indices] = values[indices] << 7 | data[positions] & 127
    return Ragged(values, np.searchsorted(ends, encoded.bounds))


def _combine_chunks(column: Column) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
