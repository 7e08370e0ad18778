"""Conversions between Arrow list columns and batches of NumPy rows."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from math import ceil

import numpy as np
import pyarrow as pa


def split_lists(column: pa.Array) -> list:
    """Split a list column into a NumPy view per row, or a list of views if nested. Null lists become empty."""
    items = column.values
    items = (
        split_lists(items)
        if pa.types.is_nested(items.type)
        else items.to_numpy(zero_copy_only=False)
    )
    return [
        items[start:end] for start, end in pairwise(column.offsets.to_numpy().tolist())
    ]


def to_list_array(rows: Sequence) -> pa.Array:
    return pa.array(rows, pa.list_(pa.float64()))


def to_struct_array(**fields: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_rows_by_shape(
    widths: Iterable[int], *keys: Iterable, cells: int
) -> Iterator[tuple[tuple, list[int]]]:
    """Group rows by width and keys. Yield those values and the row indices in chunks of about ``cells`` elements."""
    groups = defaultdict(list)
    for index, shape in enumerate(zip(widths, *keys, strict=True)):
        groups[shape].append(index)
    for shape, indices in groups.items():
        for chunk in batched(indices, max(1, cells // shape[0])):
            yield shape, list(chunk)


def to_padded_matrix(
    rows: Sequence[np.ndarray], indices: Sequence[int], width: int
) -> np.ndarray:
    """Stack the rows at ``indices`` into a matrix, truncating or zero-padding each to ``width``."""
    matrix = np.zeros((len(indices), width))
    for padded_row, index in zip(matrix, indices, strict=True):
        padded_row[: len(rows[index])] = rows[index][:width]
    return matrix


def padded_width(length: int, step: int = 64, linear_up_to: int = 0) -> int:
    """Round ``length`` up to ``step`` times a power of two, or to any multiple of it if at most ``linear_up_to``.

    The width depends only on the row's own length, so its result is independent of the other rows in the batch.
    """
    steps = max(ceil(length / step), 1)
    return step * steps if length <= linear_up_to else step << (steps - 1).bit_length()
