"""Moving between Arrow batches and flat numpy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once. Working arrays are a few dozen times this, whatever the batch size.
CHUNK_BYTES = 1 << 19


class Ragged(NamedTuple):
    """Rows of unequal length, laid end to end: row i is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The row that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def row(self, index: int) -> np.ndarray:
        """A view of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        """The chosen rows, in the given order."""
        starts = self.bounds[rows]
        return gather(self.values, starts, self.bounds[rows + 1] - starts)

    def to_arrow(self) -> pa.ListArray:
        """The rows as an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integer ranges `start, start + 1, ...` of the given sizes, one after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """One row per slice of `values`."""
    return Ragged(values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def sorted_unique_per_row(rows: Ragged) -> Ragged:
    """The distinct values of each row, ascending."""
    values = rows.values.copy()
    for start, end in pairwise(rows.bounds.tolist()):
        values[start:end].sort()
    first = np.ones(len(values) + 1, bool)
    first[1:-1] = values[1:] != values[:-1]
    first[rows.bounds] = True
    kept = np.flatnonzero(first[:-1])
    return Ragged(values[kept], np.searchsorted(kept, rows.bounds))


def from_lists(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """An Arrow column of lists of numbers. A null list is an empty row."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return Ragged(
        pc.list_flatten(column).to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of vectors as a matrix, padded with zeros to `width` columns."""
    rows = from_lists(column)
    if len(rows.values) == len(column) * width:
        return rows.values.reshape(len(column), width)
    matrix = np.zeros((len(column), width), rows.values.dtype)
    matrix[np.arange(width) < rows.sizes()[:, None]] = rows.values
    return matrix


def from_strings(column: pa.Array) -> Ragged:
    """The bytes of an Arrow string or binary column. A null is an empty row."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary(rows: Ragged) -> pa.Array:
    """The raw bytes of each row as an Arrow binary column, without copying them."""
    buffers = [
        None,
        pa.py_buffer(rows.bounds * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows.bounds) - 1, buffers).cast(
        pa.binary()
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows that hold about `size` bytes of `column`."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        cuts = np.flatnonzero(np.diff(ends // size, prepend=-1))
        for start, end in pairwise([*cuts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
