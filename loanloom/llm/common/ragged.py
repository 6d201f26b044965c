"""Ragged arrays: variable-length rows stored as flat values and row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_to_row_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map positions in the flat array to row indices."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start position of every window of ``width`` values that fits within a row."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first entry and every entry that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return offsets that group each run of equal entries into a row."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in ``sorted_values`` using binary search."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. Booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open spans. Adjacent spans are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices within ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(positions_to_row_ids(offsets, offsets[start] + max_size))
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array. Nulls become empty rows."""
    return array.flatten().to_numpy(), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Read a string or binary array as ``dtype`` values and offsets. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
