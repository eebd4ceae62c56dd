"""Moving between Arrow columns and flat NumPy arrays inside a task.

A ragged array is a flat array and its `offsets`: row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The offsets of consecutive rows with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the row that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets that cut an array into runs of equal values."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    return np.flatnonzero(changes)


def to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int | None = None
) -> np.ndarray:
    """A ragged array of integers as a matrix. Rows are cut at `width`, if it is given, and filled up with -1."""
    places = offsets[:-1, None] + np.arange(width or np.diff(offsets).max())
    return np.append(values, -1)[np.where(places < offsets[1:, None], places, -1)]


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column as a ragged array, in which a null is an empty row."""
    column = _combine_chunks(column).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Each row of a ragged array as its raw bytes, without a copy of them."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A column of lists of numbers as a ragged array, in which a null is an empty row."""
    column = _combine_chunks(column)
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_parts(
    parts: pa.Array, chosen: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """For each row of the ragged array `chosen`, the binary `parts` that it numbers, joined together."""
    data, ends = flatten_bytes(parts.take(chosen))
    return to_binary_array(data, ends[offsets])


def iter_row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a ragged array into runs of whole rows with at most `limit` values. A longer row stands alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup a stream of batches into tables of exactly `rows` rows, and a shorter last one."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        while len(table) >= rows:
            yield table.slice(0, rows)
            table = table.slice(rows)
        held = table.to_batches() if len(table) else []
    if held:
        yield pa.Table.from_batches(held)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
