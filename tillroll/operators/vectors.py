"""NumPy helpers for the operators that work on blocks of points inside tasks."""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

# Distances are computed in pieces of about this many, which stay within the processor's cache.
_CHUNK_SIZE = 2**18
# A squared distance below this share of the squared lengths has lost half its digits.
_CANCELLATION_THRESHOLD = 1e-8


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long number lists as a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_by(batch: Rows, column: str) -> Iterator[tuple[int, Rows]]:
    """The rows of a batch for each value of an integer column."""
    ordered = batch.sort_by(column)
    values, starts, sizes = np.unique(
        ordered[column].to_numpy(), return_index=True, return_counts=True
    )
    for value, start, size in zip(values.tolist(), starts, sizes):
        yield value, ordered.slice(start, size)


def distance_pieces(
    points: np.ndarray, others: np.ndarray, added_square: np.ndarray | float = 0.0
) -> Iterator[tuple[slice, np.ndarray]]:
    """Euclidean distances from successive slices of `points` to all `others`, with `added_square` under the root.

    One matrix product gives all squares as |a|^2 - 2ab + |b|^2. That cancels badly for points that almost
    coincide, so those few are computed again from their differences.
    """
    origin = others.mean(axis=0)
    points, others, added_square = (
        points - origin,
        others - origin,
        np.broadcast_to(added_square, len(others)),
    )
    norms = (others**2).sum(axis=1)
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.vstack([-2 * others.T, np.ones(len(others)), norms + added_square])
    unreliable = _CANCELLATION_THRESHOLD * norms.max()
    step = max(1, _CHUNK_SIZE // len(others))
    for start in range(0, len(points), step):
        rows = slice(start, start + step)
        squares = left[rows] @ right
        if squares.min() <= unreliable:
            own, other = np.divmod(np.flatnonzero(squares <= unreliable), len(others))
            squares[own, other] = ((points[rows][own] - others[other]) ** 2).sum(
                axis=1
            ) + added_square[other]
        yield rows, np.sqrt(squares, out=squares)
