"""Build a fixed-size coreset that summarises every point in a dataset of any size.

Nearby points are aggregated into cells that store their count, mean and spread, as in BIRCH (Zhang
et al. 1996). Cells are mergeable aggregates, so each task pre-aggregates its own points and only cells are
shuffled. Any number of duplicates of a point occupy a single cell.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.vectors import split_by, to_lists, to_matrix
from tillroll.sizing import get_target_parallelism

CELL_SCHEMA = "part int, weight double, point array<double>, spread double"

# Partial coresets keep this many times more cells than the final one, to limit accuracy loss when merging.
PARTIAL_OVERSAMPLING_FACTOR = 4
# A task compacts its buffers each time it has read this many new rows.
BUFFER_ROWS = 1_000_000
# Approximate number of partial coresets merged at each node of the tree aggregation.
FAN_IN = 32


class Cells(NamedTuple):
    """Per-cell point count (`weight`), centroid (`point`) and mean squared distance to the centroid (`spread`)."""

    weight: np.ndarray
    point: np.ndarray
    spread: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch | pa.Table) -> "Cells":
        return cls(
            batch["weight"].to_numpy(),
            to_matrix(batch["point"]),
            batch["spread"].to_numpy(),
        )


def build_coreset(points: DataFrame, max_cells: int) -> DataFrame:
    """Summarise the `point` column in at most `max_cells` cells per `part`, a low-cardinality grouping key.

    A part with at most `max_cells` distinct points is represented exactly.
    """
    num_tasks = get_target_parallelism(points.sparkSession)
    build_partial = partial(
        _build_partition_coreset, max_cells * PARTIAL_OVERSAMPLING_FACTOR
    )
    cells = points.selectExpr("part", "1D AS weight", "point", "0D AS spread").coalesce(
        num_tasks
    )
    cells = cells.mapInArrow(build_partial, CELL_SCHEMA)
    while (num_tasks := math.ceil(num_tasks / FAN_IN)) > 1:
        cells = cells.repartition(
            "part", F.spark_partition_id() % num_tasks
        ).mapInArrow(build_partial, CELL_SCHEMA)
    return cells.repartition("part").mapInArrow(
        partial(_build_partition_coreset, max_cells), CELL_SCHEMA
    )


def merge_cells(cells: Cells, max_cells: int) -> Cells:
    """Merge all cells, then repeatedly split those with the highest scatter at the mean of their highest-variance axis."""
    indices = np.arange(len(cells.weight))
    labels = np.zeros_like(indices)
    while True:
        merged, axis_scatter = _pool(cells, labels)
        scatter = axis_scatter.max(axis=1)
        axis = axis_scatter.argmax(axis=1)
        split_mask = scatter > scatter.mean() / 2
        split_mask[
            np.argsort(-scatter, kind="stable")[max_cells - len(split_mask) :]
        ] = False
        thresholds = np.where(
            split_mask, merged.point[np.arange(len(split_mask)), axis], np.inf
        )
        above_threshold = cells.point[indices, axis[labels]] > thresholds[labels]
        if not above_threshold.any():
            return merged
        child_labels = 2 * labels + above_threshold
        labels = (np.cumsum(np.bincount(child_labels) > 0) - 1)[child_labels]


def _pool(cells: Cells, labels: np.ndarray) -> tuple[Cells, np.ndarray]:
    """Merge cells by label, returning the merged cells and their per-axis scatter (sum of squared deviations)."""

    def weighted_sum(values: np.ndarray) -> np.ndarray:
        return np.bincount(labels, cells.weight * values)

    weight = np.bincount(labels, cells.weight)
    reference_indices = np.empty(len(weight), dtype=int)
    reference_indices[labels] = np.arange(len(labels))
    means, scatters = [], []
    for values in cells.point.T:
        # Use a member of each group as the origin so that the mean of identical points is exact.
        origin = values[reference_indices]
        offset = values - origin[labels]
        mean_offset = weighted_sum(offset) / weight
        means.append(origin + mean_offset)
        scatters.append(
            np.maximum(weighted_sum(offset * offset) - weight * mean_offset**2, 0)
        )
    spread = (weighted_sum(cells.spread) + sum(scatters)) / weight
    return Cells(weight, np.column_stack(means), spread), np.column_stack(scatters)


def _build_partition_coreset(
    max_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_chunks(chunks: list[Cells], limit: int) -> Cells:
        return merge_cells(Cells(*map(np.concatenate, zip(*chunks))), limit)

    buffers, buffered_rows = defaultdict(list), 0
    for batch in batches:
        for part, rows in split_by(batch, "part"):
            buffers[part].append(Cells.from_arrow(rows))
        buffered_rows += len(batch)
        if buffered_rows >= BUFFER_ROWS:
            buffers.update(
                {
                    part: [
                        merge_chunks(chunks, max_cells * PARTIAL_OVERSAMPLING_FACTOR)
                    ]
                    for part, chunks in buffers.items()
                }
            )
            buffered_rows = 0
    for part, chunks in buffers.items():
        weight, point, spread = merge_chunks(chunks, max_cells)
        parts = np.full(len(weight), part, dtype=np.int32)
        yield pa.record_batch(
            {
                "part": parts,
                "weight": weight,
                "point": to_lists(point),
                "spread": spread,
            }
        )
