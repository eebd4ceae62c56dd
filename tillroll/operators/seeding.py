"""Centre initialisation for k-means."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import nested_literal
from tillroll.operators.cohorts import (
    get_cohort_column,
    lookup_by_cohort,
    unpivot_to_series,
)
from tillroll.operators.coreset import Cells, build_coreset, merge_cells
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.vectors import to_lists

# Maps each cohort to a matrix with one centre per row.
Centres = dict[int, np.ndarray]

# Restarts run on a coarse coreset, and the best result is refined on a fine one.
COARSE_CELLS = 1024
FINE_CELLS = 8192
RESTARTS = 10
MAX_SEED_ITERATIONS = 100


def quantile_slices(table: DataFrame, column: str, k: int) -> Column:
    """Return each row's exact quantile bucket, from 0 to k - 1. Boundary values fall in the lower bucket."""
    cohort_quantiles = exact_quantiles(
        unpivot_to_series(table, [column]), [i / k for i in range(1, k + 1)]
    )
    edges = lookup_by_cohort(
        table,
        {cohort: q.values for cohort, q in cohort_quantiles.items()},
        "array<double>",
    )
    return sum((F.col(column) > edges[i]).cast("int") for i in range(k))


def init_from_slice_means(
    points: DataFrame, features: Sequence[str], bucket_col: Column, k: int
) -> Centres:
    """Return the bucket means as deterministic initial centres. An empty bucket reuses the previous mean."""
    means_df = points.groupBy(
        get_cohort_column(points).alias("cohort_no"), bucket_col
    ).agg(*map(F.avg, features))
    initial_centres = defaultdict(lambda: np.empty((k, len(features))))
    for cohort, bucket, *mean in sorted(means_df.collect()):
        initial_centres[cohort][bucket:] = mean
    return dict(initial_centres)


def searched_starts(
    points: DataFrame, features: Sequence[str], k_values: Sequence[int], seed: int
) -> Centres:
    """Return initial centres for each k from the best of several k-means++ runs on a single-pass coreset.

    Each k runs in its own task. Any k greater than the number of distinct points is omitted.
    """

    def search_centres(rows: pa.Table) -> pa.Table:
        k = rows["k"][0].as_py()
        centres = (
            select_best_initial_centres(Cells.from_arrow(rows), k, seed)
            if k <= len(rows)
            else np.empty((0, 0))
        )
        return pa.table({"k": rows["k"][: len(centres)], "centre": to_lists(centres)})

    point = F.array(*features).cast("array<double>").alias("point")
    coreset_df = build_coreset(points.select(F.lit(0).alias("part"), point), FINE_CELLS)
    replicated_df = coreset_df.select(
        "*",
        F.posexplode(nested_literal(list(k_values), "array<int>")).alias("task", "k"),
    )
    task_groups = replicated_df.repartitionById(len(k_values), "task").groupBy("task")
    centres_by_k = defaultdict(list)
    for k, centre in sorted(
        task_groups.applyInArrow(
            search_centres, "k int, centre array<double>"
        ).collect()
    ):
        centres_by_k[k].append(centre)
    return {
        k: np.array(sorted(centres, key=lambda centre: centre[-1]))
        for k, centres in centres_by_k.items()
    }


def select_best_initial_centres(cells: Cells, k: int, seed: int) -> np.ndarray:
    """Select the lowest-inertia centres from `RESTARTS` independent runs and refine them on all cells."""
    rng = np.random.default_rng([seed, k])
    coarse = merge_cells(cells, max(COARSE_CELLS, k))
    candidates = [
        _refine_centres(coarse, _init_kmeans_plus_plus(coarse, k, rng))
        for _ in range(RESTARTS)
    ]
    best = min(
        candidates,
        key=lambda centres: _squared_distances(centres, coarse).min(axis=0)
        @ coarse.weight,
    )
    return _refine_centres(cells, best)


def _init_kmeans_plus_plus(
    cells: Cells, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii 2007): each centre is the best of a few weighted samples."""
    centres = [rng.choice(cells.point, p=cells.weight / cells.weight.sum())]
    min_sq_distances = _squared_distances(np.array(centres), cells)[0]
    while len(centres) < k:
        sampling_weights = cells.weight * min_sq_distances
        candidates = rng.choice(
            cells.point,
            size=2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, _squared_distances(candidates, cells)
        )
        best_index = (candidate_sq_distances @ cells.weight).argmin()
        centres.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[best_index]
    return np.array(centres)


def _refine_centres(cells: Cells, centres: np.ndarray) -> np.ndarray:
    labels, weighted_coords = None, cells.point.T * cells.weight
    for _ in range(MAX_SEED_ITERATIONS):
        previous_labels, labels = labels, _squared_distances(centres, cells).argmin(
            axis=0
        )
        if np.array_equal(previous_labels, labels):
            break
        sizes = np.bincount(labels, cells.weight, len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centres)) for coords in weighted_coords]
        )
        centres = np.divide(sums, sizes, out=centres, where=sizes > 0)
    return centres


def _squared_distances(centres: np.ndarray, cells: Cells) -> np.ndarray:
    return sum(
        (centre_coords[:, None] - cell_coords) ** 2
        for centre_coords, cell_coords in zip(centres.T, cells.point.T)
    )
