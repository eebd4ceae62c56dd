"""Euclidean k-means with a single aggregation over the points per iteration.

MLlib's k-means does not accept initial centres, depends on the partitioning and fits one model at a time. Here
every cohort has its own centres and all are updated in the same pass, so a sweep over k, or a model per country,
needs no more passes than the model that is slowest to converge.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import nested_literal
from tillroll.operators.cohorts import COHORT, get_cohort_column, lookup_by_cohort
from tillroll.operators.seeding import Centres, searched_starts

log = logging.getLogger(__name__)

DEFAULT_SEED = 97
MAX_ITERATIONS = 300
# Convergence threshold on the squared centre shift. Assumes features have unit variance.
TOLERANCE = 1e-4
ROUNDING_TOLERANCE = 1e-12
# A sweep raises an error if any centre is farther than this from its cluster's mean.
MAX_CENTRE_OFFSET = 0.05

_NEAREST_CLUSTER_EXPR = (
    "int(array_position(squared_distances, array_min(squared_distances)) - 1)"
)


@dataclass(frozen=True)
class Clustering:
    """The centre, size, mean and inertia of each cluster. An empty cluster's mean is its centre."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertias: np.ndarray

    def squared_moves(self) -> np.ndarray:
        return ((self.means - self.centres) ** 2).sum(axis=1)


def assign_nearest_cluster(
    points: DataFrame, features: Sequence[str], centres: Centres
) -> DataFrame:
    """Add the `cluster_id` of the nearest centre and the `distance` to it, breaking ties by lowest ID.

    `distances` holds the distance to every centre. Rows without features or centres get nulls.
    """
    k_by_cohort = {cohort: len(matrix) for cohort, matrix in centres.items()}
    distances_sql = ", ".join(
        f"sqrt(get(squared_distances, {cluster}))"
        for cluster in range(max(k_by_cohort.values(), default=1))
    )
    assignment_cols = {
        "cluster_id": F.expr(_NEAREST_CLUSTER_EXPR),
        "distance": F.expr("sqrt(array_min(squared_distances))"),
        "distances": F.slice(
            F.expr(f"array({distances_sql})"),
            1,
            lookup_by_cohort(points, k_by_cohort, "int"),
        ),
    }
    return (
        _with_squared_distances(points, features, centres)
        .withColumns(assignment_cols)
        .drop("squared_distances")
    )


def assess(
    points: DataFrame, features: Sequence[str], centres: Centres
) -> dict[int, Clustering]:
    """Assign each point to its nearest centre and compute cluster statistics in one pass."""
    agg_exprs = [
        "count(*)",
        "sum(array_min(squared_distances))",
        *[f"avg(`{name}`)" for name in features],
    ]
    # Converged cohorts are absent from `centres` and are filtered out at the scan.
    active_points = points.filter(
        lookup_by_cohort(points, dict.fromkeys(centres, True), "boolean")
    )
    distances_df = _with_squared_distances(active_points, features, centres)
    cluster_stats = distances_df.groupBy(
        get_cohort_column(points).alias("cohort_no"), F.expr(_NEAREST_CLUSTER_EXPR)
    ).agg(*map(F.expr, agg_exprs))
    fits = {
        cohort: Clustering(
            matrix,
            np.zeros(len(matrix), dtype=int),
            matrix.copy(),
            np.zeros(len(matrix)),
        )
        for cohort, matrix in centres.items()
    }
    for cohort, cluster, size, inertia, *mean in cluster_stats.collect():
        if cluster is not None:
            fits[cohort].sizes[cluster] = size
            fits[cohort].inertias[cluster] = inertia
            fits[cohort].means[cluster] = mean
    return fits


def run_lloyd(
    run_iteration: Callable[[Centres], dict[int, Clustering]],
    initial_centres: Centres,
    reduce_shifts: Callable[[np.ndarray], float],
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm until `reduce_shifts` of each cohort's squared centre shifts is within `TOLERANCE`.

    Returns the clustering from each cohort's last iteration.
    """
    fits, active_centres = {}, initial_centres
    for iteration in range(1, MAX_ITERATIONS + 1):
        if not active_centres:
            break
        new_fits = run_iteration(active_centres)
        fits.update(new_fits)
        active_centres = {
            cohort: fit.means
            for cohort, fit in new_fits.items()
            if reduce_shifts(fit.squared_moves()) > TOLERANCE
        }
        log.info(
            "k-means pass %d: %d of %d models still moving",
            iteration,
            len(active_centres),
            len(initial_centres),
        )
    if active_centres:
        log.warning(
            "k-means has not settled after %d passes for cohorts %s",
            MAX_ITERATIONS,
            sorted(active_centres),
        )
    return fits


def fit_from_centres(
    points: DataFrame, features: Sequence[str], initial_centres: Centres
) -> Centres:
    """Run k-means until the total squared shift is within `TOLERANCE`, then sort the centres by the last feature."""
    centres = {}
    for cohort, fit in run_lloyd(
        partial(assess, points, features), initial_centres, np.sum
    ).items():
        # Identical centres must stay tied regardless of floating-point summation order.
        final_centres = np.where(
            abs(fit.means - fit.centres) < ROUNDING_TOLERANCE, fit.centres, fit.means
        )
        centres[cohort] = final_centres[np.argsort(final_centres[:, -1], kind="stable")]
    return centres


def fit_each_k(
    points: DataFrame,
    features: Sequence[str],
    ks: Iterable[int],
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Fit a low-inertia clustering with no empty clusters for each k, up to the number of distinct points."""
    ks = sorted(set(ks))
    if not ks or ks[0] < 1:
        raise ValueError(f"the numbers of clusters must be 1 or more, not {ks}")
    fits = {}
    initial_centres = searched_starts(points, features, ks, seed)
    while initial_centres:
        fits.update(
            run_lloyd(
                lambda centres: assess(
                    replicate_per_k(points, centres), features, centres
                ),
                initial_centres,
                np.max,
            )
        )
        initial_centres = {
            k: _reseed_empty_cluster(points, features, fit)
            for k, fit in fits.items()
            if not fit.sizes.all()
        }
    if unconverged_ks := [
        k for k, fit in fits.items() if fit.squared_moves().max() > MAX_CENTRE_OFFSET**2
    ]:
        raise RuntimeError(
            f"k-means has not converged within {MAX_ITERATIONS} passes for k = {unconverged_ks}"
        )
    return fits


def replicate_per_k(points: DataFrame, ks: Iterable[int]) -> DataFrame:
    """Replicate each point once per k, with k as its cohort. Rows are exploded after the scan, without a shuffle."""
    return points.withColumn(COHORT, F.explode(nested_literal(list(ks), "array<int>")))


def _with_squared_distances(
    points: DataFrame, features: Sequence[str], centres: Centres
) -> DataFrame:
    """Add `squared_distances` to all centres, padded with nulls for cohorts with fewer centres."""

    def build_squared_distance_sql(cluster: int) -> str:
        offset = cluster * len(features)
        return " + ".join(
            f"pow(get(_centres, {index}) - `{name}`, 2)"
            for index, name in enumerate(features, offset)
        )

    coordinates = lookup_by_cohort(
        points,
        {cohort: matrix.ravel() for cohort, matrix in centres.items()},
        "array<double>",
    )
    squared_distances_sql = ", ".join(
        map(
            build_squared_distance_sql,
            range(max(map(len, centres.values()), default=1)),
        )
    )
    points_with_centres = points.withColumn("_centres", coordinates)
    return points_with_centres.selectExpr(
        "* EXCEPT (_centres)", f"array({squared_distances_sql}) AS squared_distances"
    )


def _reseed_empty_cluster(
    points: DataFrame, features: Sequence[str], fit: Clustering
) -> np.ndarray:
    """Reseed the first empty cluster with the point farthest from its nearest centre."""
    assignments = assign_nearest_cluster(
        points.drop(COHORT), features, {0: fit.centres}
    )
    centres = fit.centres.copy()
    centres[fit.sizes.argmin()] = (
        assignments.orderBy(F.desc("distance"), *features).select(*features).first()
    )
    return centres
