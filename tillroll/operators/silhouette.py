"""Silhouette coefficients (Rousseeuw 1987) with unsquared Euclidean distance.

A row's silhouette is (b - a) / max(a, b), where a is its mean distance to the rest of its own cluster and b
its smallest mean distance to another cluster. MLlib's evaluator squares the distances, which gives quite
different scores. The operators differ only in how they compute the distance sums per cluster:

    mean_silhouettes        the means, to about 0.002    linear time, one pass
    approx_silhouettes      every row, to about 0.005    linear time
    sampled_silhouettes     a sample of rows, exactly    linear time
    exact_silhouettes       every row, exactly           quadratic time

They take `members`: a DataFrame with a zero-based `cluster_id` and a `point`, an array of non-null doubles.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import nested_literal
from tillroll.operators.cohorts import COHORT, get_cohort_column, lookup_by_cohort
from tillroll.operators.coreset import Cells, build_coreset
from tillroll.operators.ranking import with_sort_position
from tillroll.operators.vectors import distance_pieces, split_by, to_lists, to_matrix
from tillroll.sizing import cores
from tillroll.storage.scratch import materialize

CELLS_PER_CLUSTER = 64
# Scoring cells in place of their rows requires a finer coreset than using them only as reference points.
SCORED_CELLS_PER_CLUSTER = 256
# The mean distance to a cell's points exceeds the distance to its centre only through the spread orthogonal
# to the direction of that centre, which in three dimensions is two thirds of the total.
ORTHOGONAL_SPREAD_FRACTION = 2 / 3
# Approximate maximum rows per block. Each task of `exact_silhouettes` holds two blocks.
BLOCK_ROWS = 100_000
# One block is compared with this many points of the other at a time, so they and their sums fit in the CPU cache.
DISTANCE_CHUNK_POINTS = 256
MIN_TASKS_PER_CORE = 3
# Silhouettes that agree to this many decimals rank as ties.
RANK_DECIMALS = 9

_MAX_CLUSTERS = 2**16


@dataclass(frozen=True)
class SilhouetteScore:
    """Mean silhouettes of `count` rows, overall and per cluster; None if there is only one cluster."""

    count: int
    mean: float | None
    by_cluster: dict[int, float | None]


def approx_silhouettes(
    members: DataFrame, cells_per_cluster: int = CELLS_PER_CLUSTER
) -> DataFrame:
    """Replace `point` by a `silhouette`, measured against a fixed-size summary of each cluster and cohort."""
    members = members.withColumn(COHORT, get_cohort_column(members))
    coresets = {
        cohort: {
            cluster: Cells.from_arrow(cells)
            for cluster, cells in split_by(rows, "cluster_id")
        }
        for cohort, rows in split_by(
            _build_cluster_coresets(members, cells_per_cluster).toArrow(), COHORT
        )
    }

    def sum_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cohort, rows in split_by(batch, COHORT):
                points = to_matrix(rows["point"])
                clusters = coresets[cohort]
                totals = np.zeros((len(rows), max(clusters) + 1))
                for cluster, cells in clusters.items():
                    for chunk, distances in distance_pieces(
                        points, cells.point, cells.spread * ORTHOGONAL_SPREAD_FRACTION
                    ):
                        totals[chunk, cluster] = distances @ cells.weight
                yield rows.drop_columns("point").append_column(
                    "totals", to_lists(totals)
                )

    totals_df = members.mapInArrow(
        sum_distances, f"{members.drop('point').schema.toDDL()}, totals array<double>"
    )
    sizes = {
        cohort: _to_dense_list(
            {cluster: cells.weight.sum() for cluster, cells in clusters.items()}
        )
        for cohort, clusters in coresets.items()
    }
    return _silhouettes_from_totals(
        totals_df.withColumn(
            "sizes", lookup_by_cohort(totals_df, sizes, "array<double>")
        )
    )


def mean_silhouettes(members: DataFrame) -> dict[int, SilhouetteScore]:
    """Estimate each cohort's silhouette score by scoring every coreset cell once, weighted by its row count."""

    def sum_distances(rows: pa.Table) -> pa.Table:
        cells = Cells.from_arrow(rows)
        labels = rows["cluster_id"].to_numpy()
        membership = np.eye(labels.max() + 1)[labels] * cells.weight[:, None]
        totals = np.zeros_like(membership)
        orthogonal_spread = cells.spread * ORTHOGONAL_SPREAD_FRACTION
        for chunk, distances in distance_pieces(
            cells.point, cells.point, orthogonal_spread
        ):
            totals[chunk] = (
                np.sqrt(distances**2 + orthogonal_spread[chunk, None]) @ membership
            )
        sizes = np.broadcast_to(membership.sum(axis=0), totals.shape)
        cell_weights = rows.select([COHORT, "cluster_id", "weight"])
        return cell_weights.append_column("totals", to_lists(totals)).append_column(
            "sizes", to_lists(sizes)
        )

    schema = f"{COHORT} int, cluster_id int, weight double, totals array<double>, sizes array<double>"
    totals_df = (
        _build_cluster_coresets(members, SCORED_CELLS_PER_CLUSTER)
        .groupBy(COHORT)
        .applyInArrow(sum_distances, schema)
    )
    size_and_mean = F.expr("bigint(sum(weight))"), F.expr(
        "sum(weight * silhouette) / sum(weight)"
    )
    cluster_stats_df = (
        _silhouettes_from_totals(totals_df)
        .groupBy(COHORT, "cluster_id")
        .agg(*size_and_mean)
    )
    sizes = defaultdict(dict)
    means = defaultdict(dict)
    for cohort, cluster, size, mean in sorted(cluster_stats_df.collect()):
        sizes[cohort][cluster], means[cohort][cluster] = size, mean
    scores = {}
    for cohort, by_cluster in means.items():
        weights = list(sizes[cohort].values())
        overall_mean = (
            float(np.average(list(by_cluster.values()), weights=weights))
            if len(weights) > 1
            else None
        )
        scores[cohort] = SilhouetteScore(sum(weights), overall_mean, by_cluster)
    return scores


def sampled_silhouettes(
    members: DataFrame, key: str, size: int, seed: int
) -> DataFrame:
    """Score the `size` rows with the lowest key hashes exactly against all rows, and add their `sample_mean`."""
    members = members.select(key, "cluster_id", "point")
    sizes = _collect_cluster_sizes(members)
    sample = (
        members.orderBy(F.xxhash64(F.lit(seed), key), key)
        .limit(size)
        .toArrow()
        .combine_chunks()
    )

    def sum_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(sample), len(sizes)))
        for batch in batches:
            for cluster, rows in split_by(batch, "cluster_id"):
                for chunk, distances in distance_pieces(
                    to_matrix(sample["point"]), to_matrix(rows["point"])
                ):
                    totals[chunk, cluster] += distances.sum(axis=1)
        yield from sample.drop_columns("point").append_column(
            "totals", to_lists(totals)
        ).to_batches()

    partial_totals_df = members.drop(key).mapInArrow(
        sum_distances, _totals_schema(members)
    )
    return _with_mean_silhouette(
        _silhouettes_from_partial_totals(partial_totals_df, key, sizes), "sample_mean"
    )


def exact_silhouettes(
    members: DataFrame, key: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the exact silhouette of every row.

    This needs all pairwise distances, but they are never materialised as rows. The table is hash-partitioned into
    blocks, regardless of cluster sizes, and each block is shuffled as a single row of arrays. A task processes a
    pair of blocks (a tile) and returns one array of distance sums for each. Memory per task is fixed, while the
    number of tasks grows quadratically with the row count.
    """
    sizes = _collect_cluster_sizes(members)
    num_blocks = max(
        math.ceil(sum(sizes) / block_rows),
        math.isqrt(2 * MIN_TASKS_PER_CORE * cores(members.sparkSession)),
    )
    rows_col = F.collect_list(F.struct(key, "cluster_id", "point")).alias("rows")
    blocks_df = materialize(
        members.groupBy(F.pmod(F.hash(key), F.lit(num_blocks)).alias("block")).agg(
            rows_col
        )
    )

    def deduplicate_points(
        block: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, dict[int, slice], np.ndarray]:
        """Return the distinct points per cluster, their counts as weights, cluster slices and inverse indices."""
        labels = to_matrix(block["labels"])[0]
        labelled = np.column_stack(
            [labels, to_matrix(block["points"]).reshape(len(labels), -1)]
        )
        distinct, inverse, counts = np.unique(
            labelled, axis=0, return_inverse=True, return_counts=True
        )
        extents = zip(*np.unique(distinct[:, 0], return_index=True, return_counts=True))
        slices = {
            int(cluster): slice(start, start + length)
            for cluster, start, length in extents
        }
        return distinct[:, 1:], counts.astype(float), slices, inverse

    def sum_distances(tile: pa.Table) -> pa.Table:
        points, weights, slices, inverses = zip(
            *[deduplicate_points(tile.slice(i, 1)) for i in range(len(tile))]
        )
        totals = [np.zeros((len(block_points), len(sizes))) for block_points in points]
        for (left_cluster, left_slice), (right_cluster, right_slice) in product(
            slices[0].items(), slices[-1].items()
        ):
            for start in range(
                right_slice.start, right_slice.stop, DISTANCE_CHUNK_POINTS
            ):
                right_chunk = slice(
                    start, min(start + DISTANCE_CHUNK_POINTS, right_slice.stop)
                )
                for left_chunk, distances in distance_pieces(
                    points[0][left_slice], points[-1][right_chunk]
                ):
                    totals[0][left_slice][left_chunk, right_cluster] += (
                        distances @ weights[-1][right_chunk]
                    )
                    if len(tile) == 2:
                        totals[1][right_chunk, left_cluster] += (
                            weights[0][left_slice][left_chunk] @ distances
                        )
        row_totals = [
            block_totals[inverse].ravel()
            for block_totals, inverse in zip(totals, inverses)
        ]
        return pa.table({"block": tile["block"], "totals": row_totals})

    def merge_totals(
        block_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(to_matrix(batch["totals"]).sum(axis=0) for batch in batches)
        yield pa.record_batch({"block": pa.array(block_key), "totals": [totals]})

    # Only non-empty blocks are paired, so a tile with a single block compares that block with itself.
    block_ids = nested_literal(
        [row.block for row in blocks_df.select("block").collect()], "array<int>"
    )
    tiles_df = (
        blocks_df.selectExpr(
            "block", "rows.cluster_id AS labels", "flatten(rows.point) AS points"
        )
        .withColumn("partner", F.explode(block_ids))
        .withColumn("upper", F.greatest("block", "partner"))
        .withColumn(
            "tile", F.expr("int(upper * (upper + 1) div 2 + least(block, partner))")
        )
        .repartitionById(num_blocks * (num_blocks + 1) // 2, "tile")
    )
    schema = "block int, totals array<double>"
    sums_df = (
        tiles_df.groupBy("tile")
        .applyInArrow(sum_distances, schema)
        .groupBy("block")
        .applyInArrow(merge_totals, schema)
    )
    rows_expr = f"transform(rows, (row, i) -> struct(row, slice(totals, i * {len(sizes)} + 1, {len(sizes)}) AS totals))"
    totals_df = blocks_df.join(sums_df.hint("merge"), "block").selectExpr(
        f"inline({rows_expr})"
    )
    totals_df = totals_df.select(
        F.col("row")[key].alias(key), "row.cluster_id", "totals"
    )
    return _silhouettes_from_totals(
        totals_df.withColumn("sizes", nested_literal(sizes, "array<double>"))
    )


def build_silhouette_profile(silhouettes: DataFrame, key: str) -> DataFrame:
    """Build silhouette plot data: each row's rank in its cluster, the cluster's size and the overall mean."""
    scored_df = _with_mean_silhouette(silhouettes, "mean_silhouette")
    sizes = _collect_cluster_sizes(scored_df)
    cluster = F.col("cluster_id")
    # Precompute the rounded column so that rounding runs once per row rather than once per sort comparison.
    rounded_df = scored_df.withColumn("rounded", F.round("silhouette", RANK_DECIMALS))
    ranked_df = with_sort_position(rounded_df, [cluster, "rounded", key])
    cluster_offset = nested_literal(np.cumsum([0, *sizes]), "array<bigint>")[cluster]
    return ranked_df.select(
        *silhouettes.columns,
        (F.col("sort_position") - cluster_offset).alias("sort_position"),
        nested_literal(sizes, "array<bigint>")[cluster].alias("cluster_size"),
        "mean_silhouette",
    )


def _build_cluster_coresets(members: DataFrame, cells_per_cluster: int) -> DataFrame:
    """Build a fixed-size coreset for each cluster of each cohort."""
    group_key = (
        get_cohort_column(members) * _MAX_CLUSTERS + F.col("cluster_id")
    ).alias("part")
    cells = build_coreset(members.select(group_key, "point"), cells_per_cluster)
    return cells.selectExpr(
        "*",
        f"int(part div {_MAX_CLUSTERS}) AS {COHORT}",
        f"part % {_MAX_CLUSTERS} AS cluster_id",
    )


def _silhouettes_from_totals(totals_df: DataFrame) -> DataFrame:
    """Compute each row's silhouette from `totals` (its distance sum per cluster) and the cluster `sizes`.

    The result is 0 for a singleton cluster or if both distances are 0, and null if there is no other cluster.
    """
    distances_df = totals_df.selectExpr(
        "*",
        "try_divide(totals[cluster_id], sizes[cluster_id] - 1) AS own",
        "array_min(transform(totals, (total, i) -> if(i = cluster_id, NULL, try_divide(total, sizes[i])))) AS other",
    )
    silhouette_expr = "if(other IS NULL, NULL, coalesce(try_divide(other - own, greatest(own, other)), 0))"
    return distances_df.withColumn("silhouette", F.expr(silhouette_expr)).drop(
        "totals", "sizes", "own", "other"
    )


def _silhouettes_from_partial_totals(
    partial_totals_df: DataFrame, key: str, sizes: list[int]
) -> DataFrame:
    sum_cols = [F.sum(F.col("totals")[cluster]) for cluster in range(len(sizes))]
    totals_df = partial_totals_df.groupBy(key, "cluster_id").agg(
        F.array(*sum_cols).alias("totals")
    )
    return _silhouettes_from_totals(
        totals_df.withColumn("sizes", nested_literal(sizes, "array<double>"))
    )


def _with_mean_silhouette(silhouettes: DataFrame, name: str) -> DataFrame:
    materialized_df = materialize(silhouettes)
    return materialized_df.withColumn(
        name, F.lit(materialized_df.agg(F.avg("silhouette")).first()[0]).cast("double")
    )


def _collect_cluster_sizes(members: DataFrame) -> list[int]:
    return _to_dense_list(dict(members.groupBy("cluster_id").count().collect()))


def _to_dense_list(sizes: dict[int, float]) -> list:
    return [sizes.get(cluster, 0) for cluster in range(max(sizes, default=0) + 1)]


def _totals_schema(members: DataFrame) -> str:
    return f"{members.drop('point').schema.toDDL()}, totals array<double>"
