"""Partition vectors into task-sized shards, co-locating similar vectors.

Each vector is assigned to the cell of its nearest centroid, and oversized cells are hash-partitioned into shards.
Centroids are fitted by spherical k-means on a bounded sample. They only affect placement; no vector is dropped.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import nested_literal
from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.vectors import l2_normalize_rows, deduplicate_vectors
from tillroll.operators.vectors import to_lists, to_matrix

SHARD_NODES = 16_384
# Cell sizes vary, so target this fraction of a shard's capacity to avoid splitting most cells.
CELL_FILL_FACTOR = 0.8
MAX_CELLS = 2048
# Approximate number of sampled vectors per cell, and the cap on total elements in the sample.
SAMPLE_PER_CELL = 256
MAX_SAMPLE_ELEMENTS = 2**22
FIT_ITERATIONS = 10

_MAX_CHUNK_ELEMENTS = 2**20


@dataclass(frozen=True)
class Shards:
    """A shard layout: the centroid (`centres`) and shard count (`parts`) of each cell."""

    centres: np.ndarray
    parts: list[int]

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_vectors: int,
        dimensions: int,
        shard_size: int = SHARD_NODES,
    ) -> "Shards":
        """Fit a layout with at most roughly `shard_size` vectors per shard.

        `vectors` has `digest` and `vector` columns and contains `n_vectors` distinct vectors.
        """
        if n_vectors <= shard_size:
            return cls(np.zeros((1, dimensions)), [1])
        n_cells = min(math.ceil(n_vectors / (CELL_FILL_FACTOR * shard_size)), MAX_CELLS)
        sample_size = max(
            1, min(n_cells * SAMPLE_PER_CELL, MAX_SAMPLE_ELEMENTS // dimensions)
        )
        sampled_rows = vectors.filter(
            F.col("digest.low") % max(1, n_vectors // (n_cells * SAMPLE_PER_CELL)) == 0
        )
        sample = l2_normalize_rows(
            to_matrix(
                deduplicate_vectors(sampled_rows)
                .orderBy("digest")
                .limit(sample_size)
                .toArrow()["vector"]
            )
        )
        centroids = sample[:n_cells]
        for _ in range(FIT_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, _nearest_centres(sample, centroids, 1)[:, 0], sample)
            centroids = l2_normalize_rows(
                np.where(sums.any(axis=1, keepdims=True), sums, centroids)
            )
        assignments = vectors.select(
            "digest", _nearest_cells(centroids, 1)[0].alias("cell")
        ).distinct()
        cell_sizes = dict(assignments.groupBy("cell").count().collect())
        return cls(
            centroids,
            [
                math.ceil(cell_sizes.get(cell, 1) / shard_size)
                for cell in range(len(centroids))
            ],
        )

    @property
    def cells(self) -> int:
        return len(self.parts)

    @property
    def count(self) -> int:
        return sum(self.parts)

    def place(self, nodes: DataFrame) -> DataFrame:
        """Assign each row to a single `shard` based on its `vector` and `digest`."""
        first_shard, n_shards = self._of_cell()
        assigned = nodes.withColumn("cell", _nearest_cells(self.centres, 1)[0])
        return assigned.withColumn(
            "shard", first_shard + F.pmod("digest.low", n_shards)
        ).drop("cell")

    def route(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Replicate each query to every `shard` of its `n_probes` nearest cells, adding a zero-based `cell_rank`."""
        first_shard, n_shards = self._of_cell()
        routed = queries.withColumn("cells", _nearest_cells(self.centres, n_probes))
        routed = routed.select(
            *queries.columns, F.posexplode("cells").alias("cell_rank", "cell")
        )
        return routed.withColumn(
            "shard", F.explode(F.sequence(first_shard, first_shard + n_shards - 1))
        ).drop("cell")

    def _of_cell(self) -> tuple[Column, Column]:
        """Return the first shard id and the shard count for each row's `cell`."""
        cell = F.col("cell")
        return (
            nested_literal(lengths_to_offsets(self.parts), "array<int>")[cell],
            nested_literal(self.parts, "array<int>")[cell],
        )


def _nearest_cells(centroids: np.ndarray, k: int) -> Column:
    @F.arrow_udf("array<int>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return to_lists(_nearest_centres(to_matrix(vectors), centroids, k))

    return find_nearest("vector") if len(centroids) > 1 else F.array(F.lit(0))


def _nearest_centres(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // len(centroids))
    nearest = []
    for start in range(0, len(vectors), chunk_size):
        # Compute in float64 and round to float32 so the result does not depend on how vectors are batched.
        scores = (
            l2_normalize_rows(vectors[start : start + chunk_size])
            @ centroids.T.astype(float)
        ).astype(np.float32)
        order = (
            scores.argmax(axis=1, keepdims=True)
            if k == 1
            else np.argsort(-scores, kind="stable")
        )
        nearest.append(order[:, :k].astype(np.int32))
    return np.vstack(nearest)
