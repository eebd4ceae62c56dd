"""Helpers for preparing embeddings as graph nodes and for vectorised top-k neighbour selection."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import offsets_to_row_indices, run_offsets

# Sentinel below any cosine similarity, used as the score threshold until a neighbour list is full.
NO_SCORE = -2.0


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector` and `digest` for rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors keep their type, which takes half the space. All others are cast to double precision.
    """
    vector = F.col("vector")
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_rows = rows.where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return valid_rows.withColumn(
        "digest",
        F.struct(F.xxhash64(vector).alias("high"), F.hash(vector).alias("low")),
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per `digest`, with its `vector`."""
    return vectors.groupBy("digest").agg(F.first("vector").alias("vector"))


def l2_normalize(vector_col: str) -> Column:
    """Scale a vector column to unit length and cast it to single precision."""
    norm = F.sqrt(
        F.aggregate(vector_col, F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    )
    return F.zip_with(
        vector_col, F.array_repeat(norm, F.size(vector_col)), F.try_divide
    ).cast("array<float>")


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each matrix row to unit length. This is the NumPy equivalent of `l2_normalize`."""
    return (
        vectors / np.sqrt(np.square(vectors, dtype=float).sum(axis=1, keepdims=True))
    ).astype(np.float32)


def cosine_similarities(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute each row's cosine similarity to `query` in double precision.

    Terms are summed sequentially so results are reproducible across machines.
    """

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.multiply(left, right, dtype=float).cumsum(axis=-1)[..., -1] + 0.0

    return dot(vectors, query) / (
        np.sqrt(dot(query, query)) * np.sqrt(dot(vectors, vectors))
    )


def top_k_per_group(
    group_ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top `k` distinct nodes, ordered by group, score descending, then node.

    Group ids must be small integers and scores must be float32. Duplicate (group, node) pairs keep the first entry.
    """
    keys = group_ids * (nodes.max(initial=0) + 1) + nodes
    unique_idx = np.flatnonzero(~pd.Index(keys).duplicated())
    unique_idx = unique_idx[np.argsort(keys[unique_idx])]
    # Float bit patterns sort in numeric order once the magnitude bits of negative values are flipped.
    bits = scores[unique_idx].view(np.int32).astype(np.int64)
    ranked_idx = unique_idx[
        np.argsort(
            (group_ids[unique_idx] << 32) - (bits ^ (bits >> 31 & 0x7FFFFFFF)),
            kind="stable",
        )
    ]
    offsets = run_offsets(group_ids[ranked_idx])
    return ranked_idx[
        np.arange(len(ranked_idx)) - offsets[offsets_to_row_indices(offsets)] < k
    ]
