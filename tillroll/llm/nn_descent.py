"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li 2011).

A neighbour of a neighbour is likely to be a neighbour. Starting from random neighbour lists, each iteration compares
every node's neighbours and reverse neighbours pairwise and proposes the closest as candidates. Each shard has its
own graph, so a vector is shuffled only once, regardless of how many neighbourhoods and iterations use it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import to_list_array, lengths_to_offsets, to_padded_matrix
from tillroll.llm.vectors import NO_SCORE, top_k_per_group, l2_normalize_rows
from tillroll.operators.vectors import to_matrix

DEGREE = 24
# Number of neighbourhoods compared before their candidates are merged into the neighbour lists.
BLOCK_NODES = 4096
MAX_ITERATIONS = 12
# Stop early when an iteration replaces less than this fraction of the edges. Further iterations barely help search.
MIN_CHANGE = 0.25
# Maximum number of candidates proposed for a node from each neighbourhood it belongs to.
CANDIDATES_PER_NODE = 3

_MAX_CHUNK_ELEMENTS = 2**19


def build_graph(
    nodes_df: DataFrame,
    num_shards: int,
    degree: int = DEGREE,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add a shard-local `node` id and `neighbours` list to each row of `shard`, `digest` and `vector`.

    The list holds the `degree` nearest nodes found plus up to `degree` reverse neighbours, so that a search can
    also reach nodes with low in-degree.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("digest")
        neighbourhoods = _run_nn_descent(
            l2_normalize_rows(to_matrix(shard["vector"])), degree, block_nodes
        )
        neighbours = to_list_array(
            neighbourhoods[neighbourhoods >= 0].astype(np.int32),
            lengths_to_offsets((neighbourhoods >= 0).sum(axis=1)),
        )
        indexed_shard = shard.append_column(
            "node", pa.array(np.arange(len(shard), dtype=np.int32))
        )
        return indexed_shard.append_column("neighbours", neighbours)

    schema = f"{nodes_df.schema.toDDL()}, node int, neighbours array<int>"
    return (
        nodes_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard_graph, schema)
    )


def _run_nn_descent(
    unit_vectors: np.ndarray, degree: int, block_nodes: int
) -> np.ndarray:
    """Run NN-descent on one shard until convergence or `MAX_ITERATIONS`, and return each node's neighbourhood."""
    num_nodes = len(unit_vectors)
    rng = np.random.default_rng(0)
    degree = max(1, min(degree, num_nodes - 1))
    neighbours, scores = _sample_random_neighbours(num_nodes, degree, rng), np.full(
        (num_nodes, degree), NO_SCORE, np.float32
    )
    for _ in range(MAX_ITERATIONS if num_nodes > degree + 1 else 0):
        prev_neighbours, neighbourhoods = neighbours, _build_neighbourhoods(
            neighbours, rng
        )
        for start in range(0, num_nodes, block_nodes):
            candidates = _local_join(
                neighbourhoods[start : start + block_nodes], unit_vectors, scores[:, -1]
            )
            neighbours, scores = _merge_candidates(neighbours, scores, candidates)
        num_unchanged = sum(
            np.count_nonzero(neighbours == column[:, None])
            for column in prev_neighbours.T
        )
        if 1 - num_unchanged / neighbours.size < MIN_CHANGE:
            break
    return _build_neighbourhoods(neighbours, rng)


def _sample_random_neighbours(
    num_nodes: int, degree: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample each node's initial neighbours, one from each of `degree` equal-sized strata of the other nodes."""
    stratum_size = max(1, (num_nodes - 1) // degree)
    offsets = (
        1
        + np.arange(degree) * stratum_size
        + rng.integers(stratum_size, size=(num_nodes, degree))
    )
    return (np.arange(num_nodes)[:, None] + offsets) % num_nodes


def _build_neighbourhoods(
    neighbours: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return each node's neighbours plus a new sample of up to as many reverse neighbours. Empty slots are -1."""
    num_nodes, degree = neighbours.shape
    targets = neighbours.ravel()
    shuffled_sources = (
        np.argsort(targets * targets.size + rng.permutation(targets.size)) // degree
    )
    reverse_neighbours = to_padded_matrix(
        shuffled_sources,
        lengths_to_offsets(np.bincount(targets, minlength=num_nodes)),
        degree,
    )
    neighbourhoods = np.sort(np.hstack([neighbours, reverse_neighbours]))
    neighbourhoods[:, 1:][neighbourhoods[:, 1:] == neighbourhoods[:, :-1]] = -1
    return neighbourhoods


def _local_join(
    neighbourhoods: np.ndarray, unit_vectors: np.ndarray, thresholds: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Compare nodes pairwise within each neighbourhood and return each node's top candidates above its threshold."""
    chunk_size = max(
        1,
        _MAX_CHUNK_ELEMENTS
        // (
            neighbourhoods.shape[1]
            * max(neighbourhoods.shape[1], unit_vectors.shape[1])
        ),
    )
    return [
        _generate_candidates(
            neighbourhoods[start : start + chunk_size], unit_vectors, thresholds
        )
        for start in range(0, len(neighbourhoods), chunk_size)
    ]


def _generate_candidates(
    neighbourhoods: np.ndarray, unit_vectors: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    width = neighbourhoods.shape[1]
    vectors = unit_vectors[neighbourhoods]
    similarities = vectors @ vectors.transpose(0, 2, 1)
    similarities[(neighbourhoods < 0)[:, None, :] | np.eye(width, dtype=bool)] = (
        NO_SCORE
    )
    row, column = np.nonzero(neighbourhoods >= 0)
    sources = neighbourhoods[row, column]
    similarities = similarities[row, column]
    candidates = []
    for _ in range(CANDIDATES_PER_NODE):
        best_indices = np.arange(len(sources)), similarities.argmax(axis=1)
        scores = similarities[best_indices]
        similarities[best_indices] = NO_SCORE
        above_threshold = scores > thresholds[sources]
        sources = sources[above_threshold]
        row = row[above_threshold]
        similarities = similarities[above_threshold]
        candidates.append(
            (
                sources,
                neighbourhoods[row, best_indices[1][above_threshold]],
                scores[above_threshold],
            )
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def _merge_candidates(
    neighbours: np.ndarray, scores: np.ndarray, candidates: list[tuple[np.ndarray, ...]]
) -> tuple[np.ndarray, ...]:
    """Keep the top-scoring of each node's current neighbours and candidates, in descending score order."""
    num_nodes, degree = neighbours.shape
    current_edges = (
        np.repeat(np.arange(num_nodes), degree),
        neighbours.ravel(),
        scores.ravel(),
    )
    # A randomly initialised neighbour has no score yet, so a scored candidate for the same node replaces it.
    sources, targets, scores = map(np.concatenate, zip(*candidates, current_edges))
    best_indices = top_k_per_group(sources, targets, scores, degree).reshape(
        num_nodes, degree
    )
    return targets[best_indices], scores[best_indices]
