"""Distributed greedy beam search over nearest-neighbour graphs that are too large for a single machine.

Each query is routed to the shards of its nearest cells. Within a shard, the search keeps a beam of the best nodes seen
so far and scores their neighbours until the beam stops changing. Each shard returns its top-k nodes, which are merged
into a global top-k. Queries are shuffled to the graph shards, and nothing is broadcast.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import flatten_lists, to_padded_matrix
from tillroll.llm.shards import Shards
from tillroll.llm.vectors import cosine_similarities, l2_normalize_rows
from tillroll.operators.vectors import to_matrix
from tillroll.sizing import cores
from tillroll.storage.scratch import materialize

BEAM_WIDTH = 192
MAX_BEAM = 12_288
# Fraction of the beam expanded per step, taking the best nodes that have not been expanded yet.
EXPANSION_FRACTION = 0.25
# Approximate minimum queries per replica. Shards are replicated when there are fewer shards than cores.
QUERY_GROUP = 64
# Approximate maximum queries per task. Larger loads run in batches, which bounds the shuffle by the size of the graph.
QUERIES_PER_TASK = 8192

_MATCH_SCHEMA = (
    "query bigint, cell_rank int, digest struct<high: bigint, low: int>, score double"
)
# Single-precision scores within this tolerance may be misordered by rounding error.
_ROUNDING_TOLERANCE = 1e-5


def search_graph(
    graph: DataFrame,
    shards: Shards,
    queries: DataFrame,
    count: int,
    beam: int | None,
    reach: int,
) -> DataFrame:
    """For each (`query`, `digest`, `vector`) row, return the top `count` nodes found in `reach` cells, including ties.

    Each output row has the `query` and the node's `digest`, exact `score` and `cell_rank`. If `beam` is None, the
    probed cells are searched exhaustively.
    """
    shard_loads = shards.route(queries.select("vector"), reach).groupBy("shard").count()
    max_load = shard_loads.agg(F.max("count")).first()[0] or 1
    num_replicas = max(
        1, min(cores(graph.sparkSession) // shards.count, max_load // QUERY_GROUP)
    )
    num_batches = math.ceil(max_load / (num_replicas * QUERIES_PER_TASK))

    def group_by_task(df: DataFrame):
        with_task_id = df.withColumn(
            "task", (F.col("shard") * num_replicas + F.col("copy")).cast("int")
        ).drop("shard", "copy")
        return with_task_id.repartitionById(
            shards.count * num_replicas, "task"
        ).groupBy("task")

    def search_batch(batch_index: int) -> DataFrame:
        batch_queries = queries.filter(
            F.pmod("digest.high", F.lit(num_batches)) == batch_index
        )
        requests = shards.route(
            batch_queries.select("query", "vector", F.col("digest.low").alias("entry")),
            reach,
        )
        cogrouped = group_by_task(
            requests.withColumn("copy", F.pmod("entry", F.lit(num_replicas)))
        ).cogroup(group_by_task(nodes))
        matches = cogrouped.applyInArrow(
            lambda task_requests, shard: _search_shard(
                task_requests, shard, count, beam
            ),
            _MATCH_SCHEMA,
        )
        rank = F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))
        return materialize(
            matches.withColumn("rank", rank).filter(F.col("rank") <= count).drop("rank")
        )

    nodes = graph.select(
        "shard", "node", "digest", "vector", *(["neighbours"] if beam else [])
    )
    nodes = nodes.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    return reduce(DataFrame.union, map(search_batch, range(num_batches)))


def _search_shard(
    requests: pa.Table, shard: pa.Table, count: int, beam: int | None
) -> pa.Table:
    """Search one shard for each query, and rerank the top candidates by exact cosine similarity."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(requests) and len(shard):
        shard = shard.sort_by("node")
        queries = to_matrix(requests["vector"])
        vectors = to_matrix(shard["vector"])
        unit_vectors = l2_normalize_rows(vectors)
        all_nodes = np.arange(len(shard))
        edges = to_padded_matrix(*flatten_lists(shard["neighbours"])) if beam else None
        for query_index, (unit_query, entry_point) in enumerate(
            zip(l2_normalize_rows(queries), requests["entry"].to_pylist())
        ):
            nodes, scores = (
                _beam_search(unit_vectors, edges, unit_query, entry_point, beam)
                if beam
                else (all_nodes, unit_vectors @ unit_query)
            )
            nodes = nodes[_top_k_indices(scores, count, _ROUNDING_TOLERANCE)]
            scores = cosine_similarities(vectors[nodes], queries[query_index])
            top_indices = _top_k_indices(scores, count, 0)
            matches.append(
                (
                    np.full(len(top_indices), query_index),
                    nodes[top_indices],
                    scores[top_indices],
                )
            )
    query_indices, nodes, scores = map(np.concatenate, zip(*matches))
    results = requests.select(["query", "cell_rank"]).take(query_indices)
    return results.append_column("digest", shard["digest"].take(nodes)).append_column(
        "score", pa.array(scores)
    )


def _beam_search(
    unit_vectors: np.ndarray,
    edges: np.ndarray,
    query: np.ndarray,
    entry_point: int,
    beam: int,
) -> tuple[np.ndarray, ...]:
    """Run beam search for one query, and return the nodes and scores of the final beam."""
    # The extra slot is for index -1, the padding value in `edges`.
    visited, expanded = np.zeros((2, len(unit_vectors) + 1), bool)
    # Node ids are assigned in hash order, so any contiguous range is a random sample.
    nodes = (entry_point + np.arange(min(beam, len(unit_vectors)))) % len(unit_vectors)
    scores = unit_vectors[nodes] @ query
    frontier_size = math.ceil(beam * EXPANSION_FRACTION)
    visited[nodes] = visited[-1] = True
    while True:
        top_indices = np.argsort(-scores)[:beam]
        nodes = nodes[top_indices]
        scores = scores[top_indices]
        frontier = nodes[~expanded[nodes]][:frontier_size]
        if not len(frontier):
            return nodes, scores
        previously_visited = visited.copy()
        expanded[frontier] = visited[edges[frontier]] = True
        candidates = np.flatnonzero(visited != previously_visited)
        candidate_scores = unit_vectors.take(candidates, axis=0) @ query
        is_better = candidate_scores > scores[-1]
        nodes = np.concatenate([nodes, candidates[is_better]])
        scores = np.concatenate([scores, candidate_scores[is_better]])


def _top_k_indices(scores: np.ndarray, count: int, tolerance: float) -> np.ndarray:
    """Return the indices of the top `count` scores, plus any within `tolerance` of the cutoff."""
    cutoff_index = max(len(scores) - count, 0)
    return np.flatnonzero(
        scores >= np.partition(scores, cutoff_index)[cutoff_index] - tolerance
    )
