"""Approximate nearest neighbours by cosine similarity, using greedy search over sharded NN-descent graphs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.graph_search import BEAM_WIDTH, MAX_BEAM, search_graph
from tillroll.llm.nn_descent import BLOCK_NODES, DEGREE, build_graph
from tillroll.llm.shards import SHARD_NODES, Shards
from tillroll.llm.vectors import l2_normalize, deduplicate_vectors, filter_valid_vectors
from tillroll.operators.joins import join_lookup
from tillroll.storage.scratch import materialize, short_lived_shuffles

log = logging.getLogger(__name__)

# This many queries estimate recall to about 0.01. The target adds three times that error as a margin above 0.9.
NUM_PROBE_QUERIES = 256
TARGET_RECALL = 0.93
# Fraction of the misses allowed by the recall target that may come from unvisited cells.
UNVISITED_FRACTION = 0.2
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
# Scores within this tolerance are indistinguishable at any beam width.
_TIE_TOLERANCE = 2e-7


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of two materialised tables: `graph` (one node per distinct vector) and `members` (each vector's ids).

    Candidates and queries must have a `vec_id` and a finite, non-zero `embedding` of the table's most common
    length; other rows are ignored. Duplicate vectors share one node, so they cannot saturate a neighbour list.
    `node` and `neighbours` ids are local to their `shard`. The normalised vector, `unit`, is computed on read.
    """

    graph: DataFrame
    members: DataFrame
    size: int
    shards: Shards
    dimensions: int
    vectors_per_id: int

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        degree: int = DEGREE,
        block_nodes: int = BLOCK_NODES,
        shard_nodes: int = SHARD_NODES,
    ) -> "NeighbourIndex":
        """Build an index over all valid rows.

        Each task holds a shard of up to roughly `shard_nodes` nodes; lower it for high-dimensional vectors.
        Neighbourhoods are compared in blocks of `block_nodes` nodes.
        """
        valid_df = filter_valid_vectors(embeddings_df)
        dimensions = (
            valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
        )
        valid_df = valid_df.filter(F.size("vector") == dimensions)
        with short_lived_shuffles(embeddings_df.sparkSession):
            members_df = materialize(valid_df.select("digest", "vec_id").distinct())
            num_nodes = members_df.select("digest").distinct().count()
            vectors_per_id = (
                members_df.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 1
            )
            shards = Shards.fit(valid_df, num_nodes, dimensions, shard_nodes)
            graph_df = materialize(
                build_graph(
                    shards.place(deduplicate_vectors(valid_df)),
                    shards.count,
                    degree,
                    block_nodes,
                )
            )
        return cls(
            graph_df.withColumn("unit", l2_normalize("vector")),
            members_df,
            num_nodes,
            shards,
            dimensions,
            vectors_per_id,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        beam: int = BEAM_WIDTH,
        reach: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate `k` nearest other ids as `query_id`, `rank`, `vec_id` and `score`.

        The score is the double-precision cosine similarity of the original vectors; ties go to the smaller `vec_id`.
        Duplicate rows count once, and an id with several vectors gets its highest score. If there are fewer than `k`
        candidates, all are returned. With no candidates or no queries the result is empty. Other columns are ignored.
        A wider `beam` improves recall. Each query searches its `reach` nearest cells, or all cells by default.
        """
        with short_lived_shuffles(queries_df.sparkSession):
            query_ids_df, query_vectors_df = self._queries(queries_df)
            if not self.size:
                return queries_df.sparkSession.createDataFrame([], RESULT_SCHEMA)
            return self._ranked(
                self._nearest_nodes(query_vectors_df, k, max(beam, k + 1), reach),
                query_ids_df,
                query_vectors_df,
                k,
            )

    def search_to_recall(
        self,
        queries_df: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        beam: int = BEAM_WIDTH,
        num_probes: int = NUM_PROBE_QUERIES,
    ) -> DataFrame:
        """Run `search`, doubling the beam width and number of cells searched until recall meets `target_recall`.

        The required values depend on the number and distribution of the vectors, so `num_probes` queries, sampled by
        hash, are also searched exactly, only to choose the initial `reach` and estimate recall. The estimate is added
        to every row as `probe_recall`. Raises `RuntimeError` if the widest beam over all cells misses the target.
        """
        with short_lived_shuffles(queries_df.sparkSession):
            thresholds_df, reach = self._probe(queries_df, k, target_recall, num_probes)
            expected_hits = thresholds_df.agg(F.sum("wanted")).first()[0]
            while True:
                results_df = materialize(self.search(queries_df, k, beam, reach))
                hits_df = results_df.join(thresholds_df, "query_id").filter(
                    F.col("score") >= F.col("bar") - _TIE_TOLERANCE
                )
                recall = hits_df.count() / expected_hits if expected_hits else 1.0
                log.info(
                    "a beam of %d in %d cells finds %.1f%% of the true neighbours",
                    beam,
                    reach,
                    100 * recall,
                )
                if recall >= target_recall:
                    return results_df.withColumn("probe_recall", F.lit(recall))
                if beam >= min(self.size, MAX_BEAM) and reach == self.shards.cells:
                    advice = "build a graph of a higher degree"
                    raise RuntimeError(
                        f"recall is {recall:.3f} with a beam of {beam}; {advice}"
                    )
                beam, reach = min(2 * beam, MAX_BEAM), min(2 * reach, self.shards.cells)

    def search_exactly(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Run a brute-force search over all nodes of all shards, as ground truth for measuring recall."""
        with short_lived_shuffles(queries_df.sparkSession):
            query_ids_df, query_vectors_df = self._queries(queries_df)
            return self._ranked(
                self._nearest_nodes(query_vectors_df, k),
                query_ids_df,
                query_vectors_df,
                k,
            )

    def _probe(
        self, queries_df: DataFrame, k: int, target_recall: float, num_probes: int
    ) -> tuple[DataFrame, int]:
        """Return the count and minimum score of each probe's true neighbours, and a `reach` that covers nearly all."""
        valid_df = filter_valid_vectors(queries_df).filter(
            F.size("vector") == self.dimensions
        )
        probe_ids_df = materialize(
            valid_df.select("vec_id")
            .distinct()
            .orderBy(F.xxhash64("vec_id"))
            .limit(num_probes)
        )
        query_ids_df, query_vectors_df = self._queries(
            queries_df.join(probe_ids_df, "vec_id", "left_semi")
        )
        nearest_df = self._nearest_nodes(query_vectors_df, k)
        exact_df = self._ranked(nearest_df, query_ids_df, query_vectors_df, k)
        thresholds_df = materialize(
            exact_df.groupBy("query_id").agg(
                F.min("score").alias("bar"), F.count("*").alias("wanted")
            )
        )
        coverage = min(1.0, 1 - (1 - target_recall) * UNVISITED_FRACTION)
        return (
            thresholds_df,
            (nearest_df.agg(F.percentile_approx("cell_rank", coverage)).first()[0] or 0)
            + 1,
        )

    def _queries(self, queries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the `digest` to `query_id` mapping and the deduplicated vectors with a surrogate key, `query`."""
        valid_df = filter_valid_vectors(queries_df).filter(
            F.size("vector") == self.dimensions
        )
        query_vectors_df = materialize(
            deduplicate_vectors(valid_df).withColumn(
                "query", F.monotonically_increasing_id()
            )
        )
        return (
            valid_df.select("digest", F.col("vec_id").alias("query_id")).distinct(),
            query_vectors_df,
        )

    def _nearest_nodes(
        self,
        query_vectors_df: DataFrame,
        k: int,
        beam: int | None = None,
        reach: int | None = None,
    ) -> DataFrame:
        """Find enough nodes for `k` ids plus the query's own. Queries with too few results are retried on all cells."""
        num_candidates = (k + 1) * self.vectors_per_id
        num_cells = self.shards.cells
        candidates_df = search_graph(
            self.graph,
            self.shards,
            query_vectors_df,
            num_candidates,
            beam,
            reach or num_cells,
        )
        if not reach or reach >= num_cells:
            return candidates_df
        completed_df = (
            candidates_df.groupBy("query")
            .count()
            .filter(F.col("count") >= num_candidates)
        )
        retry_df = query_vectors_df.join(completed_df, "query", "left_anti")
        if retry_df.isEmpty():
            return candidates_df
        return candidates_df.join(completed_df, "query", "left_semi").unionByName(
            self._nearest_nodes(materialize(retry_df), k, beam)
        )

    def _ranked(
        self,
        candidates_df: DataFrame,
        query_ids_df: DataFrame,
        query_vectors_df: DataFrame,
        k: int,
    ) -> DataFrame:
        """Resolve candidate nodes to the top `k` ids per query, keeping one extra until self-matches are removed."""

        def take_top_n(
            df: DataFrame, n: int, group_col: str, *order_by: str
        ) -> DataFrame:
            rank = F.row_number().over(
                Window.partitionBy(group_col).orderBy(*map(F.expr, order_by))
            )
            return df.withColumn("rank", rank).filter(F.col("rank") <= n)

        def take_top_ids(df: DataFrame, n: int, group_col: str) -> DataFrame:
            scores_df = df.groupBy(group_col, "vec_id").agg(
                F.max("score").alias("score")
            )
            return take_top_n(scores_df, n, group_col, "-score", "vec_id")

        hits_df = take_top_ids(
            candidates_df.join(
                take_top_n(self.members, k + 1, "digest", "vec_id"), "digest"
            ),
            k + 1,
            "query",
        )

        hit_lists_df = hits_df.groupBy("query").agg(
            F.collect_list(F.struct("vec_id", "score")).alias("hits")
        )
        hit_lists_df = hit_lists_df.join(query_vectors_df, "query").select(
            "digest", "hits"
        )
        matches_df = join_lookup(
            query_ids_df, hit_lists_df, ["digest"], "inner"
        ).select("query_id", F.inline("hits"))
        return take_top_ids(
            matches_df.filter("vec_id != query_id"), k, "query_id"
        ).select("query_id", "rank", "vec_id", "score")


def compute_recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the search results, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(join_keys).join(
        results_df.select(*join_keys, "rank"), join_keys, "left"
    )
    return joined_df.agg(
        F.coalesce(F.avg(F.isnotnull("rank").cast("double")), F.lit(1.0))
    ).first()[0]
