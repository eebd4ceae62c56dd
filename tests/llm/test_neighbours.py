"""Test graph-based nearest neighbour search against a brute-force reference."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.tables import assert_same_rows, to_sorted_rows
from tillroll.llm import graph_search, queries
from tillroll.llm.neighbours import NeighbourIndex, compute_recall
from tillroll.llm.vectors import top_k_per_group
from tillroll.storage.folders import get_shared_folder

RNG = np.random.default_rng(6)


def create_embeddings_df(spark, ids, vectors):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.table([ids, list(vectors)], schema=schema)
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("node", "vector", "unit", "digest", "query", "score", "rank")
    }
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def brute_force_neighbours(ids, vectors, query_ids, k: int) -> list[tuple]:
    vectors = np.array(vectors, np.float32).astype(float)
    rows = []
    norms = np.sqrt((vectors**2).sum(axis=1))
    for query_id in query_ids:
        query_idx = list(ids).index(query_id)
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip(scores.tolist(), ids)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_top_k_deduplicates_nodes_and_orders_mixed_sign_scores():
    group_ids = np.array([1, 0, 0, 0, 0, 0, 0])
    nodes = np.array([3, 9, 8, 9, 7, 6, 5])
    scores = np.array([-1, 0.5, -0.25, 0.9, 0.5, -0.5, -2], np.float32)
    assert top_k_per_group(group_ids, nodes, scores, 4).tolist() == [4, 1, 2, 5, 0]


def test_nn_descent_and_narrow_beam_search_reach_high_recall(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.graph_search.QUERY_GROUP", 16)
    random_vectors = RNG.normal(size=(2000, 12))
    # A third of the rows are exact duplicates of one vector, and 200 more are near-duplicates of another.
    near_duplicates = random_vectors[1] + RNG.normal(size=(200, 12)) / 50
    vectors = np.vstack(
        [random_vectors, np.tile(random_vectors[0], (1100, 1)), near_duplicates]
    )
    ids = RNG.permutation(len(vectors)).tolist()
    embeddings = create_embeddings_df(spark, ids, vectors)
    index = NeighbourIndex.build(embeddings, degree=12, block_nodes=200)

    graph = index.graph.toArrow().sort_by("node")
    unit_vectors = np.array(graph["unit"].to_pylist())
    true_neighbours = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    assert index.size == 2200
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    true_neighbours, graph["neighbours"].to_pylist()
                )
            ]
        )
        > 0.9
    )

    query_df = embeddings.filter("vec_id % 50 = 0")
    result = index.search(query_df, 5, beam=24)
    exact = index.search_exactly(query_df, 5)
    assert_same_rows(
        exact,
        brute_force_neighbours(ids, vectors, range(0, len(ids), 50), 5),
        tolerance=1e-12,
    )
    assert compute_recall(result, exact) > 0.95


def test_search_widens_beam_to_reach_target_recall_or_raises(spark, monkeypatch):
    ids = list(range(400))
    vectors = np.random.default_rng(7).normal(size=(400, 32))
    embeddings = create_embeddings_df(spark, ids, vectors)
    index = NeighbourIndex.build(embeddings, degree=2)
    query_df = embeddings.filter("vec_id % 10 = 0")
    exact = {
        (row[0], row[2]) for row in brute_force_neighbours(ids, vectors, ids[::10], 5)
    }

    result = index.search_to_recall(query_df, 5, beam=96).collect()
    recall = len({(row.query_id, row.vec_id) for row in result} & exact) / len(exact)
    assert recall >= 0.93 and {row.probe_recall for row in result} == {recall}

    monkeypatch.setattr("tillroll.llm.neighbours.MAX_BEAM", 96)
    with pytest.raises(RuntimeError, match="with a beam of 96"):
        index.search_to_recall(query_df, 5, beam=96)


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark, large_tables):
    valid_vectors = {
        0: [1, 0],
        7: [2, 0],
        3: [4, 0],
        5: [1, 0],
        50: [0, -1],
        -100: [-1, 1e-30],
    }
    invalid_vectors = {
        100: None,
        150: [0, 0],
        200: [1, None],
        250: [np.nan, 1],
        300: [np.inf, 1],
        350: [],
    }
    rows = [
        *valid_vectors.items(),
        *invalid_vectors.items(),
        (400, [1, 0, 0]),
        (None, [1, 0]),
        (7, [2, 0]),
    ]
    embeddings = create_embeddings_df(spark, *zip(*rows))
    result = NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=8
    )
    assert_same_rows(
        result,
        brute_force_neighbours(
            list(valid_vectors), list(valid_vectors.values()), [-100, 0, 50], 8
        ),
    )


@pytest.mark.parametrize("ids", [[], [0]])
def test_returns_no_neighbours_without_candidates(spark, ids):
    embeddings = create_embeddings_df(spark, ids, [[1.0]] * len(ids))
    index = NeighbourIndex.build(embeddings)
    assert index.search_to_recall(embeddings, 5).collect() == []
    result = index.search(embeddings, 5)
    assert result.collect() == [] and [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_job_recall_is_at_least_90_percent(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    exact = brute_force_neighbours(
        ids,
        table["embedding"].to_pylist(),
        [vec_id for vec_id in ids if vec_id % 50 == 0],
        5,
    )
    result = to_sorted_rows(queries.nearest_neighbours(spark, str(data_root / "sf0.1")))
    assert len(result) == len(exact)
    assert len(
        {(row[0], row[2]) for row in result} & {(row[0], row[2]) for row in exact}
    ) >= 0.9 * len(exact)


def test_job_leaves_less_than_twice_the_input_size_on_disk(spark, tmp_path):
    vectors = np.random.default_rng(8).normal(size=(4000, 64)).astype(np.float32)
    source_path = tmp_path / "embeddings.parquet"
    pq.write_table(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}),
        source_path,
    )
    shuffle_folders = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    folders = [
        get_shared_folder(spark).root.removeprefix("file:"),
        *(folder.getPath() for folder in shuffle_folders),
    ]

    def list_files() -> set[Path]:
        return {
            path
            for folder in folders
            for path in Path(folder).rglob("*")
            if path.is_file()
        }

    files_before = list_files()
    conf_before = spark.conf.getAll
    result = queries.nearest_neighbours(spark, str(tmp_path))
    assert (
        vectors.nbytes / 2
        < sum(path.stat().st_size for path in list_files() - files_before)
        < 2 * source_path.stat().st_size
    )
    assert result.count() == 400 and spark.conf.getAll == conf_before


def test_small_shards_store_each_vector_once_and_are_searched_in_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(graph_search, "QUERIES_PER_TASK", 40)
    random_vectors = np.random.default_rng(9).normal(size=(3000, 12))
    # A third of the rows are near-duplicates, far exceeding the capacity of one shard.
    vectors = np.vstack(
        [random_vectors[:2000], random_vectors[0] + random_vectors[2000:] / 50]
    )
    ids = list(range(3000))
    embeddings = create_embeddings_df(spark, ids, vectors)
    index = NeighbourIndex.build(embeddings, shard_nodes=300)
    query_df = embeddings.filter("vec_id % 50 = 0")
    shard_sizes = [
        size for _, size in to_sorted_rows(index.graph.groupBy("shard").count())
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 360

    exact = brute_force_neighbours(ids, vectors, ids[::50], 5)
    assert_same_rows(index.search_exactly(query_df, 5), exact, tolerance=1e-12)
    result = index.search_to_recall(query_df, 5).collect()
    assert len(result) == len(exact)
    assert len(
        {(row[0], row[2]) for row in result} & {(row[0], row[2]) for row in exact}
    ) >= 0.93 * len(exact)


def test_query_probes_other_cells_when_its_cell_has_too_few_vectors(spark):
    ids = list(range(24))
    vectors = np.random.default_rng(10).normal(size=(24, 3))
    embeddings = create_embeddings_df(spark, ids, vectors)
    result = NeighbourIndex.build(embeddings, shard_nodes=5).search(
        embeddings, k=15, reach=1
    )
    assert_same_rows(
        result, brute_force_neighbours(ids, vectors, ids, 15), tolerance=1e-12
    )
