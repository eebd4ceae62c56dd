"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import edge_case_rows, create_docs_df, generate_text
from tests.query_plans import get_shuffled_columns
from tests.tables import create_df, to_sorted_rows
from tillroll.llm.components import connected_components
from tillroll.llm.pigeonring import Ring, find_spanning_links, filter_by_chain_budgets
from tillroll.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text: str | None) -> int:
    normalised = "".join(
        c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c
        for c in text or ""
    )
    words = [word for word in normalised.split(" ") if word]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    nodes: Iterable[int], links: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in links:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_links(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    words = generate_text(1, 900).split(" ")
    near_duplicates = [
        (doc_id, " ".join(words[:doc_id] + words[doc_id + 1 :]), "en")
        for doc_id in range(1, 40)
    ]
    duplicates = [
        (
            doc_id,
            generate_text(2, 30).upper() if doc_id % 2 else generate_text(2, 30),
            "en",
        )
        for doc_id in range(100, 130)
    ]
    return [
        *edge_case_rows(),
        *near_duplicates,
        *duplicates,
        (None, generate_text(2, 30), "en"),
    ]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    """Return each row's ID and fingerprint, followed by the minimum ID and minimum fingerprint of its group."""
    fingerprints = [reference_fingerprint(text) for _, text, _ in rows]
    roots = reference_components(fingerprints, brute_force_links(set(fingerprints), 3))
    id_root_pairs = [
        (row[0], roots[value])
        for row, value in zip(rows, fingerprints)
        if row[0] is not None
    ]
    min_id_by_root = {
        root: doc_id for doc_id, root in sorted(id_root_pairs, reverse=True)
    }
    return [
        (row[0], f"{value:016x}", min_id_by_root.get(roots[value]), roots[value])
        for row, value in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force(spark, rows, expected, large_tables):
    assert len({row[3] for row in expected}) < len({row[1] for row in expected})
    assert to_sorted_rows(
        near_duplicate_groups(create_docs_df(spark, rows))
    ) == to_sorted_rows(row[:3] for row in expected)


def test_dedup_keeps_one_row_per_group_and_shuffles_rows_once(
    spark, rows, expected, large_tables
):
    docs_df = create_docs_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and sum("row" in columns for columns in get_shuffled_columns(deduped_df)) == 1
    )
    assert to_sorted_rows(deduped_df.select("doc_id")) == to_sorted_rows(
        (doc_id,) for doc_id, _ in {row[2:] for row in expected}
    )


def test_empty_input_returns_no_groups(empty):
    assert near_duplicate_groups(empty).collect() == []


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 1024), (3, 90), (6, 1024), (0, 1024)]
)
def test_connectivity_is_preserved_when_oversized_buckets_are_split(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    neighbours = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for centre in centres * 8
    ]
    dense_cluster = [
        centres[0] ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        for _ in range(500)
    ]
    fingerprints = np.unique(
        np.array(neighbours + dense_cluster, np.uint64).view(np.int64)
    ).tolist()
    links = to_sorted_rows(
        find_spanning_links(
            create_df(spark, fingerprint=fingerprints), distance, bucket_size
        )
    )
    assert reference_components(fingerprints, links) == reference_components(
        fingerprints, brute_force_links(fingerprints, distance)
    )


def test_chain_filter_keeps_all_true_matches_and_prunes_most_false_positives():
    chains = Ring(3).chains()
    match_xors = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    passing = [
        filter_by_chain_budgets(
            match_xors, np.full(len(match_xors), start_segment), chains
        )
        for start_segment in range(4)
    ]
    assert len(np.unique(np.concatenate(passing))) == len(match_xors)
    equal_in_first_segment = (
        np.random.default_rng(1).integers(0, 2**48, 100_000, np.uint64) << 16
    )
    assert (
        len(
            filter_by_chain_budgets(
                equal_in_first_segment, np.zeros(100_000, int), chains
            )
        )
        < 5
    )


def test_connected_components_handles_long_paths_and_star_graph(spark):
    nodes = random.Random(4).sample(range(-500, 500), 400)
    links = [
        *zip(nodes[:99], nodes[1:100]),
        *zip(nodes[100:149], nodes[101:150]),
        (nodes[0], nodes[0]),
    ]
    links += [(nodes[150], leaf) for leaf in nodes[151:]] * 2
    components_df = connected_components(
        create_df(spark, node=[a for a, _ in links], other=[b for _, b in links])
    )
    assert to_sorted_rows(components_df) == sorted(
        (node, root)
        for node, root in reference_components(nodes, links).items()
        if node != root
    )
