"""Test that packing places every token exactly once and matches first-fit decreasing bin packing."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tests.llm.corpora import edge_case_rows, create_docs_df
from tests.tables import to_sorted_rows
from tillroll.llm import queries
from tillroll.llm.packing import assemble_sequences, first_fit, pack_documents


def group_by_sequence(pieces: list[Row], capacity: int) -> dict[int, list[Row]]:
    """Group pieces by sequence in offset order, asserting that they are contiguous from 0 and within `capacity`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and end <= capacity
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tree_based_first_fit_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_idx = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        expected.append((bin_idx, bin_loads[bin_idx]))
        bin_loads[bin_idx] += size
    assert first_fit(sizes, 20) == expected


def test_packs_longest_first_and_breaks_ties_by_doc_id(spark, tokenizer):
    docs = create_docs_df(
        spark,
        [
            (doc_id, "a " * (size - 1))
            for doc_id, size in enumerate([2, 5, 4, 7, 1, 3, 8, 4])
        ],
    )
    pieces = pack_documents(docs, tokenizer, end_id=1, capacity=10)
    sequences = (
        assemble_sequences(pieces, pad_id=9, capacity=10)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.doc_ids for row in sequences] == [[6, 0], [3, 5], [1, 2, 4], [7]]
    assert np.frombuffer(sequences[-1].ids, "<u4").tolist() == [
        320,
        320,
        320,
        1,
        *[9] * 6,
    ]


def test_packs_each_token_of_edge_case_rows_once_regardless_of_partitioning(
    awkward, tokenizer, library_ids
):
    options = {"end_id": 1, "capacity": 128, "group_pieces": 200}
    pieces = pack_documents(awkward, tokenizer, **options).collect()
    group_by_sequence(pieces, 128)
    expected = []
    for doc_id, text, _ in edge_case_rows():
        ids = np.array([*library_ids(text), 1], "<u4")
        chunks = {
            start: ids[start : start + 128].tobytes()
            for start in range(0, len(ids), 128)
        }
        expected += [
            (doc_id, start, len(chunk) // 4, zlib.crc32(chunk), len(ids), chunk)
            for start, chunk in chunks.items()
        ]
    assert to_sorted_rows(
        (*piece[:5], piece.ids) for piece in pieces
    ) == to_sorted_rows(expected)
    pieces_without_ids = pack_documents(
        awkward.repartition(5), tokenizer, keep_ids=False, **options
    )
    assert to_sorted_rows(pieces_without_ids) == to_sorted_rows(
        piece[:-1] for piece in pieces
    )


def test_packs_many_duplicate_rows_in_batches(spark, tokenizer):
    pieces = pack_documents(
        create_docs_df(spark, [(1, "a")] * 400),
        tokenizer,
        end_id=1,
        capacity=8,
        group_pieces=10,
    )
    assert len(group_by_sequence(pieces.collect(), 8)) == 100


def test_empty_table_produces_no_pieces(empty, tokenizer):
    assert pack_documents(empty, tokenizer, end_id=1).collect() == []


def test_job_padding_is_under_one_percent(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        group_by_sequence(pieces, 2048)
    )
