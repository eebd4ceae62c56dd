"""Test that the range coder and token files round-trip losslessly."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import edge_case_rows
from tests.tables import to_sorted_rows
from tillroll.llm import queries
from tillroll.llm.range_coder import (
    MAX_ALPHABET_SIZE,
    CorruptBlock,
    decode_block,
    encode_block,
)
from tillroll.llm.token_files import read_token_files, write_token_files

RNG = np.random.default_rng(2)


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None, max_examples=40, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000), max_size=40),
    st.integers(1, 30),
)
def test_encode_decode_round_trip(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_independent_ids_compress_close_to_entropy():
    probs = 1 / np.arange(1, 3001) / (1 / np.arange(1, 3001)).sum()
    assert (
        bits_per_id(RNG.choice(3000, 300_000, p=probs))
        < -(probs * np.log2(probs)).sum() + 0.4
    )


def test_coder_learns_order_1_and_order_2_contexts():
    cycle = RNG.permutation(1000)
    assert bits_per_id(np.tile(cycle, 200)) < 1
    # Every second ID is the same, so predicting the next one requires both preceding IDs.
    assert (
        bits_per_id(np.tile(np.column_stack([cycle, np.full(1000, 1000)]).ravel(), 100))
        < 1
    )


def test_encodes_rare_max_id_in_constant_stream_and_rejects_larger_ids():
    ids = np.zeros(100_000, int)
    ids[RNG.integers(0, len(ids), 50)] = MAX_ALPHABET_SIZE - 1
    assert bits_per_id(ids) < 1
    with pytest.raises(ValueError, match="must be below"):
        encode_block(ids + 1)


def test_detects_bit_flip_and_truncation_at_every_offset():
    # The corruption in this test is synthetic.
    block = encode_block(RNG.integers(0, 500, 300))
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlock):
                decode_block(corrupted)


def test_edge_case_rows_round_trip_in_order_across_shards_and_blocks(
    spark, awkward, tokenizer, library_ids, tmp_path
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            awkward, str(tmp_path / "tokens"), tokenizer, end_id=2, block_ids=300
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    blocks = pq.read_table(tmp_path / "tokens").to_pylist()
    assert 1 < len({block["shard"] for block in blocks}) < len(blocks)
    assert all(block["n_ids"] <= 300 or len(block["doc_ids"]) == 1 for block in blocks)

    decoded_rows = sorted(
        read_token_files(spark, str(tmp_path / "tokens")).collect(),
        key=lambda row: row.start,
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in decoded_rows]
    expected = to_sorted_rows(
        (doc_id, [*library_ids(text), 2]) for doc_id, text, _ in edge_case_rows()
    )
    assert to_sorted_rows(zip([row.doc_id for row in decoded_rows], ids)) == expected
    assert [row.start for row in decoded_rows] == list(
        accumulate(map(len, ids), initial=0)
    )[:-1]
    assert [row.doc_id for row in decoded_rows] == [
        None,
        None,
        *(doc_id for doc_id, _ in expected[:-2]),
    ]


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, empty, tokenizer, tmp_path
):
    write_token_files(empty, str(tmp_path / "tokens"), tokenizer, end_id=2)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(empty, str(tmp_path / "tokens"), tokenizer, end_id=2)


def test_job_indexes_written_files_and_corrupt_file_fails_checksum(
    spark, data_root, library_ids, tmp_path
):
    expected, start = [], 0
    for doc in (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = np.array([*library_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    index_df = queries.token_file_index(
        spark, str(data_root / "sf0.001"), output_dir=str(tmp_path / "out")
    )
    assert to_sorted_rows(index_df) == expected

    blocks = pq.read_table(tmp_path / "out/tokens")
    reversed_payloads = pa.array(
        [payload[::-1] for payload in blocks["payload"].to_pylist()]
    )
    pq.write_table(
        blocks.drop_columns("payload").append_column("payload", reversed_payloads),
        tmp_path / "damaged",
    )
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()
