"""Test forced-boundary BPE against the reference tokenizer libraries."""

import hashlib
import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, edge_case_rows
from tests.query_plans import get_physical_plan
from tests.tables import to_sorted_rows
from tillroll.llm import bpe, queries
from tillroll.llm.arrays import flatten_bytes
from tillroll.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillroll.llm.tokenizer import load_tokenizer, resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2028\x85'.,<|>1é\u0301ΣİЖ日🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "a",
    "<|endoftext|>",
    "</w>",
    "ing",
]
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)


@cache
def codec_and_library(name: str) -> tuple[bpe.BytePairCodec, Tokenizer]:
    return bpe.BytePairCodec(resolve_tokenizer_path(name)), Tokenizer.from_file(
        str(resolve_tokenizer_path(name))
    )


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_same_ids(name: str, texts: list[str | None]) -> None:
    codec, reference = codec_and_library(name)
    for text, ids in zip(
        texts, codec.encode(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert ids == packed(
            reference.encode(text or "", add_special_tokens=False).ids
        ), repr(text)


@parametrize_tokenizers
@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=12
    )
)
def test_encode_matches_reference_for_arbitrary_text(name, texts):
    assert_same_ids(name, texts)


@parametrize_tokenizers
def test_splitting_and_normalisation_match_reference_up_to_ideographic_space(name):
    assert_same_ids(name, [f"a{c} {c}B  {c}, x{c}" for c in map(chr, range(0x3001))])


@parametrize_tokenizers
def test_merges_match_reference_across_fragment_lengths(name):
    rng = random.Random(3)
    lengths = [*range(1, 70), 20_000]
    assert_same_ids(
        name,
        [
            "".join(rng.choices(letters, k=length))
            for length in lengths
            for letters in ("ae", "rest")
        ],
    )


def test_text_is_split_exactly_at_byte_pairs_absent_from_all_tokens():
    codec, _ = codec_and_library(BYTE_TOKENIZER)
    text = "jqxzword\x01ab日本".encode()
    tokens = codec.spellings.to_pylist()
    expected = [
        i
        for i in range(1, len(text))
        if not any(text[i - 1 : i + 1] in token for token in tokens)
    ]
    assert (
        expected
        and codec.merges.fragment_offsets(*flatten_bytes(pa.array([text])))[
            1:-1
        ].tolist()
        == expected
    )


def test_decode_matches_reference_for_arbitrary_ids():
    codec, reference = codec_and_library(BYTE_TOKENIZER)
    rng = random.Random(5)
    candidate_ids = [*range(256), *range(256, 50_256, 199), 50_256, 50_257, 2**31]
    id_lists = [rng.choices(candidate_ids, k=length) for length in range(200)]
    decoded = codec.decode(pa.array([*map(packed, id_lists), None])).to_pylist()
    assert decoded == [
        reference.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + [""]


def test_round_trip_preserves_edge_case_rows_and_extra_columns(awkward, empty):
    codec, reference = codec_and_library(BYTE_TOKENIZER)
    result = bpe.decode(bpe.encode(awkward, codec), codec)
    assert (
        result.columns == awkward.columns
        and get_physical_plan(result).count("encode(") == 1
    )
    assert to_sorted_rows(
        result.select("doc_id", "ids", "decoded", "key")
    ) == to_sorted_rows(
        (doc_id, packed(reference.encode(text or "").ids), text or "", "extra")
        for doc_id, text, _ in edge_case_rows()
    )
    assert bpe.decode(bpe.encode(empty, codec), codec).collect() == []


def test_job_digests_match_reference(spark, data_root):
    _, reference = codec_and_library(BYTE_TOKENIZER)
    expected = []
    for doc in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"]).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert to_sorted_rows(
        queries.bpe_round_trip(spark, str(data_root / "sf0.001"))
    ) == sorted(expected)


def test_unsupported_tokenizers_fall_back_to_their_library(tmp_path):
    spec = json.loads(
        resolve_tokenizer_path(BYTE_TOKENIZER).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (unsupported_path := tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(bpe.UnsupportedTokenizer):
        bpe.BytePairCodec(unsupported_path)

    sentencepiece_path = resolve_tokenizer_path("piece_bpe_32k.model")
    reference = Tokenizer.from_file(str(unsupported_path))
    encoders = {
        unsupported_path: lambda text: reference.encode(text).ids,
        sentencepiece_path: sentencepiece.SentencePieceProcessor(
            str(sentencepiece_path)
        ).encode,
    }
    for path, encode in encoders.items():
        expected = [packed(encode(text or "")) for text in EDGE_CASE_TEXTS]
        assert (
            load_tokenizer(path).encode(pa.array(EDGE_CASE_TEXTS)).to_pylist()
            == expected
        )
