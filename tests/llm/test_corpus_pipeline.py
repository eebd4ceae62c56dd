"""End-to-end pipeline tests on a synthetic corpus with an injected test case for each stage."""

import re

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import edge_case_rows, create_docs_df, generate_text
from tests.tables import to_sorted_rows
from tillroll.storage.folders import get_shared_folder

PASSAGE = generate_text(400, 80)
INJECTED_DOCS = {
    100: "buy it now " * 40,
    101: generate_text(0, 200),
    102: generate_text(300, 3000) + " extra",
    103: generate_text(300, 3000),
    104: f"{generate_text(104, 100)} {PASSAGE}",
    105: f"{PASSAGE} {generate_text(105, 100)}",
    106: f"{generate_text(106, 200)} an@st.in",
}


def redact_unique_words(text: str, other_texts: list[str]) -> str:
    """Truncate each word absent from `other_texts` to its stem, or redact it if the stem is also absent."""
    vocabulary = set(re.findall(r"[^\W\d_]+", " ".join(other_texts).lower()))
    stems = {word[:3] for word in vocabulary}

    def mask_word(word: str) -> str:
        return f"{word[:3]}*" if len(word) > 3 and word[:3] in stems else "[TERM]"

    return re.sub(
        "[A-Za-z]+",
        lambda match: (
            match[0] if match[0].lower() in vocabulary else mask_word(match[0].lower())
        ),
        text,
    )


def test_applies_every_stage_and_resumes_after_failure(
    spark, tmp_path, writes, library_ids
):
    docs = create_docs_df(
        spark,
        [
            *[(n, generate_text(n, 200)) for n in range(60)],
            *INJECTED_DOCS.items(),
            *edge_case_rows(),
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    scratch = get_shared_folder(spark).subfolder("tillroll-scratch")
    scratch_before = set(scratch.names())
    with writes.stop_at("substring_dedup"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert writes.finished == stage_names and set(scratch.names()) == scratch_before

    tables = [pq.read_table(tmp_path / "out" / name) for name in stage_names[:-1]]
    assert all(table.column_names == docs.columns for table in tables)
    filtered, doc_deduped, span_deduped, sanitised = (
        dict(to_sorted_rows(table.select(["doc_id", "text"]))) for table in tables
    )
    assert (
        set(INJECTED_DOCS) - set(filtered) == {100}
        and len(set(filtered) & set(range(60))) >= 58
    )
    assert (
        set(filtered) - set(doc_deduped) == {101, 103}
        and tables[1]["doc_id"].to_pylist().count(-7) == 1
    )
    assert span_deduped == doc_deduped | {105: generate_text(105, 100)}
    redacted = redact_unique_words(
        generate_text(106, 200),
        [text for doc_id, text in span_deduped.items() if doc_id != 106],
    )
    assert redacted != generate_text(106, 200) and sanitised == span_deduped | {
        106: f"{redacted} [EMAIL]"
    }

    packed_ids = np.concatenate([np.frombuffer(piece.ids, "<u4") for piece in pieces])
    assert sorted(packed_ids) == sorted(
        token_id
        for text in tables[-1]["text"].to_pylist()
        for token_id in [*library_ids(text), 1]
    )


def test_empty_corpus_produces_empty_output(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
