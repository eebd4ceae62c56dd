"""Test that cached token counts match the tokenizer library and that only new content is encoded."""

from dataclasses import replace

import pyarrow.parquet as pq

from tests.llm.corpora import edge_case_rows, create_docs_df
from tests.query_plans import capture_written_dfs, get_shuffled_columns
from tests.tables import to_sorted_rows
from tillroll.llm import queries
from tillroll.llm.token_counts import CountCache, count_tokens
from tillroll.llm.tokenizer import load_tokenizer, resolve_tokenizer_path


def test_edge_case_rows_are_counted_with_one_text_shuffle_then_served_from_cache(
    spark, awkward, tokenizer, library_ids, tmp_path, large_tables, monkeypatch
):
    rows = [(doc_id, text or "") for doc_id, text, _ in edge_case_rows()]
    expected = to_sorted_rows(
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in rows
    )
    written_dfs = capture_written_dfs(monkeypatch)
    assert to_sorted_rows(count_tokens(awkward, tokenizer, str(tmp_path))) == expected
    assert (
        sum(
            "text" in columns
            for df in written_dfs
            for columns in get_shuffled_columns(df)
        )
        == 1
    )

    cache = CountCache(spark, str(tmp_path), tokenizer.version)
    cache.append(cache.read())
    assert (
        to_sorted_rows(
            count_tokens(awkward, replace(tokenizer, encode=None), str(tmp_path))
        )
        == expected
    )


def test_cache_appends_only_distinct_new_content_per_tokenizer(
    spark, tokenizer, tmp_path
):
    def get_counts_and_cache_size(encoder, *texts: str) -> tuple[list[int], int]:
        counts = to_sorted_rows(
            count_tokens(
                create_docs_df(spark, enumerate(texts)), encoder, str(tmp_path)
            )
        )
        return [n_tokens for *_, n_tokens in counts], len(pq.read_table(tmp_path))

    assert get_counts_and_cache_size(tokenizer, "a b", "a b", " a \n\tb ") == (
        [2, 2, 2],
        1,
    )
    assert get_counts_and_cache_size(tokenizer, "a b", "a b c") == ([2, 3], 2)
    assert get_counts_and_cache_size(
        load_tokenizer(resolve_tokenizer_path("piece_bpe_32k.model")), "a b", "a\nb"
    ) == ([2, 3], 4)


def test_empty_input_does_not_write_to_cache(empty, tokenizer, tmp_path):
    assert count_tokens(empty, tokenizer, str(tmp_path)).collect() == []
    assert not any(tmp_path.iterdir())


def test_job_flags_documents_exceeding_sequence_length(spark, tmp_path):
    create_docs_df(spark, [(1, "a " * 2048), (2, "a " * 2049)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_sorted_rows(queries.cached_token_counts(spark, str(tmp_path))) == [
        (1, 4096, 2048, False),
        (2, 4098, 2049, True),
    ]
