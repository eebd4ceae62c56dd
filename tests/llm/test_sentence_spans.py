"""Test sentence span deduplication against a sequential, single-pass reference implementation."""

import re

import pytest

from tests.llm.corpora import edge_case_rows, create_docs_df, generate_text
from tests.tables import to_sorted_rows
from tillroll.llm.sentence_spans import (
    SpanRule,
    drop_repeated_passages,
    remove_repeated_spans,
    find_repeated_ranges,
    sentences,
)

PASSAGE = "Ours is a very small shop by the sea. We sell mugs and kettles. Come in and look around! Do. "


def reference_span_dedup(rows: list[tuple], rule: SpanRule) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        bounds, words = sentences(text)
        duplicate_indices = set()
        for start, stop in rule.runs([len(sentence) for sentence in words]):
            span = tuple(map(tuple, words[start:stop]))
            duplicate_indices.update(range(start, stop) if span in seen else ())
            seen.add(span)
        retained_sentences = [
            text[bounds[i] : bounds[i + 1]]
            for i in range(len(words))
            if i not in duplicate_indices
        ]
        results.append((doc_id, text[: bounds[0]] + "".join(retained_sentences)))
    return results


@pytest.mark.parametrize(
    "parts",
    [
        ["One 3.5 a.b two. ", "Three?!\n\n", "four\n", '"Five." ', "six"],
        ["一つ。", "「二つ！」", "三つ"],
        ["Wait… ", "(Yes.)\t"],
        [],
    ],
)
def test_sentences_split_on_terminal_punctuation_and_newlines(parts):
    text = " \n" + "".join(parts)
    bounds, _ = sentences(text)
    assert [text[start:end] for start, end in zip(bounds, bounds[1:])] == parts


def test_spans_default_to_three_sentences_and_adapt_to_sentence_length():
    assert SpanRule().runs([7, 7, 7, 7]) == [(0, 3), (1, 4)]
    assert SpanRule().runs([1, 1, 1, 1]) == []
    assert SpanRule().runs([1, 1, 13, 1, 1, 1]) == [(0, 4), (1, 5), (2, 6)]
    assert SpanRule().runs([60]) == [(0, 1)]


def test_keeps_first_occurrence_and_preserves_non_duplicate_text(spark):
    rows = [
        (2, f"  Hello.\n{PASSAGE.replace(' ', '  ')}Bye now."),
        (1, f"Welcome. {PASSAGE}Again: ho.\n{PASSAGE}"),
        (3, f"\n{PASSAGE}"),
        (4, "Yes. No. Yes. No. Yes. No."),
        (5, PASSAGE.upper()),
    ]
    docs_df = create_docs_df(spark, rows)
    expected = [
        (1, f"Welcome. {PASSAGE}Again: ho.\n"),
        (2, "  Hello.\nBye now."),
        *rows[3:],
    ]
    result_df = drop_repeated_passages(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert to_sorted_rows(result_df.select("doc_id", "text", "n_chars")) == [
        (*row, len(row[1])) for row in expected
    ]


def test_consecutive_duplicates_within_document_merge_into_one_range(spark):
    prefix = f"{PASSAGE * 500}{generate_text(1, 30)} "
    passage_len = len(PASSAGE)
    ranges_df = find_repeated_ranges(
        create_docs_df(spark, [(1, prefix + PASSAGE)])
    ).select("start", "end")
    assert to_sorted_rows(ranges_df) == [
        (passage_len, 500 * passage_len),
        (len(prefix), len(prefix) + passage_len),
    ]


def generate_unpunctuated_text(seed: int, n_words: int) -> str:
    return " ".join(re.findall(r"\w+", generate_text(seed, n_words)))


def test_unpunctuated_text_splits_losslessly_into_short_sentences():
    text = f" Hello there. {generate_unpunctuated_text(1, 200)}\u2003{'la ' * 70}end. {generate_unpunctuated_text(2, 50)}"
    bounds, words = sentences(text)
    assert [text[start:end].split() for start, end in zip(bounds, bounds[1:])] == words
    assert sum(words, []) == text.split()
    assert max(map(len, words[:-1])) <= 12 and len(words[-1]) == 50


def test_detects_duplicate_over_fifty_words_at_any_offset_in_unpunctuated_text(spark):
    passages = [generate_unpunctuated_text(seed, 51) for seed in range(900, 940)]
    rows = [
        (
            n,
            f"{generate_unpunctuated_text(n, 5 + n % 37)} {passages[n % 40]} {generate_unpunctuated_text(500 + n, 5 + n % 23)}",
        )
        for n in range(120)
    ]
    result = to_sorted_rows(
        remove_repeated_spans(create_docs_df(spark, rows)).select("doc_id", "text")
    )
    assert result[:40] == rows[:40]
    for (n, text), (_, original) in zip(result[40:], rows[40:], strict=True):
        assert len(original.split()) - len(text.split()) >= 25
        assert text.startswith(
            generate_unpunctuated_text(n, 5 + n % 37)
        ) and text.endswith(generate_unpunctuated_text(500 + n, 5 + n % 23))


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(sentences=2, min_words=1, long_words=1000)]
)
def test_matches_reference_when_passage_repeats_in_every_third_document(
    spark, large_tables, rule
):
    passages = [generate_text(seed, 70) for seed in range(500, 504)]
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {passages[0] if n % 3 == 0 else passages[n % 4] * (n % 7 == 0)} {n}",
        )
        for n in range(150)
    ]
    result_df = remove_repeated_spans(create_docs_df(spark, rows[::-1]), rule)
    expected = reference_span_dedup(rows, rule)
    assert to_sorted_rows(result_df.select("doc_id", "text")) == expected
    assert sum(passages[0] in text for _, text in expected) == 1


def test_preserves_edge_case_rows_and_orders_null_id_first(spark, empty):
    repeated_text = PASSAGE * 20_000
    rows = [*edge_case_rows(), (None, PASSAGE, None), (-9, repeated_text, "en")]
    expected = [(doc_id, text, 0, "extra") for doc_id, text, _ in rows[:-1]] + [
        (-9, "", len(repeated_text), "extra")
    ]
    result_df = remove_repeated_spans(create_docs_df(spark, rows))
    assert to_sorted_rows(
        result_df.select("doc_id", "text", "removed_chars", "cuts")
    ) == to_sorted_rows(expected)
    assert remove_repeated_spans(empty).collect() == []
