"""Test text counts and the Kneser-Ney model against reference implementations, and perplexity bands on low-quality text."""

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.llm.corpora import edge_case_rows, create_docs_df, generate_text
from tests.tables import assert_same_rows, to_sorted_rows
from tillroll.llm import queries
from tillroll.llm.kneser_ney import KneserNeyModel
from tillroll.llm.quality import (
    COUNT_COLUMNS,
    assess_quality,
    drop_low_quality,
    compute_text_counts,
)

WHITESPACE = " \t\n\v\f\r"
TEXT_FRAGMENTS = ["a ", "a ", "b\n", "\n", "é#", "\xa0", "\t", "\x1c", "🙂 "]


def reference_text_counts(text: str) -> tuple[int, ...]:
    words = re.findall(f"[^{WHITESPACE}]+", text)
    lines = text.split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        sum(
            count - 1
            for line, count in Counter(lines).items()
            if line.strip(WHITESPACE)
        ),
        len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
    )


def extract_ngrams(text: str | None, order: int) -> list[bytes]:
    padded = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def fit_reference_model(
    texts: list[str | None], order: int
) -> Callable[[bytes], float]:
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        base_discount = n[1] / max(1, n[1] + 2 * n[2])
        estimates = [
            k - (k + 1) * base_discount * n[k + 1] / n[k]
            for k in (1, 2, 3)
            if n[k] and n[4]
        ]
        discounts[length] = (
            [0, *estimates]
            if len(estimates) == 3 and min(estimates) > 0
            else [0, 0.5, 1, 1.5]
        )
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 255
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


@settings(deadline=None, max_examples=300, database=None)
@given(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join))
def test_text_counts_match_reference(text):
    assert compute_text_counts(text.encode())[:5] == reference_text_counts(text)
    assert compute_text_counts(text.encode() * 3)[:5] == reference_text_counts(text * 3)


def test_scores_match_reference_regardless_of_array_size_limit(spark):
    train_rows = [
        (n, generate_text(n, 25, lang), lang) for n in range(6) for lang in ("en", "ru")
    ]
    train_rows += [(7, "", None), (8, "ab", None)]
    test_rows = [
        (20, generate_text(20, 20, "de"), "en"),
        (21, None, "ru"),
        (21, None, "ru"),
        (None, "b", None),
        (22, "new", "xx"),
    ]
    reference_models = {
        lang: fit_reference_model([row[1] for row in train_rows if row[2] == lang], 4)
        for *_, lang in test_rows
    }
    assert sum(
        reference_models["en"](b"tio" + bytes([byte])) for byte in range(255)
    ) == approx(1)
    expected = [
        (
            doc_id,
            lang or "",
            sum(
                math.log(reference_models[lang](ngram))
                for ngram in extract_ngrams(text, 4)
            ),
        )
        for doc_id, text, lang in train_rows + test_rows
    ]
    model = KneserNeyModel.fit(create_docs_df(spark, train_rows))
    docs = create_docs_df(spark, train_rows + test_rows)
    for max_entries in (10**6, 300, 0):
        scored_df = model.score(docs, array_entries=max_entries)
        assert_same_rows(
            scored_df.select("key.doc_id", "language", "log_likelihood"), expected
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return clean documents in two languages (a third are duplicates of one text) and synthetic low-quality ones."""
    rng = random.Random(8)
    noise = " ".join("".join(rng.choices("qxzjkv0123456789", k=6)) for _ in range(150))
    template = " ".join(
        rng.choices(["th", "an", "er", "in", "re", "on", "st", "nd"], k=150)
    )
    clean_rows = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["en", "ru"] * 60)
    ]
    low_quality_rows = [
        (n, text, "en")
        for n, text in enumerate(
            [noise, template, generate_text(502, 200, "ru"), "buy it now " * 50], 500
        )
    ]
    duplicate_rows = [(n, generate_text(777, 200, "ru"), "ru") for n in range(200, 270)]
    return [
        *clean_rows,
        *duplicate_rows,
        *low_quality_rows,
        (600, noise, "rare"),
        *edge_case_rows(),
    ]


def test_perplexity_bands_reject_noise_and_templates_but_keep_duplicated_clean_text(
    spark, rows, large_tables
):
    docs = create_docs_df(spark, rows)
    model = KneserNeyModel.fit(docs)
    results = assess_quality(docs, model).toArrow()
    counts = [(doc_id, *reference_text_counts(text or "")) for doc_id, text, _ in rows]
    expected = to_sorted_rows(
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts
    )
    assert (
        to_sorted_rows(results.select(["doc_id", *COUNT_COLUMNS, "base_failed"]))
        == expected
    )

    results_by_id = {row["doc_id"]: row for row in results.to_pylist()}
    assert [results_by_id[n]["kept"] for n in (500, 501, 503, 600, 200, 1000)] == [
        False
    ] * 3 + [True, True, False]
    assert (
        results_by_id[501]["log_perplexity"] < results_by_id[501]["band_low"]
        and results_by_id[600]["band_high"] is None
    )
    assert sum(results_by_id[n]["kept"] for n in range(120)) >= 116

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert to_sorted_rows(filtered_df.select("doc_id")) == to_sorted_rows(
        results.filter(results["kept"]).select(["doc_id"])
    )


@pytest.mark.parametrize("copies", [1, 80])
def test_lower_perplexity_bound_rejects_template_regardless_of_duplicate_count(
    spark, copies
):
    # A synthetic template that is varied enough to pass the base rules.
    template = " ".join(
        random.Random(3).choices(
            "th an er in re on st nd at en es or te it is al".split(), k=200
        )
    )
    words = generate_text(777, 200).split()
    near_duplicates = [" ".join(words[:i] + words[i + 1 :]) for i in range(100)]
    texts = (
        [generate_text(n, 200) for n in range(60)]
        + near_duplicates
        + [template] * copies
    )
    results = (
        assess_quality(
            create_docs_df(spark, [(n, text, "en") for n, text in enumerate(texts)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.band_low is not None and not row.base_failed for row in results)
    assert all(row.kept for row in results[60:160])
    assert all(
        row.log_perplexity < row.band_low and not row.kept for row in results[160:]
    )


def test_fit_deduplicates_texts_but_keeps_those_sharing_only_one_line(spark):
    originals = [
        f"{generate_text(n, 120)}\n{generate_text(99, 12)}" for n in range(12)
    ] + ["ab", ""]
    near_duplicates = [
        originals[1].split(maxsplit=n_dropped)[-1] for n_dropped in range(1, 6)
    ]
    texts = originals + [originals[0]] * 20 + near_duplicates * 2 + ["ab", None]
    rows = [(n, text, "en") for n, text in enumerate(texts)] + [
        (2, texts[2], "en"),
        (90, texts[0], "de"),
    ]
    reference_models = {
        "en": fit_reference_model(originals, 4),
        "de": fit_reference_model(texts[:1], 4),
    }
    expected = [
        (
            n,
            sum(
                math.log(reference_models[lang](ngram))
                for ngram in extract_ngrams(text, 4)
            ),
        )
        for n, text, lang in rows
    ]
    docs = create_docs_df(spark, rows)
    assert_same_rows(
        KneserNeyModel.fit(docs).score(docs).select("key.doc_id", "log_likelihood"),
        expected,
    )


def test_model_fitted_on_trusted_text_also_rejects_mislabelled_language(spark, rows):
    trusted_model = KneserNeyModel.fit(create_docs_df(spark, rows[:40]))
    kept_by_id = dict(
        to_sorted_rows(
            assess_quality(create_docs_df(spark, rows[40:194]), trusted_model).select(
                "doc_id", "kept"
            )
        )
    )
    assert (
        not any(kept_by_id[n] for n in (500, 502, 503))
        and sum(kept_by_id[n] for n in range(40, 120)) >= 77
    )


def test_empty_table_produces_no_results(empty):
    assert assess_quality(empty).collect() == []


def test_job_keeps_high_quality_and_rejects_most_low_quality_documents(spark, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    labelled = queries.quality_verdicts(spark, data_dir).toPandas().merge(labels)
    assert labelled[(labelled.quality == 1) & ~labelled.base_failed].kept.mean() > 0.97
    assert labelled[labelled.quality == 0].kept.mean() < 0.3
