"""Test the string kernel against its definition, the regression against a dense solution, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.llm.corpora import SYLLABLES, edge_case_rows, create_docs_df, generate_text
from tests.tables import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.language_id import (
    RIDGE_PENALTY,
    fit_language_model,
    predict_languages,
    extract_presence_features,
)

TRAINING_ROWS = [
    (n, generate_text(n, 40, lang), lang)
    for n, lang in enumerate(sorted(SYLLABLES) * 8)
]


def kernel(left: list[str], right: list[str]) -> np.ndarray:
    a, b = (
        np.array(
            [
                extract_presence_features(text)
                / extract_presence_features(text).sum() ** 0.5
                for text in texts
            ]
        )
        for texts in (left, right)
    )
    return a @ b.T


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, "123", "xx"), (91, None, "xx"), (92, "words", None)]
    return fit_language_model(
        create_docs_df(
            spark,
            [*TRAINING_ROWS, *invalid_rows, *[(None, *TRAINING_ROWS[0][1:])] * 30],
        )
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    padded = (" banana ", " ananas ")
    a, b = (
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in padded
    )
    assert kernel(["Banana"], ["ananas"]) == approx(
        len(a & b) / (len(a) * len(b)) ** 0.5
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, model
):
    train_texts = [text for _, text, _ in TRAINING_ROWS]
    test_texts = [generate_text(n, 6, lang) for n, lang in enumerate(SYLLABLES, 50)]
    targets = np.array(
        [[lang == name for name in model.languages] for *_, lang in TRAINING_ROWS],
        float,
    )
    scores = kernel(test_texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts) + RIDGE_PENALTY * np.eye(len(train_texts)),
        targets,
    )
    predictions = predict_languages(
        create_docs_df(spark, enumerate(test_texts)), model
    ).select("doc_id", "lang_pred", "score")
    assert_same_rows(
        predictions,
        zip(range(3), SYLLABLES, scores.max(axis=1).tolist()),
        tolerance=1e-3,
    )


def test_predicts_every_edge_case_row(awkward, model):
    predictions = predict_languages(awkward, model)
    rows = predictions.collect()
    assert predictions.columns == awkward.columns and len(rows) == len(edge_case_rows())
    for row in rows:
        if not any(char.isalpha() for char in row.text or ""):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert (
                row.lang_pred in (["en"] if row.text.endswith(".") else SYLLABLES)
                and 0 <= row.score <= 1
            )


def test_small_sample_with_few_landmarks_covers_all_languages_regardless_of_partitioning(
    spark,
):
    docs = create_docs_df(spark, TRAINING_ROWS)
    base_model, repartitioned_model = (
        fit_language_model(df, landmarks=6, sample_per_language=4)
        for df in (docs, docs.repartition(5))
    )
    assert base_model.languages == sorted(SYLLABLES) and np.allclose(
        base_model.weights, repartitioned_model.weights, atol=1e-5
    )


def test_model_fitted_on_empty_table_predicts_undetermined(awkward, empty, model):
    assert predict_languages(empty, model).collect() == []
    predictions = predict_languages(awkward, fit_language_model(empty))
    assert {(row.lang_pred, row.score) for row in predictions.collect()} == {("und", 0)}


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pandas()
    docs["expected_held_out"] = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs.doc_id
    ]
    docs.assign(lang=docs.lang.mask(docs.expected_held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result = queries.predicted_languages(spark, str(tmp_path)).toPandas().merge(docs)
    assert (result.held_out == result.expected_held_out).all() and "xx" not in set(
        result.lang_pred
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98
