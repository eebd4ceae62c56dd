"""Quality filters: count-based rules for short and repetitive texts, and per-language n-gram perplexity bands.

Text with unusually high perplexity for its language is noise, and text with unusually low perplexity is boilerplate
or a template. A model trained on the corpus itself also learns its low-quality text, and any script that appears in
even one document. A model trained on trusted text is stricter on both.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.copies import WINDOW_WORDS, hash_word_windows
from tillroll.llm.documents import batch_udf, document_key
from tillroll.llm.kneser_ney import KneserNeyModel, language_key
from tillroll.operators.joins import join_lookup
from tillroll.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOL_CHARS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Histogram bin width, which sets the precision of the log perplexity quartiles.
_LOG_PERPLEXITY_STEP = 0.002


@dataclass(frozen=True)
class PerplexityBandRule:
    """Settings for deriving a language's accepted band from the quartiles of its documents' per-word log perplexity.

    The band runs from Q1 - `below` * IQR to Q3 + `above` * IQR, where the interquartile range (IQR) is at least
    `min_spread`. A mean over few words is noisy, so below `steady_words` words the IQR is scaled by
    sqrt(`steady_words` / word count). A language with fewer than `min_texts` distinct texts that pass the base rules
    has no band.

    Duplicates and near duplicates count once, as in the model, so duplication does not affect whether a text is kept.
    """

    below: float = 1.5
    above: float = 3.0
    min_spread: float = 0.05
    steady_words: int = 200
    min_texts: int = 20


def assess_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    rule: PerplexityBandRule = PerplexityBandRule(),
) -> DataFrame:
    """Return quality metrics and a verdict for every row.

    If no `model` is given (for example, one trained on a trusted corpus), one is fitted to all of `docs`.

    Returns `doc_id`, the `COUNT_COLUMNS` from `compute_text_counts`, `base_failed` (under 10 words, or over 20% of
    them in repeated windows), `kept` (passes the base rules and is within its band), `log_perplexity`, `band_low`
    and `band_high`.

    A null, empty or blank text has zero counts and null perplexity, and fails. Long texts are not truncated. A null
    `lang` is treated as a separate language. Bounds are inclusive, and null where they do not apply. Duplicate rows
    get the same verdict, `doc_id` may be null, empty input returns no rows and other columns are ignored.
    """
    verdicts = _compute_verdicts(docs, model, rule)
    return verdicts.select(
        "key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "log_perplexity",
        "band_low",
        "band_high",
    )


def drop_low_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    rule: PerplexityBandRule = PerplexityBandRule(),
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged and with all their columns."""
    rejected_keys = (
        _compute_verdicts(docs, model, rule)
        .filter("NOT kept")
        .select("key", "language")
        .distinct()
    )
    rows = docs.select(
        document_key().alias("key"), language_key(), F.struct("*").alias("row")
    )
    return rows.join(
        materialize(rejected_keys), ["key", "language"], "left_anti"
    ).select("row.*")


def compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Return the `COUNT_COLUMNS` values of a UTF-8 text, then its `family`, a MinHash shared by near duplicates.

    The counts are: words, code points in words, `SYMBOL_CHARS`, non-blank lines that duplicate an earlier line, and
    words within a 5-word window that occurs more than once.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, SYMBOL_CHARS)),
        len(lines) - len(set(lines)),
        *_compute_repeats_and_minhash(words),
    )


def _compute_repeats_and_minhash(words: list[bytes]) -> tuple[int, int]:
    """Return the number of words in repeated windows, and the MinHash of all windows.

    Windows with equal hashes are compared word by word to rule out collisions.
    """
    if len(words) < WINDOW_WORDS:
        return 0, 0
    hashes = hash_word_windows(words)
    sorted_hashes = np.sort(hashes)
    is_repeated = np.zeros(len(words), bool)
    if len(
        duplicate_hashes := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ):
        starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
        window_counts = Counter(
            tuple(words[start : start + WINDOW_WORDS]) for start in starts.tolist()
        )
        starts = starts[
            [
                window_counts[tuple(words[start : start + WINDOW_WORDS])] > 1
                for start in starts.tolist()
            ]
        ]
        is_repeated[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return int(is_repeated.sum()), int(sorted_hashes[0] >> 1)


def _compute_batch_counts(texts: pa.Array) -> pa.StructArray:
    counts = [
        compute_text_counts(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    field_names = [*COUNT_COLUMNS, "family"]
    return pa.StructArray.from_arrays(
        list(np.array(counts, np.int64).reshape(-1, len(field_names)).T), field_names
    )


def _compute_verdicts(
    docs: DataFrame, model: KneserNeyModel | None, rule: PerplexityBandRule
) -> DataFrame:
    counts_udf = batch_udf(
        _compute_batch_counts,
        ", ".join(f"{name} bigint" for name in (*COUNT_COLUMNS, "family")),
    )
    scored = (
        (model or KneserNeyModel.fit(docs))
        .score(docs, counts_udf("text").alias("counts"))
        .select("*", "counts.*")
    )
    n_words = F.col("n_words")
    log_perplexity = F.col("log_perplexity")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored = scored.withColumns(
        {
            "base_failed": base_failed,
            "log_perplexity": -F.try_divide("log_likelihood", n_words),
        }
    )

    with_bands = join_lookup(
        scored,
        _compute_language_quartiles(scored.filter("NOT base_failed"), rule),
        ["language"],
        "left",
    )
    spread_scale = F.sqrt(
        F.greatest(F.lit(1.0), F.try_divide(F.lit(rule.steady_words), n_words))
    )
    spread = (
        F.greatest(F.col("q3") - F.col("q1"), F.lit(rule.min_spread)) * spread_scale
    )
    low = F.col("q1") - rule.below * spread
    high = F.col("q3") + rule.above * spread
    with_bands = with_bands.withColumns({"band_low": low, "band_high": high})
    is_outlier = F.coalesce(
        (log_perplexity < F.col("band_low")) | (log_perplexity > F.col("band_high")),
        F.lit(False),
    )
    return with_bands.withColumn("kept", ~(F.col("base_failed") | is_outlier))


def _compute_language_quartiles(
    scored: DataFrame, rule: PerplexityBandRule
) -> DataFrame:
    """Return the log perplexity quartiles `q1` and `q3` per language, counting each near-duplicate group once."""
    deduplicated = scored.groupBy("language", "family").agg(
        F.floor(F.min("log_perplexity") / _LOG_PERPLEXITY_STEP).alias("step")
    )
    histogram = deduplicated.groupBy("language", "step").agg(
        F.count("*").alias("texts")
    )
    language_window = Window.partitionBy("language")
    cumulative_fraction = F.sum("texts").over(language_window.orderBy("step")) / F.sum(
        "texts"
    ).over(language_window)

    def quantile(fraction: float) -> Column:
        return (
            F.min(F.when(F.col("reached") >= fraction, F.col("step")))
            * _LOG_PERPLEXITY_STEP
        )

    return (
        histogram.withColumn("reached", cumulative_fraction)
        .groupBy("language")
        .agg(
            quantile(0.25).alias("q1"),
            quantile(0.75).alias("q3"),
            F.sum("texts").alias("texts"),
        )
        .filter(F.col("texts") >= rule.min_texts)
        .drop("texts")
    )
