"""A per-language byte n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998).

Spark counts every n-gram, without pruning. Each group of exact and near-duplicates is counted once, so that the model
does not memorize repeated text. Byte n-grams need no vocabulary and work for any script.

The model is stored as additive weights: the log-probability of a byte is the uniform log-probability, plus the weight
of each of its contexts in the model (the log of the backoff weight), plus the weight of each of its n-grams in the
model (what that order adds to the backoff probability). Weights are keyed by a hash of language and n-gram. The most
frequent entries, up to a fixed limit, are sent to every task as sorted arrays. The rest are looked up with a join, so
scores are the same regardless of model size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    iter_row_slices,
)
from tillroll.llm.copies import find_duplicate_texts
from tillroll.llm.documents import batch_udf, document_key, prepare_for_python_udf
from tillroll.operators.joins import join_lookup
from tillroll.storage.scratch import materialize

ORDER = 4
MAX_ORDER = 7
# At 16 bytes per entry, the arrays sent to every task take at most 32 MB.
MAX_ARRAY_ENTRIES = 2**21
# Sentinel bytes that never occur in UTF-8. BEGIN pads the start of a text and END marks its end.
BEGIN, END = 0xFF, 0xFE
ALPHABET_SIZE = 255
# Discounts for counts of 1, 2 and 3 or more, used when there are too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BATCH_BYTES = 2 * 2**20
_COMBINE_THRESHOLD_ROWS = 2**20
_SCORE_TYPE = "known double, missing array<struct<hash: bigint, times: bigint>>"
# The XXH64 primes and the seed used by Spark's `xxhash64`.
_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SPARK_HASH_SEED = 42


def language_key() -> Column:
    """Return `lang` as a non-null `language` key. Documents without a language share one model."""
    return F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("language")


@dataclass(frozen=True)
class HashArrays:
    """An in-memory lookup table of weights, sorted by hash. If `complete`, it contains the entire model."""

    order: int
    hashes: np.ndarray
    weights: np.ndarray
    complete: bool

    def score(self, texts: pa.Array, languages: pa.Array) -> pa.StructArray:
        """Return each text's partial log-likelihood (`known`) and the hashes that still need a lookup (`missing`)."""
        partial_scores = np.zeros(len(texts))
        missing = [np.empty((2, 0), np.int64)]
        for language, row_indices in _group_rows_by_language(languages):
            ngrams, offsets = extract_ngrams(texts.take(row_indices), self.order)
            ngram_codes, distinct_ngrams = pd.factorize(ngrams)
            log_probabilities = np.full(len(distinct_ngrams), -math.log(ALPHABET_SIZE))
            for entries in _iter_ngram_entries(distinct_ngrams, self.order):
                entry_codes, entries = pd.factorize(entries)
                hashes = _xxhash64(language, entries)
                weights, found = self._look_up(hashes)
                log_probabilities += weights[entry_codes]
                if not (self.complete or found.all()):
                    is_missing = ~found[entry_codes][ngram_codes]
                    missing.append(
                        [
                            row_indices[offsets_to_row_indices(offsets)[is_missing]],
                            hashes[entry_codes[ngram_codes[is_missing]]],
                        ]
                    )
            partial_scores[row_indices] = np.add.reduceat(
                log_probabilities[ngram_codes], offsets[:-1]
            )
        return pa.StructArray.from_arrays(
            [partial_scores, _count_hashes_per_row(*np.hstack(missing), len(texts))],
            ["known", "missing"],
        )

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes)), np.zeros(len(hashes), bool)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        found = self.hashes[indices] == hashes
        return self.weights[indices] * found, found


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. Only `table`, which holds each `hash` with its `weight` and `occurrences`, needs to be saved."""

    table: DataFrame
    order: int = ORDER

    @classmethod
    def fit(cls, docs: DataFrame, order: int = ORDER) -> "KneserNeyModel":
        """Fit one model per `lang` on all documents, counting each duplicate group once."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 1 and {MAX_ORDER}")
        return cls(
            materialize(
                _interpolate_weights(
                    _apply_discounts(_compute_adjusted_counts(docs, order)), order
                )
            ),
            order,
        )

    def score(
        self, docs: DataFrame, *columns: Column, array_entries: int = MAX_ARRAY_ENTRIES
    ) -> DataFrame:
        """Return a materialized DataFrame of each row's `key`, `language`, `log_likelihood` (base e) and `columns`."""
        arrays, rare_entries = self._split(array_entries)
        score = batch_udf(arrays.score, _SCORE_TYPE, _BATCH_BYTES)(
            "text", language_key()
        ).alias("score")
        texts = prepare_for_python_udf(docs.select("doc_id", "text", "lang"))
        scored = materialize(
            texts.select(document_key().alias("key"), language_key(), score, *columns)
        )
        if arrays.complete:
            return scored.withColumn("log_likelihood", F.col("score.known")).drop(
                "score"
            )

        missing_hashes = scored.dropDuplicates(["key", "language"]).select(
            "key", "language", F.inline("score.missing")
        )
        rare_scores = (
            missing_hashes.join(rare_entries, "hash")
            .groupBy("key", "language")
            .agg(F.expr("sum(times * weight) AS rest"))
        )
        log_likelihood = F.col("score.known") + F.coalesce("rest", F.lit(0.0))
        result = scored.join(rare_scores, ["key", "language"], "left").withColumn(
            "log_likelihood", log_likelihood
        )
        return materialize(result.drop("score", "rest"))

    def _split(self, array_entries: int) -> tuple[HashArrays, DataFrame]:
        """Collect the top frequency buckets that fully fit into the arrays, and return the rest as a DataFrame."""
        frequency_bucket = F.floor(4 * F.log2("occurrences"))
        max_excluded_bucket = -1
        for bucket, bucket_size in sorted(
            self.table.groupBy(frequency_bucket).count().collect(), reverse=True
        ):
            array_entries -= bucket_size
            if array_entries < 0:
                max_excluded_bucket = bucket
                break
        frequent_entries = (
            self.table.where(frequency_bucket > max_excluded_bucket)
            .select("hash", "weight")
            .toArrow()
            .sort_by("hash")
        )
        hashes, weights = (column.to_numpy() for column in frequent_entries.columns)
        rare_entries = self.table.where(frequency_bucket <= max_excluded_bucket)
        return (
            HashArrays(self.order, hashes, weights, complete=max_excluded_bucket < 0),
            rare_entries,
        )


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of the n-grams ending at each byte and at each text's END marker, as big-endian integers."""
    data, offsets = flatten_bytes(texts)
    symbols = np.append(np.zeros(7, np.uint8), np.insert(data, offsets[1:], END))
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], ">i8", symbols, strides=(1,)) & np.int64(
        256**order - 1
    )
    for length in range(1, order):
        indices_to_pad = offsets[:-1][np.diff(offsets) >= length] + length - 1
        ngrams[indices_to_pad] |= (
            int.from_bytes([BEGIN] * (order - length)) << 8 * length
        )
    return ngrams, offsets


def _compute_adjusted_counts(docs: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's raw `occurrences` and adjusted `count`, which is the continuation count for lower orders."""
    texts = prepare_for_python_udf(docs.select("doc_id", "text", "lang")).select(
        language_key(), "text"
    )
    # Count all rows and subtract the duplicates, to avoid shuffling the texts that have no duplicate.
    duplicates = find_duplicate_texts(texts).select(
        "language", "text", (-F.col("surplus")).alias("times")
    )
    weighted = texts.withColumn("times", F.lit(1)).unionByName(duplicates)
    partial_counts = weighted.mapInArrow(
        partial(_count_ngrams, order), "language string, gram bigint, count bigint"
    )
    top_order_counts = materialize(
        partial_counts.groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .where("count > 0")
    )
    counts_by_order = [
        top_order_counts.select(
            "*", F.col("count").alias("occurrences"), F.lit(order).alias("length")
        )
    ]
    for length in range(order - 1, 0, -1):
        suffixes = counts_by_order[-1].groupBy(
            "language", (F.col("gram") % 256**length).alias("gram")
        )
        counts = suffixes.agg(
            F.count("*").alias("count"), F.sum("occurrences").alias("occurrences")
        )
        counts_by_order.append(counts.withColumn("length", F.lit(length)))
    return materialize(reduce(DataFrame.unionByName, counts_by_order))


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`own`) and its context's backoff weight (`handed_down`)."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    base_discount = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = [
        k
        - (k + 1)
        * base_discount
        * F.try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    ]
    has_valid_estimates = (F.least(*count_of_counts.values()) > 0) & (
        F.least(*estimates) > 0
    )
    discount_array = F.when(has_valid_estimates, F.array(*estimates)).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )
    discounts = counts.groupBy("language", "length").agg(
        discount_array.alias("discounts")
    )

    discount = F.col("discounts")[F.least("count", F.lit(3)) - 1]
    # Window partitions stay small: a context has at most one n-gram per byte value.
    context_window = Window.partitionBy("language", "length", F.shiftright("gram", 8))
    context_total = F.sum("count").over(context_window)
    return materialize(
        join_lookup(counts, discounts, ["language", "length"], "inner").select(
            "language",
            "length",
            "gram",
            "occurrences",
            ((F.col("count") - discount) / context_total).alias("own"),
            (F.sum(discount).over(context_window) / context_total).alias("handed_down"),
            F.when(
                F.col("gram") == F.min("gram").over(context_window),
                F.sum("occurrences").over(context_window),
            ).alias("uses"),
        )
    )


def _interpolate_weights(discounted: DataFrame, order: int) -> DataFrame:
    """Interpolate from the uniform distribution up to `order`, and return a hashed entry per n-gram and context."""

    def build_entries(
        df: DataFrame, tag: Column, value: Column, weight: Column, occurrences_col: str
    ) -> DataFrame:
        entry_hash = F.xxhash64("language", F.shiftleft(tag.cast("long"), 56) + value)
        return df.select(
            entry_hash.alias("hash"),
            F.log(weight).alias("weight"),
            F.col(occurrences_col).alias("occurrences"),
        )

    length = F.col("length")
    backoff_weight = F.col("handed_down")
    entry_dfs = [
        build_entries(
            discounted.where("uses > 0"),
            length + 8,
            F.shiftright("gram", 8),
            backoff_weight,
            "uses",
        )
    ]
    current_ngrams = discounted.where(length == 1).withColumn(
        "lower", F.lit(1 / ALPHABET_SIZE)
    )
    backoff_probability = backoff_weight * F.col("lower")
    for current_order in range(1, order + 1):
        entry_dfs.append(
            build_entries(
                current_ngrams,
                length,
                F.col("gram"),
                1 + F.col("own") / backoff_probability,
                "occurrences",
            )
        )
        suffixes = current_ngrams.select(
            "language",
            F.col("gram").alias("suffix"),
            (F.col("own") + backoff_probability).alias("lower"),
        )
        next_ngrams = discounted.where(length == current_order + 1).withColumn(
            "suffix", F.col("gram") % 256**current_order
        )
        current_ngrams = next_ngrams.join(suffixes, ["language", "suffix"])
    return reduce(DataFrame.unionByName, entry_dfs)


def _iter_ngram_entries(ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the tagged n-grams and contexts of each length, matching the values that `_interpolate_weights` hashes."""
    for length in range(1, order + 1):
        suffixes = ngrams & (256**length - 1)
        yield length << 56 | suffixes
        yield (length + 8) << 56 | suffixes >> 8


def _xxhash64(language: str, entries: np.ndarray) -> np.ndarray:
    """Reproduce Spark's `xxhash64(language, entry)`: XXH64 of the entry's eight bytes, seeded with the language hash."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    seed = np.array(
        [xxhash.xxh64_intdigest(language.encode(), _SPARK_HASH_SEED)], np.uint64
    )
    state = entries.view(np.uint64) * prime2
    state = (seed + prime5 + 8) ^ ((state << 31 | state >> 33) * prime1)
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return (state ^ state >> 32).view(np.int64)


def _group_rows_by_language(languages: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    encoded = languages.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return (
        (language, np.flatnonzero(codes == code))
        for code, language in enumerate(encoded.dictionary.to_pylist())
    )


def _count_hashes_per_row(
    row_indices: np.ndarray, hashes: np.ndarray, row_count: int
) -> pa.ListArray:
    """Return each row's distinct hashes with their occurrence counts."""
    counts = pa.table({"row": row_indices, "hash": hashes}).group_by(
        ["row", "hash"], use_threads=False
    )
    counts = counts.aggregate([([], "count_all")]).sort_by("row")
    hash_counts = pa.StructArray.from_arrays(
        [counts["hash"].to_numpy(), counts["count_all"].to_numpy()], ["hash", "times"]
    )
    return to_list_array(
        hash_counts,
        lengths_to_offsets(np.bincount(counts["row"].to_numpy(), minlength=row_count)),
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams, weighting each text by `times`, with a bounded-memory combine before the shuffle."""
    buffer = []
    for batch in batches:
        for row_slice in iter_row_slices(flatten_bytes(batch["text"])[1], _BATCH_BYTES):
            texts = batch["text"][row_slice]
            row_weights = batch["times"][row_slice].to_numpy()
            for language, row_indices in _group_rows_by_language(
                batch["language"][row_slice]
            ):
                for weight in np.unique(row_weights[row_indices]):
                    ngrams = np.sort(
                        extract_ngrams(
                            texts.take(row_indices[row_weights[row_indices] == weight]),
                            order,
                        )[0]
                    )
                    run_bounds = run_offsets(ngrams)
                    languages = pa.repeat(language, len(run_bounds) - 1)
                    counts = weight * np.diff(run_bounds)
                    buffer.append(
                        pa.record_batch(
                            {
                                "language": languages,
                                "gram": ngrams[run_bounds[:-1]],
                                "count": counts,
                            }
                        )
                    )
            if sum(map(len, buffer)) > _COMBINE_THRESHOLD_ROWS:
                buffer = _combine_counts(buffer)
                if sum(map(len, buffer)) > _COMBINE_THRESHOLD_ROWS // 2:
                    yield from buffer
                    buffer = []
    yield from _combine_counts(buffer) if buffer else ()


def _combine_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = (
        pa.Table.from_batches(counts)
        .group_by(["language", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"}).to_batches()
