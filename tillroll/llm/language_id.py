"""Language identification by string kernels (Ionescu, Popescu and Cahill 2014) and kernel ridge regression.

The blended-spectrum presence kernel of two texts is the number of distinct character n-grams of length 1 to 4 they
share, divided by the geometric mean of their n-gram counts. It equals the dot product of two L2-normalised presence
vectors, with n-grams hashed into `NUM_FEATURES` buckets to bound the model size. A Nyström
approximation expresses each language's one-versus-rest regression in terms of kernels with a few landmark texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import (
    batch_udf,
    limit_arrow_batch_size,
    document_key,
    prepare_for_python_udf,
)
from tillroll.operators.joins import join_materialized_lookup
from tillroll.sizing import cores, size_in_bytes
from tillroll.storage.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
NUM_LANDMARKS = 256
SAMPLE_PER_LANGUAGE = 2000
RIDGE_PENALTY = 0.01
# The model is shipped to every task and takes one megabyte per language.
MAX_LANGUAGES = 512

# Each fitting task returns one matrix of shape landmarks × (landmarks + languages).
_MAX_FIT_TASKS = 16
# Large enough to broadcast the keys of a default-sized sample with `MAX_LANGUAGES` languages.
_BROADCAST_KEY_BYTES = 32 * 2**20
_TEXTS_AT_ONCE, _FEATURES_AT_ONCE = 64, 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. `weights` has one row per feature and a one-megabyte column per language.

    A text's outputs are its landmark kernels times the regression coefficients. The kernels are themselves a
    product with the landmark matrix, so that matrix times the coefficients is precomputed during fitting.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred` and `score` for each text."""
        texts = texts.fill_null("").to_pylist()
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        outputs = multiply_presence_vectors(
            texts, self.weights.__getitem__, len(self.languages)
        )
        label_indices = np.where(
            has_letter, outputs.argmax(axis=1), len(self.languages)
        )
        scores = outputs.max(axis=1).clip(0, 1).round(4) * has_letter
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_model(
    labelled_df: DataFrame,
    landmarks: int = NUM_LANDMARKS,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    ridge_penalty: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a model on the full `text` and `lang` of up to `sample_per_language` distinct texts per language.

    Rows with no language or no letters are ignored. The sample and landmarks are selected by hash and stratified
    by language, so they do not depend on partitioning. Each task computes partial sums of the normal equations.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    sample_df = materialize(_sample_per_language(labelled_df, sample_per_language))
    languages = [
        row.lang
        for row in sample_df.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} different values; map them to language codes first"
        )
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((NUM_FEATURES, 1), np.float32))

    landmarks_df = sample_df.filter(
        F.col("draw") <= max(1, landmarks // len(languages))
    )
    landmark_rows = landmarks_df.select(
        "lang", "draw", batch_udf(_pack_presence_bits, "binary")("text").alias("bits")
    ).collect()
    basis = _LandmarkMatrix([row.bits for row in sorted(landmark_rows)])
    num_tasks = min(cores(labelled_df.sparkSession), _MAX_FIT_TASKS)
    partial_sums = (
        sample_df.repartition(num_tasks)
        .mapInArrow(
            partial(_accumulate_normal_equations, basis, languages), "sums binary"
        )
        .collect()
    )
    gram, targets = np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(basis.count, -1),
        [basis.count],
    )
    coefficients = np.linalg.lstsq(
        gram + ridge_penalty * basis.kernel(), targets, rcond=1e-12
    )[0]
    return LanguageModel(
        languages,
        np.vstack(
            [block @ coefficients.astype(np.float32) for block in basis.blocks()]
        ),
    )


def predict_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score`, the highest regression output clipped to [0, 1].

    Predictions use the full text and no other column. If the text is null or has no letters, or the model had no
    training data, the language is `und` with score 0. Ties are broken alphabetically by language. All rows are
    preserved, including duplicates, and empty input produces empty output.
    """
    prediction = batch_udf(model.predict, "lang_pred string, score double")("text")
    return prepare_for_python_udf(docs_df).withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def extract_presence_features(text: str) -> np.ndarray:
    """Return a boolean mask of the hashed n-grams in the text, lowercased and padded with a space at each end."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    present = np.zeros(NUM_FEATURES, bool)
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        present[(hashes >> (64 - FEATURE_BITS)).view(np.int64)] = True
    return present


def multiply_presence_vectors(
    texts: list[str], get_rows: Callable[[np.ndarray], np.ndarray], num_columns: int
) -> np.ndarray:
    """Multiply the texts' normalised presence vectors by a matrix whose rows `get_rows` returns by feature index.

    Each batch of texts is multiplied as a dense matrix restricted to the features present in that batch.
    """
    products = np.zeros((len(texts), num_columns))
    for batch_start in range(0, len(texts), _TEXTS_AT_ONCE):
        features = [
            np.flatnonzero(extract_presence_features(text))
            for text in texts[batch_start : batch_start + _TEXTS_AT_ONCE]
        ]
        active_features = np.flatnonzero(np.bincount(np.concatenate(features)))
        feature_to_column = np.empty(NUM_FEATURES, np.intp)
        feature_to_column[active_features] = np.arange(len(active_features))
        vectors = np.zeros((len(features), len(active_features)), np.float32)
        for vector, text_features in zip(vectors, features):
            vector[feature_to_column[text_features]] = len(text_features) ** -0.5
        for chunk_start in range(0, len(active_features), _FEATURES_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _FEATURES_AT_ONCE)
            products[batch_start : batch_start + len(features)] += vectors[
                :, chunk
            ] @ get_rows(active_features[chunk])
    return products


class _LandmarkMatrix:
    """A bit-packed matrix whose columns are the landmarks' normalised presence vectors."""

    def __init__(self, presence_bitmaps: list[bytes]):
        self.count = len(presence_bitmaps)
        packed = np.array([np.frombuffer(bits, np.uint8) for bits in presence_bitmaps])
        self.scale = (np.bitwise_count(packed).sum(axis=1) ** -0.5).astype(np.float32)
        unpacked_chunks = (
            np.unpackbits(packed[start : start + 8], axis=1)
            for start in range(0, self.count, 8)
        )
        self.bits = np.ascontiguousarray(
            np.vstack([np.packbits(chunk, axis=0) for chunk in unpacked_chunks]).T
        )

    def rows(self, features: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self.bits[features], axis=1, count=self.count) * self.scale

    def blocks(self) -> Iterator[np.ndarray]:
        return (
            self.rows(slice(start, start + _FEATURES_AT_ONCE))
            for start in range(0, NUM_FEATURES, _FEATURES_AT_ONCE)
        )

    def kernel(self) -> np.ndarray:
        return sum((block.T @ block).astype(np.float64) for block in self.blocks())


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language, ranked by `draw`. Only sampled texts are shuffled."""
    valid_df = labelled_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    keyed_df = valid_df.select(
        document_key().alias("key"), F.col("lang").cast("string"), "text"
    )
    hashes_df = materialize(
        keyed_df.groupBy("lang", "key.text_hash").agg(
            F.min("key.doc_id").alias("doc_id")
        )
    )
    counts_df = materialize(
        hashes_df.groupBy("lang").agg(F.count("*").alias("row_count"))
    )
    # Hashes are uniform, so they approximate rank. Prefilter on that, as each language is ranked in a single task.
    estimated_rank = (F.col("text_hash") / 2.0**64 + 0.5) * F.col("row_count")
    hashes_df = join_materialized_lookup(
        hashes_df, counts_df, ["lang"], "inner", counts_df
    ).filter(estimated_rank <= 2 * sample_size + 64)
    sample_rank = F.row_number().over(Window.partitionBy("lang").orderBy("text_hash"))
    sampled_keys_df = hashes_df.select(
        "lang", F.struct("doc_id", "text_hash").alias("key"), sample_rank.alias("draw")
    )
    sampled_keys_df = materialize(sampled_keys_df.filter(F.col("draw") <= sample_size))
    if size_in_bytes(sampled_keys_df) <= _BROADCAST_KEY_BYTES:
        sampled_keys_df = F.broadcast(sampled_keys_df)
    return (
        keyed_df.join(sampled_keys_df, ["lang", "key"])
        .drop("key")
        .dropDuplicates(["lang", "draw"])
    )


def _pack_presence_bits(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            np.packbits(extract_presence_features(text)).tobytes()
            for text in texts.to_pylist()
        ],
        pa.binary(),
    )


def _accumulate_normal_equations(
    basis: _LandmarkMatrix, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sum of [KᵀK | KᵀY], for landmark kernels K and one-hot targets Y."""
    sums = np.zeros((basis.count, basis.count + len(languages)))
    for batch in batches:
        kernels = multiply_presence_vectors(
            batch["text"].to_pylist(), basis.rows, basis.count
        )
        targets = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
            languages, object
        )
        sums += kernels.T @ np.hstack([kernels, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})
