"""Exact and near-duplicate text detection, so that corpus statistics can count each duplicate group once."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import batch_udf, text_or_empty
from tillroll.operators.narrowing import apply_bloom_filter
from tillroll.storage.scratch import materialize

WINDOW_WORDS = 5
# Size of a text's bottom-k sketch: its smallest shingle hashes, which near-duplicates are likely to share.
SKETCH_SIZE = 16

_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(
    1, WINDOW_WORDS + 1, dtype=np.uint64
)


def hash_word_windows(words: list[bytes]) -> np.ndarray:
    """Hash each shingle (sliding window) of `WINDOW_WORDS` consecutive words."""
    if len(words) < WINDOW_WORDS:
        return np.empty(0, np.uint64)
    return np.convolve(
        np.fromiter(map(zlib.crc32, words), np.uint64), _HASH_MULTIPLIERS, "valid"
    )


def find_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Return each `text` that is a duplicate within its `language`, with its number of redundant rows in `surplus`.

    Each shingle is owned by the longest text whose sketch contains it. A text that owns less than half of its sketch
    is a near-duplicate, so all of its rows are redundant. For any other text, all rows but one are redundant.
    """
    keys = ["text_hash", "language"]
    texts = texts.withColumn("text_hash", F.xxhash64(text_or_empty()))
    sketch = batch_udf(_compute_sketches, "array<bigint>")("text").alias("sketch")
    sketches = texts.select(
        *keys, F.octet_length(text_or_empty()).alias("length"), sketch
    )
    distinct_texts = sketches.groupBy(*keys, "length").agg(
        F.first("sketch").alias("sketch"), F.count("*").alias("rows")
    )
    distinct_texts = materialize(distinct_texts)

    shingles = distinct_texts.select(
        *keys, "length", F.explode("sketch").alias("window")
    )
    owner = F.max(F.struct("length", "text_hash"))["text_hash"].alias("text_hash")
    owned_counts = (
        shingles.groupBy("language", "window")
        .agg(owner)
        .groupBy(*keys)
        .agg(F.count("*").alias("owned"))
    )
    text_stats = distinct_texts.select(
        *keys, "rows", F.size("sketch").alias("windows")
    ).join(owned_counts, keys, "left")
    is_original = 2 * F.coalesce("owned", F.lit(0)) >= F.col("windows")
    duplicate_counts = text_stats.select(
        *keys, (F.col("rows") - is_original.cast("long")).alias("surplus")
    )
    duplicate_counts = materialize(duplicate_counts.filter("surplus > 0"))
    return (
        apply_bloom_filter(texts, duplicate_counts, keys)
        .dropDuplicates(keys)
        .join(duplicate_counts, keys)
        .drop("text_hash")
    )


def _compute_sketches(texts: pa.Array) -> pa.ListArray:
    hashes_per_text = (
        hash_word_windows((text or b"").split())
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return pa.array(
        [
            np.unique(hashes)[:SKETCH_SIZE].astype(np.int64)
            for hashes in hashes_per_text
        ],
        pa.list_(pa.int64()),
    )
