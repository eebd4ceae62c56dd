"""Cached token counting, to avoid re-encoding the same content with the same tokenizer.

The cache is an append-only Parquet table of `digest` and `n_tokens`, partitioned by `tokenizer` (its version
digest). Concurrent runs may write duplicate digests, which is harmless.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import flatten_bytes
from tillroll.llm.documents import (
    batch_udf,
    limit_arrow_batch_size,
    document_key,
    text_or_empty,
)
from tillroll.llm.merges import ID_TYPE
from tillroll.llm.tokenizer import TextTokenizer
from tillroll.operators.joins import join_materialized_lookup
from tillroll.storage.folders import resolve_hadoop_path
from tillroll.storage.scratch import materialize

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r ]{2,}+|[\t-\r]"


@dataclass(frozen=True)
class CountCache:
    """The cache partition under `root` for a single tokenizer version."""

    spark: SparkSession
    root: str
    version: str

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/tokenizer={self.version}"

    def read(self) -> DataFrame:
        file_system, path = resolve_hadoop_path(self.spark, self.path)
        reader = self.spark.read.schema("digest binary, n_tokens bigint")
        return (
            reader.parquet(self.path)
            if file_system.exists(path)
            else reader.parquet().limit(0)
        )

    def append(self, counts: DataFrame) -> None:
        counts.select("digest", "n_tokens").write.parquet(self.path, mode="append")


def count_tokens(
    docs: DataFrame, tokenizer: TextTokenizer, cache_dir: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row, adding missing counts to the cache.

    Null text is treated as empty, and texts are never truncated. Rows with a null or duplicate `doc_id` are counted
    individually. Empty input leaves the cache unchanged, and other columns are ignored.
    With no cache misses, no text is shuffled and no Python UDF runs.
    """
    cache = CountCache(docs.sparkSession, cache_dir, tokenizer.version)
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    digests = materialize(
        docs.select(
            document_key().alias("key"),
            n_bytes,
            content_digest(tokenizer).alias("digest"),
        )
    )
    distinct_digests = digests.groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("row_count")
    )

    misses = materialize(
        distinct_digests.join(cache.read(), "digest", "left_anti").select(
            "key", "digest"
        )
    )
    if not misses.isEmpty():
        cache.append(_count_cache_misses(docs, misses, tokenizer))

    cached_counts = (
        cache.read().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    counts = materialize(distinct_digests.drop("key").join(cached_counts, "digest"))
    with_counts = join_materialized_lookup(
        digests, counts.drop("row_count"), ["digest"], "left", counts
    )
    return with_counts.select("key.doc_id", "n_bytes", "n_tokens")


def content_digest(tokenizer: TextTokenizer) -> Column:
    """Return the SHA-256 of the text, normalised only in ways that preserve this tokenizer's token count."""
    text = text_or_empty()
    if tokenizer.ignores_spacing:
        text = F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))
    return F.unhex(F.sha2(text, 256))


def _count_cache_misses(
    docs: DataFrame, misses: DataFrame, tokenizer: TextTokenizer
) -> DataFrame:
    """Count tokens for one text per uncached digest.

    Joining on the document key instead of the digest avoids skew from duplicate texts.
    """

    def count_ids(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(flatten_bytes(tokenizer.encode(texts))[1]) // ID_TYPE.itemsize
        )

    limit_arrow_batch_size(docs.sparkSession)
    texts = (
        docs.select(document_key().alias("key"), "text")
        .join(misses, "key")
        .dropDuplicates(["key"])
    )
    return texts.select(
        "digest", batch_udf(count_ids, "bigint")("text").alias("n_tokens")
    )
