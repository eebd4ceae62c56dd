"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and pigeonring filtering."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.documents import (
    batch_udf,
    document_key,
    prepare_for_python_udf,
    to_keyed_rows,
)
from tillroll.llm.pigeonring import FINGERPRINT_BITS, BUCKET_SIZE, find_spanning_links
from tillroll.operators.joins import join_materialized_lookup
from tillroll.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Largest chunk of hashes that cannot overflow the 16-bit counters.
_HASH_CHUNK_SIZE = 2**16 - 1


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes, counting repeated shingles. Only A-Z are lowercased,
    and words are split on ASCII whitespace. A text with fewer than `shingle_words` words is a single shingle, and
    a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<u8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest `doc_id` in
    the connected component. It is null only if every `doc_id` in the component is null.

    Null, empty and blank texts have fingerprint 0 and are linked as usual. Texts are never truncated. Sharing a
    `doc_id` does not link rows. Empty input returns no rows, and other columns are ignored. Fingerprints are
    deduplicated before the search.
    """
    doc_fingerprints = _members(docs, shingle_words)
    representatives = _select_representatives(
        doc_fingerprints, max_distance, bucket_size
    )
    grouped = join_materialized_lookup(
        doc_fingerprints,
        representatives.select("fingerprint", "keeper"),
        ["fingerprint"],
        "inner",
        representatives,
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0"))
    return grouped.select(
        "key.doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each of the `near_duplicate_groups`, with all its columns.

    Ties are broken by the smaller text hash, then arbitrarily.
    """
    representatives = _select_representatives(
        _members(docs, shingle_words), max_distance, bucket_size
    )
    representative_keys = representatives.filter("key = keeper").select("key")
    return (
        to_keyed_rows(docs)
        .join(representative_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _members(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_udf = batch_udf(partial(_compute_fingerprints, shingle_words), "bigint")
    texts = prepare_for_python_udf(docs.select("doc_id", "text"))
    return materialize(
        texts.select(
            document_key().alias("key"), fingerprint_udf("text").alias("fingerprint")
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = [
        compute_simhash(text or b"", shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(np.array(fingerprints, np.uint64).view(np.int64))


def _select_representatives(
    doc_fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `row_count`, first `key` and group representative (`keeper`)."""
    first_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            first_key.alias("key"), F.count("*").alias("row_count")
        )
    )
    components = connected_components(
        find_spanning_links(fingerprints, max_distance, bucket_size)
    )
    with_root = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_root.groupBy("root").agg(
        first_key.alias("keeper"), F.count("*").alias("row_count")
    )
    groups = materialize(groups.filter("row_count > 1"))
    joined = join_materialized_lookup(
        with_root, groups.drop("row_count"), ["root"], "left", groups
    )
    return materialize(
        joined.select(
            "fingerprint",
            "row_count",
            "key",
            F.coalesce("keeper", "key").alias("keeper"),
        )
    )
