"""Prune a large stored table to the rows matching a batch's keys, without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.operators.joins import join_materialized_lookup, align_key_types
from tillroll.sizing import fits_broadcast
from tillroll.storage.scratch import materialize, materialize_unless_small

# The Bloom filter is a broadcast table of 64-bit words, capped at this many rows.
MAX_FILTER_WORDS = 2**22
BITS_PER_KEY = 4
# The false positive rate is 1 in 200 at KEYS_PER_WORD and 1 in 3 at MAX_KEYS_PER_WORD.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 22


def filter_matching_rows(
    stored_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that match a key in `keys_df`, which must have unique keys."""
    keys_df = materialize_unless_small(keys_df)
    if not fits_broadcast(keys_df):
        filtered_df = apply_bloom_filter(stored_df, keys_df, keys)
        # Materialize because the join scans its input twice, first for hot keys. Skip this if the filter was bypassed.
        stored_df = stored_df if filtered_df is stored_df else materialize(filtered_df)
    return join_materialized_lookup(stored_df, keys_df, keys, "left_semi")


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are not stored yet. Keys are unique on both sides, so there is no skew."""
    return batch_df.join(
        prune_for_batch(stored_df.select(*keys), batch_df, keys),
        list(keys),
        "left_anti",
    )


def prune_for_batch(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a table of known size with all stored rows that match the batch, and few false positives.

    The batch's range on the first key is pushed down to the scan, which skips files containing only older IDs.
    """
    if fits_broadcast(stored_df):
        return stored_df
    first_key = F.col(keys[0])
    key_bounds = Observation()
    keys_df = batch_df.select(*keys).distinct()
    keys_df = materialize(
        keys_df.observe(
            key_bounds, F.min(first_key).alias("low"), F.max(first_key).alias("high")
        )
    )
    in_range_df = stored_df.filter(
        first_key.between(key_bounds.get["low"], key_bounds.get["high"])
    )
    if fits_broadcast(keys_df):
        return materialize(
            in_range_df.join(F.broadcast(keys_df), list(keys), "left_semi")
        )
    return materialize(apply_bloom_filter(in_range_df, keys_df, keys))


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows matching `keys_df` and drop most others, using a blocked Bloom filter (Putze et al. 2007).

    A key's hash selects one word and a few of its bits. If the keys would saturate the filter, return `df` as is.
    """
    key_count = keys_df.count()
    if key_count > MAX_FILTER_WORDS * MAX_KEYS_PER_WORD:
        return df
    num_words = min(key_count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)

    def with_bloom_columns(table: DataFrame) -> DataFrame:
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * bit}) & 63))"
            for bit in range(BITS_PER_KEY)
        )
        word_index_sql = f"pmod(shiftright(_hash, {6 * BITS_PER_KEY}), {num_words})"
        return table.withColumn("_hash", F.xxhash64(*keys)).selectExpr(
            "*", f"{word_index_sql} AS _word", f"{bitmask_sql} AS _bits"
        )

    bloom_filter = (
        with_bloom_columns(align_key_types(keys_df, df, keys))
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    return (
        with_bloom_columns(df)
        .join(F.broadcast(bloom_filter), "_word")
        .filter("_set & _bits = _bits")
        .select(*df.columns)
    )
