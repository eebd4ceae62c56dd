"""An exact Hamming-distance self-join of 64-bit fingerprints, using the pigeonring principle (Qin and Xiao 2018).

Split the bits into m = d + 1 segments that form a ring. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments differs in at most l·d/m bits. A chain of length one must
match exactly, so fingerprints are bucketed by segment value. Longer chains prune each bucket's candidate pairs, and
the full Hamming distance is computed only for pairs that pass every chain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import run_offsets
from tillroll.llm.components import union_find
from tillroll.operators.joins import join_materialized_lookup
from tillroll.storage.scratch import materialize

FINGERPRINT_BITS = 64
BUCKET_SIZE = 1024
_ALL_BITS_MASK = 2**FINGERPRINT_BITS - 1


@dataclass(frozen=True)
class Ring:
    """The segments and chain budgets for matching fingerprints within Hamming distance `max_distance`."""

    max_distance: int

    def split(self, mask: int) -> list[int]:
        """Split a bit mask into submasks such that matching fingerprints must agree on at least one."""
        bits = [bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]
        return [
            sum(1 << int(bit) for bit in part)
            for part in np.array_split(bits, self.max_distance + 1)
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return the bit masks, indexed by start segment, and budget for each chain length below the full ring."""
        segments = self.split(_ALL_BITS_MASK)
        num_segments = len(segments)
        return [
            (
                np.array(
                    [
                        sum((segments * 2)[start : start + length])
                        for start in range(num_segments)
                    ],
                    np.uint64,
                ),
                length * self.max_distance // num_segments,
            )
            for length in range(1, num_segments)
        ]


def filter_by_chain_budgets(
    diff_bits: np.ndarray,
    start_segments: np.ndarray,
    chains: list[tuple[np.ndarray, int]],
) -> np.ndarray:
    """Return the indices of the candidates whose differing bits stay within every chain's budget."""
    candidates = np.arange(len(diff_bits))
    for masks, budget in chains:
        candidates = candidates[
            np.bitwise_count(diff_bits[candidates] & masks[start_segments[candidates]])
            <= budget
        ]
    return candidates


def find_spanning_links(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (`node`, `other`) edges spanning the connected components of distinct fingerprints within `max_distance`.

    Each task reduces its matches to a spanning forest, so a dense cluster yields no more edges than it has members.
    Buckets with more than `bucket_size` fingerprints are split on the bits not yet fixed, repeatedly if needed. By
    the pigeonhole principle no match is lost, and the work per fingerprint stays bounded as the corpus grows.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS - 1}")
    ring = Ring(max_distance)
    segments = ring.split(_ALL_BITS_MASK)
    pending_df = fingerprints_df.select(
        "fingerprint", F.posexplode(_to_bigint_array(segments)).alias("segment", "mask")
    )
    ready_dfs = []
    while True:
        pending_df = pending_df.withColumn(
            "bucket", F.xxhash64("segment", "mask", F.expr("fingerprint & mask"))
        )
        bucket_sizes_df = pending_df.groupBy("bucket").agg(
            F.count("*").alias("row_count")
        )
        oversized_df = materialize(
            bucket_sizes_df.filter(
                F.col("row_count") > max(bucket_size, 2**max_distance)
            )
        )
        if oversized_df.isEmpty():
            break
        flagged_df = materialize(
            join_materialized_lookup(
                pending_df, oversized_df, ["bucket"], "left", oversized_df
            )
        )
        ready_dfs.append(flagged_df.filter("row_count IS NULL").drop("row_count"))
        pending_df = _refine_buckets(flagged_df.filter("row_count IS NOT NULL"), ring)

    buckets_df = reduce(DataFrame.unionByName, ready_dfs, pending_df).select(
        "bucket", "segment", "fingerprint"
    )
    sorted_df = buckets_df.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return sorted_df.mapInArrow(
        partial(_link_buckets, ring), "node bigint, other bigint"
    )


def _refine_buckets(df: DataFrame, ring: Ring) -> DataFrame:
    """Explode each row by submask of its unfixed bits, adding that submask to `mask`. Masks are data-independent."""
    masks = [
        row.mask & _ALL_BITS_MASK for row in df.select("mask").distinct().collect()
    ]
    child_masks = F.array(
        *[
            _to_bigint_array(
                [mask | submask for submask in ring.split(_ALL_BITS_MASK ^ mask)]
            )
            for mask in masks
        ]
    )
    refined_mask = F.explode(
        F.map_from_arrays(_to_bigint_array(masks), child_masks)[F.col("mask")]
    )
    return df.select("fingerprint", "segment", refined_mask.alias("mask")).distinct()


def _to_bigint_array(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast(
        "array<bigint>"
    )


def _link_buckets(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        last_bucket_start = run_offsets(batch["bucket"].to_numpy())[-2]
        yield _build_spanning_forest(ring, batch[:last_bucket_start])
        carryover = [batch[last_bucket_start:]]
    yield from (_build_spanning_forest(ring, batch) for batch in carryover)


def _build_spanning_forest(ring: Ring, buckets: pa.RecordBatch) -> pa.RecordBatch:
    """Compare all fingerprint pairs in each bucket, by increasing row gap, and merge the matches with union-find."""
    fingerprints = buckets["fingerprint"].to_numpy()
    segments = buckets["segment"].to_numpy()
    offsets = run_offsets(buckets["bucket"].to_numpy())
    bucket_end = np.repeat(offsets[1:], np.diff(offsets))
    longer_chains = ring.chains()[1:]
    row_indices = np.arange(len(buckets))
    roots = row_indices.copy()
    left = row_indices
    gap = 1
    while len(left := left[left + gap < bucket_end[left]]):
        diff_bits = (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
        candidates = filter_by_chain_budgets(diff_bits, segments[left], longer_chains)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= ring.max_distance]
        ]
        roots = union_find(roots, matches, matches + gap)
        gap += 1
    has_parent = roots != row_indices
    return pa.record_batch(
        {"node": fingerprints[has_parent], "other": fingerprints[roots[has_parent]]}
    )
