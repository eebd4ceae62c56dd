"""Batch tables that compact old batches into hash buckets, so that key lookups read only a few files."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import align_key_types
from tillroll.sizing import size_in_bytes
from tillroll.storage.batches import BatchTable
from tillroll.storage.folders import TableFolder

BUCKET_BYTES = 16 * 2**20
MAX_BUCKETS = 2**16
# Compaction threshold: merge once the number of pending batches, or of buckets they would fill, reaches this value.
MERGE_AT = 8


class BatchRun(NamedTuple):
    """Batches `first` to `last` (inclusive), stored together. The bucket count is a power of two."""

    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return "_".join(map(str, self))


class BucketedTable:
    """A `BatchTable` of consecutive batches, bucketed for lookups by `keys`.

    Compaction is size-tiered: a merge also includes the latest runs that are no larger than its result. Each run is
    therefore at most half the size of the previous one, so run count and write amplification grow logarithmically
    with table size. A run supersedes its sources as soon as it is committed. They stay on disk for in-flight readers.
    """

    def __init__(self, folder: TableFolder, schema: str, keys: Sequence[str]):
        self._recent = BatchTable(folder, schema)
        self._merged = folder.subfolder("merged")
        self._keys = list(keys)

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        runs, unmerged = self._layout()
        return [*(range(runs[0].first, runs[-1].last + 1) if runs else ()), *unmerged]

    def write(self, batch: int, df: DataFrame) -> DataFrame:
        """Write the next batch, or overwrite an unmerged one, and return a scan of the written data."""
        return self._recent.write(batch, df)

    def read(self, batches: Sequence[int], near: DataFrame | None = None) -> DataFrame:
        """Read batches `min(batches)` to `max(batches)`. If `near` is given, prune to the buckets of its keys."""
        first = min(batches, default=0)
        last = max(batches, default=-1)
        runs, unmerged = self._layout()
        runs = [run for run in runs if run.first <= last and run.last >= first]
        max_bucket_count = max((run.buckets for run in runs), default=1)
        dfs = [self._recent.read(batch for batch in unmerged if first <= batch <= last)]
        bucket_ids = None
        if near is not None and max_bucket_count > 1:
            buckets_df = (
                align_key_types(near, dfs[0], self._keys)
                .select(self._bucket(max_bucket_count))
                .distinct()
            )
            bucket_ids = [row.bucket for row in buckets_df.collect()]
        for run in runs:
            run_df = self._merged.read(
                run.name, f"{self._recent.schema}, batch bigint, bucket int"
            )
            if bucket_ids is not None:
                run_df = run_df.filter(
                    F.col("bucket").isin(
                        {bucket % run.buckets for bucket in bucket_ids}
                    )
                )
            dfs.append(
                run_df.filter(F.col("batch").between(first, last)).drop("bucket")
            )
        return reduce(DataFrame.unionByName, dfs)

    def merge_if_due(self, through: int) -> None:
        """Compact unmerged batches up to `through` if they reach `MERGE_AT`. They must never be written again."""
        runs, unmerged = self._layout()
        pending = [batch for batch in unmerged if batch <= through]
        if (
            not pending
            or max(len(pending), _compute_bucket_count(self.read(pending))) < MERGE_AT
        ):
            return
        run = BatchRun(
            pending[0], pending[-1], _compute_bucket_count(self.read(pending))
        )
        while runs and runs[-1].buckets <= min(run.buckets, MAX_BUCKETS // 2):
            first = runs.pop().first
            run = BatchRun(
                first, run.last, _compute_bucket_count(self.read([first, run.last]))
            )
        self.write_run(run.first, run.last, self.read([run.first, run.last]))

    def write_run(self, first: int, last: int, df: DataFrame) -> None:
        """Write `df`, which must have a `batch` column, as a run. Skewed buckets are split across several tasks."""
        run = BatchRun(first, last, _compute_bucket_count(df))
        bucketed_df = df.to(self._recent.read([]).schema).select(
            "*", self._bucket(run.buckets)
        )
        if run.buckets > 1:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        self._merged.write(
            run.name,
            bucketed_df.sortWithinPartitions("bucket", "batch", *self._keys),
            ["bucket"],
        )

    def _bucket(self, num_buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64(*self._keys), F.lit(num_buckets))
            .cast("int")
            .alias("bucket")
        )

    def _layout(self) -> tuple[list[BatchRun], list[int]]:
        """Return the active (not superseded) runs and the batches after them, without listing merged batches."""
        runs = []
        stored_runs = (
            BatchRun(*map(int, name.split("_"))) for name in self._merged.names()
        )
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.last)):
            if not runs or run.first > runs[-1].last:
                runs.append(run)
        if not runs:
            return [], self._recent.batches()
        return runs, list(
            takewhile(
                lambda batch: self._recent.folder.has(f"batch={batch}"),
                count(runs[-1].last + 1),
            )
        )


def _compute_bucket_count(df: DataFrame) -> int:
    return min(
        MAX_BUCKETS, 2 ** math.ceil(math.log2(max(1, size_in_bytes(df) / BUCKET_BYTES)))
    )
