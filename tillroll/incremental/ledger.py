"""Cancellation matching for lines that arrive in batches.

A cancellation may arrive any time before or after its matching purchases, so state can never be expired.
The ledger keeps this state in append-only tables rather than on the executors: the tables can grow to any
size, and a hot customer or product only results in a skewed join. Old batches are compacted into buckets
by the hash of the match key, and each batch reads only the buckets for its own keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_customer, is_cancellation, is_free
from tillroll.incremental.buckets import BucketedTable
from tillroll.operators.cleaning import MATCH_KEY, get_cancelled_keys
from tillroll.operators.joins import join_materialized_lookup, select_keys_with_sizes
from tillroll.operators.narrowing import (
    filter_matching_rows,
    prune_for_batch,
    filter_new_rows,
)
from tillroll.operators.sales import to_signed_sales
from tillroll.schemas import FEED_SCHEMA
from tillroll.storage.folders import TableFolder
from tillroll.storage.scratch import materialize_unless_small, scratch_scope

# Historical cancellations are stored under this batch number. Feed batches start at 1.
HISTORY_BATCH = 0
# Purchase columns required by `sales_changes`, in addition to the line ID and match key.
SALES_COLUMNS = ("invoice_no", "invoice_date", "unit_price", "country")


class CancellationLedger:
    """Tracks all cancelled keys and feed purchases, each under the batch in which it first arrived.

    `columns` are the line columns to store in addition to the line ID and match key. Zero-price purchases
    are dropped, as in cleaning, unless `keep_free` is set.
    """

    def __init__(
        self,
        folder: TableFolder,
        columns: Sequence[str] = SALES_COLUMNS,
        keep_free: bool = False,
    ):
        self._columns = list(dict.fromkeys(["line_id", *MATCH_KEY, *columns]))
        self._keep_free = keep_free
        purchase_schema = f"{_fields(self._columns)}, blocked_by bigint"
        self._keys = BucketedTable(
            folder.subfolder("cancelled_keys"), _fields(MATCH_KEY), MATCH_KEY
        )
        self._purchases = BucketedTable(
            folder.subfolder("purchases"), purchase_schema, MATCH_KEY
        )
        self._history = BucketedTable(
            folder.subfolder("history_purchases"), _fields(self._columns), MATCH_KEY
        )

    def open(self, history: DataFrame) -> None:
        """Record the cancellations in the raw history. Must be called before the first feed batch."""
        if HISTORY_BATCH not in self._keys.batches():
            if self.batches():
                raise ValueError(
                    "the history cannot be added to a ledger that already has batches"
                )
            self._keys.write(HISTORY_BATCH, get_cancelled_keys(history))

    def keep_purchases_of(self, history: DataFrame) -> None:
        """Write the purchases in the raw history, if not stored yet, so that later batches can revoke them too."""
        if not self._history.batches():
            metadata_cols = {"line_id": F.lit(None), "batch": F.lit(HISTORY_BATCH)}
            purchases = (
                self._purchases_among(history)
                .withColumns(metadata_cols)
                .select(*self._columns, "batch")
            )
            self._history.write_run(HISTORY_BATCH, HISTORY_BATCH, purchases)

    @scratch_scope()
    def record(self, feed_lines: DataFrame) -> None:
        """Record raw feed lines under the next batch number, skipping lines that were already recorded."""
        batch = max(self.batches(), default=HISTORY_BATCH) + 1
        # If a batch failed before committing its purchases, its leftover keys are overwritten rather than compacted.
        prior_batches = range(HISTORY_BATCH, batch)
        for table in (self._keys, self._purchases):
            table.merge_if_due(through=prior_batches[-1])
        # The batch may be filtered from a much larger feed. Materialize it so each step below avoids a rescan.
        required_cols = dict.fromkeys([*self._columns, "unit_price"])
        lines = materialize_unless_small(
            feed_lines.filter(has_customer()).select(*required_cols)
        )
        cancellations, key_sizes = select_keys_with_sizes(
            lines.select(*MATCH_KEY), is_cancellation()
        )
        cancelled_keys = get_cancelled_keys(cancellations)
        self._keys.write(
            batch,
            filter_new_rows(
                cancelled_keys,
                self._keys.read(prior_batches, near=cancelled_keys),
                MATCH_KEY,
            ),
        )

        purchases = self._purchases_among(lines)
        keys = self._keys.read(
            [HISTORY_BATCH, batch], near=purchases
        ).withColumnRenamed("batch", "blocked_by")
        joined_df = join_materialized_lookup(
            purchases,
            prune_for_batch(keys, purchases, MATCH_KEY),
            MATCH_KEY,
            "left",
            key_sizes,
        )
        deduped_df = joined_df.select(*self._columns, "blocked_by").distinct()
        # A redelivered line has the same match key as the original, so it hashes to the same bucket.
        self._purchases.write(
            batch,
            filter_new_rows(
                deduped_df,
                self._purchases.read(prior_batches, near=purchases),
                ["line_id"],
            ),
        )

    def batches(self, after: int = HISTORY_BATCH) -> list[int]:
        """Return the committed batch numbers greater than `after`."""
        return [batch for batch in self._purchases.batches() if batch > after]

    def uncancelled(
        self,
        purchases: DataFrame,
        batches: Sequence[int],
        key_sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Filter out purchases whose key was first cancelled in one of the given batches.

        Pass `key_sizes` from `select_keys_with_sizes` to avoid scanning the purchases for hot keys.
        """
        return join_materialized_lookup(
            purchases,
            self._keys.read(batches).drop("batch"),
            MATCH_KEY,
            "left_anti",
            key_sizes,
        )

    def accepted(
        self, batches: Sequence[int], near: DataFrame | None = None
    ) -> DataFrame:
        """Return the purchases in the given batches that had no matching cancellation on arrival."""
        return (
            self._purchases.read(batches, near)
            .filter(F.col("blocked_by").isNull())
            .select(*self._columns)
        )

    def blocked(self, batch: int) -> DataFrame:
        """Return a batch's purchases that were cancelled on arrival. `blocked_by` is the cancellation's batch."""
        return (
            self._purchases.read([batch])
            .filter(F.col("blocked_by").isNotNull())
            .drop("batch")
        )

    def revoked(self, batch: int) -> DataFrame:
        """Return the earlier purchases that a batch cancels, including historical ones if they are stored.

        A key is recorded only on its first cancellation, so no purchase is revoked twice.
        """
        keys = self._keys.read([batch]).drop("batch")
        history = self._history.read([HISTORY_BATCH], near=keys).drop("batch")
        return filter_matching_rows(
            self.accepted(range(batch), near=keys).unionByName(history), keys, MATCH_KEY
        )

    def sales_changes(self, batch: int) -> DataFrame:
        """Return a batch's signed sales deltas: positive for accepted purchases, negative for revoked ones."""
        return to_signed_sales(self.accepted([batch]), 1).unionByName(
            to_signed_sales(self.revoked(batch), -1)
        )

    def _purchases_among(self, lines: DataFrame) -> DataFrame:
        return lines.filter(
            has_customer() & ~is_cancellation() & (~is_free() | self._keep_free)
        )


def _fields(columns: Sequence[str]) -> str:
    return ", ".join(
        f"{name} {FEED_SCHEMA[name].dataType.simpleString()}" for name in columns
    )
