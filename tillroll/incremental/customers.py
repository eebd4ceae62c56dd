"""The RFM table, updated incrementally from the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import has_customer, is_cancellation, total
from tillroll.incremental.ledger import HISTORY_BATCH, CancellationLedger
from tillroll.operators.cleaning import MATCH_KEY, filter_priced_purchases
from tillroll.operators.joins import select_keys_with_sizes
from tillroll.operators.narrowing import filter_matching_rows
from tillroll.operators.rfm import materialize_with_rfm
from tillroll.operators.sales import aggregate_sales
from tillroll.schemas import RFM_FEATURES
from tillroll.storage.batches import BatchTable
from tillroll.storage.folders import TableFolder
from tillroll.storage.scratch import materialize, scratch_scope

# Number of batches between full snapshots of all customers. Readers never need to scan past the latest snapshot.
FULL_COPY_EVERY = 16

_VERSION_SCHEMA = (
    "customer_id bigint, invoice_date date, frequency bigint, revenue decimal(38,4), "
    "days array<struct<day date, line_count bigint>>"
)


class CustomerTable:
    """A table equivalent to computing RFM over the optional raw `history` and all applied feed lines.

    A batch writes a new version of each affected customer. Versions store daily line counts, so a
    cancellation can roll back the last purchase date without rescanning the customer's lines. A version
    with an empty `days` array is a tombstone for a deleted customer. Recency changes for every customer
    with each new day, so it is computed at read time.
    """

    def __init__(self, folder: TableFolder, history: DataFrame | None = None):
        self._history = history
        self._ledger = CancellationLedger(folder)
        self._versions = BatchTable(folder.subfolder("customers"), _VERSION_SCHEMA)

    def create(self) -> None:
        """Write the historical purchases and customers. No-op if already stored or if there is no history."""
        if self._history is None:
            return
        self._ledger.keep_purchases_of(self._history)
        if HISTORY_BATCH not in self._versions.batches():
            keys = self._history.filter(has_customer()).select(*MATCH_KEY)
            cancellations, key_sizes = select_keys_with_sizes(keys, is_cancellation())
            self._ledger.open(cancellations)
            clean_lines = self._ledger.uncancelled(
                filter_priced_purchases(self._history), [HISTORY_BATCH], key_sizes
            )
            self._versions.write(
                HISTORY_BATCH,
                _to_customer_versions(_aggregate_daily_sales(clean_lines)),
            )

    @scratch_scope()
    def apply(self, feed_lines: DataFrame) -> None:
        """Insert, update and delete the customers affected by a batch of raw feed lines."""
        self.create()
        self._ledger.record(feed_lines)
        for batch in self._ledger.batches(after=self._versions.last_batch()):
            self._upsert(batch, self._ledger.sales_changes(batch))

    def read(self) -> DataFrame:
        """Return the current RFM table."""
        return materialize_with_rfm(
            _get_latest_versions(self._since_full_copy()).drop("days")
        )

    def changes_since_history(self) -> DataFrame:
        """Return each historical or current customer with a `change_type` and current features (null if deleted)."""
        initial_df = self._versions.read([HISTORY_BATCH]).select(
            "customer_id",
            F.struct("invoice_date", "frequency", "revenue").alias("before"),
        )
        current_df = self.read().withColumn(
            "after",
            F.struct(
                F.col("last_purchase_day").alias("invoice_date"), "frequency", "revenue"
            ),
        )
        before, after = F.col("before"), F.col("after")
        change_type = (
            F.when(before.isNull(), "inserted")
            .when(after.isNull(), "deleted")
            .when(before.eqNullSafe(after), "unchanged")
            .otherwise("updated")
        )
        joined_df = initial_df.join(current_df, "customer_id", "full")
        return joined_df.select(
            "customer_id", change_type.alias("change_type"), *RFM_FEATURES
        )

    def _upsert(self, batch: int, sales_changes: DataFrame) -> None:
        changes = _aggregate_daily_sales(sales_changes)
        existing = self._since_full_copy()
        if batch % FULL_COPY_EVERY and self._versions.batches():
            changes = materialize(changes)
            existing = filter_matching_rows(
                existing, changes.select("customer_id").distinct(), ["customer_id"]
            )
        # Frequency and revenue are per-customer totals. Keep them on the first exploded row to avoid double counting.
        existing_days = (
            _get_latest_versions(existing)
            .selectExpr("*", "posexplode(days) AS (position, entry)")
            .selectExpr(
                "customer_id",
                "entry.day AS invoice_date",
                "entry.line_count",
                "if(position = 0, frequency, NULL) AS frequency",
                "if(position = 0, revenue, NULL) AS revenue",
            )
        )
        merged = existing_days.unionByName(changes.drop("day")).repartition(
            "customer_id"
        )
        self._versions.write(
            batch, _to_customer_versions(_aggregate_daily_sales(merged))
        )

    def _since_full_copy(self) -> DataFrame:
        batches = self._versions.batches()
        snapshot_batch = max(batches, default=0) // FULL_COPY_EVERY * FULL_COPY_EVERY
        return self._versions.read(
            batch for batch in batches if batch >= snapshot_batch
        )


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    return aggregate_sales(
        sales, "customer_id", F.col("invoice_date").cast("date").alias("day")
    )


def _to_customer_versions(daily_sales: DataFrame) -> DataFrame:
    """Aggregate to one row per customer. `days` has at most one entry per calendar day, regardless of line count."""
    has_lines = F.col("line_count") > 0
    return daily_sales.groupBy("customer_id").agg(
        F.max(F.when(has_lines, F.col("day"))).alias("invoice_date"),
        total("frequency").alias("frequency"),
        total("revenue").alias("revenue"),
        F.collect_list(F.when(has_lines, F.struct("day", "line_count"))).alias("days"),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    version_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("batch"))
    )
    latest_df = versions.withColumn("age", version_rank).filter(F.col("age") == 1)
    return latest_df.filter(F.size("days") > 0).drop("age", "batch")
