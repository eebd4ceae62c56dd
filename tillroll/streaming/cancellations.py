"""Live tables in which a cancellation takes back earlier purchases and blocks later ones.

Each micro-batch is filed in a `CancellationLedger`, which also drops redeliveries. The table then follows
the ledger from its own last batch, so a stop between the two steps loses nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.incremental.customers import CustomerTable
from tillroll.incremental.ledger import HISTORY_BATCH, CancellationLedger
from tillroll.incremental.totals import RunningTotals
from tillroll.storage.batches import BatchTable
from tillroll.storage.folders import TableFolder
from tillroll.storage.scratch import scratch_scope
from tillroll.streaming.live_table import LiveTable

_CANCELLED_SCHEMA = (
    "line_id bigint, customer_id bigint, stock_code string, quantity bigint, "
    "invoice_no string, invoice_date timestamp_ntz, cancelled_in_history boolean"
)


def cancelled_purchases(
    feed: DataFrame, history: DataFrame, folder: TableFolder
) -> LiveTable:
    """List each feed purchase once, as soon as a cancellation in the feed or the history matches it."""
    ledger = CancellationLedger(folder, ["invoice_no", "invoice_date"], keep_free=True)
    ledger.open(history)
    flagged = BatchTable(folder.subfolder("cancelled_purchases"), _CANCELLED_SCHEMA)

    @scratch_scope()
    def add_batch(lines: DataFrame, _: int) -> None:
        ledger.record(lines)
        for batch in ledger.batches(after=flagged.last_batch()):
            purchases = ledger.blocked(batch).unionByName(
                ledger.revoked(batch), allowMissingColumns=True
            )
            in_history = F.col("blocked_by").eqNullSafe(HISTORY_BATCH)
            flagged.write(
                batch, purchases.withColumn("cancelled_in_history", in_history)
            )

    return LiveTable(
        folder,
        _select_required_columns(feed).writeStream.foreachBatch(add_batch),
        lambda: flagged.read().drop("batch"),
    )


def start_country_revenue(feed: DataFrame, folder: TableFolder) -> LiveTable:
    """Keep the count and revenue of the feed's clean lines per country."""
    ledger = CancellationLedger(folder)
    schema = "country string, line_count bigint, revenue decimal(38,4)"
    revenue = RunningTotals(folder.subfolder("revenue_by_country"), schema, ["country"])

    @scratch_scope()
    def add_batch(lines: DataFrame, _: int) -> None:
        ledger.record(lines)
        for batch in ledger.batches(after=revenue.last_batch()):
            revenue.add(
                batch, ledger.sales_changes(batch).filter(F.col("country").isNotNull())
            )

    return LiveTable(
        folder,
        _select_required_columns(feed).writeStream.foreachBatch(add_batch),
        revenue.read,
    )


def start_customer_features(feed: DataFrame, folder: TableFolder) -> LiveTable:
    """Keep the RFM table of the feed's clean lines."""
    customers = CustomerTable(folder)
    writer = _select_required_columns(feed).writeStream.foreachBatch(
        lambda lines, _: customers.apply(lines)
    )
    return LiveTable(folder, writer, customers.read)


def _select_required_columns(feed: DataFrame) -> DataFrame:
    """Column pruning does not reach through `foreachBatch`, so unused columns are dropped before it."""
    return feed.drop("posted_at", "description")
