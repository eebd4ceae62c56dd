"""Idempotent batch jobs that refresh stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.incremental.backfill import write_monthly_snapshots
from tillroll.incremental.batching import split_by_time
from tillroll.incremental.clean_lines import CleanLineTable
from tillroll.incremental.customers import CustomerTable
from tillroll.sources.tables import read_feed, read_lines
from tillroll.storage.folders import resolve_output_folder
from tillroll.storage.scratch import scratch_scope


def merge_feed_into_clean_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    compact: bool = False,
) -> DataFrame:
    """Merge the feed into the clean lines table, deleting existing purchases that match new cancellations.

    Deletes are stored as tombstones alongside the lines. `compact` then rewrites the table without the deleted lines.
    """
    table = CleanLineTable(
        resolve_output_folder(spark, output_dir, "merge_feed_into_clean_lines")
    )
    table.create(read_lines(spark, data_dir))
    for feed_lines in split_by_time(read_feed(spark, data_dir), "posted_at", batches):
        table.merge(feed_lines)
    if compact:
        table.compact()
    return table.read()


def customer_rfm_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert feed updates into the stored RFM table, and return the changes for each customer."""
    table = CustomerTable(
        resolve_output_folder(spark, output_dir, "customer_rfm_upsert"),
        read_lines(spark, data_dir),
    )
    table.create()
    for feed_lines in split_by_time(read_feed(spark, data_dir), "posted_at", batches):
        table.apply(feed_lines)
    return table.changes_since_history()


@scratch_scope()
def customer_rfm_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Backfill month-end snapshots of the RFM table. If `months` (yyyy-MM) is given, rebuild only those months."""
    return write_monthly_snapshots(
        read_lines(spark, data_dir), resolve_output_folder(spark, output_dir), months
    )
