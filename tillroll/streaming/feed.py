"""Live tables that process each feed line independently and exactly once, even if it is redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import truncate_to_hour
from tillroll.functions.lines import has_customer, is_cancellation, is_free, line_value
from tillroll.incremental.totals import RunningTotals
from tillroll.operators.quality import count_row_nulls
from tillroll.operators.sales import aggregate_sales
from tillroll.operators.segment_reports import segment_name, with_cluster_labels
from tillroll.schemas import LINE_COLUMNS
from tillroll.storage.folders import TableFolder
from tillroll.storage.scratch import materialize, scratch_scope
from tillroll.streaming.live_table import LiveTable


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `line_id`. No watermark is set, since late data must never be dropped."""
    return feed.dropDuplicates(["line_id"])


def start_line_ingestion(feed: DataFrame, folder: TableFolder) -> LiveTable:
    """Build a live table that ingests feed lines and quarantines those without a customer.

    Each line is appended to `lines/outcome=landed` or `lines/outcome=quarantined`. Both are partitions of
    one file sink, whose metadata log commits them atomically and exactly once.
    """
    routed_lines = deduplicate_feed(feed).withColumns(
        {
            "description": F.coalesce("description", F.when(has_customer(), "")),
            "total_value": line_value(),
            "outcome": F.when(has_customer(), "landed").otherwise("quarantined"),
        }
    )

    def read_landed_lines() -> DataFrame:
        return (
            folder.read("lines", routed_lines.schema)
            .filter(F.col("outcome") == "landed")
            .drop("outcome")
        )

    writer = (
        routed_lines.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", folder.path("lines"))
    )
    return LiveTable(folder, writer, read_landed_lines)


def start_daily_quality(feed: DataFrame, folder: TableFolder) -> LiveTable:
    """Build a live table of null, cancellation and zero-price counts per posting date."""
    metrics = {
        "line_count": F.lit(1),
        "null_customers": ~has_customer(),
        "null_descriptions": F.col("description").isNull(),
        "null_cells": count_row_nulls(LINE_COLUMNS),
        "negative_quantities": is_cancellation(),
        "zero_prices": is_free(),
    }
    # Project to integer metrics before deduplicating, so that no text columns are shuffled to the state store.
    metric_columns = [
        metric.cast("int").alias(name) for name, metric in metrics.items()
    ]
    lines = deduplicate_feed(
        feed.select(
            "line_id",
            F.col("posted_at").cast("date").alias("posted_day"),
            *metric_columns,
        )
    )
    schema = ", ".join(["posted_day date", *[f"{name} bigint" for name in metrics]])
    counts = RunningTotals(folder.subfolder("daily_counts"), schema, ["posted_day"])
    return LiveTable(
        folder,
        lines.writeStream.foreachBatch(
            lambda batch_df, batch_id: counts.add(batch_id, batch_df)
        ),
        counts.read,
    )


def hourly_activity(
    feed: DataFrame, labels: DataFrame, folder: TableFolder
) -> LiveTable:
    """Build a live table of purchase count and gross value per invoice hour and segment, ignoring cancellations."""
    is_purchase = (
        has_customer()
        & F.col("invoice_date").isNotNull()
        & (F.col("quantity") > 0)
        & ~is_free()
    )
    purchases = deduplicate_feed(
        feed.filter(is_purchase).drop(
            "posted_at", "stock_code", "description", "country"
        )
    )
    schema = "hour_start timestamp_ntz, segment string, line_count bigint, gross_value decimal(38,4)"
    activity = RunningTotals(
        folder.subfolder("hourly_activity"), schema, ["hour_start", "segment"]
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per customer and hour, so that high-volume customers do not skew the join.
        hourly_sales = materialize(
            aggregate_sales(
                batch_df,
                "customer_id",
                truncate_to_hour(F.col("invoice_date")).alias("hour_start"),
            )
        )
        output_columns = {
            "segment": segment_name("unlabelled"),
            "gross_value": F.col("revenue"),
        }
        activity.add(
            batch_id,
            with_cluster_labels(hourly_sales, labels).withColumns(output_columns),
        )

    return LiveTable(
        folder, purchases.writeStream.foreachBatch(process_batch), activity.read
    )
