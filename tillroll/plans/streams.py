"""Streaming jobs. Each processes all available data and stops; rerunning with the same output folder resumes it.

Set `every` to a trigger interval such as "10 minutes" to keep a job running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.inputs import load_segments
from tillroll.schemas import RFM_FEATURES
from tillroll.sources.tables import read_lines, stream_feed, stream_uploads
from tillroll.storage.folders import resolve_output_folder
from tillroll.streaming import cancellations, feed, uploads


def stream_feed_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each line of the live feed exactly once, quarantining lines without a customer."""
    output = resolve_output_folder(spark, output_dir, "stream_feed_landing")
    return feed.start_line_ingestion(stream_feed(spark, data_dir), output).run(every)


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track daily counts of missing values, cancellations and zero prices in the live feed."""
    output = resolve_output_folder(spark, output_dir, "stream_quality_counts")
    return feed.start_daily_quality(stream_feed(spark, data_dir), output).run(every)


def stream_cluster_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Track order activity per segment and hour, labelling incoming lines with the historical segments.

    The labels are written on the first run and reused on later runs.
    """
    output = resolve_output_folder(spark, output_dir, "stream_cluster_activity")
    labels = output.write_once(
        "customer_labels",
        lambda: load_segments(spark, data_dir, model)
        .members()
        .select("customer_id", "cluster_id"),
    )
    return feed.hourly_activity(stream_feed(spark, data_dir), labels, output).run(every)


def stream_cancelled_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag cancelled purchases in the live feed, whether the cancellation arrives before or after the purchase."""
    output = resolve_output_folder(spark, output_dir, "stream_cancelled_purchases")
    lines = stream_feed(spark, data_dir)
    history = read_lines(spark, data_dir)
    return cancellations.cancelled_purchases(lines, history, output).run(every)


def stream_revenue_by_country(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running revenue totals per country from the live feed, retracting purchases that are later cancelled."""
    output = resolve_output_folder(spark, output_dir, "stream_revenue_by_country")
    return cancellations.start_country_revenue(
        stream_feed(spark, data_dir), output
    ).run(every)


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's recency, frequency and monetary value from the live feed."""
    output = resolve_output_folder(spark, output_dir, "stream_customer_rfm")
    customers = cancellations.start_customer_features(
        stream_feed(spark, data_dir), output
    ).run(every)
    return customers.select("customer_id", "last_purchase_day", *RFM_FEATURES)


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest spreadsheets as they are uploaded, and log each file's load status."""
    output = resolve_output_folder(spark, output_dir, "stream_workbook_ingest")
    return (
        uploads.load_log(stream_uploads(spark, data_dir), output)
        .run(every)
        .drop("uploaded_at")
    )
