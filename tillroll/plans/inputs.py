"""Input loaders shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.outliers import trim_outliers
from tillroll.operators.rfm import Timeline, build_rfm_table
from tillroll.operators.segmentation import Segmentation, SegmentModel, fit_segmentation
from tillroll.schemas import LINE_COLUMNS, RFM_COLUMNS, RFM_FEATURES
from tillroll.sources.tables import (
    CUSTOMERS_TABLE,
    LINES_TABLE,
    has_table,
    read_customers,
    read_feed,
    read_lines,
)

HISTORY_PERIOD, FEED_PERIOD = 0, 1


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the historical invoice lines."""
    return clean_lines(read_lines(spark, data_dir))


def load_customers(
    spark: SparkSession, data_dir: str, with_revenue: bool = False
) -> DataFrame:
    """Load customer IDs and RFM features from the historical lines, falling back to a saved table if they are missing.

    `with_revenue` adds the exact `revenue`. When read from a saved table, it is limited to double precision.
    """
    if has_table(spark, data_dir, CUSTOMERS_TABLE) and not has_table(
        spark, data_dir, LINES_TABLE
    ):
        customers = read_customers(spark, data_dir).withColumn(
            "revenue", F.col("monetary_value").cast("decimal(38,4)")
        )
    else:
        customers = build_rfm_table(load_clean_lines(spark, data_dir))
    return customers.select(*RFM_COLUMNS, *["revenue"] * with_revenue)


def load_trimmed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer IDs and RFM features with outliers removed."""
    return trim_outliers(load_customers(spark, data_dir), RFM_FEATURES)


def load_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> Segmentation:
    """Load the customers in `data_dir` and segment them with `load_or_fit_segments`."""
    return load_or_fit_segments(load_customers(spark, data_dir), model_path)


def load_or_fit_segments(
    customers: DataFrame, model_path: str | None = None
) -> Segmentation:
    """Segment customers with the model at `model_path`, or fit the default two-segment model if no path is given."""
    if model_path is None:
        return fit_segmentation(customers)
    return Segmentation.from_model(
        SegmentModel.load(customers.sparkSession, model_path), customers
    )


def load_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    """Load all raw lines as a two-period timeline: the history, followed by the deduplicated feed."""
    feed = (
        read_feed(spark, data_dir)
        .select("line_id", *LINE_COLUMNS)
        .drop("description", "country")
        .distinct()
    )
    lines = read_lines(spark, data_dir).unionByName(feed, allowMissingColumns=True)
    return Timeline.of(
        lines, F.when(F.isnull("line_id"), HISTORY_PERIOD).otherwise(FEED_PERIOD)
    )
