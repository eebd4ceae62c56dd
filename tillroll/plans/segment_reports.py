"""Jobs that profile the segments and their invoice lines.

`model` is the path to a saved `segment_model`. If omitted, a job first fits the default two-segment model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.lines import has_customer
from tillroll.incremental.backfill import (
    build_monthly_snapshots,
    build_monthly_timeline,
)
from tillroll.operators import segment_reports
from tillroll.operators.cleaning import Cleaner
from tillroll.operators.distributions import scatter_grid
from tillroll.operators.rfm import build_rfm_table
from tillroll.operators.sales import aggregate_sales
from tillroll.operators.segmentation import SegmentModel
from tillroll.plans.inputs import load_clean_lines, load_segments, load_or_fit_segments
from tillroll.schemas import RFM_FEATURES
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_lines
from tillroll.storage.folders import resolve_output_folder
from tillroll.storage.scratch import materialize, scratch_scope


@scratch_scope()
def label_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write every clean line with its customer's segment label, which is null for outlier customers."""
    cleaner = Cleaner.of(read_lines(spark, data_dir).filter(has_customer()))
    labels = _label_customers(cleaner.clean(), model).select(
        "customer_id", "cluster_id"
    )
    return resolve_output_folder(spark, output_dir).write(
        "labelled_lines", cleaner.clean(labels)
    )


def cluster_means(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute each segment's size and mean recency, frequency and monetary value."""
    return segment_reports.means(load_segments(spark, data_dir, model).members())


def cluster_profile(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute the mean and exact quartiles of recency, frequency and monetary value per segment."""
    return segment_reports.profile_clusters(
        load_segments(spark, data_dir, model).members()
    )


def top_customers_per_cluster(
    spark: SparkSession, data_dir: str, count: int = 3, model: str | None = None
) -> DataFrame:
    """Return the highest-value customers in each segment."""
    return segment_reports.get_top_members(
        load_segments(spark, data_dir, model).members(), count
    )


def segment_revenue_share(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute the revenue share of each segment and of the unassigned outlier customers."""
    return segment_reports.revenue_share(
        _label_customers(load_clean_lines(spark, data_dir), model)
    )


def segment_history(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute month-end sizes and feature means for each segment and for the outliers, using one fixed model."""
    timeline = build_monthly_timeline(read_lines(spark, data_dir))
    fixed_model, snapshots = run_concurrently(
        spark,
        lambda: (
            SegmentModel.load(spark, model)
            if model
            else load_or_fit_segments(build_rfm_table(timeline.sales())).model
        ),
        lambda: build_monthly_snapshots(timeline),
    )
    segment = segment_reports.segment_name("outlier").alias("segment")
    return segment_reports.means(
        fixed_model.score(snapshots), by=["month_end", segment]
    )


def segment_scatter_grid(
    spark: SparkSession, data_dir: str, bins: int = 20, model: str | None = None
) -> DataFrame:
    """Bin segmented customers by their RFM features for a scatter plot with one point per grid cell."""
    members = load_segments(spark, data_dir, model).members()
    return scatter_grid(members, RFM_FEATURES, "cluster_id", bins).withColumnRenamed(
        "value_count", "customer_count"
    )


def cluster_lines_by_country(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count invoice lines by segment and country."""
    return segment_reports.lines_by_country(
        _load_labelled_sales(spark, data_dir, model, "country")
    )


def cluster_lines_by_month(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count invoice lines by segment and month of the year, including months with no lines."""
    month = F.month("invoice_date").alias("month")
    return segment_reports.lines_by_month(
        _load_labelled_sales(spark, data_dir, model, month)
    )


def cluster_lines_by_weekday(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count invoice lines by segment and day of the week, including days with no lines."""
    weekday = F.weekday("invoice_date").alias("weekday")
    return segment_reports.lines_by_weekday(
        _load_labelled_sales(spark, data_dir, model, weekday)
    )


def cluster_lines_by_hour(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count invoice lines by segment and hour of the day."""
    hour = F.hour("invoice_date").alias("hour")
    return segment_reports.lines_by_hour(
        _load_labelled_sales(spark, data_dir, model, hour)
    )


def _load_labelled_sales(
    spark: SparkSession, data_dir: str, model: str | None, grain: Column | str
) -> DataFrame:
    """Aggregate sales by customer and `grain`, and attach cluster labels.

    The model fit and the report share this aggregate, so the lines are cleaned only once.
    """
    sales = materialize(
        aggregate_sales(load_clean_lines(spark, data_dir), "customer_id", grain)
    )
    return segment_reports.with_cluster_labels(sales, _label_customers(sales, model))


def _label_customers(sales: DataFrame, model: str | None) -> DataFrame:
    return load_or_fit_segments(build_rfm_table(sales), model).all_customers()
