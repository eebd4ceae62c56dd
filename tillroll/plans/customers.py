"""Jobs that build the customer RFM table and trim its outliers.

`multiplier` is the IQR multiplier: the number of interquartile ranges between a quartile and its outlier bound.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import outliers
from tillroll.operators.outliers import IQR_MULTIPLIER, Trimming
from tillroll.operators.rfm import get_top_customers, build_rfm_table
from tillroll.plans.inputs import (
    load_clean_lines,
    load_customers,
    load_trimmed_customers,
)
from tillroll.schemas import RFM_FEATURES, RFM_TABLE_COLUMNS
from tillroll.storage.folders import resolve_output_folder
from tillroll.storage.scratch import scratch_scope


@scratch_scope()
def customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write each customer's recency, frequency and monetary value."""
    customers = build_rfm_table(load_clean_lines(spark, data_dir)).select(
        *RFM_TABLE_COLUMNS
    )
    return resolve_output_folder(spark, output_dir).write("customer_rfm", customers)


def top_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the highest-value customers and their RFM values, excluding cancelled purchases."""
    return get_top_customers(load_customers(spark, data_dir), count)


def top_customers_trimmed(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the highest-value customers after outlier trimming."""
    return get_top_customers(load_trimmed_customers(spark, data_dir), count)


def iqr_bounds(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute the exact quartiles and outlier bounds of each RFM feature over all customers."""
    return outliers.iqr_bounds(
        load_customers(spark, data_dir), RFM_FEATURES, multiplier
    )


def trim_outliers(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Filter out outlier customers by recency, then frequency, then monetary value."""
    return outliers.trim_outliers(
        load_customers(spark, data_dir), RFM_FEATURES, multiplier
    )


def outlier_customers(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the outlier customers excluded from segmentation, with the bound that each one violated."""
    customers = load_customers(spark, data_dir)
    return Trimming.fit(customers, RFM_FEATURES, multiplier).outliers(customers)


def approx_trim_fences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Trim outliers using approximate quartiles, write the remaining customers, and return an audit of each pass."""
    customers = load_customers(spark, data_dir)
    trimming = Trimming.fit(customers, RFM_FEATURES, multiplier, exact=False)
    resolve_output_folder(spark, output_dir).write(
        "trimmed_customers", trimming.apply(customers)
    )
    column_renames = {"rows_in": "customers_in", "rows_out": "customers_out"}
    return trimming.audit(customers).drop("iqr").withColumnsRenamed(column_renames)
