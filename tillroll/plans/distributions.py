"""Jobs that describe the distributions of customer features and line values."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.lines import line_value
from tillroll.operators import distributions
from tillroll.operators.outliers import Trimming
from tillroll.plans.inputs import (
    load_clean_lines,
    load_customers,
    load_trimmed_customers,
)
from tillroll.schemas import RFM_FEATURES


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each RFM feature, before and after outlier trimming."""
    return _before_and_after_trimming(spark, data_dir, distributions.box_stats)


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each RFM feature with automatic binning, before and after outlier trimming."""
    bins = _before_and_after_trimming(spark, data_dir, distributions.histogram)
    return bins.withColumnRenamed("value_count", "customer_count")


def histogram_fifty_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each RFM feature after outlier trimming."""
    bins = distributions.histogram(
        load_trimmed_customers(spark, data_dir), RFM_FEATURES, bins=50
    )
    return bins.withColumnRenamed("value_count", "customer_count")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each RFM feature, before and after outlier trimming."""
    return _before_and_after_trimming(spark, data_dir, distributions.kernel_density)


def approx_line_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and exact range of clean line values per country."""
    quartiles = distributions.approx_quartiles(
        load_clean_lines(spark, data_dir), line_value(), "country"
    )
    return quartiles.withColumnRenamed("value_count", "line_count")


def _before_and_after_trimming(
    spark: SparkSession,
    data_dir: str,
    describe: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    customers = load_customers(spark, data_dir)
    return Trimming.fit(customers, RFM_FEATURES).before_and_after(customers, describe)
