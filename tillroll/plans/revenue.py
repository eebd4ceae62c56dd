"""Revenue reports over the clean lines, including those of outlier customers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import revenue
from tillroll.plans.inputs import load_clean_lines


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country, in descending order."""
    return revenue.by_country(load_clean_lines(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month of the year, with both calendar and alphabetical ordering."""
    return revenue.by_month(load_clean_lines(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per day of the week, with both calendar and alphabetical ordering."""
    return revenue.by_weekday(load_clean_lines(spark, data_dir))


def avg_revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per day of the week, averaged over the weeks of the year."""
    return revenue.average_by_weekday(load_clean_lines(spark, data_dir))


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue."""
    return revenue.by_customer(load_clean_lines(spark, data_dir))
