"""Jobs that profile the data and audit the rows removed by cleaning and outlier trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.operators.cleaning import KEPT, with_fate
from tillroll.operators.outliers import Trimming
from tillroll.operators.rfm import build_rfm_table
from tillroll.operators.sales import aggregate_sales
from tillroll.plans.inputs import load_customers
from tillroll.schemas import RFM_FEATURES
from tillroll.sources.tables import read_lines
from tillroll.storage.scratch import materialize


def preview_lines(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the earliest raw lines, breaking ties on the remaining columns from left to right."""
    return quality.get_earliest_lines(read_lines(spark, data_dir), count)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and in total, before and after null handling."""
    return quality.null_counts(read_lines(spark, data_dir))


def quantity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that fail the quantity and price checks, before and after cancellations are removed."""
    return quality.quantity_checks(read_lines(spark, data_dir))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and clean revenue by month and removal reason."""
    return quality.monthly_reconciliation(read_lines(spark, data_dir))


def customer_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, data types and completeness of the customer table before and after outlier trimming."""
    customers = load_customers(spark, data_dir)
    trimming = Trimming.fit(customers, RFM_FEATURES)
    return quality.table_info(
        customers, {"all": F.lit(True), "trimmed": trimming.keeps(customers)}
    )


def removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input and removed row counts for each cleaning stage and trimming pass."""
    tagged_sales = materialize(
        aggregate_sales(with_fate(read_lines(spark, data_dir)), "fate", "customer_id")
    )
    customers = build_rfm_table(tagged_sales.filter(F.col("fate") == KEPT))
    return quality.removal_audit(
        tagged_sales, customers, Trimming.fit(customers, RFM_FEATURES)
    )
