"""Jobs that clean the invoice lines and audit the cancellations."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.lines import line_value
from tillroll.operators import cancellations
from tillroll.operators.cleaning import add_derived_columns, require_clean
from tillroll.operators.outliers import IQR_MULTIPLIER, iqr_filter
from tillroll.plans.inputs import load_clean_lines
from tillroll.sources.tables import read_lines
from tillroll.storage.folders import resolve_output_folder
from tillroll.storage.scratch import scratch_scope


@scratch_scope()
def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean lines, excluding missing customers, cancellations, cancelled purchases and zero prices."""
    clean_df = resolve_output_folder(spark, output_dir).write(
        "clean_lines", load_clean_lines(spark, data_dir)
    )
    return require_clean(clean_df)


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean lines with calendar columns and the line value added."""
    return add_derived_columns(load_clean_lines(spark, data_dir))


def trim_line_values(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the clean lines whose value lies within the IQR fences of all line values."""
    lines_df = load_clean_lines(spark, data_dir).withColumn("total_value", line_value())
    return iqr_filter(lines_df, "total_value", multiplier)


def cancellation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cancellations by known customers, largest first."""
    return cancellations.list_cancellations(read_lines(spark, data_dir))


def cancellation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose customer and product each appear in at least one cancellation."""
    return cancellations.filter_candidate_lines(read_lines(spark, data_dir))


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to every purchase that it cancels."""
    return cancellations.match_cancellations(read_lines(spark, data_dir))


def cancelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that cancellation handling removes."""
    return cancellations.list_removed_lines(read_lines(spark, data_dir))


def cancellation_impact_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returned units, unmatched returns and removed revenue per product."""
    return cancellations.impact_by_product(read_lines(spark, data_dir))
