"""Revenue reports over sales (clean lines or their aggregates). Null grouping keys are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_name, month_name
from tillroll.operators.ranking import top_n_rows, report_row_number, with_sort_position
from tillroll.operators.sales import aggregate_sales


def by_country(sales: DataFrame) -> DataFrame:
    """Return revenue per country, ranked in descending order. Country names are matched exactly."""
    totals = aggregate_sales(sales.filter(F.col("country").isNotNull()), "country")
    position = report_row_number(F.desc("revenue"), "country")
    return totals.select("country", "revenue", position.alias("sort_position"))


def by_month(sales: DataFrame) -> DataFrame:
    """Return revenue per calendar month across all years, with the alphabetical rank of each month name."""
    totals = aggregate_sales(
        _drop_null_dates(sales), F.month("invoice_date").alias("month_no")
    )
    report_df = totals.select(
        "month_no", month_name(F.col("month_no")).alias("month_name"), "revenue"
    )
    return report_df.withColumn("name_position", report_row_number("month_name"))


def by_weekday(sales: DataFrame) -> DataFrame:
    """Return revenue per day of the week, with the alphabetical rank of each day name."""
    totals = aggregate_sales(
        _drop_null_dates(sales), F.weekday("invoice_date").alias("day_of_week")
    )
    report_df = totals.select(
        "day_of_week", day_name(F.col("day_of_week")).alias("day_name"), "revenue"
    )
    return report_df.withColumn("name_position", report_row_number("day_name"))


def average_by_weekday(sales: DataFrame) -> DataFrame:
    """Return each weekday's mean revenue over the ISO week numbers in which it has sales, combining all years."""
    subtotals = aggregate_sales(
        _drop_null_dates(sales),
        F.weekofyear("invoice_date").alias("iso_week"),
        F.weekday("invoice_date").alias("day_of_week"),
    )
    return subtotals.groupBy("day_of_week").agg(
        day_name(F.col("day_of_week")).alias("day_name"),
        F.count("*").cast("int").alias("week_count"),
        (F.sum("revenue").cast("double") / F.count("*")).alias("avg_revenue"),
    )


def by_customer(sales: DataFrame) -> DataFrame:
    """Return each customer's revenue and rank, breaking ties by ascending customer ID."""
    totals = aggregate_sales(sales, "customer_id").select("customer_id", "revenue")
    return with_sort_position(totals, [F.desc("revenue"), "customer_id"])


def build_overview_reports(sales: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """Build the country, month, weekday and top-customer reports with a common schema, keyed by report name."""
    top_customers = top_n_rows(
        aggregate_sales(sales, "customer_id"), [F.desc("revenue"), "customer_id"], top_n
    )
    reports = {
        "country": (by_country(sales), "sort_position", "country"),
        "month": (by_month(sales), "month_no", "month_name"),
        "weekday": (by_weekday(sales), "day_of_week + 1", "day_name"),
        "top_customer": (top_customers, "sort_position", "string(customer_id)"),
    }
    return {
        name: df.selectExpr(
            f"'{name}' AS report",
            f"{position} AS sort_position",
            f"{label} AS group_label",
            "revenue",
        )
        for name, (df, position, label) in reports.items()
    }


def _drop_null_dates(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("invoice_date").isNotNull())
