"""Additive measures over clean lines, used by every customer and revenue report.

Reports accept *sales*: either clean lines or their aggregates. A job with several reports pre-aggregates
the lines so that the line table is scanned and joined only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import line_value, total


def aggregate_sales(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate sales to the given grain. Measures that the caller does not use are never computed.

    `invoice_date` is the latest in the group, `line_count` counts all lines, `frequency` counts lines with an
    invoice number, and `revenue` is the exact sum of the line values.
    """
    if "line_count" in sales.columns:
        line_count = total("line_count")
        frequency = total("frequency")
        revenue = total("revenue")
    else:
        line_count = F.count("*")
        frequency = F.count("invoice_no")
        revenue = total(line_value())
    return sales.groupBy(*group_cols).agg(
        F.max("invoice_date").alias("invoice_date"),
        line_count.alias("line_count"),
        frequency.alias("frequency"),
        revenue.alias("revenue"),
    )


def aggregate_hourly_sales(sales: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate sales by customer, country and hour. This grain (about one row per invoice) supports every report."""
    day = F.col("invoice_date").cast("date").alias("day")
    hour = F.hour("invoice_date").alias("hour")
    return aggregate_sales(
        sales, *extra_group_cols, "customer_id", "country", day, hour
    ).drop("day", "hour")


def to_signed_sales(lines: DataFrame, sign: int) -> DataFrame:
    """Convert lines to sales deltas that add to the totals (`sign` 1) or subtract from them (`sign` -1)."""
    return lines.select(
        "customer_id",
        "country",
        "invoice_date",
        F.lit(sign).alias("line_count"),
        F.when(F.col("invoice_no").isNotNull(), sign).alias("frequency"),
        (line_value() * sign).alias("revenue"),
    )
