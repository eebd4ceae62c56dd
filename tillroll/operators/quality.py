"""Data quality profiles. The number of input scans does not grow with the number of metrics reported."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_customer, is_free, total
from tillroll.operators.cleaning import (
    CANCELLATION,
    CANCELLED_PURCHASE,
    KEPT,
    NULL_CUSTOMER,
    ZERO_PRICE,
    with_fate,
)
from tillroll.operators.outliers import Trimming
from tillroll.operators.ranking import top_n_rows
from tillroll.operators.sales import aggregate_sales

# Cleaning stages in execution order, mapped to the `fate` values (cleaning outcomes) that each removes.
CLEANING_STAGES = {
    NULL_CUSTOMER: [NULL_CUSTOMER],
    CANCELLATION: [CANCELLATION, CANCELLED_PURCHASE],
    ZERO_PRICE: [ZERO_PRICE],
}


def get_earliest_lines(lines: DataFrame, n: int) -> DataFrame:
    """Return the first `n` lines by date, nulls last, breaking ties on the other columns from left to right.

    A cutoff is first computed from the date column alone, so the scan of the wide columns skips most row groups.
    """
    date = F.col("invoice_date")
    earliest_dates = lines.select(date).dropna().orderBy(date).limit(n)
    date_count, cutoff = earliest_dates.agg(
        F.count("*"), F.max(date).cast("string")
    ).first()
    if date_count == n:
        lines = lines.filter(
            date <= F.lit(cutoff).cast(lines.schema["invoice_date"].dataType)
        )
    order_by = [
        F.asc_nulls_last(name)
        for name in dict.fromkeys(["invoice_date", *lines.columns])
    ]
    return top_n_rows(lines, order_by, n)


def count_where(df: DataFrame, **predicates: Column) -> DataFrame:
    """Return a single row with the number of rows matching each named predicate."""
    return df.agg(
        *[F.count_if(predicate).alias(name) for name, predicate in predicates.items()]
    )


def count_row_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return reduce(add, [F.col(name).isNull().cast("int") for name in columns])


def null_counts(lines: DataFrame) -> DataFrame:
    """Count nulls per column and in total, before (`raw`) and after (`handled`) missing-value handling."""
    raw_checks = {name: F.col(name).isNull() for name in lines.columns}
    handled_checks = {
        name: is_null & has_customer() for name, is_null in raw_checks.items()
    }
    handled_checks["description"] = F.lit(False)
    rows = []
    for stage, checks in {"raw": raw_checks, "handled": handled_checks}.items():
        counts = {name: F.count_if(is_null) for name, is_null in checks.items()}
        total_nulls = reduce(add, counts.values())
        rows += [
            {
                "stage": stage,
                "column_name": name,
                "null_count": count,
                "total_nulls": total_nulls,
            }
            for name, count in counts.items()
        ]
    return _aggregate_into_rows(lines, rows)


def quantity_checks(lines: DataFrame) -> DataFrame:
    """Count quantity and price anomalies in lines with a customer ID.

    Reports negative quantities before cancellations are removed, and non-positive quantities and zero prices after.
    """
    is_retained = F.col("fate").isin(ZERO_PRICE, KEPT)
    return count_where(
        with_fate(lines.filter(has_customer())),
        line_count=F.lit(True),
        negative_before=F.col("fate") == CANCELLATION,
        non_positive_after=is_retained & (F.col("quantity") <= 0),
        zero_price_after=is_retained & is_free(),
    )


def table_info(df: DataFrame, stage_filters: Mapping[str, Column]) -> DataFrame:
    """Return each column's data type, row count and non-null count for the rows matching each stage filter."""
    rows = [
        {
            "stage": stage,
            "column_name": name,
            "data_type": data_type,
            "row_count": F.count_if(in_stage),
            "non_null_count": F.count_if(in_stage & F.col(name).isNotNull()),
        }
        for stage, in_stage in stage_filters.items()
        for name, data_type in df.dtypes
    ]
    return _aggregate_into_rows(df, rows)


def removal_audit(
    sales_by_outcome: DataFrame, customers: DataFrame, trimming: Trimming
) -> DataFrame:
    """Report input and output counts: lines for each cleaning stage, then customers for each trimming pass.

    `sales_by_outcome` is the output of `with_fate`, aggregated with `fate` as a grouping key.
    """
    stages, rows_in = [], total("line_count")
    for stage_no, (stage, outcomes) in enumerate(CLEANING_STAGES.items(), 1):
        rows_out = rows_in - total(
            F.when(F.col("fate").isin(outcomes), F.col("line_count"))
        )
        stages.append(
            {
                "stage_no": stage_no,
                "stage": stage,
                "rows_in": rows_in,
                "rows_out": rows_out,
            }
        )
        rows_in = rows_out
    trimming_audit_df = trimming.audit(customers).selectExpr(
        f"pass_no + {len(stages)} AS stage_no",
        "feature AS stage",
        "rows_in",
        "rows_out",
    )
    audit_df = _aggregate_into_rows(sales_by_outcome, stages).unionByName(
        trimming_audit_df
    )
    return audit_df.selectExpr(
        "stage_no", "stage", "rows_in", "rows_in - rows_out AS rows_removed", "rows_out"
    )


def monthly_reconciliation(lines: DataFrame) -> DataFrame:
    """Return the line count and value per month and cleaning outcome. The totals reconcile with the raw table."""
    month = F.trunc(F.col("invoice_date").cast("date"), "month").alias("month")
    return aggregate_sales(with_fate(lines), month, "fate").select(
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("undated")).alias(
            "invoice_month"
        ),
        "fate",
        "line_count",
        F.col("revenue").alias("total_value"),
    )


def _aggregate_into_rows(
    df: DataFrame, rows: Sequence[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Compute all aggregates in `rows` in a single aggregation. The rows are returned even if `df` is empty."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
