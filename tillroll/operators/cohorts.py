"""Helpers for fitting multiple populations and columns in a single pass over the data.

A DataFrame may have a zero-based integer `cohort` column. The statistical operators then treat each cohort as
a separate population, such as a country, a processing stage or a candidate cluster count. Without the column,
all rows belong to cohort 0. Parameters are stored per cohort, so callers should keep the number of cohorts small.

A *series* is one column of one cohort.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import nested_literal, lookup_by_index

COHORT = "cohort"

T = TypeVar("T")
# One fitted value for each column name and cohort that has data.
Fitted = dict[str, dict[int, T]]


def get_cohort_column(df: DataFrame) -> Column:
    """Return the cohort column, or a literal 0 if it is absent."""
    return F.col(COHORT) if COHORT in df.columns else F.lit(0)


def lookup_by_cohort(
    df: DataFrame, values: Mapping[int, Any], data_type: str
) -> Column:
    """Look up the value for each row's cohort, returning null if the cohort has no entry."""
    return lookup_by_index(values, get_cohort_column(df), data_type)


def unpivot_to_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into (`series`, `value`) rows, dropping nulls and NaNs."""
    base_index = f"{COHORT} * {len(columns)}" if COHORT in df.columns else 0
    structs = [
        f"struct({base_index} + {offset} AS series, double(`{name}`) AS value)"
        for offset, name in enumerate(columns)
    ]
    return df.selectExpr(f"inline(array({', '.join(structs)}))").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def group_series_results(
    per_series: Mapping[int, T], columns: Sequence[str]
) -> Fitted[T]:
    """Group results keyed by `unpivot_to_series` series id by column and cohort."""
    fitted = {name: {} for name in columns}
    for series, result in per_series.items():
        cohort, column_index = divmod(series, len(columns))
        fitted[columns[column_index]][cohort] = result
    return fitted


def decode_series(
    result: DataFrame, source: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace `series` with its `feature` name and, if `source` has cohorts, its cohort."""
    feature = nested_literal(columns, "array<string>")[
        F.col("series") % len(columns)
    ].alias("feature")
    cohort_cols = (
        [F.expr(f"int(series div {len(columns)})").alias(COHORT)]
        if COHORT in source.columns
        else []
    )
    return result.select(*cohort_cols, feature, "*").drop("series")


def apply_as_cohorts(
    operator: Callable[[DataFrame], DataFrame],
    tables: Mapping[str, DataFrame],
    label_col: str,
) -> DataFrame:
    """Run a cohort-aware operator once over the union of named tables, adding their names as `label_col`."""
    cohort_dfs = [
        df.withColumn(COHORT, F.lit(cohort))
        for cohort, df in enumerate(tables.values())
    ]
    result = operator(reduce(DataFrame.unionByName, cohort_dfs))
    table_name = nested_literal(list(tables), "array<string>")[F.col(COHORT)]
    return result.select(table_name.alias(label_col), "*").drop(COHORT)
