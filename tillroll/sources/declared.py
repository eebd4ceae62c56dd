"""Parquet readers that apply a declared schema and fail if any file is missing a column.

Spark would read a missing column as nulls, and cleaning would then silently drop the file's rows. To detect
this, each column defaults to a sentinel value that never occurs in real data.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BooleanType, StructField, StructType

# SQL literals that mark a missing column, by data type. Each is outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "binary": "X'FFFFFFFFFFFFFF97'",
    "decimal(12,4)": "-99999999.9973BD",
    "double": "-1.7973E308D",
    "string": "'\U0010ffff absent'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000097'",
}
# Parquet footer statistics cannot rule out a sentinel of these types.
_TYPES_WITHOUT_FOOTER_CHECK = ("binary", "timestamp_ntz")
# Spark lists partition columns last, so this marker column separates them from the data columns.
_END_OF_FILE_COLUMNS = "_end_of_file_columns"


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with `schema`. Raise `ValueError`, naming the file and column, if a column is missing.

    Tasks check all files for sentinels. A valid file's statistics rule them out, so only its footer is read.
    Timestamp and binary columns would need a full scan, so they are checked lazily by the first job that reads them.
    """
    df = spark.read.schema(
        _with_sentinel_defaults(schema).add(_END_OF_FILE_COLUMNS, BooleanType())
    ).parquet(path)
    data_columns = df.dtypes[: df.columns.index(_END_OF_FILE_COLUMNS)]
    footer_checked_columns = [
        (name, dtype)
        for name, dtype in data_columns
        if dtype not in _TYPES_WITHOUT_FOOTER_CHECK
    ]
    invalid_df = df.filter(
        reduce(or_, [_is_column_missing(*column) for column in footer_checked_columns])
    )
    errors_df = invalid_df.select(
        F.coalesce(
            *[_missing_column_message(*column) for column in footer_checked_columns]
        ).alias("message")
    )
    if error := errors_df.orderBy("message").first():
        raise ValueError(error.message)
    return _with_missing_column_check(
        df, set(data_columns) - set(footer_checked_columns)
    ).drop(_END_OF_FILE_COLUMNS)


def stream_with_schema(
    reader: DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files with `schema`. The query fails, naming the file and column, if it reads a missing column."""
    stream_df = reader.schema(_with_sentinel_defaults(schema)).parquet(path)
    return _with_missing_column_check(stream_df, set(stream_df.dtypes))


def _with_sentinel_defaults(schema: StructType) -> StructType:
    defaults = [
        {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]}
        for field in schema
    ]
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=metadata)
            for field, metadata in zip(schema, defaults)
        ]
    )


def _is_column_missing(name: str, dtype: str) -> Column:
    return F.expr(f"`{name}` = {_MISSING_COLUMN_SENTINELS[dtype]}")


def _missing_column_message(name: str, dtype: str) -> Column:
    return F.when(
        _is_column_missing(name, dtype),
        F.concat("_metadata.file_path", F.lit(f" lacks the column {name}")),
    )


def _with_missing_column_check(
    df: DataFrame, columns_to_check: set[tuple[str, str]]
) -> DataFrame:
    """Strip the default-value metadata and make each of `columns_to_check` raise an error on its sentinel."""

    def build_column_expr(name: str, dtype: str) -> Column:
        if (name, dtype) not in columns_to_check:
            return F.col(name)
        return F.when(
            _is_column_missing(name, dtype),
            F.raise_error(_missing_column_message(name, dtype)),
        ).otherwise(F.col(name))

    return df.select(
        [
            build_column_expr(name, dtype).alias(name, metadata={})
            for name, dtype in df.dtypes
        ]
    )
