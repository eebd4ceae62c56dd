"""Helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.plans import sql
from tillroll.schemas import FEED_SCHEMA, LINE_SCHEMA, UPLOAD_SCHEMA
from tillroll.sources.tables import FEED_TABLE, LINES_TABLE, UPLOADS_TABLE

SCHEMAS = {
    LINES_TABLE: LINE_SCHEMA,
    FEED_TABLE: FEED_SCHEMA,
    UPLOADS_TABLE: UPLOAD_SCHEMA,
}


def line(
    customer=1, code="A", quantity=1, price="1", date="2021-01-04 10:00", **others
) -> dict:
    """Build an invoice line. Keyword arguments in `others` override columns by name."""
    return {
        "invoice_no": "1001",
        "stock_code": code,
        "description": "mug",
        "quantity": quantity,
        "invoice_date": date and datetime.fromisoformat(date),
        "unit_price": None if price is None else Decimal(price),
        "customer_id": customer,
        "country": "Norland",
        **others,
    }


def make_feed_row(line_id: int, row: dict, posted_at: str = "2022-01-03 09:00") -> dict:
    """Build a feed record by adding a line ID and posting timestamp to an invoice line."""
    return {"line_id": line_id, "posted_at": datetime.fromisoformat(posted_at), **row}


def create_lines_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = LINE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def append_parquet_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append `rows` to an input table as a new Parquet file."""
    table_dir = data_dir / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    # Write to a temporary file and rename it so that a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*')))}.parquet"
    )


def write_inputs(
    data_dir: Path, lines: Iterable[dict] = (), feed: Iterable[dict] = (), uploads=()
) -> str:
    for table_name, rows in {
        LINES_TABLE: lines,
        FEED_TABLE: feed,
        UPLOADS_TABLE: uploads,
    }.items():
        append_parquet_file(data_dir, table_name, rows)
    return str(data_dir)


def run_sql(
    statement_name: str,
    data_dir: str | Path,
    views: Mapping[str, pa.Table] | None = None,
) -> pa.Table:
    """Run a named SQL statement in DuckDB. Entries in `views` override input tables or other statements."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.register(
                table_name.removesuffix(".parquet"),
                pq.read_table(Path(data_dir, table_name)),
            )
        for view_name, arrow_table in (views or {}).items():
            conn.register(view_name, arrow_table)
        return conn.sql(
            sql.render_statement(statement_name, views or ())
        ).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, rounding floats in the sort key so that small errors do not affect the order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return (
            len(non_float_keys),
            non_float_keys,
            [round(value, 6) for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match as multisets: floats within `tolerance` (relative or absolute), other values exactly."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            are_floats = isinstance(a, float) and isinstance(b, float)
            is_match = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if are_floats
                else a == b
            )
            assert is_match, f"{actual_row} instead of {expected_row}"
