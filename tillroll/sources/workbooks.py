"""Load uploaded workbooks into typed invoice lines, a quarantine table and a load log.

Python tasks only extract cells, one file at a time. Casting, validation and routing use column expressions.
"""

from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.schemas import LINE_COLUMNS, LINE_SCHEMA, UPLOAD_SCHEMA
from tillroll.sizing import repartition_if_small
from tillroll.sources.xlsx import FirstSheet, Number, UnreadableWorkbook

# The required headers, in the same order as `LINE_COLUMNS`.
HEADERS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Excel serial dates count days from this epoch. Serials below 61 are unreliable because Excel treats 1900
# as a leap year; serial 2958465 is 31 December 9999.
SERIAL_EPOCH = "1899-12-30 00:00:00"
SERIAL_RANGE = (61, 2958465)

# Every file yields exactly one of these two sheet rows, which holds the file-level validation result.
UNREADABLE_ROW = 0
HEADER_ROW = 1

_ARROW_BATCH_ROWS = 4096
_CELL_SCHEMA = (
    "workbook_id bigint, file_name string, uploaded_at timestamp_ntz, "
    "sheet_row int, texts array<string>, is_number array<boolean>"
)


class WorkbookTables(NamedTuple):
    """The output tables of a workbook load."""

    lines: DataFrame
    quarantine: DataFrame
    load_log: DataFrame


def load_workbooks(
    uploads_df: DataFrame, write: Callable[[str, DataFrame], DataFrame]
) -> WorkbookTables:
    """Parse each upload once and write the three output tables with `write(name, df)`. The load log is written last."""
    parsed_df = parse_and_validate_rows(uploads_df).persist()
    try:
        return WorkbookTables(
            write("lines", get_valid_lines(parsed_df)),
            write("quarantine", get_rejections(parsed_df).hint("rebalance")),
            write("load_log", summarise_file_status(parsed_df)),
        )
    finally:
        parsed_df.unpersist()


def parse_and_validate_rows(uploads_df: DataFrame) -> DataFrame:
    """Return one typed row per file and per non-blank data row, with any error in `reason` and `column_name`."""
    cells_df = repartition_if_small(
        uploads_df.select(*UPLOAD_SCHEMA.names), "workbook_id"
    ).mapInArrow(_parse_workbook_batches, _CELL_SCHEMA)

    typed_columns = []
    missing_headers = []
    bad_cells = []
    for position, (header, field) in enumerate(zip(HEADERS, LINE_SCHEMA)):
        text = F.col("texts")[position]
        value = _cast_cell(
            text, F.col("is_number")[position], field.dataType.simpleString()
        )
        typed_columns.append(value.alias(field.name))
        missing_headers.append(F.when(text.isNull(), header))
        bad_cells.append(F.when(text.isNotNull() & F.col(field.name).isNull(), header))

    sheet_row = F.col("sheet_row")
    column_name = F.when(
        sheet_row == HEADER_ROW, F.coalesce(*missing_headers)
    ).otherwise(F.coalesce(*bad_cells))
    reason = (
        F.when(sheet_row == UNREADABLE_ROW, "unreadable")
        .when(F.col("column_name").isNull(), None)
        .when(sheet_row == HEADER_ROW, "bad_header")
        .otherwise("bad_cell")
    )
    typed_df = cells_df.select("*", *typed_columns).withColumn(
        "column_name", column_name
    )
    return typed_df.withColumn("reason", reason).drop("texts", "is_number")


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid invoice lines from `parse_and_validate_rows`, with their workbook ID and sheet row."""
    return parsed_df.filter(_is_valid_line()).select(
        "workbook_id", "sheet_row", *LINE_COLUMNS
    )


def get_rejections(parsed_df: DataFrame) -> DataFrame:
    """Return the files and rows rejected by `parse_and_validate_rows`."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        "workbook_id", "sheet_row", "file_name", "reason", "column_name"
    )


def summarise_file_status(parsed_df: DataFrame) -> DataFrame:
    """Return each file's load status and its valid and rejected row counts."""
    file_error = F.when(F.col("sheet_row") <= HEADER_ROW, F.col("reason"))
    return parsed_df.groupBy("workbook_id", "file_name", "uploaded_at").agg(
        F.coalesce(F.max(file_error), F.lit("loaded")).alias("status"),
        F.count_if(_is_valid_line()).alias("valid_lines"),
        F.count_if(F.col("reason") == "bad_cell").alias("rejected_rows"),
    )


def current_lines(tables: WorkbookTables) -> DataFrame:
    """Return the lines of the latest successfully loaded upload per file name, which supersedes earlier uploads."""
    latest_uploads_df = (
        tables.load_log.filter(F.col("status") == "loaded")
        .groupBy("file_name")
        .agg(
            F.max_by("workbook_id", F.struct("uploaded_at", "workbook_id")).alias(
                "workbook_id"
            )
        )
    )
    lines_df = join_lookup(tables.lines, latest_uploads_df, ["workbook_id"], "inner")
    return lines_df.select("file_name", "workbook_id", "sheet_row", *LINE_COLUMNS)


def _is_valid_line() -> Column:
    return (F.col("sheet_row") > HEADER_ROW) & F.col("reason").isNull()


def _cast_cell(text: Column, is_number: Column, data_type: str) -> Column:
    """Cast a cell to `data_type`, returning null if it is invalid. Text cells are never coerced to numbers."""
    if data_type == "string":
        return text
    number = F.when(is_number, text)
    if data_type != "timestamp_ntz":
        return number.try_cast(data_type)
    days = number.try_cast("decimal(27,20)")
    seconds = F.round(days * (24 * 60 * 60)).cast("bigint")
    epoch = F.lit(SERIAL_EPOCH).cast("timestamp_ntz")
    return F.when(
        days.between(*SERIAL_RANGE), F.timestamp_add("second", seconds, epoch)
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_metadata = batch.drop_columns("file_bytes")
        buffer = []
        buffered_rows = 0
        for file_index, content in enumerate(batch["file_bytes"]):
            for cells in _read_file_cells(content.as_py() or b""):
                row_metadata = file_metadata.take(pa.repeat(file_index, len(cells)))
                buffer.append(
                    pa.record_batch(
                        row_metadata.columns + cells.columns,
                        row_metadata.column_names + cells.column_names,
                    )
                )
                buffered_rows += len(cells)
                if buffered_rows >= _ARROW_BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)


def _read_file_cells(content: bytes) -> list[pa.RecordBatch]:
    """Read a file's required columns, buffering them in Arrow batches until the whole file has parsed successfully."""
    try:
        return list(_to_record_batches(_iter_line_cells(FirstSheet(content))))
    except UnreadableWorkbook:
        return list(_to_record_batches(iter([(UNREADABLE_ROW, [None] * len(HEADERS))])))


def _to_record_batches(
    rows: Iterator[tuple[int, list[str | None]]],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ARROW_BATCH_ROWS)):
        sheet_rows, cells = zip(*chunk)
        is_number = [[isinstance(cell, Number) for cell in row] for row in cells]
        yield pa.record_batch(
            {
                "sheet_row": pa.array(sheet_rows, pa.int32()),
                "texts": pa.array(cells, pa.list_(pa.string())),
                "is_number": pa.array(is_number, pa.list_(pa.bool_())),
            }
        )


def _iter_line_cells(sheet: FirstSheet) -> Iterator[tuple[int, list[str | None]]]:
    """Yield each row's number and its cells in the required columns, starting with the header row."""
    rows = sheet.rows()
    peeked_rows = list(islice(rows, 1))
    # The header is almost always stored first. Otherwise, finding it requires a separate pass.
    header = next(
        (
            cells
            for sheet_row, cells in chain(peeked_rows, sheet.rows())
            if sheet_row == HEADER_ROW
        ),
        {},
    )
    first_column_by_header = {
        name: column for column, name in sorted(header.items(), reverse=True)
    }
    columns = [first_column_by_header.get(name) for name in HEADERS]
    yield HEADER_ROW, [header.get(column) for column in columns]
    for sheet_row, cells in chain(peeked_rows, rows):
        if (
            sheet_row != HEADER_ROW
            and None not in columns
            and not cells.keys().isdisjoint(columns)
        ):
            yield sheet_row, [cells.get(column) for column in columns]
