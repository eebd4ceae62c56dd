"""Column-level profiling of uploaded workbooks, before loading or validation."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.sizing import repartition_if_small
from tillroll.sources.workbooks import (
    HEADER_ROW,
    SERIAL_EPOCH,
    SERIAL_RANGE,
    UNREADABLE_ROW,
)
from tillroll.sources.xlsx import (
    Boolean,
    FirstSheet,
    IsoDate,
    Number,
    UnreadableWorkbook,
)

DATE_HEADER = "InvoiceDate"
# Days from `SERIAL_EPOCH` to 1904-01-01, the epoch of the 1904 date system.
DAYS_TO_1904 = 1462
CELL_TYPE_NAMES = {
    Number: "number",
    str: "text",
    Boolean: "boolean",
    IsoDate: "iso_date",
}

_SECONDS_PER_DAY = 24 * 60 * 60
_ARROW_BATCH_ROWS = 2**14
_CELL_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "date_system": pa.int32(),
        "sheet_row": pa.int32(),
        "column_no": pa.int32(),
        "opens_row": pa.bool_(),
        "kind": pa.string(),
        "text": pa.string(),
    }
)


def profile_columns(uploads_df: DataFrame) -> DataFrame:
    """Return the header and data cell counts by type for each used column of each readable workbook's first sheet.

    The InvoiceDate column also gets its date range, using the workbook's `date_system` and including ISO date
    cells. This reveals the files that the loader, which only supports 1900-based serial dates, would misread.
    """
    files_df = repartition_if_small(
        uploads_df.select("workbook_id", "file_bytes"), "workbook_id"
    )
    cells_df = files_df.mapInArrow(
        _parse_workbook_batches, from_arrow_schema(_CELL_SCHEMA)
    )
    sheet_row = F.col("sheet_row")
    cell_type = F.col("kind")
    is_data_row = sheet_row > HEADER_ROW
    type_counts = {
        f"{name}_count": F.count_if(is_data_row & (cell_type == name))
        for name in CELL_TYPE_NAMES.values()
    }
    column_stats_df = (
        cells_df.withColumn("date", F.when(is_data_row, _parse_cell_date()))
        .groupBy("workbook_id", "column_no", "date_system")
        .agg(
            F.max(
                F.when((sheet_row == HEADER_ROW) & (cell_type == "text"), F.col("text"))
            ).alias("header"),
            *[count.alias(name) for name, count in type_counts.items()],
            F.count_if(is_data_row & F.col("opens_row")).alias("rows_opened"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("sheet_row").alias("first_row"),
        )
    )
    workbook_window = Window.partitionBy("workbook_id")
    profile_df = column_stats_df.select(
        "workbook_id",
        "column_no",
        "header",
        (
            F.sum("rows_opened").over(workbook_window) - sum(map(F.col, type_counts))
        ).alias("null_count"),
        *type_counts,
        "date_system",
        *[
            F.when(F.col("header") == DATE_HEADER, F.col(name)).alias(name)
            for name in ("first_date", "last_date")
        ],
        (F.min("first_row").over(workbook_window) > UNREADABLE_ROW).alias(
            "is_readable"
        ),
    )
    return profile_df.where("is_readable").drop("is_readable")


def _parse_cell_date() -> Column:
    """Parse a numeric or ISO date cell as a timestamp rounded to seconds, or null if its day is outside `SERIAL_RANGE`."""
    epoch = F.lit(SERIAL_EPOCH).cast("timestamp_ntz")
    text = F.col("text")
    epoch_offset = F.when(
        F.col("date_system") == 1904, DAYS_TO_1904 * _SECONDS_PER_DAY
    ).otherwise(0)
    serial_seconds = (
        F.round(text.try_cast("decimal(27,20)") * _SECONDS_PER_DAY) + epoch_offset
    )
    iso_seconds = F.round(
        (text.try_cast("timestamp_ntz") - epoch).cast("decimal(20,6)")
    )
    seconds = (
        F.when(F.col("kind") == "number", serial_seconds)
        .when(F.col("kind") == "iso_date", iso_seconds)
        .cast("bigint")
    )
    return F.when(
        F.floor(seconds / _SECONDS_PER_DAY).between(*SERIAL_RANGE),
        F.timestamp_add("second", seconds, epoch),
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    files = (
        pair
        for batch in batches
        for pair in zip(batch["workbook_id"], batch["file_bytes"])
    )
    cells = (
        cell
        for workbook_id, content in files
        for cell in _iter_cells(workbook_id.as_py(), content.as_py() or b"")
    )
    while chunk := list(islice(cells, _ARROW_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=_CELL_SCHEMA)


def _iter_cells(workbook_id: int, content: bytes) -> Iterator[tuple]:
    """Yield cells as they are parsed. If the file is corrupt, a final `UNREADABLE_ROW` record invalidates them."""
    try:
        sheet = FirstSheet(content)
        for sheet_row, cells in sheet.rows():
            for position, (column_no, cell) in enumerate(cells.items()):
                cell_type = CELL_TYPE_NAMES[type(cell)]
                text = cell if sheet_row == HEADER_ROW or cell_type != "text" else None
                yield workbook_id, sheet.date_system, sheet_row, column_no, position == 0, cell_type, text
    except UnreadableWorkbook:
        yield workbook_id, None, UNREADABLE_ROW, None, False, None, None
