"""Streaming ingestion of uploaded spreadsheets."""

from pyspark.sql import DataFrame

from tillroll.incremental.workbooks import WorkbookStore
from tillroll.storage.folders import TableFolder
from tillroll.streaming.live_table import LiveTable


def load_log(uploads: DataFrame, folder: TableFolder) -> LiveTable:
    """Build a live table that loads each upload once into a `WorkbookStore` and exposes the per-file load log."""
    store = WorkbookStore(folder)
    writer = uploads.writeStream.foreachBatch(lambda batch_df, _: store.load(batch_df))
    return LiveTable(folder, writer, lambda: store.tables().load_log)
