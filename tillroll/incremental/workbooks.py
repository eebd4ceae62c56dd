"""Incremental ingestion of invoice lines from uploaded spreadsheets."""

from pyspark.sql import DataFrame

from tillroll.operators.narrowing import filter_new_rows
from tillroll.schemas import LINE_SCHEMA
from tillroll.sources.workbooks import WorkbookTables, current_lines, load_workbooks
from tillroll.storage.batches import BatchTable
from tillroll.storage.folders import TableFolder
from tillroll.storage.scratch import scratch_scope


class WorkbookStore:
    """Stores the lines, quarantine and load log tables for all uploads.

    The load log is written last and acts as the batch's commit marker. It also determines the current upload
    for each file name, so a corrected file supersedes its earlier lines without rewriting any stored data.
    """

    def __init__(self, folder: TableFolder):
        schemas = {
            "lines": f"workbook_id bigint, sheet_row int, {LINE_SCHEMA.toDDL()}",
            "quarantine": "workbook_id bigint, sheet_row int, file_name string, reason string, column_name string",
            "load_log": (
                "workbook_id bigint, file_name string, uploaded_at timestamp_ntz, "
                "status string, valid_lines bigint, rejected_rows bigint"
            ),
        }
        self._tables = {
            name: BatchTable(folder.subfolder(name), schema)
            for name, schema in schemas.items()
        }

    @scratch_scope()
    def load(self, uploads: DataFrame) -> None:
        """Load the uploads that are not yet in the load log."""
        load_log = self._tables["load_log"]
        batch = load_log.last_batch() + 1
        new_uploads = filter_new_rows(uploads, load_log.read(), ["workbook_id"])
        load_workbooks(
            new_uploads, lambda name, df: self._tables[name].write(batch, df)
        )

    def tables(self) -> WorkbookTables:
        """Return all committed data, including superseded uploads."""
        committed = self._tables["load_log"].batches()
        return WorkbookTables(
            **{
                name: table.read(committed).drop("batch")
                for name, table in self._tables.items()
            }
        )

    def current_lines(self) -> DataFrame:
        """Return the lines from the latest accepted upload of each file name."""
        return current_lines(self.tables())
