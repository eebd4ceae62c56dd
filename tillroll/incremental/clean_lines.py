"""The clean line table, updated incrementally from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.incremental.ledger import HISTORY_BATCH, CancellationLedger
from tillroll.operators.cleaning import handle_missing_values, filter_priced_purchases
from tillroll.schemas import LINE_COLUMNS, LINE_SCHEMA
from tillroll.storage.batches import BatchTable
from tillroll.storage.folders import TableFolder


class CleanLineTable:
    """A merge-on-read table equivalent to cleaning the history and all merged feed lines together.

    A few cancellations can affect every file of the history, so a merge does not rewrite files. It appends
    its new lines and deleted keys (equality deletes), which are applied at read time. Call `compact` to
    merge both into a new base when the rewrite is worth the cost.
    """

    def __init__(self, folder: TableFolder):
        self._base = BatchTable(
            folder.subfolder("base"), f"line_id bigint, {LINE_SCHEMA.toDDL()}"
        )
        self._ledger = CancellationLedger(folder, LINE_COLUMNS)

    def create(self, history: DataFrame) -> None:
        """Clean and write the raw history if it is not stored yet. Historical lines have a null `line_id`."""
        self._ledger.open(history)
        if not self._base.batches():
            purchases = filter_priced_purchases(
                handle_missing_values(history)
            ).withColumn("line_id", F.lit(None))
            self._base.write(
                HISTORY_BATCH, self._ledger.uncancelled(purchases, [HISTORY_BATCH])
            )

    def merge(self, feed_lines: DataFrame) -> None:
        """Insert a batch's new clean lines, and delete the stored purchases that it cancels."""
        self._ledger.record(handle_missing_values(feed_lines))

    def read(self) -> DataFrame:
        """Return the current lines: the latest base with subsequent inserts and deletes applied."""
        base_batches = self._base.batches()[-1:]
        delta_batches = self._ledger.batches(
            after=max(base_batches, default=HISTORY_BATCH)
        )
        lines = (
            self._base.read(base_batches)
            .drop("batch")
            .unionByName(self._ledger.accepted(delta_batches))
        )
        return self._ledger.uncancelled(lines, delta_batches)

    def compact(self) -> None:
        """Write the current lines as a new base that can be read without a join."""
        if delta_batches := self._ledger.batches(after=self._base.last_batch()):
            self._base.write(delta_batches[-1], self.read())
