"""Small aggregate tables of running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import total
from tillroll.storage.batches import BatchTable
from tillroll.storage.folders import TableFolder


class RunningTotals:
    """Running sums by low-cardinality keys, such as day, hour or country. All non-key columns are measures.

    Each batch derives a new version of the whole table from the previous one, so readers never see a partial
    write and a retried batch is not double counted. Keys whose `line_count` reaches zero are dropped.
    """

    def __init__(self, folder: TableFolder, schema: str, keys: Sequence[str]):
        self._versions = BatchTable(folder, schema)
        self._keys = keys

    def last_batch(self) -> int:
        return self._versions.last_batch()

    def add(self, batch: int, deltas: DataFrame) -> None:
        """Apply a batch's signed deltas, which must include a `line_count` column."""
        previous_df = self._versions.read(
            [version for version in self._versions.batches() if version < batch][-1:]
        )
        previous_df = previous_df.drop("batch")
        agg_exprs = [
            total(name).alias(name)
            for name in previous_df.columns
            if name not in self._keys
        ]
        updated_df = (
            previous_df.union(deltas.select(*previous_df.columns))
            .groupBy(*self._keys)
            .agg(*agg_exprs)
        )
        self._versions.write(batch, updated_df.filter(F.col("line_count") != 0))

    def read(self) -> DataFrame:
        """Return the latest version of the totals."""
        return self._versions.read(self._versions.batches()[-1:]).drop("batch")
