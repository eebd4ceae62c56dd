"""Tables written incrementally in numbered batches."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.storage.folders import TableFolder


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by `batch`.

    A batch is visible only once committed, and rewriting it overwrites only its own partition. Writes are
    therefore idempotent: an interrupted job can retry its last batch without losing or duplicating rows.
    """

    folder: TableFolder
    schema: str

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(int(name.removeprefix("batch=")) for name in self.folder.names())

    def last_batch(self) -> int:
        """Return the highest committed batch number, or 0 if there is none."""
        return max(self.batches(), default=0)

    def write(self, batch: int, df: DataFrame) -> DataFrame:
        """Write the declared columns of `df` as one batch, and return a DataFrame that reads it back."""
        return self.folder.write(
            f"batch={batch}", df.to(self.read([]).drop("batch").schema)
        )

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all committed batches by default), including the `batch` partition column."""
        paths = [
            self.folder.path(f"batch={n}")
            for n in (self.batches() if batches is None else batches)
        ]
        reader = self.folder.spark.read.schema(f"{self.schema}, batch bigint")
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.folder.root).parquet(*paths)
