"""A streaming query paired with the output table it maintains."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.session import set_missing_configs
from tillroll.storage.folders import TableFolder

# A line may be redelivered at any time, so its id is never evicted from the deduplication state. RocksDB keeps
# that state on disk rather than on the heap. Values already set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming query that checkpoints to `folder`, alongside its output tables, and resumes on restart."""

    folder: TableFolder
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start the query, passing any `trigger_options` to `DataStreamWriter.trigger`."""
        writer = self.writer.option(
            "checkpointLocation", self.folder.path("checkpoint")
        )
        added_config_keys = set_missing_configs(self.folder.spark, STATE_STORE_CONFIG)
        try:
            # The query copies the session config on start, so the added keys can be unset afterwards.
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()
        finally:
            for key in added_config_keys:
                self.folder.spark.conf.unset(key)

    def run(self, every: str | None = None) -> DataFrame:
        """Process all available data and return the table.

        If `every` is set to a trigger interval such as "10 minutes", keep running until the query is stopped.
        """
        query = (
            self.start(processingTime=every) if every else self.start(availableNow=True)
        )
        query.awaitTermination()
        return self.read()
