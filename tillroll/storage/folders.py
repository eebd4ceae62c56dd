"""Folders of named Parquet tables, used for job output."""

import logging
import tempfile
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import run_concurrently

log = logging.getLogger(__name__)

COMMIT_MARKER = "_SUCCESS"

# Tables to write, by name. Use a callable when building the DataFrame itself triggers Spark jobs.
Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]


@dataclass(frozen=True)
class TableFolder:
    """Parquet tables under one root path. A table exists only once Spark has committed its write."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> "TableFolder":
        return TableFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        file_system, marker = resolve_hadoop_path(
            self.spark, self.path(f"{name}/{COMMIT_MARKER}")
        )
        return file_system.exists(marker)

    def names(self) -> list[str]:
        """List the committed tables directly under the root."""
        file_system, pattern = resolve_hadoop_path(
            self.spark, self.path(f"*/{COMMIT_MARKER}")
        )
        return [
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(pattern) or []
        ]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", schema)

    def write(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write `df`, overwriting any existing table of that name, and return a DataFrame that reads it back."""
        start_time = time.monotonic()
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        log.info("wrote %s in %.1f s", self.path(name), time.monotonic() - start_time)
        return self.read(name, df.schema)

    def write_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Build and write several independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(
                name, tables[name]() if callable(tables[name]) else tables[name]
            )

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *[partial(build_and_write, name) for name in tables]
                ),
            )
        )

    def write_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table, or reuse it if an earlier run has already committed it."""
        if not self.has(name):
            return self.write(name, build())
        log.info("reusing %s from an earlier run", self.path(name))
        return self.read(name)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, owner: str = "reports"
) -> TableFolder:
    """Return the folder at `output_dir`, defaulting to a new one under the shared folder.

    Jobs overwrite or resume from existing tables, so `output_dir` must be new, empty, or marked by an earlier
    run with the same `owner`. Each job that keeps state between runs uses a distinct `owner`.
    """
    if not output_dir:
        return get_shared_folder(spark).subfolder(f"tillroll-output/{uuid.uuid4().hex}")
    folder = TableFolder(spark, output_dir)
    file_system, marker = resolve_hadoop_path(spark, folder.path(f"_tillroll_{owner}"))
    if not file_system.exists(marker):
        if file_system.exists(marker.getParent()) and file_system.listStatus(
            marker.getParent()
        ):
            raise FileExistsError(
                f"{output_dir} holds files that this job did not write; choose a new output folder"
            )
        file_system.create(marker).close()
    return folder


def get_shared_folder(spark: SparkSession) -> TableFolder:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        root = sc.getCheckpointDir()
    return TableFolder(spark, root)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location, for file operations that PySpark does not expose."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
