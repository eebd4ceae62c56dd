"""Readers that load the input tables with their declared schemas.

Each table is stored in the data folder as `<name>.parquet`, either a single file or a folder of files. The job
fails if a file is missing a declared column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schemas import CUSTOMER_SCHEMA, FEED_SCHEMA, LINE_SCHEMA, UPLOAD_SCHEMA
from tillroll.sources.declared import read_with_schema, stream_with_schema
from tillroll.storage.folders import resolve_hadoop_path

LINES_TABLE = "invoice_lines.parquet"
FEED_TABLE = "invoice_feed.parquet"
UPLOADS_TABLE = "invoice_workbooks.parquet"
CUSTOMERS_TABLE = "customer_rfm.parquet"

# Maximum bytes per trigger. A larger backlog is split across several micro-batches.
MICRO_BATCH_BYTES = 32 * 2**30


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in `data_dir`."""
    file_system, path = resolve_hadoop_path(spark, f"{data_dir}/{name}")
    return file_system.exists(path)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice history, one row per invoice line. It has no primary key and all columns are nullable."""
    return read_with_schema(spark, f"{data_dir}/{LINES_TABLE}", LINE_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines posted after the history cutoff. Rows with the same `line_id` are redeliveries."""
    return read_with_schema(spark, f"{data_dir}/{FEED_TABLE}", FEED_SCHEMA)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an RFM table saved by an earlier run, one row per customer."""
    return read_with_schema(spark, f"{data_dir}/{CUSTOMERS_TABLE}", CUSTOMER_SCHEMA)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads table, one row per workbook, falling back to the folder's `.xlsx` files if it is missing."""
    if not has_table(spark, data_dir, UPLOADS_TABLE):
        return read_upload_files(spark, data_dir)
    return read_with_schema(spark, f"{data_dir}/{UPLOADS_TABLE}", UPLOAD_SCHEMA)


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one `.xlsx` file, or all of those under a folder, into the uploads table schema."""
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    if files_df.isEmpty():
        raise FileNotFoundError(
            f"{path} holds neither {UPLOADS_TABLE} nor any .xlsx file"
        )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("workbook_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
    )


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed as a stream that picks up new files as they arrive."""
    return _stream_table(spark, data_dir, FEED_TABLE, FEED_SCHEMA)


def stream_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads as a stream that picks up new files as they arrive."""
    return _stream_table(spark, data_dir, UPLOADS_TABLE, UPLOAD_SCHEMA)


def _stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    file_system, path = resolve_hadoop_path(spark, f"{data_dir}/{name}")
    # The file stream source requires a folder or a glob, so express a single file as a glob.
    source = f"{{{name}}}" if file_system.isFile(path) else name
    reader = spark.readStream.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    # Copied files keep their modification time, and by default Spark skips those over a week older than the newest.
    return stream_with_schema(
        reader.option("maxFileAge", "36500d"), f"{data_dir}/{source}", schema
    )
