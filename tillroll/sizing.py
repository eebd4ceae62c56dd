"""Join strategy and partitioning heuristics based on table and cluster size."""

from pyspark.sql import DataFrame, SparkSession

# Maximum Parquet bytes per task on the build side of a hash join. The hash table is about ten times larger.
HASH_TABLE_BYTES = 16 * 2**20
SPLIT_BYTES = 128 * 2**20


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: measured for a file scan, otherwise derived from the inputs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within `spark.sql.autoBroadcastJoinThreshold`."""
    return size_in_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of `df` is small enough for a hash join, assuming unique keys."""
    return size_in_bytes(df) <= HASH_TABLE_BYTES * _get_shuffle_partitions(
        df.sparkSession
    )


def allows_subset_key_partitioning(spark: SparkSession) -> bool:
    """Return whether Spark accepts join inputs partitioned by a subset of the join keys."""
    return (
        spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition").lower()
        == "false"
    )


def cores(spark: SparkSession) -> int:
    """Return the number of tasks that the application can currently run in parallel."""
    return spark.sparkContext.defaultParallelism


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target task count, regardless of data size. An autoscaling cluster may grow beyond `cores`."""
    return max(cores(spark), _get_shuffle_partitions(spark))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` if it is too small to give every core an input split. Use before expensive per-row work."""
    num_partitions = cores(df.sparkSession)
    return (
        df.repartition(num_partitions, key)
        if size_in_bytes(df) < num_partitions * SPLIT_BYTES
        else df
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
