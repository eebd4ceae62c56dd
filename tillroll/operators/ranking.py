"""Row numbering in sort order without shuffling a whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.literals import lookup_by_index
from tillroll.storage.scratch import materialize

SortOrder = Sequence[Column | str]


def with_sort_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a `sort_position` column of consecutive row numbers starting at 1.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the preceding
    partitions. The source partition ID acts as a salt, so even a heavily skewed sort key is spread over
    many partitions.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )
    # Range boundaries are sampled and can change on recomputation, so materialize the IDs before using them.
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        indexed_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets, position = {}, 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = position - first_row_id
        position += row_count
    sort_position = F.col("_row") + lookup_by_index(offsets, F.col("_range"), "bigint")
    return indexed_df.select(*df.columns, sort_position.alias("sort_position"))


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top `n` rows with `sort_position` as the first column. Each task keeps only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(report_row_number(*order_by).alias("sort_position"), "*")
    )


def report_row_number(*order_by: Column | str) -> Column:
    """Number rows over an unpartitioned window. Intended for reports that stay small regardless of input size."""
    return F.row_number().over(Window.orderBy(*order_by))
