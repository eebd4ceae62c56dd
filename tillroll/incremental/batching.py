"""Helpers for processing a backlog in multiple batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into `num_batches` equal time ranges of a non-null `timestamp_ntz` column."""
    min_ts, max_ts = df.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    if min_ts is None:
        return []
    batches, remaining = [], df
    for i in range(1, num_batches):
        boundary = F.lit(
            (min_ts + (max_ts - min_ts) * i / num_batches).isoformat()
        ).cast("timestamp_ntz")
        batches.append(remaining.filter(F.col(timestamp_col) < boundary))
        remaining = df.filter(F.col(timestamp_col) >= boundary)
    return [*batches, remaining]
