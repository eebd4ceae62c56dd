"""Distributed quantile computation for columns of any size.

Spark's exact `percentile` collects every distinct value of a group in one task. This module builds a
histogram with a bounded number of ordered buckets instead. Cumulative counts identify the bucket containing
a target rank, and only that bucket is subdivided until the value at that rank is known. Integers in the
thousands take one pass; billions of distinct amounts take two or three.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import lookup_by_index
from tillroll.functions.transforms import signed_log
from tillroll.operators.sketches import approx_quantiles

QUARTILES = (0.25, 0.75)

# Buckets per unit on the natural log scale. Log bucketing lets the first pass run without knowing the range.
LOG_BUCKETS = 8192
# Later passes split a bucket into this many equal-width sub-buckets.
SUB_BUCKETS = 65536

# Quantiles of decimal values are exact fractions.
Number = float | Fraction


@dataclass(frozen=True)
class Quantiles:
    """The number of values in a series and its quantiles, in the requested order."""

    count: int
    values: tuple[Number, ...]


@dataclass(frozen=True)
class _Bucket:
    """A bucket of `size` values in [`low`, `high`], starting at zero-based rank `before` of `total` values."""

    series: int
    total: int
    before: int
    size: int
    low: float | Decimal
    high: float | Decimal

    def value_at(self, rank: int) -> float | Decimal | None:
        """Return the value at a rank in this bucket, or None if the bucket's bounds do not determine it."""
        if rank == self.before or self.low == self.high:
            return self.low
        return self.high if rank == self.before + self.size - 1 else None


def exact_quantiles(
    values: DataFrame, probabilities: Sequence[float], interpolate: bool = True
) -> dict[int, Quantiles]:
    """Compute exact quantiles per series, interpolating linearly at position p(n-1) of the sorted values.

    `values` has a `series` column, a non-null `value` column and, for pre-aggregated rows, a frequency `weight`.
    If `interpolate` is false, quantile p is the smallest value with a cumulative proportion of at least p.
    """
    log_bucket = F.floor(signed_log(F.expr("double(value)")) * LOG_BUCKETS).alias(
        "bucket"
    )
    bucket_counts = _count_by_bucket(
        values,
        F.expr("bigint(NULL) AS known_total"),
        F.expr("0 AS skipped"),
        log_bucket,
    )
    series_counts = {}
    values_by_rank = defaultdict(dict)
    while True:
        unresolved = set()
        for bucket in _find_quantile_buckets(bucket_counts, probabilities):
            series_counts[bucket.series] = bucket.total
            for rank in _ranks_in_bucket(bucket, probabilities):
                values_by_rank[bucket.series][rank] = value = bucket.value_at(rank)
                if value is None:
                    unresolved.add(bucket)
        if not unresolved:
            break
        bucket_counts = _count_by_sub_bucket(values, unresolved)

    def get_position(p: float, n: int) -> float:
        return (
            p * (n - 1)
            if interpolate
            else max(math.ceil(Fraction(p).limit_denominator() * n) - 1, 0)
        )

    return {
        series: Quantiles(
            n,
            tuple(
                _interpolate(values_by_rank[series], get_position(p, n))
                for p in probabilities
            ),
        )
        for series, n in series_counts.items()
    }


def approximate_quantiles(
    values: DataFrame, probabilities: Sequence[float]
) -> dict[int, Quantiles]:
    """Estimate quantiles per series in a single pass using a mergeable sketch. Each result is an input value."""
    rows = approx_quantiles(values, ["series"], probabilities).collect()
    return {
        series: Quantiles(count, tuple(quantiles)) for series, count, quantiles in rows
    }


def _count_by_bucket(values: DataFrame, *keys: Column | str) -> DataFrame:
    size_expr = "sum(weight)" if "weight" in values.columns else "count(*)"
    agg_exprs = [f"{size_expr} AS size", "min(value) AS low", "max(value) AS high"]
    return values.groupBy("series", *keys).agg(*map(F.expr, agg_exprs))


def _count_by_sub_bucket(values: DataFrame, buckets: set[_Bucket]) -> DataFrame:
    """Split the given buckets into equal-width sub-buckets and count the values in each, ignoring all others."""
    buckets_by_series = defaultdict(list)
    for bucket in buckets:
        buckets_by_series[bucket.series].append(bucket)
    value_type = values.schema["value"].dataType.simpleString()
    fields = f"total bigint, before bigint, low {value_type}, high {value_type}"
    parent_buckets = F.inline(
        lookup_by_index(buckets_by_series, F.col("series"), f"array<struct<{fields}>>")
    )
    exploded_df = values.select(
        "*", parent_buckets.alias("known_total", "skipped", "start", "stop")
    )
    sub_bucket = F.expr(
        f"floor(double(value - start) / double(stop - start) * {SUB_BUCKETS}) AS bucket"
    )
    return _count_by_bucket(
        exploded_df.filter("value BETWEEN start AND stop"),
        "known_total",
        "skipped",
        sub_bucket,
    )


def _find_quantile_buckets(
    bucket_counts: DataFrame, probabilities: Sequence[float]
) -> list[_Bucket]:
    """Collect the buckets that contain a target rank, at most two per quantile."""
    window_prefix = (
        "PARTITION BY series, skipped ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    cumulative_df = bucket_counts.selectExpr(
        "series",
        f"coalesce(known_total, sum(size) OVER ({window_prefix} AND UNBOUNDED FOLLOWING)) AS total",
        f"skipped + sum(size) OVER ({window_prefix} AND CURRENT ROW) - size AS before",
        "size",
        "low",
        "high",
    )
    positions = [f"{float(p)!r}D * (total - 1)" for p in probabilities]
    has_target_rank = " OR ".join(
        f"({pos} > before - 1 AND {pos} < before + size)" for pos in positions
    )
    return [_Bucket(*row) for row in cumulative_df.filter(has_target_rank).collect()]


def _ranks_in_bucket(bucket: _Bucket, probabilities: Sequence[float]) -> list[int]:
    ranks = {
        round_fn(p * (bucket.total - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }
    return [
        rank for rank in ranks if bucket.before <= rank < bucket.before + bucket.size
    ]


def _interpolate(values_by_rank: dict[int, float | Decimal], position: float) -> Number:
    low = values_by_rank[math.floor(position)]
    high = values_by_rank[math.ceil(position)]
    if isinstance(low, Decimal):
        return Fraction(low) + (Fraction(high) - Fraction(low)) * Fraction(position % 1)
    return low if low == high else low + (high - low) * (position % 1)
