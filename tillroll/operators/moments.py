"""Compute the count, range, mean and standard deviation of many series in one pass."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Summary statistics. `std` is the population standard deviation, the maximum-likelihood estimate for a normal fit."""

    count: int
    low: float
    high: float
    mean: float
    std: float


def compute_moments(values: DataFrame) -> dict[int, Moments]:
    """Compute the moments of `value` per `series`. Results for a constant series have no rounding error."""
    agg_exprs = [
        agg_func("value") for agg_func in (F.count, F.min, F.max, F.avg, F.stddev_pop)
    ]
    return {
        series: (
            Moments(count, low, high, mean, std)
            if low < high
            else Moments(count, low, high, low, 0.0)
        )
        for series, count, low, high, mean, std in values.groupBy("series")
        .agg(*agg_exprs)
        .collect()
    }
