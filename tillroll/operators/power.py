"""Maximum-likelihood estimation of the power (lambda) for the Box-Cox (1964) and Yeo-Johnson (2000) transforms.

The power is searched on an unbounded grid with a step size of 0.0001. The log-likelihood is concave, so a
local maximum is also the global maximum. The first pass builds a histogram to estimate the optimum; the
second verifies it on the full data. More passes are needed only if the histogram was too coarse.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import lookup_by_index
from tillroll.functions.transforms import (
    BOX_COX,
    BRANCHES_TYPE,
    PowerCurve,
    apply_power_curve,
    to_log_scale,
)
from tillroll.operators.cohorts import Fitted, unpivot_to_series, group_series_results

STEPS_PER_UNIT = 10_000
# Number of histogram buckets per unit on the natural log scale.
LOG_BUCKETS = 48


@dataclass(frozen=True)
class PowerFit:
    """The best-fit curve, with the count, mean and population standard deviation of the transformed values."""

    count: int
    mean: float
    std: float
    curve: PowerCurve


@dataclass
class PeakSearch:
    """Search for the integer argmax of a concave function, evaluating candidates in small batches."""

    guess: int
    scores: dict[int, float] = field(default_factory=dict)

    def best(self) -> int:
        return max(
            self.scores, key=lambda step: (self.scores[step], -abs(step - self.guess))
        )

    def next_steps(self) -> list[int]:
        """Return the next candidates to score, or an empty list once both neighbours of the best are scored."""
        if not self.scores:
            return list(range(self.guess - 2, self.guess + 3))
        best_step, candidates = self.best(), set()
        for direction in (-1, 1):
            gaps = [
                gap
                for step in self.scores
                if (gap := (step - best_step) * direction) > 0
            ]
            if gaps:
                offsets = [min(gaps) * i // 8 for i in range(1, 8)]
            else:
                offsets = [
                    (max(self.scores) - min(self.scores)) * 4**exponent
                    for exponent in range(7)
                ]
            candidates.update(best_step + direction * offset for offset in offsets)
        return sorted(candidates - self.scores.keys())


@dataclass(frozen=True)
class _LogHistogram:
    """Histogram of one series on its family's log scale: bucket counts, means, standard deviations and the range."""

    family: str
    sizes: np.ndarray
    means: np.ndarray
    stds: np.ndarray
    low: float
    high: float

    @cached_property
    def mean(self) -> float:
        return (
            float(self.means @ self.sizes / self.sizes.sum())
            if self.low < self.high
            else self.low
        )

    def curve(self, step: int) -> PowerCurve:
        uses_both_branches = self.family != BOX_COX and self.low < 0 < self.high
        return PowerCurve.of(
            self.family, step / STEPS_PER_UNIT, 0.0 if uses_both_branches else self.mean
        )

    def likelihood(self, curve: PowerCurve, variance: float) -> float:
        """Return the log-likelihood per value, up to a constant."""
        if not 0 < variance < math.inf:
            return -math.inf
        return curve.power * (self.mean - curve.anchor) - math.log(variance) / 2

    def peak(self) -> int:
        """Estimate the best grid step, approximating each bucket by two equally weighted points at mean +/- std."""
        points = np.concatenate([self.means - self.stds, self.means + self.stds])
        search = PeakSearch(STEPS_PER_UNIT)
        weights = np.tile(self.sizes, 2) / (2 * self.sizes.sum())
        while steps := search.next_steps():
            for step in steps:
                curve = self.curve(step)
                rate = np.where(points < 0, curve.rate_below_zero, curve.power)
                offsets = points - curve.anchor
                with np.errstate(all="ignore"):
                    transformed = np.where(
                        rate == 0, offsets, np.expm1(rate * offsets) / rate
                    )
                    search.scores[step] = self.likelihood(
                        curve, weights @ (transformed - weights @ transformed) ** 2
                    )
        return search.best()


def fit_powers(df: DataFrame, families: Mapping[str, str]) -> Fitted[PowerFit]:
    """Fit each column in `families` with its power family, in shared passes. Constant columns get power 1.

    Nulls are skipped. A non-positive value in a Box-Cox column raises `ValueError`.
    """
    columns = list(families)
    # Use -inf as a sentinel for values outside the Box-Cox domain; the first pass checks for it.
    log_exprs = {
        name: F.when(
            F.col(name).isNotNull(),
            F.coalesce(to_log_scale(F.col(name), family), F.lit(-math.inf)),
        )
        for name, family in families.items()
    }
    log_values = unpivot_to_series(df.withColumns(log_exprs), columns)
    histograms = _build_log_histograms(log_values, families)

    fits, searches = {}, {}
    for series, histogram in histograms.items():
        if histogram.low < histogram.high:
            searches[series] = PeakSearch(histogram.peak())
        else:
            fits[series] = PowerFit(
                int(histogram.sizes.sum()), 0.0, 0.0, histogram.curve(STEPS_PER_UNIT)
            )

    candidate_fits = {}
    while pending := {
        series: steps
        for series, search in searches.items()
        if (steps := search.next_steps())
    }:
        curves = {
            series: [histograms[series].curve(step) for step in steps]
            for series, steps in pending.items()
        }
        for series, position, count, mean, variance in _compute_transformed_moments(
            log_values, curves
        ).collect():
            step, curve = pending[series][position], curves[series][position]
            searches[series].scores[step] = histograms[series].likelihood(
                curve, variance
            )
            candidate_fits[series, step] = PowerFit(
                count, mean, math.sqrt(variance), curve
            )
    fits.update(
        {
            series: candidate_fits[series, search.best()]
            for series, search in searches.items()
        }
    )
    return group_series_results(fits, columns)


def _build_log_histograms(
    log_values: DataFrame, families: Mapping[str, str]
) -> dict[int, _LogHistogram]:
    buckets = log_values.groupBy("series", F.floor(F.col("value") * LOG_BUCKETS)).agg(
        F.count("*"),
        F.avg("value"),
        F.stddev_pop("value"),
        F.min("value"),
        F.max("value"),
    )
    stats_by_series = defaultdict(list)
    for series, _, *stats in sorted(buckets.collect()):
        stats_by_series[series].append(stats)
    histograms = {}
    for series, stats in stats_by_series.items():
        name, family = list(families.items())[series % len(families)]
        sizes, means, stds, lows, highs = np.array(stats).T
        if not np.isfinite(means).all():
            domain = "finite and above 0" if family == BOX_COX else "finite"
            raise ValueError(f"{family} needs the values of {name} to be {domain}")
        histograms[series] = _LogHistogram(
            family, sizes, means, stds, float(lows.min()), float(highs.max())
        )
    return histograms


def _compute_transformed_moments(
    log_values: DataFrame, curves: Mapping[int, list[PowerCurve]]
) -> DataFrame:
    """Compute the count, mean and variance of each series under each of its candidate transforms."""
    branches = {
        series: [curve.branches() for curve in candidates]
        for series, candidates in curves.items()
    }
    exploded = F.posexplode(
        lookup_by_index(branches, F.col("series"), f"array<{BRANCHES_TYPE}>")
    ).alias("position", "curve")
    transformed_df = log_values.select("*", exploded).withColumn(
        "y", apply_power_curve(F.col("value"), F.col("curve"))
    )
    return transformed_df.groupBy("series", "position").agg(
        F.count("y"), F.avg("y"), F.var_pop("y")
    )
