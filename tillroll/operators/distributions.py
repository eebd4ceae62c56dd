"""Compute statistics for box plots, histograms and density curves.

Every operator takes a table and numeric column names, skips nulls, and returns results per `feature` and cohort.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import lookup_by_index, create_small_df
from tillroll.operators.cohorts import (
    decode_series,
    lookup_by_cohort,
    unpivot_to_series,
    group_series_results,
)
from tillroll.operators.moments import compute_moments
from tillroll.operators.outliers import FENCE_FIELDS, IQR_MULTIPLIER, Fences
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.sketches import approx_quantiles

MAX_DENSITY_BINS = 50
DENSITY_POINTS = 200
# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39
MIN_DENSITY = 1e-200


@dataclass(frozen=True)
class Axis:
    """The range of a series, divided into `steps` equal-width intervals."""

    low: float
    high: float
    steps: int


AXIS_TYPE = "struct<low double, high double, steps int>"


def bin_number(value: Column, axis: Column) -> Column:
    """Return the 1-based bin number of a value. Bins are left-closed, and the last is closed on both sides."""
    # The epsilon stops floating-point error from putting a value on a bin edge into the bin below.
    position = (
        F.try_divide(axis["steps"] * (value - axis["low"]), axis["high"] - axis["low"])
        + 1e-9
    )
    return F.least(F.floor(position) + 1, axis["steps"]).cast("int")


def axis_value(step: Column, axis: Column) -> Column:
    """Return the axis value at grid index `step`."""
    interpolated = axis["low"] + step * ((axis["high"] - axis["low"]) / axis["steps"])
    return F.when(step == axis["steps"], axis["high"]).otherwise(interpolated)


def box_stats(
    table: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute exact quartiles, whiskers (the most extreme values within the fences) and outlier counts."""
    values = unpivot_to_series(table, columns)
    boxes = {}
    for series, quartiles in exact_quantiles(values, (0.25, 0.5, 0.75)).items():
        q1, median, q3 = quartiles.values
        boxes[series] = {"median": median, **asdict(Fences.around(q1, q3, multiplier))}
    box = lookup_by_index(
        boxes, F.col("series"), f"struct<median double, {FENCE_FIELDS}>"
    )
    within_fences = F.col("value").between(box["lower_fence"], box["upper_fence"])
    stats = values.groupBy("series").agg(
        F.count("*").alias("value_count"),
        box["q1"].alias("q1"),
        box["median"].alias("median_value"),
        box["q3"].alias("q3"),
        F.min(F.when(within_fences, F.col("value"))).alias("whisker_low"),
        F.max(F.when(within_fences, F.col("value"))).alias("whisker_high"),
        F.count_if(~within_fences).alias("outlier_count"),
    )
    return decode_series(stats, table, columns)


def approx_quartiles(table: DataFrame, value: Column, group_col: str) -> DataFrame:
    """Compute the exact count and range and approximate quartiles per group. Only small sketches are shuffled."""
    values = table.select(group_col, value.cast("double").alias("value")).filter(
        F.col(group_col).isNotNull()
    )
    aliases = {
        0: "min_value",
        0.25: "q1",
        0.5: "median_value",
        0.75: "q3",
        1: "max_value",
    }
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(aliases.values())
    ]
    return approx_quantiles(values, [group_col], list(aliases)).select(
        group_col, "value_count", *quantile_cols
    )


def histogram(
    table: DataFrame, columns: Sequence[str], bins: int | str = "auto"
) -> DataFrame:
    """Count values in equal-width bins from minimum to maximum, including empty bins.

    `bins` is a bin count or the name of one of the `BIN_RULES`. A constant column has one bin.
    """
    values = unpivot_to_series(table, columns)
    return decode_series(
        _count_bins(values, _compute_bin_axes(values, bins)), table, columns
    )


def compare_to_normal(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the observed density and the fitted normal density per bin. Constant columns are skipped."""
    values = unpivot_to_series(table, columns)
    axes = {
        s: axis
        for s, axis in _compute_bin_axes(values, "freedman_diaconis").items()
        if axis.low < axis.high
    }
    axis = lookup_by_index(axes, F.col("series"), AXIS_TYPE)
    moments = lookup_by_index(
        compute_moments(values),
        F.col("series"),
        "struct<count bigint, mean double, std double>",
    )
    bin_width = (axis["high"] - axis["low"]) / axis["steps"]
    midpoint = (F.col("bin_low") + F.col("bin_high")) / 2
    densities = _count_bins(values, axes).withColumns(
        {
            "observed_density": F.col("value_count") / moments["count"] / bin_width,
            "normal_density": _gaussian_pdf(
                (midpoint - moments["mean"]) / moments["std"]
            )
            / moments["std"],
        }
    )
    return decode_series(densities.drop("value_count"), table, columns)


def kernel_density(
    table: DataFrame, columns: Sequence[str], points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid from minimum to maximum, using Scott's rule.

    Duplicate values are pre-aggregated, and each value contributes only to grid points within the kernel cutoff.
    """
    values = unpivot_to_series(table, columns)
    nonconstant_moments = {
        series: m for series, m in compute_moments(values).items() if m.low < m.high
    }
    axes = {
        series: Axis(m.low, m.high, points - 1)
        for series, m in nonconstant_moments.items()
    }
    bandwidths = {
        s: m.std * math.sqrt(m.count / (m.count - 1)) * m.count**-0.2
        for s, m in nonconstant_moments.items()
    }
    axis = lookup_by_index(axes, F.col("series"), AXIS_TYPE)
    bandwidth = lookup_by_index(bandwidths, F.col("series"), "double")
    count = lookup_by_index(
        nonconstant_moments, F.col("series"), "struct<count bigint>"
    )["count"]

    value = F.col("value")
    kernel_radius = bandwidth * KERNEL_CUTOFF
    first_step = bin_number(F.greatest(value - kernel_radius, axis["low"]), axis) - 1
    last_step = bin_number(F.least(value + kernel_radius, axis["high"]), axis)
    grid_value = axis_value(F.col("step"), axis)
    contributions = (
        values.filter(F.col("series").isin(*axes))
        .groupBy("series", "value")
        .count()
        .withColumn("step", F.explode(F.sequence(first_step, last_step)))
        .select(
            "series",
            "step",
            (F.col("count") * _gaussian_pdf((grid_value - value) / bandwidth)).alias(
                "mass"
            ),
        )
    )
    density = F.sum("mass") / count / bandwidth
    curves = (
        contributions.unionByName(
            _generate_step_rows(table, axes, first=0), allowMissingColumns=True
        )
        .groupBy("series", "step")
        .agg(F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"))
        .select(
            "series",
            (F.col("step") + 1).alias("point_no"),
            grid_value.alias("grid_value"),
            bandwidth.alias("bandwidth"),
            "density",
        )
    )
    return decode_series(curves, table, columns)


def scatter_grid(
    table: DataFrame, columns: Sequence[str], group_col: str, bins: int = 20
) -> DataFrame:
    """Bin rows for a scatter plot, returning the count and mean position per group and non-empty grid cell."""
    axes = group_series_results(
        _compute_bin_axes(unpivot_to_series(table, columns), bins), columns
    )
    bin_cols = [
        bin_number(F.col(name), lookup_by_cohort(table, axes[name], AXIS_TYPE)).alias(
            f"{name}_bin"
        )
        for name in columns
    ]
    mean_cols = [F.avg(name).alias(name) for name in columns]
    return (
        table.dropna(subset=list(columns))
        .groupBy(group_col, *bin_cols)
        .agg(F.count("*").alias("value_count"), *mean_cols)
    )


def _auto_bins(count: int, widths_in_range: float) -> int:
    """Return the Freedman-Diaconis bin count, clamped between the Sturges rule and `2 * sqrt(count)`."""
    return math.ceil(
        max(min(widths_in_range, 2 * math.sqrt(count)), math.log2(count) + 1)
    )


def _freedman_diaconis_bins(count: int, widths_in_range: float) -> int:
    """Return the Freedman-Diaconis bin count, or `isqrt(count)` if the IQR is zero, capped for plotting."""
    bins = (
        math.isqrt(count) if math.isinf(widths_in_range) else math.ceil(widths_in_range)
    )
    return min(bins, MAX_DENSITY_BINS)


BIN_RULES = {"auto": _auto_bins, "freedman_diaconis": _freedman_diaconis_bins}


def _compute_bin_axes(values: DataFrame, bins: int | str) -> dict[int, Axis]:
    if isinstance(bins, int) and bins > 0:
        return {
            s: Axis(m.low, m.high, bins if m.low < m.high else 1)
            for s, m in compute_moments(values).items()
        }
    if bins not in BIN_RULES:
        raise ValueError(
            f"bins must be a positive number or one of {list(BIN_RULES)}, not {bins!r}"
        )
    axes = {}
    for series, quantiles in exact_quantiles(values, (0, 0.25, 0.75, 1)).items():
        low, q1, q3, high = quantiles.values
        # The Freedman-Diaconis width is twice the interquartile range over the cube root of the count.
        widths_in_range = (
            (high - low) * quantiles.count ** (1 / 3) / (2 * (q3 - q1))
            if q1 < q3
            else math.inf
        )
        axes[series] = Axis(
            low,
            high,
            BIN_RULES[bins](quantiles.count, widths_in_range) if low < high else 1,
        )
    return axes


def _count_bins(values: DataFrame, axes: Mapping[int, Axis]) -> DataFrame:
    axis = lookup_by_index(axes, F.col("series"), AXIS_TYPE)
    binned = values.filter(F.col("series").isin(*axes)).withColumn(
        "step", bin_number(F.col("value"), axis)
    )
    counts = (
        binned.unionByName(
            _generate_step_rows(values, axes, first=1), allowMissingColumns=True
        )
        .groupBy("series", F.col("step").alias("bin_no"))
        .agg(F.count("value").alias("value_count"))
    )
    return counts.select(
        "series",
        "bin_no",
        axis_value(F.col("bin_no") - 1, axis).alias("bin_low"),
        axis_value(F.col("bin_no"), axis).alias("bin_high"),
        "value_count",
    )


def _generate_step_rows(
    df: DataFrame, axes: Mapping[int, Axis], first: int
) -> DataFrame:
    """Generate a placeholder row for every step of every axis, so that empty steps appear in the output."""
    rows = [{"series": series, "steps": axis.steps} for series, axis in axes.items()]
    step_counts = create_small_df(df.sparkSession, rows, "series int, steps int")
    return step_counts.select(
        "series", F.explode(F.sequence(F.lit(first), "steps")).alias("step")
    )


def _gaussian_pdf(z: Column) -> Column:
    return F.exp(-F.pow(z, 2) / 2) / math.sqrt(2 * math.pi)
