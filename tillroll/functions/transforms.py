"""Transforms that bring a skewed feature closer to a normal distribution. Out-of-domain inputs return null."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BOX_COX = "box_cox"
YEO_JOHNSON = "yeo_johnson"
POWER_FAMILIES = (BOX_COX, YEO_JOHNSON)

# expm1(rate * t) / rate tends to t as the rate tends to 0. At this rate it equals t to machine precision.
_RATE_EPSILON = 2.0**-200


@dataclass(frozen=True)
class FixedTransform:
    """A transform with no fitted parameters, and its inverse."""

    forward: Callable[[Column], Column]
    inverse: Callable[[Column], Column]


FIXED_TRANSFORMS = {
    "identity": FixedTransform(lambda x: x, lambda y: y),
    "log": FixedTransform(F.log, F.exp),
    "sqrt": FixedTransform(lambda x: F.when(x >= 0, F.sqrt(x)), lambda y: F.pow(y, 2)),
    "cbrt": FixedTransform(F.cbrt, lambda y: F.pow(y, 3)),
}


def signed_log(x: Column) -> Column:
    """Compute sign(x) * ln(1 + |x|), a log transform that is defined and increasing for all real numbers."""
    return F.signum(x) * F.log1p(F.abs(x))


def asinh(x: Column) -> Column:
    """Compute the inverse hyperbolic sine. Spark's built-in loses most of its precision for large negative values."""
    return F.signum(x) * F.asinh(F.abs(x))


def to_log_scale(x: Column, family: str) -> Column:
    """Map `x` to the log scale on which the given power transform family is a plain exponential."""
    return F.log(x) if family == BOX_COX else signed_log(x)


def from_log_scale(log_x: Column, family: str) -> Column:
    """Invert `to_log_scale`."""
    return (
        F.exp(log_x) if family == BOX_COX else F.signum(log_x) * F.expm1(F.abs(log_x))
    )


@dataclass(frozen=True)
class CurveBranch:
    """A power curve on one side of zero: offset + gain * expm1(rate * (t - start))."""

    rate: float = 0.0
    start: float = 0.0
    gain: float = 0.0
    offset: float = 0.0


@dataclass(frozen=True)
class PowerCurve:
    """A Box-Cox or Yeo-Johnson transform, expressed as a function of t = `to_log_scale(x, family)`.

    On that scale both families are expm1(rate * t) / rate. The rate is `power`, except that Yeo-Johnson
    uses `power - 2` below zero. The curve is shifted and scaled to have value 0 and slope 1 at `anchor`,
    which prevents overflow and precision loss for large powers. Standardisation cancels this adjustment.
    """

    power: float
    rate_below_zero: float
    anchor: float

    @classmethod
    def of(cls, family: str, power: float, anchor: float) -> "PowerCurve":
        return cls(power, power if family == BOX_COX else power - 2, anchor)

    def unanchored(self) -> tuple[float, float]:
        """Return the offset and scale factor that convert this curve's values to those of the textbook formula."""
        rate = self.rate_below_zero if self.anchor < 0 else self.power
        with np.errstate(over="ignore"):
            offset = np.expm1(rate * self.anchor) / rate if rate else self.anchor
            return float(offset), float(np.exp(rate * self.anchor))

    def branches(self, mean: float = 0.0, std: float = 1.0) -> list[CurveBranch]:
        """Return the non-negative and negative branches, standardised by `mean` and `std`.

        If `std` is 0, the curve is constant 0. Resolving all special cases on the driver keeps Spark's generated
        code small enough for the JVM to compile.
        """
        if std == 0:
            return [CurveBranch(start=self.anchor)] * 2
        rates = [self.power or _RATE_EPSILON, self.rate_below_zero or _RATE_EPSILON]
        anchor_rate = rates[1] if self.anchor < 0 else rates[0]
        with np.errstate(over="ignore"):
            value_at_zero = np.expm1(-anchor_rate * self.anchor) / anchor_rate
            slope_at_zero = np.exp(-anchor_rate * self.anchor)
            return [
                (
                    CurveBranch(rate, self.anchor, 1 / rate / std, -mean / std)
                    if rate == anchor_rate
                    else CurveBranch(
                        rate,
                        0.0,
                        slope_at_zero / rate / std,
                        (value_at_zero - mean) / std,
                    )
                )
                for rate in rates
            ]


CURVE_TYPE = "struct<power double, rate_below_zero double, anchor double>"
BRANCHES_TYPE = "array<struct<rate double, start double, gain double, offset double>>"


def apply_power_curve(log_x: Column, branches: Column) -> Column:
    """Evaluate the power curve defined by `branches` at `log_x`, a value from `to_log_scale`."""
    branch = F.get(branches, (log_x < 0).cast("int"))
    return branch["offset"] + branch["gain"] * F.expm1(
        branch["rate"] * (log_x - branch["start"])
    )


def invert_power_curve(y: Column, branches: Column) -> Column:
    """Invert `apply_power_curve`. Return null if `y` is out of range, or the anchor if the curve is constant."""
    branch = F.get(branches, (y < apply_power_curve(F.lit(0.0), branches)).cast("int"))
    delta = F.log1p((y - branch["offset"]) / branch["gain"]) / branch["rate"]
    return branch["start"] + F.when(branch["gain"] == 0, 0.0).otherwise(delta)
