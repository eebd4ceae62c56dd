"""Feature scaling: transform columns and standardise the results to mean 0 and population variance 1."""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.transforms import (
    BRANCHES_TYPE,
    CURVE_TYPE,
    FIXED_TRANSFORMS,
    POWER_FAMILIES,
    FixedTransform,
    PowerCurve,
    apply_power_curve,
    invert_power_curve,
    from_log_scale,
    to_log_scale,
)
from tillroll.operators.cohorts import (
    Fitted,
    lookup_by_cohort,
    unpivot_to_series,
    group_series_results,
)
from tillroll.operators.moments import compute_moments
from tillroll.operators.power import fit_powers

# Either the name of a built-in transform or a custom `FixedTransform`.
Transform = str | FixedTransform
# Maximum round-trip error of an inverse transform, relative to 1 + abs(original value).
INVERSE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation of `count` transformed values; `curve` is set for a power transform."""

    count: int
    mean: float
    std: float
    curve: PowerCurve | None = None

    @classmethod
    def from_fields(cls, fields: dict) -> "Scaler":
        """Deserialize a scaler from a dictionary, in which the curve is a nested dictionary."""
        return cls(
            **{**fields, "curve": fields["curve"] and PowerCurve(**fields["curve"])}
        )


SCALER_TYPE = f"struct<count bigint, mean double, std double, curve {CURVE_TYPE}>"


@dataclass(frozen=True)
class Scaling:
    """A fitted transform and standardisation per column.

    `transforms` maps each column to `box_cox`, `yeo_johnson`, `log`, `sqrt`, `cbrt` or `identity`, or to any
    `FixedTransform`.
    """

    transforms: Mapping[str, Transform]
    scalers: Fitted[Scaler]

    @classmethod
    def fit(cls, df: DataFrame, transforms: Mapping[str, Transform]) -> "Scaling":
        """Fit all columns together. Raises `ValueError` if a Box-Cox column contains a non-positive value.

        Warns if the inverse of a custom transform fails to restore any value of its column.
        """
        custom = {
            name: transform
            for name, transform in transforms.items()
            if isinstance(transform, FixedTransform)
        }
        if unknown := set(transforms.values()) - {
            *POWER_FAMILIES,
            *FIXED_TRANSFORMS,
            *custom.values(),
        }:
            raise ValueError(f"unknown transforms: {sorted(unknown)}")
        if custom:
            _check_inverses(df, custom)
        scalers = {}
        if families := {
            name: transform
            for name, transform in transforms.items()
            if transform in POWER_FAMILIES
        }:
            for name, fits in fit_powers(df, families).items():
                scalers[name] = {
                    cohort: Scaler(f.count, f.mean, f.std, f.curve)
                    for cohort, f in fits.items()
                }
        if fixed_cols := [name for name in transforms if name not in families]:
            transformed = df.withColumns(
                {
                    name: _apply_fixed_transform(name, transforms[name])
                    for name in fixed_cols
                }
            )
            for name, fits in group_series_results(
                compute_moments(unpivot_to_series(transformed, fixed_cols)), fixed_cols
            ).items():
                scalers[name] = {
                    cohort: Scaler(f.count, f.mean, f.std) for cohort, f in fits.items()
                }
        return cls(dict(transforms), scalers)

    def apply(self, df: DataFrame, into: Sequence[str] | None = None) -> DataFrame:
        """Write the scaled values to the `into` columns, or replace the input columns. A constant column becomes 0."""
        inputs = {}
        outputs = {name: name for name in df.columns}
        for (name, transform), output_col in zip(
            self.transforms.items(), into or self.transforms, strict=True
        ):
            temp_col = f"_{name}_value"
            params = self._fitted_part(df, name)
            inputs[temp_col] = _apply_fixed_transform(name, transform)
            if transform in POWER_FAMILIES:
                scaled = apply_power_curve(F.col(temp_col), params)
            else:
                scaled = (F.col(temp_col) - params["mean"]) * params["gain"]
            outputs[output_col] = scaled.alias(output_col)
        return df.withColumns(inputs).select(*outputs.values())

    def invert(self, df: DataFrame, scaled_columns: Sequence[str]) -> DataFrame:
        """Add the original columns by inverse-transforming `scaled_columns`."""
        originals = {}
        for (name, transform), scaled in zip(
            self.transforms.items(), map(F.col, scaled_columns), strict=True
        ):
            params = self._fitted_part(df, name)
            if transform in POWER_FAMILIES:
                originals[name] = from_log_scale(
                    invert_power_curve(scaled, params), transform
                )
            else:
                originals[name] = FIXED_TRANSFORMS.get(transform, transform).inverse(
                    params["mean"] + scaled * params["std"]
                )
        return df.withColumns(originals)

    def _fitted_part(self, df: DataFrame, name: str) -> Column:
        """Look up a column's fitted parameters by cohort: power curve branches or linear scaling coefficients."""
        fits = self.scalers[name].items()
        if self.transforms[name] in POWER_FAMILIES:
            return lookup_by_cohort(
                df,
                {cohort: f.curve.branches(f.mean, f.std) for cohort, f in fits},
                BRANCHES_TYPE,
            )
        params = {
            cohort: {"mean": f.mean, "std": f.std, "gain": 1 / f.std if f.std else 0.0}
            for cohort, f in fits
        }
        return lookup_by_cohort(
            df, params, "struct<mean double, std double, gain double>"
        )


def is_within_domain(transforms: Mapping[str, Transform]) -> Column:
    """Return a predicate that is true when every column's value is within the domain of its transform."""
    return reduce(
        and_,
        [
            _apply_fixed_transform(name, transform).isNotNull()
            for name, transform in transforms.items()
        ],
    )


def standardise(
    df: DataFrame,
    columns: Sequence[str],
    transform: Transform = "identity",
    into: Sequence[str] | None = None,
) -> DataFrame:
    """Fit and apply one transform to several columns. Values outside its domain become null."""
    valid_df = nullify_out_of_domain(df, dict.fromkeys(columns, transform))
    return Scaling.fit(valid_df, dict.fromkeys(columns, transform)).apply(
        valid_df, into
    )


def nullify_out_of_domain(
    df: DataFrame, transforms: Mapping[str, Transform]
) -> DataFrame:
    """Replace values outside the domain of their column's transform with null."""
    exprs = {
        name: F.when(is_within_domain({name: transform}), F.col(name))
        for name, transform in transforms.items()
    }
    return df.withColumns(exprs)


def _check_inverses(df: DataFrame, transforms: Mapping[str, FixedTransform]) -> None:
    def count_mismatches(name: str) -> Column:
        error = F.abs(
            transforms[name].inverse(_apply_fixed_transform(name, transforms[name]))
            - F.col(name)
        )
        within_tolerance = F.coalesce(
            error <= INVERSE_TOLERANCE * (1 + F.abs(name)), F.lit(False)
        )
        return F.count_if(
            _apply_fixed_transform(name, transforms[name]).isNotNull()
            & ~within_tolerance
        )

    for name, count in zip(
        transforms, df.agg(*map(count_mismatches, transforms)).first()
    ):
        if count:
            warnings.warn(
                f"the inverse does not undo the transform of {name} for {count} values",
                stacklevel=3,
            )


def _apply_fixed_transform(name: str, transform: Transform) -> Column:
    """Apply the part of a transform that needs no fitted parameters."""
    value = F.col(name).cast("double")
    if isinstance(transform, FixedTransform):
        # Spark functions can return NaN or infinity as well as null for undefined results; treat them all as null.
        result = transform.forward(value).cast("double")
        return F.when(F.abs(result) < float("inf"), result)
    return (
        to_log_scale(value, transform)
        if transform in POWER_FAMILIES
        else FIXED_TRANSFORMS[transform].forward(value)
    )
