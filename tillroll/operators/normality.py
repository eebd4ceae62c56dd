"""Compare transforms by how close each brings a feature to a normal distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import create_small_df
from tillroll.functions.transforms import BOX_COX, FIXED_TRANSFORMS, POWER_FAMILIES
from tillroll.operators.cohorts import apply_as_cohorts
from tillroll.operators.distributions import compare_to_normal
from tillroll.operators.scaling import (
    Scaler,
    Scaling,
    standardise,
    nullify_out_of_domain,
)

ELEMENTARY_TRANSFORMS = ("log", "sqrt", "cbrt")


def apply_elementary_transforms(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and feature with the raw value and its logarithm, square root and cube root."""
    numeric_df = df.select(key, *[F.col(name).cast("double") for name in columns])
    transformed_cols = {
        f"{name}_value": FIXED_TRANSFORMS[name].forward(F.col("raw_value"))
        for name in ELEMENTARY_TRANSFORMS
    }
    return numeric_df.unpivot(key, list(columns), "feature", "raw_value").withColumns(
        transformed_cols
    )


def summarise_power_fits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the fitted lambda per power transform and feature, with the resulting mean and standard deviation."""
    rows = []
    for (family, feature), scaler in _fit_transform_column_pairs(
        df, POWER_FAMILIES, columns
    ).items():
        row = {
            "transform_name": family,
            "feature": feature,
            "value_count": 0,
            "lambda_value": 1.0,
        }
        if scaler:
            offset, factor = scaler.curve.unanchored()
            row.update(value_count=scaler.count, lambda_value=scaler.curve.power)
            row.update(
                mean_value=offset + factor * scaler.mean, std_value=factor * scaler.std
            )
        rows.append(row)
    stats_schema = (
        "value_count bigint, lambda_value double, mean_value double, std_value double"
    )
    return create_small_df(
        df.sparkSession, rows, f"transform_name string, feature string, {stats_schema}"
    )


def summarise_normal_fits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a normal distribution to each feature under standardised Box-Cox and each elementary transform."""
    rows = []
    for (name, feature), scaler in _fit_transform_column_pairs(
        df, (BOX_COX, *ELEMENTARY_TRANSFORMS), columns
    ).items():
        row = {"transform_name": name, "feature": feature, "value_count": 0}
        if scaler:
            mean, std = (
                (0.0, float(scaler.std > 0))
                if name == BOX_COX
                else (scaler.mean, scaler.std)
            )
            row.update(value_count=scaler.count, mean_value=mean, std_value=std)
        rows.append(row)
    stats_schema = "value_count bigint, mean_value double, std_value double"
    return create_small_df(
        df.sparkSession, rows, f"transform_name string, feature string, {stats_schema}"
    )


def compare_densities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare observed and normal density per bin for each transform and feature in `summarise_normal_fits`."""
    features = df.select(*columns)
    transformed_dfs = {BOX_COX: standardise(features, columns, BOX_COX)}
    for name in ELEMENTARY_TRANSFORMS:
        transformed_dfs[name] = features.withColumns(
            {c: FIXED_TRANSFORMS[name].forward(F.col(c)) for c in columns}
        )
    return apply_as_cohorts(
        lambda stacked_df: compare_to_normal(stacked_df, columns),
        transformed_dfs,
        "transform_name",
    )


def _fit_transform_column_pairs(
    df: DataFrame, transforms: Sequence[str], columns: Sequence[str]
) -> dict[tuple[str, str], Scaler | None]:
    """Fit each transform to the in-domain values of each column, in shared passes."""
    pairs = {
        f"{transform}_{column}": (transform, column)
        for transform in transforms
        for column in columns
    }
    expanded_df = df.select(
        *[F.col(column).alias(alias) for alias, (_, column) in pairs.items()]
    )
    transform_by_alias = {alias: transform for alias, (transform, _) in pairs.items()}
    scalers = Scaling.fit(
        nullify_out_of_domain(expanded_df, transform_by_alias), transform_by_alias
    ).scalers
    return {pair: scalers[alias].get(0) for alias, pair in pairs.items()}
