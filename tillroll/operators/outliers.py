"""Outlier trimming using Tukey's fences: a multiple of the interquartile range (IQR) beyond each quartile."""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.literals import create_small_df
from tillroll.operators.cohorts import (
    Fitted,
    decode_series,
    lookup_by_cohort,
    apply_as_cohorts,
    unpivot_to_series,
)
from tillroll.operators.quantiles import (
    QUARTILES,
    Number,
    approximate_quantiles,
    exact_quantiles,
)
from tillroll.storage.scratch import materialize

log = logging.getLogger(__name__)

IQR_MULTIPLIER = 1.5
FENCE_FIELDS = (
    "q1 double, q3 double, iqr double, lower_fence double, upper_fence double"
)


@dataclass(frozen=True)
class Fences:
    """Quartiles and their Tukey fences. The bounds are inclusive: a value on a fence is not an outlier."""

    q1: Number
    q3: Number
    iqr: Number
    lower_fence: Number
    upper_fence: Number

    @classmethod
    def around(
        cls, q1: Number, q3: Number, multiplier: float = IQR_MULTIPLIER
    ) -> "Fences":
        margin = Fraction(str(multiplier)) * (q3 - q1)
        return cls(q1, q3, q3 - q1, q1 - margin, q3 + margin)


def iqr_bounds(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute exact quartiles and fences for each column independently."""
    rows = [
        {"series": series, **asdict(Fences.around(*quartiles.values, multiplier))}
        for series, quartiles in exact_quantiles(
            unpivot_to_series(df, columns), QUARTILES
        ).items()
    ]
    return decode_series(
        create_small_df(df.sparkSession, rows, f"series int, {FENCE_FIELDS}"),
        df,
        columns,
    )


def iqr_filter(
    df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep the rows within one column's fences, for inputs that are too expensive to scan more than twice.

    Quartiles are computed from materialized value counts. Decimals are compared exactly.
    """
    data_type = df.schema[column].dataType
    is_decimal = isinstance(data_type, DecimalType)
    value = F.col(column) if is_decimal else F.col(column).cast("double")
    value_counts = df.groupBy(value.alias("value")).agg(F.count("*").alias("weight"))
    quartiles = exact_quantiles(
        materialize(value_counts).dropna().withColumn("series", F.lit(0)), QUARTILES
    )
    if not quartiles:
        return df.limit(0)
    fences = Fences.around(*quartiles[0].values, multiplier)
    lower = fences.lower_fence
    upper = fences.upper_fence
    if is_decimal:
        # Round each fence inwards to the column's decimal scale; this does not change any comparison.
        scale = data_type.scale
        lower = Decimal(f"{math.ceil(lower * 10**scale)}e-{scale}")
        upper = Decimal(f"{math.floor(upper * 10**scale)}e-{scale}")
    return df.filter(value.between(lower, upper))


@dataclass(frozen=True)
class Trimming:
    """Fitted fences for sequential outlier removal, one pass per column. Each pass also drops its column's nulls."""

    fences: Fitted[Fences]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        multiplier: float | Mapping[int, float] = IQR_MULTIPLIER,
        exact: bool = True,
    ) -> "Trimming":
        """Fit each column's fences on the rows retained by the previous passes.

        `multiplier` is a single value or a mapping from cohort to value.
        """
        multipliers = (
            multiplier
            if isinstance(multiplier, Mapping)
            else defaultdict(lambda: multiplier)
        )
        quantile_fn = exact_quantiles if exact else approximate_quantiles
        fences = {}
        for column in columns:
            quartiles = quantile_fn(
                unpivot_to_series(cls(fences).apply(df), [column]), QUARTILES
            )
            fences[column] = {
                cohort: Fences.around(*q.values, multipliers[cohort])
                for cohort, q in quartiles.items()
            }
            log.info(
                "fitted the fences of %s to %d values",
                column,
                sum(q.count for q in quartiles.values()),
            )
        return cls(fences)

    def keeps(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows within the fences of every column."""
        return reduce(and_, self._passes(df), F.lit(True))

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows within the fences of every column."""
        return df.filter(self.keeps(df))

    def outliers(self, df: DataFrame) -> DataFrame:
        """Return the removed rows, each with its first failing `feature`, the `side` and that feature's fences."""
        violations = []
        for column, in_bounds in zip(self.fences, self._passes(df)):
            value = F.col(column)
            fences = self._fences_of(df, column)
            side = F.when(value.isNull(), "missing").when(
                value < fences["lower_fence"], "low"
            )
            violation = F.struct(
                F.lit(column).alias("feature"),
                side.otherwise("high").alias("side"),
                fences["lower_fence"].alias("lower_fence"),
                fences["upper_fence"].alias("upper_fence"),
            )
            violations.append(F.when(~in_bounds, violation))
        outliers_df = df.filter(~self.keeps(df)).withColumn(
            "breach", F.coalesce(*violations)
        )
        return outliers_df.select(*df.columns, "breach.*")

    def audit(self, df: DataFrame) -> DataFrame:
        """Return one row per pass with its fences and input and output row counts. `df` must not have cohorts."""
        row_counts = [
            F.count_if(predicate)
            for predicate in accumulate(self._passes(df), and_, initial=F.lit(True))
        ]
        pass_structs = [
            F.struct(
                F.lit(pass_no).alias("pass_no"),
                F.lit(column).alias("feature"),
                self._fences_of(df, column).alias("fences"),
                row_counts[pass_no - 1].alias("rows_in"),
                row_counts[pass_no].alias("rows_out"),
            )
            for pass_no, column in enumerate(self.fences, 1)
        ]
        audit_df = df.agg(F.array(*pass_structs).alias("passes")).select(
            F.inline("passes")
        )
        return audit_df.select("pass_no", "feature", "fences.*", "rows_in", "rows_out")

    def before_and_after(
        self, df: DataFrame, describe: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Describe the fitted columns before (`all`) and after (`trimmed`) trimming, in shared passes over the data."""
        stages = {"all": df, "trimmed": self.apply(df)}
        return apply_as_cohorts(
            lambda combined_df: describe(combined_df, list(self.fences)),
            stages,
            "stage",
        )

    def _fences_of(self, df: DataFrame, column: str) -> Column:
        return lookup_by_cohort(df, self.fences[column], f"struct<{FENCE_FIELDS}>")

    def _passes(self, df: DataFrame) -> list[Column]:
        predicates = []
        for column in self.fences:
            fences = self._fences_of(df, column)
            in_bounds = F.col(column).between(
                fences["lower_fence"], fences["upper_fence"]
            )
            predicates.append(F.coalesce(in_bounds, F.lit(False)))
        return predicates


def trim_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Remove outliers column by column, recomputing the fences on the remaining rows each time."""
    return Trimming.fit(df, columns, multiplier).apply(df)
