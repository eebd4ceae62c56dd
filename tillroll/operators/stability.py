"""Segmentation stability checks: outlier threshold sensitivity, backtesting and data drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import total
from tillroll.functions.literals import nested_literal, lookup_by_index
from tillroll.operators.cohorts import COHORT, unpivot_to_series
from tillroll.operators.outliers import IQR_MULTIPLIER, Trimming
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.sales import aggregate_sales
from tillroll.operators.segment_reports import REPORT_PREFIXES, segment_name
from tillroll.operators.segmentation import Features, Segmentation
from tillroll.schemas import RFM_COLUMNS, RFM_FEATURES

# Added to both counts of each bin to keep the population stability index finite when either count is 0.
DRIFT_SMOOTHING = 0.5


def trim_sensitivity(
    customers: DataFrame, multipliers: Sequence[float], baseline: float = IQR_MULTIPLIER
) -> DataFrame:
    """Report size, revenue, feature means and reassignments from `baseline` per IQR multiplier and segment.

    Each multiplier gets its own segmentation. They are fitted as cohorts, so they share every pass over the data.
    """
    all_multipliers = [baseline, *sorted(set(multipliers) - {baseline})]
    customers = customers.select(*RFM_COLUMNS, "revenue")
    exploded_multipliers = F.posexplode(
        nested_literal(all_multipliers, "array<double>")
    ).alias(COHORT, "multiplier")
    replicated_df = customers.select("*", exploded_multipliers)
    trimming = Trimming.fit(
        replicated_df, RFM_FEATURES, dict(enumerate(all_multipliers))
    )
    model = Segmentation.fit(Features.fit(replicated_df, trimming=trimming)).model

    baseline_df = model.score(customers).select(
        *customers.columns, segment_name("outlier").alias("baseline_segment")
    )
    labelled_df = model.score(baseline_df.select("*", exploded_multipliers)).withColumn(
        "segment", segment_name("outlier")
    )
    segment_groups = labelled_df.filter(
        F.col("multiplier").isin(list(multipliers))
    ).groupBy("multiplier", "segment")
    return segment_groups.agg(
        F.count("*").alias("customer_count"),
        F.count_if(F.col("segment") != F.col("baseline_segment")).alias(
            "changed_count"
        ),
        total("revenue").alias("revenue"),
        *[
            F.avg(feature).alias(f"{prefix}_mean")
            for feature, prefix in REPORT_PREFIXES.items()
        ],
    )


def backtest(labelled_customers: DataFrame, holdout_sales: DataFrame) -> DataFrame:
    """Report repeat buyers and revenue per segment in a later holdout period. Unseen buyers form the segment `new`."""
    segments_df = labelled_customers.select(
        "customer_id", segment_name("outlier").alias("segment")
    )
    customers = segments_df.join(
        aggregate_sales(holdout_sales, "customer_id"), "customer_id", "full"
    )
    return customers.groupBy(F.coalesce("segment", F.lit("new")).alias("segment")).agg(
        F.count("*").alias("customer_count"),
        F.count("line_count").alias("buyer_count"),
        (F.count("line_count") / F.count("*")).alias("buyer_share"),
        total("line_count").alias("line_count"),
        total("revenue").alias("revenue"),
        (total("revenue").cast("double") / F.count("*")).alias("revenue_per_customer"),
    )


def compute_drift(
    before: DataFrame, after: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute both tables' row counts per column and non-empty bin, and each column's population stability index.

    Bins start at 1, with edges at the exact quantiles of `before`. Edge values fall in the lower bin, nulls in bin 0.
    """
    quantiles = exact_quantiles(
        unpivot_to_series(before, columns),
        [i / bins for i in range(1, bins)],
        interpolate=False,
    )
    edges = lookup_by_index(
        {series: q.values for series, q in quantiles.items()},
        F.col("series"),
        "array<double>",
    )
    value = F.col("value")
    num_edges_below = F.coalesce(
        sum((value > edges[i]).cast("int") for i in range(bins - 1)), F.lit(0)
    )
    bin_no = F.when(value.isNull(), 0).otherwise(1 + num_edges_below).alias("bin_no")

    exploded = F.posexplode(F.array(*columns).cast("array<double>")).alias(
        "series", "value"
    )
    union_df = before.select(exploded, F.lit(True).alias("is_before")).union(
        after.select(exploded, F.lit(False))
    )
    counts_df = union_df.groupBy(
        nested_literal(columns, "array<string>")[F.col("series")].alias("feature"),
        bin_no,
    ).agg(
        F.count_if("is_before").alias("count_before"),
        F.count_if(~F.col("is_before")).alias("count_after"),
    )
    window = Window.partitionBy("feature")
    smoothed = {
        side: F.col(f"count_{side}") + DRIFT_SMOOTHING for side in ("before", "after")
    }
    shares_df = counts_df.withColumns(
        {side: count / F.sum(count).over(window) for side, count in smoothed.items()}
    )
    psi = F.expr("sum((after - before) * ln(after / before))").over(window)
    return shares_df.select(*counts_df.columns, psi.alias("stability_index"))
