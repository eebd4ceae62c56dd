"""Reports on labelled customers and their invoice lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import DAY_NAMES, MONTH_NAMES, day_name, month_name
from tillroll.functions.lines import total
from tillroll.functions.literals import lookup_by_index
from tillroll.operators.cohorts import COHORT, unpivot_to_series, group_series_results
from tillroll.operators.joins import join_lookup
from tillroll.operators.quantiles import QUARTILES, exact_quantiles
from tillroll.operators.sales import aggregate_sales
from tillroll.schemas import RFM_COLUMNS, RFM_FEATURES

# Report column name prefix for each feature.
REPORT_PREFIXES = {
    "recency": "recency",
    "frequency": "frequency",
    "monetary_value": "monetary",
}


def segment_name(default: str) -> Column:
    """Format `cluster_id` as `cluster_0`, `cluster_1` and so on, using `default` where it is null."""
    return F.coalesce(
        F.concat(F.lit("cluster_"), F.col("cluster_id").cast("string")), F.lit(default)
    )


def with_cluster_labels(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join each customer's `cluster_id` onto the sales. It is null for unlabelled customers."""
    return join_lookup(
        sales, customers.select("customer_id", "cluster_id"), ["customer_id"], "left"
    )


def means(
    members: DataFrame, by: Sequence[Column | str] = ("cluster_id",)
) -> DataFrame:
    """Compute the customer count and untransformed feature means per group (per cluster by default)."""
    mean_cols = [
        F.avg(feature).alias(f"{prefix}_mean")
        for feature, prefix in REPORT_PREFIXES.items()
    ]
    return members.groupBy(*by).agg(F.count("*").alias("customer_count"), *mean_cols)


def profile_clusters(members: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of every feature per cluster."""
    series_df = unpivot_to_series(
        members.withColumn(COHORT, F.col("cluster_id")), RFM_FEATURES
    )
    metric_cols = []
    for feature, by_cluster in group_series_results(
        exact_quantiles(series_df, QUARTILES), RFM_FEATURES
    ).items():
        prefix = REPORT_PREFIXES[feature]
        quartiles_by_cluster = {
            cluster: quantiles.values for cluster, quantiles in by_cluster.items()
        }
        quartiles = lookup_by_index(
            quartiles_by_cluster, F.col("cluster_id"), "array<double>"
        )
        metric_cols += [
            f"{prefix}_mean",
            quartiles[0].alias(f"{prefix}_q1"),
            quartiles[1].alias(f"{prefix}_q3"),
        ]
    return means(members).select("cluster_id", *metric_cols)


def get_top_members(members: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each cluster's top customers by monetary value. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("cluster_id").orderBy(
        F.desc("monetary_value"), "customer_id"
    )
    ranked_df = members.select(
        "cluster_id",
        F.row_number().over(rank_window).alias("sort_position"),
        *RFM_COLUMNS,
    )
    return ranked_df.filter(F.col("sort_position") <= top_n)


def lines_by_country(labelled_sales: DataFrame) -> DataFrame:
    """Count lines per observed country and cluster."""
    return _count_lines(labelled_sales, F.col("country"), "country").dropna()


def lines_by_hour(labelled_sales: DataFrame) -> DataFrame:
    """Count lines per observed hour of the day and cluster."""
    return _count_lines(labelled_sales, F.hour("invoice_date"), "hour_of_day").dropna()


def lines_by_month(labelled_sales: DataFrame) -> DataFrame:
    """Count lines per month of the year and cluster, zero-filled to cover all twelve months."""
    counts_df = _count_lines(labelled_sales, F.month("invoice_date"), "month_no")
    filled_df = _fill_missing_slots(
        counts_df, "month_no", range(1, len(MONTH_NAMES) + 1)
    )
    name_col = month_name(F.col("month_no")).alias("month_name")
    return filled_df.select("month_no", name_col, "cluster_id", "line_count")


def lines_by_weekday(labelled_sales: DataFrame) -> DataFrame:
    """Count lines per weekday and cluster, zero-filled to cover all seven days."""
    counts_df = _count_lines(labelled_sales, F.weekday("invoice_date"), "day_of_week")
    filled_df = _fill_missing_slots(counts_df, "day_of_week", range(len(DAY_NAMES)))
    name_col = day_name(F.col("day_of_week")).alias("day_name")
    return filled_df.select("day_of_week", name_col, "cluster_id", "line_count")


def revenue_share(customers: DataFrame) -> DataFrame:
    """Aggregate customers, lines and revenue per segment, including outliers, from only the labelled RFM table."""
    segments_df = customers.groupBy(segment_name("outlier").alias("segment")).agg(
        F.count("*").alias("customer_count"),
        total("line_count").alias("line_count"),
        total("revenue").alias("revenue"),
    )
    return segments_df.withColumn("revenue_share", _share_of_total("revenue"))


def cross_tabulate(customers: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Compute the customer count and share per label combination, excluding customers with any null label."""
    counts_df = (
        customers.groupBy(*label_cols)
        .agg(F.count("*").alias("customer_count"))
        .dropna()
    )
    return counts_df.withColumn("customer_share", _share_of_total("customer_count"))


def count_segment_migrations(customers: DataFrame) -> DataFrame:
    """Count customers per segment transition from cohort 0 to cohort 1."""
    segments_df = customers.select(
        "customer_id", COHORT, segment_name("outlier").alias("segment")
    )
    segment_cols = [
        F.coalesce(
            F.max(F.when(F.col(COHORT) == cohort, F.col("segment"))), F.lit("absent")
        ).alias(name)
        for cohort, name in enumerate(("segment_before", "segment_after"))
    ]
    transitions_df = segments_df.groupBy("customer_id").agg(*segment_cols)
    return transitions_df.groupBy("segment_before", "segment_after").agg(
        F.count("*").alias("customer_count")
    )


def _count_lines(labelled_sales: DataFrame, key_col: Column, name: str) -> DataFrame:
    counts_df = aggregate_sales(
        labelled_sales, key_col.alias(name), "cluster_id"
    ).select(name, "cluster_id", "line_count")
    return counts_df.dropna(subset=["cluster_id", "line_count"])


def _fill_missing_slots(
    counts_df: DataFrame, name: str, keys: Sequence[int]
) -> DataFrame:
    """Return one row per cluster and key, filling missing line counts with 0."""
    structs = [
        F.struct(
            F.lit(key).alias(name),
            total(F.when(F.col(name) == key, F.col("line_count"))).alias("line_count"),
        )
        for key in keys
    ]
    return (
        counts_df.groupBy("cluster_id")
        .agg(F.array(*structs).alias("cells"))
        .select("cluster_id", F.inline("cells"))
    )


def _share_of_total(column: str) -> Column:
    """Return each row's share of the total, or null if the total is 0. The global window suits only small reports."""
    grand_total = F.sum(column).over(Window.partitionBy())
    return F.try_divide(F.col(column).cast("double"), grand_total.cast("double"))
