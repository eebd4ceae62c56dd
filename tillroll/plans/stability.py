"""Jobs that evaluate segment stability and detect when the model needs refitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import stability
from tillroll.operators.rfm import build_rfm_table
from tillroll.plans.inputs import (
    FEED_PERIOD,
    HISTORY_PERIOD,
    load_customers,
    load_timeline,
    load_or_fit_segments,
)
from tillroll.schemas import RFM_FEATURES
from tillroll.session import run_concurrently


def segment_trim_sensitivity(
    spark: SparkSession,
    data_dir: str,
    multipliers: Sequence[float] = (1.0, 1.5, 2.0, 3.0),
) -> DataFrame:
    """Refit the segmentation for each IQR multiplier, and report excluded customers and segment changes."""
    return stability.trim_sensitivity(
        load_customers(spark, data_dir, with_revenue=True), multipliers
    )


def segment_backtest(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Report the number of repeat customers and their revenue in the feed period for each historical segment."""
    timeline = load_timeline(spark, data_dir)
    labelled = load_or_fit_segments(
        build_rfm_table(timeline.sales(until=HISTORY_PERIOD)), model
    ).all_customers()
    return stability.backtest(labelled, timeline.sales(since=FEED_PERIOD))


def rfm_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each RFM feature's drift after adding the feed, using the historical deciles as bins.

    An index above 0.25 indicates significant drift.
    """
    timeline = load_timeline(spark, data_dir)
    baseline_rfm, current_rfm = run_concurrently(
        spark,
        lambda: build_rfm_table(timeline.sales(until=HISTORY_PERIOD)),
        lambda: build_rfm_table(timeline.sales()),
    )
    return stability.compute_drift(baseline_rfm, current_rfm, RFM_FEATURES)
