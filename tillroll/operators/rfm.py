"""Recency, frequency and monetary value (RFM) per customer.

Recency is the number of days from a customer's last purchase to `reference_date`, the day after the latest
purchase across all customers. Frequency counts lines with an invoice number, not distinct invoices.
Monetary value is the exact revenue, cast to double after summing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.lines import has_customer, is_cancellation
from tillroll.functions.literals import nested_literal
from tillroll.operators.cleaning import (
    MATCH_KEY,
    is_priced_purchase,
    get_matchable_cancellations,
    filter_priced_purchases,
)
from tillroll.operators.cohorts import COHORT, lookup_by_cohort
from tillroll.operators.joins import join_lookup, select_keys_with_sizes
from tillroll.operators.ranking import top_n_rows
from tillroll.operators.sales import aggregate_sales
from tillroll.schemas import RFM_COLUMNS
from tillroll.session import partitioning_by_part_of_key
from tillroll.storage.scratch import materialize

LAST_PERIOD = 2**31 - 1


def build_rfm_table(sales: DataFrame) -> DataFrame:
    """Return one row per customer with the RFM features, `reference_date`, `line_count` and exact `revenue`."""
    return materialize_with_rfm(aggregate_sales(sales, "customer_id"))


def materialize_with_rfm(customer_totals: DataFrame) -> DataFrame:
    """Materialize per-customer totals, observing the latest invoice day in the same pass, and add RFM features.

    This avoids rescanning the invoice lines on every trimming and fitting pass.
    """
    observation = Observation()
    materialized_df = materialize(
        customer_totals.observe(observation, last_invoice_day().alias("day"))
    )
    return with_rfm(materialized_df, F.lit(observation.get["day"]).cast("int"))


def last_invoice_day() -> Column:
    """Return an aggregate expression for the latest invoice date, in days since the Unix epoch."""
    return F.unix_date(F.max("invoice_date").cast("date"))


def with_rfm(customer_totals: DataFrame, overall_last_day: Column) -> DataFrame:
    """Derive RFM features from per-customer totals, given the `last_invoice_day` of their population."""
    reference_date = F.date_from_unix_date(overall_last_day + 1)
    last_purchase_day = F.col("invoice_date").cast("date")
    return customer_totals.withColumns(
        {
            "last_purchase_day": last_purchase_day,
            "reference_date": reference_date,
            "recency": F.datediff(reference_date, last_purchase_day).cast("bigint"),
            "monetary_value": F.col("revenue").cast("double"),
        }
    ).drop("invoice_date")


@dataclass(frozen=True)
class Timeline:
    """Raw lines, joined with their cancellations once and aggregated for point-in-time queries.

    A purchase is valid from its `period` (inclusive) to `ends` (exclusive), the period of its first matching
    cancellation. Querying as of a period is therefore equivalent to cleaning only the lines up to that period.
    `other_periods` holds the periods of lines that never count as sales, and so have no validity interval in `spans`.
    """

    spans: DataFrame
    other_periods: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, period: Column) -> "Timeline":
        """Build a timeline. `period` is the integer period in which a line became known; null periods come last."""
        lines = lines.withColumn("period", F.coalesce(period, F.lit(LAST_PERIOD)))
        # Null out the join keys of guest lines and zero-price purchases so they deduplicate to one row per period.
        needs_key = is_priced_purchase() | (has_customer() & is_cancellation())
        keys_df = lines.select(
            *(F.when(needs_key, F.col(key)).alias(key) for key in MATCH_KEY), "period"
        )
        non_sale_keys, sizes = select_keys_with_sizes(
            keys_df, is_cancellation() | ~has_customer()
        )
        key_sizes = None if sizes is None else sizes.filter(has_customer())
        first_cancellations = (
            get_matchable_cancellations(non_sale_keys)
            .groupBy(*MATCH_KEY)
            .agg(F.min("period").alias("ends"))
        )

        # Invoice numbers are only counted, so replace them with a flag to reduce shuffle size.
        invoice_flag = F.when(F.isnotnull("invoice_no"), True).alias("invoice_no")
        purchases = filter_priced_purchases(lines).select(
            "period", "invoice_date", invoice_flag, *MATCH_KEY, "unit_price"
        )
        # Partitioning by customer lets the join and the aggregation run in the same task, without another shuffle.
        with partitioning_by_part_of_key(lines.sparkSession):
            joined_df = join_lookup(
                purchases, first_cancellations, MATCH_KEY, "left", key_sizes
            )
            spans = materialize(
                aggregate_sales(joined_df, "customer_id", "period", "ends")
            )
        return cls(spans, non_sale_keys.select("period"))

    def periods(self) -> list[int]:
        """Return the periods with at least one raw line, in ascending order."""
        periods = self.spans.select("period").union(self.other_periods).distinct()
        return sorted({row.period for row in periods.collect()} - {LAST_PERIOD})

    def sales(self, since: int = -LAST_PERIOD, until: int = LAST_PERIOD) -> DataFrame:
        """Return the clean sales for periods `since` to `until` inclusive, as of `until`."""
        return self.spans.filter(
            _is_active_at(F.lit(until)) & (F.col("period") >= since)
        )

    def snapshots(self, cutoffs: Sequence[int]) -> DataFrame:
        """Return an RFM snapshot as of each cutoff. The snapshot for `cutoffs[i]` is cohort i."""

        def explode_active_cutoffs(sales: DataFrame) -> DataFrame:
            exploded_cutoffs = F.posexplode(
                nested_literal(cutoffs, "array<int>")
            ).alias(COHORT, "cutoff")
            return sales.select("*", exploded_cutoffs).filter(
                _is_active_at(F.col("cutoff"))
            )

        period_totals = explode_active_cutoffs(
            aggregate_sales(self.spans, "period", "ends")
        )
        last_day_by_cohort = dict(
            period_totals.groupBy(COHORT).agg(last_invoice_day()).collect()
        )
        # Repartition before exploding to shuffle each span once. The number of periods bounds the spans per customer.
        totals = aggregate_sales(
            explode_active_cutoffs(self.spans.repartition("customer_id")),
            COHORT,
            "customer_id",
        )
        return with_rfm(totals, lookup_by_cohort(totals, last_day_by_cohort, "int"))


def get_top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` customers by monetary value, breaking ties by ascending customer ID."""
    return top_n_rows(
        customers.select(*RFM_COLUMNS), [F.desc("monetary_value"), "customer_id"], n
    )


def _is_active_at(cutoff: Column) -> Column:
    return (F.col("period") <= cutoff) & (F.isnull("ends") | (cutoff < F.col("ends")))
