"""Cleaning rules for invoice lines.

A cancellation is a line with a known customer and a negative quantity. It is dropped along with every purchase
with the same customer, the same stock code and the opposite quantity, regardless of date, price or invoice.
Partial returns are not netted, null stock codes never match, and lines are not deduplicated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts
from tillroll.functions.lines import has_customer, is_cancellation, is_free, line_value
from tillroll.operators.joins import join_materialized_lookup, select_keys_with_sizes
from tillroll.storage.scratch import materialize_unless_small

MATCH_KEY = ("customer_id", "stock_code", "quantity")

# Cleaning outcomes: the drop reasons in rule order, then the value for retained lines.
NULL_CUSTOMER = "null_customer"
CANCELLATION = "cancellation"
CANCELLED_PURCHASE = "cancelled_purchase"
ZERO_PRICE = "zero_price"
KEPT = "kept"


@dataclass(frozen=True)
class Cleaner:
    """Cleans raw lines using the `cancelled` keys and `key_sizes` (for skew detection) computed in a single scan.

    Each derived DataFrame costs one additional scan and at most one shuffle of the lines.
    """

    lines: DataFrame
    cancelled: DataFrame
    key_sizes: DataFrame | None

    @classmethod
    def of(cls, lines: DataFrame) -> "Cleaner":
        cancellations, key_sizes = select_keys_with_sizes(
            lines.select(*MATCH_KEY), is_cancellation()
        )
        return cls(
            lines,
            materialize_unless_small(get_matchable_cancellations(cancellations)),
            key_sizes,
        )

    def uncancelled(
        self, lines: DataFrame, labels: DataFrame | None = None
    ) -> DataFrame:
        """Drop cancellations and their matching purchases from `lines`, a subset of the raw lines."""
        purchases = lines.filter(~is_cancellation())
        return join_materialized_lookup(
            purchases, self.cancelled, MATCH_KEY, "left_anti", self.key_sizes, labels
        )

    def clean(self, labels: DataFrame | None = None) -> DataFrame:
        """Return the lines that pass all rules, joined with `labels` (at most one row per customer) if given."""
        labels = None if labels is None else materialize_unless_small(labels)
        return drop_zero_prices(
            self.uncancelled(handle_missing_values(self.lines), labels)
        )

    def with_fate(self) -> DataFrame:
        """Return all lines with a `fate` column holding the first applicable drop reason, or `kept`."""
        cancelled_keys = self.cancelled.withColumn("is_cancelled", F.lit(True))
        outcome = (
            F.when(~has_customer(), NULL_CUSTOMER)
            .when(is_cancellation(), CANCELLATION)
            .when(F.col("is_cancelled"), CANCELLED_PURCHASE)
            .when(is_free(), ZERO_PRICE)
            .otherwise(KEPT)
        )
        joined = join_materialized_lookup(
            self.lines, cancelled_keys, MATCH_KEY, "left", self.key_sizes
        )
        return joined.select(*self.lines.columns, outcome.alias("fate"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Apply all rules, dropping null customers, cancellations, cancelled purchases and zero prices."""
    return Cleaner.of(lines.filter(has_customer())).clean()


def handle_missing_values(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer and fill null descriptions with an empty string, if the column exists."""
    customer_lines = lines.filter(has_customer())
    return (
        customer_lines.fillna({"description": ""})
        if "description" in lines.columns
        else customer_lines
    )


def remove_cancellations(lines: DataFrame) -> DataFrame:
    """Drop all cancellations and their matching purchases."""
    return Cleaner.of(lines).uncancelled(lines)


def drop_zero_prices(lines: DataFrame) -> DataFrame:
    """Drop zero-priced lines. Apply this last, because a zero-priced cancellation can still match a purchase."""
    return lines.filter(~is_free())


def is_priced_purchase() -> Column:
    """Return a predicate for lines that pass cleaning unless matched by a cancellation."""
    return has_customer() & ~is_cancellation() & ~is_free()


def filter_priced_purchases(lines: DataFrame) -> DataFrame:
    """Return the lines that satisfy `is_priced_purchase`."""
    return lines.filter(is_priced_purchase())


def get_matchable_cancellations(lines: DataFrame) -> DataFrame:
    """Return cancellations with non-null join keys, negating the quantity to match the original purchase."""
    cancellations = lines.filter(
        has_customer() & is_cancellation() & F.col("stock_code").isNotNull()
    )
    # Negating the minimum 64-bit integer overflows; try_subtract returns null, which never matches.
    return cancellations.withColumn(
        "quantity", F.try_subtract(F.lit(0), F.col("quantity"))
    )


def get_cancelled_keys(lines: DataFrame) -> DataFrame:
    """Return the distinct (customer, stock code, purchase quantity) keys that have a cancellation."""
    return get_matchable_cancellations(lines).select(*MATCH_KEY).distinct()


def with_fate(lines: DataFrame) -> DataFrame:
    """Return all raw lines with a `fate` column holding the first applicable drop reason, or `kept`."""
    return Cleaner.of(lines).with_fate()


def add_derived_columns(lines: DataFrame) -> DataFrame:
    """Add the calendar parts of the invoice date, and the line's `total_value`."""
    return lines.withColumns(
        {**calendar_parts(F.col("invoice_date")), "total_value": line_value()}
    )


def require_clean(lines: DataFrame) -> DataFrame:
    """Return `lines`, or raise if any line has a null customer, null description or negative quantity.

    For a stored table, Parquet column statistics resolve this check without reading the rows.
    """
    if not lines.filter(
        ~has_customer() | F.col("description").isNull() | is_cancellation()
    ).isEmpty():
        raise ValueError(
            "the clean lines hold a null customer, a null description or a negative quantity"
        )
    return lines
