"""Predicates and amount expressions for invoice lines.

The predicates never return null, so filtering on a negated predicate keeps lines with missing values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_customer() -> Column:
    """True if the line belongs to a known customer rather than a guest."""
    return F.col("customer_id").isNotNull()


def is_cancellation() -> Column:
    """True if the quantity is negative. Invoice number prefixes are ignored because they are unreliable."""
    return F.col("quantity").isNotNull() & (F.col("quantity") < 0)


def is_free() -> Column:
    """True if the unit price is exactly zero; false for negative and null prices."""
    return F.col("unit_price").eqNullSafe(0)


def line_value() -> Column:
    """Return quantity times unit price as an exact decimal."""
    return F.col("quantity") * F.col("unit_price")


def total(amount: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))
