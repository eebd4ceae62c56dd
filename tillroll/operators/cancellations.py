"""Audit reports on cancellations and the purchases they remove. All functions take raw invoice lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_customer, is_cancellation, line_value, total
from tillroll.operators.cleaning import (
    CANCELLATION,
    CANCELLED_PURCHASE,
    MATCH_KEY,
    handle_missing_values,
    with_fate,
)
from tillroll.operators.joins import join_lookup, select_keys_with_sizes
from tillroll.operators.ranking import with_sort_position
from tillroll.sizing import get_target_parallelism
from tillroll.storage.scratch import materialize, materialize_unless_small

# Approximate maximum number of rows per side in each salt bucket of the cancellation-purchase join.
MATCH_SLICE_ROWS = 1000


def list_cancellations(lines: DataFrame) -> DataFrame:
    """Return all cancellations, numbered from the largest returned quantity to the smallest."""
    sort_keys = ["quantity", "customer_id", F.asc_nulls_last("stock_code")]
    # Sorting scans its input twice, so materialize the small set of cancellations first.
    ranked = with_sort_position(
        materialize_unless_small(_filter_cancellations(lines).select(*MATCH_KEY)),
        sort_keys,
    )
    return ranked.select("sort_position", *MATCH_KEY)


def filter_candidate_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose customer and product each appear in a cancellation, not necessarily the same one.

    A null stock code is treated as a distinct product here.
    """
    product_key = {
        "no_code": F.col("stock_code").isNull(),
        "code": F.coalesce("stock_code", F.lit("")),
    }
    candidates = handle_missing_values(lines).withColumns(product_key)
    flagged = candidates.select(
        "customer_id", *product_key, is_cancellation().alias("is_cancel")
    )
    cancellations, key_sizes = select_keys_with_sizes(flagged, F.col("is_cancel"))
    for join_keys in (list(product_key), ["customer_id"]):
        candidates = join_lookup(
            candidates,
            cancellations.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
            key_sizes,
        )
    return candidates.drop(*product_key)


def list_removed_lines(lines: DataFrame) -> DataFrame:
    """Return each cancellation and cancelled purchase exactly once, labelled by `line_kind`."""
    removed = with_fate(handle_missing_values(lines)).filter(
        F.col("fate").isin(CANCELLATION, CANCELLED_PURCHASE)
    )
    return removed.select(F.col("fate").alias("line_kind"), *lines.columns)


def match_cancellations(
    lines: DataFrame, slice_rows: int = MATCH_SLICE_ROWS
) -> DataFrame:
    """Return one row per matching (cancellation, purchase) pair.

    A join key with c cancellations and p purchases produces c * p rows. Both sides of a skewed key are split into
    buckets, and the join is salted with both bucket ids to spread the output across tasks.
    """
    # Row ids spread duplicate lines across buckets. Materialize them so task retries see the same ids.
    row_id = F.monotonically_increasing_id().alias("row_no")
    combined = materialize(
        _union_cancellations_and_purchases(lines).select(
            *MATCH_KEY, "invoice_no", "invoice_date", "is_cancel", row_id
        )
    )

    is_cancel = F.col("is_cancel")
    bucket_counts = combined.groupBy(*MATCH_KEY).agg(
        F.ceil(F.count_if(is_cancel) / slice_rows).alias("cancel_slices"),
        F.ceil(F.count_if(~is_cancel) / slice_rows).alias("purchase_slices"),
    )
    skewed_keys = bucket_counts.filter(
        F.col("cancel_slices") * F.col("purchase_slices") > 1
    )
    combined = join_lookup(combined, skewed_keys, MATCH_KEY, "left").fillna(
        1, ["cancel_slices", "purchase_slices"]
    )
    salted_key = [*MATCH_KEY, "cancel_slice", "purchase_slice"]

    def salt_side(side_filter: Column, side: str, other_side: str) -> DataFrame:
        rows = combined.filter(side_filter).select(
            *MATCH_KEY,
            F.col("invoice_no").alias(f"{side}_invoice_no"),
            F.col("invoice_date").alias(f"{side}_date"),
            F.pmod(F.xxhash64("row_no"), F.col(f"{side}_slices")).alias(
                f"{side}_slice"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)).alias(
                f"{other_side}_slice"
            ),
        )
        # An explicit partition count stops AQE from coalescing buckets with small input but large join output.
        return rows.repartition(get_target_parallelism(lines.sparkSession), *salted_key)

    pairs = salt_side(is_cancel, "cancel", "purchase").hint("merge")
    pairs = pairs.join(salt_side(~is_cancel, "purchase", "cancel"), salted_key)
    return pairs.withColumn("quantity", -F.col("quantity")).drop(
        "cancel_slice", "purchase_slice"
    )


def impact_by_product(lines: DataFrame) -> DataFrame:
    """Aggregate cancellations, unmatched cancellations and removed purchases by product."""
    is_cancel = F.col("is_cancel")
    units = -F.col("quantity")
    per_key = (
        _union_cancellations_and_purchases(lines)
        .groupBy(*MATCH_KEY)
        .agg(
            F.count_if(is_cancel).alias("cancellations"),
            F.count_if(~is_cancel).alias("purchases"),
            F.sum(F.when(~is_cancel, F.col("total_value"))).alias("value"),
        )
    )
    return per_key.groupBy("stock_code").agg(
        total("cancellations").alias("cancellation_count"),
        total(F.when(F.col("purchases") == 0, F.col("cancellations"))).alias(
            "unmatched_count"
        ),
        total(F.col("cancellations") * units).alias("units_returned"),
        total("purchases").alias("purchases_removed"),
        total(F.col("purchases") * units).alias("units_removed"),
        total("value").alias("value_removed"),
    )


def _filter_cancellations(lines: DataFrame) -> DataFrame:
    return lines.filter(has_customer() & is_cancellation())


def _union_cancellations_and_purchases(lines: DataFrame) -> DataFrame:
    """Return cancellations (`is_cancel`) and their matching purchases, both keyed by the negative quantity.

    The negative quantity is used because negating a positive integer cannot overflow.
    """
    removed = list_removed_lines(lines.filter(F.col("stock_code").isNotNull()))
    removed = removed.withColumns(
        {"is_cancel": is_cancellation(), "total_value": line_value()}
    )
    return removed.withColumn(
        "quantity",
        F.when(F.col("is_cancel"), F.col("quantity")).otherwise(-F.col("quantity")),
    )
