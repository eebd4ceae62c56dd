"""Test jobs on two small datasets against expected results computed by hand from the business rules."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.tables import assert_same_rows, line, make_feed_row, write_inputs
from tillroll.plans.catalog import discover_jobs

FEBRUARY = "2021-02-01"
RETURN_LINES = [
    line(1, "A", 2, "3"),
    line(1, "A", 2, "4"),
    line(1, "A", -2, "3", FEBRUARY),
    line(1, "A", -2, "0", FEBRUARY),
    line(1, "B", 5, "2", description=None),
    line(2, "B", -1, "2", FEBRUARY),
    line(2, "B", 3, "2"),
    line(2, None, -7, "1", None),
    line(2, None, 7, "1"),
    line(2, "a", 1, "0"),
    line(3, "A", 0, "0", FEBRUARY),
    line(None, "A", -2, "3", description=None),
    line(3, "A", None, None, None, invoice_no=None, country=None),
]

# Customers 1-3 bought once, on a Monday 64 days before the reference date. Customers 4-6 bought four times, most
# recently on the final day, also a Monday. Customer 7 spent more than the upper fence of 259 and is an outlier.
WEDNESDAY = "2021-03-03 15:00"
LAST_DAY = "2021-03-08 10:00"
HIGH_VALUE_PRICES = {4: "25", 5: "26", 6: "30"}
TWO_CLUSTER_LINES = [
    *[
        line(customer, price=price)
        for customer, price in {1: "10", 2: "12", 3: "16"}.items()
    ],
    *[
        line(customer, price=price, date=WEDNESDAY, country="Südmark")
        for customer, price in HIGH_VALUE_PRICES.items()
    ]
    * 3,
    *[
        line(customer, price=price, date=LAST_DAY)
        for customer, price in (HIGH_VALUE_PRICES | {7: "1000"}).items()
    ],
]
# In the feed, customer 1 becomes high-value, customer 7 cancels everything, and low-value customer 8 arrives late.
LATER_LINES = [
    *[line(1, price="30", date=LAST_DAY)] * 3,
    line(7, quantity=-1),
    line(8, price="11"),
]

JOB_OPTIONS = {
    "segment_scatter_grid": {"bins": 2},
    "segment_trim_sensitivity": {"multipliers": [1.5, 10.0]},
}
NULL_COUNTS = {
    "invoice_no": 1,
    "stock_code": 2,
    "quantity": 1,
    "invoice_date": 2,
    "unit_price": 1,
    "country": 1,
}

EXPECTED_FOR_RETURNS = {
    "cancellation_lines": [
        (1, 2, None, -7),
        (2, 1, "A", -2),
        (3, 1, "A", -2),
        (4, 2, "B", -1),
    ],
    "cancellation_candidates": [
        *[
            (1, "A", 2, "mug"),
            (1, "A", 2, "mug"),
            (1, "A", -2, "mug"),
            (1, "A", -2, "mug"),
            (1, "B", 5, ""),
        ],
        *[
            (2, "B", -1, "mug"),
            (2, "B", 3, "mug"),
            (2, None, -7, "mug"),
            (2, None, 7, "mug"),
        ],
    ],
    "cancelled_rows": [
        *[
            ("cancellation", "A", -2, 3),
            ("cancellation", "A", -2, 0),
            ("cancellation", "B", -1, 2),
        ],
        *[
            ("cancellation", None, -7, 1),
            ("cancelled_purchase", "A", 2, 3),
            ("cancelled_purchase", "A", 2, 4),
        ],
    ],
    "cancellation_impact_by_product": [
        ("A", 2, 0, 4, 2, 4, 14),
        ("B", 1, 1, 1, 0, 0, 0),
    ],
    "cleaning_reconciliation": [
        *[
            ("2021-01", "cancelled_purchase", 2, 14),
            ("2021-01", "kept", 3, 23),
            ("2021-01", "zero_price", 1, 0),
        ],
        *[
            ("2021-01", "null_customer", 1, -6),
            ("2021-02", "cancellation", 3, -8),
            ("2021-02", "zero_price", 1, 0),
        ],
        *[("undated", "cancellation", 1, -7), ("undated", "kept", 1, 0)],
    ],
    "null_counts": [
        *[
            ("raw", name, count, 11)
            for name, count in (
                NULL_COUNTS | {"description": 2, "customer_id": 1}
            ).items()
        ],
        *[
            ("handled", name, count, 8)
            for name, count in (
                NULL_COUNTS | {"description": 0, "customer_id": 0}
            ).items()
        ],
    ],
    "quantity_checks": [(12, 4, 1, 2)],
    "customer_table_info": [
        *[
            ("all", "customer_id", "bigint", 3, 3),
            ("trimmed", "customer_id", "bigint", 2, 2),
        ],
        *[("all", "recency", "bigint", 3, 2), ("trimmed", "recency", "bigint", 2, 2)],
        *[
            ("all", "frequency", "bigint", 3, 3),
            ("trimmed", "frequency", "bigint", 2, 2),
        ],
        *[
            ("all", "monetary_value", "double", 3, 3),
            ("trimmed", "monetary_value", "double", 2, 2),
        ],
    ],
    "removal_audit": [
        *[
            (1, "null_customer", 13, 1, 12),
            (2, "cancellation", 12, 6, 6),
            (3, "zero_price", 6, 2, 4),
        ],
        *[
            (4, "recency", 3, 1, 2),
            (5, "frequency", 2, 0, 2),
            (6, "monetary_value", 2, 0, 2),
        ],
    ],
}

EXPECTED_FOR_TWO_CLUSTERS = {
    "box_stats": [
        ("all", "recency", 7, 1.0, 1.0, 64.0, 1.0, 64.0, 0),
        ("all", "frequency", 7, 1.0, 1.0, 4.0, 1.0, 4.0, 0),
        ("all", "monetary_value", 7, 14.0, 100.0, 112.0, 10.0, 120.0, 1),
        ("trimmed", "recency", 6, 1.0, 32.5, 64.0, 1.0, 64.0, 0),
        ("trimmed", "frequency", 6, 1.0, 2.5, 4.0, 1.0, 4.0, 0),
        ("trimmed", "monetary_value", 6, 13.0, 58.0, 103.0, 10.0, 120.0, 0),
    ],
    "normal_fit": [
        ("box_cox", 6, 0.0, 1.0),
        ("log", 6, 2.079442, 2.079442),
        ("sqrt", 6, 4.5, 3.5),
        ("cbrt", 6, 2.5, 1.5),
    ],
    "compare_transforms": [
        ("box_cox", 1, -1.0, 1.0, 1 / 2, 0.398942),
        ("log", 1, 0.0, 4.158883, 0.240449, 0.191851),
        ("sqrt", 1, 1.0, 8.0, 1 / 7, 0.113984),
        ("cbrt", 1, 1.0, 4.0, 1 / 3, 0.265962),
    ],
    "cluster_profile": [
        (0, 64.0, 64.0, 64.0, 1.0, 1.0, 1.0, 38 / 3, 11.0, 14.0),
        (1, 1.0, 1.0, 1.0, 4.0, 4.0, 4.0, 108.0, 102.0, 112.0),
    ],
    "cluster_lines_by_country": [
        ("Norland", 0, 3),
        ("Norland", 1, 3),
        ("Südmark", 1, 9),
    ],
    "cluster_lines_by_month": [(1, "January", 0, 3), (3, "March", 1, 12)],
    "cluster_lines_by_weekday": [
        (0, "Monday", 0, 3),
        (0, "Monday", 1, 3),
        (2, "Wednesday", 1, 9),
    ],
    "cluster_lines_by_hour": [(10, 0, 3), (10, 1, 3), (15, 1, 9)],
    "preset_agreement": [(0, 0, 3, 0.5), (1, 1, 3, 0.5)],
    "segment_migration": [
        *[
            ("absent", "cluster_0", 1),
            ("cluster_0", "cluster_0", 2),
            ("cluster_0", "cluster_1", 1),
        ],
        *[("cluster_1", "cluster_1", 3), ("outlier", "absent", 1)],
    ],
    "segment_history": [
        (date(2021, 1, 31), "cluster_0", 3, 1.0, 1.0, 38 / 3),
        (date(2021, 3, 31), "cluster_0", 3, 64.0, 1.0, 38 / 3),
        (date(2021, 3, 31), "cluster_1", 3, 1.0, 4.0, 108.0),
        (date(2021, 3, 31), "outlier", 1, 1.0, 1.0, 1000.0),
    ],
    "segment_scatter_grid": [
        (0, 2, 1, 1, 3, 64.0, 1.0, 38 / 3),
        (1, 1, 2, 2, 3, 1.0, 4.0, 108.0),
    ],
    "segment_typical_customers": [(0, 3, 64.0, 1.0), (1, 3, 1.0, 4.0)],
    "segment_backtest": [
        *[("cluster_0", 3, 1, 1 / 3, 3, 90, 30.0), ("cluster_1", 3, 0, 0.0, 0, 0, 0.0)],
        *[("new", 1, 1, 1.0, 1, 11, 11.0), ("outlier", 1, 0, 0.0, 0, 0, 0.0)],
    ],
    "segment_trim_sensitivity": [
        *[
            (multiplier, "cluster_0", 3, 0, 38, 64.0, 1.0, 38 / 3)
            for multiplier in (1.5, 10.0)
        ],
        *[
            (1.5, "cluster_1", 3, 0, 324, 1.0, 4.0, 108.0),
            (1.5, "outlier", 1, 0, 1000, 1.0, 1.0, 1000.0),
        ],
        (10.0, "cluster_1", 4, 1, 1324, 1.0, 3.25, 331.0),
    ],
}


def of_recency(result: pa.Table) -> pa.Table:
    return result.filter(pc.field("feature") == "recency").drop_columns("feature")


def occupied(result: pa.Table) -> pa.Table:
    assert len(result) == 2 * (12 if "month_no" in result.column_names else 7)
    return result.filter(pc.field("line_count") > 0)


# Selectors for jobs where only a subset of the result's rows or columns is compared.
RESULT_SELECTORS = {
    "cancellation_candidates": lambda result: result.select(
        ["customer_id", "stock_code", "quantity", "description"]
    ),
    "cancelled_rows": lambda result: result.select(
        ["line_kind", "stock_code", "quantity", "unit_price"]
    ),
    "segment_typical_customers": lambda result: result.drop_columns("monetary_value"),
    "normal_fit": of_recency,
    "compare_transforms": of_recency,
    "cluster_lines_by_month": occupied,
    "cluster_lines_by_weekday": occupied,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    returns_dir = write_inputs(tmp_path_factory.mktemp("returns"), RETURN_LINES)
    feed = [make_feed_row(*indexed_line) for indexed_line in enumerate(LATER_LINES)]
    two_clusters_dir = write_inputs(
        tmp_path_factory.mktemp("groups"), TWO_CLUSTER_LINES, feed * 2
    )

    def run_job(name: str) -> pa.Table:
        return discover_jobs()[name](
            spark,
            returns_dir if name in EXPECTED_FOR_RETURNS else two_clusters_dir,
            **JOB_OPTIONS.get(name, {})
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in EXPECTED_FOR_RETURNS | EXPECTED_FOR_TWO_CLUSTERS
        }


@pytest.mark.parametrize("name", EXPECTED_FOR_RETURNS | EXPECTED_FOR_TWO_CLUSTERS)
def test_job_matches_hand_computed_rows(results, name):
    result = results[name].result()
    assert_same_rows(
        RESULT_SELECTORS[name](result) if name in RESULT_SELECTORS else result,
        (EXPECTED_FOR_RETURNS | EXPECTED_FOR_TWO_CLUSTERS)[name],
        1e-6,
    )
