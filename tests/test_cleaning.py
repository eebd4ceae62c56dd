"""Test the cleaning rules, calendar columns, RFM features and revenue reports against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.tables import assert_same_rows, line, create_lines_df, to_sorted_rows
from tillroll.operators import cancellations, quality, revenue
from tillroll.operators.cleaning import (
    clean_lines,
    add_derived_columns,
    require_clean,
    with_fate,
)
from tillroll.operators.rfm import get_top_customers, build_rfm_table
from tillroll.operators.sales import aggregate_hourly_sales
from tillroll.schemas import RFM_COLUMNS

LINES_WITH_OUTCOMES = [
    ("cancelled_purchase", line(1, "A", 2, "2.5", "2010-12-01 08:26")),
    ("cancelled_purchase", line(1, "A", 2, "3", "2011-01-05 10:00")),
    ("cancellation", line(1, "A", -2, "0", "2010-12-02 09:00")),
    ("kept", line(1, "A", 3, "2.5", "2010-12-01 08:26")),
    ("kept", line(1, "B", 1, "10", "2010-12-01 08:26", description=None)),
    ("kept", line(2, "A", 2, "2.5", "2011-01-02 12:00", country="Estmark")),
    ("kept", line(2, "A", 2, "2.5", "2011-01-02 12:00", country="Estmark")),
    ("cancellation", line(2, "A", -1, "2.5", "2011-01-03 12:00", country="Estmark")),
    ("zero_price", line(2, "B", 5, "0", "2011-12-20 09:00", country="Estmark")),
    ("null_customer", line(None, "B", 4, "10", "2011-12-25 09:00")),
    ("kept", line(3, "C", 1, "20", "2011-12-09 17:45", country="Sudria")),
    ("kept", line(3, "D", 1, "-5", "2011-12-09 17:45", country="Sudria")),
    ("kept", line(3, "E", 0, "1", "2011-12-09 17:45", country="Sudria")),
    ("kept", line(3, "C", 1, "20", "2011-06-15 11:00", invoice_no=None, country=None)),
    ("kept", line(4, "C", 2, None, "2011-06-15 11:00")),
]


@pytest.fixture(scope="module")
def lines(spark):
    return create_lines_df(spark, [row for _, row in LINES_WITH_OUTCOMES])


@pytest.fixture(params=["lines", "roll-up"])
def sales(request, lines):
    return (
        clean_lines(lines)
        if request.param == "lines"
        else aggregate_hourly_sales(clean_lines(lines))
    )


def test_first_matching_rule_determines_line_outcome(lines):
    assert_same_rows(
        with_fate(lines),
        [(*row.values(), outcome) for outcome, row in LINES_WITH_OUTCOMES],
    )


def test_rfm_counts_lines_and_derives_reference_date_from_clean_lines(sales):
    rfm_df = build_rfm_table(sales)
    expected = [(1, 374, 2, 17.5), (2, 342, 2, 10.0), (3, 1, 3, 35.0), (4, 178, 1, 0.0)]
    assert to_sorted_rows(rfm_df.select(*RFM_COLUMNS)) == expected
    assert to_sorted_rows(rfm_df.select("reference_date").distinct()) == [
        (date(2011, 12, 10),)
    ]


def test_revenue_reports_aggregate_across_years_and_skip_null_keys(sales):
    assert to_sorted_rows(revenue.by_country(sales)) == [
        ("Estmark", 10, 3),
        ("Norland", 17.5, 1),
        ("Sudria", 15, 2),
    ]
    assert to_sorted_rows(revenue.by_month(sales)) == [
        (1, "January", 10, 2),
        (6, "June", 20, 3),
        (12, "December", 32.5, 1),
    ]
    assert to_sorted_rows(revenue.by_weekday(sales))[0] == (2, "Wednesday", 37.5, 3)
    assert to_sorted_rows(revenue.average_by_weekday(sales))[0] == (
        2,
        "Wednesday",
        2,
        18.75,
    )


def test_stock_codes_match_exactly_and_nulls_never_match(spark):
    purchases = [line(code=code) for code in ("é", "É", "é", "é ", None)]
    returns = [
        line(code="é", quantity=-1),
        line(code=None, quantity=-1),
        line(None, "É", -1),
    ]
    clean_df = clean_lines(create_lines_df(spark, purchases + returns))
    assert_same_rows(clean_df, [row.values() for row in purchases[1:]])


def test_extreme_quantities_do_not_overflow_or_lose_precision(spark):
    rows = [line(quantity=-(2**63)), line(quantity=2**63 - 1, price="99999999.9999")]
    [(_, total, _)] = to_sorted_rows(
        revenue.by_country(clean_lines(create_lines_df(spark, rows)))
    )
    assert total == Decimal(f"{(2**63 - 1) * 999999999999}e-4")


@given(
    st.lists(
        st.builds(
            line,
            customer=st.sampled_from([None, 1, 2]),
            code=st.sampled_from([None, "A", "B"]),
            quantity=st.sampled_from([None, -2, -1, 0, 1, 2]),
            price=st.sampled_from([None, "0", "1"]),
        ),
        min_size=10,
        max_size=40,
    )
)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
def test_cleaning_follows_the_rules_and_is_idempotent(spark, rows):
    customer_rows = [row for row in rows if row["customer_id"]]
    cancelled_keys = {
        (r["customer_id"], r["stock_code"], -r["quantity"])
        for r in customer_rows
        if (r["quantity"] or 0) < 0
    }
    expected = [
        row.values()
        for row in customer_rows
        if (row["quantity"] or 0) >= 0
        and row["unit_price"] != 0
        and not (
            row["stock_code"]
            and (row["customer_id"], row["stock_code"], row["quantity"])
            in cancelled_keys
        )
    ]
    clean_df = clean_lines(create_lines_df(spark, rows))
    assert_same_rows(clean_df, expected)
    assert_same_rows(clean_lines(clean_df), expected)


@pytest.mark.parametrize(
    "fault", [line(customer=None), line(description=None), line(quantity=-1)]
)
def test_require_clean_rejects_invalid_lines(spark, fault):
    with pytest.raises(ValueError, match="clean lines"):
        require_clean(create_lines_df(spark, [line(), fault]))


@pytest.mark.parametrize(
    "moment, expected",
    [
        (
            "2022-01-02 12:00",
            (date(2022, 1, 2), "12:00:00", 2022, 1, "January", 2, "Sunday", 6, 52, 12),
        ),
        # This hour falls in a DST gap, so it does not exist in the session time zone.
        (
            "2021-03-14 02:30:05.25",
            (
                date(2021, 3, 14),
                "02:30:05.250000",
                2021,
                3,
                "March",
                14,
                "Sunday",
                6,
                10,
                2,
            ),
        ),
        (
            "1969-05-01 00:00:00.000001",
            (
                date(1969, 5, 1),
                "00:00:00.000001",
                1969,
                5,
                "May",
                1,
                "Thursday",
                3,
                18,
                0,
            ),
        ),
        (None, (None,) * 10),
    ],
)
def test_calendar_columns_use_wall_clock_time(spark, moment, expected):
    [row] = to_sorted_rows(
        add_derived_columns(
            create_lines_df(spark, [line(date=moment, quantity=3, price="0.0015")])
        )
    )
    assert row[8:] == (*expected, Decimal("0.0045"))


@pytest.mark.parametrize(
    "count, expected", [(2, ["C", "A"]), (4, ["C", "A", "B", "undated"])]
)
def test_earliest_lines_break_ties_at_limit_and_sort_null_dates_last(
    spark, count, expected
):
    rows = [
        line(code="undated", date=None),
        line(code="B"),
        line(code="A"),
        line(code="C", date="2020-03-08 02:30"),
    ]
    assert [
        row[2]
        for row in to_sorted_rows(
            quality.get_earliest_lines(create_lines_df(spark, rows), count)
        )
    ] == expected


def test_top_customers_break_ties_by_lowest_id_including_at_limit(spark):
    rfm_df = build_rfm_table(
        create_lines_df(spark, [line(9), line(10), line(2), line(11, price="2")])
    )
    assert [row[:2] for row in to_sorted_rows(get_top_customers(rfm_df, 3))] == [
        (1, 11),
        (2, 2),
        (3, 9),
    ]


def test_splitting_skewed_join_key_yields_each_pair_once(spark):
    purchases = [line(invoice_no=f"P{i // 2}") for i in range(23)]
    returns = [line(quantity=-1, invoice_no=f"C{i // 3}") for i in range(11)]
    pairs_df = cancellations.match_cancellations(
        create_lines_df(spark, purchases + returns), slice_rows=4
    )
    expected = [
        (cancellation["invoice_no"], purchase["invoice_no"])
        for cancellation in returns
        for purchase in purchases
    ]
    assert_same_rows(
        pairs_df.select("cancel_invoice_no", "purchase_invoice_no"), expected
    )
    assert pairs_df.selectExpr("spark_partition_id()").distinct().count() > 4
