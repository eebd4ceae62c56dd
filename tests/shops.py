"""Small synthetic retail datasets, each with a complete set of input tables."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.spreadsheets import make_upload_row, build_workbook_from_lines
from tests.tables import line, make_feed_row, write_inputs

COUNTRIES = ["Norland"] * 6 + ["Südmark"] * 3 + ["Südmark", "norland", "Norland ", ""]


def generate_random_lines(
    seed: int, count: int, n_customers: int, start: str = "2020-11-01"
) -> list[dict]:
    """Generate skewed invoice lines (a third from one customer) with duplicates, all kinds of cancellation and nulls in every column."""
    rng, rows = random.Random(seed), []
    while len(rows) < count:
        customer = 0 if rng.random() < 1 / 3 else int(n_customers * rng.random() ** 1.5)
        date = datetime.fromisoformat(start) + timedelta(minutes=rng.randrange(600_000))
        row = line(
            customer=customer * 1_000_003,
            code=rng.choice(["A", "a", "A ", "007", "7", *map(str, range(100, 112))]),
            quantity=rng.choice([0, -1, -2, *range(1, 14), *range(1, 14)]),
            price=rng.choice(
                ["0", "-1.5", "0.0015", *[f"{rng.uniform(1, 30):.2f}"] * 20]
            ),
            date=date.isoformat(),
            country=(
                COUNTRIES[customer % len(COUNTRIES)]
                if rng.random() < 0.95
                else rng.choice(COUNTRIES)
            ),
        )
        row = {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }
        rows += [row] * rng.choice([1] * 12 + [2, 3])
    return rows


def awkward_shop(data_dir: Path) -> str:
    """Write random dirty data, plus explicit rows for rules that random generation might not cover."""
    history = generate_random_lines(1, 1800, 160) + [
        line(customer=-1, date=None),
        line(customer=-2, invoice_no=None, date="2021-12-01"),
        line(customer=-3, quantity=-4),
        line(customer=-4, price=None, date="2021-12-02"),
        line(customer=-5, price="-3", date="2021-12-03"),
        line(customer=-6, quantity=5, date="2021-12-03"),
        line(customer=2**62, date="2021-03-14 02:30:00.250000", description=" \t"),
        line(customer=2**62, date="2021-11-07 01:30", code=""),
        line(customer=-7, quantity=3, date="2019-01-31 23:59:59"),
        line(customer=-7, quantity=-3, price="0", date="2019-03-01"),
        *[line(customer=-8, quantity=9)] * 60,
        *[line(customer=-8, quantity=-9)] * 25,
    ]
    late_lines = generate_random_lines(2, 400, 190, start="2021-02-01") + [
        line(customer=-6, quantity=-5),
        line(customer=-3, quantity=4),
        line(customer=-3, quantity=4, price="0"),
        line(customer=-9, price="-2", date="2022-03-01"),
    ]
    feed = [
        make_feed_row(line_id, row, f"2022-01-{1 + line_id % 28:02} 23:30")
        for line_id, row in enumerate(late_lines)
    ]
    uploads = [
        make_upload_row(
            workbook_id, build_workbook_from_lines(history[:1800][workbook_id::6])
        )
        for workbook_id in range(6)
    ]
    return write_inputs(data_dir, history, feed + feed[::9], uploads)


def empty_shop(data_dir: Path) -> str:
    return write_inputs(data_dir)


def uniform_shop(data_dir: Path) -> str:
    """Write a dataset of customers with identical purchases, so that every feature is constant."""
    history = [
        line(customer=customer_id, quantity=3, price="0.1") for customer_id in range(21)
    ]
    return write_inputs(
        data_dir,
        history,
        [make_feed_row(1, line(customer=None))],
        [make_upload_row(1, build_workbook_from_lines(history))],
    )
