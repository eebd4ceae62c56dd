"""Test that incrementally refreshed tables match a full recompute, including after failures and replays."""

import random

import pytest

from tests.query_plans import capture_written_dfs, count_scanned_rows, count_scans
from tests.shops import awkward_shop
from tests.spreadsheets import make_upload_row, build_workbook_from_lines
from tests.tables import (
    assert_same_rows,
    line,
    create_lines_df,
    make_feed_row,
    to_sorted_rows,
    run_sql,
    write_inputs,
)
from tillroll.incremental.backfill import write_monthly_snapshots
from tillroll.incremental.batching import split_by_time
from tillroll.incremental.clean_lines import CleanLineTable
from tillroll.incremental.customers import CustomerTable
from tillroll.incremental.ledger import CancellationLedger
from tillroll.incremental.workbooks import WorkbookStore
from tillroll.plans.refresh import customer_rfm_upsert
from tillroll.schemas import FEED_SCHEMA, RFM_COLUMNS, UPLOAD_SCHEMA
from tillroll.sources.tables import FEED_TABLE, LINES_TABLE, read_feed, read_lines
from tillroll.storage.folders import TableFolder


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return awkward_shop(tmp_path_factory.mktemp("inputs"))


@pytest.fixture(scope="module")
def batches(spark, shop):
    """Shuffle the feed into three batches, so that duplicate deliveries of a line land in different batches."""
    rows = read_feed(spark, shop).toArrow().to_pylist()
    random.Random(1).shuffle(rows)
    return [
        create_lines_df(spark, rows[batch_index::3], FEED_SCHEMA)
        for batch_index in range(3)
    ]


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, str(tmp_path))


def test_merge_handles_replays_write_failures_and_compaction(
    spark, shop, batches, folder, writes
):
    expected = run_sql("merge_feed_into_clean_lines", shop)
    table = CleanLineTable(folder)
    with writes.stop_at("base"):
        table.create(read_lines(spark, shop))
    table.create(read_lines(spark, shop))
    table.merge(batches[2])
    rows_before_failure = to_sorted_rows(table.read())
    with writes.stop_at("purchases"):
        table.merge(batches[0])
    assert to_sorted_rows(table.read()) == rows_before_failure

    table.compact()
    for batch_index in (1, 0, 2):
        CleanLineTable(folder).merge(batches[batch_index])
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(folder.read("base/batch=4"), expected)
    assert_same_rows(table.read(), expected)


def test_merge_writes_only_new_rows(spark, shop, batches, folder):
    table = CleanLineTable(folder)
    table.merge(batches[0])
    table.merge(batches[0])
    assert (
        folder.read("purchases/batch=2").isEmpty()
        and folder.read("cancelled_keys/batch=2").isEmpty()
    )
    with pytest.raises(ValueError, match="already has batches"):
        table.create(read_lines(spark, shop))


def test_customer_upsert_handles_replays_write_failures_and_full_snapshots(
    spark, shop, batches, folder, writes, monkeypatch
):
    monkeypatch.setattr("tillroll.incremental.customers.FULL_COPY_EVERY", 2)
    table = CustomerTable(folder, read_lines(spark, shop))
    table.apply(batches[1])
    with writes.stop_at("customers"):
        table.apply(batches[0])
    table.apply(batches[0].union(batches[2]))
    assert_same_rows(
        table.changes_since_history(), run_sql("customer_rfm_upsert", shop)
    )


def test_customer_upsert_matches_sql_on_large_table_code_paths(
    spark, shop, batches, folder, large_tables
):
    table = CustomerTable(folder, read_lines(spark, shop))
    table.apply(batches[1].union(batches[0]))
    table.apply(batches[0].union(batches[2]))
    assert_same_rows(
        table.changes_since_history(), run_sql("customer_rfm_upsert", shop)
    )


def test_each_batch_scans_feed_and_stored_purchases_once(
    spark, tmp_path, large_tables, monkeypatch
):
    lines_with_nulls = [
        line(None),
        line(None, quantity=-1),
        line(3, None),
        line(3, None, -1),
        line(4, quantity=None, date=None),
    ]
    history = [
        line(1),
        line(1),
        line(1, "B"),
        line(2),
        line(5),
        line(5, quantity=-1),
        line(6, price="0"),
        *lines_with_nulls,
    ]
    first_batch = [
        make_feed_row(line_id, row)
        for line_id, row in enumerate([line(5), line(7), line(8), *lines_with_nulls])
    ]
    # The second batch contains only cancellations.
    second_batch = [
        make_feed_row(20 + n, line(n, quantity=-1, price="0"), "2022-02-01")
        for n in (1, 2, 7)
    ]
    data_dir = write_inputs(tmp_path, history, (first_batch + second_batch) * 2)
    written_dfs = capture_written_dfs(monkeypatch)
    assert_same_rows(
        customer_rfm_upsert(spark, data_dir), run_sql("customer_rfm_upsert", data_dir)
    )
    scan_counts = [
        sum(count_scans(df, name) for df in written_dfs)
        for name in (LINES_TABLE, FEED_TABLE, "history_purchases")
    ]
    assert scan_counts == [3, 2, 2]


def test_old_batches_are_compacted_without_data_loss_on_failure(
    spark, shop, batches, folder, writes, monkeypatch
):
    monkeypatch.setattr("tillroll.incremental.buckets.MERGE_AT", 1)
    monkeypatch.setattr("tillroll.incremental.buckets.BUCKET_BYTES", 4000)
    table = CustomerTable(folder, read_lines(spark, shop))
    table.apply(batches[1])
    with writes.stop_at("purchases/merged"):
        table.apply(batches[0])
    table.apply(batches[0])
    table.apply(batches[2].union(batches[1]))
    assert_same_rows(
        table.changes_since_history(), run_sql("customer_rfm_upsert", shop)
    )
    assert all(
        "/merged/" in path
        for path in CancellationLedger(folder).accepted([1, 2]).inputFiles()
    )


def test_small_batch_scans_small_fraction_of_large_ledger(spark, folder, monkeypatch):
    monkeypatch.setattr("tillroll.incremental.buckets.BUCKET_BYTES", 4000)
    template_df = create_lines_df(spark, [make_feed_row(0, line())], FEED_SCHEMA).drop(
        "line_id", "customer_id"
    )
    purchases_df = template_df.selectExpr(
        "*", "explode(sequence(1L, 20000L)) AS line_id"
    )
    purchases_df = purchases_df.selectExpr("*", "line_id AS customer_id")
    ledger = CancellationLedger(folder)
    ledger.keep_purchases_of(folder.write("raw", purchases_df))
    ledger.record(purchases_df)
    ledger.record(
        create_lines_df(spark, [make_feed_row(-1, line(77, quantity=-1))], FEED_SCHEMA)
    )
    revoked_df = ledger.revoked(2).select("line_id", "customer_id")
    assert to_sorted_rows(revoked_df) == [(77, 77), (None, 77)]
    assert 0 < count_scanned_rows(revoked_df, "purchases") < 0.15 * 40_000


def test_cancellation_rolls_back_last_purchase_and_can_remove_customer(spark, folder):
    history = [
        line(1, date="2021-01-01"),
        line(1, "B", date="2021-01-09"),
        line(2, date="2021-01-05"),
    ]
    table = CustomerTable(folder, create_lines_df(spark, history))
    table.apply(
        create_lines_df(
            spark,
            [make_feed_row(1, line(1, "B", -1)), make_feed_row(2, line(2, "A", -1))],
            FEED_SCHEMA,
        )
    )
    assert to_sorted_rows(table.read().select(*RFM_COLUMNS)) == [(1, 1, 1, 1.0)]
    table.apply(
        create_lines_df(
            spark,
            [make_feed_row(3, line(2, "C", date=None)), make_feed_row(4, line(2, "A"))],
            FEED_SCHEMA,
        )
    )
    assert to_sorted_rows(table.read().select(*RFM_COLUMNS)) == [
        (1, 1, 1, 1.0),
        (2, None, 1, 1.0),
    ]


def test_latest_accepted_upload_wins_regardless_of_load_order(spark, folder, writes):
    def make_upload(workbook_id: int, file_name: str, day: int, *codes: str) -> dict:
        return make_upload_row(
            workbook_id,
            build_workbook_from_lines([line(code=code) for code in codes]),
            file_name,
            f"2021-06-0{day}",
        )

    newer = [
        make_upload(1, "corrected", 2, "new"),
        make_upload(2, "emptied", 2),
        make_upload(9, "tied", 1, "higher id"),
    ]
    older = [
        make_upload(3, "corrected", 1, "old", "old"),
        make_upload(4, "emptied", 1, "old"),
        make_upload(5, "tied", 1, "old"),
    ]
    others = [
        make_upload(6, "Corrected", 1, "same", "same"),
        make_upload_row(7, b"", "Corrected", "2021-06-09"),
    ]
    store = WorkbookStore(folder)
    store.load(create_lines_df(spark, newer, UPLOAD_SCHEMA))
    with writes.stop_at("load_log"):
        store.load(create_lines_df(spark, others, UPLOAD_SCHEMA))
    assert store.tables().lines.count() == 2
    store.load(create_lines_df(spark, older + others + newer, UPLOAD_SCHEMA))
    expected = [
        ("Corrected", "same"),
        ("Corrected", "same"),
        ("corrected", "new"),
        ("tied", "higher id"),
    ]
    assert (
        to_sorted_rows(store.current_lines().select("file_name", "stock_code"))
        == expected
    )
    assert to_sorted_rows(store.tables().quarantine) == [
        (7, 0, "Corrected", "unreadable", None)
    ]


def test_backfill_overwrites_only_requested_months(spark, folder):
    def backfill_frequencies(rows: list[dict], *months: str) -> list[tuple]:
        snapshots_df = write_monthly_snapshots(
            create_lines_df(spark, rows), folder, months
        )
        return to_sorted_rows(snapshots_df.selectExpr("string(month_end)", "frequency"))

    rows = [
        line(date="2020-01-31 23:59"),
        line(date="2020-02-01"),
        line(date="2020-04-10"),
    ]
    assert backfill_frequencies(rows) == [
        ("2020-01-31", 1),
        ("2020-02-29", 2),
        ("2020-04-30", 3),
    ]
    assert backfill_frequencies(rows * 2, "2020-02") == [
        ("2020-01-31", 1),
        ("2020-02-29", 4),
        ("2020-04-30", 3),
    ]
    rows_with_cancellation = [*rows, line(quantity=-1, date="2020-01-01")]
    assert backfill_frequencies(rows_with_cancellation, "2020-01", "2020-03") == [
        ("2020-02-29", 4),
        ("2020-04-30", 3),
    ]


def test_split_by_time_assigns_each_row_to_exactly_one_batch(spark, shop):
    feed_df = read_feed(spark, shop)
    rows_per_batch = [
        to_sorted_rows(batch_df) for batch_df in split_by_time(feed_df, "posted_at", 3)
    ]
    assert all(rows_per_batch)
    assert_same_rows(sum(rows_per_batch, []), feed_df)
