"""Streaming jobs must produce the same tables regardless of arrival order, redeliveries, failures and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.shops import awkward_shop
from tests.tables import (
    append_parquet_file,
    assert_same_rows,
    line,
    make_feed_row,
    to_sorted_rows,
    run_sql,
)
from tillroll.plans import streams
from tillroll.plans.workbooks import workbook_ingest
from tillroll.sources.tables import FEED_TABLE, LINES_TABLE, UPLOADS_TABLE, stream_feed
from tillroll.storage.folders import TableFolder, get_shared_folder
from tillroll.streaming.cancellations import start_customer_features

# Job name -> table at which to inject a failure, just before it is written.
FEED_JOBS = {
    "stream_feed_landing": None,
    "stream_quality_counts": "daily_counts",
    "stream_cluster_activity": "hourly_activity",
    "stream_cancelled_purchases": "cancelled_purchases",
    "stream_revenue_by_country": "revenue_by_country",
    "stream_customer_rfm": "purchases",
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> Path:
    return Path(awkward_shop(tmp_path_factory.mktemp("inputs")))


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name, table", FEED_JOBS.items())
def test_out_of_order_feed_with_restarts_matches_batch_result(
    spark, shop, tmp_path, writes, name, table
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def run_job():
        return getattr(streams, name)(spark, str(input_dir), str(output_dir))

    feed_rows = pq.read_table(shop / FEED_TABLE).to_pylist()
    random.Random(name).shuffle(feed_rows)
    append_parquet_file(
        input_dir, LINES_TABLE, pq.read_table(shop / LINES_TABLE).to_pylist()
    )
    append_parquet_file(input_dir, FEED_TABLE, feed_rows[:200])
    run_job()
    delete_last_commit(output_dir)
    append_parquet_file(input_dir, FEED_TABLE, feed_rows[150:300])
    run_job()
    append_parquet_file(input_dir, FEED_TABLE, feed_rows[300:])
    os.utime(input_dir / FEED_TABLE / "part-2.parquet", (10**9, 10**9))
    if table:
        with writes.stop_at(table):
            run_job()
    assert_same_rows(run_job(), run_sql(name, shop))


def test_every_line_is_either_landed_or_quarantined(spark, shop, tmp_path):
    streams.stream_feed_landing(spark, str(shop), str(tmp_path))
    lines = to_sorted_rows(
        run_sql("feed_lines", shop).select(["line_id", "customer_id"])
    )
    expected = [
        (line_id, "quarantined" if customer_id is None else "landed")
        for line_id, customer_id in lines
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lines")).select("line_id", "outcome"),
        expected,
    )


def test_uploads_are_loaded_exactly_once_across_restarts(
    spark, data_dir, tmp_path, writes
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    uploads = pq.read_table(Path(data_dir, UPLOADS_TABLE)).to_pylist()
    append_parquet_file(input_dir, UPLOADS_TABLE, uploads[25:])
    streams.stream_workbook_ingest(spark, str(input_dir), str(output_dir))
    delete_last_commit(output_dir)
    append_parquet_file(input_dir, UPLOADS_TABLE, uploads[:25])
    with writes.stop_at("load_log/batch=3"):
        streams.stream_workbook_ingest(spark, str(input_dir), str(output_dir))
    streams.stream_workbook_ingest(spark, str(input_dir), str(output_dir))

    workbook_ingest(spark, data_dir, str(tmp_path / "at_once"))
    for table_name in ("lines", "quarantine", "load_log"):
        streamed_table = pq.read_table(output_dir / table_name).drop_columns("batch")
        assert_same_rows(
            streamed_table, pq.read_table(tmp_path / "at_once" / table_name)
        )


def test_running_stream_retracts_cancelled_purchase_and_cleans_up_scratch_tables(
    spark, tmp_path
):
    scratch_folder = get_shared_folder(spark).subfolder("tillroll-scratch")
    names_before = set(scratch_folder.names())
    append_parquet_file(
        tmp_path, FEED_TABLE, [make_feed_row(1, line(1)), make_feed_row(2, line(2))]
    )
    table = start_customer_features(
        stream_feed(spark, str(tmp_path)), TableFolder(spark, str(tmp_path / "out"))
    )
    query = table.start()
    try:
        query.processAllAvailable()
        append_parquet_file(
            tmp_path, FEED_TABLE, [make_feed_row(3, line(1, quantity=-1))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert set(scratch_folder.names()) == names_before
    assert to_sorted_rows(table.read().select("customer_id")) == [(2,)]


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    append_parquet_file(tmp_path, FEED_TABLE, [make_feed_row(1, line())])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_feed_landing,
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(tmp_path, FEED_TABLE, [make_feed_row(2, line())])
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_rows(future.result().select("line_id")) == [(1,), (2,)]
