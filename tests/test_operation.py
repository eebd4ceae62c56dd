"""Operational tests: saved tables and models as inputs, output folders and the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from tests.query_plans import count_scanned_rows
from tests.shops import awkward_shop
from tests.tables import assert_same_rows, line, to_sorted_rows, run_sql, write_inputs
from tillroll.cli import build_parser, main
from tillroll.plans import customers, refresh, segment_reports, segmentation, streams
from tillroll.session import build_session
from tillroll.sources.tables import (
    CUSTOMERS_TABLE,
    FEED_TABLE,
    LINES_TABLE,
    read_feed,
    read_lines,
)
from tillroll.storage.folders import resolve_output_folder, get_shared_folder


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return awkward_shop(tmp_path_factory.mktemp("inputs"))


def test_customer_jobs_accept_saved_rfm_table(spark, shop, tmp_path):
    main(["customer_rfm", shop, "--save", str(tmp_path / CUSTOMERS_TABLE)])
    assert_same_rows(
        customers.trim_outliers(spark, str(tmp_path)), run_sql("trim_outliers", shop)
    )
    # When invoice lines are also present, the saved RFM table is ignored because it may be stale.
    write_inputs(tmp_path, [line(4711)])
    assert to_sorted_rows(customers.top_customers(spark, str(tmp_path))) == [
        (1, 4711, 1, 1, 1.0)
    ]


def test_reports_use_saved_model_without_refitting(spark, shop, tmp_path, monkeypatch):
    labelled = segmentation.segment_customers(
        spark, shop, str(tmp_path), preset="box_cox_cbrt", k=3
    ).toArrow()
    assert len(labelled["cluster_id"].unique()) == 3
    monkeypatch.delattr("tillroll.operators.outliers.Trimming.fit")
    for report in (
        segment_reports.cluster_means,
        segment_reports.segment_revenue_share,
    ):
        result = report(spark, shop, model=str(tmp_path / "segment_model"))
        assert_same_rows(
            result, run_sql(report.__name__, shop, {"segment_customers": labelled})
        )


def test_merge_with_compaction_writes_exactly_the_clean_lines(spark, shop, tmp_path):
    main(
        [
            "merge_feed_into_clean_lines",
            shop,
            "--output-dir",
            str(tmp_path),
            "--compact",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "base/batch=2")),
        run_sql("merge_feed_into_clean_lines", shop),
    )


def test_output_folder_with_unrelated_files_is_not_overwritten(spark, shop, tmp_path):
    (tmp_path / "customer_rfm").write_text("not ours")
    with pytest.raises(FileExistsError, match="did not write"):
        customers.customer_rfm(spark, shop, str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["not ours"]


def test_job_does_not_resume_from_another_jobs_state(spark, shop, tmp_path):
    resolve_output_folder(spark, str(tmp_path), "merge_feed_into_clean_lines")
    with pytest.raises(FileExistsError, match="did not write"):
        refresh.customer_rfm_upsert(spark, shop, str(tmp_path))


def test_misnamed_column_raises_instead_of_reading_nulls(spark, shop, tmp_path):
    misnamed_table = pq.read_table(Path(shop, LINES_TABLE)).rename_columns(
        {"customer_id": "CustomerID"}
    )
    pq.write_table(misnamed_table, tmp_path / LINES_TABLE)
    with pytest.raises(ValueError, match="customer_id"):
        main(["top_customers", str(tmp_path)])


def test_reads_partitioned_and_empty_tables(spark, shop, tmp_path):
    read_lines(spark, shop).write.parquet(
        str(tmp_path / LINES_TABLE), partitionBy="invoice_no"
    )
    (tmp_path / FEED_TABLE).mkdir()
    assert read_lines(spark, str(tmp_path)).count() == read_lines(spark, shop).count()
    assert read_feed(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "column, bad_file", [("customer_id", 0), ("unit_price", 2), ("invoice_date", 2)]
)
def test_column_missing_from_any_file_fails_batch_and_streaming_jobs(
    spark, shop, tmp_path, column, bad_file
):
    for table_name, job in {
        LINES_TABLE: customers.customer_rfm,
        FEED_TABLE: streams.stream_feed_landing,
    }.items():
        (tmp_path / table_name).mkdir()
        table = pq.read_table(Path(shop, table_name))
        for file_index in range(3):
            part = (
                table.rename_columns({column: "misnamed"})
                if file_index == bad_file
                else table
            )
            pq.write_table(part, tmp_path / table_name / f"part-{file_index}.parquet")
        with pytest.raises(
            Exception, match=f"part-{bad_file}.parquet lacks the column {column}"
        ):
            job(spark, str(tmp_path))


def test_schema_validation_reads_only_footers_of_valid_files(
    spark, data_dir, monkeypatch
):
    probe_dfs = []
    original_first = type(spark.range(0)).first
    monkeypatch.setattr(
        type(spark.range(0)),
        "first",
        lambda df: probe_dfs.append(df) or original_first(df),
    )
    assert all(not field.metadata for field in read_lines(spark, data_dir).schema)
    assert [count_scanned_rows(probe_df, LINES_TABLE) for probe_df in probe_dfs] == [0]


def test_job_that_writes_its_result_cleans_up_scratch_tables(spark, shop):
    scratch_folder = get_shared_folder(spark).subfolder("tillroll-scratch")
    names_before = set(scratch_folder.names())
    segments_df = segmentation.segment_customers(spark, shop, multiplier=0.5)
    assert set(scratch_folder.names()) == names_before
    assert_same_rows(
        segments_df.drop("cluster_id"),
        customers.trim_outliers(spark, shop, multiplier=0.5),
    )


def test_mllib_model_is_saved_for_single_customer(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", [line(7)])
    labelled_df = segmentation.segment_customers_mllib(
        spark, data_dir, str(tmp_path / "out")
    )
    rescored_df = PipelineModel.load(str(tmp_path / "out" / "ml_model")).transform(
        labelled_df.drop("cluster_id")
    )
    assert (
        to_sorted_rows(rescored_df.select(labelled_df.columns))
        == to_sorted_rows(labelled_df)
        == [(7, 1, 1, 1.0, 0)]
    )


def test_session_config_overrides_defaults(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    spark.conf.set(conf_key, "1m")
    assert build_session().conf.get(conf_key) == "1m"
    spark.conf.unset(conf_key)
    assert build_session().conf.get(conf_key) == "512k"


def test_cli_option_types_are_inferred_from_defaults():
    parse = build_parser().parse_args
    assert parse(["trim_outliers", "data", "--multiplier", "3"]).multiplier == 3.0
    assert parse(
        ["customer_rfm_backfill", "data", "--months", "2021-01", "2021-02"]
    ).months == ["2021-01", "2021-02"]
    assert parse(["merge_feed_into_clean_lines", "data"]).compact is False
