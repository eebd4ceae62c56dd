"""End-to-end tests for every job, on the sample data and three small edge-case datasets.

Jobs that can be expressed in SQL are compared with their reference query, and the rest with brute-force results.
"""

import inspect
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests import brute_force, shops
from tests.brute_force import to_matrix
from tests.conftest import pretend_tables_are_large
from tests.tables import assert_same_rows, to_sorted_rows, run_sql
from tillroll.operators.segmentation import CENTRE_COLUMNS
from tillroll.plans import sql
from tillroll.plans.catalog import discover_jobs
from tillroll.schemas import LINE_COLUMNS, RFM_COLUMNS, RFM_FEATURES, SCALED_FEATURES

PREPROCESSING_JOBS = {
    "box_cox": "preprocess_box_cox_cbrt",
    "yeo_johnson": "preprocess_yeo_johnson",
}


class JobResults:
    """Cached job results for one data directory. Jobs run concurrently, each at most once."""

    def __init__(
        self, spark, data_dir: str, output_root: Path, pool: ThreadPoolExecutor
    ):
        self._spark = spark
        self.data_dir = data_dir
        self.output_root = output_root
        self._pool = pool
        self.start = cache(self._start)
        self.sql = cache(lambda name: run_sql(name, data_dir))

    def _start(self, name: str):
        job = discover_jobs()[name]
        writes_tables = "output_dir" in inspect.signature(job).parameters
        options = {"output_dir": str(self.output_root / name)} if writes_tables else {}
        return self._pool.submit(
            lambda: job(self._spark, self.data_dir, **options).toArrow()
        )

    def result(self, name: str) -> pa.Table:
        return self.start(name).result()

    def stored(self, name: str, table_name: str) -> pa.Table:
        self.result(name)
        return pq.read_table(self.output_root / name / table_name)

    def points(self, preset: str = "yeo_johnson") -> pa.Table:
        """Return the raw and scaled features from the reference SQL, sorted by customer ID."""
        return (
            self.sql(PREPROCESSING_JOBS[preset])
            .join(self.sql("trim_outliers"), "customer_id")
            .sort_by("customer_id")
        )

    def labels(self) -> np.ndarray:
        return (
            self.sql("segment_customers")
            .sort_by("customer_id")["cluster_id"]
            .to_numpy()
        )

    def exact_silhouettes(self) -> np.ndarray:
        return brute_force.silhouettes(
            to_matrix(self.points(), SCALED_FEATURES), self.labels()
        )


@pytest.fixture(scope="module", params=["sample", "awkward", "uniform", "empty"])
def shop(request, spark, data_dir, tmp_path_factory) -> Iterator[JobResults]:
    """Yield the job results for each dataset. The "awkward" dataset also exercises the large-table code paths."""
    if request.param != "sample":
        data_dir = getattr(shops, f"{request.param}_shop")(
            tmp_path_factory.mktemp("inputs")
        )
    with pretend_tables_are_large(
        spark, request.param == "awkward"
    ), ThreadPoolExecutor(6) as pool:
        results = JobResults(spark, data_dir, tmp_path_factory.mktemp("outputs"), pool)
        if sum(item.module is request.module for item in request.session.items) > len(
            discover_jobs()
        ):
            for name in discover_jobs():
                results.start(name)
        yield results
        pool.shutdown(cancel_futures=True)


def to_float_array(column: pa.ChunkedArray) -> np.ndarray:
    """Assert that the column contains no NaN, then convert it to a NumPy array with nulls as NaN."""
    assert not pc.any(pc.is_nan(column)).as_py()
    return column.to_numpy()


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name in sql.names()]
)
def test_job_matches_reference_sql(shop, name):
    actual = shop.result(name)
    expected = shop.sql(name)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def test_approx_trim_fences_have_close_quartiles_and_exact_counts(shop):
    customers = shop.sql("customer_rfm").select(RFM_COLUMNS)
    passes = shop.result("approx_trim_fences").sort_by("pass_no").to_pylist()
    assert [row["feature"] for row in passes] == list(RFM_FEATURES)
    for row in passes:
        values = to_matrix(customers, [row["feature"]])[:, 0]
        assert row["customers_in"] == len(customers)
        if not np.isnan(values).all():
            assert brute_force.is_near_quantile(
                row["q1"], values[~np.isnan(values)], 0.25
            )
            assert brute_force.is_near_quantile(
                row["q3"], values[~np.isnan(values)], 0.75
            )
            iqr_margin = 1.5 * (row["q3"] - row["q1"])
            assert (row["lower_fence"], row["upper_fence"]) == approx(
                (row["q1"] - iqr_margin, row["q3"] + iqr_margin)
            )
            customers = customers.filter(
                (values >= row["lower_fence"]) & (values <= row["upper_fence"])
            )
        else:
            assert row["q1"] is row["upper_fence"] is None
            customers = customers.slice(0, 0)
        assert row["customers_out"] == len(customers)
    assert_same_rows(shop.stored("approx_trim_fences", "trimmed_customers"), customers)


def test_approx_line_quartiles_are_close_to_exact_quartiles(shop):
    lines = shop.sql("valued_lines").select(["country", "total_value"]).drop_null()
    values_by_country = dict(
        to_sorted_rows(lines.group_by("country").aggregate([("total_value", "list")]))
    )
    rows = to_sorted_rows(shop.result("approx_line_quartiles"))
    assert [row[0] for row in rows] == sorted(values_by_country)
    for country, line_count, min_value, *quartiles, max_value in rows:
        values = np.array(values_by_country[country], dtype=float)
        assert (line_count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert all(
            brute_force.is_near_quantile(q, values, p)
            for q, p in zip(quartiles, (0.25, 0.5, 0.75))
        )


def check_fits(
    curve: pa.Table, points: np.ndarray, k_values: range
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Validate the centres for each k and yield that k's rows with the point-to-centre distance matrix."""
    feasible_k_values = [k for k in k_values if k <= len(np.unique(points, axis=0))]
    assert to_sorted_rows(curve.select(["k", "cluster_id"])) == [
        (k, cluster) for k in feasible_k_values for cluster in range(k)
    ]
    for k in feasible_k_values:
        rows = curve.filter(pc.field("k") == k).sort_by("cluster_id")
        centres = to_matrix(rows, CENTRE_COLUMNS)
        distances = brute_force.pairwise_distances(points, centres)
        for cluster, size in enumerate(rows["customer_count"].to_pylist()):
            members = points[distances.argmin(axis=1) == cluster]
            assert size == len(members) > 0
            assert np.linalg.norm(members.mean(axis=0) - centres[cluster]) <= 0.0101
        assert (
            brute_force.inertia(points, centres)
            <= 1.1 * brute_force.best_inertia(points, k) + 1e-9
        )
        yield rows, distances


def check_elbow_curve(curve: pa.Table, shop: JobResults, preset: str) -> None:
    k_values = range(2, 15) if preset == "box_cox" else range(1, 11)
    for rows, distances in check_fits(
        curve, to_matrix(shop.points(preset), SCALED_FEATURES), k_values
    ):
        assert to_float_array(rows["inertia"]) == approx(
            (distances.min(axis=1) ** 2).sum()
        )


def check_silhouette_curve(curve: pa.Table, shop: JobResults, preset: str) -> None:
    points = shop.points(preset)
    k_values = range(2, 6) if preset == "box_cox" else range(1, 11)
    for rows, distances in check_fits(
        curve, to_matrix(points, SCALED_FEATURES), k_values
    ):
        labels = distances.argmin(axis=1)
        exact_scores = brute_force.silhouettes(
            distances if preset == "box_cox" else to_matrix(points, RFM_FEATURES),
            labels,
        )
        assert to_float_array(rows["silhouette"]) == approx(
            exact_scores.mean(), abs=0.003, nan_ok=True
        )
        if preset == "box_cox":
            cluster_means = [
                exact_scores[labels == cluster].mean() for cluster in range(len(rows))
            ]
            assert to_float_array(rows["cluster_silhouette"]) == approx(
                cluster_means, abs=0.005
            )


def test_silhouette_outline_is_close_to_exact_percentiles(shop):
    outline = shop.result("silhouette_outline_box_cox")
    points = to_matrix(shop.points("box_cox"), SCALED_FEATURES)
    fits = shop.result("silhouette_curve_box_cox").sort_by("cluster_id")
    expected = []
    for k in fits["k"].unique().to_pylist():
        distances = brute_force.pairwise_distances(
            points, to_matrix(fits.filter(pc.field("k") == k), CENTRE_COLUMNS)
        )
        labels = distances.argmin(axis=1)
        exact_scores = brute_force.silhouettes(distances, labels)
        for cluster in range(k):
            cluster_scores = exact_scores[labels == cluster]
            percentiles = {
                p: np.quantile(cluster_scores, p / 100, method="inverted_cdf")
                for p in range(0, 101, 5)
            }
            expected += [
                (k, cluster, p, float(value), len(cluster_scores))
                for p, value in percentiles.items()
            ]
    assert_same_rows(outline, expected, tolerance=0.01)


def test_trim_sensitivity_counts_all_customers_and_matches_baseline_at_default_multiplier(
    shop,
):
    result = shop.result("segment_trim_sensitivity")
    baseline = shop.sql("segment_revenue_share")
    columns = ["segment", "customer_count", "revenue"]
    assert_same_rows(
        result.filter(pc.field("multiplier") == 1.5).select(columns),
        baseline.select(columns),
    )
    for multiplier in (1, 1.5, 2, 3):
        values = to_matrix(shop.sql("customer_rfm"), RFM_FEATURES)
        inliers = values[~np.isnan(values[:, 0])]
        for feature in range(len(RFM_FEATURES) if len(inliers) else 0):
            q1, q3 = np.quantile(inliers[:, feature], [0.25, 0.75])
            iqr_margin = multiplier * (q3 - q1)
            inliers = inliers[
                (inliers[:, feature] >= q1 - iqr_margin)
                & (inliers[:, feature] <= q3 + iqr_margin)
            ]
        segment_sizes = dict(
            to_sorted_rows(
                result.filter(pc.field("multiplier") == multiplier).select(columns[:2])
            )
        )
        assert (sum(segment_sizes.values()), segment_sizes.get("outlier", 0)) == (
            len(values),
            len(values) - len(inliers),
        )


def test_column_profile_covers_readable_workbooks_and_loaded_dates(shop):
    profile = shop.result("workbook_column_profile")
    load_log = to_sorted_rows(shop.result("stream_workbook_ingest"))
    assert set(profile["workbook_id"].to_pylist()) == {
        row[0] for row in load_log if row[2] != "unreadable"
    }
    dates = profile.filter(pc.field("header") == "InvoiceDate").select(
        ["workbook_id", "first_date", "last_date"]
    )
    date_ranges = {
        workbook_id: date_range for workbook_id, *date_range in to_sorted_rows(dates)
    }
    loaded_dates = to_sorted_rows(
        shop.result("workbook_ingest")
        .select(["workbook_id", "invoice_date"])
        .drop_null()
    )
    assert all(
        date_ranges[workbook_id][0] <= invoice_date <= date_ranges[workbook_id][1]
        for workbook_id, invoice_date in loaded_dates
    )


def test_each_country_is_segmented_independently(shop):
    clean_lines = shop.sql("clean_transactions")
    result = shop.result("segment_customers_per_country")
    expected = []
    for country in clean_lines["country"].drop_null().unique().to_pylist():
        country_inputs = {
            "invoice_lines": clean_lines.filter(pc.field("country") == country)
        }
        customers = run_sql("customer_rfm", shop.data_dir, country_inputs).select(
            RFM_COLUMNS
        )
        members = (
            to_sorted_rows(run_sql("segment_customers", shop.data_dir, country_inputs))
            if len(customers) >= 20
            else []
        )
        labels = {member[0]: member[-1] for member in members if len(members) >= 20}
        expected += [
            (country, *customer, labels.get(customer[0]))
            for customer in to_sorted_rows(customers)
        ]
    assert_same_rows(result, expected)


def test_ingest_quarantine_and_load_log_reconcile_for_every_upload(shop):
    lines = shop.result("workbook_ingest").to_pandas()
    rejected = shop.result("workbook_quarantine").to_pandas()
    assert_same_rows(
        shop.stored("workbook_ingest", "quarantine"), shop.result("workbook_quarantine")
    )
    assert lines.merge(rejected, on=["workbook_id", "sheet_row"]).empty
    expected = []
    for workbook_id, file_name, _ in read_upload_metadata(shop):
        reasons = list(rejected.reason[rejected.workbook_id == workbook_id])
        status = next((reason for reason in reasons if reason != "bad_cell"), "loaded")
        valid_line_count = (lines.workbook_id == workbook_id).sum()
        expected.append(
            (
                workbook_id,
                file_name,
                status,
                valid_line_count,
                reasons.count("bad_cell"),
            )
        )
    assert_same_rows(shop.result("stream_workbook_ingest"), expected)


def test_upsert_keeps_latest_accepted_upload_per_file_name(shop):
    loaded_ids = {
        row[0]
        for row in to_sorted_rows(shop.result("stream_workbook_ingest"))
        if row[2] == "loaded"
    }
    sorted_uploads = sorted(
        read_upload_metadata(shop), key=lambda upload: (upload[2], upload[0])
    )
    latest_id_by_name = {
        name: workbook_id
        for workbook_id, name, _ in sorted_uploads
        if workbook_id in loaded_ids
    }
    name_by_id = {workbook_id: name for name, workbook_id in latest_id_by_name.items()}
    expected = [
        (name_by_id[row[0]], *row)
        for row in to_sorted_rows(shop.result("workbook_ingest"))
        if row[0] in name_by_id
    ]
    assert_same_rows(shop.result("workbook_upsert"), expected)


def test_workbook_reports_match_sql_on_current_lines(shop):
    def run_report(name: str) -> list[tuple]:
        return to_sorted_rows(
            run_sql(name, shop.data_dir, get_current_workbook_lines(shop))
        )

    expected = [
        ("country", rank, country, value)
        for country, value, rank in run_report("revenue_by_country")
    ]
    expected += [
        ("month", month_no, name, value)
        for month_no, name, value, _ in run_report("revenue_by_month")
    ]
    expected += [
        ("weekday", weekday_no + 1, name, value)
        for weekday_no, name, value, _ in run_report("revenue_by_weekday")
    ]
    ranked_customers = run_report("revenue_by_customer")
    expected += [
        ("top_customer", rank, str(customer), value)
        for customer, value, rank in ranked_customers
        if rank <= 10
    ]
    job_name = "workbooks_to_revenue_reports"
    assert_same_rows(shop.result(job_name), expected)
    assert_same_rows(shop.stored(job_name, "customer_rfm"), run_report("customer_rfm"))
    lineage_columns = ["file_name", "workbook_id", "sheet_row"]
    assert_same_rows(
        shop.stored(job_name, "clean_lines").drop_columns(lineage_columns),
        run_report("enrich_lines"),
    )


def test_workbook_segments_match_sql_on_current_lines(shop):
    inputs = get_current_workbook_lines(shop)
    labels = run_sql("segment_customers", shop.data_dir, inputs).select(
        ["customer_id", "cluster_id"]
    )
    expected = (
        run_sql("customer_rfm", shop.data_dir, inputs)
        .select(RFM_COLUMNS)
        .join(labels, "customer_id")
    )
    assert_same_rows(shop.result("workbooks_to_segments"), expected)


def read_upload_metadata(shop: JobResults) -> list[tuple]:
    return to_sorted_rows(
        pq.read_table(Path(shop.data_dir, "invoice_workbooks.parquet")).drop_columns(
            "file_bytes"
        )
    )


def get_current_workbook_lines(shop: JobResults) -> dict[str, pa.Table]:
    return {"invoice_lines": shop.result("workbook_upsert").select(LINE_COLUMNS)}
