"""Two end-to-end pipelines that segment customers from raw invoice lines and write all reports.

A narrow projection of the lines is joined with their cancellations and aggregated to roughly one row per invoice.
All reports are derived from that aggregate, and independent reports run concurrently. Labelling the lines takes one
more shuffle, the only one of full-width rows, which is used both to remove cancellations and to attach the labels.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.transforms import YEO_JOHNSON
from tillroll.operators import (
    distributions,
    normality,
    quality,
    revenue,
    segment_reports,
)
from tillroll.operators.cleaning import KEPT, Cleaner
from tillroll.operators.model_selection import SEARCH_CONFIGS, Sweep
from tillroll.operators.outliers import IQR_MULTIPLIER, Trimming
from tillroll.operators.rfm import get_top_customers, build_rfm_table
from tillroll.operators.sales import aggregate_hourly_sales
from tillroll.operators.segmentation import BOX_COX_CBRT, Features, Segmentation
from tillroll.schemas import (
    RFM_COLUMNS,
    RFM_FEATURES,
    RFM_TABLE_COLUMNS,
    SCALED_FEATURES,
)
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_lines
from tillroll.storage.folders import TableFolder, Tables, resolve_output_folder
from tillroll.storage.scratch import materialize, scratch_scope


@scratch_scope()
def full_analysis_box_cox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 2,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Run reporting, distribution analysis, model selection and segmentation with Box-Cox and cube-root features."""
    analysis = _Study.of(
        read_lines(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        multiplier,
    )
    trimmed = analysis.trimming.apply(analysis.customers)
    describe_before_and_after = partial(
        analysis.trimming.before_and_after, analysis.customers
    )
    reports = {
        "box_stats": lambda: describe_before_and_after(distributions.box_stats),
        "histogram_auto": lambda: describe_before_and_after(
            distributions.histogram
        ).withColumnRenamed("value_count", "customer_count"),
        "compare_transforms": lambda: normality.compare_densities(
            trimmed, RFM_FEATURES
        ),
        "top_customers_trimmed": get_top_customers(trimmed),
    }

    def build_reports(segments: Segmentation) -> Tables:
        return {
            "cluster_profile": lambda: segment_reports.profile_clusters(
                segments.members()
            )
        }

    return analysis.run(BOX_COX_CBRT, k, reports, build_reports)


@scratch_scope()
def full_analysis_yeo_johnson(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 2,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Run reporting, model selection and segmentation with Yeo-Johnson features, then label and report on the lines."""
    analysis = _Study.of(
        read_lines(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        multiplier,
    )
    reports = {"top_customers": get_top_customers(analysis.customers)}

    def build_reports(segments: Segmentation) -> Tables:
        labels = materialize(
            segments.all_customers().select("customer_id", "cluster_id")
        )
        labelled_sales = segment_reports.with_cluster_labels(analysis.sales, labels)
        return {
            "labelled_lines": lambda: analysis.cleaner.clean(labels),
            "cluster_means": segment_reports.means(segments.members()),
            "top_customers_per_cluster": segment_reports.get_top_members(
                segments.members()
            ),
            "cluster_lines_by_country": segment_reports.lines_by_country(
                labelled_sales
            ),
            "cluster_lines_by_month": segment_reports.lines_by_month(labelled_sales),
            "cluster_lines_by_weekday": segment_reports.lines_by_weekday(
                labelled_sales
            ),
            "cluster_lines_by_hour": segment_reports.lines_by_hour(labelled_sales),
        }

    return analysis.run(YEO_JOHNSON, k, reports, build_reports)


@dataclass(frozen=True)
class _Study:
    """Intermediate results and pipeline steps shared by both analyses."""

    output: TableFolder
    cleaner: Cleaner
    fated_sales: DataFrame
    sales: DataFrame
    customers: DataFrame
    trimming: Trimming

    @classmethod
    def of(cls, lines: DataFrame, output: TableFolder, multiplier: float) -> "_Study":
        cleaner = Cleaner.of(lines)
        tagged_sales = materialize(aggregate_hourly_sales(cleaner.with_fate(), "fate"))
        sales = tagged_sales.filter(F.col("fate") == KEPT)
        customers = build_rfm_table(sales)
        return cls(
            output,
            cleaner,
            tagged_sales,
            sales,
            customers,
            Trimming.fit(customers, RFM_FEATURES, multiplier),
        )

    def run(
        self,
        preset: str,
        k: int,
        reports: Tables,
        build_reports: Callable[[Segmentation], Tables],
    ) -> DataFrame:
        """Write the common reports, `reports` and the segment reports, and return the labelled customers."""
        common_reports = {
            "null_counts": quality.null_counts(self.cleaner.lines),
            "removal_audit": quality.removal_audit(
                self.fated_sales, self.customers, self.trimming
            ),
            "customer_rfm": self.customers.select(*RFM_TABLE_COLUMNS),
            "revenue_by_country": revenue.by_country(self.sales),
            "revenue_by_month": revenue.by_month(self.sales),
            "revenue_by_weekday": revenue.by_weekday(self.sales),
        }
        segment_tables, _ = run_concurrently(
            self.output.spark,
            lambda: self._segment(preset, k, build_reports),
            lambda: self.output.write_all({**reports, **common_reports}),
        )
        return segment_tables["labelled_customers"]

    def _segment(
        self, preset: str, k: int, build_reports: Callable[[Segmentation], Tables]
    ) -> dict[str, DataFrame]:
        """Write the segment tables, reusing one k sweep for the elbow curve, silhouette curve and final model."""
        config = SEARCH_CONFIGS[preset]
        features = Features.fit(self.customers, preset, self.trimming)
        sweep = Sweep.fit(features, {1, k, *config.elbow_ks, *config.silhouette_ks})
        segments = sweep.segmentation(k)
        labelled = segments.members().select(
            *RFM_COLUMNS, *SCALED_FEATURES, "cluster_id"
        )
        tables = {
            "silhouette_curve": lambda: config.silhouette_curve(sweep),
            **build_reports(segments),
            "elbow_curve": sweep.only(config.elbow_ks).curve,
            "labelled_customers": labelled,
        }
        return self.output.write_all(tables)
