"""Jobs that fit, describe and apply the reproducible customer segmentation."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.transforms import YEO_JOHNSON, FixedTransform, asinh
from tillroll.ml import FeatureScaler, OutlierTrimmer, fit_ranked_kmeans
from tillroll.operators import segment_reports
from tillroll.operators.country_segments import segment_each_country
from tillroll.operators.kmeans import DEFAULT_SEED, MAX_ITERATIONS, TOLERANCE
from tillroll.operators.outliers import IQR_MULTIPLIER, Trimming
from tillroll.operators.rfm import build_rfm_table
from tillroll.operators.segmentation import (
    BOX_COX_CBRT,
    Features,
    Segmentation,
    SegmentModel,
    fit_segmentation,
)
from tillroll.plans.inputs import (
    FEED_PERIOD,
    HISTORY_PERIOD,
    load_clean_lines,
    load_customers,
    load_segments,
    load_timeline,
)
from tillroll.schemas import RFM_COLUMNS, RFM_FEATURES, SCALED_FEATURES
from tillroll.session import run_concurrently
from tillroll.storage.folders import resolve_output_folder
from tillroll.storage.scratch import materialize, scratch_scope


@scratch_scope()
def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: str = YEO_JOHNSON,
    k: int = 2,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Segment customers deterministically and write the labels and the model. Segment 0 has the lowest spend."""
    segments = fit_segmentation(load_customers(spark, data_dir), preset, k, multiplier)
    tables = {
        "labelled_customers": segments.members().select(*RFM_COLUMNS, "cluster_id"),
        "segment_model": segments.model.to_table(spark),
    }
    return resolve_output_folder(spark, output_dir).write_all(tables)[
        "labelled_customers"
    ]


def segment_customers_mllib(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 2,
    seed: int = DEFAULT_SEED,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Segment customers with MLlib k-means on Yeo-Johnson features, and save all stages as one `PipelineModel`.

    Segment 0 has the lowest spend. Any Python application that has this package installed can load the model.
    """
    input_cols = list(RFM_FEATURES)
    z_cols = list(SCALED_FEATURES)
    customers = load_customers(spark, data_dir)
    stages = [
        OutlierTrimmer(inputCols=input_cols, multiplier=multiplier),
        FeatureScaler(
            inputCols=input_cols,
            outputCols=z_cols,
            transforms=[YEO_JOHNSON] * len(input_cols),
        ),
    ]
    preprocessor = Pipeline(stages=stages).fit(customers)
    kmeans = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE**0.5)
    model = PipelineModel(
        [
            *preprocessor.stages,
            *fit_ranked_kmeans(kmeans, preprocessor.transform(customers), z_cols),
        ]
    )
    model.write().overwrite().save(
        resolve_output_folder(spark, output_dir).path("ml_model")
    )
    return model.transform(customers).select(*RFM_COLUMNS, "cluster_id")


def segment_with_own_transforms(
    spark: SparkSession, data_dir: str, k: int = 2, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Segment on ln(1 + frequency), asinh(monetary value) and untransformed recency, with centroids in original units.

    This also serves as an example of segmenting with custom transforms.
    """
    transforms = {
        "frequency": FixedTransform(F.log1p, F.expm1),
        "monetary_value": FixedTransform(asinh, F.sinh),
    }
    segments = fit_segmentation(
        load_customers(spark, data_dir), transforms, k, multiplier
    )
    centroid_cols = [
        F.col(name).alias(f"typical_{prefix}")
        for name, prefix in segment_reports.REPORT_PREFIXES.items()
    ]
    centroids = segments.typical_customers().select("cluster_id", *centroid_cols)
    members = segments.members().join(F.broadcast(centroids), "cluster_id")
    return members.select("customer_id", *SCALED_FEATURES, *centroids.columns)


def segment_model_summary(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return the centroids, sizes and inertia of the segments."""
    return load_segments(spark, data_dir, model).summary()


def segment_typical_customers(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each segment's centroid in original units (days, line count and currency).

    The centroid is less sensitive to a few large accounts than the mean of the raw values.
    """
    return load_segments(spark, data_dir, model).typical_customers()


def centroid_distances(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute the distance from each segmented customer to every centroid."""
    return load_segments(spark, data_dir, model).centre_distances()


def segment_customers_per_country(
    spark: SparkSession,
    data_dir: str,
    preset: str = YEO_JOHNSON,
    k: int = 2,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Segment customers with a separate model for each country."""
    return segment_each_country(
        load_clean_lines(spark, data_dir), preset, k, multiplier
    )


def preset_agreement(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Cross-tabulate the segment labels from the two feature presets to measure their agreement."""
    customers = load_customers(spark, data_dir)
    trimming = Trimming.fit(customers, RFM_FEATURES, multiplier)
    presets = {"yeo_johnson_cluster": YEO_JOHNSON, "box_cox_cluster": BOX_COX_CBRT}

    def fit_model(preset: str) -> SegmentModel:
        return Segmentation.fit(Features.fit(customers, preset, trimming)).model

    models = run_concurrently(
        spark, *[partial(fit_model, preset) for preset in presets.values()]
    )
    labelled = customers
    for label_col, model in zip(presets, models):
        labelled = model.score(labelled).withColumnRenamed("cluster_id", label_col)
    return segment_reports.cross_tabulate(labelled, list(presets))


@scratch_scope()
def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score customers with a saved model, without refitting, using RFM values that include the feed.

    `model` defaults to `segment_model` in the output folder, which is first fitted on the history if it is missing.
    """
    output = resolve_output_folder(spark, output_dir)
    timeline = load_timeline(spark, data_dir)

    def fit_on_history() -> DataFrame:
        return fit_segmentation(
            build_rfm_table(timeline.sales(until=HISTORY_PERIOD))
        ).model.to_table(spark)

    def load_model() -> SegmentModel:
        if model is None:
            output.write_once("segment_model", fit_on_history)
        return SegmentModel.load(spark, model or output.path("segment_model"))

    saved_model, customers = run_concurrently(
        spark, load_model, lambda: build_rfm_table(timeline.sales())
    )
    return output.write(
        "scored_customers", saved_model.score(customers.select(*RFM_COLUMNS))
    )


def segment_migration(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Count the customers that move between segments when the model is refitted with the feed included."""
    snapshots = materialize(
        load_timeline(spark, data_dir).snapshots([HISTORY_PERIOD, FEED_PERIOD])
    )
    return segment_reports.count_segment_migrations(
        fit_segmentation(snapshots, multiplier=multiplier).all_customers()
    )
