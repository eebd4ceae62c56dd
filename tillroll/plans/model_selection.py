"""Jobs that evaluate a segmentation and help select the number of segments.

`model` is the path to a saved `segment_model`. If omitted, a job evaluates the default two-segment model.
`multiplier` is the IQR multiplier: the number of interquartile ranges between a quartile and its outlier bound.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.transforms import YEO_JOHNSON
from tillroll.operators import silhouette
from tillroll.operators.kmeans import DEFAULT_SEED
from tillroll.operators.model_selection import (
    SEARCH_CONFIGS,
    Sweep,
    select_best_k,
    point_in,
    score_in_every_space,
)
from tillroll.operators.outliers import IQR_MULTIPLIER
from tillroll.operators.segmentation import BOX_COX_CBRT, Features
from tillroll.plans.inputs import load_customers, load_segments
from tillroll.schemas import RFM_COLUMNS
from tillroll.storage.folders import resolve_output_folder


def elbow_curve_box_cox(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute centroids and inertia for 2 to 14 clusters on the Box-Cox and cube-root features."""
    return _elbow_curve(spark, data_dir, BOX_COX_CBRT, multiplier)


def elbow_curve_yeo_johnson(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute centroids and inertia for 1 to 10 clusters on the Yeo-Johnson features."""
    return _elbow_curve(spark, data_dir, YEO_JOHNSON, multiplier)


def silhouette_curve_box_cox(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute silhouette scores in centroid-distance space for 2 to 5 clusters on Box-Cox and cube-root features."""
    return _silhouette_curve(spark, data_dir, BOX_COX_CBRT, multiplier)


def silhouette_curve_yeo_johnson(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute silhouette scores in raw RFM space for 1 to 10 clusters on Yeo-Johnson features."""
    return _silhouette_curve(spark, data_dir, YEO_JOHNSON, multiplier)


def silhouette_outline_box_cox(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Estimate silhouette plot percentiles for 2 to 5 clusters on the Box-Cox and cube-root features.

    Scores are computed against a fixed-size summary of each cluster and are accurate to about 0.01. Percentiles
    have a rank error of up to 0.1%. Counts are exact.
    """
    config = SEARCH_CONFIGS[BOX_COX_CBRT]
    return _run_k_sweep(
        spark, data_dir, BOX_COX_CBRT, config.silhouette_ks, multiplier
    ).silhouette_outline(config.space)


def segment_customers_best_k(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_k: int = 10,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Segment customers using the k with the best silhouette score, and save that model."""
    sweep = _run_k_sweep(spark, data_dir, YEO_JOHNSON, range(1, max_k + 1), multiplier)
    scores = sweep.silhouettes("scaled")
    k = select_best_k(scores)
    segments = sweep.segmentation(k)
    tables = {
        "model_selection": sweep.curve(scores),
        "segment_model": segments.model.to_table(spark),
    }
    resolve_output_folder(spark, output_dir).write_all(tables)
    score = F.lit(scores[k].mean if scores else None).cast("double")
    return segments.members().select(
        *RFM_COLUMNS, F.lit(k).alias("k"), "cluster_id", score.alias("silhouette")
    )


def silhouette_score_by_space(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute the mean silhouette score in scaled, raw and centroid-distance space."""
    return score_in_every_space(load_segments(spark, data_dir, model))


def silhouette_profile(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute each segmented customer's exact silhouette score and rank within the cluster. Takes quadratic time."""
    exact_scores = silhouette.exact_silhouettes(
        _members(spark, data_dir, model), "customer_id"
    )
    return silhouette.build_silhouette_profile(exact_scores, "customer_id")


def approx_silhouette_per_customer(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Approximate each customer's silhouette score in linear time, to identify poorly clustered customers."""
    approx_scores = silhouette.approx_silhouettes(_members(spark, data_dir, model))
    return approx_scores.select("customer_id", "cluster_id", "silhouette")


def silhouette_sampled(
    spark: SparkSession,
    data_dir: str,
    size: int = 1000,
    seed: int = DEFAULT_SEED,
    model: str | None = None,
) -> DataFrame:
    """Compute exact silhouette scores for a reproducible sample of customers against the full customer base."""
    return silhouette.sampled_silhouettes(
        _members(spark, data_dir, model), "customer_id", size, seed
    )


def _elbow_curve(
    spark: SparkSession, data_dir: str, preset: str, multiplier: float
) -> DataFrame:
    return _run_k_sweep(
        spark, data_dir, preset, SEARCH_CONFIGS[preset].elbow_ks, multiplier
    ).curve()


def _silhouette_curve(
    spark: SparkSession, data_dir: str, preset: str, multiplier: float
) -> DataFrame:
    config = SEARCH_CONFIGS[preset]
    return config.silhouette_curve(
        _run_k_sweep(spark, data_dir, preset, config.silhouette_ks, multiplier)
    )


def _run_k_sweep(
    spark: SparkSession, data_dir: str, preset: str, ks: range, multiplier: float
) -> Sweep:
    return Sweep.fit(
        Features.fit(load_customers(spark, data_dir), preset, multiplier=multiplier), ks
    )


def _members(spark: SparkSession, data_dir: str, model: str | None) -> DataFrame:
    members = load_segments(spark, data_dir, model).members()
    return members.select("customer_id", "cluster_id", point_in("scaled"))
