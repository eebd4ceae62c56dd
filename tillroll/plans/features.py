"""Jobs that transform and scale customer RFM features after outlier trimming."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.transforms import BOX_COX, YEO_JOHNSON
from tillroll.operators import normality
from tillroll.operators.scaling import standardise
from tillroll.operators.segmentation import BOX_COX_CBRT, Features
from tillroll.plans.inputs import load_customers, load_trimmed_customers
from tillroll.schemas import RFM_FEATURES, SCALED_FEATURES


def elementary_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log, square root and cube root transforms to each customer's features."""
    return normality.apply_elementary_transforms(
        load_trimmed_customers(spark, data_dir), "customer_id", RFM_FEATURES
    )


def power_transform_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Box-Cox and Yeo-Johnson power parameters of each feature by maximum likelihood."""
    return normality.summarise_power_fits(
        load_trimmed_customers(spark, data_dir), RFM_FEATURES
    )


def normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal distribution to each feature under each of four transforms."""
    return normality.summarise_normal_fits(
        load_trimmed_customers(spark, data_dir), RFM_FEATURES
    )


def compare_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed density with the fitted normal density for each feature and transform."""
    return normality.compare_densities(
        load_trimmed_customers(spark, data_dir), RFM_FEATURES
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features without applying any other transform."""
    scaled = standardise(
        load_trimmed_customers(spark, data_dir), RFM_FEATURES, into=SCALED_FEATURES
    )
    return scaled.select("customer_id", *SCALED_FEATURES)


def box_cox_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Box-Cox transforms to the features and standardise them. Non-positive values become null."""
    scaled = standardise(
        load_trimmed_customers(spark, data_dir), RFM_FEATURES, BOX_COX, SCALED_FEATURES
    )
    return scaled.select("customer_id", *SCALED_FEATURES)


def preprocess_box_cox_cbrt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clustering features using Box-Cox for frequency and cube roots for the rest. Frequency must be positive."""
    points = Features.fit(load_customers(spark, data_dir), BOX_COX_CBRT).points
    return points.select("customer_id", "z_frequency", "z_recency", "z_monetary")


def preprocess_yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clustering features by applying Yeo-Johnson transforms to all three RFM features."""
    points = Features.fit(load_customers(spark, data_dir), YEO_JOHNSON).points
    return points.select("customer_id", *SCALED_FEATURES)
