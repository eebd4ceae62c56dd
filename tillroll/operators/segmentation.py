"""Customer segmentation: trim outliers, transform and scale the RFM features, and cluster them."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.literals import create_small_df
from tillroll.functions.transforms import BOX_COX, YEO_JOHNSON, FixedTransform
from tillroll.operators.cohorts import COHORT, get_cohort_column
from tillroll.operators.kmeans import assess, fit_from_centres, assign_nearest_cluster
from tillroll.operators.outliers import FENCE_FIELDS, IQR_MULTIPLIER, Fences, Trimming
from tillroll.operators.scaling import (
    SCALER_TYPE,
    Scaler,
    Scaling,
    Transform,
    is_within_domain,
)
from tillroll.operators.seeding import Centres, quantile_slices, init_from_slice_means
from tillroll.schemas import RFM_COLUMNS, RFM_FEATURES, SCALED_FEATURES
from tillroll.session import run_concurrently
from tillroll.storage.scratch import materialize

BOX_COX_CBRT = "box_cox_cbrt"

# Preprocessing presets: the transform applied to each feature before standardisation.
PRESETS = {
    YEO_JOHNSON: {
        "recency": YEO_JOHNSON,
        "frequency": YEO_JOHNSON,
        "monetary_value": YEO_JOHNSON,
    },
    BOX_COX_CBRT: {"recency": "cbrt", "frequency": BOX_COX, "monetary_value": "cbrt"},
}
# A preset name or a custom feature-to-transform mapping. Unmapped features use the identity transform.
Preset = str | Mapping[str, Transform]

CENTRE_COLUMNS = ("centre_recency", "centre_frequency", "centre_monetary")
CENTRE_FIELDS = ", ".join(f"{name} double" for name in CENTRE_COLUMNS)

MODEL_SCHEMA = (
    "cohort int, feature string, transform string, "
    f"fences struct<{FENCE_FIELDS}>, scaler {SCALER_TYPE}, centres array<double>"
)


@dataclass(frozen=True)
class SegmentModel:
    """The fitted outlier fences, transforms, scalers and centres needed to label customers without refitting."""

    trimming: Trimming
    scaling: Scaling
    centres: Centres

    def score(self, customers: DataFrame) -> DataFrame:
        """Add `cluster_id` and the `distance` to its centre. Both are null outside the model's outlier fences."""
        assigned_df = assign_nearest_cluster(
            self.scaling.apply(customers, SCALED_FEATURES),
            SCALED_FEATURES,
            self.centres,
        )
        is_inlier = self.trimming.keeps(customers)
        prediction_cols = [
            F.when(is_inlier, F.col(name)).alias(name)
            for name in ("cluster_id", "distance")
        ]
        return assigned_df.select(
            *customers.drop("cluster_id", "distance").columns, *prediction_cols
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per cohort and feature.

        Custom transforms are code, so they are stored as null and must be supplied again on load.
        """
        transform_names = {
            feature: spec
            for feature, spec in self.scaling.transforms.items()
            if isinstance(spec, str)
        }
        rows = [
            {
                "cohort": cohort,
                "feature": feature,
                "transform": transform_names.get(feature),
                "fences": self.trimming.fences[feature].get(cohort),
                "scaler": self.scaling.scalers[feature].get(cohort),
                "centres": self.centres[cohort][:, axis] if self.centres else None,
            }
            for cohort in self.centres or [0]
            for axis, feature in enumerate(RFM_FEATURES)
        ]
        return create_small_df(spark, rows, MODEL_SCHEMA)

    @classmethod
    def from_table(
        cls, model_df: DataFrame, **custom_transforms: FixedTransform
    ) -> "SegmentModel":
        """Deserialise the output of `to_table`, with any `custom_transforms` keyed by feature."""
        transforms, coordinates = {}, defaultdict(list)
        fences, scalers = ({feature: {} for feature in RFM_FEATURES} for _ in range(2))
        for row in sorted(
            model_df.collect(), key=lambda row: RFM_FEATURES.index(row.feature)
        ):
            if not (row.transform or row.feature in custom_transforms):
                raise ValueError(
                    f"the model was fitted with an own transform of {row.feature}, which must be given"
                )
            transforms[row.feature] = row.transform or custom_transforms[row.feature]
            if row.centres:
                fences[row.feature][row.cohort] = Fences(*row.fences)
                scalers[row.feature][row.cohort] = Scaler.from_fields(
                    row.scaler.asDict(recursive=True)
                )
                coordinates[row.cohort].append(row.centres)
        centres = {
            cohort: np.column_stack(axes) for cohort, axes in coordinates.items()
        }
        return cls(Trimming(fences), Scaling(transforms, scalers), centres)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, **custom_transforms: FixedTransform
    ) -> "SegmentModel":
        """Load a model from its Parquet table."""
        return cls.from_table(spark.read.parquet(path), **custom_transforms)


@dataclass(frozen=True)
class Features:
    """An RFM table preprocessed for clustering. `points` holds the eligible customers with their z-score columns."""

    customers: DataFrame
    trimming: Trimming
    scaling: Scaling
    points: DataFrame

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        preset: Preset = YEO_JOHNSON,
        trimming: Trimming | None = None,
        multiplier: float = IQR_MULTIPLIER,
    ) -> "Features":
        """Trim outliers and scale the customers that the preset can transform. Reuse a fitted `trimming` if given."""
        transforms = _resolve_transforms(preset)
        trimming = trimming or Trimming.fit(customers, RFM_FEATURES, multiplier)
        eligible_df = _filter_eligible_customers(customers, trimming, transforms)
        scaling = Scaling.fit(eligible_df, transforms)
        return cls(
            customers, trimming, scaling, scaling.apply(eligible_df, SCALED_FEATURES)
        )

    def stored(self) -> "Features":
        """Return a copy with `points` materialised, so that iterative fits do not recompute them."""
        return replace(self, points=materialize(self.points))


@dataclass(frozen=True)
class Segmentation:
    """Preprocessed features and their fitted cluster centres."""

    features: Features
    centres: Centres

    @classmethod
    def fit(cls, features: Features, k: int = 2) -> "Segmentation":
        """Fit deterministic segments, numbered by ascending monetary value.

        K-means is initialised from the means of k quantile buckets of monetary value, so it needs no seed.
        """
        if k < 1:
            raise ValueError(f"k must be 1 or more, not {k}")
        bucket_by_spend = partial(quantile_slices, features.points, "monetary_value", k)
        features, bucket_col = run_concurrently(
            features.points.sparkSession, features.stored, bucket_by_spend
        )
        initial_centres = init_from_slice_means(
            features.points, SCALED_FEATURES, bucket_col, k
        )
        return cls(
            features,
            fit_from_centres(features.points, SCALED_FEATURES, initial_centres),
        )

    @classmethod
    def from_model(cls, model: SegmentModel, customers: DataFrame) -> "Segmentation":
        """Segment customers with an existing model, without refitting."""
        eligible_df = _filter_eligible_customers(
            customers, model.trimming, model.scaling.transforms
        )
        points = model.scaling.apply(eligible_df, SCALED_FEATURES)
        return cls(
            Features(customers, model.trimming, model.scaling, points), model.centres
        )

    @property
    def model(self) -> SegmentModel:
        return SegmentModel(self.features.trimming, self.features.scaling, self.centres)

    def members(self) -> DataFrame:
        """Return the clustered customers with their features, `cluster_id` and distances."""
        return assign_nearest_cluster(
            self.features.points, SCALED_FEATURES, self.centres
        )

    def all_customers(self) -> DataFrame:
        """Return every customer in the RFM table; `cluster_id` is null for those excluded from clustering."""
        return self.model.score(self.features.customers)

    def centre_distances(self) -> DataFrame:
        """Return one row per member and centre, with the unsquared Euclidean distance between them."""
        exploded_distances = F.posexplode("distances").alias("cluster_id", "distance")
        pairs_df = self.members().select(
            "customer_id", F.col("cluster_id").alias("nearest"), exploded_distances
        )
        return pairs_df.withColumn(
            "is_assigned", F.col("cluster_id") == F.col("nearest")
        ).drop("nearest")

    def summary(self) -> DataFrame:
        """Return each cluster's centre, size and inertia (sum of squared distances to the centre)."""
        rows = [
            {
                "cluster_id": cluster,
                **dict(zip(CENTRE_COLUMNS, centre)),
                "customer_count": stats.sizes[cluster],
                "inertia": stats.inertias[cluster],
                "total_inertia": stats.inertias.sum(),
            }
            for stats in assess(
                self.features.points, SCALED_FEATURES, self.centres
            ).values()
            for cluster, centre in enumerate(stats.centres)
        ]
        schema = f"cluster_id int, {CENTRE_FIELDS}, customer_count bigint, inertia double, total_inertia double"
        return create_small_df(self.features.points.sparkSession, rows, schema)

    def typical_customers(self) -> DataFrame:
        """Return each cluster's size and its centre in the original units (days, lines and currency)."""
        centres_df = self.features.scaling.invert(self.summary(), CENTRE_COLUMNS)
        return centres_df.select("cluster_id", "customer_count", *RFM_FEATURES)


def fit_segmentation(
    customers: DataFrame,
    preset: Preset = YEO_JOHNSON,
    k: int = 2,
    multiplier: float = IQR_MULTIPLIER,
) -> Segmentation:
    """Cluster the customers of an RFM table into k reproducible segments, after trimming with `multiplier`."""
    return Segmentation.fit(Features.fit(customers, preset, multiplier=multiplier), k)


def _resolve_transforms(preset: Preset) -> dict[str, Transform]:
    transforms = PRESETS.get(preset) if isinstance(preset, str) else preset
    if transforms is None or not set(transforms) <= set(RFM_FEATURES):
        raise ValueError(
            f"preset must be one of {list(PRESETS)}, or map some of {RFM_FEATURES}, not {preset!r}"
        )
    return {feature: transforms.get(feature, "identity") for feature in RFM_FEATURES}


def _filter_eligible_customers(
    customers: DataFrame, trimming: Trimming, transforms: Mapping[str, Transform]
) -> DataFrame:
    eligible_df = trimming.apply(customers).filter(is_within_domain(transforms))
    return eligible_df.select(get_cohort_column(customers).alias(COHORT), *RFM_COLUMNS)
