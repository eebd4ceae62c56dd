"""Select the number of segments using inertia and silhouette scores."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import create_small_df
from tillroll.functions.transforms import YEO_JOHNSON
from tillroll.operators.cohorts import COHORT
from tillroll.operators.kmeans import (
    DEFAULT_SEED,
    Clustering,
    replicate_per_k,
    fit_each_k,
    assign_nearest_cluster,
)
from tillroll.operators.segmentation import (
    BOX_COX_CBRT,
    CENTRE_COLUMNS,
    CENTRE_FIELDS,
    Features,
    Segmentation,
)
from tillroll.operators.silhouette import (
    SilhouetteScore,
    approx_silhouettes,
    mean_silhouettes,
)
from tillroll.operators.sketches import approx_quantiles
from tillroll.schemas import RFM_FEATURES, SCALED_FEATURES
from tillroll.sizing import repartition_if_small

# Feature spaces for scoring a clustering, each mapped to the SQL expression for a point's coordinates.
FEATURE_SPACES = {
    "scaled": f"array({', '.join(SCALED_FEATURES)})",
    "raw": f"cast(array({', '.join(RFM_FEATURES)}) AS array<double>)",
    "centroid_distance": "distances",
}


def point_in(space: str) -> Column:
    """Build the `point` column that the silhouette operators expect, in the given feature space."""
    if space not in FEATURE_SPACES:
        raise ValueError(f"space must be one of {list(FEATURE_SPACES)}, not {space!r}")
    return F.expr(FEATURE_SPACES[space]).alias("point")


def score_in_every_space(segmentation: Segmentation) -> DataFrame:
    """Compute a segmentation's mean silhouette in each of the `FEATURE_SPACES`, using two shared passes."""
    exploded_points = F.posexplode(F.array(*map(point_in, FEATURE_SPACES))).alias(
        COHORT, "point"
    )
    scores = mean_silhouettes(
        segmentation.members().select("cluster_id", exploded_points)
    )
    rows = []
    for index, name in enumerate(FEATURE_SPACES):
        score = scores.get(index, SilhouetteScore(0, None, {}))
        rows.append(
            {
                "space_name": name,
                "customer_count": score.count,
                "silhouette": score.mean,
            }
        )
    spark = segmentation.features.points.sparkSession
    return create_small_df(
        spark, rows, "space_name string, customer_count bigint, silhouette double"
    )


@dataclass(frozen=True)
class Sweep:
    """One k-means fit for each candidate number of segments, on the same features."""

    features: Features
    fits: Mapping[int, Clustering]

    @classmethod
    def fit(
        cls, features: Features, ks: Iterable[int], seed: int = DEFAULT_SEED
    ) -> "Sweep":
        """Fit every k in shared passes, skipping any k greater than the number of distinct points."""
        features = replace(
            features, points=repartition_if_small(features.points, "customer_id")
        ).stored()
        return cls(features, fit_each_k(features.points, SCALED_FEATURES, ks, seed))

    def only(self, ks: Iterable[int]) -> "Sweep":
        return Sweep(self.features, {k: self.fits[k] for k in ks if k in self.fits})

    def segmentation(self, k: int) -> Segmentation:
        """Return the segmentation for k, falling back to the largest fitted k below it if there were too few points."""
        candidate_ks = [fitted_k for fitted_k in self.fits if fitted_k <= k]
        return Segmentation(
            self.features,
            {0: self.fits[max(candidate_ks)].centres} if candidate_ks else {},
        )

    def silhouettes(self, space: str = "scaled") -> dict[int, SilhouetteScore]:
        """Compute the mean silhouette scores of every fit in one of the `FEATURE_SPACES`."""
        return mean_silhouettes(self._members(space))

    def silhouette_outline(self, space: str = "scaled") -> DataFrame:
        """Return silhouette plot data: every fifth percentile of the approximate silhouettes per k and cluster."""
        values = approx_silhouettes(self._members(space)).withColumnsRenamed(
            {COHORT: "k", "silhouette": "value"}
        )
        quantiles = approx_quantiles(
            values, ["k", "cluster_id"], [p / 100 for p in range(0, 101, 5)]
        )
        exploded = quantiles.selectExpr(
            "*",
            "value_count AS customer_count",
            "posexplode(quantiles) AS (step, silhouette)",
        )
        return exploded.selectExpr(
            "k", "cluster_id", "step * 5 AS percentile", "silhouette", "customer_count"
        )

    def curve(self, scores: Mapping[int, SilhouetteScore] | None = None) -> DataFrame:
        """Return one row per k and cluster with its centre, size, the fit's inertia and optional silhouette scores."""
        schema = f"k int, cluster_id int, {CENTRE_FIELDS}, customer_count bigint, inertia double"
        if scores is not None:
            schema += ", cluster_silhouette double, silhouette double"
        rows = []
        for k, fit in self.fits.items():
            for cluster, centre in enumerate(fit.centres):
                row = {
                    "k": k,
                    "cluster_id": cluster,
                    **dict(zip(CENTRE_COLUMNS, centre)),
                }
                row.update(
                    customer_count=fit.sizes[cluster], inertia=fit.inertias.sum()
                )
                if scores is not None:
                    row.update(
                        cluster_silhouette=scores[k].by_cluster[cluster],
                        silhouette=scores[k].mean,
                    )
                rows.append(row)
        return create_small_df(self.features.points.sparkSession, rows, schema)

    def _members(self, space: str) -> DataFrame:
        centres = {k: fit.centres for k, fit in self.fits.items()}
        assignments = assign_nearest_cluster(
            replicate_per_k(self.features.points, centres), SCALED_FEATURES, centres
        )
        return assignments.select(COHORT, "cluster_id", point_in(space))


@dataclass(frozen=True)
class SearchConfig:
    """A preset's candidate k values and its settings for computing and reporting silhouette scores."""

    elbow_ks: range
    silhouette_ks: range
    space: str
    per_cluster: bool

    def silhouette_curve(self, sweep: Sweep) -> DataFrame:
        """Return the centres, sizes and silhouette scores of the sweep's fits for `silhouette_ks`."""
        sweep = sweep.only(self.silhouette_ks)
        curve = sweep.curve(sweep.silhouettes(self.space)).drop("inertia")
        return curve if self.per_cluster else curve.drop("cluster_silhouette")


SEARCH_CONFIGS = {
    BOX_COX_CBRT: SearchConfig(
        range(2, 15), range(2, 6), "centroid_distance", per_cluster=True
    ),
    YEO_JOHNSON: SearchConfig(range(1, 11), range(1, 11), "raw", per_cluster=False),
}


def select_best_k(scores: Mapping[int, SilhouetteScore]) -> int:
    """Return the k with the highest mean silhouette (the lowest k on ties), or 1 if no fit has multiple clusters."""
    scored_ks = sorted(k for k, score in scores.items() if score.mean is not None)
    return max(scored_ks, key=lambda k: scores[k].mean, default=1)
