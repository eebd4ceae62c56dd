"""Test k-means fitting, coresets, initialization, silhouette scores and model persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests import brute_force
from tests.shops import generate_random_lines
from tests.tables import assert_same_rows, create_df, create_lines_df, to_sorted_rows
from tillroll.functions.transforms import FixedTransform
from tillroll.operators import kmeans, silhouette
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.coreset import Cells, build_coreset
from tillroll.operators.country_segments import segment_each_country
from tillroll.operators.scaling import Scaling
from tillroll.operators.segmentation import PRESETS, SegmentModel, fit_segmentation

AXES = ("x", "y", "z")
RNG = np.random.default_rng(11)
TRUE_CENTRES = np.array([[0.0, 0, -5], [6, 0, 0], [0, 6, 5]])
CLUSTERED_POINTS = (
    np.repeat(TRUE_CENTRES, [3000, 300, 12], axis=0) + RNG.normal(size=(3312, 3)) * 0.2
)


def create_points_df(spark, points: np.ndarray):
    return create_df(
        spark, id=np.arange(len(points)) * 1009, **dict(zip(AXES, points.T))
    )


def create_assignments_df(spark, points: np.ndarray, labels):
    ids = np.arange(len(points)) * 1009
    labels = np.array(labels, dtype=np.int32)
    return create_df(spark, id=ids, cluster_id=labels, point=points.tolist())


def silhouettes_by_id(silhouettes_df) -> np.ndarray:
    return silhouettes_df.toArrow().sort_by("id")["silhouette"].to_numpy()


@pytest.fixture(scope="module")
def customers(spark):
    frequency = RNG.poisson(RNG.gamma(2, 6, 400))
    monetary_value = frequency * RNG.lognormal(2, 0.4, 400)
    recency = RNG.integers(1, 400, 400)
    return create_df(
        spark,
        customer_id=np.arange(400) * 7,
        recency=recency,
        frequency=frequency,
        monetary_value=monetary_value,
    )


def test_kmeans_matches_hand_computed_fits(spark):
    fits = kmeans.fit_each_k(create_df(spark, x=[0.0, 1, 4, 6]), ["x"], range(1, 7))
    assert {k: fit.inertias.sum() for k, fit in fits.items()} == approx(
        {1: 22.75, 2: 2.5, 3: 0.5, 4: 0}
    )
    assert fits[2].centres.tolist() == [[0.5], [5.0]]


def test_kmeans_recovers_imbalanced_clusters(spark):
    fit = kmeans.fit_each_k(
        create_points_df(spark, CLUSTERED_POINTS).repartition(5), AXES, [3]
    )[3]
    assert fit.sizes.tolist() == [3000, 300, 12]
    assert fit.centres == approx(TRUE_CENTRES, abs=0.2)


def test_duplicates_across_partitions_count_as_one_distinct_point(spark):
    points = np.repeat([[0.1, 0.7, 0.3], [0.1, 0.7, 0.3 + 1e-9]], [1000, 333], axis=0)
    fits = kmeans.fit_each_k(
        create_points_df(spark, points).repartition(7), AXES, [2, 3]
    )
    assert {k: fit.sizes.tolist() for k, fit in fits.items()} == {2: [1000, 333]}


def test_fit_each_k_reinitializes_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "searched_starts", lambda *_: {3: np.array([[0.0], [5.0], [900.0]])}
    )
    fit = kmeans.fit_each_k(create_df(spark, x=[0.0, 1, 4, 6]), ["x"], [3])[3]
    assert sorted(fit.centres.ravel()) == [0.5, 4, 6]


def test_ties_go_to_lower_centre_and_empty_cluster_keeps_its_centre(spark):
    centres = kmeans.fit_from_centres(
        create_df(spark, x=[0.0, 1, 2]), ["x"], {0: np.array([[2.0], [0.0], [-50.0]])}
    )
    assert centres[0].ravel().tolist() == [-50, 0, 1.5]


def test_identical_initial_centres_stay_equal_despite_rounding_error(spark):
    initial_centre = CLUSTERED_POINTS.mean(axis=0)
    centres = kmeans.fit_from_centres(
        create_points_df(spark, CLUSTERED_POINTS).repartition(7),
        AXES,
        {0: np.array([initial_centre, initial_centre])},
    )
    assert centres[0].tolist() == [initial_centre.tolist()] * 2


def test_coreset_preserves_count_mean_and_variance_across_merges(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.coreset.FAN_IN", 2)
    monkeypatch.setattr("tillroll.operators.coreset.BUFFER_ROWS", 100)
    points_df = (
        create_points_df(spark, CLUSTERED_POINTS)
        .repartition(11)
        .selectExpr("0 AS part", "array(x, y, z) AS point")
    )
    weights, centroids, variances = Cells.from_arrow(
        build_coreset(points_df, 16).toArrow()
    )
    assert (len(weights), weights.sum()) == (16, len(CLUSTERED_POINTS))
    assert weights @ centroids == approx(CLUSTERED_POINTS.sum(axis=0))
    assert weights @ ((centroids**2).sum(axis=1) + variances) == approx(
        (CLUSTERED_POINTS**2).sum()
    )


def test_silhouettes_match_hand_computed_scores(spark):
    assignments_df = create_assignments_df(
        spark, np.array([[0.0], [1], [4], [6]]), [0, 0, 1, 1]
    )
    expected = approx([0.8, 0.75, 0.428571, 0.636364], abs=1e-6)
    assert (
        silhouettes_by_id(silhouette.exact_silhouettes(assignments_df, "id"))
        == expected
    )
    assert silhouettes_by_id(silhouette.approx_silhouettes(assignments_df)) == expected
    assert silhouette.mean_silhouettes(assignments_df)[0].mean == approx(
        0.653734, abs=1e-6
    )


@pytest.mark.parametrize(
    "points, labels, expected",
    [
        ([0, 2, 9], [0, 0, 3], [7 / 9, 5 / 7, 0]),
        ([1, 1, 1, 1], [0, 0, 1, 1], [0, 0, 0, 0]),
        ([1, 2], [1, 1], [np.nan, np.nan]),
    ],
    ids=["lone member", "no distance at all", "one cluster"],
)
def test_silhouettes_handle_degenerate_clusters(spark, points, labels, expected):
    assignments_df = create_assignments_df(
        spark, np.array(points, dtype=float)[:, None], labels
    )
    assert silhouettes_by_id(
        silhouette.exact_silhouettes(assignments_df, "id")
    ) == approx(expected, nan_ok=True)
    assert silhouettes_by_id(silhouette.approx_silhouettes(assignments_df)) == approx(
        expected, nan_ok=True
    )


def test_silhouettes_match_brute_force_with_outliers_and_duplicates(spark):
    points = np.vstack(
        [
            RNG.normal(size=(2000, 3)),
            np.full((1000, 3), 0.3),
            RNG.normal(size=(5, 3)) * 15,
        ]
    )
    labels = (points[:, 0] > 0).astype(int) + (points[:, 1] > 1)
    assignments_df = create_assignments_df(spark, points, labels).repartition(3)
    expected = brute_force.silhouettes(points, labels)
    assert silhouettes_by_id(
        silhouette.exact_silhouettes(assignments_df, "id", block_rows=450)
    ) == approx(expected, abs=1e-12)
    assert silhouettes_by_id(silhouette.approx_silhouettes(assignments_df)) == approx(
        expected, abs=0.02
    )
    assert silhouette.mean_silhouettes(assignments_df)[0].mean == approx(
        expected.mean(), abs=0.003
    )


def test_exact_silhouettes_chunk_large_blocks_without_dropping_distances(
    spark, monkeypatch
):
    original_distance_pieces = silhouette.distance_pieces

    def compute_distances_with_size_check(points, others):
        if len(others) > 256:
            raise ValueError(f"measured against {len(others)} points at once")
        return original_distance_pieces(points, others)

    monkeypatch.setattr(
        silhouette, "distance_pieces", compute_distances_with_size_check
    )
    monkeypatch.setattr(silhouette, "cores", lambda _: 1)
    # Rounding creates duplicate points, some of them in different clusters. Cluster 2 is empty.
    rng = np.random.default_rng(11)
    points = rng.normal(size=(2400, 3)).round(1)
    labels = rng.choice([0, 1, 3], 2400)
    actual_df = silhouette.exact_silhouettes(
        create_assignments_df(spark, points, labels), "id"
    )
    assert silhouettes_by_id(actual_df) == approx(
        brute_force.silhouettes(points, labels), abs=1e-12
    )


def test_silhouette_sample_depends_on_seed_but_not_partitioning(spark):
    assignments_df = create_assignments_df(
        spark, CLUSTERED_POINTS, CLUSTERED_POINTS[:, 2] > -2
    )
    sample = to_sorted_rows(
        silhouette.sampled_silhouettes(assignments_df, "id", 50, seed=97)
    )
    assert_same_rows(
        silhouette.sampled_silhouettes(
            assignments_df.repartition(7), "id", 50, seed=97
        ),
        sample,
    )
    other_sample = to_sorted_rows(
        silhouette.sampled_silhouettes(assignments_df, "id", 50, seed=98)
    )
    assert len({row[0] for row in sample} & {row[0] for row in other_sample}) < 10


def test_segments_ignore_row_order_and_are_numbered_by_monetary_value(customers):
    baseline_df = fit_segmentation(customers, k=3).members()
    reordered_df = fit_segmentation(
        customers.orderBy(F.desc("recency")).repartition(7), k=3
    ).members()
    assert_same_rows(
        baseline_df.select("customer_id", "cluster_id"),
        reordered_df.select("customer_id", "cluster_id"),
    )
    monetary_means = [
        mean
        for _, mean in to_sorted_rows(
            baseline_df.groupBy("cluster_id").avg("z_monetary")
        )
    ]
    assert len(monetary_means) == 3 and monetary_means == sorted(monetary_means)


@pytest.mark.parametrize("preset", PRESETS)
def test_saved_model_reproduces_training_labels(spark, customers, preset, tmp_path):
    segments = fit_segmentation(customers, preset)
    segments.model.to_table(spark).write.parquet(str(tmp_path / "model"))
    scored_df = SegmentModel.from_table(
        spark.read.parquet(str(tmp_path / "model"))
    ).score(customers)
    assert scored_df.count() == customers.count()
    assert to_sorted_rows(scored_df.dropna()) == to_sorted_rows(
        segments.members().select(scored_df.columns)
    )


def test_loading_model_requires_its_custom_transform(spark, customers):
    custom_transform = FixedTransform(F.log1p, F.expm1)
    segments = fit_segmentation(customers, {"frequency": custom_transform})
    model_df = segments.model.to_table(spark)
    assert_same_rows(
        SegmentModel.from_table(model_df, frequency=custom_transform).score(customers),
        segments.all_customers(),
    )
    with pytest.raises(ValueError, match="own transform of frequency"):
        SegmentModel.from_table(model_df)


def test_scaling_warns_on_incorrect_inverse_transform(customers):
    transforms = {
        "recency": FixedTransform(F.log1p, F.expm1),
        "frequency": FixedTransform(F.log1p, F.exp),
    }
    with pytest.warns(UserWarning, match="does not undo") as caught:
        Scaling.fit(customers, transforms)
    assert [
        str(warning.message) for warning in caught if "undo" in str(warning.message)
    ] == ["the inverse does not undo the transform of frequency for 400 values"]


def test_fit_each_k_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(
        kmeans, "searched_starts", lambda *_: {2: np.array([[0.0], [1.0]])}
    )
    with pytest.raises(RuntimeError, match="has not converged"):
        kmeans.fit_each_k(create_df(spark, x=[0.0, 1, 4, 6]), ["x"], [2])


def test_country_segments_do_not_depend_on_batch_size(spark):
    sales_df = clean_lines(create_lines_df(spark, generate_random_lines(3, 1500, 160)))
    expected = to_sorted_rows(segment_each_country(sales_df))
    assert len({row[0] for row in expected if row[-1] is not None}) > 1
    assert (
        to_sorted_rows(segment_each_country(sales_df, countries_at_once=1)) == expected
    )


@pytest.mark.parametrize("options", [{"preset": "logit"}, {"k": 0}])
def test_fit_segmentation_rejects_invalid_options(customers, options):
    with pytest.raises(ValueError, match="must be"):
        fit_segmentation(customers, **options)
