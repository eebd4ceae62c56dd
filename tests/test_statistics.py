"""Test quantiles, outlier bounds, distributions and fitted transforms against NumPy and hand-computed values."""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from pytest import approx

from tests import brute_force
from tests.tables import assert_same_rows, create_df, to_sorted_rows
from tillroll.functions.literals import create_small_df
from tillroll.functions.transforms import FIXED_TRANSFORMS
from tillroll.ml import FeatureScaler, OutlierTrimmer
from tillroll.operators import distributions
from tillroll.operators.cohorts import unpivot_to_series
from tillroll.operators.outliers import Trimming, iqr_bounds, iqr_filter
from tillroll.operators.power import PeakSearch, fit_powers
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.scaling import Scaling, standardise

RNG = np.random.default_rng(5)

BUCKETING_EDGE_CASES = [
    RNG.lognormal(5, 2, 20_001),
    1e9 + RNG.random(5000) * 1e-3,
    np.concatenate(
        [
            np.full(3000, 7.25),
            7.25 + RNG.normal(size=6000) * 1e-12,
            [7.2501, -1e300, 1e300],
        ]
    ),
    RNG.normal(size=4000) * 1e-200,
    np.array([-0.0, 0.0, 0.0, -3.0]),
    np.array([42.0]),
]


def create_cohort_df(spark, samples):
    cohorts = np.repeat(
        np.arange(len(samples), dtype=np.int32), [len(sample) for sample in samples]
    )
    return create_df(spark, cohort=cohorts, x=np.concatenate(samples))


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    probabilities = (0, 0.1, 0.25, 0.5, 0.75, 1)
    actual = exact_quantiles(
        unpivot_to_series(create_cohort_df(spark, BUCKETING_EDGE_CASES), ["x"]),
        probabilities,
    )
    for series, sample in enumerate(BUCKETING_EDGE_CASES):
        assert actual[series].count == len(sample)
        assert actual[series].values == approx(
            np.quantile(sample, probabilities), rel=3e-16, abs=0
        )


def test_quartiles_interpolate_and_skip_missing_values(spark):
    df = create_df(
        spark, x=[1, 2, 3, 10, None, float("nan")], empty=pa.nulls(6, pa.float64())
    )
    assert to_sorted_rows(iqr_bounds(df, ["x", "empty"])) == [
        ("x", 1.75, 4.75, 3.0, -2.75, 9.25)
    ]
    assert to_sorted_rows(iqr_filter(df, "x").select("x")) == [(1,), (2,), (3,)]
    assert iqr_filter(df, "x", multiplier=1.75).count() == 4


def test_iqr_filter_is_exact_for_decimals_beyond_double_precision(spark):
    values = [
        Decimal(10**20) + Decimal(offset) / 10_000
        for offset in (-2, -1, 2, 2, 3, 4, 4, 7, 8)
    ]
    filtered_df = iqr_filter(
        create_df(spark, x=pa.array(values, pa.decimal128(33, 4))), "x"
    )
    assert [value for (value,) in to_sorted_rows(filtered_df)] == values[1:-1]


def test_each_trimming_pass_fits_bounds_on_output_of_previous_pass(spark):
    columns = {
        "r": [1, 2, 3, 4, 5, 6, 100, None],
        "f": [1, 2, 3, 4, 5, 9, 20, 1],
        "m": [10, 20, 30, 40, 70, 60, 70, 1],
    }
    df = create_df(spark, id=range(1, 9), **columns)
    trimming = Trimming.fit(df, list(columns))
    # Customer 5 is exactly on the last pass's bound. Fitting all bounds in a single pass would have kept customer 6.
    assert [row[0] for row in to_sorted_rows(trimming.apply(df))] == [1, 2, 3, 4, 5]
    expected_outliers = [
        (6, "f", "high", -1.5, 8.5),
        (7, "r", "high", -2.0, 10.0),
        (8, "r", "missing", -2.0, 10.0),
    ]
    assert to_sorted_rows(trimming.outliers(df).drop(*columns)) == expected_outliers


@pytest.mark.parametrize("bins", [7, "auto"])
def test_histogram_matches_numpy(spark, bins):
    values = RNG.gamma(2, size=700)
    counts, edges = np.histogram(values, bins)
    expected = [
        ("x", n + 1, float(edges[n]), float(edges[n + 1]), count)
        for n, count in enumerate(counts)
    ]
    assert_same_rows(
        distributions.histogram(create_df(spark, x=values), ["x"], bins), expected
    )


def test_histogram_assigns_values_on_bin_edge_to_upper_bin(spark):
    df = create_df(spark, x=[step / 10 for step in range(11)], constant=[4.0] * 11)
    bins = to_sorted_rows(distributions.histogram(df, ["x", "constant"], 10))
    assert bins[0] == ("constant", 1, 4.0, 4.0, 11)
    assert [row[-1] for row in bins[1:]] == [1] * 9 + [2]


@pytest.mark.parametrize("bins", [0, "sturges"])
def test_histogram_rejects_invalid_bins(spark, bins):
    with pytest.raises(ValueError, match="bins"):
        distributions.histogram(create_df(spark, x=[1.0]), ["x"], bins)


def test_kernel_density_is_exact_in_extreme_tails(spark):
    values = np.concatenate([RNG.normal(size=3000), np.zeros(1500), [4000.0]])
    curve = (
        distributions.kernel_density(create_df(spark, x=values), ["x"])
        .toArrow()
        .sort_by("point_no")
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    scaled_distances = (
        np.linspace(values.min(), values.max(), 200)[:, None] - values
    ) / bandwidth
    expected = np.exp(-(scaled_distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert (expected == 0).any()
    assert curve["density"].to_numpy() == approx(
        np.where(expected < 1e-200, 0, expected), rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    "name, expected", [("log", None), ("sqrt", None), ("cbrt", -2.0)]
)
def test_fixed_transforms_are_invertible_and_null_outside_their_domain(
    spark, name, expected
):
    transform = FIXED_TRANSFORMS[name]
    forward = transform.forward(F.col("x"))
    negative_row, positive_row = (
        create_df(spark, x=[-8.0, 8.0])
        .select(forward, transform.inverse(forward))
        .collect()
    )
    assert (negative_row[0], positive_row[1]) == (expected, approx(8.0))


@given(peak=st.floats(-1e9, 1e9), guess=st.integers(-(10**6), 10**6))
@settings(database=None, derandomize=True)
def test_peak_search_finds_nearest_integer_from_any_initial_guess(peak, guess):
    search = PeakSearch(guess)
    while steps := search.next_steps():
        search.scores.update({step: -abs(step - peak) for step in steps})
    assert abs(search.best() - peak) <= 0.5


def test_fitted_powers_match_hand_computed_values(spark):
    x = np.array([1, 2, 3, 5, 8, 13, 40.0])
    fits = fit_powers(
        create_df(spark, a=x, b=x, c=-x),
        {"a": "box_cox", "b": "yeo_johnson", "c": "yeo_johnson"},
    )
    assert [fits[name][0].curve.power for name in "abc"] == [-0.1323, -0.3241, 2.3241]


@pytest.mark.parametrize("family", ["box_cox", "yeo_johnson"])
def test_fitted_power_is_local_maximum_of_log_likelihood(spark, family):
    samples = [
        RNG.lognormal(3, 1, 500),
        2 - RNG.beta(1, 9, 500),
        np.array([1.0] * 5 + [2.0]),
    ]
    if family == "yeo_johnson":
        samples += [
            RNG.gamma(2, 50, 500) - 30,
            -RNG.gamma(2, 5, 500),
            RNG.poisson(0.7, 500) * -1.0,
        ]
    df = create_cohort_df(spark, samples)
    scaling = Scaling.fit(df, {"x": family})
    scaled_pdf = scaling.apply(df, ["z"]).toPandas()
    for cohort, x in enumerate(samples):
        power = scaling.scalers["x"][cohort].curve.power
        ll_below, ll_fitted, ll_above = (
            brute_force.log_likelihood(x, power + step, family)
            for step in (-1e-4, 0, 1e-4)
        )
        assert ll_fitted >= max(ll_below, ll_above)
        y = brute_force.power_transform(x, power, family)
        assert scaled_pdf.z[scaled_pdf.cohort == cohort].to_numpy() == approx(
            (y - y.mean()) / y.std(), abs=1e-9
        )


def test_extreme_powers_do_not_overflow(spark):
    # Box-Cox is scale-invariant, so the second cohort must get the same power even though x^power is outside double range.
    near_one = 1 + RNG.gamma(1, 1e-3, 300)
    df = create_cohort_df(spark, [near_one, near_one * 2.0**100])
    scaling = Scaling.fit(df, {"x": "box_cox"})
    first_power, second_power = (
        scaling.scalers["x"][cohort].curve.power for cohort in (0, 1)
    )
    assert first_power < -100 and second_power == approx(first_power, abs=0.1)
    moments_df = scaling.apply(df).groupBy("cohort").agg(F.avg("x"), F.var_pop("x"))
    assert_same_rows(moments_df, [(0, 0.0, 1.0), (1, 0.0, 1.0)])


@pytest.mark.parametrize("sign", [1, -1])
def test_yeo_johnson_fitted_on_one_sign_transforms_both_signs(spark, sign):
    train_values = sign * RNG.lognormal(3, 1, 200)
    new_values = np.array([-20.0, -0.5, 0.0, 0.5, 20.0])
    scaling = Scaling.fit(create_df(spark, x=train_values), {"x": "yeo_johnson"})
    power = scaling.scalers["x"][0].curve.power
    fitted, expected = (
        brute_force.power_transform(x, power, "yeo_johnson")
        for x in (train_values, new_values)
    )
    scaled = scaling.apply(create_df(spark, x=new_values)).toArrow()["x"].to_numpy()
    assert scaled == approx((expected - fitted.mean()) / fitted.std())


@pytest.mark.parametrize("transform", ["box_cox", "yeo_johnson", *FIXED_TRANSFORMS])
def test_inverse_scaling_restores_original_values(spark, transform):
    train_df = create_df(spark, x=[0.5, 2.0, 3.0, 70.0], constant=[4.0] * 4)
    scaling = Scaling.fit(train_df, {"x": transform, "constant": transform})
    non_positive_values = (
        [-9.0, -0.1, 0.0] if transform in ("yeo_johnson", "cbrt", "identity") else []
    )
    values = [*non_positive_values, 0.1, 1.0, 70.0, 400.0]
    df = create_df(spark, x=values, constant=[4.0] * len(values))
    scaled_df = scaling.apply(df, ["a", "b"]).select("a", "b")
    assert_same_rows(scaling.invert(scaled_df, ["a", "b"]).select("x", "constant"), df)


def test_box_cox_rejects_non_positive_values_unless_excluded_from_fit(spark):
    df = create_df(spark, x=[0.0, 1.0, 4.0, 6.0])
    with pytest.raises(ValueError, match="above 0"):
        Scaling.fit(df, {"x": "box_cox"})
    assert [row.x is None for row in standardise(df, ["x"], "box_cox").collect()] == [
        True,
        False,
        False,
        False,
    ]


def test_standardise_uses_population_stddev_and_maps_constants_to_zero(spark):
    scaled_df = standardise(
        create_df(spark, x=[0, 1, 4, 6], constant=[0.1] * 4), ["x", "constant"]
    )
    assert_same_rows(
        scaled_df, [((x - 2.75) / 2.384848, 0.0) for x in (0, 1, 4, 6)], tolerance=1e-6
    )


def test_ml_stages_produce_same_rows_after_save_and_load(spark, tmp_path):
    df = create_df(
        spark,
        id=range(8),
        a=[1.0, 2, 3, 5, 8, 13, 21, 900],
        b=[3.0, 1, 4, 1, 5, 9, 2, 6],
    )
    stages = [
        OutlierTrimmer(inputCols=["a", "b"], multiplier=3),
        FeatureScaler(
            inputCols=["a", "b"],
            outputCols=["za", "zb"],
            transforms=["box_cox", "cbrt"],
        ),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "model"))
    inliers_df = df.where("id < 7")
    expected_df = Scaling.fit(inliers_df, {"a": "box_cox", "b": "cbrt"}).apply(
        inliers_df, ["za", "zb"]
    )
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(df), expected_df
    )


def test_literals_preserve_precision_and_special_characters(spark):
    row = {
        "text": 'it\'s \\ "${a}" \n 見',
        "number": 0.1 + 0.2,
        "amount": Decimal("1234567890123456789012.0001"),
    }
    df = create_small_df(
        spark, [row], "text string, number double, amount decimal(38,4)"
    )
    assert df.first().asDict() == row
