import math

import numpy as np
import pytest

from tabulark.operators import inference, regression
from tabulark.operators.arima import fit_expanding_arima, forecast_path
from tabulark.operators.lowess import lowess
from tabulark.operators.stationarity import unit_root_tests
from tests import brute_force
from tests.support import collect_pandas, collect_rows, two_sided_t_p_value

POINT_SCHEMA = "g STRING, x DOUBLE, y DOUBLE"
TWO_PREDICTOR_SCHEMA = "g STRING, a DOUBLE, b DOUBLE, y DOUBLE"
SERIES_SCHEMA = "g STRING, day INT, value DOUBLE"


@pytest.fixture
def rng():
    return np.random.default_rng(3)


def make_grouped_rows(groups):
    return [
        (name, *map(float, row))
        for name, columns in groups.items()
        for row in zip(*columns)
    ]


def make_series_rows(groups):
    return [
        (name, day, float(value))
        for name, values in groups.items()
        for day, value in enumerate(values)
    ][::-1]


def test_pearson_handles_perfect_correlation_and_degenerate_groups(table, rng):
    x = rng.normal(size=30)
    y = x + rng.normal(size=30)
    groups = {
        "a": (x, y),
        "constant": (x, [0.1] * 30),
        "perfect": (x, 1 - 3 * x),
        "two": (x[:2], y[:2]),
    }
    result = collect_rows(
        inference.pearson(
            table(make_grouped_rows(groups) + [("a", 1.0, None)], POINT_SCHEMA),
            "x",
            "y",
            ["g"],
        ),
        "g",
    )
    assert result[0][1:] == pytest.approx((30, *brute_force.pearson(x, y)))
    assert result[1:] == [
        ("constant", 30, None, None),
        ("perfect", 30, -1.0, 0.0),
        ("two", 2, None, None),
    ]


def test_welch_requires_two_values_per_sample_and_nonzero_standard_error(table, rng):
    groups = {
        "a": (rng.normal(size=9), rng.normal(1, 3, 20)),
        "b": ([2.0, 2.0], [1.0, 3.0, 8.0]),
        "c": ([0.1] * 3, [0.7] * 3),
        "d": ([1.0], [1.0, 2.0]),
    }
    rows = [
        (g, side, float(x))
        for g, samples in groups.items()
        for side, values in zip("lr", samples)
        for x in values
    ]
    welch_df = inference.welch_test(
        table(rows, "g STRING, side STRING, x DOUBLE"), "x", "side", ("l", "r"), ["g"]
    )
    result = collect_rows(welch_df.select("t", "df", "p_value"), "g")
    assert result == [
        *(pytest.approx(brute_force.welch(*groups[name])) for name in "ab"),
        *[(None,) * 3] * 2,
    ]


def test_trend_line_band_is_confidence_interval_of_mean(table, rng):
    x = rng.normal(5, 2, 12)
    y = x + rng.normal(size=12)
    df = table(
        make_grouped_rows({"a": (x, y), "flat": ([3.3] * 5, y[:5])}), POINT_SCHEMA
    )
    line, degenerate = (
        inference.trend_lines(df, "x", "y", [2], ["g"]).orderBy("g").collect()
    )
    (fitted, slope), (std_error, _), _ = brute_force.least_squares(x - 2, y)
    assert (line.fitted, line.slope, line.half_band) == pytest.approx(
        (fitted, slope, 2.2281389 * std_error)
    )
    assert (line.n_above, line.n_below) == (sum(y > x), sum(y < x))
    assert (
        degenerate.n,
        degenerate.slope,
        degenerate.intercept,
        degenerate.fitted,
        degenerate.half_band,
    ) == (5, None, None, None, None)


def test_grouped_least_squares_handles_degenerate_groups(table, rng):
    a = rng.normal(1000, 1, 40)
    b = rng.normal(size=40)
    y = 2 * a - b + rng.normal(size=40)
    groups = {
        "collinear": (a, 0.3 * a + 1, y),
        "constant": (a, b, [0.7] * 40),
        "enormous": (a, b * 1e200, y),
        "few": (a[:3], b[:3], y[:3]),
        "good": (a, b, y),
        "perfect": (a, b, a + b),
    }
    fits_df = regression.fit_least_squares(
        table(make_grouped_rows(groups), TWO_PREDICTOR_SCHEMA), "y", ["a", "b"], ["g"]
    )
    *degenerate_fits, valid_fit, perfect_fit = fits_df.orderBy("g").collect()
    coefficients, std_errors, rss = brute_force.least_squares(
        np.column_stack([a, b]), y
    )
    assert valid_fit.coefficients + valid_fit.std_errors == pytest.approx(
        [*coefficients, *std_errors]
    )
    assert valid_fit.r2 == pytest.approx(1 - rss / (40 * y.var()))
    assert valid_fit.aic == pytest.approx(
        40 * (math.log(2 * math.pi * rss / 40) + 1) + 6
    )
    assert [(fit.coefficients, fit.r2) for fit in degenerate_fits] == [
        ([None] * 3, None)
    ] * 4
    assert (perfect_fit.coefficients, perfect_fit.r2, perfect_fit.aic) == (
        pytest.approx([0, 1, 1], abs=1e-7),
        1.0,
        None,
    )

    terms = collect_pandas(
        regression.coefficient_table(fits_df.where("g = 'good'"), ["a", "b"])
    )
    assert terms.p_value.tolist() == pytest.approx(
        [two_sided_t_p_value(t, 37) for t in coefficients / std_errors]
    )
    assert (terms.ci_high - terms.coefficient).tolist() == pytest.approx(
        2.0261925 * std_errors
    )


def test_logit_matches_maximum_likelihood(table, rng):
    a = rng.normal(50, 10, 300)
    b = rng.integers(0, 2, 300)
    y = rng.random(300) < 1 / (1 + np.exp(5 - 0.1 * a - b))
    result = collect_pandas(
        regression.fit_logit(
            table(make_grouped_rows({"g": (a, b, y)}), TWO_PREDICTOR_SCHEMA),
            "y",
            ["a", "b"],
        )
    )
    np.testing.assert_allclose(
        [result.coefficient, result.std_error],
        brute_force.logit(np.column_stack([a, b]), y),
    )
    assert result.p_value[2] == pytest.approx(
        math.erfc(abs(result.z[2]) / math.sqrt(2))
    )


@pytest.mark.parametrize(
    "flaw",
    ["empty", "one_class", "collinear", "enormous", "separated", "partly_separated"],
)
def test_logit_reports_failed_fit_on_degenerate_input(table, rng, flaw):
    a = rng.normal(size=60)
    b = rng.integers(0, 2, 60)
    y = rng.integers(0, 2, 60)
    columns = {
        "empty": ([], [], []),
        "one_class": (a, b, np.ones(60)),
        "collinear": (a, 2 * a, y),
        "enormous": (a * 1e200, b, y),
        "separated": (a, b, a > 0),
        "partly_separated": (a, b, np.maximum(b, y)),
    }[flaw]
    result = collect_pandas(
        regression.fit_logit(
            table(make_grouped_rows({"g": columns}), TWO_PREDICTOR_SCHEMA),
            "y",
            ["a", "b"],
        )
    )
    assert result.term.tolist() == ["intercept", "a", "b"]
    assert not result.fitted.any() and result.coefficient.isna().all()


@pytest.mark.parametrize(("n", "tolerance"), [(12, 1e-9), (151, 1e-9), (2300, 1e-3)])
def test_lowess_matches_reference_implementation(table, rng, n, tolerance):
    x = np.append(rng.normal(5, 2, n - 2), [1, 900])
    y = np.sin(x) + 0.3 * rng.standard_t(2, n)
    result = collect_pandas(
        lowess(
            table(make_grouped_rows({"g": (x, y)}), POINT_SCHEMA),
            "x",
            "y",
            [-50, 3, 5, 7],
        )
    )
    assert result["at"].tolist() == [3, 5, 7]
    np.testing.assert_allclose(
        result.smoothed, brute_force.lowess(x, y, [3, 5, 7]), atol=tolerance
    )


def test_grouped_lowess_is_within_tolerance_for_large_and_small_groups(table, rng):
    xs = {"large": rng.normal(5, 2, 50_000), "small": rng.uniform(2, 6, 40)}
    groups = {
        name: (x, np.sin(x) + 0.3 * rng.standard_t(2, len(x))) for name, x in xs.items()
    }
    result = collect_pandas(
        lowess(
            table(make_grouped_rows(groups) + [(None, 5.0, 1.0)], POINT_SCHEMA),
            "x",
            "y",
            [3, 5, 7],
            ["g"],
        ),
        "g",
        "at",
    )
    assert result.n.tolist() == [50_000] * 3 + [40] * 2
    np.testing.assert_allclose(
        result.smoothed[:3],
        brute_force.lowess(*groups["large"], [3, 5, 7], 500),
        atol=0.002,
    )
    np.testing.assert_allclose(
        result.smoothed[3:], brute_force.lowess(*groups["small"], [3, 5]), atol=1e-9
    )


def test_logit_fits_groups_independently(table, rng):
    samples = {"a": rng.normal(0, 1, (3, 200)), "b": rng.normal(90, 5, (3, 200))}
    groups = {name: (a, b, a > noise) for name, (a, b, noise) in samples.items()}
    degenerate_rows = [
        *make_grouped_rows({"separated": ([1, 2, 3, 4], [0, 1, 1, 0], [0, 0, 1, 1])}),
        ("void", None, 1.0, 1.0),
    ]
    result = collect_pandas(
        regression.fit_logit(
            table(make_grouped_rows(groups) + degenerate_rows, TWO_PREDICTOR_SCHEMA),
            "y",
            ["a", "b"],
            ["g"],
        )
    )
    assert result.groupby("g")[["n", "fitted"]].max().values.tolist() == [
        [200, True]
    ] * 2 + [[4, False], [0, False]]
    for name, (a, b, y) in groups.items():
        group_fit = (
            result[result.g == name].set_index("term").loc[["intercept", "a", "b"]]
        )
        np.testing.assert_allclose(
            [group_fit.coefficient, group_fit.std_error],
            brute_force.logit(np.column_stack([a, b]), y),
        )


def test_lowess_handles_constant_x_and_empty_input(table):
    df = table([("g", 2.0, float(y)) for y in range(9)], POINT_SCHEMA)
    assert collect_rows(lowess(df, "x", "y", [1, 2])) == [(2.0, 9, None)]
    assert lowess(df.limit(0), "x", "y", [2]).isEmpty()


@pytest.mark.parametrize("chunk_rows", [5, 64, 10_000])
def test_unit_root_tests_match_reference_for_any_chunk_size(
    table, rng, tiny_blocks, chunk_rows
):
    shocks = rng.normal(size=400)
    valid_series = {
        "momentum": 1e5 + np.cumsum(np.convolve(shocks, [1, 0.8, 0.5], "valid")),
        "noise": shocks[:129],
        "shortest": np.cumsum(shocks[:21]),
    }
    degenerate_series = {
        "constant": [0.1] * 50,
        "line": 0.1 * np.arange(50),
        "short": shocks[:19],
        "single": [1.0],
    }
    df = table(make_series_rows(valid_series | degenerate_series), SERIES_SCHEMA)
    result = unit_root_tests(
        df, "value", ["g"], ["day"], differences=[0, 1], chunk_rows=chunk_rows
    ).collect()
    assert len(result) == 14
    for row in result:
        values = np.diff((valid_series | degenerate_series)[row.g], row.differences)
        assert row.n == len(values)
        if row.g in valid_series:
            assert (row.lags, row.statistic) == pytest.approx(
                brute_force.dickey_fuller(values), rel=1e-7
            )
            assert row.p_value == pytest.approx(
                brute_force.dickey_fuller_p_value(row.statistic), abs=1e-12
            )
            assert row.critical_1 < row.critical_5 < row.critical_10 < -2.5
        else:
            assert (
                row.lags,
                row.statistic,
                row.p_value,
                row.stationary,
                row.critical_5,
            ) == (None,) * 5
    assert {
        row.differences: row.stationary for row in result if row.g == "momentum"
    } == {0: False, 1: True}


def test_arima_minimizes_sse_over_expanding_windows(table, rng):
    values = 100 + np.cumsum(np.convolve(rng.normal(size=602), [1, 0.7, 0.3], "valid"))
    result = collect_pandas(
        fit_expanding_arima(
            table(make_series_rows({"a": values}), SERIES_SCHEMA),
            "value",
            ["g"],
            ["day"],
        ),
        "day",
    )
    assert result.forecast[:9].isna().all()
    grid = np.meshgrid(*[np.linspace(-0.99, 0.99, 199)] * 2)
    for day in (9, 40, 257, 258, 599):
        fit, history = result.iloc[day], values[: day + 1]
        assert (fit.sse, fit.forecast) == pytest.approx(
            brute_force.arima(history, fit.ar, fit.ma), rel=1e-10
        )
        assert fit.sse <= 1.001 * brute_force.arima(history, *grid)[0].min()
    assert result.in_sample[300] == pytest.approx(
        brute_force.arima(values[:300], result.ar[599], result.ma[599])[1]
    )


def test_multi_step_forecast_follows_ar_recursion(table):
    fits_df = table([(10.0, 12.0, -0.5)], "value DOUBLE, forecast DOUBLE, ar DOUBLE")
    assert collect_rows(
        forecast_path(fits_df, "value", 3).select("step", "forecast")
    ) == [(1, 12), (2, 11), (3, 11.5)]


def test_failed_arima_fit_does_not_affect_other_series(table, rng):
    groups = {
        "constant": [5.0] * 20,
        "good": rng.normal(size=20),
        "huge": 1e200 * rng.normal(size=20),
        "one": [1.0],
    }
    result = collect_pandas(
        fit_expanding_arima(
            table(make_series_rows(groups), SERIES_SCHEMA), "value", ["g"], ["day"]
        )
    )
    assert result.groupby("g").forecast.count().to_dict() == {
        "constant": 0,
        "good": 11,
        "huge": 0,
        "one": 0,
    }
