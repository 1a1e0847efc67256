import datetime
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from tabulark.plans import market
from tabulark.plans.statements import load_statement
from tests import brute_force
from tests.support import connect_duckdb, collect_pandas, read_published_pandas

DAY_KEY = ["series_id", "trade_date"]


def run_reference_query(data_dir, name, *order_by):
    table = connect_duckdb(data_dir).sql(load_statement(market, name)).to_arrow_table()
    return table.to_pandas().sort_values(list(order_by), ignore_index=True)


def test_stationarity(spark, medium_dir, tmp_path):
    prices = (
        run_reference_query(medium_dir, "clean", "row_no")
        .groupby("series_id")
        .last_price
    )
    result = market.stationarity(spark, medium_dir, str(tmp_path)).collect()
    assert len(result) == 2 * prices.ngroups
    for row in result:
        values = np.diff(prices.get_group(row.series_id), int(row.form == "difference"))
        expected = (
            brute_force.dickey_fuller(values)
            if len(values) >= 20 and np.ptp(values)
            else (None, None)
        )
        assert (row.n, row.lags, row.statistic) == pytest.approx(
            (len(values), *expected)
        )
    assert (
        read_published_pandas(tmp_path, "unit_root_tests")
        .critical_5.dropna()
        .between(-3.3, -2.86)
        .all()
    )


def test_arima_forecast(spark, dirty_dir, tmp_path):
    closes = (
        run_reference_query(dirty_dir, "close_days", *DAY_KEY)
        .groupby("series_id")
        .close_price
    )
    forecasts = market.arima_forecast(spark, dirty_dir, str(tmp_path)).collect()
    assert len(forecasts) == closes.ngroups
    for row in forecasts:
        values = closes.get_group(row.series_id).to_numpy()
        status = (
            "short" if len(values) < 10 else "fitted" if np.ptp(values) else "constant"
        )
        assert (row.n_days, row.last_close, row.status) == (
            len(values),
            values[-1],
            status,
        )
        expected = (
            brute_force.arima(values, row.ar, row.ma)
            if status == "fitted"
            else (None, None)
        )
        assert (row.sse, row.forecast) == pytest.approx(expected)
    assert read_published_pandas(tmp_path, "daily_fits").in_sample.notna().mean() > 0.9


def test_arima_backtest_has_no_lookahead_bias(spark, small_dir, tmp_path):
    result = collect_pandas(
        market.arima_backtest(spark, small_dir, str(tmp_path)), *DAY_KEY
    )
    for series_id, days in run_reference_query(
        small_dir, "close_days", *DAY_KEY
    ).groupby("series_id"):
        n = len(days) - 1
        closes = days.close_price.to_numpy()
        series_rows = result[result.series_id == series_id]
        test_indices = range(math.floor(n * 0.7), n - 1)
        assert (
            series_rows.trade_date.tolist()
            == days.trade_date.iloc[test_indices].tolist()
        )
        np.testing.assert_array_equal(
            series_rows.forecast[1:], series_rows.next_forecast[:-1]
        )
        for day, row in zip(test_indices, series_rows.itertuples()):
            assert row.actual == (closes[day + 1] > closes[day])
            if day >= 10 and np.ptp(closes[:day]):
                assert row.forecast == pytest.approx(
                    brute_force.arima(closes[:day], row.ar, row.ma)[1]
                )
    predictions = result.dropna(subset="next_predicted")
    accuracy = read_published_pandas(tmp_path, "accuracy").set_index("call").accuracy
    assert accuracy["next_predicted"] == pytest.approx(
        np.mean(predictions.next_predicted == predictions.actual)
    )
    assert min(accuracy["next_predicted"], accuracy["in_sample"]) > 0.6

    outcomes = collect_pandas(
        market.arima_outcomes(spark, small_dir), "series_id", "call_date"
    )
    assert (outcomes.outcome == "wrong").tolist() == (
        predictions.next_predicted != predictions.actual
    ).tolist()
    assert (outcomes.outcome_date > outcomes.call_date).all()


def test_forecast_paths_start_at_the_one_step_forecast(spark, small_dir):
    paths = collect_pandas(
        market.arima_paths(spark, small_dir, horizon=4), "series_id", "step"
    )
    one_step_forecasts = collect_pandas(
        market.arima_forecast(spark, small_dir), "series_id"
    ).forecast.dropna()
    assert paths.step.tolist() == [1, 2, 3, 4] * len(one_step_forecasts)
    np.testing.assert_allclose(paths.forecast[::4], one_step_forecasts)
