"""Tests that results are independent of row order, file layout, future rows and Spark session settings."""

import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tabulark.plans import health, market, students, survey
from tests.support import assert_same_rows

NON_DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(scope="module")
def scattered_dir(dirty_dir, tmp_path_factory):
    """Write each dirty table in reverse row order, split round-robin across three files."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for path in Path(dirty_dir).glob("*.parquet"):
        table = pq.read_table(path)
        (output_dir / path.name).mkdir()
        for part in range(3):
            pq.write_table(
                table[::-1][part::3], output_dir / path.name / f"{part}.parquet"
            )
    return str(output_dir)


@pytest.fixture
def change_settings(spark):
    original_settings = {name: spark.conf.get(name) for name in NON_DEFAULT_SETTINGS}

    def apply_settings(settings):
        for name, value in settings.items():
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)


@pytest.mark.parametrize(
    "job",
    [
        market.arima_forecast,
        market.display_format,
        market.quote_ema,
        market.stationarity,
        market.workbook_load,
        survey.code_counts,
        health.log_append,
        health.stratified_split,
        students.centre_regressions,
    ],
)
def test_results_are_independent_of_file_layout_and_settings(
    spark, dirty_dir, scattered_dir, change_settings, job
):
    baseline = job(spark, dirty_dir).toArrow()
    change_settings(NON_DEFAULT_SETTINGS)
    assert_same_rows(job(spark, scattered_dir).toArrow(), baseline)


@pytest.mark.parametrize("job", [market.quote_ema])
def test_results_are_independent_of_future_rows_and_other_series(
    spark, small_dir, tmp_path, job
):
    history_filter = (pc.field("trade_date") < datetime.date(2024, 1, 1)) & (
        pc.field("series_id") == 1
    )
    quotes = pq.read_table(f"{small_dir}/market_quotes.parquet")
    pq.write_table(quotes.filter(history_filter), tmp_path / "market_quotes.parquet")
    expected = job(spark, small_dir).toArrow().filter(history_filter)
    assert expected.num_rows > 40
    assert_same_rows(job(spark, str(tmp_path)).toArrow(), expected)
