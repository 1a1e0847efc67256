"""ARIMA forecasts and their walk-forward backtest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, when

from tabulark.functions import windows
from tabulark.operators import metrics
from tabulark.operators.arima import MIN_HISTORY, fit_expanding_arima, forecast_path
from tabulark.plans.evaluation import evaluation_tables
from tabulark.plans.market.inputs import (
    DAY_ORDER,
    SERIES_KEY,
    TRAIN_FRACTION,
    daily_window,
    read_daily_closes,
)
from tabulark.sources.sinks import publish_tables
from tabulark.storage import materialize, stage


def arima_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an ARIMA(1,1,1) to every series and forecast its next close. Short and constant series are not fitted.

    Also writes the ``daily_fits`` table with each day's ``in_sample`` one-step prediction.
    """
    fits = fit_expanding_arima(
        read_daily_closes(spark, data_dir), "close_price", SERIES_KEY, DAY_ORDER
    )
    published_df = publish_tables({"daily_fits": fits}, out_dir)["daily_fits"]
    status = (
        when(count("*") < MIN_HISTORY, "short")
        .when(F.min("close_price") == F.max("close_price"), "constant")
        .otherwise("fitted")
    )
    return published_df.groupBy("series_id").agg(
        count("*").alias("n_days"),
        F.max("trade_date").alias("last_date"),
        max_by("close_price", "trade_date").alias("last_close"),
        status.alias("status"),
        *[
            max_by(name, "trade_date").alias(name)
            for name in ("ar", "ma", "sse", "forecast")
        ],
    )


def arima_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, horizon: int = 10
) -> DataFrame:
    """Forecast each of the next ``horizon`` closes of every series that ``arima_forecast`` can fit."""
    fitted_df = arima_forecast(spark, data_dir, out_dir).filter(
        col("forecast").isNotNull()
    )
    paths = forecast_path(fitted_df, "last_close", horizon)
    return paths.select("series_id", "step", "last_date", "last_close", "forecast")


def arima_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest ARIMA direction predictions on the last 30% of every series, refitting each day.

    ``forecast`` uses only earlier days, while ``next_forecast`` includes the current day. Each predicts 'up' if it
    exceeds the row's close. The evaluation tables score both, along with the in-sample predictions on the first 70%.
    """
    predictions = stage(_walk_forward(read_daily_closes(spark, data_dir)))
    test_columns = {
        name: when(col("is_tested"), col(name))
        for name in ("predicted", "next_predicted")
    }
    unpivoted_df = predictions.withColumns(test_columns).unpivot(
        "actual", ["in_sample", *test_columns], "call", "direction"
    )
    counts = materialize(
        metrics.count_outcomes(unpivoted_df, "actual", "direction", by=["call"])
    )
    publish_tables(evaluation_tables(counts, by=["call"], classes=[0, 1]), out_dir)
    return predictions.filter("is_tested").drop(
        "in_sample", "is_tested", "outcome_date", "outcome_close"
    )


def arima_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each backtested next-day prediction as correct or incorrect, with that day's forecast and actual close."""
    predictions = _walk_forward(read_daily_closes(spark, data_dir)).filter(
        col("is_tested") & col("next_predicted").isNotNull()
    )
    return predictions.select(
        "series_id",
        col("trade_date").alias("call_date"),
        "outcome_date",
        "outcome_close",
        col("next_forecast").alias("forecast"),
        metrics.direction_outcome(col("actual"), col("next_predicted")).alias(
            "outcome"
        ),
    )


def _walk_forward(closes: DataFrame) -> DataFrame:
    """Compute forecasts and direction predictions for each labelled day, flagging test rows with ``is_tested``."""
    window = daily_window()
    close = col("close_price")
    is_training = col("is_training")
    labelled_df = (
        closes.withColumn("actual", windows.next_value_increases(close, window))
        .filter(col("actual").isNotNull())
        .withColumn(
            "is_training", windows.holdout_fraction(TRAIN_FRACTION, window) == "train"
        )
    )

    def predict_direction(forecast: Column) -> Column:
        return (forecast > close).cast("int")

    return fit_expanding_arima(
        labelled_df, "close_price", SERIES_KEY, DAY_ORDER, training="is_training"
    ).select(
        *closes.columns,
        "actual",
        *[lag(name).over(window).alias(name) for name in ("ar", "ma", "forecast")],
        predict_direction(lag("forecast").over(window)).alias("predicted"),
        col("forecast").alias("next_forecast"),
        predict_direction(col("forecast")).alias("next_predicted"),
        when(
            lead(is_training).over(window),
            predict_direction(lead("in_sample").over(window)),
        ).alias("in_sample"),
        lead("trade_date").over(window).alias("outcome_date"),
        lead(close).over(window).alias("outcome_close"),
        (~is_training & lead(close).over(window).isNotNull()).alias("is_tested"),
    )
