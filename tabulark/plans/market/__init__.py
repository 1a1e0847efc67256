"""Price series: cleaning, features, stationarity tests, forecasts and direction models."""

from tabulark.plans.market.forecasts import (
    arima_backtest,
    arima_forecast,
    arima_outcomes,
    arima_paths,
)
from tabulark.plans.market.quotes import (
    backfill,
    price_file_load,
    quote_ema,
    quote_moves,
)
from tabulark.plans.market.sheets import (
    clean,
    display_format,
    lag_features,
    stationarity,
    workbook_load,
)

__all__ = [
    "arima_backtest",
    "arima_forecast",
    "arima_outcomes",
    "arima_paths",
    "backfill",
    "clean",
    "display_format",
    "lag_features",
    "price_file_load",
    "quote_ema",
    "quote_moves",
    "stationarity",
    "workbook_load",
]
