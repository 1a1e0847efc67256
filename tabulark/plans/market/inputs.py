"""Input series for the market jobs, read from raw quotes and spreadsheet rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col

from tabulark.frames import all_of
from tabulark.functions.numeric import is_finite
from tabulark.functions.parsing import is_decimal, parse_date, parse_decimal
from tabulark.functions.windows import series_window
from tabulark.operators.ordered import OrderedGroups
from tabulark.operators.series import get_latest_records
from tabulark.sources.tables import read_table

SERIES_KEY = ["series_id"]
DAY_ORDER = ["trade_date"]
QUOTE_ORDER = ["trade_date", "quote_id"]
SHEET_ORDER = ["trade_date", "row_id"]

TRAIN_START_DATE = datetime.date(2023, 1, 1)
TEST_START_DATE = datetime.date(2025, 6, 1)
TEST_DAYS = 30
TRAIN_FRACTION = 0.7

QUOTE_SCHEMA = (
    "quote_id BIGINT, series_id BIGINT, trade_date DATE, close_price DOUBLE, last_price DOUBLE, went_up INT, "
    "received_at TIMESTAMP_NTZ"
)

# Maps the eleven measure columns of a price sheet to their workbook headers.
MEASURE_HEADERS = {
    "last_price": "Último",
    "open_price": "Abertura",
    "high_price": "Máxima",
    "low_price": "Mínima",
    "vol": "Vol.",
    "var_percent": "Var Percent",
    "var_margin": "Variacao Margem 0,5%",
    "mm_5": "mm_5",
    "mm_10": "mm_10",
    "mm_21": "mm_21",
    "vol_move": "Correlacao_Volume_Variação",
}
SHEET_HEADERS = {
    "date_text": "Data",
    **MEASURE_HEADERS,
    "var_ratio": "Var%",
    "went_up": "Variacao 1/0",
}
MEASURE_COLUMNS = list(MEASURE_HEADERS)


def daily_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by trade date."""
    return series_window(SERIES_KEY, DAY_ORDER)


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quotes with a non-null ``trade_date``."""
    return read_table(spark, data_dir, "market_quotes").filter(
        col("trade_date").isNotNull()
    )


def get_latest_daily_quotes(
    quotes: DataFrame, price_column: str, *extra_columns: str
) -> DataFrame:
    """Return the latest quote with a finite, non-zero ``price_column`` for each series and date.

    This applies corrections, removes duplicates, and limits each series to one row per day at any quote frequency.
    """
    valid_quotes = quotes.filter(
        col("trade_date").isNotNull()
        & is_finite(col(price_column))
        & (col(price_column) != 0)
    )
    return get_latest_records(
        valid_quotes,
        [*SERIES_KEY, *DAY_ORDER],
        "quote_id",
        [price_column, *extra_columns],
    )


def read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every series' ``close_price`` per ``trade_date``."""
    return get_latest_daily_quotes(read_quotes(spark, data_dir), "close_price").drop(
        "quote_id"
    )


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the spreadsheet rows and add ``trade_date``, which is null if the date cannot be parsed."""
    return read_table(spark, data_dir, "market_sheets").withColumn(
        "trade_date", parse_date(col("date_text"))
    )


def complete_rows(sheets: DataFrame) -> DataFrame:
    """Keep the spreadsheet rows with a date, a 0/1 label and all eleven measures, and cast the numeric columns."""
    label = parse_decimal(col("went_up"))
    is_complete = all_of(
        is_decimal(col(name)) for name in MEASURE_COLUMNS
    ) & label.isin(0, 1)
    return sheets.filter(is_complete & col("trade_date").isNotNull()).select(
        "row_id",
        "series_id",
        "trade_date",
        *[col(name).try_cast("double").alias(name) for name in MEASURE_COLUMNS],
        label.cast("int").alias("went_up"),
    )


def read_sheet_series(spark: SparkSession, data_dir: str) -> OrderedGroups:
    """Read complete spreadsheet rows as ordered series. Duplicate dates are kept, so series length is unbounded."""
    return OrderedGroups.of(
        read_sheets(spark, data_dir), SERIES_KEY, SHEET_ORDER, cleaning=complete_rows
    )
