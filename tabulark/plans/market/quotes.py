"""Quote-level jobs. Intraday series are unbounded in length, so they are split into chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabulark.functions.numeric import (
    finite_or_null,
    is_finite,
    nonzero_or_null,
    row_non_null_count,
)
from tabulark.functions.parsing import parse_date, parse_decimal
from tabulark.operators.ordered import OrderedGroups
from tabulark.operators.series import add_price_metrics
from tabulark.operators.smoothing import exponential_averages
from tabulark.plans.market.inputs import QUOTE_ORDER, SERIES_KEY, read_quotes
from tabulark.sources.delimited import parse_delimited
from tabulark.sources.records import Folder, TextFormat
from tabulark.sources.tables import read_table
from tabulark.sources.uploads import readable_records

_KEY_COLUMNS = ["quote_id", "series_id", "trade_date"]
_PRICE_COLUMNS = ["close_price", "last_price"]
_EMA_SPANS = {"ema_12": 12, "ema_26": 26}
# Headers of a daily price export: date, closing price, last trade price and direction label.
_EXPORT_HEADERS = ["Data", "Fechamento", "Último", "Variacao 1/0"]


def price_file_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load daily CSV price exports, uploaded or in ``files_dir``, one series per file.

    Dates may be ISO or day-first with slashes, dots or dashes. Unparseable values become null. A malformed record is
    dropped but still consumes a ``record_no``. Unreadable files and files with malformed records are listed in the
    ``rejected_files`` table.
    """
    files = (
        Folder(spark, files_dir)
        if files_dir
        else read_table(spark, data_dir, "price_files")
    )
    parsed_df = parse_delimited(
        files, _EXPORT_HEADERS, TextFormat(strict=True), required=_EXPORT_HEADERS[:1]
    )
    date_text, *numeric_columns = map(col, _EXPORT_HEADERS)
    close_price, last_price, label = map(parse_decimal, numeric_columns)
    typed_columns = {
        "trade_date": parse_date(date_text, day_first_marks="/.-"),
        "close_price": close_price,
        "last_price": last_price,
        "went_up": when(label.isin(0, 1), label).cast("int"),
    }
    return readable_records(
        parsed_df.withColumns(typed_columns).drop(*_EXPORT_HEADERS), out_dir
    )


def quote_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of the last price over all quotes in each series."""
    price = col("last_price")
    quotes = (
        read_quotes(spark, data_dir)
        .filter(is_finite(price) & (price != 0))
        .select(*_KEY_COLUMNS, price)
    )
    ema_df = exponential_averages(
        quotes,
        "last_price",
        _EMA_SPANS,
        SERIES_KEY,
        QUOTE_ORDER,
        cleaning=_deduplicate_quotes,
    )
    return ema_df.select(*_KEY_COLUMNS, *_EMA_SPANS)


def quote_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's row number, price difference, return, trailing mean and volatility within its series.

    Quotes without a valid close stay in the series, so gaps produce nulls instead of being skipped.
    """
    quotes = read_quotes(spark, data_dir).select(
        *_KEY_COLUMNS, nonzero_or_null(col("close_price")).alias("price")
    )
    metrics_df = add_price_metrics(
        quotes,
        "price",
        SERIES_KEY,
        QUOTE_ORDER,
        mean_rows=5,
        volatility_rows=3,
        cleaning=_deduplicate_quotes,
    )
    renames = {
        "simple_return": "quote_return",
        "trailing_mean": "mean_5",
        "volatility": "volatility_3",
    }
    return metrics_df.select(
        "quote_id", "series_id", "row_no", "difference", *renames
    ).withColumnsRenamed(renames)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing prices within each series, and count the filled prices per row."""
    original_prices = {name: col(f"given_{name}") for name in _PRICE_COLUMNS}
    finite_prices = [
        finite_or_null(col(name)).alias(f"given_{name}") for name in _PRICE_COLUMNS
    ]
    quotes = read_quotes(spark, data_dir).select(*_KEY_COLUMNS, *finite_prices)
    series = OrderedGroups.of(
        quotes, SERIES_KEY, QUOTE_ORDER, cleaning=_deduplicate_quotes
    )
    n_filled = row_non_null_count(
        [col(name) for name in _PRICE_COLUMNS]
    ) - row_non_null_count(list(original_prices.values()))
    return (
        series.filled(original_prices, backward=True)
        .frame()
        .select(*_KEY_COLUMNS, *_PRICE_COLUMNS, n_filled.alias("n_filled"))
    )


def _deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Drop exact duplicates. They share a sort key, so they always fall in one chunk and can be aggregated locally."""
    return quotes.distinct()
