"""Loading, cleaning, formatting and stationarity testing of price spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tabulark.frames import alias_columns
from tabulark.functions.formatting import format_day_first, format_thousands
from tabulark.functions.numeric import round_even
from tabulark.functions.parsing import parse_date, parse_decimal
from tabulark.functions.text import recode
from tabulark.functions.windows import holdout_dates
from tabulark.operators.stationarity import unit_root_tests
from tabulark.operators.summaries import profile
from tabulark.plans.market import inputs
from tabulark.sources.sinks import publish_tables, resolve_output_dir, publish
from tabulark.sources.uploads import readable_records, uploads
from tabulark.sources.workbooks import parse_workbooks

LAG_STEPS = 5
LAG_FEATURES = [
    f"{name}_t{step}"
    for name in inputs.MEASURE_COLUMNS
    for step in range(1, LAG_STEPS + 1)
]

_DISPLAY_INTEGER_COLUMNS = [
    "last_price",
    "open_price",
    "high_price",
    "low_price",
    "vol",
]
_DISPLAY_DECIMALS = {
    "var_ratio": 4,
    "var_percent": 2,
    "var_margin": 2,
    "mm_5": 2,
    "mm_10": 2,
    "mm_21": 2,
}
_DIFFERENCE_ORDER_LABELS = {0: "level", 1: "difference"}


def workbook_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load uploaded price workbooks, or those in ``files_dir``, into one typed table.

    Unparseable cells become null. Empty and corrupt files are listed in the ``rejected_files`` table.
    """
    files = uploads(spark, data_dir, "market", files_dir)
    records = readable_records(
        parse_workbooks(files, inputs.SHEET_HEADERS, dates=["date_text"]), out_dir
    )
    numeric_columns = {
        name: parse_decimal(col(name))
        for name in inputs.SHEET_HEADERS
        if name != "date_text"
    }
    return records.select(
        "file_id",
        "sheet_row",
        parse_date(col("date_text")).alias("trade_date"),
        *alias_columns(numeric_columns),
    )


def clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse complete spreadsheet rows into typed series, with ``row_no`` numbering each series' rows in date order.

    Writes the result to ``clean_sheets`` and its data profile to ``profile``.
    """
    rows = inputs.read_sheet_series(spark, data_dir).numbered("row_no").frame()
    columns = [
        "row_id",
        "series_id",
        "row_no",
        "trade_date",
        *inputs.MEASURE_COLUMNS,
        "went_up",
    ]
    output_dir = resolve_output_dir(spark, out_dir)
    published_df = publish(rows.select(columns), f"{output_dir}/clean_sheets")
    publish_tables({"profile": profile(published_df)}, output_dir)
    return published_df


def display_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every spreadsheet row for display: day-first dates, dots as thousands separators and rounded ratios."""
    numeric_columns = {
        name: parse_decimal(col(name))
        for name in [*inputs.MEASURE_COLUMNS, "var_ratio"]
    }
    typed_df = inputs.read_sheets(spark, data_dir).withColumns(numeric_columns)
    return typed_df.select(
        "row_id",
        "series_id",
        format_day_first(col("trade_date")).alias("date_shown"),
        *[
            format_thousands(col(name)).alias(f"{name.removesuffix('_price')}_shown")
            for name in _DISPLAY_INTEGER_COLUMNS
        ],
        *[
            round_even(col(name), digits).alias(name)
            for name, digits in _DISPLAY_DECIMALS.items()
        ],
        zeroifnull("vol_move").try_cast("bigint").alias("vol_move"),
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five lags of every measure for each complete row, and assign its date-based split.

    Lags are computed before splitting by date, so the first rows of a split keep their history.
    """
    series = inputs.read_sheet_series(spark, data_dir)
    lagged_df = (
        series.lagged(inputs.MEASURE_COLUMNS, LAG_STEPS)
        .frame()
        .filter(col(LAG_FEATURES[-1]).isNotNull())
    )
    split = holdout_dates(
        col("trade_date"), inputs.TRAIN_START_DATE, inputs.TEST_START_DATE
    )
    return lagged_df.select(
        "row_id",
        "series_id",
        "trade_date",
        "went_up",
        split.alias("split"),
        *LAG_FEATURES,
    )


def stationarity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test every series' price level, and its first difference, for a unit root.

    The ``unit_root_tests`` table also includes each test's 1%, 5% and 10% critical values.
    """
    sheets = inputs.read_sheets(spark, data_dir)
    order_by = inputs.SHEET_ORDER
    results = unit_root_tests(
        sheets,
        "last_price",
        inputs.SERIES_KEY,
        order_by,
        list(_DIFFERENCE_ORDER_LABELS),
        cleaning=inputs.complete_rows,
    )
    labelled_results = results.withColumn(
        "form", recode(col("differences"), _DIFFERENCE_ORDER_LABELS)
    )
    published_df = publish_tables({"unit_root_tests": labelled_results}, out_dir)[
        "unit_root_tests"
    ]
    return published_df.select(
        "series_id", "form", "n", "lags", "statistic", "p_value", "stationary"
    )
