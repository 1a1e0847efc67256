"""Country-by-year matrices of imports and exports, with a quantity and a value for each year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tabulark.functions.text import null_if_empty, spelling_key, squeeze_spaces
from tabulark.operators.reshape import to_long
from tabulark.sources.delimited import parse_year_matrices, text_files, unfold_years
from tabulark.sources.records import TextFormat
from tabulark.sources.tables import read_table
from tabulark.sources.uploads import readable_records

YEARS = range(1970, 2025)

_FLOWS = {"import": "imports", "export": "exports"}


def trade_files_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load tab-separated trade files from uploads or ``files_dir`` as one row per input line and year.

    Unreadable files are listed in the ``rejected_files`` table.
    """
    files = text_files(spark, data_dir, "wine_trade", files_dir)
    measures = ["quantity", "trade_value"]
    records = readable_records(
        parse_year_matrices(files, ["line", "country"], measures, TextFormat("\t")),
        out_dir,
    )
    cleaned_df = records.withColumn(
        "country", null_if_empty(squeeze_spaces(col("country")))
    )
    return unfold_years(cleaned_df, ["country"], measures)


def trade_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum imports and exports across all districts, returning one row per normalised country name and year."""
    cols_by_year = {
        year: {"quantity": f"qty_{year}", "value": f"val_{year}"} for year in YEARS
    }
    trade_df = read_table(spark, data_dir, "wine_trade").filter(
        col("sheet_kind").isin(*_FLOWS.values())
    )
    # Pre-aggregate by raw country name to reduce the number of rows to normalise and unpivot.
    subtotals = trade_df.groupBy("country", "sheet_kind").agg(
        *[
            F.sum(name).alias(name)
            for year_cols in cols_by_year.values()
            for name in year_cols.values()
        ]
    )
    keyed_df = subtotals.withColumn("country_key", spelling_key(col("country"))).filter(
        col("country_key") != ""
    )
    agg_exprs = [
        F.sum(when(col("sheet_kind") == kind, col(measure))).alias(f"{flow}_{measure}")
        for flow, kind in _FLOWS.items()
        for measure in ("quantity", "value")
    ]
    return (
        to_long(keyed_df, ["country_key", "sheet_kind"], "year", cols_by_year)
        .groupBy("country_key", "year")
        .agg(*agg_exprs)
    )
