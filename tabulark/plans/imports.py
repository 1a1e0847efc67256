"""Importers that build the jobs' input tables from directories of raw files."""

from pyspark.sql import DataFrame, SparkSession

from tabulark.operators.ordered import OrderedGroups
from tabulark.plans import health, market, students
from tabulark.plans.health.forms import FORM_SCHEMA
from tabulark.plans.market.inputs import SHEET_HEADERS
from tabulark.sources.delimited import read_delimited
from tabulark.sources.uploads import folder_files, readable_records
from tabulark.sources.workbooks import parse_workbooks


def market_quotes(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read CSV price exports, one series per file."""
    quotes = market.price_file_load(spark, files_dir, out_dir, files_dir)
    return _assign_ids_in_load_order(quotes, "quote_id").withColumnRenamed(
        "file_id", "series_id"
    )


def market_sheets(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read price workbooks as strings, one series per file."""
    rows = readable_records(
        parse_workbooks(folder_files(spark, files_dir), SHEET_HEADERS, ["date_text"]),
        out_dir,
    )
    return _assign_ids_in_load_order(rows, "row_id", "sheet_row").withColumnRenamed(
        "file_id", "series_id"
    )


def health_records(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read comma- or semicolon-delimited exports of the health study."""
    return _assign_ids_in_load_order(
        health.export_load(spark, files_dir, out_dir, files_dir), "record_id"
    )


def health_forms(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read CSV dumps of the submitted forms. Every file is expected to match the table schema."""
    return read_delimited(spark, files_dir, schema=FORM_SCHEMA, multi_line=True)


def student_panel(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read Latin-1, semicolon-delimited student files."""
    return _assign_ids_in_load_order(
        students.file_load(spark, files_dir, out_dir, files_dir), "row_id"
    )


IMPORTERS_BY_TABLE = {
    "market_quotes": market_quotes,
    "market_sheets": market_sheets,
    "health_records": health_records,
    "health_forms": health_forms,
    "students": student_panel,
}


def _assign_ids_in_load_order(
    records: DataFrame, id_column: str, position_column: str = "record_no"
) -> DataFrame:
    return (
        OrderedGroups.of(records, [], ["file_id", position_column])
        .numbered(id_column, start=1)
        .frame()
        .drop(position_column)
    )
