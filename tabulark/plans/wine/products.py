"""Product-by-year matrices in which each total row precedes its child rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tabulark.functions.text import null_if_empty, squeeze_spaces
from tabulark.operators.ordered import OrderedGroups
from tabulark.operators.reshape import to_long
from tabulark.sources.delimited import parse_year_matrices, text_files, unfold_years
from tabulark.sources.records import TextFormat
from tabulark.sources.tables import read_table
from tabulark.sources.uploads import readable_records

YEARS = range(1970, 2024)

_SHEET_KEY = ["district_id", "sheet_kind"]
_CHILD_CODE_PATTERN = r"\A[a-z]{2}_"


def product_files_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load semicolon-separated product files from uploads or ``files_dir`` as one row per input line and year.

    Unreadable files are listed in the ``rejected_files`` table.
    """
    files = text_files(spark, data_dir, "wine_products", files_dir)
    label_cols = ["control_code", "product_name"]
    records = readable_records(
        parse_year_matrices(files, ["line", *label_cols], ["amount"], TextFormat(";")),
        out_dir,
    )
    cleaned_df = records.withColumn(
        "product_name", null_if_empty(squeeze_spaces(col("product_name")))
    )
    return unfold_years(cleaned_df, label_cols, ["amount"])


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per input line and year, with the name of each product's parent total as its ``category``."""
    products = _with_parents(read_table(spark, data_dir, "wine_products"))
    label_cols = [*_SHEET_KEY, "parent_row_id", "category", "product", "is_total"]
    long_df = to_long(
        products,
        ["row_id", *label_cols],
        "year",
        {year: {"amount": f"y{year}"} for year in YEARS},
    )
    return long_df.select("row_id", "year", *label_cols, "amount")


def total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly totals that differ from the sum of their child rows. Nulls are treated as 0."""
    products = read_table(spark, data_dir, "wine_products")
    by_parent = (
        _with_parents(products)
        .filter(~col("is_total"))
        .groupBy(col("parent_row_id").alias("row_id"))
    )
    # Aggregate the child rows in wide format so that only the total rows need to be unpivoted.
    sums = by_parent.agg(
        count("*").alias("n_children"),
        *[F.sum(f"y{year}").alias(f"sum{year}") for year in YEARS],
    )
    cols_by_year = {
        year: {"stated": f"y{year}", "children_sum": f"sum{year}"} for year in YEARS
    }
    long_df = to_long(
        products.join(sums, "row_id"),
        ["row_id", *_SHEET_KEY, "n_children"],
        "year",
        cols_by_year,
    )
    comparison_df = long_df.fillna(0, ["stated", "children_sum"]).select(
        "row_id",
        "year",
        *_SHEET_KEY,
        "n_children",
        "stated",
        "children_sum",
        (col("stated") - col("children_sum")).alias("difference"),
    )
    return comparison_df.filter(col("difference") != 0)


def _with_parents(products: DataFrame) -> DataFrame:
    is_child = coalesce(col("control_code").rlike(_CHILD_CODE_PATTERN), lit(False))
    flagged_df = products.withColumns(
        {"is_total": ~is_child, "product": squeeze_spaces(col("product_name"))}
    )
    # Forward-fill the ID and name as one struct, so that a total with a null name doesn't inherit an earlier name.
    parent = when(col("is_total"), struct("row_id", "product"))
    filled_df = (
        OrderedGroups.of(flagged_df, _SHEET_KEY, ["line_no", "row_id"])
        .filled({"parent": parent})
        .frame()
    )
    return filled_df.withColumns(
        {"parent_row_id": col("parent.row_id"), "category": col("parent.product")}
    )
