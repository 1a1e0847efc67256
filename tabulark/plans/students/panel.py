"""Load, cast and reshape the wide-format panel of student assessments.

``inde_<year>`` is the overall score. The indicators are ``iaa`` (self-rating), ``ida`` (performance), ``ieg``
(engagement), ``ips`` (psychosocial), ``ipp`` (psychopedagogical), ``ipv`` (turning point) and ``ian`` (level
adequacy). ``ra`` is the student ID and ``fase`` is the learning group.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, translate, when

from tabulark.frames import cached, cols, repartition_if_small
from tabulark.functions.numeric import (
    finite_or_null,
    row_non_null_count,
    row_stddev,
    row_mean,
)
from tabulark.functions.parsing import parse_decimal, parse_whole
from tabulark.operators import splits
from tabulark.operators.reshape import to_long, to_wide
from tabulark.sources.delimited import parse_delimited, text_files
from tabulark.sources.records import TextFormat
from tabulark.sources.sinks import publish_tables
from tabulark.sources.tables import read_table
from tabulark.sources.uploads import readable_records

YEARLY_SCORE_COLUMNS = {year: f"inde_{year}" for year in (2022, 2023, 2024)}
SCORE_COLUMNS = [
    *YEARLY_SCORE_COLUMNS.values(),
    "iaa",
    "ida",
    "ieg",
    "ips",
    "ipp",
    "ipv",
    "ian",
]
REMARK_COLUMNS = ["destaque_ieg", "destaque_ida"]
STUDENT_KEY = ["ra", "fase"]
INTEGER_SCORES = range(11)
TEST_FRACTION = Fraction(3, 10)

# Result tables of an analysis, keyed by name. The first entry is the main table.
Tables = dict[str, DataFrame]

_INTEGER_COLUMNS = ["idade", "atingiu_pv", "defasagem"]
_FILE_COLUMNS = [
    *STUDENT_KEY,
    "idade",
    "sexo",
    "ie",
    *SCORE_COLUMNS,
    "atingiu_pv",
    "defasagem",
    *REMARK_COLUMNS,
]


def cast_scores(students: DataFrame) -> DataFrame:
    """Cast string or numeric score columns to double. Invalid values become null."""
    return students.withColumns(
        {
            name: (
                parse_decimal(col(name), comma=True)
                if dtype == "string"
                else finite_or_null(col(name).cast("double"))
            )
            for name, dtype in students.dtypes
            if name in SCORE_COLUMNS
        }
    )


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the assessments and cast the score columns to double."""
    return cast_scores(read_table(spark, data_dir, "students"))


def run_panel_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    columns: Sequence[str],
    build_tables: Callable[[DataFrame], Tables],
) -> DataFrame:
    """Cast and cache the available ``columns``, run the analysis, publish its tables and return the main one."""
    students = read_table(spark, data_dir, "students")
    with cached(
        cast_scores(
            repartition_if_small(
                students.select([name for name in columns if name in students.columns])
            )
        )
    ) as panel:
        return next(iter(publish_tables(build_tables(panel), out_dir).values()))


def overall_score() -> Column:
    """Return the row-wise mean of the non-null yearly scores."""
    return row_mean(cols(YEARLY_SCORE_COLUMNS.values()))


def unpivot_yearly_scores(panel: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per assessment and ``year``, with that year's ``score``."""
    return to_long(
        panel,
        id_cols,
        "year",
        {year: {"score": name} for year, name in YEARLY_SCORE_COLUMNS.items()},
    )


def average_yearly_scores(panel: DataFrame) -> DataFrame:
    """Average each yearly score across assessments, returning one row per student and group."""
    return to_wide(
        unpivot_yearly_scores(panel, STUDENT_KEY),
        STUDENT_KEY,
        "year",
        "score",
        YEARLY_SCORE_COLUMNS,
    )


def file_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load Latin-1, semicolon-separated student files from uploads or ``files_dir`` into one typed panel.

    Empty files are listed in the ``rejected_files`` table.
    """

    def normalise_header(header: Column) -> Column:
        return when(header == "N_Atingiu PV", "atingiu_pv").otherwise(
            translate(lower(header), " ", "_")
        )

    files = text_files(spark, data_dir, "students", files_dir)
    parsed_df = parse_delimited(
        files, _FILE_COLUMNS, TextFormat(";", "iso-8859-1"), rename=normalise_header
    )
    records = readable_records(parsed_df, out_dir)
    integer_cols = {
        name: parse_whole(col(name), "int", comma=True) for name in _INTEGER_COLUMNS
    }
    return cast_scores(records).withColumns(integer_cols)


def scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three yearly scores to one row per assessment and year, keeping null scores."""
    return unpivot_yearly_scores(
        read_panel(spark, data_dir), ["row_id", *STUDENT_KEY]
    ).select("row_id", "year", *STUDENT_KEY, "score")


def scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student and group with the yearly scores, their mean and their standard deviation."""
    score_cols = cols(YEARLY_SCORE_COLUMNS.values())
    stats = {
        "n_years": row_non_null_count(score_cols),
        "mean_score": row_mean(score_cols),
        "sd_score": row_stddev(score_cols),
    }
    wide_df = average_yearly_scores(read_panel(spark, data_dir)).withColumns(stats)
    return wide_df.withColumnsRenamed(
        {name: f"score_{year}" for year, name in YEARLY_SCORE_COLUMNS.items()}
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic split that holds out exactly 30% of the assessments, rounded up."""
    return splits.random_split(
        read_table(spark, data_dir, "students").select("row_id"),
        "row_id",
        TEST_FRACTION,
    )
