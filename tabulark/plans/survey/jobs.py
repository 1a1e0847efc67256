"""Jobs that consolidate, profile and aggregate the monthly batches of a household survey."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tabulark.frames import alias_columns
from tabulark.functions.parsing import (
    canonical_code,
    code_sort_key,
    parse_decimal,
    parse_whole,
)
from tabulark.operators import summaries
from tabulark.operators.cleaning import null_non_finite
from tabulark.operators.reshape import find_matching_columns, union_by_name
from tabulark.sources.delimited import parse_delimited, text_files
from tabulark.sources.records import Folder, TextFormat
from tabulark.sources.sinks import (
    publish_tables,
    export_csv,
    resolve_output_dir,
    overwrite_table,
)
from tabulark.sources.tables import read_table
from tabulark.sources.uploads import readable_records

MONTHLY_TABLES = ("survey_sep", "survey_oct", "survey_nov")

_INTEGER_COLUMN_TYPES = {
    "record_id": "bigint",
    "household_id": "bigint",
    "survey_month": "int",
    "region_code": "int",
    "age_years": "int",
}
_FILE_ANSWER_COLUMNS = [f"answer_{number}" for number in range(1, 7)]


def consolidate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[str] = MONTHLY_TABLES,
) -> DataFrame:
    """Union the monthly batches, normalise their answer codes and overwrite the ``interviews`` table.

    Also writes the same rows as a CSV ``export``, and a ``profile`` of the combined data before normalisation.
    """
    raw_df = _read_monthly_tables(spark, data_dir, months)
    answer_cols = [
        canonical_code(col(name)).alias(name) for name in _get_answer_columns(raw_df)
    ]
    normalised_df = null_non_finite(raw_df).select(
        *_INTEGER_COLUMN_TYPES, *answer_cols, "sample_weight"
    )
    target_dir = resolve_output_dir(spark, out_dir)
    interviews = overwrite_table(
        normalised_df, f"{target_dir}/interviews", partition_by=["survey_month"]
    )
    export_csv(interviews, f"{target_dir}/export")
    publish_tables({"profile": summaries.profile(raw_df)}, target_dir)
    return interviews


def profile(
    spark: SparkSession, data_dir: str, months: Sequence[str] = MONTHLY_TABLES
) -> DataFrame:
    """Return the row count of the combined batches, and each column's type and count of non-missing values."""
    return summaries.profile(_read_monthly_tables(spark, data_dir, months))


def code_counts(
    spark: SparkSession, data_dir: str, months: Sequence[str] = MONTHLY_TABLES
) -> DataFrame:
    """Count and rank the answer codes per month and question, excluding non-numeric answers."""
    raw_df = _read_monthly_tables(spark, data_dir, months)
    group_cols = ["survey_month", "question"]
    answers = raw_df.unpivot(
        "survey_month", _get_answer_columns(raw_df), "question", "answer"
    )
    # Pre-aggregate so that each raw value is normalised once per group rather than once per interview.
    raw_counts = (
        answers.groupBy(*group_cols, "answer")
        .count()
        .withColumn("code", canonical_code(col("answer")))
    )
    counts = summaries.value_counts(
        raw_counts,
        "code",
        group_cols,
        weight="count",
        tiebreak=code_sort_key(col("code")),
    )
    return counts.withColumnRenamed("n_values", "n_codes")


def distinct_approx(
    spark: SparkSession, data_dir: str, months: Sequence[str] = MONTHLY_TABLES
) -> DataFrame:
    """Estimate the number of distinct people and households per region using fixed-size sketches."""
    id_cols = {"people": "record_id", "households": "household_id"}
    estimates = {
        name: summaries.estimate_distinct_count(col(id_col))
        for name, id_col in id_cols.items()
    }
    by_region = (
        _read_monthly_tables(spark, data_dir, months)
        .filter(col("region_code").isNotNull())
        .groupBy("region_code")
    )
    return by_region.agg(count("*").alias("n_rows"), *alias_columns(estimates))


def file_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load monthly files of any layout from uploads or ``files_dir`` as typed interview records.

    Unreadable files are listed in the ``rejected_files`` table.
    """
    return readable_records(
        parse_interviews(text_files(spark, data_dir, "survey", files_dir)), out_dir
    )


def parse_interviews(files: DataFrame | Folder) -> DataFrame:
    """Parse batch or streaming uploads into typed interviews with normalised codes, reporting errors in ``problem``."""
    typed_cols = {
        **{
            name: parse_whole(col(name), dtype)
            for name, dtype in _INTEGER_COLUMN_TYPES.items()
        },
        **{name: canonical_code(col(name)) for name in _FILE_ANSWER_COLUMNS},
        "sample_weight": parse_decimal(col("sample_weight")),
    }
    return parse_delimited(files, list(typed_cols), TextFormat()).withColumns(
        typed_cols
    )


def _read_monthly_tables(
    spark: SparkSession, data_dir: str, months: Sequence[str]
) -> DataFrame:
    return union_by_name(read_table(spark, data_dir, name) for name in months)


def _get_answer_columns(df: DataFrame) -> list[str]:
    return sorted(find_matching_columns(df, "^answer_"))
