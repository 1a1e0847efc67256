"""Exporting, reloading, imputing and splitting the study's records."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, when

from tabulark.frames import repartition_if_small
from tabulark.functions.formatting import format_fixed
from tabulark.functions.numeric import bmi, finite_or_null, is_finite, truncate
from tabulark.functions.parsing import parse_decimal
from tabulark.functions.text import recode, unquote
from tabulark.learning.base import FEATURES
from tabulark.learning.preparation import fit_preparation
from tabulark.learning.store import save_model
from tabulark.operators import cleaning, metrics
from tabulark.operators.joins import join_group_stats
from tabulark.operators.quantiles import exact_medians
from tabulark.operators.scaling import class_table, min_max_scale
from tabulark.operators.splits import random_split
from tabulark.plans.health.questionnaire import (
    ANSWER_COLUMNS,
    CATEGORICAL_COLUMNS,
    CODED_VALUES,
    FEATURE_SPEC,
    LEVELS,
    NUMERIC_COLUMNS,
    TARGET,
)
from tabulark.sources.delimited import parse_delimited, text_files
from tabulark.sources.records import TextFormat
from tabulark.sources.sinks import export_csv, resolve_output_dir
from tabulark.sources.tables import read_table
from tabulark.sources.uploads import readable_records
from tabulark.storage import materialize, stage

TEST_FRACTION = Fraction(1, 5)

_VALUE_COLUMNS = [*ANSWER_COLUMNS, TARGET]
_EXPORT_INTEGER_COLUMNS = ["age", "fcvc", "ncp", "faf", "tue"]
# Inclusive lower BMI bound of each level after the first.
_BMI_THRESHOLDS = (18.5, 25, 27.5, 30, 35, 40)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the study's records, labelled or not."""
    return read_table(spark, data_dir, "health_records")


def normalize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add an encoded, min-max scaled ``n_`` column after each value column; write a decimal-comma CSV to ``export``."""
    numeric_columns = {name: finite_or_null(col(name)) for name in NUMERIC_COLUMNS}
    integer_columns = {
        name: truncate(numeric_columns[name]) for name in _EXPORT_INTEGER_COLUMNS
    }
    encoded_columns = {
        name: recode(col(name), {value: code for code, value in enumerate(values)})
        for name, values in CODED_VALUES.items()
    }
    records = repartition_if_small(read_records(spark, data_dir)).withColumns(
        numeric_columns | integer_columns
    )
    columns_to_scale = {
        f"n_{name}": encoded_columns.get(name, col(name)) for name in _VALUE_COLUMNS
    }
    formatted_columns = {
        name: format_fixed(col(name), 2, mark=",")
        for name in [*NUMERIC_COLUMNS, *columns_to_scale]
    }
    export_columns = [
        column for name in _VALUE_COLUMNS for column in (name, f"n_{name}")
    ]
    normalized_df = stage(
        min_max_scale(records, columns_to_scale)
        .withColumns(formatted_columns)
        .select("record_id", *export_columns)
    )
    export_csv(
        normalized_df.select(export_columns),
        f"{resolve_output_dir(spark, out_dir)}/export",
    )
    return normalized_df


def export_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load comma- or semicolon-delimited exports, uploaded or in ``files_dir``, as typed records.

    The scaled ``n_`` columns are dropped. Files that are unreadable or lack the label column are listed in the
    ``rejected_files`` table.
    """
    files = text_files(spark, data_dir, "health", files_dir)
    parsed_df = parse_delimited(
        files, _VALUE_COLUMNS, TextFormat(",;"), rename=lower, required=[TARGET]
    )
    records = readable_records(
        parsed_df.withColumns({name: unquote(col(name)) for name in _VALUE_COLUMNS}),
        out_dir,
    )
    return records.withColumns(
        {name: parse_decimal(col(name), comma=True) for name in NUMERIC_COLUMNS}
    )


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing answers with the exact median (numeric) or mode (categorical). The label is never imputed."""
    records = FEATURE_SPEC.clean(read_records(spark, data_dir))
    fill_values = exact_medians(records, NUMERIC_COLUMNS) | cleaning.modes(
        records, CATEGORICAL_COLUMNS
    )
    return cleaning.impute(records, fill_values, count_as="n_filled").select(
        "record_id", *_VALUE_COLUMNS, "n_filled"
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the feature preprocessor on the labelled records, save it as ``preparation``, and transform all records."""
    records = read_records(spark, data_dir)
    preprocessor = fit_preparation(
        records.filter(col(TARGET).isNotNull()), FEATURE_SPEC
    )
    save_model(spark, preprocessor, f"{resolve_output_dir(spark, out_dir)}/preparation")
    return preprocessor.transform(records).select("record_id", "bmi", FEATURES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled record a class index and a balanced class weight."""
    labelled_df = (
        read_records(spark, data_dir)
        .select("record_id", TARGET)
        .filter(col(TARGET).isNotNull())
    )
    weighted_df = join_group_stats(
        labelled_df, class_table(labelled_df, TARGET), [TARGET]
    )
    return weighted_df.select("record_id", TARGET, "class_no", "class_weight")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 20% holdout of the labelled records, stratified by obesity level."""
    records = read_records(spark, data_dir).select("record_id", TARGET)
    return random_split(
        records, "record_id", TEST_FRACTION, [TARGET]
    ).withColumnRenamed("n_test", "class_test_rows")


def baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full confusion matrix of the BMI-only baseline that classifiers are compared against."""
    return metrics.confusion_matrix(
        _count_bmi_rule_outcomes(read_records(spark, data_dir))
    )


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BMI-only baseline's precision, recall and F-score per class, with macro and weighted averages."""
    return metrics.classification_report(
        _count_bmi_rule_outcomes(read_records(spark, data_dir))
    )


def classify_bmi(bmi_value: Column) -> Column:
    """Map a body mass index to an obesity level using fixed thresholds."""
    level_cases = [
        when(bmi_value < threshold, level)
        for threshold, level in zip(_BMI_THRESHOLDS, LEVELS)
    ]
    return coalesce(*level_cases, lit(LEVELS[-1]))


def _count_bmi_rule_outcomes(records: DataFrame) -> DataFrame:
    height, weight = col("height"), col("weight")
    valid_records = records.filter(
        is_finite(height) & is_finite(weight) & (height > 0) & (weight > 0)
    )
    predictions = valid_records.withColumn("by_rule", classify_bmi(bmi(weight, height)))
    return materialize(metrics.count_outcomes(predictions, TARGET, "by_rule"))
