"""Validation, scoring and prediction logging for submitted forms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tabulark.frames import all_of
from tabulark.functions.text import recode
from tabulark.learning.experiment import LabelModel
from tabulark.learning.mllib import fit_tree
from tabulark.learning.sample import sample_training_rows
from tabulark.learning.store import load_model, save_model
from tabulark.operators.cleaning import rule_violations, null_non_finite
from tabulark.plans.health import models
from tabulark.plans.health.questionnaire import (
    ANSWER_SCHEMA,
    DEFAULT_GOAL,
    FORM_CHOICES,
    FORM_RULES,
    GOAL_BY_LEVEL,
)
from tabulark.plans.health.records import read_records
from tabulark.sources.numbered_log import SequencedLog
from tabulark.sources.sinks import resolve_output_dir
from tabulark.sources.tables import table_exists, read_table

FORM_SCHEMA = (
    f"form_id BIGINT, submitted_at TIMESTAMP_NTZ, patient_name STRING, {ANSWER_SCHEMA}"
)
LOG_SCHEMA = f"log_id BIGINT, form_id BIGINT, patient_name STRING, {ANSWER_SCHEMA}, logged_level STRING, advice STRING"
SUBMISSION_ORDER = ["submitted_at", "form_id"]

_DEFAULT_TREE_DEPTH = 6


def form_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the range and allowed-value rules that each submitted form violates."""
    forms = read_table(spark, data_dir, "health_forms")
    violations = forms.select(
        "form_id", rule_violations(FORM_RULES).alias("broken")
    ).distinct()
    return violations.select(
        "form_id", (size("broken") == 0).alias("is_valid"), "broken"
    )


def log_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append every submitted form, valid or not, to the stored ``prediction_log``, and return all its entries."""
    log = open_prediction_log(spark, data_dir, resolve_output_dir(spark, out_dir))
    log.append(
        normalize_form_answers(read_table(spark, data_dir, "health_forms").distinct()),
        SUBMISSION_ORDER,
    )
    return log.read().drop("advice")


def score_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the valid forms with the model saved in ``model_dir``, and append them to the ``prediction_log``.

    Without ``model_dir``, a shallow tree is first trained on the study records and saved. Returns the logged forms.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    model = load_model(
        spark, model_dir or save_default_model(spark, data_dir, output_dir)
    )
    log = open_prediction_log(spark, data_dir, output_dir)
    log.append(
        score_forms(read_table(spark, data_dir, "health_forms"), model),
        SUBMISSION_ORDER,
    )
    logged_forms = log.read().filter(col("form_id").isNotNull())
    return logged_forms.select(
        "form_id",
        "log_id",
        "patient_name",
        col("logged_level").alias("predicted_level"),
        "advice",
    )


def save_default_model(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Fit a decision tree on the labelled records, save it under ``output_dir``, and return its path.

    The tree is shallow so that training needs few passes over the data.
    """
    experiment = models.prepare(read_records(spark, data_dir))
    training_sample = sample_training_rows(experiment.training_rows(), ["record_id"])
    tree = fit_tree(
        training_sample, max(len(experiment.classes), 2), depth=_DEFAULT_TREE_DEPTH
    )
    save_model(spark, experiment.model(tree), f"{output_dir}/model")
    return f"{output_dir}/model"


def get_prediction_log(spark: SparkSession, path: str) -> SequencedLog:
    """Return the prediction log at ``path``. The log is created on the first append."""
    return SequencedLog(
        spark, path, LOG_SCHEMA, id_column="log_id", source_key="form_id"
    )


def open_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str
) -> SequencedLog:
    """Open the prediction log in ``output_dir``, seeding a new log from the ``health_log`` table if it exists."""
    log = get_prediction_log(spark, f"{output_dir}/prediction_log")
    if table_exists(spark, data_dir, "health_log"):
        log.start_from(read_table(spark, data_dir, "health_log"))
    return log


def score_forms(forms: DataFrame, model: LabelModel) -> DataFrame:
    """Deduplicate and score the valid forms, returning one log entry per form with its predicted level and goal."""
    valid_forms = forms.filter(
        all_of(rule.holds(col(name)) for name, rule in FORM_RULES.items())
    ).distinct()
    level = col("predicted")
    scored_df = model.predict(normalize_form_answers(valid_forms))
    return scored_df.select(
        *forms.columns, level.alias("logged_level"), weight_goal(level).alias("advice")
    )


def normalize_form_answers(forms: DataFrame) -> DataFrame:
    """Map form choices to the study's category values. Unknown choices, NaN and infinite values become null."""
    recoded_columns = {
        name: recode(col(name), choices) for name, choices in FORM_CHOICES.items()
    }
    return null_non_finite(forms).withColumns(recoded_columns)


def weight_goal(level: Column) -> Column:
    """Map an obesity level to its weight goal, falling back to ``DEFAULT_GOAL``."""
    return coalesce(recode(level, GOAL_BY_LEVEL), lit(DEFAULT_GOAL))
