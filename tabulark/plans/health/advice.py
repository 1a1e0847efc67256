"""Summaries and generated advice for patients in the health log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    translate,
    when,
)

from tabulark.functions.formatting import format_fields, format_fixed
from tabulark.functions.text import recode
from tabulark.operators.generation import MakeModel, generate_text
from tabulark.plans.health.forms import weight_goal
from tabulark.plans.health.questionnaire import ANSWER_COLUMNS, NUMERIC_COLUMNS
from tabulark.sources.numbered_log import SequencedLog
from tabulark.sources.sinks import publish_tables, resolve_output_dir
from tabulark.sources.tables import read_table

ADVICE_SCHEMA = "advice_id BIGINT, log_id BIGINT, advice STRING, advice_text STRING, text_model STRING"

# Placeholders used in summaries for a null name and for any other null field.
_DEFAULT_PATIENT_NAME = "Usuário"
_MISSING_VALUE_TEXT = "Não especificado"
_DECIMALS = {"height": 2, "weight": 1}

_PROMPT_INSTRUCTION = (
    "Draft a note for the clinician who looks after this patient. Propose concrete steps on eating, movement and "
    "daily routine that serve the stated goal, and base each on one of the patient's answers."
)
_GOAL_DESCRIPTIONS = {
    "maintain": "keep a healthy weight and strengthen good habits",
    "reduce": "bring the weight down through healthier habits",
    "lose_steadily": "lose weight at a steady, sustainable pace",
    "lose": "lose weight",
}
_ANSWER_LABELS = {
    "height": "height in metres",
    "weight": "weight in kilograms",
    "family_history": "obesity in the family",
    "favc": "often eats rich food",
    "fcvc": "vegetables, from 1 (rarely) to 3 (always)",
    "ncp": "meals a day",
    "caec": "snacks",
    "smoke": "smokes",
    "ch2o": "water, from 1 (little) to 3 (plenty)",
    "scc": "counts calories",
    "faf": "exercise, from 0 (none) to 3 (most days)",
    "tue": "screen time, from 0 (little) to 2 (much)",
    "calc": "alcohol",
    "mtrans": "usual transport",
}
# Rule-based advice: maps each SQL predicate on the answers to the recommendation it triggers.
_RECOMMENDATION_RULES = {
    "logged_level = 'Insufficient_Weight'": "The weight is low: look for a cause before changing the diet.",
    "favc = 'yes' AND advice != 'maintain'": "Rich food is frequent: keep it to one meal a week.",
    "fcvc < 2.5": "Vegetables are often missing: fill half the plate with them at two meals a day.",
    "ncp < 2.5": "Meals are few: settle on three at regular times.",
    "caec IN ('Frequently', 'Always')": "Snacks are frequent: plan one a day, of fruit or nuts.",
    "ch2o < 1.5": "Little water is drunk: add a glass to every meal.",
    "faf < 1.5": "Exercise is rare: build up to a brisk half-hour walk on five days a week.",
    "tue >= 1.5": "Screen time is long: get up and move every hour.",
    "calc IN ('Frequently', 'Always')": "Alcohol is frequent: keep most days of the week free of it.",
    "smoke = 'yes'": "The patient smokes: offer help with stopping.",
    "mtrans IN ('Automobile', 'Motorbike')": "Most trips are driven: walk or cycle the short ones.",
    "family_history = 'yes'": "Obesity runs in the family: check blood pressure and blood sugar yearly.",
    "true": "Review weight and habits with the clinician in three months.",
}


def advice_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-line summary with the weight goal for each log entry, using placeholders for null fields."""
    entries = read_table(spark, data_dir, "health_log").withColumn(
        "advice", weight_goal(col("logged_level"))
    )
    details = format_fields(
        {"goal": col("advice"), **_format_answers()}, _MISSING_VALUE_TEXT
    )
    summary = concat_ws(
        "; ",
        coalesce("patient_name", lit(_DEFAULT_PATIENT_NAME)),
        coalesce(_format_level(), lit(_MISSING_VALUE_TEXT)),
        details,
    )
    return entries.select("log_id", "advice", summary.alias("brief"))


def advice_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    make_model: MakeModel = None,
) -> DataFrame:
    """Generate advice for each logged prediction with a text model, append it to ``advice_log``, and return the log.

    Patient names are never sent to the model. Entries that already have advice are skipped. Requests that fail after
    retries are written to ``failed_requests`` instead of the log, so the next run retries them. Without a model, the
    advice falls back to a template with the goal and the recommendation of each matching rule.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    log = SequencedLog(
        spark,
        f"{output_dir}/advice_log",
        ADVICE_SCHEMA,
        id_column="advice_id",
        source_key="log_id",
    )
    pending_df = log.unlogged(read_table(spark, data_dir, "health_log"))
    prompt_fields = {
        "goal": recode(col("advice"), _GOAL_DESCRIPTIONS),
        "predicted level": _format_level(),
        **{
            _ANSWER_LABELS.get(name, name): formatted
            for name, formatted in _format_answers().items()
        },
    }
    with_goal_df = pending_df.withColumn("advice", weight_goal(col("logged_level")))
    recommendations = [
        when(expr(condition), text) for condition, text in _RECOMMENDATION_RULES.items()
    ]
    template = concat_ws(
        "\n- ", format_string("Goal: %s.", prompt_fields["goal"]), *recommendations
    )
    prompt_context = format_fields(prompt_fields, "not given", "\n")
    generated_df = generate_text(
        with_goal_df, lit(_PROMPT_INSTRUCTION), prompt_context, template, make_model
    )
    publish_tables(
        {
            "failed_requests": generated_df.filter(col("error").isNotNull()).select(
                "log_id", "error"
            )
        },
        output_dir,
    )
    advice_df = generated_df.filter(col("error").isNull()).withColumnRenamed(
        "text", "advice_text"
    )
    log.append(
        advice_df.select("log_id", "advice", "advice_text", "text_model"),
        order=["log_id"],
    )
    return log.read()


def _format_level() -> Column:
    return translate("logged_level", "_", " ")


def _format_answers() -> dict[str, Column]:
    return {
        name: (
            format_fixed(col(name), _DECIMALS.get(name, 0))
            if name in NUMERIC_COLUMNS
            else col(name)
        )
        for name in ANSWER_COLUMNS
    }
