"""Streaming job that scores incoming health forms and logs the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabulark.learning.store import load_model
from tabulark.plans.health.forms import (
    FORM_SCHEMA,
    SUBMISSION_ORDER,
    get_prediction_log,
    score_forms,
)
from tabulark.streaming.arrivals import FileStreamSource


def start_form_scoring(
    spark: SparkSession, source: FileStreamSource, model_dir: str, log_dir: str
) -> StreamingQuery:
    """Validate and score each incoming form with the saved model, and log it exactly once with a sequential id.

    Forms are deduplicated against the log itself, so no watermark is needed, duplicates are detected however late
    they arrive, and no state accumulates in executor memory.
    """
    model = load_model(spark, model_dir)

    def log_batch(forms: DataFrame, _batch_id: int) -> None:
        get_prediction_log(forms.sparkSession, log_dir).append(
            score_forms(forms, model), SUBMISSION_ORDER
        )

    return source.start(
        source.read(spark, FORM_SCHEMA).writeStream.foreachBatch(log_batch)
    )
