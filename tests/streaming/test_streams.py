"""All streaming input rows, including patient records, are synthetic test data."""

import datetime
from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabulark import storage
from tabulark.learning.store import load_model
from tabulark.plans.health.forms import (
    get_prediction_log,
    save_default_model,
    score_forms,
)
from tabulark.streaming.arrivals import FileStreamSource
from tabulark.streaming.forms import start_form_scoring
from tabulark.streaming.interviews import (
    start_interview_ingestion,
    read_ingested_interviews,
)
from tests.support import collect_rows

ANSWERS = {
    **dict.fromkeys(["family_history", "favc", "caec", "smoke", "scc", "calc"], "Não"),
    **dict.fromkeys(["fcvc", "ncp", "ch2o", "faf", "tue"], 2.0),
    "gender": "Feminino",
    "mtrans": "Outros",
    "age": 30.0,
    "height": 1.7,
}


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arriving").mkdir()
    return FileStreamSource(
        str(tmp_path / "arriving"), str(tmp_path / "checkpoint"), files_per_batch=1
    )


@pytest.fixture
def arrive(small_dir, arrivals):
    file_counter = count()

    def write_source_file(table_name, rows):
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{small_dir}/{table_name}.parquet")
        )
        pq.write_table(table, f"{arrivals.source_dir}/{next(file_counter)}.parquet")

    return write_source_file


def test_forms_are_logged_exactly_once_after_crash_and_checkpoint_loss(
    spark, small_dir, arrivals, arrive, tmp_path, monkeypatch
):
    def make_form(form_id, day, weight):
        return {
            **ANSWERS,
            "form_id": form_id,
            "submitted_at": datetime.datetime(2025, 1, day),
            "weight": weight,
        }

    def run_stream(source=arrivals):
        start_form_scoring(spark, source, model_dir, log.path).awaitTermination()

    def rename_then_crash(*args, rename=storage.rename):
        rename(*args)
        raise OSError("made-up crash before the batch is committed")

    model_dir = save_default_model(spark, small_dir, str(tmp_path))
    log = get_prediction_log(spark, f"{tmp_path}/log")
    arrive(
        "health_forms",
        [
            make_form(5, 9, 130.0),
            make_form(6, 8, 60.0),
            make_form(6, 8, 60.0),
            make_form(7, 8, 999.0),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "rename", rename_then_crash)
        run_stream()
    arrive("health_forms", [make_form(5, 9, 130.0), make_form(1, 1, 80.0)])
    run_stream()
    run_stream(
        replace(arrivals, checkpoint_dir=f"{tmp_path}/another", files_per_batch=5)
    )

    assert collect_rows(log.read().select("log_id", "form_id"), "log_id") == [
        (1, 6),
        (2, 5),
        (3, 1),
    ]
    batch_scored_df = score_forms(
        spark.read.parquet(arrivals.source_dir), load_model(spark, model_dir)
    )
    columns = ["form_id", "mtrans", "logged_level", "advice"]
    assert collect_rows(log.read().select(columns), "form_id") == collect_rows(
        batch_scored_df.select(columns), "form_id"
    )


def test_uploads_are_ingested_exactly_once_across_restarts(
    spark, arrivals, arrive, tmp_path
):
    def make_upload(file_id, content, folder="survey"):
        return {
            "file_id": file_id,
            "folder": folder,
            "file_name": "month.csv",
            "file_bytes": content,
        }

    batches = [
        [
            make_upload(1, b"record_id,answer_1\n4,01\n"),
            make_upload(2, b"record_id\n9\n", "health"),
        ],
        [make_upload(3, b"answer_1,record_id\r\n\r\n2.50,4\r\n"), make_upload(4, b"")],
        [],
    ]
    for files in batches:
        arrive("landing_files", files)
        start_interview_ingestion(
            spark, arrivals, f"{tmp_path}/table"
        ).awaitTermination()
    records_df, rejected_df = read_ingested_interviews(spark, f"{tmp_path}/table")
    assert collect_rows(
        records_df.select("file_id", "record_no", "record_id", "answer_1"), "file_id"
    ) == [
        (1, 1, 4, "1"),
        (3, 1, 4, "2.5"),
    ]
    assert collect_rows(rejected_df) == [(4, "month.csv: empty file")]


def make_quote(quote_id, series_id, day_offset, price):
    trade_date = datetime.date(2024, 1, 1) + datetime.timedelta(day_offset)
    return {
        "quote_id": quote_id,
        "series_id": series_id,
        "trade_date": trade_date,
        "last_price": price,
    }
