import pandas as pd
import pytest

from tabulark.cli import DOMAINS, main
from tabulark.plans import health, market, students
from tabulark.sources.sinks import export_csv
from tests.support import collect_rows, read_published_pandas


def test_a_job_runs_with_its_own_options(spark, small_dir, tmp_path):
    main(
        [
            "students",
            "report_run",
            "--data-dir",
            small_dir,
            "--out-dir",
            str(tmp_path),
            "--names",
            "distribution",
        ]
    )
    assert read_published_pandas(tmp_path, "result")[
        ["analysis", "status"]
    ].values.tolist() == [["distribution", "done"]]
    assert len(read_published_pandas(tmp_path, "distribution/histogram")) == 20


@pytest.mark.parametrize(
    ("folder", "table_name", "job"),
    [
        ("market", "market_sheets", market.clean),
        ("health", "health_records", health.class_weights),
    ],
)
def test_imported_files_feed_the_jobs(
    spark, medium_dir, tmp_path, folder, table_name, job
):
    (tmp_path / "raw").mkdir()
    for file in (
        pd.read_parquet(f"{medium_dir}/landing_files.parquet")
        .query("folder == @folder")
        .itertuples()
    ):
        (tmp_path / "raw" / file.file_name).write_bytes(file.file_bytes)
    main(
        [
            "import",
            table_name,
            "--files-dir",
            str(tmp_path / "raw"),
            "--data-dir",
            str(tmp_path),
        ]
    )
    keys = [row[0] for row in job(spark, str(tmp_path)).collect()]
    assert len(set(keys)) == len(keys) > 20


def test_dumped_forms_are_imported_with_their_types(spark, small_dir, tmp_path):
    export_csv(
        spark.read.parquet(f"{small_dir}/health_forms.parquet"), str(tmp_path / "raw")
    )
    main(
        [
            "import",
            "health_forms",
            "--files-dir",
            str(tmp_path / "raw"),
            "--data-dir",
            str(tmp_path),
        ]
    )
    imported, given = (
        health.form_validation(spark, folder) for folder in (str(tmp_path), small_dir)
    )
    assert collect_rows(imported, "form_id") == collect_rows(given, "form_id")


@pytest.mark.parametrize("subject", DOMAINS)
def test_help_lists_every_job(subject, capsys):
    with pytest.raises(SystemExit):
        main([subject, "--help"])
    shown = capsys.readouterr().out
    assert all(name in shown for name in DOMAINS[subject].__all__)
