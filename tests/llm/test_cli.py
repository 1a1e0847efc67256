from tabulark.cli import main
from tabulark.llm import jobs
from tests.support import read_published_pandas


def test_cli_runs_corpus_job(spark, small_dir, tmp_path):
    dir_args = [
        "--data-dir",
        small_dir,
        "--out-dir",
        str(tmp_path),
        "--archive-dir",
        str(tmp_path / "archives"),
    ]
    main(["corpus", "archive_round_trip", *dir_args], {"corpus": jobs})
    assert (
        len(read_published_pandas(tmp_path, "result"))
        == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    )
    assert list((tmp_path / "archives").glob("*.warc.zst"))
