from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tabulark import storage
from tabulark.frames import run_concurrently
from tabulark.sources.numbered_log import SequencedLog
from tabulark.sources.sinks import publish, read_published, overwrite_table
from tests.support import collect_rows

ROW_SCHEMA = "source BIGINT, note STRING"


@pytest.fixture
def log(spark, tmp_path):
    return SequencedLog(
        spark, str(tmp_path / "log"), f"id BIGINT, {ROW_SCHEMA}", "id", "source"
    )


def test_new_log_starts_ids_at_one_and_deduplicates_appends(log, table):
    log.append(table([(5, "b"), (9, "a")], ROW_SCHEMA), order=["note"])
    log.append(table([(5, "b"), (7, "c")], ROW_SCHEMA), order=["note"])
    log.append(table([(7, "c")], ROW_SCHEMA), order=["note"])
    assert collect_rows(log.read(), "id") == [(1, 9, "a"), (2, 5, "b"), (3, 7, "c")]


def test_id_sequence_continues_after_seeded_entries(log, table, tiny_blocks):
    for _ in range(2):
        log.start_from(table([(2**40, "old")], "id BIGINT, note STRING"))
    log.append(
        table([(source, "new") for source in range(50)], ROW_SCHEMA), order=["source"]
    )
    assert collect_rows(log.read(), "id") == [
        (2**40, None, "old"),
        *[(2**40 + 1 + n, n, "new") for n in range(50)],
    ]


def test_interrupted_append_commits_no_rows(log, table, monkeypatch):
    def fail_rename(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "rename", fail_rename)
        log.append(table([(1, "a")], ROW_SCHEMA), order=["source"])
    assert log.read().isEmpty()
    log.append(table([(1, "a")], ROW_SCHEMA), order=["source"])
    assert collect_rows(log.read()) == [(1, 1, "a")]


def test_corrupt_log_raises_instead_of_resetting_ids(log, table, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part.parquet").write_bytes(b"made-up damage")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        log.append(table([(1, "a")], ROW_SCHEMA), order=["source"])


def test_appending_higher_keys_skips_existing_parts_and_cleans_up_staged_data(
    spark, log, table, tmp_path
):
    log.append(table([(1, "a"), (2, "b")], ROW_SCHEMA), order=["source"])
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "log").rglob("*.parquet")
    }
    staged_before = storage.list_dir(spark, storage.get_shared_dir(spark))
    for file in original_contents:
        file.write_bytes(b"made-up damage, on which any read would fail")
    log.append(table([(3, "c")], ROW_SCHEMA), order=["source"])
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_rows(log.read().select("id", "source"), "id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert set(storage.list_dir(spark, storage.get_shared_dir(spark))) <= set(
        staged_before
    )


def test_ignores_partially_moved_part(spark, log, table, tmp_path):
    publish(table([(1, "whole")], ROW_SCHEMA), f"{tmp_path}/table")
    publish(table([(1, "half")], ROW_SCHEMA), f"{tmp_path}/table")
    log.append(table([(1, "half")], ROW_SCHEMA), order=["source"])
    for subdir in ("table/run=2", "log"):
        next((tmp_path / subdir).rglob("*.parquet")).unlink()
    assert collect_rows(read_published(spark, f"{tmp_path}/table")) == [(1, "whole")]
    log.append(table([(1, "again")], ROW_SCHEMA), order=["source"])
    assert collect_rows(log.read()) == [(1, 1, "again")]


def test_scratch_space_removes_only_data_staged_in_its_scope(spark):
    outer_df = storage.stage(spark.range(1))
    with storage.scratch_space():
        [inner_df] = run_concurrently(spark, storage.stage, [spark.range(1)])
    assert [
        storage.exists(spark, df.inputFiles()[0]) for df in (outer_df, inner_df)
    ] == [True, False]


def test_republishing_retains_previous_run(spark, table, tmp_path):
    assert read_published(spark, str(tmp_path)) is None
    for note in ("old", "new"):
        publish(table([(1, note)], ROW_SCHEMA), str(tmp_path))
    assert collect_rows(read_published(spark, str(tmp_path))) == [(1, "new")]
    assert collect_rows(spark.read.parquet(str(tmp_path)), "run") == [
        (1, "old", 1),
        (1, "new", 2),
    ]


def test_overwrite_drops_existing_partitions(table, tmp_path):
    overwrite_table(
        table([(1, "old")], ROW_SCHEMA), str(tmp_path), partition_by=["source"]
    )
    assert collect_rows(
        overwrite_table(
            table([(2, "new")], ROW_SCHEMA), str(tmp_path), partition_by=["source"]
        )
    ) == [(2, "new")]


def test_overwrite_can_read_from_target_and_archives_previous_rows(
    spark, table, tmp_path
):
    stored_df = overwrite_table(
        table([(1, "a"), (2, "b"), (3, "c")], ROW_SCHEMA), f"{tmp_path}/rows"
    )
    for min_source in (2, 3):
        stored_df = overwrite_table(
            stored_df.filter(f"source >= {min_source}"), f"{tmp_path}/rows/"
        )
    assert collect_rows(stored_df) == [(3, "c")]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/rows.replaced").groupBy("run").count(), "run"
    ) == [(1, 3), (2, 2)]


def test_failed_overwrite_leaves_table_unchanged(spark, table, tmp_path):
    overwrite_table(table([(1, "old")], ROW_SCHEMA), f"{tmp_path}/rows")
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_table(
            spark.range(1).selectExpr("string(raise_error('made-up failure')) AS note"),
            f"{tmp_path}/rows",
        )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/rows")) == [(1, "old")]


def test_stage_writes_to_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get(storage.CHECKPOINT_SETTING)
        in storage.stage(spark.range(1)).inputFiles()[0]
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(session)
