"""Shared storage for intermediate results, and filesystem operations that Spark has no API for."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_staged_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("staged")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder. On a cluster the setting is required, because
    a folder on one machine would be out of the executors' reach and would be lost with that machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and posixpath.normpath(
            urlsplit(configured_dir).path
        ) + "/" not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabulark-"))
        return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint that survives executor loss.

    Intended for aggregates reused by several downstream steps. Use :func:`stage` for tables as large as their input.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so downstream steps benefit from column pruning."""
    path = new_temp_path(df.sparkSession, "stage")
    df.write.parquet(path)
    _staged_paths.get([]).append((df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete only the data that :func:`stage` wrote inside the ``with`` block.

    Results needed afterwards must be written elsewhere or collected before the block exits.
    """
    token = _staged_paths.set(cleanup_paths := [])
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for spark, path in cleanup_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Storage errors propagate rather than being treated as a missing path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files in a directory recursively."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if ``target`` already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
