"""Writers for results, exports and stored tables.

Published results are versioned: each run adds a ``run=<number>`` directory and leaves earlier runs unchanged. The two
overwriting writers, :func:`export_csv` and :func:`overwrite_table`, archive the previous output next to the new
directory as ``<name>.replaced/run=<number>``. No writer deletes data.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabulark import storage
from tabulark.frames import run_concurrently

log = logging.getLogger(__name__)

_RUN_PREFIX = "run="
_COMMIT_MARKER = "_COMMITTED"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new path in the shared checkpoint directory."""
    return out_dir or storage.new_temp_path(spark, "output")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next run of the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    run = get_next_run(spark, path)
    append_part(df, path, run)
    log.info("Wrote %s/%s", path, run)
    return spark.read.schema(df.schema).parquet(f"{path}/{run}")


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest committed run of the table at ``path``, or return None if there is none."""
    run = get_latest_run(spark, path)
    return spark.read.parquet(f"{path}/{run}") if run else None


def get_latest_run(spark: SparkSession, path: str) -> str | None:
    """Return the name of the latest committed run of the table at ``path``, or None if there is none."""
    runs = [
        f"{_RUN_PREFIX}{number}"
        for number in sorted(_list_run_numbers(spark, path), reverse=True)
    ]
    return next(
        (run for run in runs if read_part_metadata(spark, f"{path}/{run}") is not None),
        None,
    )


def get_next_run(spark: SparkSession, path: str) -> str:
    """Return the next run name for the table at ``path``, numbered after all existing runs, committed or not."""
    return f"{_RUN_PREFIX}{max(_list_run_numbers(spark, path), default=0) + 1}"


def publish_tables(
    tables: Mapping[str, DataFrame], out_dir: str | None
) -> dict[str, DataFrame]:
    """Publish the tables concurrently, each by name under :func:`resolve_output_dir`, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    base_dir = resolve_output_dir(spark, out_dir)
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda name: publish(tables[name], f"{base_dir}/{name}"), tables
            ),
        )
    )


def append_part(
    df: DataFrame,
    path: str,
    name: str,
    metadata: Mapping | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Atomically add the new subdirectory ``name`` to a Parquet table.

    Rows are written to a hidden staging directory, which readers skip, and then renamed into place. Object stores
    rename file by file, so a commit marker also records the file count for :func:`read_part_metadata` to verify.
    """
    spark = df.sparkSession
    staging_dir = f"{path}/_pending-{uuid.uuid4().hex}"
    df.write.parquet(staging_dir, partitionBy=list(partition_by))
    marker = {
        "other_files": storage.count_files(spark, staging_dir),
        "notes": metadata or {},
    }
    storage.write_text(spark, f"{staging_dir}/{_COMMIT_MARKER}", json.dumps(marker))
    storage.rename(spark, staging_dir, f"{path}/{name}")


def read_part_metadata(spark: SparkSession, part_dir: str) -> dict | None:
    """Return the metadata from a part's commit marker, or None if the marker or any other file is missing."""
    if not storage.exists(spark, f"{part_dir}/{_COMMIT_MARKER}"):
        return None
    marker = json.loads(storage.read_text(spark, f"{part_dir}/{_COMMIT_MARKER}"))
    return (
        marker["notes"]
        if storage.count_files(spark, part_dir) > marker["other_files"]
        else None
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with CSV files that include a header. Nulls are written as empty fields."""
    writer = df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    with _replace_on_success(df.sparkSession, path) as staging_dir:
        writer.csv(staging_dir, header=True, escape='"')
    log.info("Exported %s", path)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, including all existing partitions, and read it back."""
    with _replace_on_success(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir, partitionBy=list(partition_by))
    log.info("Replaced %s", path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


@contextmanager
def _replace_on_success(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the ``with`` block succeeds."""
    path = path.rstrip("/")
    staging_dir = f"{path}.pending-{uuid.uuid4().hex}"
    archive_dir = f"{path}.replaced"
    yield staging_dir
    if storage.exists(spark, path):
        storage.make_dirs(spark, archive_dir)
        storage.rename(spark, path, f"{archive_dir}/{get_next_run(spark, archive_dir)}")
    storage.rename(spark, staging_dir, path)


def _list_run_numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name.removeprefix(_RUN_PREFIX))
        for name in storage.list_dir(spark, path)
        if name.startswith(_RUN_PREFIX)
    ]
