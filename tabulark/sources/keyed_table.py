"""A hash-bucketed Parquet table with one row per key. Upserts rewrite only the affected buckets."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from tabulark.frames import key_hash, create_local_df
from tabulark.operators.reshape import conform_to_schema
from tabulark.sources.sinks import (
    append_part,
    get_latest_run,
    get_next_run,
    read_part_metadata,
)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table at ``path``. An existing table keeps the ``n_buckets`` it was created with.

    Each update writes the affected buckets to a new run, whose metadata maps every bucket to its current run.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    n_buckets: int = 16

    def read(self) -> DataFrame:
        """Return the current rows."""
        bucket_runs = self._homes()
        return self._read(bucket_runs, range(len(bucket_runs))) or create_local_df(
            self.spark, [], self.schema
        )

    def update(
        self, keys: DataFrame, build_rows: Callable[[DataFrame | None], DataFrame]
    ) -> None:
        """Upsert a row for each key in ``keys``. ``build_rows`` receives the affected buckets' rows, or ``None``."""
        bucket_runs = self._homes()
        new_run = get_next_run(self.spark, self.path)
        bucket_expr = pmod(key_hash([self.key]), lit(len(bucket_runs)))
        affected_buckets = {
            row[0] for row in keys.select(bucket_expr).distinct().collect()
        }
        if not affected_buckets:
            return
        existing_df = self._read(bucket_runs, affected_buckets)
        updated_df = conform_to_schema(build_rows(existing_df), self.schema)
        if existing_df is not None:
            updated_df = updated_df.unionByName(
                existing_df.join(
                    keys.select(self.key).distinct(), self.key, "left_anti"
                )
            )
        metadata = {
            "homes": [
                new_run if bucket in affected_buckets else run
                for bucket, run in enumerate(bucket_runs)
            ]
        }
        bucketed_df = updated_df.withColumn("bucket", bucket_expr).repartition(
            len(affected_buckets), "bucket"
        )
        append_part(bucketed_df, self.path, new_run, metadata, partition_by=["bucket"])

    def _homes(self) -> list[str | None]:
        run = get_latest_run(self.spark, self.path)
        return (
            read_part_metadata(self.spark, f"{self.path}/{run}")["homes"]
            if run
            else [None] * self.n_buckets
        )

    def _read(
        self, bucket_runs: list[str | None], buckets: Iterable[int]
    ) -> DataFrame | None:
        paths = [
            f"{self.path}/{bucket_runs[bucket]}/bucket={bucket}"
            for bucket in buckets
            if bucket_runs[bucket]
        ]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None
