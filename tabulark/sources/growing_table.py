"""A Parquet table that uses tiered compaction to keep the part count low across many small appends."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabulark.frames import create_local_df
from tabulark.operators.reshape import conform_to_schema
from tabulark.sources.sinks import (
    append_part,
    get_latest_run,
    get_next_run,
    read_part_metadata,
)


@dataclass(frozen=True)
class TieredTable:
    """A single-writer table at ``path`` with tiered compaction.

    Each append adds a tier-0 run, and compaction merges ``fan_in`` runs of one tier into a single run of the next.
    Read and write amplification therefore grow only logarithmically with the number of appends. The latest run's
    metadata lists the active runs; all other runs are never read again.

    ``tidy`` is applied to each new run to drop superseded rows and sort the rest.
    """

    spark: SparkSession
    path: str
    schema: str
    tidy: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def read(self) -> DataFrame:
        """Return the rows of the active runs."""
        return self._read(self.current_runs())

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new run and return its rows as written."""
        return self._read([self._add(df, 0, self.current_runs())])

    def compact(self) -> None:
        """Merge the runs of each tier that has at least ``fan_in`` runs."""
        for tier in range(max(self.current_runs().values(), default=0) + 1):
            runs = self.current_runs()
            retained_runs = {
                run: run_tier for run, run_tier in runs.items() if run_tier != tier
            }
            if len(runs) - len(retained_runs) >= self.fan_in:
                self._add(
                    self._read(runs.keys() - retained_runs), tier + 1, retained_runs
                )

    def current_runs(self) -> dict[str, int]:
        """Return a mapping from each active run to its tier."""
        latest_run = get_latest_run(self.spark, self.path)
        return (
            read_part_metadata(self.spark, f"{self.path}/{latest_run}")["tiers"]
            if latest_run
            else {}
        )

    def _add(self, df: DataFrame, tier: int, retained_runs: dict[str, int]) -> str:
        run = get_next_run(self.spark, self.path)
        append_part(
            self.tidy(conform_to_schema(df, self.schema)),
            self.path,
            run,
            {"tiers": {**retained_runs, run: tier}},
        )
        return run

    def _read(self, runs: Iterable[str]) -> DataFrame:
        if paths := [f"{self.path}/{run}" for run in runs]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_local_df(self.spark, [], self.schema)
