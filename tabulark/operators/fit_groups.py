"""Iterative per-group model fitting, where all groups share each pass and use the previous pass's estimates."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from tabulark.frames import cols, create_local_df, extend_schema
from tabulark.limits import FIT_GROUPS

GROUP = "_group"


@dataclass(frozen=True)
class FitGroups:
    """Zero-based IDs for at most ``spark.tabulark.maxFitGroups`` groups, and summaries to initialize their fits."""

    by: list[str]
    numbers: DataFrame
    summaries: list[dict]

    @classmethod
    def of(cls, summary_df: DataFrame, by: Sequence[str]) -> Self:
        """Collect a DataFrame with one row per group to the driver and assign group IDs."""
        spark = summary_df.sparkSession
        summary_table = summary_df.limit(FIT_GROUPS.of(spark) + 1).toArrow()
        FIT_GROUPS.check(spark, len(summary_table))
        id_table = summary_table.append_column(
            GROUP, pa.array(range(len(summary_table)), pa.int32())
        ).select([*by, GROUP])
        ids_df = spark.createDataFrame(
            id_table, extend_schema(summary_df.select(cols(by)).schema, f"{GROUP} INT")
        )
        return cls(list(by), broadcast(ids_df), summary_table.to_pylist())

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add each row's group ID as the ``GROUP`` column."""
        return (
            df.join(self.numbers, self.by) if self.by else df.withColumn(GROUP, lit(0))
        )

    def table(
        self, rows_by_group: Iterable[Iterable[Sequence]], schema: str
    ) -> DataFrame:
        """Build a DataFrame from each group's result rows, with the group keys as the leading columns."""
        rows = [
            (group_id, *row)
            for group_id, group_rows in enumerate(rows_by_group)
            for row in group_rows
        ]
        results_df = create_local_df(
            self.numbers.sparkSession, rows, f"{GROUP} INT, {schema}"
        )
        return (self.numbers.join(results_df, GROUP) if self.by else results_df).drop(
            GROUP
        )
