"""Build the student report by running eleven analyses on a shared cleaned panel."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit

from tabulark.frames import (
    run_concurrently,
    create_local_df,
    all_not_null,
    repartition_if_small,
)
from tabulark.plans.students import decline, forests, indicators, progress, schools
from tabulark.plans.students.panel import Tables, cast_scores
from tabulark.sources.sinks import publish_tables, resolve_output_dir, publish
from tabulark.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Analysis:
    """A report section. A row is usable if all ``needed`` columns are non-null and the SQL ``condition`` holds."""

    tables: Callable[[DataFrame], Tables]
    needed: Sequence[str] = ()
    condition: str = "true"

    def can_use(self, panel: DataFrame) -> Column:
        """Return a predicate matching the usable rows. It is always false if a required column is missing."""
        return (
            all_not_null(self.needed) & expr(self.condition)
            if set(self.needed) <= set(panel.columns)
            else lit(False)
        )


_HAS_ANY_YEARLY_SCORE = "coalesce(inde_2022, inde_2023, inde_2024) IS NOT NULL"

ANALYSES = {
    "distribution": Analysis(progress.distribution_tables, ["inde_2024"]),
    "trend": Analysis(progress.trend_tables, condition=_HAS_ANY_YEARLY_SCORE),
    "engagement": Analysis(indicators.engagement_tables, ["ieg", "ipv"]),
    "self_assessment": Analysis(
        indicators.self_assessment_tables, ["iaa", "ida", "ieg"]
    ),
    "decline": Analysis(decline.decline_tables, ["ips"]),
    "agreement": Analysis(indicators.agreement_tables, ["ipp", "ian"]),
    "turning_point": Analysis(
        forests.turning_point_tables,
        [*forests.INDICATORS, "atingiu_pv"],
        condition="atingiu_pv IN (0, 1)",
    ),
    "drivers": Analysis(
        indicators.regression_tables,
        [indicators.RESPONSE_COLUMN, *indicators.PREDICTOR_COLUMNS],
    ),
    "risk": Analysis(forests.risk_tables, [*forests.INDICATORS, "defasagem"]),
    "programme": Analysis(
        progress.programme_tables, ["fase", "inde_2022", "inde_2023"]
    ),
    "segments": Analysis(schools.segment_tables, condition=_HAS_ANY_YEARLY_SCORE),
}


class AnalysisResult(NamedTuple):
    """The usable row count, status ('done', 'no_data' or 'one_class') and published tables of an analysis."""

    n_rows: int
    status: str
    tables: Tables


def report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] = tuple(ANALYSES),
) -> DataFrame:
    """Clean the panel once, run the named analyses (all by default) and return the status of each.

    Each completed analysis publishes its tables to a directory named after it, alongside the cleaned ``panel``.
    """
    report_dir = resolve_output_dir(spark, out_dir)
    results = run_analyses(store_panel(spark, data_dir, report_dir), report_dir, names)
    rows = [(name, result.n_rows, result.status) for name, result in results.items()]
    return create_local_df(spark, rows, "analysis STRING, n_rows BIGINT, status STRING")


def store_panel(spark: SparkSession, data_dir: str, report_dir: str) -> DataFrame:
    """Cast the scores once and write the panel, so that each analysis reads only the typed columns it needs."""
    return publish(
        cast_scores(repartition_if_small(read_table(spark, data_dir, "students"))),
        f"{report_dir}/panel",
    )


def run_analyses(
    panel: DataFrame, report_dir: str, names: Sequence[str] = tuple(ANALYSES)
) -> dict[str, AnalysisResult]:
    """Run the named analyses concurrently. A skipped analysis does not stop the others."""
    if unknown := [name for name in names if name not in ANALYSES]:
        raise ValueError(
            f"Unknown analysis {', '.join(unknown)}; choose from {', '.join(ANALYSES)}."
        )
    row_counts = panel.agg(
        *[count_if(ANALYSES[name].can_use(panel)).alias(name) for name in names]
    ).first()

    def run_analysis(name: str) -> AnalysisResult:
        if not row_counts[name]:
            log.warning("Skipped %s. No row has the values it needs.", name)
            return AnalysisResult(0, "no_data", {})
        try:
            return AnalysisResult(
                row_counts[name],
                "done",
                publish_tables(ANALYSES[name].tables(panel), f"{report_dir}/{name}"),
            )
        except forests.NotTrainable as exc:
            log.warning("Skipped %s. %s", name, exc)
            return AnalysisResult(row_counts[name], exc.status, {})

    return dict(zip(names, run_concurrently(panel.sparkSession, run_analysis, names)))
