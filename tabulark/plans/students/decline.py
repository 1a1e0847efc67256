"""Factors associated with a year-over-year decline in the overall score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, when

from tabulark.frames import run_concurrently, create_local_df, repartition_if_small
from tabulark.operators import inference, quantiles
from tabulark.operators.lowess import lowess
from tabulark.operators.panel import declined
from tabulark.operators.regression import fit_logit
from tabulark.operators.reshape import union_by_name, to_long, append_null_row
from tabulark.plans.students.indicators import split_by_adequacy
from tabulark.plans.students.panel import (
    SCORE_COLUMNS,
    YEARLY_SCORE_COLUMNS,
    Tables,
    run_panel_analysis,
    read_panel,
)

# A change at or below this threshold is a decline. A null change counts as steady.
DECLINE_THRESHOLD = -0.3
PERIODS = {"22_23": (2022, 2023), "23_24": (2023, 2024)}

_CURVE_POINTS = [i / 2 for i in range(21)]


def decline_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the psychosocial scores of declining and steady students in each period with Welch's t-test.

    Also writes the decline model (``logit``), the smoothed score change (``curve``) and per-group ``box_stats``.
    """
    columns = [*YEARLY_SCORE_COLUMNS.values(), "ips", "ieg", "ida", "idade", "sexo"]
    return run_panel_analysis(spark, data_dir, out_dir, columns, decline_tables)


def decline_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of decline on psychosocial score, age, sex, engagement and academic performance."""
    return _fit_decline_logit(read_panel(spark, data_dir))


def change_smoother(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust LOWESS curve of the yearly score change against the psychosocial score."""
    return _fit_lowess_curves(read_panel(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for three box plots: ``ips`` by decline in each period, and ``ipp`` by level adequacy."""
    panel = read_panel(spark, data_dir)
    chart_dfs = [
        _with_decline_side(panel).select(
            col("period").alias("chart"), "side", col("ips").alias("value")
        ),
        split_by_adequacy(panel).select(
            lit("ian").alias("chart"), "side", col("ipp").alias("value")
        ),
    ]
    return quantiles.box_stats(union_by_name(chart_dfs), "value", by=["chart", "side"])


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations and their significance for the ten scores and both yearly changes."""
    scores = _with_changes(
        repartition_if_small(read_panel(spark, data_dir).select(SCORE_COLUMNS))
    )
    return inference.correlation_matrix(append_null_row(scores), scores.columns)


def decline_tables(panel: DataFrame) -> Tables:
    """Build the result tables for :func:`decline_drivers`."""
    labelled_df = _with_decline_side(panel)
    welch_results = inference.welch_test(
        labelled_df, "ips", "side", ("declined", "steady"), by=["period"]
    )
    correlation_df = labelled_df.groupBy("period").agg(
        inference.correlation(col("ips"), col("change")).alias("r")
    )
    periods = create_local_df(
        panel.sparkSession, [[period] for period in PERIODS], "period STRING"
    )
    period_stats = periods.join(welch_results, "period", "left").join(
        correlation_df, "period", "left"
    )
    builders = {
        "logit": lambda: _fit_decline_logit(panel),
        "curve": lambda: _fit_lowess_curves(panel),
        "box_stats": lambda: quantiles.box_stats(
            labelled_df, "ips", by=["period", "side"]
        ),
    }
    tables = run_concurrently(
        panel.sparkSession, lambda build: build(), builders.values()
    )
    return {
        "tests": period_stats.fillna(0, ["n_declined", "n_steady"]),
        **dict(zip(builders, tables)),
    }


def _with_changes(panel: DataFrame) -> DataFrame:
    return panel.withColumns(
        {
            f"change_{period}": col(YEARLY_SCORE_COLUMNS[end_year])
            - col(YEARLY_SCORE_COLUMNS[start_year])
            for period, (start_year, end_year) in PERIODS.items()
        }
    )


def _unpivot_periods(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot to one row per assessment and ``period``, with that period's ``change``."""
    return to_long(
        _with_changes(panel),
        columns,
        "period",
        {name: {"change": f"change_{name}"} for name in PERIODS},
    )


def _with_decline_side(panel: DataFrame) -> DataFrame:
    group_label = when(
        declined(col("change"), DECLINE_THRESHOLD), "declined"
    ).otherwise("steady")
    return _unpivot_periods(panel, ["ips"]).withColumn("side", group_label)


def _fit_decline_logit(panel: DataFrame) -> DataFrame:
    predictors = ["ips", "idade", "male", "ieg", "ida"]
    unpivoted_df = _unpivot_periods(
        append_null_row(panel).withColumn("male", lower("sexo").contains("masc")),
        predictors,
    )
    return fit_logit(
        unpivoted_df.withColumn("declined", declined(col("change"), DECLINE_THRESHOLD)),
        "declined",
        predictors,
        by=["period"],
    )


def _fit_lowess_curves(panel: DataFrame) -> DataFrame:
    curves = lowess(
        _unpivot_periods(panel, ["ips"]), "ips", "change", _CURVE_POINTS, by=["period"]
    )
    return curves.withColumnRenamed("at", "at_ips")
