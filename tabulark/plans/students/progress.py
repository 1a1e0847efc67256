"""Distribution and year-over-year trends of the overall scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tabulark.functions.parsing import parse_decimal
from tabulark.operators.joins import join_group_stats
from tabulark.operators.panel import RANKING_DIGITS, value_added, rank_by_volatility
from tabulark.operators.quantiles import approximate_quantiles
from tabulark.operators.ranking import top_k
from tabulark.operators.reshape import union_with_source, to_long
from tabulark.operators.summaries import group_stats, histogram
from tabulark.plans.students.panel import (
    SCORE_COLUMNS,
    STUDENT_KEY,
    YEARLY_SCORE_COLUMNS,
    Tables,
    run_panel_analysis,
    overall_score,
    read_panel,
    average_yearly_scores,
)
from tabulark.storage import materialize

MAX_LISTED_STUDENTS = 10

_PROGRAMME_YEARS = (2022, 2023)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of the latest overall score, with its mean and standard deviation."""
    return distribution_tables(read_panel(spark, data_dir))["histogram"]


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of all ten scores in one pass, with a rank error of at most 0.01%."""
    return approximate_quantiles(
        read_panel(spark, data_dir), SCORE_COLUMNS
    ).withColumnRenamed("name", "score_name")


def trend_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank learning groups by the volatility of their students' yearly scores, and attach the overall yearly means."""
    return trend_tables(read_panel(spark, data_dir))["volatility"]


def phase_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2022 and 2023 mean scores per numeric learning group, with the unweighted mean across groups."""
    return mean_scores_by_phase(read_panel(spark, data_dir))


def programme_effect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top and bottom ten students by 2022-2023 score change relative to their learning group.

    Also publishes ``group_means`` for both years and ``overall_value_added``.
    """
    return run_panel_analysis(
        spark,
        data_dir,
        out_dir,
        ["row_id", *STUDENT_KEY, *YEARLY_SCORE_COLUMNS.values()],
        programme_tables,
    )


def distribution_tables(panel: DataFrame) -> Tables:
    """Build the result tables for :func:`score_distribution`."""
    return {
        "histogram": histogram(panel, "inde_2024").withColumnsRenamed(
            {"mean": "mean_score", "sd": "sd_score"}
        )
    }


def trend_tables(panel: DataFrame) -> Tables:
    """Build the result tables for :func:`trend_volatility`."""
    ranked_groups = rank_by_volatility(
        average_yearly_scores(panel), list(YEARLY_SCORE_COLUMNS.values()), by=["fase"]
    )
    yearly_means = panel.agg(
        *[
            avg(name).alias(f"mean_{year}")
            for year, name in YEARLY_SCORE_COLUMNS.items()
        ]
    )
    return {
        "volatility": join_group_stats(
            ranked_groups.withColumnRenamed("n_entities", "n_students"), yearly_means
        )
    }


def programme_tables(panel: DataFrame) -> Tables:
    """Build the result tables for :func:`programme_effect`."""
    before_col, after_col = (YEARLY_SCORE_COLUMNS[year] for year in _PROGRAMME_YEARS)
    output_cols = ["row_id", *STUDENT_KEY, "change", "group_change", "value_added"]
    gains = value_added(panel, before_col, after_col, by=["fase"]).select(output_cols)
    rankings = {
        side: top_k(
            gains,
            F.round("value_added", RANKING_DIGITS),
            MAX_LISTED_STUDENTS,
            ["row_id"],
            descending,
        )
        for side, descending in (("top", True), ("bottom", False))
    }
    return {
        "extremes": union_with_source(rankings, "side").select(
            "side", "place", *output_cols
        ),
        "group_means": mean_scores_by_phase(panel),
        "overall_value_added": group_stats(gains, "value_added"),
    }


def mean_scores_by_phase(panel: DataFrame) -> DataFrame:
    """Return the mean scores per numeric learning group, treating '2' and '2.0' as the same ``phase``."""
    phase = parse_decimal(col("fase"))
    by_phase = panel.filter(phase.isNotNull()).groupBy(phase.alias("phase"))
    wide_df = by_phase.agg(
        avg(overall_score()).alias("mean_overall"),
        *[
            count(YEARLY_SCORE_COLUMNS[year]).alias(f"n_{year}")
            for year in _PROGRAMME_YEARS
        ],
        *[
            avg(YEARLY_SCORE_COLUMNS[year]).alias(f"mean_{year}")
            for year in _PROGRAMME_YEARS
        ],
    )
    cols_by_year = {
        year: {"n": f"n_{year}", "mean_score": f"mean_{year}"}
        for year in _PROGRAMME_YEARS
    }
    long_df = to_long(
        materialize(wide_df), ["phase", "mean_overall"], "year", cols_by_year
    )
    yearly_means = long_df.groupBy("year").agg(
        avg("mean_score").alias("mean_of_groups")
    )
    columns = ["phase", "year", "n", "mean_score", "mean_of_groups", "mean_overall"]
    return join_group_stats(long_df, yearly_means, ["year"]).select(columns)
