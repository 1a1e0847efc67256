"""Relationships among the student indicators and between the indicators and the overall score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, inline, lit, struct, when

from tabulark.frames import all_not_null
from tabulark.operators import inference, metrics
from tabulark.operators import panel as cohorts
from tabulark.operators.joins import join_group_stats
from tabulark.operators.quantiles import box_stats, median_split, exact_quantiles
from tabulark.operators.regression import (
    INTERCEPT,
    coefficient_table,
    fit_least_squares,
)
from tabulark.operators.reshape import append_null_row
from tabulark.operators.summaries import rate_by_band
from tabulark.plans.students.panel import (
    INTEGER_SCORES,
    YEARLY_SCORE_COLUMNS,
    Tables,
    run_panel_analysis,
    read_panel,
)
from tabulark.plans.students.progress import mean_scores_by_phase
from tabulark.storage import materialize

RESPONSE_COLUMN = "inde_2023"
PREDICTOR_COLUMNS = ["ida", "ieg", "ips", "ipp"]

# Quadrant labels for (performance, self-rating), in order: high/high, high/low, low/high, low/low.
_PROFILES = ["Consciente", "Inseguro", "Iludido", "Em Risco"]


def engagement_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the percentage of students reaching the turning point per engagement band, and the median engagement.

    If the panel has no ``atingiu_pv`` column, a turning-point score above the median counts as reaching it. Also
    publishes the three-year ``group_means``.
    """
    columns = ["fase", "ieg", "ipv", "atingiu_pv", *YEARLY_SCORE_COLUMNS.values()]
    return run_panel_analysis(spark, data_dir, out_dir, columns, engagement_tables)


def self_assessment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Segment students into four profiles by performance and self-rating, and publish ``trend_lines``."""
    return run_panel_analysis(
        spark, data_dir, out_dir, ["iaa", "ida", "ieg", "sexo"], self_assessment_tables
    )


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress self-rating on performance, on engagement, and on performance by sex, with 95% confidence bands."""
    return _fit_self_rating_trends(
        read_panel(spark, data_dir).filter(all_not_null(["iaa", "ida", "ieg"]))
    )


def indicator_agreement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test agreement between the psychopedagogical score and level adequacy using correlation and Welch's t-test.

    Also publishes ``box_stats`` for the low- and high-adequacy groups.
    """
    return run_panel_analysis(
        spark, data_dir, out_dir, ["ipp", "ian"], agreement_tables
    )


def score_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress the 2023 score on four indicators. Also publishes ``fit_quality`` and ``cohort_profile``."""
    return run_panel_analysis(
        spark,
        data_dir,
        out_dir,
        [RESPONSE_COLUMN, *PREDICTOR_COLUMNS],
        regression_tables,
    )


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scaled indicators of students in the bottom and top quartiles of the 2023 score."""
    return cohorts.cohort_profile(
        read_panel(spark, data_dir), RESPONSE_COLUMN, PREDICTOR_COLUMNS
    )


def centre_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the 2023 score on four indicators separately for each centre."""
    fits = fit_least_squares(
        read_panel(spark, data_dir),
        RESPONSE_COLUMN,
        PREDICTOR_COLUMNS,
        by=["centre_id"],
    )
    names = [INTERCEPT, *[f"b_{name}" for name in PREDICTOR_COLUMNS]]
    coefficients = [
        col("coefficients")[index].alias(name) for index, name in enumerate(names)
    ]
    return fits.select("centre_id", "n", *coefficients, "r2", "adj_r2")


def centre_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact engagement quartiles and the number of students below the median for each centre."""
    quartiles = exact_quantiles(read_panel(spark, data_dir), "ieg", by=["centre_id"])
    return quartiles.withColumnRenamed("n_below_median", "n_below")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the turning-point score as a predictor of reaching the turning point."""
    return metrics.roc_curve(read_panel(spark, data_dir), "atingiu_pv", "ipv")


def centre_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-centre ROC AUC of the turning-point score as a predictor of reaching the turning point."""
    return metrics.roc_auc(
        read_panel(spark, data_dir), "atingiu_pv", "ipv", by=["centre_id"]
    )


def engagement_tables(panel: DataFrame) -> Tables:
    """Build the result tables for :func:`engagement_bands`."""
    valid_df = panel.filter(all_not_null(["ieg", "ipv"]))
    if "atingiu_pv" not in panel.columns:
        valid_df = median_split(valid_df, "ipv", "atingiu_pv")
    bands = rate_by_band(
        valid_df, "ieg", INTEGER_SCORES, "atingiu_pv"
    ).withColumnRenamed("pct", "pct_reached")
    return {
        "bands": join_group_stats(
            bands, exact_quantiles(valid_df, "ieg", {"median_ieg": 0.5}).drop("n")
        ),
        "group_means": mean_scores_by_phase(panel)
        .select("phase", "mean_overall")
        .distinct(),
    }


def self_assessment_tables(panel: DataFrame) -> Tables:
    """Build the result tables for :func:`self_assessment`."""
    valid_df = panel.filter(all_not_null(["iaa", "ida", "ieg"]))
    x_cols = ["ida", "ieg"]
    correlations = [
        inference.correlation(col(name), col("iaa"), min_rows=3).alias(f"r_{name}")
        for name in x_cols
    ]
    overall_stats = valid_df.agg(count("*").alias("_n"), *correlations).withColumns(
        {
            f"p_{name}": inference.correlation_p_value(col(f"r_{name}"), col("_n"))
            for name in x_cols
        }
    )
    labelled_df = cohorts.assign_quadrants(valid_df, "ida", "iaa", _PROFILES)
    counts = labelled_df.groupBy(
        col("quadrant").alias("profile"), "median_ida", "median_iaa"
    ).agg(count("*").alias("n"))
    profiles = join_group_stats(counts, overall_stats).withColumn(
        "pct", 100.0 * col("n") / col("_n")
    )
    columns = [
        "profile",
        "n",
        "pct",
        "median_ida",
        "median_iaa",
        "r_ida",
        "p_ida",
        "r_ieg",
        "p_ieg",
    ]
    return {
        "profiles": profiles.select(columns),
        "trend_lines": _fit_self_rating_trends(valid_df),
    }


def agreement_tables(panel: DataFrame) -> Tables:
    """Build the result tables for :func:`indicator_agreement`."""
    labelled_df = split_by_adequacy(panel)
    overall_stats = labelled_df.agg(
        count("*").alias("n"),
        inference.correlation(col("ian"), col("ipp"), min_rows=3).alias("r"),
        F.max("median_ian").alias("median_ian"),
    )
    test_stats = join_group_stats(
        inference.welch_test(labelled_df, "ipp", "side", ("low", "high")), overall_stats
    )
    agreement = test_stats.select(
        "n",
        "r",
        inference.correlation_p_value(col("r"), col("n")).alias("r_p_value"),
        *["median_ian", "n_low", "n_high", "mean_low", "mean_high", "t", "df"],
        col("p_value").alias("t_p_value"),
    )
    return {
        "agreement": agreement,
        "box_stats": box_stats(labelled_df, "ipp", by=["side"]),
    }


def regression_tables(panel: DataFrame) -> Tables:
    """Build the tables for :func:`score_drivers`. A perfect fit has no standard errors, so its estimates are null."""
    fit = materialize(fit_least_squares(panel, RESPONSE_COLUMN, PREDICTOR_COLUMNS))
    estimate_cols = ["coefficient", "std_error", "t", "p_value", "ci_low", "ci_high"]
    quality_cols = ["r2", "adj_r2", "f_statistic"]
    masked_cols = {
        name: when(col("std_error").isNotNull(), col(name))
        for name in ["coefficient", *quality_cols]
    }
    terms = coefficient_table(fit, PREDICTOR_COLUMNS).withColumns(masked_cols)
    return {
        "coefficients": terms.select("term", *estimate_cols, "n", *quality_cols),
        "fit_quality": fit.select("n", *quality_cols, "aic", "bic"),
        "cohort_profile": cohorts.cohort_profile(
            panel, RESPONSE_COLUMN, PREDICTOR_COLUMNS
        ),
    }


def split_by_adequacy(panel: DataFrame) -> DataFrame:
    """Keep rows with non-null ``ipp`` and ``ian``; ``side`` is 'high' if ``ian`` is above the median, else 'low'."""
    flagged_df = median_split(
        panel.filter(all_not_null(["ipp", "ian"])), "ian", "_is_high"
    )
    return flagged_df.withColumn("side", when(col("_is_high"), "high").otherwise("low"))


def _fit_self_rating_trends(df: DataFrame) -> DataFrame:
    line_specs = [
        (lit("ida"), "ida"),
        (lit("ieg"), "ieg"),
        (concat(lit("ida:"), "sexo"), "ida"),
    ]
    points = inline(
        array(
            [
                struct(name.alias("line_name"), col(x).alias("x"))
                for name, x in line_specs
            ]
        )
    )
    return inference.trend_lines(
        append_null_row(df).select("iaa", points),
        "x",
        "iaa",
        INTEGER_SCORES,
        ["line_name"],
    )
