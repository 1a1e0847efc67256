"""Operators that compare entities with their group or cohort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tabulark.frames import col, cols, all_not_null
from tabulark.functions.numeric import min_max_scale, row_stddev
from tabulark.operators.joins import join_group_stats
from tabulark.operators.ordered import OrderedGroups
from tabulark.operators.quantiles import exact_medians, exact_quantiles
from tabulark.storage import materialize

# Round means to this many decimals so that floating-point summation order cannot affect a ranking.
RANKING_DIGITS = 9


def declined(change: Column, threshold: float) -> Column:
    """Return true if ``change`` is at or below ``threshold``. A null change returns false."""
    return coalesce(change <= threshold, lit(False))


def value_added(df: DataFrame, before: str, after: str, by: Sequence[str]) -> DataFrame:
    """Add each row's ``change``, the group mean ``group_change``, and their difference ``value_added``.

    Rows with a null change or group key are dropped.
    """
    changes = df.withColumn("change", col(after) - col(before)).filter(
        all_not_null([*by, "change"])
    )
    means = changes.groupBy(cols(by)).agg(avg("change").alias("group_change"))
    return join_group_stats(changes, means, by).withColumn(
        "value_added", F.col("change") - F.col("group_change")
    )


def rank_by_volatility(
    df: DataFrame, periods: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Rank groups by the mean volatility of their entities across the ``periods`` columns.

    An entity's volatility is its sample standard deviation, which requires at least two periods. Returns
    ``n_entities``, the mean ``volatility`` and the rank ``place`` (1 is the most volatile) for each group.
    """
    stddevs = df.withColumn("_swing", row_stddev(cols(periods))).filter(
        all_not_null([*by, "_swing"])
    )
    stats = stddevs.groupBy(cols(by)).agg(
        count("*").alias("n_entities"), avg("_swing").alias("volatility")
    )
    with_sort_key = materialize(
        stats.withColumn("_calm", -F.round("volatility", RANKING_DIGITS))
    )
    ranked = (
        OrderedGroups.of(with_sort_key, [], ["_calm", *by])
        .numbered("place", start=1)
        .frame()
    )
    return ranked.withColumn("place", F.col("place").cast("int")).drop("_calm")


def assign_quadrants(df: DataFrame, x: str, y: str, labels: Sequence[str]) -> DataFrame:
    """Add ``quadrant``, ``median_<x>`` and ``median_<y>``, dropping rows where ``x`` or ``y`` is null.

    A value is high if it is at or above its median. ``labels`` are in the order: both high, only ``x`` high,
    only ``y`` high, neither.
    """
    rows = df.filter(all_not_null([x, y]))
    medians = {
        name: lit(median).cast("double")
        for name, median in exact_medians(rows, [x, y]).items()
    }
    index = 2 * (col(x) < medians[x]).cast("int") + (col(y) < medians[y]).cast("int")
    return rows.withColumns(
        {
            "quadrant": lit(list(labels))[index],
            f"median_{x}": medians[x],
            f"median_{y}": medians[y],
        }
    )


def cohort_profile(df: DataFrame, score: str, indicators: Sequence[str]) -> DataFrame:
    """Compare the rows at or below the first quartile of ``score`` with those at or above the third.

    Returns one row per ``indicator`` with its mean in each cohort after min-max scaling over all complete rows, plus
    the quartiles and cohort sizes. Scaling is linear, so it is applied to the means rather than to every row.
    """
    rows = df.select(cols([score, *indicators])).filter(
        all_not_null([score, *indicators])
    )
    rows = join_group_stats(rows, exact_quantiles(rows, score).select("q1", "q3"))
    cohorts = {"low": col(score) <= F.col("q1"), "high": col(score) >= F.col("q3")}

    def compute_means(name: str) -> Column:
        value = col(name)
        scaled = [
            min_max_scale(
                avg(when(in_cohort, value)), F.min(value), F.max(value)
            ).alias(f"mean_{cohort}")
            for cohort, in_cohort in cohorts.items()
        ]
        return struct(lit(name).alias("indicator"), *scaled)

    sizes = [
        count_if(in_cohort).alias(f"n_{cohort}")
        for cohort, in_cohort in cohorts.items()
    ]
    summary = rows.groupBy("q1", "q3").agg(
        array([compute_means(name) for name in indicators]).alias("_means"), *sizes
    )
    return summary.select(inline("_means"), "q1", "q3", "n_low", "n_high")
