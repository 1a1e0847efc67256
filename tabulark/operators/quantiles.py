"""Exact quantiles and derived statistics, computed without holding a group in memory.

Spark's ``percentile`` collects all distinct values of a group in one task. This module counts the rows per value
first, then looks up the target ranks in cumulative counts that :class:`OrderedGroups` computes across partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, percentile_approx, when, zeroifnull

from tabulark.frames import col, cols, all_not_null
from tabulark.operators.joins import join_group_stats
from tabulark.operators.ordered import OrderedGroups
from tabulark.storage import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

_FENCE_TOLERANCE = 1e-9


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's count ``n``, the named quantiles and ``n_below_median`` (rows strictly below the median).

    A quantile is interpolated linearly at position ``(n - 1) * p`` of the sorted values.
    """
    return _quantiles_from_counts(_count_values(df, value, by), probabilities, by)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column in a single scan, or None for a column with no non-null values."""
    values = df.select(
        [col(name).cast("double").alias(name) for name in columns]
    ).unpivot([], None, "name", "value")
    medians = (
        exact_quantiles(values, "value", {"median": 0.5}, by=["name"])
        .select("name", "median")
        .collect()
    )
    return {**dict.fromkeys(columns), **dict(medians)}


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate quantiles in a single pass with bounded memory.

    Returns one row per column that has non-null values, keyed by ``name``. Each estimate is an observed value whose
    rank is within ``rank_error * n`` of the target rank.
    """
    values = df.unpivot([], cols(columns), "name", "value").filter(
        F.col("value").isNotNull()
    )
    estimates = percentile_approx(
        "value", list(probabilities.values()), round(1 / rank_error)
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return values.groupBy("name").agg(F.count("*").alias("n"), *quantile_cols)


def box_stats(
    df: DataFrame, value: str, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics: ``n``, the quartiles, both whiskers and ``n_outliers``.

    The whiskers are the most extreme values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    counts = _count_values(df, value, by)
    fence_offset = iqr_multiplier * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    within_fences = F.col("_value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        join_group_stats(counts, _quantiles_from_counts(counts, QUARTILES, by), by)
        .groupBy(*cols(by), "n", *QUARTILES)
        .agg(
            F.min(when(within_fences, F.col("_value"))).alias("whisker_low"),
            F.max(when(within_fences, F.col("_value"))).alias("whisker_high"),
            F.sum(when(within_fences, 0).otherwise(F.col("_rows"))).alias("n_outliers"),
        )
    )


def median_split(
    df: DataFrame,
    value: str,
    flag: str,
    ties_high: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean ``flag`` column for values above their group's median, and that median as ``median_<value>``.

    If ``ties_high`` is set, values equal to the median are also flagged.
    """
    median = f"median_{value}"
    rows = join_group_stats(
        df,
        exact_quantiles(df, value, {median: 0.5}, by).select(cols([*by, median])),
        by,
    )
    return rows.withColumn(
        flag, col(value) >= col(median) if ties_high else col(value) > col(median)
    )


def _count_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    grouped = df.filter(all_not_null([*by, value])).groupBy(
        *cols(by), col(value).cast("double").alias("_value")
    )
    return materialize(grouped.agg(F.count("*").alias("_rows")))


def _quantiles_from_counts(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    count = F.col("_rows")
    running_count = F.col("_through")
    ranked = (
        OrderedGroups.of(counts, by, ["_value"])
        .summed(running={"_through": count}, total={"_n": count})
        .frame()
    )

    def to_rank(probability: float) -> Column:
        return (F.col("_n") - 1) * float(probability)

    def get_at_rank(rank: Column, expr: Column) -> Column:
        return F.min(when(running_count > rank, expr))

    def interpolate_quantile(probability: float) -> Column:
        low = get_at_rank(floor(to_rank(probability)), F.col("_value"))
        high = get_at_rank(ceil(to_rank(probability)), F.col("_value"))
        weight = F.max(to_rank(probability) % 1)
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return ranked.groupBy(cols(by)).agg(
        zeroifnull(F.sum(count)).alias("n"),
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
        zeroifnull(get_at_rank(ceil(to_rank(0.5)), running_count - count)).alias(
            "n_below_median"
        ),
    )
