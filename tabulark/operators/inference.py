"""Correlations, two-sample tests and trend lines. Each runs one aggregation and passes only its result to Python."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    explode,
    lit,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from tabulark.frames import col, cols, alias_columns, all_not_null
from tabulark.functions.distributions import t_critical, t_p_value
from tabulark.functions.numeric import is_finite


def correlation(x: Column, y: Column, min_rows: int = 2) -> Column:
    """Compute Pearson's r over non-null pairs; null with fewer than ``min_rows`` pairs or a constant column."""
    is_defined = (
        (regr_count(y, x) >= min_rows)
        & _is_non_constant(x, beside=y)
        & _is_non_constant(y, beside=x)
    )
    r = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(
        is_defined & is_finite(r), when(F.abs(r) > 1 - 1e-15, signum(r)).otherwise(r)
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of a correlation over ``n`` rows; 0 for a perfect correlation."""
    t = when(F.abs(r) == 1, float("inf")).otherwise(
        r * sqrt(try_divide(n - 2, 1 - r * r))
    )
    return t_p_value(t, n - 2)


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``r`` and ``p_value`` per group. The last two need at least three rows and non-constant inputs."""
    grouped = df.filter(all_not_null(by)).groupBy(cols(by))
    stats_df = grouped.agg(
        regr_count(col(y), col(x)).alias("n"),
        correlation(col(x), col(y), min_rows=3).alias("r"),
    )
    return stats_df.withColumn("p_value", correlation_p_value(F.col("r"), F.col("n")))


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`pearson` to every column pair ``x_name`` < ``y_name``, using pairwise-complete rows."""
    names = sorted(columns)
    pair_ids = [
        x_idx * len(names) + y_idx
        for x_idx, y_idx in combinations(range(len(names)), 2)
    ]
    x_idx = (F.col("_pair") / len(names)).cast("int")
    y_idx = F.col("_pair") % len(names)
    values = F.col("_values")
    pairs_df = (
        df.select(
            *cols(by),
            array([col(name).cast("double") for name in names]).alias("_values"),
        )
        .withColumn("_pair", explode(lit(pair_ids)))
        .withColumns({"_x": values[x_idx], "_y": values[y_idx]})
    )
    labels = {"x_name": lit(names)[x_idx], "y_name": lit(names)[y_idx]}
    return pearson(pairs_df, "_x", "_y", [*by, "_pair"]).select(
        *cols(by), *alias_columns(labels), "n", "r", "p_value"
    )


def welch_test(
    df: DataFrame,
    value_col: str,
    sample_col: str,
    labels: tuple[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Welch's unequal-variance t-test on ``value_col`` between the two ``labels`` of ``sample_col``.

    Returns ``n_<label>``, ``mean_<label>`` and ``sd_<label>`` for each sample. ``t`` (first minus second), the
    Welch-Satterthwaite ``df`` and the two-sided ``p_value`` are null unless both samples have at least two values
    and at least one sample is non-constant.
    """
    sample_stats = {}
    squared_ses = []
    counts = []
    has_variance = lit(False)
    for label in labels:
        values = when(col(sample_col) == label, col(value_col))
        sample_stats |= {
            f"n_{label}": F.count(values),
            f"mean_{label}": avg(values),
            f"sd_{label}": stddev_samp(values),
        }
        squared_ses.append(try_divide(var_samp(values), F.count(values)))
        counts.append(F.count(values))
        has_variance |= F.max(values) > F.min(values)
    variance = when(has_variance, squared_ses[0] + squared_ses[1])
    dof_terms = [
        try_divide(squared_se * squared_se, count - 1)
        for squared_se, count in zip(squared_ses, counts)
    ]
    test_stats = {
        "t": try_divide(
            sample_stats[f"mean_{labels[0]}"] - sample_stats[f"mean_{labels[1]}"],
            sqrt(variance),
        ),
        "df": try_divide(variance * variance, dof_terms[0] + dof_terms[1]),
    }
    stats_df = (
        df.filter(all_not_null(by))
        .groupBy(cols(by))
        .agg(*alias_columns(sample_stats | test_stats))
    )
    return stats_df.withColumn("p_value", t_p_value(F.col("t"), F.col("df")))


def trend_lines(
    df: DataFrame,
    x: str,
    y: str,
    eval_points: Sequence[float],
    by: Sequence[str] = (),
    confidence: float = 0.95,
) -> DataFrame:
    """Fit a least-squares line per group and evaluate it at each of ``eval_points``, returned as ``at_x``.

    ``half_band`` is the half-width of the confidence interval for the fitted mean. ``n_above`` and ``n_below`` count
    the rows above and below the diagonal ``y = x``. The fit requires at least three rows and a non-constant ``x``.
    """
    xs, ys = col(x), col(y)
    n, at_x = F.col("n"), F.col("at_x")
    slope = when(
        (regr_count(ys, xs) >= 3) & _is_non_constant(xs, beside=ys), regr_slope(ys, xs)
    )
    output_stats = {
        "n": regr_count(ys, xs),
        "n_above": count_if(ys > xs),
        "n_below": count_if(ys < xs),
        "slope": slope,
        "intercept": regr_avgy(ys, xs) - slope * regr_avgx(ys, xs),
    }
    interval_stats = {
        "_mean": regr_avgx(ys, xs),
        "_sxx": regr_sxx(ys, xs),
        "_rss": F.abs(regr_syy(ys, xs) - slope * regr_sxy(ys, xs)),
    }
    fits_df = (
        df.filter(all_not_null(by))
        .groupBy(cols(by))
        .agg(*alias_columns(output_stats | interval_stats))
    )
    leverage = try_divide(lit(1.0), n) + try_divide(
        (at_x - F.col("_mean")) ** 2, F.col("_sxx")
    )
    points_df = fits_df.withColumn("_t", t_critical(n - 2, confidence)).withColumn(
        "at_x", explode(lit(list(eval_points)))
    )
    return points_df.select(
        *cols(by),
        "at_x",
        *output_stats,
        (F.col("intercept") + F.col("slope") * at_x).alias("fitted"),
        (F.col("_t") * sqrt(try_divide(F.col("_rss"), n - 2) * leverage)).alias(
            "half_band"
        ),
    )


def _is_non_constant(value: Column, beside: Column) -> Column:
    """Check whether ``value`` varies across the rows where ``beside`` is non-null.

    Compares min and max, because rounding error can give a constant column a nonzero variance.
    """
    paired = when(beside.isNotNull(), value)
    return F.max(paired) > F.min(paired)
