"""Exact-size random train/test splits and expanding-window cross-validation folds.

The time-ordered holdouts are plain window columns; see :mod:`tabulark.functions.windows`.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from tabulark.frames import col, cols, all_not_null
from tabulark.functions.windows import series_window, validation_fold
from tabulark.operators.joins import join_group_stats
from tabulark.operators.ordered import OrderedGroups
from tabulark.storage import materialize

_BUCKET_BITS = 16


def random_split(
    df: DataFrame,
    key: str,
    test_ratio: Fraction,
    strata: Sequence[str] = (),
    seed: int = 42,
) -> DataFrame:
    """Add ``split``, which is 'test' for exactly ``ceil(n * test_ratio)`` rows and 'train' for the others.

    Test rows are allocated across ``strata`` by the largest remainder method; ``n_test`` is the quota of the row's
    stratum. A stratum's test rows are those with the lowest hash of their unique ``key``, so the split is
    deterministic and independent of partitioning. The full table is neither sorted nor shuffled: hashes are counted
    per bucket, and only the bucket in which a quota is reached is ranked to find the cutoff row.
    """
    rows = df.filter(all_not_null(strata)).withColumn(
        "_draw", xxhash64(lit(seed), col(key))
    )
    hashes = rows.select(
        *cols([*strata, key]),
        "_draw",
        shiftright("_draw", 64 - _BUCKET_BITS).alias("_bucket"),
    )
    buckets = materialize(
        hashes.groupBy(*cols(strata), "_bucket").agg(count("*").alias("_rows"))
    )
    running_counts = (
        OrderedGroups.of(buckets, strata, ["_bucket"])
        .summed(running={"_through": F.col("_rows")})
        .frame()
    )
    remaining_quota = F.col("n_test") - (F.col("_through") - F.col("_rows"))
    cutoff_buckets = (
        join_group_stats(
            running_counts, _allocate_test_quotas(buckets, test_ratio, strata), strata
        )
        .filter(remaining_quota.between(1, F.col("_rows")))
        .select(*cols(strata), "_bucket", "n_test", remaining_quota.alias("_wanted"))
    )
    rank = row_number().over(
        Window.partitionBy(*cols(strata), "_bucket").orderBy("_draw", col(key))
    )
    cutoff_rows = (
        join_group_stats(hashes, cutoff_buckets, [*strata, "_bucket"])
        .filter(F.col("_wanted").isNotNull())
        .withColumn("_place", rank)
        .filter(F.col("_place") == F.col("_wanted"))
        .select(
            *cols(strata),
            "n_test",
            F.col("_draw").alias("_last_draw"),
            col(key).alias("_last_key"),
        )
    )
    key_hash = F.col("_draw")
    cutoff_hash = F.col("_last_draw")
    is_test = (key_hash < cutoff_hash) | (
        (key_hash == cutoff_hash) & (col(key) <= F.col("_last_key"))
    )
    return join_group_stats(rows, cutoff_rows, strata).select(
        *cols(df.columns),
        zeroifnull("n_test").alias("n_test"),
        when(is_test, "test").otherwise("train").alias("split"),
    )


def expanding_window_folds(
    df: DataFrame, n_folds: int, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Explode each daily record into one row per expanding-window ``fold`` that uses it, with its ``split``."""
    test_fold = F.col("_tested_in")
    rows = df.withColumn(
        "_tested_in", validation_fold(n_folds, series_window(by, order))
    ).filter(test_fold.isNotNull())
    return (
        rows.withColumn(
            "fold", explode(sequence(greatest(test_fold, lit(1)), lit(n_folds)))
        )
        .withColumn(
            "split", when(F.col("fold") == test_fold, "test").otherwise("train")
        )
        .drop("_tested_in")
    )


def _allocate_test_quotas(
    buckets: DataFrame, test_ratio: Fraction, strata: Sequence[str]
) -> DataFrame:
    """Allocate test rows by largest remainder using exact integer arithmetic. Ties are broken by stratum order."""

    def int_divide(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor)

    def compute_test_size(n: Column) -> Column:
        return int_divide(
            n * test_ratio.numerator + (test_ratio.denominator - 1),
            lit(test_ratio.denominator),
        )

    sizes = buckets.groupBy(cols(strata)).agg(
        F.sum("_rows").cast("decimal(19)").alias("_size")
    )
    if not strata:
        return sizes.select(compute_test_size(F.col("_size")).alias("n_test"))
    total = F.col("_total")
    quota_numerator = compute_test_size(total) * F.col("_size")
    quotas = join_group_stats(
        sizes, buckets.agg(F.sum("_rows").alias("_total"))
    ).withColumns(
        {
            "_floor": int_divide(quota_numerator, total),
            "_shortfall": (total - quota_numerator % total).cast("bigint"),
        }
    )
    by_remainder = OrderedGroups.of(materialize(quotas), [], ["_shortfall", *strata])
    ranked = (
        by_remainder.numbered("_claim")
        .summed(total={"_given": F.col("_floor")})
        .frame()
    )
    extra_row = (F.col("_claim") < compute_test_size(total) - F.col("_given")).cast(
        "int"
    )
    return ranked.select(*cols(strata), (F.col("_floor") + extra_row).alias("n_test"))
