"""Profiles, counts and histograms. Each partially aggregates its input before the first shuffle."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tabulark.frames import col, cols, create_local_df, all_not_null
from tabulark.operators.cleaning import null_non_finite
from tabulark.operators.joins import join_group_stats
from tabulark.operators.ordered import OrderedGroups
from tabulark.storage import materialize


def profile(df: DataFrame) -> DataFrame:
    """Return each column's ``column_name``, ``column_type`` and non-null count ``n_filled``, plus total ``n_rows``."""
    columns = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("column_type"),
            count("*").alias("n_rows"),
            count(col(name)).alias("n_filled"),
        )
        for name, dtype in df.dtypes
    ]
    return (
        null_non_finite(df)
        .agg(array(columns).alias("columns"))
        .select(inline("columns"))
    )


def group_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary statistics of a column for each group.

    Returns ``n_rows``, the non-null count ``n``, ``mean``, the sample standard deviation ``sd``, ``min`` and ``max``.
    """
    return (
        df.filter(all_not_null(by))
        .groupBy(cols(by))
        .agg(
            count("*").alias("n_rows"),
            count(col(value)).alias("n"),
            avg(col(value)).alias("mean"),
            stddev_samp(col(value)).alias("sd"),
            F.min(col(value)).alias("min"),
            F.max(col(value)).alias("max"),
        )
    )


def estimate_distinct_count(key: Column, bits: int = 14) -> Column:
    """Estimate the number of distinct keys using a HyperLogLog sketch with ``2 ** bits`` registers.

    The default has a standard error of 0.8%. Unioning the sketch with itself removes its dependence on insertion
    order, so the estimate depends only on the set of keys.
    """
    sketch = hll_sketch_agg(key, bits)
    return hll_sketch_estimate(hll_union(sketch, sketch))


def value_counts(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    tiebreak: Column | None = None,
) -> DataFrame:
    """Return each value's count ``n``, ``pct`` and rank ``place`` per group, plus the distinct count ``n_values``.

    Rank 1 is the most frequent value. Ties are broken by ``tiebreak``, an expression of the value, which defaults to
    the value itself. ``weight`` names an optional column of frequency weights.
    """
    grouped = df.filter(all_not_null([*by, value])).groupBy(cols([*by, value]))
    counts = grouped.agg(F.sum(col(weight) if weight else lit(1)).alias("n"))
    sort_keys = {
        "_rarity": -F.col("n"),
        "_tiebreak": col(value) if tiebreak is None else tiebreak,
    }
    groups = OrderedGroups.of(
        materialize(counts.withColumns(sort_keys)), by, list(sort_keys)
    )
    ranked = (
        groups.numbered("place", start=1)
        .summed(total={"_total": F.col("n"), "n_values": lit(1)})
        .frame()
    )
    pct = 100.0 * F.col("n") / F.col("_total")
    return ranked.select(
        *cols([*by, value]), "n", pct.alias("pct"), "n_values", "place"
    )


def histogram(
    df: DataFrame, value: str, bins: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins from each group's minimum to its maximum, including empty bins.

    Each bin includes its ``lower_edge``, and the last also includes its ``upper_edge``. A zero-width range is padded
    by 0.5 on each side. The group's ``mean`` and ``sd`` are repeated on all its rows.
    """
    values = df.select(*cols(by), col(value).cast("double").alias("_value")).filter(
        all_not_null([*by, "_value"])
    )
    padding = when(F.col("min") == F.col("max"), 0.5).otherwise(0.0)
    bounds = [
        (F.col("min") - padding).alias("_low"),
        (F.col("max") + padding).alias("_high"),
    ]
    ranges = materialize(
        group_stats(values, "_value", by)
        .filter(F.col("n") > 0)
        .select(*cols(by), "mean", "sd", *bounds)
    )
    low = F.col("_low")
    high = F.col("_high")
    x = F.col("_value")
    width = (high - low) / bins

    def get_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + index * width)

    # Floating-point division can be off by one bin for a value on an edge, so correct the index against the edges.
    raw_index = floor(try_divide(x - low, width))
    bin_index = (
        raw_index
        - (x < get_edge(raw_index)).cast("int")
        + (x >= get_edge(raw_index + 1)).cast("int")
    )
    bin_no = least(bin_index + 1, lit(bins)).cast("int").alias("bin_no")
    counts = join_group_stats(values, ranges, by).groupBy(*cols(by), bin_no).count()
    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(1), lit(bins))))
    return all_bins.join(counts, [*by, "bin_no"], "left").select(
        *cols(by),
        "bin_no",
        get_edge(F.col("bin_no") - 1).alias("lower_edge"),
        get_edge(F.col("bin_no")).alias("upper_edge"),
        zeroifnull("count").alias("n"),
        "mean",
        "sd",
    )


def assign_band(
    value: Column, edges: Sequence[float], close_last: bool = False
) -> Column:
    """Return the label of the ``[low, high)`` band containing ``value``, such as ``3-4``, or null outside ``edges``.

    The last edge is exclusive unless ``close_last`` is set.
    """
    cases = [
        when((value >= low) & (value < high), _band_name(low, high))
        for low, high in pairwise(edges)
    ]
    if close_last:
        cases.append(when(value == edges[-1], _band_name(*edges[-2:])))
    return coalesce(*cases)


def rate_by_band(
    df: DataFrame,
    value: str,
    edges: Sequence[float],
    flag: str,
    close_last: bool = False,
) -> DataFrame:
    """Return each band's row count ``n`` and the ``pct`` of non-null flags that are true.

    Bands are defined by :func:`assign_band`. Empty bands are included.
    """
    bands = create_local_df(
        df.sparkSession,
        [[_band_name(low, high)] for low, high in pairwise(edges)],
        "band STRING",
    )
    rates = df.groupBy(assign_band(col(value), edges, close_last).alias("band")).agg(
        count("*").alias("n"), (100 * avg(col(flag).cast("int"))).alias("pct")
    )
    return bands.join(rates, "band", "left").withColumn("n", zeroifnull("n"))


def keyword_counts(df: DataFrame, text: Column, keywords: Sequence[str]) -> DataFrame:
    """Count the rows whose text contains each ``keyword``, as ``n_rows``. Keywords with no matches are omitted."""
    matched = array(
        [
            when(F.col("_text").contains(keyword), keyword)
            for keyword in dict.fromkeys(keywords)
        ]
    )
    exploded = df.select(text.alias("_text")).select(explode(matched).alias("keyword"))
    return (
        exploded.filter(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(count("*").alias("n_rows"))
    )


def _band_name(low: float, high: float) -> str:
    return f"{low:g}-{high:g}"
