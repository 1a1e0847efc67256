"""Top-k and first-row selection, globally or per group. Each task prunes its rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tabulark.frames import cols


def top_k(
    df: DataFrame,
    score: Column,
    k: int,
    tiebreak: Sequence[str],
    largest: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` rows per group with the largest (or smallest) numeric score, with a 1-based rank ``place``.

    Ties are broken by ``tiebreak`` in ascending order, and null scores sort last.
    """
    sort_keys = [score.isNull(), -score if largest else score, *cols(tiebreak)]
    if by:
        rank = row_number().over(Window.partitionBy(*cols(by)).orderBy(*sort_keys))
        return df.withColumn("place", rank).filter(col("place") <= k)
    sortable_row = struct(*sort_keys, struct(cols(df.columns)).alias("_row"))
    top_rows = (
        df.orderBy(sort_keys)
        .limit(k)
        .agg(sort_array(collect_list(sortable_row))["_row"].alias("_rows"))
    )
    return top_rows.select(posexplode("_rows")).select(
        "col.*", (col("pos") + 1).alias("place")
    )


def first_row_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group when sorted by the ``order`` columns."""
    first_row = min_by(struct(cols(df.columns)), struct(cols(order))).alias("_row")
    return df.groupBy(cols(by)).agg(first_row).select("_row.*")
