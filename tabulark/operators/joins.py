"""Skew-aware joins that attach one row per group to a table whose groups may be arbitrarily large."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tabulark.frames import col, collect_bounded, key_hash
from tabulark.functions.numeric import sum_columns
from tabulark.storage import materialize

BROADCAST_BYTES_SETTING = "spark.tabulark.broadcastBytes"

_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_VALUE = 16
# A key is hot if it accounts for at least this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``stats_df``, which has one row per ``by`` group, to the rows of each group.

    ``stats_df`` is evaluated eagerly. Without group keys, its single row is added as literals; otherwise see
    :func:`join_lookup`.
    """
    if by:
        return join_lookup(df, materialize(stats_df), by)
    rows = collect_bounded(
        stats_df, 1, "rows of statistics for a table without group keys"
    )
    values = rows[0] if rows else [None] * len(stats_df.columns)
    return df.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(stats_df.schema, values)
        }
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join a materialized ``lookup_df`` that has one row per key. Rows with a null or unmatched key get nulls.

    The lookup table is broadcast if its measured size is within the limit, which avoids shuffling ``df``. Otherwise
    only the lookup rows for the hot keys of ``df`` are broadcast, and the remaining keys use a sort-merge join.
    """
    join_keys = list(by)
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, "left")
    hot_hashes = (
        df.select(key_hash(by).alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = key_hash(by).isin(hot_hashes)
    hot_joined_df = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), join_keys, "left"
    )
    return (
        df.filter(~is_hot)
        .join(lookup_df.hint("merge"), join_keys, "left")
        .unionByName(hot_joined_df)
    )


def hint_build_side(materialized_df: DataFrame) -> DataFrame:
    """Hint the build side of a join: broadcast if its measured size is within the limit, otherwise shuffle hash.

    Both strategies avoid sorting the wider probe side.
    """
    return (
        broadcast(materialized_df)
        if _fits_broadcast(materialized_df)
        else materialized_df.hint("shuffle_hash")
    )


def _fits_broadcast(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    size_bytes = df.agg(
        F.sum(
            sum_columns(
                _estimate_size_bytes(col(field.name), field.dataType)
                for field in df.schema
            )
        )
    ).first()[0]
    return (size_bytes or 0) <= max_bytes


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return _BYTES_PER_VALUE + zeroifnull(octet_length(value))
    if isinstance(data_type, ArrayType):
        return _BYTES_PER_VALUE * (1 + zeroifnull(array_size(value)))
    if isinstance(data_type, StructType):
        return sum_columns(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    return lit(_BYTES_PER_VALUE)
