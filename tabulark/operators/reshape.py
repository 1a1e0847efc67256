"""Column selection, schema alignment, unions, pivots and unpivots."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, inline, lit, struct, when
from pyspark.sql.types import NumericType, StructType

from tabulark.frames import col, cols, all_not_null


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. Columns missing from ``df`` are filled with nulls."""
    return df.select(
        [
            (col(field.name) if field.name in df.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def find_matching_columns(
    df: DataFrame, pattern: str = "", numeric: bool = False
) -> list[str]:
    """Return the column names containing a match for the regex ``pattern``, optionally only ``numeric`` columns."""
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, NumericType) or not numeric
    ]
    return [field.name for field in fields if re.search(pattern, field.name)]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Like :func:`union_by_name`, but prepend a ``source_col`` column holding each DataFrame's name."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so fixed groups appear even for empty input. Aggregates that skip nulls are unaffected."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    column_map: Mapping[object, Mapping[str, str]],
) -> DataFrame:
    """Unpivot repeating column groups into rows, keeping nulls.

    For each value of ``key``, ``column_map`` maps the output columns to their source columns, for example
    ``{2023: {"score": "score_2023"}, 2024: {"score": "score_2024"}}``.
    """
    structs = [
        struct(
            lit(label).alias(key),
            *[col(source).alias(name) for name, source in sources.items()]
        )
        for label, sources in column_map.items()
    ]
    return df.select(*cols(ids), inline(array(structs)))


def to_wide(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    value: str,
    column_map: Mapping[object, str],
) -> DataFrame:
    """Pivot to one row per ID, with the mean ``value`` for each ``key`` in the column named by ``column_map``.

    Rows with a null ID are dropped, as are IDs with no non-null value for any listed key.
    """
    filtered = df.filter(all_not_null([*ids, value]) & col(key).isin(list(column_map)))
    means = [
        avg(when(col(key) == label, col(value))).alias(name)
        for label, name in column_map.items()
    ]
    return filtered.groupBy(cols(ids)).agg(*means)
