"""Missing value handling and validation rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    min_by,
    struct,
    when,
)

from tabulark.frames import col, cols
from tabulark.functions.numeric import sum_columns, finite_or_null


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of several string columns in one scan, returning ``name``, ``value`` and ``count``."""
    unpivoted_df = df.unpivot([], cols(columns), "name", "value")
    return (
        unpivoted_df.filter(F.col("value").isNotNull()).groupBy("name", "value").count()
    )


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the mode of each string column, or None if it has no values. Ties resolve to the smallest value."""
    mode_expr = min_by("value", struct(-F.col("count"), "value"))
    return {
        **dict.fromkeys(columns),
        **dict(category_counts(df, columns).groupBy("name").agg(mode_expr).collect()),
    }


def impute(
    df: DataFrame,
    fill_values: Mapping[str, float | str | None],
    count_as: str | None = None,
) -> DataFrame:
    """Replace nulls with each column's fill value, optionally counting the imputed values per row in ``count_as``."""
    non_null_fills = {
        name: value for name, value in fill_values.items() if value is not None
    }
    columns = {
        name: coalesce(col(name), lit(value)) for name, value in non_null_fills.items()
    }
    if count_as:
        columns[count_as] = sum_columns(
            [lit(0), *[col(name).isNull().cast("int") for name in non_null_fills]]
        )
    return df.withColumns(columns)


@dataclass(frozen=True)
class RangeRule:
    """Require a number between ``low`` and ``high`` inclusive, which must be an integer if ``whole`` is set."""

    low: float
    high: float
    whole: bool = False

    def holds(self, value: Column) -> Column:
        in_range = value.between(self.low, self.high)
        return in_range & (value % 1 == 0) if self.whole else in_range


@dataclass(frozen=True)
class AllowedValuesRule:
    """Require a value to exactly match one of ``choices``."""

    choices: tuple

    def holds(self, value: Column) -> Column:
        return value.isin(*self.choices)


def rule_violations(rules: Mapping[str, RangeRule | AllowedValuesRule]) -> Column:
    """Return an array of the column names that fail validation, in the order of ``rules``. Nulls fail every rule."""
    violations = [
        when(~rule.holds(col(name)).eqNullSafe(True), name)
        for name, rule in rules.items()
    ]
    return array_compact(array(violations))
