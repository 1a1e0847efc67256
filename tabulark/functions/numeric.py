"""Arithmetic on doubles that handles missing values and division by zero consistently, regardless of ANSI mode."""

import operator
import sys
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, sqrt, try_divide, when


def is_finite(value: Column) -> Column:
    """Return true for finite values and false for NaN or infinity. Supports predicate pushdown to Parquet."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def nonzero_or_null(value: Column) -> Column:
    """Like :func:`finite_or_null`, for columns where zero also represents a missing value."""
    return when(is_finite(value) & (value != 0), value)


def truncate(value: Column) -> Column:
    """Truncate toward zero. The result stays a double to avoid overflow."""
    return value - value % 1


def round_even(value: Column, digits: int) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy: 1.015 rounds to 1.01."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def min_max_scale(
    value: Column, low: Column, high: Column, min_range: float = 0.0
) -> Column:
    """Map ``low`` to 0 and ``high`` to 1, without clipping. A range of 0 or below ``min_range`` is treated as 1."""
    value_range = high - low
    return (value - low) / when(
        (value_range > 0) & (value_range >= min_range), value_range
    ).otherwise(1.0)


def sum_columns(values: Iterable[Column]) -> Column:
    """Sum columns from left to right, returning null if any value is null."""
    return reduce(operator.add, values)


def row_non_null_count(values: Sequence[Column]) -> Column:
    """Count the non-null values in each row."""
    return sum_columns(value.isNotNull().cast("int") for value in values)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    return try_divide(
        sum_columns(coalesce(value, lit(0.0)) for value in values),
        row_non_null_count(values),
    )


def row_stddev(values: Sequence[Column]) -> Column:
    """Return the row-wise sample standard deviation of the non-null values, or null if there are fewer than two."""
    mean = row_mean(values)
    count = row_non_null_count(values)
    sum_of_squares = sum_columns(
        coalesce((value - mean) ** 2, lit(0.0)) for value in values
    )
    return sqrt(sum_of_squares / when(count > 1, count - 1))


def bmi(weight: Column, height: Column) -> Column:
    """Compute body mass index from kilograms and metres, returning null if the height is zero."""
    return try_divide(weight, height * height)
