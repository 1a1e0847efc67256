"""Strict parsers for numeric and date strings. Invalid values become null.

Spark's casts are too lenient for raw exports: they parse ``8d`` as 8, ``nan`` as NaN and ``2024`` as a date.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

# Limit the integer part to 308 digits so that the value is a finite double.
_DECIMAL_POINT = r"\A *[+-]?[0-9]{1,308}(?:\.[0-9]+)? *\z"
_DECIMAL_POINT_OR_COMMA = r"\A *[+-]?[0-9]{1,308}(?:[.,][0-9]+)? *\z"
_INTEGER = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
_INTEGER_WITH_COMMA = r"\A *([+-]?[0-9]+)(?:[.,]0+)? *\z"
_PLAIN_CODE = r"\A[1-9][0-9]*\z"
_CODE_PARTS = r"\A *(?:\+|(-))?0*([0-9]+)(?:(\.[0-9]*[1-9])0*|\.0+)? *\z"
_YEAR_FIRST = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_DAY_FIRST = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def is_decimal(text: Column, comma: bool = False) -> Column:
    """Check that a string consists of digits with an optional sign and fractional part, ignoring surrounding spaces."""
    return text.rlike(_DECIMAL_POINT_OR_COMMA if comma else _DECIMAL_POINT)


def parse_decimal(text: Column, comma: bool = False) -> Column:
    """Parse a decimal string as a double. If ``comma`` is set, also accept a comma as the decimal separator."""
    normalized = replace(text, lit(","), lit(".")) if comma else text
    return when(is_decimal(text, comma), normalized.try_cast("double"))


def parse_whole(text: Column, dtype: str = "bigint", comma: bool = False) -> Column:
    """Parse an integer such as ``7`` or ``7.0`` exactly. Return null if it is fractional or overflows ``dtype``."""
    pattern = _INTEGER_WITH_COMMA if comma else _INTEGER
    return when(text.rlike(pattern), regexp_extract(text, pattern, 1).try_cast(dtype))


def parse_date(text: Column, day_first_marks: str = "") -> Column:
    """Parse ``yyyy-MM-dd``, with an optional time, or ``dd/MM/yyyy``. Invalid dates become null.

    Each separator in ``day_first_marks`` enables a format such as ``3.1.2024``, with a one- or two-digit day and month.
    """
    text = trim(text)
    reordered = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    iso = when(text.rlike(_YEAR_FIRST), substring(text, 1, 10)).when(
        text.rlike(_DAY_FIRST), reordered
    )
    if day_first_marks:
        separator = f"[{re.escape(day_first_marks)}]"
        lenient_pattern = rf"\A([0-9]{{1,2}}){separator}([0-9]{{1,2}}){separator}(?!0000)([0-9]{{4}})\z"
        iso = iso.when(
            text.rlike(lenient_pattern),
            regexp_replace(text, lenient_pattern, "$3-$2-$1"),
        )
    return iso.try_cast("date")


def canonical_code(text: Column) -> Column:
    """Convert a numeric code to canonical form, so that ``01``, ``+1`` and ``1.0`` all become ``1``.

    The code is never cast to a number, so codes too long for a double lose no precision.
    """
    normalized = regexp_replace(text, _CODE_PARTS, "$1$2$3")
    return when(text.rlike(_PLAIN_CODE), text).when(
        is_decimal(text), regexp_replace(normalized, r"\A-0\z", "0")
    )


def code_sort_key(code: Column) -> Column:
    """Build a sort key that orders :func:`canonical_code` results by their exact numeric value."""
    integer_length = length(substring_index(code, ".", 1))
    # For negative codes, larger digits and longer fractional parts must sort first.
    complement = concat(translate(code, "0123456789", "9876543210"), lit("~"))
    is_negative = code.startswith("-")
    return struct(
        when(is_negative, -integer_length).otherwise(integer_length).alias("magnitude"),
        when(is_negative, complement).otherwise(code).alias("digits"),
    )
