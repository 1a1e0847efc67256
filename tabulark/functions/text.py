"""Column functions for cleaning, recoding and classifying text."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    replace,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from tabulark.frames import prevent_udf_duplication


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def unquote(text: Column) -> Column:
    """Remove all double quotes, then trim spaces. Return null if the result is empty."""
    return null_if_empty(trim(replace(text, lit('"'), lit(""))))


def squeeze_spaces(text: Column) -> Column:
    """Trim surrounding spaces and collapse repeated spaces. Tabs and line breaks are preserved."""
    return regexp_replace(trim(text), " {2,}", " ")


def join_text(texts: Sequence[Column]) -> Column:
    """Join non-null strings into one lowercase line, collapsing each run of Unicode whitespace to a single space."""
    return lower(regexp_replace(concat_ws(" ", *texts), r"(?U)\s{2,}|[\s&&[^ ]]", " "))


def spelling_key(text: Column) -> Column:
    """Convert a name to a matching key that ignores accents, case and extra spaces.

    Spark has no Unicode normalisation, so this uses a Python UDF; apply it to distinct names where possible.
    """

    @arrow_udf(StringType())
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return squeeze_spaces(
        lower(
            regexp_replace(prevent_udf_duplication(normalize_nfd)(text), r"\p{M}", "")
        )
    )


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up a value in ``mapping`` by exact match, returning null if it is not found."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), value
    )


def categorize(
    text: Column, keywords: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first category with a keyword that is a substring of the text, or ``default`` if none matches."""
    matches = [
        when(text.contains(term), category)
        for category, terms in keywords.items()
        for term in terms
    ]
    return coalesce(*matches, lit(default))
