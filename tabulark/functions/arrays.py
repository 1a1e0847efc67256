"""Array column functions, and conversions between Arrow and NumPy for use on executors."""

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    from_json,
    get,
    lit,
    when,
)


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles, passed to Spark as one JSON string to avoid a Py4J call per element."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def double_arrays(rows: Iterable[np.ndarray]) -> Column:
    """Like :func:`double_array`, for an array of arrays."""
    return from_json(
        lit(json.dumps([row.tolist() for row in rows])), "array<array<double>>"
    )


def search_sorted(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= ``value`` by binary search in an ascending array of at most ``max_size`` elements."""
    steps = [2**power for power in reversed(range(max(max_size, 1).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a NumPy matrix, which may share its memory."""
    combined = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of arrays, replacing NaN with null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))
