"""DataFrame helpers shared across the package."""

import contextvars
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def cols(names: Iterable[str]) -> list[Column]:
    """Reference multiple columns by their literal names."""
    return [col(name) for name in names]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def key_hash(names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the key columns, or a constant if there are none."""
    return xxhash64(lit(0), *cols(names))


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns to ``_0``, ``_1``, etc., because Spark's Arrow functions mishandle dots in column names."""
    return df.toDF(*[f"_{index}" for index in range(len(df.columns))])


def prevent_udf_duplication(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF as nondeterministic so the optimiser does not duplicate it during predicate pushdown."""
    return udf.asNondeterministic()


def broadcast_with_code(spark: SparkSession, value: Item) -> Callable[[], Item]:
    """Broadcast a bounded-size value with its class definitions and return a function that loads it in a task."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    """Return the schema with the fields from a DDL string appended."""
    return StructType([*schema.fields, *StructType.fromDDL(fields_ddl).fields])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return rows


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. An already cached DataFrame stays cached."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
