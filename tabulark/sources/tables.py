"""Stored input tables. The table ``name`` is the Parquet file or directory ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tabulark import storage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(_table_path(data_dir, name))


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists."""
    return storage.exists(spark, _table_path(data_dir, name))


def create_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new input table, failing if it already exists."""
    df.write.parquet(_table_path(data_dir, name))


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
