"""Streaming ingestion of monthly uploads into the household survey table."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tabulark.frames import create_local_df
from tabulark.plans.survey.jobs import parse_interviews
from tabulark.sources.uploads import UPLOAD_SCHEMA, Loaded
from tabulark.streaming.arrivals import FileStreamSource


def start_interview_ingestion(
    spark: SparkSession, source: FileStreamSource, table_dir: str
) -> StreamingQuery:
    """Append the interviews from each new upload to a table. Spark's file sink commits every batch exactly once."""
    files = source.read(spark, UPLOAD_SCHEMA).filter(col("folder") == "survey")
    return source.start(
        parse_interviews(files).writeStream.format("parquet").option("path", table_dir)
    )


def read_ingested_interviews(spark: SparkSession, table_dir: str) -> Loaded:
    """Read the interviews and rejected files from all committed batches."""
    schema = parse_interviews(create_local_df(spark, [], UPLOAD_SCHEMA)).schema
    return Loaded.of(spark.read.schema(schema).parquet(table_dir))
