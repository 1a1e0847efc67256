"""A streaming Parquet file source with its trigger, rate limit and checkpoint settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class FileStreamSource:
    """A file source. Without a trigger ``interval`` such as '1 minute', it processes the available files and stops."""

    source_dir: str
    checkpoint_dir: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source directory as a stream with an explicit schema."""
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.source_dir)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the configured trigger, resuming from its checkpoint."""
        triggered_writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", self.checkpoint_dir
        ).start()
