"""SparkSession builders with defaults tuned for the jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time it takes to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short, similar queries, so reuse the generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# A small young generation lets the JVM reuse already allocated memory, which suits many short jobs.
_LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -Xmn800m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the cluster set by ``spark-submit``, with ``settings`` overriding the defaults."""
    return (
        SparkSession.builder.appName("tabulark")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that runs in local mode."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JAVA_OPTIONS,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**local_settings, **(settings or {})})
