"""Size limits on collected and broadcast data. Each is a Spark config option that can be overridden per job."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession


class Limit(NamedTuple):
    """A Spark config key, its default value, and a description of what it limits."""

    setting: str
    default: int
    what: str

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))

    def check(self, spark: SparkSession, count: int) -> None:
        """Raise a ``ValueError`` naming the config key if ``count`` exceeds the limit."""
        if count > (limit := self.of(spark)):
            raise ValueError(
                f"There are more than {limit:,} {self.what}; raise {self.setting} to allow more."
            )

    def collect(self, df: DataFrame) -> list[Row]:
        """Collect ``df`` to the driver, raising if its row count exceeds the limit."""
        rows = df.limit(self.of(df.sparkSession) + 1).collect()
        self.check(df.sparkSession, len(rows))
        return rows


FIT_ROWS = Limit(
    "spark.tabulark.maxFitRows", 500_000, "labelled rows to fit a model on"
)
CATEGORIES = Limit("spark.tabulark.maxCategories", 5_000, "categories to encode")
CLASSES = Limit("spark.tabulark.maxClasses", 100, "classes to train on")
MATRIX_CLASSES = Limit(
    "spark.tabulark.maxMatrixClasses", 10_000, "classes for a confusion matrix"
)
FOREST_NODES = Limit(
    "spark.tabulark.maxForestNodes", 20_000_000, "nodes in the forests of one fit"
)
FIT_GROUPS = Limit(
    "spark.tabulark.maxFitGroups", 200, "groups for an iterative regression"
)
SCENARIOS = Limit("spark.tabulark.maxScenarios", 10_000, "scenarios")
FILE_LAYOUTS = Limit(
    "spark.tabulark.maxFileLayouts",
    200,
    "numbers of columns among the files of a folder",
)
