"""Analyse the free-text assessment fields: classify school types and count keywords in the remarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from tabulark.frames import cols, repartition_if_small
from tabulark.functions.text import categorize, join_text
from tabulark.operators import summaries
from tabulark.plans.students.panel import (
    REMARK_COLUMNS,
    Tables,
    overall_score,
    read_panel,
)
from tabulark.sources.sinks import publish_tables

# School name substrings that identify each type, in order of precedence, and the fallback for unmatched names.
SCHOOL_TYPES = {"Pública": ["pública"], "Privada": ["privada", "rede decisão"]}
OTHER_SCHOOLS = "Outros"

# Topic keywords to search for in the remarks.
KEYWORDS = [
    "família",
    "internet",
    "transporte",
    "fome",
    "reforço",
    "moradia",
    "saúde",
    "escola",
    "violência",
    "emprego",
    "educação",
    "recursos",
    "lições de casa",
]


def school_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare three-year scores across public, private and other schools, and publish the ``keywords`` table."""
    return publish_tables(segment_tables(read_panel(spark, data_dir)), out_dir)[
        "school_types"
    ]


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assessments whose remarks contain each keyword, using a case-insensitive substring match."""
    return _count_keywords(read_panel(spark, data_dir))


def segment_tables(panel: DataFrame) -> Tables:
    """Build the result tables for :func:`school_segments`."""
    school_type = categorize(lower("ie"), SCHOOL_TYPES, OTHER_SCHOOLS)
    scores = panel.select(
        school_type.alias("school_type"), overall_score().alias("score")
    )
    renames = {"n": "n_scored", "mean": "mean_score", "sd": "sd_score"}
    segments = summaries.group_stats(scores, "score", by=["school_type"]).select(
        "school_type", "n_rows", *renames
    )
    return {
        "school_types": segments.withColumnsRenamed(renames),
        "keywords": _count_keywords(panel),
    }


def _count_keywords(panel: DataFrame) -> DataFrame:
    remarks = repartition_if_small(
        panel.select([name for name in REMARK_COLUMNS if name in panel.columns])
    )
    return summaries.keyword_counts(remarks, join_text(cols(remarks.columns)), KEYWORDS)
