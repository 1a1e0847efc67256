"""Monthly batches of a household survey: consolidation, profiling and counts."""

from tabulark.plans.survey.jobs import (
    code_counts,
    consolidate,
    distinct_approx,
    file_load,
    profile,
)

__all__ = ["code_counts", "consolidate", "distinct_approx", "file_load", "profile"]
