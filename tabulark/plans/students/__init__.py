"""Student panel data from a tutoring programme: descriptive analyses, tests, risk models and the full report."""

from tabulark.plans.students.decline import (
    box_stats,
    change_smoother,
    correlations,
    decline_drivers,
    decline_logit,
)
from tabulark.plans.students.indicators import (
    centre_auc,
    centre_quartiles,
    centre_regressions,
    cohort_profile,
    engagement_bands,
    indicator_agreement,
    roc_curve,
    score_drivers,
    self_assessment,
    trend_lines,
)
from tabulark.plans.students.panel import (
    file_load,
    random_split,
    scores_long,
    scores_wide,
)
from tabulark.plans.students.progress import (
    phase_means,
    programme_effect,
    quartiles_approx,
    score_distribution,
    trend_volatility,
)
from tabulark.plans.students.report import report_run
from tabulark.plans.students.schools import keyword_counts, school_segments

__all__ = [
    "box_stats",
    "centre_auc",
    "centre_quartiles",
    "centre_regressions",
    "change_smoother",
    "cohort_profile",
    "correlations",
    "decline_drivers",
    "decline_logit",
    "engagement_bands",
    "file_load",
    "indicator_agreement",
    "keyword_counts",
    "phase_means",
    "programme_effect",
    "quartiles_approx",
    "random_split",
    "report_run",
    "roc_curve",
    "school_segments",
    "score_distribution",
    "score_drivers",
    "scores_long",
    "scores_wide",
    "self_assessment",
    "trend_lines",
    "trend_volatility",
]
