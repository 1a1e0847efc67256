"""Jobs for a lifestyle and body weight study: preprocessing, classification and scoring of submitted forms."""

from tabulark.plans.health.advice import advice_briefs, advice_text
from tabulark.plans.health.forms import form_validation, log_append, score_batch
from tabulark.plans.health.records import (
    baseline_confusion,
    baseline_report,
    class_weights,
    export_load,
    feature_matrix,
    impute,
    normalize,
    stratified_split,
)

__all__ = [
    "advice_briefs",
    "advice_text",
    "baseline_confusion",
    "baseline_report",
    "class_weights",
    "export_load",
    "feature_matrix",
    "form_validation",
    "impute",
    "log_append",
    "normalize",
    "score_batch",
    "stratified_split",
]
