"""Evaluation metrics for any DataFrame of labels and predictions.

:func:`count_outcomes` aggregates the rows once; all class-based metrics are computed from its small result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tabulark.frames import col, cols, alias_columns, all_not_null
from tabulark.functions.numeric import divide_or_zero
from tabulark.limits import MATRIX_CLASSES
from tabulark.operators.joins import join_group_stats
from tabulark.operators.ordered import OrderedGroups
from tabulark.operators.reshape import union_by_name
from tabulark.storage import materialize


def count_outcomes(
    df: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each observed (``actual``, ``predicted``) pair, excluding rows where either is null."""
    outcome_cols = [
        col(actual_col).alias("actual"),
        col(predicted_col).alias("predicted"),
    ]
    return (
        df.filter(all_not_null([*by, actual_col, predicted_col]))
        .groupBy(*cols(by), *outcome_cols)
        .agg(count("*").alias("n"))
    )


def with_pooled_split(counts_df: DataFrame, split_col: str = "split") -> DataFrame:
    """Duplicate the outcome counts under a 'pooled' split, so metrics are also computed across all splits."""
    return counts_df.withColumn(
        split_col, explode(array(col(split_col), lit("pooled")))
    )


def accuracy(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's row count ``n`` and ``accuracy``."""
    n_correct = _sum_counts_where(F.col("actual") == F.col("predicted"))
    return counts_df.groupBy(cols(by)).agg(
        zeroifnull(F.sum("n")).alias("n"),
        try_divide(n_correct, F.sum("n")).alias("accuracy"),
    )


def binary_scores(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return TP, FP, FN, TN, accuracy, precision, recall and F-score for class 1. Treats 0/0 as 0."""
    actual_pos = F.col("actual") == 1
    predicted_pos = F.col("predicted") == 1
    tp = _sum_counts_where(actual_pos & predicted_pos)
    fp = _sum_counts_where(~actual_pos & predicted_pos)
    fn = _sum_counts_where(actual_pos & ~predicted_pos)
    tn = _sum_counts_where(~actual_pos & ~predicted_pos)
    scores = {
        "accuracy": divide_or_zero(tp + tn, F.sum("n")),
        **_class_scores(tp, tp + fp, tp + fn),
    }
    return counts_df.groupBy(cols(by)).agg(
        *alias_columns({"tp": tp, "fp": fp, "fn": fn, "tn": tn, **scores})
    )


def confusion_matrix(
    counts_df: DataFrame, by: Sequence[str] = (), classes: Sequence | None = None
) -> DataFrame:
    """Zero-fill the outcome counts for every missing pair of ``classes``, which defaults to all observed classes."""
    if classes is None:
        labels_df = counts_df.select(explode(array("actual", "predicted"))).distinct()
        classes = [row[0] for row in MATRIX_CLASSES.collect(labels_df)]
    exploded_classes = explode(
        lit(list(classes)).cast(f"array<{dict(counts_df.dtypes)['actual']}>")
    )
    groups_df = counts_df.select(*cols(by), lit(0).alias("n")).distinct()
    zeros_df = groups_df.withColumn("actual", exploded_classes).withColumn(
        "predicted", exploded_classes
    )
    return (
        union_by_name([counts_df, zeros_df])
        .groupBy(*cols(by), "actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``support``, precision, recall and F-score per class, plus 'macro' and 'weighted' averages.

    ``kind`` identifies the row type, and the group's ``accuracy`` is repeated on every row. Treats 0/0 as 0.
    """
    class_name = F.col("class_name")
    support = F.col("support")
    exploded_df = counts_df.withColumn(
        "class_name", explode(array_distinct(array("actual", "predicted")))
    )
    is_actual = F.col("actual") == class_name
    is_predicted = F.col("predicted") == class_name
    tp = _sum_counts_where(is_actual & is_predicted)
    n_actual = _sum_counts_where(is_actual)
    scores = _class_scores(tp, _sum_counts_where(is_predicted), n_actual)
    per_class_df = exploded_df.groupBy(
        *cols(by), class_name.cast("string").alias("class_name")
    ).agg(n_actual.alias("support"), *alias_columns(scores))

    def average_scores(kind: str, weight: Column) -> DataFrame:
        averages = {
            score: divide_or_zero(F.sum(F.col(score) * weight), F.sum(weight))
            for score in scores
        }
        averages_df = per_class_df.groupBy(cols(by)).agg(
            F.sum(support).alias("support"), *alias_columns(averages)
        )
        return averages_df.filter(support > 0).withColumns(
            {"kind": lit(kind), "class_name": lit("all")}
        )

    scores_df = union_by_name(
        [
            per_class_df.withColumn("kind", lit("class")),
            average_scores("macro", lit(1)),
            average_scores("weighted", support),
        ]
    )
    report_df = join_group_stats(scores_df, accuracy(counts_df, by).drop("n"), by)
    return report_df.select(
        *cols(by), "kind", "class_name", "support", *scores, "accuracy"
    )


def roc_curve(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return true and false positive counts and rates at every distinct score, numbered by descending score.

    Labels are 0 or 1. ``point_no`` 0 is the origin and has a null ``threshold``. A rate is null if its class is absent.
    """
    return _compute_roc_points(_count_by_threshold(df, label_col, score_col, by), by)


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return both class counts and the exact ROC ``auc``, which is null if a class is absent. Ties count as half."""
    return _compute_auc(_count_by_threshold(df, label_col, score_col, by), by)


def roc_curve_and_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`roc_curve` and :func:`roc_auc` in a single pass over the input."""
    thresholds_df = _count_by_threshold(df, label_col, score_col, by)
    return _compute_roc_points(thresholds_df, by), _compute_auc(thresholds_df, by)


def direction_outcome(actual: Column, predicted: Column) -> Column:
    """Label an up (1) or down (0) prediction 'correct_up', 'correct_down' or 'wrong'; null if either input is null."""
    correct_label = when(actual == 1, "correct_up").otherwise("correct_down")
    return when(actual == predicted, correct_label).when(actual != predicted, "wrong")


def _sum_counts_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, F.col("n"))))


def _class_scores(
    tp: Column, n_predicted: Column, support: Column
) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, n_predicted),
        "recall": divide_or_zero(tp, support),
        "f_score": divide_or_zero(2 * tp, n_predicted + support),
    }


def _count_by_threshold(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str]
) -> DataFrame:
    valid_df = df.filter(all_not_null([*by, score_col]) & col(label_col).isin(0, 1))
    thresholds_df = valid_df.groupBy(
        *cols(by), col(score_col).cast("double").alias("threshold")
    ).agg(
        count_if(col(label_col) == 1).alias("_up"),
        count_if(col(label_col) == 0).alias("_down"),
    )
    return materialize(thresholds_df.withColumn("_descent", -F.col("threshold")))


def _with_cumulative_counts(
    thresholds_df: DataFrame, by: Sequence[str]
) -> OrderedGroups:
    positives = F.col("_up")
    negatives = F.col("_down")
    groups = OrderedGroups.of(thresholds_df, by, ["_descent"])
    return groups.summed(
        running={"tp": positives, "fp": negatives},
        total={"n_positive": positives, "n_negative": negatives},
    )


def _compute_roc_points(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    points_df = (
        _with_cumulative_counts(thresholds_df, by).numbered("point_no", start=1).frame()
    )
    totals_df = thresholds_df.groupBy(cols(by)).agg(
        F.sum("_up").alias("n_positive"), F.sum("_down").alias("n_negative")
    )
    origins_df = totals_df.withColumns(dict.fromkeys(["point_no", "tp", "fp"], lit(0)))
    rates = {
        "tpr": try_divide("tp", "n_positive"),
        "fpr": try_divide("fp", "n_negative"),
    }
    return union_by_name([points_df, origins_df]).select(
        *cols(by), "point_no", "threshold", "tp", "fp", *alias_columns(rates)
    )


def _compute_auc(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    positives = F.col("_up")
    negatives = F.col("_down")
    mann_whitney_u = F.sum(negatives * (F.col("tp") - positives / 2))
    points_df = _with_cumulative_counts(thresholds_df, by).frame()
    return points_df.groupBy(cols(by)).agg(
        zeroifnull(F.sum(positives)).alias("n_positive"),
        zeroifnull(F.sum(negatives)).alias("n_negative"),
        try_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
