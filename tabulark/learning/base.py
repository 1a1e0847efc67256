"""Column names and the interface shared by all classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    col,
    greatest,
    lit,
    raise_error,
    when,
)

from tabulark.frames import prevent_udf_duplication
from tabulark.functions.arrays import from_matrix, array_argmax, to_matrix

FEATURES = "features"
LABEL = "label"
WEIGHT = "row_weight"
FOLD = "fold"
PROBABILITIES = "probabilities"
PREDICTION = "prediction"

# Sums of squares of larger values can overflow a double.
_MAX_SAFE_TO_SQUARE = 1e140


class NoTrainingRowsError(ValueError):
    """Raised when there are no labelled rows to train on."""


class Classifier(ABC):
    """A fitted model. Subclasses are dataclasses so that :mod:`tabulark.learning.store` can save them."""

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add class ``probabilities`` and their argmax as ``prediction``. Ties resolve to the lowest class index."""


class MatrixClassifier(Classifier):
    """A bounded-size model that is shipped to executors for vectorised scoring of Arrow batches."""

    @abstractmethod
    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each row of ``features``."""

    @classmethod
    def together(
        cls, models: Sequence[Self]
    ) -> Callable[[np.ndarray], list[np.ndarray]]:
        """Return a function computing each model's :meth:`probabilities`. Subclasses may share work across models."""
        return lambda features: [model.probabilities(features) for model in models]

    def score(self, df: DataFrame) -> DataFrame:
        @arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            # Round so identical rows score identically: floating-point error in matmul depends on batch position.
            return from_matrix(self.probabilities(to_matrix(features)).round(10))

        return with_prediction(df, prevent_udf_duplication(predict_proba)(FEATURES))


@dataclass(frozen=True)
class OnlyClass(Classifier):
    """A constant classifier for training data that contains a single class."""

    def score(self, df: DataFrame) -> DataFrame:
        return with_prediction(df, array(lit(1.0)))


def with_prediction(df: DataFrame, probabilities: Column) -> DataFrame:
    """Add the ``probabilities`` and ``prediction`` columns returned by :meth:`Classifier.score`."""
    return df.withColumn(PROBABILITIES, probabilities).withColumn(
        PREDICTION, array_argmax(col(PROBABILITIES))
    )


def select_training_columns(train: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``features``, ``label``, ``fold`` (0 if the column is absent) and any ``extra_cols``."""
    return train.select(
        FEATURES,
        LABEL,
        col(FOLD) if FOLD in train.columns else lit(0).alias(FOLD),
        *extra_cols,
    )


def guard_square_overflow(train: DataFrame) -> DataFrame:
    """Add a check that fails training with a clear error if a feature is large enough to overflow a sum of squares."""
    is_in_range = (
        greatest(array_max(FEATURES), -array_min(FEATURES)) <= _MAX_SAFE_TO_SQUARE
    )
    error = raise_error(
        f"A feature beyond {_MAX_SAFE_TO_SQUARE:g} would overflow this model; mend or rescale it."
    )
    return train.withColumn(FEATURES, when(is_in_range, col(FEATURES)).otherwise(error))


def with_bias(features: np.ndarray) -> np.ndarray:
    """Append a bias (intercept) column of ones."""
    return np.column_stack([features, np.ones(len(features))])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of class scores to probabilities without overflow."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
