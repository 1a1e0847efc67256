"""Sampling of training data, and parallel fitting of independent models on the sample.

Trees, networks and kernel machines are fitted on at most roughly ``spark.tabulark.maxFitRows`` labelled rows. This is
the only sampling step: thresholds and all other statistics use the whole sample, and scoring covers every input row.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.frames import Item, Result, key_hash
from tabulark.functions.arrays import to_matrix
from tabulark.learning.base import (
    FEATURES,
    FOLD,
    LABEL,
    NoTrainingRowsError,
    select_training_columns,
)
from tabulark.limits import CLASSES, FIT_ROWS
from tabulark.storage import stage


class TrainingExamples(NamedTuple):
    """Training rows as arrays, sorted by fold."""

    features: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    def below(self, fold: int | None) -> Self:
        """Return the training rows for ``fold``: those in earlier folds, or all rows if it is None."""
        end = len(self.folds) if fold is None else np.searchsorted(self.folds, fold)
        return self._make(values[:end] for values in self)


def sample_training_rows(train: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sample rows by the hash of ``key_cols``, at the same rate for every class and with at least one row per class."""
    n_rows = train.count()
    max_rows = FIT_ROWS.of(train.sparkSession)
    row_hash = key_hash(key_cols)
    if n_rows <= max_rows:
        return train
    min_hashes = [
        row.lowest
        for row in CLASSES.collect(
            train.groupBy(LABEL).agg(F.min(row_hash).alias("lowest"))
        )
    ]
    return stage(
        train.filter(
            (row_hash / 2.0**64 + 0.5 < max_rows / n_rows) | row_hash.isin(min_hashes)
        )
    )


def collect_sample(train: DataFrame) -> pa.Table:
    """Collect the output of :func:`sample_training_rows`. Raise if it is empty or exceeds twice the row limit."""
    n_rows = train.count()
    if not n_rows:
        raise NoTrainingRowsError("There are no training rows.")
    if n_rows > 2 * FIT_ROWS.of(train.sparkSession):
        raise ValueError(
            f"{n_rows:,} rows exceed {FIT_ROWS.setting}; draw a fit_sample first."
        )
    return train.toArrow()


def fit_in_tasks(
    train: DataFrame,
    key_cols: Sequence[str],
    fit_fn: Callable[[TrainingExamples, Item], Result],
    configs: Sequence[Item],
) -> list[Result]:
    """Broadcast the output of :func:`sample_training_rows` and run ``fit_fn`` in one Spark task per config.

    Within a fold, rows are sorted by the hash of ``key_cols``, so models do not depend on partitioning. Failed tasks
    are safe to retry.
    """
    table = collect_sample(
        select_training_columns(train, key_hash(key_cols).alias("draw"))
    )
    table = table.sort_by([(FOLD, "ascending"), ("draw", "ascending")])
    sc = train.sparkSession.sparkContext
    broadcast_arrays = sc.broadcast(
        (to_matrix(table[FEATURES]), table[LABEL].to_numpy(), table[FOLD].to_numpy())
    )
    try:
        index_rdd = sc.parallelize(range(len(configs)), len(configs))
        return index_rdd.map(
            lambda index: fit_fn(
                TrainingExamples(*broadcast_arrays.value), configs[index]
            )
        ).collect()
    finally:
        broadcast_arrays.destroy()
