"""Gradient-boosted trees on log loss (Friedman 2001), with second-order gains and leaf values.

Boosting is sequential, but classes, folds and hyperparameter sets are independent, so Spark runs each as a task. MLlib
instead runs a job for every model, round and tree level, which adds up to tens of thousands of jobs for a tuning grid.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from tabulark.learning.base import MatrixClassifier, sigmoid, softmax
from tabulark.learning.bins import BinnedRows, Bins
from tabulark.learning.sample import TrainingExamples, fit_in_tasks

# Gradients are quantized to multiples of this unit so that sums are exact and models do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-24
_LEAF_PENALTY = 1 / _FIXED_POINT_UNIT
_MIN_LEAF_HESSIAN = 1 / _FIXED_POINT_UNIT
_BYTES_PER_STEP = 2**20


@dataclass(frozen=True)
class BoostingParams:
    """The number of trees, their depth, and the learning rate."""

    rounds: int
    depth: int
    rate: float


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble for the log odds of one class. Each array row is a complete tree in level order."""

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    leaf_rows: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of every row."""
        return _EnsembleScorer([self]).log_odds(features)[0]

    def first(self, rounds: int) -> "Ensemble":
        """Return the ensemble truncated to its first ``rounds`` trees."""
        trees = self.feature, self.threshold, self.leaf_value, self.leaf_rows
        return Ensemble(self.prior, *(values[:rounds] for values in trees))

    def starts_with(self, other: "Ensemble") -> bool:
        """Return whether ``other`` is a prefix of this ensemble."""
        return all(
            map(
                np.array_equal,
                vars(self.first(len(other.feature))).values(),
                vars(other).values(),
            )
        )


@dataclass(frozen=True)
class BoostedTrees(MatrixClassifier):
    """A boosted classifier: one ensemble for class 1 if binary, otherwise a one-vs-rest ensemble per class."""

    ensembles: list[Ensemble]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return self.together([self])(features)[0]

    @classmethod
    def together(
        cls, models: Sequence[Self]
    ) -> Callable[[np.ndarray], list[np.ndarray]]:
        scorer = _EnsembleScorer(
            [ensemble for model in models for ensemble in model.ensembles]
        )
        offsets = np.cumsum([len(model.ensembles) for model in models])[:-1]
        return lambda features: [
            _to_probabilities(np.column_stack(logits))
            for logits in np.split(scorer.log_odds(features), offsets)
        ]


def _to_probabilities(log_odds: np.ndarray) -> np.ndarray:
    if log_odds.shape[1] == 1:
        return sigmoid(np.hstack([-log_odds, log_odds]))
    return softmax(-np.logaddexp(0, -log_odds))


class _EnsembleScorer:
    """Scores several ensembles on the same rows without repeating work.

    An ensemble that is a prefix of another reuses its partial sums. Thresholds come from a small set of bins, so each
    distinct comparison is evaluated once, and the trees share the results, packed as one bit per row.
    """

    def __init__(self, ensembles: Sequence[Ensemble]):
        self._runs = []
        self._ends = []
        self._size = len(ensembles)
        for index, ensemble in sorted(
            enumerate(ensembles), key=lambda pair: -len(pair[1].feature)
        ):
            ends = next(
                (
                    run_ends
                    for run, run_ends in zip(self._runs, self._ends)
                    if run.starts_with(ensemble)
                ),
                None,
            )
            if ends is None:
                self._runs.append(ensemble)
                self._ends.append(ends := {})
            ends.setdefault(len(ensemble.feature), []).append(index)
        feature = np.concatenate([run.feature.ravel() for run in self._runs])
        threshold = np.concatenate([run.threshold.ravel() for run in self._runs])
        self._cuts = []
        comparison_ids = np.empty(len(feature), np.intp)
        for feature_idx in range(feature.max(initial=0) + 1):
            cuts, inverse = np.unique(
                threshold[feature == feature_idx], return_inverse=True
            )
            comparison_ids[feature == feature_idx] = sum(map(len, self._cuts)) + inverse
            self._cuts.append(cuts[:, None])
        parts = np.split(
            comparison_ids, np.cumsum([run.feature.size for run in self._runs])
        )
        self._comparisons = [
            part.reshape(run.feature.shape) for run, part in zip(self._runs, parts)
        ]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds as an array of shape ``(n_ensembles, n_rows)``."""
        columns = np.ascontiguousarray(features.T)
        scores = np.empty((self._size, len(features)))
        answers = np.vstack(
            [
                np.packbits(column > cuts, axis=1)
                for column, cuts in zip(columns, self._cuts)
            ]
        )
        for run, ends, comparisons in zip(self._runs, self._ends, self._comparisons):
            scores[ends.get(0, [])] = total = np.full(len(features), run.prior)
            leaves_by_tree = _leaves_reached(comparisons, answers, len(features))
            for n_trees, (values, leaves) in enumerate(
                zip(run.leaf_value, leaves_by_tree), start=1
            ):
                total += values.take(leaves)
                if n_trees in ends:
                    scores[ends[n_trees]] = total
        return scores


def _leaves_reached(
    comparisons: np.ndarray, answers: np.ndarray, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield every row's leaf index for each tree. ``comparisons`` maps nodes to rows of the bit-packed ``answers``."""
    n_trees, n_splits = comparisons.shape
    batch_size = _BYTES_PER_STEP // (n_splits * answers.shape[1] + 2 * n_rows + 1) + 1
    for start in range(0, n_trees, batch_size):
        nodes = comparisons[start : start + batch_size].T
        leaves = np.zeros((nodes.shape[1], n_rows), np.min_scalar_type(n_splits))
        node_mask = np.full((1, len(leaves), answers.shape[1]), 0xFF, np.uint8)
        for width in 2 ** np.arange(n_splits.bit_length()):
            right = answers.take(nodes[width - 1 : 2 * width - 1], axis=0)
            right &= node_mask
            leaves += leaves
            leaves += np.unpackbits(np.bitwise_or.reduce(right), axis=1, count=n_rows)
            if 2 * width < n_splits:
                node_mask = np.stack([node_mask ^ right, right], axis=1).reshape(
                    2 * width, *right.shape[1:]
                )
        yield from leaves


def fit_boosted_trees(
    train: DataFrame,
    candidates: Sequence[tuple[BoostingParams, int | None]],
    n_classes: int = 2,
    max_bins: int = 64,
) -> list[BoostedTrees]:
    """Fit one model per ``(params, fold)`` candidate, on the rows in earlier folds, or all rows if ``fold`` is None.

    ``train`` comes from ``sample_training_rows``. Candidates that differ only in their number of rounds are truncated
    from the same boosting run.
    """
    classes = [1] if n_classes == 2 else range(n_classes)
    runs_by_model = [
        [_BoostingRun(p.depth, p.rate, fold, positive) for positive in classes]
        for p, fold in candidates
    ]
    runs = sorted(
        {run for model_runs in runs_by_model for run in model_runs},
        key=lambda run: -run.depth * (run.fold or 1),
    )
    fit_fn = partial(
        _fit_ensemble,
        rounds=max(params.rounds for params, _ in candidates),
        max_bins=max_bins,
    )
    ensembles = {
        run: Ensemble(*fields)
        for run, fields in zip(runs, fit_in_tasks(train, [], fit_fn, runs))
    }
    return [
        BoostedTrees([ensembles[run].first(params.rounds) for run in model_runs])
        for (params, _), model_runs in zip(candidates, runs_by_model)
    ]


class _BoostingRun(NamedTuple):
    """The configuration of a one-vs-rest boosting run for class ``positive``, trained on folds before ``fold``."""

    depth: int
    rate: float
    fold: int | None
    positive: int


def _fit_ensemble(
    examples: TrainingExamples, run: _BoostingRun, rounds: int, max_bins: int
) -> tuple:
    """Fit one run and return the fields of its :class:`Ensemble`. Bins use only the run's training rows."""
    features, labels, _ = examples.below(run.fold)
    bins = Bins(features, max_bins)
    targets = labels == run.positive
    prior = float(np.log((targets.sum() + 0.5) / ((~targets).sum() + 0.5)))
    binned = BinnedRows(bins, features)
    log_odds = np.full(len(targets), prior)
    trees = []
    # Store residuals in the real part and Hessians in the imaginary part, so one scatter-add sums both.
    gradients = np.empty(len(targets), complex)
    for _ in range(rounds):
        probs = sigmoid(log_odds)
        gradients.real, gradients.imag = np.rint(
            (targets - probs) / _FIXED_POINT_UNIT
        ), np.rint(probs * (1 - probs) / _FIXED_POINT_UNIT)
        splits, leaves, sums = _grow_tree(bins, binned, gradients, run.depth)
        values = run.rate * sums.real / (sums.imag + _LEAF_PENALTY)
        log_odds += values.take(leaves)
        trees.append(
            (
                bins.feature[splits],
                bins.upper[splits],
                values,
                np.bincount(leaves, minlength=len(values)),
            )
        )
    return prior, *map(np.array, zip(*trees))


def _grow_tree(
    bins: Bins, binned: BinnedRows, gradients: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the bin after which each node splits, each row's leaf index, and the gradient sums per leaf."""
    all_rows, splits = np.arange(len(gradients)), []
    nodes = np.zeros_like(all_rows)

    def build_histograms(rows: np.ndarray, n_parents: int) -> np.ndarray:
        return binned.histograms(
            rows, gradients.take(rows), nodes.take(rows) >> 1, n_parents
        )

    histograms = build_histograms(all_rows, 1)
    while True:
        split_bins, sums = _best_splits(bins, histograms)
        splits.append(split_bins)
        feature_offsets = bins.feature[split_bins] * len(all_rows)
        nodes = 2 * nodes + (
            binned.row_bins.take(feature_offsets.take(nodes) + all_rows)
            > split_bins.take(nodes)
        )
        if len(splits) == depth:
            return np.concatenate(splits), nodes, sums.ravel()
        # Histogram subtraction: build only the child with the smaller Hessian sum; derive its sibling from the parent.
        is_smaller = np.arange(2) == sums.imag.argmin(axis=1)[:, None]
        smaller_hists = build_histograms(
            np.flatnonzero(is_smaller.take(nodes)), len(histograms)
        )
        child_hists = np.empty((*is_smaller.shape, len(bins)), complex)
        child_hists[is_smaller], child_hists[~is_smaller] = (
            smaller_hists,
            histograms - smaller_hists,
        )
        histograms = child_hists.reshape(-1, len(bins))


def _best_splits(bins: Bins, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split bin and left/right gradient sums. If no split has positive gain, all rows go left."""

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + _LEAF_PENALTY)

    left, right = bins.split_sums(histograms)
    split_scores = (score_leaf(left) + score_leaf(right)) * (
        np.minimum(left.imag, right.imag) >= _MIN_LEAF_HESSIAN
    )
    nodes = np.arange(len(histograms))
    best = np.argmax(split_scores, axis=1)
    split_bins = np.where(
        split_scores[nodes, best] > score_leaf(left[:, -1]), best, len(bins) - 1
    )
    return split_bins, np.column_stack(
        [left[nodes, split_bins], right[nodes, split_bins]]
    )
