"""Random forests (Breiman 2001) with exact thresholds.

Trees are independent, so Spark distributes them across tasks. MLlib instead shuffles full statistics for every node,
even though most nodes of a deep tree hold only a few rows, and is several times slower for such trees.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from tabulark.learning.base import FEATURES, MatrixClassifier
from tabulark.learning.bins import split_midpoints
from tabulark.learning.sample import TrainingExamples, fit_in_tasks
from tabulark.limits import FOREST_NODES


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. With ``balanced``, every class has the same total weight."""

    trees: int
    depth: int
    min_leaf_rows: int = 1
    balanced: bool = False
    seed: int = 42


@dataclass(frozen=True)
class Tree:
    """Node arrays in creation order. The right child is at ``low_child + 1``; a leaf's ``low_child`` is itself."""

    feature: np.ndarray
    threshold: np.ndarray
    low_child: np.ndarray
    weight: np.ndarray
    class_shares: np.ndarray

    def impurity_reductions(self, n_features: int) -> np.ndarray:
        """Return the total decrease in weighted Gini impurity for each feature."""
        purity = self.weight * np.sum(self.class_shares.astype(float) ** 2, axis=1)
        splits = np.flatnonzero(np.isfinite(self.threshold))
        gains = (
            purity[self.low_child[splits]]
            + purity[self.low_child[splits] + 1]
            - purity[splits]
        )
        return np.bincount(self.feature[splits], np.maximum(gains, 0), n_features)


@dataclass(frozen=True)
class RandomForest(MatrixClassifier):
    """A classifier that averages the leaf class probabilities of its trees."""

    n_features: int
    depth: int
    trees: list[Tree]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        values = features.ravel()
        row_offsets = np.arange(len(features)) * self.n_features
        total = np.float64(0)
        for tree in self.trees:
            node = np.zeros(len(row_offsets), dtype=np.intp)
            for _ in range(self.depth):
                goes_right = values.take(
                    row_offsets + tree.feature.take(node)
                ) > tree.threshold.take(node)
                node = np.add(tree.low_child.take(node), goes_right, dtype=np.intp)
            total = total + tree.class_shares.take(node, axis=0)
        return total / len(self.trees)


def fit_forest(
    train: DataFrame, key_cols: Sequence[str], setting: ForestParams, n_classes: int = 2
) -> RandomForest:
    """Fit trees on bootstrap samples using Gini impurity, with ``sqrt(n_features)`` candidate features per split.

    ``train`` comes from ``sample_training_rows``, and ``key_cols`` identify its rows.
    """
    return fit_forests(train, key_cols, setting, [None], n_classes)[0]


def fit_forests(
    train: DataFrame,
    key_cols: Sequence[str],
    setting: ForestParams,
    folds: Sequence[int | None],
    n_classes: int = 2,
) -> list[RandomForest]:
    """Fit one forest per fold in a single job, each on the rows in earlier folds, or on all rows for None."""
    spark = train.sparkSession
    batches = np.array_split(
        range(setting.trees), min(setting.trees, spark.sparkContext.defaultParallelism)
    )
    max_nodes = FOREST_NODES.of(spark) // (len(folds) * setting.trees)
    fit_fn = partial(
        _grow_trees, setting=setting, n_classes=n_classes, max_nodes=max_nodes
    )
    trees = [
        Tree(*fields)
        for result in fit_in_tasks(
            train, key_cols, fit_fn, list(product(folds, batches))
        )
        for fields in result
    ]
    n_features = len(train.first()[FEATURES])
    starts = range(0, len(trees), setting.trees)
    return [
        RandomForest(n_features, setting.depth, trees[start : start + setting.trees])
        for start in starts
    ]


def _grow_trees(
    examples: TrainingExamples,
    share: tuple[int | None, np.ndarray],
    setting: ForestParams,
    n_classes: int,
    max_nodes: int,
) -> list[list[np.ndarray]]:
    fold, tree_ids = share
    builder = _TreeBuilder(examples.below(fold), setting, n_classes)
    trees = [
        builder.grow(np.random.default_rng([setting.seed, tree_id]))
        for tree_id in tree_ids
    ]
    if sum(len(feature) for feature, *_ in trees) > max_nodes * len(trees):
        raise ValueError(
            f"There are too many {FOREST_NODES.what}; raise {FOREST_NODES.setting} to allow more."
        )
    return trees


class _TreeBuilder:
    """Builds trees level by level from one training set.

    The distinct values of all features share one index space. Each feature value is encoded as its index in the high
    bits and the row's label in the low bits, so an integer sort is enough to compute class counts per value.
    """

    def __init__(
        self, examples: TrainingExamples, setting: ForestParams, n_classes: int
    ):
        self._features = examples.features
        self._labels = examples.labels.astype(np.intp)
        self._setting = setting
        self._class_bits = n_classes.bit_length()
        distinct_values = []
        self._codes = np.empty(
            self._features.T.shape,
            np.min_scalar_type(-self._features.size << self._class_bits),
        )
        for codes, column in zip(self._codes, self._features.T):
            values, ranks = np.unique(column, return_inverse=True)
            codes[:] = (
                sum(map(len, distinct_values)) + ranks
            ) << self._class_bits | self._labels
            distinct_values.append(values)
        self._values = np.concatenate(distinct_values)
        class_counts = np.bincount(self._labels, minlength=n_classes)
        self._weights = (
            1 / np.maximum(class_counts, 1) if setting.balanced else np.ones(n_classes)
        )

    def grow(self, rng: np.random.Generator) -> list[np.ndarray]:
        """Build a :class:`Tree` and return its fields. Nodes with no valid split try the next candidate features."""
        n_rows, n_features = self._features.shape
        bag_counts = np.bincount(rng.integers(n_rows, size=n_rows))
        n_candidates = math.ceil(math.sqrt(n_features))
        rows = np.flatnonzero(bag_counts)
        levels = []
        level_start = 0
        width = 1
        nodes = np.zeros_like(rows)
        while width:
            counts = self._class_counts(
                nodes, width, self._labels.take(rows), bag_counts.take(rows)
            )
            weighted = counts.T * self._weights
            feature = np.zeros(width, np.int32)
            threshold = np.full(width, np.inf)
            needs_split = (np.count_nonzero(weighted, axis=1) > 1) & (
                len(levels) < self._setting.depth
            )
            shuffled = rng.random((width, n_features)).argsort(axis=1)
            sizes = np.bincount(nodes, minlength=width)
            for start in range(0, n_features, n_candidates):
                if len(pending := np.flatnonzero(needs_split)):
                    node_rows = rows[needs_split.repeat(sizes)]
                    candidates = shuffled[pending, start : start + n_candidates]
                    splittable, *best = self._best_splits(
                        node_rows,
                        bag_counts[node_rows],
                        sizes[pending],
                        counts[:, pending],
                        candidates,
                    )
                    split_nodes = pending[splittable]
                    needs_split[split_nodes], (
                        feature[split_nodes],
                        threshold[split_nodes],
                    ) = (False, best)
            is_split = np.isfinite(threshold)
            weight = weighted.sum(axis=1)
            left_offset = 2 * np.cumsum(is_split) - 2
            left_child = (
                level_start + np.where(is_split, width + left_offset, np.arange(width))
            ).astype(np.int32)
            levels.append(
                (
                    feature,
                    threshold,
                    left_child,
                    weight,
                    (weighted / weight[:, None]).astype(np.float32),
                )
            )
            rows = rows[is_split.repeat(sizes)]
            sizes = sizes * is_split
            goes_right = self._features.take(
                rows * n_features + feature.repeat(sizes)
            ) > threshold.repeat(sizes)
            sorted_keys = np.sort(
                (left_offset.repeat(sizes) + goes_right) << n_rows.bit_length() | rows
            )
            nodes, rows = _unpack_keys(sorted_keys, n_rows.bit_length())
            level_start = level_start + width
            width = 2 * np.count_nonzero(is_split)
        return [np.concatenate(parts) for parts in zip(*levels)]

    def _class_counts(
        self,
        groups: np.ndarray,
        n_groups: int,
        labels: np.ndarray,
        bag_counts: np.ndarray,
    ) -> np.ndarray:
        return np.bincount(
            labels * n_groups + groups, bag_counts, len(self._weights) * n_groups
        ).reshape(-1, n_groups)

    def _best_splits(
        self,
        rows: np.ndarray,
        bag_counts: np.ndarray,
        sizes: np.ndarray,
        totals: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes splittable on their ``candidates``, with the best feature and threshold (first on ties).

        ``rows`` is grouped by node; ``sizes`` and ``totals`` hold each node's row count and class counts.
        """
        count_bits = int(bag_counts.max()).bit_length()
        value_bits = len(self._values).bit_length()
        base_keys = (
            np.arange(len(sizes)) << (value_bits + self._class_bits + count_bits)
        ).repeat(sizes) | bag_counts
        best_purity = np.zeros(len(sizes))
        best_splits = np.zeros((3, len(sizes)), np.intp)
        for feature in candidates.T:
            keys = self._codes.take(
                (feature * len(self._labels)).repeat(sizes) + rows
            ).astype(np.int64)
            keys <<= count_bits
            keys |= base_keys
            keys.sort()
            groups, counts = self._counts_by_value(keys, count_bits)
            nodes, values = _unpack_keys(groups, value_bits)
            starts, lengths = _runs(nodes)
            purity = self._purities(counts, totals, starts, lengths)
            max_purity = np.maximum.reduceat(purity, starts)
            max_indices = np.flatnonzero(purity == max_purity.repeat(lengths))
            improved = max_purity > best_purity
            best = max_indices[np.searchsorted(max_indices, starts[improved])]
            best_purity[improved], best_splits[:, improved] = max_purity[improved], (
                feature[improved],
                values[best],
                values[best + 1],
            )
        splittable = np.flatnonzero(best_purity)
        return (
            splittable,
            best_splits[0, splittable],
            split_midpoints(*self._values[best_splits[1:, splittable]]),
        )

    def _counts_by_value(
        self, keys: np.ndarray, count_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate sorted (node, value, class, in-bag count) keys into (node, value) keys and their class counts."""
        starts, repeats = _runs(keys)
        cells, bag_counts = _unpack_keys(keys.take(starts), count_bits)
        groups, labels = _unpack_keys(cells, self._class_bits)
        starts, lengths = _runs(groups)
        group_ids = np.arange(len(starts)).repeat(lengths)
        return groups.take(starts), self._class_counts(
            group_ids, len(starts), labels, bag_counts * repeats
        )

    def _purities(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Score the split after each value of each node, or 0 if a child would be too small. Overwrites ``counts``."""
        # Subtract the previous node's totals to reset the cumulative sums at each node boundary.
        counts[:, starts[1:]] -= totals[:, :-1]
        left = np.cumsum(counts, axis=1, out=counts)
        right = totals.repeat(lengths, axis=1)
        right -= left
        is_valid = np.minimum(left.sum(axis=0), right.sum(axis=0)) >= max(
            self._setting.min_leaf_rows, 1
        )
        purity = np.zeros(len(is_valid))
        for child in (left, right):
            child *= self._weights[:, None]
            weight = np.where(is_valid, child.sum(axis=0), np.inf)
            purity += np.square(child, out=child).sum(axis=0) / weight
        return purity


def _unpack_keys(keys: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return keys >> low_bits, keys & ((1 << low_bits) - 1)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and the length of each run of equal values."""
    bounds = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    return bounds[:-1], np.diff(bounds)
