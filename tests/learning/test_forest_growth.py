import tracemalloc

import numpy as np
import pytest

from tabulark.learning.forest import ForestParams, _TreeBuilder
from tabulark.learning.sample import TrainingExamples


def test_tree_growth_peak_memory_is_below_feature_matrix_size(rng):
    features = rng.normal(size=(20_000, 36)).round(2)
    builder = _TreeBuilder(
        TrainingExamples(features, rng.integers(7, size=20_000), np.zeros(20_000)),
        ForestParams(1, 10),
        7,
    )
    tracemalloc.start()
    builder.grow(rng)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < features.nbytes


@pytest.mark.parametrize("min_rows", [1, 9])
def test_each_node_selects_valid_split_with_lowest_gini_impurity(rng, min_rows):
    values = rng.normal(size=300).round(1)
    labels = rng.integers(3, size=300)
    builder = _TreeBuilder(
        TrainingExamples(values[:, None], labels, np.zeros(300)),
        ForestParams(1, 6, min_rows, balanced=True),
        3,
    )
    _, thresholds, left_child, *_ = builder.grow(np.random.default_rng(0))
    node_rows = {0: np.random.default_rng(0).integers(300, size=300)}

    def split_rows(rows, threshold):
        return rows[values[rows] <= threshold], rows[values[rows] > threshold]

    def score_split(split):
        child_weights = [
            np.bincount(labels[child], minlength=3) / np.bincount(labels)
            for child in split
        ]
        return (
            sum(w @ w / w.sum() for w in child_weights)
            if min(map(len, split)) >= min_rows
            else 0
        )

    for node in np.flatnonzero(np.isfinite(thresholds)):
        node_rows[left_child[node]], node_rows[left_child[node] + 1] = chosen_split = (
            split_rows(node_rows[node], thresholds[node])
        )
        assert score_split(chosen_split) == pytest.approx(
            max(
                score_split(split_rows(node_rows[node], threshold))
                for threshold in set(values)
            )
        )
    assert len(node_rows) > 10
