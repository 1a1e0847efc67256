import numpy as np
import pytest

from tabulark.learning import boosting
from tabulark.learning.boosting import BoostedTrees, Ensemble


def make_random_ensemble(rng, rounds, depth):
    split_shape = (rounds, 2**depth - 1)
    leaf_shape = (rounds, 2**depth)
    threshold = rng.choice([-1, -0.5, 0, 0.5, 1, np.inf], split_shape)
    return Ensemble(
        0.25,
        rng.choice([0, 1, 3], split_shape),
        threshold,
        rng.normal(size=leaf_shape),
        np.ones(leaf_shape),
    )


def score_by_traversal(ensemble, row):
    total = ensemble.prior
    for feature, threshold, leaf_values in zip(
        ensemble.feature, ensemble.threshold, ensemble.leaf_value
    ):
        node = 0
        while node < len(feature):
            node = 2 * node + 1 + (row[feature[node]] > threshold[node])
        total += leaf_values[node - len(feature)]
    return total


@pytest.mark.parametrize(
    ("rounds", "depth", "n_rows"),
    [(0, 2, 5), (4, 1, 1), (5, 3, 64), (70, 9, 203), (2, 2, 0)],
)
def test_log_odds_match_tree_traversal(rng, rounds, depth, n_rows):
    ensemble = make_random_ensemble(rng, rounds, depth)
    features = rng.choice(
        [-np.inf, -1, -0.7, 0, 0.2, 0.5, 3, np.inf, np.nan], (n_rows, 5)
    )
    assert ensemble.log_odds(features).tolist() == [
        score_by_traversal(ensemble, row) for row in features
    ]


def test_truncated_ensembles_score_shared_trees_once(rng, monkeypatch):
    ensembles = [make_random_ensemble(rng, 8, depth) for depth in (2, 2, 4)]
    features = rng.normal(size=(30, 4))
    models = [
        BoostedTrees([ensemble.first(rounds)])
        for rounds in (2, 8, 4, 4)
        for ensemble in ensembles
    ]
    expected = [model.probabilities(features) for model in models]
    scored_trees = []
    original_fn = boosting._leaves_reached
    monkeypatch.setattr(
        boosting,
        "_leaves_reached",
        lambda trees, *args: scored_trees.extend(trees) or original_fn(trees, *args),
    )
    np.testing.assert_array_equal(BoostedTrees.together(models)(features), expected)
    assert len(scored_trees) == 3 * 8
