import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, lit, when
from tabulark.learning.base import sigmoid
from tabulark.learning.boosting import BoostingParams, Ensemble, fit_boosted_trees
from tabulark.learning.forest import ForestParams, fit_forest
from tabulark.learning.sample import sample_training_rows
from tabulark.limits import FIT_ROWS, FOREST_NODES
from tests import brute_force
from tests.support import collect_pandas


def accuracy(model, features, labels):
    return np.mean(model.probabilities(features).argmax(axis=1) == labels)


def make_ring_dataset(rng, n):
    features = rng.normal(size=(n, 3))
    return features, (np.hypot(features[:, 0], features[:, 1]) > 1.2).astype(int)


def test_boosted_leaf_values_match_newton_step_over_all_rows(examples, rng):
    features, labels = make_ring_dataset(rng, 3000)
    [model] = fit_boosted_trees(
        examples(features, labels), [(BoostingParams(20, 4, 0.3), None)]
    )
    [ensemble] = model.ensembles
    for tree_idx in (0, 7, 19):
        probs = sigmoid(ensemble.first(tree_idx).log_odds(features))
        splits = ensemble.feature[[tree_idx]], ensemble.threshold[[tree_idx]]
        leaf_ids = Ensemble(
            0.0, *splits, np.arange(16)[None], ensemble.leaf_rows[[tree_idx]]
        ).log_odds(features)
        residuals, hessians = (
            np.bincount(leaf_ids.astype(int), x, 16)
            for x in (labels - probs, probs * (1 - probs))
        )
        np.testing.assert_allclose(
            ensemble.leaf_value[tree_idx], 0.3 * residuals / (hessians + 1), atol=1e-4
        )
    assert accuracy(model, *make_ring_dataset(rng, 2000)) > 0.95


def test_boosting_matches_reference_implementation(examples, rng):
    features, labels = make_ring_dataset(rng, 1500)
    features = (3 * features).round()
    labels = np.where(rng.random(1500) < 0.1, 1 - labels, labels)
    [model] = fit_boosted_trees(
        examples(features, labels), [(BoostingParams(12, 4, 0.3), None)]
    )
    expected = brute_force.boosted_log_odds(
        features, labels, rounds=12, depth=4, rate=0.3
    )
    np.testing.assert_allclose(
        model.ensembles[0].log_odds(features), expected, atol=1e-5
    )


def test_training_sample_is_bounded_deterministic_and_covers_all_classes(spark, limit):
    df = spark.range(20_000).withColumn(
        "label", when(col("id") == 5, 2).otherwise(col("id") % 2)
    )
    assert sample_training_rows(df, ["id"]) is df
    limit(FIT_ROWS, 1_000)
    first, second = (
        collect_pandas(sample_training_rows(df.repartition(n), ["id"]), "id")
        for n in (2, 5)
    )
    assert first.equals(
        second
    ) and first.label.value_counts().tolist() == pytest.approx([500, 500, 1], rel=0.15)
    with pytest.raises(ValueError, match=FIT_ROWS.setting):
        fit_forest(
            df.withColumn("features", array(lit(1.0))),
            ["id"],
            ForestParams(1, 1),
            n_classes=3,
        )


def test_forest_node_limit_uses_actual_node_count(examples, rng, limit):
    limit(FOREST_NODES, 2_000)
    assert (
        len(
            fit_forest(
                examples(*make_ring_dataset(rng, 10)),
                ["id"],
                ForestParams(trees=100, depth=30),
            ).trees
        )
        == 100
    )
    with pytest.raises(Exception, match=FOREST_NODES.setting):
        fit_forest(
            examples(*make_ring_dataset(rng, 1000)),
            ["id"],
            ForestParams(trees=100, depth=30),
        )


def test_boosted_model_depends_only_on_its_params_and_training_folds(examples, rng):
    features, labels = make_ring_dataset(rng, 6000)
    corrupted_labels = np.where(np.arange(6000) % 3 == 2, 1 - labels, labels)
    config = (BoostingParams(4, 3, 0.2), 2)
    [standalone_model] = fit_boosted_trees(examples(features, labels), [config])
    other_configs = [
        (BoostingParams(6, 3, 0.2), 2),
        (BoostingParams(5, 2, 0.1), None),
        (BoostingParams(5, 1, 0.1), 1),
    ]
    *_, batched_model = fit_boosted_trees(
        examples(features, corrupted_labels).orderBy(desc("id")),
        [*other_configs, config],
    )
    np.testing.assert_array_equal(
        standalone_model.probabilities(features), batched_model.probabilities(features)
    )


def test_deep_forest_is_accurate_and_independent_of_row_order(examples, rng):
    features, labels = make_ring_dataset(rng, 6000)
    noisy_labels = np.where(rng.random(6000) < 0.2, 1 - labels, labels)
    train_df = examples(features, noisy_labels)
    params = ForestParams(trees=12, depth=14)
    first, second = (
        fit_forest(df, ["id"], params)
        for df in (train_df, train_df.orderBy(desc("id")))
    )
    np.testing.assert_array_equal(
        first.probabilities(features), second.probabilities(features)
    )
    assert (
        accuracy(first, features, noisy_labels) > np.mean(labels == noisy_labels) + 0.05
    )
    assert accuracy(first, *make_ring_dataset(rng, 2000)) > 0.9


def test_forest_conserves_node_weights_and_respects_leaf_size_and_class_balance(
    examples, rng
):
    features = rng.normal(size=(2000, 4))
    forest = fit_forest(
        examples(features, features[:, 0] > 1.3),
        ["id"],
        ForestParams(8, 5, min_leaf_rows=20),
    )
    assert len({tree.class_shares[0, 1] for tree in forest.trees}) > 1
    for tree in forest.trees:
        left = tree.low_child[is_split := np.isfinite(tree.threshold)]
        np.testing.assert_array_equal(
            tree.weight[is_split], tree.weight[left] + tree.weight[left + 1]
        )
        assert tree.weight.min() >= 20 and tree.weight[0] == 2000
    balanced = fit_forest(
        examples(features, features[:, 0] > 1.3),
        ["id"],
        ForestParams(8, 1, balanced=True),
    )
    assert np.mean(
        [tree.class_shares[0, 1] for tree in balanced.trees]
    ) == pytest.approx(0.5, abs=0.03)


def test_forest_fits_single_row(examples):
    forest = fit_forest(
        examples(np.ones((1, 2)), [1]), ["id"], ForestParams(trees=10, depth=3)
    )
    assert forest.probabilities(np.zeros((1, 2))).tolist() == [[0, 1]]
