import numpy as np
import pytest


@pytest.fixture
def rng():
    return np.random.default_rng(4)


@pytest.fixture
def examples(table):
    """Build a training DataFrame from a feature matrix and labels. ``fold`` cycles through 0, 1 and 2."""

    def build(features, labels):
        rows = [
            (key, row.tolist(), int(label), key % 3, 1.0)
            for key, (row, label) in enumerate(zip(features, labels))
        ]
        return table(
            rows,
            "id BIGINT, features ARRAY<DOUBLE>, label INT, fold INT, row_weight DOUBLE",
        )

    return build
