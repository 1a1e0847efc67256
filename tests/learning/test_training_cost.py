"""Check that optimised training matches the naive implementation with less computation."""

import numpy as np
import pyarrow as pa
import pytest
from tabulark.learning.bins import BinnedRows, Bins


def test_bundled_indicator_features_match_naive_histograms(rng):
    features = np.column_stack(
        [rng.normal(size=(500, 2)), rng.random((500, 18)) < 0.3, np.ones((500, 70))]
    )
    rows = np.arange(0, 500, 2)
    values = rng.integers(99, size=250)
    groups = rng.integers(3, size=250)
    binned = BinnedRows(bins := Bins(features, 64), features)
    expected = np.zeros((3, len(bins)), int)
    for bin_indices in bins.locate(features):
        np.add.at(expected, (groups, bin_indices[rows]), values)
    np.testing.assert_array_equal(binned.histograms(rows, values, groups, 3), expected)
    assert len(binned.row_cells) == 4
