"""Tests that bitset scoring (one bit per row for each node) matches tree traversal."""

import numpy as np
import pytest

from tickloom.models.kernels.paths import PerfectTrees
from tickloom.models.kernels.trees import build_forest


@pytest.mark.parametrize(("max_depth", "spread"), [(1, 1), (6, 1), (10, 1), (3, 0)])
@pytest.mark.parametrize("n_rows", [0, 1, 1003])
def test_perfect_tree_probabilities_match_tree_traversal(max_depth, spread, n_rows):
    rng = np.random.default_rng(0)
    features = spread * rng.normal(size=(1003, 4)).round(1)
    trees = build_forest(
        np.column_stack([features, rng.integers(2, size=1003)]), 30, max_depth, 0
    )
    features[5:8, 0] = np.nan, np.inf, -np.inf
    np.testing.assert_array_equal(
        PerfectTrees.of(trees).probability(features[:n_rows]),
        trees.probability(features[:n_rows]),
    )
