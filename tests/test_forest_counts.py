"""Tests for per-task binning and histograms in large-forest training, checked against NumPy reference results."""

import zlib

import numpy as np

from tickloom.models import large_forest
from tickloom.models.kernels.trees import N_BINS, encode_binned_features


def test_comparison_based_binning_matches_search_based_binning():
    features = np.random.default_rng(0).normal(size=(500, 3)).round(1) * [1, 1e9, 0]
    bin_edges = np.quantile(features, np.arange(1, N_BINS) / N_BINS, axis=0).T
    train = np.column_stack([features, features[:, 0] > 0])
    np.testing.assert_array_equal(
        large_forest._encode_block(train, bin_edges),
        encode_binned_features(train, bin_edges).T,
    )


def test_block_histograms_count_each_bootstrap_sample_once(monkeypatch):
    monkeypatch.setattr(large_forest, "_BLOCK_ROWS", 90)
    codes = np.random.default_rng(1).integers(
        2 * N_BINS, size=(4, 1001), dtype=np.uint8
    )
    split_rules = [[(True, 0, 9)], [(False, 0, 0), (True, 1, 20)]]
    candidate_features = np.array([[2, 3], [3, 0]])
    actual = sum(
        counts
        for _, counts in large_forest._iter_tree_histograms(
            codes, {7: split_rules}, {7: candidate_features}, seed=3
        )
    )
    bootstrap_counts = np.random.default_rng([3, zlib.crc32(codes)]).poisson(1, 1008)[
        7:
    ]
    for node, features in enumerate(candidate_features):
        weights = (
            bootstrap_counts * (codes[0] // 2 > 9) * ((codes[1] // 2 > 20) == node)
        )
        np.testing.assert_array_equal(
            actual[node],
            [np.bincount(codes[feature], weights, 2 * N_BINS) for feature in features],
        )
