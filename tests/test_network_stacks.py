"""Tests that training networks as a stack gives exactly the same result as training them individually."""

import numpy as np
import pytest

from tickloom.models.network import NetworkEstimator


@pytest.mark.parametrize("hidden", [(), (1, 1), (32, 16)])
@pytest.mark.parametrize("activation", ["relu", "tanh"])
def test_stacked_networks_have_independent_weights_and_early_stopping(
    hidden, activation
):
    inputs = np.random.default_rng(0).normal(size=(18, 131, 4))
    train_sets = [
        np.column_stack([x[:, :3], x[:, 0] + i * x[:, 3] > 0])
        for i, x in enumerate(inputs)
    ]
    estimator = NetworkEstimator(
        hidden, activation, max_passes=25, tolerance=2e-3, patience=2, batch_rows=50
    )
    for stacked, individual in zip(
        estimator.fit_alike(train_sets), map(estimator.fit_own, train_sets), strict=True
    ):
        assert stacked.layers == individual.layers
        np.testing.assert_array_equal(stacked.weights, individual.weights)
