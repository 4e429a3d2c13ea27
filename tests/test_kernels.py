"""The arithmetic inside tasks, against brute force."""

import numpy as np
import pytest

from tickloom.models.forest import RandomForestEstimator
from tickloom.models.kernels import trees
from tickloom.models.kernels.layers import ACTIVATIONS, MEAN_DECAY, NetworkArchitecture
from tickloom.models.logistic import LogisticEstimator
from tickloom.models.network import NetworkEstimator


def make_xor_dataset(n_rows, seed):
    """Four features and a label that is 1 where the first two agree in sign; no straight line separates that."""
    inputs = np.random.default_rng(seed).normal(size=(n_rows, 4))
    return np.column_stack(
        [inputs * [1, 500, 0.01, 0], inputs[:, 0] * inputs[:, 1] > 0]
    )


def test_a_logistic_fit_worked_out_by_hand():
    weights, _ = LogisticEstimator().fit_in_task(
        np.column_stack([np.arange(1.0, 7), [0, 0, 1, 0, 1, 1]])
    )
    assert weights == pytest.approx([0.7671, -2.6847], abs=1e-4)


def test_a_logistic_fit_that_runs_out_of_iterations_says_so():
    with pytest.warns(RuntimeWarning, match="not converged"):
        LogisticEstimator(max_iter=1).fit_in_task(
            np.column_stack([np.arange(1.0, 7), [0, 0, 1, 0, 1, 1]])
        )


@pytest.mark.parametrize("loss_weight", [0.01, 1, 100])
def test_the_gradient_vanishes_even_on_separable_repeated_and_huge_features(
    loss_weight,
):
    values = np.random.default_rng(0).normal(size=(40, 2))
    inputs = np.column_stack(
        [
            1e5 + 1e3 * values[:, 0],
            1e5 + 1e3 * values[:, 0],
            1e-4 * values[:, 1],
            np.full(40, 7),
        ]
    )
    train = np.column_stack([inputs, values[:, 0] > 0])
    logistic = LogisticEstimator(loss_weight)
    errors = loss_weight * (logistic.fit_own(train).probability(inputs) - train[:, -1])
    gradient = (
        errors @ (inputs - inputs.mean(axis=0)) + logistic.fit_in_task(train)[0][:-1]
    )
    assert np.abs([*gradient, errors.sum()]).max() < 1e-5


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_backpropagation_agrees_with_finite_differences(activation):
    block = make_xor_dataset(50, seed=1)
    layers = NetworkArchitecture(
        [5, 3], activation, means=[0, 0, 0, 0], deviations=[1, 500, 0.01, 1]
    )
    state = layers.first_state(seed=2)

    def mean_loss(weights):
        chance = layers.probability(weights, block[:, :-1])
        return -np.log(np.where(block[:, -1], chance, 1 - chance)).mean()

    weights = layers.weights_of(state)
    nudges = 1e-6 * np.eye(len(weights))
    expected = [
        (mean_loss(weights + nudge) - mean_loss(weights - nudge)) / 2e-6
        for nudge in nudges
    ]
    n_rows, loss, _, *moved = layers.train_pass(state, len(block), 0, [block])
    first_running_mean = np.reshape(moved, (3, -1))[1] / n_rows
    assert loss / n_rows == pytest.approx(mean_loss(weights), abs=1e-5)
    np.testing.assert_allclose(
        first_running_mean / (1 - MEAN_DECAY), expected, atol=1e-5
    )


def test_the_chosen_split_has_the_least_gini_impurity():
    first = np.random.default_rng(3).poisson(0.7, (trees.N_BINS, 2, 20)).astype(float)
    first[:, 0, 0] = 0
    counts = np.array(
        [np.random.default_rng(feature).permuted(first, axis=0) for feature in range(3)]
    )

    def impurity(node, feature, last_bin):
        sides = [
            side.sum(axis=0)
            for side in np.split(counts[feature, :, :, node], [last_bin + 1])
        ]
        return sum(side.prod() / side.sum() for side in sides if side.sum())

    splits, features, last_bins = trees.find_best_splits(counts)
    assert list(splits) == [False] + [True] * 19
    for node in range(1, 20):
        least = min(
            impurity(node, feature, last_bin)
            for feature in range(3)
            for last_bin in range(trees.N_BINS - 1)
        )
        assert impurity(node, features[node], last_bins[node]) == pytest.approx(least)


@pytest.mark.parametrize(
    "classifier",
    [
        RandomForestEstimator(),
        RandomForestEstimator(n_trees=20, max_depth=None),
        NetworkEstimator(),
    ],
)
def test_forests_and_networks_learn_a_pattern_that_is_not_linear_and_repeat_themselves(
    classifier,
):
    train = make_xor_dataset(3000, seed=4)
    test = make_xor_dataset(1000, seed=5)
    chances = classifier.fit_own(train).probability(test[:, :-1])
    assert np.mean((chances > 0.5) == test[:, -1]) > 0.9
    assert 0 <= chances.min() and chances.max() <= 1
    refitted = classifier.fit_own(train)
    np.testing.assert_allclose(
        refitted.probability(test[:7, :-1]), chances[:7], rtol=1e-12, atol=1e-15
    )


def test_a_forest_that_is_grown_in_groups_still_has_all_its_trees(monkeypatch):
    monkeypatch.setattr(trees, "MAX_PAIRS", 700)
    train = np.column_stack([np.arange(100.0), np.arange(100) >= 50])
    forest = RandomForestEstimator(n_trees=20).fit_own(train)
    assert len(forest.to_parts()) == 20
    assert list(forest.probability(np.array([[-5.0], [500.0]] * 200))) == [0, 1] * 200


@pytest.mark.parametrize(
    "make",
    [
        lambda: LogisticEstimator(0),
        lambda: RandomForestEstimator(n_trees=0),
        lambda: NetworkEstimator([8, 0]),
        lambda: NetworkEstimator(activation="swish"),
    ],
)
def test_impossible_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()


@pytest.mark.parametrize("hidden", [(), (4,), (6, 3)])
def test_a_lone_network_keeps_its_state_unpacked_and_ends_with_the_same_weights(
    monkeypatch, hidden
):
    train = make_xor_dataset(130, seed=6)
    with monkeypatch.context() as patch:
        patch.delattr(NetworkArchitecture, "train_pass")
        fitted = NetworkEstimator(hidden, max_passes=5, batch_rows=50, seed=1).fit_own(
            train
        )
    state = fitted.layers.first_state(1)
    for _ in range(5):
        state = fitted.layers.train_pass(state, 50, 1, [train])[2:] / len(train)
    np.testing.assert_array_equal(fitted.weights, NetworkArchitecture.weights_of(state))
