"""A feed-forward network and its Adam training loop. The last column of each block of rows is the label."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from tickloom.models.kernels.newton import sigmoid

# Each activation function, paired with its derivative expressed in terms of its output.
ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, 0), lambda out: out > 0),
    "tanh": (np.tanh, lambda out: 1 - out * out),
    "logistic": (sigmoid, lambda out: out * (1 - out)),
    "identity": (lambda z: z, lambda out: 1),
}

# Adam hyperparameters recommended by Kingma and Ba (2015), plus light L2 regularisation.
LEARNING_RATE = 1e-3
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8
L2_PENALTY = 1e-4

# Cache RNG states: seeding is slower than shuffling a symbol's rows, and all symbols use the same seeds.
_SEEDED, _MAX_SEEDED = {}, 5000


@dataclass(frozen=True)
class NetworkArchitecture:
    """A network's layer sizes, activation and input scaling. Weights are stored separately as a flat vector."""

    hidden: list[int]
    activation: str
    means: list[float]
    deviations: list[float]

    def _shapes(self) -> list[tuple[int, int]]:
        return list(pairwise([len(self.means), *self.hidden, 1]))

    def views(self, flat_weights: np.ndarray) -> list[np.ndarray]:
        """Return one matrix per layer as a view of `flat_weights`. The last row of each holds the biases."""
        shapes = self._shapes()
        bounds = pairwise(
            accumulate(((n_in + 1) * n_out for n_in, n_out in shapes), initial=0)
        )
        chunks = (flat_weights[..., start:end] for start, end in bounds)
        return [
            chunk.reshape(*flat_weights.shape[:-1], n_in + 1, n_out)
            for chunk, (n_in, n_out) in zip(chunks, shapes)
        ]

    def _outputs(
        self, matrices: list[np.ndarray], scaled_inputs: np.ndarray
    ) -> list[np.ndarray]:
        """Run a forward pass and return the inputs, each hidden layer's output and the log odds."""
        outputs, (activate, _) = [scaled_inputs], ACTIVATIONS[self.activation]
        for matrix in matrices[:-1]:
            outputs.append(activate(outputs[-1] @ matrix[:-1] + matrix[-1]))
        return [*outputs, outputs[-1] @ matrices[-1][:-1] + matrices[-1][-1]]

    def probability(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of unscaled inputs."""
        return sigmoid(
            self._outputs(self.views(weights), (inputs - self.means) / self.deviations)[
                -1
            ][:, 0]
        )

    def scaled(self, block: np.ndarray) -> np.ndarray:
        """Standardise a block's features and cast it to float32 for training."""
        return ((block - [*self.means, 0]) / [*self.deviations, 1]).astype(
            np.float32, order="C"
        )

    def first_state(self, seed: int) -> np.ndarray:
        """Return the initial state vector: the step count, the weights, then Adam's first and second moments."""
        rng = np.random.default_rng(seed)
        weights = np.concatenate(
            [
                rng.uniform(-1, 1, (a + 1) * b) * np.sqrt(6 / (a + b))
                for a, b in self._shapes()
            ]
        )
        return np.concatenate([[0], weights, np.zeros(2 * len(weights))])

    @staticmethod
    def weights_of(state: np.ndarray) -> np.ndarray:
        """Extract the weights from a state vector."""
        return state[1:].reshape(3, -1)[0]

    def train_pass(
        self,
        state: np.ndarray,
        batch_rows: int,
        seed: int,
        blocks: Iterable[np.ndarray],
    ) -> np.ndarray:
        """Train for one pass and return the row count, the total loss and the new state scaled by the row count.

        Results are additive across shards, so their sum yields the row-weighted mean of the states.
        """
        trainer = TrainingState(self, state, batch_rows, seed)
        n_rows, loss = trainer.take_pass(map(self.scaled, blocks))
        return np.concatenate(
            [
                [n_rows, loss, n_rows * trainer.steps],
                n_rows * trainer.moving.ravel().astype(float),
            ]
        )


class TrainingState:
    """Weights and optimiser state, unpacked once and then updated in place for any number of passes.

    Also accepts a stack of states with the same step count, in which case blocks must be stacked too. Each network is
    updated exactly as it would be on its own, but with far fewer NumPy calls.
    """

    def __init__(
        self, layers: NetworkArchitecture, state: np.ndarray, batch_rows: int, seed: int
    ) -> None:
        self.steps = float(state.flat[0])
        self.moving = np.array(np.split(state[..., 1:], 3, axis=-1), np.float32)
        self._layers = layers
        self._batch_rows = batch_rows
        self._seed = seed
        self._rng = np.random.default_rng(seed)
        self._share_out()

    def _share_out(self) -> None:
        self._weights, self._mean, self._square = self.moving
        self._gradient, self._buffers = np.empty_like(self._weights), {}
        self._matrices, self._slopes = self._layers.views(
            self._weights
        ), self._layers.views(self._gradient)

    def keep(self, mask: np.ndarray) -> None:
        """Filter the stack to the networks selected by `mask`."""
        self.moving = self.moving.compress(mask, axis=1)
        self._share_out()

    def take_pass(
        self, scaled_blocks: Iterable[np.ndarray]
    ) -> tuple[int, float | np.ndarray]:
        """Take one Adam step per mini-batch, and return the row count and each network's total loss."""
        rng = self._generator()
        n_rows = 0
        loss = np.float64(0)
        weights = self._weights
        first_moment = self._mean
        second_moment = self._square
        gradient = self._gradient
        for block in scaled_blocks:
            order = rng.permutation(block.shape[-2])
            n_rows = n_rows + len(order)
            n_batches = math.ceil(len(order) / self._batch_rows)
            for batch_idx in range(n_batches):
                loss = loss + self._backpropagate(
                    block.take(order[batch_idx::n_batches], axis=-2)
                )
                self.steps += 1
                first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
                second_moment += (1 - SQUARE_DECAY) * (
                    gradient * gradient - second_moment
                )
                step_size = (
                    LEARNING_RATE
                    * (1 - SQUARE_DECAY**self.steps) ** 0.5
                    / (1 - MEAN_DECAY**self.steps)
                )
                weights -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
        return n_rows, loss

    def _generator(self) -> np.random.Generator:
        key = self._seed, int(self.steps)
        state = _SEEDED.get(key) or np.random.PCG64(key).state
        if len(_SEEDED) < _MAX_SEEDED:
            _SEEDED[key] = state
        self._rng.bit_generator.state = state
        return self._rng

    def _buffers_for(self, n_rows: int) -> tuple:
        """Return the cached buffers for a batch size: each hidden layer's outputs, deltas and same-shaped zeros, then
        the per-weight L2 coefficients and the two factors of the last hidden layer's delta.
        """
        if n_rows not in self._buffers:
            sizes = self._layers.hidden
            stack_shape = self._weights.shape[:-1]
            penalties = np.zeros_like(self._weights)
            for matrix in self._layers.views(penalties):
                matrix[..., :-1, :] = L2_PENALTY / n_rows
            widths = (
                size + (depth < len(sizes)) for depth, size in enumerate(sizes, 1)
            )
            outputs = [
                np.ones((*stack_shape, n_rows, width), np.float32) for width in widths
            ]
            deltas, zeros = (list(map(np.zeros_like, outputs)) for _ in range(2))
            # A column-by-row matmul is slow in NumPy, but fast if both are zero-padded to an inner dimension of 2.
            shapes = (n_rows, 2), (2, self._matrices[-1].shape[-2] - 1)
            factors = [np.zeros((*stack_shape, *shape), np.float32) for shape in shapes]
            self._buffers[n_rows] = outputs, deltas, zeros, penalties, factors
        return self._buffers[n_rows]

    def _backpropagate(self, batch: np.ndarray) -> np.ndarray:
        """Compute the gradient of the batch's mean loss in place, and return its total loss.

        Each hidden layer's input ends in a column of ones, so a single matmul applies both weights and biases.
        """
        matrices, grads, (activate, derivative) = (
            self._matrices,
            self._slopes,
            ACTIVATIONS[self._layers.activation],
        )
        hidden, deltas, zeros, penalties, factors = self._buffers_for(batch.shape[-2])
        outputs = [batch, *hidden]
        labels = batch[..., -1:].copy()
        output_weights = matrices[-1][..., :-1, :]
        for inputs, matrix, output, zero in zip(outputs, matrices, hidden, zeros):
            inputs[..., -1] = 1
            np.matmul(inputs, matrix, out=output[..., : matrix.shape[-1]])
            if self._layers.activation == "relu":
                np.maximum(output, zero, out=output)
            else:
                output[:] = activate(output)
        last_hidden = outputs[-1][..., : output_weights.shape[-2]]
        log_odds = last_hidden @ output_weights
        log_odds += matrices[-1][..., -1:, :]
        delta = (sigmoid(log_odds) - labels) / batch.shape[-2]
        np.matmul(last_hidden.mT, delta, out=grads[-1][..., :-1, :])
        grads[-1][..., -1, :] = delta.sum(axis=-2)
        factors[0][..., :1], factors[1][..., :1, :] = delta, output_weights.mT
        for depth in reversed(range(len(hidden))):
            delta = np.matmul(
                *factors, out=deltas[depth][..., : matrices[depth].shape[-1]]
            )
            deltas[depth] *= derivative(hidden[depth])
            np.matmul(outputs[depth].mT, delta, out=grads[depth])
            factors = delta, matrices[depth][..., :-1, :].mT
        self._gradient += penalties * self._weights
        return np.logaddexp(0, (1 - 2 * labels) * log_odds).sum(axis=(-2, -1))
