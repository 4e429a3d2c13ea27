"""A feed-forward network trained by model averaging, because Spark ML's implementation only has sigmoid layers.

Each epoch (pass) iterates over disjoint slices of the data. Within a slice, model replicas take Adam steps on their own
shards, and the next slice starts from their average. The slice and replica counts both grow with the square root of the
row count, while the batch size and averaging interval stay fixed. More data thus means more updates per epoch, on more
cores. Features are standardised by the training mean and population standard deviation, which the model stores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tickloom.models.base import (
    SEED,
    TrainingSummary,
    summarize_training_data,
    add_score_columns,
)
from tickloom.models.kernels.layers import (
    ACTIVATIONS,
    NetworkArchitecture,
    TrainingState,
)
from tickloom.models.own import LocalNetworkModel
from tickloom.models.shards import apply_matrix_udf, get_shard_count, sliced
from tickloom.operators.dataset import MIN_STDDEV, TARGET
from tickloom.operators.indicators import FEATURES
from tickloom.validation import require_positive

# Limit how many networks train together so that their mini-batches fit in the CPU cache.
MAX_STACK_SIZE = 16


@dataclass(frozen=True)
class NetworkModel:
    """The architecture, input scaling and weights of a trained network."""

    features: list[str]
    layers: NetworkArchitecture
    weights: list[float]
    n_passes: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` columns, computed on Arrow batches."""
        predict_proba = partial(self.layers.probability, np.array(self.weights))
        return add_score_columns(
            df, self.features, apply_matrix_udf(predict_proba, self.features)
        )


@dataclass(frozen=True)
class NetworkEstimator:
    """Trains for up to `max_passes` epochs, stopping early when the mean loss stops improving by `tolerance`.

    Replicas are averaged after at most about `steps_apart` mini-batches of `batch_rows` rows. Training stops once the
    epochs without improvement add up to `patience` slices; an epoch is never interrupted.
    """

    hidden_layers: Sequence[int] = (32, 16)
    activation: str = "relu"
    max_passes: int = 500
    seed: int = SEED
    tolerance: float = 1e-4
    patience: int = 10
    batch_rows: int = 200
    steps_apart: int = 200

    def __post_init__(self) -> None:
        require_positive(max_passes=self.max_passes, patience=self.patience)
        require_positive(batch_rows=self.batch_rows, steps_apart=self.steps_apart)
        require_positive(layer_size=min(self.hidden_layers, default=1))
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"the activation must be one of {', '.join(ACTIVATIONS)}, not {self.activation!r}"
            )

    def slices_and_copies(self, n_rows: int) -> tuple[int, int]:
        """Return the number of slices per epoch and the number of replicas per slice for `n_rows` rows."""
        rows_per_replica = self.batch_rows * self.steps_apart
        n_slices = math.isqrt(math.ceil(n_rows / rows_per_replica))
        slice_rows = math.ceil(n_rows / n_slices)
        return n_slices, max(
            math.ceil(slice_rows / rows_per_replica),
            get_shard_count(slice_rows, rows_per_replica),
        )

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        label: str = TARGET,
        summary: TrainingSummary | None = None,
    ) -> NetworkModel:
        """Fit one network on all rows, with one Spark job per slice. A single replica runs all epochs in one job."""
        summary = summary or summarize_training_data(df, features, label)
        architecture = self._layers(summary.means, summary.deviations)
        n_slices, n_replicas = self.slices_and_copies(summary.n_rows)
        with sliced(df, [*features, label], n_slices, n_replicas) as slices:
            if n_replicas > 1:
                result = self._train(architecture, [shards.sum for shards in slices])
            else:
                result = slices[0].sum(partial(self._train_on, architecture))
        return NetworkModel(
            list(features), architecture, result[:-1].tolist(), int(result[-1])
        )

    def fit_own(self, train: np.ndarray) -> LocalNetworkModel:
        """Fit on one symbol's rows inside a task."""
        architecture = self._layers(
            train[:, :-1].mean(axis=0), train[:, :-1].std(axis=0)
        )
        return LocalNetworkModel(
            architecture, self._train_on(architecture, [train])[:-1]
        )

    def fit_alike(self, train_sets: Sequence[np.ndarray]) -> list[LocalNetworkModel]:
        """Vectorised `fit_own` for several symbols with equal row counts, whose networks are trained in stacks."""
        architectures = [
            self._layers(train[:, :-1].mean(axis=0), train[:, :-1].std(axis=0))
            for train in train_sets
        ]
        scaled = np.array(
            [
                architecture.scaled(train)
                for architecture, train in zip(architectures, train_sets)
            ]
        )
        stacks = np.array_split(scaled, math.ceil(len(train_sets) / MAX_STACK_SIZE))
        return list(
            map(
                LocalNetworkModel,
                architectures,
                np.concatenate(
                    [self._train_stack(architectures[0], stack) for stack in stacks]
                ),
            )
        )

    def _train_stack(
        self, architecture: NetworkArchitecture, stack: np.ndarray
    ) -> np.ndarray:
        """Return trained weights for each scaled dataset in `stack`. Networks leave the stack as they finish training."""
        states = np.tile(architecture.first_state(self.seed), (len(stack), 1))
        trainer, active = TrainingState(
            architecture, states, self.batch_rows, self.seed
        ), np.arange(len(stack))
        weights = np.empty(trainer.moving[0].shape)
        stoppers = [_EarlyStoppingState(self, n_slices=1) for _ in stack]
        while len(active):
            n_rows, losses = trainer.take_pass([stack])
            keep_mask = [
                stoppers[i].goes_on_after(loss / n_rows)
                for i, loss in zip(active.tolist(), losses.tolist())
            ]
            if not all(keep_mask):
                weights[active] = trainer.moving[0]
                trainer.keep(keep_mask)
                active, stack = active[keep_mask], stack[keep_mask]
        return weights

    def _layers(
        self, means: Sequence[float], stddevs: Sequence[float]
    ) -> NetworkArchitecture:
        scales = [stddev if stddev >= MIN_STDDEV else 1.0 for stddev in stddevs]
        return NetworkArchitecture(
            list(self.hidden_layers), self.activation, list(means), scales
        )

    def _train_on(
        self, architecture: NetworkArchitecture, blocks: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Single-replica version of `_train` that scales the rows once and keeps the state unpacked between epochs."""
        scaled_blocks = list(map(architecture.scaled, blocks))
        trainer = TrainingState(
            architecture,
            architecture.first_state(self.seed),
            self.batch_rows,
            self.seed,
        )
        n_epochs = self._repeat(partial(trainer.take_pass, scaled_blocks), n_slices=1)
        return np.append(trainer.moving[0].astype(float), n_epochs)

    def _train(
        self, architecture: NetworkArchitecture, slice_aggregators: Sequence[Callable]
    ) -> np.ndarray:
        """Return the trained weights, then the epoch count. Each aggregator sums a function over a slice's replicas."""
        state = architecture.first_state(self.seed)

        def run_epoch() -> np.ndarray:
            nonlocal state
            count_and_loss = np.zeros(2)
            for sum_over_replicas in slice_aggregators:
                totals = sum_over_replicas(
                    partial(architecture.train_pass, state, self.batch_rows, self.seed)
                )
                count_and_loss += totals[:2]
                state = totals[2:] / totals[0] if totals[0] else state
            return count_and_loss

        n_epochs = self._repeat(run_epoch, len(slice_aggregators))
        return np.append(architecture.weights_of(state), n_epochs)

    def _repeat(self, run_epoch: Callable, n_slices: int) -> int:
        """Run epochs until training stops, and return their count. `run_epoch` returns the row count and total loss."""
        stopper = _EarlyStoppingState(self, n_slices)
        while True:
            n_rows, total_loss = run_epoch()
            if not stopper.goes_on_after(total_loss / n_rows):
                return stopper.n_passes


class _EarlyStoppingState:
    """Tracks one network's epoch count and the last epoch in which its loss improved."""

    def __init__(self, network: NetworkEstimator, n_slices: int) -> None:
        self._network = network
        self._patience = math.ceil(network.patience / n_slices)
        self._best_loss = math.inf
        self.n_passes = 0
        self._last_gain = 0

    def goes_on_after(self, loss: float) -> bool:
        """Record an epoch's mean loss and return whether training should continue."""
        self.n_passes += 1
        if loss < self._best_loss - self._network.tolerance:
            self._last_gain = self.n_passes
        self._best_loss = min(self._best_loss, loss)
        return self.n_passes < min(
            self._network.max_passes, self._last_gain + self._patience
        )
