"""Logistic regression on unscaled features.

Prices and returns differ in scale by many orders of magnitude, and the two moving averages are nearly collinear.
Spark ML's gradient-based solver needs hundreds of passes over such data. With a dozen features the full Hessian is
tiny, so Newton's method is used instead; it converges to the exact minimum in about five passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from tickloom.models.base import (
    TrainingSummary,
    summarize_training_data,
    add_score_columns,
)
from tickloom.models.kernels.newton import loss_terms, minimize_loss
from tickloom.models.own import LocalLogisticModel
from tickloom.models.shards import Shards, get_shard_count, sharded
from tickloom.operators.dataset import TARGET
from tickloom.operators.indicators import FEATURES
from tickloom.validation import require_positive


def linear_score(
    features: Sequence[str],
    weights: Sequence[float] | Column,
    intercept: float | Column,
) -> Column:
    """Return the log odds of class 1. `weights` may be constants or an array column."""
    return sum(
        (col(name) * weights[i] for i, name in enumerate(features)), lit(intercept)
    )


def to_probability(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with one weight per feature. `objective` is the final objective value divided by `n_train`."""

    features: list[str]
    weights: list[float]
    intercept: float
    n_train: int
    objective: float

    def log_odds(self) -> Column:
        """Return the log odds of class 1."""
        return linear_score(self.features, self.weights, self.intercept)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` columns using native column expressions."""
        return add_score_columns(df, self.features, to_probability(self.log_odds()))


@dataclass(frozen=True)
class LogisticEstimator:
    """Minimises `loss_weight * total log loss + |weights|^2 / 2`. The intercept is not regularised."""

    loss_weight: float = 1.0
    max_iter: int = 1000

    def __post_init__(self) -> None:
        require_positive(max_iter=self.max_iter)
        if not self.loss_weight > 0:
            raise ValueError(f"loss_weight must be above 0, not {self.loss_weight!r}")

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        label: str = TARGET,
        summary: TrainingSummary | None = None,
    ) -> LogisticModel:
        """Fit one model on all rows, with one Spark job per iteration and no shuffle."""
        n_rows = (summary or summarize_training_data(df, features, label)).n_rows
        with sharded(df.select(*features, label), get_shard_count(n_rows)) as shards:
            return self.fit_on(shards, features, n_rows)

    def fit_on(
        self, shards: Shards, features: Sequence[str], n_rows: int
    ) -> LogisticModel:
        """Fit on existing shards of the features and label, which can be reused across fits."""
        weights, objective = minimize_loss(
            lambda w: shards.sum(partial(loss_terms, w)),
            len(features),
            self.loss_weight,
            self.max_iter,
        )
        return LogisticModel(
            list(features),
            weights[:-1].tolist(),
            float(weights[-1]),
            n_rows,
            objective / n_rows,
        )

    def fit_in_task(self, train: np.ndarray) -> tuple[np.ndarray, float]:
        """Fit on an in-memory array and return the weights (intercept last) and the final objective value."""
        return minimize_loss(
            lambda w: loss_terms(w, [train]),
            train.shape[1] - 1,
            self.loss_weight,
            self.max_iter,
        )

    def fit_own(self, train: np.ndarray) -> LocalLogisticModel:
        """Fit on one symbol's rows inside a task."""
        *weights, intercept = self.fit_in_task(train)[0].tolist()
        return LocalLogisticModel(weights, intercept)
