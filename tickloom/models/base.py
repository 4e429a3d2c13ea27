"""Common interfaces and helpers for classifiers and fitted models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, stddev_pop, when

from tickloom.functions.missing import is_complete
from tickloom.models.own import LocalModel
from tickloom.validation import require_columns

SEED = 42


class TrainingSummary(NamedTuple):
    """The number of validated training rows, and each feature's mean and population standard deviation."""

    n_rows: int
    means: list[float]
    deviations: list[float]


class Model(Protocol):
    """A fitted model."""

    features: Sequence[str]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of class 1 and the `prediction`. Both are null where a feature is missing."""


class Classifier(Protocol):
    """An estimator that fits a single model with distributed training."""

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        summary: TrainingSummary | None = None,
    ) -> Model:
        """Fit on `df`, which must contain both classes and no missing values. Providing `summary` saves a scan."""


class LocalClassifier(Protocol):
    """An estimator that fits a local model within a single task."""

    def fit_own(self, train: np.ndarray) -> LocalModel:
        """Fit on `train`, whose last column is the label."""


def summarize_training_data(
    df: DataFrame, features: Sequence[str], label: str, with_moments: bool = True
) -> TrainingSummary:
    """Summarize the training data in one pass. Raises `ValueError` if it is invalid for binary classification.

    Models that do not scale features can pass `with_moments=False`, which leaves the means and deviations empty.
    """
    require_columns(df, features, "feature")
    require_columns(df, [label], "label")
    has_all_features = is_complete(df, features)
    class_counts = (
        count_if(has_all_features & (col(label) == value)) for value in (0, 1)
    )
    scaled_features = features if with_moments else ()
    # Cast to single precision to drop the low-order digits that depend on the order in which partial sums are merged.
    moments = (
        array(*map(agg_fn, scaled_features)).cast("array<float>")
        for agg_fn in (avg, stddev_pop)
    )
    n_rows, n_down, n_up, means, stddevs = df.agg(
        count("*"), *class_counts, *moments
    ).first()
    if n_invalid := n_rows - n_down - n_up:
        raise ValueError(
            f"{n_invalid} training rows lack a feature, or have a {label} other than 0 and 1"
        )
    if not (n_down and n_up):
        raise ValueError(
            f"training needs both labels, but {label} is 1 in {n_up} of {n_rows} rows"
        )
    return TrainingSummary(n_rows, means, stddevs)


def add_score_columns(
    df: DataFrame,
    features: Sequence[str],
    probability: Column,
    prediction: Column | None = None,
) -> DataFrame:
    """Add the output columns of `Model.score`. By default, `prediction` is 1 where the probability exceeds 0.5."""
    require_columns(df, features, "feature")
    has_all_features = is_complete(df, features)
    predicted = (
        col("probability") > 0.5
        if prediction is None
        else when(has_all_features, prediction)
    )
    return df.withColumn("probability", when(has_all_features, probability)).withColumn(
        "prediction", predicted.cast("int")
    )
