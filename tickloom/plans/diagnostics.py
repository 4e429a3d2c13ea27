"""Diagnostic jobs for the market-wide models: feature importance, validation and hyperparameter tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import materialize, while_cached
from tickloom.models import selection
from tickloom.models.base import Classifier, Model
from tickloom.models.forest import RandomForestEstimator
from tickloom.models.logistic import LogisticEstimator
from tickloom.models.network import NetworkEstimator
from tickloom.models.strategy import LARGE_FOREST
from tickloom.operators.dataset import TARGET, TRAIN, in_split
from tickloom.operators.indicators import FEATURES
from tickloom.sources import inputs


def _fit_on_training_rows(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> Model:
    with while_cached(
        inputs.training_rows(spark, data_dir).filter(in_split(TRAIN))
    ) as train_df:
        return classifier.fit(train_df, FEATURES, TARGET)


def logistic_coefficients(
    spark: SparkSession, data_dir: str, loss_weight: float = 1.0
) -> DataFrame:
    """Return each feature's coefficient in the converged logistic regression model."""
    return selection.coefficient_table(
        spark, _fit_on_training_rows(spark, data_dir, LogisticEstimator(loss_weight))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twelve features by their importance in a 300-tree random forest."""
    return selection.importance_table(
        spark, _fit_on_training_rows(spark, data_dir, LARGE_FOREST)
    )


def _evaluate_by_split(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> DataFrame:
    df = materialize(inputs.training_rows(spark, data_dir))
    return selection.measure(
        classifier.fit(df.filter(in_split(TRAIN)), FEATURES, TARGET).score(df), "split"
    )


def logistic_regression(spark: SparkSession, data_dir: str, **hyperparams) -> DataFrame:
    """Fit a `LogisticEstimator` and report train and test accuracy and log loss, to detect overfitting."""
    return _evaluate_by_split(spark, data_dir, LogisticEstimator(**hyperparams))


def random_forest(spark: SparkSession, data_dir: str, **hyperparams) -> DataFrame:
    """Fit a `RandomForestEstimator` and report train and test accuracy and log loss, to detect overfitting."""
    return _evaluate_by_split(spark, data_dir, RandomForestEstimator(**hyperparams))


def mlp(spark: SparkSession, data_dir: str, **hyperparams) -> DataFrame:
    """Fit a `NetworkEstimator` and report train and test accuracy and log loss, to detect overfitting."""
    return _evaluate_by_split(spark, data_dir, NetworkEstimator(**hyperparams))


def walk_forward_validation(
    spark: SparkSession, data_dir: str, n_years: int = 5
) -> DataFrame:
    """Refit the logistic regression model each year on past data only, and evaluate it on the following year."""
    df = materialize(
        inputs.training_rows(spark, data_dir).select("ts", *FEATURES, TARGET)
    )
    return selection.walk_forward(df, LogisticEstimator(), n_years)


def tune_models(
    spark: SparkSession,
    data_dir: str,
    loss_weights: Sequence[float] = (0.01, 1, 100),
    depths: Sequence[int] = (3, 6, 9),
) -> DataFrame:
    """Tune the logistic regularization and the random forest depth.

    The validation set is the end of the training period. Only the best candidates are evaluated on the test set.
    """
    candidates = {
        **{
            ("LogReg", weight): LogisticEstimator(loss_weight=weight)
            for weight in loss_weights
        },
        **{
            ("RandomForest", depth): RandomForestEstimator(max_depth=depth)
            for depth in depths
        },
    }
    df = materialize(
        selection.hold_back_validation(inputs.training_rows(spark, data_dir))
    )
    return selection.choose_settings(df, candidates)
