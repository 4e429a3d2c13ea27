"""Turn a classifier into a trading strategy: go long on bars where it predicts a rise, otherwise stay flat."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tickloom.concurrency import run_concurrently
from tickloom.functions.series import BAR_SERIES, RUN_SERIES, SeriesSpec
from tickloom.models.base import Classifier, Model, summarize_training_data
from tickloom.models.forest import RandomForestEstimator
from tickloom.models.logistic import LogisticEstimator
from tickloom.models.network import NetworkEstimator
from tickloom.models.spark_ml import SparkMlEstimator
from tickloom.operators.classification import compute_confusion_counts, to_class_report
from tickloom.operators.comparison import (
    FINAL_EQUITY_COLUMNS,
    METRIC_COLUMNS,
    summarize_runs,
)
from tickloom.operators.dataset import (
    STRONG_MOVE_THRESHOLD,
    TARGET,
    TEST,
    TRAIN,
    add_strong_move_labels,
    in_split,
)
from tickloom.operators.equity import add_equity_curves
from tickloom.operators.indicators import FEATURES, RETURN

STANDARD_CLASSIFIERS: Mapping[str, Classifier] = {
    "LogReg": LogisticEstimator(),
    "RandomForest": RandomForestEstimator(),
    "MLP": NetworkEstimator(),
}

# Larger models used in the long-history study.
LARGE_FOREST = RandomForestEstimator(n_trees=300)
LARGE_NETWORK = NetworkEstimator(hidden_layers=(64, 32, 16), max_passes=2000)


def backtest(
    scored_df: DataFrame, signal_lag: int = 0, *, series: SeriesSpec = BAR_SERIES
) -> DataFrame:
    """Add the strategy return and both equity curves, using `prediction` as the exposure to `return_1d`."""
    positions_df = scored_df.withColumns(
        {"ret": col(RETURN), "exposure": col("prediction").cast("double")}
    )
    return add_equity_curves(positions_df, signal_lag, series=series)


def classification_report_by_symbol(
    scored_df: DataFrame, target: str = TARGET
) -> DataFrame:
    """Return the accuracy and per-class metrics for each symbol."""
    return to_class_report(
        compute_confusion_counts(scored_df, BAR_SERIES.keys, target), BAR_SERIES.keys
    )


@dataclass(frozen=True)
class StrategyRun:
    """A fitted `model` and its test set `predictions`, including returns and equity curves."""

    model: Model
    predictions: DataFrame


def run_strategy(
    df: DataFrame,
    classifier: Classifier | Estimator,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    signal_lag: int = 0,
) -> StrategyRun:
    """Fit a built-in or `pyspark.ml` classifier on the training split of all symbols and backtest it on the test split.

    `df` is the output of `dataset.to_training_rows`. It is read several times, so it should be materialized or cached.
    """
    estimator = (
        SparkMlEstimator(classifier)
        if isinstance(classifier, Estimator)
        else classifier
    )
    model = estimator.fit(df.filter(in_split(TRAIN)), features, target)
    return StrategyRun(
        model, backtest(model.score(df.filter(in_split(TEST))), signal_lag)
    )


def fit_classifiers(
    df: DataFrame, classifiers: Mapping[str, Classifier]
) -> dict[str, Model]:
    """Fit several classifiers concurrently on the same data to predict the next bar's direction."""
    summary = summarize_training_data(df, FEATURES, TARGET)
    fit_tasks = (
        partial(classifier.fit, df, FEATURES, TARGET, summary)
        for classifier in classifiers.values()
    )
    return dict(
        zip(classifiers, run_concurrently(df.sparkSession, fit_tasks), strict=True)
    )


def union_by_model(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, storing each one's mapping key in the `model` column."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("model", lit(name)) for name, df in dfs_by_model.items()),
    )


def score_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score `df` with every model in a single scan, returning one row per input row and `model` name."""
    score_columns = [f"_scores_{index}" for index in range(len(models))]
    for score_column, (name, model) in zip(score_columns, models.items(), strict=True):
        scores = struct("probability", "prediction", lit(name).alias("model"))
        df = (
            model.score(df)
            .withColumn(score_column, scores)
            .drop("probability", "prediction", "model")
        )
    return df.select("*", inline(array(*score_columns))).drop(*score_columns)


def build_comparison_table(backtest_df: DataFrame) -> DataFrame:
    """Summarize the output of `backtest` as counts, metrics and final equity per model and symbol."""
    return summarize_runs(backtest_df, TARGET).select(
        *RUN_SERIES.keys,
        col("n_labeled").alias("n_test"),
        (col("tp") + col("fn")).alias("n_up"),
        "tp",
        "fp",
        *METRIC_COLUMNS,
        *FINAL_EQUITY_COLUMNS,
    )


def predict_strong_moves(
    df: DataFrame,
    threshold: float = STRONG_MOVE_THRESHOLD,
    classifier: Classifier = LARGE_NETWORK,
) -> DataFrame:
    """Fit one model each for `strong_buy` and `strong_sell`, and return the test labels with `p_buy` and `p_sell`."""
    probability_columns = {"strong_buy": "p_buy", "strong_sell": "p_sell"}
    labeled_df = add_strong_move_labels(df, threshold)
    fit_tasks = (
        partial(classifier.fit, labeled_df.filter(in_split(TRAIN)), FEATURES, label)
        for label in probability_columns
    )
    scored_df = labeled_df.filter(in_split(TEST))
    for model, column_name in zip(
        run_concurrently(df.sparkSession, fit_tasks),
        probability_columns.values(),
        strict=True,
    ):
        scored_df = model.score(scored_df).withColumnRenamed("probability", column_name)
    return scored_df.select(
        *BAR_SERIES.columns, *probability_columns, *probability_columns.values()
    )
