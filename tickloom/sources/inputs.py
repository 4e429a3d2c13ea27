"""Cleaned inputs shared across jobs, each built lazily from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.series import BAR_SERIES
from tickloom.operators import alignment
from tickloom.operators.dataset import TRAIN_RATIO, build_training_rows_from_bars
from tickloom.operators.deliveries import (
    BAR_COLUMNS,
    deduplicate_trades,
    get_latest_bars,
)
from tickloom.operators.indicators import CLOSE, add_standard_indicators
from tickloom.operators.run_totals import compute_run_totals
from tickloom.sources.feeds import read_feed


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unadjusted daily bars for all symbols."""
    return get_latest_bars(read_feed(spark, data_dir, "daily_bars")).select(
        *BAR_COLUMNS
    )


def read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unadjusted daily closes for all symbols."""
    return bars(spark, data_dir).select(*BAR_SERIES.columns, CLOSE)


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with the twelve standard indicators."""
    return add_standard_indicators(read_daily_closes(spark, data_dir))


def training_rows(
    spark: SparkSession, data_dir: str, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Return daily closes that have all indicators and a next bar, with labels and a train/test split."""
    return build_training_rows_from_bars(bars(spark, data_dir), ratio=train_ratio)


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated trades, excluding incomplete records."""
    return deduplicate_trades(read_feed(spark, data_dir, "ticks"))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated realized returns."""
    return alignment.deduplicate_returns(read_feed(spark, data_dir, "realized_returns"))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each model and symbol."""
    return alignment.get_latest_runs(read_feed(spark, data_dir, "model_runs"))


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest signal for each run and timestamp."""
    return alignment.get_latest_signals(read_feed(spark, data_dir, "model_signals"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's timeline with its labels."""
    model_labels = read_feed(spark, data_dir, "model_labels")
    return alignment.build_timelines(
        runs(spark, data_dir), returns(spark, data_dir), model_labels=model_labels
    )


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's timeline with its exposures."""
    return alignment.build_timelines(
        runs(spark, data_dir), returns(spark, data_dir), signals(spark, data_dir)
    )


def read_labelled_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's timeline with its exposures and labels."""
    model_labels = read_feed(spark, data_dir, "model_labels")
    return alignment.build_timelines(
        runs(spark, data_dir),
        returns(spark, data_dir),
        signals(spark, data_dir),
        model_labels,
    )


def totals(spark: SparkSession, data_dir: str, **signal_lags: int) -> DataFrame:
    """Return each run's confusion matrix counts, scores, and final equity at each named signal lag."""
    model_feeds = (
        read_feed(spark, data_dir, name) for name in ("model_signals", "model_labels")
    )
    return compute_run_totals(
        runs(spark, data_dir), returns(spark, data_dir), *model_feeds, signal_lags
    )
