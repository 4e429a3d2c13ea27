"""Jobs that label, split, scale and profile the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tickloom.folders import materialize, resolve_output_folder
from tickloom.functions.series import BAR_SERIES, TRADE_SERIES
from tickloom.operators import dataset, profiling
from tickloom.operators.dataset import (
    STRONG_MOVE_THRESHOLD,
    TARGET,
    TEST,
    TRAIN,
    TRAIN_RATIO,
    in_split,
)
from tickloom.operators.indicators import CLOSE, FEATURES, RETURN
from tickloom.operators.layout import repartition_evenly
from tickloom.sources import inputs
from tickloom.sources.feeds import read_feed
from tickloom.storage.table import write_table


def training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    train_ratio: float = TRAIN_RATIO,
    price: str = CLOSE,
) -> DataFrame:
    """Write the `training_rows` table: features, next-bar labels and a chronological train/test split per symbol."""
    bars_df = repartition_evenly(
        inputs.bars(spark, data_dir), read_feed(spark, data_dir, "daily_bars").count()
    )
    training_df = dataset.build_training_rows_from_bars(
        bars_df, features, train_ratio, price=price
    )
    return write_table(
        resolve_output_folder(spark, out_dir) / "training_rows", training_df
    )


def direction_label(
    spark: SparkSession, data_dir: str, threshold: float = STRONG_MOVE_THRESHOLD
) -> DataFrame:
    """Label each bar with the next bar's direction and flag moves that exceed `threshold` in either direction."""
    return dataset.add_strong_move_labels(
        dataset.add_direction_label(inputs.read_daily_closes(spark, data_dir)),
        threshold,
    )


def chronological_split(
    spark: SparkSession, data_dir: str, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Compute the exact train/test split point of each symbol's trades."""
    return dataset.compute_split_points(
        inputs.trades(spark, data_dir), TRADE_SERIES, train_ratio
    ).select(
        "symbol",
        "n_train",
        "n_test",
        col("last_train.ts").alias("last_train_ts"),
        col("last_train.trade_id").alias("last_train_id"),
        col("first_test.ts").alias("first_test_ts"),
        col("first_test.trade_id").alias("first_test_id"),
    )


def shared_cutoff_split(
    spark: SparkSession, data_dir: str, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Split all symbols at one cutoff timestamp, so a market-wide model never trains on its test dates.

    `n_leaking` counts the rows at or after the cutoff that a per-symbol split would assign to the training set.
    """
    df = materialize(
        inputs.training_rows(spark, data_dir, train_ratio).select(
            *BAR_SERIES.columns, "split"
        )
    )
    is_test_period = col("ts") >= col("cutoff_ts")
    return (
        df.withColumn("cutoff_ts", dataset.compute_shared_cutoff(df, train_ratio))
        .groupBy("symbol", "cutoff_ts")
        .agg(
            count_if(~is_test_period).alias("n_train"),
            count_if(is_test_period).alias("n_test"),
            count_if(is_test_period & in_split(TRAIN)).alias("n_leaking"),
        )
    )


def held_out_rows(
    spark: SparkSession, data_dir: str, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Return the price, return and label for each symbol's test period, used for model evaluation."""
    df = inputs.training_rows(spark, data_dir, train_ratio)
    return df.filter(in_split(TEST)).select(*BAR_SERIES.columns, CLOSE, RETURN, TARGET)


def feature_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble each labelled bar's features into an ordered array column for use as classifier input."""
    features_df = dataset.add_feature_array(
        inputs.training_rows(spark, data_dir), features
    )
    return features_df.select(*BAR_SERIES.columns, "features", TARGET, "split")


def standardize(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Scale each symbol's features to zero mean and unit variance, using statistics from its training split."""
    scaled_df = dataset.standardize_features(
        inputs.training_rows(spark, data_dir), features
    )
    return scaled_df.select(*BAR_SERIES.columns, "split", *features)


def always_up_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline test accuracy, obtained by always predicting an up move."""
    return (
        held_out_rows(spark, data_dir)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_test"),
            F.sum(TARGET).alias("n_up"),
            avg(TARGET).alias("accuracy"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label over the training split."""
    return profiling.compute_correlations(
        inputs.training_rows(spark, data_dir).filter(in_split(TRAIN)),
        (*FEATURES, TARGET),
    )


def rsi_band_up_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the up-move rate by split, RSI band and last move, to check whether patterns hold out of sample."""
    return profiling.up_rate_by_rsi_band(inputs.training_rows(spark, data_dir))


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate quantiles of each feature in the train and test splits, to detect outliers and drift."""
    return profiling.quantiles_by_split(
        inputs.training_rows(spark, data_dir), FEATURES, percentiles
    )
