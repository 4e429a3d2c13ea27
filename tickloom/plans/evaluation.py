"""Jobs that evaluate user-registered signals against realized returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tickloom.folders import Folder, materialize, resolve_output_folder
from tickloom.functions import compounding
from tickloom.functions.metrics import signed_class
from tickloom.functions.series import BAR_SERIES, RUN_SERIES, TIMELINE_SERIES
from tickloom.operators import (
    alignment,
    classification,
    comparison,
    equity,
    positions,
    significance,
)
from tickloom.operators.classification import LABEL
from tickloom.operators.comparison import FINAL_EQUITY_COLUMNS, METRIC_COLUMNS
from tickloom.operators.deliveries import add_bar_number, filter_complete_rows
from tickloom.operators.indicators import CLOSE
from tickloom.sources import inputs
from tickloom.sources.feeds import read_feed
from tickloom.storage.table import Table, write_table, write_tables

STANDARD_MODELS = ("LogReg", "RandomForest", "MLP")

_SUMMARY_COLUMNS = (
    *RUN_SERIES.keys,
    "n_labeled",
    *METRIC_COLUMNS,
    *FINAL_EQUITY_COLUMNS,
)
_CURVE_COLUMNS = (
    *RUN_SERIES.columns,
    "ret",
    "exposure",
    "strategy_return",
    "equity_strategy",
    "equity_buy_hold",
)


def align_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each model's exposure to its symbol's return timeline, filling missing signals with zero exposure."""
    return inputs.positions(spark, data_dir).select(
        *RUN_SERIES.columns, "ret", "exposure", "was_filled"
    )


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ground-truth labels: its own if it supplied any, otherwise the next return's direction."""
    return inputs.labels(spark, data_dir).select(
        *RUN_SERIES.columns, "label_source", LABEL
    )


def timeline_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a symbol has a return but no price, or a price but no return."""
    prices_df = filter_complete_rows(read_feed(spark, data_dir, "daily_bars"))
    return alignment.find_timestamp_mismatches(
        read_feed(spark, data_dir, "realized_returns"), prices_df
    )


def signal_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each exposure to a predicted class: 1 when long, 0 when flat or short."""
    return inputs.positions(spark, data_dir).select(
        *RUN_SERIES.columns, "exposure", "prediction"
    )


def signed_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted direction as -1 or +1 over its full timeline, including unlabelled rows."""
    direction = signed_class(col("prediction")).alias("pred_signal")
    return inputs.positions(spark, data_dir).select(*RUN_SERIES.columns, direction)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's actual and predicted direction over time."""
    return classification.compare_directions(
        inputs.read_labelled_positions(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and symbol, as four rows of actual vs. predicted direction."""
    return classification.to_confusion_cells(inputs.totals(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support per model and symbol, with macro and weighted averages."""
    return classification.to_class_report(inputs.totals(spark, data_dir))


def approx_signal_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's approximate ROC AUC across all symbols, using exposure as the score."""
    return classification.compute_auc(
        inputs.read_labelled_positions(spark, data_dir), ["model"], "exposure"
    )


def strategy_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-row strategy returns, both without a signal lag and with a one-row lag."""
    returns_df = equity.add_strategy_return(inputs.positions(spark, data_dir))
    lagged_df = equity.add_strategy_return(
        returns_df, signal_lag=1, name="lagged_return", series=TIMELINE_SERIES
    )
    return lagged_df.select(
        *RUN_SERIES.columns, "ret", "exposure", "strategy_return", "lagged_return"
    )


def strategy_equity(
    spark: SparkSession, data_dir: str, signal_lag: int = 0
) -> DataFrame:
    """Compound each model's exposure-weighted returns into an equity curve per symbol."""
    curves_df = equity.add_equity_curves(
        inputs.positions(spark, data_dir), signal_lag, series=TIMELINE_SERIES
    )
    return curves_df.select(
        *RUN_SERIES.columns, "strategy_return", col("equity_strategy").alias("equity")
    )


def buy_hold_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each symbol's realized returns into the buy-and-hold benchmark curve."""
    return inputs.returns(spark, data_dir).withColumn(
        "equity", compounding.equity_curve(col("ret"), BAR_SERIES)
    )


def equity_curves_wide(
    spark: SparkSession, data_dir: str, models: Sequence[str] = STANDARD_MODELS
) -> DataFrame:
    """Pivot the equity curves of the given models and of buy-and-hold into one column each."""
    runs_df = inputs.runs(spark, data_dir).filter(col("model").isin(*models))
    positions_df = alignment.build_timelines(
        runs_df, inputs.returns(spark, data_dir), inputs.signals(spark, data_dir)
    )
    return equity.pivot_equity_curves(equity.add_strategy_return(positions_df), models)


def final_equity(spark: SparkSession, data_dir: str, signal_lag: int = 0) -> DataFrame:
    """Return the final strategy and buy-and-hold equity per model and symbol, with the last timestamp."""
    return inputs.totals(spark, data_dir, final_equity_strategy=signal_lag).select(
        *RUN_SERIES.keys, "last_ts", *FINAL_EQUITY_COLUMNS
    )


def lookahead_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure look-ahead bias by comparing final equity with signals applied to same-row vs. next-row returns."""
    signal_lags = {"equity_same_row": 0, "equity_next_row": 1}
    buy_hold = col("final_equity_buy_hold").alias("equity_buy_hold")
    return inputs.totals(spark, data_dir, **signal_lags).select(
        *RUN_SERIES.keys, *signal_lags, buy_hold
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each model's equity curve and of buy-and-hold."""
    return equity.compute_max_drawdowns(
        inputs.positions(spark, data_dir), series=TIMELINE_SERIES
    )


def equal_weight_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight equity curve per model from its mean return across symbols."""
    return equity.compute_equal_weight_curves(inputs.positions(spark, data_dir))


def trade_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's buy and sell events, with that day's close price where available."""
    changes_df = positions.position_changes(
        inputs.positions(spark, data_dir), col("exposure") > 0, series=TIMELINE_SERIES
    )
    priced_df = changes_df.join(
        inputs.bars(spark, data_dir), list(BAR_SERIES.columns), "left"
    )
    return priced_df.select(*RUN_SERIES.columns, "side", col(CLOSE).alias("price"))


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each model's buys with its sells, and compute the length and growth factor of each holding period."""
    return positions.holding_periods(
        inputs.positions(spark, data_dir), series=TIMELINE_SERIES
    )


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy and growth factors per model and symbol, to track performance against the market."""
    return comparison.summarize_months(
        equity.add_strategy_return(inputs.read_labelled_positions(spark, data_dir))
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each pair of models predicts the same direction."""
    runs_df = inputs.runs(spark, data_dir)
    returns_df = add_bar_number(inputs.returns(spark, data_dir))
    return comparison.compute_pairwise_agreement(
        alignment.build_timelines(runs_df, returns_df, inputs.signals(spark, data_dir))
    )


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each symbol's models into a majority-vote signal and compute its equity curve."""
    return comparison.backtest_majority_vote(inputs.positions(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and symbol, along with the always-up baseline accuracy."""
    baseline_accuracy = try_divide(col("tp") + col("fn"), "n_labeled").alias(
        "always_up_accuracy"
    )
    return inputs.totals(spark, data_dir).select(
        *RUN_SERIES.keys, "n_labeled", "accuracy", baseline_accuracy
    )


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and symbol, using each run's positive label."""
    return inputs.totals(spark, data_dir).select(
        *RUN_SERIES.keys, "positive_label", "precision", "recall", "f1"
    )


def model_summary(spark: SparkSession, data_dir: str, signal_lag: int = 0) -> DataFrame:
    """Return the comparison table for all runs, without validating against prices or writing any output."""
    return inputs.totals(spark, data_dir, final_equity_strategy=signal_lag).select(
        *_SUMMARY_COLUMNS
    )


def signal_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sign test of each model against the always-up baseline, corrected for multiple testing across all runs."""
    return significance.sign_test_vs_always_up(inputs.totals(spark, data_dir))


def _build_accepted_positions(
    spark: SparkSession, data_dir: str, rejected_df: DataFrame
) -> DataFrame:
    accepted_df = inputs.runs(spark, data_dir).join(
        rejected_df.select("symbol"), "symbol", "left_anti"
    )
    model_labels_df = read_feed(spark, data_dir, "model_labels")
    return alignment.build_timelines(
        accepted_df,
        inputs.returns(spark, data_dir),
        inputs.signals(spark, data_dir),
        model_labels_df,
    )


def _find_rejected_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    mismatches_by_symbol = timeline_mismatch(spark, data_dir).groupBy("symbol")
    return mismatches_by_symbol.agg(
        count("*").alias("n_mismatches"), F.min("ts").alias("first_mismatch")
    )


def model_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, signal_lag: int = 0
) -> DataFrame:
    """Evaluate all registered models and return the comparison table.

    Symbols with mismatched return and price timestamps are excluded and written to the `rejected_symbols` table.
    Also writes the `curves`, `confusion` and `summary` tables, which `fetch_model_performance` reads.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    rejected_df = write_table(
        output_folder / "rejected_symbols", _find_rejected_symbols(spark, data_dir)
    )
    equity_df = equity.add_equity_curves(
        _build_accepted_positions(spark, data_dir, rejected_df),
        signal_lag,
        series=TIMELINE_SERIES,
    )
    curves_df = write_table(
        output_folder / "curves",
        equity_df.select(*_CURVE_COLUMNS, LABEL, "prediction", "positive_label"),
    )
    summary_df = comparison.summarize_runs(curves_df)
    tables = {
        "summary": summary_df.select(*_SUMMARY_COLUMNS),
        "confusion": classification.to_confusion_cells(summary_df),
    }
    return write_tables(output_folder, tables)["summary"]


def fetch_model_performance(
    spark: SparkSession, out_dir: str, model: str
) -> dict[str, DataFrame]:
    """Read one model's `summary`, `confusion` and `curves` from the output of `model_performance`.

    Raises `KeyError` if the model name is unknown.
    """
    output_folder = Folder(spark, str(out_dir))
    table_names = ("summary", "confusion", "curves")
    return {
        name: alignment.filter_by_model(Table(output_folder / name).read(), model)
        for name in table_names
    }


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by accuracy across symbols, and count the symbols on which each outperforms buy-and-hold."""
    totals_df = inputs.totals(spark, data_dir, final_equity_strategy=0)
    return comparison.rank_models(
        totals_df.join(
            materialize(_find_rejected_symbols(spark, data_dir)), "symbol", "left_anti"
        )
    )
