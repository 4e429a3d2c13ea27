"""Jobs that backtest fixed trading rules over each symbol's full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.series import RUN_SERIES
from tickloom.operators import rules
from tickloom.operators.comparison import FINAL_EQUITY_COLUMNS
from tickloom.operators.dataset import add_direction_label
from tickloom.operators.deliveries import filter_complete_rows
from tickloom.operators.indicators import RETURN, add_window_indicators
from tickloom.sources import inputs


def rule_strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and final equity per symbol for five simple rules, as baselines for the trained models."""
    labelled = add_direction_label(
        add_window_indicators(inputs.read_daily_closes(spark, data_dir))
    )
    complete_rows = filter_complete_rows(labelled, [RETURN, "ma50", "tomorrow_close"])
    return rules.evaluate_rules(complete_rows, rules.baseline_rules()).select(
        *RUN_SERIES.keys, "n_rows", "accuracy", *FINAL_EQUITY_COLUMNS
    )


def ma_window_sweep(
    spark: SparkSession,
    data_dir: str,
    fast_windows: Sequence[int] = (5, 10, 20),
    slow_windows: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Backtest each fast/slow moving-average crossover against buy-and-hold for every symbol."""
    return rules.sweep_crossovers(
        inputs.read_daily_closes(spark, data_dir), fast_windows, slow_windows
    )
