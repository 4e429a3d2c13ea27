"""Rule-based trading strategies on indicators, used as baselines for trained models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lead,
    lit,
    row_number,
    signum,
    when,
)

from tickloom.functions.compounding import compound_growth
from tickloom.functions.metrics import as_indicator, hit_rate, predicted_class
from tickloom.functions.reshape import struct_array
from tickloom.functions.rolling import relative_change, rolling_mean
from tickloom.functions.series import BAR_SERIES, quoted
from tickloom.operators.dataset import TARGET
from tickloom.operators.indicators import CLOSE, RETURN

# Compare moving averages and RSI values with a tolerance so that floating-point error cannot flip a signal.
CROSSOVER_MARGIN = 1e-7
RSI_DECIMALS = 6

OVERSOLD_RSI = 45
UNKNOWN_SECTOR = "unknown"


def is_uptrend(fast: str = "ma20", slow: str = "ma50") -> Column:
    """Check whether the fast average exceeds the slow one by more than `CROSSOVER_MARGIN`; false during warm-up."""
    return expr(
        f"coalesce({quoted(fast)} - {quoted(slow)} > {CROSSOVER_MARGIN}, false)"
    )


def rounded_rsi() -> Column:
    """Return the `rsi` column, rounded so that floating-point error does not affect comparisons."""
    return F.round("rsi", RSI_DECIMALS)


def baseline_rules() -> dict[str, Column]:
    """Return the per-bar exposure expression for each of the five baseline rules."""
    return {
        "trend": as_indicator(is_uptrend()),
        "reversal": -signum(RETURN),
        "sparse": as_indicator(rounded_rsi() < OVERSOLD_RSI),
        "always_up": lit(1),
        "never": lit(0),
    }


def evaluate_rules(labeled_bars: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute accuracy and final equity per rule and symbol, aggregating all rules in a single pass."""
    ret = col(RETURN)
    results = struct_array(
        {
            "model": name,
            "n_rows": count("*"),
            "accuracy": hit_rate(col(TARGET), predicted_class(exposure)),
            "final_equity_strategy": compound_growth(ret * exposure),
            "final_equity_buy_hold": compound_growth(ret),
        }
        for name, exposure in rules.items()
    )
    return (
        labeled_bars.groupBy("symbol")
        .agg(results.alias("results"))
        .select("symbol", inline("results"))
    )


def sweep_crossovers(
    bars: DataFrame, fast_windows: Sequence[int], slow_windows: Sequence[int]
) -> DataFrame:
    """Backtest a moving average crossover strategy for each pair of fast and slow window lengths.

    The strategy is long on a bar if the fast average was above the slow one on the previous bar. All pairs are
    evaluated on the same bars: those after the warm-up period of the longest average.
    """
    windows = sorted({*fast_windows, *slow_windows})
    with_averages = bars.withColumns(
        {
            **{f"ma{n}": rolling_mean(CLOSE, n, BAR_SERIES) for n in windows},
            RETURN: relative_change(CLOSE, 1, BAR_SERIES),
            "bar_no": row_number().over(BAR_SERIES.ordered()),
        }
    )
    next_return = col("next_return")
    signal_bars = with_averages.withColumn(
        "next_return", lead(RETURN).over(BAR_SERIES.ordered())
    ).filter((col("bar_no") >= windows[-1]) & next_return.isNotNull())
    signals = {
        (fast, slow): is_uptrend(f"ma{fast}", f"ma{slow}")
        for fast, slow in product(fast_windows, slow_windows)
    }
    n_rows = count("*")
    buy_hold_equity = compound_growth(next_return)
    results = struct_array(
        {
            "fast_bars": fast,
            "slow_bars": slow,
            "n_rows": n_rows,
            "n_held": count_if(is_long),
            "final_equity_strategy": compound_growth(when(is_long, next_return)),
            "final_equity_buy_hold": buy_hold_equity,
        }
        for (fast, slow), is_long in signals.items()
    )
    return (
        signal_bars.groupBy("symbol")
        .agg(results.alias("results"))
        .select("symbol", inline("results"))
    )


def rank_most_oversold(
    candidates: DataFrame, instruments: DataFrame, per_sector: int
) -> DataFrame:
    """Return the lowest-`rsi` candidates in each `sector`, with their rank as `place`. Ties are broken by symbol."""
    sector_rank = row_number().over(
        Window.partitionBy("sector").orderBy(rounded_rsi(), "symbol")
    )
    return (
        candidates.filter(isnotnull("rsi"))
        .join(instruments.select("symbol", "sector"), "symbol", "left")
        .fillna({"sector": UNKNOWN_SECTOR})
        .withColumn("place", sector_rank)
        .filter(col("place") <= per_sector)
    )
