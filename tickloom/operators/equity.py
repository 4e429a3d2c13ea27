"""Backtest returns, equity curves and drawdowns. Input rows have `ts`, the asset return `ret` and an `exposure`.

By default a signal is applied to the return of its own row. That return is already realized when the signal is
known, so the default introduces look-ahead bias for any model that uses it as a feature. Use `signal_lag=1` for
returns that a trader could have achieved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    when,
)

from tickloom.functions.compounding import equity_curve
from tickloom.functions.reshape import alias_columns
from tickloom.functions.series import BAR_SERIES, RUN_SERIES, SeriesSpec

BUY_HOLD = "buyhold"

# Drawdowns within this tolerance are treated as equal.
TROUGH_TOLERANCE = 1e-9

_PORTFOLIO_SERIES = SeriesSpec(("model",), ("ts",))


def validate_signal_lag(signal_lag: int) -> None:
    """Raise `ValueError` if the lag is negative, which would trade a signal before it is generated."""
    if signal_lag < 0:
        raise ValueError(f"signal_lag must not be negative, not {signal_lag!r}")


def add_strategy_return(
    df: DataFrame,
    signal_lag: int = 0,
    name: str = "strategy_return",
    *,
    series: SeriesSpec = RUN_SERIES,
) -> DataFrame:
    """Add the asset return multiplied by the exposure `signal_lag` rows earlier. Exposure before the first row is 0."""
    validate_signal_lag(signal_lag)
    lagged_exposure = (
        lag("exposure", signal_lag, 0).over(series.ordered())
        if signal_lag
        else col("exposure")
    )
    return df.withColumn(name, col("ret") * lagged_exposure)


def add_equity_curves(
    df: DataFrame, signal_lag: int = 0, *, series: SeriesSpec = RUN_SERIES
) -> DataFrame:
    """Add `strategy_return`, `equity_strategy` and `equity_buy_hold`. Curves start at 1 plus the first return."""
    return add_strategy_return(df, signal_lag, series=series).withColumns(
        {
            "equity_strategy": equity_curve(col("strategy_return"), series),
            "equity_buy_hold": equity_curve(col("ret"), series),
        }
    )


def pivot_equity_curves(
    df: DataFrame, models: Sequence[str], *, partitioned_by_symbol: bool = False
) -> DataFrame:
    """Pivot to one row per symbol and timestamp, with an equity column per model (lowercased) and `buyhold`.

    Requires a `strategy_return` column. A model's column is all null for symbols on which it has no run.
    Set `partitioned_by_symbol` to skip the shuffle when the input is already partitioned by symbol.
    """
    columns = [*(name.lower() for name in models), BUY_HOLD]
    if len(set(columns) - set(BAR_SERIES.columns)) < len(columns):
        raise ValueError(
            f"model names must differ from each other and from {BUY_HOLD}, symbol and ts: {models!r}"
        )
    model_returns = [
        F.max(when(col("model") == name, col("strategy_return"))) for name in models
    ]
    wide_df = (
        (df if partitioned_by_symbol else df.repartition(*BAR_SERIES.keys))
        .filter(col("model").isin(*models))
        .groupBy(*BAR_SERIES.columns)
        .agg(array(*model_returns, F.max("ret")).alias("returns"))
    )
    curves = {
        column: equity_curve(col("returns")[i], BAR_SERIES)
        for i, column in enumerate(columns)
    }
    return wide_df.select(*BAR_SERIES.columns, *alias_columns(curves))


def compute_max_drawdowns(
    df: DataFrame, *, series: SeriesSpec = RUN_SERIES
) -> DataFrame:
    """Compute each run's maximum drawdown, the time it was first reached, and the buy-and-hold maximum drawdown.

    The initial capital of 1 counts as a peak. A drawdown exceeds 1 if equity turns negative.
    """
    curves = add_equity_curves(df.filter(isnotnull("ret")), series=series)
    drawdowns = {
        drawdown_col: 1
        - col(equity_col) / greatest(F.max(equity_col).over(series.so_far()), lit(1.0))
        for drawdown_col, equity_col in (
            ("fall", "equity_strategy"),
            ("buy_hold_fall", "equity_buy_hold"),
        )
    }
    is_trough = F.max("fall").over(series.whole()) - col("fall") <= TROUGH_TOLERANCE
    return (
        curves.withColumns(drawdowns)
        .withColumn("trough_ts", when(is_trough, col("ts")))
        .groupBy(*RUN_SERIES.keys)
        .agg(
            F.max("fall").alias("max_drawdown"),
            F.min("trough_ts").alias("trough_ts"),
            F.max("buy_hold_fall").alias("buy_hold_drawdown"),
        )
    )


def compute_equal_weight_curves(df: DataFrame) -> DataFrame:
    """Compute an equal-weight portfolio equity curve per model, averaging the non-null returns at each timestamp."""
    portfolio = (
        add_strategy_return(df.filter(isnotnull("ret")))
        .groupBy(*_PORTFOLIO_SERIES.columns)
        .agg(
            count("*").alias("n_symbols"),
            avg("strategy_return").alias("mean_return"),
            avg("ret").alias("ret"),
        )
    )
    return portfolio.select(
        *_PORTFOLIO_SERIES.columns,
        "n_symbols",
        "mean_return",
        equity_curve(col("mean_return"), _PORTFOLIO_SERIES).alias("equity_strategy"),
        equity_curve(col("ret"), _PORTFOLIO_SERIES).alias("equity_buy_hold"),
    )
