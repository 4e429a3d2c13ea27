"""Technical indicators. Each `add_*` operator preserves the input rows and columns and appends its own columns.

Windows are row-based, despite the `d` in column names. A missing price makes every window that contains it null,
and is skipped by exponential moving averages (EMAs). All operators over the same `series` share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.missing import is_complete
from tickloom.functions.rolling import (
    block_sums,
    difference,
    relative_change,
    relative_distance,
    relative_strength_index,
    rolling_stddev,
    rolling_mean,
)
from tickloom.functions.series import BAR_SERIES, SeriesSpec, quoted
from tickloom.functions.smoothing import (
    ExponentialMovingAverage,
    effective_window_rows,
    count_preceding_values,
)
from tickloom.validation import find_missing_columns, require_columns

CLOSE = "close_price"
RETURN = "return_1d"
MACD_COLUMNS = ("macd", "macd_signal", "macd_hist")
MACD_EMA_COLUMNS = ("ema_fast", "ema_slow", "ema_signal")

# The twelve standard indicators, in model input order.
FEATURES = (
    RETURN,
    "return_5d_mean",
    "return_20d_mean",
    "ma20",
    "ma50",
    "dist_ma20",
    "dist_ma50",
    "volatility_10d",
    "rsi",
    *MACD_COLUMNS,
)

# If these are non-null, all twelve are. Checking only these lets Spark prune indicators that a job does not use.
LONGEST_WARMUP_FEATURES = ("return_20d_mean", "dist_ma20", "dist_ma50", "rsi")

# Number of preceding rows read by the longest standard window (ma50).
WINDOW_LOOKBACK = 49

# Prefix for intermediate columns, which are read by later layers and then dropped.
_TEMP_COLUMN_PREFIX = "_scaffold_"
_CHANGE = f"{_TEMP_COLUMN_PREFIX}change"
_PRICES_BEFORE = f"{_TEMP_COLUMN_PREFIX}prices_before"


class MacdSpans(NamedTuple):
    """Spans of the three EMAs used by MACD."""

    fast: int = 12
    slow: int = 26
    signal: int = 9

    def lookback(self, residual_weight: float) -> int:
        """Return the number of preceding rows that account for all but `residual_weight` of each EMA."""
        return max(
            effective_window_rows(self.fast, residual_weight),
            effective_window_rows(self.slow, residual_weight),
        ) + effective_window_rows(self.signal, residual_weight)


STANDARD_MACD = MacdSpans()


def _validate_price_column(df: DataFrame, price: str) -> str:
    require_columns(df, [price], "price")
    return price


def _nan_to_null(price: str) -> str:
    return f"nanvl(double({quoted(price)}), NULL)"


def _add_column_layers(
    df: DataFrame, *layer_lists: list[dict[str, Column]]
) -> DataFrame:
    """Add the first layer of every list, then the second, and so on. Windows at the same depth share one pass."""
    for layers in zip_longest(*layer_lists, fillvalue={}):
        df = df.withColumns(
            {name: column for layer in layers for name, column in layer.items()}
        )
    return df.drop(
        *(name for name in df.columns if name.startswith(_TEMP_COLUMN_PREFIX))
    )


def add_simple_return(
    df: DataFrame,
    periods: int = 1,
    name: str | None = None,
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add `return_<periods>d`: the fractional price change over `periods` rows. Null if the earlier price is zero."""
    return df.withColumn(
        name or f"return_{periods}d",
        relative_change(_validate_price_column(df, price), periods, series),
    )


def add_rolling_mean(
    df: DataFrame,
    window: int,
    source: str = RETURN,
    name: str | None = None,
    *,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add `return_<window>d_mean`: the trailing mean of `source`. One missing value makes `window` results null."""
    require_columns(df, [source], "source")
    return df.withColumn(
        name or f"return_{window}d_mean", rolling_mean(source, window, series)
    )


def add_moving_average(
    df: DataFrame,
    window: int,
    name: str | None = None,
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add `ma<window>`: the simple moving average of the price."""
    return df.withColumn(
        name or f"ma{window}",
        rolling_mean(_validate_price_column(df, price), window, series),
    )


def add_distance_from_average(
    df: DataFrame, average: str, name: str | None = None, *, price: str = CLOSE
) -> DataFrame:
    """Add `dist_<average>`: the price minus the named moving average, as a fraction of that average."""
    require_columns(df, [average], "moving-average")
    return df.withColumn(
        name or f"dist_{average}",
        relative_distance(_validate_price_column(df, price), average),
    )


def add_volatility(
    df: DataFrame,
    window: int = 10,
    returns: str | None = RETURN,
    name: str | None = None,
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add `volatility_<window>d`: the rolling sample standard deviation of `returns`, not annualized.

    `return_1d` is added if it is missing. With `returns=None`, returns are derived from the price and then dropped.
    """
    if returns is None:
        with_returns = add_simple_return(df, name="_return", price=price, series=series)
        return add_volatility(
            with_returns, window, "_return", name, series=series
        ).drop("_return")
    if returns == RETURN and find_missing_columns(df, [RETURN]):
        df = add_simple_return(df, price=price, series=series)
    require_columns(df, [returns], "return")
    return df.withColumn(
        name or f"volatility_{window}d", rolling_stddev(returns, window, series)
    )


def add_rsi(
    df: DataFrame,
    period: int = 14,
    name: str = "rsi",
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add the relative strength index, using unsmoothed sums of gains and losses. Null if the window has no losses."""
    rsi = relative_strength_index(_CHANGE, period, series)
    return _add_column_layers(
        df,
        [{_CHANGE: difference(_validate_price_column(df, price), series)}, {name: rsi}],
    )


def add_ema(
    df: DataFrame,
    spans: Sequence[int],
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add `ema<span>` for each span: the exponential moving average, seeded with the first price."""
    price_expr = _nan_to_null(_validate_price_column(df, price))
    emas = (
        ExponentialMovingAverage(
            price_expr, span, _PRICES_BEFORE, f"{_TEMP_COLUMN_PREFIX}{span}_"
        )
        for span in spans
    )
    layer_lists = (
        [{}, ema.scale(), ema.sums(series), {f"ema{ema.span}": ema.mean()}]
        for ema in emas
    )
    return _add_column_layers(
        df, [{_PRICES_BEFORE: count_preceding_values(price_expr, series)}], *layer_lists
    )


def _build_macd_layers(
    price: str,
    spans: MacdSpans,
    names: Sequence[str],
    series: SeriesSpec,
    initial_state: Column | None = None,
) -> list[dict[str, Column]]:
    price_expr = _nan_to_null(price)
    macd_line = "(ema_fast - ema_slow)"
    state_col = f"{_TEMP_COLUMN_PREFIX}start"

    def build_ema(value_expr: str, span: int, name: str) -> ExponentialMovingAverage:
        initial_value = "NULL" if initial_state is None else f"{state_col}.{name}"
        return ExponentialMovingAverage(
            value_expr,
            span,
            _PRICES_BEFORE,
            f"{_TEMP_COLUMN_PREFIX}{name}_",
            initial_value,
        )

    fast, slow, signal = map(
        build_ema, (price_expr, price_expr, macd_line), spans, MACD_EMA_COLUMNS
    )
    return [
        {_PRICES_BEFORE: count_preceding_values(price_expr, series)}
        | ({} if initial_state is None else {state_col: initial_state}),
        fast.scale() | slow.scale() | signal.scale(),
        fast.sums(series) | slow.sums(series),
        {"ema_fast": fast.mean(), "ema_slow": slow.mean()},
        signal.sums(series),
        {"ema_signal": signal.mean()},
        dict(
            zip(
                names,
                map(expr, (macd_line, "ema_signal", f"{macd_line} - ema_signal")),
                strict=True,
            )
        ),
    ]


def add_macd(
    df: DataFrame,
    spans: MacdSpans = STANDARD_MACD,
    names: Sequence[str] = MACD_COLUMNS,
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add the MACD line (fast EMA minus slow EMA), its signal line, and the histogram. All start at 0."""
    return _add_column_layers(
        df, _build_macd_layers(_validate_price_column(df, price), spans, names, series)
    ).drop(*MACD_EMA_COLUMNS)


def resume_macd(
    df: DataFrame,
    initial_state: Column,
    spans: MacdSpans = STANDARD_MACD,
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add `MACD_COLUMNS` and `MACD_EMA_COLUMNS`, resuming from `initial_state`: a struct of the prior EMA values."""
    return _add_column_layers(
        df,
        _build_macd_layers(
            _validate_price_column(df, price),
            spans,
            MACD_COLUMNS,
            series,
            initial_state,
        ),
    )


def _build_window_layers(price: str, series: SeriesSpec) -> list[dict[str, Column]]:
    """Build the rolling-window layers. The empty layers align them with MACD so both share the same three passes."""
    return_blocks_col = f"{_TEMP_COLUMN_PREFIX}return_blocks"
    price_blocks_col = f"{_TEMP_COLUMN_PREFIX}price_blocks"
    return [
        {RETURN: relative_change(price, 1, series), _CHANGE: difference(price, series)},
        {},
        {
            return_blocks_col: block_sums(RETURN, series),
            price_blocks_col: block_sums(price, series),
        },
        {},
        {
            **{
                f"return_{n}d_mean": rolling_mean(RETURN, n, series, return_blocks_col)
                for n in (5, 20)
            },
            **{
                f"ma{n}": rolling_mean(price, n, series, price_blocks_col)
                for n in (20, 50)
            },
            "volatility_10d": rolling_stddev(RETURN, 10, series),
            "rsi": relative_strength_index(_CHANGE, 14, series),
        },
        {f"dist_ma{n}": relative_distance(price, f"ma{n}") for n in (20, 50)},
    ]


def add_window_indicators(
    df: DataFrame, *, price: str = CLOSE, series: SeriesSpec = BAR_SERIES
) -> DataFrame:
    """Add the nine standard indicators that read at most `WINDOW_LOOKBACK` preceding rows."""
    return _add_column_layers(
        df, _build_window_layers(_validate_price_column(df, price), series)
    )


def add_resumable_indicators(
    df: DataFrame,
    initial_state: Column | None = None,
    new_price: str | None = None,
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add the twelve `FEATURES`, plus the three `MACD_EMA_COLUMNS` from which an incremental run can resume.

    To resume, pass a struct of those EMAs as `initial_state`, and set `new_price` to a column that holds the price
    only on rows after that state. Earlier rows are then used only as lookback for the rolling windows.
    """
    price_col = _validate_price_column(df, price)
    macd_layers = _build_macd_layers(
        new_price or price_col, STANDARD_MACD, MACD_COLUMNS, series, initial_state
    )
    return _add_column_layers(df, macd_layers, _build_window_layers(price_col, series))


def add_standard_indicators(
    df: DataFrame, *, price: str = CLOSE, series: SeriesSpec = BAR_SERIES
) -> DataFrame:
    """Append the twelve `FEATURES`, in order, after the input columns."""
    input_columns = [name for name in df.columns if name.lower() not in FEATURES]
    return add_resumable_indicators(df, price=price, series=series).select(
        *input_columns, *FEATURES
    )


def select_indicator_columns(
    df: DataFrame,
    names: Sequence[str],
    drop_incomplete: bool = True,
    *,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Select the key columns and `names`, raising `KeyError` for an unknown name.

    With `drop_incomplete`, a row is dropped only if it has a missing value in one of `names`.
    """
    if unknown := find_missing_columns(df, names):
        raise KeyError(f"no such indicator: {', '.join(unknown)}")
    selected_df = df.select(*series.columns, *names)
    return (
        selected_df.filter(is_complete(selected_df, names))
        if drop_incomplete
        else selected_df
    )
