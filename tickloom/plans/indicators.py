"""Jobs that compute technical indicators on daily bars and tick-level trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.folders import resolve_output_folder
from tickloom.functions.reshape import explode_rows
from tickloom.functions.series import BAR_SERIES
from tickloom.operators import indicators, trade_indicators
from tickloom.operators.deliveries import filter_complete_rows
from tickloom.operators.indicators import (
    CLOSE,
    FEATURES,
    MACD_COLUMNS,
    RETURN,
    STANDARD_MACD,
    MacdSpans,
)
from tickloom.operators.panels import DEFAULT_LAYOUT, to_panel_series
from tickloom.operators.rules import rank_most_oversold
from tickloom.sources import inputs
from tickloom.sources.feeds import read_feed
from tickloom.storage.table import write_table

_TRADE_KEY_COLUMNS = ("trade_id", "symbol", "ts")


def indicator_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, price: str = CLOSE
) -> DataFrame:
    """Return the twelve standard indicators per daily bar, and write them with all bar columns to `indicators`."""
    indicators_df = indicators.add_standard_indicators(
        inputs.bars(spark, data_dir), price=price
    )
    return write_table(
        resolve_output_folder(spark, out_dir) / "indicators", indicators_df
    ).select(*BAR_SERIES.columns, price, *FEATURES)


def simple_return(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute each bar's simple return, as a fraction, over each lookback period."""
    df = inputs.read_daily_closes(spark, data_dir)
    for period in periods:
        df = indicators.add_simple_return(df, period)
    return df.drop(CLOSE)


def rolling_return_mean(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = (5, 20),
    source: str = "ret",
) -> DataFrame:
    """Compute rolling means of realized returns. A window with a missing value yields null."""
    df = inputs.returns(spark, data_dir)
    for window in windows:
        df = indicators.add_rolling_mean(df, window, source)
    return df.drop("ret")


def moving_average(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (20, 50)
) -> DataFrame:
    """Return each close price with its moving average for each window size."""
    df = inputs.read_daily_closes(spark, data_dir)
    for window in windows:
        df = indicators.add_moving_average(df, window)
    return df


def distance_from_ma(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (20, 50, 200)
) -> DataFrame:
    """Return one row per bar and window size, with the moving average and the close's relative distance from it."""
    exploded_averages = explode_rows(
        {"n_bars": window, "moving_average": col(f"ma{window}")} for window in windows
    )
    df = moving_average(spark, data_dir, windows).select(
        *BAR_SERIES.columns, CLOSE, exploded_averages
    )
    return indicators.add_distance_from_average(df, "moving_average", "dist_ma").drop(
        CLOSE
    )


def volatility(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (10, 20, 60)
) -> DataFrame:
    """Compute the rolling standard deviation of one-bar returns for each window size."""
    df = inputs.read_daily_closes(spark, data_dir)
    for window in windows:
        df = indicators.add_volatility(df, window)
    return df.drop(CLOSE, RETURN)


def rsi(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (2, 14, 28)
) -> DataFrame:
    """Compute each bar's relative strength index (RSI) for each period."""
    df = inputs.read_daily_closes(spark, data_dir)
    for period in periods:
        df = indicators.add_rsi(df, period, f"rsi_{period}")
    return df.drop(CLOSE)


def ema(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (12, 26, 200)
) -> DataFrame:
    """Compute exponential moving averages of daily closes over each symbol's full history."""
    return indicators.add_ema(inputs.read_daily_closes(spark, data_dir), spans).drop(
        CLOSE
    )


def macd(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = STANDARD_MACD
) -> DataFrame:
    """Compute the MACD line, signal line and histogram per daily bar. `spans` is (fast, slow, signal)."""
    return indicators.add_macd(
        inputs.read_daily_closes(spark, data_dir), MacdSpans(*spans)
    ).drop(CLOSE)


def select_indicators(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (RETURN, "ma20", "rsi", "macd"),
    drop_incomplete: bool = True,
) -> DataFrame:
    """Select a subset of the standard indicators. The rest are not computed, so their warm-up periods drop no rows."""
    return indicators.select_indicator_columns(
        inputs.indicators(spark, data_dir), names, drop_incomplete
    )


def panel_series(
    spark: SparkSession, data_dir: str, layout: Sequence[Sequence[str]] = DEFAULT_LAYOUT
) -> DataFrame:
    """Unpivot price and indicators into chart series, each with a panel and a mark type (line or bar)."""
    bars_df = inputs.bars(spark, data_dir)
    return to_panel_series(indicators.add_standard_indicators(bars_df), layout)


def indicator_screen(
    spark: SparkSession, data_dir: str, per_sector: int = 10
) -> DataFrame:
    """Return the most oversold symbols in each sector on the latest trading day."""
    latest_ts = (
        filter_complete_rows(read_feed(spark, data_dir, "daily_bars"))
        .agg(F.max("ts"))
        .scalar()
    )
    candidates_df = inputs.indicators(spark, data_dir).filter(col("ts") == latest_ts)
    ranked_df = rank_most_oversold(
        candidates_df, read_feed(spark, data_dir, "instruments"), per_sector
    )
    return ranked_df.select(
        "sector", "place", *BAR_SERIES.columns, CLOSE, "rsi", "dist_ma50", "macd_hist"
    )


def tick_rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, moving averages, volatility and RSI at each trade."""
    df = trade_indicators.add_trade_window_indicators(inputs.trades(spark, data_dir))
    return df.select(
        *_TRADE_KEY_COLUMNS, RETURN, "ma20", "ma50", "volatility_10d", "rsi"
    )


def tick_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD at each trade, regardless of the length of a symbol's series."""
    return trade_indicators.add_trade_macd(inputs.trades(spark, data_dir)).select(
        *_TRADE_KEY_COLUMNS, *MACD_COLUMNS
    )


def approx_latest_macd(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-7
) -> DataFrame:
    """Estimate each symbol's MACD at its latest trade, to within `tolerance` times its maximum absolute price."""
    latest_df = trade_indicators.estimate_latest_macd(
        inputs.trades(spark, data_dir), tolerance
    )
    return latest_df.select("symbol", "trade_id", "ts", "price", *MACD_COLUMNS)


def approx_trade_price_bands(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate each symbol's daily median and tail price percentiles, giving a range robust to isolated outliers."""
    return trade_indicators.compute_daily_price_bands(
        inputs.trades(spark, data_dir), percentiles
    )
