"""DuckDB SQL equivalents of the jobs in `indicators`."""

from tickloom.sources.inputs_sql import (
    BARS_CTE,
    FEATURE_COLUMNS,
    SYMBOL_WINDOW,
    INDICATORS_CTE,
    RETURNS_CTE,
    TRADES_CTE,
    moves,
    ema_indicators_cte,
    rsi_sql,
    rolling_aggregate_sql,
    window_indicators_cte,
)

_PRICE_CHANGE_CTES = f"{BARS_CTE}, {moves('bars', 'close_price')}"

INDICATOR_SET = f"WITH RECURSIVE {INDICATORS_CTE} SELECT symbol, ts, close_price, {FEATURE_COLUMNS} FROM indicators"

SIMPLE_RETURN = f"""
WITH {BARS_CTE}
SELECT symbol, ts, close_price / nullif(lag(close_price, 1) OVER {SYMBOL_WINDOW}, 0) - 1 AS return_1d,
       close_price / nullif(lag(close_price, 5) OVER {SYMBOL_WINDOW}, 0) - 1 AS return_5d,
       close_price / nullif(lag(close_price, 20) OVER {SYMBOL_WINDOW}, 0) - 1 AS return_20d
FROM bars"""

ROLLING_RETURN_MEAN = f"""
WITH {RETURNS_CTE}
SELECT symbol, ts, {rolling_aggregate_sql("avg", "ret", 5)} AS return_5d_mean, {rolling_aggregate_sql("avg", "ret", 20)} AS return_20d_mean
FROM returns"""

MOVING_AVERAGE = f"""
WITH {BARS_CTE}
SELECT symbol, ts, close_price, {rolling_aggregate_sql("avg", "close_price", 20)} AS ma20,
       {rolling_aggregate_sql("avg", "close_price", 50)} AS ma50
FROM bars"""

DISTANCE_FROM_MA = f"WITH {BARS_CTE} " + " UNION ALL ".join(
    f"""SELECT symbol, ts, {n_bars} AS n_bars, {rolling_aggregate_sql("avg", "close_price", n_bars)} AS moving_average,
               (close_price - moving_average) / nullif(moving_average, 0) AS dist_ma
        FROM bars"""
    for n_bars in (20, 50, 200)
)

VOLATILITY = f"""
WITH {_PRICE_CHANGE_CTES}
SELECT symbol, ts, {rolling_aggregate_sql("stddev_samp", "return_1d", 10)} AS volatility_10d,
       {rolling_aggregate_sql("stddev_samp", "return_1d", 20)} AS volatility_20d,
       {rolling_aggregate_sql("stddev_samp", "return_1d", 60)} AS volatility_60d
FROM moves"""

RSI = f"""
WITH {_PRICE_CHANGE_CTES}
SELECT symbol, ts, {rsi_sql(2)} AS rsi_2, {rsi_sql(14)} AS rsi_14, {rsi_sql(28)} AS rsi_28 FROM moves"""

EMA = f"WITH RECURSIVE {INDICATORS_CTE} SELECT symbol, ts, ema12, ema26, ema200 FROM indicators"

MACD = f"WITH RECURSIVE {INDICATORS_CTE} SELECT symbol, ts, macd, macd_signal, macd_hist FROM indicators"

SELECT_INDICATORS = f"""
WITH RECURSIVE {INDICATORS_CTE}
SELECT symbol, ts, return_1d, ma20, rsi, macd FROM indicators WHERE return_1d + ma20 + rsi + macd IS NOT NULL"""

PANEL_SERIES = f"""
WITH RECURSIVE {INDICATORS_CTE}
SELECT symbol, ts, unnest(['Close', 'MA20', 'MA50', 'MACD', 'MACD_Signal', 'MACD_Hist', 'RSI']) AS series,
       unnest([1, 1, 1, 2, 2, 2, 3]) AS panel, unnest(['line', 'line', 'line', 'line', 'line', 'bar', 'line']) AS mark,
       unnest([close_price, ma20, ma50, macd, macd_signal, macd_hist, rsi]) AS series_value
FROM indicators"""

INDICATOR_SCREEN = f"""
WITH RECURSIVE {INDICATORS_CTE}
SELECT coalesce(i.sector, 'unknown') AS sector,
       row_number() OVER (PARTITION BY coalesce(i.sector, 'unknown') ORDER BY round(rsi, 6), symbol)::INT AS place,
       symbol, ts, close_price, rsi, dist_ma50, macd_hist
FROM indicators LEFT JOIN instruments i USING (symbol)
WHERE ts = (SELECT max(ts) FROM bars) AND rsi IS NOT NULL
QUALIFY place <= 10"""

TICK_ROLLING_INDICATORS = f"""
WITH {TRADES_CTE}, {window_indicators_cte("trades", "price")}
SELECT trade_id, symbol, ts, return_1d, ma20, ma50, volatility_10d, rsi FROM windowed"""

TICK_MACD = f"""
WITH RECURSIVE {TRADES_CTE}, {ema_indicators_cte("trades", "price")}
SELECT trade_id, symbol, ts, macd, macd_signal, macd_hist FROM trades JOIN smoothed USING (symbol, n)"""
