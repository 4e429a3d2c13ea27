"""DuckDB reference query for the non-standard train/test rows used by the `strategies` jobs."""

from tickloom.sources.inputs_sql import (
    BARS_CTE,
    SYMBOL_WINDOW,
    moves,
    rsi_sql,
    rolling_aggregate_sql,
)

OWN_INDICATOR_ROWS = f"""
WITH {BARS_CTE}, {moves("bars", "close_price")},
own AS (
    SELECT *, close_price / nullif(lag(close_price, 5) OVER {SYMBOL_WINDOW}, 0) - 1 AS return_5d, {rsi_sql(28)} AS rsi_28,
           (high_price - low_price) / nullif(close_price, 0) AS bar_range,
           volume / nullif({rolling_aggregate_sql("avg", "volume", 20)}, 0) AS relative_volume,
           {rolling_aggregate_sql("stddev_samp", "return_1d", 60)} AS volatility_60d
    FROM moves)
SELECT symbol, ts, return_5d, rsi_28, bar_range, relative_volume, return_1d,
       (tomorrow_close > close_price)::INT AS target_up_1d,
       CASE WHEN row_number() OVER {SYMBOL_WINDOW} <= floor(count(*) OVER (PARTITION BY symbol) * 0.7::DOUBLE)
            THEN 'train' ELSE 'test' END AS split
FROM own
WHERE return_5d + rsi_28 + bar_range + relative_volume + volatility_60d + return_1d + tomorrow_close IS NOT NULL"""
