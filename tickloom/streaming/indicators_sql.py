"""DuckDB reference queries that compute the final results of the `indicators` streaming jobs over the full feed."""

from tickloom.sources.inputs_sql import (
    BARS_CTE,
    FEATURE_COLUMNS,
    SYMBOL_WINDOW,
    INDICATORS_CTE,
    window_indicators_cte,
)

STREAM_INDICATORS = f"""
WITH RECURSIVE {INDICATORS_CTE}
SELECT symbol, n AS n_bars, ts, close_price, {FEATURE_COLUMNS}
FROM indicators QUALIFY n = max(n) OVER (PARTITION BY symbol)"""

STREAM_TREND_MARKERS = f"""
WITH {BARS_CTE}, {window_indicators_cte("bars", "close_price")}
SELECT symbol, ts, if(is_long, 'buy', 'sell') AS side, close_price AS price
FROM (SELECT *, coalesce(ma20 - ma50 > 1e-7, false) AS is_long FROM windowed)
QUALIFY is_long <> lag(is_long, 1, false) OVER {SYMBOL_WINDOW}"""
