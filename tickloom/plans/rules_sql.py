"""DuckDB reference queries for the `rules` jobs."""

from itertools import product

from tickloom.sources.inputs_sql import (
    BARS_CTE,
    SYMBOL_WINDOW,
    rolling_aggregate_sql,
    window_indicators_cte,
)

RULE_STRATEGY_SUMMARY = f"""
WITH {BARS_CTE}, {window_indicators_cte("bars", "close_price")},
exposures AS (
    SELECT *, unnest(['trend', 'reversal', 'sparse', 'always_up', 'never']) AS model,
           unnest([if(ma20 - ma50 > 1e-7, 1, 0), -sign(return_1d), if(round(rsi, 6) < 45, 1, 0), 1, 0]) AS exposure
    FROM windowed WHERE return_1d + ma50 + tomorrow_close IS NOT NULL)
SELECT model, symbol, count(*) AS n_rows, avg(((exposure > 0) = (tomorrow_close > close_price))::INT) AS accuracy,
       product(1 + return_1d * exposure) AS final_equity_strategy, product(1 + return_1d) AS final_equity_buy_hold
FROM exposures GROUP BY ALL"""

MA_WINDOW_SWEEP = f"WITH {BARS_CTE} " + " UNION ALL ".join(
    f"""SELECT symbol, {fast} AS fast_bars, {slow} AS slow_bars, count(*) AS n_rows, count(*) FILTER (held) AS n_held,
               product(if(held, growth, 1)) AS final_equity_strategy, product(growth) AS final_equity_buy_hold
        FROM (SELECT symbol, n, lag(spread > 1e-7) OVER {SYMBOL_WINDOW} AS held,
                     close_price / nullif(lag(close_price) OVER {SYMBOL_WINDOW}, 0) AS growth
              FROM (SELECT *, {rolling_aggregate_sql("avg", "close_price", fast)} - {rolling_aggregate_sql("avg", "close_price", slow)} AS spread
                    FROM bars))
        WHERE n > 200 AND growth IS NOT NULL GROUP BY symbol"""
    for fast, slow in product((5, 10, 20), (50, 100, 200))
)
