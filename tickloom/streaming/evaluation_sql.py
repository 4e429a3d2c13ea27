"""DuckDB reference queries that compute the final results of the `evaluation` streaming jobs over the full feed."""

from tickloom.sources.inputs_sql import LABELLED_POSITIONS_CTE, POSITIONS_CTE

STREAM_MODEL_SCOREBOARD = f"""
WITH {LABELLED_POSITIONS_CTE}
SELECT model, symbol, count(*) FILTER (true_label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (true_label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (true_label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (true_label = 0 AND prediction = 0) AS tn, avg((true_label = prediction)::INT) AS accuracy
FROM labelled WHERE true_label IS NOT NULL GROUP BY ALL"""

STREAM_EQUITY = f"""
WITH {POSITIONS_CTE}
SELECT model, symbol, count(*) AS n_returns, max(ts) AS last_ts, product(1 + ret * exposure) AS equity_strategy,
       product(1 + ret) AS equity_buy_hold
FROM positions WHERE ret IS NOT NULL GROUP BY ALL"""
