"""DuckDB SQL equivalents of the jobs in `datasets`."""

from itertools import combinations

from tickloom.sources.inputs_sql import (
    BARS_CTE,
    FEATURE_COLUMNS,
    SYMBOL_WINDOW,
    TRADES_CTE,
    TRAINING_ROWS_CTE,
)

_FEATURES = FEATURE_COLUMNS.split(", ")

TRAINING_SET = f"WITH RECURSIVE {TRAINING_ROWS_CTE} SELECT * FROM training_rows"

DIRECTION_LABEL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, close_price, tomorrow_close, if(tomorrow_close > close_price, 1, 0) AS target_up_1d,
       if(tomorrow_close / nullif(close_price, 0) - 1 > 0.005::DOUBLE, 1, 0) AS strong_buy,
       if(tomorrow_close / nullif(close_price, 0) - 1 < -0.005::DOUBLE, 1, 0) AS strong_sell
FROM (SELECT *, lead(close_price) OVER {SYMBOL_WINDOW} AS tomorrow_close FROM bars)"""

CHRONOLOGICAL_SPLIT = f"""
WITH {TRADES_CTE},
sizes AS (SELECT symbol, count(*) AS total, floor(count(*) * 0.7::DOUBLE)::BIGINT AS n_train FROM trades GROUP BY ALL)
SELECT s.symbol, n_train, total - n_train AS n_test, a.ts AS last_train_ts, a.trade_id AS last_train_id,
       b.ts AS first_test_ts, b.trade_id AS first_test_id
FROM sizes s
LEFT JOIN trades a ON a.symbol = s.symbol AND a.n = n_train
JOIN trades b ON b.symbol = s.symbol AND b.n = n_train + 1"""

SHARED_CUTOFF_SPLIT = f"""
WITH RECURSIVE {TRAINING_ROWS_CTE},
cutoff AS (
    SELECT ts FROM training_rows QUALIFY row_number() OVER (ORDER BY ts) = floor(count(*) OVER () * 0.7::DOUBLE) + 1)
SELECT symbol, cutoff_ts, count(*) FILTER (ts < cutoff_ts) AS n_train, count(*) FILTER (ts >= cutoff_ts) AS n_test,
       count(*) FILTER (ts >= cutoff_ts AND split = 'train') AS n_leaking
FROM (SELECT *, (SELECT ts FROM cutoff) AS cutoff_ts FROM training_rows) GROUP BY symbol, cutoff_ts"""

HELD_OUT_ROWS = f"""
WITH RECURSIVE {TRAINING_ROWS_CTE}
SELECT symbol, ts, close_price, return_1d, target_up_1d FROM training_rows WHERE split = 'test'"""

FEATURE_MATRIX = f"""
WITH RECURSIVE {TRAINING_ROWS_CTE}
SELECT symbol, ts, [{FEATURE_COLUMNS}] AS features, target_up_1d, split FROM training_rows"""


def _standardize_sql(name: str) -> str:
    train_window = "FILTER (split = 'train') OVER (PARTITION BY symbol)"
    stddev = f"stddev_pop({name}) {train_window}"
    return f"({name} - avg({name}) {train_window}) / if({stddev} < 1e-10, 1, {stddev}) AS {name}"


STANDARDIZE = f"""
WITH RECURSIVE {TRAINING_ROWS_CTE}
SELECT symbol, ts, split, {", ".join(map(_standardize_sql, _FEATURES))} FROM training_rows"""

ALWAYS_UP_BASELINE = f"""
SELECT symbol, count(*) AS n_test, sum(target_up_1d)::BIGINT AS n_up, avg(target_up_1d) AS accuracy,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({HELD_OUT_ROWS}) GROUP BY symbol"""

FEATURE_CORRELATION = f"WITH RECURSIVE {TRAINING_ROWS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS name_a, '{b}' AS name_b, count(*) AS n_rows, nullif(corr({a}, {b}), 'NaN') AS correlation
        FROM training_rows WHERE split = 'train'"""
    for a, b in combinations(sorted([*_FEATURES, "target_up_1d"]), 2)
)

RSI_BAND_UP_RATE = f"""
WITH RECURSIVE {TRAINING_ROWS_CTE}
SELECT split, least(floor(round(rsi, 6) / 10) * 10, 90)::INT AS rsi_band,
       CASE WHEN return_1d > 0 THEN 'up' WHEN return_1d < 0 THEN 'down' ELSE 'flat' END AS last_move,
       count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols, avg(target_up_1d) AS up_rate
FROM training_rows GROUP BY ALL"""
