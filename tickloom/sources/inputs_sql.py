"""DuckDB common table expressions (CTEs) for the cleaned inputs, used to build each job's reference query.

These queries favour readability over performance and share no logic with the Spark code they validate.
"""

COMPLETE_BARS_CTE = """complete AS (
    SELECT * FROM daily_bars
    WHERE NOT isnan(open_price) AND NOT isnan(high_price) AND NOT isnan(low_price) AND NOT isnan(close_price)
      AND volume IS NOT NULL)"""

BARS_CTE = f"""{COMPLETE_BARS_CTE},
bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
    FROM (SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingest_seq DESC) = 1))"""

TRADES_CTE = """trades AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, trade_id) AS n
    FROM (SELECT DISTINCT * FROM ticks WHERE symbol IS NOT NULL AND NOT isnan(price) AND quantity IS NOT NULL))"""

BAR_COLUMNS = "symbol, ts, open_price, high_price, low_price, close_price, volume"

FEATURE_COLUMNS = (
    "return_1d, return_5d_mean, return_20d_mean, ma20, ma50, dist_ma20, dist_ma50, volatility_10d, rsi, "
    "macd, macd_signal, macd_hist"
)

SYMBOL_WINDOW = "(PARTITION BY symbol ORDER BY n)"


def rolling_aggregate_sql(aggregate: str, column: str, window_size: int) -> str:
    """Return SQL for a per-symbol rolling aggregate that is null unless it covers `window_size` non-null values."""
    frame = f"(PARTITION BY symbol ORDER BY n ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({column}) OVER {frame} = {window_size} THEN {aggregate}({column}) OVER {frame} END"


def rsi_sql(window_size: int) -> str:
    """Return SQL for the relative strength index (RSI), using columns from the `moves` CTE."""
    gains = rolling_aggregate_sql("sum", "rise", window_size)
    losses = rolling_aggregate_sql("sum", "fall", window_size)
    return f"100 * {gains} / ({gains} + nullif({losses}, 0))"


def moves(table: str, price: str) -> str:
    """Build the `moves` CTE, which adds the return, gain (`rise`) and loss (`fall`) to each row of `table`."""
    return f"""moves AS (
    SELECT *, {price} / nullif(previous, 0) - 1 AS return_1d,
           CASE WHEN {price} <= previous THEN 0 ELSE {price} - previous END AS rise,
           CASE WHEN {price} >= previous THEN 0 ELSE previous - {price} END AS fall
    FROM (SELECT *, lag({price}) OVER {SYMBOL_WINDOW} AS previous, lead({price}) OVER {SYMBOL_WINDOW} AS tomorrow_close
          FROM {table}))"""


def window_indicators_cte(table: str, price: str) -> str:
    """Build the `windowed` CTE, which adds the nine window indicators to each row of `table`."""
    return f"""{moves(table, price)},
windowed AS (
    SELECT *, ({price} - ma20) / nullif(ma20, 0) AS dist_ma20, ({price} - ma50) / nullif(ma50, 0) AS dist_ma50
    FROM (SELECT *, {rolling_aggregate_sql("avg", "return_1d", 5)} AS return_5d_mean,
                 {rolling_aggregate_sql("avg", "return_1d", 20)} AS return_20d_mean,
                 {rolling_aggregate_sql("avg", price, 20)} AS ma20, {rolling_aggregate_sql("avg", price, 50)} AS ma50,
                 {rolling_aggregate_sql("stddev_samp", "return_1d", 10)} AS volatility_10d, {rsi_sql(14)} AS rsi
          FROM moves))"""


def ema_indicators_cte(table: str, price: str) -> str:
    """Build the `smoothed` CTE, with exponential moving averages and MACD computed recursively, row by row."""
    return f"""steps AS (
    SELECT symbol, n, {price} AS ema12, {price} AS ema26, {price} AS ema200, 0::DOUBLE AS macd_signal
    FROM {table} WHERE n = 1
    UNION ALL
    SELECT t.symbol, t.n, s.ema12 + (t.{price} - s.ema12) * 2 / 13 AS fast,
           s.ema26 + (t.{price} - s.ema26) * 2 / 27 AS slow, s.ema200 + (t.{price} - s.ema200) * 2 / 201,
           s.macd_signal + (fast - slow - s.macd_signal) * 2 / 10
    FROM steps s JOIN {table} t ON t.symbol = s.symbol AND t.n = s.n + 1),
smoothed AS (SELECT *, ema12 - ema26 AS macd, ema12 - ema26 - macd_signal AS macd_hist FROM steps)"""


INDICATORS_CTE = f"""{BARS_CTE}, {window_indicators_cte("bars", "close_price")}, {ema_indicators_cte("bars", "close_price")},
indicators AS (SELECT * FROM windowed JOIN smoothed USING (symbol, n))"""

TRAINING_ROWS_CTE = f"""{INDICATORS_CTE},
training_rows AS MATERIALIZED (
    SELECT symbol, ts, close_price, {FEATURE_COLUMNS}, tomorrow_close,
           (tomorrow_close > close_price)::INT AS target_up_1d,
           CASE WHEN row_number() OVER {SYMBOL_WINDOW} <= floor(count(*) OVER (PARTITION BY symbol) * 0.7::DOUBLE)
                THEN 'train' ELSE 'test' END AS split
    FROM indicators WHERE {FEATURE_COLUMNS.replace(",", " +")} + tomorrow_close IS NOT NULL)"""

ADJUSTED_BARS_CTE = f"""{BARS_CTE},
notices AS (
    SELECT *, (SELECT arg_max(close_price, b.ts) FROM bars b WHERE b.symbol = a.symbol AND b.ts < a.ts) AS last_close
    FROM corporate_actions a
    WHERE ts <= (SELECT max(ts) FROM bars b WHERE b.symbol = a.symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY action_id DESC) = 1),
factors AS (
    SELECT symbol, ts, CASE WHEN dividend > 0 AND dividend < last_close THEN 1 - dividend / last_close ELSE 1 END
                     / CASE WHEN split_ratio > 0 AND NOT isnan(split_ratio) THEN split_ratio ELSE 1 END AS factor
    FROM notices),
adjusted AS (
    SELECT symbol, ts, open_price * adjustment AS open_price, high_price * adjustment AS high_price,
           low_price * adjustment AS low_price, close_price * adjustment AS close_price, volume, adjustment
    FROM (SELECT *, coalesce((SELECT product(factor) FROM factors f WHERE f.symbol = b.symbol AND f.ts > b.ts), 1)
                    AS adjustment
          FROM bars b))"""

RETURNS_CTE = """returns AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
    FROM (SELECT DISTINCT symbol, ts, CASE WHEN NOT isnan(ret) THEN ret END AS ret FROM realized_returns))"""

REGISTRATIONS_CTE = """runs AS (
    SELECT model, symbol, run_id, coalesce(positive_label, 1) AS positive_label FROM model_runs
    QUALIFY row_number() OVER (PARTITION BY model, symbol ORDER BY run_id DESC) = 1),
signals AS (
    SELECT run_id, ts, CASE WHEN NOT isnan(exposure) THEN exposure END AS signal FROM model_signals
    QUALIFY row_number() OVER (PARTITION BY run_id, ts ORDER BY signal_seq DESC) = 1)"""

POSITIONS_CTE = f"""{RETURNS_CTE}, {REGISTRATIONS_CTE},
positions AS (
    SELECT *, coalesce(signal, 0) AS exposure, (coalesce(signal, 0) > 0)::INT AS prediction
    FROM runs JOIN returns USING (symbol) LEFT JOIN signals USING (run_id, ts))"""

LABELLED_POSITIONS_CTE = f"""{POSITIONS_CTE},
labelled AS (
    SELECT *, CASE WHEN run_id IN (SELECT run_id FROM model_labels) THEN 'own' ELSE 'shared' END AS label_source,
           CASE WHEN run_id IN (SELECT run_id FROM model_labels) THEN own_label
                ELSE (lead(ret) OVER (PARTITION BY run_id ORDER BY ts) > 0)::INT END AS true_label
    FROM positions
    LEFT JOIN (SELECT DISTINCT run_id, ts, true_label AS own_label FROM model_labels) USING (run_id, ts))"""
