"""DuckDB reference queries for the `cleaning` jobs."""

from tickloom.sources.inputs_sql import (
    ADJUSTED_BARS_CTE,
    BAR_COLUMNS,
    BARS_CTE,
    COMPLETE_BARS_CTE,
    TRADES_CTE,
)

DROP_INCOMPLETE = f"""
WITH {COMPLETE_BARS_CTE}
SELECT ingest_seq, symbol, ts,
       concat_ws(',', if(NOT isnan(open_price), NULL, 'open_price'), if(NOT isnan(high_price), NULL, 'high_price'),
                 if(NOT isnan(low_price), NULL, 'low_price'), if(NOT isnan(close_price), NULL, 'close_price'),
                 if(volume IS NULL, 'volume', NULL)) AS missing_columns,
       EXISTS (FROM complete c WHERE c.symbol = d.symbol AND c.ts = d.ts) AS recovered
FROM daily_bars d WHERE ingest_seq NOT IN (SELECT ingest_seq FROM complete)"""

UNION_BATCHES = f"""
WITH {COMPLETE_BARS_CTE}
SELECT ingest_seq, {BAR_COLUMNS}, dense_rank() OVER (PARTITION BY symbol ORDER BY batch_start) AS batch_no,
       row_number() OVER (PARTITION BY symbol ORDER BY batch_start, ingest_seq) AS arrival_no
FROM (SELECT *, min(ingest_seq) OVER (PARTITION BY symbol, batch_id) AS batch_start FROM complete)"""

DEDUPE_KEEP_LAST = f"""
WITH {BARS_CTE}
SELECT {BAR_COLUMNS}, ingest_seq, n_deliveries, n AS bar_no
FROM bars JOIN (SELECT symbol, ts, count(*) AS n_deliveries FROM complete GROUP BY ALL) USING (symbol, ts)"""

SORT_BARS = f"WITH {BARS_CTE} SELECT {BAR_COLUMNS}, n AS bar_no FROM bars"

FILE_LINES = r"""texts AS (
    SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS all_lines FROM bar_files),
accepted AS (SELECT * FROM texts WHERE all_lines[1] = 'Datetime,Open,High,Low,Close,Volume'),
numbered AS (
    SELECT file_id, symbol, bar_size, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
    FROM accepted),
lines AS (
    SELECT *, string_split(line, ',') AS fields,
           CASE WHEN regexp_full_match(line, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d:[0-5]\d'
                                             || '(,\d{1,12}(\.\d+)?){4},\d{1,18}') AND line[21:25] <= '18:00'
                THEN try_cast(line[:19] AS TIMESTAMP)
                     - to_minutes(if(line[20] = '-', -1, 1) * (line[21:22]::INT * 60 + line[24:25]::INT)) END AS ts
    FROM numbered WHERE line_no > 1 AND line <> '')"""

INGEST_BAR_FILES = f"""
WITH {FILE_LINES}
SELECT symbol, bar_size, ts, fields[2]::DOUBLE AS open_price, fields[3]::DOUBLE AS high_price,
       fields[4]::DOUBLE AS low_price, fields[5]::DOUBLE AS close_price, fields[6]::BIGINT AS volume, file_id
FROM lines WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, bar_size, ts ORDER BY file_id DESC, line_no DESC) = 1"""

TRADE_BAR_VALUES = """first(price ORDER BY n) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY n) AS close_price, sum(quantity)::BIGINT AS volume, count(*) AS n_trades"""

RESAMPLE_BARS = f"WITH {TRADES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{size}' AS bar_size, symbol, time_bucket(INTERVAL {length}, ts) AS ts, {TRADE_BAR_VALUES}
        FROM trades GROUP BY 1, 2, 3"""
    for size, length in (("30m", "30 MINUTE"), ("1h", "1 HOUR"), ("1d", "1 DAY"))
)

RESAMPLE_CALENDAR_BARS = f"WITH {BARS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{size}' AS bar_size, symbol, date_trunc('{period}', ts)::TIMESTAMP AS ts,
               arg_min(open_price, n) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
               arg_max(close_price, n) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS n_bars
        FROM bars GROUP BY 1, 2, 3"""
    for size, period in (("1wk", "week"), ("1mo", "month"))
)

ADJUST_PRICES = f"WITH {ADJUSTED_BARS_CTE} SELECT * FROM adjusted"

BAR_REVISIONS = f"""
WITH {COMPLETE_BARS_CTE},
changed AS (
    SELECT ingest_seq, symbol, ts, lag(ingest_seq) OVER w AS previous_seq, lag(close_price) OVER w AS old_close,
           close_price AS new_close, lag(volume) OVER w AS old_volume, volume AS new_volume
    FROM complete WINDOW w AS (PARTITION BY symbol, ts ORDER BY ingest_seq)
    QUALIFY open_price <> lag(open_price) OVER w OR high_price <> lag(high_price) OVER w
         OR low_price <> lag(low_price) OVER w OR new_close <> old_close OR new_volume <> old_volume)
SELECT *, ingest_seq = max(ingest_seq) OVER (PARTITION BY symbol, ts) AS is_last FROM changed"""

BAR_GAPS = f"""
WITH {COMPLETE_BARS_CTE},
days AS (
    SELECT symbol, unnest(generate_series(min(ts::DATE), max(ts::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM complete GROUP BY symbol),
sessions AS (
    SELECT symbol, day, row_number() OVER (PARTITION BY symbol ORDER BY day) AS n
    FROM days JOIN instruments i USING (symbol)
    WHERE (trades_weekends OR isodow(day) <= 5)
      AND NOT EXISTS (FROM market_holidays h WHERE h.venue = i.venue AND h.closed_on = day)),
missing AS (
    SELECT symbol, day, n - row_number() OVER (PARTITION BY symbol ORDER BY day) AS gap
    FROM sessions s WHERE NOT EXISTS (FROM complete c WHERE c.symbol = s.symbol AND c.ts::DATE = s.day))
SELECT symbol, min(day) AS first_missing, max(day) AS last_missing, count(*) AS n_sessions
FROM missing GROUP BY symbol, gap"""

BAR_QUALITY_REPORT = f"""
WITH {BARS_CTE},
counts AS (
    SELECT s.symbol, count(d.ingest_seq) AS n_delivered, count(d.ingest_seq) - count(c.ingest_seq) AS n_incomplete,
           count(b.ingest_seq) AS n_bars, count(c.ingest_seq) - count(b.ingest_seq) AS n_superseded,
           count(*) FILTER (least(b.open_price, b.high_price, b.low_price, b.close_price) <= 0
                            OR b.open_price NOT BETWEEN b.low_price AND b.high_price
                            OR b.close_price NOT BETWEEN b.low_price AND b.high_price) AS n_implausible,
           min(b.ts) AS first_ts, max(b.ts) AS last_ts
    FROM (SELECT symbol FROM instruments UNION SELECT symbol FROM daily_bars) s
    LEFT JOIN daily_bars d ON d.symbol = s.symbol
    LEFT JOIN complete c ON c.ingest_seq = d.ingest_seq
    LEFT JOIN bars b ON b.ingest_seq = d.ingest_seq
    GROUP BY s.symbol)
SELECT *, CASE WHEN n_bars = 0 THEN 'empty' WHEN n_bars <= 50 THEN 'too_short' ELSE 'ok' END AS status FROM counts"""
