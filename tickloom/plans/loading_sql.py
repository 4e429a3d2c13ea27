"""DuckDB reference queries for the `loading` jobs."""

from tickloom.plans.cleaning_sql import INGEST_BAR_FILES
from tickloom.sources.inputs_sql import ADJUSTED_BARS_CTE, BAR_COLUMNS, BARS_CTE

_STUDY_RANGE_FILTER = "ts >= '2000-01-01' AND ts < '2025-11-01'"


def _last_years_filter(years: int) -> str:
    return f"ts >= (SELECT max(ts) FROM bars) - INTERVAL {years} YEAR"


SCAN_PERIOD = (
    f"WITH {BARS_CTE} SELECT {BAR_COLUMNS} FROM bars WHERE {_last_years_filter(2)}"
)

SCAN_RANGE = (
    f"WITH {BARS_CTE} SELECT {BAR_COLUMNS} FROM bars WHERE {_STUDY_RANGE_FILTER}"
)

LAY_OUT_FEEDS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, date_trunc('{grain}', ts)::TIMESTAMP AS period_start, count(*) AS n_rows,
               min(ts) AS first_ts, max(ts) AS last_ts
        FROM {feed} GROUP BY 1, 2"""
    for feed, grain in (
        ("daily_bars", "year"),
        ("corporate_actions", "year"),
        ("ticks", "day"),
    )
)

SNAPSHOT_BARS = f"WITH {ADJUSTED_BARS_CTE} SELECT {BAR_COLUMNS} FROM adjusted WHERE {_last_years_filter(2)}"

LOAD_PERIOD_EXTRACT = f"WITH {ADJUSTED_BARS_CTE} SELECT {BAR_COLUMNS} FROM adjusted WHERE {_last_years_filter(5)}"

LOAD_RANGE_EXTRACT = f"WITH {ADJUSTED_BARS_CTE} SELECT {BAR_COLUMNS} FROM adjusted WHERE {_STUDY_RANGE_FILTER}"

LOAD_BARS = f"""
WITH {ADJUSTED_BARS_CTE},
weeks AS (
SELECT symbol, date_trunc('week', ts)::TIMESTAMP AS ts, arg_min(open_price, ts) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, ts) AS close_price,
       sum(volume)::BIGINT AS volume
FROM adjusted GROUP BY 1, 2)
SELECT * FROM weeks WHERE {_last_years_filter(5)}"""

LOAD_INTRADAY_EXTRACT = f"""
WITH {ADJUSTED_BARS_CTE}
SELECT symbol, bar_size, ts, open_price * adjustment AS open_price, high_price * adjustment AS high_price,
       low_price * adjustment AS low_price, close_price * adjustment AS close_price, volume, adjustment
FROM (SELECT *, coalesce((SELECT product(factor) FROM factors f WHERE f.symbol = b.symbol AND f.ts > b.ts), 1)
                AS adjustment
      FROM ({INGEST_BAR_FILES}) b WHERE bar_size IN ('30m', '1h') AND {_STUDY_RANGE_FILTER})"""

_REQUEST_RANGES_CTE = f"""{BARS_CTE},
requests AS (
    SELECT *, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL THEN 'range'
                   WHEN start_ts IS NULL AND end_ts IS NULL AND lookback IS NOT NULL THEN 'period' END AS load_mode,
           date_trunc('day', requested_at)::TIMESTAMP AS as_of,
           try_cast(regexp_extract(lookback, '^[0-9]{{1,3}}') AS INT) AS amount
    FROM load_requests),
spans AS (
    SELECT request_id, symbol, load_mode,
           symbol IS NOT NULL AND CASE load_mode
               WHEN 'range' THEN start_ts < end_ts
               WHEN 'period' THEN regexp_full_match(lookback, 'max|[0-9]{{1,3}}(d|mo|y)') ELSE false END AS valid,
           CASE WHEN load_mode = 'range' THEN start_ts WHEN lookback LIKE '%d' THEN as_of - to_days(amount)
                WHEN lookback LIKE '%mo' THEN as_of - to_months(amount)
                WHEN lookback LIKE '%y' THEN as_of - to_years(amount) ELSE TIMESTAMP '0001-01-01' END AS earliest,
           CASE WHEN load_mode = 'range' THEN end_ts - INTERVAL 1 MICROSECOND ELSE as_of END AS latest
    FROM requests)"""

SERVE_LOAD_REQUESTS = f"""
WITH {_REQUEST_RANGES_CTE}
SELECT request_id, load_mode,
       CASE WHEN NOT valid THEN 'invalid' WHEN n_bars IS NULL THEN 'empty' ELSE 'ok' END AS status,
       n_bars, first_ts, last_ts, total_volume
FROM spans LEFT JOIN (
    SELECT request_id, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts, sum(volume)::BIGINT AS total_volume
    FROM spans JOIN bars USING (symbol) WHERE valid AND ts BETWEEN earliest AND latest GROUP BY ALL
) USING (request_id)"""

SNAPSHOT_REUSE = f"""
WITH served AS (
    SELECT request_id, coalesce(use_cache, true) AS cached, force_refresh, symbol,
           coalesce(auto_adjust, true) AS adjusted, load_mode,
           CASE WHEN load_mode = 'range' THEN [start_ts::TEXT, end_ts::TEXT, coalesce(max_chunk_days, 60)::TEXT]
                ELSE [lookback, requested_at::DATE::TEXT] END AS span
    FROM load_requests JOIN ({SERVE_LOAD_REQUESTS}) USING (request_id) WHERE status = 'ok'),
decided AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol, adjusted, load_mode, span ORDER BY request_id) = 1
                   THEN 'build' WHEN force_refresh THEN 'refresh' ELSE 'reuse' END AS outcome
    FROM served WHERE cached)
SELECT request_id, outcome, max(request_id) FILTER (outcome <> 'reuse')
           OVER (PARTITION BY symbol, adjusted, load_mode, span ORDER BY request_id) AS built_by
FROM decided
UNION ALL SELECT request_id, 'bypass', NULL FROM served WHERE NOT cached"""

STALE_SNAPSHOTS = f"""
WITH {_REQUEST_RANGES_CTE},
builds AS (
    SELECT request_id, spans.symbol, earliest, latest, requested_at, coalesce(auto_adjust, true) AS adjusted
    FROM spans JOIN load_requests USING (request_id) WHERE request_id IN (SELECT max(built_by) FROM (
        SELECT built_by, symbol, coalesce(auto_adjust, true) AS adjusted, start_ts, end_ts,
               CASE WHEN start_ts IS NULL THEN lookback || ' ' || requested_at::DATE
                    ELSE coalesce(max_chunk_days, 60)::TEXT END AS variant
        FROM ({SNAPSHOT_REUSE}) JOIN load_requests USING (request_id))
        GROUP BY symbol, adjusted, start_ts, end_ts, variant)),
old_bars AS (
    SELECT request_id, ts, arg_max((open_price, high_price, low_price, close_price, volume), ingest_seq) AS held
    FROM builds JOIN complete USING (symbol) WHERE fetched_at <= requested_at GROUP BY ALL),
counted AS (
    SELECT request_id, symbol, adjusted, count(held) AS n_held, count(*) - count(held) AS n_added,
           count(*) FILTER (held <> (open_price, high_price, low_price, close_price, volume)) AS n_corrected
    FROM builds JOIN bars USING (symbol) LEFT JOIN old_bars USING (request_id, ts)
    WHERE ts BETWEEN earliest AND latest GROUP BY ALL),
missed AS (
    SELECT request_id, count(DISTINCT ts) AS n_missed
    FROM builds JOIN corporate_actions USING (symbol)
    JOIN (SELECT request_id, max(ts) AS last_then FROM old_bars GROUP BY ALL) USING (request_id)
    JOIN (SELECT symbol, max(ts) AS last_now FROM bars GROUP BY ALL) USING (symbol)
    WHERE ts > last_then AND ts <= last_now GROUP BY ALL)
SELECT request_id, symbol, n_held, n_added, n_corrected,
       CASE WHEN adjusted AND n_held > 0 THEN coalesce(n_missed, 0) ELSE 0 END AS n_new_actions,
       n_added + n_corrected + n_new_actions > 0 AS is_stale
FROM counted LEFT JOIN missed USING (request_id)"""
