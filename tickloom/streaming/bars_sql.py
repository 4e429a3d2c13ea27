"""DuckDB reference queries that compute the final results of the `bars` streaming jobs over the full feed."""

from tickloom.plans.cleaning_sql import (
    DEDUPE_KEEP_LAST,
    FILE_LINES,
    INGEST_BAR_FILES,
    TRADE_BAR_VALUES,
)
from tickloom.sources.inputs_sql import TRADES_CTE

STREAM_BAR_UPSERT = f"SELECT * EXCLUDE (bar_no) FROM ({DEDUPE_KEEP_LAST})"

STREAM_TICK_BARS = f"""
WITH {TRADES_CTE}
SELECT symbol, time_bucket(INTERVAL 30 MINUTE, ts) AS ts, {TRADE_BAR_VALUES}
FROM trades WHERE received_at <= ts + INTERVAL 10 MINUTE GROUP BY 1, 2"""

STREAM_FILE_INGEST = f"""
WITH {FILE_LINES},
counts AS (
    SELECT file_id, count(ts) AS n_good, count(line) - count(ts) AS n_bad, min(ts) AS first_ts, max(ts) AS last_ts
    FROM bar_files LEFT JOIN lines USING (file_id) GROUP BY file_id)
SELECT file_id, CASE WHEN file_id NOT IN (SELECT file_id FROM accepted) THEN 'rejected'
                     WHEN n_good = 0 THEN 'empty' WHEN n_bad > 0 THEN 'partial' ELSE 'ok' END AS status,
       n_good, n_bad, first_ts, last_ts, coalesce(n_won, 0) AS n_current
FROM counts LEFT JOIN (SELECT file_id, count(*) AS n_won FROM ({INGEST_BAR_FILES}) GROUP BY ALL) USING (file_id)"""
