"""DuckDB reference queries for the `upkeep` jobs."""

from tickloom.sources.inputs_sql import (
    ADJUSTED_BARS_CTE,
    BAR_COLUMNS,
    BARS_CTE,
    FEATURE_COLUMNS,
    INDICATORS_CTE,
    REGISTRATIONS_CTE,
)

UPSERT_BAR_STORE = f"""
WITH {BARS_CTE},
first_build AS (SELECT symbol, ts, max(ingest_seq) AS seq FROM complete WHERE fetched_at < '2025-11-01' GROUP BY ALL)
SELECT {BAR_COLUMNS}, ingest_seq,
       CASE WHEN seq IS NULL THEN 'inserted' WHEN seq <> ingest_seq THEN 'updated' ELSE 'kept' END AS outcome
FROM bars LEFT JOIN first_build USING (symbol, ts)"""

_INITIAL_ADJUSTED_CTE = ADJUSTED_BARS_CTE.replace(
    "FROM daily_bars", "FROM (FROM daily_bars WHERE fetched_at < '2025-11-01')"
)
_ADJUSTED_WITH_INGEST_SEQ = (
    "SELECT adjusted.*, ingest_seq FROM adjusted JOIN bars USING (symbol, ts)"
)

REFRESH_ADJUSTED_STORE = f"""
SELECT today.* EXCLUDE (ingest_seq), built.adjustment AS first_adjustment,
       CASE WHEN built.ingest_seq IS NULL THEN 'inserted' WHEN built.ingest_seq <> today.ingest_seq THEN 'updated'
            WHEN abs(today.adjustment - built.adjustment) > 1e-9 * built.adjustment THEN 'restated'
            ELSE 'kept' END AS outcome
FROM (WITH {ADJUSTED_BARS_CTE} {_ADJUSTED_WITH_INGEST_SEQ}) today
LEFT JOIN (WITH {_INITIAL_ADJUSTED_CTE} {_ADJUSTED_WITH_INGEST_SEQ}) built USING (symbol, ts)"""

REFRESH_INDICATOR_STORE = f"""
WITH RECURSIVE {INDICATORS_CTE}
SELECT symbol, ts, close_price, {FEATURE_COLUMNS} FROM indicators
QUALIFY ts >= min(ts) FILTER (fetched_at >= '2026-01-01') OVER (PARTITION BY symbol)"""

REGISTER_MODEL_SIGNALS = f"""
WITH {REGISTRATIONS_CTE}
SELECT model, symbol, ts, run_id, coalesce(signal, 0) AS exposure FROM runs JOIN signals USING (run_id)"""
