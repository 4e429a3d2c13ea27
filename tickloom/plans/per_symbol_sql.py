"""DuckDB reference queries for the `per_symbol` jobs, covering everything except the models themselves."""

from tickloom.plans.datasets_sql import TRAINING_SET
from tickloom.sources.inputs_sql import FEATURE_COLUMNS, INDICATORS_CTE

_INITIAL_LOAD_FILTER = "fetched_at < '2025-11-01'"
_STANDARD_MODELS = "unnest(['LogReg', 'RandomForest', 'MLP']) AS model"


def _training_set_sql(delivery_filter: str) -> str:
    return TRAINING_SET.replace(
        "FROM daily_bars", f"FROM (FROM daily_bars WHERE {delivery_filter})"
    )


def _training_summary_sql(training_query: str) -> str:
    return f"""SELECT symbol, count(*) FILTER (split = 'train') AS n_train,
                      max(ts) FILTER (split = 'train') AS trained_through,
                      count(DISTINCT target_up_1d) FILTER (split = 'train') = 2 AS fitted
               FROM ({training_query}) GROUP BY symbol"""


NEW_BAR_STATUS = f"""
WITH RECURSIVE early AS ({_training_summary_sql(_training_set_sql(_INITIAL_LOAD_FILTER))}), {INDICATORS_CTE}
SELECT {_STANDARD_MODELS}, symbol, ts, close_price, CASE WHEN fitted THEN n_train END AS n_train,
       CASE WHEN fitted IS NOT TRUE THEN 'no_model' WHEN {FEATURE_COLUMNS.replace(",", " +")} IS NULL THEN 'incomplete'
            ELSE 'scored' END AS status
FROM indicators LEFT JOIN early USING (symbol) ANTI JOIN (FROM complete WHERE {_INITIAL_LOAD_FILTER}) USING (symbol, ts)"""

REFRESH_MODEL_STORE = f"""
WITH early_rows AS MATERIALIZED ({_training_set_sql(_INITIAL_LOAD_FILTER)}), present_rows AS MATERIALIZED ({_training_set_sql("true")}),
early AS ({_training_summary_sql("FROM early_rows")}), present AS ({_training_summary_sql("FROM present_rows")}),
changes AS (
    SELECT symbol, count(*) FILTER (ts > trained_through) AS n_later,
           bool_or(ts <= trained_through AND coalesce(list_distance(e.seen, p.seen) > 1e-8, true)) AS is_restated
    FROM (SELECT symbol, ts, [{FEATURE_COLUMNS}, target_up_1d] AS seen FROM early_rows WHERE split = 'train') e
    FULL JOIN (SELECT symbol, ts, [{FEATURE_COLUMNS}, target_up_1d] AS seen FROM present_rows WHERE split = 'train') p
         USING (symbol, ts)
    JOIN early USING (symbol) GROUP BY symbol),
judged AS (
    SELECT p.*, CASE WHEN e.symbol IS NULL THEN 'new' WHEN NOT e.fitted THEN CASE WHEN p.fitted THEN 'fittable' END
                     WHEN n_later > 0.05::DOUBLE * e.n_train THEN 'grown' WHEN is_restated THEN 'restated' END AS cause
    FROM present p LEFT JOIN early e USING (symbol) LEFT JOIN changes USING (symbol)),
refitted AS (FROM judged WHERE cause IS NOT NULL)
SELECT {_STANDARD_MODELS}, *
FROM (FROM refitted UNION ALL SELECT *, NULL FROM early ANTI JOIN refitted USING (symbol))"""
