"""DuckDB SQL equivalents of the jobs in `evaluation`."""

from tickloom.sources.inputs_sql import (
    BARS_CTE,
    COMPLETE_BARS_CTE,
    SYMBOL_WINDOW,
    LABELLED_POSITIONS_CTE,
    POSITIONS_CTE,
    RETURNS_CTE,
)

_RUN_WINDOW = "(PARTITION BY run_id ORDER BY ts)"
_ACCURACY_EXPR = "avg((true_label = prediction)::INT)"


def _equity_curve_sql(ret: str, window: str) -> str:
    return f"CASE WHEN {ret} IS NOT NULL THEN product(1 + {ret}) OVER {window} END"


def _final_equity_sql(ret: str) -> str:
    return f"CASE WHEN last(ret ORDER BY ts) IS NOT NULL THEN product(1 + {ret}) END"


def _class_metrics_sql(class_expr: str) -> str:
    true_positives = (
        f"count(*) FILTER (true_label = {class_expr} AND prediction = {class_expr})"
    )
    predicted_positives = f"count(true_label) FILTER (prediction = {class_expr})"
    support = f"count(*) FILTER (true_label = {class_expr})"
    return f"""coalesce({true_positives} / nullif({predicted_positives}, 0), 0) AS precision,
       coalesce({true_positives} / nullif({support}, 0), 0) AS recall,
       coalesce(2 * {true_positives} / nullif({predicted_positives} + {support}, 0), 0) AS f1"""


_FINAL_EQUITY_EXPRS = f"{_final_equity_sql('ret * exposure')} AS final_equity_strategy, {_final_equity_sql('ret')} AS final_equity_buy_hold"

ALIGN_SIGNALS = f"WITH {POSITIONS_CTE} SELECT model, symbol, ts, ret, exposure, signal IS NULL AS was_filled FROM positions"

ALIGN_LABELS = f"WITH {LABELLED_POSITIONS_CTE} SELECT model, symbol, ts, label_source, true_label FROM labelled"

TIMELINE_MISMATCH = f"""
WITH {COMPLETE_BARS_CTE},
prices AS (
    SELECT symbol, ts FROM complete
    JOIN (SELECT symbol, min(ts) AS earliest, max(ts) AS latest FROM realized_returns GROUP BY ALL) USING (symbol)
    WHERE ts BETWEEN earliest AND latest)
SELECT *, 'no_price' AS problem FROM (SELECT symbol, ts FROM realized_returns EXCEPT FROM prices)
UNION ALL SELECT *, 'no_return' FROM (FROM prices EXCEPT SELECT symbol, ts FROM realized_returns)"""

SIGNAL_TO_LABEL = f"WITH {POSITIONS_CTE} SELECT model, symbol, ts, exposure, prediction FROM positions"

SIGNED_DIRECTION = f"WITH {POSITIONS_CTE} SELECT model, symbol, ts, if(exposure > 0, 1, -1) AS pred_signal FROM positions"

ACTUAL_VS_PREDICTED = f"""
WITH {LABELLED_POSITIONS_CTE}
SELECT model, symbol, ts, true_label AS actual_up, prediction AS predicted_up,
       if(true_label = 0, -1, 1) AS actual_signal, if(prediction = 0, -1, 1) AS pred_signal
FROM labelled WHERE true_label IS NOT NULL"""

CONFUSION_MATRIX = f"""
WITH {LABELLED_POSITIONS_CTE}
SELECT model, symbol, actual, predicted,
       sum((true_label = actual)::INT * (prediction = predicted)::INT)::BIGINT AS n_rows
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM labelled) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {LABELLED_POSITIONS_CTE},
classes AS (
    SELECT model, symbol, class::TEXT AS report_row, {_class_metrics_sql("class")},
           count(*) FILTER (true_label = class) AS support, {_ACCURACY_EXPR} AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM labelled WHERE true_label IS NOT NULL)
    GROUP BY model, symbol, class HAVING bool_or(class IN (true_label, prediction)))
SELECT * FROM classes
UNION ALL SELECT model, symbol, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model, symbol
UNION ALL SELECT model, symbol, 'weighted', sum(precision * support) / sum(support),
                 sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT,
                 max(accuracy)
FROM classes GROUP BY model, symbol"""

APPROX_SIGNAL_AUC = f"""
WITH {LABELLED_POSITIONS_CTE},
ranked AS (
    SELECT model, true_label, rank() OVER (PARTITION BY model ORDER BY exposure)
                              + (count(*) OVER (PARTITION BY model, exposure) - 1) / 2 AS mean_rank
    FROM labelled WHERE true_label IS NOT NULL)
SELECT model, count(*) FILTER (true_label = 1) AS n_up, count(*) FILTER (true_label = 0) AS n_down,
       (sum(mean_rank * true_label) - n_up * (n_up + 1) / 2) / nullif(n_up * n_down, 0) AS auc
FROM ranked GROUP BY model"""

STRATEGY_RETURN = f"""
WITH {POSITIONS_CTE}
SELECT model, symbol, ts, ret, exposure, ret * exposure AS strategy_return,
       ret * lag(exposure, 1, 0) OVER {_RUN_WINDOW} AS lagged_return
FROM positions"""

STRATEGY_EQUITY = f"""
WITH {POSITIONS_CTE}
SELECT model, symbol, ts, ret * exposure AS strategy_return, {_equity_curve_sql("ret * exposure", _RUN_WINDOW)} AS equity
FROM positions"""

BUY_HOLD_EQUITY = f"WITH {RETURNS_CTE} SELECT symbol, ts, ret, {_equity_curve_sql('ret', SYMBOL_WINDOW)} AS equity FROM returns"

EQUITY_CURVES_WIDE = f"""
SELECT symbol, ts, max(s.equity) FILTER (model = 'LogReg') AS logreg,
       max(s.equity) FILTER (model = 'RandomForest') AS randomforest, max(s.equity) FILTER (model = 'MLP') AS mlp,
       max(b.equity) AS buyhold
FROM ({STRATEGY_EQUITY}) s JOIN ({BUY_HOLD_EQUITY}) b USING (symbol, ts)
WHERE model IN ('LogReg', 'RandomForest', 'MLP') GROUP BY symbol, ts"""

FINAL_EQUITY = f"""
WITH {POSITIONS_CTE}
SELECT model, symbol, max(ts) AS last_ts, {_FINAL_EQUITY_EXPRS} FROM positions GROUP BY ALL"""

LOOKAHEAD_GAP = f"""
WITH {POSITIONS_CTE}
SELECT model, symbol, {_final_equity_sql("ret * exposure")} AS equity_same_row, {_final_equity_sql("ret * earlier")} AS equity_next_row,
       {_final_equity_sql("ret")} AS equity_buy_hold
FROM (SELECT *, lag(exposure, 1, 0) OVER {_RUN_WINDOW} AS earlier FROM positions) GROUP BY ALL"""

MAX_DRAWDOWN = f"""
WITH {POSITIONS_CTE},
curves AS (
    SELECT *, {_equity_curve_sql("ret * exposure", _RUN_WINDOW)} AS equity, {_equity_curve_sql("ret", _RUN_WINDOW)} AS held
    FROM positions WHERE ret IS NOT NULL),
falls AS (
    SELECT *, 1 - equity / greatest(1, max(equity) OVER {_RUN_WINDOW}) AS fall,
           1 - held / greatest(1, max(held) OVER {_RUN_WINDOW}) AS held_fall
    FROM curves)
SELECT model, symbol, max(fall) AS max_drawdown, min(ts) FILTER (fall >= deepest - 1e-9) AS trough_ts,
       max(held_fall) AS buy_hold_drawdown
FROM (SELECT *, max(fall) OVER (PARTITION BY run_id) AS deepest FROM falls) GROUP BY model, symbol"""

EQUAL_WEIGHT_EQUITY = f"""
WITH {POSITIONS_CTE}
SELECT model, ts, count(*) AS n_symbols, avg(ret * exposure) AS mean_return,
       product(1 + avg(ret * exposure)) OVER (PARTITION BY model ORDER BY ts) AS equity_strategy,
       product(1 + avg(ret)) OVER (PARTITION BY model ORDER BY ts) AS equity_buy_hold
FROM positions WHERE ret IS NOT NULL GROUP BY model, ts"""

TRADE_MARKERS = f"""
WITH {POSITIONS_CTE}, {BARS_CTE}
SELECT model, symbol, ts, if(prediction = 1, 'buy', 'sell') AS side, close_price AS price
FROM positions LEFT JOIN bars USING (symbol, ts) QUALIFY prediction <> lag(prediction, 1, 0) OVER {_RUN_WINDOW}"""

ROUND_TRIPS = f"""
WITH {POSITIONS_CTE},
exits AS (
    SELECT *, min(ts) FILTER (prediction = 0) OVER (PARTITION BY run_id ORDER BY ts DESC) AS sell_ts FROM positions)
SELECT model, symbol, min(ts) AS buy_ts, sell_ts, count(*) AS n_rows,
       product(1 + coalesce(ret, 0) * exposure) AS growth
FROM exits WHERE prediction = 1 GROUP BY model, symbol, sell_ts"""

MONTHLY_PERFORMANCE = f"""
WITH {LABELLED_POSITIONS_CTE}
SELECT model, symbol, date_trunc('month', ts)::DATE AS month_start, count(true_label) AS n_labeled,
       {_ACCURACY_EXPR} AS accuracy, product(1 + coalesce(ret, 0) * exposure) AS strategy_growth,
       product(1 + coalesce(ret, 0)) AS buy_hold_growth
FROM labelled GROUP BY ALL"""

MODEL_AGREEMENT = f"""
WITH {POSITIONS_CTE}
SELECT a.model AS model_a, b.model AS model_b, count(DISTINCT symbol) AS n_symbols, count(*) AS n_rows,
       count(*) FILTER (a.prediction + b.prediction = 2) AS n_both_up,
       count(*) FILTER (a.prediction + b.prediction = 0) AS n_both_down,
       avg((a.prediction = b.prediction)::INT) AS agreement
FROM positions a JOIN positions b USING (symbol, ts) WHERE a.model < b.model GROUP BY a.model, b.model"""

MAJORITY_VOTE = f"""
WITH {POSITIONS_CTE},
votes AS (
    SELECT symbol, ts, n, ret, count(*) AS n_models, sum(prediction)::BIGINT AS n_long,
           (avg(prediction) > 0.5)::INT AS vote
    FROM positions GROUP BY ALL)
SELECT symbol, ts, n_models, n_long, vote, {_equity_curve_sql("ret * vote", SYMBOL_WINDOW)} AS equity FROM votes"""

ACCURACY = f"""
WITH {LABELLED_POSITIONS_CTE}
SELECT model, symbol, count(true_label) AS n_labeled, {_ACCURACY_EXPR} AS accuracy, avg(true_label) AS always_up_accuracy
FROM labelled GROUP BY ALL"""

PRECISION_RECALL_F1 = f"""
WITH {LABELLED_POSITIONS_CTE}
SELECT * FROM (SELECT DISTINCT model, symbol, positive_label FROM labelled)
LEFT JOIN (SELECT model, symbol, {_class_metrics_sql("positive_label")} FROM labelled WHERE true_label IS NOT NULL GROUP BY ALL)
USING (model, symbol)"""

MODEL_SUMMARY = f"""
SELECT model, symbol, n_labeled, accuracy, precision, recall, f1, final_equity_strategy, final_equity_buy_hold
FROM ({ACCURACY}) JOIN ({PRECISION_RECALL_F1}) USING (model, symbol) JOIN ({FINAL_EQUITY}) USING (model, symbol)"""

MODEL_PERFORMANCE = f"SELECT * FROM ({MODEL_SUMMARY}) WHERE symbol NOT IN (SELECT symbol FROM ({TIMELINE_MISMATCH}))"

MODEL_LEADERBOARD = f"""
WITH models AS MATERIALIZED (
    SELECT model, count(*) AS n_symbols, sum(n_labeled)::BIGINT AS n_labeled,
           sum(accuracy * n_labeled) / nullif(sum(n_labeled), 0) AS accuracy,
           median(final_equity_strategy) AS median_equity,
           count(*) FILTER (final_equity_strategy - final_equity_buy_hold > 1e-9) AS n_beating
    FROM ({MODEL_PERFORMANCE}) GROUP BY model)
SELECT *, CASE WHEN accuracy IS NOT NULL
               THEN 1 + (SELECT count(*) FROM models other WHERE other.accuracy - m.accuracy > 1e-12) END::INT AS place
FROM models m"""

SIGNAL_SIGNIFICANCE = f"""
WITH {LABELLED_POSITIONS_CTE},
counted AS (
    SELECT model, symbol, count(*) AS n_labeled, {_ACCURACY_EXPR} AS accuracy, avg(true_label) AS always_up_accuracy,
           count(*) FILTER (prediction = 0 AND true_label = 0) AS n_wins,
           count(*) FILTER (prediction = 0 AND true_label = 1) AS n_losses
    FROM labelled WHERE true_label IS NOT NULL GROUP BY ALL),
outcomes AS (
    SELECT *, n_wins + n_losses AS n, unnest(generate_series(n_wins, n_wins + n_losses)) AS k
    FROM (SELECT DISTINCT n_wins, n_losses FROM counted)),
chances AS (
    SELECT n_wins, n_losses, sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2))) AS p_value
    FROM outcomes GROUP BY ALL),
rated AS (
    SELECT *, p_value / cume_dist() OVER (ORDER BY p_value) AS rate FROM counted JOIN chances USING (n_wins, n_losses))
SELECT * EXCLUDE (rate), min(rate) OVER (ORDER BY p_value DESC) AS q_value FROM rated"""
