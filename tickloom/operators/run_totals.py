"""Compute per-run totals without building each run's full timeline.

A run that is always flat predicts 0 on every row and has a final equity of 1, so its totals depend only on its symbol.
Any other run differs from that baseline only where it holds a position or supplies its own label. The cost is
therefore O(runs + returns + uploads) rather than O(runs * returns).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tickloom.functions.compounding import final_equity, compound_growth
from tickloom.functions.missing import nan_to_null
from tickloom.functions.reshape import alias_columns
from tickloom.functions.series import BAR_SERIES, RUN_SERIES
from tickloom.operators.alignment import SIGNAL_KEY
from tickloom.operators.classification import add_binary_metrics
from tickloom.operators.comparison import FINAL_EQUITY_COLUMNS
from tickloom.operators.equity import validate_signal_lag

STRATEGY_EQUITY, BUY_HOLD_EQUITY = FINAL_EQUITY_COLUMNS


def compute_run_totals(
    runs: DataFrame,
    returns: DataFrame,
    model_signals: DataFrame,
    model_labels: DataFrame,
    signal_lags: Mapping[str, int] | None = None,
) -> DataFrame:
    """Compute the equivalent of `comparison.summarize_runs` over `alignment.build_timelines`, plus `last_ts`.

    Takes the outputs of `get_latest_runs` and `deduplicate_returns`, and the raw signal and label feeds. `last_ts` is
    the timestamp of the last return. `signal_lags` maps each final equity column name to its lag, and defaults to
    `final_equity_strategy` with no lag.
    """
    lags = {STRATEGY_EQUITY: 0} if signal_lags is None else signal_lags
    validate_signal_lag(min(lags.values(), default=0))
    # Add one row per run with a null timestamp, so that the same join also matches the symbol-level totals.
    events = (
        _get_active_signals_and_labels(model_signals, model_labels)
        .join(runs, "run_id")
        .unionByName(runs, allowMissingColumns=True)
    )
    market_returns = _aggregate_market_returns(returns, lags)
    joined = events.withColumn("at", struct(*BAR_SERIES.columns)).join(
        market_returns, "at", "left"
    )

    is_long = col("exposure") > 0
    own_label = when(col("is_return"), col("own_label"))
    counts = {
        **_count_by_label("own", own_label, lit(True)),
        **_count_by_label("own_long", own_label, is_long),
        **_count_by_label("shared_long", col("shared_label"), is_long),
    }
    totals = joined.groupBy(*RUN_SERIES.keys, "positive_label").agg(
        bool_or("is_labelled").alias("has_own_labels"),
        *(
            F.max(name).alias(name)
            for name in ("shared_up", "shared_down", "last_ts", BUY_HOLD_EQUITY)
        ),
        *alias_columns(
            counts
            | {name: compound_growth(col("exposure") * col(name)) for name in lags}
        ),
    )

    def resolve_count(suffix: str) -> Column:
        return when(col("has_own_labels"), col(f"own_{suffix}")).otherwise(
            col(f"shared_{suffix}")
        )

    tp = resolve_count("long_up")
    fp = resolve_count("long_down")
    confusion_counts = {
        "tp": tp,
        "fp": fp,
        "fn": resolve_count("up") - tp,
        "tn": resolve_count("down") - fp,
    }
    equities = {name: when(isnotnull(BUY_HOLD_EQUITY), col(name)) for name in lags}
    runs_with_returns = totals.filter(isnotnull("last_ts"))
    output_columns = (
        *RUN_SERIES.keys,
        "positive_label",
        *alias_columns(confusion_counts | equities),
        BUY_HOLD_EQUITY,
        "last_ts",
    )
    return add_binary_metrics(
        runs_with_returns.select(*output_columns), col("positive_label")
    )


def _count_by_label(prefix: str, label: Column, condition: Column) -> dict[str, Column]:
    return {
        f"{prefix}_{name}": count_if(condition & (label == value))
        for name, value in (("up", 1), ("down", 0))
    }


def _get_active_signals_and_labels(
    model_signals: DataFrame, model_labels: DataFrame
) -> DataFrame:
    """Deduplicate uploads per run and timestamp, then keep rows with a nonzero latest exposure or a label."""
    labels = model_labels.withColumn("is_labelled", lit(True))
    return (
        model_signals.unionByName(labels, allowMissingColumns=True)
        .groupBy(*SIGNAL_KEY)
        .agg(
            max_by(nan_to_null("exposure"), "signal_seq").alias("exposure"),
            F.max("true_label").alias("own_label"),
            bool_or("is_labelled").alias("is_labelled"),
        )
        .filter((col("exposure") != 0) | col("is_labelled"))
    )


def _aggregate_market_returns(returns: DataFrame, lags: Mapping[str, int]) -> DataFrame:
    """Return the shared label and the forward return at each lag, keyed by the (symbol, timestamp) struct `at`.

    Each symbol also gets a row with a null timestamp that holds its totals.
    """
    forward_returns = {
        name: lead("ret", lag).over(BAR_SERIES.ordered()) for name, lag in lags.items()
    }
    labeled_returns = returns.withColumns(
        {
            "shared_label": (lead("ret").over(BAR_SERIES.ordered()) > 0).cast("int"),
            **forward_returns,
        }
    )
    totals = labeled_returns.groupBy("symbol").agg(
        *alias_columns(_count_by_label("shared", col("shared_label"), lit(True))),
        F.max("ts").alias("last_ts"),
        final_equity(col("ret")).alias(BUY_HOLD_EQUITY),
    )
    combined = labeled_returns.withColumn("is_return", lit(True)).unionByName(
        totals, allowMissingColumns=True
    )
    return combined.withColumn("at", struct(*BAR_SERIES.columns)).drop(
        *BAR_SERIES.columns, "ret"
    )
