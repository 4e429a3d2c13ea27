"""Jobs that incrementally update stored tables.

Each job runs an initial load of the data that arrived before a cutoff, then merges in the rest. Rerunning on the
same `out_dir`, whether after an interruption or after new data arrives, produces the same table as a single run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tickloom.folders import resolve_output_folder
from tickloom.functions.periods import TimeLike, month_start, time_literal
from tickloom.functions.series import BAR_SERIES
from tickloom.operators.indicators import CLOSE, FEATURES
from tickloom.sources.feeds import read_feed
from tickloom.storage.adjusted_store import AdjustedBarStore
from tickloom.storage.bar_store import BarStore
from tickloom.storage.indicator_store import IndicatorStore
from tickloom.storage.signal_store import SignalStore

_FIRST_BUILD, _LATER = "first", "later"


def _build_checkpoint_labels(
    deliveries: DataFrame, batch_key: Column
) -> dict[str, str]:
    """Return a checkpoint label for each non-empty batch, so a restart can skip completed batches.

    A batch's label changes when it receives new deliveries.
    """
    batch_stats = (
        deliveries.groupBy(batch_key.alias("step"))
        .agg(count("*"), F.max("ingest_seq"))
        .collect()
    )
    return {
        name: f"upkeep/{name}-{n_rows}-{last_seq}"
        for name, n_rows, last_seq in sorted(batch_stats)
    }


def _merge_monthly_batches(
    feed: DataFrame,
    store: BarStore | AdjustedBarStore,
    built_before: TimeLike,
    dependency_fingerprint: str = "",
) -> DataFrame:
    """Merge the initial load, then each later month of deliveries, and return the stored table.

    `dependency_fingerprint` identifies the state of the store's other inputs. If it changes, the last batch is rerun.
    """
    fetched_at = col("fetched_at")
    is_initial_load = fetched_at < time_literal(built_before)
    labels = _build_checkpoint_labels(
        feed,
        when(is_initial_load, _FIRST_BUILD).otherwise(
            month_start("fetched_at").cast("string")
        ),
    )
    if labels:
        labels[
            max(labels, key=lambda batch_key: (batch_key != _FIRST_BUILD, batch_key))
        ] += dependency_fingerprint

    store.merge(feed.filter(is_initial_load), labels.pop(_FIRST_BUILD, None))
    for month, label in labels.items():
        start = time_literal(month)
        in_month = (fetched_at >= start) & (
            fetched_at < start + expr("INTERVAL 1 MONTH")
        )
        store.merge(feed.filter(~is_initial_load & in_month), label)
    return store.read()


def upsert_bar_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_before: TimeLike = "2025-11-01",
) -> DataFrame:
    """Build the `bars` table, then upsert later deliveries in monthly batches by `fetched_at`.

    Returns the stored bars, each with its `outcome` since the initial load: `inserted`, `updated` or `kept`.
    """
    store = BarStore(resolve_output_folder(spark, out_dir) / "bars")
    return _merge_monthly_batches(
        read_feed(spark, data_dir, "daily_bars"), store, built_before
    )


def refresh_adjusted_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_before: TimeLike = "2025-11-01",
) -> DataFrame:
    """Build the `adjusted_bars` table, then merge later deliveries in monthly batches, restating history as needed.

    Returns the stored bars, each with its initial adjustment and its `outcome` since the initial load.
    """
    actions = read_feed(spark, data_dir, "corporate_actions")
    store = AdjustedBarStore(
        resolve_output_folder(spark, out_dir) / "adjusted_bars", actions
    )
    n_notices, max_action_id = actions.agg(count("*"), F.max("action_id")).first()
    return _merge_monthly_batches(
        read_feed(spark, data_dir, "daily_bars"),
        store,
        built_before,
        f"-{n_notices}-{max_action_id}",
    )


def refresh_indicator_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_before: TimeLike = "2026-01-01",
) -> DataFrame:
    """Build the `indicators` table, merge later deliveries, and return the recomputed rows."""
    feed = read_feed(spark, data_dir, "daily_bars")
    store = IndicatorStore(resolve_output_folder(spark, out_dir) / "indicators")
    is_initial_load = col("fetched_at") < time_literal(built_before)
    labels = _build_checkpoint_labels(
        feed, when(is_initial_load, _FIRST_BUILD).otherwise(_LATER)
    )
    store.refresh(feed.filter(is_initial_load), labels.get(_FIRST_BUILD))
    return store.refresh(feed.filter(~is_initial_load), labels.get(_LATER)).select(
        *BAR_SERIES.columns, CLOSE, *FEATURES
    )


def register_model_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_before: TimeLike = "2026-01-15",
) -> DataFrame:
    """Build the `signals` table from runs registered before the cutoff, merge later runs, and return the table."""
    runs, signals = (
        read_feed(spark, data_dir, name) for name in ("model_runs", "model_signals")
    )
    store = SignalStore(resolve_output_folder(spark, out_dir))
    is_initial_load = col("registered_at") < time_literal(built_before)
    store.register(runs.filter(is_initial_load), signals)
    store.register(runs.filter(~is_initial_load), signals)
    return store.read()
