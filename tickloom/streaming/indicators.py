"""Streaming indicator jobs. Each maintains the `indicators` table and processes the rows recomputed by a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lag

from tickloom.folders import resolve_output_folder
from tickloom.functions.series import BAR_SERIES
from tickloom.operators.deliveries import deduplicate_by_key
from tickloom.operators.indicators import CLOSE, FEATURES
from tickloom.operators.positions import side_of_change
from tickloom.operators.rules import is_uptrend
from tickloom.storage.indicator_store import IndicatorStore
from tickloom.storage.partitioning import BY_SYMBOL, BY_YEAR
from tickloom.storage.table import Table
from tickloom.streaming.runner import run_stream

_LATEST_SCHEMA = ", ".join(
    [
        "symbol string, n_bars bigint, ts timestamp_ntz",
        *(f"{name} double" for name in (CLOSE, *FEATURES)),
    ]
)
_MARKER_SCHEMA = "symbol string, ts timestamp_ntz, side string, price double"


def stream_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain the `latest` table, which holds each symbol's latest bar and indicators, from a stream of bars."""
    out = resolve_output_folder(spark, out_dir)
    store = IndicatorStore(out / "indicators")
    latest_table = Table(out / "latest", BAR_SERIES.keys, _LATEST_SCHEMA, BY_SYMBOL)

    def process_batch(deliveries: DataFrame, label: str) -> None:
        latest_bars = deduplicate_by_key(
            store.refresh(deliveries, label), BAR_SERIES.keys, "bar_no"
        )
        latest_table.upsert(
            latest_bars.select(
                "symbol", col("bar_no").alias("n_bars"), "ts", CLOSE, *FEATURES
            ),
            label,
        )

    run_stream(data_dir, "daily_bars", out, process_batch, **options)
    return latest_table.read()


def stream_trend_markers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain the `markers` table of the trend rule's buys and sells, deleting those invalidated by corrections."""
    out = resolve_output_folder(spark, out_dir)
    store = IndicatorStore(out / "indicators")
    markers = Table(out / "markers", BAR_SERIES.columns, _MARKER_SCHEMA, BY_YEAR)

    def process_batch(deliveries: DataFrame, label: str) -> None:
        refreshed_bars = store.refresh(
            deliveries,
            label,
            {"_was_uptrend": lag(is_uptrend()).over(BAR_SERIES.ordered())},
        )
        side = side_of_change(is_uptrend(), col("_was_uptrend")).alias("side")
        markers.upsert(
            refreshed_bars.select(*BAR_SERIES.columns, side, col(CLOSE).alias("price")),
            label,
            isnotnull("side"),
        )

    run_stream(data_dir, "daily_bars", out, process_batch, **options)
    return markers.read()
