"""Streaming jobs that incrementally update bar tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tickloom.concurrency import run_concurrently
from tickloom.folders import resolve_output_folder, while_cached
from tickloom.functions.reshape import explode_rows
from tickloom.functions.series import BAR_SERIES, TRADE_SERIES
from tickloom.operators.deliveries import (
    BAR_SCHEMA,
    OHLCV_COLUMNS,
    deduplicate_trades,
    get_latest_bars,
)
from tickloom.operators.resample import bars_from_trades
from tickloom.sources import bar_files
from tickloom.sources.bar_files import INTRADAY_BARS
from tickloom.sources.feeds import SCHEMAS
from tickloom.storage.partitioning import BY_DAY, BY_MONTH, BY_YEAR, Partitioning
from tickloom.storage.table import Table, is_newer_than_stored, add_stored_counts
from tickloom.streaming.runner import run_stream

_TRADE_POSITION_TYPE = "struct<ts: timestamp_ntz, trade_id: bigint>"
_TRADE_BAR_SCHEMA = f"{BAR_SCHEMA}, n_trades bigint, first_trade {_TRADE_POSITION_TYPE}, last_trade {_TRADE_POSITION_TYPE}"
_FILE_LOG_SCHEMA = (
    "file_id bigint, status string, n_good bigint, n_bad bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, "
    "n_current bigint"
)


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Upsert a stream of daily deliveries and corrections into the `bars` table."""
    out = resolve_output_folder(spark, out_dir)
    bars = Table(
        out / "bars",
        BAR_SERIES.columns,
        f"{BAR_SCHEMA}, ingest_seq bigint, n_deliveries bigint",
        BY_YEAR,
    )

    def process_batch(deliveries: DataFrame, label: str) -> None:
        is_newer = is_newer_than_stored("ingest_seq")
        merge_exprs = {
            c: when(is_newer, col(c)).otherwise(col(f"stored.{c}"))
            for c in (*OHLCV_COLUMNS, "ingest_seq")
        }
        merged = bars.with_stored(get_latest_bars(deliveries)).withColumns(
            merge_exprs | add_stored_counts("n_deliveries")
        )
        bars.upsert(merged.drop("stored"), label)

    run_stream(data_dir, "daily_bars", out, process_batch, **options)
    return bars.read()


def stream_tick_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bar_size: str = "30m",
    max_delay_minutes: int = 10,
    **options,
) -> DataFrame:
    """Aggregate a live trade feed into the `bars` table, handling duplicate and late-arriving trades.

    Each trade is appended to `trades` exactly once. Trades received more than `max_delay_minutes` after their event
    time go to `late_trades` and are excluded from bars; all others are included regardless of processing time.
    """
    out = resolve_output_folder(spark, out_dir)
    trades, late_trades = (
        Table(out / name, (), SCHEMAS["ticks"], BY_DAY)
        for name in ("trades", "late_trades")
    )
    bars = Table(out / "bars", BAR_SERIES.columns, _TRADE_BAR_SCHEMA, BY_DAY)
    is_late = col("received_at") > col("ts") + lit(max_delay_minutes).cast(
        "interval minute"
    )

    def process_batch(ticks: DataFrame, label: str) -> None:
        new_trades = trades.append(
            trades.without_stored(deduplicate_trades(ticks), TRADE_SERIES.order), label
        )
        merged_bars = _merge_with_stored_bars(
            bars.with_stored(bars_from_trades(new_trades.filter(~is_late), bar_size))
        )
        new_late_trades = new_trades.filter(is_late)
        run_concurrently(
            spark,
            [
                partial(bars.upsert, merged_bars, label),
                partial(late_trades.append, new_late_trades, label),
            ],
        )

    run_stream(data_dir, "ticks", out, process_batch, **options)
    return bars.read().drop("first_trade", "last_trade")


def _merge_with_stored_bars(bars: DataFrame) -> DataFrame:
    """Merge each bar built from new trades with the `stored` bar for the same interval."""
    stored_opens_earlier = col("stored.first_trade") < col("first_trade")
    stored_closes_later = col("stored.last_trade") > col("last_trade")
    merge_exprs = {
        "open_price": when(stored_opens_earlier, col("stored.open_price")).otherwise(
            col("open_price")
        ),
        "close_price": when(stored_closes_later, col("stored.close_price")).otherwise(
            col("close_price")
        ),
        **{
            name: greatest(name, f"stored.{name}")
            for name in ("high_price", "last_trade")
        },
        **{
            name: least(name, f"stored.{name}") for name in ("low_price", "first_trade")
        },
        **add_stored_counts("volume", "n_trades"),
    }
    return bars.withColumns(merge_exprs).drop("stored")


def stream_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Ingest intraday bar files as they arrive, and return the `log` table, which shows the files to download again.

    Valid lines are upserted into the `bars` table; rejected files and invalid lines go to `quarantine`.
    """
    out = resolve_output_folder(spark, out_dir)
    bars = Table(
        out / "bars",
        INTRADAY_BARS.columns,
        f"{BAR_SCHEMA}, bar_size string, file_id bigint",
        BY_MONTH,
    )
    file_log = Table(
        out / "log", ["file_id"], _FILE_LOG_SCHEMA, Partitioning(hashed="file_id")
    )
    quarantine = Table(out / "quarantine")

    def process_batch(files: DataFrame, label: str) -> None:
        with while_cached(bar_files.parse_lines(files)) as lines:
            newer_bars = bars.with_stored(bar_files.winning_bars(lines)).filter(
                is_newer_than_stored("file_id")
            )
            updates = newer_bars.withColumn(
                "_displaced_file", col("stored.file_id")
            ).drop("stored")
            upserted_bars = bars.upsert(updates, label)
            entries = _build_file_log_entries(
                bar_files.file_log(files, lines), file_log, upserted_bars
            )
            invalid_lines = bar_files.bad_lines(lines)
            run_concurrently(
                spark,
                [
                    partial(file_log.upsert, entries, label),
                    partial(quarantine.append, invalid_lines, label),
                ],
            )

    run_stream(data_dir, "bar_files", out, process_batch, **options)
    return file_log.read()


def _build_file_log_entries(
    new_files: DataFrame, file_log: Table, upserted_bars: DataFrame
) -> DataFrame:
    """Build log entries with updated `n_current` counts for new files and the earlier files whose bars they replace."""
    delta_rows = explode_rows(
        [
            {"file_id": col("file_id"), "gain": 1},
            {"file_id": col("_displaced_file"), "gain": -1},
        ]
    )
    deltas = (
        upserted_bars.select(delta_rows)
        .groupBy("file_id")
        .agg(F.sum("gain").alias("gain"))
    )
    affected_entries = file_log.read_for(deltas).join(deltas, "file_id", "left_semi")
    entries = new_files.withColumn("n_current", lit(0)).unionByName(affected_entries)
    n_current = col("n_current") + coalesce("gain", lit(0))
    return (
        entries.join(deltas, "file_id", "left")
        .withColumn("n_current", n_current)
        .drop("gain")
    )
