"""Clean raw deliveries that contain missing values, duplicates and corrections into one row per bar or trade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from tickloom.folders import materialize
from tickloom.functions.metrics import as_indicator
from tickloom.functions.missing import is_complete
from tickloom.functions.series import BAR_SERIES, TRADE_SERIES, SeriesSpec, quoted
from tickloom.operators.joins import salted_lookup_join
from tickloom.operators.long_series import (
    MAX,
    CUMULATIVE,
    SUM,
    UNBOUNDED,
    WindowAggregate,
    find_chunk_boundaries,
    apply_with_lookback,
    add_window_aggregates,
)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*BAR_SERIES.columns, *OHLCV_COLUMNS)
BAR_SCHEMA = (
    "symbol string, ts timestamp_ntz, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint"
)

_DELIVERIES_BY_BAR = SeriesSpec(BAR_SERIES.columns, ("ingest_seq",))


def filter_complete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows with no null or NaN in `columns` (default: all columns)."""
    return df.filter(is_complete(df, columns))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str, *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the highest `sequence_col` per key, and compute any `extra_aggs` alongside it.

    `sequence_col` must be unique. This uses a hash aggregation rather than a window, so each task shuffles only
    one row per key, regardless of the number of duplicates.
    """
    value_columns = [
        quoted(name) for name in df.columns if name not in (*keys, sequence_col)
    ]
    latest_values = [
        expr(f"max_by({name}, {quoted(sequence_col)}) AS {name}")
        for name in value_columns
    ]
    return df.groupBy(*keys).agg(
        *latest_values, F.max(sequence_col).alias(sequence_col), *extra_aggs
    )


def get_latest_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest complete delivery per symbol and timestamp, with `ingest_seq` and `n_deliveries`.

    Incomplete rows are filtered out first, so a later incomplete delivery never overwrites a complete one.
    """
    complete_df = filter_complete_rows(deliveries).select(*BAR_COLUMNS, "ingest_seq")
    return deduplicate_by_key(
        complete_df, BAR_SERIES.columns, "ingest_seq", count("*").alias("n_deliveries")
    )


def add_bar_number(bars: DataFrame) -> DataFrame:
    """Add `bar_no`: the 1-based row number of each bar within its symbol, ordered by time."""
    return bars.withColumn(
        "bar_no", row_number().over(BAR_SERIES.ordered()).cast("bigint")
    )


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Return one row per complete trade. Rows that share a `trade_id` are exact duplicates, so any can be kept."""
    value_aggs = [
        F.max(name).alias(name)
        for name in ticks.columns
        if name not in TRADE_SERIES.columns
    ]
    return (
        filter_complete_rows(ticks)
        .groupBy(*TRADE_SERIES.columns)
        .agg(*value_aggs)
        .select(*ticks.columns)
    )


def find_incomplete_rows(deliveries: DataFrame) -> DataFrame:
    """Return the rows that `filter_complete_rows` drops, with their null or NaN columns listed in `missing_columns`."""
    missing_names = [
        when(~is_complete(deliveries, [name]), name) for name in deliveries.columns
    ]
    return deliveries.filter(~is_complete(deliveries)).withColumn(
        "missing_columns", concat_ws(",", *missing_names)
    )


def add_recovered_flag(incomplete_df: DataFrame, complete_df: DataFrame) -> DataFrame:
    """Add `recovered`: whether any complete delivery, earlier or later, has the same symbol and timestamp."""
    complete_keys = (
        complete_df.select(*BAR_SERIES.columns)
        .distinct()
        .withColumn("recovered", lit(True))
    )
    return salted_lookup_join(
        incomplete_df, _DELIVERIES_BY_BAR, complete_keys, "left"
    ).fillna({"recovered": False})


def add_arrival_numbers(deliveries: DataFrame) -> DataFrame:
    """Number each symbol's rows batch by batch, ordering batches by first arrival and keeping duplicate bars.

    Adds `batch_no` and `arrival_no`, both consecutive and 1-based within a symbol. Only the batch sizes are
    sorted per symbol; rows are numbered within their batch, or within a chunk of it if the batch is very
    large.
    """
    batch_series = SeriesSpec(("symbol", "batch_id"), ("ingest_seq",))
    chunk_series = batch_series.split_by("_segment")
    chunked_df = find_chunk_boundaries(deliveries, batch_series).add_piece(
        deliveries, "_segment"
    )

    chunk_sizes = materialize(
        chunked_df.groupBy(*chunk_series.keys)
        .agg(F.min("ingest_seq").alias("_start"), count("*").alias("_size"))
        .withColumn(
            "_batch_start", F.min("_start").over(Window.partitionBy(*batch_series.keys))
        )
    )
    offsets = add_window_aggregates(
        chunk_sizes,
        SeriesSpec(("symbol",), ("_batch_start", "_start")),
        {
            "batch_no": WindowAggregate(
                SUM, as_indicator(col("_start") == col("_batch_start")), CUMULATIVE
            ),
            "_end": WindowAggregate(SUM, col("_size"), CUMULATIVE),
        },
    )
    arrival_no = col("_end") - col("_size") + row_number().over(chunk_series.ordered())
    return chunked_df.join(offsets, list(chunk_series.keys)).select(
        *deliveries.columns, "batch_no", arrival_no.alias("arrival_no")
    )


def find_revisions(deliveries: DataFrame) -> DataFrame:
    """Return the complete deliveries that differ from the previous complete delivery of the same bar."""
    seq = col("ingest_seq")
    values = struct(*OHLCV_COLUMNS)
    previous = col("_earlier")

    def add_previous_delivery(df: DataFrame, series: SeriesSpec) -> DataFrame:
        return df.withColumn(
            "_earlier", lag(struct(seq, values.alias("values"))).over(series.ordered())
        )

    complete_df = filter_complete_rows(deliveries).select(seq, *BAR_COLUMNS)
    boundaries = find_chunk_boundaries(complete_df, _DELIVERIES_BY_BAR)
    changed_df = apply_with_lookback(
        complete_df, _DELIVERIES_BY_BAR, 1, add_previous_delivery, boundaries
    ).filter(values != previous["values"])
    return add_window_aggregates(
        changed_df,
        _DELIVERIES_BY_BAR,
        {"_last_seq": WindowAggregate(MAX, seq, UNBOUNDED)},
        boundaries,
    ).select(
        seq,
        *BAR_SERIES.columns,
        previous["ingest_seq"].alias("previous_seq"),
        previous["values"]["close_price"].alias("old_close"),
        col("close_price").alias("new_close"),
        previous["values"]["volume"].alias("old_volume"),
        col("volume").alias("new_volume"),
        (seq == col("_last_seq")).alias("is_last"),
    )
