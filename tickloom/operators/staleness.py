"""Detect stale snapshots by comparing them with later deliveries, without joining each snapshot to its bars.

Each bar has two state bits that flip as deliveries arrive: whether it is known yet, and whether the known version
differs from the current one. Each symbol's bits are packed into 64-bit words. Snapshots are interleaved with each
word's bit flips in time order, so a cumulative XOR gives the state as of each snapshot. The cost is
O(snapshots + deliveries) rather than O(snapshots * deliveries).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from tickloom.folders import materialize
from tickloom.functions.reshape import alias_columns
from tickloom.functions.series import BAR_SERIES, SeriesSpec
from tickloom.operators.deliveries import (
    OHLCV_COLUMNS,
    add_bar_number,
    filter_complete_rows,
    get_latest_bars,
)
from tickloom.operators.long_series import (
    PRECEDING,
    MAX,
    MIN,
    CUMULATIVE,
    UNBOUNDED,
    XOR,
    WindowAggregate,
    add_window_aggregates,
)
from tickloom.operators.requests import kept_snapshots

_BITS_PER_WORD = 64
# Sentinel word index that tracks the symbol's latest known bar instead of state bits.
_LATEST_BAR = -1

_ACTION_BAR_SERIES = SeriesSpec(BAR_SERIES.keys, ("ts", "is_bar"))
_VERSIONS_BY_BAR = SeriesSpec(BAR_SERIES.columns, ("fetched_at", "ingest_seq"))
# Deliveries have a null request_id, so they sort before snapshots with the same timestamp.
_EVENT_SERIES = SeriesSpec(("symbol", "word"), ("moment", "request_id", "ingest_seq"))


def compute_snapshot_staleness(
    requests: DataFrame, deliveries: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count the present, missing and outdated bars in each snapshot's range, and its missed corporate actions.

    An action is missed if its date is after the symbol's last bar at build time, and on or before its current last
    bar. Missed actions are counted only for adjusted snapshots that contain at least one bar.
    """
    bars = materialize(_get_current_bars(deliveries, actions))
    snapshot_words = _explode_snapshot_words(kept_snapshots(requests, bars))
    events = materialize(
        _find_bit_flips(deliveries, bars).unionByName(
            snapshot_words, allowMissingColumns=True
        )
    )
    state_aggregates = {
        "known": WindowAggregate(XOR, col("known_flip"), CUMULATIVE),
        "outdated": WindowAggregate(XOR, col("outdated_flip"), CUMULATIVE),
        "missed_actions": WindowAggregate(MIN, col("later_actions"), CUMULATIVE),
    }

    def count_set_bits(column: str) -> Column:
        return coalesce(F.sum(bit_count(col(column).bitwiseAND(col("span")))), lit(0))

    n_missed_actions = F.max(
        when((col("word") == _LATEST_BAR) & col("auto_adjust"), col("missed_actions"))
    )
    counts = {
        "n_held": count_set_bits("known"),
        "n_added": count_set_bits("span") - count_set_bits("known"),
        "n_corrected": count_set_bits("outdated"),
        "n_new_actions": coalesce(
            when(count_set_bits("known") > 0, n_missed_actions), lit(0)
        ),
    }
    return (
        add_window_aggregates(events, _EVENT_SERIES, state_aggregates)
        .filter(isnotnull("request_id"))
        .groupBy("request_id", "symbol")
        .agg(*alias_columns(counts))
        .withColumn("is_stale", expr("n_added + n_corrected + n_new_actions > 0"))
    )


def _get_current_bars(deliveries: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with its bar number and `later_actions`.

    `later_actions` counts the distinct action dates after the bar, up to the symbol's last bar.
    """
    bars = get_latest_bars(deliveries).select(
        *BAR_SERIES.columns, "volume", lit(True).alias("is_bar")
    )
    return (
        bars.unionByName(
            actions.select(*BAR_SERIES.columns).distinct(), allowMissingColumns=True
        )
        .withColumn(
            "n_actions", count_if(isnull("is_bar")).over(_ACTION_BAR_SERIES.so_far())
        )
        .filter("is_bar")
        .withColumn(
            "later_actions",
            F.max("n_actions").over(BAR_SERIES.whole()) - col("n_actions"),
        )
        .transform(add_bar_number)
    )


def _find_bit_flips(deliveries: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the deliveries that flip a bar's known or outdated bit."""
    version = struct("ingest_seq", struct(*OHLCV_COLUMNS).alias("values"))
    previous_version = col("before")
    version_aggregates = {
        "before": WindowAggregate(MAX, version, PRECEDING),
        "today": WindowAggregate(MAX, version, UNBOUNDED),
    }

    def is_outdated(known_version: Column) -> Column:
        return coalesce(known_version["values"] != col("today.values"), lit(False))

    is_first_delivery = previous_version.isNull()
    flips_outdated = is_outdated(previous_version) != is_outdated(
        greatest(previous_version, version)
    )
    bit_index = col("bar_no") - 1
    bit_mask = _shift("shiftleft", 1, bit_index % _BITS_PER_WORD)
    word_indices = array_compact(
        array(floor(bit_index / _BITS_PER_WORD), when(is_first_delivery, _LATEST_BAR))
    )
    changes = add_window_aggregates(
        filter_complete_rows(deliveries), _VERSIONS_BY_BAR, version_aggregates
    ).filter(is_first_delivery | flips_outdated)
    return changes.join(bars.drop("volume"), list(BAR_SERIES.columns)).select(
        "symbol",
        explode(word_indices).alias("word"),
        col("fetched_at").alias("moment"),
        "ingest_seq",
        when(is_first_delivery, bit_mask).alias("known_flip"),
        when(flips_outdated, bit_mask).alias("outdated_flip"),
        "later_actions",
    )


def _explode_snapshot_words(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per word that its bar range overlaps, with the range's bitmask as `span`."""
    first_bit = col("bars_before")
    word_index = col("word")
    last_bit = first_bit + col("n_bars") - 1
    word_indices = concat(
        sequence(floor(first_bit / _BITS_PER_WORD), floor(last_bit / _BITS_PER_WORD)),
        array(lit(_LATEST_BAR)),
    )
    start_mask = _shift(
        "shiftleft", -1, greatest(first_bit - word_index * _BITS_PER_WORD, lit(0))
    )
    end_mask = _shift(
        "shiftrightunsigned",
        -1,
        greatest((word_index + 1) * _BITS_PER_WORD - 1 - last_bit, lit(0)),
    )
    return (
        snapshots.withColumn("word", explode(word_indices))
        .withColumn(
            "span", when(word_index != _LATEST_BAR, start_mask.bitwiseAND(end_mask))
        )
        .select(
            "symbol",
            "word",
            col("requested_at").alias("moment"),
            "request_id",
            "auto_adjust",
            "span",
        )
    )


def _shift(function_name: str, value: int, n_bits: Column) -> Column:
    return call_function(function_name, lit(value).cast("bigint"), n_bits.cast("int"))
