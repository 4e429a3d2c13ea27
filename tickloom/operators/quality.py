"""Data quality, gap and coverage reports for the bar feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    max_by,
    sequence,
    weekday,
    when,
    xxhash64,
)

from tickloom.functions.missing import is_complete
from tickloom.functions.periods import month_start
from tickloom.functions.series import BAR_SERIES, SeriesSpec
from tickloom.operators.deliveries import PRICE_COLUMNS, filter_complete_rows

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14

_DAILY_SERIES = SeriesSpec(("symbol",), ("day",))
_MONTHLY_SERIES = SeriesSpec((), ("month_start",))
_FRIDAY = 4


def build_quality_report(
    deliveries: DataFrame, instruments: DataFrame, min_bars: int
) -> DataFrame:
    """Report row counts before and after cleaning per listed or delivered symbol, and whether `min_bars` remain."""
    is_complete_row = is_complete(deliveries)
    body_columns = ("open_price", "close_price")
    is_implausible = (
        (least(*PRICE_COLUMNS) <= 0)
        | (least(*body_columns) < col("low_price"))
        | (greatest(*body_columns) > col("high_price"))
    )
    bar_stats = deliveries.groupBy(*BAR_SERIES.columns).agg(
        count("*").alias("n_delivered"),
        count_if(~is_complete_row).alias("n_incomplete"),
        max_by(is_implausible, when(is_complete_row, col("ingest_seq"))).alias(
            "implausible"
        ),
    )
    bar_ts = when(col("n_delivered") > col("n_incomplete"), col("ts"))
    symbol_stats = bar_stats.groupBy("symbol").agg(
        F.sum("n_delivered").alias("n_delivered"),
        F.sum("n_incomplete").alias("n_incomplete"),
        count(bar_ts).alias("n_bars"),
        count_if(bar_ts.isNotNull() & col("implausible")).alias("n_implausible"),
        F.min(bar_ts).alias("first_ts"),
        F.max(bar_ts).alias("last_ts"),
    )
    n_bars = col("n_bars")
    return (
        symbol_stats.join(instruments.select("symbol"), "symbol", "full")
        .fillna(0)
        .select(
            "symbol",
            "n_delivered",
            "n_incomplete",
            n_bars,
            (col("n_delivered") - col("n_incomplete") - n_bars).alias("n_superseded"),
            "n_implausible",
            "first_ts",
            "last_ts",
            when(n_bars == 0, "empty")
            .when(n_bars < min_bars, "too_short")
            .otherwise("ok")
            .alias("status"),
        )
    )


def find_missing_sessions(
    deliveries: DataFrame, instruments: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find gaps of consecutive trading days with no bar between each listed symbol's first and last bar.

    Non-trading weekends and venue holidays neither end nor extend a gap, even if they have a bar.
    """
    bar_days = (
        filter_complete_rows(deliveries)
        .select("symbol", col("ts").cast("date").alias("day"))
        .distinct()
    )
    day_before_next_bar = coalesce(
        date_sub(lead("day").over(_DAILY_SERIES.ordered()), 1), "day"
    )
    calendar = (
        bar_days.select(
            "symbol", col("day").alias("bar_day"), day_before_next_bar.alias("until")
        )
        .join(instruments.select("symbol", "venue", "trades_weekends"), "symbol")
        .withColumn("day", explode(sequence("bar_day", "until")))
    )
    closed_days = holidays.select("venue", col("closed_on").alias("day")).distinct()
    sessions = calendar.filter(
        col("trades_weekends") | (weekday("day") <= _FRIDAY)
    ).join(closed_days, ["venue", "day"], "left_anti")
    has_bar = col("day") == col("bar_day")
    return (
        sessions.withColumn(
            "bars_so_far", count_if(has_bar).over(_DAILY_SERIES.so_far())
        )
        .filter(~has_bar)
        .groupBy("symbol", "bars_so_far")
        .agg(
            F.min("day").alias("first_missing"),
            F.max("day").alias("last_missing"),
            count("*").alias("n_sessions"),
        )
        .drop("bars_so_far")
    )


def estimate_monthly_coverage(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct symbols and bars per fetch month, and the cumulative count of distinct bars.

    Only per-task, per-month HyperLogLog sketches are shuffled, and the cumulative union reads one row per month.
    """
    monthly_sketches = (
        filter_complete_rows(deliveries)
        .groupBy(month_start("fetched_at").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("symbol"), HLL_PRECISION_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64(*BAR_SERIES.columns), HLL_PRECISION_BITS).alias(
                "bars"
            ),
        )
    )
    return monthly_sketches.select(
        "month_start",
        "n_rows",
        hll_sketch_estimate("symbols").alias("approx_symbols"),
        hll_sketch_estimate("bars").alias("approx_bars"),
        hll_sketch_estimate(hll_union_agg("bars").over(_MONTHLY_SERIES.so_far())).alias(
            "approx_bars_so_far"
        ),
    )
