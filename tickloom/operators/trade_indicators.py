"""Trade-level indicators and price statistics that scale to arbitrarily long per-symbol series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    sort_array,
    struct,
)

from tickloom.functions.arrays import prefix_scan
from tickloom.functions.reshape import alias_columns
from tickloom.functions.series import TRADE_SERIES, SeriesSpec
from tickloom.functions.smoothing import decay
from tickloom.operators.indicators import (
    MACD_EMA_COLUMNS,
    STANDARD_MACD,
    WINDOW_LOOKBACK,
    MacdSpans,
    add_macd,
    add_window_indicators,
    resume_macd,
)
from tickloom.operators.long_series import (
    get_last_rows,
    apply_with_chunking,
    apply_with_lookback,
)

# The rank error of a price band is at most 1 / BAND_QUANTILE_ACCURACY.
BAND_QUANTILE_ACCURACY = 1000


def add_trade_window_indicators(trades: DataFrame) -> DataFrame:
    """Add the standard window indicators of the trade price. Windows do not reset at day boundaries."""

    def compute_indicators(df: DataFrame, series: SeriesSpec) -> DataFrame:
        return add_window_indicators(df, price="price", series=series)

    return apply_with_lookback(
        trades, TRADE_SERIES, WINDOW_LOOKBACK, compute_indicators
    )


def add_trade_macd(trades: DataFrame, spans: MacdSpans = STANDARD_MACD) -> DataFrame:
    """Add the MACD of the trade price. Each chunk of a long series resumes from the exact preceding EMA state."""

    def compute_unchunked(df: DataFrame, series: SeriesSpec) -> DataFrame:
        return add_macd(df, spans, price="price", series=series)

    def compute_chunked(df: DataFrame, chunk_series: SeriesSpec) -> DataFrame:
        # Small enough to broadcast: there are at most two chunks per chunk boundary.
        with_initial_emas = df.join(
            broadcast(_compute_initial_emas(df, chunk_series, spans)),
            list(chunk_series.keys),
        )
        return resume_macd(
            with_initial_emas, col("_start"), spans, price="price", series=chunk_series
        ).drop("_start", *MACD_EMA_COLUMNS)

    return apply_with_chunking(trades, TRADE_SERIES, compute_unchunked, compute_chunked)


def _segment_summary(n_rows: Column | int, *emas: Column | float) -> Column:
    """Build a struct of a trade segment's row count and its final EMAs, assuming they are initialized to 0."""
    return struct(
        lit(n_rows).cast("bigint").alias("n_rows"),
        *alias_columns(dict(zip(MACD_EMA_COLUMNS, emas))),
    )


def _merge_segments(earlier: Column, later: Column, spans: MacdSpans) -> Column:
    """Merge two consecutive segment summaries. EMAs are linear, so the earlier state is decayed and added."""
    n_rows, (fast_decay, slow_decay, signal_decay) = later["n_rows"], map(decay, spans)
    fast, slow, signal = MACD_EMA_COLUMNS

    def merge_ema(name: str, decay_factor: float) -> Column:
        return later[name] + F.pow(decay_factor, n_rows) * earlier[name]

    def signal_contribution(name: str, decay_factor: float) -> Column:
        """Return a decaying price EMA's contribution to the signal line, as the sum of a geometric series."""
        if decay_factor == signal_decay:
            geometric_sum = n_rows * F.pow(decay_factor, n_rows)
        else:
            geometric_sum = (
                decay_factor
                * (F.pow(decay_factor, n_rows) - F.pow(signal_decay, n_rows))
                / (decay_factor - signal_decay)
            )
        return (1 - signal_decay) * geometric_sum * earlier[name]

    merged_signal = (
        merge_ema(signal, signal_decay)
        + signal_contribution(fast, fast_decay)
        - signal_contribution(slow, slow_decay)
    )
    return _segment_summary(
        earlier["n_rows"] + n_rows,
        merge_ema(fast, fast_decay),
        merge_ema(slow, slow_decay),
        merged_signal,
    )


def _compute_initial_emas(
    df: DataFrame, chunk_series: SeriesSpec, spans: MacdSpans
) -> DataFrame:
    """Compute `_start`, each chunk's EMA state after all earlier trades, by a prefix scan over chunk summaries."""
    chunk_key = chunk_series.keys[-1]
    position = col("_position")
    zero_seeded_emas = resume_macd(
        df,
        _segment_summary(0, 0.0, 0.0, 0.0),
        spans,
        price="price",
        series=chunk_series,
    )
    summary = _segment_summary(
        count("*"), *(max_by(name, position) for name in MACD_EMA_COLUMNS)
    )
    summaries_by_symbol = (
        zero_seeded_emas.withColumn(
            "_position", row_number().over(chunk_series.ordered())
        )
        .groupBy(*chunk_series.keys)
        .agg(min_by("price", position).alias("first_price"), summary.alias("stretch"))
        .groupBy(*TRADE_SERIES.keys)
        .agg(
            sort_array(collect_list(struct(chunk_key, "first_price", "stretch"))).alias(
                "chain"
            )
        )
    )
    chunks = col("chain")
    seed = _segment_summary(0, chunks[0]["first_price"], chunks[0]["first_price"], 0.0)
    initial_emas = prefix_scan(
        concat(array(seed), chunks["stretch"]),
        lambda a, b: _merge_segments(a, b, spans),
    )
    return summaries_by_symbol.select(
        *TRADE_SERIES.keys,
        inline(arrays_zip(chunks[chunk_key], initial_emas)).alias(chunk_key, "_start"),
    )


def estimate_latest_macd(
    trades: DataFrame, tolerance: float, spans: MacdSpans = STANDARD_MACD
) -> DataFrame:
    """Return each symbol's last trade with its MACD, accurate to `tolerance` times the largest absolute price.

    Older trades with negligible weight are skipped. If M is the largest absolute price and w the truncated weight,
    the error is at most 2Mw for each price EMA, 4Mw for the MACD line, 8Mw for the signal and 12Mw for the histogram.
    """
    recent_trades = get_last_rows(
        trades, TRADE_SERIES, spans.lookback(tolerance / 12) + 1
    )
    flagged_trades = recent_trades.withColumn(
        "_is_last", lead("trade_id").over(TRADE_SERIES.ordered()).isNull()
    )
    return (
        add_macd(flagged_trades, spans, price="price", series=TRADE_SERIES)
        .filter("_is_last")
        .drop("_is_last")
    )


def compute_daily_price_bands(
    trades: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the trade count and approximate price percentiles (one column each, e.g. `p05`) per symbol and day."""
    estimates = percentile_approx(
        "price", [pct / 100 for pct in percentiles], BAND_QUANTILE_ACCURACY
    )
    return trades.groupBy("symbol", col("ts").cast("date").alias("trade_date")).agg(
        count("*").alias("n_trades"),
        *(estimates[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)),
    )
