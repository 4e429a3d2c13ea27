"""Jobs that clean raw deliveries into bars and report on data quality issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import resolve_output_folder, while_cached
from tickloom.functions.series import BAR_SERIES
from tickloom.operators import deliveries, quality, resample
from tickloom.operators.adjustment import adjust_for_actions
from tickloom.operators.deliveries import BAR_COLUMNS
from tickloom.operators.indicators import WINDOW_LOOKBACK
from tickloom.operators.layout import get_file_ranges, range_partition_by_key
from tickloom.sources import bar_files, inputs
from tickloom.sources.feeds import read_feed
from tickloom.storage.table import write_table, write_tables

# A training row needs enough preceding bars to warm up the longest window, plus one following bar for its label.
MIN_BARS_TO_TRAIN = WINDOW_LOOKBACK + 2


def drop_incomplete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each incomplete delivery's missing columns, and whether a complete delivery of the same bar exists.

    Writes the tables `complete` and `incomplete`, which together contain every delivery.
    """
    feed = read_feed(spark, data_dir, "daily_bars")
    tables = write_tables(
        resolve_output_folder(spark, out_dir),
        {
            "complete": deliveries.filter_complete_rows(feed),
            "incomplete": deliveries.find_incomplete_rows(feed),
        },
    )
    flagged = deliveries.add_recovered_flag(tables["incomplete"], tables["complete"])
    return flagged.select(
        "ingest_seq", *BAR_SERIES.columns, "missing_columns", "recovered"
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all complete deliveries, numbered in arrival order. Any extract can be rebuilt from this history."""
    complete = deliveries.filter_complete_rows(read_feed(spark, data_dir, "daily_bars"))
    return deliveries.add_arrival_numbers(complete).select(
        "ingest_seq", *BAR_COLUMNS, "batch_no", "arrival_no"
    )


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest complete delivery per symbol and day, and number the bars in time order."""
    return deliveries.add_bar_number(
        deliveries.get_latest_bars(read_feed(spark, data_dir, "daily_bars"))
    )


def sort_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_files: int | None = None,
) -> DataFrame:
    """Export all daily bars with their `bar_no` to the `bars` table, range-partitioned by symbol and sorted by time.

    Each symbol is in exactly one file, and the files' symbol ranges do not overlap. The `files` table lists the
    ranges for readers that fetch individual files.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    numbered = deliveries.add_bar_number(
        range_partition_by_key(inputs.bars(spark, data_dir), n_files=n_files)
    )
    bars = write_table(
        output_dir / "bars", numbered.sortWithinPartitions(*BAR_SERIES.columns)
    )
    write_table(output_dir / "files", get_file_ranges(bars))
    return bars


def ingest_bar_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the downloaded intraday files into the `bars` table, and write malformed lines to `quarantine`."""
    with while_cached(
        bar_files.parse_lines(read_feed(spark, data_dir, "bar_files"))
    ) as lines:
        bars = range_partition_by_key(
            bar_files.winning_bars(lines), bar_files.INTRADAY_BARS
        )
        tables = {"bars": bars, "quarantine": bar_files.bad_lines(lines)}
        return write_tables(resolve_output_folder(spark, out_dir), tables)["bars"]


def resample_bars(
    spark: SparkSession, data_dir: str, bar_sizes: Sequence[str] = ("30m", "1h", "1d")
) -> DataFrame:
    """Aggregate individual trades into bars at each of `bar_sizes`."""
    return resample.bars_at_sizes(read_feed(spark, data_dir, "ticks"), bar_sizes)


def resample_calendar_bars(
    spark: SparkSession, data_dir: str, bar_sizes: Sequence[str] = ("1wk", "1mo")
) -> DataFrame:
    """Roll up unadjusted daily bars into weekly and monthly bars, including partial periods."""
    return resample.roll_up(inputs.bars(spark, data_dir), bar_sizes)


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's full history, back-adjusted for splits and dividends, along with the adjustment factor."""
    return adjust_for_actions(
        inputs.bars(spark, data_dir), read_feed(spark, data_dir, "corporate_actions")
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries in which the provider revised a previously delivered bar."""
    return deliveries.find_revisions(read_feed(spark, data_dir, "daily_bars"))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of missing trading days. These need backfilling, as row-based indicator windows would skip them."""
    feeds = (
        read_feed(spark, data_dir, name)
        for name in ("daily_bars", "instruments", "market_holidays")
    )
    return quality.find_missing_sessions(*feeds)


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per symbol how many delivered rows remain after cleaning, and whether that is enough for training."""
    feeds = (read_feed(spark, data_dir, name) for name in ("daily_bars", "instruments"))
    return quality.build_quality_report(*feeds, min_bars=MIN_BARS_TO_TRAIN)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct symbols and bars fetched each month, and the cumulative count of distinct bars."""
    return quality.estimate_monthly_coverage(read_feed(spark, data_dir, "daily_bars"))
