"""Schemas, readers and writers for the raw feeds.

Each feed is stored in the data directory as `<name>.parquet`, either a single file or a directory. A feed with a `ts`
column may be partitioned by date, e.g. `ts_year=2025/ts_month=3`, enabling partition pruning for time-range reads.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, day, isnull, lit, month, xxhash64, year
from pyspark.sql.types import StructType

from tickloom.folders import Folder
from tickloom.validation import require_columns

SCHEMAS = {
    "daily_bars": (
        "ingest_seq bigint, batch_id bigint, fetched_at timestamp_ntz, symbol string, ts timestamp_ntz, "
        "open_price double, high_price double, low_price double, close_price double, volume bigint"
    ),
    "ticks": (
        "trade_id bigint, symbol string, ts timestamp_ntz, price double, quantity bigint, received_at timestamp_ntz"
    ),
    "bar_files": (
        "file_id bigint, symbol string, bar_size string, chunk_start timestamp_ntz, chunk_end timestamp_ntz, "
        "fetched_at timestamp_ntz, body string"
    ),
    "corporate_actions": "action_id bigint, symbol string, ts timestamp_ntz, dividend double, split_ratio double",
    "instruments": (
        "symbol string, long_name string, venue string, trades_weekends boolean, asset_class string, "
        "sector string, profile_text string"
    ),
    "market_holidays": "venue string, closed_on date, holiday_name string",
    "load_requests": (
        "request_id bigint, requested_at timestamp_ntz, symbol string, lookback string, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, max_chunk_days int, auto_adjust boolean, use_cache boolean, force_refresh boolean"
    ),
    "realized_returns": "symbol string, ts timestamp_ntz, ret double",
    "model_runs": (
        "run_id bigint, model string, symbol string, positive_label int, registered_at timestamp_ntz, notes string"
    ),
    "model_signals": "signal_seq bigint, run_id bigint, ts timestamp_ntz, exposure double",
    "model_labels": "run_id bigint, ts timestamp_ntz, true_label int",
}

# Date partition levels, outermost first. A feed uses the first one, two or all three.
DATE_LEVELS = {"year": year, "month": month, "day": day}


def _get_feed_path(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    since: Column | None = None,
    through: Column | None = None,
) -> DataFrame:
    """Read a raw feed, optionally filtering `ts` to the inclusive range from `since` to `through`.

    Each bound is a literal or a scalar subquery. A bound that evaluates to null matches no rows and prunes all
    date partitions.
    """
    df = _get_feed_path(spark, data_dir, name).read_parquet(SCHEMAS[name])
    levels = _get_partition_levels(df)
    for bound, compare in ((since, operator.ge), (through, operator.le)):
        if bound is not None:
            df = df.filter(compare(col("ts"), bound))
            if levels:
                df = df.filter(
                    compare(
                        _partition_key_from_columns(levels),
                        _partition_key_from_timestamp(bound, levels),
                    )
                )
    return _drop_partition_columns(df) if levels else df


def iter_partition_start_times(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[datetime]:
    """Yield the start time of each leaf date partition, latest first. Directories are listed lazily."""

    def walk_partitions(
        folder: Folder, date_parts: tuple[int, ...]
    ) -> Iterator[datetime]:
        entries = (entry.partition("=") for entry in folder.entries())
        partition_dirs = {
            int(n): f"{column}={n}"
            for column, _, n in entries
            if column.startswith("ts_") and n.isdigit()
        }
        for value in sorted(partition_dirs, reverse=True):
            yield from walk_partitions(
                folder / partition_dirs[value], (*date_parts, value)
            )
        if date_parts and not partition_dirs:
            yield datetime.min.replace(**dict(zip(DATE_LEVELS, date_parts)))

    return walk_partitions(_get_feed_path(spark, data_dir, name), ())


def get_feed_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[int, int]:
    """Return a feed's size in bytes and last-modified time, to detect changes without reading any files."""
    location = _get_feed_path(spark, data_dir, name)
    return location.size(), location.last_modified()


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a feed as a stream, with up to `files_per_batch` new files per micro-batch."""
    location = _get_feed_path(spark, data_dir, name)
    if location.is_file():
        # The file stream source requires a directory or glob, so use a glob that matches only this file.
        location = _get_feed_path(spark, data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _drop_partition_columns(reader.parquet(location.path))


def append_by_date(
    df: DataFrame, data_dir: str, name: str, grain: str = "year"
) -> None:
    """Append rows to a feed partitioned by `year`, `month` or `day`, creating it if needed.

    `grain` must match any existing partitioning. Within a partition, each new file holds a sorted range of symbols,
    enabling data skipping when filtering by symbol. A high-volume date or symbol is split across files as needed.
    """
    location = _get_feed_path(df.sparkSession, data_dir, name)
    columns = StructType.fromDDL(SCHEMAS[name]).names
    levels = _validate_partition_levels(location, name, grain)
    require_columns(df, columns, "feed")
    partition_columns = {f"ts_{level}": DATE_LEVELS[level]("ts") for level in levels}
    sort_keys = [
        *partition_columns,
        *(column for column in ("symbol", "run_id") if column in columns),
        "ts",
        columns[0],
    ]
    partitioned = (
        df.select(*columns)
        .withColumns(partition_columns)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    location.save_parquet(partitioned, list(partition_columns), append=True)


def backfill_by_date(
    df: DataFrame, data_dir: str, name: str, grain: str = "year"
) -> None:
    """Append the rows of `df` that are missing from the feed, respecting duplicate counts.

    Writes through `append_by_date` and can resume an interrupted copy. Per-partition checksums are compared first,
    so only rows in mismatched partitions are shuffled and compared.
    """
    location = _get_feed_path(df.sparkSession, data_dir, name)
    columns = StructType.fromDDL(SCHEMAS[name]).names
    if (
        location.exists()
        and (existing_feed := location.read_parquet(SCHEMAS[name])).inputFiles()
    ):
        levels = _validate_partition_levels(location, name, grain)
        require_columns(df, columns, "feed")
        df = df.select(*columns)
        partition_key = _partition_key_from_timestamp(col("ts"), levels)
        checksum = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)")
        signed_checksums = df.select(
            partition_key.alias("folder"), checksum.alias("sum")
        ).union(existing_feed.select(partition_key, -checksum))
        # Safe to collect: there is at most one row per date partition.
        mismatched_keys = [
            key
            for key, checksum_diff in signed_checksums.groupBy("folder")
            .sum("sum")
            .collect()
            if checksum_diff
        ]
        if not mismatched_keys:
            return
        existing_rows = existing_feed.filter(
            _is_in_partitions(_partition_key_from_columns(levels), mismatched_keys)
        ).select(*columns)
        df = df.filter(_is_in_partitions(partition_key, mismatched_keys)).exceptAll(
            existing_rows
        )
    append_by_date(df, data_dir, name, grain)


def _is_in_partitions(partition_key: Column, values: Sequence[int | None]) -> Column:
    return partition_key.isin(*values) | (partition_key.isNull() & lit(None in values))


def _validate_partition_levels(location: Folder, name: str, grain: str) -> list[str]:
    if grain not in DATE_LEVELS or "ts" not in StructType.fromDDL(SCHEMAS[name]).names:
        raise ValueError(
            f"only a feed with a ts can be laid out, by {', '.join(DATE_LEVELS)}; not {name} by {grain!r}"
        )
    levels = list(DATE_LEVELS)[: list(DATE_LEVELS).index(grain) + 1]
    if (
        location.exists()
        and (existing_feed := location.read_parquet(SCHEMAS[name])).inputFiles()
    ):
        if _get_partition_levels(existing_feed) != levels:
            raise ValueError(f"{location.path} is not laid out by {grain}")
    return levels


def _get_partition_levels(df: DataFrame) -> list[str]:
    return [level for level in DATE_LEVELS if f"ts_{level}" in df.columns]


def _partition_key_from_columns(levels: Sequence[str]) -> Column:
    return _encode_date_parts([col(f"ts_{level}") for level in levels])


def _partition_key_from_timestamp(timestamp: Column, levels: Sequence[str]) -> Column:
    return _encode_date_parts([DATE_LEVELS[level](timestamp) for level in levels])


def _encode_date_parts(date_parts: Sequence[Column]) -> Column:
    return sum(
        part * 100**position for position, part in enumerate(reversed(date_parts))
    )


def _drop_partition_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(f"ts_{level}" for level in DATE_LEVELS))
