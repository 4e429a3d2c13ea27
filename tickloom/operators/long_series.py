"""Skew-tolerant window operations for series that may be too long for a single task.

A series of bars is bounded by the calendar, so a plain window per symbol is safe. Trades, deliveries and
requests have no such bound: one key may hold a third of the table. These operators split such a series into
consecutive chunks, process the chunks in parallel, and give each chunk the context it needs from the others.
Results do not depend on the chunk boundaries, and series of normal length are not split.

A series is considered long from about `spark.tickloom.longSeriesRows` rows, and chunks are a quarter of that size.
Both scale with the table when necessary, to keep the number of boundaries at about 256 or two per shuffle
partition, whichever is larger. That limit depends on configuration, not on data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    get,
    greatest,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tickloom.folders import materialize, while_cached
from tickloom.functions.metrics import as_indicator
from tickloom.functions.reshape import alias_columns
from tickloom.functions.series import SeriesSpec

LONG_SERIES_ROWS_CONF = "spark.tickloom.longSeriesRows"
DEFAULT_LONG_SERIES_ROWS = 100_000

# Requiring several sampled rows per series and per chunk reduces sampling variance.
_SAMPLES_PER_LONG_SERIES = 16
_SAMPLES_PER_CHUNK = 4

_CHUNK_COLUMN = "_piece"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

SeriesTransform = Callable[[DataFrame, SeriesSpec], DataFrame]


@dataclass(frozen=True)
class ChunkBoundaries:
    """Split points for long series: the ascending `positions` as JSON, and the hashes of those series' keys."""

    series: SeriesSpec
    positions: Sequence[str] = ()
    key_hashes: Sequence[int] = ()

    def is_cut(self) -> Column:
        """Return a predicate that matches rows whose series is split into chunks."""
        return xxhash64(*self.series.keys).isin(*self.key_hashes)

    def add_piece(self, df: DataFrame, name: str = _CHUNK_COLUMN) -> DataFrame:
        """Add each row's chunk ID by binary search: the number of boundaries at or before it, or 0 if not chunked."""
        boundaries_schema = ArrayType(df.select(*self.series.columns).schema)
        position = col("_position")
        chunk_id = col(name)
        search_df = df.withColumns(
            {
                "_position": when(self.is_cut(), struct(*self.series.columns)),
                name: lit(0),
            }
        )
        for bit in reversed(range(len(self.positions).bit_length())):
            midpoints_json = ",".join(self.positions[2**bit - 1 :: 2 ** (bit + 1)])
            midpoint = get(
                from_json(
                    lit(f"[{midpoints_json}]"),
                    boundaries_schema,
                    _JSON_TIMESTAMP_OPTIONS,
                ),
                chunk_id,
            )
            search_df = search_df.withColumn(
                name, 2 * chunk_id + as_indicator(midpoint <= position)
            )
        # `explode` stops the optimizer from inlining the steps, which would double the expression size at each level.
        return search_df.select(*df.columns, explode(array(chunk_id)).alias(name))


def get_max_boundaries(spark: SparkSession) -> int:
    """Return the approximate maximum number of chunk boundaries per table."""
    return max(256, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def find_chunk_boundaries(
    df: DataFrame, series: SeriesSpec, row_weight: int = 1
) -> ChunkBoundaries:
    """Choose chunk boundaries from a small sample of row positions. They are also valid for any subset of `df`.

    Rows are sampled by a hash of their position, so the filter can be pushed down past a deduplication to the scan.
    Boundaries are embedded in later plans as literals, so a retried task assigns every row to the same chunk.
    Each row counts as `row_weight` rows, to account for downstream fan-out.
    """
    long_series_rows = int(
        df.sparkSession.conf.get(LONG_SERIES_ROWS_CONF, str(DEFAULT_LONG_SERIES_ROWS))
    )
    sample_rate = min(1.0, _SAMPLES_PER_LONG_SERIES * row_weight / long_series_rows)
    uniform_hash = pmod(xxhash64(*series.columns), 2**52) / 2**52
    with while_cached(
        df.select(*series.columns).filter(uniform_hash < sample_rate)
    ) as samples:
        n_samples, max_series_samples = (
            samples.groupBy(*series.keys)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        if not n_samples or max_series_samples < _SAMPLES_PER_LONG_SERIES:
            return ChunkBoundaries(series)
        return _boundaries_from_samples(
            samples.filter(
                uniform_hash
                < sample_rate
                * get_max_boundaries(df.sparkSession)
                * _SAMPLES_PER_CHUNK
                / n_samples
            ),
            series,
        )


def _boundaries_from_samples(samples: DataFrame, series: SeriesSpec) -> ChunkBoundaries:
    is_long = count("*").over(series.whole()) >= _SAMPLES_PER_LONG_SERIES
    is_chunk_start = row_number().over(series.ordered()) % _SAMPLES_PER_CHUNK == 0
    sorted_positions = sort_array(collect_list(struct(*series.columns)))
    positions, key_hashes = (
        samples.withColumn("_chosen", is_long & is_chunk_start)
        .filter("_chosen")
        .agg(
            F.transform(
                sorted_positions,
                lambda position: to_json(position, _JSON_TIMESTAMP_OPTIONS),
            ),
            collect_set(xxhash64(*series.keys)),
        )
        .first()
    )
    return ChunkBoundaries(series, positions, key_hashes)


def get_last_rows(df: DataFrame, series: SeriesSpec, n_rows: int) -> DataFrame:
    """Return the last `n_rows` rows of each series. For limits up to 1,000, Spark drops the rest before the shuffle."""
    row_no_desc = row_number().over(series.newest_first())
    return (
        df.withColumn("_from_end", row_no_desc)
        .filter(col("_from_end") <= n_rows)
        .drop("_from_end")
    )


def apply_with_chunking(
    df: DataFrame,
    series: SeriesSpec,
    transform: SeriesTransform,
    chunked_transform: SeriesTransform,
    boundaries: ChunkBoundaries | None = None,
) -> DataFrame:
    """Apply `transform` to normal-length series and `chunked_transform` to long ones, and union the results.

    `chunked_transform` receives the chunk ID as the last series key. Long series are materialized first, so upstream
    cleaning runs once no matter how often `chunked_transform` reads them.
    """
    boundaries = boundaries or find_chunk_boundaries(df, series)
    if not boundaries.positions:
        return transform(df, series)
    long_series_df = chunked_transform(
        materialize(boundaries.add_piece(df.filter(boundaries.is_cut()))),
        series.split_by(_CHUNK_COLUMN),
    )
    return transform(df.filter(~boundaries.is_cut()), series).unionByName(
        long_series_df.drop(_CHUNK_COLUMN)
    )


def apply_with_lookback(
    df: DataFrame,
    series: SeriesSpec,
    lookback: int,
    transform: SeriesTransform,
    boundaries: ChunkBoundaries | None = None,
) -> DataFrame:
    """Apply `transform(df, series)` with chunking. The transform must read at most `lookback` preceding rows.

    Each chunk is padded with copies of the rows that precede it, and this overlap is dropped from the result.
    """

    def transform_chunks(chunked_df: DataFrame, chunk_series: SeriesSpec) -> DataFrame:
        chunk_id = col(_CHUNK_COLUMN)
        last_dependent_chunk = coalesce(
            lead(chunk_id, lookback).over(series.ordered()),
            F.max(chunk_id).over(series.whole()),
        )
        overlap_df = (
            get_last_rows(chunked_df, chunk_series, lookback)
            .withColumn("_last_reader", last_dependent_chunk)
            .filter(col("_last_reader") > chunk_id)
            .select(
                *df.columns,
                explode(sequence(chunk_id + 1, "_last_reader")).alias(_CHUNK_COLUMN),
            )
        )
        padded_df = chunked_df.withColumn("_own", lit(True)).unionByName(
            overlap_df.withColumn("_own", lit(False))
        )
        return transform(padded_df, chunk_series).filter("_own").drop("_own")

    return apply_with_chunking(df, series, transform, transform_chunks, boundaries)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function that ignores nulls, paired with a function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class FrameSpec:
    """A window frame, expressed as one frame within the current row's chunk plus frames over the other chunks."""

    own_piece: Callable[[SeriesSpec], WindowSpec]
    other_pieces: tuple[Callable[[SeriesSpec], WindowSpec], ...]


SUM = MergeableAggregate(F.sum, lambda a, b: coalesce(a + b, a, b))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)
XOR = MergeableAggregate(bit_xor, lambda a, b: coalesce(a.bitwiseXOR(b), a, b))

PRECEDING = FrameSpec(SeriesSpec.before, (SeriesSpec.before,))
CUMULATIVE = FrameSpec(SeriesSpec.so_far, (SeriesSpec.before,))
FOLLOWING = FrameSpec(SeriesSpec.after, (SeriesSpec.after,))
UNBOUNDED = FrameSpec(SeriesSpec.whole, (SeriesSpec.before, SeriesSpec.after))


@dataclass(frozen=True)
class WindowAggregate:
    """The aggregate `fold` of `value` over the frame `reach`: `PRECEDING`, `CUMULATIVE`, `FOLLOWING` or `UNBOUNDED`."""

    fold: MergeableAggregate
    value: Column
    reach: FrameSpec


def add_window_aggregates(
    df: DataFrame,
    series: SeriesSpec,
    aggregates: Mapping[str, WindowAggregate],
    boundaries: ChunkBoundaries | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed within each chunk and merged with the other chunks' partial results."""
    boundaries = boundaries or find_chunk_boundaries(df, series)
    chunk_series = series.split_by(_CHUNK_COLUMN) if boundaries.positions else series
    local_aggs = {
        name: agg.fold.aggregate(agg.value).over(agg.reach.own_piece(chunk_series))
        for name, agg in aggregates.items()
    }
    if not boundaries.positions:
        return df.withColumns(local_aggs)

    chunked_df = boundaries.add_piece(df)
    other_chunks_df = _aggregate_other_chunks(
        chunked_df.filter(boundaries.is_cut()), series, aggregates
    )
    return (
        chunked_df.withColumns(local_aggs)
        # Safe to broadcast: `other_chunks_df` has at most two rows per boundary.
        .join(
            broadcast(other_chunks_df),
            struct(*chunk_series.keys) == col("_piece_id"),
            "left",
        )
        .withColumns(
            {
                name: agg.fold.combine(col(name), col("_rest")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop(_CHUNK_COLUMN, "_piece_id", "_rest")
    )


def _aggregate_other_chunks(
    chunked_df: DataFrame, series: SeriesSpec, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    chunk_order = SeriesSpec(series.keys, (_CHUNK_COLUMN,))
    other_chunk_aggs = {
        name: reduce(
            agg.fold.combine,
            (
                agg.fold.aggregate(col(name)).over(frame(chunk_order))
                for frame in agg.reach.other_pieces
            ),
        )
        for name, agg in aggregates.items()
    }
    return (
        chunked_df.groupBy(*chunk_order.columns)
        .agg(
            *alias_columns(
                {
                    name: agg.fold.aggregate(agg.value)
                    for name, agg in aggregates.items()
                }
            )
        )
        .select(
            struct(*chunk_order.columns).alias("_piece_id"),
            struct(*alias_columns(other_chunk_aggs)).alias("_rest"),
        )
    )
