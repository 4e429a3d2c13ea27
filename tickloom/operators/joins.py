"""Helpers for joining on skewed keys and for joining a small batch against a large table."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    lit,
    month,
    pmod,
    sequence,
    when,
    xxhash64,
    year,
)

from tickloom.functions.periods import time_literal
from tickloom.functions.series import SeriesSpec
from tickloom.operators.long_series import find_chunk_boundaries

# Keys are broadcast as 8-byte hashes, so this bounds the broadcast size regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000

_SALT = "_salt"


def salted_lookup_join(
    df: DataFrame, series: SeriesSpec, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Inner or left join `df` to `lookup_df`, which must have at most one row per series.

    Rows with a skewed key are salted across all shuffle partitions, and only their lookup rows are replicated.
    """
    keys = list(series.keys)
    boundaries = find_chunk_boundaries(df, series)
    if not boundaries.positions:
        return df.join(lookup_df, keys, how)
    n_salts = when(
        boundaries.is_cut(),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    ).otherwise(1)
    salted_df = df.withColumn(_SALT, pmod(F.hash(*series.order), n_salts))
    replicated_df = lookup_df.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def fan_out_join(
    left_df: DataFrame, series: SeriesSpec, right_df: DataFrame, matches_per_row: int
) -> DataFrame:
    """Inner join on the keys of `series`, where each row of `left_df` matches many rows of `right_df`.

    Adaptive query execution cannot predict this fan-out, so a series that will become long is salted by chunk, and
    only its rows in `right_df` are replicated. `matches_per_row` is an estimate that affects only the query plan.
    """
    keys = list(series.keys)
    boundaries = find_chunk_boundaries(left_df, series, matches_per_row)
    if not boundaries.positions:
        return left_df.join(right_df, keys)
    salted_df = boundaries.add_piece(left_df, _SALT)
    # Safe to broadcast: there are at most two salt values per chunk boundary.
    salts_df = broadcast(
        salted_df.filter(boundaries.is_cut()).select(*keys, _SALT).distinct()
    )
    return salted_df.join(
        right_df.join(salts_df, keys, "left").fillna({_SALT: 0}), [*keys, _SALT]
    ).drop(_SALT)


@dataclass(frozen=True)
class KeyPrefilter:
    """Filter that keeps rows matching the `in_time` predicate and, if `wanted` is set, whose `hashed` key is in it."""

    in_time: Column
    hashed: Column
    wanted: DataFrame | None

    def __call__(self, df: DataFrame) -> DataFrame:
        df = df.filter(self.in_time)
        return (
            df
            if self.wanted is None
            else df.join(self.wanted, self.hashed == col("_wanted"), "left_semi")
        )

    def rest(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that this filter excludes."""
        if self.wanted is None:
            return df.filter(~self.in_time.eqNullSafe(True))
        return df.join(
            self.wanted, when(self.in_time, self.hashed) == col("_wanted"), "left_anti"
        )


def build_key_prefilter(
    df: DataFrame, keys: Sequence[str], by_month: bool = False
) -> KeyPrefilter:
    """Build a shuffle-free filter that keeps all rows whose `keys` appear in `df`, possibly with false positives.

    If `ts` is a key, the filter keeps the time range of `df` within each year, so one old correction does not force
    a scan of everything since; Parquet statistics skip the rest. If `df` is small enough to broadcast, key hashes
    are also compared. `by_month` hashes `ts` at month granularity, so much larger inputs fit the broadcast limit.
    """
    key_hash = xxhash64(
        *(
            year(key) * 12 + month(key) if by_month and key == "ts" else key
            for key in keys
        )
    )
    hashes_df = df.select(key_hash.alias("_wanted"))
    hashes_df, count_expr = (
        (hashes_df.distinct(), count_distinct(key_hash))
        if by_month
        else (hashes_df, F.count("*"))
    )
    if "ts" in keys:
        yearly_stats = (
            df.groupBy(year("ts")).agg(count_expr, F.min("ts"), F.max("ts")).collect()
        )
        range_filters = (
            col("ts").between(time_literal(min_ts), time_literal(max_ts))
            for _, _, min_ts, max_ts in yearly_stats
            if min_ts
        )
        n_hashes = sum(count for _, count, _, _ in yearly_stats)
        time_filter = reduce(operator.or_, range_filters, lit(False))
    else:
        n_hashes = df.agg(count_expr).first()[0]
        time_filter = lit(True)
    return KeyPrefilter(
        time_filter,
        key_hash,
        broadcast(hashes_df) if n_hashes <= MAX_BROADCAST_KEYS else None,
    )
