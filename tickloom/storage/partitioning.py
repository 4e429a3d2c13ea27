"""Partitioning schemes for incrementally updated tables, which limit how much data a batch reads and rewrites."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, left, lit, pmod, translate

from tickloom.functions.periods import BarSize

# Overrides for the period and bucket count of new tables. Existing tables keep the values from their first write.
PERIOD_SETTING = "spark.tickloom.partitionPeriod"
BUCKETS_SETTING = "spark.tickloom.symbolBuckets"

# Without those overrides, the number of shuffle partitions serves as a proxy for data volume.
_TASKS_FOR_MONTHS = 1000
_TASKS_FOR_DAYS = 10_000
_TASKS_PER_BUCKET = 125

# Small enough for a task to sort in memory, and large enough to produce well-sized files.
BARS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: by `ts` truncated to `period` (a bar size), by a hash of the `hashed` column, both, or neither.

    New bars touch only the latest period, and a symbol's history stays within one bucket.
    """

    period: str | None = None
    hashed: str | None = None
    n_buckets: int = 8

    def as_set_in(self, spark: SparkSession) -> Partitioning:
        """Return a copy with its granularity taken from the session config, or else the shuffle partition count."""
        period = self.period
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if (
            period
            and BarSize.parse(period).unit == "mo"
            and n_tasks >= _TASKS_FOR_MONTHS
        ):
            period = "1d" if n_tasks >= _TASKS_FOR_DAYS and not self.hashed else "1mo"
        n_buckets = spark.conf.get(
            BUCKETS_SETTING, str(max(self.n_buckets, n_tasks // _TASKS_PER_BUCKET))
        )
        return replace(
            self,
            period=period and spark.conf.get(PERIOD_SETTING, period),
            n_buckets=int(n_buckets),
        )

    def name(self) -> Column:
        """Return an expression for a row's partition name, such as `20250101T0000_3`."""
        return (
            concat_ws("_", *self._levels().values()) if self._levels() else lit("all")
        )

    def matching(self, partitions: Iterable[str], df: DataFrame) -> set[str]:
        """Prune `partitions` to those that may contain rows of `df`, based on the partitioning columns it has."""
        levels = {
            i: level
            for i, (column, level) in enumerate(self._levels().items())
            if column in df.columns
        }
        # Safe to collect: the result is bounded by the number of periods and buckets.
        distinct_values = {
            tuple(values) for values in df.select(*levels.values()).distinct().collect()
        }
        return {
            name
            for name in partitions
            if tuple(name.split("_")[i] for i in levels) in distinct_values
        }

    def _levels(self) -> dict[str, Column]:
        levels = {}
        if self.period:
            start = BarSize.parse(self.period).start_of(col("ts"))
            levels["ts"] = translate(left(start.cast("string"), lit(16)), " -:", "T")
        if self.hashed:
            levels[self.hashed] = pmod(F.hash(self.hashed), self.n_buckets).cast(
                "string"
            )
        return levels


BY_DAY = Partitioning("1d")
BY_MONTH = Partitioning("1mo")
BY_YEAR = Partitioning("12mo")
BY_SYMBOL = Partitioning(hashed="symbol")
BY_YEAR_AND_SYMBOL = Partitioning("12mo", "symbol")
