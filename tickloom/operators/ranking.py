"""Assign globally ordered row indices without shuffling all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from tickloom.folders import materialize

# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
_ROW_BITS = 33


def add_global_row_index(
    df: DataFrame, *order_by: Column | str, name: str = "position"
) -> DataFrame:
    """Add a zero-based global row index, sorted by `order_by`.

    Range partitions are indexed in parallel; only their row counts are shuffled to a single task to compute offsets.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_start_id = shiftleft(shiftright(name, _ROW_BITS), _ROW_BITS)
    n_preceding_rows = F.sum("count").over(Window.orderBy("_range_start")) - col(
        "count"
    )
    offsets = (
        indexed.groupBy(partition_start_id.alias("_range_start"))
        .count()
        .select(
            "_range_start", (n_preceding_rows - col("_range_start")).alias("_shift")
        )
    )
    with_offsets = indexed.join(
        broadcast(offsets), partition_start_id == col("_range_start")
    )
    return with_offsets.withColumn(name, col(name) + col("_shift")).drop(
        "_range_start", "_shift"
    )
