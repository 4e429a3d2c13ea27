"""Partitioning and file layout for series whose length is bounded by the calendar. See `long_series` for others."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tickloom.functions.series import BAR_SERIES, SeriesSpec

# Below the minimum, task overhead dominates. Up to the maximum, even wide rows need little memory to sort or cache.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 20_000, 500_000


def partition_by_series(df: DataFrame, series: SeriesSpec = BAR_SERIES) -> DataFrame:
    """Repartition and sort so that each series is written to one file, in order, without a global sort."""
    return df.repartition(*series.keys).sortWithinPartitions(*series.columns)


def repartition_evenly(
    df: DataFrame, n_rows: int, series: SeriesSpec = BAR_SERIES
) -> DataFrame:
    """Repartition about `n_rows` rows by series key into full waves of tasks, for compute-heavy stages.

    Spark sizes tasks by shuffle bytes, which gives such stages a few long tasks and often a final straggler.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        cores * math.ceil(n_rows / (cores * _MAX_TASK_ROWS)), n_rows // _MIN_TASK_ROWS
    )
    return df.repartition(max(n_tasks, 1), *series.keys)


def range_partition_by_key(
    df: DataFrame, series: SeriesSpec = BAR_SERIES, n_files: int | None = None
) -> DataFrame:
    """Like `partition_by_series`, but each file holds a disjoint key range, so selective reads can skip files.

    Ranges are sampled from `df` to have roughly equal row counts. Without `n_files`, Spark sizes the files.
    """
    return df.repartitionByRange(
        *([n_files] if n_files else []), *series.keys
    ).sortWithinPartitions(*series.columns)


def get_file_ranges(df: DataFrame) -> DataFrame:
    """Return the row count and min/max symbol and timestamp per `file`. `df` must be read directly from storage."""
    agg_funcs = {"first": F.min, "last": F.max}
    bounds = (
        agg_func(name).alias(f"{prefix}_{name}")
        for name in BAR_SERIES.columns
        for prefix, agg_func in agg_funcs.items()
    )
    return df.groupBy(col("_metadata.file_name").alias("file")).agg(
        count("*").alias("n_rows"), *bounds
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
