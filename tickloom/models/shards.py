"""Training data cached on the executors as NumPy blocks for iterative model fitting.

Each pass is one Spark job: every task reduces its shard to a vector whose length depends only on the model,
and the vectors are summed. Shards are cached with their lineage, so Spark can recompute a lost shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickloom.folders import materialize, while_cached
from tickloom.functions.series import BAR_SERIES

# Below the minimum, task overhead dominates; above the maximum, recomputing a lost shard takes too long.
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 10_000, 250_000
USUAL_SHARDS = 8

# Above this many shards, vectors are pre-aggregated on the executors before being collected.
MAX_COLLECTED_VECTORS = 64

# The equivalent limit per slice. A fit processes hundreds of slices, and each vector holds a full training state.
MAX_COLLECTED_PER_SLICE = 4

_PACKED = "doubles binary"


def _pack(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doubles": [values.astype(float, copy=False).tobytes()]})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(cell.as_buffer()) for batch in batches for cell in batch.column(0)
    )


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a matrix of doubles, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Apply `func` to each Arrow batch of `columns` as a matrix, producing one double per row."""

    @arrow_udf("double")
    def apply(inputs: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(inputs.flatten())))

    return apply(struct(*columns))


def get_shard_count(n_rows: int, min_rows: int = MIN_SHARD_ROWS) -> int:
    """Return `USUAL_SHARDS`, adjusted to respect the shard size limits.

    Sharding affects the result of a seeded fit, so the count must not depend on the cluster.
    """
    return max(
        math.ceil(n_rows / MAX_SHARD_ROWS),
        min(USUAL_SHARDS, math.ceil(n_rows / min_rows)),
    )


def shuffle_into_shards(
    rows: DataFrame, columns: Sequence[str], n_shards: int
) -> DataFrame:
    """Shuffle `columns` into balanced shards, in a pseudorandom order determined only by their values and the bar key."""
    return _repartition_by_hash(_add_shuffle_hash(rows, columns), n_shards)


def _add_shuffle_hash(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    key_columns = [name for name in BAR_SERIES.columns if name in rows.columns]
    return rows.select(*columns, xxhash64(*key_columns, *columns).alias("_draw"))


def _repartition_by_hash(hashed_df: DataFrame, n_shards: int) -> DataFrame:
    return (
        hashed_df.repartition(n_shards, "_draw")
        .sortWithinPartitions("_draw")
        .drop("_draw")
    )


@dataclass(frozen=True)
class Shards:
    """A dataset of at most `count` shards, each a sequence of matrices with `width` columns.

    `sum` collects at most `n_collected` vectors to the driver.
    """

    packed: DataFrame
    count: int
    width: int
    n_collected: int

    def encoded(self, encode: Callable[[list[np.ndarray]], bytes]) -> DataFrame:
        """Apply `encode` to the blocks of each non-empty shard, returning one row per shard."""
        width = self.width

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if blocks := [block.reshape(-1, width) for block in _unpack(batches)]:
                yield pa.record_batch({"encoded": [encode(blocks)]})

        return self.packed.mapInArrow(encode_partition, "encoded binary")

    def sum(self, work: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray:
        """Apply `work` to each shard's blocks and sum the resulting vectors, always in shard order."""
        width = self.width

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _pack(work(block.reshape(-1, width) for block in _unpack(batches)))

        return _sum_vectors(
            self.packed.mapInArrow(reduce_partition, _PACKED),
            self.count,
            self.n_collected,
        )


def _sum_vectors(vectors_df: DataFrame, n_vectors: int, n_collected: int) -> np.ndarray:
    def sum_group(group: pa.Table) -> pa.Table:
        total = np.sum(list(_unpack(group.sort_by("number").to_batches())), axis=0)
        return pa.table({"doubles": [total.tobytes()], "number": group["group"][:1]})

    partial_sums_df = vectors_df.withColumn("number", spark_partition_id())
    while n_vectors > n_collected:
        n_vectors = math.ceil(n_vectors / MAX_COLLECTED_VECTORS)
        grouped_df = partial_sums_df.withColumn(
            "group", col("number") % n_vectors
        ).repartition(n_vectors, "group")
        partial_sums_df = grouped_df.groupBy("group").applyInArrow(
            sum_group, f"{_PACKED}, number int"
        )
    sorted_rows = sorted(partial_sums_df.collect(), key=lambda row: row.number)
    return np.sum([np.frombuffer(row.doubles) for row in sorted_rows], axis=0)


def _pack_partitions(rows: DataFrame) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack(to_matrix(batch.columns)) for batch in batches if batch.num_rows)

    return rows.mapInArrow(pack_batches, _PACKED)


@contextmanager
def sharded(
    rows: DataFrame, n_shards: int, n_collected: int | None = None
) -> Iterator[Shards]:
    """Yield all columns of `rows` as shards, cached for the duration of the context."""
    with while_cached(_pack_partitions(rows.coalesce(n_shards))) as packed_df:
        yield Shards(
            packed_df, n_shards, len(rows.columns), n_collected or MAX_COLLECTED_VECTORS
        )


@contextmanager
def sharded_with_sum(
    rows: DataFrame, n_shards: int, work: Callable[[Iterator[np.ndarray]], np.ndarray]
) -> Iterator[tuple[Shards, np.ndarray]]:
    """Like `sharded`, but also yield an initial `Shards.sum`. `work` runs during packing, which saves a pass."""
    schema = pa.schema({"doubles": pa.binary(), "vector": pa.binary()})

    def pack_and_reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [to_matrix(batch.columns) for batch in batches if batch.num_rows]
        yield from (
            pa.record_batch([[block.tobytes()], [None]], schema=schema)
            for block in blocks
        )
        yield pa.record_batch(
            [[None], [work(iter(blocks)).astype(float).tobytes()]], schema=schema
        )

    with while_cached(
        rows.coalesce(n_shards).mapInArrow(pack_and_reduce, f"{_PACKED}, vector binary")
    ) as combined_df:
        packed_df, vectors_df = (
            combined_df.select(col(name).alias("doubles")).dropna()
            for name in schema.names
        )
        shards = Shards(packed_df, n_shards, len(rows.columns), MAX_COLLECTED_VECTORS)
        yield shards, _sum_vectors(vectors_df, n_shards, MAX_COLLECTED_VECTORS)


@contextmanager
def sliced(
    rows: DataFrame, columns: Sequence[str], n_slices: int, n_shards: int
) -> Iterator[list[Shards]]:
    """Yield `columns` as disjoint slices of `n_shards` shards each, cached for the duration of the context.

    Rows are shuffled deterministically, as in `shuffle_into_shards`. With multiple slices, each is first written to
    its own partition directory, so computing or recomputing one slice does not read the others.
    """
    hashed_df = _add_shuffle_hash(rows, columns)
    slice_dfs = (
        _materialize_slices(hashed_df, n_slices, n_shards)
        if n_slices > 1
        else [_pack_partitions(_repartition_by_hash(hashed_df, n_shards))]
    )
    with ExitStack() as stack:
        cached_dfs = (
            stack.enter_context(while_cached(packed_df)) for packed_df in slice_dfs
        )
        yield [
            Shards(packed_df, n_shards, len(columns), MAX_COLLECTED_PER_SLICE)
            for packed_df in cached_dfs
        ]


def _materialize_slices(
    hashed_df: DataFrame, n_slices: int, n_shards: int
) -> list[DataFrame]:
    """Return the packed shards of each slice. Rows are shuffled once; later shuffles move only whole blocks."""
    target_partition = pmod("_draw", lit(n_slices)).cast("int") * n_shards + pmod(
        F.hash("_draw"), lit(n_shards)
    )
    partitioned_df = (
        hashed_df.repartitionById(n_slices * n_shards, target_partition)
        .sortWithinPartitions("_draw")
        .drop("_draw")
    )
    partition_id = spark_partition_id()
    block_id = monotonically_increasing_id()
    id_columns = {
        "_slice": floor(partition_id / n_shards),
        "_shard": partition_id % n_shards,
        "_block": block_id,
    }
    materialized_df = materialize(
        _pack_partitions(partitioned_df).withColumns(id_columns), ["_slice"]
    )
    slice_dfs = (
        materialized_df.filter(col("_slice") == slice_id).repartitionById(
            n_shards, "_shard"
        )
        for slice_id in range(n_slices)
    )
    return [
        slice_df.sortWithinPartitions("_block").select("doubles")
        for slice_df in slice_dfs
    ]
