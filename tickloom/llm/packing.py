"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Groups of pieces are packed in parallel using best-fit decreasing. Nearly full bins are finalized; the rest are merged
up a tree, where each node packs its children's bins as items. Packing uses only item ids and lengths, so tokens are
shuffled at most once.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.folders import materialize
from tickloom.llm.columns import temp_column_name
from tickloom.llm.ragged import RaggedArray, sizes_to_bounds, iter_chunks, concat_ranges
from tickloom.llm.shipping import broadcast_with_code
from tickloom.llm.tokenization import ENCODE_CHUNK_BYTES, Tokenizer, sanitize_utf8
from tickloom.validation import require_columns, require_positive

SEQUENCE_TOKENS = 2048

_PIECE = ("piece", "start", "length", "ids")
# Output schema of one tree level. A bin's id is its first item's id; that row holds `open_length` if the bin is open.
_PLACEMENT = "item long, bin long, offset long, node long, open_length long"


@dataclass(frozen=True)
class PackingConfig:
    """The sequence `capacity` and the settings of the merge tree used for packing.

    - `group_items`: approximate maximum number of items a task packs at once. Larger groups waste less space.
    - `nearly_full`: fill ratio at which a bin is finalized.
    - `fan_in`: number of children per node. Each passes up at most `group_items / fan_in` of its emptiest bins and
      finalizes the rest. Best fit leaves at most one bin half empty, so few bins can be merged anyway.
    """

    capacity: int = SEQUENCE_TOKENS
    group_items: int = 1 << 16
    nearly_full: float = 0.99
    fan_in: int = 16

    def __post_init__(self):
        require_positive(capacity=self.capacity, group_items=self.group_items)
        if not (0 < self.nearly_full <= 1 and 2 <= self.fan_in <= self.group_items):
            raise ValueError(
                "need nearly_full in (0, 1] and a fan_in from 2 to group_items"
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and return one row per piece of at most `capacity` tokens.

    `text` is replaced by `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` (packed
    little-endian uint32). Only a document's first piece can be shorter than `capacity`. Null and empty texts yield
    just `eos_id`, and duplicate rows are tokenized separately. Very long texts are encoded in chunks, so a task needs
    little memory beyond copies of the text and its token ids. No shuffle is required.
    """
    require_columns(docs, ["text"], "document")
    require_positive(capacity=capacity)
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)

    @arrow_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def tokenize_and_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches, ENCODE_CHUNK_BYTES):
            yield _split_into_pieces(
                broadcast_tokenizer.value.encode(texts), eos_id, capacity
            )

    pieces_col = temp_column_name()
    tokenized = docs.withColumn(
        pieces_col, tokenize_and_split(sanitize_utf8("text"))
    ).drop("text", *_PIECE)
    # With plain `inline`, Spark would add a filter for empty arrays, which would tokenize every text a second time.
    return tokenized.select("*", inline_outer(pieces_col)).drop(pieces_col)


def pack_sequences(
    items: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, packing rows contiguously into sequences by `length`.

    Every row is assigned, including duplicates. A null length is treated as 0; a negative length or one above the
    capacity raises `ValueError`. Tie-breaking between rows of equal length depends on the input partitioning. Every
    tree level is materialized, so the result is stable across task retries.
    """
    require_columns(items, ["length"], "item")
    item_id_col = temp_column_name()
    placement_col = temp_column_name()
    items_with_id = materialize(
        items.withColumn(item_id_col, monotonically_increasing_id())
    )
    item_lengths = items_with_id.select(
        col(item_id_col).alias("item"),
        coalesce(col("length").cast("long"), lit(0)).alias("length"),
    )
    length = col("length")
    is_short = length < packing.capacity
    n_short, n_invalid = item_lengths.agg(
        count_if(is_short), count_if(~length.between(0, packing.capacity))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} items have a length outside 0..{packing.capacity}"
        )

    placements = _pack_hierarchically(
        item_lengths.filter(is_short),
        max(1, math.ceil(n_short / packing.group_items)),
        packing,
    )
    joined = items_with_id.join(
        placements.select(
            col("item").alias(item_id_col), struct("bin", "offset").alias(placement_col)
        ),
        item_id_col,
        "left",
    )
    # Full-length items skip the merge tree, so they have no placement and each gets its own sequence.
    sequence_id = coalesce(col(placement_col)["bin"], item_id_col)
    offset = coalesce(col(placement_col)["offset"], lit(0))
    return joined.withColumns({"sequence_id": sequence_id, "offset": offset}).drop(
        item_id_col, placement_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `length`, `ids` and attention boundary `offsets`."""
    require_columns(packed, ["sequence_id", "offset", "length", "ids"], "piece")
    pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["offset"].alias("offsets"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in order using best fit. Return each item's bin id (the index of the bin's first item) and offset."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bin_ids = []
    offsets = []
    for item, length in enumerate(lengths):
        free_size, bin_id = capacity, item
        if (best_index := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
    return bin_ids, offsets


def _split_into_pieces(token_ids: RaggedArray, eos_id: int, capacity: int) -> pa.Array:
    ids = np.insert(token_ids.values.astype("<u4"), token_ids.bounds[1:], eos_id)
    doc_lengths = token_ids.sizes + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stops = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(stops, capacity)
    piece_bytes = (
        RaggedArray(ids, sizes_to_bounds(lengths)).to_binary().cast(pa.binary())
    )
    pieces = pa.StructArray.from_arrays(
        [piece_indices.astype(np.int32), stops - lengths, lengths, piece_bytes], _PIECE
    )
    return pa.ListArray.from_arrays(sizes_to_bounds(piece_counts), pieces)


def _pack_hierarchically(
    items: DataFrame, n_nodes: int, packing: PackingConfig
) -> DataFrame:
    """Pack items up the merge tree, then resolve each item's final `bin` and cumulative `offset` from the root down."""
    levels = [
        _pack_nodes(items.withColumn("node", pmod(xxhash64("item"), n_nodes)), packing)
    ]
    while n_nodes > 1:
        n_nodes = math.ceil(n_nodes / packing.fan_in)
        open_bins = (
            levels[-1]
            .selectExpr("item", "open_length AS length", f"node % {n_nodes} AS node")
            .dropna()
        )
        levels.append(_pack_nodes(open_bins, packing))

    placements = levels.pop().select("item", "bin", "offset")
    for child_level in reversed(levels):
        joined = child_level.join(
            placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        )
        offset = col("offset") + coalesce("outer_offset", lit(0))
        placements = joined.select(
            "item", coalesce("outer_bin", "bin").alias("bin"), offset.alias("offset")
        )
    return placements


def _pack_nodes(items: DataFrame, packing: PackingConfig) -> DataFrame:
    def pack_node(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        bin_ids, offsets = pack_best_fit(lengths.tolist(), packing.capacity)
        bin_lengths = np.bincount(bin_ids, lengths, len(group)).astype(np.int64)
        bins = np.unique(bin_ids)
        emptiest_bins = bins[
            np.argsort(bin_lengths[bins], kind="stable")[
                : packing.group_items // packing.fan_in
            ]
        ]
        is_final = np.ones(len(group), bool)
        is_final[emptiest_bins] = (
            bin_lengths[emptiest_bins] >= packing.nearly_full * packing.capacity
        )
        placement = {
            "item": group["item"],
            "bin": group["item"].take(bin_ids),
            "offset": offsets,
            "node": group["node"],
        }
        return pa.table(
            {**placement, "open_length": pa.array(bin_lengths, mask=is_final)}
        )

    # An explicit partition count stops adaptive query execution (AQE) from coalescing these small partitions.
    n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        items.repartition(n_partitions, "node")
        .groupBy("node")
        .applyInArrow(pack_node, _PLACEMENT)
    )
