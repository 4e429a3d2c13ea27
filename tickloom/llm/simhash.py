"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickloom.folders import materialize
from tickloom.llm.bit_slices import cluster_within_buckets
from tickloom.llm.columns import look_up, null_to_empty, temp_column_name
from tickloom.llm.components import find_component_roots
from tickloom.validation import require_columns, require_positive

MAX_BUCKET_ROWS = 2048


def simhash(text: Column | str, shingle_size: int = 3, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash as a long: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A text
    with fewer than `shingle_size` words forms a single shingle. Returns 0 if the text is null or has no words. A task
    uses about 150 bytes of memory per word of its longest text.
    """
    require_positive(shingle_words=shingle_size)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_size, seed) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    radius: int = 3,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return doc_id, text_hash, fingerprint, root and component_id for each row of `docs` (doc_id, text).

    Fingerprints within Hamming distance `radius` are connected, with no false negatives. `root` is the smallest
    fingerprint in a document's connected component, and `component_id` is the smallest doc_id. Fingerprints are
    deduplicated before comparison. `bucket_rows` limits how many a task compares at once and does not affect the result.

    Texts without words have fingerprint 0 and are grouped like any other. Duplicate rows are preserved. Rows with a
    null doc_id are included, but `component_id` is null only if the component has no other doc_id. Other columns are
    ignored.
    """
    require_columns(docs, ["doc_id", "text"], "document")
    text_hash = _text_hash().alias("text_hash")
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    return group_fingerprints(
        materialize(docs.select("doc_id", text_hash, fingerprint)), radius, bucket_rows
    )


def group_fingerprints(
    df: DataFrame, radius: int = 3, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Add `root` and `component_id`, as in `group_near_duplicates`, to materialized (doc_id, fingerprint) rows."""
    require_positive(bucket_rows=bucket_rows)
    if not 0 <= radius < 16:
        raise ValueError(f"the radius must lie in 0..15, not {radius!r}")
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        _build_spanning_edges(
            _assign_buckets(
                fingerprints.dropna(subset="fingerprint"), radius, bucket_rows
            ),
            radius,
        )
    )
    with_roots = look_up(fingerprints, roots, node=col("fingerprint")).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return look_up(
        df,
        look_up(with_roots.drop("first_id"), component_ids, root=col("root")),
        fingerprint=col("fingerprint"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping only the row with the smallest doc_id in each `group_near_duplicates` group.

    Rows are returned unchanged. Ties on doc_id are broken by the text hash, and then by a hash of the whole row.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    representatives = materialize(
        group_near_duplicates(docs, shingle_size, radius)
        .filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root", struct("doc_id", "text_hash").alias(key_col))
        .count()
        .groupBy("root")
        .agg(F.min(struct(key_col, "count")).alias("first"))
        .select("first.*")
    )
    join_condition = struct("doc_id", _text_hash().alias("text_hash")) == col(key_col)
    unique_docs = docs.join(
        representatives.filter("count = 1").select(key_col), join_condition, "left_semi"
    )
    duplicate_keys = representatives.filter("count > 1").select(key_col)
    if duplicate_keys.isEmpty():
        return unique_docs
    row_struct = struct(*(f"`{name.replace('`', '``')}`" for name in docs.columns))
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(xxhash64(row_struct.cast("string")))
    )
    ranked_duplicates = docs.join(duplicate_keys, join_condition).withColumn(
        row_number_col, row_number
    )
    return unique_docs.union(
        ranked_duplicates.filter(col(row_number_col) == 1).drop(key_col, row_number_col)
    )


def _text_hash() -> Column:
    return xxhash64(null_to_empty("text"))


def _compute_fingerprint(text: bytes, shingle_size: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to size-bounded buckets so that any pair within `radius` shares at least one.

    Such a pair must agree on at least one of any `radius + 1` disjoint bit bands. Oversized buckets are split
    recursively on the remaining free bits. This terminates because few free bits allow few distinct fingerprints.
    """
    pending = fingerprints.select(
        lit(0).alias("bucket"), "fingerprint", col("fingerprint").alias("free_bits")
    )
    n_free_bits, completed = 64, []
    while True:
        band_width = min(n_free_bits // (radius + 1), 32)
        bucketed = _explode_bands(pending, radius + 1, band_width)
        n_free_bits = n_free_bits - band_width
        oversized_buckets = materialize(
            bucketed.groupBy("bucket")
            .count()
            .filter(col("count") > bucket_rows)
            .select("bucket")
        )
        if n_free_bits <= radius or oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, completed, bucketed).select(
                "bucket", "fingerprint"
            )
        completed.append(bucketed.join(oversized_buckets, "bucket", "left_anti"))
        pending = materialize(bucketed.join(oversized_buckets, "bucket", "left_semi"))


def _explode_bands(df: DataFrame, n_bands: int, band_width: int) -> DataFrame:
    """Explode to one row per band, hashing the band into the bucket key and removing its bits from `free_bits`."""
    free_bits, band_structs = col("free_bits"), []
    for offset in range(0, n_bands * band_width, band_width):
        upper_bits = shiftrightunsigned(free_bits, offset)
        bucket = xxhash64(
            "bucket", lit(offset), upper_bits.bitwiseAND(2**band_width - 1)
        )
        remaining_bits = shiftleft(
            shiftrightunsigned(upper_bits, band_width), offset
        ).bitwiseOR(free_bits.bitwiseAND(2**offset - 1))
        band_structs.append(
            struct(bucket.alias("bucket"), remaining_bits.alias("free_bits"))
        )
    return df.select("fingerprint", inline(array(*band_structs)))


def _build_spanning_edges(buckets: DataFrame, radius: int) -> DataFrame:
    """Build a spanning forest of each bucket's near-duplicate graph, so a bucket has fewer edges than fingerprints."""

    def build_forest(rows: np.ndarray) -> pa.RecordBatch:
        bucket_ids, fingerprints = np.ascontiguousarray(rows)
        roots = fingerprints[
            cluster_within_buckets(bucket_ids, fingerprints.view(np.uint64), radius)
        ]
        is_non_root = roots != fingerprints
        return pa.record_batch(
            {"node": fingerprints[is_non_root], "root": roots[is_non_root]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_rows = np.empty((2, 0), np.int64)
        for batch in filter(len, batches):
            rows = np.hstack(
                [pending_rows, [column.to_numpy() for column in batch.columns]]
            )
            complete_rows, pending_rows = np.hsplit(
                rows, [np.searchsorted(rows[0], rows[0, -1])]
            )
            yield build_forest(complete_rows)
        yield build_forest(pending_rows)

    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, "node long, root long")
    )
