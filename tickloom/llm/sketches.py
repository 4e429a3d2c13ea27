"""Bottom-k sketches of word shingles, implemented in Spark SQL. A sketch is a text's k smallest distinct hashes, sorted.

A sketch with fewer than k hashes contains the full set. Sketches are only comparable if built with the same settings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.arrays import bind_once
from tickloom.llm.columns import null_to_empty, temp_column_name, split_on_whitespace
from tickloom.validation import require_positive

SKETCH_SIZE = 128

_WINDOW_GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the bottom-k sketch of a text, ignoring differences in case and whitespace.

    A text shorter than `shingle_words` counts as one shingle. A null text or one with no words gives an empty sketch.
    """
    require_positive(k=k, shingle_words=shingle_words)

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda pos: xxhash64(*(get(words, pos + i) for i in range(shingle_words))),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return _bottom_k(
        bind_once(split_on_whitespace(lower(null_to_empty(text))), hash_shingles), k
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union, treating null as empty.

    Merging the sketches of chunks that overlap by `shingle_words - 1` words gives exactly the sketch of the full text.
    """
    return _bottom_k(concat(_null_to_empty_array(left), _null_to_empty_array(right)), k)


def merge_sketches_by(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by `keys` and merge the `sketch` column, e.g. per source or per multi-part document. Null keys are kept.

    Each task keeps only a group's k smallest hashes before the group is shuffled together, whatever its size.
    This requires that `k` not exceed `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
    """
    require_positive(k=k)
    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF_KEY)):
        raise ValueError(
            f"raise {_WINDOW_GROUP_LIMIT_CONF_KEY} to {k}, or each group would be sorted whole in one task"
        )
    hash_col = temp_column_name()
    rank_col = temp_column_name()
    return (
        df.select(*keys, explode_outer("sketch").alias(hash_col))
        .distinct()
        .withColumn(
            rank_col,
            row_number().over(
                Window.partitionBy(*keys).orderBy(col(hash_col).asc_nulls_last())
            ),
        )
        .filter(col(rank_col) <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_list(hash_col)).alias("sketch"))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both sketches are empty or null."""

    def estimate(left_sample: Column, right_sample: Column) -> Column:
        n_shared = size(array_intersect(left_sample, right_sample))
        return coalesce(
            try_divide(n_shared, size(array_union(left_sample, right_sample))), lit(1.0)
        )

    return _estimate_on_common_range(left, right, k, estimate)


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles of `part` that also occur in `whole`.

    Returns 1 if `part` is empty or null, and null if `whole` is so much larger that no hash of `part` falls within
    the range its sketch covers.
    """

    def estimate(part_sample: Column, whole_sample: Column) -> Column:
        return try_divide(
            size(array_intersect(part_sample, whole_sample)), size(part_sample)
        )

    return when(size(_null_to_empty_array(part)) == 0, 1.0).otherwise(
        _estimate_on_common_range(part, whole, k, estimate)
    )


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the distinct shingle count: exact below k, otherwise estimated from the k-th minimum value (KMV)."""
    normalized_kth_hash = get(hashes, k - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), normalized_kth_hash),
        size(_null_to_empty_array(hashes)).cast("double"),
    )


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _null_to_empty_array(hashes: Column) -> Column:
    return coalesce(hashes, array().cast("array<long>"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _estimate_on_common_range(
    left: Column, right: Column, k: int, estimator: Callable[[Column, Column], Column]
) -> Column:
    """Apply `estimator` to the hash range both sketches fully cover, which samples both texts uniformly and alike."""

    def estimate_up_to(max_hash: Column) -> Column:
        left_sample, right_sample = (
            F.filter(_null_to_empty_array(hashes), lambda h: h <= max_hash)
            for hashes in (left, right)
        )
        return bind_once(
            left_sample,
            lambda lhs: bind_once(right_sample, lambda rhs: estimator(lhs, rhs)),
        )

    return bind_once(
        least(get(left, k - 1), get(right, k - 1), lit(2**63 - 1)), estimate_up_to
    )
