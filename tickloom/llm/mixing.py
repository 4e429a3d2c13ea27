"""Mix sources to target weights using capped water-filling, with full epochs and a seeded sample for the remainder."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.folders import materialize
from tickloom.llm.columns import (
    look_up,
    null_to_empty,
    temp_column_name,
    split_on_whitespace,
)
from tickloom.operators.ranking import add_global_row_index
from tickloom.validation import require_columns

_DRAW_BITS = 62


class SourceMix(NamedTuple):
    """The result of `mix_sources`. Sizes are word counts.

    - `sources`: source, source_size, weight, target.
    - `ledger`: one row per input row, with doc_id, source, size, source_size, target, copies, taken (size * copies).
    - `documents`: the input rows, repeated once per sampled copy, with `epoch` numbering the copies from 1.
    """

    sources: DataFrame
    ledger: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    seed: int = 42,
) -> SourceMix:
    """Resample `docs` (doc_id, text, source) to `volume` times its word count, according to `weights` (source, weight).

    Each source's target is capped at `max_epochs` times its size. The excess is redistributed to the other sources by
    weight, so the mix is under budget only if all weighted sources are capped. Every document is included once per
    full epoch of its source. For the fractional epoch, whole documents are sampled in an order determined by `seed`,
    leaving each source within half a document of its target regardless of partitioning.

    A null source is treated as a regular source. Sources with no words or no positive, finite weight get a target of
    0, and multiple weights for a source are summed. Null and empty texts have size 0. Rows with the same doc_id and
    text are counted separately but sampled together, as if they were one document.
    """
    require_columns(docs, ["doc_id", "text", "source"], "document")
    require_columns(weights, ["source", "weight"], "weight")
    if not (0 <= volume < math.inf and 0 < max_epochs < math.inf):
        raise ValueError(
            f"need a finite volume >= 0 and max_epochs > 0, not {volume!r} and {max_epochs!r}"
        )

    text = null_to_empty("text")
    sample_key = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text), 64 - _DRAW_BITS
    )
    size = F.size(split_on_whitespace(text)).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", size.alias("size"), sample_key.alias("draw"))
    )

    sources = _build_weighted_sources(doc_sizes, weights)
    n_words, max_source_rows = sources.agg(
        F.sum("source_size"), F.max("n_rows")
    ).first()
    sources = water_fill(sources.drop("n_rows"), volume * (n_words or 0), max_epochs)
    quotas = materialize(_compute_quotas(doc_sizes, sources, max_source_rows or 1))

    quota_col = temp_column_name()
    quotas = quotas.select(
        "source",
        struct("source_size", "target", "epochs", "last_draw").alias(quota_col),
    )
    ledger = look_up(doc_sizes, quotas, source=col("source")).select(
        "doc_id",
        "source",
        "size",
        f"{quota_col}.source_size",
        f"{quota_col}.target",
        _copy_count(col("draw"), col(quota_col)).alias("copies"),
    )
    copies = _copy_count(sample_key, col(quota_col))
    epoch = explode(when(copies > 0, sequence(lit(1), copies)))
    documents = (
        look_up(docs, quotas, source=col("source"))
        .withColumn("epoch", epoch)
        .drop(quota_col)
    )
    return SourceMix(
        sources, ledger.withColumn("taken", col("size") * col("copies")), documents
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources of `docs`, in code-point order with nulls last."""
    sources = add_global_row_index(
        docs.select("source").distinct(), col("source").asc_nulls_last()
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col("position") % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` to each source (source_size, weight): its weight times a shared water level, limited to its cap.

    Each iteration fixes the sources that have reached their cap and raises the level for the rest. An iteration is
    a single distributed aggregation, so the sources do not need to fit on one machine.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * level
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _build_weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < math.inf))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    return materialize(
        look_up(source_sizes, valid_weights, source=col("source")).fillna(
            {"weight": 0.0}
        )
    )


def _compute_quotas(
    doc_sizes: DataFrame, sources: DataFrame, max_source_rows: int
) -> DataFrame:
    """Add each source's number of full `epochs` and `last_draw`, the inclusive sample key cutoff for the remainder.

    Sizes are first summed per range bucket (`band`) of the sample key (`draw`), and only the bucket containing the
    cutoff is sorted. Each step sorts about sqrt(n) of a source's n rows, and the result does not depend on the number
    of buckets.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = sources.withColumns(
        {"epochs": epochs, "fraction": col("target") - epochs * col("source_size")}
    )
    bucket_shift = _DRAW_BITS - (max_source_rows.bit_length() + 1) // 2
    bucketed = doc_sizes.withColumn("band", shiftright("draw", bucket_shift))
    n_words = col("words")
    source_window = Window.partitionBy("source")

    buckets = bucketed.groupBy("source", "band").agg(F.sum("size").alias("words"))
    buckets = buckets.withColumn(
        "before", F.sum(n_words).over(source_window.orderBy("band")) - n_words
    )
    cutoff_buckets = (
        look_up(
            buckets,
            sources.filter("fraction > 0").select("source", "fraction"),
            source=col("source"),
        )
        .withColumn("room", col("fraction") - col("before"))
        .filter((col("room") >= 0) & (col("room") < n_words))
    )
    cutoff_buckets = materialize(cutoff_buckets.select("source", "band", "room"))

    midpoint_in_budget = F.sum(n_words).over(
        source_window.orderBy("draw")
    ) - n_words / 2 <= col("room")
    candidate_cutoff = when(midpoint_in_budget, col("draw")).otherwise(
        shiftleft("band", bucket_shift) - 1
    )
    cutoffs = (
        look_up(bucketed, cutoff_buckets, source=col("source"), band=col("band"))
        .filter(col("room").isNotNull())
        .groupBy("source", "band", "room", "draw")
        .agg(F.sum("size").alias("words"))
        .select("source", candidate_cutoff.alias("draw"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
    return look_up(sources, cutoffs, source=col("source"))


def _copy_count(sample_key: Column, quota: Column) -> Column:
    return quota["epochs"] + when(sample_key <= quota["last_draw"], 1).otherwise(0)
