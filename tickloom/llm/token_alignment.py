"""Align the tokens of two tokenizers, e.g. to transfer labels or a teacher model's predictions between them.

Both tokenizers encode the full text. The two id sequences are then split at anchors: byte offsets where both start
a token with a space. The span between two anchors, usually a word, is a window. A window's alignment depends only on
its ids, so each worker caches alignments keyed by the two id sequences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    split_part,
    struct,
    transform,
)

from tickloom.folders import materialize
from tickloom.llm.columns import temp_column_name
from tickloom.llm.ragged import RowCache, RaggedArray, sizes_to_bounds, iter_chunks
from tickloom.llm.shipping import broadcast_with_code
from tickloom.llm.tokenization import (
    ENCODE_CHUNK_BYTES,
    Tokenizer,
    add_prefix_space,
    sanitize_utf8,
)
from tickloom.validation import require_columns, require_positive

WINDOW_CACHE_BYTES = 24 << 20
# Very long texts are split at anchors and aligned in segments of at most roughly this many tokens per tokenizer.
STRETCH_TOKENS = 3 << 18

_ALIGN_CHUNK_BYTES = 2 << 20
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SCORE_COLUMNS = ("n_best", "count_sum")
# Delimiters in serialized groups: between ids of one side, between a group's two sides, and between groups.
_SEPARATORS = ",|;"


@dataclass(frozen=True)
class Alignment:
    """The alignment of two tokenizations of a corpus, A and B.

    Each text is split into groups at the byte offsets where both tokenizations end a token. A link is an A token and
    a B token whose byte ranges overlap. `pairs` has one row per linked `id_a` and `id_b`: `n_documents` is the link's
    document frequency, and `is_best` is true if no other link of that A id occurs in more documents.

    `documents` has the input rows with `text` replaced by: `groups`, the ids serialized as `a1,a2|b1;a3|b2,b3` (see
    `parse_groups`); the token counts `n_a` and `n_b`; `n_groups` and `n_links`; `n_best`, the number of links with
    `is_best`; and `count_sum`, the sum of `n_documents` over all links.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame, a: Tokenizer, b: Tokenizer, broadcast_pairs: int = 2_000_000
) -> Alignment:
    """Align the tokens of each `text` under two tokenizers, both of which must add a prefix space.

    A text that is null, empty, or does not round-trip through both tokenizers has no tokens: its groups are the empty
    string and its counts are 0. Every row counts as a document, including duplicates. Very long texts are processed in
    segments with the same result, so a task holds little more than copies of the text, its ids and its groups.

    Texts are encoded once and their ids materialized. Link counts are pre-aggregated in each task before the shuffle.
    Counts for the `broadcast_pairs` most frequent pairs are broadcast, at 17 bytes each; the rest are joined.
    """
    require_columns(docs, ["text"], "document")
    require_positive(broadcast_pairs=broadcast_pairs)
    if not (a.adds_space and b.adds_space):
        raise ValueError("both tokenizers must put a space before a text")
    spark, (row_id_col, ids_col, alignment_col, rare_col) = docs.sparkSession, (
        temp_column_name() for _ in range(4)
    )
    # Broadcast the tokenizers separately so that workers can release them and their caches after this step.
    encoded = docs.withColumn(
        ids_col, _token_ids_column(broadcast_with_code(spark, (a, b)))
    ).drop("text")
    tokens = materialize(encoded.withColumn(row_id_col, monotonically_increasing_id()))
    aligner = broadcast_with_code(spark, _Aligner(a, b))

    pairs = materialize(
        _count_pairs(tokens.select(ids_col), aligner, len(b.token_bytes))
    )
    has_rare_pairs = pairs.count() > broadcast_pairs
    top_pairs = (
        pairs.orderBy(desc("n_documents"), "pair").limit(broadcast_pairs)
        if has_rare_pairs
        else pairs
    )
    counts = broadcast_with_code(
        spark, _PairCounts.of(top_pairs.select(*_PairCounts._fields).toArrow())
    )
    output_cols = {
        name: col(alignment_col)[name]
        for name in (*_SIZE_COLUMNS, *_SCORE_COLUMNS, "groups")
    }
    if has_rare_pairs:
        rare_scores = _score_rare_links(
            tokens.select(row_id_col, ids_col).toDF("row", "ids"),
            pairs,
            aligner,
            counts,
        )
        tokens = tokens.join(rare_scores.toDF(row_id_col, rare_col), row_id_col, "left")
        output_cols |= {
            name: output_cols[name] + coalesce(col(rare_col)[name], lit(0))
            for name in _SCORE_COLUMNS
        }

    documents = tokens.withColumn(
        alignment_col, _alignment_column(ids_col, aligner, counts)
    ).withColumns(output_cols)
    return Alignment(
        documents.drop(row_id_col, ids_col, alignment_col, rare_col),
        pairs.select("id_a", "id_b", "n_documents", "is_best"),
    )


def parse_groups(groups: Column | str) -> Column:
    """Parse serialized groups into an array of structs, each with the id arrays `a` and `b`."""

    def parse_ids(group: Column, part_num: int) -> Column:
        return F.split(split_part(group, lit("|"), lit(part_num)), ",").cast(
            "array<int>"
        )

    group_strings = array_remove(F.split(groups, ";"), "")
    return transform(
        group_strings,
        lambda group: struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, 2).alias("b")
        ),
    )


class _PairCounts(NamedTuple):
    """A lookup table of pair statistics, sorted by pair. Missing pairs map to a final sentinel above every pair."""

    pair: np.ndarray
    n_documents: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _PairCounts:
        table, sentinel = table.sort_by("pair"), (np.iinfo(np.int64).max, 0, False)
        return cls(
            *(
                np.append(table[name].to_numpy(), value)
                for name, value in zip(cls._fields, sentinel)
            )
        )

    def entries(self, pairs: np.ndarray) -> np.ndarray:
        indices = self.pair.searchsorted(pairs)
        return np.where(self.pair[indices] == pairs, indices, -1)


class _WindowAlignments(NamedTuple):
    """The alignments of a chunk's distinct windows, and each text's windows as indices into them."""

    alignments: pa.RecordBatch
    of_texts: RaggedArray

    def joined(self, column: str, dtype: np.dtype = np.uint8) -> RaggedArray:
        """Concatenate one alignment column over the windows of each text."""
        indices, bounds = self.of_texts
        return RaggedArray.from_binary(
            self.alignments[column].take(indices), dtype
        ).joined(bounds)

    def sums(self, per_alignment: np.ndarray) -> np.ndarray:
        """Sum a per-alignment value over the windows of each text."""
        return RaggedArray(
            per_alignment[self.of_texts.values], self.of_texts.bounds
        ).sums()


class _Aligner:
    """Aligns token ids on the executors. A linked pair is packed into one integer, `id_a * vocab_size_b + id_b`."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._sizes = [tokenizer.token_sizes for tokenizer in (a, b)]
        self._marks = [
            pc.starts_with(tokenizer.token_bytes, " ").to_numpy(zero_copy_only=False)
            for tokenizer in (a, b)
        ]
        self._id_type = _shared_id_type(a, b)
        self._pair_type = np.min_scalar_type(len(a.token_bytes) * len(b.token_bytes))
        # Sentinel that never collides with a token id.
        self._end_mark = np.array(np.iinfo(self._id_type).max, self._id_type)

    def windows(self, encoded: pa.StructArray) -> _WindowAlignments:
        """Split texts into windows at their anchors, and align the windows that are not already cached."""
        ids = self._unpacked(encoded)
        anchors = self._anchors([side.values for side in ids])
        window_ids = (
            RaggedArray(side.values, bounds).to_binary()
            for side, bounds in zip(ids, anchors)
        )
        empty, sentinel = (
            pa.scalar(value, pa.large_binary())
            for value in (b"", self._end_mark.tobytes())
        )
        alignments, indices = self._memo.look_up(
            pc.binary_join_element_wise(*window_ids, empty, sentinel), self._align
        )
        return _WindowAlignments(
            alignments, RaggedArray(indices, anchors[0].searchsorted(ids[0].bounds))
        )

    def count_pairs(self, encoded: pa.StructArray) -> pa.RecordBatch:
        """Return the document frequency of each linked pair within these texts."""
        pair_doc_keys = np.zeros(0, np.int64)
        for windows in map(self.windows, self._stretches(encoded)):
            links = windows.joined("links", self._pair_type)
            pair_doc_keys = np.append(
                pair_doc_keys,
                links.values.astype(np.int64) * len(encoded) + links.row_numbers(),
            )
            pair_doc_keys.sort()
            pair_doc_keys = pair_doc_keys[np.diff(pair_doc_keys, prepend=-1) > 0]
        pairs = pair_doc_keys // len(encoded)
        run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pa.record_batch(
            {
                "pair": pairs[run_starts],
                "n_documents": np.diff(run_starts, append=len(pairs)),
            }
        )

    def describe(self, encoded: pa.StructArray, counts: _PairCounts) -> pa.StructArray:
        """Compute each text's sizes, groups and scores. The scores cover only the links found in `counts`."""
        totals, serialized = 0, []
        for windows in map(self.windows, self._stretches(encoded)):
            links = RaggedArray.from_binary(
                windows.alignments["links"], self._pair_type
            )
            indices = counts.entries(links.values)
            scores = (
                RaggedArray(stat[indices], links.bounds).sums()
                for stat in (counts.is_best, counts.n_documents)
            )
            metrics = (windows.alignments["n_groups"].to_numpy(), links.sizes, *scores)
            totals += np.array([windows.sums(metric) for metric in metrics])
            serialized.append(windows.joined("groups"))
        serialized = RaggedArray.from_stretches(serialized)
        groups = pc.binary_slice(serialized.to_binary(), 0, -1).cast(pa.string())
        token_counts = (side.sizes for side in self._unpacked(encoded))
        return pa.StructArray.from_arrays(
            [*token_counts, *totals, groups],
            [*_SIZE_COLUMNS, *_SCORE_COLUMNS, "groups"],
        )

    def rare_links(self, encoded: pa.StructArray, counts: _PairCounts) -> pa.ListArray:
        """Return each text's linked pairs that are missing from `counts`."""

        def find_rare_pairs(segment: pa.StructArray) -> RaggedArray:
            links = self.windows(segment).joined("links", self._pair_type)
            is_rare = counts.entries(links.values) < 0
            return RaggedArray(
                links.values[is_rare], sizes_to_bounds(is_rare)[links.bounds]
            )

        pairs, bounds = RaggedArray.from_stretches(
            map(find_rare_pairs, self._stretches(encoded))
        )
        return pa.ListArray.from_arrays(bounds, pairs.astype(np.int64))

    def _anchors(self, ids: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return, per side, the token indices where both sides start a token with a space. The end also counts."""
        starts = [sizes_to_bounds(sizes[side]) for sizes, side in zip(self._sizes, ids)]
        candidates = [
            np.flatnonzero(np.append(has_space[side], True))
            for has_space, side in zip(self._marks, ids)
        ]
        offset_counts = np.zeros(max(offsets[-1] for offsets in starts) + 1, np.uint8)
        for offsets, indices in zip(starts, candidates):
            offset_counts[offsets[indices]] += 1
        return [
            indices[offset_counts[offsets[indices]] == 2]
            for offsets, indices in zip(starts, candidates)
        ]

    def _stretches(self, encoded: pa.StructArray) -> Iterator[pa.StructArray]:
        """Yield the ids in segments, each with one row per text. A segment grows until it contains a full window."""
        remaining, max_tokens = self._unpacked(encoded), STRETCH_TOKENS
        while max(len(side.values) for side in remaining) > max_tokens:
            anchors = self._anchors([side.values[:max_tokens] for side in remaining])
            if len(anchors[0]) < 3:
                max_tokens *= 2
                continue
            # The first anchor is the segment start, and the last may just be the end of the search range.
            splits = [indices[-2] for indices in anchors]
            yield _pack_ids(
                [side.stretch(0, split) for side, split in zip(remaining, splits)]
            )
            remaining, max_tokens = [
                side.stretch(split, len(side.values))
                for side, split in zip(remaining, splits)
            ], STRETCH_TOKENS
        yield _pack_ids(remaining)

    def _unpacked(self, encoded: pa.StructArray) -> list[RaggedArray]:
        return [
            RaggedArray.from_binary(side, self._id_type) for side in encoded.flatten()
        ]

    @cached_property
    def _memo(self) -> RowCache:
        return RowCache(WINDOW_CACHE_BYTES)

    @cached_property
    def _numerals(self) -> pa.LargeBinaryArray:
        """A lookup table of every id in decimal, followed by each of the separators."""
        ids = range(max(map(len, self._sizes)))
        return pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS],
            pa.large_binary(),
        )

    def _align(self, keys: pa.LargeBinaryArray) -> pa.RecordBatch:
        """Align the windows in `keys`. A token boundary on either side ends a link; one on both sides ends a group."""
        flat_keys = RaggedArray.from_binary(keys, self._id_type).values
        is_sentinel = flat_keys == self._end_mark
        sequences = RaggedArray(
            flat_keys[~is_sentinel],
            np.append(0, np.flatnonzero(is_sentinel) - np.arange(2 * len(keys))),
        )
        side_of_id = sequences.row_numbers() & 1
        a, b = (
            RaggedArray(
                sequences.values[side_of_id == side],
                sizes_to_bounds(sequences.sizes[side::2]),
            )
            for side in (0, 1)
        )

        offsets_a, offsets_b = (
            sizes_to_bounds(sizes[ids.values])
            for sizes, ids in zip(self._sizes, (a, b))
        )
        end_flags = np.zeros(offsets_a[-1] + 1, np.uint8)
        end_flags[offsets_a[1:]] = 1
        end_flags[offsets_b[1:]] += 2
        link_ends = end_flags[end_flags > 0]
        indices_a = sizes_to_bounds(link_ends & 1)
        indices_b = sizes_to_bounds(link_ends >> 1)
        pairs = (
            a.values[indices_a[:-1]].astype(np.int64) * len(self._sizes[1])
            + b.values[indices_b[:-1]]
        )

        ends_group_a = end_flags[offsets_a[1:]] == 3
        ends_group_b = end_flags[offsets_b[1:]] == 3
        return pa.record_batch(
            {
                "links": RaggedArray(
                    pairs.astype(self._pair_type), indices_a.searchsorted(a.bounds)
                ).to_binary(),
                "n_groups": RaggedArray(ends_group_a, a.bounds).sums(),
                "groups": self._written(a.values, ends_group_a, b.values, ends_group_b)
                .joined(a.bounds + b.bounds)
                .to_binary(),
            }
        )

    def _written(
        self,
        ids_a: np.ndarray,
        ends_group_a: np.ndarray,
        ids_b: np.ndarray,
        ends_group_b: np.ndarray,
    ) -> RaggedArray:
        """Serialize each id with its trailing separator, group by group, with A's ids before B's."""
        sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(mask), prepend=-1)
                for mask in (ends_group_a, ends_group_b)
            ]
        )
        is_b = np.tile([False, True], len(sizes)).repeat(sizes.ravel())
        indices = np.empty(len(is_b), np.int64)
        indices[~is_b] = len(_SEPARATORS) * ids_a.astype(np.int64) + ends_group_a
        indices[is_b] = len(_SEPARATORS) * ids_b.astype(np.int64) + 2 * ends_group_b
        return RaggedArray.from_binary(self._numerals.take(indices))


def _pack_ids(ids: Sequence[RaggedArray]) -> pa.StructArray:
    return pa.StructArray.from_arrays([side.to_binary() for side in ids], ["a", "b"])


def _shared_id_type(a: Tokenizer, b: Tokenizer) -> np.dtype:
    return np.promote_types(a.id_type, b.id_type)


def _encode_both(texts: pa.Array, a: Tokenizer, b: Tokenizer) -> pa.StructArray:
    """Encode each text with both tokenizers. A text that fails to round-trip through either one gets no ids."""
    encoded = [tokenizer.encode(texts) for tokenizer in (a, b)]
    expected = add_prefix_space(texts)
    round_trips = pc.and_(
        *(
            pc.equal(tokenizer.spell(ids), expected)
            for tokenizer, ids in zip((a, b), encoded)
        )
    )
    id_type = _shared_id_type(a, b)
    packed = (
        RaggedArray(ids.astype(id_type), bounds).to_binary().cast(pa.binary())
        for ids, bounds in encoded
    )
    return pa.StructArray.from_arrays(
        [pc.if_else(round_trips, ids, b"") for ids in packed], ["a", "b"]
    )


def _token_ids_column(tokenizers: Broadcast[tuple[Tokenizer, Tokenizer]]) -> Column:
    @arrow_udf("a binary, b binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _encode_both(texts, *tokenizers.value)
            for texts in iter_chunks(batches, ENCODE_CHUNK_BYTES)
        )

    return encode(sanitize_utf8("text"))


def _count_pairs(
    ids_df: DataFrame, aligner: Broadcast[_Aligner], vocab_size_b: int
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            aligner.value.count_pairs,
            iter_chunks((batch.column(0) for batch in batches), _ALIGN_CHUNK_BYTES),
        )

    return (
        ids_df.mapInArrow(count_partition, "pair long, n_documents long")
        .groupBy("pair")
        .agg(F.sum("n_documents").alias("n_documents"))
        .withColumns(
            {
                "id_a": expr(f"int(pair div {vocab_size_b})"),
                "id_b": expr(f"int(pair % {vocab_size_b})"),
            }
        )
        # Each window partition is bounded by the vocabulary size of B.
        .withColumn(
            "is_best",
            col("n_documents") == F.max("n_documents").over(Window.partitionBy("id_a")),
        )
    )


def _alignment_column(
    ids_col: str, aligner: Broadcast[_Aligner], counts: Broadcast[_PairCounts]
) -> Column:
    @arrow_udf(
        ", ".join(
            [
                *(f"{name} long" for name in (*_SIZE_COLUMNS, *_SCORE_COLUMNS)),
                "groups string",
            ]
        )
    )
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            aligner.value.describe(chunk, counts.value)
            for chunk in iter_chunks(batches, _ALIGN_CHUNK_BYTES)
        )

    return describe(ids_col)


def _score_rare_links(
    tokens: DataFrame,
    pairs: DataFrame,
    aligner: Broadcast[_Aligner],
    counts: Broadcast[_PairCounts],
) -> DataFrame:
    """Score the links missing from `counts`, per `row`. These are the rarest pairs, so the join has no hot keys."""

    @arrow_udf("array<long>")
    def rare_links(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            aligner.value.rare_links(chunk, counts.value)
            for chunk in iter_chunks(batches, _ALIGN_CHUNK_BYTES)
        )

    scores = struct(
        count_if("is_best").alias("n_best"), F.sum("n_documents").alias("count_sum")
    )
    links = tokens.select("row", explode_outer(rare_links("ids")).alias("pair"))
    return links.join(pairs, "pair").groupBy("row").agg(scores)
