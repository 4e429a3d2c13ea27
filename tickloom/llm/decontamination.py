"""Detect benchmark items in documents using sliding-window SimHash, a Hamming index and exact verification."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    log1p,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StructType

from tickloom.folders import materialize
from tickloom.llm.characters import (
    CharacterBuffer,
    WordSpans,
    iter_decoded_chunks,
    scramble,
)
from tickloom.llm.columns import look_up, null_to_empty, temp_column_name
from tickloom.llm.hamming import HammingIndex, window_fingerprints
from tickloom.llm.ragged import sizes_to_bounds, concat_ranges
from tickloom.llm.shipping import broadcast_with_code
from tickloom.operators.ranking import add_global_row_index
from tickloom.validation import require_columns, require_positive

# Longer texts are processed in overlapping segments of about this many characters.
STRETCH_CHARS = 1 << 19

# A prefilter keyed on this many leading bits of the shingle hash rejects most shingles in a single lookup.
_FILTER_BITS = 22
# Weights are quantized to integer multiples of this unit so that their sums compare exactly.
_WEIGHT_UNIT = 2.0**-30
# Unicode name prefixes of letters in scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
)


@dataclass(frozen=True)
class LeakSearch:
    """Match thresholds and index settings for leak detection.

    - `radius`: a window is a candidate if the SimHash of its word bigrams is within this Hamming distance of an item's.
    - `shingle_words`, `min_similarity`: a candidate is a leak if it covers this fraction of the item's shingle weight.
    - `size_bits`: window sizes are rounded down to this many significant bits so that items can share indexes.
    - `index_bytes`: the maximum amount of benchmark text, plus one item, broadcast per pass along with its word
      weights. Larger benchmarks take multiple passes.
    """

    radius: int = 15
    shingle_words: int = 5
    min_similarity: float = 0.8
    size_bits: int = 4
    index_bytes: int = 4 << 20

    def __post_init__(self):
        require_positive(size_bits=self.size_bits, index_bytes=self.index_bytes)
        if not (
            0 <= self.radius < 20
            and self.shingle_words >= 2
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "need a radius in 0..19, shingles of at least 2 words and min_similarity in (0, 1]"
            )

    def window_size(self, n_words: int) -> int:
        """Return the window size used to search for spans of at least `n_words` words."""
        dropped_bits = max(n_words.bit_length() - self.size_bits, 0)
        return n_words >> dropped_bits << dropped_bits


def add_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearch = LeakSearch(),
    name: str = "leaks",
) -> DataFrame:
    """Add a column of the `benchmark` (item_id, text) items found in `text`, as (item_id, start, end, similarity).

    Words are runs of letters and digits after full case folding, or single characters in scripts without spaces, so
    matching ignores case, whitespace and punctuation. Each item is indexed by the fingerprints of its windows, which
    are sized to the shortest part of the item that would count as a leak. Full and truncated copies contain such a
    window exactly and are always found; an edited copy is found if one of its windows stays within the radius.

    Candidates are verified by comparing the words of every nearby item-length span with the item. A shingle's weight
    is the sum of its words' inverse document frequencies (IDF) across items, which down-weights instructions shared by
    many items. An item shorter than a shingle is treated as one shingle and is found wherever it appears in full. If an
    item matches several times, the most similar match is returned, with ties going to the earliest. Offsets are in
    code points and `end` is exclusive.

    Texts and items that are null or have no words never match. Duplicate benchmark rows count once; duplicate
    documents each get a result. A task keeps a few copies of its longest text in memory and processes one segment at a
    time. Documents are not shuffled unless the benchmark needs multiple passes; each pass then materializes only the
    leaks it finds.
    """
    require_columns(docs, ["text"], "document")
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    items = materialize(_build_weighted_items(benchmark))
    id_schema = StructType().add("item_id", items.schema["item_id"].dataType)
    leaks_type = ArrayType(
        id_schema.add("start", LongType())
        .add("end", LongType())
        .add("similarity", DoubleType())
    )

    n_items, n_bytes = items.agg(count("*"), F.sum(octet_length("text"))).first()
    n_passes = min(n_items, math.ceil((n_bytes or 0) / search.index_bytes))
    no_leaks = array().cast(leaks_type)
    passes = (
        _leaks_column(items.where(col("item") % n_passes == i), search, leaks_type)
        for i in range(n_passes)
    )
    if n_passes <= 1:
        return docs.withColumn(name, sort_array(next(passes, no_leaks)))

    digest = unhex(sha2(null_to_empty("text"), 256))
    pass_dfs = (
        docs.select(digest.alias("digest"), explode_outer(leaks).alias("leak"))
        for leaks in passes
    )
    all_leaks = reduce(
        DataFrame.union,
        (materialize(df.dropna(subset="leak").distinct()) for df in pass_dfs),
    )
    leaks_by_digest = materialize(
        all_leaks.groupBy("digest").agg(sort_array(collect_list("leak")).alias(name))
    )
    return look_up(docs, leaks_by_digest, digest=digest).withColumn(
        name, coalesce(name, no_leaks)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearch = LeakSearch()
) -> DataFrame:
    """Return the rows of `docs` in which `add_leaks` finds no leaks, unchanged."""
    leaks_col = temp_column_name()
    return (
        add_leaks(docs, benchmark, search, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


class _TokenizedTexts:
    """A batch of case-folded texts split into words."""

    def __init__(self, folded_texts: Sequence[str]):
        self._characters = CharacterBuffer(folded_texts)
        self.words = self._characters.words(str.isalnum, _is_unspaced_script)

    def spelled(self, first: int, stop: int) -> list[str]:
        spans = zip(
            self.words.starts[first:stop].tolist(), self.words.ends[first:stop].tolist()
        )
        return [self._characters.joined[start:end] for start, end in spans]

    def place(self, row: int, first: int, stop: int) -> tuple[int, int]:
        row_offset = self._characters.bounds[row]
        return int(self.words.starts[first] - row_offset), int(
            self.words.ends[stop - 1] - row_offset
        )


def _is_unspaced_script(char: str) -> bool:
    return unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)


def _stretches(text: str) -> Iterator[str]:
    return (
        text[start : start + STRETCH_CHARS]
        for start in range(0, len(text), STRETCH_CHARS)
    )


def _to_original_offset(text: str, position: int) -> int:
    """Map a position in the case-folded text to the offset of its source character in `text`."""
    for segment_idx, segment in enumerate(_stretches(text)):
        if position < (n_folded := len(segment.casefold())):
            if n_folded != len(segment):
                sizes = CharacterBuffer([segment]).map(
                    lambda char: len(char.casefold()), np.uint8
                )
                position = (
                    int(sizes_to_bounds(sizes).searchsorted(position, "right")) - 1
                )
            return segment_idx * STRETCH_CHARS + position
        position -= n_folded
    raise IndexError("the position lies beyond the folded text")


def _shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    return reduce(
        lambda acc, offset: scramble(acc[:-1]) + hashes[offset:], range(1, size), hashes
    )


def _shingles(words: Sequence, size: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(size))))


def _fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute each window's SimHash over word bigrams.

    With unigrams, the most frequent words would make all windows in the same language look similar.
    """
    ngram_size = min(size, 2)
    return window_fingerprints(
        scramble(_shingle_hashes(hashes, ngram_size)), [size - ngram_size + 1]
    )[0]


def _build_weighted_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate the items, drop those without words, and add per-word IDF `weights` computed across all items.

    `item` is a row index in descending size order, so round-robin assignment produces balanced shards.
    """

    @arrow_udf("array<string>")
    def split_words(texts: pa.Array) -> pa.Array:
        word_lists = []
        for chunk in iter_decoded_chunks(texts):
            tokenized = _TokenizedTexts([text.casefold() for text in chunk])
            word_lists += [
                tokenized.spelled(*tokenized.words.bounds[row : row + 2])
                for row in range(len(chunk))
            ]
        return pa.array(word_lists, pa.list_(pa.string()))

    items = benchmark.select("item_id", null_to_empty("text").alias("text")).distinct()
    items = materialize(
        items.withColumn("words", split_words(col("text").cast("binary")))
    )
    items = add_global_row_index(
        items.where(F.size("words") > 0), octet_length("text").desc(), name="item"
    )
    occurrences = items.select("item", posexplode("words").alias("position", "word"))
    idf = occurrences.groupBy("word").agg(
        log1p(items.count() / count_distinct("item")).alias("weight")
    )
    weights = (
        look_up(occurrences, idf, word=col("word"))
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("position", "weight")))["weight"].alias(
                "weights"
            )
        )
    )
    return items.join(weights, "item").select("item", "item_id", "text", "weights")


class _BenchmarkItem:
    """A benchmark item represented as weighted shingles."""

    def __init__(self, text: str, word_weights: Sequence[float], search: LeakSearch):
        self._text, self.n_words = text, len(word_weights)
        self.shingle_words = min(search.shingle_words, self.n_words)
        quantized = np.rint(np.divide(word_weights, _WEIGHT_UNIT)).astype(np.int64)
        self._weights = np.convolve(
            quantized, np.ones(self.shingle_words, np.int64), "valid"
        )
        self._total = int(self._weights.sum())
        self._needed = math.ceil(search.min_similarity * self._total)

    def shortest_leak(self) -> int:
        """Return the length, in words, of the item's shortest span that meets the similarity threshold."""
        prefix_sums = sizes_to_bounds(self._weights)
        stops = prefix_sums.searchsorted(prefix_sums + self._needed)
        return (
            int((stops - np.arange(len(prefix_sums)))[stops < len(prefix_sums)].min())
            + self.shingle_words
            - 1
        )

    def anchors(self) -> np.ndarray:
        """Return the positions of the highest-weight shingles, enough that every leak must contain at least one."""
        by_weight = np.argsort(-self._weights, kind="stable")
        return by_weight[
            : np.cumsum(self._weights[by_weight]).searchsorted(
                self._total - self._needed, "right"
            )
            + 1
        ]

    @cached_property
    def _shingles(self) -> tuple[dict[tuple, int], Counter]:
        shingles = _shingles(
            _TokenizedTexts([self._text.casefold()]).spelled(0, self.n_words),
            self.shingle_words,
        )
        return dict(zip(shingles, self._weights.tolist())), Counter(shingles)

    def best_stretch(self, words: Sequence[str]) -> tuple[float, int, int] | None:
        """Return the similarity and matched word range of the best span of `n_words` words, or None if not a leak."""
        (weights, item_counts), counts, span = (
            self._shingles,
            Counter(),
            len(self._weights),
        )
        shared = [
            (i, shingle)
            for i, shingle in enumerate(_shingles(words, self.shingle_words))
            if shingle in weights
        ]
        weight = 0
        left = 0
        best_weight = self._needed - 1
        best_match = None
        for pos, shingle in shared:
            counts[shingle] += 1
            weight += weights[shingle] * (counts[shingle] <= item_counts[shingle])
            while (
                shared[left][0] <= pos - span
                or counts[shared[left][1]] > item_counts[shared[left][1]]
            ):
                evicted, left = shared[left][1], left + 1
                weight -= weights[evicted] * (counts[evicted] <= item_counts[evicted])
                counts[evicted] -= 1
            if weight > best_weight:
                best_weight = weight
                best_match = (
                    weight / self._total,
                    shared[left][0],
                    pos + self.shingle_words,
                )
        return best_match


class _WindowIndex:
    """An index of items that share a window size. Only text around one of their anchors can contain a leak."""

    def __init__(
        self,
        size: int,
        items: Sequence[tuple[int, _BenchmarkItem, np.ndarray]],
        radius: int,
    ):
        self._size = size
        self._reach = max(item.n_words for _, item, _ in items)
        anchors = []
        fingerprints = []
        stride = _window_stride(size)
        for _, item, hashes in items:
            positions = np.sort(item.anchors())
            offsets = np.arange(0, item.n_words - size + 1, stride)
            # Skip windows far from every anchor, such as shared instructions: they would only yield false positives.
            near_anchor = positions.searchsorted(
                offsets - stride
            ) < positions.searchsorted(offsets + size + stride)
            anchors.append(_shingle_hashes(hashes, item.shingle_words)[positions])
            fingerprints.append(
                np.unique(_fingerprints(hashes, size)[offsets[near_anchor]])
            )
        self.anchors = np.unique(np.concatenate(anchors))
        self._owners = np.repeat(
            [item_idx for item_idx, _, _ in items], list(map(len, fingerprints))
        )
        self._index = HammingIndex(np.concatenate(fingerprints), radius)

    def candidates(
        self, words: WordSpans, positions: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (row, item, first word, stop) for regions around anchors with a window within the radius of an item's."""
        positions = positions[
            self.anchors[self.anchors.searchsorted(shingles) % len(self.anchors)]
            == shingles
        ]
        if not len(positions):
            return
        rows = words.bounds.searchsorted(positions, "right") - 1
        is_new_region = (np.diff(rows, prepend=-1) > 0) | (
            np.diff(positions, prepend=0) > 2 * self._reach
        )
        rows, padded_starts = (
            rows[is_new_region],
            positions[is_new_region] - self._reach,
        )
        sizes = positions[np.roll(is_new_region, -1)] + self._reach - padded_starts
        starts = np.maximum(padded_starts, words.bounds[rows])
        stops = np.minimum(padded_starts + sizes, words.bounds[rows + 1])

        # Pad past both ends of a text so that even a text shorter than the window size produces windows.
        indices = concat_ranges(padded_starts, sizes)
        region = np.arange(len(rows)).repeat(sizes)
        padding = scramble((indices - padded_starts[region]).astype(np.uint64))
        in_text = (indices >= starts[region]) & (indices < stops[region])
        probes = _fingerprints(
            np.where(in_text, words.hashes.take(indices, mode="clip"), padding),
            self._size,
        )
        windows = np.flatnonzero(region[: len(probes)] == region[self._size - 1 :])
        hits = {
            (region[windows[probe]], self._owners[entry])
            for probe, entry in self._index.search(probes[windows])
        }
        yield from (
            (int(rows[i]), int(item), int(starts[i]), int(stops[i]))
            for i, item in sorted(hits)
        )


def _window_stride(size: int) -> int:
    """Return the stride between indexed windows. Adjacent windows of a very long item are nearly identical."""
    return 1 + size // 128


class _LeakMatch(NamedTuple):
    """A match of a benchmark item, with offsets into the case-folded text."""

    row: int
    item: int
    similarity: float
    start: int
    end: int


class _ItemIndex:
    """One shard of the benchmark. Its Hamming indexes are larger than its texts, so each worker builds them locally."""

    def __init__(self, items: Sequence[tuple], search: LeakSearch):
        self._ids, self._texts, self._weights = zip(*items)
        self._search = search

    @cached_property
    def _items(self) -> list[_BenchmarkItem]:
        return [
            _BenchmarkItem(text, weights, self._search)
            for text, weights in zip(self._texts, self._weights)
        ]

    @cached_property
    def _indexes(self) -> dict[int, list[_WindowIndex]]:
        """One index per window size, grouped by shingle length."""
        groups = defaultdict(list)
        indexes = defaultdict(list)
        for item_idx, (item, text) in enumerate(zip(self._items, self._texts)):
            min_words = item.shortest_leak()
            size = self._search.window_size(min_words - _window_stride(min_words) + 1)
            groups[item.shingle_words, size].append(
                (item_idx, item, _TokenizedTexts([text.casefold()]).words.hashes)
            )
        for (shingle_words, size), items in groups.items():
            indexes[shingle_words].append(
                _WindowIndex(size, items, self._search.radius)
            )
        return indexes

    @cached_property
    def _may_be_anchor(self) -> np.ndarray:
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        for index in sum(self._indexes.values(), []):
            prefilter[index.anchors >> (64 - _FILTER_BITS)] = True
        return prefilter

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """For each text, return the best match of every item it contains as (item_id, start, end, similarity)."""
        folded = ["".join(map(str.casefold, _stretches(text))) for text in texts]
        matches = list(
            self._verified(
                _TokenizedTexts(
                    [text if len(text) <= STRETCH_CHARS else "" for text in folded]
                )
            )
        )
        for row, text in enumerate(folded):
            if len(text) > STRETCH_CHARS:
                matches += (leak._replace(row=row) for leak in self._in_stretches(text))
        best_matches = {
            leak[:2]: leak
            for leak in sorted(matches, key=lambda leak: (leak.similarity, -leak.end))
        }
        results = [[] for _ in texts]
        for row, item, similarity, start, end in best_matches.values():
            text = texts[row]
            results[row].append(
                (
                    self._ids[item],
                    _to_original_offset(text, start),
                    _to_original_offset(text, end - 1) + 1,
                    similarity,
                )
            )
        return results

    def _verified(self, tokenized: _TokenizedTexts) -> Iterator[_LeakMatch]:
        for shingle_words, indexes in self._indexes.items():
            shingles = _shingle_hashes(tokenized.words.hashes, shingle_words)
            positions = np.flatnonzero(
                self._may_be_anchor[shingles >> (64 - _FILTER_BITS)]
            )
            for index in indexes:
                for row, item, first, stop in index.candidates(
                    tokenized.words, positions, shingles[positions]
                ):
                    if best_match := self._items[item].best_stretch(
                        tokenized.spelled(first, stop)
                    ):
                        similarity, start, end = best_match
                        yield _LeakMatch(
                            row,
                            item,
                            similarity,
                            *tokenized.place(row, first + start, first + end),
                        )

    def _in_stretches(self, folded: str) -> Iterator[_LeakMatch]:
        """Scan a long text in segments that overlap enough for any leak and its context to fit within one segment."""
        overlap, start, size = (
            3 * max(item.n_words for item in self._items) + 1,
            0,
            STRETCH_CHARS,
        )
        while True:
            tokenized, is_last = _TokenizedTexts(
                [folded[start : start + size]]
            ), start + size >= len(folded)
            if not is_last and len(tokenized.words.starts) <= 2 * overlap:
                size *= 2
                continue
            # Skip matches that end at the segment boundary, since their last word may be truncated.
            complete_leaks = (
                leak for leak in self._verified(tokenized) if is_last or leak.end < size
            )
            yield from (
                leak._replace(start=start + leak.start, end=start + leak.end)
                for leak in complete_leaks
            )
            if is_last:
                return
            start, size = start + int(tokenized.words.starts[-overlap]), STRETCH_CHARS


def _leaks_column(
    items: DataFrame, search: LeakSearch, return_type: DataType
) -> Column:
    index = broadcast_with_code(
        items.sparkSession, _ItemIndex(items.drop("item").collect(), search)
    )
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def find_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for chunk in iter_decoded_chunks(texts)
                for leaks in index.value.leaks(chunk)
            ],
            arrow_type,
        )

    return find_leaks(null_to_empty("text").cast("binary"))
