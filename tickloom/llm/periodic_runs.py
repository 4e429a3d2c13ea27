"""Detect and collapse consecutive word-level repetition, such as the output of a looping generator or broken scraper.

Candidate periods come from string synchronising sets (Kempa and Kociumaka, 2019). At scale t, every window of t words
is hashed. A position is selected if, of the t + 1 windows starting there, the first or last has the minimum hash.
Selection depends only on the next 2t words, so within a run it recurs with the run's period, and the distance between
two selected positions with equal contexts is a candidate period. Scale t finds every run with a period in [2t, 4t).
Windows with a period of at most t / 3 would all tie, so they are excluded from the minimum. These highly periodic
regions are detected separately: by direct comparison for periods below the first scale, and at smaller scales otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, arrow_udf, col, get, inline, when

from tickloom.llm.characters import CHUNK_BYTES, scramble
from tickloom.llm.columns import null_to_empty
from tickloom.llm.ragged import (
    RaggedArray,
    sizes_to_bounds,
    iter_chunks,
    concat_ranges,
    find_true_runs,
)
from tickloom.validation import require_columns, require_positive

MIN_RUN_WORDS = 24
# The search is guaranteed to find every run that repeats its period at least this many times.
MIN_REPEATS = 3

_INITIAL_SCALE = 4
_MAX_HASH_SENTINEL = np.iinfo(np.uint32).max
_RUN_FIELDS = ("start", "length", "period")


def add_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, min_repeats: float = MIN_REPEATS
) -> DataFrame:
    """Add a `runs` column with the periodic runs in `text`, and a `collapsed` column with the repetition removed.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of at least `min_words` words that
    repeats its smallest period at least `min_repeats` times. Runs are (start, length, period) structs measured in
    words, sorted by start and period, and may overlap or nest. `collapsed` drops every word that falls after the first
    period of any run and joins the rest with single spaces.

    Hashes only generate candidates; every run is verified against the words, so the result is exact. Null text is
    treated as empty: it has no runs and collapses to the empty string. No shuffle is required. A text of n words takes
    about O(n log n) time, and a task uses about 15 bytes of memory per byte of its longest text.
    """
    require_columns(docs, ["text"], "document")
    require_positive(min_words=min_words)
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"min_repeats must be at least {MIN_REPEATS}, not {min_repeats!r}"
        )

    @arrow_udf(
        "runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    )
    def find_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _find_and_collapse_runs(texts, min_words, min_repeats)
            for texts in iter_chunks(batches, CHUNK_BYTES)
        )

    # Wrap the UDF in a generator so the optimizer does not duplicate it in every expression that reads its result.
    run_columns = inline(array(find_runs(null_to_empty("text").cast("binary"))))
    return (
        docs.drop("runs", "collapsed")
        .select("*", run_columns)
        .withColumn("collapsed", col("collapsed").cast("string"))
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest length / period ratio, compared exactly: the first on ties, null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_cubic_runs(word_ids: np.ndarray, max_period: int) -> np.ndarray:
    """Return sorted (start, length, period) rows for all maximal runs with at least three repeats of their smallest period.

    The first and last elements of `word_ids` must be sentinels that each occur only once.
    """
    runs = np.concatenate(
        [
            _find_runs_with_period(word_ids, period)
            for period in range(1, 2 * _INITIAL_SCALE)
        ]
    )
    scale = 1
    hashes = scramble(word_ids.astype(np.uint64))
    while 2 * scale <= max_period:
        context_hashes = scramble(hashes[:-scale]) + hashes[scale:]
        if scale >= _INITIAL_SCALE:
            sync_positions = build_synchronising_set(hashes, scale, runs)
            runs = np.concatenate(
                [
                    runs,
                    _verified(
                        word_ids,
                        *_find_candidate_periods(
                            sync_positions, context_hashes[sync_positions], scale
                        ),
                    ),
                ]
            )
        scale, hashes = 2 * scale, context_hashes
    # Deduplicate spans found with several periods. Keep the smallest period, since the others are multiples of it.
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def build_synchronising_set(
    hashes: np.ndarray, scale: int, runs: np.ndarray
) -> np.ndarray:
    """Return the synchronising positions, given all window `hashes` and the `runs` with a period up to `scale / 3`."""
    ranks = (hashes >> np.uint64(33)).astype(np.uint32)
    starts, lengths, _ = runs[
        (runs[:, 1] >= scale) & (MIN_REPEATS * runs[:, 2] <= scale)
    ].T
    ranks[concat_ranges(starts, lengths - scale + 1)] = _MAX_HASH_SENTINEL
    rolling_min, width = ranks, 1
    while width < scale:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[:-1]) & (endpoint_min != _MAX_HASH_SENTINEL)
    )


def _find_runs_with_period(word_ids: np.ndarray, period: int) -> np.ndarray:
    starts, stops = find_true_runs(word_ids[:-period] == word_ids[period:])
    runs = np.column_stack(
        [starts, stops - starts + period, np.full_like(starts, period)]
    )
    return runs[runs[:, 1] >= MIN_REPEATS * period]


def _find_candidate_periods(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context recurs at a distance in [2 * scale, 4 * scale), and those distances.

    Equal contexts are more than `scale / 3` apart, so each position has at most 12 matches.
    """
    # Pack context and position into one sort key. Keys with different contexts differ by more than any period.
    position_mask = (
        2 ** (int(positions.max(initial=0) + 4 * scale).bit_length() + 1) - 1
    )
    keys = np.sort(
        (context_hashes >> np.uint64(1)).astype(np.int64) & ~position_mask | positions
    )
    indices, candidates = np.arange(len(keys)), []
    for step in count(1):
        indices = indices[indices + step < len(keys)]
        distances = keys[indices + step] - keys[indices]
        in_range = distances < 4 * scale
        indices = indices[in_range]
        distances = distances[in_range]
        candidates.append(
            np.stack([keys[indices] & position_mask, distances])[
                :, distances >= 2 * scale
            ]
        )
        if not len(indices):
            return tuple(np.concatenate(candidates, axis=1))


def _verified(
    word_ids: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Verify candidates against the words and return the runs around them.

    Nearby candidates with the same period are grouped and checked in a single comparison. A run starts at most one
    period before its first candidate, and its last repeat is within two periods after its last candidate.
    """
    order = np.lexsort((positions, periods))
    positions = positions[order]
    periods = periods[order]
    is_group_start = (np.diff(periods, prepend=0) != 0) | (
        np.diff(positions, prepend=0) > 3 * periods
    )
    is_group_end = np.roll(is_group_start, -1)
    periods = periods[is_group_start]
    starts = np.maximum(positions[is_group_start] - periods, 1)
    sizes = np.maximum(
        np.minimum(positions[is_group_end] + 2 * periods, len(word_ids) - periods - 1)
        - starts,
        0,
    )

    # Pad each range with one separator element so that matches from adjacent ranges do not merge.
    indices = concat_ranges(starts, sizes + 1)
    shifts = np.repeat(periods, sizes + 1)
    is_repeated = word_ids[indices] == word_ids[indices + shifts]
    is_repeated[np.cumsum(sizes + 1) - 1] = False
    match_starts, match_stops = find_true_runs(is_repeated)
    start = indices[match_starts]
    stop = indices[match_stops]
    period = shifts[match_starts]
    is_maximal = (word_ids[start - 1] != word_ids[start - 1 + period]) & (
        word_ids[stop] != word_ids[stop + period]
    )
    runs = np.column_stack([start, stop - start + period, period])
    return runs[is_maximal & (runs[:, 1] >= MIN_REPEATS * period)]


def _find_and_collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: float
) -> pa.StructArray:
    words, word_bounds = _split_words(texts)
    # Surround each text with unique sentinel IDs so that no run crosses a text boundary.
    sentinel_positions = word_bounds + np.arange(len(word_bounds))
    word_ids = np.insert(
        words.dictionary_encode().indices.to_numpy(),
        word_bounds,
        -1 - np.arange(len(word_bounds)),
    )
    runs = find_cubic_runs(word_ids, np.diff(word_bounds).max() // MIN_REPEATS)
    starts, lengths, periods = runs[
        runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])
    ].T
    starts_by_text = RaggedArray(starts, starts.searchsorted(sentinel_positions))
    run_structs = pa.StructArray.from_arrays(
        [
            starts - sentinel_positions[starts_by_text.row_numbers()] - 1,
            lengths,
            periods,
        ],
        _RUN_FIELDS,
    )

    start_counts, end_counts = (
        np.bincount(starts + offset, minlength=len(word_ids))
        for offset in (periods, lengths)
    )
    keep_mask = np.delete(np.cumsum(start_counts - end_counts) == 0, sentinel_positions)
    collapsed_words = pa.ListArray.from_arrays(
        sizes_to_bounds(keep_mask)[word_bounds],
        words.filter(keep_mask).cast(pa.binary()),
    )
    columns = [
        pa.ListArray.from_arrays(starts_by_text.bounds, run_structs),
        pc.binary_join(collapsed_words, b" "),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and the word offset of each text followed by the total word count."""
    data, bounds = RaggedArray.from_binary(texts)
    padded = np.insert(data, bounds, ord(" "))
    in_word = (padded != ord(" ")) & ((padded < ord("\t")) | (padded > ord("\r")))
    starts, stops = find_true_runs(in_word)
    words = RaggedArray(padded[in_word], sizes_to_bounds(stops - starts)).to_binary()
    return words, starts.searchsorted(bounds + np.arange(len(bounds)))
