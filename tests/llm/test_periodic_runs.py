import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan, random_text
from tickloom.llm.characters import scramble
from tickloom.llm.jobs import read_corpus_table, repeated_passages
from tickloom.llm.periodic_runs import (
    add_periodic_runs,
    find_cubic_runs,
    most_repeated_run,
    build_synchronising_set,
)


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_words=24, min_repeats=3):
    """Find periodic runs by brute force, checking every period at every position."""
    word_ids = np.array(
        [hash(word) if isinstance(word, str) else word for word in words]
    )
    min_periods = {}
    for period in range(1, len(words) // 3 + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        for start, stop in edges.reshape(-1, 2)[
            np.diff(edges)[::2] >= 2 * period
        ].tolist():
            min_periods.setdefault((start, stop - start + period), period)
    runs = [
        (*span, period)
        for span, period in min_periods.items()
        if span[1] >= max(min_words, min_repeats * period)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def make_nested_repeats(rng, depth, n_symbols):
    """Generate word IDs with nested runs that repeat just under three times or more and may end mid-period."""
    if not depth:
        return rng.choices(range(n_symbols), k=rng.randint(1, 12))
    root = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, rng.randrange(depth), n_symbols)
    ]
    length = 3 * len(root) + rng.choice([-1, 0, 0, 1, rng.randint(0, 40)])
    return (root * 45)[:length] + rng.choices(range(n_symbols), k=rng.randint(0, 3))


def detect_runs(words):
    runs = find_cubic_runs(np.array([-1, *words, -2]), len(words) // 3)
    return [(start - 1, length, period) for start, length, period in runs.tolist()]


def results(docs, **options):
    rows = add_periodic_runs(docs, **options).collect()
    return [(row.text, list(map(tuple, row.runs)), row.collapsed) for row in rows]


@pytest.mark.parametrize("n_symbols", [1, 2, 3, 1000])
def test_finds_all_runs_in_nested_repeats(n_symbols):
    rng = random.Random(n_symbols)
    for _ in range(300):
        words = [
            word
            for _ in range(3)
            for word in make_nested_repeats(rng, rng.randint(0, 4), n_symbols)
        ]
        assert detect_runs(words) == reference_runs(words, min_words=1)


def test_detection_threshold_is_three_repeats_for_every_period():
    for period in range(1, 140):
        for root in (
            list(range(period)),
            [0] * (period - 1) + [1],
            [2] + [0, 1] * period,
        ):
            words = root[:period] * 3
            assert (0, len(words), period) in detect_runs(words)
            assert detect_runs(words[:-1]) == reference_runs(words[:-1], min_words=1)


def test_fibonacci_word_runs_match_reference():
    previous, words = [0], [0, 1]
    while len(words) < 4000:
        previous, words = words, words + previous
    assert detect_runs(words) == reference_runs(words, min_words=1)


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        "tickloom.llm.periodic_runs.scramble",
        lambda values: scramble(values) >> 61 << 61,
    )
    rng = random.Random(0)
    for _ in range(100):
        words = [word for _ in range(3) for word in make_nested_repeats(rng, 3, 20)]
        assert detect_runs(words) == reference_runs(words, min_words=1)


def test_synchronising_set_satisfies_size_density_and_consistency_conditions():
    scale = 32
    hashes = np.tile(np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64), 2)
    positions = build_synchronising_set(hashes, scale, np.zeros((0, 3), int))
    assert (
        len(positions) < 3 * len(hashes) / scale and np.diff(positions).max() <= scale
    )
    assert (positions[positions < 5000 - scale] + 5000).tolist() == positions[
        positions >= 5000
    ].tolist()


@pytest.mark.parametrize("options", [{}, {"min_words": 5, "min_repeats": 3.5}])
def test_add_periodic_runs_matches_reference(spark, options):
    rng = random.Random(1)
    vocabulary = ["a", "A", "é", "no\u00a0break", "😀", "\x00"]
    synthetic_texts = [
        "".join(
            vocabulary[word] + rng.choice([" ", "\n", "\t\r ", "\x0b"])
            for word in make_nested_repeats(rng, 3, 6)
        )
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *synthetic_texts,
        *["one two three four five six seven eight nine"] * 5,
        "x " * 23,
        "x " * 24,
    ]
    actual = results(
        documents(spark, [(None, text) for text in texts]).coalesce(2), **options
    )
    assert [text for text, _, _ in actual] == texts
    for text, runs, collapsed in actual:
        assert runs == reference_runs(reference_words(text), **options)
        assert collapsed == reference_collapse(reference_words(text), runs)


def test_finds_and_collapses_runs_in_very_long_text(spark):
    prefix = random_text("before", 50_000)
    root = f"FIRST {random_text('root', 99_999)}"
    text = f"{prefix} NEW {f'{root} ' * 4}{'la di ' * 200_000}"
    ((_, runs, collapsed),) = results(documents(spark, [(1, text)]))
    assert runs == [(50_001, 400_000, 100_000), (450_001, 400_000, 2)]
    assert collapsed == f"{prefix} NEW {root} la di"


def test_most_repeated_run_compares_exactly_and_returns_first_on_tie(spark):
    large_period = 10**9
    run_lists = [
        [],
        [(0, 30, 10), (5, 60, 20)],
        [
            (0, 3 * large_period + 4, large_period + 1),
            (7, 3 * large_period + 1, large_period),
        ],
    ]
    df = spark.createDataFrame(
        [(runs,) for runs in run_lists],
        "runs array<struct<start:long,length:long,period:long>>",
    )
    assert [
        run and run.start for (run,) in df.select(most_repeated_run("runs")).collect()
    ] == [None, 0, 7]


def test_overwrites_conflicting_columns_and_avoids_shuffle(spark):
    docs = documents(spark, [(1, "again " * 30)]).withColumns(
        {"Runs": lit(1), "start": lit("mine")}
    )
    result_df = add_periodic_runs(docs)
    assert result_df.select("runs.period", "collapsed", "start").first() == (
        [1],
        "again",
        "mine",
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert add_periodic_runs(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="min_repeats"):
        add_periodic_runs(docs, min_repeats=2)


def test_repeated_passages_job_matches_reference(spark, medium_data):
    texts = dict(
        read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = {
        row.doc_id: list(map(tuple, row.runs))
        for row in repeated_passages(spark, medium_data).collect()
    }
    assert actual == {
        doc_id: reference_runs(reference_words(text)) for doc_id, text in texts.items()
    }
    assert any(actual.values())
