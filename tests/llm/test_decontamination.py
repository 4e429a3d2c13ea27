import math
import pickle
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    replace_word,
)
from tickloom.llm.decontamination import (
    LeakSearch,
    _ItemIndex,
    add_leaks,
    drop_contaminated,
)
from tickloom.llm.hamming import HammingIndex, window_fingerprints
from tickloom.llm.jobs import benchmark_leaks, read_corpus_table
from tickloom.llm.shipping import broadcast_with_code

BENCHMARK_SCHEMA = "item_id long, text string"
INSTRUCTION = random_text("instruction", 40)
ITEMS = {
    **{n: random_text(f"item {n}", n) for n in (5, 17, 37, 59, 300)},
    **{1000 + n: f"{INSTRUCTION} {random_text(f'question {n}', 6)}" for n in range(30)},
    3: "one",
}
ITEM_ROWS = [*ITEMS.items(), (17, ITEMS[17]), (1, None), (2, "")]


def embed_passage(passage, seed=0, n_words=200):
    return f"😀 {random_text(f'before {seed}', n_words)} {passage} {random_text(f'after {seed}', n_words)}"


TEXTS = {
    **{f"whole {n}": embed_passage(ITEMS[n], n) for n in (5, 17, 37, 59, 300)},
    "alone": ITEMS[37],
    "restyled": embed_passage(",\n ".join(ITEMS[37].upper().split())),
    "edited": embed_passage(replace_word(ITEMS[59], 30)),
    "two": embed_passage(f"{ITEMS[17]} {ITEMS[59]} {ITEMS[17]}"),
    "end of a long text": f"{random_text('long', 120_000)} {ITEMS[17]}",
    "first half": f"{random_text(1, 50)} {' '.join(ITEMS[59].split()[:30])}",
    "second half": f"{' '.join(ITEMS[59].split()[30:])} {random_text(2, 50)}",
    "backwards": embed_passage(" ".join(reversed(ITEMS[37].split()))),
    "instruction only": embed_passage(INSTRUCTION),
    **{f"odd {n}": text for n, text in enumerate(EDGE_CASE_TEXTS)},
}


def leaks_by_name(spark, search):
    docs = spark.createDataFrame(
        [(*row, "mine") for row in TEXTS.items()],
        "name string, text string, Leaks string",
    )
    result = add_leaks(
        docs.coalesce(1), spark.createDataFrame(ITEM_ROWS, BENCHMARK_SCHEMA), search
    )
    assert "Exchange" not in get_executed_plan(result).replace("BroadcastExchange", "")
    return {row.name: row.leaks for row in result.collect()}


@pytest.fixture(scope="module")
def leaks(spark):
    return leaks_by_name(spark, LeakSearch())


def test_window_fingerprints_match_naive_majority_vote():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
    for sizes in ([1, 4, 13, 255], [7, 700, 6000]):
        for size, actual in zip(sizes, window_fingerprints(hashes, sizes)):
            votes = (
                2 * bits[i : i + size].sum(axis=0) > size
                for i in range(len(hashes) - size + 1)
            )
            assert actual.tolist() == [
                sum(1 << int(bit) for bit in np.flatnonzero(vote)) for vote in votes
            ]


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11, 15])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = np.repeat(rng.integers(0, 2**64, 30, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 18, replace=False))
        for n in range(3000)
    ]
    probes = rng.choice(indexed, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert set(HammingIndex(indexed, radius).search(probes)) == set(
        map(tuple, expected.tolist())
    )


def test_detects_injected_items_without_false_positives(leaks):
    assert {
        name: [leak.item_id for leak in doc_leaks]
        for name, doc_leaks in leaks.items()
        if doc_leaks
    } == {
        **{f"whole {n}": [n] for n in (5, 17, 37, 59, 300)},
        "alone": [37],
        "restyled": [37],
        "edited": [59],
        "two": [17, 59],
        "end of a long text": [3, 17],
        f"odd {EDGE_CASE_TEXTS.index('one')}": [3],
    }


def test_leak_reports_first_match_span_in_code_points(leaks):
    for name in ("whole 37", "whole 300", "alone", "two", "end of a long text"):
        for item_id, start, end, similarity in leaks[name]:
            assert (start, end, similarity) == (
                *re.search(rf"\b{ITEMS[item_id]}\b", TEXTS[name]).span(),
                1,
            )


def test_similarity_is_fraction_of_matched_shingle_weight(leaks):
    doc_freq = Counter(word for text in ITEMS.values() for word in set(text.split()))
    idf = [math.log1p(len(ITEMS) / doc_freq[word]) for word in ITEMS[59].split()]
    weights = [sum(idf[i : i + 5]) for i in range(55)]
    assert leaks["edited"][0].similarity == pytest.approx(
        1 - sum(weights[26:31]) / sum(weights)
    )


@pytest.mark.parametrize("min_similarity", [0.5, 0.8])
def test_truncated_item_detection_matches_brute_force(spark, min_similarity):
    items = {n: random_text(f"item {n}", n).split() for n in (16, 48, 59)}
    doc_freq = Counter(word for words in items.values() for word in set(words))

    def compute_similarity(item, words):
        idf = [math.log1p(len(items) / doc_freq[word]) for word in item]
        weights = {
            tuple(item[i : i + 5]): sum(idf[i : i + 5]) for i in range(len(item) - 4)
        }
        shingles = [tuple(words[i : i + 5]) for i in range(len(words))]
        windows = (set(shingles[i : i + len(weights)]) for i in range(len(words)))
        return max(
            sum(weights.get(shingle, 0) for shingle in window) for window in windows
        ) / sum(weights.values())

    # Deliberately truncate synthetic items, then place them alone, next to a few filler words, and in a longer text.
    filler, texts = random_text("other", 70).split(), []
    for words in items.values():
        for n_removed in range(1, 14):
            for part in (
                words[:-n_removed],
                words[n_removed:],
                words[1:-n_removed],
                words[:7] + words[7 + n_removed :],
            ):
                texts += [
                    part,
                    filler[:3] + part,
                    part + filler[:3],
                    filler + part,
                    filler + part + filler,
                ]
    docs = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    benchmark = spark.createDataFrame(
        [(n, " ".join(words)) for n, words in items.items()], BENCHMARK_SCHEMA
    )
    rows = add_leaks(
        docs, benchmark, LeakSearch(min_similarity=min_similarity)
    ).collect()
    actual = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in rows
        for leak in row.leaks
    }
    reference = {
        (doc_id, n): compute_similarity(item, words)
        for doc_id, words in enumerate(texts)
        for n, item in items.items()
    }
    assert (texts.index(items[48][:-1]), 48) in actual
    assert actual == pytest.approx(
        {pair: score for pair, score in reference.items() if score >= min_similarity}
    )


def find_leaked_items(spark, items, texts):
    rows = add_leaks(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(enumerate(items), BENCHMARK_SCHEMA),
    ).collect()
    return [
        [(leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks]
        for row in rows
    ]


def test_detects_short_items_and_items_without_spaces(spark):
    # These questions are synthetic.
    items = [
        "Who painted the bridge",
        "6 * 7",
        "如果一列火车每小时行驶六十公里那么三小时后它一共行驶了多少公里",
        "?!",
    ]
    texts = [
        *items,
        "So: WHO painted, the bridge?",
        f"他问道{items[2]}呢abc",
        "who painted the door",
        "6 77 ?!",
    ]
    assert find_leaked_items(spark, items, texts) == [
        *([(item_id, items[item_id])] for item_id in range(3)),
        [],
        [(0, "WHO painted, the bridge")],
        [(2, items[2])],
        [],
        [],
    ]


def test_detects_all_benchmark_items_case_insensitively_with_correct_spans(
    spark, medium_data
):
    items = [
        row.text for row in read_corpus_table(spark, medium_data, "benchmark").collect()
    ] + ["Maß für İhn ist ß"]
    for convert_case in (str.upper, str):
        actual = find_leaked_items(
            spark, items, [f"Straße ﬁ {convert_case(item)} Fuß" for item in items]
        )
        assert actual == [
            [(item_id, convert_case(item).rstrip(".,?!"))]
            for item_id, item in enumerate(items)
        ]


def test_edited_item_detection_closely_matches_brute_force(spark, medium_data):
    benchmark = read_corpus_table(spark, medium_data, "benchmark")
    items = {
        row.item_id: re.findall(r"[^\W_]+", row.text.casefold())
        for row in benchmark.collect()
    }
    doc_freq = Counter(word for words in items.values() for word in set(words))
    rng = random.Random(0)
    cases = []

    def compute_similarity(item, words):
        item_shingles = Counter(tuple(item[i : i + 5]) for i in range(len(item) - 4))
        weights = {
            shingle: sum(math.log1p(len(items) / doc_freq[word]) for word in shingle)
            for shingle in item_shingles
        }
        shingles = [tuple(words[i : i + 5]) for i in range(len(words))]
        windows = (
            item_shingles & Counter(shingles[i : i + item_shingles.total()])
            for i in range(len(words))
            if shingles[i] in item_shingles
        )
        overlap_weights = (
            sum(map(weights.get, window.elements())) for window in windows
        )
        return max(overlap_weights, default=0) / sum(
            map(weights.get, item_shingles.elements())
        )

    # Deliberately corrupt the copies: substitute, insert and delete words, and truncate the ends.
    for item_id, words in rng.choices(list(items.items()), k=4000):
        words = words[
            rng.choice([0, 0, 1, 3]) : len(words)
            - rng.choice([0, 0, 1, len(words) // 10])
        ]
        for i in rng.sample(range(len(words)), rng.randint(1, 2)):
            words[i : i + rng.randint(0, 3)] = random_text(
                len(cases), rng.randint(0, 3)
            ).split()
        cases.append(
            (
                item_id,
                rng.choice(
                    [" ".join(words), embed_passage(" ".join(words), len(cases), 30)]
                ),
            )
        )

    rows = add_leaks(
        documents(spark, [(n, text) for n, (_, text) in enumerate(cases)]), benchmark
    ).collect()
    actual = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in rows
        for leak in row.leaks
    }
    reference = {
        (n, item_id): compute_similarity(items[item_id], text.split())
        for n, (item_id, text) in enumerate(cases)
    }
    expected_pairs = {pair for pair, score in reference.items() if score >= 0.8}
    assert actual == pytest.approx(
        {pair: reference[pair] for pair in expected_pairs & actual.keys()}
    )
    assert len(actual) >= 0.99 * len(expected_pairs) > 1000


def test_chunked_scan_matches_full_text_scan(monkeypatch):
    index = _ItemIndex([(n, ITEMS[n], [1.0] * n) for n in (5, 17, 59)], LeakSearch())
    passages = [
        ITEMS[5] + "x",
        "ß" * 3000,
        replace_word(ITEMS[59], 9),
        ITEMS[17],
        " " * 3000,
        ITEMS[17],
    ]
    texts = [
        " ".join(embed_passage(passage, n, n) for passage in passages)
        for n in range(100, 250)
    ]
    expected = list(map(sorted, index.leaks(texts)))
    assert all([leak[0] for leak in leaks] == [17, 59] for leaks in expected)
    monkeypatch.setattr("tickloom.llm.decontamination.STRETCH_CHARS", 1200)
    assert list(map(sorted, index.leaks(texts))) == expected


def test_peak_memory_is_bounded_for_very_long_text():
    index = _ItemIndex([(59, ITEMS[59], [1.0] * 59)], LeakSearch())
    text = f"{random_text('long', 10_000)} " * 340 + ITEMS[59]
    tracemalloc.start()
    actual, (_, peak) = index.leaks([text]), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [[(59, len(text) - len(ITEMS[59]), len(text), 1)]]
    assert len(text) > 20_000_000 and peak < 3 * len(text)


def test_multi_pass_search_with_exact_window_sizes_matches_default(spark, leaks):
    assert leaks_by_name(spark, LeakSearch(size_bits=64, index_bytes=4000)) == leaks


def test_broadcasts_items_but_not_index(spark, monkeypatch):
    sizes = []

    def broadcast_spy(session, value):
        sizes.append(len(pickle.dumps(value)))
        return broadcast_with_code(session, value)

    monkeypatch.setattr(
        "tickloom.llm.decontamination.broadcast_with_code", broadcast_spy
    )
    result = add_leaks(
        documents(spark, [(1, TEXTS["alone"])]),
        spark.createDataFrame(ITEM_ROWS, BENCHMARK_SCHEMA),
    )
    assert [leak.item_id for leak in result.first().leaks] == [37]
    assert 0 < sum(sizes) < 5 * sum(map(len, ITEMS.values()))


def test_drop_contaminated_preserves_duplicate_rows_and_all_columns(spark):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (None, None),
        (2, TEXTS["alone"]),
        (None, TEXTS["alone"]),
    ]
    docs = documents(spark, rows).withColumn("leaks", lit("mine"))
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(None, ITEMS[37])], BENCHMARK_SCHEMA)
    )
    assert clean_docs.collect() == docs.collect()[:3]


def test_empty_tables(spark):
    docs = documents(spark, [(1, TEXTS["alone"])])
    benchmark = spark.createDataFrame(ITEM_ROWS, BENCHMARK_SCHEMA)
    assert add_leaks(docs, benchmark.limit(0)).first().leaks == []
    assert add_leaks(docs.limit(0), benchmark).isEmpty()


def test_benchmark_leaks_matches_substring_search(spark, medium_data):
    items = [
        row.text for row in read_corpus_table(spark, medium_data, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, medium_data, "documents").collect()
    contaminated_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    assert {
        row.doc_id
        for row in benchmark_leaks(spark, medium_data)
        .filter("similarity = 1")
        .collect()
    } == contaminated_ids
    assert contaminated_ids
