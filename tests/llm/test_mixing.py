import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tickloom.llm.jobs import read_corpus_table, source_mix, build_standard_mix
from tickloom.llm.mixing import mix_sources, water_fill

SOURCES = ["hot"] * 8 + ["B", "a", "a", "é", "\uffff", "😀", None]
ROWS = [
    *(
        (
            n,
            random_text(n, random.Random(n).randint(1, 60)),
            None,
            SOURCES[n % len(SOURCES)],
        )
        for n in range(900)
    ),
    *((1000 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(2000, "a repeated row", None, "B")] * 2,
    (None, "no id", None, "hot"),
    (2001, "long " * 20_000, None, "hot"),
    (2002, None, None, "wordless"),
]


def reference_water_fill(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        share = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = {
            name
            for name in uncapped
            if weights[name] * share > max_epochs * sizes[name]
        }
        if not over_cap:
            return targets | {name: weights[name] * share for name in uncapped}
        targets |= {name: max_epochs * sizes[name] for name in over_cap}
        uncapped -= over_cap
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    return build_standard_mix(
        documents(spark, ROWS).withColumns(
            dict.fromkeys(["size", "target", "epoch"], lit("mine"))
        )
    )


@pytest.fixture(scope="module")
def ledger(mix):
    return mix.ledger.collect()


def test_targets_match_reference_water_fill(ledger):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    assert len(ledger) == len(ROWS)
    assert {row.source: row.source_size for row in ledger} == dict(sizes)
    expected = reference_water_fill(sizes, weights, 1.5 * sizes.total(), 2)
    assert {row.source: row.target for row in ledger} == pytest.approx(expected)


def test_document_copies_match_ledger(mix, ledger):
    mixed = mix.documents.collect()
    expected = Counter(
        (row.doc_id, epoch) for row in ledger for epoch in range(1, row.copies + 1)
    )
    assert Counter((row.doc_id, row.epoch) for row in mixed) == expected
    assert {(row["size"], row.target) for row in mixed} == {("mine", "mine")}
    assert all(
        row.taken == row["size"] * row.copies <= 2 * row["size"] for row in ledger
    )


def test_fractional_epochs_are_deterministic_per_seed_and_within_half_a_document_of_target(
    spark,
):
    docs = documents(spark, ROWS[:900])
    weight_rows = [
        ("hot", 1.0),
        ("hot", 2.0),
        ("a", 1.5),
        (None, 0.3),
        ("B", float("nan")),
        ("é", -1.0),
        ("absent", 9.0),
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    baseline, repartitioned, reseeded = (
        sorted(mix_sources(df, weights, 0.6, 2.5, seed).ledger.collect())
        for df, seed in ((docs, 1), (docs.repartition(7), 1), (docs, 2))
    )
    assert (
        [row.copies for row in baseline]
        == [row.copies for row in repartitioned]
        != [row.copies for row in reseeded]
    )

    by_source = defaultdict(list)
    for row in baseline:
        by_source[row.source].append(row)
    assert {source for source, rows in by_source.items() if rows[0].target} == {
        "hot",
        "a",
        None,
    }
    assert by_source["hot"][0].target == pytest.approx(2 * by_source["a"][0].target)
    for rows in by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row["size"] for row in rows) / 2
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1


def test_excess_budget_caps_every_source_at_max_epochs(spark):
    sources = spark.createDataFrame(
        [(10, 5.0), (100, 1.0), (1000, 1.0)], "source_size long, weight double"
    )
    assert sorted(row.target for row in water_fill(sources, 1e6, 3).collect()) == [
        30,
        300,
        3000,
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_mix = build_standard_mix(documents(spark, []))
    assert empty_mix.ledger.isEmpty() and empty_mix.documents.isEmpty()


def test_source_mix_job_matches_reference_and_approximates_targets(spark, medium_data):
    docs = {
        row.doc_id: row
        for row in read_corpus_table(spark, medium_data, "documents").collect()
    }
    sizes = {doc_id: len(row.text.encode().split()) for doc_id, row in docs.items()}
    totals, sampled_sizes = Counter(), Counter()
    for doc_id, size in sizes.items():
        totals[docs[doc_id].source] += size
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(totals))}
    targets = reference_water_fill(totals, weights, 1.5 * totals.total(), 2)
    actual = source_mix(spark, medium_data).collect()
    assert sorted(row.doc_id for row in actual) == sorted(docs)
    for row in actual:
        source = docs[row.doc_id].source
        assert row[1:4] == (
            sizes[row.doc_id],
            totals[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=max(sizes.values()) / 2)
