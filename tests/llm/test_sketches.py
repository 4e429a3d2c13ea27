import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    uses_python_udf,
)
from tickloom.llm.jobs import document_sketches
from tickloom.llm.sketches import (
    estimate_containment,
    distinct_shingles,
    merge,
    merge_sketches_by,
    estimate_jaccard,
    sketch,
    to_hex,
)

WORDS = random_text("sketched", 100_000).split()


def part(start, stop):
    return " ".join(WORDS[start:stop])


def reference_shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def estimate_similarities(spark, pairs):
    texts = spark.createDataFrame(pairs, "a string, b string")
    a, b = col("a"), col("b")
    sketches = texts.select(sketch(a).alias("a"), sketch(b).alias("b"))
    estimates = sketches.select(
        estimate_jaccard(a, b), estimate_containment(a, b), distinct_shingles(a)
    )
    assert not uses_python_udf(estimates)
    return estimates.collect()


def exact_similarity(text_a, text_b):
    a = reference_shingles(text_a)
    b = reference_shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        *(
            (text, other)
            for text in EDGE_CASE_TEXTS
            for other in (text, None, "two  words")
        ),
        (part(0, 100), part(30, 131)),
        ("a b c d e", "e d c b a"),
    ]
    assert estimate_similarities(spark, pairs) == [
        pytest.approx(exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    pairs = [
        (part(0, 4000), part(shift, shift + 6000)) for shift in (0, 1000, 3000, 5000)
    ]
    pairs.append((part(0, 100_000), part(50_000, 100_000)))
    for pair, (jaccard, containment, cardinality) in zip(
        pairs, estimate_similarities(spark, pairs)
    ):
        assert (jaccard, containment) == pytest.approx(
            exact_similarity(*pair)[:2], abs=0.13
        )
        assert cardinality == pytest.approx(exact_similarity(*pair)[2], rel=0.25)


def test_containment_in_much_longer_text_is_null(spark):
    assert estimate_similarities(spark, [(part(0, 5), part(0, 100_000))])[0][1] is None


def test_smaller_sketch_is_prefix_of_larger_sketch(spark):
    small, large, hex_string = (
        spark.range(1)
        .select(
            sketch(lit(part(0, 300)), 16),
            sketch(lit(part(0, 300)), 1000),
            to_hex(sketch(lit(part(0, 300)), 16)),
        )
        .first()
    )
    assert len(large) == 296 and small == sorted(large)[:16]
    assert hex_string == "".join(f"{value % 2**64:016x}" for value in small)


def test_merged_sketches_of_overlapping_parts_match_full_text_sketch(spark):
    first, second, full = (
        sketch(lit(part(*bounds))) for bounds in ((0, 1504), (1500, 3004), (0, 3004))
    )
    merged, with_null, expected = (
        spark.range(1)
        .select(merge(first, second), merge(full, lit(None)), full)
        .first()
    )
    assert merged == with_null == expected

    rows = [
        *((None, part(start, start + 104)) for start in range(0, 3000, 100)),
        (None, part(0, 104)),
        (None, ""),
        (1, None),
    ]
    parts = documents(spark, rows).withColumns(
        {"sketch": sketch("text"), "col": lit("mine")}
    )
    by_document = merge_sketches_by(parts, ["doc_id"])
    assert dict(by_document.collect()) == {None: expected, 1: []}
    assert "row_number(), 128, Partial" in get_executed_plan(by_document)
    assert merge_sketches_by(parts.limit(0), ["doc_id"]).isEmpty()


def test_merge_rejects_k_above_window_group_limit_threshold(spark):
    session = spark.newSession()
    parts = documents(session, [(1, part(0, 20))]).withColumn(
        "sketch", sketch("text", k=2000)
    )
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        merge_sketches_by(parts, ["doc_id"], k=2000)
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2000")
    assert "row_number(), 2000, Partial" in get_executed_plan(
        merge_sketches_by(parts, ["doc_id"], k=2000)
    )


def test_document_sketches_job_returns_one_sketch_per_row(spark, tmp_path):
    documents(spark, [(1, part(0, 20)), (1, part(0, 20)), (None, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = document_sketches(spark, tmp_path).orderBy("doc_id").collect()
    assert [(doc_id, len(hashes), n) for doc_id, hashes, n in actual] == [
        (None, 0, 0),
        (1, 16, 16),
        (1, 16, 16),
    ]
