import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tickloom.llm.jobs import train_quality_model, quality_scores, read_corpus_table
from tickloom.llm.quality import (
    STATISTIC_NAMES,
    drop_low_quality_documents,
    fit_quality_model,
    build_labelled_examples,
    text_statistics,
)

EXAMPLES_SCHEMA = "statistics array<double>, label int"


def collect_statistics(spark, texts, n_partitions=1):
    docs = documents(spark, enumerate(texts)).repartition(n_partitions)
    return [
        row[1]
        for row in sorted(docs.select("doc_id", text_statistics("text")).collect())
    ]


def test_statistics_of_short_text(spark):
    (values,) = collect_statistics(spark, ["Go go, GO go go go!\nYear 2024 #"])
    n_words, n_chars = 9 + 20, 23 + 100
    sizes = [n_words, n_chars / n_words, n_words / 2]
    ratios = [
        4 / n_chars,
        4 / n_chars,
        1 / n_chars,
        2 / n_chars,
        7 / n_words,
        2 / n_words,
        2 / n_words,
        3 / n_words,
        0,
    ]
    assert values == pytest.approx([*map(math.log, sizes), *map(math.sqrt, ratios)])


def test_statistics_match_reference_on_random_texts(spark):
    upper, digits, punctuation, symbols = "AÉ", "07", ".,«", "#!😀"

    def reference_statistics(text):
        words = text.lower().split()
        trigrams = list(zip(words, words[1:], words[2:]))
        n_words = len(words) + 20
        n_chars = len("".join(words)) + 100
        char_ratios = [
            sum(map(text.count, chars)) / n_chars
            for chars in (upper, digits, punctuation, symbols)
        ]
        counts = [
            sum(len(word) <= 3 for word in words),
            sum(word[-1] in symbols for word in words),
        ]
        counts += [
            sum(a == b for a, b in pairwise(words)),
            *(len(ngrams) - len(set(ngrams)) for ngrams in (words, trigrams)),
        ]
        sizes = [n_words, n_chars / n_words, n_words / (text.count("\n") + 1)]
        return pytest.approx(
            [
                *np.log(sizes),
                *np.sqrt([*char_ratios, *(count / n_words for count in counts)]),
            ]
        )

    alphabet = f"{'aé ' * 9}\n\t{upper}{digits}{punctuation}{symbols}"
    texts = [
        "a" + "".join(random.Random(n).choices(alphabet, k=10 * n)) for n in range(200)
    ]
    assert collect_statistics(spark, texts) == list(map(reference_statistics, texts))


def test_statistics_are_finite_cover_full_text_and_are_independent_of_partitioning(
    spark,
):
    texts = [
        *EDGE_CASE_TEXTS,
        "again again",
        "again again",
        random_text(0, 100_000) + " !!!" * 100_000,
    ]
    statistics = collect_statistics(spark, texts)
    assert statistics[:3] == [None] * 3 and np.isfinite(statistics[3:]).all()
    assert statistics == collect_statistics(spark, texts, 8)
    assert statistics[-1][STATISTIC_NAMES.index("repeated_trigrams")] == pytest.approx(
        math.sqrt(0.5), abs=1e-3
    )


def test_scores_match_reference_gaussian_posteriors(spark):
    rng = np.random.default_rng(0)
    n_features = len(STATISTIC_NAMES)
    samples = [
        rng.normal(0, 1.3, (40, n_features)),
        rng.normal(0.3, 1, (160, n_features)),
    ]
    rows = [(values.tolist(), label) for label in (0, 1) for values in samples[label]]
    invalid_rows = [(rows[0][0], None), (rows[0][0], 7), (None, 1)]
    model = fit_quality_model(
        spark.createDataFrame(rows + invalid_rows, EXAMPLES_SCHEMA),
        pooling=0.3,
        shrinkage=0.2,
    )

    all_samples = np.vstack(samples)
    priors = np.array([41, 161]) / 202
    class_covariances = [np.cov(sample.T, bias=True) for sample in samples]
    densities = []
    for sample, covariance, prior in zip(samples, class_covariances, priors):
        blended = 0.7 * covariance + 0.3 * (
            priors[0] * class_covariances[0] + priors[1] * class_covariances[1]
        )
        regularized = 0.8 * blended + np.diag(0.2 * all_samples.var(axis=0) + 1e-6)
        centred = all_samples - sample.mean(axis=0)
        distances = (centred @ np.linalg.inv(regularized) * centred).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(regularized))
        )
    scores = [
        row[0]
        for row in spark.createDataFrame(rows, EXAMPLES_SCHEMA)
        .select(model.score("statistics"))
        .collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(("n_good", "expected"), [(0, 0.5), (3, 0.8)])
def test_non_blank_texts_fall_back_to_prior_when_a_class_is_missing(
    spark, n_good, expected
):
    model = fit_quality_model(
        spark.createDataFrame(
            [([1.0] * len(STATISTIC_NAMES), 1)] * n_good, EXAMPLES_SCHEMA
        )
    )
    scores = (
        documents(spark, enumerate(EDGE_CASE_TEXTS))
        .select(model.score(text_statistics("text")))
        .collect()
    )
    assert [row[0] for row in scores] == pytest.approx(
        [0] * 3 + [expected] * (len(EDGE_CASE_TEXTS) - 3)
    )


@pytest.mark.parametrize("broadcast_labels", [100, 0])
def test_labelled_examples_match_with_and_without_broadcast(spark, broadcast_labels):
    rows = [
        (1, "twice over"),
        (1, "twice over"),
        (2, "disputed"),
        (3, None),
        (4, "unlabelled"),
        (None, "no id"),
    ]
    docs = documents(spark, rows).withColumns(
        {"label": lit("mine"), "statistics": lit("mine")}
    )
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (9, 1), (None, 1)],
        "doc_id int, label int",
    )
    duplicate_stats, conflicting_stats = collect_statistics(
        spark, ["twice over", "disputed"]
    )
    expected = [
        (duplicate_stats, 1),
        (duplicate_stats, 1),
        (conflicting_stats, 0),
        (conflicting_stats, 1),
        (None, 0),
    ]
    examples = build_labelled_examples(docs, labels, broadcast_labels).collect()
    assert sorted(map(tuple, examples), key=str) == sorted(expected, key=str)
    assert build_labelled_examples(docs.limit(0), labels, broadcast_labels).isEmpty()
    assert build_labelled_examples(docs, labels.limit(0), broadcast_labels).isEmpty()


def test_model_trained_on_labelled_texts_only_matches_job_scores(spark, medium_data):
    score = train_quality_model(spark, medium_data).score(text_statistics("text"))
    scores = dict(
        read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", score)
        .collect()
    )
    expected = dict(
        quality_scores(spark, medium_data).select("doc_id", "score").collect()
    )
    assert scores == pytest.approx(expected, abs=1e-6)


def test_drop_low_quality_documents_preserves_good_rows(spark):
    # The corrupted texts are synthetic test data.
    good = [random_text(n, 30 + n) for n in range(40)]
    corrupted = [random_text(n, 30 + n).replace(" ", "!! ") for n in range(40)]
    labelled = spark.createDataFrame(
        [(text, int(text in good)) for text in good + corrupted],
        "text string, label int",
    )
    model = fit_quality_model(
        labelled.withColumn("statistics", text_statistics("text"))
    )
    docs = documents(
        spark,
        [
            (1, good[5]),
            (1, good[5]),
            (None, random_text(99, 50)),
            (2, corrupted[5]),
            (3, None),
        ],
    )
    docs = docs.withColumns({"score": lit("mine"), "statistics": lit("mine")})
    assert drop_low_quality_documents(docs, model, 0.3).collect() == docs.collect()[:3]
    assert drop_low_quality_documents(docs.limit(0), model, 0.3).isEmpty()


def test_quality_scores_job_is_accurate_on_held_out_labels_without_leakage(
    spark, medium_data, tmp_path
):
    labels = read_corpus_table(spark, medium_data, "labels")
    scores = quality_scores(spark, medium_data)
    labelled_scores = scores.join(labels, "doc_id")
    by_class = (
        labelled_scores.filter("held_out")
        .groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert len(by_class) == 2 and min(accuracy for _, accuracy in by_class) >= 0.9

    flipped_labels = labelled_scores.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, medium_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        [row.score for row in sorted(df.collect())]
        for df in (scores, quality_scores(spark, tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-6)
