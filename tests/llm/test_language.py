import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tickloom.llm.jobs import document_languages, read_corpus_table
from tickloom.llm.language import add_language, fit_language_model

# Synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "bcdefé", "cc": "cdef𐐨"}
LONG_WORD = random_text("long", 50, ALPHABETS["cc"]).replace(" ", "")[:150]
TRAINING_ROWS = [
    *(
        (n, random_text(n, 50 + 30 * n, letters), lang)
        for n, (lang, letters) in enumerate(ALPHABETS.items())
    ),
    *[(7, "cd cd fed", "aa")] * 2,
    (None, LONG_WORD, "cc"),
]
UNUSABLE_TRAINING_ROWS = [(8, "zzz", None), (9, None, "dd"), (10, "123", "dd")]


def features(word, order):
    ngrams = (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )
    return [ngram for ngram in ngrams if ngram != " "]


def reference_log_frequencies():
    counts = defaultdict(Counter)
    for _, text, lang in TRAINING_ROWS:
        for order in range(5):
            counts[lang, order].update(
                feature for word in text.split() for feature in features(word, order)
            )
    return {
        (*key, feature): math.log(n / counter.total())
        for key, counter in counts.items()
        for feature, n in counter.items()
    }


def reference_predict_language(text, log_freqs):
    scores = np.zeros(len(ALPHABETS))
    for word in text.split():
        for order in (0, 4, 3, 2, 1):
            if known := [
                f
                for f in features(word, order)
                if any((lang, order, f) in log_freqs for lang in ALPHABETS)
            ]:
                unseen_log_freq = min(
                    value for key, value in log_freqs.items() if key[1] == order
                ) - math.log(10)
                scores += [
                    np.mean(
                        [
                            log_freqs.get((lang, order, f), unseen_log_freq)
                            for f in known
                        ]
                    )
                    for lang in ALPHABETS
                ]
                break
    return list(ALPHABETS)[scores.argmax()], pytest.approx(
        1 / np.exp(scores - scores.max()).sum()
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, TRAINING_ROWS + UNUSABLE_TRAINING_ROWS).withColumn(
            "count", lit("mine")
        )
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, enumerate(texts)).withColumn("SCORE", lit("mine"))
    return [
        row[1:]
        for row in sorted(
            add_language(docs, model).select("doc_id", "lang_pred", "score").collect()
        )
    ]


def test_model_contains_all_word_and_ngram_frequencies(model):
    actual = {
        tuple(row.values())[:3]: row["log_frequency"]
        for row in model.features.to_pylist()
    }
    assert actual == pytest.approx(reference_log_frequencies())
    assert model.languages == ("cc", "bb", "aa")


def test_backoff_matches_per_word_reference_scoring(spark, model):
    texts = [
        f"{random_text(n + 100, random.Random(n).randint(1, 3), 'abcdeféxz𐐨')}c"
        for n in range(80)
    ] + ["cd fed"]
    log_freqs = reference_log_frequencies()
    assert predict_languages(spark, model, [text.upper() for text in texts]) == [
        reference_predict_language(text, log_freqs) for text in texts
    ]


def test_edge_case_texts(spark, model):
    mostly_bb_text = f"{random_text(0, 1000, ALPHABETS['aa'])} {random_text(1, 100_000, ALPHABETS['bb'])}"
    *edge_case_preds, unseen_pred, long_pred = predict_languages(
        spark, model, [*EDGE_CASE_TEXTS, "жжж", mostly_bb_text]
    )
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, edge_case_preds):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in ALPHABETS and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert unseen_pred == ("cc", pytest.approx(1 / 3))
    assert long_pred == ("bb", 1)
    assert predict_languages(spark, model, [None]) == [("und", 0)]


def test_max_features_keeps_top_features_with_exact_frequencies(spark):
    small_model = fit_language_model(documents(spark, TRAINING_ROWS), max_features=150)
    log_freqs = reference_log_frequencies()
    retained = {
        tuple(row.values())[:3]: row["log_frequency"]
        for row in small_model.features.to_pylist()
    }
    assert 0 < len(retained) <= 150
    assert retained == pytest.approx({key: log_freqs[key] for key in retained})
    assert not any(
        log_freqs[key] >= log_freqs[other]
        for key in log_freqs.keys() - retained
        for other in retained
        if key[:2] == other[:2]
    )
    assert [
        lang
        for lang, _ in predict_languages(
            spark, small_model, [text for _, text, _ in TRAINING_ROWS[:3]]
        )
    ] == list(ALPHABETS)


@pytest.mark.parametrize("max_features", [1, 150])
def test_max_features_does_not_affect_predictions(spark, max_features):
    small_model = fit_language_model(
        documents(spark, TRAINING_ROWS), max_features=max_features
    )
    log_freqs = reference_log_frequencies()
    seen = sorted({word for _, text, _ in TRAINING_ROWS for word in text.split()})
    unseen = [f"{random_text(n + 100, 2, 'abcdeféxz𐐨')}c" for n in range(40)]
    texts = [
        *seen,
        *unseen,
        *[f"cd {seen[0]} {seen[-1]} {seen[-1]} {unseen[0]} жжж"] * 2,
    ]
    expected = [reference_predict_language(text, log_freqs) for text in texts] + [
        ("cc", pytest.approx(1 / 3)),
        ("und", 0),
    ]
    docs = documents(spark, list(enumerate([*texts, "жжж", None])))
    actual = sorted(
        add_language(docs.union(docs), small_model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert [row[1:] for row in actual[::2]] == expected
    assert [row[1:] for row in actual[1::2]] == expected
    assert len(small_model.features) + len(small_model.counterparts) <= max_features


@pytest.mark.parametrize("max_features", [1, 500_000])
def test_long_words_are_not_split_or_truncated(spark, max_features):
    model = fit_language_model(
        documents(spark, TRAINING_ROWS), max_features=max_features
    )
    log_freqs = reference_log_frequencies()
    texts = [LONG_WORD, LONG_WORD[:64], LONG_WORD[:75] + "bé" * 40]
    *actual, huge_word_pred = predict_languages(spark, model, [*texts, "béd" * 300_000])
    assert (
        actual == [reference_predict_language(text, log_freqs) for text in texts]
        and huge_word_pred[0] == "bb"
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_data, tmp_path):
    baseline = document_languages(spark, small_data)
    docs = read_corpus_table(spark, small_data, "documents").join(
        baseline.select("doc_id", "held_out"), "doc_id"
    )
    docs.withColumn("lang", expr("if(held_out, 'xx', lang)")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(document_languages(spark, tmp_path), baseline)


def test_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    assert predict_languages(
        spark, fit_language_model(documents(spark, [])), ["words"]
    ) == [("und", 0)]


def test_document_languages_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = document_languages(spark, medium_data).join(
        read_corpus_table(spark, medium_data, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.98
    )
