import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    uses_python_udf,
)
from tickloom.llm.jobs import license_report
from tickloom.llm.license_scan import add_licenses
from tickloom.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_report(doc_id, text):
    words = split_words(text)
    ngrams = (
        (pos, tuple(words[pos : pos + size]))
        for size in (2, 3)
        for pos in range(len(words) - size + 1)
    )
    matches = [(pos, PHRASES[ngram]) for pos, ngram in ngrams if ngram in PHRASES]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_report_finds_all_base_phrase_matches(spark, tmp_path):
    fragments = [
        "CC",
        "by",
        "general",
        "Public",
        "license",
        "all rights",
        "RESERVED",
        "é",
        "cc\u00a0by",
        "\n",
        "-",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random.Random(n).choices(fragments, k=200)) for n in range(100)),
        "by",
        "rights reserved",
        f"{random_text(0, 100_000)} All rights reserved",
        "cc-by " * 10_000,
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[21])]
    docs = documents(spark, rows).withColumns(
        {"n_words": lit("mine"), "word": lit("mine")}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = license_report(spark, tmp_path)
    assert not uses_python_udf(report) and "Exchange" not in get_executed_plan(report)
    actual = report.collect()
    assert Counter(row[:6] for row in actual) == Counter(
        reference_report(*row) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in actual
    )


def test_rare_word_index_matches_brute_force_alignment(spark):
    templates = [
        LicenseTemplate("x", "a b c d e f a", ("c d",), 0.5),
        LicenseTemplate("y", "f e g b", (), 0.6),
    ]
    texts = [
        " ".join(random.Random(n).choices("abcdefg", [9, 7, 5, 4, 3, 2, 1], k=n % 150))
        for n in range(300)
    ]
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    idf = {
        word: round(1000 * math.log1p(301 / (n + 1))) for word, n in doc_freq.items()
    }

    def find_matches(words):
        for start in range(-7, len(words)):
            for template_index, template in enumerate(templates):
                terms, words_by_pos = template.text.split(), dict(enumerate(words))
                score = sum(
                    idf[t]
                    for pos, t in enumerate(terms, start)
                    if words_by_pos.get(pos) == t
                )
                score /= sum(map(idf.get, terms))
                context = " ".join(
                    words[max(start - 1, 0) : max(start + len(terms) + 1, 0)]
                )
                if score >= template.min_share and all(
                    phrase in context for phrase in template.key_phrases
                ):
                    yield start, template_index, template.label, pytest.approx(score)

    actual = [
        row.licenses
        for row in add_licenses(
            documents(spark, enumerate(texts)), templates, slack=1
        ).collect()
    ]
    assert actual == [list(find_matches(text.split())) for text in texts]
    assert sum(map(len, actual)) > 100


def test_notice_matches_require_key_phrases(spark):
    cases = {
        "Released under the MIT License.": {"mit"},
        "Distributed under the MIT license": {"mit"},
        "Released under the MIT banner": set(),
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1.": set(),
        "licensed under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        "the GNU Lesser General Public License, version 3": {"gpl", "lgpl"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "// SPDX-License-Identifier: MIT": {"mit"},
        "# SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2.0"},
        "SPDX-License-Identifier: Apache-1.1": set(),
        "mit der Apache in public": set(),
    }
    texts = [
        *(f"{random_text(1, 20)} {text} {random_text(2, 20)}" for text in cases),
        *(notice.text for notice in NOTICE_TEMPLATES),
    ]
    scanned = add_licenses(documents(spark, enumerate(texts))).collect()
    labels = [{match.label for match in row.licenses} for row in scanned]
    assert labels[: len(cases)] == list(cases.values())
    assert all(
        notice.label in doc_labels
        for notice, doc_labels in zip(NOTICE_TEMPLATES, labels[len(cases) :])
    )


def test_empty_table(spark):
    assert add_licenses(documents(spark, [])).isEmpty()
