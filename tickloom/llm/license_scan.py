"""Detect license notices in pure Spark SQL, using a positional inverted index of each template's rarest words."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    map_keys,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.functions.arrays import bind_once
from tickloom.llm.columns import (
    ascii_lower,
    nested_literal,
    null_to_empty,
    temp_column_name,
)
from tickloom.llm.license_templates import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from tickloom.validation import require_columns

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, terms: array<struct<offset: int, word: string, weight: long>>, weight: long, "
    "needed: long, key_phrases: array<string>>>"
)
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"


def add_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*BASE_TEMPLATES, *NOTICE_TEMPLATES),
    slack: int = 5,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches in `text` as (start, template, label, score).

    Text is ASCII-lowercased and split on non-alphanumeric ASCII characters. Words are weighted by inverse document
    frequency (IDF) over `docs`. Each template is indexed by just enough of its rarest words that any match must
    contain at least one. When a text contains an indexed word, its postings give candidate start positions;
    `score` is the fraction of the template's weight found at the expected offsets from that start. Key phrases must
    also appear within `slack` words of the matched span.

    `template` is an index into `templates`. `start` is a zero-based word offset, negative if the text begins partway
    through a notice. Matches are sorted by start, then template. Texts are scanned twice and never shuffled. Null and
    empty texts have no words or matches. Duplicate rows each count toward IDF and each get a result.
    """
    require_columns(docs, ["text"], "document")
    if (
        slack < 0
        or not templates
        or not all(_split_words(t.text) and 0 < t.min_share <= 1 for t in templates)
    ):
        raise ValueError(
            "need a slack >= 0, and templates that have words and a min_share in (0, 1]"
        )
    words = regexp_extract_all(
        ascii_lower(null_to_empty("text")), lit(_WORD_PATTERN), 0
    )
    weights = _compute_idf_weights(
        docs,
        words,
        sorted(
            {word for template in templates for word in _split_words(template.text)}
        ),
    )
    weighted_templates = [
        _build_weighted_template(template, weights) for template in templates
    ]

    def scan(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _match_templates(words, weighted_templates, slack).alias("licenses"),
        )

    result_col = temp_column_name()
    scanned = docs.withColumn(result_col, bind_once(words, scan))
    return scanned.withColumns(
        {name: col(result_col)[name] for name in ("n_words", "licenses")}
    ).drop(result_col)


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _compute_idf_weights(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, int]:
    """Return the IDF of each template word, scaled by 1000 and rounded to an integer so that sums compare exactly."""
    doc_count_sentinel = ""
    doc_terms = array_append(
        array_intersect(words, nested_literal(vocabulary, "array<string>")),
        doc_count_sentinel,
    )
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    n_documents = doc_freqs.get(doc_count_sentinel, 0)
    return {
        word: round(1000 * math.log1p((n_documents + 1) / (doc_freqs.get(word, 0) + 1)))
        for word in vocabulary
    }


def _build_weighted_template(
    template: LicenseTemplate, weights: Mapping[str, int]
) -> dict:
    terms = [
        {"offset": offset, "word": word, "weight": weights[word]}
        for offset, word in enumerate(_split_words(template.text))
    ]
    total_weight = sum(term["weight"] for term in terms)
    return {
        "label": template.label,
        "terms": terms,
        "weight": total_weight,
        "needed": math.ceil(template.min_share * total_weight),
        "key_phrases": [
            f" {' '.join(_split_words(phrase))} " for phrase in template.key_phrases
        ],
    }


def _build_rare_word_postings(templates: Sequence[dict]) -> dict[str, list[dict]]:
    """Index each template's words, rarest first, until the remaining weight falls below the match threshold."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        remaining_weight = template["weight"]
        for term in sorted(template["terms"], key=lambda term: -term["weight"]):
            if remaining_weight >= template["needed"]:
                postings[term["word"]].append(
                    {"template": template_id, "offset": term["offset"]}
                )
                remaining_weight -= term["weight"]
    return postings


def _match_templates(words: Column, templates: Sequence[dict], slack: int) -> Column:
    rare_postings = _build_rare_word_postings(templates)
    n_templates = len(templates)
    postings = nested_literal(rare_postings, _POSTINGS_SCHEMA)
    template_array = nested_literal(templates, _TEMPLATES_SCHEMA)

    # Encode each (start, template) pair as one integer, because Spark deduplicates numeric arrays by hashing.
    def generate_candidates(rare_words: Column) -> Column:
        def get_word_candidates(word: Column, position: Column) -> Column:
            position = position.cast("long")
            encoded = transform(
                postings[word],
                lambda posting: (position - posting["offset"]) * n_templates
                + posting["template"],
            )
            return when(array_contains(rare_words, word), encoded).otherwise(array())

        distinct_candidates = array_distinct(
            flatten(transform(words, get_word_candidates))
        )
        return when(size(rare_words) > 0, sort_array(distinct_candidates)).otherwise(
            array()
        )

    def verify_candidate(candidate: Column) -> Column:
        start = floor(candidate / n_templates).cast("int")
        template_id = pmod(candidate, lit(n_templates)).cast("int")
        template = get(template_array, template_id)

        def add_matched_weight(acc: Column, term: Column) -> Column:
            return acc + when(
                get(words, start + term["offset"]) == term["word"], term["weight"]
            ).otherwise(0)

        context_start = greatest(start - slack, lit(0))
        context_words = F.slice(
            words,
            context_start + 1,
            start + size(template["terms"]) + slack - context_start,
        )
        context_text = concat_ws(" ", lit(""), context_words, lit(""))
        matched_weight = aggregate(
            template["terms"], lit(0).cast("long"), add_matched_weight
        )
        match = struct(
            start.cast("long").alias("start"),
            template_id.alias("template"),
            template["label"].alias("label"),
            (matched_weight / template["weight"]).alias("score"),
        )
        has_key_phrases = forall(
            template["key_phrases"], lambda phrase: context_text.contains(phrase)
        )
        return when((matched_weight >= template["needed"]) & has_key_phrases, match)

    candidates = bind_once(
        array_intersect(words, map_keys(postings)), generate_candidates
    )
    return F.filter(
        transform(candidates, verify_candidate), lambda match: match.isNotNull()
    )
