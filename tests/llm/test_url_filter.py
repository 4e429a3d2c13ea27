import random
from urllib.parse import urlsplit

import pytest

from tests.llm.corpus import get_executed_plan
from tickloom.llm.jobs import URL_RULES, read_corpus_table, url_verdicts
from tickloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

CASES = [
    (
        "https://A.Example.ORG/es/7?x=/y",
        "a.example.org",
        "/es/7",
        "example.org/es/",
        BLOCK,
    ),
    (
        "https://example.org/en/1291/",
        "example.org",
        "/en/1291/",
        "example.org/en/1",
        BLOCK,
    ),
    ("https://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
    ("https://example.org/ES/7", "example.org", "/ES/7", "org/", ALLOW),
    ("https://example.org/es", "example.org", "/es", "org/", ALLOW),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("https://example.org", "example.org", "", None, ALLOW),
    ("https://example.com#/de/", "example.com", "", None, ALLOW),
    ("://É.com/de/a://b.org/\n#c", "É.com", "/de/a://b.org/\n", "com/de/", BLOCK),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
    (
        f"http://{'a.' * 50_000}com/fr/{'b/' * 50_000}",
        f"{'a.' * 50_000}com",
        f"/fr/{'b/' * 50_000}",
        "com/fr/",
        ALLOW,
    ),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    *[(None, "", "", None, ALLOW)] * 2,
]


def pages(spark, urls):
    return spark.createDataFrame(
        [(url, "mine", "mine") for url in urls],
        "url string, HOST string, verdict string",
    )


def test_classifies_known_urls_without_shuffle(spark):
    classified_df = classify_urls(pages(spark, [case[0] for case in CASES]), URL_RULES)
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == CASES
    )
    assert "Exchange" not in get_executed_plan(classified_df)


@pytest.mark.parametrize("trie_rules", [1000, 60])
def test_trie_lookup_matches_brute_force(spark, trie_rules):
    rng = random.Random(0)

    def random_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return host, rng.choice(
            ["", *["/" + "".join(rng.choices("ab/", k=rng.randint(0, max_length)))] * 9]
        )

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *random_host_and_path(3))
        for _ in range(150)
    ]
    url_parts = [random_host_and_path(4) for _ in range(1500)]

    def classify_brute_force(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
            default=None,
        )
        return (best.host + best.path, best.verdict) if best else (None, BLOCK)

    urls = [f"x://{host}{path}" for host, path in url_parts]
    actual = classify_urls(pages(spark, urls), rules, BLOCK, trie_rules).collect()
    assert len(actual) == len(url_parts)
    assert {(row.host, row.path): (row.rule, row.verdict) for row in actual} == {
        parts: classify_brute_force(*parts) for parts in url_parts
    }


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(pages(spark, []), URL_RULES).isEmpty()
    assert classify_urls(pages(spark, ["http://a.org/"]), []).select(
        "rule", "verdict"
    ).collect() == [(None, ALLOW)]


@pytest.mark.parametrize(
    "fields", [("deny", "org"), (BLOCK, ""), (BLOCK, "org/"), (BLOCK, "org", "es")]
)
def test_rejects_malformed_rules(fields):
    with pytest.raises(ValueError):
        UrlRule(*fields)


def test_url_verdicts_job_matches_brute_force(spark, medium_data):
    def build_expected_row(page_id, url):
        host = urlsplit(url).netloc.lower()
        path = urlsplit(url).path
        matches = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
        return (
            page_id,
            host,
            path,
            best and best.host + best.path,
            best.verdict if best else ALLOW,
        )

    input_rows = (
        read_corpus_table(spark, medium_data, "pages")
        .select("page_id", "url")
        .collect()
    )
    actual = sorted(url_verdicts(spark, medium_data).collect())
    assert actual == sorted(build_expected_row(*row) for row in input_rows) and {
        row.verdict for row in actual
    } == {ALLOW, BLOCK}
