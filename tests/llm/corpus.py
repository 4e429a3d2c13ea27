"""Synthetic texts and helpers for the corpus tests."""

import random
import string

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "12345 ?!",
    "ÉCOLE İstanbul straße \u212a no\u00a0break 😀 𝒳 \x00 \ufeff 日本語のテキスト",
    "x" * 5000,
    "again " * 300,
]


def random_text(seed, n_words, letters=string.ascii_lowercase):
    """Generate `n_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_word(text, position, word="changed"):
    words = text.split()
    return " ".join([*words[:position], word, *words[position + 1 :]])


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
        DOCUMENTS_SCHEMA,
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(name in get_executed_plan(df) for name in ("Python", "Arrow", "Pandas"))
