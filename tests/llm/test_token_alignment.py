import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import flatten, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan, random_text
from tests.llm.test_tokenization import (
    byte_library,
    make_adversarial_texts,
    piece_library,
)
from tickloom.llm.jobs import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    read_corpus_table,
    token_alignments,
)
from tickloom.llm.token_alignment import (
    _Aligner,
    _encode_both,
    _PairCounts,
    align_tokenizers,
    parse_groups,
)
from tickloom.llm.tokenization import ByteBpe, SentencePieceBpe, resolve_vocabulary_path

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a▁b",
    "twice the same",
    "twice the same",
    random_text(0, 2000),
    *make_adversarial_texts(1500),
]

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


def piece_bytes(piece):
    return (
        bytes([int(piece[3:5], 16)])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


def reference_tokens(text):
    """Encode the full text with both tokenizers and return each one's tokens as (id, start, end) byte spans."""
    if not text:
        return [], []
    a = byte_library().encode(" " + text, add_special_tokens=False)
    b = piece_library().encode(text)
    bytes_a = [bytes(map(CHAR_TO_BYTE.get, token)) for token in a.tokens]
    bytes_b = [piece_bytes(piece) for piece in piece_library().id_to_piece(b)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return [], []
    return [
        [
            (token_id, *span)
            for token_id, span in zip(
                ids, pairwise(accumulate(map(len, token_bytes), initial=0))
            )
        ]
        for ids, token_bytes in ((a.ids, bytes_a), (b, bytes_b))
    ]


def plain_alignment(text):
    """Return a text's tokens, alignment groups and links, computed byte by byte without windowing."""
    tokenizations = reference_tokens(text)
    tokens_by_byte = [
        [token for token in tokens for _ in range(*token[1:])]
        for tokens in tokenizations
    ]
    links = [(a[0], b[0]) for a, b in dict.fromkeys(zip(*tokens_by_byte))]
    boundaries = sorted(
        {
            0,
            *(
                {end for _, _, end in tokenizations[0]}
                & {end for _, _, end in tokenizations[1]}
            ),
        }
    )
    groups = [
        [
            [token[0] for token in dict.fromkeys(tokens[slice(*span)])]
            for tokens in tokens_by_byte
        ]
        for span in pairwise(boundaries)
    ]
    return tokenizations, groups, links


def reference_alignment(texts):
    alignments = list(map(plain_alignment, texts))
    counts = Counter(pair for _, _, links in alignments for pair in set(links))
    max_counts = defaultdict(int)
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    rows = [
        (
            *map(len, (*tokenizations, groups, links)),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for tokenizations, groups, links in alignments
    ]
    return rows, sorted(
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    )


@pytest.fixture(scope="module")
def tokenizers():
    return ByteBpe(
        resolve_vocabulary_path(BYTE_VOCABULARY), adds_space=True
    ), SentencePieceBpe(resolve_vocabulary_path(PIECE_VOCABULARY))


@pytest.mark.parametrize("broadcast_pairs", [2_000_000, 100, 1])
def test_alignments_match_bytewise_reference(as_if_huge, tokenizers, broadcast_pairs):
    docs = documents(as_if_huge, list(enumerate(TEXTS)))
    actual, (rows, pairs) = align_tokenizers(
        docs, *tokenizers, broadcast_pairs
    ), reference_alignment(TEXTS)
    assert [
        row[1:]
        for row in sorted(
            actual.documents.select("doc_id", *METRIC_COLUMNS, "groups").collect()
        )
    ] == rows
    assert sorted(actual.pairs.collect()) == pairs
    assert rows[TEXTS.index("a▁b")] == rows[TEXTS.index(None)] == (0, 0, 0, 0, 0, 0, "")


def test_window_alignments_are_cached(tokenizers, monkeypatch):
    batch_sizes, align = [], _Aligner._align
    monkeypatch.setattr(
        _Aligner,
        "_align",
        lambda self, keys: batch_sizes.append(len(keys)) or align(self, keys),
    )
    aligner = _Aligner(*tokenizers)
    for text in (b"unhappily ever unhappily", b"ever after unhappily"):
        assert (
            aligner.windows(
                _encode_both(pa.array([text] * 5), *tokenizers)
            ).of_texts.sizes.tolist()
            == [3] * 5
        )
    assert batch_sizes == [2, 1]


def make_pair_counts(pairs, vocab_size_b):
    records = [
        dict(zip(_PairCounts._fields, (id_a * vocab_size_b + id_b, *stats)))
        for id_a, id_b, *stats in pairs
    ]
    return _PairCounts.of(pa.Table.from_pylist(records))


@pytest.mark.parametrize("stretch_tokens", [1, 5, 300])
def test_alignments_are_independent_of_chunk_size(
    tokenizers, monkeypatch, stretch_tokens
):
    monkeypatch.setattr("tickloom.llm.token_alignment.STRETCH_TOKENS", stretch_tokens)
    texts = [
        "",
        random_text(1, 150) * 2,
        "a▁b",
        "日" * 400,
        *make_adversarial_texts(60),
        random_text(1, 20),
        "",
    ]
    (rows, pairs), vocab_size_b = reference_alignment(texts), len(
        tokenizers[1].token_bytes
    )
    aligner = _Aligner(*tokenizers)
    encoded = _encode_both(pa.array(texts, pa.binary()), *tokenizers)
    pair_counts = aligner.count_pairs(encoded).to_pylist()
    assert [
        (*divmod(row["pair"], vocab_size_b), row["n_documents"]) for row in pair_counts
    ] == [pair[:3] for pair in pairs]
    assert [
        tuple(row.values())
        for row in aligner.describe(
            encoded, make_pair_counts(pairs, vocab_size_b)
        ).to_pylist()
    ] == rows
    expected_rare_links = [
        [
            a * vocab_size_b + b
            for a, b in plain_alignment(text)[2]
            if (a, b) != pairs[0][:2]
        ]
        for text in texts
    ]
    assert (
        aligner.rare_links(
            encoded, make_pair_counts(pairs[:1], vocab_size_b)
        ).to_pylist()
        == expected_rare_links
    )


def test_peak_memory_is_bounded_when_encoding_and_aligning_20m_characters(tokenizers):
    passage = random_text("long", 3000)
    texts = pa.array([f"{passage} ".encode() * (20_000_000 // len(passage))])
    aligner = _Aligner(*tokenizers)
    expected = aligner.count_pairs(
        _encode_both(pa.array([f"{passage} ".encode()]), *tokenizers)
    )
    tracemalloc.start()
    try:
        assert aligner.count_pairs(_encode_both(texts, *tokenizers)) == expected
        assert tracemalloc.get_traced_memory()[1] < 7 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_groups_preserve_token_ids_of_very_long_text(spark, tokenizers):
    text = f"{random_text('long', 3000)}\n" * 120 + "x" * 20_000
    aligned = align_tokenizers(
        documents(spark, [(1, text), (2, None)]), *tokenizers
    ).documents
    parsed = aligned.select("doc_id", parse_groups("groups").alias("groups"))
    actual = sorted(
        parsed.select("doc_id", flatten("groups.a"), flatten("groups.b")).collect()
    )
    assert actual == [
        (1, byte_library().encode(" " + text).ids, piece_library().encode(text)),
        (2, [], []),
    ]
    assert (
        "Exchange" not in get_executed_plan(aligned)
        and get_executed_plan(aligned).count("ArrowEvalPython") == 1
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, tokenizers):
    docs = documents(spark, [(None, "the")] * 3).withColumns(
        {"N_A": lit("old"), "pair": lit("mine")}
    )
    aligned = align_tokenizers(docs, *tokenizers).documents
    assert (
        aligned.select("doc_id", "pair", *METRIC_COLUMNS).collect()
        == [(None, "mine", 1, 1, 1, 1, 1, 3)] * 3
    )
    empty_result = align_tokenizers(docs.limit(0), *tokenizers)
    assert empty_result.documents.isEmpty() and empty_result.pairs.isEmpty()
    null_text_df = align_tokenizers(
        documents(spark, [(1, None)]), *tokenizers
    ).documents
    assert null_text_df.select(*METRIC_COLUMNS, "groups").collect() == [
        (0, 0, 0, 0, 0, 0, "")
    ]
    with pytest.raises(ValueError, match="space"):
        align_tokenizers(
            docs, ByteBpe(resolve_vocabulary_path(BYTE_VOCABULARY)), tokenizers[1]
        )


def test_token_alignments_job_returns_sha256_of_groups(spark, small_data):
    ids, texts = zip(
        *read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows, _ = reference_alignment(texts)
    expected = [
        (doc_id, *row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for doc_id, row in zip(ids, rows)
    ]
    result_df = token_alignments(spark, small_data)
    assert result_df.dtypes == [
        *((name, "bigint") for name in ("doc_id", *METRIC_COLUMNS)),
        ("groups_sha256", "string"),
    ]
    assert sorted(result_df.collect()) == sorted(expected)
