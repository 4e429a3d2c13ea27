import pickle
import random
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from tickloom.llm.jobs import BYTE_VOCABULARY, PIECE_VOCABULARY
from tickloom.llm.ragged import RowCache
from tickloom.llm.tokenization import ByteBpe, SentencePieceBpe, resolve_vocabulary_path

FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r\x0b\x1c\x00\x85\xa0\u1680\u180e\u2003\u200b\u2029\u3000▁\ufeff",
    *".,'|<>-_09éàßЖ日😀\u0301",
    *[
        "the",
        "It",
        "'s",
        "'ll",
        "123",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        " " * 20,
    ],
]


def make_adversarial_texts(n_texts):
    """Generate random texts that mix whitespace, punctuation and special tokens in arbitrary order."""
    rng = random.Random(n_texts)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(n_texts)
    ]


@cache
def byte_library(special_tokens=False):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_VOCABULARY)))
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer


@cache
def piece_library():
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(PIECE_VOCABULARY))
    )


TEXTS = [*(text or "" for text in EDGE_CASE_TEXTS), *make_adversarial_texts(20_000)]


def encoded(tokenizer):
    rows = []
    for batch_start in range(0, len(TEXTS), 3000):
        values, offsets = tokenizer.encode(
            pa.array(TEXTS, pa.binary())[batch_start : batch_start + 3000]
        )
        rows += [
            values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
    return rows


@pytest.fixture(autouse=True)
def forgetful(monkeypatch):
    monkeypatch.setattr("tickloom.llm.tokenization.MEMO_BYTES", 100_000)


@pytest.mark.parametrize(
    "adds_space, special_tokens", [(False, True), (False, False), (True, False)]
)
def test_byte_bpe_ids_match_reference_tokenizer(adds_space, special_tokens):
    texts = [" " + text if adds_space and text else text for text in TEXTS]
    expected = [
        encoding.ids
        for encoding in byte_library(special_tokens).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        encoded(
            ByteBpe(
                resolve_vocabulary_path(BYTE_VOCABULARY), adds_space, special_tokens
            )
        )
        == expected
    )


def test_sentencepiece_ids_match_reference_tokenizer():
    assert encoded(
        SentencePieceBpe(resolve_vocabulary_path(PIECE_VOCABULARY))
    ) == piece_library().encode(TEXTS)


@pytest.mark.parametrize("stretch_bytes", [1, 2, 7, 1000])
def test_encoding_and_decoding_are_independent_of_chunk_size(
    monkeypatch, stretch_bytes
):
    monkeypatch.setattr("tickloom.llm.tokenization.STRETCH_BYTES", stretch_bytes)
    texts = [
        "",
        *make_adversarial_texts(40),
        "",
        "".join(make_adversarial_texts(41)),
        "x" * 50,
        "",
    ]
    byte_tokenizer = ByteBpe(
        resolve_vocabulary_path(BYTE_VOCABULARY), special_tokens=True
    )
    expected_by_tokenizer = {
        byte_tokenizer: [byte_library(True).encode(text).ids for text in texts],
        SentencePieceBpe(
            resolve_vocabulary_path(PIECE_VOCABULARY)
        ): piece_library().encode(texts),
    }
    for tokenizer, expected in expected_by_tokenizer.items():
        values, offsets = tokenizer.encode(pa.array(texts, pa.binary()))
        assert pa.ListArray.from_arrays(offsets, values).to_pylist() == expected
    assert byte_tokenizer.spell(
        byte_tokenizer.encode(pa.array(texts, pa.binary()))
    ).to_pylist() == list(map(str.encode, texts))


def test_pickled_tokenizer_excludes_cached_state():
    path = resolve_vocabulary_path(PIECE_VOCABULARY)
    tokenizer = SentencePieceBpe(path)
    tokenizer.encode(pa.array([b"some words"]))
    assert len(pickle.dumps(tokenizer)) < path.stat().st_size + 1000


def test_rejects_invalid_vocabularies(monkeypatch):
    with pytest.raises(ValueError, match="not a byte-level"):
        ByteBpe(resolve_vocabulary_path("word_bpe_49k.json"))
    monkeypatch.setattr("tickloom.llm.tokenization.MAX_FILE_BYTES", 1000)
    with pytest.raises(ValueError, match="broadcast"):
        ByteBpe(resolve_vocabulary_path(BYTE_VOCABULARY))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path(BYTE_VOCABULARY)


def test_row_cache_computes_each_key_once_and_evicts_least_used():
    computed_keys = []

    def compute(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.record_batch({"size": pc.binary_length(keys)})

    row_cache = RowCache(max_bytes=1000)
    for keys in (
        [b"a", b"bb", b"a"],
        [b"bb", b"", b"a"],
        [b"x" * 5000],
        [b"a", b"x" * 5000],
    ):
        results, indices = row_cache.look_up(pa.array(keys, pa.large_binary()), compute)
        assert results["size"].take(indices).to_pylist() == list(map(len, keys))
    assert computed_keys == [b"a", b"bb", b"", b"x" * 5000, b"x" * 5000]
