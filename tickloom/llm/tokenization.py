"""Run publicly available tokenizers on Spark executors.

Texts are split into words only at positions that no token can span, and each worker caches the ids of each word.
The result is identical to encoding the full text, but the underlying library is mostly called only for cache misses.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer as JsonTokenizer

from tickloom.llm.columns import null_to_empty
from tickloom.llm.ragged import RowCache, RaggedArray, sizes_to_bounds

# Vocabularies are broadcast, so executors do not need a local copy of the file.
MAX_FILE_BYTES = 64 << 20
MEMO_BYTES = 24 << 20
# Target amount of text per encode call.
ENCODE_CHUNK_BYTES = 2 << 20
# Larger inputs, caused by very long texts, are processed in segments of this size.
STRETCH_BYTES = 3 << 20

_WORDS_PER_CALL = 200
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Every character that a tokenizer might treat as whitespace. Unicode has none above U+3000.
_WHITESPACE_CHARS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    _SPACE_MARK,
]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


def sanitize_utf8(text: Column | str) -> Column:
    """Convert text to binary for `Tokenizer.encode`, replacing null with empty and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text)).cast("binary")


def add_prefix_space(texts: pa.Array) -> pa.LargeBinaryArray:
    """Prepend a space to every non-empty text."""
    data, bounds = RaggedArray.from_binary(texts)
    is_nonempty = np.diff(bounds) > 0
    return RaggedArray(
        np.insert(data, bounds[:-1][is_nonempty], ord(" ")),
        bounds + sizes_to_bounds(is_nonempty),
    ).to_binary()


class Tokenizer(ABC):
    """A tokenizer loaded from a vocabulary file. With `adds_space`, non-empty texts are encoded with a prefix space."""

    def __init__(
        self, path: str | Path, adds_space: bool, special_tokens: bool = False
    ):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is larger than the {MAX_FILE_BYTES} bytes that may be broadcast"
            )
        self._content = Path(path).read_bytes()
        self.adds_space = adds_space
        self._special_tokens = special_tokens

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name]
            for name in ("_content", "adds_space", "_special_tokens")
        }

    @cached_property
    def token_bytes(self) -> pa.LargeBinaryArray:
        """The bytes of each token, indexed by id."""
        return pa.array(self._spellings(), pa.large_binary())

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self.token_bytes).to_numpy()

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits every token id plus one sentinel value."""
        return np.min_scalar_type(len(self.token_bytes))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts prepared by `sanitize_utf8` into token ids.

        Beyond the texts and their ids, this uses about 20 bytes of memory per byte of a segment or of the longest word.
        """
        inputs = RaggedArray.from_binary(
            add_prefix_space(texts) if self.adds_space else texts
        )
        return RaggedArray.from_stretches(
            self._encode_between(inputs, splits) for splits in self._cuts(inputs)
        )

    def spell(self, ids: RaggedArray) -> pa.LargeBinaryArray:
        """Decode each row of token ids to bytes."""
        segments = (
            ids.stretch(start, start + STRETCH_BYTES)
            for start in range(0, len(ids.values) or 1, STRETCH_BYTES)
        )
        decoded = (
            RaggedArray.from_binary(self.token_bytes.take(values)).joined(bounds)
            for values, bounds in segments
        )
        return RaggedArray.from_stretches(decoded).to_binary()

    @cached_property
    def _memo(self) -> RowCache:
        return RowCache(MEMO_BYTES)

    def _cuts(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        """For each segment, yield the boundary offsets of the words that end in it."""
        (data, bounds), last_split = texts, 0
        for start in range(0, len(data) or 1, STRETCH_BYTES):
            # A split point depends on the two bytes before it and the one byte after it.
            context_start = max(start - 1, 0)
            stop = start + STRETCH_BYTES
            context = data[context_start : stop + 1]
            byte_pairs = context[:-1].astype(np.uint16) << 8 | context[1:]
            is_split = np.zeros(len(context) + 1, bool)
            is_split[2:-1] = self._cuttable.take(
                byte_pairs[1:]
            ) & ~self._ends_a_space.take(byte_pairs[:-1])
            is_split[bounds[(bounds > start) & (bounds <= stop)] - context_start] = True
            splits = np.append(last_split, context_start + np.flatnonzero(is_split))
            last_split = splits[-1]
            yield splits

    def _encode_between(self, texts: RaggedArray, splits: np.ndarray) -> RaggedArray:
        data, bounds = texts.stretch(splits[0], splits[-1])
        words = RaggedArray(data, splits - splits[0])
        cached, indices = self._memo.look_up(words.to_binary(), self._entries)
        return RaggedArray.from_binary(
            cached["ids"].take(indices), self.id_type
        ).joined(words.bounds.searchsorted(bounds))

    def _entries(self, words: pa.LargeBinaryArray) -> pa.RecordBatch:
        return pa.record_batch({"ids": self._encode_words(words).to_binary()})

    @cached_property
    def _ends_a_space(self) -> np.ndarray:
        """A lookup table of byte pairs that may end a whitespace character, whose tokens depend on what follows."""
        table = np.zeros((256, 256), bool)
        for *prefix, last_byte in map(str.encode, _WHITESPACE_CHARS):
            table[prefix[-1] if prefix else slice(None), last_byte] = True
        return table

    @property
    @abstractmethod
    def _cuttable(self) -> np.ndarray:
        """A lookup table of byte pairs between which a text can be split and each part encoded independently."""

    @abstractmethod
    def _spellings(self) -> list[bytes]:
        """Return the bytes of each token, in id order."""

    @abstractmethod
    def _encode_words(self, words: pa.LargeBinaryArray) -> RaggedArray:
        """Encode each word with the underlying tokenizer library."""


class ByteBpe(Tokenizer):
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library. No BOS, EOS or padding is added.

    Special token strings are encoded as ordinary text unless `special_tokens` is set.
    """

    def __init__(
        self, path: str | Path, adds_space: bool = False, special_tokens: bool = False
    ):
        super().__init__(path, adds_space, special_tokens)
        config = json.loads(self._content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        has_match_options = any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
        if not is_plain_byte_level or has_match_options or config["normalizer"]:
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves its texts as they are"
            )

    @cached_property
    def _library(self) -> JsonTokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = JsonTokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self._special_tokens
        return tokenizer

    @cached_property
    def _added(self) -> dict[int, bytes]:
        return {
            token_id: token.content.encode()
            for token_id, token in self._library.get_added_tokens_decoder().items()
        }

    @cached_property
    def _cuttable(self) -> np.ndarray:
        """The pre-tokenizer splits before whitespace, and between an alphanumeric run and following punctuation."""
        table = np.zeros((256, 256), bool)
        is_alnum = np.array([chr(code).isalnum() for code in range(128)])
        table[:128, :128] = np.outer(is_alnum, ~is_alnum)
        table[:, list(b" \t\n\r")] = True
        for token in self._added.values():
            table[list(token[:-1]), list(token[1:])] = False
        return table

    def _spellings(self) -> list[bytes]:
        # Visible Latin-1 characters represent their own byte; other bytes map to consecutive code points from U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        to_latin = dict(enumerate(remapped_bytes, 256))
        return [
            self._added.get(token_id)
            or self._library.id_to_token(token_id).translate(to_latin).encode("latin-1")
            for token_id in range(self._library.get_vocab_size())
        ]

    def _encode_words(self, words: pa.LargeBinaryArray) -> RaggedArray:
        strings = _as_strings(words)
        batches = (
            strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        encoded = (
            self._library.encode_batch_fast([batch], **options)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
        return RaggedArray(
            ids,
            sizes_to_bounds(self.token_sizes[ids]).searchsorted(
                RaggedArray.from_binary(words).bounds
            ),
        )


class SentencePieceBpe(Tokenizer):
    """A SentencePiece tokenizer that adds a prefix space. It adds nothing else and treats no string as special."""

    def __init__(self, path: str | Path):
        super().__init__(path, adds_space=True)
        if not self._library.encode("a", out_type=str)[0].startswith(_SPACE_MARK):
            raise ValueError(f"{path} does not put a space before its texts")

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _cuttable(self) -> np.ndarray:
        """Texts can be split before a space, unless the vocabulary has a piece that spans a word boundary."""
        table = np.zeros((256, 256), bool)
        table[:, ord(" ")] = not any(
            b" " in token.lstrip(b" ") for token in self.token_bytes.to_pylist()
        )
        return table

    def _spellings(self) -> list[bytes]:
        pieces = enumerate(self._library.id_to_piece(list(range(len(self._library)))))
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._library.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in pieces
        ]

    def _encode_words(self, words: pa.LargeBinaryArray) -> RaggedArray:
        """Encode each word without its leading space, which the library adds back except for an empty string."""
        space_ids = self._library.encode("a ")[len(self._library.encode("a")) :]
        stripped = [word[1:] for word in _as_strings(words)]
        rows = [
            ids if word else space_ids
            for word, ids in zip(
                stripped, self._library.encode(stripped, num_threads=1)
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(rows), self.id_type),
            sizes_to_bounds([len(ids) for ids in rows]),
        )


def _as_strings(utf8: pa.LargeBinaryArray) -> list[str]:
    return utf8.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
