"""Vectorized character and word processing with NumPy, run on executors over bounded chunks of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

# Odd multipliers from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices. Excluding its last item, each slice's total size is less than `budget`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // budget
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)]))


def iter_decoded_chunks(utf8: pa.Array) -> Iterator[list[str]]:
    """Decode a binary array without nulls, in order, in chunks of about `CHUNK_BYTES`. Texts are never split."""
    for rows in slice_by_budget(pc.binary_length(utf8).to_numpy() + 1, CHUNK_BYTES):
        yield [text.decode(errors="replace") for text in utf8[rows].to_pylist()]


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordSpans:
    """Start offsets, end offsets and hashes of the words in a chunk. Text i has words `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class CharacterBuffer:
    """One or more concatenated texts, each terminated by a newline. Text i is `joined[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "\n".join(texts) + "\n"
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._codes)).tolist()

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup_table.take(self._codes)

    def words(
        self,
        is_word_char: Callable[[str], bool],
        is_standalone: Callable[[str], bool] | None = None,
    ) -> WordSpans:
        """Tokenize into runs of characters that match `is_word_char`, and hash each word case-insensitively.

        `is_word_char` must reject newlines. A word character that also matches `is_standalone` forms its own word.
        """
        casefolded = self.map(
            lambda char: ord(char.casefold()[0]) + 1 if is_word_char(char) else 0,
            np.uint64,
        )
        starts, ends = (
            np.flatnonzero(np.diff(casefolded != 0, prepend=False)).reshape(-1, 2).T
        )
        if is_standalone and len(
            standalone := np.flatnonzero(
                self.map(lambda c: is_word_char(c) and is_standalone(c), bool)
            )
        ):
            starts = np.union1d(
                starts,
                np.append(standalone, standalone[casefolded[standalone + 1] != 0] + 1),
            )
            ends = np.union1d(
                ends,
                np.append(standalone + 1, standalone[casefolded[standalone - 1] != 0]),
            )
        # Compute polynomial hash terms for the whole chunk, then rescale each word's sum to be independent of its offset.
        size = len(casefolded)
        powers = np.full(size + 1, _GOLDEN, np.uint64)
        np.cumprod(powers, out=powers)
        casefolded *= powers[:size]
        word_hashes = (
            np.add.reduceat(casefolded, starts)
            * powers[size - starts]
            * np.uint64(pow(_GOLDEN, -size, 2**64))
        )
        return WordSpans(
            starts, ends, scramble(word_hashes), np.searchsorted(starts, self.bounds)
        )
