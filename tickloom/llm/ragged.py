"""Rows of unequal length as one flat NumPy array, and a bounded memo for work on them, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.characters import slice_by_budget


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Zero, and then the running total of `sizes`."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, `sizes` of them, one range after the other."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_true_runs(flags: np.ndarray) -> np.ndarray:
    """The starts and the exclusive ends of the runs of true flags."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2).T


def iter_chunks(batches: Iterable[pa.Array], n_bytes: int) -> Iterator[pa.Array]:
    """The rows of binary arrays without nulls, or of structs of such, in chunks of about `n_bytes`. No row is cut."""
    for batch in batches:
        columns = batch.flatten() if pa.types.is_struct(batch.type) else [batch]
        sizes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) + 1
            for column in columns
        )
        yield from (batch[rows] for rows in slice_by_budget(sizes, n_bytes))


class RaggedArray(NamedTuple):
    """Row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype = np.uint8) -> RaggedArray:
        """A view of the bytes of a binary array without nulls."""
        (_, offsets, data), width = array.buffers(), (
            np.int64 if pa.types.is_large_binary(array.type) else np.int32
        )
        bounds = np.frombuffer(offsets, width, array.offset + len(array) + 1)[
            array.offset :
        ].astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_stretches(cls, parts: Iterable[RaggedArray]) -> RaggedArray:
        """The whole of which one or more `parts` are each a `stretch`, in order."""
        values, bounds = zip(*parts)
        return cls(
            values[0] if len(values) == 1 else np.concatenate(values), sum(bounds)
        )

    def stretch(self, start: int, stop: int) -> RaggedArray:
        """A view of all rows, each with just those of its values that are among `values[start:stop]`."""
        return RaggedArray(
            self.values[start:stop], self.bounds.clip(start, stop) - start
        )

    def to_binary(self) -> pa.LargeBinaryArray:
        """A view of each row as its bytes."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """For each value, the row that it lies in."""
        return np.arange(len(self.bounds) - 1).repeat(self.sizes)

    def sums(self) -> np.ndarray:
        """The total of each row of whole numbers or flags."""
        return np.diff(sizes_to_bounds(self.values)[self.bounds])

    def joined(self, row_bounds: np.ndarray) -> RaggedArray:
        """Rows `row_bounds[i]:row_bounds[i + 1]` as one row, for every i."""
        return RaggedArray(self.values, self.bounds[row_bounds])


class RowCache:
    """Remembers one row of results for each binary key. Beyond `max_bytes`, the least used are forgotten."""

    def __init__(self, max_bytes: int):
        self._max_bytes, self._results = max_bytes, None
        self._keys = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def look_up(
        self,
        keys: pa.LargeBinaryArray,
        compute: Callable[[pa.LargeBinaryArray], pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """The results of the distinct keys, and for each key the number of its result. `compute` gets only new keys."""
        n_known = len(self._keys)
        coded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        fresh = compute(coded.dictionary[n_known:])
        self._results = pa.concat_batches([self._results, fresh]) if n_known else fresh
        self._keys, slots = coded.dictionary, coded.indices.to_numpy()[n_known:]

        uses = np.bincount(slots, minlength=len(self._keys))
        found = (
            self._results.filter(pa.array(uses > 0)),
            sizes_to_bounds(uses > 0)[slots],
        )
        uses[:n_known] += self._uses
        self._uses = uses
        while (
            len(self._keys)
            and self._keys.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._forget_half()
        # Every call builds its tables anew, and Arrow's allocator would hold on to the old ones.
        pa.default_memory_pool().release_unused()
        return found

    def _forget_half(self) -> None:
        kept = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._keys, self._results, self._uses = (
            self._keys.take(kept),
            self._results.take(kept),
            self._uses[kept],
        )
