"""Splitting and hashing the words of many texts at once, inside tasks.

Whatever depends on a word alone is worked out once per distinct word of a chunk of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts, in order: ``codes`` into ``distinct``, ``counts`` per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> EncodedWords:
        """Split at ASCII white space, after lower-casing A-Z if asked. Null has no words."""
        texts = pc.fill_null(texts, "")
        pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        flat = pieces.flatten().cast(pa.large_binary())
        is_word = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.filter(is_word).dictionary_encode()
        counts = run_sums(is_word, pieces.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def strings(self) -> list[str]:
        """The distinct words as Python strings."""
        return decode_utf8(self.distinct)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.distinct))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum over its words of ``values``, which are given per distinct word."""
        return run_sums(values[self.codes], self.counts)


def decode_utf8(words: pa.Array) -> list[str]:
    """Binary values as strings; bytes that are not UTF-8 become U+FFFD."""
    return [
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into chunks of at most ``size`` bytes of ``column`` plus a row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        firsts = np.flatnonzero(is_run_start(run_starts(lengths) // size))
        for start, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width`` consecutive values in each run, and how many there are per run.

    A shorter run is one window, unless it is empty.
    """
    padded_starts = run_starts(lengths + width - 1)
    padded = np.zeros(len(values) + (len(lengths) + 1) * (width - 1), np.uint64)
    padded[run_ranges(padded_starts, lengths)] = values
    rolled = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolled *= GOLDEN_GAMMA
        rolled += padded[shift : shift + len(rolled)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(rolled[run_ranges(padded_starts, counts)]), counts


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths lie end to end."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of the runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every run, end to end."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; 0 for an empty run."""
    sums = np.zeros(len(lengths), values[:0].sum().dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, run_starts(lengths)[filled], dtype=sums.dtype
    )
    return sums


def split_runs(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """The runs one by one, as views."""
    return [
        values[start:end] for start, end in pairwise([0, *np.cumsum(lengths).tolist()])
    ]


def distinct_in_runs(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each run in ascending order, and their number per run."""
    values = values.copy()
    for run in split_runs(values, lengths):
        run.sort()
    distinct = is_run_start(values)
    distinct[run_starts(lengths)[lengths > 0]] = True
    return values[distinct], run_sums(distinct, lengths)


def runs_to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Each run of ``values`` as one binary cell, without copying."""
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64) * values.itemsize])
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def binary_to_runs(
    cells: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``binary_runs``: all values end to end, and their number per cell."""
    cells = cells.cast(pa.large_binary())
    _, offsets, data = cells.buffers()
    ends = np.frombuffer(offsets, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]].view(dtype)
    return values, np.diff(ends) // values.itemsize
