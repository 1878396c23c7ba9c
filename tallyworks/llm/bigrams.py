"""Executor-side data structures for two bigram models with a shared vocabulary."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import zstandard

from tallyworks.llm.words import is_run_start, run_starts

# Reserved token ids for document boundaries and out-of-vocabulary words.
BOUNDARY, UNKNOWN = 0, 1

# Every count matrix has one row per model, in this order.
MODELS = ("target", "background")


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary size, exclusive upper bound on token ids, and token count per model."""

    size: int
    id_bound: int
    tokens: tuple[int, ...]

    def __post_init__(self):
        if (self.id_bound + 1) * self.id_bound > 2**63:
            raise OverflowError(
                f"the bigrams of {self.size} words cannot be numbered in 64 bits"
            )

    def grams(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram ids followed by the bigram ids, which use a disjoint range."""
        return np.concatenate(
            [tokens, (np.roll(tokens, 1) + 1) * self.id_bound + tokens]
        )

    def losses(
        self,
        model_index: int,
        ngram_counts: np.ndarray,
        held_out: np.ndarray,
        prior: float,
    ) -> np.ndarray:
        """Return a model's per-token log loss in bits, given the counts of the tokens' ``grams``.

        The bigram estimate is smoothed towards an add-one unigram estimate with ``prior``
        pseudo-counts. Where ``held_out`` is 1, the token's own count is subtracted (leave-one-out).
        """
        unigram_counts, bigram_counts = np.split(ngram_counts, 2)
        unigram_probs = (unigram_counts - held_out + 1) / (
            self.tokens[model_index] - held_out + self.size
        )
        return np.log2(
            (np.roll(unigram_counts, 1) - held_out + prior)
            / (bigram_counts - held_out + prior * unigram_probs)
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """A chunk of texts with word counts ``lengths``. ``places[codes]`` is each word's hash rank."""

    doc_ids: np.ndarray
    in_target: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    places: np.ndarray

    def tokens(self, word_ids: np.ndarray) -> np.ndarray:
        """Return all tokens concatenated, given the ids of the distinct words in hash order."""
        return np.insert(
            word_ids[self.places][self.codes], np.cumsum(self.lengths), BOUNDARY
        )

    def marks(self) -> np.ndarray:
        """Return a boolean mask of the tokens that belong to the target corpus."""
        return np.repeat(self.in_target.astype(bool), self.lengths + 1)


@dataclass(frozen=True)
class NgramCounts:
    """Distinct word or n-gram ``keys`` in ascending order, with their ``counts`` per model."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, in_target: np.ndarray) -> NgramCounts:
        """Count all ``keys`` for the background model, and those ``in_target`` for the target."""
        unique_keys, background_counts = np.unique(keys, return_counts=True)
        target_keys, occurrences = np.unique(keys[in_target], return_counts=True)
        target_counts = np.zeros_like(background_counts)
        target_counts[np.searchsorted(unique_keys, target_keys)] = occurrences
        return cls(
            unique_keys.astype(np.int64), np.stack([target_counts, background_counts])
        )

    @classmethod
    def total(cls, partials: Iterable[NgramCounts]) -> NgramCounts:
        """Sum a stream of partial counts, buffering about as many keys as the running total has."""
        buffer: list[NgramCounts] = []
        num_pending_keys = 0
        for partial in partials:
            buffer.append(partial)
            num_pending_keys += len(partial.keys)
            if num_pending_keys > len(buffer[0].keys):
                buffer = [cls._merged(buffer)]
                num_pending_keys = 0
        return cls._merged(buffer)

    @classmethod
    def _merged(cls, partials: list[NgramCounts]) -> NgramCounts:
        keys = np.sort(np.concatenate([partial.keys for partial in partials]))
        keys = keys[is_run_start(keys)]
        counts = np.zeros((len(MODELS), len(keys)), np.int64)
        for partial in partials:
            indices = np.searchsorted(keys, partial.keys)
            for totals, partial_counts in zip(counts, partial.counts):
                totals[indices] += partial_counts
        return cls(keys, counts)

    def packed(self) -> bytes:
        """Serialize the counts, delta-encoding the keys for better compression."""
        return serialize_arrays(np.diff(self.keys, prepend=0), *self.counts)

    @classmethod
    def unpacked(cls, blob: bytes) -> NgramCounts:
        """Deserialize the output of ``packed``."""
        key_deltas, *counts = deserialize_arrays(blob)
        return cls(np.cumsum(key_deltas), np.stack(counts))


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays into one blob, using byte shuffling and zstd compression."""
    header, byte_planes = [len(arrays)], []
    for values in arrays:
        unsigned = values.astype("<u8")
        width = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), width]
        byte_planes.append(
            unsigned.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        )
    return zstandard.compress(
        b"".join([np.array(header, "<i8").tobytes(), *byte_planes]), 1
    )


def deserialize_arrays(blob: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``serialize_arrays`` into arrays of 64-bit integers."""
    buffer = np.frombuffer(zstandard.decompress(blob), np.uint8)
    header_end = 8 + 16 * buffer[:8].view("<i8")[0]
    shapes = buffer[8:header_end].view("<i8").reshape(-1, 2)
    arrays = []
    for (length, width), offset in zip(
        shapes, header_end + run_starts(shapes.prod(axis=1))
    ):
        values = np.zeros((length, 8), np.uint8)
        byte_planes = buffer[offset : offset + length * width].reshape(width, length)
        for byte_index, plane in enumerate(byte_planes):
            values[:, byte_index] = plane
        arrays.append(values.view("<i8").ravel())
    return arrays
