"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyworks.llm.words import (
    GOLDEN_GAMMA,
    EncodedWords,
    distinct_in_runs,
    mix64,
    run_ids,
    split_runs,
    window_hashes,
)

_UNSET = np.iinfo(np.uint64).max
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit ``hashes``, with per-text set ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words; a shorter text is one shingle."""
        words = EncodedWords.of(texts, lower=True)
        shingles = window_hashes(words.hashes()[words.codes], words.counts, width)
        return cls(*distinct_in_runs(*shingles))

    def each(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per text."""
        return split_runs(self.hashes, self.sizes)


def draw_permutation_step(
    elements: np.ndarray, rank: int, slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's swap index and candidate value at Fisher-Yates step ``rank``.

    The value is the rank plus a random fraction, in units of 2^-32.
    """
    bits = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
    swap_indices = rank + (
        (bits & _LOW_HALF) * np.uint64(slots - rank) >> _HALF
    ).astype(np.int64)
    return swap_indices, np.uint64(rank << 32) | (bits >> _HALF)


def compute_signatures(sets: ShingleSets, slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``slots`` minima for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element permutes the slots; its candidate value for a slot is that slot's rank plus a
    random fraction. An element has a low rank in only a few slots, so the estimate has lower
    variance than with independent hashes. Values increase with rank, so a set terminates as soon as
    all its slots are filled: after about n + slots * ln(slots) updates instead of n * slots.
    """
    signatures = np.full((len(sets.sizes), slots), _UNSET)
    is_incomplete = sets.sizes > 0

    def update_minima(
        set_ids: np.ndarray, slot_ids: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_ids * slots + slot_ids, values)
        is_incomplete[is_incomplete] = signatures[is_incomplete].max(axis=1) == _UNSET
        return is_incomplete[set_ids]

    # Large sets finish at rank 0, which does not require storing a permutation.
    elements, set_ids = sets.hashes, run_ids(sets.sizes)
    swap_indices, values = draw_permutation_step(elements, 0, slots)
    is_active = update_minima(set_ids, swap_indices, values)
    elements, set_ids = elements[is_active], set_ids[is_active]
    offsets = np.arange(len(elements)) * slots
    permutations = np.tile(
        np.arange(slots, dtype=np.min_scalar_type(slots)), len(elements)
    )
    permutations[offsets + swap_indices[is_active]] = 0

    for rank in range(1, slots):
        if not len(elements):
            break
        swap_indices, values = draw_permutation_step(elements, rank, slots)
        slot_ids = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        is_active = update_minima(set_ids, slot_ids, values)
        elements, set_ids, offsets = (
            elements[is_active],
            set_ids[is_active],
            offsets[is_active],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each signature to one 64-bit key per LSH band of consecutive slots."""
    banded = signatures.reshape(len(signatures), bands, -1)
    keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for row in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, row])
    return keys.view(np.int64)
