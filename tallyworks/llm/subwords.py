"""Represent texts as bags of hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyworks.llm.words import (
    EncodedWords,
    distinct_in_runs,
    run_ids,
    run_ranges,
    run_starts,
    run_sums,
    split_runs,
    window_hashes,
)


@dataclass(frozen=True)
class SubwordConfig:
    """Settings for extracting n-gram features and hashing them into ``buckets`` buckets.

    Features are word unigrams, word bigrams, and character n-grams of ``character_widths`` from
    each word wrapped in ``<`` and ``>``. A bag of n-grams does not capture repetition, so each
    recurrence of a ``repeat_width``-word window also adds ``repeat_weight`` to one shared feature.
    """

    buckets: int = 2**17
    character_widths: tuple[int, ...] = (3, 4)
    repeat_width: int = 3
    repeat_weight: int = 4

    @property
    def rows(self) -> int:
        """The feature table size: one row per hash bucket, plus the repetition feature."""
        return self.buckets + 1


class FeatureBags:
    """Hashed features for a batch of texts. Word features are stored once per distinct word."""

    def __init__(self, texts: pa.Array, config: SubwordConfig):
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return (hashes % np.uint64(config.buckets)).astype(np.int32)

        self.words = words = EncodedWords.of(texts)
        hashes = words.hashes()
        wrapped_words = [f"<{word}>" for word in words.strings()]
        code_points = np.frombuffer("".join(wrapped_words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, wrapped_words), np.int64, len(wrapped_words))
        features = [(hashes, np.ones_like(lengths))]
        features += [
            window_hashes(code_points, lengths, n) for n in config.character_widths
        ]
        self.of_words = [(to_buckets(ngrams), counts) for ngrams, counts in features]

        sequence = hashes[words.codes]
        bigrams, self.pair_counts = window_hashes(sequence, words.counts, 2)
        self.pairs = to_buckets(bigrams)
        windows, window_counts = window_hashes(
            sequence, words.counts, config.repeat_width
        )
        _, distinct_counts = distinct_in_runs(windows, window_counts)
        self.repeats = (window_counts - distinct_counts) * config.repeat_weight
        self.repeat_row = config.buckets

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of ``values`` over each text's features, or 0 if it has none."""
        per_word = sum(run_sums(values[ids], counts) for ids, counts in self.of_words)
        total = self.words.totals(per_word) + run_sums(
            values[self.pairs], self.pair_counts
        )
        size = (
            self.words.totals(sum(counts for _, counts in self.of_words))
            + self.pair_counts
        )
        return (total + self.repeats * values[self.repeat_row]) / np.maximum(
            size + self.repeats, 1
        )

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature ids and their relative frequencies."""
        word_ids = np.concatenate([run_ids(counts) for _, counts in self.of_words])
        features_by_word = np.concatenate([ids for ids, _ in self.of_words])[
            np.argsort(word_ids)
        ]
        sizes = sum(counts for _, counts in self.of_words)
        starts = run_starts(sizes)
        text_words = split_runs(self.words.codes, self.words.counts)
        text_bigrams = split_runs(self.pairs, self.pair_counts)
        for codes, bigrams, repeats in zip(text_words, text_bigrams, self.repeats):
            word_features = features_by_word[run_ranges(starts[codes], sizes[codes])]
            repeat_features = np.full(repeats, self.repeat_row, np.int32)
            ids, freqs = np.unique_counts(
                np.concatenate([word_features, bigrams, repeat_features])
            )
            yield ids, (freqs / max(freqs.sum(), 1)).astype(np.float32)
