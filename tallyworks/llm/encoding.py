"""Token ids of many texts at once, inside tasks."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from tallyworks.llm.words import (
    EncodedWords,
    runs_to_binary,
    binary_to_runs,
    decode_utf8,
    run_sums,
)

_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 1_000

# Short words of printable Latin letters and signs, on which all versions of Unicode agree.
_PLAIN_WORD_PATTERN = r"^[\x{21}-\x{7E}\x{A1}-\x{24F}]{1,100}$"

# The bytes that a byte-level vocabulary writes as themselves; the others count on from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class TextEncoder:
    """Encodes with the tokenizer of a ``tokenizers`` definition, into ids of ``id_type``."""

    def __init__(self, definition: str, id_type: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = id_type

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and their number per text. Null is empty."""
        ids = [
            np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, self.id_type
            )
            for text in decode_utf8(pc.fill_null(texts, "").cast(pa.large_binary()))
        ]
        return np.concatenate(ids), np.array([len(own) for own in ids])


class WordEncoder(TextEncoder):
    """The same ids for a tokenizer that drops white space, from a cache of the words met so far.

    The cache starts afresh when it is full.
    """

    def __init__(self, definition: str, id_type: np.dtype):
        super().__init__(definition, id_type)
        self.merger = _TiktokenBpeEncoder.of(json.loads(definition), self.tokenizer)
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) > _CACHED_WORDS:
            self.words, self.ids = self.words[:0], self.ids[:0]
        words = EncodedWords.of(texts)
        entries = (
            pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy().copy()
        )
        if self.merger:
            new = np.flatnonzero(entries < 0)
            plain = new[self.merger.accepts(words.distinct.take(new))]
            entries[plain] = self._learn(
                words.distinct.take(plain), self.merger.encode_words
            )
        new = np.flatnonzero(entries < 0)
        entries[new] = self._learn(words.distinct.take(new), self._encode_words)
        ids, word_lengths = binary_to_runs(
            self.ids.take(entries).take(words.codes), self.id_type
        )
        return ids, run_sums(word_lengths, words.counts)

    def _learn(self, words: pa.Array, encode_words) -> np.ndarray:
        """Add words to the cache, and return their places in it."""
        cells, first = [self.ids], len(self.words)
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids, lengths = encode_words(
                decode_utf8(words.slice(start, _WORDS_PER_CALL))
            )
            cells.append(runs_to_binary(ids.astype(self.id_type), lengths))
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays(
            cells
        )
        return np.arange(first, len(self.words))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoding.ids), lengths


class _TiktokenBpeEncoder:
    """Runs the merges of a byte-level BPE with word ends in ``tiktoken``, which is much faster.

    The tokenizer's own normalizer and pattern cut words into pieces. A line break then marks the
    end of each piece, and joins the last byte before any other merge.
    """

    @classmethod
    def of(
        cls, definition: Mapping, tokenizer: Tokenizer
    ) -> _TiktokenBpeEncoder | None:
        """A merger for the tokenizer, or None if that is of another kind."""
        match definition["model"], (definition["pre_tokenizer"] or {}).get(
            "pretokenizers"
        ):
            case (
                {
                    "end_of_word_suffix": "</w>",
                    "continuing_subword_prefix": None,
                    "dropout": None,
                },
                [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ],
            ) if (
                tokenizer.normalizer is not None
            ):
                return cls(definition["model"], pattern, tokenizer)
        return None

    def __init__(self, model: Mapping, pattern: str, tokenizer: Tokenizer):
        self.normalizer = tokenizer.normalizer
        self.pieces = regex.compile(f"{pattern}| ")
        self.added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        other_bytes = dict(
            enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}), start=0x100)
        )
        letters = list(map(chr, [*_PRINTABLE_BYTES, *other_bytes]))
        merged = ("".join(pair).replace(" ", "") for pair in model["merges"])
        tokens = [*letters, *(f"{letter}</w>" for letter in letters), *merged]
        ranks = {
            token.replace("</w>", "\n").translate(other_bytes).encode("latin-1"): rank
            for rank, token in enumerate(tokens)
        }
        self.word_end = ranks[b" \n"]
        self.ids = np.array([model["vocab"][token] for token in tokens])
        self.merges = tiktoken.Encoding(
            "word ends", pat_str=".+\n", mergeable_ranks=ranks, special_tokens={}
        )

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Which words are plain and hold no special token."""
        words = words.view(pa.large_string())
        special = (pc.match_substring(words, token) for token in self.added)
        plain = reduce(
            pc.and_not, special, pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        )
        return plain.to_numpy(zero_copy_only=False)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of accepted words end to end, and their number per word."""
        pieces = self.pieces.findall(
            self.normalizer.normalize_str(" ".join(words)) + " "
        )
        ranks = np.array(self.merges.encode_ordinary("\n".join(pieces) + "\n"))
        ends = ranks == self.word_end
        return self.ids[ranks[~ends]], np.diff(np.flatnonzero(ends), prepend=-1) - 1
