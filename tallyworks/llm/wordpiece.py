"""Linear-time token counting for greedy longest-match WordPiece (Song et al., 2021).

The vocabulary is stored as a trie. On a mismatch, greedy matching would emit some pieces and
restart after them. Each node stores that piece count and a failure link to the node for the
remaining suffix, so matching never backtracks or builds the pieces themselves.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tallyworks.llm.tasks import map_batches
from tallyworks.llm.words import EncodedWords, chunks

# The WordPiece continuation marker and the SentencePiece word-start marker.
CONTINUATION_PREFIX = "##"
WORD_START_PREFIX = "▁"

_START_ROOT = 0
_CONTINUATION_ROOT = 1
_DEAD_END = -1
_CHUNK_BYTES = 8 * 2**20


class WordPieceAutomaton:
    """Counts WordPiece tokens per word, using a vocabulary where ``##`` marks continuations."""

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure = [_DEAD_END] * len(self.edges)
        self.popped = [0] * len(self.edges)

        # Build breadth-first: failure links point to shallower nodes, which are already processed.
        queue = deque([_START_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _CONTINUATION_ROOT, 1
                    continue
                fallback = self.failure[parent]
                popped = self.popped[parent]
                while fallback != _DEAD_END and character not in self.edges[fallback]:
                    fallback, popped = (
                        self.failure[fallback],
                        popped + self.popped[fallback],
                    )
                if fallback != _DEAD_END:
                    self.failure[node], self.popped[node] = (
                        self.edges[fallback][character],
                        popped,
                    )

    def _insert(self, piece: str) -> int:
        node = _START_ROOT
        if piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX:
            node = _CONTINUATION_ROOT
            piece = piece.removeprefix(CONTINUATION_PREFIX)
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching fails."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, num_pieces = _START_ROOT, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                num_pieces += popped[node]
                if (node := failure[node]) == _DEAD_END:
                    return 0
            node = next_node
        while node != _CONTINUATION_ROOT:
            num_pieces += popped[node]
            if (node := failure[node]) == _DEAD_END:
                return 0
        return num_pieces


def read_vocabulary(path: str) -> list[str]:
    """Read WordPiece tokens from a text file (one per line) or a SentencePiece ``.model``."""
    if not path.endswith(".model"):
        return [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_byte
    regular_ids = (
        i for i in range(model.vocab_size()) if not any(fn(i) for fn in special_checks)
    )
    return [
        (
            piece.removeprefix(WORD_START_PREFIX)
            if piece.startswith(WORD_START_PREFIX)
            else CONTINUATION_PREFIX + piece
        )
        for piece in map(model.id_to_piece, regular_ids)
        if piece != WORD_START_PREFIX
    ]


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row's ``text``.

    Words are split on ASCII whitespace and have no length limit. An unmatched word counts as one
    unknown token. All counts are 0 for null or empty text. Duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input gives no rows. No shuffle is required.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(list(vocabulary))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for chunk in chunks(batches, _CHUNK_BYTES):
            automaton = automaton or WordPieceAutomaton(vocab_broadcast.value)
            words = EncodedWords.of(chunk["text"])
            piece_counts = np.fromiter(map(automaton.count, words.strings()), np.int64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": words.counts,
                    "n_tokens": words.totals(np.maximum(piece_counts, 1)),
                    "n_unknown": words.totals(piece_counts == 0),
                }
            )

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), count_batches, schema
    )
