"""Tests that sequence packing preserves the tokenizer's output exactly."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyworks.llm import encoding
from tallyworks.llm.corpus import get_tokenizer_path
from tallyworks.llm.packing import (
    ID_TYPE,
    TokenizerConfig,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def decode_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, ID_TYPE).tolist()


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [("word_bpe_49k.json", 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_pieces_are_contiguous_and_reconstruct_document_tokens(
    spark, cluster_like, name, end_id, by_word
):
    rows = edge_case_rows() + [(n, random_text(n, n % 40)) for n in range(1_000, 1_200)]
    path = get_tokenizer_path(name)
    sequence_length = 100
    docs = with_conflicting_columns(make_documents(spark, rows, partitions=3))
    pieces = pack_documents(
        docs, TokenizerConfig(path, end_id, by_word), sequence_length
    ).collect()

    position, unpacked = 0, []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert (
            0
            < piece.length
            == len(decode_token_ids(piece.ids))
            <= sequence_length - piece.offset
        )
        if piece.start == 0:
            unpacked.append([piece.doc_id, piece.doc_tokens])
        assert unpacked[-1][0] == piece.doc_id and len(unpacked[-1]) - 2 == piece.start
        unpacked[-1] += decode_token_ids(piece.ids)
        position += piece.length

    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = Counter((doc_id, len(ids) + 1, *ids, end_id) for doc_id, ids in encoded)
    assert Counter(map(tuple, unpacked)) == expected


@pytest.mark.parametrize("words, last_size", [(10, 8), (9, 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last_size):
    config = TokenizerConfig(
        get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )
    docs = make_documents(spark, [(1, "a " * words), (2, "a")], 1).sortWithinPartitions(
        "doc_id"
    )
    full_sequence, last_sequence = sorted(
        assemble_sequences(pack_documents(docs, config, 8), 8, 9).collect()
    )
    token_id = Tokenizer.from_file(config.path).token_to_id("a</w>")
    expected_ids = [token_id] * words + [1, token_id, 1] + [9] * 8
    assert (
        decode_token_ids(full_sequence.ids) + decode_token_ids(last_sequence.ids)
        == expected_ids[: 8 + last_size]
    )
    assert last_sequence.boundaries == [(0, words - 7, 1, 8), (words - 7, 2, 2, 0)]


def test_word_encoder_matches_text_encoder(monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_WORDS", 60_000)
    tokenizer_json = Path(get_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    word_encoder = encoding.WordEncoder(tokenizer_json, ID_TYPE)
    text_encoder = encoding.TextEncoder(tokenizer_json, ID_TYPE)
    assert word_encoder.merger
    rng = random.Random(0)
    tokens = sorted(
        token.removesuffix("</w>") for token in text_encoder.tokenizer.get_vocab()
    )
    symbols = [*map(chr, range(0x380)), "'s", "'LL", "</w>", "aaaa", "!!!"]
    random_words = [
        "".join(rng.choices(rng.choice([tokens, symbols]), k=3)) for _ in range(20_000)
    ]
    for words in (tokens, symbols, random_words, symbols):
        texts = pa.array(
            [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
        )
        for actual, expected in zip(
            word_encoder.encode(texts), text_encoder.encode(texts)
        ):
            assert np.array_equal(actual, expected)
