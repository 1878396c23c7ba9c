"""Synthetic documents and shared helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import WORD_PATTERN

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """row key origin size score kept rule label node position part n_words of_words epochs
    beyond last_key row_id row_digest count ids host classes vector in_target turn point""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two WORDS\n",
    "no break here \x1c\x85 \x00",
    "ÉCOLE école ΣΟΦΟΣ 😀 漢字 it's <|endoftext|> x<|endoftext|>y 1234",
    "x" * 5_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_text(seed: int, num_words: int, vocabulary: int = 3_000) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo wen dor".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def make_documents(spark, rows, partitions: int = 2) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_input_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(0, 30_000)]))
    return [
        *rows,
        (100, random_text(1, 60)),
        (100, random_text(1, 60)),
        (None, random_text(2, 70)),
    ]
