"""Corpus table readers and column expressions shared by the operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{WORD_CHAR_PATTERN}+"

_BYTES_PER_CORE = 32 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``. It has at least the columns in ``SCHEMAS``.

    Text processing is CPU-intensive, so small tables with few files are repartitioned to use
    all cores.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if size_bytes < num_cores * _BYTES_PER_CORE and len(df.inputFiles()) < num_cores:
        return df.repartition(num_cores)
    return df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of optimizer rewrites.

    A named column has no such guarantee: if inlined into a lambda, it is evaluated per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, returning ``doc_id``, ``text``, ``label``.

    ``labels`` has columns (``doc_id``, ``label``). Labels other than 0 and 1 are ignored, and
    documents with conflicting labels are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest text.
    """
    consistent_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    matched = consistent_labels.drop("highest").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "label").agg(
        F.min(null_to_empty("text")).alias("text")
    )
