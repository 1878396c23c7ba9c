"""A five-stage pipeline on ``tallyworks.llm``, from raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The two
quality filters train on the labelled documents in the data directory, since their own input may
have few negative examples left.

The first stage drops null, empty and short texts. Null ids and sources pass through all stages. The
third stage deduplicates repeated rows. Extra columns are preserved until packing, regardless of
their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.classifier import filter_by_score, fit_quality_model
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.mixing import mix_documents
from tallyworks.llm.near_duplicates import drop_near_duplicates
from tallyworks.llm.packing import pack_documents
from tallyworks.llm.quality_rules import filter_by_rules, fit_quality_rules
from tallyworks.llm.queries import (
    MIN_QUALITY_SCORE,
    TRAINING_MIXTURE,
    read_training_labels,
    get_training_tokenizer_config,
)
from tallyworks.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed rules or the learned decision list."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return filter_by_rules(
        docs, fit_quality_rules(training_docs, read_training_labels(spark, sf_dir))
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the subword classifier scores below ``MIN_QUALITY_SCORE``."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = fit_quality_model(training_docs, read_training_labels(spark, sf_dir))
    return filter_by_score(docs, model, MIN_QUALITY_SCORE)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents to match each source's target share of words."""
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mix_documents(docs, TRAINING_MIXTURE).withColumn("n_chars", n_chars)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments that fill 2,048-token sequences."""
    return pack_documents(docs, get_training_tokenizer_config())


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
