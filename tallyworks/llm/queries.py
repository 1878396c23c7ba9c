"""Queries that run the corpus operators on a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.classifier import fit_quality_model, score_documents
from tallyworks.llm.corpus import null_to_empty, read_corpus_table, get_tokenizer_path
from tallyworks.llm.cross_entropy import cross_entropy_difference
from tallyworks.llm.extraction import extract_main_text
from tallyworks.llm.mixing import MixtureConfig, cyclic_weights, plan_mixture
from tallyworks.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tallyworks.llm.packing import TokenizerConfig, pack_documents
from tallyworks.llm.quality_rules import apply_quality_rules, fit_quality_rules
from tallyworks.llm.sharding import HashRing, assign_shards
from tallyworks.llm.vector_search import quantize, top_matches
from tallyworks.llm.wordpiece import count_tokens, read_vocabulary
from tallyworks.operators.joins import lookup_join

TRAINING_MIXTURE = MixtureConfig(cyclic_weights([1, 2, 3]), max_epochs=3)
MIN_QUALITY_SCORE = 0.3


def get_training_tokenizer_config() -> TokenizerConfig:
    """Return the tokenizer configuration used for sequence packing."""
    return TokenizerConfig(
        get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from classifier training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels as (``doc_id``, ``label``), excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).selectExpr("doc_id", "quality AS label")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts with similarity >= 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(similarity=0.85))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_documents(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches among all embeddings for each one whose id is divisible by 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_matches(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference from the high-quality set, in bits per token."""
    positive_labels = (
        read_training_labels(spark, data_dir).filter("label = 1").distinct()
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled_docs = lookup_join(docs, positive_labels, ["doc_id"], "left")
    return cross_entropy_difference(labelled_docs, F.col("label") == 1)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's greedy WordPiece tokens using a public 32,000-token vocabulary."""
    vocabulary = read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count; identical texts share a shard key."""
    text = null_to_empty("text")
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
    )
    return assign_shards(digests, "text_key", HashRing(shards=8)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and any learned rule rejecting it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = fit_quality_rules(docs, read_training_labels(spark, data_dir))
    counts = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(docs, rules).select(
        "doc_id", *counts, "base_failed", "kept", "rule"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, weighting sources 1, 2, 3, 1, ... in name order."""
    plan = plan_mixture(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIXTURE
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with a token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, get_training_tokenizer_config())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
