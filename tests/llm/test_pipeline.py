"""Tests for each corpus pipeline stage, using documents with known expected outcomes."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.workspace import materialize
from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents,
    with_conflicting_columns,
    split_words,
)


def sample_high_quality_texts(spark, data_dir: str, count: int) -> list[str]:
    """Return sample texts that are labelled high quality and have no lines in common."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    texts, seen_lines = [], set()
    for row in sorted(
        docs.join(labels.filter("quality = 1"), "doc_id", "left_semi").collect()
    ):
        lines = row.text.split("\n")
        if 150 < len(split_words(row.text)) < 600 and len(
            set(lines) - seen_lines
        ) == len(lines):
            texts.append(row.text)
            seen_lines.update(lines)
    return texts[:count]


def corrupt_text(text: str) -> str:
    """Insert symbols between words to simulate a low-quality document."""
    return text.replace(" ", "$$$ ")


def test_each_stage_produces_expected_output(spark, sample_dir):
    texts = sample_high_quality_texts(spark, sample_dir, 60)
    clean = [(n, text, ["a", "b", None][n % 3]) for n, text in enumerate(texts[:18])]
    clean += [(None, texts[18], "a"), (19, "\n".join(texts[20:]), None)]
    duplicates = [clean[0], (30, texts[1], "a"), (31, f"{texts[2]} and more", "b")]
    low_quality = [
        (40, None, "a"),
        (41, "", None),
        (42, "too short", "b"),
        (43, corrupt_text(texts[19]), "a"),
    ]
    docs = make_documents(spark, clean + duplicates + low_quality).withColumn(
        "n_chars", F.length("text")
    )
    docs = with_conflicting_columns(docs)

    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        results[name] = docs.collect()

    def get_stage_output(stage_name: str) -> Counter:
        assert_input_columns_preserved(results[stage_name])
        return Counter(
            (row.doc_id, row.text, row.source) for row in results[stage_name]
        )

    assert (
        get_stage_output("quality_rules")
        == get_stage_output("quality_classifier")
        == Counter(clean + duplicates)
    )
    assert get_stage_output("near_duplicates") == Counter(clean)
    total_words = sum(len(split_words(text)) for _, text, _ in clean)
    word_counts = Counter()
    for _, text, source in get_stage_output("mixing").elements():
        word_counts[source] += len(split_words(text))
    assert (
        abs(word_counts.total() - total_words) <= 2
        and abs(word_counts[None] - 3 * word_counts["a"]) <= 2
    )
    assert all(row.n_chars == len(row.text) for row in results["mixing"])
    packed_doc_counts = Counter(
        piece.doc_id for piece in results["packing"] if piece.start == 0
    )
    assert packed_doc_counts == Counter(row.doc_id for row in results["mixing"])


def test_classifier_stage_drops_low_quality_documents_in_isolation(spark, sample_dir):
    clean_text, other_text = sample_high_quality_texts(spark, sample_dir, 2)
    docs = make_documents(spark, [(1, clean_text), (2, corrupt_text(other_text))])
    filtered_df = corpus_pipeline.quality_classifier(spark, docs, sample_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus_dir).collect() == []
