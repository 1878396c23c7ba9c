"""Tests for the subword classifier's feature extraction, scoring and training."""

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.classifier import (
    TrainingConfig,
    filter_by_score,
    fit_quality_model,
    score_documents,
)
from tallyworks.llm.corpus import sample_labelled_documents
from tallyworks.llm.subwords import FeatureBags, SubwordConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id long, label int"
TRAINING = TrainingConfig(
    SubwordConfig(buckets=2**14), examples_per_task=80, min_steps=500
)


def make_labelled_example(n: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair; every fourth text is uppercase, symbol-heavy or repetitive."""
    text = random_text(n, 60 + n % 90)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", " ### "),
        f"{random_text(n, 15)}\n" * 8,
    ]
    return (text, 1) if n % 4 else (corrupted_texts[n // 4 % 3], 0)


def fit_model(spark, partitions: int):
    docs = make_documents(
        spark, [(n, make_labelled_example(n)[0]) for n in range(240)], partitions
    )
    labels = spark.createDataFrame(
        [(n, make_labelled_example(n)[1]) for n in range(240)], LABEL_SCHEMA
    )
    return fit_quality_model(with_conflicting_columns(docs), labels, TRAINING)


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, partitions=2)


def test_filter_keeps_only_high_quality_unseen_documents_and_preserves_columns(
    spark, model
):
    docs = with_conflicting_columns(
        make_documents(
            spark, [(n, make_labelled_example(n)[0]) for n in range(500, 620)]
        )
    )
    filtered_rows = filter_by_score(docs, model, 0.3).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [
        n for n in range(500, 620) if n % 4
    ]
    assert_input_columns_preserved(filtered_rows)


def test_scores_match_softmax_of_mean_embedding(spark, model):
    rows, (embeddings, output_weights, bias) = edge_case_rows(), model.parts()
    expected = []
    for doc_id, text in rows:
        ((feature_ids, feature_weights),) = FeatureBags(
            pa.array([text], pa.string()), model.subwords
        ).each()
        exp_logits = np.exp(
            output_weights @ (feature_weights.astype(float) @ embeddings[feature_ids])
            + bias
        )
        expected.append((doc_id, exp_logits[1] / exp_logits.sum()))
    scores = score_documents(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    assert len(scores) == len(rows)
    assert dict(scores) == pytest.approx(dict(expected), abs=1e-5)


def test_training_is_independent_of_partitioning(spark, model):
    assert np.array_equal(fit_model(spark, partitions=3).parameters, model.parameters)


def test_feature_bag_includes_words_bigrams_character_ngrams_and_repeats():
    config = SubwordConfig(buckets=2**20, character_widths=(3,), repeat_weight=1)
    ((feature_ids, feature_weights),) = FeatureBags(
        pa.array(["ab ab ab ab"]), config
    ).each()
    assert sorted(feature_weights * 16) == [1, 3, 4, 4, 4]
    assert feature_weights[feature_ids == config.buckets] == 1 / 16


def test_features_are_independent_of_other_texts_in_batch():
    config = SubwordConfig(buckets=64)
    values = np.random.default_rng(0).random(config.rows)
    unbatched = [
        FeatureBags(pa.array([text], pa.string()), config).means(values)[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        list(FeatureBags(pa.array(EDGE_CASE_TEXTS), config).means(values)) == unbatched
    )


def test_model_without_labels_scores_every_document_one_half(spark):
    docs = make_documents(spark, [(1, "some words"), (2, None)])
    untrained_model = fit_quality_model(
        docs, spark.createDataFrame([], LABEL_SCHEMA), TRAINING
    )
    assert_rows(score_documents(docs, untrained_model), [(1, 0.5), (2, 0.5)])


def test_sampling_excludes_conflicting_invalid_and_unmatched_labels(spark):
    docs = make_documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (None, 1),
        (9, 1),
    ]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert_rows(sample_labelled_documents(docs, labels, 10), [(1, 1, "a"), (2, 0, "")])
    assert sample_labelled_documents(docs, labels, 1).count() == 1
