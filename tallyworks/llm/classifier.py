"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

A text is represented by the mean embedding of its hashed n-grams, which feeds a softmax layer.
Each task trains a model replica on its partition of the examples by stochastic gradient descent.
After every epoch, tasks average the replicas by parameter shard. Only the averaged parameters are
collected to the driver, never the texts or individual replicas.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.corpus import sample_labelled_documents
from tallyworks.llm.subwords import FeatureBags, SubwordConfig
from tallyworks.llm.tasks import map_batches, configure_arrow_batch_size
from tallyworks.llm.words import runs_to_binary, binary_to_runs, chunks
from tallyworks.workspace import checkpoint

_CHUNK_BYTES = 2 * 2**20
_PARAMETERS_PER_SHARD = 2**15
_NUM_CLASSES = 2

# Target probability for the incorrect class, to account for label noise.
_LABEL_SMOOTHING = 0.01

# Every example updates the output layer, so it takes much smaller steps than the embeddings.
_OUTPUT_STEP_SIZE = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``max_examples`` labelled documents.

    A task with fewer than ``min_steps`` examples makes multiple passes over them per epoch.
    """

    subwords: SubwordConfig = SubwordConfig()
    dimensions: int = 8
    max_examples: int = 16_000
    examples_per_task: int = 2_000
    epochs: int = 3
    min_steps: int = 1_500
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A classifier whose weights and biases are views into one flat ``parameters`` array."""

    subwords: SubwordConfig
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(cls, config: TrainingConfig) -> QualityModel:
        """Initialize a model that scores every text 0.5."""
        num_parameters = (
            config.subwords.rows + _NUM_CLASSES
        ) * config.dimensions + _NUM_CLASSES
        model = cls(
            config.subwords, config.dimensions, np.zeros(num_parameters, np.float32)
        )
        _, output_weights, _ = model.parts()
        std = config.dimensions**-0.5
        output_weights[:] = np.random.default_rng(config.seed).normal(
            0, std, output_weights.shape
        )
        return model

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the feature embeddings, per-class output weights and class biases."""
        weights = self.parameters[:-_NUM_CLASSES].reshape(-1, self.dimensions)
        return (
            weights[:-_NUM_CLASSES],
            weights[-_NUM_CLASSES:],
            self.parameters[-_NUM_CLASSES:],
        )

    def learn(
        self,
        feature_ids: np.ndarray,
        feature_weights: np.ndarray,
        label: int,
        lr: float,
    ) -> None:
        """Apply one SGD update for a single example.

        The embedding update is scaled so that the mean embedding changes equally for long and
        short texts. Otherwise a text with thousands of features would have almost no effect.
        """
        embeddings, output_weights, bias = self.parts()
        active_embeddings = embeddings.take(feature_ids, axis=0)
        mean_embedding = feature_weights @ active_embeddings
        logits = output_weights @ mean_embedding + bias
        error = np.exp(logits - np.logaddexp.reduce(logits)) - _LABEL_SMOOTHING
        error[label] -= 1 - _NUM_CLASSES * _LABEL_SMOOTHING
        if len(feature_ids):
            embeddings[feature_ids] = active_embeddings - np.outer(
                feature_weights / (feature_weights @ feature_weights),
                lr * error @ output_weights,
            )
        output_lr = _OUTPUT_STEP_SIZE * lr / (1 + mean_embedding @ mean_embedding)
        output_weights -= output_lr * np.outer(error, mean_embedding)
        bias -= output_lr * error

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1. Null and empty texts are scored by the biases alone.

        The model is linear up to the softmax, so each embedding is first reduced to a scalar.
        """
        embeddings, output_weights, bias = (part.astype(float) for part in self.parts())
        margins = spark.sparkContext.broadcast(
            embeddings @ (output_weights[1] - output_weights[0])
        )
        subwords = self.subwords
        intercept = bias[1] - bias[0]

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_chunks = chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            mean_margins = [
                FeatureBags(chunk["text"], subwords).means(margins.value)
                for chunk in text_chunks
            ]
            return pa.array(
                np.exp(
                    -np.logaddexp(0, -intercept - np.concatenate([[], *mean_margins]))
                )
            )

        configure_arrow_batch_size(spark)
        return F.arrow_udf(predict_proba, "double")(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``) using only each document's full ``text``.

    See ``sample_labelled_documents`` for null, duplicate and conflicting labels. With no examples,
    the model stays untrained. The result does not depend on input partitioning.
    """
    model = QualityModel.untrained(config)
    examples = checkpoint(sample_labelled_documents(docs, labels, config.max_examples))
    if num_partitions := math.ceil(examples.count() / config.examples_per_task):
        partition_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions)).cast("int")
        train_df = examples.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("doc_id")
        for epoch in range(config.epochs):
            model = _train_epoch(train_df, model, config, epoch)
    return model


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and quality ``score``, in one scan without a shuffle.

    Duplicate rows and null ids are preserved. Only ``text`` affects the score, and empty input
    produces empty output.
    """
    return docs.select("doc_id", model.score(docs.sparkSession, "text").alias("score"))


def filter_by_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    return docs.filter(model.score(docs.sparkSession, "text") >= min_score)


def _train_epoch(
    train_df: DataFrame, model: QualityModel, config: TrainingConfig, epoch: int
) -> QualityModel:
    """Train one model replica per partition and return their average.

    The learning rate decays linearly to 0 over all epochs.
    """
    broadcast_parameters = train_df.sparkSession.sparkContext.broadcast(
        model.parameters
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_bags, labels = [], []
        for chunk in chunks(batches, _CHUNK_BYTES):
            feature_bags += FeatureBags(chunk["text"], config.subwords).each()
            labels += chunk["label"].to_pylist()
        if not feature_bags:
            return
        replica = QualityModel(
            config.subwords, config.dimensions, broadcast_parameters.value.copy()
        )
        rng = np.random.default_rng([config.seed, epoch])
        passes = range(math.ceil(config.min_steps / len(feature_bags)))
        shuffled_indices = np.concatenate(
            [rng.permutation(len(feature_bags)) for _ in passes]
        )
        for step, index in enumerate(shuffled_indices):
            progress = (epoch + step / len(shuffled_indices)) / config.epochs
            replica.learn(
                *feature_bags[index],
                labels[index],
                config.learning_rate * (1 - progress),
            )
        yield _shard_parameters(replica.parameters)

    replica_shards = map_batches(
        train_df, train_partition, "stripe long, parameters binary"
    )
    mean_parameters = _average_replicas(
        replica_shards.withColumn("copy", F.spark_partition_id())
    )
    broadcast_parameters.destroy()
    return QualityModel(model.subwords, model.dimensions, mean_parameters)


def _shard_parameters(parameters: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(0, len(parameters), _PARAMETERS_PER_SHARD)
    blobs = runs_to_binary(parameters, np.diff(offsets, append=len(parameters)))
    return pa.record_batch({"stripe": offsets, "parameters": blobs})


def _average_replicas(replica_shards: DataFrame) -> np.ndarray:
    """Average (``stripe``, ``parameters``, ``copy``) rows per shard, summing in a fixed order."""

    def average_shard(shard: pa.Table) -> pa.Table:
        blobs = shard.sort_by("copy")["parameters"].to_pylist()
        mean = sum(np.frombuffer(blob, np.float32) for blob in blobs) / len(blobs)
        return pa.table({"stripe": shard["stripe"][:1], "parameters": [mean.tobytes()]})

    shard_means = replica_shards.groupBy("stripe").applyInArrow(
        average_shard, "stripe long, parameters binary"
    )
    blobs = shard_means.toArrow().sort_by("stripe")["parameters"].combine_chunks()
    return binary_to_runs(blobs, np.float32)[0]
