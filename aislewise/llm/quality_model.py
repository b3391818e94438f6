"""A quality classifier: a factorisation machine (Rendle, 2010) over the features from `quality_features`.

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of those vectors. The
sum over all pairs equals (square of the sum - sum of the squares) / 2, so scoring is linear in a text's feature count.
Training uses iterative parameter mixing: each task trains a model copy on its own shard, and the copies are averaged.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.batches import (
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from aislewise.llm.frames import text_or_empty
from aislewise.llm.quality_features import (
    METADATA_BUCKETS,
    N_FEATURES,
    Features,
    extract_text_features,
)
from aislewise.sources.scratch import scratch_tables


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_rows` labelled documents are used, sampled by a hash of their ids."""

    max_rows: int = 16_000
    rows_per_task: int = 2_000
    factors: int = 8
    mixes: int = 3
    steps_per_mix: int = 64
    batch_rows: int = 32
    learning_rate: float = 0.2
    factor_learning_rate: float = 0.02
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A trained quality model.

    `parameters` has one column per feature: its linear weight followed by its latent vector. `metadata` lists the
    metadata columns that the model reads.
    """

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def probabilities(self, features: Features) -> np.ndarray:
        return _forward(self.parameters, features)[0]


def _forward(
    parameters: np.ndarray, features: Features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass and return row probabilities, per-entry terms (parameters * value) and their row sums."""
    terms = parameters.take(features.indexes, axis=1)
    terms *= features.values
    sums = np.add.reduceat(terms, features.offsets[:-1], axis=1).astype(np.float64)
    sum_of_squares = np.add.reduceat(
        (terms[1:] ** 2).sum(axis=0), features.offsets[:-1]
    )
    logits = sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2
    return (1 + np.tanh(logits / 2)) / 2, terms, sums


def _run_adagrad(
    state: np.ndarray,
    features: Features,
    targets: np.ndarray,
    config: TrainingConfig,
    seed: int,
) -> np.ndarray:
    """Run mini-batch Adagrad on the logistic loss and return the new parameters and squared-gradient accumulators."""
    parameters, accumulators = state = state.copy()
    learning_rates = np.array(
        [config.learning_rate] + [config.factor_learning_rate] * config.factors
    )[:, None]
    shuffled_indices = np.random.default_rng([config.seed, seed]).permutation(
        len(targets)
    )
    for batch_indices in np.resize(
        shuffled_indices, (config.steps_per_mix, min(config.batch_rows, len(targets)))
    ):
        batch = features.take(batch_indices)
        row_indices = offsets_to_parent_indices(batch.offsets)
        probabilities, terms, sums = _forward(parameters, batch)
        entry_gradients = sums[:, row_indices] - terms
        entry_gradients[0] = 1
        entry_gradients *= (probabilities - targets[batch_indices])[
            row_indices
        ] * batch.values
        active_features, inverse = np.unique(batch.indexes, return_inverse=True)
        gradients = np.array(
            [np.bincount(inverse, gradient) for gradient in entry_gradients]
        )
        gradients += config.penalty * parameters[:, active_features]
        accumulators[:, active_features] += gradients**2
        parameters[:, active_features] -= (
            learning_rates * gradients / np.sqrt(accumulators[:, active_features])
        )
    return state


def _train_and_average(
    examples: DataFrame, state: np.ndarray, config: TrainingConfig, seed: int
) -> np.ndarray:
    """Train from `state` on each `task` shard and average the results. Each collected state has a fixed size."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        indexes = shard["indexes"].combine_chunks()
        values = shard["values"].combine_chunks()
        offsets = lengths_to_offsets(indexes.value_lengths().to_numpy())
        features = Features(
            offsets, indexes.flatten().to_numpy(), values.flatten().to_numpy()
        )
        return pa.table(
            {
                "state": [
                    _run_adagrad(
                        broadcast_state.value,
                        features,
                        shard["target"].to_numpy(),
                        config,
                        seed,
                    ).tobytes()
                ]
            }
        )

    states = (
        examples.groupBy("task").applyInArrow(train_shard, "state binary").collect()
    )
    broadcast_state.unpersist()
    return np.mean(
        [np.frombuffer(row.state, state.dtype).reshape(state.shape) for row in states],
        axis=0,
    )


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    buckets = (
        F.pmod(F.xxhash64(F.lit(name), F.col(name).cast("string")), METADATA_BUCKETS)
        for name in metadata
    )
    return F.array(*buckets).cast("array<long>").alias("metadata")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str], config: TrainingConfig
) -> DataFrame:
    """Sample the labelled documents with the lowest seeded id hash (`lot`) and return `lot`, `target` and features."""
    targets = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    sampled_targets = (
        targets.join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "doc_id"))
        .orderBy("lot")
        .limit(config.max_rows)
    )
    texts = (
        docs.select(
            "doc_id",
            F.struct(text_or_empty(), _metadata_buckets(metadata)).alias("content"),
        )
        .join(F.broadcast(sampled_targets), "doc_id")
        .groupBy(F.struct("lot", "target").alias("example"))
        .agg(F.max("content").alias("content"))
        .select("example", "content.*")
    )

    def extract_batch_features(batch: pa.RecordBatch) -> dict:
        offsets, indexes, values = extract_text_features(
            batch["text"], batch["metadata"]
        )
        return {
            "indexes": to_list_array(indexes, offsets),
            "values": to_list_array(values, offsets),
        }

    examples = map_text_batches(
        texts, extract_batch_features, "indexes array<int>, values array<float>"
    )
    return examples.select("example.*", "indexes", "values")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a model on the binary `quality` column (0 or 1) of `labels`, joined to `docs` on `doc_id`.

    `metadata` lists categorical columns of `docs` to use as extra features; null is its own category. Null, invalid
    and unmatched labels are skipped, and multiple labels for one id are averaged. Documents are deduplicated by id,
    keeping the lexicographically greatest text. If there are no usable labels, every score is 0.5.
    """
    with scratch_tables(docs.sparkSession) as persist:
        examples = persist(_sample_training_examples(docs, labels, metadata, config))
        n_tasks = math.ceil(examples.count() / config.rows_per_task)
        state = np.zeros((2, 1 + config.factors, N_FEATURES), np.float32)
        if n_tasks:
            state[0, 1:] = np.random.default_rng(config.seed).normal(
                0, 0.01, state[0, 1:].shape
            )
            # Start the Adagrad accumulators above zero, or a word's first update would be the full learning rate.
            state[1] = 0.1
            sharded_examples = examples.withColumn(
                "task", F.pmod("lot", F.lit(n_tasks)).cast("int")
            ).repartitionById(n_tasks, "task")
            for round_no in range(config.mixes):
                state = _train_and_average(sharded_examples, state, config, round_no)
    return FactorisationMachine(state[0], tuple(metadata))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Score each row's full text and return `doc_id` and `score`, the probability of quality 1. Requires no shuffle.

    A null text is treated as empty. Duplicate rows and rows with null ids are preserved, extra columns other than
    the model's metadata are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "score": broadcast_model.value.probabilities(
                extract_text_features(batch["text"], batch["metadata"])
            )
        }

    return map_text_batches(
        docs.select("doc_id", text_or_empty(), _metadata_buckets(model.metadata)),
        score_batch,
        "score double",
    )
