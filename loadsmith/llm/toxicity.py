"""Toxicity scores: FTRL-proximal logistic regression over hashed words, bigrams and skip-grams.

Each text is the set of its hashed words, adjacent word pairs and pairs one word apart.  Learning
keeps a step size per coordinate and an L1 penalty that leaves most weights at exactly zero, so
the model is a short list of (feature, weight) pairs that every task receives.

The learner sees a bounded sample of the labelled texts (`sample_rows`, chosen by a hash of the
document id); every text is scored.  Null and empty texts have no features and get the score of
the bias alone.  Without any labelled text every score is 0.5.  A document labelled twice counts
as toxic if any of its labels says so; rows without id or label are not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.llm.words import Words, blocks, mix

FEATURE_BITS = 20
SAMPLE_ROWS = 16_000
#: Text described at once; the working arrays hold some hundred bytes for each of its bytes.
READ_BYTES = 1 << 19


@dataclass(frozen=True)
class Model:
    """Weights of the hashed features (zero weights left out) and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def occurring_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, adjacent pairs and pairs one word apart, with the row of the text of each."""
    hashes, rows = words.hashes, words.texts()
    values, owners = [mix(hashes)], [rows]
    for gap, salt in ((1, 5), (2, 11)):
        near = rows[:-gap] == rows[gap:]
        values.append(mix(hashes[:-gap] * np.uint64(3) + hashes[gap:] * np.uint64(salt))[near])
        owners.append(rows[:-gap][near])
    return (np.concatenate(values) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def distinct_features(features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per text, ordered by text."""
    keys = np.unique((rows << FEATURE_BITS) | features)
    return keys & ((1 << FEATURE_BITS) - 1), keys >> FEATURE_BITS


def fit_ftrl(texts: list[np.ndarray], labels: list[int], rate: float = 2.0, l1: float = 4.0,
             l2: float = 0.1, passes: int = 4) -> Model:
    """FTRL-proximal over the texts' feature lists, several passes in the order given."""
    size = 1 << FEATURE_BITS
    pull, squares = np.zeros(size), np.zeros(size)
    bias_pull = bias_squares = 0.0

    def weights_of(at):
        shrunk = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    def bias_of():
        return -bias_pull * rate / (1 + bias_squares ** 0.5)

    for _ in range(passes):
        for at, label in zip(texts, labels):
            weights, bias = weights_of(at), bias_of()
            error = float(1 / (1 + np.exp(-np.clip(weights.sum() + bias, -30, 30)))) - label
            root = np.sqrt(squares[at])
            squares[at] += error * error
            pull[at] += error - (np.sqrt(squares[at]) - root) / rate * weights
            step = ((bias_squares + error * error) ** 0.5 - bias_squares ** 0.5) / rate
            bias_squares += error * error
            bias_pull += error - step * bias
    kept = np.flatnonzero(np.abs(pull) > l1)
    return Model(kept, weights_of(kept), bias_of())


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most about `sample_rows` labelled documents.

    `documents` has doc_id and text, `labels` doc_id and toxic (0 or 1).  The sampled labels are
    few enough to broadcast, so the texts are not shuffled; one task learns from the sample.
    """
    known = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    total = known.count()
    share = int(min(1.0, 0.97 * sample_rows / max(total, 1)) * (1 << 30)) if total > sample_rows else 1 << 30
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("text", "toxic").mapInArrow(_labelled_features, "features array<int>, toxic int"))
    fitted = rows.repartition(1).mapInArrow(_fit_sample, "features array<int>, weights array<double>, bias double")
    row = fitted.first()
    if row is None:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return Model(np.array(row.features, np.int64), np.array(row.weights), row.bias)


def _labelled_features(batches):
    for batch, data, offsets in blocks(batches, "text", READ_BYTES):
        features, rows = distinct_features(*occurring_features(Words(data, offsets)))
        ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features, pa.int32()))
        yield pa.RecordBatch.from_arrays([lists, batch.column(1)], ["features", "toxic"])


def _fit_sample(batches):
    texts, labels = [], []
    for batch in batches:
        offsets = batch.column(0).offsets.to_numpy()
        values = batch.column(0).values.to_numpy()
        texts += [values[a:b].copy() for a, b in zip(offsets[:-1], offsets[1:])]
        labels += batch.column(1).to_pylist()
    if not texts:
        return
    # Rows arrive in any order; a pseudo-random order by content makes the fit repeatable.
    keys = [(int(mix(np.array([t.astype(np.uint64).sum() + np.uint64(len(t))]))[0]), y) for t, y in zip(texts, labels)]
    order = sorted(range(len(texts)), key=keys.__getitem__)
    model = fit_ftrl([texts[i] for i in order], [labels[i] for i in order])
    yield pa.RecordBatch.from_arrays(
        [pa.array([model.features.tolist()], pa.list_(pa.int32())),
         pa.array([model.weights.tolist()], pa.list_(pa.float64())), pa.array([model.bias])],
        ["features", "weights", "bias"])


def with_toxicity(documents: DataFrame, model: Model, score: str = "toxicity") -> DataFrame:
    """Add the probability that each text is toxic as column `score` (replacing one of that name)."""
    documents = documents.drop(score)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def add_scores(batches):
        model = shared.value
        dense = np.zeros(1 << FEATURE_BITS)
        dense[model.features] = model.weights
        for batch, data, offsets in blocks(batches, "text", READ_BYTES):
            features, rows = occurring_features(Words(data, offsets))
            weighty = dense[features] != 0      # the others add nothing, however often they occur
            features, rows = distinct_features(features[weighty], rows[weighty])
            sums = np.bincount(rows, dense[features], minlength=batch.num_rows) + model.bias
            scores = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score])

    return documents.mapInArrow(add_scores, T.StructType([*documents.schema.fields, T.StructField(score, T.DoubleType())]))
