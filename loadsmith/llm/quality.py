"""Quality scores: kernel ridge regression over document statistics, calibrated to probabilities.

Each text is described by a few statistics (`STATISTICS`): how long it is, which kinds of characters
it is made of, how its words are built and how much it repeats itself.  Random Fourier features of
the standardised statistics approximate a Gaussian kernel.  Each task sums the normal equations of
its labelled documents; only these sums reach Spark's driver, whose size doesn't depend on the data.
Every labelled document is learned from.

The scores are calibrated by isotonic regression.  It must see scores of documents that the weights
were not fitted to, so the equations are summed by fold, and each fold is scored with weights from the others.

Null and empty texts are described like any other (all counts are 0) and get a score.  Rows without
id or label are not learned from; a document labelled twice counts as good only if all labels say so.
Without any labels every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import checkpoint_root
from loadsmith.llm.words import Words, blocks, mix, small_batches

STATISTICS = ["log_bytes", "log_words", "capitals", "small_letters", "digits", "beyond_ascii", "blanks", "line_breaks",
              "sentence_marks", "other_marks", "word_length", "word_length_spread", "capital_starts", "mark_ends",
              "distinct_words", "distinct_pairs", "most_common_word", "distinct_lines"]
FEATURES = 256
#: Documents whose statistics differ by this much (in standard deviations) still count as alike.
KERNEL_WIDTH = 6.0
RIDGE = 1.0
FOLDS = 4
#: Scores are calibrated in steps of 1 / SCORE_STEPS.
SCORE_STEPS = 500

_codes = np.arange(256)
_KINDS = np.full(256, 7)
_KINDS[(_codes >= 65) & (_codes <= 90)] = 0
_KINDS[(_codes >= 97) & (_codes <= 122)] = 1
_KINDS[(_codes >= 48) & (_codes <= 57)] = 2
_KINDS[_codes >= 128] = 3
_KINDS[[32, 9, 11, 12]] = 4
_KINDS[[10, 13]] = 5
_KINDS[[ord(c) for c in ".,;:?'\"-()"]] = 6


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS for each text of a block."""
    n = len(offsets) - 1
    texts = np.repeat(np.arange(n), np.diff(offsets))
    kinds = _KINDS[data]
    shares = np.bincount(texts * 8 + kinds, minlength=8 * n).reshape(n, 8) / np.maximum(np.diff(offsets), 1)[:, None]

    words = Words(data, offsets)
    rows, counts = words.texts(), words.counts()
    some = np.maximum(counts, 1)
    mean = lambda values: np.bincount(rows, values, minlength=n) / some
    lengths = np.minimum(words.ends - words.starts, 100)
    length = mean(lengths)
    spread = np.sqrt(np.maximum(mean(lengths.astype(float) ** 2) - length ** 2, 0))
    near = rows[1:] == rows[:-1]
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[near]
    distinct, most = _distinct(rows, words.hashes, n)
    distinct_pairs, _ = _distinct(rows[1:][near], pairs, n)

    # Lines are told apart by the hashes of their words.
    breaks = np.cumsum(np.concatenate(([0], kinds == 5)))[words.starts]
    starts = np.flatnonzero(np.concatenate(([True], (breaks[1:] != breaks[:-1]) | ~near)))[:len(rows)]
    lines = np.add.reduceat(words.hashes * np.uint64(3), starts) if len(starts) else words.hashes
    distinct_lines, _ = _distinct(rows[starts], lines, n)
    return np.column_stack((
        np.log1p(np.diff(offsets)), np.log1p(counts), shares, length, spread,
        mean(kinds[words.starts] == 0), mean(kinds[words.ends - 1] == 7), distinct / some,
        distinct_pairs / np.maximum(counts - 1, 1), most / some,
        distinct_lines / np.maximum(np.bincount(rows[starts], minlength=n), 1)))


def _distinct(rows: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct values each of n texts has, and how often its most common one occurs."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])))[:len(rows)])
    most = np.zeros(n, np.int64)
    np.maximum.at(most, rows[first], np.diff(np.append(first, len(rows))))
    return np.bincount(rows[first], minlength=n), most


def with_statistics(documents: DataFrame, column: str = "statistics") -> DataFrame:
    """Add the statistics of each text as an array column (replacing one of that name)."""
    documents = documents.drop(column)

    def describe(batches):
        for batch, data, offsets in blocks(batches, "text"):
            found = statistics(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, column])

    return documents.mapInArrow(describe, T.StructType([*documents.schema.fields, T.StructField(column, T.ArrayType(T.DoubleType()))]))


@dataclass(frozen=True)
class Model:
    """Standardisation of the statistics, ridge weights (all labels, then without each fold) and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, found: np.ndarray) -> np.ndarray:
        """Random Fourier features: their dot products approximate a Gaussian kernel.  The last one is constant."""
        chance = np.random.default_rng(7)
        directions = chance.normal(0, 1 / KERNEL_WIDTH, (len(self.mean), FEATURES))
        turns = chance.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((found - self.mean) / self.scale, -8, 8)
        return np.column_stack((np.cos(standard @ directions + turns) * (2 / FEATURES) ** 0.5, np.ones(len(found))))

    def score(self, found: np.ndarray) -> np.ndarray:
        return np.interp(self.features(found) @ self.weights[0], self.raw, self.calibrated)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ascending sequence closest to `values`, each weighted by its count."""
    blocks_: list[list[float]] = []
    for value, count in zip(values, counts):
        blocks_.append([value, count, 1])
        while len(blocks_) > 1 and blocks_[-2][0] >= blocks_[-1][0]:
            value, count, size = blocks_.pop()
            before = blocks_[-1]
            before[0] = (before[0] * before[1] + value * count) / (before[1] + count)
            before[1] += count
            before[2] += size
    return np.repeat([b[0] for b in blocks_], [int(b[2]) for b in blocks_])


def train(described: DataFrame, labels: DataFrame) -> Model:
    """Fit on all labelled documents.

    `described` has doc_id and statistics, `labels` doc_id and quality (0 or 1).
    """
    size = len(STATISTICS)
    about = [f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]
    moments = np.array([x if x is not None else 0.0 for x in described.agg(*about).first()])
    blank = Model(moments[:size], np.maximum(moments[size:], 1e-6), np.zeros((1 + FOLDS, FEATURES + 1)), np.zeros(1), np.full(1, 0.5))

    known = (labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    rows = (described.join(known, "doc_id")
            .select("statistics", "quality", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")))

    def equations(batches):
        """For each fold and feature, the sums of its products with all features and with the label."""
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            made, folds = blank.features(_matrix(batch.column(0))), batch.column(2).to_numpy()
            made = np.column_stack((made, batch.column(1).to_numpy()))
            for fold in np.unique(folds):
                sums[fold] += made[folds == fold, :-1].T @ made[folds == fold]
        lines = np.arange(FOLDS * (FEATURES + 1))
        yield pa.RecordBatch.from_arrays([pa.array(lines), pa.array(list(sums.reshape(len(lines), -1)))], ["line", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = _matrix(table["sums"].combine_chunks()).sum(axis=0)
        return pa.table([table["line"].slice(0, 1), pa.array([total])], ["line", "sums"])

    kind = "line long, sums array<double>"
    summed = rows.mapInArrow(equations, kind).groupBy("line").applyInArrow(add, kind).toArrow().sort_by("line")
    if not summed.num_rows:
        return blank
    sums = _matrix(summed["sums"].combine_chunks()).reshape(FOLDS, FEATURES + 1, FEATURES + 2)
    if not sums[:, -1, -2].sum():       # the constant feature counts the documents
        return blank
    fits = [sums.sum(axis=0)] + [sums.sum(axis=0) - fold for fold in sums]
    penalty = RIDGE * np.diag(np.append(np.ones(FEATURES), 1e-6))
    weights = np.array([np.linalg.solve(fit[:, :-1] + penalty, fit[:, -1]) for fit in fits])

    def score_folds(batches):
        for batch in batches:
            scores = blank.features(_matrix(batch.column(0))) @ weights[1:].T
            yield pa.RecordBatch.from_arrays(
                [pa.array(scores[np.arange(len(scores)), batch.column(2).to_numpy()]), batch.column(1)], ["score", "quality"])

    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "score")) * SCORE_STEPS)
    points = (rows.mapInArrow(score_folds, "score double, quality int").groupBy(step.alias("step"))
              .agg(F.avg("score").alias("score"), F.avg("quality").alias("quality"), F.count("*").alias("n")).toPandas().sort_values("step"))
    return Model(blank.mean, blank.scale, weights, points["score"].to_numpy(),
                 isotonic(points["quality"].to_numpy(float), points["n"].to_numpy()))


def with_quality(described: DataFrame, model: Model, score: str = "quality_score") -> DataFrame:
    """Add the probability that each document is good as column `score`; needs its statistics."""
    described = described.drop(score)
    shared = described.sparkSession.sparkContext.broadcast(model)

    def add_scores(batches):
        for batch in batches:
            scores = shared.value.score(_matrix(batch.column(batch.schema.get_field_index("statistics"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score])

    return described.mapInArrow(add_scores, T.StructType([*described.schema.fields, T.StructField(score, T.DoubleType())]))


def described_documents(documents: DataFrame) -> DataFrame:
    """The id and statistics of every document, kept in the shared folder as they are needed several times."""
    checkpoint_root(documents.sparkSession)
    with small_batches(documents.sparkSession):
        return with_statistics(documents.select("doc_id", "text")).drop("text").checkpoint()
