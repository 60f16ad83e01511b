"""Toxicity scores from a linear classifier over character n-grams.

A document's features are the hashed n-grams it has, once each. Every feature is scaled by
its naive Bayes log-count ratio, how much more often toxic documents have it than others,
and a logistic regression weighs the scaled features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpulse.llm.words import SLICE_BYTES, buffers
from millpulse.session import ensure_checkpoint_dir

# N-grams have 5 bytes (short words with their ends) and 8 (parts of long ones); by their
# hashes they fall into this many cells.
CELLS = 1 << 20
_SPREAD = {5: np.uint64(0x9E3779B97F4A7C15), 8: np.uint64(0xD1342543DE82EF95)}
# Labelled documents that the classifier learns from, at most about.
TRAINING_ROWS = 100_000
TRAINING_TASKS = 8
ROWS_PER_FIT = 10_000
# Features whose two frequencies differ by fewer standard errors have a ratio of about 0.
SIGNIFICANCE = 5.0
PENALTY = 1e-3
STEPS = 300

# Bytes as features see them: A-Z folded, everything that isn't a letter or digit is a space.
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_FOLD[:48] = _FOLD[58:65] = _FOLD[91:97] = _FOLD[123:128] = 32


@dataclass
class Classifier:
    """``weights`` has a weight per n-gram cell (its ratio included), mostly 0."""

    weights: np.ndarray
    bias: float


def _cells(texts: pa.Array, used: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct n-gram cells of every text, of those in ``used`` if it is given."""
    data, offsets = buffers(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        own = offsets[row:last + 1] - offsets[row]
        x = np.append(_FOLD[data[offsets[row]:offsets[last]]], np.zeros(8, np.uint64))
        cells, places = [], []
        pairs = x[:-1] << np.uint64(8) | x[1:]
        fours = pairs[:-2] << np.uint64(16) | pairs[2:]
        for size, code in ((5, fours[:-1] << np.uint64(8) | x[4:]), (8, fours[:-4] << np.uint64(32) | fours[4:])):
            n = max(0, int(own[-1]) - size + 1)
            cell = ((code[:n] * _SPREAD[size]) >> np.uint64(44)).astype(np.int32)
            at = np.arange(n) if used is None else np.flatnonzero(used[cell])
            text = np.searchsorted(own, at, "right") - 1
            whole = at + size <= own[text + 1]  # not across two texts
            cells.append(cell[at[whole]])
            places.append(text[whole])
        key = np.unique(np.concatenate(places).astype(np.int64) << 20 | np.concatenate(cells))
        bounds = np.searchsorted(key >> 20, np.arange(last - row + 1))
        yield from np.split(key & (CELLS - 1), bounds[1:-1])
        row = last


def _ratios(training: DataFrame) -> np.ndarray:
    """The log-count ratio of every cell; 0 where it isn't significant."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, CELLS), np.int32)
        for batch in batches:
            for toxic, cells in zip(batch["toxic"].to_pylist(), _cells(batch["text"])):
                total[toxic, cells] += 1
                total[2, toxic] += 1
        cell = np.flatnonzero(total[:2].any(0)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(cell, np.int32(-1))), pa.array(np.append(total[0, cell], total[2, 0])),
             pa.array(np.append(total[1, cell], total[2, 1]))], ["cell", "clean", "toxic"])

    sums = training.mapInArrow(count, "cell int, clean int, toxic int").groupBy("cell").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    size = sums.where("cell = -1").first() or {"clean": 0, "toxic": 0}
    clean, toxic = size["clean"] + 2, size["toxic"] + 2
    p, q = (F.col("toxic") + 1) / toxic, (F.col("clean") + 1) / clean
    both = (F.col("toxic") + F.col("clean") + 2) / (toxic + clean)
    error = F.sqrt(F.greatest(both * (1 - both), F.lit(1e-12)) * (1 / toxic + 1 / clean))
    found = sums.where((F.col("cell") >= 0) & (F.abs(p - q) > SIGNIFICANCE * error)).select("cell", F.log(p / q).alias("r")).toArrow()
    out = np.zeros(CELLS)
    out[found["cell"].to_numpy()] = found["r"].to_numpy()
    return out


def _regression(toxic: np.ndarray, lengths: np.ndarray, column: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of a penalised logistic regression, the bias last. Row i has the next
    ``lengths[i]`` features of ``column``."""
    row, column = np.repeat(np.arange(len(toxic)), lengths), column.astype(np.int64)
    # Adam on the penalised log-loss; the features are few and sparse.
    w, moment, square = np.zeros(len(scale) + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        score = w[-1] + np.bincount(row, (w[:-1] * scale)[column], len(toxic))
        slope = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - toxic) / len(toxic)
        gradient = np.append(np.bincount(column, slope[row], len(scale)) * scale + PENALTY * w[:-1], slope.sum())
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Classifier:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks with 0 or 1.

    At most about ``max_rows`` labels are used, chosen by a hash of doc_id; this bound
    makes the table of labels small enough to broadcast. Labels of documents that aren't
    there, NULL labels and NULL texts are passed over; without any, all scores are 0.5.

    Every ``ROWS_PER_FIT`` documents are fitted by a task of their own, and the weights are
    averaged, so the driver gathers weights and no documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    found = labels.count()
    kept = min(1.0, max_rows / max(1, found))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(kept * (1 << 20)))
    training = docs.select("doc_id", F.col("text").cast("string")).where("text is not null").join(
        F.broadcast(labels), "doc_id").select("text", "toxic").repartition(TRAINING_TASKS)
    ratios = _ratios(training)
    used = ratios != 0
    features = np.flatnonzero(used)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.searchsorted(features, c).astype(np.int32) for c in _cells(batch["text"], used)]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    scale = ratios[features]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            toxic = np.concatenate([b["toxic"].to_numpy() for b in batches])
            lengths = np.concatenate([pc.list_value_length(b["found"]).to_numpy() for b in batches])
            column = np.concatenate([b["found"].flatten().to_numpy() for b in batches])
            w = _regression(toxic, lengths, column, scale)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(w), dtype=np.int32)), pa.array(w)], ["feature", "weight"])

    parts = max(1, math.ceil(min(found, max_rows) / ROWS_PER_FIT))
    fits = training.mapInArrow(present, "toxic int, found array<int>").repartition(parts).mapInArrow(fit, "feature int, weight double")
    mean = fits.groupBy("feature").agg(F.avg("weight").alias("weight")).toArrow()
    w = np.zeros(len(features) + 1)
    w[mean["feature"].to_numpy()] = mean["weight"].to_numpy()
    weights = np.zeros(CELLS)
    weights[features] = w[:-1] * scale
    return Classifier(weights, float(w[-1]))


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score``, from 0 to 1, the chance that a document is toxic; a column of that name
    is replaced. Whole texts count. NULL and empty texts have the score of a text without
    telling n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = shared.value.weights
        sums = np.array([weights[c].sum() for c in _cells(texts, weights != 0)]) + shared.value.bias
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -50, 50))))

    return docs.withColumn("score", score(F.coalesce(F.col("text").cast("string"), F.lit(""))))
