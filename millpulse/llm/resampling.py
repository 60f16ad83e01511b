"""Pick the documents that a target collection would most likely have produced.

Importance resampling on hashed features: a document's features are its words or short runs
of words, each in one of a fixed number of buckets by the CRC-32 of its bytes. Buckets that
the target uses more than the corpus count for a document, the others against it, and a
seeded noise turns the highest sums into a sample drawn by importance.

Checksums are computed for many features at once. Distinct features of equal length are the
rows of a matrix of bytes, and every column updates the checksums of all rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpulse.llm.words import Slice, slices
from millpulse.plans.ranking import in_order
from millpulse.session import ensure_checkpoint_dir

BUCKETS = 10_000
LONG = 256  # bytes; longer features are rare and get their checksums one by one

_IN_WORD = np.zeros(256, bool)  # digits, ASCII letters and all bytes of other characters
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    """What each value of a byte does to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every run of bytes ``data[start:end]``."""
    out = np.empty(len(starts), np.uint32)
    length = ends - starts
    by_length = np.argsort(length, kind="stable")
    for rows in np.split(by_length, np.flatnonzero(np.diff(length[by_length])) + 1):
        if not len(rows):
            continue
        if length[rows[0]] > LONG:
            out[rows] = [zlib.crc32(data[starts[r]:ends[r]]) for r in rows]
            continue
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in data[np.arange(length[rows[0]])[:, None] + starts[rows]]:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def _buckets(part: Slice, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket of every run of 1 to ``words`` words, and the bounds per text; one pair for
    each number of words."""
    length = part.ends - part.starts
    ends = np.cumsum(length + 1) - 1  # the words joined by one space each
    starts = ends - length
    data = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    spaced = np.repeat(starts - part.starts, length)
    inside = np.arange(len(spaced)) + np.repeat(part.starts - np.concatenate(([0], np.cumsum(length)[:-1])), length)
    data[inside + spaced] = _LOWER[part.data[inside]]
    hashes = part.hashes(lower=True)
    for n in range(1, words + 1):
        found, bounds = (hashes, part.bounds) if n == 1 else part.ngrams(hashes, n)
        counts = np.diff(bounds)
        first = np.arange(bounds[-1]) + np.repeat(part.bounds[:-1] - bounds[:-1], counts)
        _, one, which = np.unique(found, return_index=True, return_inverse=True)
        crc = crc32_of_runs(data, starts[first[one]], ends[first[one] + n - 1])
        yield (crc % np.uint32(BUCKETS)).astype(np.int32)[which], bounds


def bucket_counts(texts: DataFrame, words: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket. ``texts`` has the column text.
    Only the sums reach the driver, at most ``BUCKETS`` of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch["text"], _IN_WORD.__getitem__):
                for bucket, _ in _buckets(part, words):
                    total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target than
    in the corpus, rounded down. Every bucket counts as seen once more."""
    ours, theirs = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * ours / ((s + 1.0) * theirs)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                     words: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` % of the documents that have ``min_words`` words, by how much they
    resemble the texts of ``target``.

    Features are all runs of 1 to ``words`` words, letters A-Z folded. Returns one row per
    document: doc_id, n_features, weight (the mean gain of its features, rounded down; 0
    without any), score (weight plus noise from the seed and doc_id) and rank (1, 2, 3 in the
    order of the scores, ties to the smaller doc_id; NULL where not drawn).

    NULL and empty texts have no features and are never drawn. Repeated rows are scored alike
    and can each be drawn; those without a doc_id share one noise and come first among ties.
    Other columns are ignored. An empty table gives no rows, and an empty target
    favours rare words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs, words), bucket_counts(target, words)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            n_words, n, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for part in slices(batch["text"], _IN_WORD.__getitem__):
                own = slice(part.first, part.first + len(part))
                n_words[own] = np.diff(part.bounds)
                for bucket, bounds in _buckets(part, words):
                    n[own] += np.diff(bounds)
                    total[own] += np.diff(np.concatenate(([0], np.cumsum(gains[bucket])))[bounds])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))
    scored = (
        docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
        .select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                (F.col("n_words") >= min_words).alias("_open")).checkpoint()
    )
    drawn = percent * scored.where("_open").count() // 100
    placed = in_order(scored, [F.desc("_open"), F.desc("score"), F.asc("doc_id")], "rank")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("_open") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
