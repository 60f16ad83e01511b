"""Secret scans: patterns, and a linear-chain conditional random field that adds to them.

The patterns find secrets of known forms. The random field tags every word as the begin
of a secret, inside one, or outside, from the word's shape, its neighbours and features of
the whole text, and Viterbi decoding picks the best tags for a text. It learns from the
patterns' finds, but sees shapes and neighbours only, so it also tags secrets that no pattern
describes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpulse.llm.words import Slice, slices

# Pattern, its group that is the secret, and the least length of that, by kind in order of
# precedence. A longer run than the least is always taken whole.
PATTERNS = {
    "assign": (re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 2, 6),
    "access": (re.compile(rb"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(rb"[0-9a-f]{24,}"), 0, 24),
}
TRAINING_DOCS = 2_000  # texts that the random field learns from, at most about
SEQUENCE = 16  # words of a training sequence
STEPS = 100
PENALTY = 0.01
# A missed secret costs more than a false alarm, so a begin counts this much more when decoding.
LEANING = 3.0
OUTSIDE, BEGIN, INSIDE = range(3)

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 48) & (_BYTES < 58), (_BYTES >= 65) & (_BYTES < 91), (_BYTES >= 97) & (_BYTES < 123), _BYTES >= 128,
    (_BYTES == 61) | (_BYTES == 58), (_BYTES == 34) | (_BYTES == 39)]).astype(np.int32)  # digits, A-Z, a-z, other letters, = or :, quotes
_SHAPES, _WORDS, _TEXTS = 8 + 4, 256, 16
FEATURES = _SHAPES + 2 * _WORDS + 3 * 64 + _TEXTS


@dataclass
class Field:
    """Weights of the features per tag, and of a tag after another."""

    emission: np.ndarray
    transition: np.ndarray


def _features(part: Slice) -> np.ndarray:
    """The features of every word: its shape, the hashes and characters of the words before
    and after it, and the make-up of the whole text. One column each."""
    n = len(part.starts)
    length = part.ends - part.starts
    counts = np.empty((6, n), np.int32)
    for i, table in enumerate(_CLASSES):
        sums = np.concatenate(([0], np.cumsum(table[part.data], dtype=np.int32)))
        counts[i] = sums[part.ends] - sums[part.starts]
    has = ((counts > 0) * (1 << np.arange(6))[:, None]).sum(0)
    size = np.digitize(length, [4, 8, 12, 16, 20, 28, 40])
    digits = np.minimum(-(-4 * counts[0] // np.maximum(length, 1)), 3)
    words = (part.hashes(lower=True) % np.uint64(_WORDS)).astype(np.int64)
    edge = np.zeros(n + 1, bool)
    edge[part.bounds] = True

    def beside(values: np.ndarray, step: int) -> np.ndarray:
        out = np.zeros_like(values)
        if step < 0:
            out[1:] = np.where(edge[1:n], 0, values[:-1])
        else:
            out[:-1] = np.where(edge[1:n], 0, values[1:])
        return out

    per_text = np.diff(part.bounds)
    total = np.concatenate(([0], np.cumsum(counts[0] > 0)))
    share = np.minimum(8 * np.diff(total[part.bounds]) // np.maximum(per_text, 1), 7)
    text = np.repeat(share * 2 + (per_text > 500), per_text)
    columns = (size, digits, beside(words, -1), beside(words, 1), has, beside(has, -1), beside(has, 1), text)
    return np.stack(columns, 1) + np.cumsum([0, 8, 4, _WORDS, _WORDS, 64, 64, 64])


def _base(part: Slice, text: int, secret_only: bool = False) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the patterns' finds in one text of the slice, as byte positions
    of the slice; ``secret_only`` leaves out the name that a secret is assigned to."""
    first = int(part.offsets[text])
    data = part.data[first:part.offsets[text + 1]].tobytes()
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(first + m.start(group if secret_only else 0), kind, first + m.end()) for m in pattern.finditer(data)
                  if m.end(group) - m.start(group) >= least]
    return sorted(found)


def _tags(part: Slice, found: list[tuple[int, int, int]]) -> np.ndarray:
    """The tag of every word by the spans that cover it."""
    tags = np.zeros(len(part.starts), np.int64)
    for start, _, end in found:
        a, b = np.searchsorted(part.ends, start, "right"), np.searchsorted(part.starts, end, "left")
        tags[a:b] = np.where(tags[a:b] == OUTSIDE, INSIDE, tags[a:b])
        if tags[a - 1:a].sum() == 0 or a == 0:
            tags[a:a + 1] = BEGIN
    return tags


def train_field(docs: DataFrame, max_docs: int = TRAINING_DOCS) -> Field:
    """Learn from at most about ``max_docs`` texts, chosen by a hash of doc_id and text, by
    maximum likelihood. The tasks cut them into short word sequences: all that hold a secret,
    and one more from each text. Without a secret to learn from, the field adds no spans."""
    share = min(1.0, max_docs / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) < math.ceil(share * (1 << 52))).select(
        F.col("text").cast("string"))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = [], []
            for part in slices(batch["text"]):
                if not len(part.starts):
                    continue
                features = _features(part)
                tags = _tags(part, [f for i in range(len(part)) for f in _base(part, i, secret_only=True)])
                for a, b in zip(part.bounds[:-1], part.bounds[1:]):
                    starts = np.arange(a, b - SEQUENCE + 1, SEQUENCE)
                    secret = [s for s in starts if tags[s:s + SEQUENCE].any()]
                    for s in {*secret, *starts[len(starts) // 2:][:1]}:
                        x.append(features[s:s + SEQUENCE].ravel())
                        y.append(tags[s:s + SEQUENCE])
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.int64())), pa.array(y, pa.list_(pa.int64()))], ["x", "y"])

    rows = chosen.mapInArrow(sequences, "x array<long>, y array<long>").toArrow()
    y = rows["y"].combine_chunks().flatten().to_numpy().reshape(-1, SEQUENCE)
    if not y.any():
        return Field(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(y), SEQUENCE, -1)
    weights, moment, square = np.zeros(FEATURES * 3 + 9), 0.0, 0.0
    for step in range(1, STEPS + 1):
        gradient = _slope(weights, x, y) + PENALTY * weights
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Field(weights[:-9].reshape(-1, 3), weights[-9:].reshape(3, 3))


def _slope(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The slope of the mean negative log-likelihood, by the forward-backward algorithm."""
    emission, transition = weights[:-9].reshape(-1, 3), weights[-9:].reshape(3, 3)
    score = emission[x].sum(2)
    n, steps = y.shape
    ahead, back = np.zeros((steps, n, 3)), np.zeros((steps, n, 3))
    ahead[0] = score[:, 0]
    for t in range(1, steps):
        ahead[t] = score[:, t] + np.logaddexp.reduce(ahead[t - 1][:, :, None] + transition, 1)
    for t in range(steps - 2, -1, -1):
        back[t] = np.logaddexp.reduce(transition + (score[:, t + 1] + back[t + 1])[:, None], 2)
    total = np.logaddexp.reduce(ahead[-1], 1)
    excess = np.exp(ahead + back - total[:, None]).transpose(1, 0, 2)
    excess[np.arange(n)[:, None], np.arange(steps), y] -= 1
    pairs = np.exp(ahead[:-1][..., None] + transition + (score.transpose(1, 0, 2) + back)[1:][:, :, None] - total[:, None, None])
    moves = pairs.sum((0, 1)) - np.bincount((y[:, :-1] * 3 + y[:, 1:]).ravel(), minlength=9).reshape(3, 3)
    slope = np.stack([np.bincount(x.ravel(), np.repeat(excess[..., k].ravel(), x.shape[2]), FEATURES) for k in range(3)], 1)
    return np.append(slope.ravel(), moves.ravel()) / n


def viterbi(score: np.ndarray, transition: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The best tags of every text's words. ``score`` has the words' scores per tag.

    A word whose outside score leads by more than any two transitions can make up is
    outside on every best path. Those words cut texts into short runs that are decoded
    one by one, each knowing what surrounds it.
    """
    tags = np.zeros(len(score), np.int64)
    lead = score[:, OUTSIDE] - score[:, 1:].max(1)
    open_ = np.flatnonzero(lead <= 2 * np.ptp(transition))
    if not len(open_):
        return tags
    first, last = np.zeros(len(score) + 1, bool), np.zeros(len(score) + 1, bool)
    first[bounds[:-1]] = True
    last[bounds[1:]] = True  # the word after a text's last one
    new = np.flatnonzero(np.concatenate(([True], (np.diff(open_) > 1) | first[open_[1:]])))
    for a, b in zip(open_[new], np.append(open_[new[1:] - 1], open_[-1]) + 1):
        best = score[a] + (0 if first[a] else transition[OUTSIDE])
        came = []
        for t in range(a + 1, b):
            paths = best[:, None] + transition
            came.append(paths.argmax(0))
            best = paths.max(0) + score[t]
        tag = int((best + (0 if last[b] else transition[:, OUTSIDE])).argmax())
        for t in range(b - 1, a - 1, -1):
            tags[t] = tag
            tag = int(came[t - a - 1][tag]) if t > a else tag
    return tags


def scan_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """Every secret in every text: doc_id and spans, an array of kind, start and end in code
    points (end exclusive), ordered by start and then kind.

    Kinds are those of ``PATTERNS`` and 'model' for what the random field adds; those spans
    overlap no other one. NULL and empty texts have no spans. Repeated rows each get a row.
    Other columns are ignored; an empty table gives no rows.
    """
    kinds = [*PATTERNS, "model"]
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emission, transition = shared.value.emission, shared.value.transition
        for batch in batches:
            out = []
            for part in slices(batch["text"]):
                if len(part.starts) and emission.any():
                    score = np.zeros((len(part.starts), 3)) + [0, LEANING, 0]
                    for column in _features(part).T:
                        score += emission[column]
                    tags = viterbi(score, transition, part.bounds)
                else:
                    tags = np.zeros(len(part.starts), np.int64)
                points = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
                for i in range(len(part)):
                    found = _base(part, i)
                    a, b = part.bounds[i], part.bounds[i + 1]
                    tagged = np.flatnonzero(tags[a:b]) + a
                    for t in tagged:
                        if tags[t] == INSIDE and t - 1 in tagged:
                            continue
                        end = t + 1
                        while end < b and tags[end] == INSIDE:
                            end += 1
                        start, stop = int(part.starts[t]), int(part.ends[end - 1])
                        if all(stop <= x or y <= start for x, k, y in found if k < len(PATTERNS)):
                            found.append((start, len(PATTERNS), stop))
                    out.append([{"kind": kinds[k], "start": int(points[x] - points[part.offsets[i]]),
                                 "end": int(points[y] - points[part.offsets[i]])} for x, k, y in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
