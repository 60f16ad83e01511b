"""Remove passages that an earlier document already has: seed and extend.

Seeds are winnowed anchors. Of the short word runs in every window of ``length``
words, the one with the lowest hash is the window's anchor, so equal windows always
have equal anchors, and only about a fifth of all runs are one. Documents meet on the
anchors they share. From a shared anchor, matches extend both ways as long as the
windows around it are in an earlier document too; runs of such windows are the maximal
repeats, and every repeat reaches the length threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpulse.llm.words import Slice, in_batches, joined, mix, slices

ANCHOR_WORDS = 5

_U = np.uint64


def _windows(part: Slice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the anchor of every window of ``length`` words, and the bounds per text."""
    words = part.hashes()
    anchors, bounds = part.ngrams(words, min(ANCHOR_WORDS, length))
    windows, inside = part.ngrams(words, length)
    counts = np.diff(inside)
    at = np.arange(inside[-1]) + np.repeat(bounds[:-1] - inside[:-1], counts)
    lowest, width = anchors, 1  # of the runs that begin at a word and the ``width`` - 1 next
    span = length - min(ANCHOR_WORDS, length) + 1
    while width < span:
        step = min(width, span - width)
        lowest = lowest.copy()
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return windows, lowest[at], inside


def _pairs(value: np.ndarray, doc: np.ndarray, later_only: bool) -> pa.RecordBatch:
    """One batch's distinct (value, document) pairs for ``_shared``.

    Values that several documents of the batch have are settled here: these documents
    get keys that spread over all tasks, and one row stands for them at the value's own
    key. So a value that very many documents share costs its key one row per batch.
    """
    order = np.lexsort((doc, value))
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    value, doc = value[new], doc[new]
    again = np.zeros(len(value), bool)
    again[1:] = value[1:] == value[:-1]
    known = again.copy()
    if not later_only:
        known[:-1] |= again[1:]
    stand = np.flatnonzero(known & ~again)
    key = np.concatenate((np.where(known, mix(value ^ mix(doc.view(_U))), value), value[stand]))
    return pa.RecordBatch.from_arrays([
        pa.array(key.view(np.int64)),
        pa.array(np.concatenate((np.where(known, value, _U(0)), value[stand] * _U(0))).view(np.int64)),
        pa.array(np.concatenate((doc, doc[stand]))),
        pa.array(np.concatenate((known, np.zeros(len(stand), bool))),
                 mask=np.concatenate((np.zeros(len(value), bool), np.ones(len(stand), bool))))],
        ["key", "value", "id", "known"])


def _shared(docs: DataFrame, pairs, later_only: bool) -> DataFrame:
    """(id, values): per document the values, of those that ``pairs`` finds in it, that
    another document has too; with ``later_only``, one with a smaller id."""
    of_key = Window.partitionBy("key")
    elsewhere = F.col("id") > F.min("id").over(of_key)
    if not later_only:
        elsewhere |= F.col("id") < F.max("id").over(of_key)
    return (
        docs.mapInArrow(pairs, "key long, value long, id long, known boolean")
        .withColumn("elsewhere", elsewhere).where("known or (not known and elsewhere)")
        .groupBy("id").agg(F.collect_list(F.when(F.col("known"), F.col("value")).otherwise(F.col("key"))).alias("values"))
    )


def _values(batch: pa.RecordBatch, i: int) -> np.ndarray:
    found = batch["values"][i].values
    return found.to_numpy().view(_U) if found is not None else np.zeros(0, _U)


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove every word that lies in a run of ``length`` words which also starts in a
    document with a smaller doc_id. Runs are judged on the texts as they come in.

    Returns doc_id, n_words, removed (the maximal repeats as ``start``, ``end`` word
    positions, end exclusive) and kept_text (the other words, joined by one space).

    NULL, empty and blank texts have no words and an empty kept_text. Rows with the same
    doc_id are one document, so they don't remove each other's words, but each has a row
    of its own. Rows with a NULL doc_id count as last. Other columns are ignored.
    """
    last = 2**63 - 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("id"), F.col("text").cast("string"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, value, owner = batch["id"].to_numpy(), [np.zeros(0, _U)], [np.zeros(0, np.int64)]
            for part in slices(batch["text"]):
                _, anchor, bounds = _windows(part, length)
                new = np.ones(len(anchor), bool)  # neighbouring windows mostly have the same anchor
                new[1:] = anchor[1:] != anchor[:-1]
                new[bounds[:-1][np.diff(bounds) > 0]] = True
                value.append(anchor[new])
                owner.append(np.repeat(ids[part.first:part.first + len(part)], np.diff(bounds))[new])
            yield from in_batches(_pairs(np.concatenate(value), np.concatenate(owner), later_only=False))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, value, owner = batch["id"].to_numpy(), [np.zeros(0, _U)], [np.zeros(0, np.int64)]
            for part in slices(batch["text"]):
                windows, anchor, bounds = _windows(part, length)
                for i in range(len(part)):
                    own = slice(bounds[i], bounds[i + 1])
                    found = np.unique(windows[own][np.isin(anchor[own], _values(batch, part.first + i))])
                    value.append(found)
                    owner.append(np.full(len(found), ids[part.first + i]))
            yield from in_batches(_pairs(np.concatenate(value), np.concatenate(owner), later_only=True))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, counts, texts = [], [], []
            for part in slices(batch["text"]):
                windows, _, bounds = _windows(part, length)
                edges = np.zeros(len(part.starts) + 1, np.int64)
                for i in range(len(part)):
                    values = _values(batch, part.first + i)
                    at = np.flatnonzero(np.isin(windows[bounds[i]:bounds[i + 1]], values)) if len(values) else values
                    new = np.flatnonzero(np.diff(at, prepend=-length - 1) > length) if len(at) else at
                    # Windows that overlap or touch make up one maximal repeat.
                    own = [(int(a), int(b) + length) for a, b in zip(at[new], np.append(at[new[1:] - 1], at[-1:]))] if len(at) else []
                    for a, b in own:
                        edges[part.bounds[i] + a] += 1
                        edges[part.bounds[i] + b] -= 1
                    spans.append([{"start": a, "end": b} for a, b in own])
                counts.append(np.diff(part.bounds))
                texts += joined(part, np.cumsum(edges[:-1]) == 0)
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(texts, pa.string())], ["id", "n_words", "removed", "kept_text"])

    seeds = _shared(docs, anchors, later_only=False)
    repeats = _shared(docs.join(seeds, "id").select("id", "text", "values"), extended, later_only=True)
    return (
        docs.join(repeats, "id", "left").select("id", "text", "values")
        .mapInArrow(removed, "id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string")
        .select(F.when(F.col("id") < last, F.col("id")).alias("doc_id"), "n_words", "removed", "kept_text")
    )
