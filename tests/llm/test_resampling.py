"""Importance resampling against a version with one document and one feature at a time."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from millpulse.llm.resampling import BUCKETS, resample_towards


def features(text, n):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def brute_force(rows, target, percent, min_words, n):
    found = [(doc_id, *features(text, n)) for doc_id, text in rows]
    ours = Counter(b for _, _, f in found for b in f)
    theirs = Counter(b for t in target for b in features(t, n)[1])
    def gain(b):
        top = (theirs[b] + 1.0) * (sum(ours.values()) + BUCKETS)
        return math.floor(1000 * math.log(top / ((ours[b] + 1.0) * (sum(theirs.values()) + BUCKETS))))
    out = []
    for doc_id, words, f in found:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    order = sorted((r for r in out if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(order[:percent * len(order) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in out)


@pytest.mark.parametrize("n", [1, 3])
def test_equals_brute_force(spark, n):
    rng = random.Random(n)  # made-up words
    vocabulary = ["Ab", "ab", "x", "Éa", "日本", "q1", "77", "w" * 300, *(f"t{i}" for i in range(200))]
    text = lambda most: "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", ", ", "\n", "_"]) for _ in range(rng.randint(0, most)))
    rows = list(enumerate([None, "", "--", "z" * 70_000, *[text(90) for _ in range(150)]]))
    rows += [(1000 + i, rows[20][1]) for i in range(30)]
    target = [None, *[text(30) for _ in range(9)]]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, rank string").repartition(5)
    got = resample_towards(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, n)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == brute_force(rows, target, 30, 20, n)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], "doc_id long, text string")
    assert resample_towards(none, docs).count() == 0
    got = resample_towards(docs, none, percent=100, min_words=1).collect()
    assert sorted((r.doc_id or 0, r.n_features, r.rank or 0) for r in got) == [(0, 2, 1), (0, 2, 2), (3, 0, 0)]
