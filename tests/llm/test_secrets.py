"""Secret scans against the plain patterns, and the decoder against all tag sequences.
All credentials here are made up for the test."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from millpulse.llm.secrets import scan_secrets, train_field, viterbi


def plain(text):
    kinds = [("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(m.start(), i, m.end(), k) for i, (k, p, g, n) in enumerate(kinds) for m in re.finditer(p, text or "") if len(m[g]) >= n]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def test_patterns_and_additions(spark):
    rng = random.Random(8)
    code = lambda n, chars="0123456789abcdef": "".join(rng.choice(chars) for _ in range(n))
    mixed = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    words = lambda n: " ".join(code(rng.randint(1, 9), "aeioußnrst") for _ in range(n))
    rows = [words(40) + rng.choice([' token = "%s" ', " API_KEY: %s ", " é %s "]) % code(40) + words(40) for _ in range(150)]
    rows += [words(90) for _ in range(150)]
    rows += [None, "", "token", "secret=token:abcdefgh", "AKIA" + "A1" * 8, "AKIAAKIA", "ſecret=abcdefgh toKen=abcdefgh",
             "PASSWD'  =  'a.b-c/d+e=", "ü" * 9 + "password:12345 secret:123456", "a" * 24 + "g" + "a" * 23, "é token\n= abcdefgh"]
    novel = "%s key \"%s\" %s" % (words(20), code(40, mixed), words(20))
    docs = spark.createDataFrame([(t, i, "s") for i, t in enumerate([*rows, novel, novel])], "text string, doc_id long, spans string")
    out = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(docs, train_field(docs.where(F.col("doc_id") < len(rows)))).collect()}
    for i, text in enumerate(rows):
        assert [s for s in out[i] if s[0] != "model"] == plain(text), text
    assert [s[0] for s in out[len(rows)]] == ["model"]
    assert sum(len(out[i]) for i in range(150, 300)) == 0
    assert scan_secrets(docs.limit(0), train_field(docs.limit(0))).count() == 0


def test_adds_nothing_without_secrets_to_learn_from(spark):
    for texts in (["short text", "token: abcdefgh"], ["only plain words here " * 20] * 3):
        docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
        found = [[tuple(s) for s in r.spans] for r in scan_secrets(docs, train_field(docs)).collect()]
        assert sorted(found) == sorted(plain(t) for t in texts)


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    for _ in range(60):
        transition = rng.normal(size=(3, 3))
        score = rng.normal(size=(7, 3)) * 3 + [4, 0, 0]
        tags = viterbi(score, transition, np.array([0, 5, 5, 7]))
        for a, b in ((0, 5), (5, 7)):
            value = lambda path: score[range(a, b), path].sum() + sum(transition[p, q] for p, q in zip(path, path[1:]))
            assert np.isclose(value(tuple(tags[a:b])), max(map(value, itertools.product(range(3), repeat=b - a))))
