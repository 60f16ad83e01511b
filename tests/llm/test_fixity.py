"""The fixity audit against a plain comparison; the corruption is made up for the test."""

import random
from collections import Counter

from millpulse.llm.fixity import audit_replicas


def test_finds_exactly_the_damage(spark):
    rng = random.Random(6)
    rows = [("f%d" % (i % 3), rng.randrange(5_000_000), rng.choice(["x" * rng.randint(0, 50), "é", "", None])) for i in range(900)]
    rows += [(None, 5, "a"), ("f0", None, "b"), rows[7], ("f1", 77, "a"), ("f1", 77, "b")]
    copy = [r if rng.random() > 0.02 else (r[0], r[1], (r[2] or "") + "!") for r in rows if rng.random() > 0.01]
    copy += [("f9", 3, "new"), ("f1", 123_456, "new")]
    rng.shuffle(copy)
    frame = lambda r: spark.createDataFrame([(c, f, o, "h") for f, o, c in r], "content string, file string, offset long, hash string")

    def grouped(r):
        out = {}
        for f, o, c in r:
            out.setdefault((f or "", -1 if o is None else o), Counter())[c] += 1
        return out

    a, b = grouped(rows), grouped(copy)
    want = {(*k, "missing" if k not in b else "extra" if k not in a else "changed") for k in a.keys() | b.keys() if a.get(k) != b.get(k)}
    assert {tuple(r) for r in audit_replicas(frame(rows), frame(copy), 4096).collect()} == want
    assert audit_replicas(frame(rows), frame(rows[::-1])).count() == 0 == audit_replicas(frame([]), frame([])).count()
    assert audit_replicas(frame(rows[:5]), frame([])).count() == 5
