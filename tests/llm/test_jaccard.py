"""The n-gram join against a brute-force comparison of all pairs."""

import random
import re

import pytest

from millpulse.llm.jaccard import ngram_jaccard_join


def brute_force(rows, n, percent):
    sets = []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        grams = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return sorted((r[0], len(s), lowest[find(i)]) for i, (r, s) in enumerate(zip(rows, sets)))


def made_up_rows(seed):
    """Texts made up for the test: originals, copies with some words changed, a passage that
    many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t\n", "one", "One", "one two", "one  two", "A b c", "a B c", "\x1f \xa0 x"]
    for size in (3, 8, 12, 25, 60, 150, 400, 900):
        for _ in range(3):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base + passage))
            for _ in range(8):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 25))):
                    copy[rng.randrange(len(copy))] = word()
                texts.append(rng.choice(" \n").join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    rng.shuffle(texts)
    return [(5 * i + 3, t) for i, t in enumerate(texts)] + [(3, texts[0])]


@pytest.mark.parametrize("n, percent, block", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 700)])
def test_equals_brute_force(spark, n, percent, block):
    rows = made_up_rows(percent)
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, n_shingles int")
    got = ngram_jaccard_join(docs.repartition(5), n, percent, block)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == brute_force(rows, n, percent)


def test_empty_table(spark):
    assert ngram_jaccard_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0
