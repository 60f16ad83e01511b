"""The stages of the corpus pipeline on rows with shared, repeated and missing ids."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def make_text(seed, words=60):
    rng = random.Random(seed)  # made-up words
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(words))


def row(doc_id, text, lang="en"):
    return (doc_id, text, lang, "src1", len(text or ""))


@pytest.fixture()
def folder(spark, tmp_path):
    item = "How many litres of water does the tank hold after seven days of steady rain in the northern valley"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), item


def test_near_duplicates_keep_one_row_of_each_group(spark, folder):
    text, other = make_text(1), make_text(2)
    near = text + " end"
    rows = [row(1, text), row(2, near), row(2, other), row(3, make_text(3)), row(3, make_text(3)), row(None, text), row(4, None), row(5, "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = pipeline.keep_one_of_each_group(spark, docs, folder[0])
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(t or "" for t in texts if t not in (text, near)) == sorted(["", "", other, make_text(3)])
    assert sum(t in (text, near) for t in texts) == 1


def test_leaks_go_with_or_without_an_id(spark, folder):
    path, item = folder
    leak = f"{make_text(5)} {item} {make_text(6)}"
    rows = [row(None, leak), row(7, leak), row(7, make_text(7)), row(None, make_text(8)), row(8, None)]
    kept = pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, COLUMNS), path).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(7, make_text(7)), (None, make_text(8)), (8, None)}


def test_all_stages(spark, folder):
    english = ["the", "of", "and", "with", "water", "house", "people", "there", "which", "other", "about", "many"]
    spanish = ["que", "los", "para", "una", "casa", "agua", "gente", "donde", "otro", "sobre", "mucho", "entre"]
    rows = []
    for i in range(120):
        rng = random.Random(i)
        lang = "es" if i % 3 == 0 else "en"
        words = [rng.choice(spanish if lang == "es" else english) for _ in range(40)]
        rows.append(row(i, " ".join(words), lang))
    rows += [row(500, None), row(501, ""), row(None, rows[3][1], None)]
    path = folder[0]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    out = pipeline.run(spark, path).collect()
    assert 80 < len(out) <= 120 and all(0 <= r.shard < 40 for r in out)
    assert {(r.doc_id, r.text) for r in out} <= {r[:2] for r in rows}
    assert None not in {r.text for r in out}


def test_empty_tables(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, folder[0])
        assert docs.count() == 0
