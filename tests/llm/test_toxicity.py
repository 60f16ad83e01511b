"""Held-out accuracy of the toxicity classifier, and odd rows."""

import os

from pyspark.sql import functions as F

from millpulse.llm.queries import document_toxicity
from millpulse.llm.toxicity import score_toxicity, train_toxicity


def test_held_out_accuracy(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = document_toxicity(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out")
    r = found.agg(F.sum((F.col("predicted") * F.col("toxic"))).alias("hit"), F.sum("predicted").alias("said"),
                  F.sum("toxic").alias("toxic")).first()
    assert r.hit >= 0.85 * r.toxic and r.hit >= 0.95 * r.said, r


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a", 1), ("", "a", 2), ("bad words", "a", 3), ("fine words", "a", 4), ("bad", "a", None)],
                                 "text string, score string, doc_id long")
    labels = spark.createDataFrame([(3, 1), (3, None), (4, 0), (1, 1), (99, 1), (None, 0)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        out = score_toxicity(docs, train_toxicity(docs, given))
        assert out.columns == docs.columns and all(0 <= r.score <= 1 for r in out.collect()) and out.count() == 5
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0), labels)).count() == 0
