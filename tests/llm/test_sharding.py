"""Shards: the curve, the balance of the runs, and how much they prune."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millpulse.llm.sharding import _hilbert_index, hilbert_shards


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3)])
def test_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.stack([c.ravel() for c in np.meshgrid(*[np.arange(1 << bits)] * axes)])
    index = _hilbert_index(list(cells), bits)
    assert sorted(index) == list(range(len(index)))
    steps = np.abs(np.diff(cells[:, np.argsort(index)], axis=1)).sum(0)
    assert (steps == 1).all()


def test_shards_are_even_and_narrow(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("slot"), F.concat(F.lit("src"), F.col("id") % 16).alias("source"),
        F.xxhash64("id").alias("size"), F.when(F.col("id") % 7 > 0, F.lit("en")).alias("lang"))
    docs = docs.union(docs.limit(3))
    out = hilbert_shards(docs, ["source", "size", "lang"], 40).cache()
    assert out.columns == ["doc_id", "source", "size", "lang", "curve_index", "shard", "slot"]
    found = out.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("a"), F.max("slot").alias("b"),
                                     F.countDistinct("slot").alias("d"), F.countDistinct("source").alias("s")).collect()
    assert len(found) == 40 and {r.n for r in found} <= {100, 101} and sum(r.n for r in found) == 4003
    assert all(r.a == 0 and r.b == r.n - 1 and r.d == r.n for r in found)
    assert np.mean([r.s for r in found]) < 9  # of 16 sources
    assert hilbert_shards(docs.limit(0), ["source"]).count() == 0
    few = hilbert_shards(docs.limit(5), ["source"], 40)
    assert few.select("shard").distinct().count() == 5 and few.agg(F.max("slot")).first()[0] == 0
