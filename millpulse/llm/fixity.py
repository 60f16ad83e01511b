"""Merkle fixity audit of web archives: find where a replica differs, reading few digests.

Every record is hashed. Records are gathered into ranges of offsets of their file, ranges
into larger ranges, and so on up to one root per file; a node's hash covers its children in
order. Two replicas agree on a file if its roots are equal. Where they aren't, only the
children of mismatching nodes are compared, level by level, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpulse.session import ensure_checkpoint_dir

RANGE_BYTES = 1 << 16  # of offsets in a lowest range
FANOUT = 16  # ranges in a range of the next level


def _leaves(records: DataFrame) -> DataFrame:
    """(file, offset, hash): a digest per offset, over all records that claim it."""
    one = F.sha2(F.concat_ws(":", F.coalesce(F.octet_length("content"), F.lit(-1)), F.sha2(F.coalesce(
        F.col("content").cast("binary"), F.lit(b"")), 256)), 256)
    return (records.select(F.coalesce(F.col("file").cast("string"), F.lit("")).alias("file"),
                           F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("node"), one.alias("hash"))
            .groupBy("file", "node").agg(F.sha2(F.concat_ws("", F.sort_array(F.collect_list("hash"))), 256).alias("hash")))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The next level: a node for every ``width`` numbers, hashed over its children in order."""
    children = F.transform(F.sort_array(F.collect_list(F.struct("node", "hash"))),
                           lambda c: F.concat_ws(":", c["node"], c["hash"]))
    return nodes.groupBy("file", _range(F.col("node"), width).alias("up")).agg(
        F.sha2(F.concat_ws(",", children), 256).alias("hash")).withColumnRenamed("up", "node")


def _range(node: Column, width: int) -> Column:
    return F.floor(node / width).cast("long")


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """(file, node, hash_a, hash_b) of the nodes that aren't the same in both tables."""
    b = b.withColumnRenamed("hash", "hash_b")
    both = a.withColumnRenamed("hash", "hash_a").join(b, ["file", "node"], "full")
    return both.where(~F.col("hash_a").eqNullSafe(F.col("hash_b")))


def audit_replicas(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records that differ between two copies of an archive.

    Both tables have file, offset (of the record in its file) and content (text or bytes).
    Returns file, offset and fault: 'changed', 'missing' (from the replica) or 'extra'.

    NULL content differs from empty content. A NULL file counts as '' and a NULL offset as
    -1. Records with the same file and offset are compared as one set, repeats counted, so
    one row stands for them. Other columns are ignored. Equal or empty tables give no rows.
    """
    ensure_checkpoint_dir(original.sparkSession)
    levels = [(_leaves(original).checkpoint(), _leaves(replica).checkpoint())]
    widths = []
    highest = max(t.agg(F.max("node")).first()[0] or 0 for t in levels[0])
    while highest > 0 or not widths:
        widths.append(FANOUT if widths else range_bytes)
        levels.append(tuple(_parents(t, widths[-1]).checkpoint() for t in levels[-1]))
        highest //= widths[-1]
    found = _differing(*levels[-1])
    for nodes, width in zip(levels[-2::-1], widths[::-1]):
        bad = found.select("file", F.col("node").alias("_up"))
        below = [t.withColumn("_up", _range(F.col("node"), width)).join(bad, ["file", "_up"], "left_semi").drop("_up")
                 for t in nodes]
        found = _differing(*below)
    return found.select("file", F.col("node").alias("offset"), F.when(F.col("hash_b").isNull(), "missing")
                        .when(F.col("hash_a").isNull(), "extra").otherwise("changed").alias("fault"))
