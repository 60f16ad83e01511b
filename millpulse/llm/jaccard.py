"""Near-duplicate join on word n-gram sets by a blocked sparse matrix product.

Documents are the rows and n-grams the columns of a 0/1 incidence matrix; the
product of the matrix with its transpose counts shared n-grams. Two bounds keep the
product small without losing a link:

* Two sets of sizes a <= b whose Jaccard similarity reaches p % differ in at most
  (100 - p) / p * a n-grams. The columns are cut into more blocks than that, so a
  linked pair agrees wholly on some blocks. Only documents that agree on a block,
  directly or through others, meet in the product: they form a family. Under p = 90,
  blocks that many would hold two or three n-grams and bring together all documents that
  share a sentence. Sets of 60 n-grams or more then use larger blocks, and so many of them
  that a pair right at the bound has no block in common in one case of a million.
* Inside a family, rows are taken by size. Overlap counts are accumulated along the
  columns, and pairs below the overlap that their sizes demand are discarded.

Documents with equal n-gram sets are one row of the matrix. Large families are cut
into row blocks, and each pair of row blocks is a task of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpulse.llm.words import in_batches, mix, slices
from millpulse.plans.components import connected_components
from millpulse.session import ensure_checkpoint_dir

# Column blocks beyond the number that differences can touch. A linked pair agrees on
# more blocks than this, so it shares a key even if up to SPARE of them are empty.
SPARE = 5
SMALL = 60  # sets below this size always use the certain number of blocks
LARGE_BLOCK = 8  # n-grams in a larger block
AGREEING = 14  # larger blocks that a pair right at the bound shares on average; exp(-14) is a millionth
SIZE_STEP = 1.4  # sizes from one class to the next
# n-grams held by one row block of the product, and so by half a task.
BLOCK_NGRAMS = 2_000_000

_U = np.uint64


class _Blocks:
    """How the columns are cut for sets from ``first`` n-grams to the next class.

    ``blocks`` is the number of blocks, of which the first ``used`` give keys, in each of
    ``rounds`` divisions of the columns."""

    def __init__(self, first: int, largest: int, percent: int):
        self.first, self.largest = first, largest
        self.certain = percent >= 90 or first < SMALL
        if self.certain:
            self.differences = (100 - percent) * largest // percent
            self.spare = SPARE + largest // 1000
            self.blocks = self.used = self.differences + 1 + self.spare
            self.rounds = 1
        else:
            self.blocks = largest // LARGE_BLOCK
            needed = math.ceil(AGREEING * math.exp(largest / self.blocks * (100 - percent) / percent))
            self.used, self.rounds = min(self.blocks, needed), math.ceil(needed / self.blocks)


def _size_classes(percent: int) -> list[_Blocks]:
    out, first = [], 1
    while first < 1 << 40:
        after = max(first + 1, int(first * SIZE_STEP))
        out.append(_Blocks(first, after - 1, percent))
        first = after
    return out


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text, letters A-Z folded."""
    for part in slices(texts):
        hashes = part.hashes(lower=True)
        grams, bounds = part.ngrams(hashes, n)
        for i in range(len(part)):
            words = part.bounds[i + 1] - part.bounds[i]
            if 0 < words < n:  # the whole sequence is one n-gram
                own = hashes[part.bounds[i]:part.bounds[i + 1]]
                yield mix((own * np.arange(3, 2 * words + 3, 2, dtype=_U)).sum(dtype=_U, keepdims=True) + _U(words))
            else:
                yield np.unique(grams[bounds[i]:bounds[i + 1]])


def _digest(grams: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal ones."""
    return int(mix((grams ^ (grams >> _U(32))).sum(dtype=_U, keepdims=True) + _U(len(grams)))[0].view(np.int64))


def _block_keys(grams: np.ndarray, kind: int, cut: _Blocks) -> np.ndarray:
    """Keys for the contents of the column blocks of one set."""
    out = []
    for turn in range(cut.rounds):
        own = grams if not turn else np.sort(mix(grams + _U(turn)))
        block = ((own >> _U(32)) * _U(cut.blocks)) >> _U(32)  # ascends with the hash
        if cut.used < cut.blocks:
            block = block[:np.searchsorted(block, cut.used)]
        if not len(block):
            continue
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        salt = _U(kind << 40 | turn << 32)
        out.append(mix(np.add.reduceat(mix(own[:len(block)] + _U(kind)), starts) + (block[starts] | salt)))
        if cut.certain and cut.blocks - len(starts) > cut.spare:  # a pair might agree on empty blocks only
            if cut.first < SMALL:
                empty = np.setdiff1d(np.arange(cut.blocks, dtype=_U), block)
                more = np.array(list(combinations(empty, cut.spare + 1)), _U)
                out.append(mix((mix(more + salt) * np.arange(1, 2 * cut.spare + 3, 2, dtype=_U)).sum(1, dtype=_U)))
            else:
                out.append(mix(np.array([salt], _U)))
    return np.concatenate(out) if out else np.zeros(0, _U)


def set_table(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, n_shingles, digest) per document; the digest is NULL for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, digest = [], []
            for grams in _sets(batch["text"], n):
                size.append(len(grams))
                digest.append(_digest(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size, pa.int64()), pa.array(digest, pa.int64())],
                ["doc_id", "n_shingles", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, digest long")


def _candidate_links(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between set digests that join all sets which agree on a column block.

    Of the sets with one key, each is linked to the next. Every batch links its own
    first, and sends on one row per key, so a key that very many documents share costs
    one row per batch.
    """
    cuts = _size_classes(percent)
    firsts = np.array([c.first for c in cuts])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_keys, owners, done = [], [], set()
            for grams in _sets(batch["text"], n):
                size = len(grams)
                if not size or (digest := _digest(grams)) in done:
                    continue
                done.add(digest)
                own = int(np.searchsorted(firsts, size, "right")) - 1
                kind = own
                # A smaller partner looks in its own class, down to percent of this size.
                while kind >= 0 and (kind == own or cuts[kind].largest * 100 >= percent * size):
                    found = _block_keys(grams, kind, cuts[kind])
                    all_keys.append(found)
                    owners.append(np.full(len(found), digest))
                    kind -= 1
            if not all_keys:
                continue
            key, owner = np.concatenate(all_keys).view(np.int64), np.concatenate(owners)
            order = np.lexsort((owner, key))
            key, owner = key[order], owner[order]
            same = np.concatenate(([False], key[1:] == key[:-1]))
            links = np.unique(np.stack((owner[:-1][same[1:]], owner[1:][same[1:]])), axis=1)
            links = links[:, links[0] != links[1]]
            yield from in_batches(pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((key[~same], mix(links.sum(0).view(_U)).view(np.int64)))),
                 pa.array(np.concatenate((owner[~same], links[0]))),
                 pa.array(np.concatenate((np.zeros((~same).sum(), np.int64), links[1])),
                          mask=np.concatenate((np.ones((~same).sum(), bool), np.zeros(links.shape[1], bool))))],
                ["key", "a", "b"]))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            linked = batch["b"].is_valid().to_numpy(zero_copy_only=False)
            a, b = batch["a"].to_numpy(), batch["b"].fill_null(0).to_numpy()
            key = np.concatenate((last_key, batch["key"].to_numpy()[~linked]))
            owner = np.concatenate((last, a[~linked]))
            near = (key[1:] == key[:-1]) & (owner[1:] != owner[:-1])
            last_key, last = key[-1:], owner[-1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((a[linked], owner[:-1][near]))),
                 pa.array(np.concatenate((b[linked], owner[1:][near])))], ["a", "b"])

    return (docs.select(F.col("text").cast("string"))
            .mapInArrow(keys, "key long, a long, b long")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(neighbours, "a long, b long"))


def _product(percent: int):
    """Links within one task's rows, as (digest, root, n_links); root is one set of those
    that the task's links connect."""

    def run(table: pa.Table) -> pa.Table:
        digest, part = table["digest"].to_numpy(), table["part"].to_numpy()
        family = table["family"].to_numpy()
        size = pc.binary_length(table["grams"]).to_numpy().astype(np.int64) // 8
        grams = np.frombuffer(b"".join(table["grams"].to_pylist()), _U)
        order = np.argsort(size, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        # Columns that only one row has can't add to an overlap.
        row = np.repeat(rank, size)
        column = mix(grams ^ np.repeat(mix(family.view(_U)), size))  # families don't meet
        by_column = np.lexsort((row, column))
        column, row = column[by_column], row[by_column]
        starts = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1]))) if len(column) else np.zeros(0, int)
        length = np.diff(np.concatenate((starts, [len(column)])))
        shared = np.repeat(length > 1, length)
        at = np.repeat(starts, length)[shared]  # first posting of the column
        of, by_row = row[shared], np.argsort(row[shared], kind="stable")
        first, count = at[by_row], np.searchsorted(of[by_row], np.arange(len(order) + 1))
        here = (np.arange(len(row))[shared])[by_row]
        size, digest, part = size[order], digest[order], part[order]
        split = part.min() != part.max()  # two row blocks: only pairs across them
        label, links = np.arange(len(order)), np.zeros(len(order), np.int64)
        for x in range(len(order)):
            lo, hi = first[count[x]:count[x + 1]], here[count[x]:count[x + 1]]
            steps = hi - lo  # postings of smaller rows in each of x's columns
            if not steps.sum():
                continue
            reach = np.repeat(lo - np.concatenate(([0], np.cumsum(steps)[:-1])), steps) + np.arange(steps.sum())
            overlap = np.bincount(row[reach], minlength=x)
            bound = overlap * (100 + percent) >= percent * (size[:x] + size[x])
            if split:
                bound &= part[:x] != part[x]
            found = np.flatnonzero(bound & (overlap > 0))
            if len(found):
                links[found] += 1
                links[x] += len(found)
                for old in np.unique(label[found]):
                    if old != label[x]:
                        label[label == old] = label[x]
        kept = np.flatnonzero(links)
        return pa.table({"digest": digest[kept], "root": digest[label[kept]], "n_links": links[kept]})

    return run


def ngram_jaccard_join(docs: DataFrame, n: int = 5, percent: int = 80,
                       block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """Link documents whose sets of ``n``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, and return one row per document.

    Columns: doc_id, n_shingles (size of the set), component_id (smallest doc_id
    reachable by links, itself included) and n_links (linked documents with another
    set; copies of a set count once).

    Texts with fewer than ``n`` words are one shingle. NULL, empty and blank texts have
    an empty set and link with nothing. Repeated rows each get a row. A NULL doc_id
    joins groups but never names one unless all its members are NULL. Other columns
    are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    table = set_table(docs, n).checkpoint()
    sets = table.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))

    # Families, and how many row blocks each one needs.
    families = connected_components(_candidate_links(docs, n, percent)).select(
        F.col("node").alias("digest"), F.col("component").alias("family"))
    members = families.join(sets, "digest").checkpoint()
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    bins = max(1, math.ceil(2 * total / block_ngrams))
    weights = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_ngrams)).cast("int").alias("parts"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest = batch["digest"].to_numpy()
            found = [x.tobytes() if len(x) and _digest(x) == digest[i] else None
                     for i, x in enumerate(_sets(batch["text"], n))]
            out = pa.RecordBatch.from_arrays(
                [batch["digest"], batch["family"], batch["parts"], pa.array(found, pa.binary())],
                ["digest", "family", "parts", "grams"])
            yield out.filter(out["grams"].is_valid())

    own = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    rows = (
        docs.join(members.join(weights, "family").withColumnRenamed("first_id", "_id"),
                  F.col("doc_id").eqNullSafe(F.col("_id")))
        .select("digest", "family", "parts", "text")
        .mapInArrow(grams, "digest long, family long, parts int, grams binary")
        .withColumn("part", own)
        # A split family's block meets itself and every other block once.
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), F.lit(bins)))
                    .otherwise(F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other"))))
    )
    found = (rows.groupBy("task").applyInArrow(_product(percent), "digest long, root long, n_links long")
             .checkpoint())
    roots = connected_components(found.select("digest", "root"))
    links = found.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    groups = roots.join(sets, roots["node"] == sets["digest"]).select("digest", "component", "first_id")
    named = groups.join(groups.groupBy("component").agg(F.min("first_id").alias("lowest")), "component")
    named = sets.join(named.select("digest", "lowest"), "digest", "left").join(links, "digest", "left").select(
        "digest", F.coalesce("lowest", "first_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return table.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
