"""Compress vectors to a few bytes: product quantisation with exact metric trees.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in a codebook of its own. Codebooks are trained on all vectors by rounds of k-means in
whole numbers, so results don't depend on how rows are spread over tasks.

Comparing every part with every entry in every round is what costs time. So the parts of a
block of rows are kept in a tree of balls, built from the middle by the anchors method: about
the square root of the points become anchors that take over the points nearest to them, the
anchors' balls are merged upwards into one, and each is divided further in the same way. Every
ball knows its points' sum and number. A round hands the entries down the tree. A ball drops those
too far away to be nearest to any of its points, and passes the rest on to its children. A ball
with one entry left belongs to it wholly, and its points aren't looked at.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millpulse.session import ensure_checkpoint_dir

BLOCK_ROWS = 4096  # vectors whose parts share a tree
LEAF = 24  # points that aren't divided further


@dataclass
class BallTree:
    """Balls as arrays; ball 0 is the root. The points of a ball are ``points[start:end]``,
    ``row`` is each point's place in its block, and ``left`` is -1 for a leaf."""

    points: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    total: np.ndarray
    centre: np.ndarray
    radius: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - y).astype(np.float64) ** 2).sum(-1))


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Divide points among about the square root of their number of anchors, each point to
    the nearest. Each new anchor is the point farthest from its own one."""
    owner, away = np.zeros(len(points), np.int64), _distance(points, points[0])
    anchors = [0]
    while len(anchors) ** 2 < len(points):
        new = int(away.argmax())
        if not away[new]:
            break
        # Points nearer to their anchor than half its distance from the new one stay with it.
        near = np.flatnonzero(away > _distance(points[anchors], points[new])[owner] / 2)
        to_new = _distance(points[near], points[new])
        moved = to_new < away[near]
        owner[near[moved]], away[near[moved]] = len(anchors), to_new[moved]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return [g for g in np.split(order, np.searchsorted(owner[order], np.arange(1, len(anchors)))) if len(g)]


def _divide(points: np.ndarray, rows: np.ndarray) -> tuple:
    """A tree over some rows of ``points``: (rows,) for a leaf, (left, right) otherwise."""
    groups = _anchors(points[rows]) if len(rows) > LEAF else []
    if len(groups) < 2:
        return (rows,)
    nodes = [_divide(points, rows[g]) for g in groups]
    size = np.array([float(len(g)) for g in groups])
    centre = np.array([points[rows[g]].mean(0) for g in groups])
    radius = np.array([_distance(points[rows[g]], c).max() for g, c in zip(groups, centre)])

    def joint(i: int) -> np.ndarray:  # the radius of a ball around ball i and each other one
        return np.maximum((_distance(centre, centre[i]) + radius + radius[i]) / 2, np.maximum(radius, radius[i]))

    cost = np.array([joint(i) for i in range(len(nodes))])
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(nodes) - 1):
        a, b = np.unravel_index(int(cost.argmin()), cost.shape)
        nodes[a], radius[a] = (nodes[a], nodes[b]), cost[a, b]
        centre[a] = (centre[a] * size[a] + centre[b] * size[b]) / (size[a] + size[b])
        size[a] += size[b]
        gone = np.isinf(cost[a])
        gone[b] = True
        cost[a] = cost[:, a] = np.where(gone, np.inf, joint(a))
        cost[b] = cost[:, b] = np.inf
    return nodes[a]


def build_tree(points: np.ndarray) -> BallTree:
    """A tree over at least one point with whole coordinates."""
    order, left, right, start, end = [], [], [], [], []
    stack, filled = [(_divide(points, np.arange(len(points))), None, -1)], 0
    while stack:  # depth first, so that every ball's points lie together
        node, side, parent = stack.pop()
        at = len(left)
        if side is not None:
            side[parent] = at
        left.append(-1)
        right.append(-1)
        start.append(filled)
        end.append(filled)
        if len(node) == 1:
            order.append(node[0])
            filled += len(node[0])
            end[at] = filled
        else:
            stack += [(node[1], right, at), (node[0], left, at)]
    for at in range(len(left) - 1, -1, -1):  # children come after their parents
        if left[at] >= 0:
            end[at] = end[right[at]]
    row, start, end = np.concatenate(order), np.array(start), np.array(end)
    points = points[row]
    sums = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0, dtype=np.int64)))
    total = sums[end] - sums[start]
    centre = total // (end - start)[:, None]
    radius = np.array([_distance(points[a:b], c).max() for a, b, c in zip(start, end, centre)])
    return BallTree(points.astype(np.int32), row.astype(np.int32), start, end, np.array(left), np.array(right),
                    total, centre, radius)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    out = np.zeros((len(points), len(entries)), np.int64)
    for p, e in zip(points.T, entries.T):
        out += np.subtract.outer(p.astype(np.int64), e) ** 2
    return out


def owners(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which entry is nearest, ties to the lower number: balls owned wholly and their owners,
    then the points of all other balls and their owners."""
    _, first = np.unique(entries, axis=0, return_index=True)
    balls, open_ = np.zeros(1, np.int64), np.isin(np.arange(len(entries)), first)[None]  # a repeated entry never wins
    whole, points = [], []
    while len(balls):
        squares = np.where(open_, _squares(tree.centre[balls], entries), np.iinfo(np.int64).max)
        nearest, away = squares.argmin(1), np.sqrt(squares.astype(np.float64))
        # Rounding can only keep an entry that could go, never drop one that must stay.
        open_ = open_ & (away <= ((away.min(1) + 2 * tree.radius[balls]) * (1 + 1e-9))[:, None])
        owned = (open_.sum(1) == 1) | (tree.radius[balls] == 0)
        whole.append((balls[owned], nearest[owned]))
        balls, open_ = balls[~owned], open_[~owned]
        leaf = tree.left[balls] < 0
        length = (tree.end - tree.start)[balls[leaf]]
        at = np.arange(length.sum()) + np.repeat(tree.start[balls[leaf]] - np.cumsum(length) + length, length)
        left = np.where(np.repeat(open_[leaf], length, 0), _squares(tree.points[at], entries), np.iinfo(np.int64).max)
        points.append((at, left.argmin(1)))
        inner = balls[~leaf]
        balls, open_ = np.concatenate((tree.left[inner], tree.right[inner])), np.concatenate((open_[~leaf],) * 2)
    return tuple(np.concatenate(x) for x in (*zip(*whole), *zip(*points)))


class Compressed(NamedTuple):
    """``codes``: vec_id, the columns kept, codes (array of entry numbers, a place per part) and
    error (squared distance to the entries). ``codebooks``: whole numbers by part, entry and
    place in the part."""

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     keep: Sequence[str] = ()) -> Compressed:
    """Train codebooks on all vectors (vec_id, embedding) and encode every one.

    A component x counts as floor(scale * x). Each codebook starts as that part of the vectors
    with the lowest vec_ids; in every round an entry becomes the mean of its parts, rounded
    down, and an entry without any stays. Ties go to the lower entry.

    Vectors that are NULL or hold a NULL or non-finite component are left out. Shorter vectors
    are filled up with zeros. Of a repeated vec_id, the least vector in array order can start
    the codebooks, and each row gets a code; a NULL vec_id counts as the highest. Components are cut
    only where squared distances could exceed 64 bits: with 64 components, at 2**27 after
    scaling. Columns in ``keep`` are passed on, others ignored. An empty table gives no rows and
    empty codebooks.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    x = F.col("embedding").cast("array<double>")
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    width = math.ceil((usable.agg(F.max(F.size("embedding"))).first()[0] or 0) / parts)
    largest = float(1 << ((62 - max(1, parts * width).bit_length()) // 2 - 1))
    rows = usable.select(
        F.col("vec_id").cast("long"), *keep,
        F.transform(x, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(largest)), F.lit(-largest))).cast("int")).alias("_x"))

    lowest = [r[0] for r in rows.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(entries).collect()]
    chosen = F.col("vec_id").isin([i for i in lowest if i is not None])
    if None in lowest:
        chosen = chosen | F.col("vec_id").isNull()
    first = rows.where(chosen).groupBy("vec_id").agg(F.min("_x").alias("_x")).orderBy(F.asc_nulls_last("vec_id")).collect()
    books = np.zeros((len(first), parts * width), np.int64)
    for book, r in zip(books, first):
        book[:len(r["_x"])] = r["_x"]
    books = books.reshape(len(first), parts, width).transpose(1, 0, 2)

    kept = [vectors.schema[c] for c in keep]
    names = ["vec_id", *keep]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                block = whole.slice(start, BLOCK_ROWS)
                offsets = block["_x"].offsets.to_numpy()
                length = np.diff(offsets)
                dense = np.zeros((len(length), parts * width), np.int64)
                dense[np.arange(parts * width) < length[:, None]] = block["_x"].values.to_numpy()[offsets[0]:offsets[-1]]
                trees = [build_tree(dense[:, p * width:(p + 1) * width]).to_bytes() for p in range(parts)]
                ends = pa.array([0, len(length)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*[pa.ListArray.from_arrays(ends, block[c]) for c in names], pa.array([trees], pa.list_(pa.binary()))], [*names, "trees"])

    blocks = rows.mapInArrow(plant, T.StructType([
        T.StructField("vec_id", T.ArrayType(T.LongType())), *[T.StructField(f.name, T.ArrayType(f.dataType)) for f in kept],
        T.StructField("trees", T.ArrayType(T.BinaryType()))])).checkpoint()

    for _ in range(rounds if len(first) else 0):
        books = _next_codebooks(blocks, books)
    shared = spark.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                trees = [BallTree.from_bytes(t.as_py()) for t in batch["trees"][i].values]
                codes, error = np.zeros((len(trees[0].row), parts), np.int32), np.zeros(len(trees[0].row), np.int64)
                for p, (tree, book) in enumerate(zip(trees, shared.value)):
                    balls, owner, at, nearest = owners(tree, book)
                    found = np.zeros(len(tree.row), np.int32)
                    found[at] = nearest
                    for a, b, o in zip(tree.start[balls], tree.end[balls], owner):
                        found[a:b] = o
                    codes[tree.row, p] = found
                    error[tree.row] += ((tree.points - book[found]) ** 2).sum(1)
                ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
                yield pa.RecordBatch.from_arrays(
                    [*[batch[c][i].values for c in names], pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(error)],
                    [*names, "codes", "error"])

    return Compressed(blocks.mapInArrow(encode, T.StructType([
        T.StructField("vec_id", T.LongType()), *[T.StructField(f.name, f.dataType) for f in kept],
        T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])).checkpoint(), books)


def _next_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry's mean part, rounded down. Tasks send one sum per entry and component, and
    only their totals reach the driver."""
    parts, entries, width = books.shape
    shared = blocks.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts
            for trees in batch["trees"]:
                for own, data, book in zip(sums, trees.values, shared.value):
                    tree = BallTree.from_bytes(data.as_py())
                    balls, owner, at, nearest = owners(tree, book)
                    np.add.at(own, owner, np.column_stack((tree.total[balls], (tree.end - tree.start)[balls])))
                    np.add.at(own, nearest, np.column_stack((tree.points[at], np.ones(len(at), np.int64))))
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(sums.ravel()[used])], ["cell", "n"])

    totals = np.zeros(parts * entries * (width + 1), object)  # whole numbers of any size
    for r in blocks.select("trees").mapInArrow(add, "cell int, n long").groupBy("cell").agg(
            F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect():
        totals[r.cell] = int(r.n)
    totals = totals.reshape(parts, entries, width + 1)
    out = books.copy()
    for p, e in np.argwhere(totals[:, :, -1] > 0):
        out[p, e] = totals[p, e, :-1] // totals[p, e, -1]
    return out
