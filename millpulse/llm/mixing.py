"""Mix sources to target weights by budgeting tokens down a tree.

The tree's levels are columns, such as domain, language and source. A node's budget is
shared among its children by weight. A child that can't use its share, because its
documents run out even after ``max_epochs`` passes, gets what it can use, and its
siblings share the rest by weight. Only when a whole family runs short does its
shortage reach the parent's siblings. Each leaf spends its budget on whole passes over
its documents, and on a prefix of one more pass in an order seeded for that pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpulse.session import ensure_checkpoint_dir

PARTS = 4096  # of a leaf's seeded order; each is summed on its own
SMALL_TREE = 100_000  # leaves whose budgets are broadcast; more are joined by a shuffle


def count_words(text: str = "text") -> Column:
    """Words of a text, as its number of tokens; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float) -> DataFrame:
    """Share ``budget`` among the leaves of a tree: adds ``budget`` to a table with the
    columns ``levels`` and ``capacity``. Leaves with no weight or capacity are left out.

    Among siblings, shares are w * x with one x for all, cut to each one's capacity. In the
    order of capacity / w the cut ones come first, so running sums give x.
    """
    for level in levels:
        leaves = leaves.withColumn(f"_w_{level}", _weight(level, weights)).where(F.col(f"_w_{level}") > 0)
    leaves = leaves.where("capacity > 0")
    nodes = leaves.agg(F.least(F.sum("capacity").cast("double"), F.lit(float(budget))).alias("_given"))
    for depth, level in enumerate(levels):
        parents, own = list(levels[:depth]), list(levels[:depth + 1])
        children = leaves.groupBy(*own, f"_w_{level}").agg(F.sum("capacity").cast("double").alias("_cap"))
        children = children.join(nodes, parents) if parents else children.join(F.broadcast(nodes))
        w = F.col(f"_w_{level}")
        family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
        before = family.orderBy(F.col("_cap") / w, level).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("_given") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
        open_weight = F.sum(w).over(family.orderBy(F.desc(F.col("_cap") / w), F.desc(level))
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        nodes = (
            children.withColumn("_x", left / open_weight).withColumn("_cut", F.col("_cap") <= w * F.col("_x"))
            .withColumn("_x", F.max(F.when(~F.col("_cut"), F.col("_x"))).over(family))
            .select(*own, F.when(F.col("_cut"), F.col("_cap")).otherwise(w * F.col("_x")).alias("_given"))
        )
    return leaves.join(nodes.withColumnRenamed("_given", "budget"), list(levels)).select(*levels, "capacity", "budget")


def _per_leaf(plan: DataFrame) -> DataFrame:
    """Store a table with a row per leaf, so that documents can be joined with it as they
    are: a small one is broadcast, and for a large one Spark can split a leaf with many rows."""
    plan = plan.checkpoint()
    return F.broadcast(plan) if plan.count() <= SMALL_TREE else plan


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                share: float = 0.5, max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Draw documents so that the tree's branches hold their target weights of all tokens.

    ``share`` is the number of tokens to draw, relative to one pass over the table.
    ``weights`` has the weight of each value of a level among its siblings; the default is
    1, and 0 leaves a branch out. ``tokens`` counts a document's tokens, by default its
    words. Returns the rows drawn with all their columns and ``epoch`` (the pass, from 0; it
    replaces a column of that name); a document drawn in several passes has several rows.

    NULL in a level counts as ''. NULL and empty texts cost nothing and come with every whole
    pass of their leaf, and with the last one as far as the order reaches them. A leaf that has
    no other texts is drawn once. Equal rows
    (same doc_id and text) are drawn together. A leaf's draw stays below its budget by less
    than one such document. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [f"_level{i}" for i in range(len(levels))]
    keyed = docs.drop("epoch").withColumns(
        {n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, levels)})
    by_name = {n: weights.get(c, {}) for n, c in zip(names, levels)}
    identity = F.xxhash64("doc_id", "text")

    slim = keyed.select(*names, identity.alias("_id"),
                        (count_words() if tokens is None else tokens).cast("long").alias("_tokens")).checkpoint()
    leaves = slim.groupBy(*names).agg(F.sum("_tokens").alias("_all"))
    total = leaves.agg(F.sum("_all")).first()[0] or 0
    plan = leaf_budgets(leaves.withColumn("capacity", F.col("_all") * max_epochs), names, by_name, total * share)
    whole = F.floor(F.col("budget") * max_epochs / F.col("capacity"))
    plan = plan.select(*names, whole.alias("_whole"), (F.col("budget") - whole * (F.col("capacity") / max_epochs)).alias("_rest"))
    free = leaves.where(F.forall(F.array(F.col("_all") == 0, *[_weight(n, by_name) > 0 for n in names]), lambda x: x))
    plan = _per_leaf(plan.unionByName(free.select(*names, F.lit(0).cast("long").alias("_whole"), F.lit(0.0).alias("_rest"))))

    # The last pass's order, in parts: sums of whole parts find the one where the budget
    # ends, and only that part's rows are summed one by one.
    place = F.xxhash64(F.lit(seed), "_whole", "_id")
    part = F.shiftrightunsigned(place, 52)
    ordered = slim.join(plan, names).withColumn("_place", place).withColumn("_part", part)
    running = Window.partitionBy(*names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    last = _per_leaf(
        ordered.groupBy(*names, "_rest", "_part").agg(F.sum("_tokens").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(running), F.lit(0)))
        .where("_before <= _rest").groupBy(*names).agg(F.max("_part").alias("_part"), F.max("_before").alias("_before"))
    )
    inside = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        ordered.join(last, [*names, "_part"])
        .withColumn("_up_to", F.col("_before") + F.sum("_tokens").over(inside))
        .where("_up_to <= _rest").groupBy(*names).agg(F.max("_place").alias("_end"))
    )
    last = last.select(*names, F.col("_part").alias("_last"))
    plan = _per_leaf(plan.join(last, names, "left").join(ends, names, "left"))

    drawn = keyed.join(plan, names).withColumn("_id", identity).withColumn("_place", place)
    in_last = (part < F.col("_last")) | ((part == F.col("_last")) & (F.col("_place") <= F.col("_end")))
    passes = (F.col("_whole") + F.coalesce(in_last, F.lit(False)).cast("int")).cast("int")
    return (
        drawn.withColumn("_passes", passes).where("_passes > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c != "epoch"], "epoch")
    )
