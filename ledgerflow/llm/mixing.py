"""Mixing sources to target weights through a tree of domains, languages and sources.

Every node asks for its share of its parent's token budget.  A node that holds fewer tokens
than its share takes all it has, and what it lacks goes to its siblings by their weights; only
what no sibling can take reaches the next level up.  This is done from the top with the
capacities of whole subtrees, in closed form, on a table with one row per node.

Each leaf then takes whole seeded epochs of its documents, and of the last epoch the prefix
that fits its budget.  Running sums go over hash blocks, so a source with a third of all rows
is never sorted in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerflow.llm.blocks import block_of
from ledgerflow.llm.shared import saved

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixTarget:
    """What to mix: ``budget`` as a share of all tokens, and weights by node.

    ``weights`` maps a path such as ``("long-form", "en")`` to its weight among its siblings;
    nodes without an entry weigh 1.  No document is taken more than ``max_epochs`` times.
    """

    budget: float
    weights: dict[tuple[str, ...], float] = field(default_factory=dict)
    max_epochs: int = 4
    seed: int = 17


def _weight(path: list[str], target: MixTarget) -> Column:
    """The weight of the node that the columns ``path`` name."""
    out = F.lit(1.0)
    for names, weight in target.weights.items():
        if len(names) == len(path):
            hit = F.lit(True)
            for column, name in zip(path, names, strict=True):
                hit = hit & (F.col(column) == name)
            out = F.when(hit, float(weight)).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, target: MixTarget) -> DataFrame:
    """Adds ``budget`` (tokens) to the leaves (domain, lang, source, available)."""
    whole = W.partitionBy()
    nodes = leaves.withColumn("capacity", F.col("available") * float(target.max_epochs)).withColumn(
        "budget", F.least(F.sum("available").over(whole) * target.budget, F.sum("capacity").over(whole))
    )
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        level = nodes.groupBy(*path).agg(F.sum("capacity").alias("size"), F.first("budget").alias("parent"))
        level = level.withColumn("weight", _weight(path, target)).where("weight > 0")
        siblings = W.partitionBy(*parent)
        by_need = siblings.orderBy(F.col("size") / F.col("weight"), path[-1])
        before = F.coalesce(F.sum("size").over(by_need.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
        remaining = F.sum("weight").over(by_need.rowsBetween(0, W.unboundedFollowing))
        level = level.withColumn(
            "short", F.col("size") * remaining <= (F.col("parent") - before) * F.col("weight")
        )
        taken = F.coalesce(F.sum(F.when(F.col("short"), F.col("size"))).over(siblings), F.lit(0.0))
        others = F.sum(F.when(~F.col("short"), F.col("weight"))).over(siblings)
        share = F.when(F.col("short"), F.col("size")).otherwise((F.col("parent") - taken) * F.col("weight") / others)
        nodes = nodes.drop("budget").join(level.select(*path, share.alias("budget")), path)
    return nodes.drop("capacity")


def mix_sources(docs: DataFrame, domain: Column, target: MixTarget) -> DataFrame:
    """How often each document enters the mix: doc_id, domain, lang, source, tokens, epochs.

    ``tokens`` counts the runs of non-blank characters of the whole text.  ``epochs`` is 0 for
    documents left out.  The document at which a leaf's budget ends is taken if at least half of
    it fits, so a leaf misses its budget by at most half a document.

    A null lang, source or domain counts as the empty name.  Null, empty and blank texts have
    no tokens; they enter with whole epochs and with a prefix that reaches them.  Repeated rows
    are taken as separate documents and fall into the same place of an epoch.
    """
    tokens = F.size(F.array_remove(F.split(F.col("text"), r"\s+"), ""))
    named = [F.coalesce(c.cast("string"), F.lit("")) for c in (domain, F.col("lang"), F.col("source"))]
    rows = saved(
        docs.select(
            "doc_id", *[c.alias(n) for c, n in zip(named, LEVELS, strict=True)],
            F.coalesce(F.greatest(tokens, F.lit(0)), F.lit(0)).cast("long").alias("tokens"),
            F.xxhash64(F.lit(target.seed), "doc_id").alias("draw"),
        ),
        "sized",
    )
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").cast("double").alias("available"))
    budgets = leaf_budgets(saved(leaves, "leaves"), target)
    full = F.when(F.col("available") > 0, F.floor(F.col("budget") / F.col("available") + 1e-9)).otherwise(0)
    budgets = saved(
        budgets.select(*LEVELS, full.cast("int").alias("full"),
                       (F.col("budget") - full * F.col("available")).alias("rest")),
        "budgets",
    )
    # Each epoch has its own order; the last one of a leaf is the one cut.
    order = F.xxhash64("draw", "full")
    ordered = rows.join(budgets, list(LEVELS), "left").select(
        "doc_id", *LEVELS, "tokens", "full", "rest", order.alias("order")
    )
    ordered = ordered.withColumn("block", block_of(F.col("order"), rows.count()))
    blocks = ordered.groupBy(*LEVELS, "block").agg(F.sum("tokens").alias("size"), F.first("rest").alias("rest"))
    upto = F.sum("size").over(W.partitionBy(*LEVELS).orderBy("block"))
    cuts = (
        blocks.withColumn("upto", upto).where("upto > rest")
        .groupBy(*LEVELS).agg(F.min(F.struct("block", (F.col("upto") - F.col("size")).alias("before"))).alias("cut"))
    )
    placed = ordered.join(saved(cuts, "cuts"), list(LEVELS), "left")
    whole = placed.where("cut is null or block <> cut.block").withColumn(
        "more", F.coalesce(F.col("block") < F.col("cut.block"), F.col("rest") > 0, F.lit(False))
    )
    running = F.sum("tokens").over(W.partitionBy(*LEVELS).orderBy("order"))
    middle = F.col("cut.before") + running - F.col("tokens") / 2
    split = placed.where("block = cut.block").withColumn("more", (F.col("rest") > 0) & (middle <= F.col("rest")))
    return whole.unionByName(split).select(
        "doc_id", *LEVELS, "tokens", (F.coalesce("full", F.lit(0)) + F.col("more").cast("int")).alias("epochs")
    )
