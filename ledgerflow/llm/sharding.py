"""Resharding with the fewest moved bytes, as a minimum-cost flow between shards.

The old shards supply their bytes and the new ones have room for theirs; a byte that stays in
its shard costs nothing.  The flow is solved on the shard sizes alone (a few numbers per pair of
shards).  Documents lie in a hashed order within their old shard, and each flow takes the next
run of that order, in whole blocks but for the block at its end.  Only shards that gain or lose
documents are written again.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerflow.llm.blocks import block_of
from ledgerflow.llm.shared import saved


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard, moving as few as possible to other shards.

    The sums of both lists must be equal.  Successive cheapest augmenting paths over the
    residual graph; the graph has one edge per pair of shards.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    supply, room = list(sizes), list(capacities)
    while any(supply):
        # Cheapest way to every new shard from any old shard with bytes left (Bellman-Ford).
        reach_old = {i: (0, None) for i, left in enumerate(supply) if left}
        reach_new: dict[int, tuple[int, int]] = {}
        changed = True
        while changed:
            changed = False
            for i, (cost, _) in list(reach_old.items()):
                for j in range(len(room)):
                    there = cost + (i != j)
                    if there < reach_new.get(j, (float("inf"), 0))[0]:
                        reach_new[j], changed = (there, i), True
            for (i, j), moved in flow.items():
                if moved and j in reach_new:
                    back = reach_new[j][0] - (i != j)
                    if back < reach_old.get(i, (float("inf"), 0))[0]:
                        reach_old[i], changed = (back, j), True
        end = min((j for j in reach_new if room[j]), key=lambda j: reach_new[j][0])
        path, j = [], end
        while True:
            i = reach_new[j][1]
            path.append((i, j, 1))
            j = reach_old[i][1]
            if j is None:
                break
            path.append((i, j, -1))
        amount = min([supply[i], room[end], *(flow[a, b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a, b] += sign * amount
        supply[i] -= amount
        room[end] -= amount
    return {pair: moved for pair, moved in flow.items() if moved}


@dataclass(frozen=True)
class Resharded:
    """The documents with ``shard``, the bytes moved, and the shards whose files change or go."""

    rows: DataFrame
    transfers: dict[tuple[int, int], int]
    affected: list[int]


def _order() -> Column:
    return F.xxhash64("doc_id", "text")


def text_size() -> Column:
    """Bytes of the text in UTF-8 (a null text: none) plus one for its end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def reshard(docs: DataFrame, old_shard: Column, shares: list[float]) -> Resharded:
    """Deal ``docs`` to ``len(shares)`` new shards, filled in proportion to ``shares``.

    ``old_shard`` gives each row's present shard, numbered from 0 (null or negative: 0).  There may be
    more or fewer old shards than new ones; old shards without a new one are emptied.  A new shard's
    size misses its share by at most half a document at each end of a transfer.
    The result has all columns of ``docs`` and ``shard`` (a column of that name is replaced).
    Rows equal in doc_id and text stay together.  Null and empty texts have a size of one.
    An empty table has empty shards.
    """
    old = F.greatest(old_shard.cast("int"), F.lit(0))
    rows = saved(docs.select(old.alias("old"), _order().alias("order"), text_size().alias("size")), "sized")
    found = {r["old"]: (r["bytes"], r["n"]) for r in rows.groupBy("old").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")
    ).collect()}
    sizes = [found.get(k, (0, 0))[0] for k in range(max([len(shares), *(k + 1 for k in found)]))]
    ends = [round(sum(sizes) * sum(shares[: k + 1]) / sum(shares)) for k in range(len(shares))]
    transfers = cheapest_transfers(sizes, [b - a for a, b in zip([0, *ends], ends, strict=False)])

    # Where each transfer but the last of an old shard ends, in bytes of the shard's order.
    cuts: list[tuple[int, int, int]] = []
    last: dict[int, int] = {}
    for i in range(len(sizes)):
        done = 0
        for j in sorted(j for a, j in transfers if a == i):
            done += transfers[i, j]
            if done < sizes[i]:
                cuts.append((i, j, done))
            last[i] = j
    bounds: dict[int, list[tuple[int, int]]] = defaultdict(list)
    if cuts:
        blocked = rows.withColumn("block", block_of(F.col("order"), sum(n for _, n in found.values())))
        blocks = blocked.groupBy("old", "block").agg(F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(W.partitionBy("old").orderBy("block"))
        ends_at = docs.sparkSession.createDataFrame(cuts, "old int, shard int, end long")
        cut_blocks = (
            blocks.withColumn("upto", upto).join(ends_at, "old")
            .where("upto >= end and upto - bytes < end")
            .select("old", "block", "shard", "end", (F.col("upto") - F.col("bytes")).alias("before"))
        )
        inside = F.sum("size").over(W.partitionBy("old", "shard").orderBy("order"))
        middle = F.col("before") + inside - F.col("size") / 2
        found_cuts = (
            blocked.join(cut_blocks, ["old", "block"])
            .withColumn("within", F.when(middle <= F.col("end"), F.col("order")))
            .groupBy("old", "shard")
            .agg(F.coalesce(F.max("within"), F.min("order") - 1).alias("order"))
            .collect()
        )
        for r in sorted(found_cuts, key=lambda r: (r["old"], r["order"])):
            bounds[r["old"]].append((r["order"], r["shard"]))
    shard = F.lit(0)
    for i, target in last.items():
        place = F.lit(target)
        for order, j in reversed(bounds[i]):
            place = F.when(_order() <= order, j).otherwise(place)
        shard = F.when(old == i, place).otherwise(shard)
    moved = {k for (i, j) in transfers if i != j for k in (i, j)}
    return Resharded(docs.withColumn("shard", shard.cast("int")), transfers, sorted(moved))


def with_slots(rows: DataFrame, n_rows: int) -> DataFrame:
    """Adds ``slot``, a gapless number from 0 within each ``shard``, in the hashed order."""
    keyed = rows.withColumn("_order", _order()).withColumn("_block", block_of(F.col("_order"), n_rows * 4))
    counts = keyed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(W.partitionBy("shard").orderBy("_block")) - F.col("_n")
    offsets = saved(counts.select("shard", "_block", before.alias("_before")), "offsets")
    number = F.row_number().over(W.partitionBy("shard", "_block").orderBy("_order"))
    return (
        keyed.withColumn("_number", number).join(offsets, ["shard", "_block"])
        .withColumn("slot", (F.col("_before") + F.col("_number") - 1).cast("long"))
        .drop("_order", "_block", "_number", "_before")
    )


def write_shards(rows: DataFrame, shards: list[int], folder: str) -> None:
    """Write the given shards of ``rows`` as Parquet, a subfolder ``shard=K`` each."""
    rows.where(F.col("shard").isin(shards)).write.partitionBy("shard").parquet(folder)
