"""Connected components of a link table, by alternating large and small stars.

Each step replaces links by links to smaller neighbours and is one aggregate and one join, so
a vertex with very many neighbours is combined map-side and its join is split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links (a, b) with b < a: join the larger (or the smaller) neighbours to the least one."""
    if large:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = ends.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        out = out.unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex that has a link; the root is the least vertex.

    ``links`` has columns a and b of one orderable type, in any direction, repeats allowed.
    Links of a vertex to itself and links with a null end are ignored.
    """
    current = saved(links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where("a <> b").distinct(), "links")
    state = None
    while True:
        digest = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(digest) == state:
            return current.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct()
            )
        state = tuple(digest)
        current = saved(_star(_star(current, large=True), large=False), "links")
