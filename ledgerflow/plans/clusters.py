"""Natural groups of accounts: a split by k-means over the ranks of their metrics.

Ranks put all metrics on one scale, so that a few very busy or very rich accounts do not get
groups of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.plans.lineage import written

METRICS = ("recency_days", "frequency", "monetary_avg")
#: The search for a split starts this many times, on the means of at most CELLS ** 3 cells of points.
STARTS = 10
CELLS = 32
#: Centres move over all accounts until a pass lowers the error by less than this share.
LEAST_GAIN = 1e-4


def with_mid_shares(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Adds ``<measure>_share``: the share of rows with a smaller value plus half of those with an equal one.

    Each distinct value is ranked once.  The values are cut into ranges, and only the ranges' row
    counts are summed up in one task.  Measures must not be NULL.
    """
    n = rows.count()
    for measure in measures:
        counts = rows.groupBy(measure).agg(F.count(F.lit(1)).alias("_equal"))
        ranged = written(counts.repartitionByRange(measure).withColumn("_range", F.spark_partition_id()), "ranges")
        sums = ranged.groupBy("_range").agg(F.sum("_equal").alias("_rows"))
        before = sums.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
        upto = F.sum("_equal").over(Window.partitionBy("_range").orderBy(measure))
        share = (F.col("_before") + F.col("_upto") - F.col("_equal") / 2) / n
        shares = ranged.withColumn("_upto", upto).join(before, "_range").select(measure, share.alias(f"{measure}_share"))
        rows = rows.join(shares, measure)
    return rows


def _distance(axes: Sequence[str], centre: Sequence[float]) -> Column:
    """The squared straight-line distance of a row's point to a centre."""
    return sum((F.pow(F.col(axis) - F.lit(float(at)), 2) for axis, at in zip(axes, centre, strict=True)), F.lit(0.0))


def _nearest(axes: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """``distance`` to the nearest centre and its number ``centre``; of equally near ones the first."""
    choices = [
        F.struct(_distance(axes, centre).alias("distance"), F.lit(k).alias("centre")) for k, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*choices))


def _start_centres(points: DataFrame, axes: Sequence[str], k: int) -> list[tuple[float, ...]]:
    """The best centres of several searches over the points' cells, each weighted by its points.

    A search is a long row of very short jobs, so the searches run side by side.
    """
    cells = points.groupBy(*[F.floor(F.col(axis) * CELLS).alias(f"_{axis}") for axis in axes]).agg(
        *[F.avg(axis).alias(axis) for axis in axes], F.count(F.lit(1)).cast("double").alias("weight")
    )
    cells = VectorAssembler(inputCols=list(axes), outputCol="features").transform(written(cells, "cells").coalesce(1))
    search = inheritable_thread_target(points.sparkSession)(
        lambda seed: KMeans(k=k, seed=seed, maxIter=50, weightCol="weight").fit(cells)
    )
    with ThreadPoolExecutor(STARTS) as pool:
        models = list(pool.map(search, range(STARTS)))
    best = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centre) for centre in best.clusterCenters()]


def split_points(points: DataFrame, axes: Sequence[str], k: int) -> list[tuple[float, ...]]:
    """Centres of a split of the points into at most ``k`` groups with a small squared error.

    Up to ``k`` distinct points are centres themselves.
    """
    distinct = [tuple(row) for row in points.select(*axes).distinct().limit(k + 1).collect()]
    if len(distinct) <= k:
        return sorted(distinct)
    centres, error = _start_centres(points, axes, k), float("inf")
    while True:
        near = points.select(*axes, _nearest(axes, centres).alias("near"))
        groups = near.groupBy("near.centre").agg(F.sum("near.distance").alias("error"), *[F.avg(a).alias(a) for a in axes])
        found = groups.collect()
        last, error = error, sum(row["error"] for row in found)
        if error >= last * (1 - LEAST_GAIN):
            return centres
        centres = [tuple(row[axis] for axis in axes) for row in found]


def cluster_accounts(accounts: DataFrame, k: int = 4) -> DataFrame:
    """The accounts with ``cluster``: at most ``k`` groups of similar recency, frequency and spend.

    Clusters are numbered from 1 by falling mean spend.  Accounts with equal metrics share one.
    """
    axes = [f"{metric}_share" for metric in METRICS]
    points = written(with_mid_shares(accounts, METRICS), "points")
    centres = split_points(points, axes, k)
    if not centres:
        return accounts.withColumn("cluster", F.lit(None).cast("int"))
    placed = points.withColumn("_centre", _nearest(axes, centres)["centre"])
    spend = placed.groupBy("_centre").agg(F.avg("monetary_avg").alias("_spend"))
    number = F.row_number().over(Window.orderBy(F.desc("_spend"), "_centre"))
    numbered = spend.select("_centre", number.alias("cluster"))
    return placed.join(F.broadcast(numbered), "_centre").select(*accounts.columns, "cluster")
