"""Do the rule-made segments match how accounts behave?  Natural groups beside the segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.clusters import METRICS, cluster_accounts
from ledgerflow.plans.refresh import portfolio_refresh


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account of the refreshed portfolio with its segment and its natural group."""
    accounts = portfolio_refresh(spark, data_dir).select("account_id", *METRICS, "segment")
    return cluster_accounts(accounts)


def segment_overlap(clustered: DataFrame) -> DataFrame:
    """Accounts per segment and cluster, as shares of the segment and of the cluster.

    A segment that matches a natural group has nearly all of its accounts in one cluster, and fills it.
    """
    pairs = clustered.groupBy("segment", "cluster").agg(F.count(F.lit(1)).alias("accounts"))
    segments = pairs.groupBy("segment").agg(F.sum("accounts").alias("_segment"))
    clusters = pairs.groupBy("cluster").agg(F.sum("accounts").alias("_cluster"))
    return pairs.join(segments, "segment").join(clusters, "cluster").select(
        "segment",
        "cluster",
        "accounts",
        (F.col("accounts") * 100 / F.col("_segment")).alias("segment_pct"),
        (F.col("accounts") * 100 / F.col("_cluster")).alias("cluster_pct"),
    )


def segment_cluster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each segment and each natural group of the refreshed portfolio cover each other."""
    return segment_overlap(behaviour_clusters(spark, data_dir))
