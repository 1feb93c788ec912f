"""Segments over time: the history campaigns look up, a churn backtest and churn scores.

All three first load every delivered file, so they see the same stored table as the daily jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.config import SEGMENTS
from ledgerflow.operators import rfm
from ledgerflow.plans.etl import etl_load_runs
from ledgerflow.plans.lineage import written

QUARTER_DAYS = 91
#: Activity is measured over this many days, which the stored history covers at both dates.
HISTORY_DAYS = 184
LEARNT_AT, SCORED_AT = dt.date(2023, 12, 31), dt.date(2024, 3, 31)


def segment_periods(scores: DataFrame) -> DataFrame:
    """Unbroken runs of weekly scorings with the same segment, per account.

    An account has one row per scoring date, so its window holds as many rows as the calendar.
    """
    week = F.floor(F.datediff("as_of", F.lit(rfm.weekly_dates()[0])) / 7)
    same = Window.partitionBy("account_id", "segment").orderBy("as_of")
    runs = scores.withColumn("_run", week - F.row_number().over(same))
    return runs.groupBy("account_id", "segment", "_run").agg(
        F.min("as_of").alias("valid_from"), F.max("as_of").alias("valid_to"), F.count(F.lit(1)).cast("int").alias("weeks")
    ).drop("_run")


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's segments over the weekly scorings, as periods from date to date."""
    stored = etl_load_runs(spark, data_dir)
    return segment_periods(rfm.calendar_scores(stored, rfm.weekly_dates()))


def backtest(stored: DataFrame, as_of: dt.date = SCORED_AT) -> DataFrame:
    """Per segment at ``as_of``: accounts, those quiet in the next quarter, and their spend.

    Spend is that of the quarter up to ``as_of``.  Every segment has a row, also without accounts.
    """
    day = F.col("transaction_date")
    before, after = as_of - dt.timedelta(days=QUARTER_DAYS), as_of + dt.timedelta(days=QUARTER_DAYS)
    activity = rfm.completed_transactions(stored).groupBy("account_id").agg(
        (F.count_if((day > F.lit(as_of)) & (day <= F.lit(after))) == 0).alias("quiet"),
        F.sum(F.when((day > F.lit(before)) & (day <= F.lit(as_of)), F.abs("amount"))).alias("spent"),
    )
    accounts = rfm.calendar_scores(stored, [as_of]).select("account_id", "segment").join(activity, "account_id")
    counts = accounts.groupBy("segment").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("quiet").alias("lost"),
        F.sum("spent").alias("spend"),
        F.sum(F.when(F.col("quiet"), F.col("spent"))).alias("lost_spend"),
    )
    segments = stored.sparkSession.createDataFrame([(s,) for s in SEGMENTS], "segment string")
    zero = F.lit(0)
    return segments.join(counts, "segment", "left").select(
        "segment",
        F.coalesce("accounts", zero).cast("long").alias("accounts"),
        F.coalesce("lost", zero).cast("long").alias("lost"),
        ((F.col("lost") * 100).cast("double") / F.col("accounts").cast("double")).alias("lost_pct"),
        F.coalesce("spend", zero).cast("decimal(28,2)").alias("spend"),
        F.coalesce("lost_spend", zero).cast("decimal(28,2)").alias("lost_spend"),
    )


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether segments foretell churn: accounts per segment that went quiet, with their spend."""
    return backtest(etl_load_runs(spark, data_dir))


FEATURES = ("total_rows", "quarter_rows", "days_quiet")


def activity_at(completed: DataFrame, as_of: dt.date) -> DataFrame:
    """Each account known at ``as_of`` with its recent activity, from rows up to that date only."""
    day = F.col("transaction_date")
    ago = F.datediff(F.lit(as_of), day)
    return (
        completed.where(day <= F.lit(as_of))
        .groupBy("account_id")
        .agg(
            F.log1p(F.count_if(ago < HISTORY_DAYS).cast("double")).alias("total_rows"),
            F.log1p(F.count_if(ago < QUARTER_DAYS).cast("double")).alias("quarter_rows"),
            F.log1p(F.min(ago).cast("double")).alias("days_quiet"),
        )
    )


def lost_probabilities(completed: DataFrame, learnt_at: dt.date, scored_at: dt.date) -> DataFrame:
    """Every account's chance of having no row in the quarter after ``scored_at``.

    A logistic regression learns from all accounts known at ``learnt_at``, a quarter earlier.
    When they all had the same outcome, or there are none, each account gets their share of lost
    accounts (a half without any).  No row after ``scored_at`` is read.
    """
    day = F.col("transaction_date")
    next_quarter = (day > F.lit(learnt_at)) & (day <= F.lit(learnt_at + dt.timedelta(days=QUARTER_DAYS)))
    active = completed.where(next_quarter).select("account_id").distinct().withColumn("active", F.lit(True))
    known = activity_at(completed, learnt_at).join(active, "account_id", "left")
    known = written(known.withColumn("lost", F.col("active").isNull().cast("double")), "known-accounts")
    scored = activity_at(completed, scored_at)
    share = known.agg(F.avg("lost")).first()[0]
    if share in (None, 0.0, 1.0):
        return scored.select("account_id", F.lit(0.5 if share is None else share).alias("lost_probability"))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="lost", regParam=1e-4).fit(features.transform(known))
    odds = F.lit(float(model.intercept))
    for column, weight in zip(FEATURES, model.coefficients):
        odds = odds + F.col(column) * F.lit(float(weight))
    return scored.select("account_id", (1 / (1 + F.exp(-odds))).alias("lost_probability"))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's estimated chance of going quiet in the quarter after the scoring date."""
    completed = rfm.completed_transactions(etl_load_runs(spark, data_dir))
    return lost_probabilities(completed, LEARNT_AT, SCORED_AT)
