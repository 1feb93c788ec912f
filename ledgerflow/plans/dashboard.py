"""Weekly figures for risk managers: the dashboard extract, and how late rows change reported figures.

Both load every delivered file first, so they see the same stored table as the daily jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, Rules
from ledgerflow.operators import rfm
from ledgerflow.plans.customers import CUSTOMER_MASTER_SQL, run_customer_master
from ledgerflow.plans.etl import run_load_runs
from ledgerflow.plans.lineage import run_folder, written
from ledgerflow.plans.load_runs import load_runs
from ledgerflow.plans.segmentation_sql import WEEKLY_CTES
from ledgerflow.sources.tables import DataFolder, write_snapshot


def weekly_activity(completed: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Rows and absolute amount per account in the seven days that end on each date; the dates are a week apart."""
    first = min(dates)
    week = F.ceil(F.datediff("transaction_date", F.lit(first)) / 7).cast("int")
    as_of = F.date_add(F.lit(first), 7 * week)
    return completed.groupBy(as_of.alias("as_of"), "account_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.abs("amount")).alias("spend")
    )


def dashboard_figures(stored: DataFrame, profiles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts, transactions and spend of the week per as_of, province, account type and segment.

    Accounts without a profile count under a NULL province and account type.
    """
    dates = rfm.weekly_dates(rules.scoring)
    scores = rfm.calendar_scores(stored, dates, rules.scoring, rules.quantiles).select("as_of", "account_id", "segment")
    activity = weekly_activity(rfm.completed_transactions(stored, rules.scoring), dates)
    details = profiles.select("account_id", "province", "account_type")
    rows = scores.join(activity, ["account_id", "as_of"], "left").join(details, "account_id", "left")
    return rows.groupBy("as_of", "province", "account_type", "segment").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
    )


#: The figures of :func:`dashboard_figures` over the table transactions_loaded, in DuckDB's dialect.
DASHBOARD_FIGURES_SQL = f"""WITH {WEEKLY_CTES},
profiles AS ({CUSTOMER_MASTER_SQL}),
activity AS (
  SELECT d.as_of, t.account_id, count(*) AS transactions, sum(abs(t.amount)) AS spend
  FROM dates d JOIN transactions_loaded t
    ON t.status = 'COMPLETED' AND t.transaction_date BETWEEN d.as_of - 6 AND d.as_of
  GROUP BY ALL
)
SELECT s.as_of, p.province, p.account_type, s.segment, count(*) AS accounts,
       coalesce(sum(a.transactions), 0)::BIGINT AS transactions, coalesce(sum(a.spend), 0)::DECIMAL(28, 2) AS spend
FROM seg s LEFT JOIN profiles p ON p.account_id = s.account_id
LEFT JOIN activity a ON a.account_id = s.account_id AND a.as_of = s.as_of
GROUP BY ALL"""


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the weekly dashboard figures as a table and returns them."""
    root = run_folder(spark, "dashboard")
    stored = run_load_runs(spark, data_dir, root).stored
    figures = dashboard_figures(stored, run_customer_master(spark, data_dir, root).profiles)
    return spark.read.parquet(write_snapshot(figures, f"{root}/dashboard_extract"))


def segment_pairs(restated: DataFrame, reported: DataFrame) -> DataFrame:
    """Accounts ``n`` per as_of, restated and reported segment; every reported account is restated too.

    An account's segments are gathered in one row of at most as many dates as the calendar has.  Scores lie
    by account already, so neither side is shuffled by account and date.
    """
    by_date = F.map_from_entries(F.collect_list(F.struct("as_of", "segment")))
    both = restated.groupBy("account_id").agg(by_date.alias("_restated")).join(
        reported.groupBy("account_id").agg(by_date.alias("_reported")), "account_id", "left"
    )
    dated = both.select("_reported", F.explode("_restated").alias("as_of", "restated"))
    pairs = dated.select("as_of", "restated", F.try_element_at("_reported", "as_of").alias("reported"))
    return pairs.groupBy("as_of", "restated", "reported").agg(F.count(F.lit(1)).alias("n"))


def restatements(stored: DataFrame, dates: Sequence[dt.date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per date and segment: accounts as reported then, as restated now, and in the segment by both.

    ``stored`` has a ``known_on`` date per row.  A report sees the rows known by its date; the restatement
    sees all that are dated up to it.
    """
    completed = stored.where(F.col("status") == rules.scoring.scored_status).select(
        "account_id", "transaction_date", "amount", F.greatest("transaction_date", "known_on").alias("reported_from")
    )
    restated, reported = (
        rfm.score_accounts(rfm.calendar_metrics(completed, dates, column), rules.scoring, rules.quantiles)
        for column in ("transaction_date", "reported_from")
    )
    pairs = written(segment_pairs(restated, reported), "restatements")
    grid = stored.sparkSession.createDataFrame([(d, s) for d in dates for s in rules.scoring.segments], "as_of date, segment string")
    found = grid.join(pairs, "as_of", "left").groupBy("as_of", "segment")
    counted = {
        "reported": F.col("reported") == F.col("segment"),
        "restated": F.col("restated") == F.col("segment"),
        "kept": (F.col("reported") == F.col("segment")) & (F.col("restated") == F.col("segment")),
    }
    return found.agg(*[F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).cast("long").alias(name) for name, c in counted.items()])


def restated_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late transactions change the weekly segment figures after they were reported.

    A stored row is known from its load, and a row of the feed from the delivery of its file.
    """
    folder = DataFolder(spark, data_dir)
    result = load_runs(folder.landed(), folder.feed_files(), folder.stored())
    columns = ("account_id", "transaction_date", "amount", "status")
    rows = folder.stored().select(*columns, F.to_date("loaded_at").alias("known_on"))
    rows = written(rows.unionByName(result.origins.select(*columns, F.to_date("delivered_at").alias("known_on"))), "known-rows")
    result.release()
    return restatements(rows, rfm.weekly_dates())
