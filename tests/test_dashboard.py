"""Weekly dashboard figures against SQL, and restated segments against scoring each week by itself."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import SEGMENTS
from ledgerflow.operators import rfm
from ledgerflow.plans import dashboard
from ledgerflow.plans.customers import customer_master
from ledgerflow.sources.tables import DataFolder
from tests.compare import diff


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_figures_match_sql_and_add_up(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    stored = DataFolder(spark, data).stored()
    figures = dashboard.dashboard_figures(stored, customer_master(spark, data)).persist()
    assert diff(figures, data, dashboard.DASHBOARD_FIGURES_SQL) is None
    in_time = stored.where("status = 'COMPLETED' and transaction_date between '2024-01-01' and '2024-06-30'")
    assert figures.agg(F.sum("transactions")).first()[0] == in_time.count()
    figures.unpersist()


def test_restatements_match_scoring_what_was_known(spark, data_root):
    stored = DataFolder(spark, f"{data_root}/sf0.001").stored()
    # Every third row became known up to three weeks after its date.
    late = F.pmod(F.xxhash64("transaction_id"), F.lit(3)) == 0
    days = F.when(late, F.pmod(F.xxhash64("transaction_id"), F.lit(21))).otherwise(0).cast("int")
    stored = stored.withColumn("known_on", F.date_add("transaction_date", days))
    dates = rfm.weekly_dates()
    got = {(r.as_of, r.segment): (r.reported, r.restated, r.kept) for r in dashboard.restatements(stored, dates).collect()}
    assert len(got) == len(dates) * len(SEGMENTS)
    for day in (dates[0], dates[9], dates[-1]):
        by = lambda rows: {r.account_id: r.segment for r in rfm.calendar_scores(rows, [day]).collect()}
        restated, reported = by(stored), by(stored.where(F.col("known_on") <= F.lit(day)))
        kept = Counter(s for account, s in reported.items() if restated[account] == s)
        reported, restated = Counter(reported.values()), Counter(restated.values())
        assert all(got[day, s] == (reported[s], restated[s], kept[s]) for s in SEGMENTS)


def test_scores_by_account_are_compared_without_a_shuffle_by_date(spark):
    day = lambda n: dt.date(2024, 1, 7) + dt.timedelta(days=7 * n)
    columns = "account_id string, as_of date, segment string"
    by_account = lambda rows: spark.createDataFrame(rows, columns).repartition(3, "account_id")
    restated = by_account([("A", day(0), "DORMANT"), ("A", day(1), "AT_RISK"), ("B", day(1), "AT_RISK"), ("C", day(1), "DORMANT")])
    reported = by_account([("A", day(1), "DORMANT"), ("B", day(1), "AT_RISK")])
    pairs = dashboard.segment_pairs(restated, reported)
    assert {tuple(row) for row in pairs.collect()} == {
        (day(0), "DORMANT", None, 1), (day(1), "AT_RISK", "DORMANT", 1), (day(1), "AT_RISK", "AT_RISK", 1), (day(1), "DORMANT", None, 1)
    }
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(account_id#\d+, as_of", plan)
