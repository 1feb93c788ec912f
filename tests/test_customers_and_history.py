"""Customer master, corrections, rule trials and segment history on small, made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.config import SEGMENTS
from ledgerflow.plans import corrections, customers, history
from ledgerflow.schemas import CUSTOMERS_RAW_SCHEMA, LANDING_SCHEMA, TRANSACTIONS_SCHEMA
from ledgerflow.sources.tables import read_current


def test_conflicting_and_invalid_profiles_are_quarantined(spark, scratch_dir):
    # Made-up customer profiles.
    rows = [
        ("A", "Ann", "40", " on ", "2020-01-01", "savings"),
        ("A", "Ann", "40", "ON", "2020-01-01", "SAVINGS"),  # equal once cleaned
        ("A", "Ann", "17", "ON", "2020-01-01", "SAVINGS"),  # invalid, leaves A its profile
        ("B", "Bo", "50", "QC", "2020-01-01", "BUSINESS"),
        ("B", "Bo", "51", "QC", "2020-01-01", "BUSINESS"),  # nothing tells which is newer
        ("C", "N/A", "50", "QC", "2020-01-01", "BUSINESS"),
        ("D", "Di", "50", "QC", "2020-01-01", "TFSA"),
    ]
    data, warehouse = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "warehouse")
    spark.createDataFrame(rows, CUSTOMERS_RAW_SCHEMA).write.parquet(f"{data}/customers_raw.parquet")
    run = customers.run_customer_master(spark, data, warehouse)
    assert [tuple(r) for r in run.profiles.collect()] == [("A", "Ann", 40, "ON", dt.date(2020, 1, 1), "SAVINGS")]
    assert sorted((r.account_id, r.age, r.reason) for r in run.quarantine.collect()) == [
        ("A", "17", "age_out_of_range"),
        ("B", "50", "conflicting_profiles"),
        ("B", "51", "conflicting_profiles"),
        ("C", "50", "missing_field"),
        ("D", "50", "unknown_account_type"),
    ]
    assert read_current(spark, f"{warehouse}/customers").count() == 1


def test_corrections_keep_versions_and_a_rerun_corrects_nothing(spark, scratch_dir):
    day, at = dt.date(2024, 3, 1), dt.datetime(2024, 3, 2)

    def line(tid, amount, status, no):
        return (tid, "A", "2024-03-01", amount, "DEBIT", None, status, "f", no, at)

    landed = spark.createDataFrame(
        [
            line("T1", "-5.00", "PENDING", 1),
            line("T1", "-5000.00", "COMPLETED", 2),
            line("T1", "junk", "FAILED", 3),  # unusable
            line("T2", "7.00", "completed", 4),  # not a status of the table
            line("T9", "7.00", "COMPLETED", 5),  # not stored: not added
            line(None, "7.00", "COMPLETED", 6),
        ],
        LANDING_SCHEMA,
    )
    stored = spark.createDataFrame(
        [(t, "A", day, Decimal("-5.00"), "DEBIT", None, "PENDING", 0, at) for t in ("T1", "T2", "T3")], TRANSACTIONS_SCHEMA
    )
    first = corrections.run_corrections(spark, stored, landed, scratch_dir)
    got = {r.transaction_id: (str(r.amount), r.status, r.is_flagged, r.corrected) for r in first.stored.collect()}
    assert got == {
        "T1": ("-5000.00", "COMPLETED", 1, True),
        "T2": ("-5.00", "PENDING", 0, False),
        "T3": ("-5.00", "PENDING", 0, False),
    }
    version = spark.read.parquet(first.versions_path).first()
    assert (version.transaction_id, str(version.amount), version.status) == ("T1", "-5.00", "PENDING")
    again = corrections.run_corrections(spark, first.stored.drop("corrected"), landed, scratch_dir)
    assert again.stored.where("corrected").count() == 0


def test_segment_periods_cover_every_week_once(spark):
    weeks = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * i) for i in range(6)]
    rows = [("A", d, s) for d, s in zip(weeks, "XXYXXX")] + [("B", d, "Y") for d in weeks[4:]]
    periods = history.segment_periods(spark.createDataFrame(rows, "account_id string, as_of date, segment string"))
    assert sorted(tuple(r) for r in periods.collect()) == [
        ("A", "X", weeks[0], weeks[1], 2),
        ("A", "X", weeks[3], weeks[5], 3),
        ("A", "Y", weeks[2], weeks[2], 1),
        ("B", "Y", weeks[4], weeks[5], 2),
    ]


def _stored(spark, rows):
    return spark.createDataFrame(
        [(str(i), a, d, Decimal(x), "DEBIT", None, "COMPLETED", 0, dt.datetime(2024, 7, 1)) for i, (a, d, x) in enumerate(rows)],
        TRANSACTIONS_SCHEMA,
    )


def test_backtest_counts_quiet_accounts_and_their_spend(spark):
    rows = [
        ("kept", dt.date(2024, 1, 1), "-10.00"), ("kept", dt.date(2024, 6, 30), "-1.00"),
        ("lost", dt.date(2023, 12, 31), "99.00"), ("lost", dt.date(2024, 3, 31), "-20.50"), ("lost", dt.date(2024, 7, 1), "5.00"),
        ("later", dt.date(2024, 4, 1), "5.00"),  # not known at the date
    ]
    found = {r.segment: r for r in history.backtest(_stored(spark, rows)).collect()}
    assert set(found) == set(SEGMENTS)
    assert sum(r.accounts for r in found.values()) == 2 and sum(r.lost for r in found.values()) == 1
    assert sum(r.spend for r in found.values()) == Decimal("30.50")
    assert sum(r.lost_spend for r in found.values()) == Decimal("20.50")
    assert all((r.lost_pct is None) == (r.accounts == 0) for r in found.values())


def test_churn_scores_ignore_later_rows_and_rank_quiet_accounts_higher(spark):
    start = dt.date(2023, 7, 1)
    rows = []
    for i in range(60):
        # Made-up habits: even accounts pay every ten days, odd ones rarely and seldom return.
        step = 10 if i % 2 == 0 else 150 + i
        rows += [(f"A{i}", start + dt.timedelta(days=i % 7 + step * k), "5.00") for k in range(366 // step)]
    completed = _stored(spark, rows).select("account_id", "transaction_date", "amount")
    dates = (history.LEARNT_AT, history.SCORED_AT)
    scores = {r.account_id: r.lost_probability for r in history.lost_probabilities(completed, *dates).collect()}
    early = completed.where(F.col("transaction_date") <= F.lit(dates[1]))
    assert scores == {r.account_id: r.lost_probability for r in history.lost_probabilities(early, *dates).collect()}
    assert all(0 <= p <= 1 for p in scores.values()) and len(scores) == 60
    assert min(p for a, p in scores.items() if int(a[1:]) % 2) > max(p for a, p in scores.items() if not int(a[1:]) % 2)
    assert history.lost_probabilities(completed.limit(0), *dates).count() == 0
