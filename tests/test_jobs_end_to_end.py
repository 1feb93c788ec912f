"""Writing jobs end to end on a small, hand-built data folder with clean customer profiles."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import FEED_COLUMNS
from ledgerflow.plans import refresh, segmentation
from ledgerflow.schemas import (
    CUSTOMERS_RAW_SCHEMA,
    FEED_FILES_SCHEMA,
    LANDING_SCHEMA,
    TRANSACTIONS_SCHEMA,
)
from ledgerflow.sources.tables import committed_snapshots, read_current


def _folder(spark, root):
    t1, t2 = dt.datetime(2024, 6, 1, 8), dt.datetime(2024, 6, 2, 8)
    landed = []
    for i in range(12):
        acct = f"ACC-{i % 4}"
        landed.append((f"T{i:03d}", acct, f"2024-06-{1 + i:02d}", f"-{10 * (i + 1)}.00", "debit", "GAS", "COMPLETED", "f1", i + 1, t1))
    landed.append(("T100", "ACC-1", "2024-06-20", "6000", "CREDIT", "SALARY", "COMPLETED", "f2", 1, t2))
    landed.append(("T101", "ACC-2", "bad", "1.00", "DEBIT", "GAS", "COMPLETED", "f2", 2, t2))
    stored = [
        ("S1", "ACC-0", dt.date(2024, 5, 1), 12.5, "DEBIT", "GAS", "COMPLETED", 0, dt.datetime(2024, 5, 2)),
        ("S2", "ACC-3", dt.date(2024, 4, 1), 40.0, "FEE", None, "COMPLETED", 0, dt.datetime(2024, 4, 2)),
    ]
    stored_df = spark.createDataFrame(
        [(a, b, c, None, e, f, g, h, i) for a, b, c, _, e, f, g, h, i in stored], TRANSACTIONS_SCHEMA
    ).withColumn("amount", F.when(F.col("transaction_id") == "S1", F.lit("12.50")).otherwise(F.lit("40.00")).cast("decimal(18,2)"))
    # Made-up customer profiles.
    customers = [(f"ACC-{i}", f"Name {i}", "40", "ON", "2020-01-01", "SAVINGS") for i in range(4)]
    spark.createDataFrame(landed, LANDING_SCHEMA).write.parquet(os.path.join(root, "transactions_raw.parquet"))
    spark.createDataFrame([("f1", t1, list(FEED_COLUMNS)), ("f2", t2, list(FEED_COLUMNS))], FEED_FILES_SCHEMA).write.parquet(
        os.path.join(root, "feed_files.parquet")
    )
    stored_df.write.parquet(os.path.join(root, "transactions_loaded.parquet"))
    spark.createDataFrame(customers, CUSTOMERS_RAW_SCHEMA).write.parquet(os.path.join(root, "customers_raw.parquet"))
    return root


def test_segmentation_run_replaces_both_tables(spark, scratch_dir):
    data = _folder(spark, os.path.join(scratch_dir, "data"))
    warehouse = os.path.join(scratch_dir, "warehouse")
    run = segmentation.run_segmentation(spark, data, warehouse)
    assert run.violations.count() == 0
    assert set(run.written) == {"customers", "rfm_scores"}
    written = read_current(spark, os.path.join(warehouse, "rfm_scores"))
    expected = segmentation.assign_segment(spark, data)
    assert written.drop("scored_at").exceptAll(expected).count() == 0
    assert written.count() == expected.count() == 2  # scoring reads the stored table only
    assert read_current(spark, os.path.join(warehouse, "customers")).count() == 4


def test_each_scoring_table_has_its_own_gate(spark, scratch_dir):
    data = _folder(spark, os.path.join(scratch_dir, "data"))
    # A second row for ACC-1 breaks the customers key and leaves the scores valid.
    raw = spark.read.parquet(os.path.join(data, "customers_raw.parquet"))
    raw.where("account_id = 'ACC-1'").coalesce(1).write.mode("append").parquet(os.path.join(data, "customers_raw.parquet"))
    warehouse = os.path.join(scratch_dir, "warehouse")
    profiles = segmentation.run_replace_customers(spark, data, warehouse)
    assert [r.rule for r in profiles.violations.collect()] == ["primary_key"] and profiles.written == {}
    assert profiles.rows.count() == 5 and not committed_snapshots(spark, os.path.join(warehouse, "customers"))
    scores = segmentation.run_replace_scores(spark, data, warehouse)
    assert set(scores.written) == {"rfm_scores"} and scores.violations.count() == 0


def test_load_runs_leave_no_cached_tables(spark, scratch_dir):
    from ledgerflow.plans.etl import run_load_runs

    data = _folder(spark, os.path.join(scratch_dir, "data"))
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    run_load_runs(spark, data, os.path.join(scratch_dir, "warehouse"))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_portfolio_refresh_is_safe_to_rerun(spark, scratch_dir):
    data = _folder(spark, os.path.join(scratch_dir, "data"))
    warehouse = os.path.join(scratch_dir, "warehouse")
    first = refresh.run_portfolio_refresh(spark, data, warehouse)
    assert first.appended == 13  # every clean feed row is new; T101 is rejected
    second = refresh.run_portfolio_refresh(spark, data, warehouse)
    assert second.appended == 0
    expected = refresh.portfolio_refresh(spark, data)
    assert second.scores.exceptAll(expected).count() == 0 and expected.exceptAll(second.scores).count() == 0
    assert len(committed_snapshots(spark, os.path.join(warehouse, "rfm_scores"))) == 2
    summary = read_current(spark, os.path.join(warehouse, "portfolio_summary")).first()
    assert summary.total == 4


def test_load_runs_job_writes_audit_and_rejects(spark, scratch_dir):
    from ledgerflow.plans.etl import run_load_runs

    data = _folder(spark, os.path.join(scratch_dir, "data"))
    warehouse = os.path.join(scratch_dir, "warehouse")
    load = run_load_runs(spark, data, warehouse)
    runs = {r.feed_file: r.outcome for r in spark.read.parquet(load.runs_path).collect()}
    assert runs == {"f1": "loaded", "f2": "loaded"}
    rejects = spark.read.option("header", True).csv(load.rejects_path).collect()
    assert [(r.transaction_id, r.rejection_reason) for r in rejects] == [("T101", "unparseable_date")]
    assert load.appended == 13 and load.stored.count() == 15


def test_risk_report_holds_every_chart_dataset(spark, data_root):
    data = f"{data_root}/sf0.001"
    report = segmentation.risk_report(spark, data)
    accounts = segmentation.assign_segment(spark, data).count()
    by_dataset = {r.dataset: r["count"] for r in report.groupBy("dataset").count().collect()}
    assert by_dataset["recency_frequency"] == 3 * accounts
    assert by_dataset["rfm_histogram"] == 7
    summary = {r.measure: r.value for r in report.where("dataset = 'portfolio_summary'").collect()}
    assert summary["total"] == accounts
    shares = report.where("dataset = 'segment_share' and measure = 'count'").collect()
    assert sum(r.value for r in shares) == accounts
    alert = segmentation.at_risk_alert(spark, data).first()
    assert summary["alert"] == float(alert.alert) and summary["at_risk_pct"] == alert.at_risk_pct


#: A made-up file f1 that is refused for T2's status; the later f2 stores T2.
_REFUSED = [
    ("T1", "ACC-0", "2024-06-01", "-10.00", "DEBIT", "GAS", "COMPLETED", "f1", 1),
    ("T2", "ACC-1", "2024-06-01", "-20.00", "DEBIT", "GAS", "unknown", "f1", 2),
    ("T2", "ACC-1", "2024-06-02", "-20.00", "DEBIT", "GAS", "COMPLETED", "f2", 1),
    ("T3", "ACC-2", "2024-06-02", "-30.00", "FEE", "GAS", "COMPLETED", "f2", 2),
]


def _feed(spark, root, lines, mode="overwrite"):
    """Lands the lines, a file a day."""
    at = lambda file: dt.datetime(2024, 6, int(file[1:]), 8)
    spark.createDataFrame([(*line, at(line[7])) for line in lines], LANDING_SCHEMA).write.mode(mode).parquet(
        os.path.join(root, "transactions_raw.parquet")
    )
    files = [(file, at(file), list(FEED_COLUMNS)) for file in sorted({line[7] for line in lines})]
    spark.createDataFrame(files, FEED_FILES_SCHEMA).write.mode(mode).parquet(os.path.join(root, "feed_files.parquet"))


@pytest.mark.parametrize("stop_at", ["publish_snapshot", "write_csv_folder", "append_rows", "finish"])
def test_a_load_that_stops_anywhere_is_finished_as_decided(spark, scratch_dir, monkeypatch, stop_at):
    from ledgerflow.plans import etl
    from ledgerflow.sources.journal import Journal

    data, warehouse = _folder(spark, os.path.join(scratch_dir, "data")), os.path.join(scratch_dir, "warehouse")
    _feed(spark, data, _REFUSED)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(*((Journal, "finish") if stop_at == "finish" else (etl, stop_at)), stop)
        with pytest.raises(RuntimeError):
            etl.run_load_runs(spark, data, warehouse)
    load = etl.run_load_runs(spark, data, warehouse)
    # T1's file stays refused although T2 is stored by now.
    assert sorted(r.transaction_id for r in load.stored.collect()) == ["S1", "S2", "T2", "T3"]
    audits = spark.read.parquet(*committed_snapshots(spark, f"{warehouse}/load_runs"))
    assert sorted((r.feed_file, r.outcome) for r in audits.collect()) == [("f1", "refused_constraint"), ("f2", "loaded")]
    assert etl.run_load_runs(spark, data, warehouse).appended == 0


def test_a_refresh_reads_only_new_transactions_and_equals_a_full_run(spark, scratch_dir, monkeypatch):
    from ledgerflow.operators import rfm

    data, warehouse = _folder(spark, os.path.join(scratch_dir, "data")), os.path.join(scratch_dir, "warehouse")
    refresh.run_portfolio_refresh(spark, data, warehouse)
    more = [(f"N{k}", f"ACC-{k}", "2024-06-28", f"-{k}.25", "DEBIT", "GAS", ("COMPLETED", "PENDING")[k % 2], "f9", k) for k in range(5)]
    _feed(spark, data, more, mode="append")
    read = []
    count = rfm.account_totals
    monkeypatch.setattr(rfm, "account_totals", lambda rows: read.append(rows.count()) or count(rows))
    second = refresh.run_portfolio_refresh(spark, data, warehouse)
    assert second.appended == 5 and read == [3]
    full = refresh.run_portfolio_refresh(spark, data, os.path.join(scratch_dir, "other"))
    assert second.scores.exceptAll(full.scores).count() == 0 and full.scores.exceptAll(second.scores).count() == 0
    again = refresh.run_portfolio_refresh(spark, data, warehouse)
    assert again.appended == 0 and again.scores.exceptAll(full.scores).count() == 0


def test_a_small_load_does_not_shuffle_the_stored_ids(spark):
    from ledgerflow.operators.lookups import not_stored

    stored = spark.range(100_000).select(F.col("id").cast("string").alias("transaction_id"))
    rows = spark.createDataFrame([("5",), ("x",), (None,), ("x",)], "transaction_id string")
    new = not_stored(rows, stored)
    plan = new._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
    for found in (new, not_stored(rows, stored, most_sent=1)):
        assert sorted(r[0] or "" for r in found.collect()) == ["", "x", "x"]


def test_a_scheduled_run_leaves_only_its_results(spark, scratch_dir):
    from ledgerflow import __main__ as command
    from ledgerflow.plans.lineage import checkpoint_dir

    data = _folder(spark, os.path.join(scratch_dir, "data"))
    _feed(spark, data, _REFUSED)
    shared = checkpoint_dir(spark).removeprefix("file:")
    before, cached = set(os.listdir(shared)), spark.sparkContext._jsc.getPersistentRDDs().size()
    for job in ("etl", "load-runs", "segment", "refresh"):
        assert command.main([job, data, os.path.join(scratch_dir, job)]) == 0
    assert command.main(["query", "risk_report", data, os.path.join(scratch_dir, "report")]) == 0
    assert set(os.listdir(shared)) == before
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    assert spark.read.parquet(os.path.join(scratch_dir, "report")).count() > 0
    assert read_current(spark, os.path.join(scratch_dir, "refresh", "rfm_scores")).count() > 0


def test_readers_by_name_see_only_the_latest_output(spark, scratch_dir):
    from ledgerflow import __main__ as command
    from ledgerflow.sources.catalog import create_tables

    data, warehouse = _folder(spark, os.path.join(scratch_dir, "data")), os.path.join(scratch_dir, "it's a warehouse")
    spark.sql(f"CREATE DATABASE published LOCATION '{scratch_dir}/db'")
    create_tables(spark, "published", ["rfm_scores"])
    for _ in range(2):
        for job in ("etl", "segment", "refresh"):
            assert command.main([job, data, warehouse, "--publish", "published"]) == 0
        scores = spark.table("published.rfm_scores")
        latest = read_current(spark, os.path.join(warehouse, "rfm_scores"))
        assert scores.count() == 4 and scores.where("scored_at is null").isEmpty()
        assert scores.drop("scored_at").exceptAll(latest.drop("scored_at")).isEmpty()
        assert spark.table("published.customers").count() == 4
        assert spark.table("published.portfolio_summary").count() == 1
        rejected = spark.table("published.rejected_transactions").collect()
        assert [(r.transaction_id, r.transaction_date) for r in rejected] == [("T101", "bad")]
    assert len(committed_snapshots(spark, os.path.join(warehouse, "rfm_scores"))) == 4
