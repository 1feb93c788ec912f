"""The whole workload chained: load every feed file, rescore every account, report.

A run can be repeated after a stop: the load finishes what it had decided, and each replaced table is
a new snapshot, so a rerun reaches the same state.  Accounts are scored from stored totals, to which a
refresh only adds the transactions that were appended since.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.config import DEFAULT_RULES, Rules
from ledgerflow.operators import constraints, reports, rfm
from ledgerflow.plans.etl import run_load_runs
from ledgerflow.plans.lineage import run_folder
from ledgerflow.plans.segmentation import replace_if_valid, scores_to_write
from ledgerflow.schemas import RFM_COLUMNS
from ledgerflow.sources.journal import Journal
from ledgerflow.sources.tables import DataFolder, committed_snapshots, publish_snapshot, read_current, write_snapshot


def portfolio_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole chain and returns every account's scores over the refreshed stored table."""
    return run_portfolio_refresh(spark, data_dir, run_folder(spark, "refresh")).scores


@dataclass
class RefreshRun:
    appended: int
    scores: DataFrame
    violations: DataFrame
    written: dict[str, str]


def run_portfolio_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str, rules: Rules = DEFAULT_RULES
) -> RefreshRun:
    """Load all feed files into ``<warehouse>/transactions``, rescore, validate and report.

    The load writes its per-file audit and rejects; ids already stored are skipped, so a rerun
    appends nothing.  Scores are written only when they break no constraint; the portfolio
    summary with its at-risk alert is written either way.
    """
    root = warehouse_dir.rstrip("/")
    load = run_load_runs(spark, data_dir, warehouse_dir, rules)
    scores = scores_to_write(rfm.metrics_of_totals(current_totals(spark, load.stored, root, rules), rules.scoring.as_of), rules)
    table = scores.select(*RFM_COLUMNS, "scored_at")
    violations = constraints.score_violations(table, DataFolder(spark, data_dir).customers_raw())
    violations, replaced = replace_if_valid({"rfm_scores": table}, violations, root, "rfm_scores")
    written = {"load_runs": load.runs_path, "load_run_rejects": load.rejects_path, **replaced}
    alert = reports.at_risk_alert(scores)
    summary = reports.portfolio_summary(scores).select(
        "*",
        alert.select("at_risk_pct").scalar().alias("at_risk_pct"),
        alert.select("alert").scalar().alias("alert"),
    )
    written["portfolio_summary"] = write_snapshot(summary, f"{root}/portfolio_summary")
    return RefreshRun(appended=load.appended, scores=scores.select(*RFM_COLUMNS), violations=violations, written=written)


def current_totals(spark: SparkSession, stored: DataFrame, warehouse_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each account's totals over all completed stored transactions, brought up to date and kept.

    A snapshot of the totals is named after the last run that they cover.  Later runs' rows are taken from
    the warehouse's journal; the stored table itself is read only for the first snapshot.
    """
    journal = Journal(spark, warehouse_dir)
    table_dir = f"{warehouse_dir.rstrip('/')}/account_totals/{rules.scoring.scored_status}"
    runs = journal.runs(finished=True)
    snapshots = committed_snapshots(spark, table_dir)
    if not snapshots:
        totals = rfm.account_totals(rfm.completed_transactions(stored, rules.scoring))
    else:
        totals = spark.read.parquet(snapshots[-1])
        covered = snapshots[-1].rsplit("snapshot=", 1)[1].split(".")[0]
        later = [run for run in runs if run > covered]
        if not later:
            return totals
        added = rfm.completed_transactions(journal.read("rows", *later), rules.scoring)
        totals = rfm.merge_totals(totals, rfm.account_totals(added))
    return spark.read.parquet(publish_snapshot(spark, table_dir, runs[-1], totals.write.parquet))


def current_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame | None:
    """The latest committed snapshot of a replaced table under the warehouse folder."""
    return read_current(spark, f"{warehouse_dir.rstrip('/')}/{name}")
