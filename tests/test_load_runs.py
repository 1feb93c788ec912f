"""Set-based load runs agree with running the files one by one in delivery order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import FEED_COLUMNS, VALID_STATUSES
from ledgerflow.operators.cleansing import clean_rows, keep_first, tag_rows
from ledgerflow.plans.line_trail import line_outcomes, recover_lines, run_recovery
from ledgerflow.plans.load_runs import load_runs
from ledgerflow.schemas import FEED_FILES_SCHEMA, LANDING_SCHEMA, TRANSACTIONS_SCHEMA
from ledgerflow.sources.feed import map_missing_tokens
from ledgerflow.sources.tables import DataFolder

KEY = ("transaction_id", "account_id", "transaction_date", "amount", "transaction_type",
       "merchant_category", "status", "is_flagged")


def sequential(landed, feed_files, stored):
    """The definition: one run per file in delivery order, with a growing set of stored ids."""
    lines = landed.dropDuplicates(["feed_file", "line_no"])
    per_file = clean_rows(tag_rows(keep_first(lines, order=("line_no",), scope=("feed_file",))), keep=("feed_file",))
    by_file: dict[str, list] = {}
    for r in per_file.collect():
        by_file.setdefault(r.feed_file, []).append(r)
    counts = {r.feed_file: r.n for r in lines.groupBy("feed_file").agg(F.count("*").alias("n")).collect()}
    ids = {r.transaction_id for r in stored.select("transaction_id").collect()}
    out = {}
    for f in sorted(feed_files.collect(), key=lambda r: (r.delivered_at, r.feed_file)):
        if counts.get(f.feed_file, 0) == 0 or len(f.header) != len(FEED_COLUMNS) or sorted(f.header) != sorted(FEED_COLUMNS):
            continue
        fresh = [r for r in by_file.get(f.feed_file, []) if r.transaction_id is None or r.transaction_id not in ids]
        if any(r.transaction_id is None or r.account_id is None or r.status not in VALID_STATUSES for r in fresh):
            continue
        for r in fresh:
            ids.add(r.transaction_id)
            out[r.transaction_id] = tuple(r[c] for c in KEY)
    return out


def sequential_outcomes(landed, feed_files, stored):
    """What each line came to, by the same file-by-file runs, and the line that stored each id."""
    lines = landed.dropDuplicates(["feed_file", "line_no"])
    first = {(r.feed_file, r.line_no): r for r in tag_rows(keep_first(lines, order=("line_no",), scope=("feed_file",))).collect()}
    by_file: dict[str, list] = {}
    for r in lines.collect():
        by_file.setdefault(r.feed_file, []).append((r.line_no, r.transaction_id))
    ids, out, source = {r.transaction_id for r in stored.select("transaction_id").collect()}, {}, {}
    for f in sorted(feed_files.collect(), key=lambda r: (r.delivered_at, r.feed_file)):
        rows = by_file.pop(f.feed_file, [])
        if sorted(f.header) != sorted(FEED_COLUMNS):
            out |= {(f.feed_file, n): "refused_header" for n, _ in rows}
            continue
        candidates = []
        for n, tid in rows:
            row = first.get((f.feed_file, n))
            out[f.feed_file, n] = "duplicate" if row is None else row.rejection_reason or "already_stored"
            if row is not None and not row.rejection_reason and (tid is None or tid not in ids):
                candidates.append(row)
        bad = [r for r in candidates if r.transaction_id is None or r.account_id is None or r.status not in VALID_STATUSES]
        for r in candidates:
            out[f.feed_file, r.line_no] = "violation" if r in bad else "held_back" if bad else "stored"
        if not bad:
            ids |= {r.transaction_id for r in candidates}
            source |= {r.transaction_id: (f.feed_file, r.line_no) for r in candidates}
    out |= {(name, n): "unlisted" for name, rows in by_file.items() for n, _ in rows}
    return out, source


def check_trail(landed, feed_files, stored):
    result = load_runs(landed, feed_files, stored)
    trail = line_outcomes(landed, feed_files, result).collect()
    outcomes, source = sequential_outcomes(landed, feed_files, stored)
    assert len(trail) == len(outcomes)
    assert {(r.feed_file, r.line_no): r.outcome for r in trail} == outcomes
    assert all((r.stored_file, r.stored_line) == source.get(r.transaction_id, (None, None)) for r in trail)
    assert sum(r.outcome == "stored" for r in trail) == result.appended.count()
    return outcomes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_outcomes_match_file_by_file_runs(spark, data_root, folder):
    f = DataFolder(spark, f"{data_root}/{folder}")
    check_trail(f.landed(), f.feed_files(), f.stored())


def sequential_recovery(landed, feed_files, outcomes, stored):
    """Good lines of refused files, one file after the other: id to file, and the bad lines."""
    lines = landed.dropDuplicates(["feed_file", "line_no"])
    per_file = clean_rows(tag_rows(keep_first(lines, order=("line_no",), scope=("feed_file",))), keep=("feed_file", "line_no")).collect()
    ids, found, bad = {r.transaction_id for r in stored.select("transaction_id").collect()}, {}, set()
    for f in sorted(feed_files.collect(), key=lambda r: (r.delivered_at, r.feed_file)):
        whole = all(f.header.count(c) == 1 for c in FEED_COLUMNS)
        if outcomes[f.feed_file] != "refused_constraint" and not (outcomes[f.feed_file] == "refused_header" and whole):
            continue
        for r in per_file:
            if r.feed_file != f.feed_file or r.transaction_id is not None and r.transaction_id in ids:
                continue
            if r.transaction_id is None or r.account_id is None or r.status not in VALID_STATUSES:
                bad.add((r.feed_file, r.line_no))
            else:
                found[r.transaction_id] = r.feed_file
                ids.add(r.transaction_id)
    return found, bad


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recovered_lines_match_file_by_file_recovery(spark, data_root, folder):
    f = DataFolder(spark, f"{data_root}/{folder}")
    result = load_runs(f.landed(), f.feed_files(), f.stored())
    runs, stored = result.runs, result.stored
    outcomes = {r.feed_file: r.outcome for r in runs.collect()}
    recovery = recover_lines(f.landed(), f.feed_files(), runs, stored)
    found, bad = sequential_recovery(f.landed(), f.feed_files(), outcomes, stored)
    assert {r.transaction_id: r.recovered_from for r in recovery.rows.collect()} == found
    assert {(r.feed_file, r.line_no) for r in recovery.quarantine.collect()} == bad
    result.release()


def test_the_table_after_a_recovery_is_read_without_matching_ids(spark, data_root, scratch_dir):
    found = run_recovery(spark, f"{data_root}/odd", scratch_dir)
    assert found.where("recovered_from is not null").count() > 0
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_second_recovery_appends_nothing(spark, data_root, scratch_dir):
    first = run_recovery(spark, f"{data_root}/sf0.001", scratch_dir)
    rows = first.count()
    second = run_recovery(spark, f"{data_root}/sf0.001", scratch_dir)
    assert second.count() == rows == second.select("transaction_id").distinct().count()
    assert second.where("recovered_from is not null").isEmpty()


def appended(result):
    return {r.transaction_id: tuple(r[c] for c in KEY) for r in result.appended.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_file_by_file_runs(spark, data_root, folder):
    f = DataFolder(spark, f"{data_root}/{folder}")
    result = load_runs(f.landed(), f.feed_files(), f.stored())
    assert appended(result) == sequential(f.landed(), f.feed_files(), f.stored())
    assert result.stored.count() == f.stored().count() + result.appended.count()


def test_dependency_chain_between_files(spark):
    t = [dt.datetime(2024, 3, d) for d in range(1, 10)]
    hdr = list(FEED_COLUMNS)

    def line(tid, status, file, no, when):
        return (tid, "ACC1", "2024-03-01", "-5.00", "DEBIT", "GAS", status, file, no, when)

    rows = [
        line("X", "COMPLETED", "f1", 1, t[1]),  # stores X
        line("X", "completed", "f2", 1, t[2]),  # bad status, but X is stored: skipped
        line("Y", "COMPLETED", "f2", 2, t[2]),
        line("Z", "completed", "f3", 1, t[3]),  # Z is stored only later: f3 refused
        line("W", "COMPLETED", "f3", 2, t[3]),
        line("Z", "COMPLETED", "f4", 1, t[4]),
        line("W", "bad", "f5", 1, t[5]),  # W only in refused f3: f5 refused
        line("V", "COMPLETED", "f5", 2, t[5]),
        line("V", "bad", "f6", 1, t[6]),  # V is not stored (f5 refused): f6 refused
        line("U", "COMPLETED", "f6", 2, t[6]),
        line("U", "bad", "f7", 1, t[7]),  # U not stored: refused
        line("Y", "bad", "f8", 1, t[8]),  # Y stored by f2, itself excused by f1: accepted
        line("S", "COMPLETED", "f8", 2, t[8]),
    ]
    landed_df = map_missing_tokens(spark.createDataFrame(rows, LANDING_SCHEMA))
    files = spark.createDataFrame([(f"f{i}", t[i], hdr) for i in range(1, 9)], FEED_FILES_SCHEMA)
    stored = spark.createDataFrame([], TRANSACTIONS_SCHEMA)
    result = load_runs(landed_df, files, stored)
    outcomes = {r.feed_file: r.outcome for r in result.runs.collect()}
    assert outcomes == {
        "f1": "loaded", "f2": "loaded", "f3": "refused_constraint", "f4": "loaded",
        "f5": "refused_constraint", "f6": "refused_constraint", "f7": "refused_constraint", "f8": "loaded",
    }
    assert sorted(appended(result)) == ["S", "X", "Y", "Z"]
    assert appended(result) == sequential(landed_df, files, stored)
    check_trail(landed_df, files, stored)


def test_rerun_on_the_result_appends_nothing(spark, data_root):
    f = DataFolder(spark, f"{data_root}/sf0.001")
    first = load_runs(f.landed(), f.feed_files(), f.stored())
    again = load_runs(f.landed(), f.feed_files(), first.stored)
    assert again.appended.count() == 0
