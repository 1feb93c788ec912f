"""Writing jobs and source guards: idempotent appends, blocked writes, round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import etl, etl_sql, segmentation
from ledgerflow.schemas import TRANSACTIONS_SCHEMA
from ledgerflow.sources.feed import EmptySourceError, feed_scan, require_rows
from ledgerflow.sources.tables import DataFolder, committed_snapshots, read_current
from tests.compare import diff


def test_missing_source_raises_file_not_found(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        feed_scan(spark, os.path.join(scratch_dir, "nothing-here.parquet"))


def test_empty_source_fails_loudly(spark, data_root):
    empty = DataFolder(spark, f"{data_root}/sf0.001").landed().limit(0)
    with pytest.raises(EmptySourceError):
        require_rows(empty, "feed")


def test_append_inserts_once_then_nothing(spark, data_root, scratch_dir):
    folder = DataFolder(spark, f"{data_root}/sf0.001")
    clean = etl.clean_transactions(spark, folder.root).where(
        F.col("status").isin("COMPLETED", "PENDING", "FAILED", "REVERSED")
        & F.col("transaction_id").isNotNull()
        & F.col("account_id").isNotNull()
    )
    table = os.path.join(scratch_dir, "transactions")
    expected = etl.rows_to_append(clean, folder.stored()).count()
    first = etl.run_append(clean, folder.stored(), table)
    assert first.inserted == expected > 0
    stored_now = folder.stored().unionByName(spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table))
    second = etl.run_append(clean, stored_now, table)
    assert second.inserted == 0
    assert spark.read.parquet(table).count() == expected


def test_append_with_a_violation_writes_nothing(spark, data_root, scratch_dir):
    folder = DataFolder(spark, f"{data_root}/sf0.001")
    clean = etl.clean_transactions(spark, folder.root)
    bad = clean.limit(5).withColumn("status", F.lit("completed"))
    table = os.path.join(scratch_dir, "transactions")
    result = etl.run_append(bad, folder.stored().limit(0), table)
    assert result.inserted == 0
    assert {r.rule for r in result.violations.collect()} == {"domain:status"}
    assert not os.path.exists(table)


def test_reject_csv_round_trip_keeps_delivered_text(spark, data_root, scratch_dir):
    data = f"{data_root}/odd"
    folder = etl.write_rejects(spark, data, os.path.join(scratch_dir, "rejects"))
    back = etl.read_rejects(spark, os.path.join(scratch_dir, "rejects"))
    rejected = etl.rejected_transactions(spark, data)
    expected = rejected.withColumn("line_no", F.col("line_no").cast("string"))
    assert folder.startswith(scratch_dir) and back.columns == expected.columns
    # NULL and empty text read back alike; everything else is exact.
    norm = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in expected.columns]
    assert back.select(*norm).exceptAll(expected.select(*norm)).count() == 0
    assert expected.select(*norm).exceptAll(back.select(*norm)).count() == 0


def test_later_rejects_replace_earlier_ones(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "rejects")
    etl.write_rejects(spark, f"{data_root}/odd", out)
    etl.write_rejects(spark, f"{data_root}/sf0.001", out)
    assert etl.read_rejects(spark, out).count() == etl.rejected_transactions(spark, f"{data_root}/sf0.001").count()


def test_segmentation_run_writes_nothing_when_constraints_fail(spark, data_root, scratch_dir):
    run = segmentation.run_segmentation(spark, f"{data_root}/sf0.001", scratch_dir)
    assert run.violations.count() > 0
    assert run.written == {}
    assert committed_snapshots(spark, os.path.join(scratch_dir, "rfm_scores")) == []
    kept = read_current(spark, os.path.join(scratch_dir, "segmentation_violations"))
    assert kept.count() == run.violations.count()
    assert run.scores.count() == segmentation.assign_segment(spark, f"{data_root}/sf0.001").count()


def test_snapshots_replace_for_readers_without_deleting(spark, scratch_dir):
    from ledgerflow.sources.tables import write_snapshot

    table = os.path.join(scratch_dir, "t")
    write_snapshot(spark.range(3), table, "20240101T000000-a")
    write_snapshot(spark.range(5), table, "20240102T000000-b")
    assert read_current(spark, table).count() == 5
    assert len(committed_snapshots(spark, table)) == 2


def test_etl_run_appends_once_and_accounts_for_every_row(spark, data_root, scratch_dir):
    from ledgerflow.plans.etl import run_etl

    data = f"{data_root}/sf0.001"
    first = run_etl(spark, data, scratch_dir)
    audit = first.audit.first()
    assert audit.extracted == (
        audit.duplicates + audit.rejected_type + audit.rejected_date + audit.rejected_amount + audit.clean
    )
    if first.violations.isEmpty():
        assert first.inserted == etl.append_load(spark, data).count()
    else:
        assert first.inserted == 0
    second = run_etl(spark, data, scratch_dir)
    assert second.inserted == 0
    total = {r.check: r.value for r in second.post_load.collect() if r.check == "total"}["total"]
    assert int(total) == DataFolder(spark, data).stored().count() + first.inserted


def test_create_tables_and_defaults(spark, scratch_dir):
    from ledgerflow.schemas import RFM_SCORES_SCHEMA
    from ledgerflow.sources.tables import create_tables, with_defaults

    created = create_tables(spark, scratch_dir, {"rfm_scores": RFM_SCORES_SCHEMA})
    assert list(created) == ["rfm_scores"]
    assert create_tables(spark, scratch_dir, {"rfm_scores": RFM_SCORES_SCHEMA}) == {}
    assert read_current(spark, os.path.join(scratch_dir, "rfm_scores")).schema == RFM_SCORES_SCHEMA
    rows = spark.createDataFrame([("T1",)], "transaction_id string")
    filled = with_defaults(rows, TRANSACTIONS_SCHEMA, {"is_flagged": 0, "loaded_at": F.localtimestamp()}).first()
    assert filled.is_flagged == 0 and filled.loaded_at is not None and filled.amount is None


def test_created_transactions_take_appends(spark, data_root, scratch_dir):
    from ledgerflow.sources.tables import create_tables

    table = os.path.join(scratch_dir, "transactions")
    create_tables(spark, scratch_dir, {"transactions": TRANSACTIONS_SCHEMA})
    clean = etl.clean_transactions(spark, f"{data_root}/sf0.001").where("status = 'COMPLETED' and account_id is not null")
    clean = clean.where("transaction_id is not null")
    stored = lambda: spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table)
    assert etl.run_append(clean, stored(), table).inserted == clean.count() > 0
    assert etl.run_append(clean, stored(), table).inserted == 0


def test_feed_csv_binds_columns_by_each_files_header(spark, scratch_dir):
    import datetime as dt

    from ledgerflow.schemas import FEED_FILES_SCHEMA
    from ledgerflow.sources.feed import read_feed_csv

    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    expected_header = ["transaction_id", "account_id", "transaction_date", "amount",
                       "transaction_type", "merchant_category", "status"]
    swapped = ["status", "amount", "transaction_id", "account_id", "transaction_date",
               "transaction_type", "merchant_category", "channel"]
    # Made-up feed files: one in the expected order, one reordered with an extra column.
    with open(os.path.join(folder, "feed_a.csv"), "w") as fh:
        fh.write(",".join(expected_header) + "\n")
        fh.write("TXN-1,ACC-1,2024-03-01,-12.50, debit ,GAS,COMPLETED\n")
    with open(os.path.join(folder, "feed_b.csv"), "w") as fh:
        fh.write(",".join(swapped) + "\n")
        fh.write("PENDING,N/A,TXN-2,ACC-1,01/03/2024,CREDIT,,web\n")
    register = spark.createDataFrame(
        [("feed_a.csv", dt.datetime(2024, 3, 1), expected_header), ("feed_b.csv", dt.datetime(2024, 3, 2), swapped)],
        FEED_FILES_SCHEMA,
    )
    rows = read_feed_csv(spark, folder, register).orderBy("transaction_id").collect()
    assert [(r.transaction_id, r.amount, r.status, r.transaction_type, r.feed_file) for r in rows] == [
        ("TXN-1", "-12.50", "COMPLETED", " debit ", "feed_a.csv"),
        ("TXN-2", None, "PENDING", "CREDIT", "feed_b.csv"),
    ]
    assert rows[1].merchant_category is None and rows[1].transaction_date == "01/03/2024"


def test_csv_lines_are_numbered_in_file_order_across_splits(spark, scratch_dir):
    import datetime as dt

    from ledgerflow.config import FEED_COLUMNS
    from ledgerflow.schemas import FEED_FILES_SCHEMA
    from ledgerflow.sources.feed import read_feed_csv

    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    # Made-up feed files, long enough to be read in several splits each.
    for name, n in (("feed_a.csv", 300), ("feed_b.csv", 7)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(",".join(FEED_COLUMNS) + "\n")
            for i in range(1, n + 1):
                fh.write(f"TXN-{name[5]}{i:05d},ACC-1,2024-03-01,-{i}.00,DEBIT,GAS,COMPLETED\n")
    register = spark.createDataFrame(
        [(name, dt.datetime(2024, 3, 1), list(FEED_COLUMNS)) for name in ("feed_a.csv", "feed_b.csv")],
        FEED_FILES_SCHEMA,
    )
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.option("header", True).csv(folder).rdd.getNumPartitions() > 3
        found = read_feed_csv(spark, folder, register).select("transaction_id", "feed_file", "line_no")
        rows = found.collect()
        only_b = read_feed_csv(spark, folder, register.where("feed_file = 'feed_b.csv'"))
        assert only_b.count() == 7
        swapped = register.withColumn("header", F.reverse("header"))
        with pytest.raises(Exception, match="the header is not the registered one"):
            read_feed_csv(spark, folder, swapped).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    for name, n in (("feed_a.csv", 300), ("feed_b.csv", 7)):
        got = sorted((r.line_no, r.transaction_id) for r in rows if r.feed_file == name)
        assert got == [(i, f"TXN-{name[5]}{i:05d}") for i in range(1, n + 1)]


def test_the_stored_table_after_a_batch_run(spark, data_root, scratch_dir):
    for data in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        problem = diff(etl.etl_pipeline(spark, data).drop("loaded_at"), data, etl_sql.ETL_PIPELINE_SQL)
        assert problem is None, problem
    # A small batch without violations is appended.
    data = os.path.join(scratch_dir, "data")
    sound = "transaction_id is not null and account_id is not null and status = 'COMPLETED'"
    for name, rows in (("transactions_raw", sound), ("transactions_loaded", "account_id like '%7'")):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").where(rows).write.parquet(f"{data}/{name}.parquet")
    after = etl.etl_pipeline(spark, data)
    assert diff(after.drop("loaded_at"), data, etl_sql.ETL_PIPELINE_SQL) is None
    assert after.count() > DataFolder(spark, data).stored().count() and after.where("loaded_at is null").isEmpty()


def test_catalog_tables_fill_what_an_insert_leaves_out(spark, scratch_dir):
    from ledgerflow.sources.catalog import create_tables, described_tables, insert_rows

    spark.sql(f"CREATE DATABASE defaults_test LOCATION '{scratch_dir}/db'")
    assert create_tables(spark, "defaults_test", ["transactions"]) == ["transactions"]
    rows = spark.createDataFrame([("T1", "A"), ("T2", "B")], "transaction_id string, account_id string")
    insert_rows(rows.withColumn("amount", F.lit("9000.00").cast("decimal(18,2)")), "defaults_test.transactions")
    assert create_tables(spark, "defaults_test") == ["customers", "rfm_scores"]
    assert create_tables(spark, "defaults_test") == []
    found = spark.table("defaults_test.transactions").collect()
    assert [r.is_flagged for r in found] == [0, 0] and len({r.loaded_at for r in found} - {None}) == 1
    insert_rows(rows.withColumn("is_flagged", F.lit(1)), "defaults_test.transactions")
    assert spark.table("defaults_test.transactions").where("is_flagged = 1 and merchant_category is null").count() == 2
    insert_rows(spark.createDataFrame([("A",)], "account_id string"), "defaults_test.rfm_scores")
    assert spark.table("defaults_test.rfm_scores").first().scored_at is not None
    columns = {(r.table_name, r.column_name): r for r in described_tables(spark, "defaults_test").collect()}
    assert len(columns) == 9 + 6 + 10
    assert tuple(columns["transactions", "amount"])[2:] == (4, "decimal(18,2)", True, False, 4)
    assert tuple(columns["transactions", "loaded_at"])[2:] == (9, "timestamp", False, True, 4)
    assert tuple(columns["transactions", "merchant_category"])[4:] == (False, False, 4)
    assert tuple(columns["customers", "age"])[2:] == (3, "int", True, False, 0)
