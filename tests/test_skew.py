"""Hot keys: a third of the rows without an id and a third on one id still give exact results."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from ledgerflow.plans import etl, etl_sql
from ledgerflow.schemas import LANDING_SCHEMA
from tests.compare import diff


@pytest.fixture(scope="module")
def skewed_folder(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed"))
    rng = random.Random(11)
    base = dt.datetime(2024, 3, 1, 6)
    rows = []
    for i in range(1500):  # rows without an id: NULL, empty and missing tokens
        tid = rng.choice([None, "", "NA", "null", "N/A"])
        rows.append((tid, f"ACC-{i % 7}", "2024-03-05", f"-{i % 90}.25", "debit", "GAS", "COMPLETED", f"f{i % 5}", i, base + dt.timedelta(hours=i % 5)))
    hot = ("TXN-HOT", "ACC-1", "03/04/2024", "5000", "credit", "SALARY", "COMPLETED", "f0", 99999, base)
    rows += [hot] * 1200  # one line landed many times
    for i in range(300):  # other lines of the same hot id, some earlier than the copied line
        when = base + dt.timedelta(hours=(i % 3) - 1)
        rows.append(("TXN-HOT", "ACC-2", "2024-3-9", f"{i}.5", "FEE", "ATM", "PENDING", f"g{i % 4}", i, when))
    for i in range(1500):  # ordinary ids, a few repeated
        tid = f"TXN-{i if i % 50 else i - 1:06d}"
        rows.append((tid, f"ACC-{i % 13}", "31/02/2024" if i % 97 == 0 else "2024-03-10", "abc" if i % 89 == 0 else f"{i}.00", "WIRE" if i % 83 == 0 else "DEBIT", None, "FAILED", f"h{i % 3}", i, base + dt.timedelta(days=1)))
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(os.path.join(root, "transactions_raw.parquet"))
    spark.read.parquet(f"{data_root}/odd/transactions_loaded.parquet").write.parquet(
        os.path.join(root, "transactions_loaded.parquet")
    )
    return root


@pytest.mark.parametrize(
    "query,sql",
    [
        (etl.dedup_keep_first, etl_sql.DEDUP_KEEP_FIRST_SQL),
        (etl.duplicate_rows, etl_sql.DUPLICATE_ROWS_SQL),
        (etl.clean_transactions, etl_sql.CLEAN_TRANSACTIONS_SQL),
        (etl.rejected_transactions, etl_sql.REJECTED_TRANSACTIONS_SQL),
        (etl.etl_audit, etl_sql.ETL_AUDIT_SQL),
        (etl.append_load, etl_sql.APPEND_LOAD_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_hot_keys_give_exact_results(spark, skewed_folder, query, sql):
    problem = diff(query(spark, skewed_folder), skewed_folder, sql)
    assert problem is None, problem
