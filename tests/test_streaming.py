"""Streaming jobs over hand-built landing files give the batch results, across a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from ledgerflow.operators.cleansing import clean_transactions
from ledgerflow.schemas import LANDING_SCHEMA
from ledgerflow.sources.feed import map_missing_tokens

T = [dt.datetime(2024, 3, d, 9, 0) for d in range(1, 6)]


def _line(tid, amount, status, file, no, when, kind="DEBIT"):
    return (tid, "ACC1", "2024-03-01", amount, kind, "GAS", status, file, no, when)


FILES = {
    "f1": [
        _line("T1", "-6000.00", "COMPLETED", "f1", 1, T[0]),
        _line("T2", "-10.00", "COMPLETED", "f1", 2, T[0]),
        _line("T2", "-9000.00", "COMPLETED", "f1", 3, T[0]),  # later copy: never emitted
        _line("T9", "abc", "COMPLETED", "f1", 4, T[0]),
    ],
    "f2": [
        _line("T1", "-7000.00", "COMPLETED", "f2", 1, T[1]),  # redelivered id
        _line("T3", "5000", "PENDING", "f2", 2, T[1], "credit"),
        _line("T3", "5000", "PENDING", "f2", 2, T[1], "credit"),  # the line landed twice
        _line(None, "-8000.00", "COMPLETED", "f2", 3, T[1]),
    ],
    "f3": [
        _line("T4", "-4999.99", "COMPLETED", "f3", 1, T[2]),
        _line(None, "-9000.00", "COMPLETED", "f3", 2, T[2]),  # second missing id: never emitted
        _line("T5", "9999.99", "completed", "f3", 3, T[2]),  # bad status: refuses f3 in the load
    ],
    "f4": [
        _line("T6", "-5000.00", "REVERSED", "f4", 1, T[3]),
    ],
}


def _write_landing(spark, root):
    stage, landing = os.path.join(root, "stage"), os.path.join(root, "landing")
    os.makedirs(landing, exist_ok=True)
    paths = []
    for i, (name, rows) in enumerate(FILES.items()):
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(os.path.join(stage, name))
        part = glob.glob(os.path.join(stage, name, "*.parquet"))[0]
        paths.append((i, part))
    return paths, landing


def _land(paths, landing):
    for i, part in paths:
        target = os.path.join(landing, f"{i:04d}.parquet")
        os.rename(part, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _all_rows(spark):
    rows = [r for rows in FILES.values() for r in rows]
    return map_missing_tokens(spark.createDataFrame(rows, LANDING_SCHEMA))


def _run_twice(paths, landing, start):
    _land(paths[:2], landing)
    start().awaitTermination()
    _land(paths[2:], landing)
    start().awaitTermination()


def test_replayed_batch_writes_nothing_twice(spark, scratch_dir):
    from ledgerflow.sources.tables import read_batch_parts, write_batch_part

    df = spark.createDataFrame([(1,)], "x int")
    table = os.path.join(scratch_dir, "t")
    assert write_batch_part(df, table, 0) is True
    assert write_batch_part(df, table, 0) is False
    assert read_batch_parts(spark, table, "x int").count() == 1
