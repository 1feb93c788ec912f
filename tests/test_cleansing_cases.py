"""Hand-built feed lines exercising keep-first, normalisation, parsing and rejection order."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import normalize_type, parse_amount, parse_date
from ledgerflow.operators import cleansing, profiling
from ledgerflow.schemas import LANDING_SCHEMA
from ledgerflow.sources.feed import file_line_counts, map_missing_tokens

T0 = dt.datetime(2024, 3, 1, 8, 0)


def landed(spark, rows):
    """Rows of (id, account, date, amount, type, status, file, line, received)."""
    full = [
        (r[0], r[1], r[2], r[3], r[4], "GROCERY", r[5], r[6], r[7], r[8] if len(r) > 8 else T0)
        for r in rows
    ]
    return map_missing_tokens(spark.createDataFrame(full, LANDING_SCHEMA))


def single_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_dates_follow_format_priority(spark):
    got = single_column(
        spark,
        ["2024-3-5", "03/04/2024", "03/25/2024", "31/02/2024", "2024/03/15", "15/03/24",
         "2024-03-15 10:00:00", " 2024-03-05", None],
        parse_date,
    )
    assert got == [
        dt.date(2024, 3, 5), dt.date(2024, 4, 3), dt.date(2024, 3, 25),
        None, None, None, None, None, None,
    ]


def test_amounts_round_half_away_from_zero_and_refuse_junk(spark):
    got = single_column(
        spark,
        ["4999.995", "-4999.995", " 12.5 ", "+5", "0", "1,250.00", "$40.00", "abc", "1e5", "--5", "12.3.4", ""],
        parse_amount,
    )
    assert got == [
        Decimal("5000.00"), Decimal("-5000.00"), Decimal("12.50"), Decimal("5.00"), Decimal("0.00"),
        None, None, None, None, None, None, None,
    ]


def test_type_normalisation_trims_unicode_space_and_upper_cases(spark):
    # Made-up type texts with tab and no-break-space padding.
    got = single_column(spark, [" fee\t", " debit ", "D E B I T", "WIRE", "   ", "NA", None], normalize_type)
    assert got == ["FEE", "DEBIT", "D E B I T", "WIRE", None, None, None]


def test_missing_tokens_become_null_but_blank_text_stays(spark):
    df = landed(spark, [("NA", "N/A", "null", "NaN", "None", "<NA>", "f", 1), ("#N/A", "n/a", "", " ", "nan", "NULL", "f", 2)])
    cols = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "status"]
    rows = df.orderBy("line_no").collect()
    assert [rows[0][c] for c in cols] == [None] * 6
    assert [rows[1][c] for c in cols] == [None, None, None, " ", None, None]


def test_first_copy_wins_even_when_it_is_invalid(spark):
    df = landed(
        spark,
        [
            ("T1", "A1", "2024-03-01", None, "DEBIT", "COMPLETED", "f1", 1),
            ("T1", "A1", "2024-03-01", "-10.00", "DEBIT", "COMPLETED", "f1", 2),
        ],
    )
    tagged = cleansing.tagged_batch(df)
    assert cleansing.clean_rows(tagged).count() == 0
    rejected = cleansing.rejected_rows(tagged).collect()
    assert [(r.transaction_id, r.line_no, r.rejection_reason) for r in rejected] == [("T1", 1, "null_amount")]
    dups = cleansing.duplicate_rows(df).collect()
    assert [(r.line_no, r.kept_line_no) for r in dups] == [(2, 1)]


def test_feed_order_is_arrival_then_file_then_line(spark):
    later = T0 + dt.timedelta(days=1)
    df = landed(
        spark,
        [
            ("T1", "A1", "2024-03-01", "1.00", "DEBIT", "COMPLETED", "a", 9, later),
            ("T1", "A1", "2024-03-01", "2.00", "DEBIT", "COMPLETED", "b", 5, T0),
            ("T1", "A1", "2024-03-01", "3.00", "DEBIT", "COMPLETED", "b", 7, T0),
        ],
    )
    kept = cleansing.keep_first(df).collect()
    assert [(r.feed_file, r.line_no) for r in kept] == [("b", 5)]


def test_missing_ids_form_one_group(spark):
    df = landed(
        spark,
        [
            (None, "A1", "2024-03-01", "1.00", "DEBIT", "COMPLETED", "f", 3),
            ("NA", "A1", "2024-03-01", "2.00", "DEBIT", "COMPLETED", "f", 1),
            ("", "A1", "2024-03-01", "3.00", "DEBIT", "COMPLETED", "f", 2),
        ],
    )
    kept = cleansing.keep_first(df).collect()
    assert [(r.transaction_id, r.line_no) for r in kept] == [(None, 1)]
    assert cleansing.duplicate_rows(df).count() == 2


def test_a_file_landed_twice_keeps_one_copy(spark):
    row = ("T1", "A1", "2024-03-01", "1.00", "DEBIT", "COMPLETED", "f", 1)
    df = landed(spark, [row, row, ("T1", "A1", "2024-03-01", "1.00", "DEBIT", "COMPLETED", "f", 2)])
    assert cleansing.keep_first(df).count() == 1
    dups = cleansing.duplicate_rows(df).collect()
    assert sorted(r.line_no for r in dups) == [1, 2]


def test_first_failing_reason_wins(spark):
    df = landed(
        spark,
        [
            ("T1", "A1", "not-a-date", None, "WIRE", "COMPLETED", "f", 1),
            ("T2", "A1", "not-a-date", None, "DEBIT", "COMPLETED", "f", 2),
            ("T3", "A1", "2024-03-01", "abc", " credit ", "COMPLETED", "f", 3),
            ("T4", "A1", "2024-03-01", "0", None, "COMPLETED", "f", 4),
            ("T5", "A1", "2024-03-01", "0", "fee", "PENDING", "f", 5),
        ],
    )
    tagged = cleansing.tagged_batch(df)
    reasons = {r.transaction_id: r.rejection_reason for r in tagged.collect()}
    assert reasons == {
        "T1": "invalid_transaction_type",
        "T2": "unparseable_date",
        "T3": "null_amount",
        "T4": "invalid_transaction_type",
        "T5": None,
    }
    clean = cleansing.clean_rows(tagged).collect()
    assert [(r.transaction_type, r.amount, r.is_flagged) for r in clean] == [("FEE", Decimal("0.00"), 0)]


def test_large_amount_flag_is_inclusive_on_both_signs(spark):
    df = landed(
        spark,
        [
            ("T1", "A", "2024-03-01", "4999.99", "DEBIT", "COMPLETED", "f", 1),
            ("T2", "A", "2024-03-01", "5000.00", "DEBIT", "FAILED", "f", 2),
            ("T3", "A", "2024-03-01", "-5000.00", "CREDIT", "PENDING", "f", 3),
            ("T4", "A", "2024-03-01", "4999.995", "DEBIT", "COMPLETED", "f", 4),
        ],
    )
    flags = {r.transaction_id: r.is_flagged for r in cleansing.flag_large(df).collect()}
    assert flags == {"T1": 0, "T2": 1, "T3": 1, "T4": 1}


def test_audit_counts_add_up(spark, data_root):
    from ledgerflow.sources.tables import DataFolder

    folder = DataFolder(spark, f"{data_root}/odd")
    row = profiling.etl_audit(folder.landed(), folder.stored()).first()
    assert row.extracted == (
        row.duplicates + row.rejected_type + row.rejected_date + row.rejected_amount + row.clean
    )
    per_file = profiling.feed_file_audit(folder.landed(), folder.feed_files()).collect()
    assert all(r.lines == r.duplicates + r.rejected + r.clean for r in per_file)
    assert sum(r.lines for r in per_file) == row.extracted


def test_lines_are_counted_once_and_shuffled_as_marks(spark):
    lines = [("a", n % 200) for n in range(500)] + [("b", 63), ("b", 64), ("b", -1), ("b", 64), ("c", None)]
    counts = file_line_counts(spark.createDataFrame(lines, "feed_file string, line_no long").repartition(3))
    assert {row.feed_file: row.data_lines for row in counts.collect()} == {"a": 200, "b": 3, "c": 0}
    assert "hashpartitioning(feed_file#" in (plan := counts._jdf.queryExecution().executedPlan().toString())
    assert not re.search(r"hashpartitioning\(feed_file#\d+, line_no", plan)
