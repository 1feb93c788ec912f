"""Declared schemas of the landing, stored and reporting tables."""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerflow.config import FEED_COLUMNS

# Landed feed lines: the seven delivered fields as text, plus landing metadata.
LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

# The stored transactions table; transaction_id is its key.
TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_flagged", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CUSTOMERS_RAW_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ("account_id", "full_name", "age", "province", "customer_since", "account_type")
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("province", T.StringType()),
        T.StructField("customer_since", T.DateType()),
        T.StructField("account_type", T.StringType()),
    ]
)

RFM_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary_avg", T.DoubleType()),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("rfm_total", T.IntegerType()),
        T.StructField("segment", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

#: The rejected rows of a feed, with the delivered text, its place and the first failing rule.
REJECT_COLUMNS: tuple[str, ...] = (*FEED_COLUMNS, "feed_file", "line_no", "rejection_reason")

CLEAN_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "merchant_category",
    "status",
    "is_flagged",
)

RFM_COLUMNS: tuple[str, ...] = (
    "account_id",
    "recency_days",
    "frequency",
    "monetary_avg",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
    "segment",
)
