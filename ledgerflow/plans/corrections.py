"""Corrections: later copies of a transaction bring its stored amount and status up to date.

Loads only insert, so a PENDING row that the feed delivers again as COMPLETED, or with another
amount, stays as first stored until this job runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, Rules
from ledgerflow.operators.cleansing import JUDGED_COLUMNS, flag_expr, tag_rows
from ledgerflow.plans import etl_sql
from ledgerflow.plans.lineage import run_folder
from ledgerflow.schemas import TRANSACTIONS_SCHEMA
from ledgerflow.sources.tables import DataFolder, write_snapshot


def latest_copies(landed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Amount and status of each transaction's last usable copy in feed order.

    Each line is judged alone by the cleaning rules and needs a status that the stored table
    accepts.  The maximum is combined before the shuffle, so an id delivered very often is cheap.
    """
    lines = tag_rows(landed.select(*JUDGED_COLUMNS, "status", *rules.feed.feed_order), rules.feed)
    usable = lines.where(
        F.col("rejection_reason").isNull()
        & F.col("transaction_id").isNotNull()
        & F.col("status").isin(*rules.load.valid_statuses)
    )
    last = F.max_by(F.struct(F.col("_amount").alias("amount"), "status"), F.struct(*rules.feed.feed_order))
    return usable.groupBy("transaction_id").agg(last.alias("latest"))


def corrected_transactions(stored: DataFrame, landed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every stored row with the amount, status and flag of its latest copy, and ``corrected``.

    ``replaced`` holds the earlier amount and status.  Rows without a usable copy stay as stored.
    """
    joined = stored.join(latest_copies(landed, rules), "transaction_id", "left")
    seen = F.col("latest").isNotNull()
    amount = F.when(seen, F.col("latest.amount")).otherwise(F.col("amount"))
    status = F.when(seen, F.col("latest.status")).otherwise(F.col("status"))
    values = {
        "amount": amount,
        "status": status,
        "is_flagged": F.when(seen, flag_expr(F.col("latest.amount"), rules.feed)).otherwise(F.col("is_flagged")),
    }
    return joined.select(
        *[values.get(c, F.col(c)).alias(c) for c in TRANSACTIONS_SCHEMA.names],
        (~amount.eqNullSafe(F.col("amount")) | ~status.eqNullSafe(F.col("status"))).alias("corrected"),
        F.struct("amount", "status", "is_flagged").alias("replaced"),
    )


@dataclass
class Corrections:
    stored: DataFrame  # the corrected table, with ``corrected``
    table_path: str  # the new snapshot of the stored table
    versions_path: str  # the replaced versions, with the time of their correction


def run_corrections(
    spark: SparkSession, stored: DataFrame, landed: DataFrame, warehouse_dir: str, rules: Rules = DEFAULT_RULES
) -> Corrections:
    """Write the corrected table and the versions it replaces; a rerun on it corrects nothing."""
    root = warehouse_dir.rstrip("/")
    path = write_snapshot(corrected_transactions(stored, landed, rules), f"{root}/transactions_corrected")
    rows = spark.read.parquet(path)
    versions = rows.where("corrected").select(
        "transaction_id", "replaced.*", "loaded_at", F.localtimestamp().alias("corrected_at")
    )
    return Corrections(rows.drop("replaced"), path, write_snapshot(versions, f"{root}/transaction_versions"))


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the stored table brought up to date by the landed feed, and returns it."""
    folder = DataFolder(spark, data_dir)
    return run_corrections(spark, folder.stored(), folder.landed(), run_folder(spark, "corrections")).stored


#: What :func:`apply_corrections` returns, in DuckDB's dialect.
APPLY_CORRECTIONS_SQL = f"""
WITH feed AS ({etl_sql.FEED_SCAN}),
typed AS (
  SELECT *, {etl_sql.NORMALIZED_TYPE} AS n_type, {etl_sql.PARSED_DATE} AS p_date, {etl_sql.PARSED_AMOUNT} AS p_amount
  FROM feed
),
latest AS (
  SELECT transaction_id, p_amount, status FROM typed
  WHERE n_type IN {DEFAULT_RULES.feed.valid_types} AND p_date IS NOT NULL AND p_amount IS NOT NULL
    AND transaction_id IS NOT NULL AND status IN {DEFAULT_RULES.load.valid_statuses}
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY received_at DESC, feed_file DESC, line_no DESC) = 1
)
SELECT s.transaction_id, s.account_id, s.transaction_date, coalesce(l.p_amount, s.amount) AS amount,
  s.transaction_type, s.merchant_category, coalesce(l.status, s.status) AS status,
  CASE WHEN l.transaction_id IS NULL THEN s.is_flagged WHEN abs(l.p_amount) >= 5000 THEN 1 ELSE 0 END AS is_flagged,
  s.loaded_at,
  coalesce(l.p_amount <> s.amount OR l.status <> s.status, false) AS corrected
FROM transactions_loaded s LEFT JOIN latest l USING (transaction_id)
"""
