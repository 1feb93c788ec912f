"""Profiles of the landed feed and of the stored table, and the batch audit counts.

Everything here is one aggregate pass (partial aggregation before the shuffle) that returns a
small DataFrame, so the figures a person reads stay distributed until the very end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import (
    DEFAULT_RULES,
    FEED_COLUMNS,
    REASON_AMOUNT,
    REASON_DATE,
    REASON_TYPE,
    FeedRules,
)
from ledgerflow.operators.cleansing import judged_batch, keep_first, tag_rows
from ledgerflow.schemas import LANDING_SCHEMA


def profile_shape(landed: DataFrame) -> DataFrame:
    """Each feed column with its position and declared read type, and the landed row count."""
    types = {f.name: f.dataType.simpleString() for f in LANDING_SCHEMA.fields}
    spec = ", ".join(f"'{c}', {i}, '{types[c]}'" for i, c in enumerate(FEED_COLUMNS, start=1))
    columns = landed.sparkSession.range(1).selectExpr(
        f"stack({len(FEED_COLUMNS)}, {spec}) as (column_name, position, data_type)"
    )
    rows = landed.agg(F.count(F.lit(1))).scalar()
    return columns.select(
        "column_name", F.col("position").cast("int"), "data_type", rows.alias("rows")
    )


def profile_nulls(landed: DataFrame) -> DataFrame:
    """Missing values (NULL after token mapping) per feed column, in one aggregate pass."""
    counts = landed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FEED_COLUMNS])
    return counts.unpivot([], list(FEED_COLUMNS), "column_name", "missing")


def distinct_types(landed: DataFrame) -> DataFrame:
    """Distinct delivered type texts before normalisation, NULL included."""
    return landed.select("transaction_type").distinct()


def batch_counts(tagged: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One-row audit of a batch from its tagged rows, in a single aggregate.

    ``tagged`` must carry ``_landed`` (landed rows per id, see ``tagged_batch``), so the rows
    in and the duplicates come from the same pass.  With ``stored``, ``insertable`` counts the
    clean rows whose id is not stored yet (ids are unique in the stored table, so the left
    join adds no rows).
    """
    reason = F.col("rejection_reason")
    clean = reason.isNull()
    aggs = [
        F.sum("_landed").cast("long").alias("extracted"),
        (F.sum("_landed") - F.count(F.lit(1))).cast("long").alias("duplicates"),
        F.count_if(reason == REASON_TYPE).alias("rejected_type"),
        F.count_if(reason == REASON_DATE).alias("rejected_date"),
        F.count_if(reason == REASON_AMOUNT).alias("rejected_amount"),
        F.count_if(clean).alias("clean"),
        F.count_if(clean & (F.col("is_flagged") == 1)).alias("flagged"),
    ]
    if stored is not None:
        known = stored.select("transaction_id", F.lit(True).alias("_stored"))
        tagged = tagged.join(known, "transaction_id", "left")
        aggs.append(F.count_if(clean & F.col("_stored").isNull()).alias("insertable"))
    out = tagged.agg(*aggs)
    # An empty batch has no groups: report zeros rather than NULL sums.
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out.columns])


def etl_audit(
    landed: DataFrame, stored: DataFrame, rules: FeedRules = DEFAULT_RULES.feed
) -> DataFrame:
    """Account for every landed row of one batch, plus the clean rows not yet stored."""
    return batch_counts(judged_batch(landed, rules, count_as="_landed"), stored)


def rejection_counts(tagged: DataFrame) -> DataFrame:
    """Rejected rows per reason (reasons without rows are absent)."""
    return (
        tagged.where(F.col("rejection_reason").isNotNull())
        .groupBy("rejection_reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def reject_trend(tagged: DataFrame) -> DataFrame:
    """Per delivery day and rejection reason: rejected rows and their share of the day's rows.

    Days come from the arrival time of the deduplicated rows; a day's share is over all its
    deduplicated rows, so a source that starts sending bad text shows as a rising share.
    """
    day = F.to_date("received_at").alias("delivery_day")
    per_day = tagged.groupBy(day).agg(F.count(F.lit(1)).alias("kept"))
    per_reason = (
        tagged.where(F.col("rejection_reason").isNotNull())
        .groupBy(day, "rejection_reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    return per_reason.join(per_day, "delivery_day").select(
        "delivery_day",
        "rejection_reason",
        "rejected",
        "kept",
        ((F.col("rejected") * 100).cast("double") / F.col("kept").cast("double")).alias("share"),
    )


def flag_counts(clean: DataFrame) -> DataFrame:
    """Clean transactions per flag value, most frequent first."""
    return (
        clean.groupBy("is_flagged")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), "is_flagged")
    )


def date_range(clean: DataFrame) -> DataFrame:
    """Earliest and latest clean transaction date (NULLs when there are no clean rows)."""
    return clean.agg(
        F.min("transaction_date").alias("min_date"), F.max("transaction_date").alias("max_date")
    )


def table_row_count(stored: DataFrame) -> DataFrame:
    """Rows of the stored table, as ``total``."""
    return stored.agg(F.count(F.lit(1)).alias("total"))


def count_by_type(stored: DataFrame) -> DataFrame:
    """Stored transactions per type, all statuses included."""
    return stored.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("count"))


def flagged_transactions(stored: DataFrame) -> DataFrame:
    """Stored transactions carrying the large-amount flag, for review."""
    return stored.where(F.col("is_flagged") == 1).select(
        "transaction_id", "account_id", "amount", "transaction_date"
    )


def post_load_check(stored: DataFrame) -> DataFrame:
    """Verification of a stored table as (check, key, value) rows.

    ``total`` (the row count), ``count_by_type`` (one row per type) and ``flagged`` (one row per
    flagged transaction, with its amount as text).
    """
    text = F.lit(None).cast("string")
    total = table_row_count(stored).select(
        F.lit("total").alias("check"), text.alias("key"), F.col("total").cast("string").alias("value")
    )
    by_type = count_by_type(stored).select(
        F.lit("count_by_type").alias("check"),
        F.col("transaction_type").alias("key"),
        F.col("count").cast("string").alias("value"),
    )
    flagged = flagged_transactions(stored).select(
        F.lit("flagged").alias("check"),
        F.col("transaction_id").alias("key"),
        F.col("amount").cast("string").alias("value"),
    )
    return total.unionByName(by_type).unionByName(flagged)


def feed_file_audit(
    landed: DataFrame, feed_files: DataFrame, rules: FeedRules = DEFAULT_RULES.feed
) -> DataFrame:
    """Per delivered file: landed lines and how many end up duplicate, rejected or clean.

    Deduplication runs across the whole batch.  Kept rows are counted per file from the tagged
    batch; duplicates are the remainder, so no per-row join back to the landing is needed.
    """
    lines = landed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("_lines"))
    tagged = judged_batch(landed, rules)
    kept = tagged.groupBy("feed_file").agg(
        F.count_if(F.col("rejection_reason").isNotNull()).alias("_rejected"),
        F.count_if(F.col("rejection_reason").isNull()).alias("_clean"),
    )
    per_file = feed_files.select("feed_file").join(lines, "feed_file", "left").join(
        kept, "feed_file", "left"
    )
    zero = F.lit(0).cast("long")
    lines_c = F.coalesce("_lines", zero)
    rejected_c = F.coalesce("_rejected", zero)
    clean_c = F.coalesce("_clean", zero)
    return per_file.select(
        "feed_file",
        lines_c.alias("lines"),
        (lines_c - rejected_c - clean_c).alias("duplicates"),
        rejected_c.alias("rejected"),
        clean_c.alias("clean"),
    )


def file_batch_counts(landed: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Per landed file, cleaned within that file alone: lines, duplicates, rejects, clean, flagged."""
    tagged = tag_rows(keep_first(landed, order=("line_no",), scope=("feed_file",), count_as="_landed"), rules)
    reason = F.col("rejection_reason")
    counts = tagged.groupBy("feed_file").agg(
        F.sum("_landed").alias("lines_read"),
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(reason == REASON_TYPE).alias("rejected_type"),
        F.count_if(reason == REASON_DATE).alias("rejected_date"),
        F.count_if(reason == REASON_AMOUNT).alias("rejected_amount"),
        F.count_if(reason.isNull()).alias("clean"),
        F.count_if(reason.isNull() & (F.col("is_flagged") == 1)).alias("flagged"),
    )
    return counts.select(
        "feed_file",
        "lines_read",
        (F.col("lines_read") - F.col("_kept")).alias("duplicates"),
        "rejected_type",
        "rejected_date",
        "rejected_amount",
        "clean",
        "flagged",
    )


def split_large_amounts(clean: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Accounts whose unflagged transactions of one day together reach the review threshold.

    Absolute amounts are added, so debits and credits never cancel out.  Flagged rows are
    reviewed on their own and do not count here; rows without an account are left out.
    """
    total = F.sum(F.abs("amount")).cast("decimal(28,2)")
    return (
        clean.where((F.col("is_flagged") == 0) & F.col("account_id").isNotNull())
        .groupBy("account_id", "transaction_date")
        .agg(F.count(F.lit(1)).alias("transactions"), total.alias("total"))
        .where(F.col("total") >= F.lit(rules.large_amount).cast("decimal(18,2)"))
    )
