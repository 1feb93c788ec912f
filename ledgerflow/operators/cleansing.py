"""Keep-first deduplication and the ordered rejection rules of the feed.

A batch of landed lines becomes three disjoint multisets whose sizes add up to the input:

* duplicates: later landings of a transaction id (kept out of the rejects, but listed),
* rejected: the first landing failed the type, date or amount rule (first failing reason),
* clean: typed transactions, flagged when the absolute amount reaches the review threshold.

Scale notes.  "First" is decided by ``min_by`` over the feed position, a combinable aggregate:
each map task collapses its copies of an id before the shuffle, so an id (or the group of rows
with no id) holding a large share of the feed never lands whole in one task, as it would with
a ``row_number`` window.  Tagging is a single narrow projection after that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import (
    DEFAULT_RULES,
    REASON_AMOUNT,
    REASON_DATE,
    REASON_TYPE,
    FeedRules,
)
from ledgerflow.functions.parsing import parse_amount, parse_date
from ledgerflow.functions.text import is_valid_type, missing_to_null, normalize_type
from ledgerflow.schemas import REJECT_COLUMNS

def id_key(column: str = "transaction_id", tokens: tuple[str, ...] = DEFAULT_RULES.feed.missing_tokens) -> Column:
    """Grouping key of an id: its exact text, or NULL for every missing value or token."""
    return missing_to_null(column, tokens)


def keep_first(
    landed: DataFrame,
    key: str | Column = "transaction_id",
    order: Sequence[str] = DEFAULT_RULES.feed.feed_order,
    scope: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """The first row per key (NULL keys form one group) in ``order``, within each ``scope``.

    All columns are returned unchanged.  Rows tied on the whole order are copies of one line,
    so whichever copy is returned is the same row.  With ``count_as``, a column of that name
    holds how many landed rows the key had, from the same aggregate.
    """
    keys = [*scope, key if isinstance(key, str) else key.alias("_key")]
    # What the rows are grouped by need not be carried along a second time.
    carried = [c for c in landed.columns if c not in [k for k in keys if isinstance(k, str)]]
    aggs = [F.min_by(F.struct(*carried), F.struct(*order)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = landed.groupBy(*keys).agg(*aggs)
    return out.select(*[f"_first.{c}" if c in carried else c for c in landed.columns], *([count_as] if count_as else []))


def duplicate_rows(
    landed: DataFrame,
    key: str | Column = "transaction_id",
    order: Sequence[str] = DEFAULT_RULES.feed.feed_order,
) -> DataFrame:
    """Every landed row except the one per key that :func:`keep_first` keeps.

    Adds ``kept_feed_file`` and ``kept_line_no``, the position of the kept row.  One aggregate
    per key gives its row count and first position; only keys landed more than once can have
    duplicates, so only their rows are joined back (adaptive execution may broadcast that
    side when it is small).  Their copies of a line are counted and re-expanded to the number
    of copies each line contributes: all of them, or all but one for the kept line.
    """
    cols = landed.columns
    pos_cols = list(order)
    key_col = F.col(key) if isinstance(key, str) else key
    keyed = landed.withColumn("_key", key_col)
    per_key = keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*pos_cols)).alias("_kept")
    )
    repeated = per_key.where(F.col("_n") > 1).select(F.col("_key").alias("_rkey"), "_kept")
    candidates = keyed.join(repeated, keyed["_key"].eqNullSafe(repeated["_rkey"]), "inner")
    copies = candidates.groupBy(*cols, "_kept").agg(F.count(F.lit(1)).alias("_copies"))
    is_kept = F.struct(*pos_cols) == F.col("_kept")
    extra = F.col("_copies") - F.when(is_kept, F.lit(1)).otherwise(F.lit(0))
    return (
        copies.where(extra > 0)
        .withColumn("_n", F.explode(F.sequence(F.lit(1), extra.cast("int"))))
        .select(
            *cols,
            F.col("_kept.feed_file").alias("kept_feed_file"),
            F.col("_kept.line_no").alias("kept_line_no"),
        )
    )


def rejection_reason(
    normalized_type: Column, parsed_date: Column, parsed_amount: Column, rules: FeedRules
) -> Column:
    """The first failing rule: type, then date, then amount; NULL when the row is clean."""
    return (
        F.when(~is_valid_type(normalized_type, rules.valid_types), F.lit(REASON_TYPE))
        .when(parsed_date.isNull(), F.lit(REASON_DATE))
        .when(parsed_amount.isNull(), F.lit(REASON_AMOUNT))
    )


def flag_expr(amount: Column, rules: FeedRules = DEFAULT_RULES.feed) -> Column:
    """1 when the absolute amount reaches the large-transaction threshold, else 0."""
    threshold = F.lit(rules.large_amount).cast("decimal(18,2)")
    return F.when(F.abs(amount) >= threshold, F.lit(1)).otherwise(F.lit(0))


def tag_rows(first_rows: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Attach the typed values, the rejection reason and the flag to deduplicated rows.

    Keeps the delivered text of every field; adds ``_type``, ``_date``, ``_amount``,
    ``rejection_reason`` and ``is_flagged`` (NULL for rejected rows).
    """
    ntype = normalize_type(F.col("transaction_type"), rules.missing_tokens)
    pdate = parse_date(F.col("transaction_date"))
    pamount = parse_amount(F.col("amount"))
    tagged = first_rows.withColumns({"_type": ntype, "_date": pdate, "_amount": pamount})
    reason = rejection_reason(F.col("_type"), F.col("_date"), F.col("_amount"), rules)
    tagged = tagged.withColumn("rejection_reason", reason)
    return tagged.withColumn(
        "is_flagged",
        F.when(F.col("rejection_reason").isNull(), flag_expr(F.col("_amount"), rules)),
    )


def clean_rows(tagged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed clean transactions from tagged rows, plus any extra columns in ``keep``."""
    return tagged.where(F.col("rejection_reason").isNull()).select(
        "transaction_id",
        "account_id",
        F.col("_date").alias("transaction_date"),
        F.col("_amount").alias("amount"),
        F.col("_type").alias("transaction_type"),
        "merchant_category",
        "status",
        F.col("is_flagged").cast("int").alias("is_flagged"),
        *keep,
    )


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Rejected rows with their delivered text, position and first failing reason."""
    return tagged.where(F.col("rejection_reason").isNotNull()).select(
        *REJECT_COLUMNS
    )


def tagged_batch(
    landed: DataFrame, rules: FeedRules = DEFAULT_RULES.feed, count_as: str | None = None
) -> DataFrame:
    """Deduplicate a batch of landed lines (across all files) and tag every kept row.

    With ``count_as``, each kept row also carries how many landed rows its id had.
    """
    return tag_rows(keep_first(landed, order=rules.feed_order, count_as=count_as), rules)


#: What the rules judge; counts over a batch need no other field of its lines.
JUDGED_COLUMNS = ("transaction_id", "transaction_type", "transaction_date", "amount")


def judged_batch(
    landed: DataFrame, rules: FeedRules = DEFAULT_RULES.feed, count_as: str | None = None
) -> DataFrame:
    """:func:`tagged_batch` without the fields that no rule reads, for counts and checks."""
    return tagged_batch(landed.select(*JUDGED_COLUMNS, *rules.feed_order), rules, count_as)


def clean_transactions(landed: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Clean typed transactions of a batch, one per surviving transaction id."""
    return clean_rows(tagged_batch(landed, rules))


def rejected_transactions(landed: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Deduplicated rows of a batch that fail a rule, with raw text and the first reason."""
    return rejected_rows(tagged_batch(landed, rules))


def rejects_for(tagged: DataFrame, reason: str, value_column: str) -> DataFrame:
    """The rejected rows of one reason: id, position and the delivered text that failed."""
    return tagged.where(F.col("rejection_reason") == reason).select(
        "transaction_id", "feed_file", "line_no", value_column
    )


def flag_large(landed: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Each clean transaction with its amount and large-amount flag."""
    return clean_transactions(landed, rules).select("transaction_id", "amount", "is_flagged")


def type_mapping(landed: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Each distinct delivered type text with its normalised form, validity and row count.

    ``landed`` holds the delivered text (tokens not yet mapped): each token text is its own row.
    """
    counts = landed.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("rows"))
    ntype = normalize_type(F.col("transaction_type"), rules.missing_tokens)
    return counts.select(
        "transaction_type",
        ntype.alias("normalized_type"),
        is_valid_type(ntype, rules.valid_types).alias("is_valid"),
        "rows",
    )


def date_mapping(landed: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Each distinct delivered date text with its parsed date (or NULL) and row count."""
    counts = landed.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_date(missing_to_null("transaction_date", rules.missing_tokens))
    return counts.select("transaction_date", parsed.alias("parsed_date"), "rows")


def amount_mapping(landed: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Each distinct delivered amount text with its parsed amount, size flag and row count."""
    counts = landed.groupBy("amount").agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_amount(missing_to_null("amount", rules.missing_tokens))
    threshold = F.lit(rules.large_amount).cast("decimal(18,2)")
    return counts.select(
        "amount",
        parsed.alias("parsed_amount"),
        (F.abs(parsed) >= threshold).alias("is_large"),
        "rows",
    )
