"""Declared table constraints, checked as queries that return violation rows.

Parquet tables do not enforce keys or checks, so every load first runs its table's
constraints as ordinary DataFrame queries and writes nothing when any row comes back.
A constraint list is data: not-null columns, a unique key, value domains, ranges and a
foreign key, each producing rows of (table_name, rule, account_id, column_name, value).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import SEGMENTS, VALID_ACCOUNT_TYPES
from ledgerflow.functions.parsing import parse_iso_date, parse_whole_number
from ledgerflow.functions.text import missing_to_null

CUSTOMER_TEXT = ("account_id", "full_name", "age", "province", "customer_since", "account_type")
CUSTOMER_REQUIRED = CUSTOMER_TEXT


@dataclass(frozen=True)
class NotNull:
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Unique:
    column: str


@dataclass(frozen=True)
class Domain:
    column: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class Range:
    column: str
    low: int
    high: int


@dataclass(frozen=True)
class TableRules:
    table: str
    key: str
    rules: tuple

CUSTOMERS_RULES = TableRules(
    "customers",
    "account_id",
    (
        NotNull(CUSTOMER_REQUIRED),
        Unique("account_id"),
        Domain("account_type", VALID_ACCOUNT_TYPES),
        Range("age", 18, 100),
    ),
)

RFM_SCORES_RULES = TableRules(
    "rfm_scores",
    "account_id",
    (
        NotNull(
            ("account_id", "recency_days", "frequency", "monetary_avg", "r_score", "f_score",
             "m_score", "rfm_total", "segment")
        ),
        Unique("account_id"),
        Range("r_score", 1, 3),
        Range("f_score", 1, 3),
        Range("m_score", 1, 3),
        Range("rfm_total", 3, 9),
        Domain("segment", SEGMENTS),
    ),
)


def type_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed customer rows without cleaning: tokens become NULL, age and date are parsed.

    One row per extract row, repeats included; other text is kept exactly, and so are the
    columns in ``keep``.
    """
    mapped = raw.select(*[missing_to_null(c).alias(c) for c in CUSTOMER_TEXT], *keep)
    return mapped.select(
        "account_id",
        "full_name",
        parse_whole_number(F.col("age")).alias("age"),
        "province",
        parse_iso_date(F.col("customer_since")).alias("customer_since"),
        "account_type",
        *keep,
    )


def not_null_violations(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose value is NULL: key and column_name."""
    which = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return df.select(F.col(key).alias("account_id"), F.explode(which).alias("column_name"))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row (exact text), with their row count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.col(key).alias("account_id"), "rows")
    )


def domain_violations(df: DataFrame, key: str, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value is outside the list (a NULL passes, as a CHECK does)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).select(
        F.col(key).alias("account_id"), F.lit(column).alias("column_name"), F.col(column).alias("value")
    )


def range_violations(df: DataFrame, key: str, column: str, low: int, high: int) -> DataFrame:
    """Rows whose non-NULL value lies outside [low, high]."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).between(low, high)).select(
        F.col(key).alias("account_id"), F.col(column)
    )


def foreign_key_violations(child: DataFrame, parent: DataFrame, key: str = "account_id") -> DataFrame:
    """Child key values that equal no parent key value (exact text)."""
    return child.select(key).join(parent.select(key), key, "left_anti").select(
        F.col(key).alias("account_id")
    )


def row_violations(df: DataFrame, spec: TableRules) -> DataFrame:
    """Violations of the row-level rules (not-null, domain, range), all in one pass.

    Each row yields an array with one (rule, column, value) entry per broken rule, which is
    then exploded; rows breaking nothing yield nothing.
    """
    null_text = F.lit(None).cast("string")
    entries = []
    for rule in spec.rules:
        if isinstance(rule, NotNull):
            for c in rule.columns:
                entries.append((F.col(c).isNull(), "not_null", c, null_text))
        elif isinstance(rule, Domain):
            c = F.col(rule.column)
            entries.append((c.isNotNull() & ~c.isin(*rule.values), "domain", rule.column, c.cast("string")))
        elif isinstance(rule, Range):
            c = F.col(rule.column)
            entries.append((c.isNotNull() & ~c.between(rule.low, rule.high), "range", rule.column, c.cast("string")))
    if not entries:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, account_id string, column_name string, value string")
    found = F.filter(
        F.array(
            *[
                F.when(
                    cond,
                    F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), value.alias("value")),
                )
                for cond, rule, column, value in entries
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return df.select(F.col(spec.key).alias("account_id"), F.explode(found).alias("_v")).select(
        F.lit(spec.table).alias("table_name"), "_v.rule", "account_id", "_v.column_name", "_v.value"
    )


def table_violations(df: DataFrame, spec: TableRules) -> DataFrame:
    """Every violation of a table's rules, in the common report shape.

    Row-level rules are checked in one pass; each unique key is one aggregate.
    """
    out = row_violations(df, spec)
    for rule in spec.rules:
        if isinstance(rule, Unique):
            out = out.unionByName(
                key_violations(df, rule.column).select(
                    F.lit(spec.table).alias("table_name"),
                    F.lit("primary_key").alias("rule"),
                    "account_id",
                    F.lit(rule.column).alias("column_name"),
                    F.col("rows").cast("string").alias("value"),
                )
            )
        elif not isinstance(rule, (NotNull, Domain, Range)):
            raise TypeError(f"unknown rule {rule!r}")
    return out


def customer_violations(customers_raw: DataFrame) -> DataFrame:
    """Every violation of the customers rules by the extract.

    Rows are checked as :func:`type_customers` types them, except the key, which counts
    delivered account ids.
    """
    typed = type_customers(customers_raw)
    return table_violations(typed, _customers_rules_without_key()).unionByName(
        key_violations(customers_raw, "account_id").select(
            F.lit("customers").alias("table_name"),
            F.lit("primary_key").alias("rule"),
            "account_id",
            F.lit("account_id").alias("column_name"),
            F.col("rows").cast("string").alias("value"),
        )
    )


def score_violations(scores: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Every violation of the rfm_scores rules, a customer profile per account included."""
    fk = foreign_key_violations(scores, customers_raw).select(
        F.lit("rfm_scores").alias("table_name"),
        F.lit("foreign_key").alias("rule"),
        "account_id",
        F.lit("account_id").alias("column_name"),
        F.lit(None).cast("string").alias("value"),
    )
    return table_violations(scores, RFM_SCORES_RULES).unionByName(fk)


def constraint_violations(customers_raw: DataFrame, scores: DataFrame) -> DataFrame:
    """Every violation of the customers and rfm_scores constraints, before either is written.

    An empty result means both tables may be written.
    """
    return customer_violations(customers_raw).unionByName(score_violations(scores, customers_raw))


def _customers_rules_without_key() -> TableRules:
    return TableRules(
        CUSTOMERS_RULES.table,
        CUSTOMERS_RULES.key,
        tuple(r for r in CUSTOMERS_RULES.rules if not isinstance(r, Unique)),
    )


def check_not_null(customers_raw: DataFrame) -> DataFrame:
    """Customer rows missing a required field after typing: account_id, column_name."""
    return not_null_violations(type_customers(customers_raw), "account_id", CUSTOMER_REQUIRED)


def check_primary_key(customers_raw: DataFrame) -> DataFrame:
    """Account ids on two or more extract rows, with their row count."""
    return key_violations(customers_raw, "account_id")


def check_domain(customers_raw: DataFrame) -> DataFrame:
    """Customer rows whose account type is outside the accepted list."""
    return domain_violations(type_customers(customers_raw), "account_id", "account_type", VALID_ACCOUNT_TYPES)


def check_range(customers_raw: DataFrame) -> DataFrame:
    """Customer rows whose age is a number outside 18 to 100."""
    return range_violations(type_customers(customers_raw), "account_id", "age", 18, 100)


def check_foreign_key(scores: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Scored accounts without a customer profile row."""
    return foreign_key_violations(scores, customers_raw)
