"""The customer master: one valid profile per account out of the delivered extract.

The extract repeats accounts, sometimes with different details, and holds values that the
customers table refuses.  Rows that cannot be used are quarantined as delivered, with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import MISSING_TOKENS, VALID_ACCOUNT_TYPES
from ledgerflow.functions.text import strip_space
from ledgerflow.operators.constraints import CUSTOMER_TEXT, CUSTOMERS_RULES, table_violations, type_customers
from ledgerflow.plans import etl_sql
from ledgerflow.plans.lineage import run_folder, written
from ledgerflow.plans.segmentation import replace_if_valid
from ledgerflow.sources.tables import DataFolder, write_snapshot

LEAST_AGE, GREATEST_AGE = 18, 100


def judged_profiles(raw: DataFrame) -> DataFrame:
    """The delivered rows with ``profile``, their cleaned fields, and ``reason``, NULL if valid.

    Fields are typed as for the customers table; province and account type are also trimmed and
    upper-cased.
    """
    def code(c: str) -> F.Column:
        text = F.upper(strip_space(F.col(c)))
        return F.when(text != "", text).alias(c)

    delivered = raw.select(*CUSTOMER_TEXT, F.struct(*CUSTOMER_TEXT).alias("_delivered"))
    typed = type_customers(delivered, keep=("_delivered",))
    cleaned = typed.withColumns({"province": code("province"), "account_type": code("account_type")})
    missing = F.lit(False)
    for c in CUSTOMER_TEXT:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(missing, "missing_field")
        .when(~F.col("age").between(LEAST_AGE, GREATEST_AGE), "age_out_of_range")
        .when(~F.col("account_type").isin(*VALID_ACCOUNT_TYPES), "unknown_account_type")
    )
    return cleaned.select("_delivered.*", F.struct(*CUSTOMER_TEXT).alias("profile"), reason.alias("reason"))


@dataclass
class CustomerMaster:
    profiles: DataFrame  # one valid profile per account
    quarantine: DataFrame  # the other delivered rows, with the reason
    violations: DataFrame  # breaks of the customers rules; empty when the table was replaced
    written: dict[str, str]  # table name -> snapshot path


def run_customer_master(spark: SparkSession, data_dir: str, warehouse_dir: str) -> CustomerMaster:
    """Replace ``<warehouse>/customers`` by the valid profiles and quarantine the other rows.

    Equal valid rows count once.  An account whose valid rows differ gets no profile, because
    nothing tells which row is newer.  The least and the greatest profile of an account show
    whether all are equal, so an account on many rows is never gathered in one task.
    """
    judged = judged_profiles(DataFolder(spark, data_dir).customers_raw())
    valid = judged.where("reason is null")
    accounts = written(
        valid.groupBy("account_id").agg(F.min("profile").alias("least"), F.max("profile").alias("greatest")),
        "accounts",
    )
    agrees = F.col("least") == F.col("greatest")
    profiles = accounts.where(agrees).select("least.*")
    conflicting = accounts.where(~agrees).select("account_id")
    quarantine = judged.where("reason is not null").unionByName(
        valid.join(conflicting, "account_id", "left_semi").withColumn("reason", F.lit("conflicting_profiles"))
    )
    quarantine = quarantine.select(*CUSTOMER_TEXT, "reason")
    path = write_snapshot(quarantine, f"{warehouse_dir.rstrip('/')}/customer_quarantine")
    violations = table_violations(profiles, CUSTOMERS_RULES)
    found = replace_if_valid({"customers": profiles}, violations, warehouse_dir, "customers")
    return CustomerMaster(profiles, spark.read.schema(quarantine.schema).parquet(path), *found)


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the customers table by one valid profile per account and returns the profiles."""
    return run_customer_master(spark, data_dir, run_folder(spark, "customer-master")).profiles


_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _trimmed(column: str) -> str:
    return f"regexp_replace({column}, '{etl_sql.EDGE_SPACE}', '', 'g')"


#: What :func:`customer_master` returns, in DuckDB's dialect.
CUSTOMER_MASTER_SQL = f"""
WITH present AS (
  SELECT {", ".join(f"CASE WHEN {c} NOT IN ('', {_TOKENS}) THEN {c} END AS {c}" for c in CUSTOMER_TEXT)}
  FROM customers_raw
),
cleaned AS (
  SELECT DISTINCT account_id, full_name,
    CASE WHEN regexp_full_match({_trimmed("age")}, '[+-]?[0-9]+')
         THEN try_cast({_trimmed("age")} AS INTEGER) END AS age,
    upper({_trimmed("province")}) AS province,
    CASE WHEN regexp_full_match(customer_since, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(customer_since, '%Y-%m-%d')::DATE END AS customer_since,
    upper({_trimmed("account_type")}) AS account_type
  FROM present
),
valid AS (
  SELECT * FROM cleaned
  WHERE account_id IS NOT NULL AND full_name IS NOT NULL AND province <> '' AND customer_since IS NOT NULL
    AND age BETWEEN {LEAST_AGE} AND {GREATEST_AGE} AND account_type IN {VALID_ACCOUNT_TYPES}
)
SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY account_id) = 1
"""
