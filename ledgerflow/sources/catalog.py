"""The stored tables as tables of Spark's catalog, with declared columns and defaults.

An insert may leave out columns that have a default: the table fills them.  Parquet tables do not
enforce required columns, so these are marked in the column's comment, and the load jobs check them.

Jobs that replace a table write a new folder each time.  :func:`publish` lets the table's name lead to it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import CUSTOMERS_SCHEMA, RFM_SCORES_SCHEMA, TRANSACTIONS_SCHEMA

SCHEMAS = {"transactions": TRANSACTIONS_SCHEMA, "customers": CUSTOMERS_SCHEMA, "rfm_scores": RFM_SCORES_SCHEMA}
DEFAULTS = {"is_flagged": "0", "loaded_at": "current_timestamp()", "scored_at": "current_timestamp()"}
#: Columns that may be NULL besides those with a default.
OPTIONAL = frozenset(["merchant_category"])
_REQUIRED = "required"


def _declared(name: str) -> str:
    columns = []
    for field in SCHEMAS[name]:
        # Load and scoring times are points in time, whatever the session's time zone.
        kind = field.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        default = f" DEFAULT {DEFAULTS[field.name]}" if field.name in DEFAULTS else ""
        required = "" if field.name in DEFAULTS or field.name in OPTIONAL else f" COMMENT '{_REQUIRED}'"
        columns.append(f"{field.name} {kind}{default}{required}")
    return ", ".join(columns)


def create_tables(spark: SparkSession, database: str, names: Iterable[str] = tuple(SCHEMAS)) -> list[str]:
    """Create those of the stored tables that the database lacks, empty; returns their names.

    Existing tables keep their columns and rows.
    """
    missing = [name for name in names if not spark.catalog.tableExists(f"{database}.{name}")]
    for name in missing:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({_declared(name)}) USING parquet")
    return missing


def insert_rows(rows: DataFrame, table: str) -> None:
    """Insert rows by column name; columns that ``rows`` lacks get their default, or NULL."""
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)


def described_tables(spark: SparkSession, database: str, names: Iterable[str] = tuple(SCHEMAS)) -> DataFrame:
    """One row per column of the tables as they are, with the number of rows of its table."""
    parts = []
    for name in names:
        table = spark.table(f"{database}.{name}")
        columns = [
            (name, column.name, place, column.dataType, column.description == _REQUIRED, "CURRENT_DEFAULT" in field.metadata)
            for place, (column, field) in enumerate(zip(spark.catalog.listColumns(f"{database}.{name}"), table.schema, strict=True), 1)
        ]
        fields = "table_name string, column_name string, position int, data_type string, required boolean, has_default boolean"
        rows = table.agg(F.count(F.lit(1)).alias("n")).scalar()
        parts.append(spark.createDataFrame(columns, fields).withColumn("table_rows", rows))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


#: How the jobs write rejected rows.
REJECTS_FORMAT = {"source": "csv", "header": "true", "escape": '"', "multiLine": "true"}


def publish(spark: SparkSession, database: str, outputs: dict[str, str], source: str = "parquet", **options: str) -> None:
    """Let each table of ``outputs`` (name -> folder that a finished job wrote) read that folder from now on.

    A table changes in one step of the catalog: who reads it by name gets the earlier output before, and
    only the new one after.  Missing tables are created with the folder's columns.  No file is touched.
    """
    for name, folder in outputs.items():
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            location = folder.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
        else:
            columns = spark.read.format(source).options(**options).load(folder).schema
            spark.catalog.createTable(table, folder, source, columns, **options)
