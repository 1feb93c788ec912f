"""Table folders: the landing, stored and profile tables of one data folder, and table writes.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).  Writes never
delete anything: appends add files (Spark's commit protocol publishes them atomically per
job), and a replaced table is a new snapshot folder ``<table>/snapshot=<run id>`` that readers
pick up once Spark has committed it (``_SUCCESS``).  Earlier snapshots stay for audit and can
be expired by a separate retention job.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.feed import (
    feed_scan,
    landing_scan,
    read_customers_raw,
    read_feed_files,
    read_stored_transactions,
)


@dataclass(frozen=True)
class DataFolder:
    """The tables of one data folder, read with their declared schemas."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def landed(self) -> DataFrame:
        return feed_scan(self.spark, self.path("transactions_raw"))

    def landed_raw(self) -> DataFrame:
        return landing_scan(self.spark, self.path("transactions_raw"))

    def feed_files(self) -> DataFrame:
        return read_feed_files(self.spark, self.path("feed_files"))

    def stored(self) -> DataFrame:
        return read_stored_transactions(self.spark, self.path("transactions_loaded"))

    def customers_raw(self) -> DataFrame:
        return read_customers_raw(self.spark, self.path("customers_raw"))


def run_id() -> str:
    """A sortable, unique id for one run: UTC time plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a storage fault raises instead of reading as absent."""
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def committed_snapshots(spark: SparkSession, table_dir: str) -> list[str]:
    """Snapshot folders of a table that Spark committed, oldest first."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(status.getPath().toString())
    return sorted(out)


def write_snapshot(df: DataFrame, table_dir: str, run: str | None = None) -> str:
    """Write ``df`` as a new snapshot of the table; returns the snapshot path."""
    target = f"{table_dir.rstrip('/')}/snapshot={run or run_id()}"
    df.write.mode("errorifexists").parquet(target)
    return target


def publish_snapshot(spark: SparkSession, table_dir: str, run: str, write) -> str:
    """The snapshot that a run publishes, by ``write(folder)`` unless an earlier attempt of the run did.

    An attempt that stopped before its commit is left alone and superseded.
    """
    done = [path for path in committed_snapshots(spark, table_dir) if f"/snapshot={run}." in path]
    if done:
        return done[-1]
    target = f"{table_dir.rstrip('/')}/snapshot={run}.{uuid.uuid4().hex[:8]}"
    write(target)
    return target


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The latest committed snapshot of a table, or None when it has none."""
    snaps = committed_snapshots(spark, table_dir)
    if not snaps:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snaps[-1])


def append_rows(df: DataFrame, table_dir: str) -> int:
    """Append rows to a table folder and return how many were written.

    The count is observed on the write itself, so it is the number of rows that the committed
    job wrote, not a recount of a plan whose inputs the write has just changed.
    """
    obs = Observation("append")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(table_dir)
    return int(obs.get["rows"])


def write_csv_folder(df: DataFrame, folder: str) -> str:
    """Write ``df`` as header CSV files in a new folder; returns the folder path.

    Every column is written as text.  An empty frame still yields a header-only file.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (
        text.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    return folder


def read_csv_folder(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """A folder of :func:`write_csv_folder` read back, every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).csv(folder, header=True, escape='"', multiLine=True)


def _batch_parts(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Committed part folder per micro-batch id (the first committed attempt wins)."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return {}
    parts: dict[int, str] = {}
    for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        if not fs.exists(status.getPath().suffix("/_SUCCESS")):
            continue
        batch = int(name[len("batch="):].split(".")[0])
        parts.setdefault(batch, status.getPath().toString())
    return parts


def write_batch_part(df: DataFrame, table_dir: str, batch_id: int) -> bool:
    """Write one micro-batch's rows as a part of a table, once.

    A replayed batch (after a restart) finds its committed part and writes nothing, so the
    table never holds a batch twice; an attempt that died before committing is ignored by
    readers and superseded by a fresh attempt folder.
    """
    spark = df.sparkSession
    if batch_id in _batch_parts(spark, table_dir):
        return False
    target = f"{table_dir.rstrip('/')}/batch={batch_id:012d}.{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return True


def read_batch_parts(
    spark: SparkSession, table_dir: str, schema, before: int | None = None
) -> DataFrame:
    """The committed parts of a batch-written table (optionally only batches before one)."""
    parts = _batch_parts(spark, table_dir)
    paths = [p for b, p in sorted(parts.items()) if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def with_defaults(df: DataFrame, schema, defaults: dict) -> DataFrame:
    """Add the table columns ``df`` lacks, from ``defaults`` (values or Columns), in table order.

    Columns without a default come back NULL; columns ``df`` has are kept as they are.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            expr = value if isinstance(value, Column) else F.lit(value)
            cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def create_tables(
    spark: SparkSession, warehouse_dir: str, tables: dict, appended: Sequence[str] = ("transactions",)
) -> dict[str, str]:
    """Create each table of ``tables`` (name -> schema) under the warehouse if it is absent.

    Creating writes an empty table with the declared schema, so readers see the columns before
    the first load: for tables in ``appended`` into the folder that appends add files to, for
    replaced tables as a first committed snapshot.
    """
    created = {}
    for name, schema in tables.items():
        table_dir = f"{warehouse_dir.rstrip('/')}/{name}"
        if name in appended:
            if not path_exists(spark, table_dir):
                spark.createDataFrame([], schema).write.parquet(table_dir)
                created[name] = table_dir
            continue
        if committed_snapshots(spark, table_dir):
            continue
        created[name] = write_snapshot(spark.createDataFrame([], schema), table_dir, "00000000T000000000000-empty")
    return created
