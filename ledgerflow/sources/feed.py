"""Reading landed feed lines and the feed-file register, with the guards a load needs.

The landing table holds one row per data line of a delivered CSV feed file, every field still
text.  Columns are bound by name against a declared schema, never inferred, and the feed's
missing-value tokens become NULL at the scan so that every later rule sees one notion of
"missing".
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.config import FEED_COLUMNS, MISSING_TOKENS
from ledgerflow.functions.text import missing_to_null
from ledgerflow.plans.lineage import written
from ledgerflow.schemas import (
    CUSTOMERS_RAW_SCHEMA,
    FEED_FILES_SCHEMA,
    LANDING_SCHEMA,
    TRANSACTIONS_SCHEMA,
)


class EmptySourceError(ValueError):
    """A source exists but holds no data rows."""


def _read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet read with a declared schema (bound by column name); missing path raises."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def map_missing_tokens(df: DataFrame, columns=FEED_COLUMNS, tokens=MISSING_TOKENS) -> DataFrame:
    """Replace the missing-value tokens in the given text columns by NULL."""
    return df.withColumns({c: missing_to_null(c, tokens) for c in columns})


def feed_scan(spark: SparkSession, path: str, tokens=MISSING_TOKENS) -> DataFrame:
    """Landed feed lines with the declared all-text schema and missing tokens as NULL.

    One row per landed row, repeats included; values other than the tokens are kept exactly.
    Raises ``FileNotFoundError`` when the source path does not exist.
    """
    return map_missing_tokens(_read_declared(spark, path, LANDING_SCHEMA), FEED_COLUMNS, tokens)


def landing_scan(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed lines exactly as delivered: the declared all-text schema, no token mapping."""
    return _read_declared(spark, path, LANDING_SCHEMA)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The register of delivered feed files: name, delivery time and header names."""
    return _read_declared(spark, path, FEED_FILES_SCHEMA)


def read_stored_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The stored transactions table."""
    return _read_declared(spark, path, TRANSACTIONS_SCHEMA)


def read_customers_raw(spark: SparkSession, path: str) -> DataFrame:
    """The customer profile extract, every field as delivered text."""
    return _read_declared(spark, path, CUSTOMERS_RAW_SCHEMA)


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in a folder that are not empty, with their place.

    ``_split`` is where the part of the file that one task reads begins.  A part is read in file order,
    so its lines have consecutive ids, the same ones whenever these files are read in this session.
    """
    return spark.read.text(folder).where(F.trim("value") != "").select(
        "value",
        F.col("_metadata.file_name").alias("feed_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_rid"),
    )


def _file_parts(lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One row per part of a file: its first id, the lines before it, and the file's header if registered."""
    parts = lines.groupBy("feed_file", "_split").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("feed_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    return parts.select("feed_file", "_split", "_first", before).join(
        feed_files.select("feed_file", "header"), "feed_file", "left"
    )


def read_feed_csv(spark: SparkSession, folder: str, feed_files: DataFrame) -> DataFrame:
    """Delivered feed CSV files in ``folder`` as landed lines, bound by each file's header.

    The folder is read as lines of text, and each line's fields are bound by name to the header that
    the register ``feed_files`` records for its file: a reordered file reads correctly, a renamed or
    missing column comes back NULL and an extra column is ignored.  Files that are not registered
    are left out, and a registered file that is not there has no lines.  A file whose real header differs
    from its registered one stops the read.  Missing-value tokens become NULL.

    Adds ``feed_file`` (the file name), ``line_no`` (the data line within the file) and ``received_at`` (the
    file's modification time), in the landing schema.  A first pass counts the lines of each part of a
    file, so no file is ever gathered in one task.  Files must not hold quoted line breaks (each
    line is one record).  Raises ``FileNotFoundError`` for a missing folder.
    """
    widest = feed_files.agg(F.max(F.size("header"))).first()[0]
    if widest is None:
        raise EmptySourceError(f"{folder}: the register lists no feed files")
    try:
        lines = _text_lines(spark, folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(folder) from exc
        raise
    # Saved, so that its size decides whether it is sent to all tasks.
    parts = written(_file_parts(lines, feed_files), "file-parts")
    names = [f"_{k}" for k in range(widest)]
    fields = F.from_csv("value", ", ".join(f"{name} string" for name in names), {"escape": '"'})
    rows = lines.join(parts, ["feed_file", "_split"], "left").withColumn("_fields", fields)
    rows = rows.withColumn("_fields", F.array(*[F.col("_fields")[name] for name in names]))
    line_no = F.col("_before") + F.col("_rid") - F.col("_first")
    same = F.slice("_fields", F.lit(1), F.size("header")) == F.col("header")
    fail = lambda reason: F.raise_error(F.concat(F.col("feed_file"), F.lit(f": {reason}"))).cast("boolean")
    is_data = (
        # Settings that cut files into parts were changed between the two passes.
        F.when(F.col("_first").isNull(), fail("read in other parts than counted"))
        .when(F.col("header").isNull(), False)
        .when(line_no > 0, True)
        .when(same, False)
        .otherwise(fail("the header is not the registered one"))
    )
    found = rows.where(is_data).select(
        *[F.try_element_at("_fields", F.nullif(F.array_position("header", c), F.lit(0)).cast("int")).alias(c) for c in FEED_COLUMNS],
        "feed_file",
        line_no.cast("long").alias("line_no"),
        "received_at",
    )
    return map_missing_tokens(found.select(*[f.name for f in LANDING_SCHEMA.fields]))


def require_rows(df: DataFrame, what: str = "source") -> DataFrame:
    """Fail loudly when a source has no data rows; returns the frame unchanged otherwise."""
    if df.isEmpty():
        raise EmptySourceError(f"{what} has no data rows")
    return df


def file_line_counts(landed: DataFrame) -> DataFrame:
    """Distinct data lines per landed file (a file landed twice is counted once).

    Every task marks the lines that it sees in words of 64 bits, so that only these are shuffled.
    """
    marks = F.expr("bit_or(shiftleft(1L, cast(line_no & 63 as int)))")
    words = landed.groupBy("feed_file", F.shiftright("line_no", 6).alias("_word")).agg(marks.alias("_marks"))
    return words.groupBy("feed_file").agg(F.coalesce(F.sum(F.bit_count("_marks")), F.lit(0)).alias("data_lines"))


def source_guard(landed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per delivered file: its distinct data lines and whether it may be processed.

    ``ok`` for a file with data lines, ``empty`` for a header-only file, and ``unlisted`` for
    landed lines whose file is missing from the register.
    """
    lines = file_line_counts(landed)
    listed = feed_files.select("feed_file").join(lines, "feed_file", "left").select(
        "feed_file",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
    )
    listed = listed.withColumn(
        "outcome", F.when(F.col("data_lines") == 0, F.lit("empty")).otherwise(F.lit("ok"))
    )
    unlisted = lines.join(feed_files.select("feed_file"), "feed_file", "left_anti").select(
        "feed_file", F.col("data_lines").cast("long"), F.lit("unlisted").alias("outcome")
    )
    return listed.unionByName(unlisted)


def header_drift(feed_files: DataFrame, expected=FEED_COLUMNS) -> DataFrame:
    """Feed files whose header differs from the expected column list in any way.

    ``missing_columns`` and ``extra_columns`` are sorted and free of repeats; ``reordered`` is
    true when the header holds exactly the expected names in another order.
    """
    exp = F.array(*[F.lit(c) for c in expected])
    header = F.col("header")
    missing = F.array_sort(F.array_distinct(F.array_except(exp, header)))
    extra = F.array_sort(F.array_distinct(F.array_except(header, exp)))
    same_set = (F.size(missing) == 0) & (F.size(extra) == 0) & (F.size(header) == len(expected))
    return (
        feed_files.select("feed_file", header)
        .where(~F.coalesce(header == exp, F.lit(False)))
        .select(
            "feed_file",
            missing.alias("missing_columns"),
            extra.alias("extra_columns"),
            same_set.alias("reordered"),
        )
    )


def header_accepted(feed_files: DataFrame, expected=FEED_COLUMNS) -> DataFrame:
    """feed_file plus ``header_ok``: the header is exactly the expected names, in any order."""
    exp = F.array(*[F.lit(c) for c in expected])
    ok = (F.size("header") == len(expected)) & (
        F.array_sort("header") == F.array_sort(exp)
    )
    return feed_files.select("feed_file", "delivered_at", F.coalesce(ok, F.lit(False)).alias("header_ok"))


def volume_drop_alert(landed: DataFrame, feed_files: DataFrame, drop_pct: int = 5) -> DataFrame:
    """Compare each file's distinct lines with the file delivered just before it.

    The comparison runs over the file register (one row per file, not per line), so the
    delivery-ordered window holds file metadata only.
    """
    lines = file_line_counts(landed)
    per_file = feed_files.select("feed_file", "delivered_at").join(lines, "feed_file", "left")
    per_file = per_file.withColumn("lines", F.coalesce("data_lines", F.lit(0)).cast("long"))
    order = Window.orderBy("delivered_at", "feed_file")
    prev = F.lag("lines").over(order)
    return per_file.select(
        "feed_file",
        "delivered_at",
        "lines",
        prev.alias("previous_lines"),
    ).select(
        "feed_file",
        "delivered_at",
        "lines",
        "previous_lines",
        F.when(
            F.col("previous_lines") > 0,
            100.0 * (F.col("lines") - F.col("previous_lines")) / F.col("previous_lines"),
        ).alias("change_pct"),
        # lines < (1 - drop) * previous, compared exactly in integers.
        F.coalesce(
            F.col("lines") * 100 < F.col("previous_lines") * (100 - drop_pct), F.lit(False)
        ).alias("alert"),
    )
