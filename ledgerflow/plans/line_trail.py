"""After the load: what became of every delivered line, and what can be saved of refused files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, Rules
from ledgerflow.operators.cleansing import clean_rows, keep_first, tag_rows
from ledgerflow.operators.lookups import not_stored
from ledgerflow.plans.etl import append_recorded, append_violations, resumed_journal, run_load_runs
from ledgerflow.plans.lineage import run_folder, written
from ledgerflow.plans.load_runs import LoadRunResult, constraint_breaks, load_runs
from ledgerflow.schemas import CLEAN_COLUMNS
from ledgerflow.sources.feed import header_accepted
from ledgerflow.sources.tables import DataFolder, committed_snapshots, write_snapshot

_ORDER = ("delivered_at", "feed_file")


def line_outcomes(landed: DataFrame, feed_files: DataFrame, result: LoadRunResult, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per landed line: feed_file, line_no, transaction_id, outcome, stored_file and stored_line.

    The outcome is the first that applies: ``unlisted`` (the register lacks the file), ``refused_header``,
    ``duplicate`` (of an earlier line of the file), the rejection reason, ``already_stored``,
    ``violation`` (of a constraint, which refuses the file), ``held_back`` (by another line's violation) or
    ``stored``.  ``stored_file`` and ``stored_line`` name the line that supplied the stored transaction of this
    id, if the load did.
    """
    files = header_accepted(feed_files, rules.load.expected_header).select("feed_file", "delivered_at", "header_ok")
    files = files.join(result.runs.select("feed_file", "outcome"), "feed_file", "left")
    place = ["feed_file", "line_no"]
    kept = result.judged.select(*place, "rejection_reason", constraint_breaks(result.judged, rules.load).alias("breaks"), F.lit(True).alias("first"))
    # A line without an id is never stored, so it needs no look at the stored table.
    fresh = result.fresh.select("feed_file", "transaction_id", F.lit(True).alias("fresh"))
    at = F.struct(*_ORDER).alias("stored_at")
    origins = result.origins.select("transaction_id", *_ORDER).join(result.judged.select(*place, "transaction_id"), ["feed_file", "transaction_id"])
    origins = origins.select("transaction_id", at, F.col("feed_file").alias("stored_file"), F.col("line_no").alias("stored_line"))
    lines = landed.select(*place, "transaction_id").distinct()
    lines = lines.join(kept, place, "left").join(files, "feed_file", "left").join(fresh, ["feed_file", "transaction_id"], "left")
    lines = lines.join(origins, "transaction_id", "left")
    stored_before = F.col("transaction_id").isNotNull() & (
        F.col("fresh").isNull() | F.coalesce(F.col("stored_at") < F.struct("delivered_at", "feed_file"), F.lit(False))
    )
    outcome = (
        F.when(F.col("header_ok").isNull(), "unlisted")
        .when(~F.col("header_ok"), "refused_header")
        .when(F.col("first").isNull(), "duplicate")
        .when(F.col("rejection_reason").isNotNull(), F.col("rejection_reason"))
        .when(stored_before, "already_stored")
        .when(F.col("breaks"), "violation")
        .when(F.col("outcome") == "refused_constraint", "held_back")
        .otherwise("stored")
    )
    return lines.select(*place, "transaction_id", outcome.alias("outcome"), "stored_file", "stored_line")


def feed_line_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the load did with every delivered line, and which line supplied the stored transaction."""
    folder = DataFolder(spark, data_dir)
    result = load_runs(folder.landed(), folder.feed_files(), folder.stored())
    trail = written(line_outcomes(folder.landed(), folder.feed_files(), result), "line-trail")
    result.release()
    return trail


@dataclass
class Recovery:
    """What a second look at refused files gave."""

    rows: DataFrame  # rows to append, with the file they come from
    quarantine: DataFrame  # feed_file, line_no and rule of every bad line
    left_out: DataFrame  # refused files that stay out, with the reason


def recover_lines(
    landed: DataFrame, feed_files: DataFrame, outcomes: DataFrame, stored: DataFrame, rules: Rules = DEFAULT_RULES
) -> Recovery:
    """The good lines of files that ``outcomes`` (feed_file, outcome) says were refused.

    Taken up are files with a violation, and files whose header has all expected columns and others
    besides.  Their clean rows whose id is not stored are good unless they break a constraint; of several
    with one id the earliest file's counts, and makes later ones superfluous, bad or not.
    """
    expected = F.array(*[F.lit(c) for c in sorted(rules.load.expected_header)])
    has_all = F.array_sort(F.filter("header", lambda c: F.array_contains(expected, c))) == expected
    refused = feed_files.join(outcomes.select("feed_file", "outcome"), "feed_file").where("outcome <> 'loaded'")
    taken = (F.col("outcome") == "refused_constraint") | ((F.col("outcome") == "refused_header") & has_all)
    # The register has one row per file: sent to the landed lines, it spares their shuffle.
    lines = landed.drop("received_at").join(F.broadcast(refused.where(taken).select(*_ORDER)), "feed_file")
    judged = tag_rows(keep_first(lines, order=("line_no",), scope=("feed_file",)), rules.feed)
    clean = written(clean_rows(judged, keep=("line_no", *_ORDER)), "refused-lines")
    fresh = written(not_stored(clean, stored), "recovered-lines")
    breaks = constraint_breaks(fresh, rules.load)
    first = fresh.where(~breaks).groupBy("transaction_id").agg(
        F.min_by(F.struct(*CLEAN_COLUMNS), F.struct(*_ORDER)).alias("_row"), F.min(F.struct(*_ORDER)).alias("_at")
    )
    bad = fresh.where(breaks).join(first.select("transaction_id", "_at"), "transaction_id", "left")
    bad = bad.where(F.col("_at").isNull() | (F.col("_at") > F.struct(*_ORDER)))
    quarantine = append_violations(bad, rules, keep=("feed_file", "line_no"))
    return Recovery(
        first.select("_row.*", F.col("_at.feed_file").alias("recovered_from")), quarantine, refused.where(~taken).select("feed_file", "outcome")
    )


def run_recovery(spark: SparkSession, data_dir: str, warehouse_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Load all files, then append the good lines of refused ones to ``<warehouse>/transactions``.

    Writes the quarantined lines and the files that stay out as new snapshots.  Returns the stored table
    with ``recovered_from``, the file of each row that this run recovered.  A rerun appends nothing.
    """
    root = warehouse_dir.rstrip("/")
    folder = DataFolder(spark, data_dir)
    before = run_load_runs(spark, data_dir, root, rules).stored
    outcomes = spark.read.parquet(*committed_snapshots(spark, f"{root}/load_runs"))
    found = recover_lines(folder.landed(), folder.feed_files(), outcomes, before, rules)
    rows = written(found.rows.withColumn("loaded_at", F.localtimestamp()), "recovered-rows")
    write_snapshot(found.quarantine, f"{root}/quarantined_lines")
    write_snapshot(found.left_out, f"{root}/refused_files")
    journal = resumed_journal(spark, root)
    append_recorded(journal, journal.record({"rows": rows.drop("recovered_from")}), f"{root}/transactions")
    # ``before`` reads the files that were there before, and no recovered id was among them: the two parts make
    # up the stored table without a look at every id.
    recovered = rows.select(*before.columns, "recovered_from")
    return before.withColumn("recovered_from", F.lit(None).cast("string")).unionByName(recovered)


def recover_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the good lines of refused files and returns the stored table with the file of each such row."""
    return run_recovery(spark, data_dir, run_folder(spark, "recovery"))
