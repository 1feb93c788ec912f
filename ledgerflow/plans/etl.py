"""Feed-side jobs over a data folder: profile, clean, audit and load the landed feed.

Each function takes a Spark session and the data folder holding the landing, feed-file,
stored-transaction and customer tables, and returns a DataFrame.  Functions whose names say
``run`` or ``write`` write below a warehouse folder; ``append_load``, ``reject_sink``,
``etl_load_runs`` and ``load_run_audit`` run those jobs into a new folder of the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, REASON_AMOUNT, REASON_DATE, REASON_TYPE, Rules
from ledgerflow.operators import cleansing, profiling
from ledgerflow.operators.lookups import not_stored
from ledgerflow.plans.lineage import run_folder, written
from ledgerflow.plans.load_runs import constraint_breaks, load_runs
from ledgerflow.sources import feed
from ledgerflow.schemas import REJECT_COLUMNS, TRANSACTIONS_SCHEMA
from ledgerflow.sources.journal import Journal
from ledgerflow.sources.tables import (
    DataFolder,
    append_rows,
    committed_snapshots,
    path_exists,
    publish_snapshot,
    read_csv_folder,
    run_id,
    with_defaults,
    write_csv_folder,
)


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines with the declared all-text schema and missing tokens as NULL."""
    return DataFolder(spark, data_dir).landed()


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first landed row of each transaction id in feed order, as delivered.

    Ids compare as exact text; every missing id (NULL, empty or a missing token) is one group.
    """
    return cleansing.keep_first(DataFolder(spark, data_dir).landed_raw(), key=cleansing.id_key())


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows, as delivered, that keep-first deduplication drops, with the kept position."""
    return cleansing.duplicate_rows(DataFolder(spark, data_dir).landed_raw(), key=cleansing.id_key())


def normalize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered type text, its normalised form and whether it is accepted."""
    return cleansing.type_mapping(DataFolder(spark, data_dir).landed_raw())


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered date text and the calendar date the format rules read from it."""
    return cleansing.date_mapping(DataFolder(spark, data_dir).landed_raw())


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered amount text, its signed cent amount and whether it is large."""
    return cleansing.amount_mapping(DataFolder(spark, data_dir).landed_raw())


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.tagged_batch(DataFolder(spark, data_dir).landed())


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.judged_batch(DataFolder(spark, data_dir).landed())


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean typed transactions of the landed feed, taken as one batch."""
    return cleansing.clean_rows(_tagged(spark, data_dir))


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows failing a rule, with delivered text and the first failing reason."""
    return cleansing.rejected_rows(_tagged(spark, data_dir))


def reject_invalid_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows whose normalised type is missing or not accepted, with the delivered type text."""
    return cleansing.rejects_for(_judged(spark, data_dir), REASON_TYPE, "transaction_type")


def reject_bad_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with an accepted type whose date is missing or unreadable."""
    return cleansing.rejects_for(_judged(spark, data_dir), REASON_DATE, "transaction_date")


def reject_null_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with valid type and date whose amount is missing or not a number."""
    return cleansing.rejects_for(_judged(spark, data_dir), REASON_AMOUNT, "amount")


def flag_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean transaction with its large-amount review flag."""
    clean = _judged(spark, data_dir).where("rejection_reason is null")
    return clean.select("transaction_id", F.col("_amount").alias("amount"), "is_flagged")


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed column with its position and read type, and the number of landed rows."""
    return profiling.profile_shape(DataFolder(spark, data_dir).landed())


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per feed column over all landed rows, repeats included."""
    return profiling.profile_nulls(DataFolder(spark, data_dir).landed())


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered type texts before normalisation, missing included."""
    return profiling.distinct_types(DataFolder(spark, data_dir).landed())


def etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row account of a batch run over the whole landed feed."""
    folder = DataFolder(spark, data_dir)
    return profiling.etl_audit(folder.landed(), folder.stored())


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per rejection reason (reasons without rows are absent)."""
    return profiling.rejection_counts(_judged(spark, data_dir))


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per delivery day and reason, with their share of the day's rows."""
    return profiling.reject_trend(_judged(spark, data_dir))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions per large-amount flag value, most frequent first."""
    return profiling.flag_counts(_judged(spark, data_dir).where("rejection_reason is null"))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest transaction date among clean transactions."""
    clean = _judged(spark, data_dir).where("rejection_reason is null")
    return profiling.date_range(clean.select(F.col("_date").alias("transaction_date")))


def split_large_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that reach the large-transaction threshold in one day by smaller transactions."""
    return profiling.split_large_amounts(clean_transactions(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: landed lines and how many end up duplicate, rejected or clean."""
    folder = DataFolder(spark, data_dir)
    return profiling.feed_file_audit(folder.landed(), folder.feed_files())


def source_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: distinct data lines and whether it may be processed or is empty."""
    folder = DataFolder(spark, data_dir)
    return feed.source_guard(folder.landed(), folder.feed_files())


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose header differs from the expected seven columns: missing, extra, reordered."""
    return feed.header_drift(DataFolder(spark, data_dir).feed_files())


def volume_drop_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's distinct lines against the file delivered before it, alerting on a drop over 5%."""
    folder = DataFolder(spark, data_dir)
    return feed.volume_drop_alert(folder.landed(), folder.feed_files())


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored transactions table, read with its declared schema."""
    return DataFolder(spark, data_dir).stored()


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the stored transactions table."""
    return profiling.table_row_count(DataFolder(spark, data_dir).stored())


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions per type, all statuses included."""
    return profiling.count_by_type(DataFolder(spark, data_dir).stored())


def completed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account, date and amount of stored transactions with status exactly COMPLETED."""
    from ledgerflow.operators.rfm import completed_transactions as completed

    return completed(DataFolder(spark, data_dir).stored())


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions flagged as large amounts, for review."""
    return profiling.flagged_transactions(DataFolder(spark, data_dir).stored())


def etl_post_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load verification of the stored table: total, rows per type, flagged rows."""
    return profiling.post_load_check(DataFolder(spark, data_dir).stored())


def rows_to_append(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Clean rows whose transaction id is not stored yet (a rerun yields none)."""
    return not_stored(clean, stored)


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the clean feed rows not stored yet, and returns them.

    The rows are validated first; if any breaks a constraint, nothing is written and the rows
    that would have been inserted are still returned.
    """
    table_dir = f"{run_folder(spark, 'append')}/transactions"
    return run_append(clean_transactions(spark, data_dir), DataFolder(spark, data_dir).stored(), table_dir).rows


@dataclass
class AppendResult:
    inserted: int
    violations: DataFrame  # (transaction_id, rule); empty when the write happened
    rows: DataFrame  # the clean rows that were not stored yet


def append_violations(rows: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """(transaction_id, rule) for each row the stored table's constraints refuse, plus columns in ``keep``."""
    status_ok = F.coalesce(F.col("status").isin(*rules.load.valid_statuses), F.lit(False))
    which = F.filter(
        F.array(
            F.when(F.col("transaction_id").isNull(), F.lit("not_null:transaction_id")),
            F.when(F.col("account_id").isNull(), F.lit("not_null:account_id")),
            F.when(~status_ok, F.lit("domain:status")),
        ),
        lambda x: x.isNotNull(),
    )
    return rows.where(constraint_breaks(rows, rules.load)).select(
        *keep, "transaction_id", F.explode(which).alias("rule")
    )


def run_append(
    clean: DataFrame, stored: DataFrame, table_dir: str, rules: Rules = DEFAULT_RULES, journal: Journal | None = None
) -> AppendResult:
    """Validate, then append the not-yet-stored clean rows with ``loaded_at`` = write time.

    Nothing is written when any row breaks a constraint.  Returns the inserted count, taken
    from the write itself; running again on the result inserts 0.  With a ``journal``, the rows are recorded
    there first.
    """
    clean = clean.persist()
    rows = written(rows_to_append(clean, stored), "rows-to-append")
    clean.unpersist()
    violations = append_violations(rows, rules)
    if not violations.isEmpty():
        return AppendResult(0, violations, rows)
    loaded = with_defaults(rows, TRANSACTIONS_SCHEMA, {"is_flagged": 0, "loaded_at": F.localtimestamp()})
    if journal is None:
        return AppendResult(append_rows(loaded, table_dir), violations, rows)
    run = journal.record({"rows": loaded})
    return AppendResult(append_recorded(journal, run, table_dir), violations, rows)


def append_recorded(journal: Journal, run: str, table_dir: str, resumed: bool = False) -> int:
    """Append the rows that a run recorded, and finish it; a resumed run skips those that are there.

    Returns how many were appended.
    """
    rows = journal.read("rows", run)
    if resumed and path_exists(journal.spark, table_dir):
        rows = not_stored(rows, journal.spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table_dir))
    appended = append_rows(rows, table_dir)
    journal.finish(run)
    return appended


def reject_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rejected rows as a header CSV folder and returns it, every column as text."""
    folder = write_rejects(spark, data_dir, run_folder(spark, "rejects"))
    return read_csv_folder(spark, folder, REJECT_COLUMNS)


def write_rejects(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the batch's rejects as a header CSV folder, a new snapshot of ``out_dir``.

    The latest snapshot replaces earlier output, also when it holds only a header; read it with
    :func:`read_rejects`.
    """
    return write_csv_folder(rejected_transactions(spark, data_dir), f"{out_dir.rstrip('/')}/snapshot={run_id()}")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejects of the latest :func:`write_rejects` into ``out_dir``, every column as text."""
    return read_csv_folder(spark, committed_snapshots(spark, out_dir)[-1], REJECT_COLUMNS)


def etl_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every delivered feed file in delivery order and returns the stored table after it.

    The runs' rejects and audit are written beside the appended rows.
    """
    return run_load_runs(spark, data_dir, run_folder(spark, "load-runs")).stored


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: the outcome of its load run and its line accounting."""
    return spark.read.parquet(run_load_runs(spark, data_dir, run_folder(spark, "load-runs")).runs_path)


@dataclass
class EtlRun:
    """What one batch run of the feed did."""

    profile: DataFrame  # missing values of each feed column in the landed rows
    audit: DataFrame  # one row: extracted, duplicates, rejects by reason, clean, flagged, inserted
    rejects_path: str  # the header CSV folder holding this run's rejects
    inserted: int
    violations: DataFrame  # (transaction_id, rule); non-empty means nothing was appended
    post_load: DataFrame  # (check, key, value) over the stored table after the run


def etl_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the landed feed as one batch, from the profile to the verified load, and returns the stored
    table after it.  A batch with any row that breaks a constraint appends nothing."""
    warehouse = run_folder(spark, "etl")
    run_etl(spark, data_dir, warehouse)
    return stored_with_appends(spark, data_dir, f"{warehouse}/transactions")


def stored_with_appends(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """The data folder's stored transactions plus the rows earlier runs appended."""
    stored = DataFolder(spark, data_dir).stored()
    if not path_exists(spark, table_dir):
        return stored
    return stored.unionByName(spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table_dir))


def run_etl(spark: SparkSession, data_dir: str, warehouse_dir: str, rules: Rules = DEFAULT_RULES) -> EtlRun:
    """Extract, guard, clean, write rejects, append validated rows, and verify the load.

    The landing table of ``data_dir`` is one batch.  Rejects go to a new snapshot of
    ``<warehouse>/rejected_transactions``; clean rows not stored yet are appended to
    ``<warehouse>/transactions`` unless a constraint is broken.  Rerunning appends nothing.
    """
    root = warehouse_dir.rstrip("/")
    table_dir = f"{root}/transactions"
    journal = resumed_journal(spark, root)
    landed = feed.require_rows(DataFolder(spark, data_dir).landed(), "landing table")
    tagged = cleansing.tagged_batch(landed, rules.feed, count_as="_landed").persist()
    rejects_path = write_csv_folder(cleansing.rejected_rows(tagged), f"{root}/rejected_transactions/snapshot={run_id()}")
    stored = stored_with_appends(spark, data_dir, table_dir)
    result = run_append(cleansing.clean_rows(tagged), stored, table_dir, rules, journal)
    counts = profiling.batch_counts(tagged).withColumn("inserted", F.lit(result.inserted).cast("long"))
    counts = written(counts, "batch-counts")
    tagged.unpersist()
    post_load = profiling.post_load_check(stored_with_appends(spark, data_dir, table_dir))
    return EtlRun(profiling.profile_nulls(landed), counts, rejects_path, result.inserted, result.violations, post_load)


@dataclass
class LoadRunsWrite:
    """What running every delivered file wrote."""

    appended: int  # rows appended to <warehouse>/transactions
    runs_path: str  # per-file outcome and counts
    rejects_path: str  # header CSV folder of every run's rejects with reasons
    stored: DataFrame  # the stored table after the runs


def run_load_runs(spark: SparkSession, data_dir: str, warehouse_dir: str, rules: Rules = DEFAULT_RULES) -> LoadRunsWrite:
    """Run every delivered feed file in delivery order and write the outcome.

    Appends the accepted rows to ``<warehouse>/transactions`` and writes the per-file audit and
    the rejects as new snapshots.  All three are recorded in the warehouse's journal before any is
    published, so a run that stops anywhere is finished by the next one as it was decided.  A file that an
    earlier run decided is not run again, and ids already stored are skipped, so a rerun appends nothing.
    """
    root = warehouse_dir.rstrip("/")
    folder = DataFolder(spark, data_dir)
    journal = resumed_journal(spark, root)
    feed_files = folder.feed_files()
    if audits := committed_snapshots(spark, f"{root}/load_runs"):
        feed_files = feed_files.join(spark.read.parquet(*audits).select("feed_file"), "feed_file", "left_anti")
    result = load_runs(folder.landed(), feed_files, stored_with_appends(spark, data_dir, f"{root}/transactions"), rules)
    run = journal.record({"rows": result.appended, "audit": result.runs, "rejects": result.rejects})
    result.release()
    appended, runs_path, rejects_path = publish_load(journal, run, root)
    return LoadRunsWrite(appended, runs_path, rejects_path, stored_with_appends(spark, data_dir, f"{root}/transactions"))


def publish_load(journal: Journal, run: str, root: str, resumed: bool = False) -> tuple[int, str, str]:
    """Publish what a load recorded: rejects, per-file audit and rows, in this order.

    Returns the number of rows appended and where the audit and the rejects are.
    """
    spark = journal.spark
    rejects = lambda folder: write_csv_folder(journal.read("rejects", run), folder)
    audit = lambda folder: journal.read("audit", run).write.parquet(folder)
    rejects_path = publish_snapshot(spark, f"{root}/load_run_rejects", run, rejects)
    runs_path = publish_snapshot(spark, f"{root}/load_runs", run, audit)
    return append_recorded(journal, run, f"{root}/transactions", resumed), runs_path, rejects_path


def resumed_journal(spark: SparkSession, root: str) -> Journal:
    """The warehouse's journal, after finishing the runs that stopped on the way."""
    journal = Journal(spark, root)
    for run in journal.runs(finished=False):
        if path_exists(spark, f"{root}/journal/run={run}/audit"):
            publish_load(journal, run, root, resumed=True)
        else:
            append_recorded(journal, run, f"{root}/transactions", resumed=True)
    return journal
