"""Daily loads: every delivered feed file as one run, in delivery order, into the stored table.

A run takes its file's lines (a line landed twice counts once), refuses an empty file or a
drifted header, cleans the lines within the file, skips transaction ids already stored (by
the table or an earlier run) and refuses the whole file when a remaining row breaks the stored
table's constraints (missing id or account, status outside the list).

Run-by-run execution would be one Spark job chain per file.  The outcome is instead computed
set-based, in a few jobs whatever the number of files:

1. all files are cleaned at once (keep-first per file, the feed rules);
2. a file without constraint-breaking candidates is accepted as soon as it is eligible;
3. a file with such candidates is accepted only if each candidate's id was stored earlier by
   an accepted file; this depends on earlier files only, so iterating "accept what is
   justified by the files accepted so far" from "no suspect file accepted" reaches the
   sequential answer after at most (longest chain of such dependencies + 1) rounds over the
   small set of candidate rows;
4. each new id is stored from its earliest accepted file (``min``, a combinable aggregate).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LoadRules, Rules
from ledgerflow.operators.cleansing import clean_rows, keep_first, rejected_rows, tag_rows
from ledgerflow.operators.lookups import not_stored
from ledgerflow.plans.lineage import cut_lineage
from ledgerflow.sources.feed import file_line_counts, header_accepted
from ledgerflow.schemas import CLEAN_COLUMNS

_ORDER = ("delivered_at", "feed_file")


def constraint_breaks(rows: DataFrame, rules: LoadRules = DEFAULT_RULES.load) -> F.Column:
    """True for a row the stored table would refuse: missing id or account, bad status."""
    status_ok = F.coalesce(F.col("status").isin(*rules.valid_statuses), F.lit(False))
    return F.col("transaction_id").isNull() | F.col("account_id").isNull() | ~status_ok


@dataclass
class LoadRunResult:
    """Outcome of loading every delivered file."""

    stored: DataFrame  # the final stored table
    appended: DataFrame  # rows appended by accepted runs
    runs: DataFrame  # per-file audit: outcome and counts
    rejects: DataFrame  # per-file rejected rows with reasons
    judged: DataFrame  # the first line of each id in each file, typed, with its rejection reason
    fresh: DataFrame  # clean lines of files with a sound header whose id the stored table lacks
    origins: DataFrame  # every appended row as delivered, with its file and the file's delivery
    cached: tuple[DataFrame, ...] = ()  # what the frames above share

    def release(self) -> None:
        """Free the cached steps, once the frames have been written."""
        for df in self.cached:
            df.unpersist()


def _refused_files(suspects: DataFrame, fresh: DataFrame, eligible: DataFrame) -> DataFrame:
    """Files refused for constraint violations, by fixed-point iteration over suspect files.

    A suspect file is accepted when every candidate violation's id was stored earlier by an
    accepted file.  Starting from "no suspect file accepted", each round accepts what the
    files accepted so far justify; the refused set only shrinks, and it stops changing after
    at most (longest chain of dependencies + 1) rounds.
    """
    suspect_ids = suspects.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    occurrences = cut_lineage(
        fresh.join(suspect_ids, "transaction_id", "left_semi").select(
            "transaction_id", F.struct(*_ORDER).alias("_at")
        )
    )
    suspect_files = suspects.select(*_ORDER).distinct()
    clean_files = eligible.join(suspect_files, list(_ORDER), "left_anti").select(
        F.struct(*_ORDER).alias("_at")
    )
    refused = suspect_files
    previous = -1
    while True:
        accepted_at = suspect_files.join(refused, list(_ORDER), "left_anti").select(
            F.struct(*_ORDER).alias("_at")
        )
        accepted_all = clean_files.unionByName(accepted_at)
        # Earliest accepted file that holds each suspect id as a fresh clean row.
        first_store = occurrences.join(accepted_all, "_at", "inner").groupBy("transaction_id").agg(
            F.min("_at").alias("_first")
        )
        judged = suspects.join(first_store, "transaction_id", "left").withColumn(
            "_excused",
            F.col("_first").isNotNull() & (F.col("_first") < F.struct(*[F.col(c) for c in _ORDER])),
        )
        refused = cut_lineage(judged.where(~F.col("_excused")).select(*_ORDER).distinct())
        count = refused.count()
        if count == previous:
            return refused
        previous = count


def load_runs(
    landed: DataFrame,
    feed_files: DataFrame,
    stored: DataFrame,
    rules: Rules = DEFAULT_RULES,
    loaded_at=None,
) -> LoadRunResult:
    """Outcome of running every feed file, in delivery order, against the stored table."""
    files = header_accepted(feed_files, rules.load.expected_header)
    # Distinct lines per file: a line that landed twice counts once.
    per_file = file_line_counts(landed).withColumnRenamed("data_lines", "_lines")
    # One row per delivered file, read by every step below: kept once it is first computed.
    files = (
        files.join(per_file, "feed_file", "left")
        .withColumn("_lines", F.coalesce("_lines", F.lit(0)).cast("long"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    eligible = files.where(F.col("header_ok") & (F.col("_lines") > 0)).select(*_ORDER)

    # Both feed several consumers (fresh rows, counts and rejects; candidates, occurrences,
    # appended rows), so each is computed once.
    # Copies of a landed line share its id and line number, so keep-first within the file
    # also keeps exactly one copy of each line.
    tagged = tag_rows(keep_first(landed.drop("received_at"), order=("line_no",), scope=("feed_file",)), rules.feed)
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    clean = clean_rows(tagged, keep=("feed_file",)).join(eligible, "feed_file", "inner")
    # Ids begin alike; rows are sorted by a hash first, once for the stored ids and for the earliest file.
    of_id = F.xxhash64("transaction_id")
    id_key = ["_hash", "transaction_id"]
    hashed = not_stored(clean.withColumn("_hash", of_id), stored.withColumn("_hash", of_id), id_key)
    hashed = hashed.persist(StorageLevel.MEMORY_AND_DISK)
    fresh = hashed.drop("_hash")
    breaks = constraint_breaks(fresh, rules.load)

    # Candidate violations and where their ids occur among eligible files: small sets.
    suspects = fresh.where(breaks).select("transaction_id", *_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
    if suspects.isEmpty():
        refused = suspects.select(*_ORDER)
    else:
        refused = _refused_files(suspects, fresh, eligible)

    accepted = eligible.join(refused, list(_ORDER), "left_anti")
    # A file has one row per id, so the least row is that of the earliest file.
    row = F.struct(*_ORDER, *[c for c in CLEAN_COLUMNS if c != "transaction_id"])
    first = hashed.join(accepted, list(_ORDER), "left_semi").groupBy(*id_key).agg(F.min(row).alias("_r"))
    delivered = first.select("transaction_id", "_r.*")
    appended = delivered.select(*CLEAN_COLUMNS)
    stamp = F.localtimestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz")
    appended = appended.withColumn("loaded_at", stamp)
    final = stored.unionByName(appended)

    status = (
        F.when(~F.col("header_ok"), F.lit("refused_header"))
        .when(F.col("_lines") == 0, F.lit("refused_empty"))
        .when(F.col("_refused"), F.lit("refused_constraint"))
        .otherwise(F.lit("loaded"))
    )
    reason = F.col("rejection_reason")
    counts = tagged.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(reason == "invalid_transaction_type").alias("rejected_type"),
        F.count_if(reason == "unparseable_date").alias("rejected_date"),
        F.count_if(reason == "null_amount").alias("rejected_amount"),
        F.count_if(reason.isNull()).alias("clean"),
    )
    fresh_counts = fresh.groupBy("feed_file").agg(F.count(F.lit(1)).alias("fresh"))
    runs = (
        files.join(refused.select("feed_file", F.lit(True).alias("_refused")), "feed_file", "left")
        .withColumn("_refused", F.coalesce("_refused", F.lit(False)))
        .join(counts, "feed_file", "left")
        .join(fresh_counts, "feed_file", "left")
        .select(
            "feed_file",
            "delivered_at",
            status.alias("outcome"),
            F.col("_lines").alias("lines"),
            (F.col("_lines") - F.coalesce("_kept", F.lit(0))).alias("duplicates"),
            F.coalesce("rejected_type", F.lit(0)).alias("rejected_type"),
            F.coalesce("rejected_date", F.lit(0)).alias("rejected_date"),
            F.coalesce("rejected_amount", F.lit(0)).alias("rejected_amount"),
            F.coalesce("clean", F.lit(0)).alias("clean"),
            (F.coalesce("clean", F.lit(0)) - F.coalesce("fresh", F.lit(0))).alias("skipped_stored"),
        )
    )
    rejects = rejected_rows(tagged).join(files.where("header_ok").select("feed_file"), "feed_file", "left_semi")
    return LoadRunResult(final, appended, runs, rejects, tagged, fresh, delivered, cached=(suspects, hashed, tagged, files))
