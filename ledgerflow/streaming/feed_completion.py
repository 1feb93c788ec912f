"""Release each feed file once all the lines that its sender announced have landed.

A file's lines may land in any number of pieces, in any order and more than once.  The stream
keeps the (file, line number) pairs it has seen in Spark's state store, so a line counts once;
that state grows with the lines of the feed.  Each micro-batch adds its new lines to the counts
per file and releases the announced files that have become complete.

Both are written as parts keyed by the micro-batch, which a replay after a restart finds and
skips: no release is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.tables import read_batch_parts, write_batch_part
from ledgerflow.streaming.feed_stream import landing_files_stream

LANDED_SCHEMA = "feed_file string, landed bigint"
RELEASED_SCHEMA = "feed_file string, announced bigint, landed bigint"


def landed_lines(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Distinct landed lines per feed file, over all micro-batches or those before one."""
    parts = read_batch_parts(spark, f"{out_dir.rstrip('/')}/landed", LANDED_SCHEMA, before)
    return parts.groupBy("feed_file").agg(F.sum("landed").alias("landed"))


def released_files(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The released files, each once, with the lines it had when it was released."""
    return read_batch_parts(spark, f"{out_dir.rstrip('/')}/released", RELEASED_SCHEMA, before)


def release_batch(new_lines: DataFrame, batch_id: int, manifest: Callable[[], DataFrame], out_dir: str) -> None:
    """Count one micro-batch's new lines and release the files that are complete now.

    The manifest is read anew, so a file announced after its lines landed is released with the
    next micro-batch.
    """
    spark = new_lines.sparkSession
    root = out_dir.rstrip("/")
    counts = new_lines.groupBy("feed_file").agg(F.count("line_no").alias("landed"))
    write_batch_part(counts, f"{root}/landed", batch_id)
    complete = (
        manifest()
        .join(landed_lines(spark, root, before=batch_id + 1), "feed_file", "left")
        .select("feed_file", F.col("line_count").alias("announced"), F.coalesce("landed", F.lit(0)).alias("landed"))
        .where("landed >= announced")
    )
    earlier = released_files(spark, root, before=batch_id)
    write_batch_part(complete.join(earlier, "feed_file", "left_anti"), f"{root}/released", batch_id)


def start_release(
    spark: SparkSession,
    landing_dir: str,
    manifest: Callable[[], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start following the landing folder; releases land in ``<out_dir>/released``.

    ``manifest`` reads the announced files (``feed_file``, ``line_count``) at each call.
    """
    lines = landing_files_stream(spark, landing_dir, files_per_batch).select("feed_file", "line_no").dropDuplicates()
    writer = lines.writeStream.foreachBatch(
        lambda df, batch_id: release_batch(df, batch_id, manifest, out_dir)
    ).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def completion_report(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per announced or landed file: feed_file, announced, landed and state.

    UNANNOUNCED files are not in the manifest (announced is null), COMPLETE ones have exactly
    the announced lines, EXCESS ones more, SHORT ones fewer, and MISSING ones none of them.
    """
    lines, announced = F.coalesce("landed", F.lit(0)), F.col("line_count")
    state = (
        F.when(announced.isNull(), "UNANNOUNCED")
        .when(lines == announced, "COMPLETE")
        .when(lines > announced, "EXCESS")
        .when(lines == 0, "MISSING")
        .otherwise("SHORT")
    )
    return manifest.join(landed, "feed_file", "full").select(
        "feed_file", announced.alias("announced"), lines.alias("landed"), state.alias("state")
    )
