"""Repeated lines, found as overlapping windows of three consecutive lines.

Every window of the corpus is hashed; of the windows that occur more than once, the first
occurrence stays and the lines that later ones cover are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, at, a, b): each window's first line and its 128-bit hash.

    Lines are compared without outer blanks.  Windows without any letter or digit do not count.
    """
    lines = F.transform(_lines(F.col("text")), lambda line: F.trim(line))
    placed = docs.select("doc_id", F.explode(F.array(lines)).alias("lines")).where(F.size("lines") >= WINDOW)
    placed = placed.select("doc_id", "lines", F.posexplode("lines").alias("at", "line"))
    rest = [F.get("lines", F.col("at") + k) for k in range(1, WINDOW)]
    return (
        placed.where(F.col("at") <= F.size("lines") - WINDOW)
        .where(F.concat("line", *rest).rlike(r"[\p{L}\p{N}]"))
        .select("doc_id", "at", F.xxhash64("line", *rest).alias("a"), F.xxhash64(F.lit(1), *rest, "line").alias("b"))
    )


def _without(lines: str, gone: str) -> Column:
    """The lines whose places are not in the sorted array ``gone``, in time linear in both.

    Each removed line, and the end of the text, closes a run of lines that stay.
    """

    def run_before(end: Column, k: Column) -> Column:
        start = F.when(k == 0, 0).otherwise(F.get(gone, k - 1) + 1)
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    last = F.slice(lines, F.array_max(gone) + 2, F.size(lines))
    return F.concat(F.flatten(F.transform(gone, run_before)), last)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines: doc_id, text, lines_removed.

    A window of three lines that occurs again, in the same or another document, loses its later
    occurrences; the first is the one with the least doc_id and then the least line.  All lines
    that a later occurrence covers go, also if another repeated window occurs first on some of
    them.  Only where a window overlaps its own first occurrence do the lines of the first stay.

    Null texts stay null, and texts of fewer than three lines stay as they are.  A document may
    become empty.  Rows without doc_id are neither searched nor changed.  Rows that repeat a
    doc_id are taken for one document: lines found repeated in one go from each of them.  Only
    doc_id and text are read.
    """
    docs = docs.select("doc_id", "text")
    windows = _windows(docs.where("doc_id is not null"))
    first = windows.groupBy("a", "b").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    same_doc = F.col("doc_id") == F.col("first.doc_id")
    begin = F.when(same_doc, F.greatest("at", F.col("first.at") + WINDOW)).otherwise(F.col("at"))
    gone = (
        windows.join(first, ["a", "b"])
        .where(~(same_doc & (F.col("at") == F.col("first.at"))))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(begin.alias("begin"), (F.col("at") + WINDOW - 1).alias("end"))).alias("later"))
        .select("doc_id", F.sort_array(F.array_distinct(
            F.flatten(F.transform("later", lambda lines: F.sequence(lines["begin"], lines["end"])))
        )).alias("gone"))
    )
    # The generator works the lines out once per text, not once per removed line.
    lines = F.explode(F.array(F.when(F.col("gone").isNotNull(), _lines(F.col("text")))))
    joined = docs.join(gone, "doc_id", "left").select("*", lines.alias("lines"))
    return joined.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(_without("lines", "gone"), "\n")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"),
    )
