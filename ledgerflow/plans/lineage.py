"""Intermediate tables and lineage: where a run keeps what it has worked out.

Everything goes below the folder that the session names in ``spark.checkpoint.dir``, which all
executors share, so a lost executor never repeats earlier steps and never hides files from
the others.  Within :func:`run_scope`, it is removed when the run ends.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session on one machine that names none gets a temporary folder; on a cluster the job
    stops, because other executors could not read such a folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


#: The folders that the current run scope has made so far.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def run_scope(spark: SparkSession) -> Iterator[None]:
    """A run that leaves nothing behind but what it was asked to write.

    All folders that the run makes below the checkpoint folder are removed when the block ends, also after
    an error.  Results that are still to be read must be written elsewhere, or collected, within the block.
    """
    token = _made.set([])
    try:
        yield
    finally:
        for folder in _made.get():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _made.reset(token)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the checkpoint folder, for the files that one run writes."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    if (made := _made.get()) is not None:
        made.append(folder)
    return folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to a new shared folder and read back from there."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder, for the next round of an iterative job."""
    return written(df, "round")
