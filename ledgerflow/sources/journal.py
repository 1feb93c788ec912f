"""A redo journal for runs that append to a stored table.

A run first records everything it has decided: the rows to append and the reports that go with
them.  Only then does it change the table.  If it stops on the way, the next run finds the record and
finishes it as decided, so that rows never stand in the table without their decision or the other
way round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.tables import file_system, path_exists, run_id

_RECORDED, _FINISHED = "_RECORDED", "_FINISHED"


@dataclass(frozen=True)
class Journal:
    """The runs of one warehouse folder, a folder each below ``<warehouse>/journal``."""

    spark: SparkSession
    warehouse_dir: str

    def _path(self, run: str, name: str) -> str:
        return f"{self.warehouse_dir.rstrip('/')}/journal/run={run}/{name}"

    def _mark(self, run: str, name: str) -> None:
        fs, path = file_system(self.spark, self._path(run, name))
        fs.create(path, True).close()

    def record(self, frames: dict[str, DataFrame]) -> str:
        """Write the frames of a new run, which counts from when all are written; returns its id."""
        run = run_id()
        for name, frame in frames.items():
            frame.write.parquet(self._path(run, name))
        self._mark(run, _RECORDED)
        return run

    def finish(self, run: str) -> None:
        """Note that all that the run decided is done."""
        self._mark(run, _FINISHED)

    def read(self, name: str, *runs: str) -> DataFrame:
        """A frame that the given runs recorded, of all of them together."""
        return self.spark.read.parquet(*[self._path(run, name) for run in runs])

    def runs(self, finished: bool) -> list[str]:
        """The recorded runs that are finished, or that still have to be, oldest first."""
        fs, root = file_system(self.spark, f"{self.warehouse_dir.rstrip('/')}/journal")
        if not fs.exists(root):
            return []
        found = sorted(s.getPath().getName().removeprefix("run=") for s in fs.listStatus(root))
        recorded = [run for run in found if path_exists(self.spark, self._path(run, _RECORDED))]
        return [run for run in recorded if path_exists(self.spark, self._path(run, _FINISHED)) == finished]
