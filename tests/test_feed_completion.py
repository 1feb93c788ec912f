"""Releasing complete feed files from lines that land in pieces, across a restart."""

from __future__ import annotations

import glob
import os

from ledgerflow.schemas import LANDING_SCHEMA
from ledgerflow.streaming import feed_completion

# (feed_file, line_no) as they land, piece by piece: made up for this test.
PIECES = [
    [("whole", 2), ("short", 1), ("extra", 1), ("stray", 1)],
    [("whole", 1), ("whole", 2), ("extra", 2), ("late", 1)],  # line 2 lands again
    [("whole", 3), ("extra", 3), ("stray", 1)],
    [("extra", 3), ("short", 1), ("whole", 3)],
]
ANNOUNCED = [("whole", 3), ("short", 2), ("extra", 2), ("empty", 0), ("absent", 4)]


def _land(spark, root, landing, numbers):
    os.makedirs(landing, exist_ok=True)
    for i in numbers:
        rows = [(*[None] * 7, name, line, None) for name, line in PIECES[i]]
        stage = os.path.join(root, "stage", str(i))
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(stage)
        os.rename(glob.glob(os.path.join(stage, "*.parquet"))[0], os.path.join(landing, f"{i}.parquet"))
        os.utime(os.path.join(landing, f"{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))


def _run(spark, root, halves):
    """Runs the stream to its end once per half; the file "late" is announced for the second."""
    landing, out, ckpt = (os.path.join(root, n) for n in ("landing", "out", "ckpt"))
    for half, late in zip(halves, ([], [("late", 1)])):
        manifest = spark.createDataFrame(ANNOUNCED + late, "feed_file string, line_count bigint")
        _land(spark, root, landing, half)
        feed_completion.start_release(spark, landing, lambda: manifest, out, ckpt, files_per_batch=1).awaitTermination()
    report = feed_completion.completion_report(manifest, feed_completion.landed_lines(spark, out))
    return sorted(map(tuple, report.collect())), feed_completion.released_files(spark, out).collect()


def test_states_and_releases_with_a_restart(spark, scratch_dir):
    report, released = _run(spark, scratch_dir, ([0, 1], [2, 3]))
    assert report == [
        ("absent", 4, 0, "MISSING"),
        ("empty", 0, 0, "COMPLETE"),
        ("extra", 2, 3, "EXCESS"),
        ("late", 1, 1, "COMPLETE"),
        ("short", 2, 1, "SHORT"),
        ("stray", None, 1, "UNANNOUNCED"),
        ("whole", 3, 3, "COMPLETE"),
    ]
    assert sorted(r.feed_file for r in released) == ["empty", "extra", "late", "whole"]


def test_arrival_order_does_not_change_the_result(spark, tmp_path):
    one = _run(spark, str(tmp_path / "one"), ([3, 1], [0, 2]))
    other = _run(spark, str(tmp_path / "other"), ([0, 1, 2], [3]))
    assert one[0] == other[0]
    assert sorted(r.feed_file for r in one[1]) == sorted(r.feed_file for r in other[1])
