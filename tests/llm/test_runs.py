"""Periodic runs against a search of every period, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from ledgerflow.llm.periodic_runs import RunRules, _searched, periodic_runs
from ledgerflow.llm.queries import run_digests


def _all_runs(words: list[str], rules: RunRules) -> list[tuple[int, int, int]]:
    """(start, length, period), by trying every period at every word."""
    found, n = [], len(words)
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            least = all(any(a != b for a, b in zip(run, run[p:], strict=False)) for p in range(1, period))
            if end > start and least and len(run) >= max(rules.min_words, rules.min_repeats * period):
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("rules", [RunRules(), RunRules(2, 2), RunRules(5, 3)])
def test_runs_equal_a_search_of_all_periods(rules):
    draw = random.Random(5)
    texts = []
    for _ in range(400):
        words = draw.choices("abcde"[: draw.randint(1, 5)], k=draw.randint(0, 40))
        texts.append(words + words[-draw.randint(1, 4) :] * draw.randint(0, 6))
    runs, collapsed = _searched(pa.array([" \n".join(words) for words in texts]), rules)
    for words, got, text in zip(texts, runs.to_pylist(), collapsed.to_pylist(), strict=True):
        wanted = _all_runs(words, rules)
        assert [(r["start"], r["length"], r["period"]) for r in got] == wanted
        assert text == _collapsed(words, wanted)


def test_digests_of_runs(spark):
    loop = "so it goes on and on" + " and on" * 9
    texts = [loop, None, "", " \t\n", "one two", "la " * 30_000, "go\u00a0on " * 7, loop]
    rows = [(k if k < 7 else 0, text, "x", 1) for k, text in enumerate(texts)]
    got = sorted(run_digests(spark.createDataFrame(rows, "doc_id long, text string, runs string, longest int")).collect())
    assert len(got) == len(texts) and got[0] == got[1]
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[0][1:6] == (1, 3, 21, 2, 10_500)
    assert by_id[0]["runs_sha256"] == hashlib.sha256(b"3,21,2\n").hexdigest()
    assert by_id[0]["collapsed_sha256"] == hashlib.sha256(b"so it goes on and").hexdigest()
    assert by_id[5][1:6] == (1, 0, 30_000, 1, 30_000_000)
    for k in (1, 2, 3, 4):
        assert by_id[k][1:6] == (0, None, None, None, None)
        assert by_id[k]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    # A no-break space belongs to a word.
    assert by_id[6][1:5] == (1, 0, 7, 1)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
