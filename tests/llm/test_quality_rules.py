"""Text statistics against plain counting, and the trees on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ledgerflow.llm.boosted_trees import TreeSettings, fit
from ledgerflow.llm.quality_rules import FEATURES, judge_quality, text_statistics, train_quality_trees

SPACES = " \t\n\v\f\r"


def _counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = [w for w in re.split(f"[{SPACES}]+", text) if w]
    phrases = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(phrases)
    repeated = {k for i, phrase in enumerate(phrases) if often[phrase] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def _documents(count: int) -> list[tuple[int, str, int]]:
    """Made-up documents; every third one is littered with symbols and counts as poor."""
    draw = random.Random(3)
    rows = []
    for k in range(count):
        words = ["".join(draw.choices("aeiounrst", k=draw.randint(2, 8))) for _ in range(draw.randint(25, 90))]
        if k % 3 == 0:
            words = [w + draw.choice(["###", "$$$", ""]) for w in words]
        rows.append((k, " ".join(words) + ".", int(k % 3 != 0)))
    return rows


def test_counts_and_verdicts(spark):
    rows = _documents(600)
    odd = ["", None, "\n \n", "é ü x" * 50, "same line here\n" * 30, "a b c d e f g h " * 5000, rows[1][1]]
    docs = spark.createDataFrame(
        [(k, t, "n", 1) for k, t, _ in rows] + [(1000 + k, t, None, None) for k, t in enumerate(odd)],
        "doc_id long, text string, n_words string, quality int",
    )
    labels = spark.createDataFrame([(k, q, 0) for k, _, q in rows if k % 2] + [(None, 1, 0), (7, None, 0)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in judge_quality(docs, train_quality_trees(docs, labels)).collect()}
    for row in docs.collect():
        n, characters, symbols, lines, repeated = counts = _counts(row["text"])
        found = got[row["doc_id"]]
        assert tuple(found)[1:6] == counts
        assert found["base_failed"] == (n < 20 or 100 * repeated > 30 * n)
        assert not (found["base_failed"] and found["kept"])
    held_out = [(got[k]["kept"], q == 1) for k, _, q in rows if k % 2 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.97


def test_without_usable_labels_the_fixed_rules_decide(spark):
    docs = spark.createDataFrame([(1, "word " * 19), (2, " ".join(map(str, range(20))))], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert train_quality_trees(docs, labels) is None
    assert {r["doc_id"]: r["kept"] for r in judge_quality(docs, None).collect()} == {1: False, 2: True}
    assert judge_quality(docs.limit(0), None).count() == 0


def test_scores_are_monotonic_where_asked():
    draw = np.random.default_rng(1)
    rows = draw.random((3000, 3))
    # The labels rise with the first column on the whole, but not everywhere.
    labels = (rows[:, 0] + 0.4 * np.sin(12 * rows[:, 0]) + rows[:, 1] * draw.random(3000) > 0.8).astype(float)
    free, bound = fit(rows, labels, [0, 0, 0], TreeSettings()), fit(rows, labels, [1, 0, -1], TreeSettings())
    steps = np.linspace(0, 1, 200)

    def falls(model, column):
        lines = np.repeat(rows[:50, None, :], len(steps), axis=1)
        lines[:, :, column] = steps
        return np.diff(model.probability(lines.reshape(-1, 3)).reshape(50, -1), axis=1).min()

    assert falls(free, 0) < -0.01
    assert falls(bound, 0) >= 0
    assert -np.diff(bound.probability(np.stack([np.full(200, 0.5), np.full(200, 0.5), steps], 1))).min() >= 0
    assert np.mean((bound.probability(rows) > 0.5) == (labels > 0.5)) > 0.8


def test_no_signed_feature_raises_a_score():
    texts = [t.encode() for _, t, _ in _documents(300)]
    _, rows = text_statistics(texts)
    model = fit(rows, np.arange(300) % 3 != 0, list(FEATURES.values()), TreeSettings(trees=10))
    for k, sign in enumerate(FEATURES.values()):
        more = rows.copy()
        more[:, k] += 0.3
        assert sign == 0 or (model.probability(more) <= model.probability(rows)).all()
