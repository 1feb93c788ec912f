"""Near and exact duplicates and repeated lines, against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm.components import components
from ledgerflow.llm.exact_duplicates import ENTRY_BYTES, ContentTable, exact_duplicates
from ledgerflow.llm.near_duplicates import (
    NearDuplicateRules, Weights, band_hashes, corpus_weights, near_duplicates, weighted_jaccard,
)
from ledgerflow.llm.repeated_lines import drop_repeated_lines
from ledgerflow.llm.word_hashes import shingles

SCHEMA = "doc_id long, text string, key string, kept string"


def _text(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words)]


def _edited(words: list[str], seed: int, edits: int) -> list[str]:
    draw, out = random.Random(seed), list(words)
    for _ in range(edits):
        out[draw.randrange(len(out))] = f"new{draw.randrange(1000)}"
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, other = _text(1, 300), _text(2, 300)
    rows = [" ".join(_edited(base, k, k % 12)) for k in range(40)]
    rows += [" ".join(_edited(other, 100 + k, 4)) for k in range(10)]
    # Documents of their own that share a long passage.
    rows += [" ".join(_text(200 + k, 80) + base[:120]) for k in range(30)]
    rows += [" ".join(base)] * 5 + ["", "", None, None, "!!!", "one two", "one two", "x " * 20_000]
    return list(enumerate(rows))


def test_near_duplicates_equal_the_groups_of_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in texts], SCHEMA)
    rules = NearDuplicateRules()
    weights = corpus_weights(docs, rules)
    features = [weights.features(found) for found in shingles(pa.array([t for _, t in texts], pa.string()))]
    group = list(range(len(texts)))
    for i, (_, a) in enumerate(texts):
        for j, (_, b) in enumerate(texts[:i]):
            if a is not None and (a == b or weighted_jaccard(features[i], features[j]) >= rules.threshold):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: r for r in near_duplicates(docs, rules).collect()}
    assert len(got) == len(texts)
    assert {i: r["class_id"] for i, r in got.items()} == dict(enumerate(group))
    assert all(r["class_size"] == Counter(group)[r["class_id"]] for r in got.values())
    assert all(r["kept"] == (i == r["class_id"]) for i, r in got.items())


@pytest.mark.parametrize("block_bytes", [8 << 20, 400_000])
def test_similar_pairs_among_many_texts_of_one_template(spark, block_bytes):
    template, rows = _text(5, 200), []
    for k in range(1500):
        draw, words = random.Random(k), list(template)
        for edits in (4, 3):
            for _ in range(edits):
                words[draw.randrange(200)] = f"own{draw.randrange(10**9)}"
            rows.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(rows)], SCHEMA)
    rules = NearDuplicateRules(**{"block_bytes": block_bytes} if block_bytes < 8 << 20 else {})
    weights = corpus_weights(docs, rules)
    features = [weights.features(found) for found in shingles(pa.array(rows))]
    due = set()
    for i in range(0, len(rows), 2):
        a, b = (band_hashes(*features[k], rules.bands, rules.rows) for k in (i, i + 1))
        if (a == b).any() and weighted_jaccard(features[i], features[i + 1]) >= rules.threshold:
            due.add(i)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs, rules).collect()}
    assert len(due) > 1000 and not [i for i in due if got[i] != got[i + 1]]
    assert len(set(got.values())) > 1000


def test_near_duplicates_without_ids_and_of_an_empty_table(spark):
    rows = [(None, "a b c d e f", "", ""), (None, None, "", ""), (4, "a b c d e f", "", "")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["class_size"], r["class_id"] or -1) for r in got) == [(1, -1), (2, 4), (2, 4)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_samples_agree_as_often_as_texts_are_similar():
    weights = Weights(np.zeros(0, np.uint64), np.zeros(0), 1.0)
    base = _text(3, 400)
    for edits in (5, 20, 60):
        pair = [weights.features(f) for f in shingles(pa.array([" ".join(base), " ".join(_edited(base, 9, edits))]))]
        a, b = (band_hashes(*f, 3000, 1) for f in pair)
        assert abs((a == b).mean() - weighted_jaccard(*pair)) < 0.04


def test_components_of_a_chain_a_star_and_a_repeated_link(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(131, 130), (130, 131), (5, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)} | {130: 130, 131: 130}
    assert got == want


@pytest.mark.parametrize("room", [128 << 20, 2000])
def test_exact_duplicates_with_and_without_spilling(spark, texts, room):
    rows = [*texts, (500, "One Two"), (501, "Éa"), (502, "éa")]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA)
    lowered = {i: (t or "").encode().lower() for i, t in rows}
    got = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates(docs, room).collect()}
    sizes, last = Counter(lowered.values()), {text: i for i, text in sorted(lowered.items())}
    assert got == {
        i: (last[t], sizes[t], last[t] == i, hashlib.sha256(t).hexdigest()) for i, t in lowered.items()
    }


def test_short_texts_are_charged_for_their_entries():
    table, texts = ContentTable(100 * (ENTRY_BYTES + 4)), [b"%04d" % k for k in range(101)]
    assert [table.add(text, 1, None) for text in texts] == [True] * 100 + [False]
    assert table.add(texts[5], 1, None)


def test_exact_duplicates_of_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a", "", ""), (3, "a", "", ""), (None, "b", "", "")], SCHEMA)
    got = sorted((r["text_sha256"], r["doc_id"] or 0, r["keep_id"], r["kept"]) for r in exact_duplicates(docs).collect())
    assert [row[1:] for row in got] == [(0, None, True), (0, 3, False), (3, 3, True)] or [
        row[1:] for row in got
    ] == [(0, 3, False), (3, 3, True), (0, None, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_later_windows_of_lines_go_and_first_ones_stay_whole(spark):
    rows = [
        (1, "a\nb\nc\nd"), (2, "x\n a\nb \nc\ny"), (3, "a\nb"), (4, "b\nc\nd\ne"), (5, None), (6, ""),
        (7, "r\nr\nr\nr\nr\nr"), (8, "\n\n\n\n"), (None, "a\nb\nc"), (9, "a\nb\nc\nd"),
    ]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in drop_repeated_lines(docs).collect()}
    assert got == {
        1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("a\nb", 0), 4: ("e", 3), 5: (None, 0), 6: ("", 0),
        7: ("r\nr\nr", 3), 8: ("\n\n\n\n", 0), None: ("a\nb\nc", 0), 9: ("", 4),
    }
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_an_earlier_document_go_where_other_windows_occur_first(spark):
    rows = [(1, "p\na\nb\nc\nq"), (2, "w\na\nb\nc\nx"), (3, "w\na\nb\nc\nx"), (4, "r\nr\nr\nr")]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: ("p\na\nb\nc\nq", 0), 2: ("w\nx", 3), 3: ("", 5), 4: ("r\nr\nr", 1)}


def _without_later_windows(docs: dict[int, list[str]]) -> dict[int, str]:
    """The lines that stay, found by going through all windows in order."""
    first, out = {}, {}
    for doc, lines in sorted(docs.items()):
        gone = set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at : at + 3])
            held = first.setdefault(window, (doc, at))
            if held != (doc, at) and any(window):
                gone |= {k for k in range(at, at + 3) if held[0] != doc or k >= held[1] + 3}
        out[doc] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_lines_that_stay_equal_a_search_through_all_windows(spark):
    draw = random.Random(6)
    docs = {k: draw.choices(["a", "b", "c", ""], k=draw.randint(1, 14)) for k in range(150)}
    docs[200] = [f"line {k % 30_000}" for k in range(60_000)]
    rows = [(k, "\n".join(lines), "", "") for k, lines in docs.items()]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _without_later_windows(docs)
