"""Periodic runs: stretches of a text that repeat the same words over and over.

Crawled pages and generated texts get stuck in loops of a few words or of whole paragraphs.  An
enhanced suffix array of each text finds them: for every interval of suffixes that share their
first ``depth`` words, the suffixes outside the largest child interval are looked up ``depth`` words
on and back.  A partner in the interval whose next word differs ends a square, two equal
halves of ``depth`` words.  Rotating the square to the left, word by word, gives the run it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.phrases import covered, phrase_ranks, split_words, word_codes
from ledgerflow.llm.word_hashes import slices


@dataclass(frozen=True)
class RunRules:
    """A run has at least ``min_words`` words and repeats its period ``min_repeats`` times (2 or more)."""

    min_words: int = 6
    min_repeats: int = 4


def _shared_words(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words each suffix shares with the one before it in the suffix array."""
    shared = np.zeros(len(order), np.int64)
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b = order[pairs - 1], order[pairs]
    length = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        length += (levels[k][a + length] == levels[k][b + length]).astype(np.int64) << k
    shared[pairs] = length
    return shared


def _intervals(shared: np.ndarray) -> np.ndarray:
    """(depth, left, right, left and right of the largest child) of every interval of suffixes."""
    found = []
    stack = [[0, 0, 0, 0]]
    for j, depth in enumerate([*shared[1:].tolist(), 0], 1):
        left = j - 1
        while depth < stack[-1][0]:
            top = stack.pop()
            if j - left > top[3] - top[2]:
                top[2:] = left, j
            found.append((top[0], top[1], j, top[2], top[3]))
            left = top[1]
        if depth > stack[-1][0]:
            stack.append([depth, left, left, j])
        elif depth and j - left > stack[-1][3] - stack[-1][2]:
            stack[-1][2:] = left, j
    return np.array(found, np.int64).reshape(-1, 5).T


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the half-open spans, and the span that each belongs to."""
    sizes = ends - starts
    span = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(span)) + (starts - np.cumsum(sizes) + sizes)[span], span


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(start, half) of every square that cannot be rotated to the right."""
    n = len(levels[0]) - 1
    word, place = levels[0], levels[-1]
    order = np.empty(n, np.int64)
    order[place[:n]] = np.arange(n)
    depth, left, right, child_left, child_right = _intervals(_shared_words(order, levels))
    before, a = _spread(left, child_left)
    after, b = _spread(child_right, right)
    suffix, interval = order[np.concatenate((before, after))], np.concatenate((a, b))
    half, low, high = depth[interval], left[interval], right[interval]
    starts, halves = [], []
    for start, partner in ((suffix, suffix + half), (suffix - half, suffix - half)):
        near = (partner >= 0) & (partner < n)
        at = np.where(near, place[np.where(near, partner, 0)], -1)
        near &= (at >= low) & (at < high)
        start, size = start[near], half[near]
        ends = word[start + size] != word[start + 2 * size]
        starts.append(start[ends])
        halves.append(size[ends])
    return np.concatenate(starts), np.concatenate(halves)


def find_runs(codes: np.ndarray, first: np.ndarray, rules: RunRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of the runs of all texts, by start and period; places count over all texts."""
    none = np.zeros(0, np.int64)
    if not len(codes):
        return none, none, none
    levels, _ = phrase_ranks(codes, first)
    start, period = _squares(levels)
    end = start + 2 * period
    for k in range(len(levels) - 1, -1, -1):
        back = np.maximum(start - (1 << k), 0)
        same = (start >= 1 << k) & (levels[k][back] == levels[k][back + period])
        start = np.where(same, back, start)
    # Squares of a multiple of the period end the same run: the least period is the run's.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    kept = np.ones(len(start), bool)
    kept[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    kept &= end - start >= np.maximum(rules.min_words, rules.min_repeats * period)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _with_repeats(codes: np.ndarray, first: np.ndarray, rules: RunRules) -> np.ndarray:
    """The texts that can hold a run: some phrase occurs twice in them.

    The words from a run's start on are found again one period later, for at least
    ``max(min_words - period, (min_repeats - 1) * period)`` words.
    """
    least = min(max(rules.min_words - p, (rules.min_repeats - 1) * p) for p in range(1, rules.min_words + 1))
    _, again = phrase_ranks(codes, first, least.bit_length())
    return np.unique(np.searchsorted(first, again, side="right") - 1)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _searched(texts: pa.Array, rules: RunRules) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of every text."""
    words, first = split_words(texts.cast(pa.binary()).to_pylist())
    codes = word_codes(words)
    chosen = _with_repeats(codes, first, rules)
    at, text = _spread(first[chosen], first[chosen + 1])
    bounds = np.searchsorted(text, np.arange(len(chosen) + 1))
    start, end, period = find_runs(codes[at], bounds, rules)
    start, end = (at[start], at[end - 1] + 1) if len(start) else (start, end)
    dropped = covered(start + period, end, len(words)) if len(start) else np.zeros(len(words), bool)
    owner = np.searchsorted(first, start, side="right") - 1
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    values = pa.StructArray.from_arrays(
        [pa.array(start - first[owner]), pa.array(end - start), pa.array(period)], fields=list(_RUNS.value_type)
    )
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, type=_RUNS)
    touched = set(owner.tolist())
    collapsed = []
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        kept = words[a:b] if k not in touched else [words[i] for i in range(a, b) if not dropped[i]]
        collapsed.append(b" ".join(kept))
    return runs, pa.array(collapsed, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, rules: RunRules | None = None) -> DataFrame:
    """One row per document: doc_id, ``runs`` and ``collapsed_text``.

    A run is a stretch of consecutive words with a smallest period, words one period apart being
    identical, that no neighbouring word extends.  ``runs`` lists start (the word's number from 0),
    length and period in words, by start and period.  ``collapsed_text`` keeps the first period of
    each run and joins the words that are left by one space; a word goes if any run drops it.

    A null or empty text has no runs and collapses to an empty text.  Repeated rows get a row each,
    and only doc_id and text are read.  Each text is searched whole in one task; the memory
    needed grows with the longest text, by about 8 bytes a word for every doubling of its longest repeat.
    """
    rules = rules or RunRules()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                ids = batch.column(0).slice(start, len(part))
                yield pa.RecordBatch.from_arrays([ids, *_searched(part, rules)], names=["doc_id", "runs", "collapsed_text"])

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema)
