"""Words of whole texts, and exact ranks of the phrases that they form.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  Phrases are ranked by prefix doubling: the ranks of phrases of 2**k words give
those of 2**(k+1) words, and only phrases that still repeat are sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def split_words(texts: Sequence[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts in order, and the first word's index per text with the total last."""
    words: list[bytes] = []
    first = [0]
    for text in texts:
        words += (text or b"").split()
        first.append(len(words))
    return words, np.array(first, np.int64)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A number per word, equal for equal words only."""
    return pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)


def phrase_ranks(codes: np.ndarray, first: np.ndarray, levels: int | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of the phrases of 1, 2, 4, ... words from every word on, within each text.

    Two words have the same rank at level k if they belong to the same text and the same 2**k
    words follow from them on.  A phrase that the text's end cuts short equals no other.  Each level
    has one more entry, -1, for what follows the last word.  Without ``levels``, the last level
    orders all suffixes.  Also returned: the words whose phrase repeats at the last level.
    """
    n = len(codes)
    sizes = np.diff(first)
    end = np.repeat(first[1:], sizes)
    active = np.arange(n)
    key = np.repeat(np.arange(len(sizes)), sizes) * (codes.max(initial=0) + 1) + codes
    rank = np.zeros(n + 1, np.int64)
    rank[n] = -1
    found: list[np.ndarray] = []
    while True:
        order = np.argsort(key)
        active, key = active[order], key[order]
        old = rank[active]
        rank = rank.copy()
        rank[active] = old + _group_start(key) - _group_start(old)
        found.append(rank)
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        active = active[~(new[:-1] & new[1:])]
        if len(found) == levels or not len(active):
            return found, active
        after = active + (1 << (len(found) - 1))
        inside = after < end[active]
        key = rank[active] * (n + 1) + np.where(inside, rank[np.minimum(after, n)] + 1, 0)


def _group_start(values: np.ndarray) -> np.ndarray:
    """For sorted values, the index of the first equal one."""
    at = np.arange(len(values))
    at[1:][values[1:] == values[:-1]] = 0
    return np.maximum.accumulate(at)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in at least one of the half-open spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0
