"""Word and shingle hashes of whole Arrow text batches, computed with numpy.

A word is a run of ASCII letters and digits and of non-ASCII characters, in lower case.  The
bytes of a batch are hashed together: a running polynomial sum gives every word's hash from
its two ends, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_PLACE = np.random.default_rng(11).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finalising step after sums and products)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the first word's index per text.

    The second array has one entry more than there are texts.  Null texts have no words.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    if not len(lowered) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(lowered) + 1, np.int64)
    data = np.frombuffer(lowered.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    power, inverse = _power_tables(len(data) + 1)
    word = _IN_WORD[data]
    before = np.concatenate(([False], word[:-1]))
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate((word[1:], [False]))
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[: len(data)], dtype=np.uint64, out=running[1:])
    return mix((running[ends] - running[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def slices(texts: pa.Array, at_most: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch into runs of about ``at_most`` bytes, so that work arrays stay small."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + at_most, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


def shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the hashes of its five-word shingles in order, repeats included.

    A text of one to four words has one shingle of all its words; a text without words none.
    """
    for _, part in slices(texts):
        words, first = word_hashes(part)
        if not len(words):
            yield from (words for _ in range(len(part)))
            continue
        end = np.repeat(first[1:], np.diff(first))
        at = np.arange(len(words))
        total = np.zeros(len(words), np.uint64)
        padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
        for k in range(SHINGLE_WORDS):
            total += np.where(at + k < end, padded[k : k + len(words)] * _PLACE[k], np.uint64(0))
        keep = at + SHINGLE_WORDS <= end
        keep[first[:-1][np.diff(first) > 0]] = True
        kept = np.concatenate(([0], np.cumsum(keep)))[first]
        total = mix(total[keep])
        for a, b in zip(kept[:-1], kept[1:], strict=True):
            yield total[a:b]
