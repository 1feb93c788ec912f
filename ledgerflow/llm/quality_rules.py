"""Quality rules: fixed rules for hopeless documents, boosted trees on text statistics for the rest.

The trees learn from labelled documents.  More symbols, repeated lines or repeated phrases can only
lower a document's score, whatever the labels of a few odd documents suggest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.boosted_trees import BoostedTrees, TreeSettings, fit
from ledgerflow.llm.phrases import covered, phrase_ranks, split_words, word_codes
from ledgerflow.llm.word_hashes import slices


@dataclass(frozen=True)
class QualityRules:
    """A document fails outright with fewer than ``min_words`` words, or if more than
    ``max_repeated_percent`` of them lie in eight-word phrases that the text repeats.  Others are kept
    from a score of ``keep_from`` on.  The trees are fitted on about ``sample_docs`` labelled documents,
    drawn over all; their statistics, about 100 bytes each, are gathered for that.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    keep_from: float = 0.5
    sample_docs: int = 20_000
    trees: TreeSettings = field(default_factory=TreeSettings)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What the trees see, and whether the score may only fall (-1) as it grows.
FEATURES = {
    "words": 0,
    "characters_per_word": 0,
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": 0,
    "digit_share": 0,
    "punctuation_share": 0,
    "words_per_line": 0,
    "distinct_word_share": 0,
}

_SPACES, _SYMBOLS, _PUNCTUATION = b" \t\n\v\f\r", b"#*$%&|<>", b".,;:!?"
_KINDS = [
    np.isin(np.arange(256), list(chars))
    for chars in (_SYMBOLS, bytes(range(65, 91)), b"0123456789", _PUNCTUATION, _SPACES + bytes(range(0x80, 0xC0)))
]


def _characters(texts: list[bytes]) -> np.ndarray:
    """Per text: symbols, capital letters, digits, punctuation, and characters other than spaces."""
    ends = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    counts = np.stack([np.diff(np.concatenate(([0], np.cumsum(kind[data])))[ends]) for kind in _KINDS])
    # The last kind holds what starts no character of a word: spaces and later bytes of a character.
    counts[-1] = np.diff(ends) - counts[-1]
    return counts


def text_statistics(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` (one row each) and the ``FEATURES`` (one column each) of whole texts."""
    texts = [t or b"" for t in texts]
    symbols, capitals, digits, punctuation, characters = _characters(texts)
    words, first = split_words(texts)
    codes = word_codes(words)
    levels, again = phrase_ranks(codes, first, 4)
    repeated = covered(again, again + 8, len(words))
    repeated = np.diff(np.concatenate(([0], np.cumsum(repeated)))[first])
    # The ranks of a text's words are places between its first word and the next text's.
    distinct = np.diff(np.searchsorted(np.unique(levels[0][:-1]), first))
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    n_lines = np.array([len(found) for found in lines], np.int64)
    copies = n_lines - np.array([len(set(found)) for found in lines], np.int64)
    n = np.diff(first)
    per_word, per_character, per_line = np.maximum(n, 1), np.maximum(characters, 1), np.maximum(n_lines, 1)
    features = np.stack([
        n, characters / per_word, symbols / per_character, copies / per_line, repeated / per_word, capitals / per_character,
        digits / per_character, punctuation / per_character, n / per_line, distinct / per_word,
    ], axis=1).astype(np.float64)
    return np.stack([n, characters, symbols, copies, repeated]).astype(np.int64), features


def _statistics(docs: DataFrame, keys: tuple[str, ...], model: BoostedTrees | None = None, with_features: bool = False) -> DataFrame:
    """``keys``, the ``COUNTS`` and either the trees' score or the ``FEATURES`` of each document."""
    found = [f"{name} long" for name in COUNTS] + [f"{name} double" for name in (FEATURES if with_features else ["score"])]
    rows = docs.select(*keys, "text")
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]] + found

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(len(keys))):
                counts, features = text_statistics(part.cast(pa.binary()).to_pylist())
                values = features.T if with_features else [model.probability(features) if model else np.ones(len(part))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(start, len(part)) for k in range(len(keys))), *map(pa.array, [*counts, *values])],
                    names=[f.split()[0] for f in fields],
                )

    return rows.mapInArrow(measure, ", ".join(fields))


def train_quality_trees(docs: DataFrame, labels: DataFrame, rules: QualityRules | None = None) -> BoostedTrees | None:
    """Fit the trees on the documents that ``labels`` (doc_id, quality 0 or 1) covers.

    Labels that are null are not used.  None if there are no labels, or labels of one kind only: then
    the fixed rules decide alone.
    """
    rules = rules or QualityRules()
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = min(1.0, rules.sample_docs / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # The sample is bounded, so it can be sent to every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "quality", "text")
    found = _statistics(rows, ("doc_id", "quality"), with_features=True).toPandas().sort_values(["doc_id", *FEATURES])
    target = (found["quality"] > 0).to_numpy(np.float64)
    if not 0 < target.sum() < len(target):
        return None
    return fit(found[list(FEATURES)].to_numpy(), target, list(FEATURES.values()), rules.trees)


def _base_failed(rules: QualityRules) -> Column:
    repeated = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")
    return (F.col("n_words") < rules.min_words) | repeated


def judge_quality(docs: DataFrame, model: BoostedTrees | None, rules: QualityRules | None = None) -> DataFrame:
    """One row per document: doc_id, its counts, ``base_failed``, ``score`` and ``kept``.

    Counted over the whole text: ``n_words`` (runs without ASCII white space), ``word_chars`` (their
    characters), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier line) and ``n_repeat_words`` (words in eight-word phrases that occur twice or more).
    ``score`` is the chance of good quality; it is 1 without a model.

    A null or empty text counts 0 everywhere and fails.  Repeated rows get a row each, and only
    doc_id and text are read.  No row is shuffled.
    """
    rules = rules or QualityRules()
    found = _statistics(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ("doc_id",), model)
    failed = _base_failed(rules)
    return found.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= rules.keep_from)).alias("kept")
    )
