"""Language identification: known words first, character n-grams for the others.

The model holds, per language, the log frequency of each known word and of the character
n-grams of those words.  A word that the model does not know is scored by its longest known
n-grams: all n-grams of one length are tried, then those one character shorter, and so on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import saved
from ledgerflow.llm.word_hashes import slices

UNDETERMINED = "und"
#: Words are runs of letters and the marks on them; marks alone, as in some emoji, are no word.
_NOT_LETTERS = r"[^\p{L}\p{M}]+"
_LETTER = r"\p{L}"
_MEMO_WORDS = 500_000


@dataclass(frozen=True)
class LanguageRules:
    """Bounds of the training sample and of the model, and how fast trust falls with n.

    ``sample_documents``: about this many training documents are read per language, drawn over
    the whole table.  ``max_words``: the most frequent words per language that the model keeps.
    """

    sample_documents: int = 4000
    max_words: int = 50_000
    longest_gram: int = 5
    backoff: float = 0.4


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: a row per known word, and a row per n-gram."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray
    rules: LanguageRules

    def unseen(self, word: str) -> np.ndarray:
        """The score of a word that is not in the vocabulary, from its longest known n-grams."""
        padded = f" {word} "
        for n in range(self.rules.longest_gram, 0, -1):
            known = [self.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in self.grams]
            if known:
                return self.gram_scores[known].mean(axis=0) * self.rules.backoff ** (self.rules.longest_gram + 1 - n)
        return np.zeros(len(self.languages), np.float32)


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """Smoothed log frequencies, centred per row: what speaks for no language counts nothing."""
    logs = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts) + 1))
    return (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def train(docs: DataFrame, rules: LanguageRules | None = None) -> LanguageModel:
    """Fit the model on the documents of ``docs`` that have a text and a language.

    Without any such document the model knows no language and every text is undetermined.
    """
    rules = rules or LanguageRules()
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        none = np.zeros((0, 0), np.float32)
        return LanguageModel([], pa.array([], pa.string()), none, {}, none, rules)
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rules.sample_documents / sizes[k]))])
    words = F.explode(F.split(F.lower("text"), _NOT_LETTERS))
    counts = labelled.where(draw < share[F.col("lang")]).select("lang", words.alias("word")).where(F.col("word").rlike(_LETTER))
    counts = saved(counts.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    vocabulary: dict[str, np.ndarray] = {}
    for k, language in enumerate(languages):
        top = counts.where(F.col("lang") == language).orderBy(F.desc("n"), "word").limit(rules.max_words)
        for word, n in top.select("word", "n").toPandas().itertuples(index=False):
            vocabulary.setdefault(word, np.zeros(len(languages)))[k] = n
    grams: dict[str, np.ndarray] = {}
    for word, n in vocabulary.items():
        padded = f" {word} "
        for size in range(1, rules.longest_gram + 1):
            for i in range(len(padded) - size + 1):
                gram = padded[i : i + size]
                if gram in grams:
                    grams[gram] += n
                else:
                    grams[gram] = n.copy()
    frequent = [g for g, n in grams.items() if n.sum() >= 3 and g != " "]
    empty = np.zeros((0, len(languages)))
    return LanguageModel(
        languages,
        pa.array(list(vocabulary), pa.string()),
        _log_shares(np.array(list(vocabulary.values())) if vocabulary else empty),
        {g: i for i, g in enumerate(frequent)},
        _log_shares(np.array([grams[g] for g in frequent]) if frequent else empty),
        rules,
    )


def scored_texts(model: LanguageModel, texts: pa.Array, memo: dict[str, np.ndarray]) -> pa.StructArray:
    """(lang_pred, score) per text; ``memo`` keeps the scores of unseen words between calls."""
    names, scores = [], []
    for _, part in slices(texts):
        words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(part, "")), _NOT_LETTERS)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        known = pc.fill_null(pc.index_in(distinct, value_set=model.words), -1).to_numpy()
        table = np.zeros((len(distinct), len(model.languages)), np.float32)
        table[known >= 0] = model.word_scores[known[known >= 0]]
        is_word = pc.match_substring_regex(distinct, _LETTER).to_numpy(zero_copy_only=False)
        unseen = np.flatnonzero((known < 0) & is_word)
        for i, word in zip(unseen, distinct.take(pa.array(unseen)).to_pylist(), strict=True):
            found = memo.get(word)
            if found is None:
                found = model.unseen(word)
                if len(memo) < _MEMO_WORDS:
                    memo[word] = found
            table[i] = found
        codes = coded.indices.to_numpy()
        owner = np.repeat(np.arange(len(part)), pc.list_value_length(words).to_numpy())
        letters = np.bincount(owner, is_word[codes], len(part))
        total = np.stack([np.bincount(owner, table[codes, k], len(part)) for k in range(len(model.languages))], axis=1)
        best = total.argmax(axis=1)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        sure = odds.max(axis=1) / odds.sum(axis=1)
        names += [model.languages[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)]
        scores += np.where(letters > 0, sure, 0.0).tolist()
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"]
    )


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct (lang_pred, score) for a text column; the whole text is scored.

    ``lang_pred`` is a language of the model, or ``und`` (score 0) where the text is null or has
    no letter, or the model knows no language.  ``score`` is the probability of the language
    among those of the model.  Ties go to the language that comes first in the alphabet.
    """
    memo: dict[str, np.ndarray] = {}

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return scored_texts(model, texts, memo)

    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return predict(text)
