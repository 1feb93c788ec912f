"""Benchmark passages in documents, found by spaced seeds that tolerate replaced words.

A seed is a fixed mask over eight neighbouring words: words under a 0 are not looked at.  The
seed hashes of all document positions are joined with those of the benchmark, and every hit
is verified by comparing the words around it.  Seeds carry ids and positions only; words are
fetched for hits.  All steps are built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import saved

#: Any 13 neighbouring words with up to three replaced ones keep a hit of one of these masks.
MASKS = ("11001011", "10100111", "11110001", "11001101", "10001111")
#: With these as well, so do 8 to 12 words with as many replaced ones as the agreement allows.
SHORT_MASKS = ("01101110", "00111011", "01010111", "01111001", "10111100", "11010110", "11101010")


@dataclass(frozen=True)
class OverlapRules:
    """``window`` words around a hit must agree in at least ``agreement`` of their places.

    ``masks`` find whole windows; ``short_masks`` are used too if an item is shorter than a window.
    ``broadcast_seeds``: benchmark seeds up to this number are sent to every executor (a few
    numbers each, about 20 MB at most); a larger benchmark is joined by a shuffle.
    """

    window: int = 13
    agreement: float = 0.75
    masks: tuple[str, ...] = MASKS
    short_masks: tuple[str, ...] = SHORT_MASKS
    broadcast_seeds: int = 200_000


def _with_words(df: DataFrame) -> DataFrame:
    """(id, version, words) of (id, text): hashes of the lower-cased words (runs of letters and digits).

    ``version`` tells different texts of one id apart.  Both come out of a generator, which works
    them out once per text; as plain expressions they would be worked out again for every
    position that refers to them.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    found = F.struct(
        F.xxhash64("text").alias("version"), F.transform(words, lambda w: F.xxhash64(w)).alias("words")
    )
    return df.select("id", F.inline(F.array(found)))


def _seeds(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """(id, version, at, seed): one row per position and mask."""
    placed = texts.select("*", F.posexplode("words").alias("at", "_word")).where(
        F.col("at") <= F.size("words") - len(masks[0])
    )
    hashes = [
        F.xxhash64(F.lit(k), *[F.get(F.col("words"), F.col("at") + i) for i, used in enumerate(mask) if used == "1"])
        for k, mask in enumerate(masks)
    ]
    return placed.select("id", "version", "at", F.explode(F.array(*hashes)).alias("seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, rules: OverlapRules | None = None) -> DataFrame:
    """(doc_id, item_id, start, words): where a document repeats a benchmark item.

    ``start`` is the first word (from 0) of the best agreeing window and ``words`` the number of
    its places that agree.  One row per document and item; of equally good windows the first.

    Null and empty texts have no words and never match; neither do items or documents of fewer
    than eight words.  Items of fewer words than the window are compared whole.  Rows that
    repeat an id are searched each and reported once.  Only doc_id, item_id and text are read.
    """
    rules = rules or OverlapRules()
    span = len(rules.masks[0])
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    items = _with_words(benchmark.select(F.col("item_id").alias("id"), "text"))
    short = F.size("words").between(span, rules.window - 1)
    masks = rules.masks if items.where(short).isEmpty() else rules.masks + rules.short_masks
    seeds = _seeds(items, masks).toDF("item_id", "item_version", "item_at", "seed")
    if seeds.limit(rules.broadcast_seeds + 1).count() <= rules.broadcast_seeds:
        seeds = F.broadcast(seeds)
    hits = saved(
        _seeds(_with_words(texts), masks)
        .join(seeds, "seed")
        .groupBy("id", "version", "item_id", "item_version", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.min("item_at").alias("low"), F.max("item_at").alias("high")),
        "hits",
    )
    # Around a hit, the windows from item word ``first`` on are compared; the text's words for them are cut out.
    first = F.greatest(F.lit(0), -F.col("shift"), F.col("low") - (rules.window - span))
    wanted = hits.withColumn("first", first).withColumnsRenamed({"id": "doc_id", "version": "doc_version"})
    same_text = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("version") == F.col("doc_version"))
    hit_texts = texts.withColumn("version", F.xxhash64("text")).join(wanted, same_text, "left_semi")
    passages = _with_words(hit_texts).join(wanted, same_text).select(
        "doc_id", "item_id", "item_version", "shift", "first", "high",
        F.slice("words", F.col("first") + F.col("shift") + 1, F.col("high") - F.col("first") + rules.window).alias("passage"),
    )
    same_item = F.col("id").eqNullSafe(F.col("item_id")) & (F.col("version") == F.col("item_version"))
    pairs = passages.join(items.distinct(), same_item)
    size = F.least(F.lit(rules.window), F.size("words"))
    last = F.least(F.col("high"), F.size("words") - size, F.col("first") + F.size("passage") - size)

    def agreeing(start: Column) -> Column:
        """Agreeing places of the window from item word ``start``, with its place in the text."""
        places = F.zip_with(
            F.slice("words", start + 1, size),
            F.slice("passage", start - F.col("first") + 1, size),
            lambda a, b: F.when(a == b, 1),
        )
        return F.struct(F.size(F.array_compact(places)).alias("words"), (-start - F.col("shift")).alias("before"))

    best = F.array_max(F.transform(F.sequence("first", last), agreeing))
    verified = pairs.where(F.col("first") <= last).select("doc_id", "item_id", size.alias("size"), best.alias("best"))
    return (
        verified.where(F.col("best.words") >= F.ceil(F.col("size") * rules.agreement))
        .groupBy("doc_id", "item_id")
        .agg(F.max("best").alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.words")
    )
