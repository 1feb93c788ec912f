"""The corpus pipeline: from raw documents to a clean, mixed and evenly sharded corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run`` writes to the
shared folder and reads again as the next stage's documents.  All stages but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import benchmark_overlaps
from ledgerflow.llm.language import UNDETERMINED, language_of, train
from ledgerflow.llm.mixing import MixTarget, mix_sources
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.queries import SHARDS, held_out, source_shard, text_form
from ledgerflow.llm.shared import saved, table
from ledgerflow.llm.sharding import reshard, with_slots

#: A text whose best language is less likely than this has no clear language.
LEAST_SCORE = 0.5

#: The mix takes each document at most once and trims what the largest sources have too much.
PIPELINE_MIX = MixTarget(budget=0.9, max_epochs=1)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents with a clear language; null texts and texts without letters go."""
    found = language_of(F.col("text"), train(docs.where(~held_out())))
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= LEAST_SCORE))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``dropped``.

    The dropped ids grow with the corpus, so they are joined by a shuffle at every size and are
    never broadcast.
    """
    ids = dropped.select("doc_id").distinct().hint("merge")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the least doc_id of each near-duplicate class, and one row of it."""
    found = saved(near_duplicates(docs), "classes")
    repeated = saved(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    once = docs.join(repeated, "doc_id", "left_anti")
    again = docs.join(repeated, "doc_id", "left_semi").distinct()
    return _without(once.unionByName(again).select(docs.columns), found.where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that repeat no passage of a benchmark item."""
    return _without(docs, saved(benchmark_overlaps(docs, table(spark, folder, "benchmark")), "leaks"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that the mix of forms, languages and sources takes."""
    mixed = saved(mix_sources(docs, text_form(), PIPELINE_MIX), "mix")
    return _without(docs, mixed.where("epochs = 0"))


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``shard`` and ``slot``: 16 shards of equal bytes, moving as little as possible."""
    dealt = reshard(docs, source_shard(), [1.0] * SHARDS)
    return with_slots(dealt.rows, docs.count())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; the last stage's rows, read from storage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
