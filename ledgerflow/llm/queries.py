"""Corpus queries over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.conversation_repair import repair_conversations, turn_digests
from ledgerflow.llm.decontamination import benchmark_overlaps
from ledgerflow.llm.exact_duplicates import exact_duplicates
from ledgerflow.llm.language import language_of, train
from ledgerflow.llm.main_text import main_texts
from ledgerflow.llm.mixing import MixTarget, mix_sources
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.periodic_runs import periodic_runs
from ledgerflow.llm.quality_rules import judge_quality, train_quality_trees
from ledgerflow.llm.repeated_lines import drop_repeated_lines
from ledgerflow.llm.shared import shared_folder, table
from ledgerflow.llm.sharding import reshard, text_size, with_slots, write_shards
from ledgerflow.llm.url_filter import UrlRule, judge_urls, train_url_model, url_host, url_path
from ledgerflow.llm.web_archive import archived_pages


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document; the row with the least doc_id is kept."""
    return near_duplicates(table(spark, folder, "documents"))


def held_out() -> Column:
    """Whether a document belongs to the quarter that no language model is trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a passage of a benchmark item, with the place."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def text_form() -> Column:
    """The domain of a document in the mix: long-form texts have at least 4,000 characters."""
    return F.when(F.length("text") >= 4000, "long-form").otherwise("short-form")


#: Long texts make up half of the mix, and English two fifths of either form.
MIX = MixTarget(
    budget=0.8,
    weights={
        ("long-form",): 1.0,
        ("short-form",): 1.0,
        ("long-form", "en"): 2.0,
        ("short-form", "en"): 2.0,
    },
)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many epochs of each document enter a mix of forms, languages and sources."""
    return mix_sources(table(spark, folder, "documents"), text_form(), MIX)


SHARDS = 16


def source_shard() -> Column:
    """The earlier layout, which kept each source in one shard and so had one very large."""
    return F.crc32(F.coalesce("source", F.lit(""))) % SHARDS


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from one shard per source to 16 shards of equal bytes.

    The changed shards are written again and read back; the others are left as they are.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    dealt = reshard(docs, source_shard(), [1.0] * SHARDS)
    rows = with_slots(dealt.rows, docs.count())
    out = shared_folder(spark, "shards")
    write_shards(rows, dealt.affected, out)
    rows = spark.read.schema(rows.schema).parquet(out).unionByName(
        rows.where(~F.col("shard").isin(dealt.affected))
    ) if dealt.affected else rows
    return rows.select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document; the row with the largest doc_id is kept."""
    return exact_duplicates(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier passage of three lines already holds."""
    return drop_repeated_lines(table(spark, folder, "documents"))


def archived_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its digest, and what it refers to."""
    records = archived_pages(table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without page furniture and the host's boilerplate."""
    found = main_texts(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


URL_RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]

#: Words in a host that mark its URLs as bad when labels are gathered.
UNSAFE_HOST_WORDS = ["adult", "casino", "escort", "gambling", "pills", "poker", "porn", "viagra", "xxx"]


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, bad) from the labels of the pages' documents, whose number ends the url's path.

    A toxic or poor document makes its url bad, and so does an unsafe word in the host.
    """
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    rows = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality"))
    unsafe = url_host(F.col("url")).rlike("|".join(UNSAFE_HOST_WORDS))
    found = rows.join(labels.select("doc_id", bad.alias("bad")), "doc_id", "left")
    return found.select("url", F.when(unsafe, 1).otherwise(F.col("bad")).alias("bad")).where("bad is not null")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by the rules and else by the trees."""
    pages = table(spark, folder, "pages")
    model = train_url_model(labelled_urls(pages, table(spark, folder, "labels")))
    return judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "bad_score")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all runs and of
    the text without their repeats."""
    found = periodic_runs(docs)
    # The longest run; of equally long ones the first, then that with the least period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept, learnt from the labelled ones."""
    docs = table(spark, folder, "documents")
    return judge_quality(docs, train_quality_trees(docs, table(spark, folder, "labels")))


def repair_digests(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for every conversation in ``conv_ids``.

    A conversation without any turn needs no edit and has an empty digest.
    """
    repair = repair_conversations(turns)
    found, digests = repair.conversations, turn_digests(repair).withColumnRenamed("conv_id", "_digest_of")
    rows = conv_ids.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    rows = rows.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    rows = rows.join(digests, F.col("_id").eqNullSafe(F.col("_digest_of")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return rows.select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
