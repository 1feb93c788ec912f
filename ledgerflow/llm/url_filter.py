"""Judging URLs: host and path rules, and gradient-boosted trees for what no rule decides.

The trees see lexical features only: lengths, depth, digit share, character entropy, parameter
counts, and how often labelled URLs of the same host suffix were bad.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import saved


@dataclass(frozen=True)
class UrlRule:
    """A verdict (allow or block) for a host with its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeRules:
    """``sample_urls``: about this many labelled URLs are used for fitting, drawn over all."""

    sample_urls: int = 50_000
    trees: int = 10
    depth: int = 4
    block_from: float = 0.5


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix(host: str, labels: int) -> Column:
    return F.substring_index(F.col(host), ".", -labels)


#: Host suffixes with statistics: the last label, the last two, and the whole host.
_SUFFIXES = {"last": 1, "last_two": 2, "whole": 1000}

_LEXICAL = [
    "url_length", "host_length", "path_length", "depth", "digit_share", "entropy", "parameters", "host_labels", "hyphens",
]


def _lexical(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    share = F.transform(F.array_distinct(letters), lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return df.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        F.size(F.array_remove(F.split("path", "/"), "")).cast("double").alias("depth"),
        ((size - F.length(F.regexp_replace(url, "[0-9]", ""))) / size).alias("digit_share"),
        F.aggregate(share, F.lit(0.0), lambda total, p: total - p * F.log2(p)).alias("entropy"),
        F.size(F.array_remove(F.split(query, "&"), "")).cast("double").alias("parameters"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        (F.length(url) - F.length(F.replace(url, F.lit("-"), F.lit("")))).cast("double").alias("hyphens"),
    )


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, and the labelled URLs' counts per host suffix that they use."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    bad_share: float
    rules: TreeRules


def _with_suffix_statistics(df: DataFrame, suffixes: DataFrame, bad_share: float) -> DataFrame:
    """Adds a smoothed share of bad URLs per host suffix."""
    for name, labels in _SUFFIXES.items():
        found = suffixes.where(F.col("kind") == name).select(
            F.col("suffix").alias(name), F.col("urls").alias("_urls"), F.col("bad").alias("_bad")
        )
        urls, bad = F.coalesce("_urls", F.lit(0)), F.coalesce("_bad", F.lit(0))
        df = (
            df.withColumn(name, _suffix("host", labels)).join(found, name, "left")
            .withColumn(f"bad_{name}", (bad + 5 * bad_share) / (urls + 5)).drop(name, "_urls", "_bad")
        )
    return df


def _features(df: DataFrame) -> DataFrame:
    names = [*_LEXICAL, *[f"bad_{name}" for name in _SUFFIXES]]
    return VectorAssembler(inputCols=names, outputCol="features").transform(df)


def train_url_model(labelled: DataFrame, rules: TreeRules | None = None) -> UrlModel:
    """Fit the trees on (url, bad) with bad 0 or 1; rows with a null in either are not used.

    For fitting, the suffixes are counted in one half of the labelled URLs and the trees are fitted
    on the other, so that no tree sees a count that holds its own label.  The model judges by the
    counts over all labelled URLs.  With labels of one kind only,
    there is no tree and the share of bad labels decides.
    """
    rules = rules or TreeRules()
    rows = labelled.where("url is not null and bad is not null").select("url", F.col("bad").cast("int").alias("bad"))
    rows = saved(rows.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))), "labelled")
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("kind"), _suffix("host", labels).alias("suffix")) for name, labels in _SUFFIXES.items()
    ]))

    def counted(part: DataFrame) -> DataFrame:
        return saved(
            part.select(pairs.alias("s"), "bad").groupBy("s.kind", "s.suffix").agg(
                F.count(F.lit(1)).alias("urls"), F.sum("bad").alias("bad")
            ),
            "suffixes",
        )

    suffixes = counted(rows)
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")).first()
    share = (total["bad"] or 0) / max(total["n"], 1)
    if share in (0, 1):
        return UrlModel(None, suffixes, share, rules)
    draw = F.pmod(F.xxhash64(F.lit(1), "url"), F.lit(1_000_003)) < 1_000_003 * min(1.0, 2 * rules.sample_urls / total["n"])
    fitted = rows.where((half == 1) & draw)
    if fitted.select("bad").distinct().count() < 2:
        return UrlModel(None, suffixes, share, rules)
    ready = _features(_with_suffix_statistics(_lexical(fitted), counted(rows.where(half == 0)), share))
    trees = GBTClassifier(
        labelCol="bad", maxIter=rules.trees, maxDepth=rules.depth, stepSize=0.3, seed=1, maxBins=32
    ).fit(ready.select("features", "bad"))
    return UrlModel(trees, suffixes, share, rules)


def judge_urls(pages: DataFrame, rules: list[UrlRule], model: UrlModel) -> DataFrame:
    """page_id, url, host, path, rule, verdict and bad_score of every page's url.

    The longest fitting rule decides; without one, the trees block a url whose ``bad_score``
    (the probability of being bad) reaches ``block_from``.  A null url, or one without ``://``,
    has an empty host and path, fits no rule and is judged by its other features.  Repeated
    rows get a row each.  Only page_id and url are read.
    """
    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if model.trees is None:
        scored = rows.withColumn("bad_score", F.lit(float(model.bad_share)))
    else:
        ready = _features(_with_suffix_statistics(_lexical(rows), model.suffixes, model.bad_share))
        scored = model.trees.transform(ready).withColumn("bad_score", vector_to_array("probability")[1])
    found = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("bad_score") >= model.rules.block_from, "block").otherwise("allow")
    return scored.withColumn("found", found).select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", judged).alias("verdict"), "bad_score",
    )
