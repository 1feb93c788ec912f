"""Near-duplicate documents by improved consistent weighted sampling over TF-IDF shingles.

1. Shingle shares are counted over all documents; a shingle's weight grows with its number of
   occurrences in the document and, mildly, with its rarity in the corpus.
2. Each document gets ``bands x rows`` consistent weighted samples (Ioffe, 2010): two
   documents draw the same sample with a probability equal to their weighted Jaccard
   similarity.  Documents that agree on all samples of a band share a bucket.
3. In every bucket the members are compared with one pivot, and then with another one, by their
   exact weighted Jaccard similarity.  This connects most copies at a linear cost.
4. Buckets whose members are not all connected yet are searched for every pair that is still
   missing.  An index of each text's rarest shingles leaves out only pairs that cannot reach the
   threshold, so texts of one template are not all compared with each other.
5. Connected documents form one class.

Copies of a text are one vertex throughout, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.shared import saved
from ledgerflow.llm.word_hashes import mix, shingles, slices

_TABLE_BITS = 16
_draw = np.random.default_rng(2010)
#: Gamma(2, 1) draws of the sampling scheme, looked up by hash bits.
_GAMMA_R = _draw.gamma(2.0, 1.0, 1 << _TABLE_BITS).astype(np.float32)
_LOG_GAMMA_C = np.log(_draw.gamma(2.0, 1.0, 1 << _TABLE_BITS)).astype(np.float32)
_UNIFORM = ((np.arange(1 << _TABLE_BITS) + 0.5) / (1 << _TABLE_BITS)).astype(np.float32)
_LOW = np.uint64((1 << _TABLE_BITS) - 1)


@dataclass(frozen=True)
class NearDuplicateRules:
    """``common_share``: a shingle in a smaller share of documents counts as rare.

    ``rarity``: how much more a rare shingle weighs than one that every document has.
    ``block_bytes``: buckets with more text are searched in pairs of blocks of about this size.
    """

    threshold: float = 0.8
    bands: int = 14
    rows: int = 4
    common_share: float = 0.005
    rarity: float = 0.25
    block_bytes: int = 8 << 20


@dataclass(frozen=True)
class Weights:
    """Corpus weights of shingles: the common ones by hash (sorted), all others ``rare``."""

    hashes: np.ndarray
    weights: np.ndarray
    rare: float

    def features(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles (sorted) and their TF-IDF weights."""
        found = np.sort(found)
        first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1]))) if len(found) else np.zeros(0, int)
        times = np.diff(np.append(first, len(found)))
        found = found[first]
        weight = np.full(len(found), self.rare)
        if len(self.hashes) and len(found):
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            weight = np.where(self.hashes[at] == found, self.weights[at], weight)
        return found, weight * (1 + np.log(times))


def corpus_weights(docs: DataFrame, rules: NearDuplicateRules) -> Weights:
    """Rarity weights from the shingle counts of all documents.

    Each task reports the shingles in at least half of ``common_share`` of its own documents,
    so a reported total is short of the true one by less than that half share, and at most
    ``2 / common_share`` times the mean number of shingles per document can be kept: the table
    has the same bound for a corpus of any size.
    """
    half = rules.common_share / 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts, docs_seen, pending = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, []

        def merge():
            nonlocal held, counts, pending
            values = np.concatenate([held, *pending])
            each = np.concatenate([counts, np.ones(len(values) - len(held), np.int64)])
            order = np.argsort(values, kind="stable")
            values, each = values[order], each[order]
            first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else []
            held = values[first]
            counts = np.add.reduceat(each, first) if len(values) else each
            pending = []
            # Lossy counting: what has stayed below half the share so far may go.
            if len(held) > 4_000_000:
                common = counts >= half * docs_seen / 2
                held, counts = held[common], counts[common]

        waiting = 0
        for batch in batches:
            for found in shingles(batch.column(0)):
                found = np.sort(found)
                pending.append(found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found)
                docs_seen += 1
                waiting += len(found)
                if waiting > 2_000_000:
                    merge()
                    waiting = 0
        merge()
        common = counts >= max(half * docs_seen, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held[common].view(np.int64)), pa.array(counts[common])], names=["shingle", "documents"]
        )

    total = docs.where("text is not null").count()
    table = (
        docs.select("text").where("text is not null")
        .mapInArrow(count, "shingle long, documents long")
        .groupBy("shingle").agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= max(half * total, 1))
        .toArrow()
    )
    hashes = table.column("shingle").to_numpy().view(np.uint64)
    share = np.clip(table.column("documents").to_numpy() / max(total, 1), rules.common_share, 1.0)
    weights = 1 + rules.rarity * np.log(share) / np.log(rules.common_share)
    order = np.argsort(hashes)
    return Weights(hashes[order], weights[order], 1 + rules.rarity)


def band_hashes(found: np.ndarray, weight: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the document's consistent weighted samples."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))[:, None]
    best = np.full(bands * rows, np.inf, np.float32)
    sample = np.zeros(bands * rows, np.uint64)
    log_weight = np.log(weight).astype(np.float32)
    for a in range(0, len(found), 512):
        keys, logs = found[a : a + 512], log_weight[a : a + 512]
        bits = (keys ^ seeds) * np.uint64(0x9E3779B97F4A7C15)
        bits ^= bits >> np.uint64(29)
        r = _GAMMA_R[bits & _LOW]
        step = np.floor(logs / r + _UNIFORM[(bits >> np.uint64(16)) & _LOW])
        rank = _LOG_GAMMA_C[(bits >> np.uint64(32)) & _LOW] - r * (step - _UNIFORM[(bits >> np.uint64(16)) & _LOW] + 1)
        at = np.argmin(rank, axis=1)
        row = np.arange(len(at))
        better = rank[row, at] < best
        best = np.where(better, rank[row, at], best)
        drawn = mix(keys[at] + step[row, at].astype(np.int64).view(np.uint64))
        sample = np.where(better, drawn, sample)
    sample = mix(sample + seeds[:, 0]).reshape(bands, rows)
    out = np.zeros(bands, np.uint64)
    for k in range(rows):
        out = mix(out * np.uint64(31) + sample[:, k])
    return out.view(np.int64)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over the sum of the larger weights; 0 when both are empty."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def _signed(docs: DataFrame, weights: Weights, rules: NearDuplicateRules) -> DataFrame:
    """(doc_id, key, bands): the text's digest and its band hashes; null texts have neither."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(2), 1 << 24):
                rows = [
                    band_hashes(*weights.features(found), rules.bands, rules.rows) if len(found) else None
                    for found in shingles(part)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(part)),
                        batch.column(1).slice(start, len(part)),
                        pa.array(rows, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "key", "bands"],
                )

    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    return docs.select("doc_id", digest.alias("key"), "text").mapInArrow(
        sign, "doc_id long, key binary, bands array<long>"
    )


def _compared(pairs: DataFrame, bodies: DataFrame, weights: Weights, threshold: float) -> DataFrame:
    """The pairs (a, b) of text keys whose weighted Jaccard similarity reaches the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, pivot_features = None, None
        for batch in batches:
            keep = []
            keys = batch.column(1).to_pylist()
            for i, found in enumerate(shingles(batch.column(2))):
                if keys[i] != pivot:
                    pivot = keys[i]
                    pivot_features = weights.features(next(shingles(batch.column(3).slice(i, 1))))
                keep.append(weighted_jaccard(weights.features(found), pivot_features) >= threshold)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = bodies.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    right = bodies.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    rows = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return rows.mapInArrow(compare, "a binary, b binary")


def _placed(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members with ``root``, the component that the links put them in."""
    roots = components(links).withColumnRenamed("vertex", "key")
    return members.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))


def _to_pivot(members: DataFrame) -> DataFrame:
    """Each member's pair with its bucket's pivot, for members of other components than it."""
    bucket = ["band", "hash"]
    order = F.struct(F.xxhash64("key", *bucket).alias("o"), "key", "root")
    pivots = members.groupBy(*bucket).agg(
        F.min(order).alias("p"), F.min("root").alias("least"), F.max("root").alias("most")
    ).where("least <> most").select(*bucket, F.col("p.key").alias("b"), F.col("p.root").alias("b_root"))
    return (
        members.join(pivots, bucket).where("root <> b_root")
        .select(F.col("key").alias("a"), "b").distinct()
    )


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``start`` to before ``end``, one range after the other."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


def missing_links(
    features: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray, threshold: float, parts: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Pairs of similar texts that connect all ``groups`` which any similar pair connects.

    With ``parts``, only texts of different parts are compared.

    Similar texts share a large part of their weight, so the rarest shingle that they share comes
    early in both when shingles are put in order of rarity: before the weight from there on
    falls below the least shared weight.  Only these early shingles are looked up.
    """
    n, groups = len(features), groups.copy()
    first = np.concatenate(([0], np.cumsum([len(found) for found, _ in features]))).astype(np.int64)
    if not first[-1]:
        return []
    weight = np.concatenate([w for _, w in features])
    _, ids, times = np.unique(np.concatenate([f for f, _ in features]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), np.diff(first))
    total = np.bincount(owner, weight, n)
    order = np.lexsort((ids, times[ids], owner))
    ids, weight = ids[order], weight[order]
    onwards = np.append(np.cumsum(weight[::-1])[::-1], 0.0)
    share = (onwards[:-1] - onwards[first[1:]][owner]) / total[owner] + 1e-6
    several = times[ids] > 1
    # The lighter text of a pair shares at least 2t / (1 + t) of its weight, the heavier one t.
    indexed = np.flatnonzero(several & (share >= 2 * threshold / (1 + threshold)))
    indexed = indexed[np.argsort(ids[indexed], kind="stable")]
    holders, place = owner[indexed], np.searchsorted(ids[indexed], np.arange(len(times) + 1))
    looked_up = several & (share >= threshold)
    rank = np.empty(n, np.int64)
    rank[np.argsort(total, kind="stable")] = np.arange(n)
    own, links = np.zeros(len(times)), []
    for x in range(n):
        mine = slice(first[x], first[x + 1])
        early = ids[mine][looked_up[mine]]
        near = holders[_ranges(place[early], place[early + 1])]
        near = near[(rank[near] < rank[x]) & (groups[near] != groups[x])]
        near = np.unique(near if parts is None else near[parts[near] != parts[x]])
        if not len(near):
            continue
        own[ids[mine]] = weight[mine]
        at = _ranges(first[near], first[near + 1])
        sizes = first[near + 1] - first[near]
        shared = np.add.reduceat(np.minimum(own[ids[at]], weight[at]), np.cumsum(sizes) - sizes)
        own[ids[mine]] = 0
        for y in near[shared / (total[near] + total[x] - shared) >= threshold - 1e-6]:
            if groups[y] != groups[x] and weighted_jaccard(features[x], features[y]) >= threshold:
                links.append((x, int(y)))
                groups[groups == groups[y]] = groups[x]
    return links


def _missing(placed: DataFrame, bodies: DataFrame, weights: Weights, rules: NearDuplicateRules) -> DataFrame:
    """The links (a, b) that still connect members of a bucket, given each member's root.

    A large bucket is cut into blocks, and each pair of blocks is searched by itself.  Its
    largest component is connected already, so the blocks of it only meet those of the others.
    """
    bucket = ["band", "hash"]
    sized = placed.select(*bucket, "key", "root").join(bodies.select("key", "size"), "key")
    by_root = sized.groupBy(*bucket, "root").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("keys"),
    )
    # Two members have met as pivot and member.  Buckets of the same members are searched once.
    still_open = by_root.groupBy(*bucket).agg(
        F.max(F.struct("bytes", "root")).alias("main"), F.sum("bytes").alias("bytes"), F.sum("n").alias("n"),
        F.sum("keys").alias("keys"), F.count(F.lit(1)).alias("roots"),
    ).where("roots > 1 and n > 2").groupBy("n", "keys").agg(F.min(F.struct(*bucket, "main", "bytes")).alias("o"))
    whole = F.col("o.bytes") <= rules.block_bytes
    others = F.when(whole, 1).otherwise(F.ceil((F.col("o.bytes") - F.col("o.main.bytes")) / rules.block_bytes))
    main = F.when(whole, 0).otherwise(F.ceil(F.col("o.main.bytes") / rules.block_bytes))
    still_open = still_open.select(
        "o.band", "o.hash", F.col("o.main.root").alias("main_root"),
        others.cast("int").alias("others"), main.cast("int").alias("main"),
    )
    in_main = (F.col("main") > 0) & (F.col("root") == F.col("main_root"))
    dealt = F.xxhash64("key", F.lit(1))
    part = F.when(in_main, F.col("others") + F.pmod(dealt, F.col("main"))).otherwise(F.pmod(dealt, F.col("others")))
    meets = F.sequence(F.lit(0), F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("main")))
    rows = (
        sized.join(still_open, bucket)
        .select(*bucket, "key", "root", part.cast("int").alias("part"), F.explode(meets).alias("other"))
        .select(*bucket, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "key", "root")
        .join(bodies.select("key", "text"), "key")
    )

    def search(block: pa.Table) -> pa.Table:
        block = block.sort_by("key").combine_chunks()
        features = [weights.features(f) for part in block.column("text").chunks for f in shingles(part)]
        groups = np.unique(np.array(block.column("root").to_pylist(), object), return_inverse=True)[1]
        apart = block.column("i")[0] != block.column("j")[0]
        links = missing_links(features, groups, rules.threshold, block.column("part").to_numpy() if apart else None)
        keys = block.column("key").to_pylist()
        return pa.table({side: pa.array([keys[link[k]] for link in links], pa.binary()) for k, side in enumerate("ab")})

    return rows.groupBy(*bucket, "i", "j").applyInArrow(search, "a binary, b binary")


def near_duplicates(docs: DataFrame, rules: NearDuplicateRules | None = None) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, links and kept.

    Documents are near duplicates when the weighted Jaccard similarity of their five-word
    shingles is at least ``rules.threshold``; classes are the connected groups.  ``class_id`` is
    the least doc_id of the class, whose row is the one kept; ``links`` counts the found links
    of the document's text to other texts.

    Equal texts are always one class, empty ones included.  A null text is a class of its own
    and is kept.  Rows that repeat a doc_id each get a row; those of one class and of the least
    doc_id are all kept.  A text that only rows without doc_id have is matched with its equal
    copies alone.  Only doc_id and text
    are read, so further columns of any name do not matter.
    """
    rules = rules or NearDuplicateRules()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weights = corpus_weights(docs, rules)
    signed = saved(_signed(docs, weights, rules), "signed")
    texts = signed.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
    )
    buckets = saved(
        texts.where("doc_id is not null").select("key", "doc_id", F.posexplode("bands").alias("band", "hash")), "buckets"
    )
    shared = buckets.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "hash")
    members = saved(buckets.join(shared, ["band", "hash"]), "members")
    wanted = members.groupBy("key").agg(F.first("doc_id").alias("doc_id"))
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    bodies = saved(
        docs.join(wanted, "doc_id").where(digest == F.col("key"))
        .select("key", "text", F.octet_length("text").alias("size")).dropDuplicates(["key"]),
        "bodies",
    )
    links = saved(_compared(_to_pivot_of_all(members), bodies, weights, rules.threshold), "near")
    links = saved(links.unionByName(_compared(_to_pivot(_placed(members, links)), bodies, weights, rules.threshold)), "near")
    links = saved(links.unionByName(_missing(_placed(members, links), bodies, weights, rules)).distinct(), "near")
    roots = components(links).withColumnRenamed("vertex", "key")
    degree = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("links"))
    sizes = signed.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("n")
    ).join(roots, "key", "left").join(degree, "key", "left").withColumn("root", F.coalesce("root", "key"))
    sizes = saved(sizes, "texts")
    classes = sizes.groupBy("root").agg(F.min("least_id").alias("class_id"), F.sum("n").alias("class_size"))
    grouped = sizes.join(classes.where("class_size > 1"), "root").select("key", "class_id", "class_size", "links")
    return signed.select("doc_id", "key").join(grouped, "key", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_size").isNull()).alias("kept"),
    )


def _to_pivot_of_all(members: DataFrame) -> DataFrame:
    """Each member's pair with the least key of its bucket: mostly one pivot for all bands."""
    pivots = members.groupBy("band", "hash").agg(F.min("key").alias("b"))
    return members.join(pivots, ["band", "hash"]).where("key <> b").select(F.col("key").alias("a"), "b").distinct()
