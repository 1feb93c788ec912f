"""Language, leaks, mixing and sharding on small made-up tables, and the whole pipeline."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import OverlapRules, benchmark_overlaps
from ledgerflow.llm.language import language_of, train
from ledgerflow.llm.mixing import MixTarget, leaf_budgets, mix_sources
from ledgerflow.llm.sharding import cheapest_transfers, reshard, text_size, with_slots

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string"
WORDS = {
    "en": "the of and house water people where think light every morning".split(),
    "de": "der die und haus wasser leute wohin denken licht jeden morgen".split(),
}


def _docs(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)


def test_languages_of_held_out_texts_and_of_unseen_words(spark):
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(WORDS[lang], k=12)), lang, "s") for k, lang in enumerate(["en", "de"] * 60)]
    model = train(_docs(spark, [*rows[:80], (900, None, "en", "s"), (901, "text", None, "s")]))
    odd = [(500, None, None, None), (501, "", None, None), (502, "12 !?", None, None),
           (503, "waterlight thinking", None, None), (504, "WASSERLICHT denkende", None, None), (505, "the " * 50_000, None, None),
           (506, "\u2764\ufe0f \u2600\ufe0f 12", None, None), (507, "1\ufe0f\u20e3", None, None)]
    out = _docs(spark, rows[80:] + odd).select("doc_id", language_of(F.col("text"), model).alias("l"))
    got = {r["doc_id"]: tuple(r["l"]) for r in out.collect()}
    assert all(got[k][0] == lang for k, _, lang, _ in rows[80:])
    assert [got[k] for k in (500, 501, 502, 506, 507)] == [("und", 0.0)] * 5
    assert [got[k][0] for k in (503, 504, 505)] == ["en", "de", "en"]
    assert all(0 <= score <= 1 for _, score in got.values())
    none = train(_docs(spark, []))
    assert _docs(spark, rows[:1]).select(language_of(F.col("text"), none)["lang_pred"]).first()[0] == "und"


def test_leaks_are_found_with_replaced_words_and_clean_texts_are_not(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    items = [[word() for _ in range(n)] for n in (30, 15, 9, 5)]
    around = lambda middle: " ".join([word() for _ in range(40)] + middle + [word() for _ in range(40)])
    replaced = [w if k % 7 else "changed" for k, w in enumerate(items[0])]
    rows = [(1, around(items[0])), (2, around(replaced)), (3, around(items[1]).upper()), (4, " ".join(items[2])),
            (5, around([])), (6, None), (7, ""), (8, around(items[0][:6])), (9, around(items[3])), (None, around(items[1])),
            (10, around(items[0][10:26]))]
    docs = _docs(spark, [(i, t, None, None) for i, t in rows])
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (7, None), (8, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["start"], r["words"]) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert set(got) == {(1, 0), (2, 0), (3, 1), (4, 2), (None, 1), (10, 0)}
    assert got[1, 0] == (40, 13) and got[4, 2] == (0, 9)
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def test_every_accepted_pattern_of_replaced_words_is_found(spark):
    items = {size: [f"w{size}x{k}" for k in range(size)] for size in range(8, 14)}
    for sizes in ([13], range(8, 14)):
        rows = []
        for size in sizes:
            for gone in itertools.combinations(range(size), size - math.ceil(size * 0.75)):
                rows.append((len(rows), " ".join("new" if k in gone else w for k, w in enumerate(items[size])), None, None))
        benchmark = spark.createDataFrame([(n, " ".join(items[n])) for n in sizes], "item_id long, text string")
        assert benchmark_overlaps(_docs(spark, rows), benchmark).count() == len(rows)


def _best_window(doc: list[str], item: list[str]) -> tuple[int, int] | None:
    """(start, words) of the best agreeing window, by comparing all windows of both."""
    size = min(13, len(item))
    agree = lambda at, start: sum(a == b for a, b in zip(doc[at : at + size], item[start : start + size], strict=True))
    words, before = max(
        (agree(at, start), -at) for at in range(len(doc) - size + 1) for start in range(len(item) - size + 1)
    )
    return (-before, words) if words >= math.ceil(size * 0.75) else None


@pytest.mark.parametrize("broadcast_seeds", [200_000, 0])
def test_leaks_equal_a_search_of_all_windows(spark, broadcast_seeds):
    draw = random.Random(8)
    items = {k: [f"i{k}w{n}" for n in range(draw.choice([9, 12, 20, 45]))] for k in range(6)}
    items[9] = [f"long{n}" for n in range(10_000)]
    rows = []
    for k in range(60):
        item = draw.choice([items[n] for n in range(6)])
        start = draw.randrange(len(item) - 8)
        part = [w if draw.random() > 0.2 else f"new{draw.random()}" for w in item[start : start + draw.randint(8, 30)]]
        rows.append((k, [f"d{draw.random()}".replace(".", "") for _ in range(15)] + part + ["end"] * 5))
    rows = [(k, [w.replace(".", "") for w in words]) for k, words in rows]
    found = {(k, n): _best_window(words, items[n]) for k, words in rows for n in range(6)}
    rows.append((100, items[9][500:9000]))
    found[100, 9] = (0, 13)
    docs = _docs(spark, [(k, " ".join(words), None, None) for k, words in rows])
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in items.items()], "item_id long, text string")
    out = benchmark_overlaps(docs, benchmark, OverlapRules(broadcast_seeds=broadcast_seeds)).collect()
    assert {(r["doc_id"], r["item_id"]): (r["start"], r["words"]) for r in out} == {k: v for k, v in found.items() if v}


def test_budgets_fill_siblings_before_ancestors(spark):
    leaves = [("a", "en", "big", 1000.0), ("a", "en", "tiny", 10.0), ("a", "de", "x", 1000.0), ("b", "en", "y", 1000.0)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, available double")
    target = MixTarget(budget=800 / 3010, weights={("b",): 3.0, ("a", "en"): 3.0}, max_epochs=2)
    got = {(r["domain"], r["lang"], r["source"]): r["budget"] for r in leaf_budgets(table, target).collect()}
    # Half of the 150 tokens of a/en are due to "tiny", which has 20: its sibling takes the rest.
    want = {("a", "en", "big"): 130, ("a", "en", "tiny"): 20, ("a", "de", "x"): 50, ("b", "en", "y"): 600}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_mix_meets_its_budgets_with_whole_epochs_and_a_prefix(spark):
    draw = random.Random(2)
    rows = [(k, "w " * draw.randint(1, 30), "en" if k % 3 else None, "hot" if k % 2 else "s") for k in range(6000)]
    rows += [(7000, None, None, None), (7001, "", "en", "hot"), (None, "a b", "en", "hot")]
    target = MixTarget(budget=1.5, weights={("d", "", "s"): 4.0}, max_epochs=3)
    out = mix_sources(_docs(spark, rows), F.lit("d"), target).toPandas()
    assert len(out) == len(rows) and out["epochs"].between(0, 3).all()
    used = (out["tokens"] * out["epochs"]).groupby([out["lang"], out["source"]]).sum()
    budget = 1.5 * out["tokens"].sum() / 2
    have = out.groupby(["lang", "source"])["tokens"].sum()
    small = min(3 * have["", "s"], budget * 0.8)
    assert abs(used["", "s"] - small) <= 30 and abs(used["", "hot"] - (budget - small)) <= 45
    assert abs(used["en"].sum() - budget) <= 60
    assert mix_sources(_docs(spark, []), F.lit("d"), target).count() == 0


def test_transfers_move_as_few_bytes_as_any_plan():
    for sizes in itertools.product(range(4), repeat=3):
        total = sum(sizes)
        capacities = [total // 2, total - total // 2, 0]
        flow = cheapest_transfers(list(sizes), capacities)
        assert [sum(v for (i, _), v in flow.items() if i == k) for k in range(3)] == list(sizes)
        assert [sum(v for (_, j), v in flow.items() if j == k) for k in range(3)] == capacities
        moved = sum(v for (i, j), v in flow.items() if i != j)
        assert moved == sum(max(0, s - c) for s, c in zip(sizes, capacities, strict=True))


def test_shards_get_equal_bytes_and_gapless_slots(spark):
    draw = random.Random(3)
    rows = [(k, "é" * draw.randint(0, 400), "en", "s") for k in range(9000)] + [(None, None, None, None)] * 2
    old = F.when(F.col("doc_id") < 6000, 0).when(F.col("doc_id") < 8000, 1).otherwise(F.lit(None))
    dealt = reshard(_docs(spark, rows), old, [1.0] * 4)
    out = with_slots(dealt.rows, len(rows)).select("doc_id", "shard", "slot", text_size().alias("size")).toPandas()
    assert len(out) == len(rows)
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() < 4 * 801
    slots = defaultdict(list)
    for shard, slot in zip(out["shard"], out["slot"], strict=True):
        slots[shard].append(slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    empty = reshard(_docs(spark, []), F.lit(0), [1.0] * 4)
    assert empty.affected == [] and with_slots(empty.rows, 0).count() == 0


@pytest.mark.parametrize(("before", "after"), [(8, 4), (3, 7)])
def test_fewer_and_more_shards_get_equal_bytes(spark, before, after):
    rows = [(k, "t" * 9, "en", "s") for k in range(4000)]
    dealt = reshard(_docs(spark, rows), F.col("doc_id") % before, [1.0] * after)
    sizes = {r["shard"]: r["count"] for r in dealt.rows.groupBy("shard").count().collect()}
    assert set(sizes) == set(range(after)) and max(sizes.values()) - min(sizes.values()) <= before
    stay = dealt.rows.where(F.col("doc_id") % before == F.col("shard")).count()
    assert abs(stay - min(before, after) * 4000 // max(before, after)) <= before
    assert dealt.affected == list(range(max(before, after)))


def test_pipeline_on_real_tables_and_on_odd_ones(spark, data_root):
    import corpus_pipeline

    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        documents = spark.read.parquet(f"{folder}/documents.parquet")
        out = corpus_pipeline.run(spark, folder)
        assert set(out.columns) == {*documents.columns, "shard", "slot"}
        ids = [r["doc_id"] for r in out.select("doc_id").where("doc_id is not null").collect()]
        assert len(ids) == len(set(ids)) and 0 < len(ids) <= documents.count()


def test_each_pipeline_stage_drops_only_what_it_should(spark, scratch_dir):
    import corpus_pipeline as pipeline

    draw = random.Random(5)
    text = lambda lang, n=60: " ".join(draw.choices(WORDS[lang], k=n))
    rows = [(k, text(lang), lang, "s") for k, lang in enumerate(["en", "de"] * 40)]
    leak = " ".join(f"question{k}" for k in range(20))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    ids = lambda stage, docs: sorted(r["doc_id"] for r in stage(spark, _docs(spark, docs), scratch_dir).select("doc_id").collect())
    every = [row[0] for row in rows]

    odd = [(200, None, "en", "s"), (201, "", "en", "s"), (202, "12 34", "en", "s")]
    assert ids(pipeline.identify_language, rows + odd) == every
    copies = [(300, rows[7][1], "de", "s"), (301, rows[7][1] + " wohin", "de", "t"), (7, rows[7][1], "de", "s")]
    assert ids(pipeline.drop_near_duplicates, rows + copies) == every
    leaks = [(400, f"{text('en')} {leak} {text('en')}", "en", "s"), (401, leak.upper(), None, None)]
    assert ids(pipeline.drop_benchmark_leaks, rows + leaks + odd) == every + [200, 201, 202]
    dealt = pipeline.deal_to_shards(spark, _docs(spark, rows + odd), scratch_dir).collect()
    assert sorted(r["doc_id"] for r in dealt) == every + [200, 201, 202] and {r["shard"] for r in dealt} <= set(range(16))
    mixed = ids(pipeline.mix_to_weights, rows + odd)
    assert set(mixed) < {*every, 200, 201, 202} and len(mixed) == len(set(mixed)) > 0.8 * len(rows)
