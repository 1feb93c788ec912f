"""Web archives, page texts and URL verdicts on small made-up pages."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.main_text import FURNITURE, main_texts, page_blocks
from ledgerflow.llm.url_filter import UrlRule, judge_urls, train_url_model
from ledgerflow.llm.web_archive import ArchiveRules, archived_pages, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string, host string"


def _pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "clash", "clash") for i, u, h in rows], SCHEMA)


def test_archives_give_back_every_payload_once(spark):
    long, other = "<p>é long page</p>" * 100, "<p>other</p>" * 200
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (9, None, long), (3, "http://a/\r\n3", "short"),
            (4, "http://a/4", "short"), (5, "http://a/5", None), (6, "http://a/6", other), (None, "http://a/7", long)]
    got = {r["page_id"]: r for r in archived_pages(_pages(spark, rows)).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        payload, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisits = html == long and page != 9
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if revisits else ("response", None))
        assert r["payload"] == (None if revisits else payload)
    assert archived_pages(_pages(spark, [])).count() == 0


def test_each_archive_is_read_by_a_task_of_its_own(spark, scratch_dir):
    draw = random.Random(2)
    pages = _pages(spark, [(k, "http://a", draw.randbytes(3000).hex()) for k in range(60)])
    rules = ArchiveRules(sample_bytes=10_000, archive_bytes=30_000)
    archives = write_archives(pages, f"file://{scratch_dir}", rules)
    read = read_archives(archives, f"file://{scratch_dir}").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in read) == 60 and len(read) > archives.count() // 2 > 1


ARTICLE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use <b>cookies</b></div>
<article><header><h1>Head&nbsp;line</h1></header><p>One &amp; t<b>w</b>o<br>three<p>Four   five
<aside>More</aside><div class="ad">Buy</div><form>Name</form><div id="comments"><p>First!</p></div></article>
<footer>&copy; Site</footer>"""


def test_article_text_without_page_furniture(spark):
    rows = [(1, "http://h/1", ARTICLE), (2, None, None), (3, "x", ""), (4, "x", "plain < text"), (5, "x", "<nav>a</nav>"),
            (6, "x", "<article><p>cut off <b>here"), (7, "x", "<p>" + "word " * 50_000)]
    got = {r["page_id"]: r["text"] for r in main_texts(_pages(spark, rows)).collect()}
    assert got[1] == "Head line One & two three Four five"
    assert (got[2], got[3], got[4], got[5], got[6]) == ("", "", "plain < text", "", "cut off here")
    assert got[7].count("word") == 50_000
    assert main_texts(_pages(spark, [])).count() == 0


def test_unmarked_boilerplate_of_a_host_goes_and_unique_text_stays(spark):
    same = "this shop is open every day from nine to five and closed on public holidays"
    draw = random.Random(5)
    own = {i: " ".join(str(draw.randrange(10**6)) for _ in range(30)) for i in range(12)}
    rows = [(i, "https://shop.example/p", f"<div>{same}</div><p>{text}</p>") for i, text in own.items()]
    rows.append((99, "https://other.example/p", f"<div>{same}</div>"))
    got = {r["page_id"]: r["text"] for r in main_texts(_pages(spark, rows)).collect()}
    assert got == own | {99: same}


def test_removed_words_equal_a_search_of_all_windows(spark):
    """Made-up pages of few words on few hosts: what eight words in a row share with another page goes."""
    draw = random.Random(3)
    pages = [(k, f"https://h{k % 3}.example/p", draw.choices(["la", "lo"], k=draw.randint(0, 60)) + [f"end{k}"]) for k in range(60)]
    holders = {}
    for k, url, words in pages:
        for i in range(len(words) - 7):
            holders.setdefault((url, *words[i : i + 8]), set()).add(k)
    want = {}
    for k, url, words in pages:
        gone = {j for i in range(len(words) - 7) if len(holders[(url, *words[i : i + 8])]) > 1 for j in range(i, i + 8)}
        want[k] = " ".join(w for j, w in enumerate(words) if j not in gone)
    rows = [(k, url, f"<div>{' '.join(words)}</div>") for k, url, words in pages]
    assert {r["page_id"]: r["text"] for r in main_texts(_pages(spark, rows)).collect()} == want


@pytest.mark.parametrize(("page", "text"), [
    ('<body class="single comments-open"><article class="post no-comments"><p>Story</p></article></body>', "Story"),
    ('<article>One <div class="share-price-table">Price 7</div></article>', "One Price 7"),
    ('<article><div><form><input name="q">Search</div><p>After the form</p></article>', "After the form"),
    ('<div class="site-footer">Imprint</div><div id="commentList"><article>Nice!</article></div><p>Text', "Text"),
    ('<ul><li class="ad"><div>Buy</div>now<li>Point one<li>Point two</ul>', "Point one Point two"),
    ('<article><p>Kept<aside>Not this<p>nor this</aside><p>Kept too</article>', "Kept Kept too"),
])
def test_furniture_is_told_by_whole_names_and_ends_with_its_parent(page, text):
    assert " ".join(t for role, t in page_blocks(page) if role != FURNITURE) == text


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    draw = random.Random(1)
    # Made-up labelled URLs: bad ones are long and full of digits and parameters.
    labelled = [(f"http://h{k % 40}.example.org/a/{draw.choice('abc')}", 0) for k in range(600)]
    labelled += [(f"http://h{k % 40}.example.org/{draw.randrange(10**12)}?a={k}&b=1&c=2", 1) for k in range(600)]
    draw.shuffle(labelled)
    model = train_url_model(spark.createDataFrame([*labelled[:900], (None, 1), ("x", None)], "url string, bad int"))
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/")]
    held = [(k, url, "") for k, (url, _) in enumerate(labelled[900:])]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(_pages(spark, held), rules, model).collect()}
    right = sum((got[k] == "block") == bool(bad) for k, (_, bad) in enumerate(labelled[900:]))
    assert right > 0.95 * len(held)
    rows = [(1, "http://A.Example.NET/en/x?q", ""), (2, "http://b.net/en/", ""), (3, "http://example.com/de/1#x", ""),
            (4, "http://notexample.com/de/", ""), (5, None, ""), (6, "no scheme", ""), (7, "http://b.net", "")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in judge_urls(_pages(spark, rows), rules, model).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/"), 2: ("b.net", "/en/", "net/"), 3: ("example.com", "/de/1", "example.com/de/"),
        4: ("notexample.com", "/de/", None), 5: ("", "", None), 6: ("", "", None), 7: ("b.net", "", None),
    }
    empty = train_url_model(spark.createDataFrame([], "url string, bad int"))
    assert judge_urls(_pages(spark, rows[:2]), [], empty).where("verdict = 'allow'").count() == 2


def test_boilerplate_of_a_large_host_goes_and_copied_pages_stay(spark):
    menu = " ".join(f"item{k}" for k in range(40))
    seldom = "this notice stands on two pages of the whole shop and nowhere else"
    rows = [(i, "https://shop.example/p", f"<div>{menu}</div><p>own{i} text{i}</p>") for i in range(1200)]
    rows += [(i, "https://shop.example/q", f"<p>only{i}</p><div>{seldom}</div><article>story {i}</article>") for i in (2000, 2001)]
    copied = " ".join(f"copied{k}" for k in range(30))
    rows += [(i, "https://shop.example/r", f"<p>{copied}</p>") for i in (3000, 3001)]
    got = {r["page_id"]: r["text"] for r in main_texts(_pages(spark, rows)).collect()}
    want = {i: f"own{i} text{i}" for i in range(1200)} | {i: f"only{i} story {i}" for i in (2000, 2001)}
    assert got == want | {3000: copied, 3001: copied}


def test_unmarked_teaser_of_another_article_goes_and_the_article_stays(spark):
    opening = "the harbour opened again on monday after two weeks of repairs"
    rows = [(1, "https://news.example/1", f"<article><p>{opening}</p><p>ships came</p></article>"),
            (2, "https://news.example/2", f"<div>{opening}</div><article>bread is dearer</article>"),
            (3, "https://other.example/3", f"<div>{opening}</div><article>another host</article>")]
    got = {r["page_id"]: r["text"] for r in main_texts(_pages(spark, rows)).collect()}
    assert got == {1: f"{opening} ships came", 2: "bread is dearer", 3: f"{opening} another host"}


def test_urls_are_judged_by_all_labels_of_their_host(spark):
    draw = random.Random(7)
    name = lambda: "".join(draw.choices("abcdefgh", k=8))
    hosts = {name(): k % 2 for k in range(400)}
    rows = [(f"http://{host}.example.org/{name()}", bad, host) for host, bad in hosts.items() for _ in range(4)]
    labelled = spark.createDataFrame(rows, "url string, bad int, name string")
    # Hosts without a URL in the half that is counted for fitting.
    uncounted = labelled.groupBy("name").agg(F.min(F.pmod(F.xxhash64("url"), F.lit(2))).alias("half")).where("half = 1")
    pages = [(k, f"http://{r['name']}.example.org/{name()}", "") for k, r in enumerate(uncounted.orderBy("name").collect())]
    got = judge_urls(_pages(spark, pages), [], train_url_model(labelled.select("url", "bad"))).collect()
    right = [(r["verdict"] == "block") == bool(hosts[r["host"].split(".")[0]]) for r in got]
    assert len(right) > 10 and sum(right) > 0.9 * len(right)
