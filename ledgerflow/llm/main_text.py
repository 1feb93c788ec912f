"""The main text of web pages: markup roles first, then a suffix array over each host's pages.

A page is cut into blocks.  Blocks in menus, headers, footers, sidebars, notices, adverts,
forms and reader comments are page furniture; blocks in a marked article are its text.  All
others are open, and there the host decides: the token streams of its whole pages are joined, and
what long substrings that distinct pages share cover is removed from the open blocks.  So an
unmarked teaser goes that quotes another page's article, and the article itself stays whole.

The host's suffix array is spread over the tasks by the first words of the suffixes, and ordered by
these only: suffixes that share a long substring stand together whatever follows.  Pages of equal
text are copies of one page, and what only they share stays.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import saved
from ledgerflow.llm.word_hashes import mix

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements that hold page furniture, and words that mark other elements as such in a class, id or
#: role.  The whole name must say so: its other words may only tell the element's place or shape.
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog button head".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "commentlist consent contentinfo cookie cookies disqus footer header masthead menu menubar modal nav "
    "navbar navigation newsletter notice notices popup promo promoted related replies search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PLACE_WORDS = frozenset(
    "area bar block bottom box buttons container content fixed global group inner item items left links list main "
    "mobile outer page post posts primary right secondary section site slot sticky top widget wrap wrapper".split()
)
#: Elements that hold the page itself are no furniture, whatever their class says.
_PAGE_TAGS = frozenset("html body main article".split())
#: Elements that stand within a line of text; all others begin and end a block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out, and whether the next block ends them or only the next such one.
_ENDED_BY_BLOCK = frozenset(["p"])
_ENDED_BY_NEXT = frozenset("li dt dd".split())

FURNITURE, OPEN, ARTICLE = 0, 1, 2


@dataclass(frozen=True)
class BoilerplateRules:
    """``run_words``: shared substrings of fewer words do not count as boilerplate."""

    run_words: int = 8


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE_TAGS:
        return not (tag == "header" and in_article)
    if "=" not in attributes or tag in _PAGE_TAGS:
        return False
    for found in _ROLE.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = {word.lower() for word in _NAME_PARTS.findall(name)}
            if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | PLACE_WORDS:
                return True
    return False


def page_blocks(page: str) -> list[tuple[int, str]]:
    """The blocks of a page in order: (role, text with single spaces).

    An element without an end tag ends with its parent.
    """
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    elements: list[str] = []
    furniture = None  # the place in ``elements`` of the outermost furniture

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                inside = "article" in elements or "main" in elements
                blocks.append((OPEN if furniture is None and not inside else ARTICLE if furniture is None else FURNITURE, text))
            parts.clear()

    def close(place: int) -> None:
        nonlocal furniture
        if furniture is not None and place <= furniture:
            end_block()
            furniture = None
        del elements[place:]

    for piece in _PIECE.finditer(page):
        if (text := piece["text"]) is not None:
            parts.append(text)
            continue
        if (tag := piece["tag"]) is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE_TAGS:
            end_block()
        if piece["close"]:
            if tag in elements:
                close(len(elements) - 1 - elements[::-1].index(tag))
            continue
        last = elements[-1] if elements else ""
        if last in _ENDED_BY_BLOCK and tag not in INLINE_TAGS or last in _ENDED_BY_NEXT and tag in _ENDED_BY_NEXT:
            close(len(elements) - 1)
        elif tag == "body" and "head" in elements:
            close(elements.index("head"))
        if tag in _VOID_TAGS:
            continue
        if furniture is None and _is_furniture(tag, piece["attributes"], "article" in elements or "main" in elements):
            end_block()
            furniture = len(elements)
        elements.append(tag)
    end_block()
    return blocks


def _stream(blocks: list[tuple[int, str]]) -> tuple[list[str], list[int]]:
    """All words of a page, and each one's open block (-1: none)."""
    words, place = [], []
    for k, (role, text) in enumerate(blocks):
        found = text.split(" ")
        words += found
        place += [k if role == OPEN else -1] * len(found)
    return words, place


def _whole_text(blocks: list[tuple[int, str]]) -> str:
    return " ".join(text for role, text in blocks if role != FURNITURE)


def _text_without(blocks: list[tuple[int, str]], shared: np.ndarray) -> str:
    """The page's text without the ``shared`` words of its stream that are in open blocks."""
    kept: dict[int, list[str]] = {}
    for word, k, gone in zip(*_stream(blocks), shared.tolist(), strict=True):
        if k >= 0 and not gone:
            kept.setdefault(k, []).append(word)
    texts = (t if role == ARTICLE else " ".join(kept.get(k, ())) for k, (role, t) in enumerate(blocks) if role)
    return " ".join(t for t in texts if t)


def _blocks_of(roles: pa.Array, texts: pa.Array) -> list[list[tuple[int, str]]]:
    return [list(zip(r, t, strict=True)) for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True)]


_PLACE = np.random.default_rng(13).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _texts_of(blocks: DataFrame, rules: BoilerplateRules, result: str) -> DataFrame:
    """The main text of every page, given its number and blocks, which are saved."""
    run = rules.run_words

    def first_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                piece = batch.slice(at, 64)
                rows, starts, hashes, is_open, copies = [], [], [], [], []
                for i, page in enumerate(_blocks_of(piece.column(2), piece.column(3))):
                    words, place = _stream(page)
                    n = max(len(words) - run + 1, 0)
                    code = {w: int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest()) for w in set(words)}
                    codes = np.array([code[w] for w in words], np.uint64)
                    total, touches = np.zeros(n, np.uint64), np.zeros(n, bool)
                    for k in range(run):
                        total = mix(total + codes[k : k + n] * _PLACE[k % len(_PLACE)])
                        touches |= np.array(place, np.int64)[k : k + n] >= 0
                    text = hashlib.blake2b(_whole_text(page).encode(), digest_size=8).digest()
                    rows.append(np.full(n, i))
                    starts.append(np.arange(n))
                    hashes.append(total.view(np.int64))
                    is_open.append(touches)
                    copies.append(np.full(n, int.from_bytes(text, signed=True)))
                row = pa.array(np.concatenate(rows))
                rest = [pa.array(np.concatenate(c)) for c in (starts, hashes, is_open, copies)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(row), piece.column(1).take(row), *rest],
                    names=["host", "page", "at", "run", "open", "copy"],
                )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            pages = _blocks_of(batch.column(2), batch.column(3))
            for page, starts in zip(pages, batch.column(4).to_pylist(), strict=True):
                shared = np.zeros(len(_stream(page)[0]), bool)
                for k in range(run if starts else 0):
                    shared[np.array(starts) + k] = True
                texts.append(_text_without(page, shared))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    is_open = F.array_contains("roles", OPEN)
    # Hosts, and places to remove, are saved before they are joined: their size decides how.
    hosts = saved(blocks.where(is_open).select("host").distinct(), "open-hosts")
    suffixes = saved(blocks.join(hosts, "host", "left_semi").select("host", "page", "roles", "texts").mapInArrow(
        first_words, "host string, page long, at long, run long, open boolean, copy long"
    ), "suffixes")
    shared = suffixes.groupBy("host", "run").agg(
        F.min("copy").alias("least"), F.max("copy").alias("most"), F.max("open").alias("any_open")
    ).where("any_open and least <> most").select("host", "run")
    starts = suffixes.where("open").join(shared, ["host", "run"]).groupBy("page").agg(F.collect_list("at").alias("starts"))
    found = blocks.join(saved(starts, "boilerplate"), "page", "left")
    return found.select("page_id", "url", "roles", "texts", "starts").mapInArrow(clean, result)


def main_texts(pages: DataFrame, rules: BoilerplateRules | None = None) -> DataFrame:
    """The main text of every page: page_id, url, text.

    White space inside a block becomes one space, and blocks are joined by one space in page
    order.  Character references are decoded.  A null or empty html, and a page of furniture
    only, has an empty text.  Pages without a url form one host; a null page_id is kept.  Rows
    that are repeated are pages each.  Only page_id, url and html are read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select(host.alias("host"), F.monotonically_increasing_id().alias("page"), "page_id", "url", "html")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                piece = batch.slice(at, 512)
                blocks = [page_blocks(page or "") for page in piece.column(4).to_pylist()]
                roles = pa.array([[role for role, _ in b] for b in blocks], pa.list_(pa.int32()))
                texts = pa.array([[text for _, text in b] for b in blocks], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:4], roles, texts], names=["host", "page", "page_id", "url", "roles", "texts"]
                )

    page_id = pages.schema["page_id"].dataType.simpleString()
    schema = f"host string, page long, page_id {page_id}, url string, roles array<int>, texts array<string>"
    blocks = saved(rows.mapInArrow(cut, schema), "blocks")
    return _texts_of(blocks, rules or BoilerplateRules(), f"page_id {page_id}, url string, text string")
