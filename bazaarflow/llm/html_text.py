"""Main text of web pages: markup first, then what the pages of a host repeat.

Markup tells most blocks apart: paragraphs inside an article are text; menus, headers, footers,
forms, adverts and the like are not.  Only an element's own tag and whole class names count, so a
wrapper called ``content-sidebar-wrap`` doesn't take its article with it.  Blocks that markup leaves
open (loose text inside an article, and all unmarked blocks of a page without one) are judged by
repetition.

For that, the open blocks of all pages of a host form one stream of words, in which block ends have
marks of their own.  Prefix doubling, as used to build suffix arrays, names every position after the
``RUN`` words and marks that follow: two positions have the same name if their suffixes agree so far.
Names are hashes, so they mean the same in all tasks and Spark brings equal ones together.  A name
found on ``SHARED_PAGES`` distinct pages starts a repeated passage; longer passages are chains of such
positions.  An open block that passages cover is boilerplate, one of its own words is kept.  Pages
with the same open text count as one, so a page under several addresses isn't taken for boilerplate,
and a page of which nothing would be left keeps its text.

Pages are parsed anew in each pass: that is cheaper than to store or move their text.
"""

from __future__ import annotations

import hashlib
import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table, settle
from bazaarflow.llm.words import blocks, find_words, mix, span_hashes, text_bytes

RUN = 8
MARKS = 4  # at each end of a block, so that a run fits around a single word
SHARED_PAGES = 3  # of two pages with common text, one may be an edited copy of the other
COVERED_SHARE = 0.7

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>"
    r"|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_HINT = re.compile(r"\b(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split())
ASIDE_TAGS = set("nav footer aside button select menu dialog head object audio video canvas".split())
# Whole class names, roles and (of containers) ids of what is not main text.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising ad-slot ad-banner ad-container sponsor sponsored promo promotion banner"
    " cookie cookies cookie-banner cookie-notice consent gdpr notice notices alert popup modal overlay newsletter newsletter-signup"
    " subscribe subscription signup login search searchbox search-form sidebar site-sidebar nav navbar navigation main-nav site-nav"
    " nav-menu menu toolbar breadcrumb breadcrumbs pagination pager footer site-footer page-footer comment comments comment-list"
    " comments-area comment-respond respond replies disqus social social-links social-share share share-buttons sharing related"
    " related-posts related-articles recommended recommendations widget widget-area complementary contentinfo".split()
)
HEADER_NAMES = set("header masthead site-header page-header".split())


@dataclass
class Block:
    verdict: str  # "keep", "drop" or "open"
    text: str


@dataclass
class _Element:
    tag: str
    aside: bool
    form: bool  # a form may hold a whole page, so an article inside it is text again
    article: bool
    paragraph: bool


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    stack: list[_Element] = field(default_factory=lambda: [_Element("", False, False, False, False)])
    has_article: bool = False

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.pieces)).split())
        self.pieces.clear()
        if text:
            at = self.stack[-1]
            verdict = "drop" if at.aside or at.form else "keep" if at.article and at.paragraph else "open" if at.article else "outside"
            self.blocks.append(Block(verdict, text))


def _is_aside(tag: str, rest: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    for name, *values in _HINT.findall(rest):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
        elif tag not in ("html", "body", "main") and not (name == "id" and tag in PARAGRAPHS):
            own = set(value.split())
            if own & ASIDE_NAMES or not in_article and own & HEADER_NAMES:
                return True
    return False


def page_blocks(source: str) -> list[Block]:
    """Cut a page into blocks of text in page order, each with what its markup says.

    Character references are decoded and white space becomes single spaces.  Elements that are
    never closed end with the element around them.
    """
    page, last = _Page(), 0
    for match in _MARKUP.finditer(source):
        page.pieces.append(source[last : match.start()])
        last = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            page.pieces.append(" ")
            continue
        page.end_block()
        tags = [e.tag for e in page.stack]
        if match["close"]:
            if tag in tags:
                del page.stack[len(tags) - 1 - tags[::-1].index(tag) :]
        elif tag not in VOID and not match["rest"].endswith("/"):
            if page.stack[-1].tag == "p":  # a block ends the paragraph before it
                page.stack.pop()
            above = page.stack[-1]
            main = tag in ("article", "main") or re.search(r"role\s*=\s*[\"']?main\b", match["rest"]) is not None
            page.has_article |= main
            aside = above.aside or _is_aside(tag, match["rest"], above.article)
            paragraph = tag in PARAGRAPHS or above.paragraph and tag not in ("div", "section")
            form = tag == "form" or above.form and not main
            page.stack.append(_Element(tag, aside, form, above.article or main, paragraph))
    page.pieces.append(source[last:])
    page.end_block()
    for block in page.blocks:
        if block.verdict == "outside":
            block.verdict = "drop" if page.has_article else "open"
    return page.blocks


@dataclass
class _Stream:
    names: np.ndarray  # of each position that a run starts at, different for each host
    start: np.ndarray  # these positions
    page: np.ndarray  # the page of each position
    block: np.ndarray  # the open block of each position's word, -1 for marks


def name_suffixes(tokens: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A name for the first ``RUN`` tokens of each suffix that has so many in its page, and
    where these suffixes start.  Each round doubles the length that the names cover."""
    names, length = tokens, 1
    while length < RUN:
        names = mix(mix(names[:-length] + np.uint64(length)) + names[length:]) if len(names) > length else names[:0]
        length *= 2
    start = np.flatnonzero(page[: len(names)] == page[RUN - 1 :]) if len(names) else np.zeros(0, np.int64)
    return names[start], start


def _open_stream(pages: list[list[Block]], hosts: np.ndarray) -> _Stream:
    """The open blocks of all pages, one after another, with marks around each."""
    texts = [(k, block.text) for k, page in enumerate(pages) for block in page if block.verdict == "open"]
    owner = np.array([k for k, _ in texts], np.int64)
    data, bounds = text_bytes(pa.array([text for _, text in texts], pa.string()))
    words = find_words(data, bounds)
    sizes = words.counts + 2 * MARKS
    block = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = (place >= MARKS) & (place < sizes[block] - MARKS) if len(block) else np.zeros(0, bool)
    tokens = np.zeros(len(block), np.uint64)
    tokens[inside] = span_hashes(data, words.begin, words.end)
    page = owner[block]
    names, start = name_suffixes(tokens, page)
    names = mix(names ^ mix(hosts.view(np.uint64))[page[start]]).view(np.int64)
    return _Stream(names, start, page, np.where(inside, block, -1))


def _parse(part: pa.RecordBatch) -> list[list[Block]]:
    return [page_blocks(source or "") for source in part.column("html").to_pylist()]


def _join_blocks(pages: list[list[Block]], hosts: np.ndarray, common: np.ndarray) -> list[str]:
    """The main text of each page; blocks are joined by an empty line."""
    covered = np.zeros(sum(block.verdict == "open" for page in pages for block in page))
    if len(common):
        stream = _open_stream(pages, hosts)
        shared = np.zeros(len(stream.block) + RUN, np.int64)
        start = stream.start[np.isin(stream.names, common)]
        np.add.at(shared, start, 1)
        np.add.at(shared, start + RUN, -1)
        inside = stream.block >= 0
        own = stream.block[inside]
        repeated = np.cumsum(shared)[: len(inside)][inside] > 0
        covered = np.bincount(own, weights=repeated, minlength=len(covered)) / np.maximum(np.bincount(own, minlength=len(covered)), 1)
    share = iter(covered)
    texts = []
    for page in pages:
        judged = [(block, next(share) if block.verdict == "open" else 0.0) for block in page if block.verdict != "drop"]
        kept = [block.text for block, own in judged if own < COVERED_SHARE]
        texts.append("\n\n".join(kept or [block.text for block, _ in judged]))
    return texts


def pages_to_judge(rows: DataFrame) -> DataFrame:
    """``page, counts`` of the pages with open blocks.  Of several with the same open text on one
    host, one counts."""

    def look(batches):
        for part in blocks(batches, "html"):
            texts = ["\n".join(block.text for block in page if block.verdict == "open") for page in _parse(part)]
            yield pa.RecordBatch.from_arrays(
                [part.column("page"), part.column("host"), pa.array([hashlib.sha256(text.encode()).digest() if text else None for text in texts], pa.binary())], ["page", "host", "text"]
            )

    found = settle(rows.select("page", "host", "html").mapInArrow(look, "page long, host long, text binary").where("text is not null"))
    chosen = found.groupBy("host", "text").agg(F.min("page").alias("page")).select("page", F.lit(True).alias("counts")).distinct()
    return found.select("page").distinct().join(chosen, "page", "left").select("page", F.coalesce("counts", F.lit(False)).alias("counts"))


def common_passages(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """``page, common``: the names in a page's open blocks that are repeated on its host."""

    def name(batches):
        for part in blocks(batches, "html"):
            stream = _open_stream(_parse(part), part.column("host").to_numpy())
            page = stream.page[stream.start]
            order = np.lexsort((page, stream.names))
            names, page = stream.names[order], page[order]
            new = np.ones(len(names), bool)
            new[1:] = (names[1:] != names[:-1]) | (page[1:] != page[:-1])
            own = part.select(["page", "counts"]).take(pa.array(page[new]))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(names[new])], ["page", "counts", "name"])

    names = rows.join(judged, "page").select("page", "counts", "host", "html").mapInArrow(name, "page long, counts boolean, name long")
    common = names.where("counts").groupBy("name").count().where(F.col("count") >= SHARED_PAGES).select("name")
    return names.join(common, "name").groupBy("page").agg(F.collect_set("name").alias("common"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for rows of ``page_id, url, html``; null html is empty."""
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", "html", F.xxhash64(F.coalesce(host, F.lit(""))).alias("host"), F.xxhash64("page_id", "url", "html").alias("page"))
    judged = settle(pages_to_judge(rows))
    if judged.isEmpty():
        rows = rows.withColumn("common", F.lit(None).cast("array<long>"))
    else:
        rows = rows.join(common_passages(rows, judged), "page", "left")

    def extract(batches):
        for part in blocks(batches, "html"):
            common = np.unique(part.column("common").flatten().to_numpy())
            texts = _join_blocks(_parse(part), part.column("host").to_numpy(), common)
            sizes = pa.array([len(text) for text in texts], pa.int64())
            own = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), sizes]
            yield pa.RecordBatch.from_arrays(own, ["page_id", "url", "text", "n_chars"])

    rows = rows.select(F.col("page_id").cast("long"), "url", "html", "host", "common")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_text(read_table(spark, folder, "pages"))
