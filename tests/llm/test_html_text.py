"""Main text of made-up pages: layouts that hide an article, and repeats against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest

from bazaarflow.llm import html_text

PAGES = "page_id long, url string, html string, host string, common string"


def words(seed: int, count: int, vocabulary: int = 100_000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


def texts(spark, pages: dict) -> dict:
    """The text of each page; ``pages`` maps an id to a URL and html."""
    rows = [(k, url, source, "x", "y") for k, (url, source) in pages.items()]
    found = html_text.extract_text(spark.createDataFrame(rows, PAGES).repartition(3)).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_layouts_keep_their_article(spark):
    article = f"<article><h2 id='related-work'>Title</h2><p id='share-prices'>{words(1, 30)}</p><p data-x=it's>Last</p></article>"
    want = f"Title\n\n{words(1, 30)}\n\nLast"
    wraps = [
        "<div class='content-sidebar-wrap'>{}</div><div class='sidebar'>Other</div>",
        "<form action='/'><p>Search</p>{}<input value='go'><p>Send</p></form>",
        "<body class='has-sidebar menu'><header>Site</header>{}<div id='comments'><article class='comment'><p>First!</p></article></div></body>",
        "<div class='related-work'>{}</div><aside><article><p>Teaser</p></article></aside>",
    ]
    got = texts(spark, {k: (f"http://h{k}.example/", wrap.format(article)) for k, wrap in enumerate(wraps)})
    assert got == dict.fromkeys(range(len(wraps)), want)


def test_one_page_under_several_addresses_keeps_its_text(spark):
    pages = {k: (f"http://h.example/{k}", f"<div>{words(1, 60)}</div>") for k in range(5)}
    near = {10 + k: (f"http://near.example/{k}", f"<div>{words(2, 60)} edit{k}</div>") for k in range(5)}
    got = texts(spark, pages | near)
    assert all(got[k] == words(1, 60) and got[10 + k] == f"{words(2, 60)} edit{k}" for k in range(5))


@pytest.mark.parametrize("count", [4, 900])
def test_boilerplate_goes_whatever_the_size_of_the_host(spark, count):
    menu = "<div>Home</div><div>About us</div>"
    notice = "<div>this offer ends when our stock of blue lamps is sold</div>"
    pages = {k: (f"https://me@H.example:80/{k}", f"{menu}<div>{words(k, 40)}</div>{notice if k < 3 else ''}") for k in range(count)}
    assert texts(spark, pages) == {k: words(k, 40) for k in range(count)}


def test_empty_pages(spark):
    assert html_text.extract_text(spark.createDataFrame([], PAGES)).isEmpty()
    assert texts(spark, {1: (None, None), 2: ("x", ""), 3: ("x", "<p"), 4: (None, "<nav>a</nav>")}) == {1: "", 2: "", 3: "<p", 4: ""}


def test_names_agree_exactly_where_suffixes_do():
    draw = np.random.default_rng(3)
    page = np.repeat(np.arange(60), draw.integers(1, 40, 60))
    tokens = draw.integers(0, 2, len(page)).astype(np.uint64)
    names, start = html_text.name_suffixes(tokens, page)
    runs = defaultdict(set)
    for name, at in zip(names.tolist(), start.tolist()):
        assert page[at] == page[at + html_text.RUN - 1]
        runs[name].add(tuple(tokens[at : at + html_text.RUN].tolist()))
    assert all(len(own) == 1 for own in runs.values()) and len(runs) == len(set.union(*runs.values()))
    assert len(start) == sum(max(0, size - html_text.RUN + 1) for size in np.bincount(page))
