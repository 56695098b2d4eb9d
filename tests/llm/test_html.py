"""Main text of web pages, and the minimum cut against all labellings."""

from __future__ import annotations

import random
from itertools import product

import pytest

from paddock.llm.html import classify, extract_main_text, main_text, minimum_cut, read_blocks

PAGE = """<!DOCTYPE html><html><head><title>Not text</title><style>p{margin:0}</style></head>
<body class="page has-sidebar"><script>var t = "</p>";</script>
<div id="cookie-notice"><p>We use cookies to make this site work well for everybody.</p></div>
<header><h1>The Site</h1><p>All the news of the day, every day.</p></header>
<nav><ul><li><a href="/a">First</a></li><li><a href="/b">Second place</a></li></ul></nav>
<div class="content"><h2>A title &amp; more</h2><p>One long paragraph, with   white
space and a <a href="x">link</a>.<p>Short.<ul><li>one item</li><li>two items</li></ul>
<p>Line one<br>line two &eacute;&#x21;</div>
<aside>A long sentence that stands in the sidebar of the page.</aside>
<section class="comments"><p>I liked this text very much, thank you for it.</p></section>
<form><label>Your name</label></form><footer>&copy; The Site, all rights reserved.</footer>"""

TEXT = """A title & more
One long paragraph, with white space and a link.
Short.
one item
two items
Line one line two é!"""


def test_article_without_boilerplate():
    assert main_text(PAGE) == TEXT


@pytest.mark.parametrize("html, text", [
    ("<article><p>A first text.</p><svg class='i'/><p>A second one.</p></article>", "A first text.\nA second one."),
    ("<svg><title>drawn</title></svg><p>A text.</p>", "A text."),
    ("<title-bar></title-bar><object-view></object-view><p>A text that stays.</p>", "A text that stays."),
    ("<p class='notice'>We have moved house.<div><p>The article follows here, in one longer sentence.</p></div>",
     "The article follows here, in one longer sentence."),
    ("<p title=it's>One text here.</p><p>That's the second text.</p>", "One text here.\nThat's the second text."),
    ("<p title=\"a > b\" id='c>d'>One text here.</p>", "One text here."),
])
def test_ordinary_html_loses_no_text(html, text):
    assert main_text(html) == text


def test_cut_decides_where_names_only_hint():
    page = """<div class='post social-science'><h2>On towns</h2>
    <p>People who live in large towns meet more strangers in a day than others do in a whole month or more.</p>
    <ul><li>first</li><li>second</li></ul>
    <p>They also walk faster, and they have been measured doing so for more than forty years in many countries.</p></div>
    <div class='social-links'><a href='a'>Follow us</a></div>"""
    alone = [block.text for block in read_blocks(page) if classify(block) >= 0]
    assert len(alone) == 2 and main_text(page).split("\n")[1:4] == [alone[0], "first", "second"]
    assert "Follow us" not in main_text(page)


@pytest.mark.parametrize("seed", range(30))
def test_cut_costs_no_more_than_any_labelling(seed):
    rng = random.Random(seed)
    n = 8
    terminals = [rng.choice([-3, -1.5, -0.5, 0.5, 1, 4]) for _ in range(n)]
    edges = [(a, b, rng.choice([0.5, 1, 2])) for a in range(n) for b in range(a) if rng.random() < 0.4]

    def cost(labels):
        return (sum(abs(t) for t, x in zip(terminals, labels) if (t > 0) != x)
                + sum(w for a, b, w in edges if labels[a] != labels[b]))

    best = min(map(cost, product([True, False], repeat=n)))
    assert cost(minimum_cut(terminals, edges)) == pytest.approx(best)


def test_odd_pages(spark):
    cases = [(1, None, ""), (2, "", ""), (3, "just words here, no markup", "just words here, no markup"),
             (4, "<nav><a>x</a></nav>", ""), (5, "<p>a text <", "a text <"), (6, PAGE, TEXT),
             (6, PAGE, TEXT), (None, "<!-- never closed <p>hidden", ""),
             (7, "<article>" + "<p>The same words again." * 20_000,
              "\n".join(["The same words again."] * 20_000)),
             (8, "<div " * 3000 + "<p>after", None)]
    pages = spark.createDataFrame([(i, h, "clash") for i, h, _ in cases],
                                  "page_id long, html string, text string")
    rows = extract_main_text(pages).collect()
    assert [r.text for r in rows][:-1] == [t for _, _, t in cases][:-1]
    assert extract_main_text(pages.limit(0)).collect() == []
