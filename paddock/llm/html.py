"""Main text of web pages by minimum cut.

A page is a sequence of text blocks.  A classifier gives each block evidence for
content or boilerplate, which becomes the capacity of its edge to the source or
the sink.  Neighbouring blocks, and blocks that follow each other within one
parent element, are joined by smoothness edges, weak ones where their surroundings
differ, as between an article and a menu.  The minimum cut then labels all blocks at the
least total cost, so a short paragraph inside an article stays with it, and a long
sentence in a menu does not.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RAW = "script|style|template|noscript|iframe|textarea|title|object"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # a name ends before white space, a slash or the bracket: <title-bar> is no title
    rf"|<(?P<raw>{_RAW})(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<svg(?=[\s/>])[^>]*+>(?:(?<=/>)|.*?(?:</svg\s*+>|\Z))"
    # quotes open a value only behind an equals sign
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attributes>(?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|</?[a-zA-Z!?][^>]*+>", re.DOTALL | re.IGNORECASE)
_LABELS = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[a-z]+")

#: Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option "
    "p pre section select summary table tbody td tfoot th thead tr ul".split())
#: Elements that end an open one of the same kind, as browsers do.
_CLOSES_OWN = frozenset("p li dt dd tr td th option".split())
_VOID = frozenset(["hr"])
#: Elements that may stand within a paragraph; the start of any other block ends it.
_IN_PARAGRAPH = frozenset("button select option".split())

#: Evidence for content (above 0) or boilerplate (below 0) of an enclosing element.
_ELEMENTS = {"article": 6.0, "main": 4.0, "nav": -12.0, "menu": -12.0, "footer": -12.0,
             "aside": -12.0, "form": -12.0, "button": -12.0, "select": -12.0, "dialog": -12.0,
             "head": -20.0, "header": -5.0}
#: Words in class, id, role or label that name boilerplate.
_BOILERPLATE = frozenset(
    "ad ads advert adverts alert advertisement banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promotion recommended related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that say a name is about the whole page, such as "has-sidebar".
_LAYOUT = frozenset("has with without no layout page wrapper container enabled".split())
#: Words that may stand beside those without changing what a name says.
_PARTS = frozenset(
    "area article articles author bar block body bottom box button buttons content count desktop entry follow form global "
    "group header icon icons inner item items label left link links list main message meta mobile module more new "
    "overlay panel policy post posts primary reader right secondary section site slot small stories story text thread "
    "top unit us user wrap".split())
#: A name of such words only is clear; with others beside them, as in "social-science", it
#: is a hint that the text and its neighbours can outweigh.
_LABELLED, _HINTED = -12.0, -1.0
#: Weight of the edges between neighbours, and between those in unlike surroundings.
_SMOOTH, _CONTRAST = 3.0, 0.25


class _Block:
    __slots__ = ("text", "linked", "evidence", "parent", "tag")

    def __init__(self, text, linked, evidence, parent, tag):
        self.text, self.linked, self.evidence, self.parent, self.tag = text, linked, evidence, parent, tag


def _element_evidence(tag: str, attributes: str) -> float:
    evidence = _ELEMENTS.get(tag, 0.0)
    if attributes and tag not in ("body", "html"):
        for found in _LABELS.finditer(attributes):
            for name in "".join(filter(None, found.groups())).lower().split():
                words = _WORD.findall(name)
                if not _BOILERPLATE.isdisjoint(words) and _LAYOUT.isdisjoint(words):
                    clear = all(word in _BOILERPLATE or word in _PARTS for word in words)
                    evidence = min(evidence, _LABELLED if clear else _HINTED)
    return evidence


def read_blocks(html: str) -> list[_Block]:
    """The page's non-empty text blocks in order, each with the evidence of the
    elements around it and the share of its text that is linked."""
    blocks: list[_Block] = []
    # open elements: (tag, evidence so far, number of the element)
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    pieces: list[str] = []
    linked = opened = 0
    in_link = False
    at = 0

    def end_block():
        nonlocal linked
        if pieces:
            text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
            if text:
                tag, evidence, number = stack[-1]
                parent = stack[-2][2] if tag in _CLOSES_OWN and len(stack) > 1 else number
                blocks.append(_Block(text, min(1.0, linked / len(text)), evidence, parent, tag))
            pieces.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            piece = html[at:token.start()]
            pieces.append(piece)
            if in_link:
                linked += len(piece)
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not token["close"]
        elif tag == "br":
            pieces.append(" ")
        elif tag in _BLOCKS:
            end_block()
            in_link = False
            if token["close"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in _VOID:
                if stack[-1][0] == tag and tag in _CLOSES_OWN or stack[-1][0] == "p" and tag not in _IN_PARAGRAPH:
                    stack.pop()
                opened += 1
                stack.append((tag, stack[-1][1] + _element_evidence(tag, token["attributes"]), opened))
    pieces.append(html[at:])
    end_block()
    return blocks


def classify(block: _Block) -> float:
    """Evidence for content, from the text itself and the elements around it."""
    words = block.text.count(" ") + 1
    own = min(words, 20) / 10 - 0.3 + (0.5 if block.text[-1] in ".!?:;\"”»…。" else 0.0)
    if block.tag in ("h1", "h2", "h3", "p", "blockquote", "pre"):
        own += 0.8
    if block.linked > 0.5:
        own -= 3.0 * block.linked
    return own + max(-24.0, min(6.0, block.evidence))


def minimum_cut(terminals: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels nodes at the least cost: a node on the source side pays its negative
    terminal, one on the sink side its positive terminal, and an edge between the
    sides its weight.  True marks the source side.

    Maximum flow in phases: breadth-first levels from all nodes with flow left,
    then augmenting along the levels until none reaches a node with demand.
    """
    left = list(terminals)
    near: list[list[list]] = [[] for _ in left]
    for a, b, weight in edges:
        there, back = [b, weight, None], [a, weight, None]
        there[2], back[2] = back, there
        near[a].append(there)
        near[b].append(back)
    while True:
        level = [0 if x > 0 else -1 for x in left]
        queue = deque(i for i, x in enumerate(left) if x > 0)
        reached = False
        while queue:
            i = queue.popleft()
            for j, room, _ in near[i]:
                if room > 1e-9 and level[j] < 0:
                    level[j] = level[i] + 1
                    reached |= left[j] < 0
                    queue.append(j)
        if not reached:
            return [x >= 0 for x in level]
        turn = [0] * len(left)
        for start in [i for i, x in enumerate(left) if x > 0]:
            path: list[list] = []
            i = start
            while left[start] > 0:
                if left[i] < 0:
                    flow = min(left[start], -left[i], *(e[1] for e in path))
                    left[start] -= flow
                    left[i] += flow
                    for edge in path:
                        edge[1] -= flow
                        edge[2][1] += flow
                    if left[start] <= 1e-9:
                        left[start] = 0.0
                    if left[i] >= -1e-9:
                        left[i] = 0.0
                    path, i = [], start
                elif turn[i] < len(near[i]):
                    edge = near[i][turn[i]]
                    if edge[1] > 1e-9 and level[edge[0]] == level[i] + 1:
                        path.append(edge)
                        i = edge[0]
                    else:
                        turn[i] += 1
                elif path:
                    i = path.pop()[2][0]
                    turn[i] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The blocks of a page that are content, one per line."""
    blocks = read_blocks(html or "")
    edges, last = [], {}

    def join(i: int, j: int, weight: float) -> None:
        alike = abs(blocks[i].evidence - blocks[j].evidence) < 2
        edges.append((i, j, weight if alike else _CONTRAST))

    for i, block in enumerate(blocks):
        if i:
            join(i - 1, i, _SMOOTH if blocks[i - 1].parent == block.parent else _SMOOTH / 2)
        before = last.get(block.parent, i)
        if before < i - 1:
            join(before, i, _SMOOTH)
        last[block.parent] = i
    content = minimum_cut([classify(b) for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, content) if kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Adds the main text of each page: articles without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments.

    Character references are decoded, white space inside a block becomes one
    space, and blocks follow each other in page order, one per line.  Null and
    empty pages, and pages of boilerplate only, give an empty text.  A column
    named ``out_col`` is replaced.
    """
    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in html], pa.string())

    return pages.withColumn(out_col, extract(F.col(html_col)))
