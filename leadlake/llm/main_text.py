"""The main text of web pages by minimum cut.

A page is read as blocks of text. Blocks of one parent with the same marks are one node. What a classifier holds for
and against a node being content are its capacities to source and sink; neighbours in the page and in the document tree
are tied by smoothness edges. The minimum cut separates content from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose content is no text of the page.
SILENT = "script style noscript template svg math iframe object video audio canvas title textarea select"
#: Elements that hold no article text.
ASIDE_TAGS = frozenset("nav footer aside form menu button dialog fieldset".split())
#: Words in class, id and role that mark parts beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline captcha comment comments complementary consent contentinfo cookie cookies "
    "copyright disclaimer disqus dropdown footer form header hidden login masthead menu menubar modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo promotion recommended related reply replies respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags toolbar widget".split()
)
#: Those of them that hold even for an article element within: a reader's comment or a teaser often is one.
LISTED_WORDS = frozenset("comment comments disqus promo promotion recommended related replies reply respond sponsor sponsored".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math|object|video|audio|canvas|template)(?=[\s/])(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>|<("
    + "|".join(SILENT.split())
    + r")(?=[\s/>]).*?(?:</\1\s*+>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORDS = re.compile(r"[a-z]+")
#: Names that only tell what a part contains or lacks, and a section of papers.
_NO_MARK = re.compile(r"\b(?:has|with|without|no)-[\w-]+|\brelated-work\w*")
LISTED = 2
CERTAIN = 1e9
LEAST_FLOW = 1e-9
NEXT_WEIGHT, PARENT_WEIGHT = 1.0, 1.5


@dataclass(slots=True)
class Block:
    text: str
    parent: int
    beside: bool  # within a part that is marked as no article text
    article: bool
    linked: int  # characters within links


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in their order, with character references decoded and white space made single."""
    found: list[Block] = []
    stack: list[tuple[str, int, int, bool, int, int]] = [("", 0, 0, False, 0, 0)]  # the last two: its number, and the place of the nearest block element
    opened: dict[str, list[tuple[int, int, bool]]] = {}  # by name: place and number of the element on the stack that is or holds it, and whether it is
    parts: list[str] = []
    links = linked = at = number = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, parent, beside, article, _, _ = stack[-1]
            found.append(Block(text, parent, beside > 0, article, linked))
        parts.clear()
        linked = 0

    def last_open(name: str) -> tuple[int, bool]:
        """Take the latest open element of a name: its place on the stack and whether it has one of its own; (0, False) without any."""
        own = opened.get(name, [])
        while own:
            place, mark, placed = own.pop()
            if place < len(stack) and stack[place][4] == mark:  # else it ended with an element around it
                return place, placed
        return 0, False

    for m in _TAG.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += links and m.start() - at
        at = m.end()
        ends, name, attributes = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            links = max(0, links + (-1 if ends else 1)) if name == "a" else links
            if ends:
                place, placed = last_open(name)
                if placed:
                    close()
                    del stack[place:]
                continue
            if not attributes or not _beside(name, attributes):
                if name not in VOID:
                    opened.setdefault(name, []).append((len(stack) - 1, stack[-1][4], False))
                continue
        close()
        links = links if name in INLINE else 0
        if ends:
            place, placed = last_open(name)
            if placed:
                del stack[place:]
        elif name not in VOID:
            if name in CLOSED_BY_NEXT:
                around = stack[-1][5]
                if stack[around][0] in CLOSED_BY_NEXT[name]:
                    del stack[around:]
            number += 1
            _, _, beside, article, _, around = stack[-1]
            inside = article or name in ARTICLE_TAGS or bool(attributes) and name not in ("html", "body") and not _words(attributes).isdisjoint(ARTICLE_WORDS)
            if name in ARTICLE_TAGS and beside != LISTED:
                beside = 0
            beside = max(beside, LISTED if name in ASIDE_TAGS else name == "header" and not article, attributes and _beside(name, attributes) or 0)
            opened.setdefault(name, []).append((len(stack), number, True))
            stack.append((name, number if name not in ("p", "li") else stack[-1][1], beside, inside, number, around if name in INLINE else len(stack)))
        elif name == "br":
            parts.append(" ")
    parts.append(html[at:])
    close()
    return found


def _words(attributes: str) -> set[str]:
    return {w for value in _MARKS.findall(attributes) for w in _WORDS.findall(_NO_MARK.sub(" ", value.lower()))}


def _beside(name: str, attributes: str) -> int:
    """0, or 1 for an element marked as beside the article, or LISTED if that holds for articles within it too."""
    if name in ("html", "body") or name in ARTICLE_TAGS or name in HEADINGS:
        return 0
    marks = _words(attributes) & ASIDE_WORDS
    return LISTED if marks & LISTED_WORDS else int(bool(marks))


def costs(own: list[Block]) -> tuple[float, float]:
    """What speaks for and against the blocks of a node being content."""
    if own[0].beside:
        return 0.0, CERTAIN
    size = sum(len(b.text) for b in own)
    share = min(1.0, sum(b.linked for b in own) / size)
    sentences = sum(b.text.count(". ") + b.text.endswith((".", "!", "?", "…", "。")) for b in own)
    content = min(3.0, size / 120) + min(2.0, sentences / 2) + 6.0 * own[0].article
    return content * (1 - share), 1.5 + 4.0 * share


def content_side(capacities: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when a maximum flow has cut the graph."""
    n = len(capacities)
    rest: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        rest[a][b] = rest[a].get(b, 0) + weight
        rest[b][a] = rest[b].get(a, 0) + weight
    supply = [max(0.0, c - b) for c, b in capacities]  # flow straight through a node needs no search
    demand = [max(0.0, b - c) for c, b in capacities]
    while True:  # each round fills all shortest ways from the nodes with supply at once
        level = {i: 0 for i in range(n) if supply[i] > LEAST_FLOW}
        queue, wanted = list(level), False
        for a in queue:
            wanted = wanted or demand[a] > LEAST_FLOW
            for b, left in rest[a].items():
                if left > LEAST_FLOW and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if not wanted:
            return [i in level for i in range(n)]
        ways = {a: [b for b in rest[a] if level.get(b) == level[a] + 1] for a in queue}
        for start in (a for a in queue if level[a] == 0):
            path = [start]
            while path and supply[start] > LEAST_FLOW:
                a = path[-1]
                if demand[a] > LEAST_FLOW:
                    steps = list(zip(path, path[1:]))
                    flow = min([supply[start], demand[a], *(rest[x][y] for x, y in steps)])
                    supply[start] -= flow
                    demand[a] -= flow
                    for x, y in steps:
                        rest[x][y] -= flow
                        rest[y][x] += flow
                    full = next((k for k, (x, y) in enumerate(steps) if rest[x][y] <= LEAST_FLOW), len(steps))
                    del path[full + 1 :]
                elif ways[a] and rest[a][ways[a][-1]] > LEAST_FLOW:
                    path.append(ways[a][-1])
                elif ways[a]:
                    ways[a].pop()
                else:  # nothing leads on from here in this round
                    path.pop()
                    if path:
                        ways[path[-1]].pop()


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by single spaces; empty for null and for pages without one."""
    nodes: dict[tuple[int, bool, bool], int] = {}
    groups: list[list[Block]] = []
    order: list[tuple[int, str]] = []
    for block in blocks(html or ""):
        node = nodes.setdefault((block.parent, block.beside, block.article), len(groups))
        if node == len(groups):
            groups.append([])
        groups[node].append(block)
        order.append((node, block.text))
    edges = [(a, b, NEXT_WEIGHT) for (a, _), (b, _) in zip(order, order[1:]) if a != b]
    last_of: dict[int, int] = {}
    for (parent, _, _), node in nodes.items():
        if parent in last_of:
            edges.append((last_of[parent], node, PARENT_WEIGHT))
        last_of[parent] = node
    kept = content_side([costs(g) for g in groups], edges)
    return " ".join(text for node, text in order if kept[node])


@F.pandas_udf(StringType())
def main_text_of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column form of main_text."""
    for html in pages:
        yield pd.Series([main_text(h) for h in html], dtype=object)
