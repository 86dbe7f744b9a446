"""Main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks.  A small linear classifier over tags, names,
links and length gives every block a cost for being content and one for being
boilerplate; what speaks against an element counts less, the more of the page's plain
text it holds.  Neighbouring blocks pay for different labels, more so the closer they
are in the document tree.  The cheapest labelling of the whole page is a minimum cut.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW = "script|style|noscript|template|svg|math|select|textarea|iframe|object|title"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^<>]*+>",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+")
# What follows these words in a name is something the element has, lacks or is about.
ABOUT_OTHERS = re.compile(r"(?<![a-z])(?:has|with|without|no|not|tag)[-_]\S*")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
CLOSES_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                       "nav ol p pre section table ul".split())
TITLED = set("h1 h2 h3 h4 h5 h6 section".split())
SAME_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}

TAG_WEIGHT = {"nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "menu": -8.0, "button": -8.0, "dialog": -8.0,
              "head": -8.0, "header": -6.0, "article": 4.0, "main": 3.0}
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination pager popup promo promoted promotion recommended related respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription tags toolbar widget".split())
# Words that say nothing about what an element holds.
PLAIN_NAMES = set("area articles bar block box button content form items links list posts section stories wrapper".split())
CONTENT_NAMES = set("article content entry main post story text".split())
NAME_WEIGHT = {-1: -8.0, 1: 2.0}
LINK_WEIGHT, LENGTH_WEIGHT, BIAS = -5.0, 0.6, -1.0
ARTICLE_LINK_WEIGHT = -2.0
SMOOTHNESS, DISTANCE_DECAY, BORDER = 2.0, 0.5, 0.1
FEW_WORDS, RIVAL_WEIGHT = 25, 10


class Fault:
    """What speaks against an element, and how much plain text the element holds."""

    def __init__(self, outer: Fault | None, cost: float):
        self.outer, self.cost = outer, cost
        self.held = self.content = self.charged = 0.0


class Element:
    """An open tag: what its text inherits, and its place among block-level elements."""

    def __init__(self, tag: str, outer: Element | None, number: int, lean: float = 0.0, cost: float = 0.0):
        self.tag = tag
        self.lean = lean + cost + (outer.lean if outer else 0.0)
        self.in_link = tag == "a" or bool(outer and outer.in_link)
        self.in_article = tag in ("article", "main") or bool(outer and outer.in_article)
        self.fault = Fault(outer.fault if outer else None, cost) if cost else outer.fault if outer else None
        if outer and tag in INLINE:
            self.number, self.parent, self.depth = outer.number, outer.parent, outer.depth
        else:
            self.number, self.parent, self.depth = number, outer.number if outer else -1, outer.depth + 1 if outer else 0


class Block:
    """One run of text between block-level tags; ``away`` counts the tree steps from the block before."""

    def __init__(self, text: str, linked: int, element: Element, away: int):
        self.text, self.parent, self.fault, self.away = text, element.parent, element.fault, away
        words = len(text.split())
        self.plain_words = words * (1 - linked / len(text))
        link_weight = ARTICLE_LINK_WEIGHT if element.in_article and not element.fault else LINK_WEIGHT
        self.score = BIAS + element.lean + link_weight * linked / len(text) + LENGTH_WEIGHT * math.log1p(words)


def _lean(tag: str, attributes: str, inside: float) -> tuple[float, float]:
    """How much an element's tag and names speak for content, and what speaks against it but may be outweighed."""
    weights = [TAG_WEIGHT.get(tag, 0.0)]
    if tag == "header" and inside > 0:
        weights = [0.0]
    hidden = 0.0
    if attributes and tag not in ("html", "body"):
        words: set[str] = set()
        for m in NAMES.finditer(attributes):
            own = set(NAME_WORD.findall(ABOUT_OTHERS.sub(" ", (m[2] or m[3] or m[4] or "").lower())))
            # Ids of headings and sections are often made from their titles, such as "related-work".
            if m[1].lower() != "id" or tag not in TITLED or own <= BOILERPLATE_NAMES | PLAIN_NAMES:
                words |= own
        if words & BOILERPLATE_NAMES:
            weights.append(NAME_WEIGHT[-1])
        elif words & CONTENT_NAMES:
            weights.append(NAME_WEIGHT[1])
        if HIDDEN.search(attributes):
            hidden = NAME_WEIGHT[-1]
    return sum(w for w in weights if w > 0) + hidden, sum(w for w in weights if w < 0)


def outweigh_faults(blocks: list[Block], faults: list[Fault]) -> None:
    """Lower the cost of an element's tag and names by the share it holds of the page's plain text.

    Its rivals are the blocks outside it that look like content already.  ``faults`` lists
    outer elements before inner ones.
    """
    content = 0.0
    for block in blocks:
        likely = block.plain_words * (block.score > 0)
        content += likely
        if block.fault:
            block.fault.held += block.plain_words
            block.fault.content += likely
    for fault in reversed(faults):
        if fault.outer:
            fault.outer.held += fault.held
            fault.outer.content += fault.content
    for fault in faults:
        share = fault.held / (fault.held + FEW_WORDS + RIVAL_WEIGHT * (content - fault.content))
        fault.charged = fault.cost * share + (fault.outer.charged if fault.outer else 0.0)
    for block in blocks:
        if block.fault:
            block.score -= block.fault.charged


def page_blocks(page: str) -> list[Block]:
    """Cut a page into text blocks; unclosed and misplaced tags are mended as browsers do."""
    blocks: list[Block] = []
    faults: list[Fault] = []
    stack = [Element("", None, 0)]
    open_tags: Counter[str] = Counter()
    parts: list[tuple[str, bool]] = []
    number = last_depth = lowest = 0

    def flush() -> None:
        nonlocal last_depth, lowest
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(p) for p, link in parts if link)
            here = stack[-1]
            blocks.append(Block(text, min(linked, len(text)), here, last_depth + here.depth - 2 * lowest))
            last_depth = lowest = here.depth
        parts.clear()

    def close(tags: set[str], barrier: set[str]) -> None:
        nonlocal lowest
        if not any(open_tags[tag] for tag in tags):
            return
        for place in range(len(stack) - 1, 0, -1):
            if stack[place].tag in tags:
                open_tags.subtract(e.tag for e in stack[place:])
                del stack[place:]
                lowest = min(lowest, stack[-1].depth)
                return
            if stack[place].tag in barrier:
                return

    last = 0
    for m in MARKUP.finditer(page):
        if m.start() > last:
            parts.append((page[last:m.start()], stack[-1].in_link))
        last = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append((" ", False))
            continue
        if tag not in INLINE:
            flush()
        if m[2]:
            close({tag}, set() if tag not in INLINE else CLOSES_PARAGRAPH)
            continue
        if tag in CLOSES_PARAGRAPH:
            close({"p"}, CLOSES_PARAGRAPH - {"p"})
        elif tag in SAME_KIND:
            close(SAME_KIND[tag], {"ul", "ol", "dl", "table", "select"})
        if tag not in VOID and not m[4].endswith("/"):
            number += 1
            stack.append(Element(tag, stack[-1], number, *_lean(tag, m[4], stack[-1].lean)))
            open_tags[tag] += 1
            if stack[-1].fault is not stack[-2].fault:
                faults.append(stack[-1].fault)
    parts.append((page[last:], stack[-1].in_link))
    flush()
    outweigh_faults(blocks, faults)
    return blocks


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut separates source and sink.

    A node pays its positive score when cut from the source, the negative one when cut
    from the sink, and an edge its weight when its ends are separated.
    """
    n = len(scores)
    source, sink = n, n + 1
    links: list[list[int]] = [[] for _ in range(n + 2)]
    heads: list[int] = []
    room: list[float] = []

    def add(a: int, b: int, forth: float, back: float) -> None:
        links[a].append(len(heads))
        links[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((forth, back))

    for node, score in enumerate(scores):
        add(*((source, node) if score > 0 else (node, sink)), abs(score), 0.0)
    for a, b, weight in edges:
        add(a, b, weight, weight)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            at = queue.popleft()
            for e in links[at]:
                if room[e] > 1e-9 and heads[e] not in level:
                    level[heads[e]] = level[at] + 1
                    queue.append(heads[e])
        if sink not in level:
            return [node in level for node in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                at = heads[path[cut] ^ 1]
                del path[cut:]
                continue
            while tried[at] < len(links[at]):
                e = links[at][tried[at]]
                if room[e] > 1e-9 and level.get(heads[e]) == level[at] + 1:
                    path.append(e)
                    at = heads[e]
                    break
                tried[at] += 1
            else:
                if at == source:
                    break
                at = heads[path.pop() ^ 1]
                tried[at] += 1


def main_text(page: str | None) -> str:
    """The content blocks of a page in page order, joined by one space; empty if there are none."""
    blocks = page_blocks(page or "")
    edges, siblings = [], {}

    def bind(a: int, b: int, weight: float) -> None:
        # Where a menu, footer or the like begins or ends, a change of label is expected.
        edges.append((a, b, weight * (BORDER if blocks[a].fault is not blocks[b].fault else 1.0)))

    for i, block in enumerate(blocks):
        if i:
            bind(i - 1, i, SMOOTHNESS * DISTANCE_DECAY ** max(block.away - 2, 0))
        if siblings.get(block.parent, i - 1) != i - 1:
            bind(siblings[block.parent], i, SMOOTHNESS)
        siblings[block.parent] = i
    return " ".join(b.text for b, content in zip(blocks, minimum_cut([b.score for b in blocks], edges)) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    ``pages`` needs ``page_id, url, html``; other columns are ignored.  Returns one row
    per input row, also for repeated ones: ``page_id, url, text, n_chars``.  A null or
    empty page, or one without content, has an empty text.
    """
    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page if isinstance(page, str) else None))

    return (pages.select("page_id", "url", text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
