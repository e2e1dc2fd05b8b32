"""Main text of web pages.

A page is cut into flat text blocks at its block-level tags. Each block is
described by its word count and link density, by those of its neighbours, and
by the region of the page it stands in; a decision tree trained on a small
labelled table then tells the article from everything around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.batches import map_batches

# Comments, elements whose content is never text, tags and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|canvas|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
# A tag that the page ends in.
CUT_TAG = re.compile(r"<[a-z/!?].*", re.S | re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind closes.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
MAIN_TAGS = frozenset(("article", "main"))
OUTSIDE_TAGS = frozenset("head nav footer aside form dialog menu select button".split())
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words in class names and ids of page parts that never belong to the article.
OUTSIDE_NAMES = frozenset("ad ads advert adverts advertisement adsense comment comments disqus cookie cookies consent gdpr sponsor sponsored".split())
# The same for words that also occur in the names of wrappers around the article.
LIKELY_OUTSIDE_NAMES = frozenset(
    "alert banner breadcrumb breadcrumbs footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo recommended related replies search share sharing sidebar signup social subscribe toolbar widget".split()
)
# Those of them whose parts list other articles.
TEASER_NAMES = frozenset("footer menu nav navbar navigation promo recommended related replies search sidebar widget".split())
# A class name that starts so tells what the page's layout has, as in "has-sidebar".
LAYOUT_STARTS = frozenset("has no with without".split())
WRAPPER_NAMES = frozenset("article body container content entry layout main page post story text wrapper".split())

IN_ARTICLE, UNMARKED, OUTSIDE = 1, 0, -1
# Outside as well: <article> is only a teaser in the first, and nothing in the second is the page's own text.
TEASERS, CLOSED = -2, -3
FEATURES = ("region", "words", "links", "words_before", "links_before", "words_after", "links_after")
# Labelled blocks: the features above (links is the share of words inside links), then 1 for article text.
LABELLED_BLOCKS = """
 1   1 0.0   0 0.0  40 0.0  1
 1   2 0.0  50 0.0   0 0.0  1
 1   6 0.0   0 0.0  80 0.0  1
 1  45 0.0   6 0.0  60 0.1  1
 1  12 0.9  45 0.0  30 0.0  1
 1   3 1.0  30 0.0  50 0.0  1
 1 300 0.0   3 0.0   3 0.0  1
 1   5 0.0   5 1.0   5 1.0  1
 1   1 1.0   0 0.0   1 1.0  1
 1   2 1.0   1 1.0   2 1.0  1
 1   1 1.0   1 1.0   1 1.0  1
 1   4 1.0   2 1.0  60 0.0  1
 1  12 0.9  10 1.0  14 0.8  1
 1  30 0.8   4 1.0  20 0.9  1
 1   3 0.0   2 1.0   1 1.0  1
 1   4 0.0   1 1.0   3 0.0  1
 1   6 0.0   4 0.0   0 0.0  1
 1   5 0.0   3 1.0   2 1.0  1
-1   1 1.0   0 0.0   1 1.0  0
-1   1 1.0   1 1.0   1 1.0  0
-1   9 0.0   1 1.0   8 0.0  0
-1  14 0.0  90 0.0   0 0.0  0
-1  60 0.0  40 0.0  55 0.0  0
-1 200 0.0  60 0.0  10 0.0  0
-1  25 0.2   9 0.0  70 0.0  0
-1   5 0.0 100 0.0  80 0.0  0
 0   1 1.0   0 0.0   1 1.0  0
 0   2 1.0   1 1.0   2 1.0  0
 0   4 1.0   2 1.0  60 0.0  0
 0  12 0.9  10 1.0  14 0.8  0
 0  30 0.8   4 1.0  20 0.9  0
 0   3 0.0   2 1.0   1 1.0  0
 0   4 0.0   1 1.0   3 0.0  0
 0   6 0.0   4 1.0   0 0.0  0
 0   5 0.0   3 1.0   2 1.0  0
 0   2 0.0   0 0.0   5 0.0  1
 0   5 0.0   2 0.0   0 0.0  1
 0   5 0.0   2 0.0   7 0.0  1
 0   6 0.0   4 0.0   0 0.0  1
 0   2 0.0   2 1.0  30 0.0  1
 0   2 0.0   1 1.0   5 0.0  1
 0   4 0.0   5 1.0  60 0.0  1
 0   7 0.0   1 1.0  70 0.0  1
 0   3 0.0  60 0.0  45 0.0  1
 0   5 0.0  80 0.0  90 0.1  1
 0   8 0.1  35 0.0  50 0.0  1
 0  18 0.0   7 0.0  40 0.0  1
 0  25 0.1   3 1.0  30 0.0  1
 0  40 0.0  25 0.1  18 0.0  1
 0  75 0.2  40 0.0   2 1.0  1
 0 150 0.0   0 0.0   0 0.0  1
 0  20 0.0   2 1.0   1 1.0  1
"""


@dataclass
class Node:
    """An inner node asks whether a feature is at most ``cut``; a leaf holds the answer."""

    keep: bool
    feature: int = -1
    cut: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def decide(self, block: tuple[float, ...]) -> bool:
        node = self
        while node.low and node.high:
            node = node.low if block[node.feature] <= node.cut else node.high
        return node.keep


def _impurity(labels: list[int]) -> float:
    share = sum(labels) / len(labels)
    return len(labels) * share * (1 - share)


def train_tree(rows: list[tuple[list[float], int]]) -> Node:
    """A decision tree that splits on the purest cut until its leaves are pure."""
    labels = [label for _, label in rows]
    node = Node(2 * sum(labels) >= len(labels))
    cuts = []
    for k in range(len(rows[0][0])):
        values = sorted({x[k] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            cuts.append((_impurity([y for x, y in rows if x[k] <= cut]) + _impurity([y for x, y in rows if x[k] > cut]), k, cut))
    if cuts and 0 < sum(labels) < len(labels):
        _, node.feature, node.cut = min(cuts)
        node.low = train_tree([r for r in rows if r[0][node.feature] <= node.cut])
        node.high = train_tree([r for r in rows if r[0][node.feature] > node.cut])
    return node


@cache
def block_tree() -> Node:
    """The tree trained on ``LABELLED_BLOCKS``."""
    rows = [list(map(float, line.split())) for line in LABELLED_BLOCKS.strip().splitlines()]
    return train_tree([(row[:-1], int(row[-1])) for row in rows])


@lru_cache(maxsize=1 << 14)
def _region_of_names(names: str) -> int:
    named = [[p.lower() for p in NAME_PART.findall(name)] for name in names.split()]
    parts = {p for name in named if name and name[0] not in LAYOUT_STARTS for p in name}
    if parts & OUTSIDE_NAMES:
        return CLOSED
    if parts & LIKELY_OUTSIDE_NAMES and not parts & WRAPPER_NAMES:
        return TEASERS if parts & TEASER_NAMES else OUTSIDE
    return UNMARKED


def _region(tag: str, attributes: str, within: int, wrapper: bool = False) -> int:
    """Region of an element that stands in region ``within``; a ``wrapper`` is no page part of its own.

    ``<article>`` and ``<main>`` start the article even in a part that is otherwise outside.
    """
    if within == CLOSED:
        return CLOSED
    if tag == "main" or (tag == "article" and within != TEASERS):
        within = IN_ARTICLE
    own = UNMARKED
    if tag in OUTSIDE_TAGS:
        own = OUTSIDE if tag == "form" else TEASERS
    elif tag == "header" and within != IN_ARTICLE:
        own = OUTSIDE
    if attributes and tag not in ("html", "body", "main"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name in ("class", "id"):
                own = min(own, _region_of_names(value))
            elif name == "role" and value.lower() in OUTSIDE_ROLES:
                own = min(own, OUTSIDE if value.lower() == "form" else TEASERS)
            elif (
                (name == "hidden" and not value)
                or (name == "aria-hidden" and value.lower() == "true")
                or (name == "style" and re.search(r"display\s*:\s*none", value, re.I))
            ):
                own = CLOSED
    if own == UNMARKED or (wrapper and own != CLOSED):
        return within
    return min(own, within)


def _ends_with(stack: list[tuple[str, int]], tag: str) -> bool:
    """Whether an element is open with nothing in it that could hold another of its kind."""
    for name, _ in reversed(stack):
        if name == tag:
            return True
        if name not in INLINE and name not in CLOSED_BY_NEXT:
            break
    return False


@dataclass
class Block:
    """Text between two block-level tags."""

    region: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def text_blocks(html: str, wrappers: frozenset[int] = frozenset()) -> list[tuple[str, int, float]]:
    """``(text, region, share of words in links)`` of each non-empty block, in page order.

    A form that holds most of the page's words is a plain wrapper; ``wrappers`` are the places of those known.
    """
    blocks, block = [], Block(UNMARKED)
    stack: list[tuple[str, int]] = []
    open_tags: Counter[str] = Counter()
    words = 0
    # Place of each form, and the words before it; then the words inside.
    forms: list[tuple[int, int]] = []
    held: dict[int, int] = {}

    def close(tag: str) -> None:
        while stack:
            name, _ = stack.pop()
            open_tags[name] -= 1
            if name == "form":
                place, before = forms.pop()
                held[place] = words - before
            if name == tag:
                break

    whole = html.rfind(">") + 1
    html = html[:whole] + CUT_TAG.sub("", html[whole:])
    at = 0
    for mark in [*MARKUP.finditer(html, 0, whole), None]:
        if piece := html[at : mark.start() if mark else len(html)]:
            block.parts.append(piece)
            words += len(piece.split())
            if open_tags["a"]:
                block.linked += len(unescape(piece).split())
        if mark is None:
            break
        at = mark.end()
        if not mark["tag"]:
            continue
        tag = mark["tag"].lower()
        within = stack[-1][1] if stack else UNMARKED
        if mark["end"]:
            if open_tags[tag]:
                close(tag)
        elif tag not in VOID:
            if tag in CLOSED_BY_NEXT and open_tags[tag] and _ends_with(stack, tag):
                close(tag)
                within = stack[-1][1] if stack else UNMARKED
            if tag == "form":
                forms.append((mark.start(), words))
            stack.append((tag, _region(tag, mark["attributes"], within, mark.start() in wrappers)))
            open_tags[tag] += 1
        region = stack[-1][1] if stack else UNMARKED
        if tag == "br" or (tag in INLINE and region == block.region):
            block.parts.append(" " if tag == "br" else "")
        else:
            blocks.append(block)
            block = Block(region)
    blocks.append(block)
    held |= {place: words - before for place, before in forms}
    if wide := {place for place, inside in held.items() if 2 * inside > words} - wrappers:
        return text_blocks(html, wrappers | wide)
    texts = ((b, b.text()) for b in blocks if b.parts)
    return [(text, max(b.region, OUTSIDE), min(1.0, b.linked / len(text.split()))) for b, text in texts if text]


def main_text(html: str | None) -> str:
    """The article's blocks, two line feeds between them; empty if there is none."""
    blocks = text_blocks(html or "")
    shape = [(0, 0.0), *((len(text.split()), links) for text, _, links in blocks), (0, 0.0)]
    tree = block_tree()
    kept = [
        text
        for k, (text, region, _) in enumerate(blocks)
        if tree.decide((region, *shape[k + 1], *shape[k], *shape[k + 2]))
    ]
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages``.

    Character references are decoded and white space inside a block becomes
    one space. Null and empty pages, and pages without an article, give an
    empty text with 0 characters. Repeated rows give repeated results; other
    columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type = rows.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    return map_batches(rows, run, f"page_id {id_type}, url string, text string, n_chars long")
