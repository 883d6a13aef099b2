"""Extract the main text of web pages by tag-path ratios.

Text nodes that share a path of tags from the root play the same part in a page.
For each path the text length and the punctuation per node are taken together,
smoothed over neighbouring nodes and fused into one score; nodes above a
threshold are content. The article or main element that holds nearly all content, or
else the smallest section that holds all its sentences, is the article. Its short paragraphs
and headings then belong to the text too.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template head iframe svg object canvas select button textarea title".split())
RAW = frozenset("script style textarea title iframe".split())
SECTIONS = frozenset("article body div html main section table tbody td th tr".split())
BLOCKS = SECTIONS | frozenset(("address aside blockquote caption center dd details dl dt fieldset figcaption figure footer form "
                               "h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary tfoot thead ul").split())
BOILERPLATE = frozenset("aside dialog footer form menu nav".split())
# Words in class, id or role that mark what is not the article.
MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|"
                   r"masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
                   r"subscribe|widget)(?=$|[\s_-])", re.IGNORECASE)
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?P<close>>|\Z)"
                   r"|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
# Share of the content that the article's section must hold.
NEARLY_ALL = 0.9
# Content scores at least this part of the scores' standard deviation.
THRESHOLD = 0.5


@dataclass
class Element:
    """An open or closed element and what the search for the article needs of it."""

    tag: str
    parent: Element | None
    hidden: bool
    # The number of the element's tag path, and of the element itself, in order of first appearance.
    path: int
    number: int
    content: float = 0.0
    # Content nodes with punctuation, which no link or label has.
    sentences: int = 0
    has_heading: bool = False


@dataclass
class Node:
    """A piece of text, its element and the number of its block."""

    text: str
    element: Element
    block: int
    score: float = field(default=0.0)


def _hides(tag: str, rest: str, parent: Element) -> bool:
    if tag in HIDDEN or tag in BOILERPLATE:
        return True
    if tag == "header":
        # A page's header is boilerplate, an article's holds its title.
        return not any(e.tag in ("article", "main") for e in _upwards(parent))
    if tag in ("html", "body", "article", "main") and "comment" not in rest.lower():
        return False
    # An id names one element, so it must be such a word as a whole: "related-work" may be a chapter.
    found = ((m[1].lower(), m[2].strip("\"'")) for m in ATTRIBUTE.finditer(rest))
    return any((mark := MARKS.search(value)) and (name != "id" or mark[0] == value) for name, value in found)


def _upwards(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def text_nodes(html: str) -> list[Node]:
    """The page's visible text outside boilerplate elements, in order."""
    current = Element("", None, False, 0, 0)
    paths: dict[tuple[int, str], int] = {}
    nodes, block, at, count = [], 0, 0, 0
    # Open elements by tag, which tells without a search whether one can be closed.
    opened: Counter[str] = Counter()

    def close(element: Element) -> Element:
        """Close all elements up to this one; returns what is open then."""
        for inner in _upwards(current):
            opened[inner.tag] -= 1
            if inner is element:
                return element.parent

    while at < len(html):
        match = TOKEN.match(html, at)
        at = match.end()
        if match["text"]:
            if not current.hidden:
                nodes.append(Node(match["text"], current, block))
            continue
        if not match["name"] or not match["close"]:
            continue
        tag = match["name"].lower()
        if tag in BLOCKS:
            block += 1
        if tag == "br" and not current.hidden:
            nodes.append(Node(" ", current, block))
        if match["end"]:
            if opened[tag] > 0:
                current = close(next(e for e in _upwards(current) if e.tag == tag))
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS or tag in ("li", "dd", "dt"):
            # A paragraph, or an item of the same list, ends where the next block begins.
            ends = ("p", tag) if tag in ("li", "dd", "dt", "tr", "td", "th") else ("p",)
            for element in _upwards(current) if any(opened[e] > 0 for e in ends) else ():
                if element.tag in ends:
                    current = close(element)
                    break
                if element.tag in SECTIONS or element.tag in ("ul", "ol", "dl"):
                    break
        count += 1
        opened[tag] += 1
        path = paths.setdefault((current.path, tag), len(paths) + 1)
        current = Element(tag, current, current.hidden or _hides(tag, match["rest"], current), path, count)
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
    return nodes


def _score(nodes: list[Node]) -> None:
    """Set each node's score: its path's length and punctuation ratios, smoothed and fused."""
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for node in nodes:
        total = totals[node.element.path]
        total[0] += len(node.text)
        total[1] += len(PUNCTUATION.findall(node.text))
        total[2] += 1
    ratios = np.array([(length / n, marks / n) for length, marks, n in (totals[x.element.path] for x in nodes)])
    kernel = np.array([0.25, 0.5, 0.25])
    smooth = [np.convolve(np.pad(r, 1, "edge"), kernel, "valid") for r in ratios.T]
    for node, score in zip(nodes, np.sqrt(smooth[0] * (1 + smooth[1]))):
        node.score = float(score)


def _around(nodes: list[Node]) -> list[Element]:
    """The elements of the nodes and all elements around them, inner ones first."""
    found: dict[int, Element] = {}
    for node in nodes:
        for element in _upwards(node.element):
            if element.number in found:
                break
            found[element.number] = element
    return [found[number] for number in sorted(found, reverse=True)]


def _article(nodes: list[Node]) -> Element:
    """The article or main element with nearly all content, else the smallest section with all sentences, widened to its heading."""
    least = THRESHOLD * float(np.std([n.score for n in nodes]))
    total = 0.0
    for node in nodes:
        heading = node.element.tag in ("h1", "h2")
        weight = len(node.text) if node.score >= least else 0
        total += weight
        node.element.content += weight
        node.element.sentences += weight > 0 and PUNCTUATION.search(node.text) is not None
        node.element.has_heading |= heading
    for element in _around(nodes):
        if element.parent:
            element.parent.content += element.content
            element.parent.sentences += element.sentences
            element.parent.has_heading |= element.has_heading
    best = max(nodes, key=lambda n: n.element.content * (n.score >= least)).element
    holders = [e for e in _upwards(best) if e.content >= NEARLY_ALL * total and (e.tag in SECTIONS or not e.parent)]
    whole = [e for e in holders if e.sentences == holders[-1].sentences]
    named = [e for e in holders if e.tag in ("article", "main")]
    if named:
        return named[0]
    return next((e for e in whole if e.has_heading and e.tag not in ("body", "html", "")), whole[0])


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if the page has no text."""
    nodes = text_nodes(html or "")
    for node in nodes:
        node.text = unescape(node.text)
    visible = [n for n in nodes if n.text.strip()]
    if not visible:
        return ""
    _score(visible)
    article = _article(visible)
    inside: set[int] = set()
    for element in reversed(_around(nodes)):
        if element is article or element.parent and element.parent.number in inside:
            inside.add(element.number)
    blocks: dict[int, list[str]] = defaultdict(list)
    for node in nodes:
        if node.element.number in inside:
            blocks[node.block].append(node.text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(html: Column) -> Column:
    """The main text of each page's HTML. Null and empty pages have the empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    return extract(html)
