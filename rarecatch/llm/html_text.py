"""Main text of web pages by composite text density.

Article text has many characters to a tag and few of them in links; menus and
other frames are the opposite.  Every node of a page gets its link-adjusted
characters per tag.  The node whose children's densities add up to most is the
root of the article.  Neighbours of that root, up to the page's body, belong to
the article as well if they are at least as dense as the thinnest node on the
way from the body to the root.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
FRAME_TAGS = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object svg menu dialog".split())
# Names made of these words, in the class, id or role, mark elements that frame an article.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments disqus replies respond share sharing social "
    "related newsletter subscribe popup modal toolbar login search complementary contentinfo".split()
)
# Words of place and layout beside them: "site-footer", but not "has-sidebar" or "related-work".
LAYOUT_WORDS = frozenset(
    "site page main left right top bottom primary secondary global inner outer wrapper wrap container content section area block box bar panel widget "
    "list item items link links button buttons icons form field input slot unit header title text post posts article articles story stories stats info".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "html li main ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 b i em strong span blockquote pre".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends open elements of these kinds, as far up as the nearest element of the second list.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr td th", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "option": ("option", "select"),
}
_UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


@dataclass(slots=True, eq=False)
class Node:
    """An element of a page; ``parts`` holds texts and child elements in page order."""

    tag: str
    parts: list = field(default_factory=list)
    frame: bool = False
    named: bool = False  # a frame by its name alone
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def children(self) -> Iterator[Node]:
        return (x for x in self.parts if isinstance(x, Node) and not x.frame)


def _names_frame(names: str) -> bool:
    """Whether one of the names consists of words for frames, and of layout words beside them."""
    for name in names.split():
        words = {word for word in re.split(r"[^a-z]+", name) if len(word) > 1}
        if not FRAME_WORDS.isdisjoint(words) and words <= FRAME_WORDS | LAYOUT_WORDS:
            return True
    return False


class _TreeBuilder(HTMLParser):
    """Builds the element tree and mends missing end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def _close(self, kinds: str, within: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in within.split():
                return
            if self.open[i].tag in kinds.split():
                del self.open[i:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCK_TAGS:
            self._close("p", "table td th button")
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        if tag == "br":
            self.open[-1].parts.append(" ")
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        frame = tag in FRAME_TAGS or any(name == "hidden" for name, _ in attrs)
        if tag == "header":  # the header of an article holds its title
            frame = frame or not any(x.tag in ("article", "main") for x in self.open)
        named = not frame and tag not in HEADINGS and _names_frame(names)
        node = Node(tag, frame=frame or named, named=named)
        self.open[-1].parts.append(node)
        if tag not in EMPTY_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _in_order(root: Node) -> list[Node]:
    """The nodes that may hold article text, parents before children."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children())
    return nodes


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.tags = node.link_chars = node.link_tags = 0
        node.chars = sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        for child in node.children():
            node.chars += child.chars
            node.tags += child.tags + 1
            node.link_chars += child.chars if child.tag == "a" else child.link_chars
            node.link_tags += child.link_tags + (child.tag == "a")
    body = nodes[0]
    links_of_body = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + links_of_body * node.chars + math.e)
            node.density = node.chars / tags * math.log(max(node.chars / links * tags / link_tags, 1.0)) / max(math.log(base + 1), 1e-9)
        node.density_sum = sum(child.density for child in node.children())


def _lines(root: Node, path: set[int], best: Node, threshold: float) -> list[str]:
    """The article's blocks in page order.

    Of the elements on the ``path`` from the body to the root ``best`` only
    dense enough children are taken, and paragraphs and headings that are not
    mostly links.
    """
    blocks: list[list[str]] = [[]]
    todo: list = [(root, False)]
    while todo:
        item, within = todo.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif not item.frame:
            on_path = id(item) in path
            within = within or item is best
            plain = item.tag in TEXT_TAGS and 2 * item.link_chars <= item.chars
            if within or on_path or plain or item.density >= threshold:
                edge = [(None, False)] * (item.tag in BLOCK_TAGS)
                todo += edge + [(part, within or not on_path) for part in reversed(item.parts)] + edge
    return [line for block in blocks if (line := " ".join("".join(block).split()))]


def _reopen(root: Node) -> None:
    """Take the elements around the densest part of the page for no frames, whatever their names."""
    named, todo = [], [root]
    for node in todo:
        inner = [x for x in node.parts if isinstance(x, Node) and (x.named or not x.frame)]
        named += [x for x in inner if x.frame]
        todo += inner
    for node in named:
        node.frame = False
    nodes = _in_order(root)
    _measure(nodes)
    parents = {id(child): node for node in nodes for child in node.children()}
    at = max(nodes, key=lambda node: node.density_sum)
    around = {id(at)}
    while id(at) in parents:
        at = parents[id(at)]
        around.add(id(at))
    for node in named:
        node.frame = id(node) not in around


def main_text(html: str) -> str:
    """The article's blocks, one to a line; empty if the page has none."""
    builder = _TreeBuilder()
    builder.feed(_UNFINISHED_TAG.sub("", html))
    builder.close()
    nodes = _in_order(builder.root)
    _measure(nodes)
    if not any(node.tag in ("p", "article", "main") and node.chars > node.link_chars for node in nodes):
        _reopen(builder.root)
        nodes = _in_order(builder.root)
        _measure(nodes)
    best = max(nodes, key=lambda node: node.density_sum)
    parents = {id(child): node for node in nodes for child in node.children()}
    path = [best]
    while id(path[-1]) in parents:
        path.append(parents[id(path[-1])])
    best = next((node for node in reversed(path) if node.tag in ("article", "main")), best)
    threshold = min(node.density for node in path)
    return "\n".join(_lines(builder.root, {id(node) for node in path[path.index(best) + 1 :]}, best, threshold))


def extract(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``(id, text)`` of every page from its whole html, and the string columns named in ``keep``.

    A null or empty page gives an empty text.
    """
    kept = keep or []

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first in range(0, part.num_rows, 256):
                rows = part.slice(first, 256)
                texts = [main_text(html or "") for html in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string()), *rows.columns[2:]], [id_column, "text", *kept])

    schema = "".join(f", `{name}` string" for name in kept)
    return pages.select(F.col(id_column).cast("long"), html_column, *kept).mapInArrow(batches, f"`{id_column}` long, text string{schema}")
