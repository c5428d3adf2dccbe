"""Main text of web pages by composite text density of their DOM nodes.

For every node, the characters per tag are adjusted by the share of characters
and tags that belong to links. The node whose children have the largest sum of
densities lies in the main text. The smallest density on the path from it up
to the body is the threshold from which other nodes count as content, too. The
article is the smallest subtree that holds them.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.session import bounded_batches

# A quote opens a value only behind `=`; elsewhere it is a character like others.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
RAW = set("script style noscript template iframe svg textarea title noframes object".split())
# Elements that never belong to an article.
APART = RAW | set("head nav footer aside form button select dialog menu".split())
ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open element of the second set.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
# An open element is looked for up to these.
SCOPE = set("ul ol dl table div article section main aside nav body html".split())

# Words in class and id values that mark something beside the article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banners?|cookies?|consent|gdpr|notices?|alerts?|menus?|nav|navbar|"
    r"navigation|sidebars?|footer|comments?|disqus|replies|respond|share|sharing|social|related|recommended|"
    r"breadcrumbs?|newsletter|subscribe|signup|popup|modal|overlay|pagination|pager|login|search|masthead)(?:$|[\s_-])", re.I)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)


class Node:
    """An element with its children: nodes and strings in page order."""

    __slots__ = ("tag", "names", "apart", "parent", "children", "chars", "tags", "link_chars", "link_tags",
                 "density", "total", "holds_article")

    def __init__(self, tag: str, parent: Node | None, attributes: str = ""):
        self.tag, self.parent, self.children, self.names = tag, parent, [], ""
        self.apart = tag in APART
        if attributes and not attributes.isspace():
            values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
            self.names = f"{values.get('class', '')} {values.get('id', '')}"
            self.apart |= values.get("role", "").lower() in ROLES or "hidden" in values


def parse(page: str) -> Node:
    """The element tree of a page. Missing end tags are implied as browsers do for common elements."""
    root = node = Node("html", None)
    at = 0
    while (m := TAG.search(page, at)) is not None:
        if m.start() > at:
            node.children.append(page[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            open_ = node
            while open_ is not None and open_.tag != tag:
                # An inline end tag without its start doesn't close a block.
                open_ = None if tag in INLINE and open_.tag not in INLINE else open_.parent
            if open_ is not None and open_.parent is not None:
                node = open_.parent
            continue
        if tag == "html":
            continue
        ends = CLOSES.get(tag, ()) if tag in CLOSES or tag in INLINE else {"p"}
        if ends:
            open_, found = node, None
            while open_ is not None and (open_.tag not in SCOPE or open_.tag in ends):
                found = open_ if open_.tag in ends else found
                open_ = open_.parent
            if found is not None:
                node = found.parent
        child = Node(tag, node, m[3])
        node.children.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not (m[3].endswith("/") and tag not in INLINE and tag not in SCOPE and tag != "p"):
            node = child
    if at < len(page):
        node.children.append(page[at:])
    return root


def _prune(root: Node) -> list[Node]:
    """Take out what lies beside the article; the remaining nodes, parents first."""
    order, stack = [], [(root, False)]
    while stack:
        node, within = stack.pop()
        order.append((node, within))
        within |= node.tag in ("article", "main")
        stack += [(c, within) for c in node.children if type(c) is Node]
    for node, _ in reversed(order):
        node.holds_article = node.tag in ("article", "main", "h1") and not node.apart \
            or any(type(c) is Node and c.holds_article for c in node.children)
    kept, gone = [], set()
    for node, within in order:
        apart = node.apart
        if node.names.strip() and node.tag not in ("html", "body", "main"):
            apart |= bool(COMMENTS.search(node.names)) and node.tag != "body" \
                or bool(BESIDE.search(node.names)) and not node.holds_article
        if not within and not node.holds_article:
            apart |= node.tag == "header" or bool(HEADER.search(node.names))
        elif not within and node.tag == "header" and not any(
                c.tag in ("article", "main") for c in node.children if type(c) is Node):
            apart = True
        if node.parent in gone or apart:
            gone.add(node)
        else:
            kept.append(node)
    for node in kept:
        node.children = [c if type(c) is str or c not in gone else " " for c in node.children]
    return kept


def _densities(nodes: list[Node]) -> None:
    """Composite text density of every node, and the sum over its children."""
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for c in node.children:
            if type(c) is str:
                node.chars += len(c) if not c.isspace() else 0
            else:
                node.chars += c.chars
                node.tags += c.tags + 1
                node.link_chars += c.link_chars
                node.link_tags += c.link_tags + (c.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        c, t, lc, lt = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        base = math.log(c / max(c - node.link_chars, 1) * node.link_chars + share * c + math.e)
        node.density = c / t * math.log(max(c / lc * t / lt, 1)) / max(math.log(base), 1) if c else 0.0
        node.total = sum(x.density for x in node.children if type(x) is Node)


def _article(nodes: list[Node]) -> Node:
    """The smallest subtree with all content nodes, or the article element around the densest one."""
    best = max(nodes, key=lambda n: n.total)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    for node in reversed(path):
        if node.tag in ("article", "main"):
            inner = [n for n in path[:path.index(node)] if n.tag == "article"]
            return inner[-1] if inner and node.tag == "main" else node
    threshold = min(n.density for n in path)
    top = path.index(best)
    # Climb while the parent has another child that is a heading or dense enough to be content.
    for k in range(1, len(path)):
        if any(type(c) is Node and c is not path[k - 1] and c.tag not in INLINE and c.chars > 2 * c.link_chars
               and (c.density >= threshold or c.tag in HEADINGS)
               or type(c) is str and not c.isspace() for c in path[k].children):
            top = k
    return path[top]


def _blocks(node: Node) -> Iterator[str]:
    """Texts between the borders of block elements, with single spaces."""
    line, stack = [], [iter(node.children)]
    borders = [True]
    while stack:
        for c in stack[-1]:
            if type(c) is str:
                line.append(c)
                continue
            block = c.tag not in INLINE
            if block:
                yield "".join(line)
                line = []
            elif c.tag == "br":
                line.append(" ")
            stack.append(iter(c.children))
            borders.append(block)
            break
        else:
            stack.pop()
            if borders.pop():
                yield "".join(line)
                line = []


def main_text(page: str) -> str:
    """The article of a page: one line per block, character references decoded; empty if there is none."""
    nodes = _prune(parse(page))
    if not nodes:
        return ""
    _densities(nodes)
    lines = (" ".join((html.unescape(b) if "&" in b else b).split()) for b in _blocks(_article(nodes)))
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text.

    Null and empty pages, and pages without an article, have an empty text. The
    whole page is read, however long. Repeated rows give equal rows; an empty
    table gives an empty result. Other columns are not read.
    """
    bounded_batches(pages.sparkSession)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(main_text, batch.column(2).to_pylist()), pa.string())],
                ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")) \
        .mapInArrow(step, "page_id long, url string, text string")
