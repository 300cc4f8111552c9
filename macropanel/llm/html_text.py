"""Extract the main text of web pages by composite text density.

A page becomes a tree of its block elements; inline markup belongs to the block
around it. Elements that never hold an article (menus, headers, footers, sidebars,
notices, adverts, scripts, reader comments) are left out by their tag or role. A form, or
a telling class or id, leaves an element out too, unless it holds the page's largest
article or main element or most of the text outside links: names such as
``with-sidebar`` also stand on what wraps the whole page, and so do forms. Every node's density is its number of characters per tag, lowered by the
share that stands in links. The densities of a node's children and of its own runs of
text are summed, and the subtree with the largest sum holds the main text. Its
neighbours on the way up to the body belong to it as well if they are at least as dense
as the thinnest node on that path, so an article in several sections stays whole; so do
headings right before such a part. Short neighbours that read like a copyright line, an
offer to subscribe or an advert do not. The body is the main text only where no block in it
holds most of the text outside links; link lists in it are then left out.

Character references are decoded, white space within a block becomes one space, and
blocks are joined by one line break. A page without text, a null one too, gives an
empty string. Pages are read one at a time and never cut; repeated rows are treated
alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details dialog div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 "
    "h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never belong to the main text.
LEFT_OUT_TAGS = frozenset(
    "applet aside audio button canvas datalist embed footer frameset head header iframe input menu nav noframes "
    "noscript object script select style svg template textarea title video".split()
)
#: All that a head holds; anything else starts the body, also where ``</head>`` is missing.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
#: What short notices outside the article say.
NOTICE = re.compile(
    r"©|\(c\) *\d{4}|copyright|all rights reserved|subscri(?:be|ption)|newsletter|sign up|log in|cookies|advertisement|sponsored",
    re.IGNORECASE,
)
NOTICE_CHARS = 200
VOID_TAGS = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|breadcrumbs?|comments?|comment-list|disqus|"
    r"cookies?|consent|notice|footer|header|masthead|menu|nav|navbar|navigation|newsletter|pagination|popup|modal|related|"
    r"recommended|share|sharing|social|sidebar|subscribe|toolbar|widget)(?:$|[\s_-])"
)
#: Names that say what an element has, not what it is.
HAVING = re.compile(r"(?<![^\s])(?:with|without|has|no)[_-]\S*")
#: An element with a telling name stays if it holds more than this share of the page's unlinked text.
NAMED_SHARE = 2 / 3
LEFT_OUT_ROLES = frozenset("banner navigation complementary contentinfo search form dialog alert".split())
#: A new one of these closes an open one of the same group.
CLOSES = {tag: {tag} for tag in ("li", "p", "option")} | {
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HOLDERS = frozenset("ul ol dl table tbody thead tfoot html".split())


class LinkText(str):
    """A piece of text inside a link."""

    __slots__ = ()


class Node:
    """A block element: its text runs and child nodes in page order, with sizes of the subtree."""

    __slots__ = ("tag", "parent", "parts", "chars", "links", "tags", "link_tags", "density", "total", "named", "plain")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent, self.parts = tag, parent, []
        self.chars = self.links = self.link_tags = 0
        self.tags, self.density, self.total = 1, 0.0, 0.0
        self.named, self.plain = False, 0


class PageTree(HTMLParser):
    """Builds the tree of blocks while a page is read."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)
        self.skipped: list[str] = []
        self.link = False
        #: Inline tags seen with a telling name; their elements are nodes until the names are judged.
        self.inline: set[str] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped == ["head"] and tag not in HEAD_TAGS:
            self.skipped.clear()
        if self.skipped:
            if tag not in VOID_TAGS:
                self.skipped.append(tag)
            return
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
        out = tag in LEFT_OUT_TAGS or (given.get("role") or "").lower() in LEFT_OUT_ROLES or "hidden" in given
        holder = tag in ("body", "html", "article", "main")
        if out and not holder:
            if tag not in VOID_TAGS:
                self.skipped.append(tag)
            return
        if tag == "a":
            self.link = True
            self.at.link_tags += 1
        if tag == "br":
            self.at.parts.append(" ")
        named = tag == "form" or not holder and bool(LEFT_OUT_NAMES.search(HAVING.sub("", names)))
        if tag in BLOCK_TAGS:
            if tag in ("body", "html"):
                return
            self._close_before(tag)
        elif tag in VOID_TAGS or not (named or tag in self.inline):
            return
        else:
            self.inline.add(tag)
        node = Node(tag, self.at)
        node.named = named
        self.at.parts.append(node)
        if tag not in VOID_TAGS:
            self.at = node

    def _close_before(self, tag: str) -> None:
        closes = CLOSES.get(tag, set()) | {"p"}
        node = self.at
        while node.parent and node.tag not in HOLDERS and node.tag not in ("div", "section", "article", "main", "blockquote"):
            if node.tag in closes:
                self.at = node.parent
            node = node.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in BLOCK_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
            elif tag in ("body", "html", "article", "main"):
                self.skipped.clear()
            else:
                return
            if tag not in ("body", "html", "article", "main"):
                return
        if tag == "a":
            self.link = False
        node = self.at
        while node and node.tag != tag:
            node = node.parent
        if node and node.parent:
            self.at, self.link = node.parent, self.link and tag not in BLOCK_TAGS

    def handle_data(self, data: str) -> None:
        if self.skipped == ["head"] and not data.isspace():
            self.skipped.clear()
        if self.skipped:
            return
        self.at.parts.append(LinkText(data) if self.link else data)
        size = len(data) - data.count(" ")
        self.at.chars += size
        if self.link:
            self.at.links += size


def _runs(node: Node) -> list[Node]:
    """The parts of a node as nodes: each run of text between its children becomes a paragraph."""
    found, run = [], None
    for part in node.parts:
        if isinstance(part, Node):
            found.append(part)
            run = None
            continue
        if run is None:
            run = Node("p", node)
            found.append(run)
        size = len(part) - part.count(" ")
        run.parts.append(part)
        run.chars += size
        if isinstance(part, LinkText):
            run.links += size
            run.link_tags += 1
    return found


def _density(node: Node, share: float) -> float:
    """Characters per tag, lowered by links; ``share`` is the page's share of linked characters."""
    if not node.chars:
        return 0.0
    plain = max(node.chars - node.links, 1)
    base = log(node.chars / plain * node.links + share * node.chars + e)
    ratio = node.chars / max(node.links, 1) * node.tags / max(node.link_tags, 1)
    return node.chars / node.tags * log(max(ratio, 1.0001)) / base


def _ordered(root: Node) -> list[Node]:
    """All nodes, children before parents."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [part for part in node.parts if isinstance(part, Node)]
    order.reverse()
    return order


def _line(node: Node | None) -> list[Node]:
    """A node and all it stands in."""
    found = []
    while node:
        found.append(node)
        node = node.parent
    return found


def _judge_names(root: Node) -> None:
    """Leave out elements with a telling name that hold no main text; merge inline ones into their block."""
    order = _ordered(root)
    for node in order:
        node.plain = node.chars - node.links + sum(part.plain for part in node.parts if isinstance(part, Node))
    groups = [[node for node in order if node.tag == tag] for tag in ("article", "main")]
    largest = [max(group, key=lambda node: node.plain) for group in groups if group]
    for node in [holder for one in largest for holder in _line(one)]:
        node.named = False
    for node in order:
        if node.named and node.plain > NAMED_SHARE * root.plain:
            around = _line(node)
            node.named = not all(one in around for one in largest)
    for node in order:
        parts = []
        for part in node.parts:
            if isinstance(part, str) or part.tag in BLOCK_TAGS and not part.named:
                parts.append(part)
            elif not part.named:
                parts += part.parts
                node.chars += part.chars
                node.links += part.links
                node.link_tags += part.link_tags
        node.parts = parts
    for node in order:
        for part in node.parts:
            if isinstance(part, Node):
                part.parent = node


def _measure(root: Node) -> list[Node]:
    """Sizes, densities and density sums of all nodes, children before parents."""
    order = _ordered(root)
    for node in order:
        for part in node.parts:
            if isinstance(part, Node):
                node.chars += part.chars
                node.links += part.links
                node.tags += part.tags
                node.link_tags += part.link_tags
    share = root.links / max(root.chars, 1)
    for node in order:
        node.density = _density(node, share)
        node.parts = _runs(node) if any(isinstance(part, Node) for part in node.parts) else node.parts
        for part in node.parts:
            if isinstance(part, Node):
                part.density = part.density or _density(part, share)
                node.total += part.density
        node.total = node.total or node.density
    return order


def _blocks(nodes: list[Node]) -> list[str]:
    """Text runs between block borders, in page order."""
    found, run = [], []

    def end() -> None:
        if text := " ".join("".join(run).split()):
            found.append(text)
        run.clear()

    stack: list[Node | str | None] = [*reversed(nodes)]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            run.append(part)
        else:
            end()
            if part is not None:
                stack += [None, *reversed(part.parts)]
    end()
    return found


def _is_notice(part: Node | str) -> bool:
    """Whether a part outside the densest text is a short notice."""
    if isinstance(part, str) or part.tag in HEADINGS or part.chars > NOTICE_CHARS:
        return False
    return bool(NOTICE.search(" ".join(_blocks([part]))))


def main_text(html: str | None) -> str:
    """The main text of one page."""
    page = PageTree()
    page.feed(html or "")
    page.close()
    root = page.root
    _judge_names(root)
    *inner, _ = _measure(root)
    best = max(inner, key=lambda node: node.total, default=root)
    most = best.tag != "p" and 2 * (best.chars - best.links) > root.chars - root.links
    if best is root or root.total >= best.total and not most:
        plain = [part for part in root.parts if isinstance(part, str) or 2 * part.links <= part.chars]
        return "\n".join(_blocks([part for part in plain if not _is_notice(part)] or plain))
    path = _line(best)
    threshold = min(node.density for node in path)
    kept = [best]
    for node, parent in zip(path, path[1:], strict=False):
        level, belongs = [], False
        for part in reversed(parent.parts):
            if part.chars:
                dense = part.density >= threshold and not _is_notice(part)
                belongs = part is node or dense or (belongs and part.tag in HEADINGS)
                if belongs:
                    level = [*(kept if part is node else [part]), *level]
        kept = level
    return "\n".join(_blocks(kept))


@F.arrow_udf(StringType())
def page_text(pages: pa.Array) -> pa.Array:
    """Main text of every page of a column."""
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    texts = pages.select("page_id", "url", page_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
