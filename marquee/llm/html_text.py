"""Main text of web pages by composite text density.

Every node of a page's tree has a density: its characters per tag, adjusted
for how much of them are links.  The node whose children's densities add up to
the most stands in the article.  The whole article is the ``article`` or
``main`` element around that node.  On pages without one it is the node with
the headlines, paragraphs and sections beside it and beside what encloses it,
and with any text between those.
The lowest density on the path from the body to the node is the threshold for
further parts elsewhere.  Parts that name themselves as something else than
the article (menus, adverts, comments, forms) are left out before.  Inside the
article a name must say so as a whole, or the part must be mostly links: a
section about search algorithms is no search box.

The text has one line per block of the page, with white space inside a block
turned into single spaces.  A null or empty page, or one without text, gives an
empty text.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column, functions as F

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+> | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""",
    re.S | re.X,
)
MARKS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg object select button annotation annotation-xml".split())
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
    math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt
    mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split()
)
# Start tags that close an open element of these names.
CLOSES = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}
CLOSED = frozenset(["p"]).union(*CLOSES.values())
HOLDERS = frozenset("ul ol dl table select body html".split())  # an implied end doesn't reach past these

# Elements, and words in class, id or role, that are not the article.
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie
    cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that only say what kind of part it is.
PART_WORDS = frozenset(
    """area article articles bar block box button buttons container content entry form group header icons inner item items js
    left link links list main page panel post posts right row section signup site slot stories thread unit wrap wrapper""".split()
)
# As the only word of an id, these may as well be what a section is about.
TOPIC_WORDS = frozenset(
    """banner cookie cookies consent menu modal navigation newsletter notice popup promo related replies search share sharing
    social sponsor sponsored subscribe toolbar widget""".split()
)
LINE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())  # often have ids made from their text
KEPT_TAGS = frozenset("html body main article h1".split())

# Elements that are text of the article wherever they stand beside it; others
# need so many characters outside links, which a site's name or legal line lacks.
TEXT_TAGS = frozenset("h2 h3 h4 h5 h6 p blockquote pre figure ul ol dl table".split())
SECTION_CHARS = 100


class Node:
    __slots__ = ("name", "parent", "parts", "aside", "chars", "tags", "link_chars", "link_tags", "density", "total", "holds", "inside", "closable", "marked", "loose")

    def __init__(self, name: str, parent: "Node | None", aside: int = 0):
        self.name, self.parent, self.aside = name, parent, aside
        self.parts: list[Node | str] = []
        self.density = self.total = 0.0
        self.holds = name in KEPT_TAGS
        self.inside = parent is not None and (parent.inside or parent.name in ("article", "main"))
        # Names of the open elements that a later start tag can close.
        self.closable = parent.closable if parent and name not in HOLDERS else frozenset()
        if name in CLOSED and name not in self.closable:
            self.closable |= {name}
        self.marked = False  # taken whole
        self.loose = False  # taken without its inner blocks


def _aside(name: str, attributes: str) -> int:
    """2 if an element says that it is not the article, 1 if only a part of a name does."""
    if name in KEPT_TAGS:
        return 0
    if name in ASIDE_TAGS:
        return 2
    hinted, line = 0, name in LINE_TAGS or name in INLINE
    for kind, *values in MARKS.findall(attributes):
        for mark in "".join(values).lower().split():
            words = set(re.split(r"[^a-z]+", mark)) - {""}
            if ASIDE_WORDS.isdisjoint(words) or (line and kind.lower() == "id"):
                continue
            topic = kind.lower() == "id" and len(words) == 1 and words <= TOPIC_WORDS
            if words <= ASIDE_WORDS | PART_WORDS and not topic:
                return 2
            hinted = int(not line)
    return hinted


def parse(page: str) -> Node:
    """The tree of a page; unclosed and misplaced tags are forgiven."""
    root = node = Node("html", None)
    at = 0
    while found := TAG.search(page, at):
        if found.start() > at:
            node.parts.append(page[at : found.start()])
        at, name = found.end(), (found["name"] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if found["end"]:
            over = node
            while over.parent and over.name != name:
                over = over.parent
            if over.parent:
                node = over.parent
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else at if name not in ("script", "style") else len(page)
            continue
        closes = CLOSES.get(name, ()) if name in CLOSES else ("p",) if name not in INLINE else ()
        over = node
        while not node.closable.isdisjoint(closes) and over.parent and over.name not in HOLDERS:
            if over.name in closes:
                node = over.parent
                if name != "tr":
                    break
            over = over.parent
        made = Node(name, node, _aside(name, found["more"]))
        node.parts.append(made)
        if name not in VOID and not found["more"].endswith("/"):
            node = made
    node.parts.append(page[at:])
    return root


def _ordered(root: Node) -> list[Node]:
    """All nodes, parents before their children."""
    nodes = [root]
    for node in nodes:
        nodes.extend(part for part in node.parts if isinstance(part, Node))
    return nodes


def _drop_asides(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        if node.holds and node.parent:
            node.parent.holds = True
    if any(node.aside == 1 for node in nodes):
        _count(nodes)
    named = any(node.name in ("article", "main") for node in nodes)
    for node in nodes:
        # What wraps the article is no aside, whatever its name; a header
        # belongs to the article if it stands inside it.
        aside = node.aside == 2 or (node.aside == 1 and ((named and not node.inside) or 2 * node.link_chars > node.chars))
        if node.parent and ((aside and not node.holds) or (node.name in ("header", "head") and not node.inside)):
            node.parent.parts[node.parent.parts.index(node)] = " "


def inner_blocks(node: Node) -> list[Node]:
    """The children that are parts of the page, not pieces of a line."""
    return [part for part in node.parts if isinstance(part, Node) and part.name not in INLINE]


def _count(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.chars = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))
        inner = [part for part in node.parts if isinstance(part, Node)]
        node.chars += sum(part.chars for part in inner)
        node.tags = sum(part.tags + 1 for part in inner)
        link = node.name == "a"
        node.link_chars = node.chars if link else sum(part.link_chars for part in inner)
        node.link_tags = node.tags if link else sum(part.link_tags + (part.name == "a") for part in inner)


def _measure(nodes: list[Node]) -> None:
    _count(nodes)
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        links, tags = max(node.link_chars, 1), max(node.tags, 1)
        base = log(log(node.chars / max(node.chars - node.link_chars, 1) * links + share * node.chars + e))
        adjusted = node.chars / links * tags / max(node.link_tags, 1)
        node.density = node.chars / tags * log(adjusted) / base if adjusted > 1 and base > 0 else 0.0
        node.total = sum(part.density for part in inner_blocks(node)) or node.density


def _is_text(name: str, chars: int, link_chars: int) -> bool:
    return 3 * link_chars <= chars and (name in TEXT_TAGS or chars - link_chars >= SECTION_CHARS)


def _wraps_text(node: Node) -> bool:
    """Whether all text of an element stands in paragraphs, headlines and the like."""
    todo = [node]
    for part in todo:
        if part.name not in TEXT_TAGS:
            blocks = inner_blocks(part)
            if part.chars > sum(block.chars for block in blocks):
                return False
            todo.extend(blocks)
    return node.chars > 0 and 3 * node.link_chars <= node.chars


def _mark_article(best: Node) -> None:
    """Mark the whole article that the densest node stands in."""
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    names = [node.name for node in path]
    found = [at for name in ("article", "main") for at in range(len(path)) if names[at] == name]
    # Beside an article element only the rest of its main element can be text.
    last = max(found) if found else len(path)
    top = max((at for at in found if names[at] == "article"), default=last if found else 0)
    path[top].marked = True
    for at in range(top + 1, len(path)):
        node, below = path[at], path[at - 1]
        blocks = [part for part in inner_blocks(node) if part is not below]
        for part in blocks:
            part.marked = part.name == "h1" or (
                at <= last and (part.holds or _is_text(part.name, part.chars, part.link_chars) or _wraps_text(part))
            )
        if at <= last:
            beside = inner_blocks(node)
            taken = [place for place, part in enumerate(beside) if part.marked or part is below]
            for part in beside[taken[0] : taken[-1]] if taken else ():
                part.marked |= part is not below and 3 * part.link_chars <= part.chars
        chars = node.chars - sum(part.chars for part in (below, *blocks))
        links = node.link_chars - sum(part.link_chars for part in (below, *blocks))
        node.loose = at <= last and _is_text("", chars, links)


def main_text(page: str | None) -> str:
    """The article of one page."""
    root = parse(page or "")
    _drop_asides(_ordered(root))
    nodes = _ordered(root)
    _measure(nodes)
    best = max((node for node in nodes if node.name not in INLINE), key=lambda node: node.total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold, around = min(node.density for node in path), set(map(id, path))
    _mark_article(best)
    for node in nodes:  # parents first, so the whole of a dense part is taken
        if node.parent and (
            node.parent.marked
            or (node.parent.loose and node.name in INLINE)
            or (node.density >= threshold and id(node) not in around)
        ):
            node.marked = True

    blocks, open_block = [], []

    def close() -> None:
        text = " ".join(unescape("".join(open_block)).split())
        if text:
            blocks.append(text)
        open_block.clear()

    todo: list[tuple[Node, int]] = [(root, 0)]
    while todo:
        node, at = todo.pop()
        if at == len(node.parts):
            if node.name not in INLINE:
                close()
            continue
        todo.append((node, at + 1))
        part = node.parts[at]
        if isinstance(part, Node):
            if part.name == "br":
                open_block.append(" ")
            elif part.name not in INLINE:
                close()
            todo.append((part, 0))
        elif node.marked or node.loose:
            open_block.append(part)
    return "\n".join(blocks)


def extract(page: Column | str) -> Column:
    """The main text of every page of a column."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return text(page)
