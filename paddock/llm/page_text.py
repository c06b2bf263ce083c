"""The main text of web pages by composite text density.

Every element of a page gets a density: characters per tag, adjusted for the
share of characters and tags inside links, so that menus come out low and
running text high. An element's density sum is the sum over its children. The
element with the largest sum holds the text. The smallest density on the path
from the body to it is the threshold for others: text that is spread over
several containers is taken whole.

Elements that are never part of an article by their tag or role are taken out
before densities are computed. Class names, ids and forms only propose that:
where the elements of one name hold more text than all that nothing speaks
against, as wrappers around the page or its text blocks do, they stay.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup.
RAW = frozenset("script style textarea title xmp noembed noframes".split())
DROPPED = frozenset(
    "head script style textarea title xmp noembed noframes noscript template nav footer aside button select "
    "option iframe object svg math canvas audio video dialog menu fieldset label".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu menubar".split())
# Words of class names and ids that mark other things than the article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer header masthead comment comments disqus replies cookie cookies consent "
    "notice notices alert newsletter subscribe subscription signup login search share sharing social related "
    "recommended widget popup modal pagination".split())
# What readers write may be longer than the article; it doesn't hold the page's main heading.
REPLIES = frozenset("comment comments disqus replies".split())
# What is advertised is never the article, however little else a page says.
ADVERTS = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion".split())
# Other parts without the main heading can only be the article if they hold this many times the text of the rest.
MOST = 10
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
ARTICLE = frozenset(["article", "main"])
# What an opening tag closes, and the elements beyond which it doesn't reach.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body table ul ol dl select article main section div nav aside footer header form td th".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^\"'>]|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_SPACE = re.compile(r"\s+")
_SAID = re.compile(r"[^\W_]")
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Element:
    """An element with its children in order; text between them are strings."""

    __slots__ = ("tag", "parent", "children", "dropped", "names", "in_article", "chars", "link_chars", "said", "tags", "link_tags",
                 "density", "sum")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Element | str] = []
        # Names that speak against the element.
        self.names: frozenset[str] = frozenset()
        self.in_article: bool = tag in ARTICLE or parent is not None and parent.in_article
        # ``said`` is whether there are letters or digits outside links.
        self.said = False
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.sum = 0.0


def marked(tag: str, attributes: str, inside_article: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element is surely not part of an article, and the names that speak against it."""
    if tag in DROPPED or tag == "header" and not inside_article:
        return True, frozenset()
    names = {"form"} if tag == "form" else set()
    if tag in ("html", "body") or not attributes:
        return False, frozenset(names)
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = html.unescape("".join(values))
        if name.lower() == "hidden" or name.lower() == "role" and value.lower() in DROPPED_ROLES:
            return True, frozenset()
        if name.lower() == "role" and value.lower() == "form":
            names.add("form")
        if name.lower() in ("class", "id") and tag != "main":
            for one in value.split():
                words = [w.lower() for w in _NAME.findall(one)]
                # The header of an article is part of it, and "has-sidebar" is not a sidebar.
                if words and {words[0], words[-1]} & DROPPED_NAMES and words[0] not in ("has", "with", "no") and not (
                        inside_article and words[-1] == "header"):
                    names.add(one)
    return False, frozenset(names)


def settle(root: Element) -> None:
    """Drop the elements that names speak against, without those names that the page's text stands under."""
    held: dict[frozenset[str], int] = {}
    headed: set[str] = set()
    named = []
    stack = [(root, root.names)]
    while stack:
        node, names = stack.pop()
        if node.dropped:
            continue
        if node.names:
            named.append(node)
        if node.tag in ("h1", "main"):
            headed |= names
        for child in node.children:
            if isinstance(child, Element):
                stack.append((child, names | child.names if child.names else names))
            elif node.tag != "a":
                held[names] = held.get(names, 0) + len(child.strip())
    against = frozenset().union(*(n.names for n in named))
    while against:
        rest = sum(n for names, n in held.items() if not names & against)
        sizes = {name: sum(n for names, n in held.items() if name in names) for name in against}
        kept = [name for name in against if sizes[name] > rest and (
            name in headed or sizes[name] > MOST * rest and not (REPLIES | ADVERTS) & {w.lower() for w in _NAME.findall(name)})]
        if not kept:
            break
        against -= {max(kept, key=lambda name: (sizes[name], name))}
    for node in named:
        node.dropped = bool(node.names & against)


def parse(page: str) -> Element:
    """The tree of a page, however broken its markup is."""
    root = node = Element("html", None)
    at = 0
    # How many elements of each tag are open.
    opened: Counter[str] = Counter()

    def add(text: str) -> None:
        if text:
            node.children.append(html.unescape(text))

    def leave(target: Element) -> Element:
        """Close all elements up to and including this one."""
        now = node
        while now is not target.parent:
            opened[now.tag] -= 1
            now = now.parent
        return now

    while found := _TAG.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            target: Element | None = node if opened[tag] else None
            while target and target.tag != tag:
                # A closing inline tag doesn't end the block around it.
                target = None if tag in INLINE and target.tag not in INLINE else target.parent
            if target and target.parent:
                node = leave(target)
            continue
        closed = CLOSES.get(tag) or (frozenset(["p"]) if tag not in INLINE and tag not in RAW else frozenset())
        target = node
        while any(opened[t] for t in closed) and target.parent and target.tag not in closed and target.tag not in SCOPES:
            target = target.parent
        if target.tag in closed and target.parent:
            node = leave(target)
            # A row closes the cell and the row before it.
            while tag == "tr" and node.tag in closed and node.parent:
                node = leave(node)
        inside = node.dropped
        surely, names = marked(tag, attributes, node.in_article)
        new = Element(tag, node, inside or surely)
        new.names = names
        node.children.append(new)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            node = new
            opened[tag] += 1
    add(page[at:])
    settle(root)
    return root


def walk(root: Element) -> list[Element]:
    """The elements that may hold the article, parents first."""
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if not node.dropped:
            out.append(node)
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))
    return out


def measure(nodes: list[Element], body: Element) -> None:
    """Set the density and density sum of each element."""
    for node in reversed(nodes):
        own = sum(len(_SPACE.sub("", c)) for c in node.children if isinstance(c, str))
        node.chars += own
        node.said = node.said or own > 0 and any(_SAID.search(c) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags, node.said = node.chars, node.tags + 1, False
        if node.parent:
            above = node.parent
            above.chars += node.chars
            above.link_chars += node.link_chars
            above.tags += node.tags + 1
            above.link_tags += node.link_tags
            above.said = above.said or node.said
    share = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.chars:
            chars, links, plain = node.chars, max(1, node.link_chars), max(1, node.chars - node.link_chars)
            tags, link_tags = max(1, node.tags), max(1, node.link_tags)
            base = math.log(math.log(chars / plain * links + share * chars + math.e))
            node.density = chars / tags * math.log(max(1.0, chars / links * tags / link_tags)) / base
        if node.parent:
            node.parent.sum += node.density


def article(root: Element) -> Element | None:
    """The element that holds the main text, if there is any."""
    nodes = walk(root)
    body = next((n for n in nodes if n.tag == "body"), root)
    measure(nodes, body)
    filled = [n for n in nodes if n.chars]
    if not filled:
        return None
    best = max(filled, key=lambda n: n.sum or n.density)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for node in reversed(path):
        if node.tag in ARTICLE:
            return node
    threshold = min(n.density for n in path)
    # The smallest element around all that is as dense as the path.
    place = {id(n): i for i, n in enumerate(path)}
    top = 0
    for node in filled:
        if node.density >= threshold:
            while id(node) not in place:
                node = node.parent
                top = max(top, place.get(id(node), 0))
    # The headings before it are part of the article.
    while top + 1 < len(path) and all(
            c is path[top] or c.dropped or not c.chars or c.tag in HEADINGS if isinstance(c, Element) else not c.strip()
            for c in path[top + 1].children):
        top += 1
    return path[top]


def is_menu(node: Element) -> bool:
    """Whether a block says nothing outside its links, of which it has several: its density is zero, below any threshold."""
    return node.link_tags > 1 and not node.said and node.tag not in INLINE and node.tag not in HEADINGS


def blocks(root: Element) -> list[str]:
    """The texts of an element's blocks in page order."""
    out, now = [], []

    def close() -> None:
        text = _SPACE.sub(" ", "".join(now)).strip()
        if text:
            out.append(text)
        now.clear()

    stack: list[Element | str | None] = [root]
    while stack:
        node = stack.pop()
        if node is None:
            close()
        elif isinstance(node, str):
            now.append(node)
        elif node.tag == "br":
            now.append(" ")
        elif not node.dropped and (node is root or not is_menu(node)):
            block = node.tag not in INLINE
            if block:
                close()
                stack.append(None)
            stack.extend(reversed(node.children))
    close()
    return out


def main_text(page: str | None) -> str:
    """The article of a page: its blocks, joined by an empty line."""
    found = article(parse(page or ""))
    return "\n\n".join(blocks(found)) if found else ""


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html; other columns are ignored).

    ``text`` is empty for a page that is null, empty or without running text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
