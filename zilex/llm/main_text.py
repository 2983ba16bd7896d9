"""The main text of web pages, found by composite text density.

A page is parsed into a tree, without scripts, menus, adverts and the like. Every
element gets a density: its characters per tag, lowered where many of them are links.
The element whose children's densities sum highest holds the article, or a section of
one; from there the choice moves up while the parent is still dense, measured against
the body.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

# Elements without an end tag, and elements whose content is not markup.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
# Elements that never hold article text.
_ASIDE = _RAW | {
    "head", "nav", "footer", "aside", "form", "button", "select", "input", "label", "fieldset", "dialog", "menu",
    "svg", "canvas", "object", "audio", "video", "map",
}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr", "br",
}
# Start tags that end an open element of the same group; the search stops at a container.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body", "blockquote"}
# Words in an element's class, id or role that mark it as something beside the article.
_BESIDE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "aside", "complementary",
    "footer", "contentinfo", "masthead", "topbar", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup",
    "modal", "newsletter", "subscribe", "signup", "login", "search", "share", "sharing", "social", "related",
    "recommended", "comment", "comments", "disqus", "respond", "replies", "reactions", "widget", "pagination", "pager",
    "tags", "toolbar", "hidden",
}
# An element marked so is still kept if it holds more than this share of the page's text
# outside links: by a whole name, such as "sidebar", or by a part of one, as in "has-sidebar".
_MOST_BY_NAME, _MOST_BY_PART = 0.9, 0.5


class Element:
    __slots__ = ("tag", "parent", "content", "chars", "tags", "link_chars", "link_tags", "density", "density_sum", "most")

    def __init__(self, tag: str, parent: Element | None, most: float | None = None):
        self.tag, self.parent, self.most = tag, parent, most
        self.content: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


def _most_beside(tag: str, attributes: str) -> float | None:
    """The share of the page's text up to which an element is left out for what its
    attributes say; None if they don't mark it."""
    if not attributes.strip() or tag in ("body", "html", "article", "main"):
        return None
    most = None
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            return 1
        if name in ("class", "id", "role"):
            if not _BESIDE.isdisjoint(value.split()):
                most = _MOST_BY_NAME
            elif not _BESIDE.isdisjoint(re.split(r"[\s_-]+", value)):
                most = most or _MOST_BY_PART
    return most


def _leave_out_beside(root: Element) -> None:
    """Removes the marked elements that hold neither an article nor most of the text."""
    nodes = _elements(root)
    plain = dict.fromkeys(nodes, 0)
    holds_article = set()
    for node in reversed(nodes):
        if node.tag != "a":
            plain[node] += sum(len(" ".join(x.split())) for x in node.content if isinstance(x, str))
            if node.parent:
                plain[node.parent] += plain[node]
        if node.parent and (node.tag in ("article", "main") or node in holds_article):
            holds_article.add(node.parent)
    left_out = {n for n in nodes if n.most and n not in holds_article and plain[n] <= n.most * plain[root]}
    for parent in {n.parent for n in left_out}:
        parent.content = [x for x in parent.content if x not in left_out]


def parse(page: str) -> Element:
    """The page as a tree without what stands beside the article. Unclosed and stray
    tags are mended as browsers do in the common cases."""
    root = at = Element("html", None)
    skipping = 0  # open elements inside one that is left out
    skipped = ""
    marked = False
    place = 0
    while True:
        m = _TOKEN.search(page, place)
        text = page[place : m.start() if m else len(page)]
        if text and not skipping:
            at.content.append(html.unescape(text))
        if not m:
            break
        place = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if skipping:
            # Only tags like the one left out can end it.
            if tag == skipped:
                skipping += -1 if closing else 1
            elif tag == "article" and not closing or tag in ("body", "article", "main") and closing:
                skipping = 0  # it was never closed
            if tag != "article" and tag != "main" or skipping:
                continue
        if closing:
            node = at
            while node.parent and node.tag != tag:
                if node.tag in _CONTAINERS and tag in _INLINE | {"p", "li"}:
                    break
                node = node.parent
            if node.parent and node.tag == tag:
                at = node.parent
            continue
        if tag not in _INLINE:
            node, ends = at, {"p"} | _CLOSES.get(tag, set())
            while node.parent and node.tag not in _CONTAINERS:
                if node.tag in ends:
                    at = node.parent
                node = node.parent
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, place)
            place = end.end() if end else len(page)
            continue
        if tag in _VOID:
            at.content.append(Element(tag, at))
            continue
        node, inside = at, False
        while node and not inside:
            inside, node = node.tag in ("article", "main"), node.parent
        if tag != "head" and (tag in _ASIDE or tag == "header" and not inside):
            skipping, skipped = 1, tag
            continue
        if tag in ("html", "head", "body"):
            continue
        at.content.append(at := Element(tag, at, most := _most_beside(tag, m[3])))
        marked = marked or most is not None
    if marked:
        _leave_out_beside(root)
    return root


def _elements(root: Element) -> list[Element]:
    """All elements, parents before their children."""
    found = [root]
    for node in found:
        found += [x for x in node.content if isinstance(x, Element)]
    return found


def measure(root: Element) -> list[Element]:
    """Sets density and density_sum of every element; returns the elements."""
    nodes = _elements(root)
    for node in reversed(nodes):
        node.chars += sum(len(" ".join(x.split())) for x in node.content if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    links = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + links * node.chars + math.e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(max(ratio, 1)) / math.log(max(base, math.e))
        if node.parent:
            node.parent.density_sum += node.density
    return nodes


def main_element(root: Element) -> Element:
    """The element that holds the whole article."""
    nodes = measure(root)
    best = max(nodes, key=lambda n: n.density_sum)
    node = best
    while node:
        if node.tag in ("article", "main"):
            return node
        node = node.parent
    threshold = (root.density + best.density) / 2
    while best.parent and (best.tag in _INLINE | {"p"} or best.parent.density >= threshold):
        best = best.parent
    return best


def blocks(node: Element) -> Iterator[str]:
    """Text of each block under ``node``, in page order, white space made single."""
    parts: list[str] = []
    ahead: list[Element | str | None] = [node]
    while ahead:
        x = ahead.pop()
        if isinstance(x, str):
            parts.append(x)
        elif x is not None and x.tag == "br":
            parts.append(" ")
        elif x is not None and x.tag in _INLINE:
            ahead += reversed(x.content)
        else:
            if text := " ".join("".join(parts).split()):
                yield text
            parts = []
            if x is not None:
                ahead.append(None)
                ahead += reversed(x.content)


def extract(page: str) -> str:
    """The main text of one page: its blocks joined by an empty line."""
    return "\n\n".join(blocks(main_element(parse(page))))


def _extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array((extract(page.as_py() or "") for page in batch), pa.string())


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each whole page, and ``n_chars``, its length.

    Character references are decoded. Null and empty pages, and pages that hold nothing
    but menus and the like, give an empty text.
    """
    return pages.withColumn("text", F.arrow_udf(_extract, "string")(html_col)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
