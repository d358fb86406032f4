"""Text blocks of an HTML page with what the page says about each of them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

#: Elements that a browser does not show as text of the page.
UNSEEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "math"}
RAW_TEXT = {"script", "style", "textarea", "title", "iframe", "noscript"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "input", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr", "button",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An element on the left ends at the start of one on the right.
ENDED_BY = {
    "p": {
        "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5",
        "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul", "li", "td", "th", "tr",
    },
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "head": {"body"},
}
#: Elements that tell what a text in them is.
TELLING_TAGS = (
    "nav", "header", "footer", "aside", "form", "article", "main", "section", "ul", "ol", "li", "table", "p", "h1", "h2", "h3", "h4",
    "blockquote", "pre", "figure", "dialog", "menu",
)
#: Parts of class, id and role values by what they usually mark.
TELLING_NAMES = {
    "menu": r"nav|menu|breadcrumb|pagina|toolbar|tags\b|toc\b",
    "aside": r"sidebar|widget|related|recommend|aside|complementary",
    "advert": r"\bads?\b|\bads?[-_]|[-_]ads?\b|advert|sponsor|promo|banner",
    "notice": r"cookie|consent|notice|alert|popup|modal|dialog|gdpr|newsletter|subscri|paywall",
    "comments": r"comment|repl(?:y|ies)|disqus|respond|discussion",
    "top": r"header|masthead|logo|\btop\b",
    "bottom": r"footer|copyright|legal|contentinfo",
    "share": r"share|social|follow",
    "form": r"search|login|signup|form\b",
    "content": r"content\b|article|post|entry|story|\bmain\b|body|text",
}
_TELLING_NAMES = {kind: re.compile(pattern) for kind, pattern in TELLING_NAMES.items()}

_MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*+))")
_TAG_PART = re.compile(r">|=\s*+([\"'])")
_NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++)", re.I)


@dataclass
class Block:
    text: str
    #: Characters of the text that lie in links.
    linked: int
    #: Which of ``TELLING_TAGS`` and of the kinds of ``TELLING_NAMES`` are around the text.
    tags: frozenset[str]
    names: frozenset[str]


@dataclass
class _Element:
    tag: str
    tags: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    hidden: bool = False

    def child(self, tag: str, attributes: str) -> _Element:
        names = " ".join(n.strip("\"'").lower() for n in _NAMES.findall(attributes))
        kinds = {kind for kind, pattern in _TELLING_NAMES.items() if pattern.search(names)} if names else frozenset()
        tags = self.tags | {tag} if tag in TELLING_TAGS else self.tags
        return _Element(tag, tags, self.names | kinds, self.hidden or tag in UNSEEN)


class _Markup:
    """The tags of a page, in one pass whatever the page looks like."""

    def __init__(self, html: str):
        self.html = html
        self.last_end = html.rfind(">")
        self.last_comment = html.rfind("<!--")
        self.last_quote = {q: html.rfind(q) for q in "\"'"}
        self.quotes_count = True

    def tag_end(self, at: int) -> int:
        """Where the tag ends whose name ends at ``at``.  A quote opens a value only
        right after ``=``, and only if it is closed later.  Once a tag has no end
        outside of such values, quotes no longer count on the page."""
        first = self.html.find(">", at)
        while self.quotes_count:
            part = _TAG_PART.search(self.html, at)
            if not part:
                self.quotes_count = False
            elif not part[1]:
                return part.start()
            else:
                at = part.end()
                if self.last_quote[part[1]] >= at:
                    at = self.html.index(part[1], at) + 1
        return first

    def __iter__(self) -> Iterator[tuple[int, int, str, bool, str]]:
        """``(start, end, name, closing, attributes)``; comments have no name.
        The caller may ``skip`` ahead."""
        self.at = 0
        while self.at <= max(self.last_end, self.last_comment):
            found = _MARKUP.search(self.html, self.at)
            if not found:
                return
            comment, declaration, closing, name = found.groups()
            if comment:
                end = self.html.find("-->", found.end())
                end = len(self.html) if end < 0 else end + 3
            elif found.end() > self.last_end:
                self.at = found.end()
                continue
            else:
                end = 1 + (self.html.find(">", found.end()) if declaration else self.tag_end(found.end()))
            self.at = end
            yield found.start(), end, (name or "").lower(), bool(closing), self.html[found.end() : end - 1]

    def skip(self, at: int) -> None:
        self.at = at


def blocks_of(html: str | None) -> list[Block]:
    """The non-empty text blocks of a page in page order.

    A block ends where a block element begins or ends; white space in it
    becomes one space and character references are decoded.
    """
    html = html or ""
    blocks: list[Block] = []
    elements = [_Element("")]
    how_many_open: Counter[str] = Counter()
    pieces: list[tuple[str, bool]] = []
    in_link = False

    def finish() -> None:
        text = " ".join("".join(piece for piece, _ in pieces).split())
        if text:
            linked = sum(len(piece.strip()) for piece, link in pieces if link)
            blocks.append(Block(text, linked, elements[-1].tags, elements[-1].names))
        pieces.clear()

    def seen(text: str) -> None:
        if text and not elements[-1].hidden:
            pieces.append((unescape(text), in_link))

    markup, read = _Markup(html), 0
    for start, end, tag, closing, attributes in markup:
        seen(html[read:start])
        read = end
        if not tag:
            continue
        if tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag == "br":
                seen(" ")
            continue
        finish()
        in_link = False
        if closing:
            while how_many_open[tag]:
                last = elements.pop().tag
                how_many_open[last] -= 1
                if last == tag:
                    break
            continue
        while tag in ENDED_BY.get(elements[-1].tag, ()):
            how_many_open[elements.pop().tag] -= 1
        if tag in RAW_TEXT:
            close = re.compile(rf"</{tag}\s*+>", re.I).search(html, read)
            read = close.end() if close else len(html)
            markup.skip(read)
        elif tag not in VOID and not attributes.endswith("/"):
            elements.append(elements[-1].child(tag, attributes))
            how_many_open[tag] += 1
    seen(html[read:])
    finish()
    return blocks
