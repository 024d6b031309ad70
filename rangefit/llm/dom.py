"""A forgiving reader of HTML that yields block elements and the text between them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main "
    "menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never shown as text.
HIDDEN = "script|style|template|noscript|iframe|object|svg|select|textarea|button|canvas"
#: An opening tag of the key closes an open element of the value, up to the nearest container.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CONTAINERS = frozenset("ul ol dl menu table tbody thead tfoot".split())

#: All of a tag after its name, but for its end. A quote opens a value only right after an equals sign; an
#: apostrophe elsewhere is one, and a value whose quote never closes ends with the tag.
_ATTRS = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
#: A head with all that may stand in one. Its end tag may be missing: the first other tag or text
#: belongs to the body. An element left open in a head ends with it.
_HEAD = (
    r"<head(?=[\s/>])[^>]*>(?:\s+|<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<part>script|style|template|noscript|noframes)(?=[\s/>]).*?(?:</(?P=part)\s*>|(?=</head\s*>)|\Z)"
    r"|<title(?=[\s/>]).*?(?:</title\s*>|(?=</head\s*>|<body[\s>])|\Z)"
    rf"|<(?:meta|link|base|basefont|bgsound)(?=[\s/>]){_ATTRS}>"
    r"|</(?!(?:head|body|html|br)[\s>])[a-z][^>]*>)*+(?:</head\s*>)?"
)
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|{_HEAD}|<title(?=[\s/>])[^>]*>[^<]*</title\s*>"
    rf"|<(?P<raw>{HIDDEN})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>{_ATTRS})>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PART = re.compile(r"[a-z]{2,}")


@dataclass
class Page:
    """Nodes in page order: blocks, and text nodes with the text between block boundaries."""

    parent: list[int] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, parent: int, names: tuple[str, ...], text: str | None, linked: int) -> int:
        self.parent.append(parent)
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(linked)
        return len(self.parent) - 1


def attribute_names(tag: str, attrs: str) -> tuple[str, ...]:
    """The tag, and the words of its class, id and role: what an author says an element is."""
    found = ["<" + tag]
    if "=" in attrs:
        for value in _NAMED.findall(attrs):
            found += _PART.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
    return tuple(found)


def read_page(html: str) -> Page:
    """Read any text as HTML. White space within a text node is one space."""
    page = Page()
    page.add(-1, ("<page",), None, 0)
    stack: list[tuple[str, int]] = [("page", 0)]
    run: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_run() -> None:
        nonlocal linked
        if run:
            text = " ".join(unescape("".join(run)).split())
            if text:
                page.add(stack[-1][1], (), text, min(linked, len(text)))
            run.clear()
            linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            piece = html[at : token.start()]
            run.append(piece)
            linked += len(piece) * in_link
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "a":
                in_link = not token["end"]
            elif tag in ("br", "img", "wbr", "input"):
                run.append(" ")
            continue
        close_run()
        in_link = False
        if token["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        if stack[-1][0] == "p":
            stack.pop()
        if tag in CLOSES:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in CLOSES[tag]:
                    del stack[k:]
                    if tag != "tr":
                        break
                elif stack[k][0] in _CONTAINERS or (tag != "tr" and stack[k][0] == "tr"):
                    break
        node = page.add(stack[-1][1], attribute_names(tag, token["attrs"]), None, 0)
        if tag != "hr":
            stack.append((tag, node))
    if at < len(html):
        run.append(html[at:])
        linked += (len(html) - at) * in_link
    close_run()
    return page
