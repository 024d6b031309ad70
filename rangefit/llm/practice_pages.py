"""Labelled practice pages: sentences of real pages, laid out anew in common page designs.

No table says which part of a page is its article. These pages do, because they are built here:
each has an article and some of the usual surroundings, named as authors name them.
"""

from __future__ import annotations

import random

#: Elements and names that authors give to an article.
ARTICLE = [
    ("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article-body"),
    ("div", "entry-content"), ("div", "post-content"), ("section", "story"), ("div", "main-text"),
    ("div", ""), ("section", ""),
]

#: The surroundings by kind: elements and names, then how the kind is filled.
AROUND = {
    "menu": ([("nav", ""), ("div", "menu"), ("ul", "navigation"), ("div", "breadcrumbs"), ("div", "navbar")], "links"),
    "header": ([("header", ""), ("div", "header"), ("div", "masthead"), ("div", "top-banner")], "short"),
    "footer": ([("footer", ""), ("div", "footer"), ("div", "copyright"), ("div", "site-info")], "short"),
    "sidebar": ([("aside", ""), ("div", "sidebar"), ("div", "widget"), ("section", "related"), ("div", "recommended")], "mixed"),
    "notice": ([("div", "cookie-notice"), ("div", "consent"), ("div", "newsletter popup"), ("dialog", "notice")], "short"),
    "advert": ([("div", "ad"), ("div", "ads"), ("div", "advert"), ("aside", "sponsored"), ("div", "promo")], "short"),
    "form": ([("form", ""), ("form", "search"), ("div", "login form"), ("form", "subscribe")], "short"),
    "comments": ([("section", "comments"), ("div", "comment-list"), ("ol", "replies"), ("div", "discussion")], "prose"),
    "sharing": ([("div", "share"), ("ul", "social"), ("div", "tags")], "links"),
}

#: Marks the article in a practice page; no feature looks at it.
MARK = "mark-article"


def _element(kind: tuple[str, str], inside: str, extra: str = "") -> str:
    tag, name = kind
    return f"<{tag}{f' class="{name}"' if name else ''}{extra}>{inside}</{tag}>"


def _fill(how: str, pick: random.Random, sentences: list[str]) -> str:
    if how == "mixed":
        how = pick.choice(["links", "short", "prose"])
    if how == "links":
        words = " ".join(pick.choices(sentences, k=3)).split()[: pick.randint(3, 14)]
        return "<ul>" + "".join(f'<li><a href="/">{w}</a></li>' for w in words) + "</ul>"
    if how == "short":
        text = pick.choice(sentences)
        return text if pick.random() < 0.6 else f"<p>{text}</p>"
    return "".join(f"<div><p>{_prose(pick, sentences)}</p></div>" for _ in range(pick.randint(1, 6)))


def _prose(pick: random.Random, sentences: list[str]) -> str:
    return " ".join(pick.choices(sentences, k=int(min(30, pick.expovariate(0.2) + 1))))


def _around(pick: random.Random, sentences: list[str], kinds: list[str]) -> str:
    out = ""
    for kind in kinds:
        names, how = AROUND[kind]
        out += _element(pick.choice(names), _fill(how, pick, sentences))
    return out


def practice_page(pick: random.Random, sentences: list[str]) -> str:
    """One page; its article carries ``MARK``, which ends where an inner surrounding begins."""
    blocks = [f"<h1>{pick.choice(sentences)}</h1>"] if pick.random() < 0.8 else []
    for _ in range(pick.randint(1, 12)):
        tag = pick.choice(["p"] * 8 + ["h2", "blockquote", "li", "pre"])
        text = pick.choice(sentences) if tag == "h2" else _prose(pick, sentences)
        blocks.append(f"<ul><li>{text}</li></ul>" if tag == "li" else f"<{tag}>{text}</{tag}>")
    if pick.random() < 0.3:
        inner = _around(pick, sentences, [pick.choice(["advert", "sharing", "comments", "form"])])
        blocks.insert(pick.randint(1, len(blocks)), inner)
    article = _element(pick.choice(ARTICLE), "".join(blocks), f" {MARK}")
    kinds = list(AROUND)
    before = _around(pick, sentences, pick.sample(kinds[:6], pick.randint(0, 3)))
    after = _around(pick, sentences, pick.sample(kinds[2:], pick.randint(0, 4)))
    body = before + article + after
    if pick.random() < 0.4:
        body = _element(("div", pick.choice(["", "wrapper", "container", "page"])), body)
    return f"<html><body>{body}</body></html>"
