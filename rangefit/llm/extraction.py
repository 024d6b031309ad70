"""The main text of web pages, by gradient-boosted trees over the nodes of each page.

Every block element and every text between blocks is a node with features: how much text, links
and markup its subtree holds, what its tags and attributes are called, its depth and its siblings.
The trees give each node's odds of belonging to the article. Decoding picks the likeliest set of
nodes in which no node is kept below a dropped one. The trees are fitted on practice pages made
from the sentences of a bounded sample of pages; every page is then read whole.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangefit.llm.dom import Page, read_page
from rangefit.llm.practice_pages import AROUND, MARK, practice_page
from rangefit.llm.sampling import few_texts
from rangefit.llm.trees import BoostedTrees, fit_trees

#: Pages whose sentences fill the practice pages.
SAMPLE_PAGES = 200
PRACTICE_PAGES = 700


def _name_weights(pages: list[Page], labels: list[np.ndarray]) -> dict[str, float]:
    """Log-odds of each tag and attribute word inside the article against outside."""
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for page, label in zip(pages, labels, strict=True):
        for names, inside in zip(page.names, label, strict=True):
            seen[bool(inside)].update(set(names))
    total = {k: sum(v.values()) + 1 for k, v in seen.items()}
    return {
        name: float(np.log((seen[True][name] + 1) / total[True] * total[False] / (seen[False][name] + 1)))
        for name in seen[True] | seen[False]
        if seen[True][name] + seen[False][name] >= 5
    }


def node_features(page: Page, weights: dict[str, float]) -> np.ndarray:
    """One row per node, in page order."""
    n = len(page.parent)
    parent = np.array(page.parent)
    end, depth, low, high = list(range(1, n + 1)), [0] * n, [0.0] * n, [0.0] * n
    own = [sum(weights.get(x, 0.0) for x in names) for names in page.names]
    for i in range(1, n):
        p = page.parent[i]
        depth[i] = depth[p] + 1
        low[i], high[i] = min(low[p], own[i]), max(high[p], own[i])
    for i in range(n - 1, 0, -1):
        end[page.parent[i]] = max(end[page.parent[i]], end[i])
    end = np.array(end)
    chars = np.array([len(t) if t else 0 for t in page.texts], float)
    marks = np.array([t.count(".") + t.count(",") if t else 0 for t in page.texts], float)
    blocks = np.array([t is None for t in page.texts], float)

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(values)))
        return sums[end] - sums[:-1]

    text = below(chars)
    around = np.bincount(parent[1:], text[1:], n)[parent]
    count = np.bincount(parent[1:], minlength=n)[parent]
    return np.column_stack([
        depth,
        np.log1p(text),
        below(np.array(page.linked, float)) / np.maximum(text, 1),
        np.log1p(text / (below(blocks) + 1)),
        below(marks) / np.maximum(text, 1),
        own,
        low,
        high,
        count,
        np.log1p(around / np.maximum(count, 1)),
        (np.cumsum(chars) - chars) / max(chars.sum(), 1),
        text / max(chars.sum(), 1),
        1 - blocks,
    ])


def keep_nodes(parent: list[int], odds: np.ndarray) -> np.ndarray:
    """The set of nodes with the greatest summed log-odds that keeps no node below a dropped one."""
    gain = odds.tolist()
    for i in range(len(parent) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    kept = np.zeros(len(parent), bool)
    for i, p in enumerate(parent):
        kept[i] = gain[i] > 0 and (p < 0 or kept[p])
    return kept


@dataclass
class Extractor:
    """Fitted name weights and trees."""

    weights: dict[str, float]
    trees: BoostedTrees

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The article text of each page: its blocks in page order, one to a line."""
        out = []
        for start in range(0, len(pages), 200):
            read = [read_page(html or "") for html in pages[start : start + 200]]
            rows = [node_features(page, self.weights) for page in read]
            odds = np.split(self.trees.log_odds(np.vstack(rows)), np.cumsum([len(r) for r in rows])[:-1])
            for page, node_odds in zip(read, odds, strict=True):
                kept = keep_nodes(page.parent, node_odds)
                out.append("\n".join(t for t, k in zip(page.texts, kept, strict=True) if t and k))
        return out


def article_labels(page: Page, html: str) -> np.ndarray:
    """1 for the nodes of a practice page that are in its article or hold it."""
    marked = _marked_block(html)
    others = {names for kinds, _ in AROUND.values() for names in kinds}
    tokens = [("<" + tag, *re.findall("[a-z]{2,}", name)) for tag, name in others]
    outside = set(tokens)
    label = np.zeros(len(page.parent), int)
    inside = [False] * len(page.parent)
    for i in range(1, len(page.parent)):
        inside[i] = i == marked or (inside[page.parent[i]] and page.names[i] not in outside)
        if inside[i]:
            label[i] = 1
    at = marked
    while at >= 0:
        label[at] = 1
        at = page.parent[at]
    return label


def _marked_block(html: str) -> int:
    """The node of the marked element: the last one read if the page ended with its opening tag."""
    cut = html.index(f" {MARK}") + len(MARK) + 1
    before = read_page(html[:cut] + ">")
    return len(before.parent) - 1


def fit_extractor(samples: list[str], pages: int = PRACTICE_PAGES, seed: int = 5) -> Extractor:
    """Fit on practice pages that use the sentences of the sample pages."""
    texts = [t for html in samples for t in read_page(html).texts if t]
    sentences = [s for t in texts for s in re.split(r"(?<=[.!?])\s+", t) if s][:50_000]
    pick = random.Random(seed)
    practice = [practice_page(pick, sentences or ["Some words."]) for _ in range(pages)]
    read = [read_page(html) for html in practice]
    labels = [article_labels(p, html) for p, html in zip(read, practice, strict=True)]
    weights = _name_weights(read, labels)
    rows = np.vstack([node_features(page, weights) for page in read])
    return Extractor(weights, fit_trees(rows, np.concatenate(labels)))


def train_extractor(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Extractor:
    """Fit on sentences of ``sample`` pages, chosen by a hash of their text."""
    return fit_extractor(few_texts(pages, "html", sample))


def extract_main_text(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every row of pages(page_id, url, html).

    Null, empty and text-free pages have an empty text; repeated rows are read alike.
    """
    model = extractor or train_extractor(pages)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return pd.Series(shared.value.main_texts(html.where(html.notna(), None).tolist()), dtype=object)

    found = pages.select("page_id", "url", main_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
