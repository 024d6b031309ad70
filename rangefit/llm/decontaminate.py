"""Finding benchmark items in training texts, by BM25 retrieval and a check of both item parts.

The benchmark is indexed, and every passage of every document is a query against it. Impacts are
divided by the item's score against itself, so one threshold serves items of every length.
Retrieval is block-max WAND over posting lists cut at fixed blocks of items: a block is skipped
where the greatest impacts in it, summed over a passage's words, can't reach the threshold. These
sums are taken for all passages of a text at once and leave few blocks to open.

A retrieved item counts as leaked if the passage holds enough of the five-word runs of both its
question and its answer. The answer is the item's last line, or its last sentence if it is one
line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangefit.llm.words import shingle_hashes, word_hashes

#: Share of an item's score against itself that a passage must reach.
LEAST_SCORE = 0.6
#: Share of the question's and of the answer's word runs that a passage must hold.
LEAST_OVERLAP = 0.8

#: Characters of benchmark text in one index. A larger benchmark is indexed in several, each
#: broadcast by itself and put to all documents. Words weigh the same in all of them.
INDEX_CHARS = 20_000_000

#: Neighbouring items whose postings share one greatest impact per term.
_BLOCK = 4
#: Block sums held at a time.
_SUMS = 1 << 20
_K1, _B = 1.2, 0.75

LEAK_SCHEMA = "doc_id long, item_id long, score double, question double, answer double"


def question_and_answer(text: str) -> tuple[str, str]:
    """The item's text up to its last line or sentence, and that last part; both if only one."""
    text = text.strip()
    cuts = [m.end() for m in re.finditer(r"\n", text)] or [
        m.end() for m in re.finditer(r"[.!?]\s+", text)
    ]
    return (text[: cuts[-1]], text[cuts[-1] :]) if cuts else (text, text)


@dataclass
class ItemIndex:
    """Posting lists by term, each cut at fixed blocks of items.

    The blocks of term t are entries ``cut[t]`` to ``cut[t + 1]``; entry e covers postings
    ``first[e]`` to ``first[e + 1]`` of block ``block[e]``, none with more impact than ``most[e]``.
    """

    item_ids: list[int]
    parts: list[tuple[np.ndarray, np.ndarray]]
    window: int
    terms: np.ndarray
    cut: np.ndarray
    block: np.ndarray
    first: np.ndarray
    most: np.ndarray
    items: np.ndarray
    impacts: np.ndarray


@dataclass
class WordCounts:
    """What BM25 knows of the whole benchmark: its items, their mean length, and in how many a word is."""

    items: int
    mean_length: float
    words: np.ndarray  # those in more than one item, ascending
    spread: np.ndarray

    def spread_of(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.ones(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.spread[at], 1)


def count_words(benchmark: DataFrame) -> WordCounts:
    """Count the words of benchmark(item_id, text); only those that items share leave Spark."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [w for w in map(word_hashes, batch["text"]) if len(w)]
            if found:
                words, spread = np.unique(np.concatenate([np.unique(w) for w in found]), return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "items": spread, "length": 0})
                # a length makes a row about the items themselves
                yield pd.DataFrame({"word": [0], "items": [len(found)], "length": [sum(map(len, found))]})

    rows = benchmark.where("item_id is not null and text is not null").select("text")
    counts = rows.mapInPandas(run, "word long, items long, length long")
    # no word may be null: pandas would then round all of them to floating point
    counts = counts.groupBy("word", F.col("length") > 0).agg(F.sum("items").alias("items"), F.sum("length").alias("length"))
    shared = counts.select("word", "items", "length").where("length > 0 or items > 1").toPandas()
    total = shared[shared["length"] > 0]
    shared = shared[shared["length"] == 0]
    items = int(total["items"].sum())
    words = shared["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    spread = shared["items"].to_numpy(np.int64)
    return WordCounts(items, int(total["length"].sum()) / max(1, items), words[order], spread[order])


def build_index(items: list[tuple[int, str]], known: WordCounts) -> ItemIndex | None:
    """Index (item_id, text) rows; items without words can't be found. None if none has any."""
    rows = [(i, t, word_hashes(t)) for i, t in items if t and i is not None]
    rows = [r for r in rows if len(r[2])]
    if not rows:
        return None
    size = np.array([len(w) for _, _, w in rows])
    found = [np.unique(w, return_counts=True) for _, _, w in rows]
    term = np.concatenate([t for t, _ in found])
    often = np.concatenate([c for _, c in found])
    item = np.repeat(np.arange(len(rows)), [len(t) for t, _ in found])
    terms, which = np.unique(term, return_inverse=True)
    spread = known.spread_of(terms)
    rarity = np.log1p((known.items - spread + 0.5) / (spread + 0.5))
    length = _K1 * (1 - _B + _B * size / known.mean_length)
    impact = rarity[which] * often * (_K1 + 1) / (often + length[item])
    impact /= np.bincount(item, impact)[item]
    order = np.lexsort((item, which))
    which, item, impact = which[order], item[order], impact[order]
    new = np.ones(len(item), bool)
    new[1:] = (which[1:] != which[:-1]) | (item[1:] // _BLOCK != item[:-1] // _BLOCK)
    first = np.flatnonzero(new)
    return ItemIndex(
        item_ids=[i for i, _, _ in rows],
        parts=[tuple(word_hashes(p) for p in question_and_answer(t)) for _, t, _ in rows],
        window=int(size.max()),
        terms=terms,
        cut=np.searchsorted(which[first], np.arange(len(terms) + 1)),
        block=item[first] // _BLOCK,
        first=np.append(first, len(item)),
        most=np.maximum.reduceat(impact, first),
        items=item,
        impacts=impact,
    )


def _entries(index: ItemIndex, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block entries of all terms, and for each the position of its term."""
    count = index.cut[terms + 1] - index.cut[terms]
    owner = np.repeat(np.arange(len(terms)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return index.cut[terms][owner] + within, owner


def retrieve(
    index: ItemIndex, terms: np.ndarray, block: int, least: float
) -> list[tuple[int, float]]:
    """WAND in one block: (item, score) of the items that the distinct ``terms`` score enough on."""
    entries, _ = _entries(index, terms)
    entries = entries[index.block[entries] == block]
    if index.most[entries].sum() < least:
        return []
    lists = []
    for e in entries.tolist():
        part = slice(index.first[e], index.first[e + 1])
        postings = list(zip(index.items[part].tolist(), index.impacts[part].tolist(), strict=True))
        lists.append((index.most[e], postings[::-1]))
    found = []
    while lists:
        lists.sort(key=lambda x: x[1][-1][0])
        bound, pivot = 0.0, None
        for most, postings in lists:
            bound += most
            if bound >= least:
                pivot = postings[-1][0]
                break
        if pivot is None:
            break
        score, full = 0.0, lists[0][1][-1][0] == pivot
        for _, postings in lists:
            while postings and postings[-1][0] < pivot:
                postings.pop()
            if full and postings and postings[-1][0] == pivot:
                score += postings.pop()[1]
        if full and score >= least:
            found.append((pivot, score))
        lists = [x for x in lists if x[1]]
    return found


def _open_blocks(
    index: ItemIndex, cell: np.ndarray, term: np.ndarray, cells: int, least: float
) -> Iterator[tuple[int, int]]:
    """(cell, block) wherever the words of a cell and the next one may reach the threshold."""
    blocks = (len(index.parts) - 1) // _BLOCK + 1
    step = max(1, _SUMS // blocks)
    for start in range(0, max(1, cells - 1), step):
        part = slice(*np.searchsorted(cell, [start, start + step + 1]))
        entries, owner = _entries(index, term[part])
        at = (cell[part][owner] - start) * blocks + index.block[entries]
        size = min(step + 1, cells - start)
        sums = np.bincount(at, index.most[entries], size * blocks).reshape(size, blocks)
        if size > 1:
            sums = sums[:-1] + sums[1:]
        for k, block in np.argwhere(sums >= least - 1e-9).tolist():
            yield start + k, block


def _held(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of a part's word runs that the passage has; 1 for a part without words."""
    if not len(part):
        return 1.0
    runs = shingle_hashes(part)
    size = len(part) - len(runs) + 1
    if len(passage) < size:
        return 0.0
    return float(np.isin(runs, shingle_hashes(passage, size)).mean())


def leaked_items(
    index: ItemIndex, text: str | None, least: float = LEAST_SCORE, overlap: float = LEAST_OVERLAP
) -> dict[int, tuple[float, float, float]]:
    """item_id -> (score, question overlap, answer overlap) of the items found in a text.

    Passages are two neighbouring cells, each as long as the longest item, so an item lies whole
    in at least one of them.
    """
    words = word_hashes(text)
    if not len(words):
        return {}
    near = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[near] == words)
    cells = (len(words) - 1) // index.window + 1
    cell, term = np.divmod(
        np.unique(known // index.window * len(index.terms) + near[known]), len(index.terms)
    )
    out: dict[int, tuple[float, float, float]] = {}
    for k, block in _open_blocks(index, cell, term, cells, least):
        passage = words[k * index.window : (k + 2) * index.window]
        terms = np.unique(term[slice(*np.searchsorted(cell, [k, k + 2]))])
        for item, score in retrieve(index, terms, block, least):
            question, answer = (_held(p, passage) for p in index.parts[item])
            key = index.item_ids[item]
            if question >= overlap and answer >= overlap and score > out.get(key, (0.0,))[0]:
                out[key] = (score, question, answer)
    return out


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over the whole benchmark, each of bounded size."""
    known = count_words(benchmark)
    rows: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        rows.append((row[0], row[1] or ""))
        size += len(rows[-1][1])
        if size >= INDEX_CHARS:
            yield build_index(rows, known)
            rows, size = [], 0
    yield build_index(rows, known)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, score, question, answer: each benchmark(item_id, text) item in a document.

    Null and empty texts hold no item. Items that share an id count as one, as do rows that share
    a doc_id; items without an id are left out, and rows without a doc_id are reported under null.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], LEAK_SCHEMA)
    for index in _indexes(benchmark):
        if index is None:
            continue
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc_id, item, *figures)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for item, figures in leaked_items(shared.value, text).items()
                ]
                columns = ["doc_id", "item_id", "score", "question", "answer"]
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

        found = found.union(texts.mapInPandas(run, LEAK_SCHEMA))
    best = F.max(F.struct("score", "question", "answer")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, all columns unchanged.

    Rows without a doc_id stay.
    """
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, docs["doc_id"].cast("long") == leaked["leaked"], "left_anti")
