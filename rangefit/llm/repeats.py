"""Passages that repeat themselves: words that recur at a fixed distance, three times or more.

A run is a stretch of consecutive words with a smallest period q (words q apart are equal), at
least ``MIN_WORDS`` and three periods long, that can't be extended on either side.

A word of a run occurs in it three times or more. So words that are rarer than that within their
segment (at first a whole text) split it, and this is repeated on the parts until nothing splits.
Few segments survive in ordinary prose. They are scanned for lags: for spans of 1, 2, 4, 8 ... words,
the distance back to the last equal span. A run with a period of more than half a span, but no
more than a span, is exactly a series of neighbouring spans with that one distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
PERIODS = 3

#: Texts are scanned together until they hold this many words, or singly if longer.
WORDS_AT_ONCE = 500_000

SCHEMA = "doc_id long, text string, n_words long, runs array<struct<start:long,length:long,period:long>>"


def _ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts the values, and in that order: where a value is new, and its rank."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order, new, np.cumsum(new) - 1


def split_at_rare_words(words: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places that may lie in a run, and for each a number that its segment's equal words share.

    ``words`` and ``segments`` number the words and the texts they stand in, texts one after another.
    """
    places = np.arange(len(words))
    done_places, done_values, n_done = [], [], 0
    while len(places):
        order, new, rank = _ranks(segments * (words.max() + 1) + words[places])
        enough = np.bincount(rank) >= PERIODS
        value = np.empty(len(places), np.int64)
        value[order] = rank
        stays = enough[value]
        # a gap in the places, or a new text, starts a new segment
        kept, old = places[stays], segments[stays]
        starts = np.ones(len(kept), bool)
        starts[1:] = (np.diff(kept) != 1) | (np.diff(old) != 0)
        segment = np.cumsum(starts) - 1
        length = np.bincount(segment)
        long_enough = (length >= MIN_WORDS)[segment]
        # a segment that lost nothing is final
        same = (length == np.bincount(segments)[old[starts]])[segment] if len(kept) else starts
        final = long_enough & same
        done_places.append(kept[final])
        done_values.append(value[stays][final] + n_done)
        n_done += len(enough)
        again = long_enough & ~same
        places, segments = kept[again], segment[again]
        if len(segments):
            segments = np.cumsum(np.diff(segments, prepend=segments[0]) != 0)
    if not done_places:
        return places, places
    places, values = np.concatenate(done_places), np.concatenate(done_values)
    order = np.argsort(places)
    return places[order], values[order]


def scan_lags(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """All runs of the segments as rows of (start, length, period), by start, then period."""
    found, span = [np.empty((0, 3), np.int64)], 1
    while len(places):
        order, new, rank = _ranks(values)
        at = places[order]
        lag = np.diff(at, prepend=0)
        near = ~new & (lag > span // 2) & (lag <= span)
        here = np.argsort(at[near])
        at, lag = at[near][here], lag[near][here]
        if len(at):
            first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0)))
            last = np.append(first[1:], len(at)) - 1
            start, period = at[first] - lag[first], lag[first]
            length = at[last] + span - start
            runs = np.stack([start, length, period], axis=1)
            found.append(runs[length >= np.maximum(MIN_WORDS, PERIODS * period)])
        # two equal neighbouring spans make one of twice the length; spans found once are done
        value = np.empty(len(places), np.int64)
        value[order] = rank
        often = np.bincount(rank)[value] > 1
        places, value = places[often], value[often]
        following = np.searchsorted(places, places + span)
        following[following == len(places)] = 0
        double = places[following] == places + span
        values = value[double] * (len(often) + 1) + value[following[double]]
        places, span = places[double], 2 * span
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(texts: list[list]) -> list[np.ndarray]:
    """The runs of each text, given as lists of words."""
    ids: dict = {}
    words = np.array([ids.setdefault(w, len(ids)) for text in texts for w in text], np.int64)
    ends = np.cumsum([len(text) for text in texts])
    if not len(words):
        return [np.empty((0, 3), np.int64) for _ in texts]
    runs = scan_lags(*split_at_rare_words(words, np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))))
    parts = np.split(runs, np.searchsorted(runs[:, 0], ends[:-1]))
    for part, end, text in zip(parts, ends, texts, strict=True):
        part[:, 0] -= end - len(text)
    return parts


def collapse(words: list, runs: np.ndarray) -> list:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _scan(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
    runs = find_runs(texts)
    return pd.DataFrame(
        {
            "doc_id": pd.array(ids, "Int64"),
            "text": [
                b" ".join(collapse(w, r)).decode("utf-8", "replace")
                for w, r in zip(texts, runs, strict=True)
            ],
            "n_words": [len(w) for w in texts],
            "runs": [
                [dict(zip(("start", "length", "period"), row, strict=True)) for row in r.tolist()]
                for r in runs
            ],
        }
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, text with every run cut to its first period, n_words (before) and runs of every row.

    Words are parted by ASCII white space, and joined by one space in the result. Runs are listed
    by start, then period, with their first word's number, length in words and period. Null text
    is empty; rows that share a doc_id, or have none, are texts of their own.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, n = [], [], 0
            missing = batch["doc_id"].isna()
            for doc_id, none, text in zip(batch["doc_id"], missing, batch["text"], strict=True):
                # splits bytes at just the ASCII white space
                words = (text or "").encode("utf-8", "replace").split()
                if texts and n + len(words) > WORDS_AT_ONCE:
                    yield _scan(ids, texts)
                    ids, texts, n = [], [], 0
                ids.append(None if none else int(doc_id))
                texts.append(words)
                n += len(words)
            if texts:
                yield _scan(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, SCHEMA)
