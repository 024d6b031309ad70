"""Packing tokenized documents into as few fixed-length sequences as possible.

Every document becomes its token ids and one closing id. Only documents longer than a sequence
are cut: into full-length pieces, the first of which may be shorter. Pieces are dealt at random
into groups of some ten thousand, and each group is packed by itself: best fit decreasing, then a
local search that moves and exchanges pieces between underfull sequences.
"""

from __future__ import annotations

import itertools
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangefit.llm.tokens import default_vocabulary, token_ids
from rangefit.session import written

SEQUENCE_TOKENS = 2048
END_ID = 0

#: Pieces per group: enough that one part-filled sequence per group is no loss.
GROUP_PIECES = 20_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(tokens: int, limit: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; all but the first are full."""
    first = (tokens - 1) % limit + 1
    return [(0, first), *((at, limit) for at in range(first, tokens, limit))]


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the checksum of its ids.

    A null text counts as empty and yields one piece, the closing id. Repeated rows each yield
    their own pieces.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = array("I", token_ids(text, vocabulary))
                data.append(END_ID)
                whole = memoryview(data)
                for k, (start, length) in enumerate(cut(len(data), limit)):
                    crc = zlib.crc32(whole[start : start + length])
                    rows.append((doc_id, k, start, length, crc))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PIECE_SCHEMA)


def fewest_sequences(sizes: np.ndarray, limit: int) -> int:
    """Sequences that any packing needs.

    For every k up to half a sequence: pieces of more than half need one each. What these leave free,
    unless it is less than k, may take the pieces of k to half a sequence; the rest needs more.
    """
    number = np.bincount(sizes, minlength=limit + 1)
    tokens = np.cumsum(number * np.arange(limit + 1))
    number = np.cumsum(number)
    half = limit // 2
    k = np.arange(1, half + 1)
    room = (number[limit - k] - number[half]) * limit - (tokens[limit - k] - tokens[half])
    rest = tokens[half] - tokens[k - 1] - room
    return int(number[-1] - number[half] + max(0, (-(-rest // limit)).max(initial=0)))


def _best_fit(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and the free space of each sequence, for descending sizes."""
    home = np.empty(len(sizes), np.int64)
    free: list[int] = []
    by_free: dict[int, list[int]] = defaultdict(list)
    mask = 0  # bit f is set while some sequence has f free
    for row, size in enumerate(sizes.tolist()):
        fits = mask >> size
        if fits:
            f = size + (fits & -fits).bit_length() - 1
            b = by_free[f].pop()
            if not by_free[f]:
                mask &= ~(1 << f)
        else:
            f, b = limit, len(free)
            free.append(limit)
        home[row], free[b] = b, f - size
        by_free[f - size].append(b)
        mask |= 1 << (f - size)
    return home, np.array(free, np.int64)


class _Search:
    """Takes pieces out of emptier sequences and into fuller ones, until sequences are empty."""

    def __init__(self, sizes: np.ndarray, home: np.ndarray, free: np.ndarray, limit: int):
        # every sequence also holds a piece of no size: in exchange for it, pieces just move
        self.size = np.concatenate([sizes, np.zeros(len(free), np.int64)])
        self.home = np.concatenate([home, np.arange(len(free))])
        self.free = free
        self.limit = limit

    def _pieces(self, b: int) -> np.ndarray:
        return np.flatnonzero((self.home == b) & (self.size > 0))

    def _exchange(self, b: int, groups: list[tuple[int, ...]]) -> bool:
        """Put one of the groups of b's pieces in place of one piece of a fuller sequence.

        Of all exchanges the one that moves most tokens is made, so the squared fill rises.
        """
        there = self.free[self.home]
        partners = np.flatnonzero((there > 0) & (there <= self.free[b]) & (self.home != b))
        there, back = there[partners], self.size[partners]
        best = (0, 0, (), 0)
        seen = set()
        for group in groups:
            out = int(self.size[list(group)].sum())
            if out in seen or out <= best[0]:
                continue
            seen.add(out)
            gain = out - back
            gain[(gain > there) | (gain < 0)] = 0
            k = int(gain.argmax()) if len(gain) else 0
            if len(gain) and gain[k] > best[0]:
                best = (int(gain[k]), k, group, int(partners[k]))
        gain, _, group, other = best
        if not gain:
            return False
        target = self.home[other]
        if self.size[other]:
            self.home[other] = b
        self.home[list(group)] = target
        self.free[b] += gain
        self.free[target] -= gain
        return True

    def empty(self, b: int) -> bool:
        """Try to empty a sequence: by single pieces, and where none can go, by two at a time."""
        while len(own := self._pieces(b)):
            own = own.tolist()
            if not self._exchange(b, [(i,) for i in own]):
                if not self._exchange(b, list(itertools.combinations(own, 2))):
                    return False
        self.free[b] = 0
        return True

    def run(self, spare: int) -> None:
        """Empty up to ``spare`` sequences, the emptiest first, until none can be emptied."""
        emptied = True
        while emptied and spare > 0:
            emptied = False
            tried = np.zeros(len(self.free), bool)
            while spare > 0:
                waiting = np.where(tried, 0, self.free)
                b = int(waiting.argmax())
                if not waiting[b]:
                    break
                tried[b] = True
                if self.empty(b):
                    emptied = True
                    spare -= 1


def pack_sizes(sizes: list[int], limit: int) -> list[list[int]]:
    """Sizes of at most ``limit``, as lists that each sum to at most ``limit``."""
    ordered = np.sort(np.array(sizes, np.int64))[::-1]
    home, free = _best_fit(ordered, limit)
    search = _Search(ordered, home, free, limit)
    search.run(len(free) - fewest_sequences(ordered, limit))
    bins: dict[int, list[int]] = defaultdict(list)
    for b, size in zip(search.home.tolist(), ordered.tolist(), strict=False):
        bins[b].append(size)
    return list(bins.values())


def pack_groups(pieces: DataFrame, groups: int, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces(doc_id, piece, length, ...), packed in ``groups``."""
    dealt = pieces.withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("long")
    )
    names = pieces.columns
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        group = group.sort_values(["length", "doc_id", "piece"], kind="stable")
        waiting: dict[int, list[int]] = defaultdict(list)
        for row, size in enumerate(group["length"].tolist()):
            waiting[size].append(row)
        sequence, offset = [0] * len(group), [0] * len(group)
        for k, sizes in enumerate(pack_sizes(group["length"].tolist(), limit)):
            at = 0
            for size in sizes:
                row = waiting[size].pop()
                sequence[row], offset[row] = (part << 32) + k, at
                at += size
        return group[names].assign(sequence_id=sequence, offset=offset)

    schema = f"{types}, sequence_id long, offset long"
    return dealt.groupBy("part").applyInPandas(pack, schema)


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, limit: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack documents(doc_id, text): one row per piece with its sequence and place there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset. An empty table packs
    into no sequences.
    """
    pieces = written(token_pieces(docs, vocabulary or default_vocabulary(), limit), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    return pack_groups(pieces, groups, limit)
