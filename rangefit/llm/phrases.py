"""Words that keep company: phrases found far more often together than apart.

Texts are cut at punctuation, and the pieces are parsed into overlapping chunks. A chunk ends
where a pair of words has a certain hash, so equal passages give equal chunks wherever they stand.
Each distinct chunk is kept once, with how often it occurs, and phrases are counted inside distinct
chunks only. A chunk reaches ``MAX_WORDS - 1`` words into the next one, and a phrase counts in the
chunk in which it starts, so none is lost or counted twice.

Longer phrases are counted only where both shorter ones inside them are frequent. Tasks learn that
from a bit table of a fixed size: where two phrases share a bit, some are counted in vain.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangefit.session import written

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000

#: A longer phrase stands for a shorter one in it if it has this share of its occurrences.
COVERED_PERCENT = 80

#: One pair of words in so many ends a chunk.
CHUNK_WORDS = 32

#: Size of the table of frequent phrases that every task gets: 8 MB.
FILTER_BITS = 1 << 26

#: A phrase's place in it: the hashes of its words, each times its number here, and of its language.
WEIGHTS = (40_503, 48_271, 69_621, 92_821)

#: Chunks that a task counts together.
CHUNKS_AT_ONCE = 100_000

NO_LANGUAGE = "und"
CHUNK_SCHEMA = "lang string, chunk string, starts int, n long"
COUNT_SCHEMA = "lang string, phrase string, n long"

_PUNCTUATION = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)


def parse(text: str) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, and in how many of each one's words a phrase may start."""
    for piece in text.encode("utf-8", "replace").lower().translate(_PUNCTUATION).split(b"\n"):
        words = piece.split()
        start = 0
        pairs = enumerate(zip(words, words[1:-1], strict=False), 2)
        for end in [k for k, (a, b) in pairs if crc32(b, crc32(a)) % CHUNK_WORDS == 0]:
            yield b" ".join(words[start : end + MAX_WORDS - 1]), end - start
            start = end
        if words:
            yield b" ".join(words[start:]), len(words) - start


def chunk_table(docs: DataFrame) -> DataFrame:
    """The distinct chunks of each language, and how often each occurs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found.update((lang, *chunk) for chunk in parse(text))
            if found:
                frame = pd.DataFrame(found.keys(), columns=["lang", "chunk", "starts"])
                frame["chunk"] = [c.decode() for c in frame["chunk"]]
                yield frame.assign(n=list(found.values()))

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    chunks = texts.where("text is not null").mapInPandas(run, CHUNK_SCHEMA)
    return chunks.groupBy("lang", "chunk", "starts").agg(F.sum("n").alias("n"))


def _bits(frequent: DataFrame) -> bytes:
    """A bit for each hash of a frequent phrase; ``FILTER_BITS`` in all, however many there are."""
    words = F.split("phrase", " ", -1)
    hashed = F.transform(words, lambda w, k: F.crc32(w) * F.get(F.array(*map(F.lit, WEIGHTS)), k))
    total = F.aggregate(hashed, F.crc32("lang"), lambda z, x: z + x)
    blocks = (
        frequent.select((total % FILTER_BITS + 1).alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .collect()
    )
    table = bytearray(FILTER_BITS // 8)
    for block in blocks:
        at = (block["block"] - 1) * len(block["bits"])
        table[at : at + len(block["bits"])] = block["bits"]
    return bytes(table)


def _count_in(lang: str, rows: pd.DataFrame, known: int, longest: int, bits: np.ndarray) -> Iterator[pd.DataFrame]:
    """Counts of one language's longer phrases in some chunks; see ``_count_longer``."""
    words = " ".join(rows["chunk"]).split(" ")
    codes, distinct = pd.factorize(np.array(words, object))
    lengths = np.array([chunk.count(" ") + 1 for chunk in rows["chunk"]])
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    room = np.repeat(lengths, lengths) - place
    times = np.repeat(rows["n"].to_numpy(), lengths)
    hashes = np.array([crc32(w.encode()) for w in distinct], np.int64)[codes]

    total = np.full(len(words) - known + 1, crc32(lang.encode()))
    for k in range(known):
        total += hashes[k : k + len(total)] * WEIGHTS[k]
    bit = total % FILTER_BITS
    good = (bits[bit >> 3] >> (bit & 7) & 1).astype(bool) & (room[: len(bit)] >= known)
    starts = np.flatnonzero(good & (place < np.repeat(rows["starts"].to_numpy(), lengths))[: len(bit)])
    for length in range(known + 1, longest + 1):
        starts = starts[room[starts] >= length]
        starts = starts[good[starts + length - known]]
        key = codes[starts]
        for k in range(1, length):
            key = np.unique(key, return_inverse=True)[1] * len(distinct) + codes[starts + k]
        _, first, phrase = np.unique(key, return_index=True, return_inverse=True)
        count = np.zeros(len(first), np.int64)
        np.add.at(count, phrase, times[starts])
        texts = [" ".join(words[i : i + length]) for i in starts[first].tolist()]
        if texts:
            yield pd.DataFrame({"lang": lang, "phrase": texts, "n": count})


def _count_longer(chunks: DataFrame, frequent: DataFrame, known: int, longest: int) -> DataFrame:
    """Partial counts of phrases of ``known + 1`` to ``longest`` words.

    Left out are those with a part of ``known`` words that surely isn't frequent.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(_bits(frequent))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(shared.value, np.uint8)
        waiting: list[pd.DataFrame] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
            if waiting and (batch is None or sum(map(len, waiting)) >= CHUNKS_AT_ONCE):
                for lang, rows in pd.concat(waiting).groupby("lang", sort=False):
                    yield from _count_in(lang, rows, known, longest, bits)
                waiting = []

    return chunks.select("lang", "chunk", "starts", "n").mapInPandas(run, COUNT_SCHEMA)


def frequent_phrases(chunks: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase and a (its occurrences), for phrases of up to ``MAX_WORDS`` words."""

    def frequent(counted: DataFrame) -> DataFrame:
        total = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
        return written(total.where(F.col("a") >= min_count), "frequent-phrases")

    word = F.explode(F.slice(F.split("chunk", " ", -1), F.lit(1), F.col("starts")))
    words = frequent(chunks.select("lang", word.alias("phrase"), "n"))
    pairs = frequent(_count_longer(chunks, words, 1, 2))
    longer = frequent(_count_longer(chunks, pairs, 2, MAX_WORDS))
    return words.unionByName(pairs).unionByName(longer)


def _part(start: int | str, words_each: int | str) -> Column:
    return F.expr(f"array_join(slice(words, {start}, {words_each}), ' ')")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's first ``top`` phrases of 2 to ``MAX_WORDS`` words that belong together.

    With a occurrences of a phrase, l of its first words and r of the rest, the score is
    2,000,000 a / (l + r), rounded down: 1,000,000 for words that never part. The cut that gives the
    lowest score counts, of equal ones the earliest. Phrases mostly found within one longer phrase
    are left out. Only A-Z are lower-cased.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. Null texts have no
    words; texts without a lang make up the language ``und``. Every row of ``docs`` counts, copies
    too; only the columns text and lang matter.
    """
    chunks = written(chunk_table(docs), "text-chunks")
    # written out, the counts have a known size, by which Spark decides how to join them
    known = written(frequent_phrases(chunks, min_count), "phrase-counts")
    words = F.split("phrase", " ", -1)
    phrases = known.select("*", words.alias("words")).where(F.size("words") > 1)

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "a", "words", cut)
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, "k").alias("first"), _part("k + 1", "size(words)").alias("rest"))
    counts = known.select("lang", "phrase", "a")
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
    cuts = cuts.join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # in decimals, since the product may not fit 64 bits
    exact = "cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"
    scored = cuts.select("lang", "phrase", "a", F.struct(F.expr(exact).alias("score"), "k", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    inner = F.explode(
        F.expr(
            "flatten(transform(sequence(2, size(words) - 1), n -> transform("
            "sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"
        )
    )
    longer = phrases.where(F.size("words") > 2).select("lang", inner.alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * COVERED_PERCENT
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = written(chunks.groupBy("lang").agg(F.sum(F.col("n") * F.col("starts")).alias("n")), "word-totals")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score")
    )
