"""Collocations, against plain counts, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from rangefit.llm import phrases

DOCS = "doc_id long, text string, lang string, n long, phrase string"


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    count: dict = defaultdict(Counter)
    total: Counter = Counter()
    for _, text, lang, *_ in rows:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                count[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in candidates.items():
            if any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in candidates.items()
            ):
                continue
            score, _, left, right = min(
                (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
            )
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: set phrases among random words, long pieces, odd white space and odd rows."""
    rng = random.Random(4)
    common = [f"w{k}" for k in range(25)] + ["Ä", "É", "🙂", "\xa0x", "new york", "as well as", "in the long run"]
    rows = []
    for k in range(160):
        words = rng.choices(common, k=rng.choice([0, 3, 40, 400]))
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".\r\n", "\x0b"]) for w in words)
        rows.append((k, text.upper() if k % 9 == 0 else text, rng.choice(["en", "en", "", None]), 1, "x"))
    return [*rows, *rows[:20], (None, "new york " * 500, "en", 1, "x"), (7, None, "fr", 1, "x"), (7, "one", "fr", 1, "x")]


def test_equals_plain_counts(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    for min_count, top in ((30, 2000), (12, 7)):
        got = phrases.collocations(docs, min_count, top).collect()
        assert len(got) == len(set(got)) > 10
        assert {tuple(r) for r in got} == plain_collocations(rows, min_count, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_every_phrase_starts_in_one_chunk(rows):
    text = " ".join(r[1] or "" for r in rows)
    chunks = list(phrases.parse(text))
    assert sum(n for _, n in chunks) == len(re.findall(r"[^\s.,]+", text.replace("\xa0", "-")))
    assert len({c for c, _ in phrases.parse("a b c d e f g h " * 2000)}) < 20
