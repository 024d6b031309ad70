"""Periodic runs, against a plain search over all stretches."""

from __future__ import annotations

import random

import numpy as np

from rangefit.llm import repeats


def plain_runs(words: list) -> list[tuple]:
    """Try every lag; of stretches found at several lags, the smallest lag is the period."""
    found: dict = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up_text(rng: random.Random) -> list[str]:
    words: list[str] = []
    alphabet = "abcdefghijkl"[: rng.choice([1, 2, 3, 12])]
    while len(words) < rng.choice([0, 10, 60, 300]):
        if rng.random() < 0.5:
            words += rng.choices(alphabet, k=rng.randint(1, 12))
        else:
            part = rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 40]))
            words += (part * 12)[: rng.randint(len(part), 12 * len(part))]
    return words


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(3)
    texts = [made_up_text(rng) for _ in range(1500)]
    got = repeats.find_runs(texts)
    for text, runs in zip(texts, got, strict=True):
        assert [tuple(r) for r in runs.tolist()] == plain_runs(text), text
    assert sum(map(len, got)) > 500


def test_words_after_a_first_period_go():
    words = "x a b c".split() + "a b c".split() * 8 + ["y"]
    (runs,) = repeats.find_runs([words])
    assert runs.tolist() == [[1, 27, 3]]
    assert repeats.collapse(words, runs) == "x a b c y".split()


def test_every_row_comes_back(spark):
    long = " ".join(f"w{k % 20_000}" for k in range(70_000))
    rows = [
        (1, None, "x"), (2, "", "x"), (2, " \t\n", "x"), (None, "no" + " no" * 40, "x"), (5, "no\n" * 30, "x"),
        (5, "no\n" * 30, "x"), (6, long, "x"), (1 << 62, "a  b\tc", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = repeats.collapse_runs(docs).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in got) == sorted(
        [
            (1, "", 0, []), (2, "", 0, []), (2, "", 0, []), (0, rows[3][1], 1, []), (5, "no", 30, [(0, 30, 1)]),
            (5, "no", 30, [(0, 30, 1)]), (6, " ".join(long.split(" ")[:20_000]), 70_000, [(0, 70_000, 20_000)]),
            (1 << 62, "a b c", 3, []),
        ]
    )
    assert repeats.collapse_runs(docs.limit(0)).count() == 0


def test_no_segment_survives_without_frequent_words():
    words = np.arange(1000) % 400
    places, _ = repeats.split_at_rare_words(words, np.zeros(1000, np.int64))
    assert places.tolist() == []
