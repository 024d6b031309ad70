"""Quality rules, against plain counts and plain binomial sums, on small made-up tables."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from rangefit.llm import rules

DOCS = "doc_id long, text string, lang string, words string, level int"


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: odd white space, repeated passages that touch and overlap, and junk."""
    rng = random.Random(5)
    some = [" ".join(rng.choices("a bb ccc #d é\xa0f 🙂 | G".split(" "), k=n)) for n in (3, 7, 8, 9, 40, 90)]
    part = " ".join(f"w{k}" for k in range(11))
    return [
        None, "", " \n\t\x0b", "one", "a\nb\n a\na\n\n\na \n", *some, "x " * 8, "x " * 9, "x y " * 20,
        f"{part} {part}", f"{part} new {part} w0 w1\r\n{part}", "<b>" * 3000,
    ]


def test_counts_equal_plain_ones(spark, texts):
    docs = spark.createDataFrame([(k, t, "en", "x", 1) for k, t in enumerate(texts)], DOCS)
    got = {r.doc_id: tuple(r[c] for c in rules.MEASURES) for r in rules.measure(docs).collect()}
    assert got == {k: plain_counts(t) for k, t in enumerate(texts)}


def test_bound_is_the_exact_binomial_sum(spark):
    cases = [(k, n) for n in (1, 40, 700) for k in (0, 1, 2, 5, 30) if k < n * 0.05]
    rows = spark.createDataFrame(cases, "k long, n long")
    for r in rows.select("k", "n", rules.at_most(F.col("k"), F.col("n"), 0.05).alias("p")).collect():
        want = sum(math.comb(r.n, i) * 0.05**i * 0.95 ** (r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(want, rel=1e-9)


def test_cutoffs_reject_junk_and_keep_what_is_proven_good(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for k in range(1800):
        words = [rng.choice("ab") * rng.randint(1, 9) + str(rng.randint(0, 999)) for _ in range(60)]
        good = k % 5 > 0
        lang = "few" if k % 100 == 1 else None if k % 2 else "en"
        rows.append((k, " ".join(words if good else [w + "###" for w in words]), lang, "x", 1))
        labels.append((k, int(good)))
    rows += [(None, rows[0][1], "en", "x", 1), (3, None, "en", "x", 1), (5000, rows[0][1], "few", "x", 1)]
    labels += [(3, None), (None, 1), (9, 1), (9, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    labelled = spark.createDataFrame(labels, "doc_id long, quality int")
    got = rules.judge(docs, labelled).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id: r.kept for r in got if r.n_words}
    proven = [k for k in range(1800) if rows[k][2] != "few"]
    assert not any(kept[k] for k in proven if k % 5 == 0)
    good = [kept[k] for k in proven if k % 5]
    assert sum(good) >= (1 - rules.MAX_FALSE_REJECTION) * len(good)
    # too few labels to prove anything: only the base rules apply
    assert kept[5000] and all(r.base_failed and not r.kept for r in got if not r.n_words)
    cutoffs = rules.choose_cutoffs(rules.measure(docs), labelled).collect()
    assert {r.lang for r in cutoffs} == {"en", rules.NO_LANGUAGE}
    assert all(r.risk <= rules.ERROR / 2 for r in cutoffs)
    assert rules.judge(docs.limit(0), labelled.limit(0)).count() == 0
    assert all(r.kept != r.base_failed for r in rules.judge(docs, labelled.limit(0)).collect())
