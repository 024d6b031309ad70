"""Page extraction, personal data and archive revisits, on made-up rows and against plain code."""

from __future__ import annotations

import random
import re
from datetime import datetime
from itertools import pairwise, product

import numpy as np
import pytest

from rangefit.llm import dom, extraction, practice_pages, privacy, revisits
from rangefit.llm.patterns import find_patterns, luhn
from rangefit.llm.tagger import Tagger

SENTENCES = [f"Sentence {k} has words, and then some more of them." for k in range(60)]


@pytest.fixture(scope="module")
def extractor():
    return extraction.fit_extractor(["<p>" + " ".join(SENTENCES) + "</p>"], pages=300)


def test_held_out_practice_pages_give_their_articles(extractor):
    pick = random.Random(99)
    pages = [practice_pages.practice_page(pick, SENTENCES) for _ in range(100)]
    right = 0
    for html, text in zip(pages, extractor.main_texts(pages), strict=True):
        page = dom.read_page(html)
        label = extraction.article_labels(page, html)
        right += text == "\n".join(t for t, k in zip(page.texts, label, strict=True) if t and k)
    assert right >= 95


def test_broken_and_odd_pages(spark, extractor):
    article = (
        "<body><nav><ul><li><a href=/>Home</a></ul></nav><!-- <p>no</p> --><article><h1>A &amp; B</h1>"
        "<p><b>One\n two.<br><p>Three&nbsp;&lt;four&gt;, five and more words.</p><script>var t='</p>'</script>"
        "</article><footer>&copy; someone</footer>"
    )
    rows = [(1, "u", article), (2, None, None), (3, "u", ""), (4, "u", "<<<>< <a href='"), (4, "u", "<div>" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = extraction.extract_main_text(pages, extractor).collect()
    assert got[0].text == "A & B\nOne two.\nThree <four>, five and more words."
    assert [r.n_chars for r in got] == [len(r.text) for r in got] and got[1].text == got[2].text == ""


@pytest.mark.parametrize("head", [
    "<head><title>T <b></title><meta content='a > b'><script>'<p>no</p>'</script><!-- <p>no --></head><body>",
    "<head><title>T</title><link href=x><style>p {}</style><body>",
    "<head><title>T</title><script>'<div>no</div>'</script>",
    "<HEAD\n><title>T</title></title>\n",
    "<head><title>T</head><body>",
    "<head><script src=x /></head><body>",
    "<head>",
])
def test_a_head_ends_where_the_body_begins(head):
    for body in ("<p>One.</p><script></script>", "<div>One.</div>", "One."):
        assert [t for t in dom.read_page("<html>" + head + body).texts if t] == ["One."]


@pytest.mark.parametrize("tag", ["<img alt=Bob's>", '<img alt="a > b">', "<img alt='x>", "<img title = 'a > b' it's>"])
def test_quotes_in_tags_neither_swallow_text_nor_show(tag):
    html = f"<p>One.</p>{tag}<p>Two.</p><p>Three isn&#39;t.</p>"
    assert [t for t in dom.read_page(html).texts if t] == ["One.", "Two.", "Three isn't."]


def test_formulas_are_text():
    html = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>"
    assert [t for t in dom.read_page(html).texts if t] == ["So x=2 holds."]


def test_decoding_never_keeps_a_node_below_a_dropped_one():
    pick = np.random.default_rng(1)
    for _ in range(40):
        parent = [-1] + [int(pick.integers(0, k)) for k in range(1, 9)]
        odds = pick.normal(size=9)
        kept = extraction.keep_nodes(parent, odds)
        sets = [[bool(m >> k & 1) for k in range(9)] for m in range(512)]
        fair = [s for s in sets if all(p < 0 or s[p] or not s[k] for k, p in enumerate(parent))]
        assert kept.tolist() in fair
        assert odds[kept].sum() == pytest.approx(max(odds[np.array(s)].sum() for s in fair))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The same patterns, matched by one expression each."""
    digits = lambda m: re.sub(r"\D", "", m[0])
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_patterns_equal_plain_expressions_on_random_texts():
    pick = random.Random(1)
    for _ in range(5000):
        text = "".join(pick.choices("a1@.+- (0x", k=60))
        assert find_patterns(text) == plain_spans(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert find_patterns("a" * 300_000 + "1" * 300_000) == []


def test_tagger_gradients_are_right():
    pick = np.random.default_rng(2)
    tagger = Tagger.fresh(5, 3, 4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    symbols, tags = pick.integers(0, 5, (6, 2)), pick.integers(0, 3, (6, 2))
    _, grad = tagger.gradients(symbols, tags)
    for name, w in tagger.weights.items():
        at = tuple(pick.integers(0, n) for n in w.shape)
        before = w[at]
        losses = []
        for step in (1e-3, -1e-3):
            w[at] = before + step
            losses.append(tagger.gradients(symbols, tags)[0])
        w[at] = before
        assert grad[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-3), name


def test_tagger_adds_held_out_data_that_patterns_miss(spark):
    """Numbers and secrets here are random and made up for the test."""
    pick = random.Random(8)

    def number(n: int) -> str:
        return "".join(pick.choices("0123456789", k=n))

    def text() -> str:
        data = pick.choice([
            f"+1 ({number(3)}) 555-{number(4)}", number(16), f'token = "{number(20)}ab"',
            f"mail{number(2)}@host.example.com", f"version {number(1)}.{number(1)}",
        ])
        return f"{' '.join(pick.choices(SENTENCES[0].split(), k=9))} {data} {SENTENCES[1][12:]}"

    tagger = privacy.train_tagger([re.sub("Sentence [0-9]+", "", text()) for _ in range(250)])
    held = [text() for _ in range(150)]
    hits = wanted = extra = 0
    for t, (base, added) in zip(held, privacy.all_spans(tagger, held), strict=True):
        want = {s[1:] for s in privacy.labelled_spans(t)} - {s[1:] for s in base}
        got = {s[1:] for s in added}
        hits, wanted, extra = hits + len(want & got), wanted + len(want), extra + len(got - want)
    assert hits >= 0.85 * wanted and extra <= 0.1 * len(held)
    rows = spark.createDataFrame([(1, None), (None, ""), (2, held[0]), (2, held[0])], "doc_id long, text string")
    found = privacy.find_personal_data(rows, tagger).collect()
    assert len(found) == 4 and found[0].base == found[0].added == "" and found[2] == found[3]
    assert privacy.find_personal_data(rows.limit(0)).count() == 0


def test_decoding_finds_the_best_of_all_paths():
    pick = np.random.default_rng(4)
    allowed = np.ones((3, 3), bool)
    allowed[0, 2] = False
    for seed in range(20):
        tagger = Tagger.fresh(6, 3, 4, seed)
        tagger.weights |= {"moves": pick.normal(0, 2, (3, 3)), "start": pick.normal(0, 2, 3),
                           "out": tagger.weights["out"] * 20, "bias": np.array([pick.uniform(0, 9), 0, 0])}
        symbols = pick.integers(0, 6, (5, 4))
        scores, moves = tagger.scores(symbols)[0], np.where(allowed, tagger.weights["moves"], -1e4)
        for k, found in enumerate(tagger.decode(symbols, allowed).T.tolist()):
            worth = {
                path: (tagger.weights["start"][path[0]] if allowed[0, path[0]] else -1e4)
                + sum(scores[t, k, tag] for t, tag in enumerate(path)) + sum(moves[a, b] for a, b in pairwise(path))
                for path in product(range(3), repeat=5)
            }
            assert worth[tuple(found)] == pytest.approx(max(worth.values()), abs=1e-3)


def test_names_tell_secrets_from_harmless_values():
    """Names, values and secrets here are made up for the test."""
    pick = random.Random(4)
    words = "some plain words stand here and go on for a while until the line ends with others".split()
    prose = lambda n: " ".join(pick.choices(words, k=n))
    tagger = privacy.train_tagger([prose(60) for _ in range(400)])
    right = total = 0
    for _ in range(25):
        for value in ("ab12cd34", "correcthorsebattery"):
            for name, secret in (("token", True), ("password", True), ("title", False), ("version", False)):
                text = f'{prose(300)} {name} = "{value}" {prose(30)}'
                at = text.index(value)
                (_, added), = privacy.all_spans(tagger, [text])
                right += added == ([("secret", at, at + len(value))] if secret else [])
                total += 1
    assert right >= 0.9 * total


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda k: datetime(2026, 1, 1 + k)
    page, tag = "http://A.example:80/x#top", {"ETag": 'W/"1"', "Content-Length": "9", "Age": "1"}
    rows = [
        (1, page, at(0), "response", {"ETag": '"0"'}), (2, page, at(1), "response", tag),
        (3, "http://a.example/x", at(2), "revisit", {"etag": '"1"', "Content-Length": "0", "Age": "5"}),
        (4, page, at(3), "revisit", {"ETag": '"0"'}), (5, page, at(3), "revisit", None),
        (6, "http://b.example", at(3), "revisit", tag), (7, None, at(3), "revisit", tag),
        (8, page, None, "revisit", tag), (9, page, at(4), "request", tag), (3, page, at(2), "revisit", tag),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, kind string, headers map<string,string>")
    for parts in (1, 5):
        found = revisits.resolve_revisits(records, parts).collect()
        got = sorted((r.record_id, r.outcome, r.refers_to or 0) for r in found)
        assert got == [(3, "resolved", 2), (3, "resolved", 2), (4, "changed", 0), (5, "unproven", 0),
                       (6, "orphan", 0), (7, "orphan", 0), (8, "orphan", 0)]
        merged = next(r.headers for r in found if r.record_id == 3 and r.headers["age"] == "5")
        assert merged == {"etag": '"1"', "content-length": "9", "age": "5"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
