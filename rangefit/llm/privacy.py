"""Personal data in texts: exact patterns, and a character tagger for what they miss.

The tagger learns from labelled spans: those of the patterns in a bounded sample of texts, and the
same data written as patterns don't expect it, such as phone numbers without a country code,
mistyped card numbers, and secrets after their name. The name alone tells a secret from a harmless
value, so the tagger also learns from the same value after other names. It reads every text whole, in
overlapping windows; each character takes its tag from the window in which it lies most central.
Pattern spans always stay; the tagger adds spans that touch none of them, under kinds of their own.
"""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangefit.llm.patterns import KINDS, card_shaped, find_patterns, write_spans
from rangefit.llm.sampling import few_texts
from rangefit.llm.tagger import Tagger

#: Texts whose spans the tagger learns from.
SAMPLE_TEXTS = 800
#: Characters in a practice window, in a window of a text that is read, and shared by neighbours.
WINDOW = 96
READ = 960
EDGE = 96
HIDDEN = 16
#: Windows that training goes through in all, so it takes as long for every sample.
WINDOWS_SEEN = 48_000
#: Made-up values that training shows after a secret's name and after a harmless one.
NAMED_VALUES = 2_500
#: Shorter spans are not added: a few characters alone tell too little.
SHORTEST = 6

#: What the tagger tells apart, and the kinds under which its spans are reported.
LEARNT = ("email", "ip", "card", "phone", "secret")
ADDED = ("email_like", "ip_like", "card_like", "phone_like", "secret")

_MARKS = "@.-_+()\"'=:/,%#"
#: Letters of the Latin alphabet and its accented forms; each is a symbol of its own.
_LETTERS = [chr(c) for c in range(0x100) if chr(c).isalpha()]
#: 0 pads a window; 1 to 4 are digits, white space, other ASCII and other characters.
SYMBOLS = 5 + len(_MARKS) + len(_LETTERS)
_SYMBOLS = np.full(0x101, 4, np.uint8)
_SYMBOLS[:0x80] = [1 if chr(c).isdigit() else 2 if chr(c).isspace() else 3 for c in range(0x80)]
for _k, _ch in enumerate([*_MARKS, *_LETTERS]):
    _SYMBOLS[ord(_ch)] = 5 + _k

_SECRET_NAMES = ("token", "secret", "password", "passwd", "api_key", "api-key", "apikey")
_HARMLESS_NAMES = (
    "title", "name", "version", "commit", "author", "color", "checksum", "file", "id", "topic", "task",
    "section", "path", "status", "note", "sha1", "build", "class", "product", "answer", "page",
)
_SECRET = re.compile(
    rf"\b(?:{'|'.join(_SECRET_NAMES)})[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?([A-Za-z0-9_./+-]{{8,}})", re.I
)
_ALLOWED = np.ones((2 * len(LEARNT) + 1,) * 2, bool)
for _k in range(len(LEARNT)):  # tag 2k+1 begins a span of kind k, tag 2k+2 goes on with it
    _ALLOWED[:, 2 * _k + 2] = False
    _ALLOWED[2 * _k + 1 : 2 * _k + 3, 2 * _k + 2] = True


def symbols_of(text: str) -> np.ndarray:
    """One small number per character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _SYMBOLS[np.minimum(codes, len(_SYMBOLS) - 1)]


def labelled_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans to learn: pattern spans, mistyped card numbers, and secrets after their name."""
    spans = find_patterns(text)
    spans += [("card", a, b) for a, b, right in card_shaped(text) if not right]
    return spans + [("secret", *m.span(1)) for m in _SECRET.finditer(text)]


def _reworded(kind: str, value: str, pick: random.Random) -> str:
    """The same sort of data as people also write it, with other digits."""
    value = re.sub("[0-9]", lambda _: str(pick.randrange(10)), value)
    digits = re.sub("[^0-9]", "", value)
    if kind == "phone":
        area, first, rest = digits[-10:-7] or "030", digits[-7:-4], digits[-4:]
        return pick.choice([f"({area}) {first}-{rest}", f"{area}-{first}-{rest}", f"{area}.{first}.{rest}", value])
    if kind == "email":
        return pick.choice([value, value.replace("@", " @ "), value.split(".")[0] + "@localhost"])
    if kind == "card" and len(digits) == 16:
        return pick.choice([value, " ".join(digits[k : k + 4] for k in range(0, 16, 4))])
    return value


def _harmless(pick: random.Random) -> str:
    """Made-up dates, amounts and versions: digits that are nobody's data."""
    a, b, c = pick.randint(1, 12), pick.randint(10, 28), pick.randint(1950, 2030)
    return pick.choice([f"{c}", f"{c}-{a:02}-{b}", f"{b}.{a}.{c}", f"{a}:{b}", f"{b},{c}", f"{a}.{b}", f"{a}.{b}.{a}",
                        f"{b} %", f"{a}-{b}", f"{b}{c}", f"{c}/{a}", f"{a}.0"])


def _assigned(pick: random.Random, words: list[str]) -> tuple[str, str, str]:
    """A made-up value with what stands before and after it, but for its name."""
    shape = pick.randrange(4)
    if shape == 0:
        value = "".join(pick.choices("0123456789abcdef", k=pick.randint(8, 40)))
    elif shape == 1:
        value = "".join(pick.choices(string.ascii_letters + string.digits, k=pick.randint(8, 32)))
    elif shape == 2:
        value = "".join(pick.choices(string.ascii_letters, k=pick.randint(8, 24)))
    else:
        value = pick.choice(["", "", "-", "_"]).join(pick.choices(words, k=pick.randint(2, 4)))[:40]
        value = value.strip("-_").ljust(8, "x")
    before, after = pick.choice([(' = "', '"'), (": ", ""), ("=", ""), (": '", "'"), ('": "', '"'), (" = ", "")])
    return before, value, after


def practice_windows(texts: list[str], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows around spans and other digits, as (symbols, tags)."""
    pick = random.Random(seed)
    symbols, tags = [], []

    def add(text: str, spans: list[tuple[str, int, int]], at: int) -> None:
        start = max(0, at - pick.randint(0, WINDOW - 8))
        row = np.zeros(WINDOW, np.uint8)
        part = symbols_of(text[start : start + WINDOW])
        row[: len(part)] = part
        tag = np.zeros(len(text) + WINDOW, np.uint8)
        for kind, a, b in spans:
            k = 2 * LEARNT.index(kind)
            tag[a:b], tag[a] = k + 2, k + 1
        tag = tag[start : start + WINDOW]
        if tag[0] and tag[0] % 2 == 0:  # a span cut by the window begins with it
            tag[0] -= 1
        symbols.append(row)
        tags.append(tag)

    words = sorted({w.lower() for t in texts for w in re.findall("[A-Za-z]{3,9}", t[:2000])}) or ["word"]
    for k in range(NAMED_VALUES if texts else 0):
        text = texts[k % len(texts)]
        at = pick.randint(0, len(text))
        left = re.split("[0-9@:=]", text[max(0, at - WINDOW) : at])[-1]
        right = re.split("[0-9@:=]", text[at : at + WINDOW])[0]
        before, value, after = _assigned(pick, words)
        for names, kinds in ((_SECRET_NAMES, ["secret"]), (_HARMLESS_NAMES, [])):
            name = pick.choice(names)
            name = pick.choice([name, name, name.upper(), name.capitalize()])
            start = len(left) + 1 + len(name + before)
            whole = f"{left} {name}{before}{value}{after} {right}"
            add(whole, [(kind, start, start + len(value)) for kind in kinds], start)
    for text in texts:
        spans = labelled_spans(text)
        for kind, a, b in spans[:4]:
            add(text, spans, a)
            left, right = text[max(0, a - WINDOW) : a], text[b : b + WINDOW]
            if re.search("[0-9@]", left + right):
                continue
            value = _reworded(kind, text[a:b], pick)
            add(left + value + right, [(kind, len(left), len(left) + len(value))], len(left))
            add(left + _harmless(pick) + right, [], len(left))
        for m in list(re.finditer("[0-9]+", text))[:2]:
            add(text, spans, m.start())
    return np.array(symbols).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def train_tagger(texts: list[str]) -> Tagger | None:
    """Fit on the spans of some texts; None if they hold none to learn from."""
    symbols, tags = practice_windows(texts)
    if not tags.any():
        return None
    tagger = Tagger.fresh(SYMBOLS, len(_ALLOWED), HIDDEN)
    tagger.fit(symbols, tags, min(60, -(-WINDOWS_SEEN // len(symbols))))
    return tagger


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """The tagger's spans of each text."""
    sorts = [symbols_of(t) for t in texts]
    lines = [np.zeros(len(sort), np.uint8) for sort in sorts]
    windows: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by padded length
    for i, sort in enumerate(sorts):
        for at in range(0, max(1, len(sort) - EDGE), READ - EDGE):
            windows[-(-min(READ, len(sort) - at) // WINDOW) * WINDOW].append((i, at))
    windows.pop(0, None)
    for size, where in windows.items():
        for start in range(0, len(where), 512):
            part = where[start : start + 512]
            rows = np.zeros((len(part), size), np.uint8)
            for row, (i, at) in zip(rows, part, strict=True):
                piece = sorts[i][at : at + size]
                row[: len(piece)] = piece
            for tags, (i, at) in zip(tagger.decode(rows.T, _ALLOWED).T, part, strict=True):
                # Neighbours share an edge, and each speaks for its own half of it.
                a = EDGE // 2 if at else 0
                b = READ - EDGE // 2 if at + READ < len(sorts[i]) else len(sorts[i]) - at
                lines[i][at + a : at + b] = tags[a:b]
    return [_spans_of(line, text) if text else [] for line, text in zip(lines, texts, strict=True)]


def _spans_of(line: np.ndarray, text: str) -> list[tuple[str, int, int]]:
    """Runs of one kind, without white space at their ends."""
    kind = (line.astype(int) + 1) // 2
    edge = np.ones(len(kind), bool)
    edge[1:] = (kind[1:] != kind[:-1]) | (line[1:] % 2 == 1)
    starts = np.flatnonzero(edge)
    out = []
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(kind)], strict=True):
        if kind[a]:
            name, value = ADDED[kind[a] - 1], text[a:b]
            a, b = a + len(value) - len(value.lstrip()), b - len(value) + len(value.rstrip())
            if b - a >= SHORTEST and (name == "secret" or re.search("[0-9@]", text[a:b])):
                out.append((name, a, b))
    return out


def all_spans(tagger: Tagger | None, texts: list[str]) -> list[tuple[list, list]]:
    """(pattern spans, spans that the tagger adds) of each text."""
    base = [find_patterns(t) for t in texts]
    if tagger is None:
        return [(b, []) for b in base]
    out = []
    for own, found in zip(base, tagged_spans(tagger, texts), strict=True):
        new = [s for s in found if not any(s[1] < b and a < s[2] for _, a, b in own)]
        out.append((own, sorted(new, key=lambda s: (ADDED.index(s[0]), s[1]))))
    return out


def train_on_documents(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> Tagger | None:
    """Fit on ``sample`` texts with digits, an @ or a secret's name, chosen by a hash of the text."""
    telling = "[0-9@]|(?i:" + "|".join(_SECRET_NAMES) + ")"
    return train_tagger(few_texts(docs, "text", sample, F.col("text").rlike(telling)))


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """doc_id, base (pattern spans) and added (the tagger's) of every row, as kind:start:end lists.

    Null text counts as empty and holds no spans; repeated rows are read alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train_on_documents(docs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            spans = [
                s for k in range(0, len(texts), 2000) for s in all_spans(shared.value, texts[k : k + 2000])
            ]
            out = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64")})
            for kind in KINDS:
                out[f"n_{kind}"] = [sum(s[0] == kind for s in base) for base, _ in spans]
            out["base"] = [write_spans(base) for base, _ in spans]
            out["added"] = [write_spans(added) for _, added in spans]
            yield out

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(run, f"doc_id long, {counts}, base string, added string")
