"""Operators over documents, on small made-up tables and against plain computations."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from rangefit.llm import decontaminate, fingerprint, lines, packing, quality, sharding
from rangefit.llm.components import connected_components
from rangefit.llm.tokens import default_vocabulary, token_ids
from rangefit.llm.words import word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, part int"
WORDS = [a + b for a in "ba de fi go ku la me no".split() for b in "ran sel tip vu wox yam".split()]


def words(seed: int, n: int) -> str:
    """Invented words, made up for these tests."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows: list[tuple]):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 7) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Copies, near copies, shared lines, nulls, repeated rows, an empty and a very long text."""
    base = words(1, 120).split()
    near = [*base[:60], "changed", *base[61:]]
    shared = "This line stands in several documents."
    rows = [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper() + "!"), (4, None), (5, ""),
        (6, words(6, 90) + "\n" + shared), (7, shared + " \n" + words(7, 80)),
        (8, "\t" + shared.upper() + "\nshort\nshort"), (8, "\t" + shared.upper() + "\nshort\nshort"),
        (9, words(9, 30_000)), (None, words(10, 50)), (None, shared), (11, "?!"), (12, "a" * 5000),
    ]
    return table(spark, rows), rows


def test_words_are_runs_of_letters_whatever_their_place():
    one = word_hashes("The cat; the CAT sat. " * 5000)
    assert len(one) == 25_000
    assert one[0] == one[2] == one[5] and one[1] == one[3] and len(set(one.tolist())) == 3
    assert not len(word_hashes(None)) and not len(word_hashes(" .!"))


def test_ids_equal_those_of_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(default_vocabulary())
    texts = ["", " \n\n x", "<|endoftext|> a", "It's 12 ｆｕｌｌ 你好 　…", "\r\n\t a  b", "a" * 3000, "🙂🙃é", words(1, 50)]
    for text in texts:
        want = plain.encode(text, add_special_tokens=False).ids
        assert token_ids(text, default_vocabulary()) == want


def test_packing_loses_nothing_and_wastes_little(spark, odd):
    docs, rows = odd
    got = packing.pack_documents(docs).collect()
    want = Counter()
    for i, text in rows:
        n = len(token_ids(text, default_vocabulary())) + 1
        want.update((i, k, a, b) for k, (a, b) in enumerate(packing.cut(n, 2048)))
    assert Counter((r.doc_id, r.piece, r.start, r.length) for r in got) == want
    by = defaultdict(list)
    for r in got:
        by[r.sequence_id].append((r.offset, r.length))
    for pieces in by.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by) <= -(-sum(r.length for r in got) // 2048) + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_local_search_fills_sequences_that_best_fit_leaves_open():
    # best fit decreasing needs three sequences for these sizes, two are enough
    assert len(packing.pack_sizes([6, 5, 5, 4, 2, 2, 2, 2, 2][:9], 15)) == 2
    sizes = [random.Random(2).randint(1, 40) for _ in range(500)] + list(range(1, 41)) * 5
    packed = packing.pack_sizes(sizes, 40)
    assert sorted(x for p in packed for x in p) == sorted(sizes) and max(map(sum, packed)) <= 40


def test_search_goes_on_past_sequences_that_cannot_be_emptied():
    pick = random.Random(5)
    # pieces of more than half can't leave their sequences; hundreds of the others stay open at first
    sizes = [pick.randint(400, 1200) for _ in range(1500)]
    ordered = np.array(sorted(sizes, reverse=True))
    first = packing._best_fit(ordered, 2048)[1]
    packed = packing.pack_sizes(sizes, 2048)
    assert sorted(x for p in packed for x in p) == sorted(sizes) and max(map(sum, packed)) <= 2048
    least = packing.fewest_sequences(ordered, 2048)
    assert (first > 0).sum() > 200 and least <= len(packed) < len(first) - (len(first) - least) / 2


def test_the_bound_on_sequences_never_exceeds_the_best_packing():
    def best(left: list[int], free: tuple[int, ...]) -> int:
        if not left:
            return len(free)
        size, *rest = left
        tries = [best(rest, (*free, 10 - size))]
        for k in {f: k for k, f in enumerate(free) if f >= size}.values():
            tries.append(best(rest, (*free[:k], free[k] - size, *free[k + 1 :])))
        return min(tries)

    pick = random.Random(6)
    for _ in range(150):
        sizes = sorted((pick.randint(1, 10) for _ in range(pick.randint(1, 7))), reverse=True)
        fewest = best(sizes, ())
        assert packing.fewest_sequences(np.array(sizes), 10) <= fewest <= len(packing.pack_sizes(sizes, 10))


def test_quality_model_tells_held_out_texts_apart(spark, odd):
    def sample(seed: int) -> tuple[str, bool]:
        text = words(seed, 40)
        return (text, True) if seed % 3 else (re.sub(" ", "$$$ ", text), False)

    model = quality.fit(*zip(*[sample(k) for k in range(150)], strict=True))
    held = [sample(k) for k in range(200, 260)]
    assert all((model.score(t) >= quality.THRESHOLD) == good for t, good in held)
    docs, rows = odd
    scored = quality.score_texts(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert quality.keep_good(docs, model).columns == docs.columns
    only = quality.fit(["a", "b"], [True, True])
    assert only.score("c") == only.score("") > 0.5


def test_repeated_lines_stay_in_one_document(spark, odd):
    docs, rows = odd
    space = " \t\n\x0b\x0c\r"
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    owners = defaultdict(set)

    def key(line: str) -> str:
        return line.strip(space).translate(lower)

    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                owners[key(line)].add(i)
    want = Counter()
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if i is None or len(owners[key(x)]) < 3 or max(owners[key(x)]) == i]
        want[i, "\n".join(kept), len(own), len(own) - len(kept)] += 1
    got = lines.drop_repeated_lines(docs).collect()
    assert Counter(tuple(r) for r in got) == want
    assert sum(r.n_dropped for r in got) == 2
    clean = lines.clean_documents(docs)
    assert clean.dtypes == docs.dtypes and clean.where("n_chars <> length(text)").count() == 0
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(k, k + 1) for k in range(10, 30)] + [(50, k) for k in range(60, 90)] + [(7, 8), (8, 9), (9, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {k: 10 for k in range(11, 31)} | {k: 50 for k in range(60, 90)} | {8: 7, 9: 7}
    assert got == want


def test_shards_share_evenly_and_move_little(spark, odd):
    five = sharding.lookup_table({f"s{k}": 1 for k in range(5)}, 10_007)
    four = sharding.lookup_table({f"s{k}": 1 for k in range(4)}, 10_007)
    counts = np.bincount(five)
    assert counts.max() - counts.min() <= 1
    stayed = np.mean(four[five < 4] == five[five < 4])
    assert stayed > 0.8
    weighted = np.bincount(sharding.lookup_table({"a": 1, "b": 3}, 10_007))
    assert weighted[1] / weighted[0] == pytest.approx(3, rel=0.01)
    docs, rows = odd
    placed = sharding.assign_shards(docs, {"a": 1, "b": 1}, 101).collect()
    assert len(placed) == len(rows) and len({r.shard for r in placed if r.doc_id == 8}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table({})


def test_fingerprints_follow_the_order_of_ids(spark, odd):
    docs, rows = odd
    order = sorted((-1 if i is None else i, t or "") for i, t in rows)
    texts = [t for _, t in order]
    want = Counter(
        (i, len(t), hashlib.sha256(fingerprint.edited_text(t, after).encode()).hexdigest())
        for (i, t), after in zip(order, texts[1:] + texts[:1], strict=True)
    )
    got = fingerprint.fingerprint_with_next(docs, 4).collect()
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    assert {r.near_next for r in got if r.doc_id == 4} == {1.0}
    assert fingerprint.fingerprint_with_next(docs.limit(0)).count() == 0


def test_sketches_estimate_containment_and_merge():
    many = [str(k) for k in range(40_000)]
    long, part = " ".join(many), " ".join(many[:4000])
    a, b = fingerprint.sketch(long), fingerprint.sketch(part)
    assert fingerprint.containment(b, a) == 1
    assert fingerprint.likeness(a, b) == pytest.approx(0.1, abs=0.01)
    assert set(fingerprint.merge(b, a)) == set(a)
    assert (fingerprint.decode(fingerprint.encode(a)) == a).all()


def test_benchmark_items_are_found_whole_and_only_then(spark):
    items = [(k, words(500 + k, 20) + ". " + words(700 + k, 12) + ".") for k in range(30)]
    question_only = items[3][1].split(". ")[0]
    rows = [(1, words(1, 300) + " " + items[0][1] + " " + words(2, 90)), (2, words(3, 400)), (3, None),
            (4, question_only), (5, items[7][1].upper()), (5, items[7][1].upper()), (6, "")]
    docs = table(spark, rows)
    bench = spark.createDataFrame([*items, (98, ""), (None, "x y z")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (5, 7)]
    kept = decontaminate.drop_contaminated(docs, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6] and kept.columns == docs.columns
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_finds_do_not_depend_on_how_the_benchmark_is_cut(spark, monkeypatch):
    items = [(k, words(k % 7, 12) + " " + words(800 + k, 12)) for k in range(40)]
    altered = [(k, " ".join(w for i, w in enumerate(t.split()) if i % 11 != k % 11)) for k, t in items]
    docs = table(spark, [*altered, *((100 + k, t) for k, t in items)])
    bench = spark.createDataFrame(items, "item_id long, text string")

    def found() -> list[tuple]:
        rows = decontaminate.find_leaks(docs, bench).collect()
        return sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in rows)

    whole = found()
    assert {(100 + k, k) for k, _ in items} <= {r[:2] for r in whole}
    monkeypatch.setattr(decontaminate, "INDEX_CHARS", 2000)
    assert found() == whole


def test_words_of_a_benchmark_are_counted_under_their_own_hashes(spark):
    texts = [words(3, 12) + " " + words(40 + k, 12) for k in range(5)]
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    often = Counter(w for t in texts for w in set(word_hashes(t).tolist()))
    counts = decontaminate.count_words(bench)
    assert (counts.items, counts.mean_length) == (5, 24)
    assert dict(zip(counts.words.tolist(), counts.spread.tolist(), strict=True)) == {w: n for w, n in often.items() if n > 1}


def test_retrieval_equals_scoring_every_item():
    items = [(k, words(k, 25)) for k in range(90)]
    often = Counter(w for _, t in items for w in set(word_hashes(t).tolist()))
    shared = np.array(sorted(often), np.uint64)
    counts = decontaminate.WordCounts(90, 25, shared, np.array([often[w] for w in shared.tolist()]))
    index = decontaminate.build_index(items, counts)
    pick = random.Random(3)
    for least in (0.2, 0.4, 0.7) * 10:
        terms = np.array(sorted(pick.sample(range(len(index.terms)), 20)))
        entries, _ = decontaminate._entries(index, terms)
        scores = np.zeros(len(items))
        for e in entries:
            part = slice(index.first[e], index.first[e + 1])
            scores[index.items[part]] += index.impacts[part]
        blocks = range(int(index.block.max()) + 1)
        got = [i for b in blocks for i, _ in decontaminate.retrieve(index, terms, b, least)]
        assert got == np.flatnonzero(scores >= least).tolist()


def test_every_stage_takes_odd_documents(spark, odd, data_root):
    docs, _ = odd
    docs = docs.drop("score", "part")
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            out = stage(spark, given, f"{data_root}/sf0.001")
            assert out.count() >= 0
            if name != "packing":
                assert out.columns == docs.columns, name
