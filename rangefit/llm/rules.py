"""Quality rules whose cutoffs come with a guarantee, per language.

Every text is measured: symbols per word, shouted words, stuttered words, repeated passages and
lines, and word length. A third of the labelled documents proposes cutoffs, from very loose to
strict. The other two thirds test them: an exact binomial bound must show that the rules reject
at most ``MAX_FALSE_REJECTION`` of a language's good documents. The error of the bound is shared
out over the languages, and within one the cutoffs are tested from the loosest on until one fails,
so with a probability of ``1 - ERROR`` every language keeps its guarantee. Of the cutoffs that pass,
those apply that tell bad documents from good ones best.

Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangefit.session import written

MAX_FALSE_REJECTION = 0.05
ERROR = 0.05

#: Shares of good documents beyond the proposed cutoffs of one rule, from the loosest on.
STRICTNESS = (0.0, 0.001, 0.0025, 0.005, 0.01, 0.02, 0.04)

#: Words in a repeated passage; a power of two.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
NO_LANGUAGE = "und"

_SPACE = " \t\n\x0b\x0c\r"


#: What the rules look at, each per word; the higher a value, the worse.
RULES = {
    "symbols": "n_symbols",
    "shouted": "n_shouted",
    "stuttered": "n_stuttered",
    "repeated": "n_repeat_words",
    "repeated_lines": "n_dup_lines",
    "long_words": "word_chars",
    "short_words": "-word_chars",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _value(rule: str) -> Column:
    return F.expr(RULES[rule]) / F.greatest("n_words", F.lit(1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _covered(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more."""

    def spread(places: Column) -> Column:
        new = F.transform(
            places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def again(ordered: Column) -> Column:
        def place(x: Column, k: Column) -> Column:
            near = F.array(F.get(ordered, k - 1)["h"], F.get(ordered, k + 1)["h"])
            return F.when(F.exists(near, lambda h: h == x["h"]), x["i"])

        return F.sort_array(F.filter(F.transform(ordered, place), lambda i: i.isNotNull()))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return _let(_let(F.sort_array(placed), again), spread)


def _repeated_words(words: Column) -> Column:
    """Words in runs of ``WINDOW`` words found twice or more in the text."""

    def longer(hashes: Column, words_each: int) -> Column:
        return _let(
            hashes,
            lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + words_each))),
        )

    runs, length = F.transform(words, lambda w: F.xxhash64(w)), 1
    while length < WINDOW:
        runs, length = longer(runs, length), 2 * length
    windows = F.slice(runs, 1, F.size(words) - WINDOW + 1)
    found = _let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w)),
    )
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, and the counts of every text; null and blank texts have none but zeros.

    Words are parted by ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim("text", F.lit(_SPACE))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
        text.alias("text"),
    ).select(
        "*",
        F.when(bare == "", F.array().cast("array<string>"))
        .otherwise(F.split(bare, r"[ \t-\r]+", -1))
        .alias("words"),
        F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(_SPACE)) != "").alias("lines"),
    )
    words = F.col("words")
    shouted = F.filter(words, lambda w: (w == F.upper(w)) & (w != F.lower(w)))
    stuttered = F.filter(words, lambda w, i: w == F.get(words, i - 1))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(_without(F.col("text"), _SPACE)),
        "n_symbols": F.length("text") - F.length(_without(F.col("text"), SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(words),
        "n_shouted": F.size(shouted),
        "n_stuttered": F.size(stuttered),
    }
    return found.select("doc_id", "lang", *[c.cast("long").alias(n) for n, c in counts.items()])


def base_failed() -> Column:
    """Texts that are too short or repeat too much, whatever the labels say."""
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    return (F.col("n_words") < MIN_WORDS) | repeated


def at_most(k: Column, n: Column, share: float) -> Column:
    """The probability of at most k hits in n draws that each hit with probability ``share``.

    Exact for k below the expected number; 1 from there on.
    """
    odds = F.log(F.lit(share / (1 - share)))
    none = n * F.log(F.lit(1 - share))

    def add(z: Column, i: Column) -> Column:
        term = z["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(
            term.alias("term"), (z["total"] + F.log1p(F.exp(term - z["total"]))).alias("total")
        )

    start = F.struct(none.alias("term"), none.alias("total"))
    summed = F.aggregate(F.sequence(F.lit(1).cast("long"), k), start, add, lambda z: F.exp(z["total"]))
    return F.when(k >= n * share, F.lit(1.0)).when(k == 0, F.exp(none)).otherwise(summed)


def _reached(value: Column, cuts: Column) -> Column:
    return F.size(F.filter(cuts, lambda cut: value <= cut))


def choose_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error: float = ERROR,
) -> DataFrame:
    """Per language with a proven choice: a cutoff for each rule, and what is known of their effect.

    ``labels`` holds doc_id and quality (1 good, 0 bad). A document with several labels counts
    once, as bad if any says so. Languages with too few labelled documents for a proof are left out.
    """
    marks = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    marks = marks.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.min("quality") == 1).alias("good")
    )
    known = measured.where(~base_failed()).join(marks, "doc_id")
    known = known.select(
        "lang",
        "good",
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("proposes"),
        *[_value(rule).alias(rule) for rule in RULES],
    )
    known = written(known, "labelled-measures")
    ranks = F.array(*[F.lit(1 - share) for share in STRICTNESS])
    proposed = (
        known.where("proposes and good")
        .groupBy("lang")
        .agg(*[F.percentile_approx(rule, ranks, 100_000).alias(f"{rule}_cuts") for rule in RULES])
    )
    # few rows of a known size: joined without gathering a language's documents in one task
    tested = known.where("not proposes").join(written(proposed, "proposed-cutoffs"), "lang")
    # the cutoffs of a rule fall, so a text passes the first few and fails all others
    passed = F.least(*[_reached(F.col(rule), F.col(f"{rule}_cuts")) for rule in RULES])
    levels = range(len(STRICTNESS))
    effect = (
        tested.select("lang", "good", passed.alias("passed"))
        .groupBy("lang")
        .agg(
            F.count_if("good").alias("n_good"),
            F.count_if(~F.col("good")).alias("n_bad"),
            F.array(*[F.count_if(F.col("good") & (F.col("passed") <= k)) for k in levels]).alias("good_lost"),
            F.array(*[F.count_if(~F.col("good") & (F.col("passed") <= k)) for k in levels]).alias("bad_lost"),
        )
    )
    effect = written(effect.join(proposed, "lang"), "rule-effects")
    allowed = error / max(effect.count(), 1)
    options = F.transform(
        F.sequence(F.lit(0), F.lit(len(STRICTNESS) - 1)),
        lambda k: F.struct(
            (
                F.get("bad_lost", k) / F.greatest("n_bad", F.lit(1))
                - F.get("good_lost", k) / F.greatest("n_good", F.lit(1))
            ).alias("gain"),
            (-k).alias("order"),
            at_most(F.get("good_lost", k), F.col("n_good"), max_false_rejection).alias("risk"),
        ),
    )
    best = F.array_max(F.filter(options, lambda x: x["risk"] <= allowed))
    chosen = effect.withColumn("best", best).where("best is not null")
    level = -F.col("best.order")
    return chosen.select(
        "lang",
        *[F.get(f"{rule}_cuts", level).alias(f"{rule}_cut") for rule in RULES],
        "n_good",
        F.get("good_lost", level).alias("good_lost"),
        "n_bad",
        F.get("bad_lost", level).alias("bad_lost"),
        F.col("best.risk").alias("risk"),
    )


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it is kept.

    One row per row of ``docs``, which needs doc_id, text and lang; other columns don't matter. A
    null text is empty and fails; a null lang is a language of its own. Rows that share a doc_id
    are judged apart, and rows without one never count as labelled.
    """
    measured = written(measure(docs), "measured-texts")
    # written out, the cutoffs have a known size, by which Spark decides how to join them
    cutoffs = written(choose_cutoffs(measured, labels), "rule-cutoffs")
    cuts = cutoffs.select("lang", *[f"{rule}_cut" for rule in RULES])
    fails = F.lit(False)
    for rule in RULES:
        fails |= F.coalesce(_value(rule) > F.col(f"{rule}_cut"), F.lit(False))
    return measured.join(cuts, "lang", "left").select(
        "doc_id",
        "lang",
        *MEASURES,
        base_failed().alias("base_failed"),
        (~base_failed() & ~fails).alias("kept"),
    )
