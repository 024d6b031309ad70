"""Year runs: lossless compression and the operators that reshape runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangefit.functions.beds import bed_matches

NON_PICKUP_RULE_KEY = ["make", "model", "body", "version", "size"]
PICKUP_RULE_KEY = ["car", "make", "model", "version", "cab", "bed", "size"]


def year_runs(years: Column) -> Column:
    """Maximal runs of consecutive integers of an ascending distinct int array.

    Returns an array of structs (year_start, year_end). Pure array expressions: a run starts
    where the previous year is not one less and ends where the next is not one more.
    """
    n = F.size(years)
    starts = F.filter(
        years, lambda y, i: (i == 0) | (F.get(years, i - 1) != y - 1)
    )
    ends = F.filter(
        years, lambda y, i: (i == n - 1) | (F.get(years, i + 1) != y + 1)
    )
    return F.transform(
        starts, lambda s, i: F.named_struct(
            F.lit("year_start"), s, F.lit("year_end"), F.get(ends, i)
        )
    )


def lossless_runs(atom_rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per maximal run of consecutive years per key.

    Works on atoms or on un-deduplicated atom rows alike: one hash aggregation collects each
    key's distinct years (partially, map-side), so de-duplication and run finding share a
    single shuffle. A key holds at most one entry per calendar year, so the collected array is
    small whatever the data size.
    """
    grouped = atom_rows.groupBy(*keys).agg(F.array_sort(F.collect_set("year")).alias("_years"))
    return grouped.select(*keys, F.inline(year_runs(F.col("_years"))))


def lossless_non_pickup_rules(atom_rows: DataFrame) -> DataFrame:
    """Runs per (make, model, body, version, size); two sizes for one fact give overlapping rules."""
    return lossless_runs(atom_rows, NON_PICKUP_RULE_KEY)


def lossless_pickup_rules(atom_rows: DataFrame) -> DataFrame:
    """Runs per (car, make, model, version, cab, bed, size); bed compared as text."""
    return lossless_runs(atom_rows, PICKUP_RULE_KEY)


BOTH_KINDS_RULE_KEY = ["kind", "car", "make", "model", "body", "version", "cab", "bed", "size"]


def lossless_both_kinds(atom_rows: DataFrame) -> DataFrame:
    """Lossless rules of both kinds from one atom-row table, in one aggregation.

    Non-pickup rows carry a blank car, cab and bed and pickup rows a blank body, so one key
    serves both kinds and matches each kind's own rule key.
    """
    return lossless_runs(atom_rows, BOTH_KINDS_RULE_KEY)


def render_years(start: Column, end: Column) -> Column:
    """'a' for a one-year run, else 'a-b'."""
    return F.when(start == end, start.cast("string")).otherwise(
        F.concat(start.cast("string"), F.lit("-"), end.cast("string"))
    )


def year_coverage(atoms: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ascending distinct years, their runs as 'a-b;c' and contiguous or has_gaps."""
    grouped = atoms.groupBy(*keys).agg(F.array_sort(F.collect_set("year")).alias("years"))
    runs = year_runs(F.col("years"))
    rendered = F.array_join(
        F.transform(runs, lambda r: render_years(r["year_start"], r["year_end"])), ";"
    )
    return grouped.select(
        *keys,
        "years",
        rendered.alias("runs"),
        F.when(F.size(runs) == 1, F.lit("contiguous")).otherwise(F.lit("has_gaps")).alias("coverage"),
    )


def hide_sole_body(rules: DataFrame) -> DataFrame:
    """Blank the body of every rule of a model whose rules all carry one and the same body."""
    bodies = (
        rules.groupBy("make", "model")
        .agg(F.count_distinct("body").alias("_n_bodies"))
        .filter(F.col("_n_bodies") == 1)
        .select("make", "model", F.lit(True).alias("_sole"))
    )
    return rules.join(bodies, ["make", "model"], "left").select(
        "make",
        "model",
        F.when(F.col("_sole"), F.lit("")).otherwise(F.col("body")).alias("body"),
        *[c for c in rules.columns if c not in ("make", "model", "body")],
    )


def rule_year_cuts(conformed_rules: DataFrame) -> DataFrame:
    """(make, model, cut) from each run of a rule's years: its start and its end + 1."""
    runs = year_runs(F.col("years"))
    return (
        conformed_rules.select("make", F.explode("models").alias("model"), runs.alias("_runs"))
        .select("make", "model", F.inline("_runs"))
        .select(
            "make",
            "model",
            F.explode(F.array(F.col("year_start"), F.col("year_end") + 1)).alias("cut"),
        )
        .distinct()
    )


def split_runs_at_bounds(runs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Cut each run before every cut year c with year_start < c <= year_end.

    Runs whose (make, model) has no cut are dropped. Cuts per model are few (two per rule run),
    so they are gathered per model with one aggregation and joined on (make, model).
    """
    per_model = cuts.groupBy("make", "model").agg(F.array_sort(F.collect_set("cut")).alias("_cuts"))
    other = [c for c in runs.columns if c not in ("year_start", "year_end")]
    joined = runs.join(per_model, ["make", "model"], "inner")
    inner = F.filter(
        F.col("_cuts"), lambda c: (c > F.col("year_start")) & (c <= F.col("year_end"))
    )
    starts = F.concat(F.array(F.col("year_start")), inner)
    ends = F.concat(F.transform(inner, lambda c: c - 1), F.array(F.col("year_end")))
    pieces = F.transform(
        starts, lambda s, i: F.named_struct(
            F.lit("year_start"), s, F.lit("year_end"), F.get(ends, i)
        )
    )
    return joined.select(*other, F.inline(pieces))


def pickup_spans(pickup_rules: DataFrame) -> DataFrame:
    """Keys of pickup rules with two or more runs, with their first-to-last span."""
    return (
        pickup_rules.groupBy(*PICKUP_RULE_KEY)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("year_start").alias("span_start"),
            F.max("year_end").alias("span_end"),
        )
        .filter(F.col("runs") >= 2)
    )


def pickup_size_conflicts(pickup_rules: DataFrame, pickup_atoms: DataFrame) -> DataFrame:
    """Atoms of another size inside a multi-run key's span whose bed the key's bed captures.

    Equi-join on (car, make, model, version, cab) with the year range and bed test as residual
    conditions, so Spark plans a hash or sort-merge join, never a nested loop.
    """
    spans = pickup_spans(pickup_rules)
    a = pickup_atoms.select(
        "car",
        "make",
        "model",
        "version",
        "cab",
        F.col("year").alias("atom_year"),
        F.col("bed").alias("atom_bed"),
        F.col("size").alias("atom_size"),
    )
    joined = spans.join(a, ["car", "make", "model", "version", "cab"], "inner").filter(
        (F.col("atom_year") >= F.col("span_start"))
        & (F.col("atom_year") <= F.col("span_end"))
        & (F.col("atom_size") != F.col("size"))
        & bed_matches(F.col("atom_bed"), F.col("bed"))
    )
    return joined.select(*PICKUP_RULE_KEY, "atom_year", "atom_bed", "atom_size").distinct()


def close_pickup_gaps(pickup_rules: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Multi-run keys without conflict become one first-to-last span (closed true); others stay."""
    spans = pickup_spans(pickup_rules)
    blocked = conflicts.select(*PICKUP_RULE_KEY).distinct().withColumn("_blocked", F.lit(True))
    decided = spans.join(blocked, PICKUP_RULE_KEY, "left").select(
        *PICKUP_RULE_KEY,
        "span_start",
        "span_end",
        F.coalesce(F.col("_blocked"), F.lit(False)).alias("_blocked"),
    )
    rules = pickup_rules.join(decided, PICKUP_RULE_KEY, "left")
    closable = F.col("span_start").isNotNull() & ~F.col("_blocked")
    out = rules.select(
        *PICKUP_RULE_KEY,
        F.when(closable, F.col("span_start")).otherwise(F.col("year_start")).alias("year_start"),
        F.when(closable, F.col("span_end")).otherwise(F.col("year_end")).alias("year_end"),
        closable.alias("closed"),
    )
    return out.distinct()


def gap_closing_log(pickup_rules: DataFrame, conflicts: DataFrame) -> DataFrame:
    """One 'year_gap' log row per multi-run key tried: success, or fallback with size_conflict."""
    spans = pickup_spans(pickup_rules)
    blocked = conflicts.select(*PICKUP_RULE_KEY).distinct().withColumn("_blocked", F.lit(True))
    return spans.join(blocked, PICKUP_RULE_KEY, "left").select(
        F.lit("year_gap").alias("stage"),
        *PICKUP_RULE_KEY,
        F.col("span_start").alias("year_start"),
        F.col("span_end").alias("year_end"),
        F.col("runs"),
        F.when(F.col("_blocked"), F.lit("fallback")).otherwise(F.lit("success")).alias("result"),
        F.when(F.col("_blocked"), F.lit("size_conflict")).otherwise(F.lit("")).alias("reason"),
    )
