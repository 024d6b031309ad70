"""Staged pickup compression: close year gaps, then unite beds, never across versions, cabs or models.

Both stages are all-or-nothing per key and refuse a change when an atom of another size lies
inside the new span (same car, make, model, version and cab, a year inside the span and a bed
the new rule's bed captures). Both stages are joins and aggregations; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangefit.functions.beds import bed_envelope, bed_matches
from rangefit.functions.text import natural_sorted
from rangefit.operators import expand, runs
from rangefit.plans.sheet import sized_rows

BED_KEY = ["car", "make", "model", "version", "cab", "size"]
RULE = ["car", "make", "model", "version", "cab", "bed", "size", "year_start", "year_end"]


def bed_groups(rules: DataFrame) -> DataFrame:
    """Keys with several beds, with their year hull and the envelope of their beds."""
    return (
        rules.groupBy(*BED_KEY)
        .agg(
            F.count_distinct("bed").alias("beds"),
            F.min("year_start").alias("span_start"),
            F.max("year_end").alias("span_end"),
            natural_sorted(F.collect_set("bed")).alias("_beds"),
        )
        .filter(F.col("beds") >= 2)
        .withColumn("envelope", bed_envelope(F.col("_beds")))
        .drop("_beds")
    )


def bed_conflicts(groups: DataFrame, atoms: DataFrame) -> DataFrame:
    """Keys whose merged rule would capture an atom of another size."""
    a = atoms.select(
        "car", "make", "model", "version", "cab",
        F.col("year").alias("_y"), F.col("bed").alias("_bed"), F.col("size").alias("_size"),
    )
    hit = groups.join(a, ["car", "make", "model", "version", "cab"]).filter(
        (F.col("_y") >= F.col("span_start"))
        & (F.col("_y") <= F.col("span_end"))
        & (F.col("_size") != F.col("size"))
        & bed_matches(F.col("_bed"), F.col("envelope"))
    )
    return hit.select(*BED_KEY).distinct().withColumn("_blocked", F.lit(True))


def merge_pickup_beds(rules: DataFrame, atoms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unite a key's several beds into one rule over the year hull and bed envelope, unless blocked.

    Returns the rules and one 'bed_merge' log row per key tried.
    """
    groups = bed_groups(rules)
    decided = groups.join(bed_conflicts(groups, atoms), BED_KEY, "left").withColumn(
        "_blocked", F.coalesce("_blocked", F.lit(False))
    )
    merged = decided.filter(~F.col("_blocked")).select(
        *BED_KEY[:5],
        F.col("envelope").alias("bed"),
        "size",
        F.col("span_start").alias("year_start"),
        F.col("span_end").alias("year_end"),
    )
    kept = rules.join(decided.filter(~F.col("_blocked")).select(*BED_KEY), BED_KEY, "left_anti")
    out = kept.select(*RULE).unionByName(merged.select(*RULE))
    log = decided.select(
        F.lit("bed_merge").alias("stage"),
        *BED_KEY,
        F.col("envelope").alias("bed"),
        F.col("span_start").alias("year_start"),
        F.col("span_end").alias("year_end"),
        F.col("beds").alias("inputs"),
        F.when(F.col("_blocked"), F.lit("fallback")).otherwise(F.lit("success")).alias("result"),
        F.when(F.col("_blocked"), F.lit("size_conflict")).otherwise(F.lit("")).alias("reason"),
    )
    return out, log


def staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    sized = sized_rows(spark, root)
    atoms = expand.pickup_atoms(sized)
    lossless = runs.lossless_pickup_rules(expand.pickup_atom_rows(sized))
    conflicts = runs.pickup_size_conflicts(lossless, atoms)
    closed = runs.close_pickup_gaps(lossless, conflicts).select(*RULE)
    gap_log = runs.gap_closing_log(lossless, conflicts).select(
        "stage", *BED_KEY[:5], "bed", "size", "year_start", "year_end",
        F.col("runs").alias("inputs"), "result", "reason",
    )
    rules, bed_log = merge_pickup_beds(closed, atoms)
    return rules, gap_log.unionByName(bed_log.select(*gap_log.columns))


def merge_pickup_beds_job(spark: SparkSession, root: str) -> DataFrame:
    """Pickup rules after gap closing and bed merging."""
    return staged(spark, root)[0]


def compress_pickup_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged pickup compression: its rules and its log in one table, tagged by row_type."""
    rules, log = staged(spark, root)
    blank = F.lit(None)
    r = rules.select(
        F.lit("rule").alias("row_type"), blank.cast("string").alias("stage"), *RULE,
        blank.cast("bigint").alias("inputs"), blank.cast("string").alias("result"),
        blank.cast("string").alias("reason"),
    )
    g = log.select(F.lit("log").alias("row_type"), "stage", *RULE, F.col("inputs").cast("bigint"), "result", "reason")
    return r.unionByName(g)
