"""Which rules capture which atoms: the matchers behind merge validation and the audit.

A rule captures an atom of the same make when the atom's year is among the rule's years and
its model is the rule's whole model text or one of its '/' pieces; bodies, versions, cabs and
beds then decide. Rules are exploded to (make, model, year) first, so every matcher is an
equi-join with a small residual condition and never a nested loop over all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangefit.functions.beds import bed_matches
from rangefit.functions.versions import version_matches, version_tokens
from rangefit.operators.expand import explode_into



def rule_keys(conformed_rules: DataFrame) -> DataFrame:
    """One row per (rule, model, year) of a conformed rule table, with the rule's scope columns.

    A rule names a handful of models and years, so this multiplies the rule table by a small
    constant and turns matching into a join on (make, model, year).
    """
    rules = conformed_rules.select(
        "rule_id",
        "make",
        "models",
        "years",
        F.col("version").alias("rule_version"),
        version_tokens(F.col("version")).alias("rule_tokens"),
        "bodies",
        "cabs",
        F.col("bed").alias("rule_bed"),
        F.col("size").alias("rule_size"),
    )
    return (
        rules.transform(lambda d: explode_into(d, "model", "models"))
        .transform(lambda d: explode_into(d, "year", "years"))
        .drop("models", "years")
    )


def non_pickup_rules(conformed_rules: DataFrame) -> DataFrame:
    """Rules the non-pickup matcher uses: blank cab, blank bed and a non-blank size."""
    return conformed_rules.filter(
        (F.size("cabs") == 0) & (F.col("bed") == F.lit("")) & (F.col("size") != F.lit(""))
    )


def pickup_rules(conformed_rules: DataFrame, with_blank_size: bool) -> DataFrame:
    """Rules the pickup matchers use: a non-blank cab or bed; blank sizes only when asked."""
    rules = conformed_rules.filter((F.size("cabs") > 0) | (F.col("bed") != F.lit("")))
    return rules if with_blank_size else rules.filter(F.col("size") != F.lit(""))


def _by_model_and_year(atoms: DataFrame, conformed_rules: DataFrame) -> DataFrame:
    """Atoms with the rules of their make, model and year; version texts are read before the join.

    A small rule file gives many rows here, one per model and year with all the rule's texts. Spark
    goes by the file's size and would gather them on the driver to broadcast them, so both sides are
    shuffled instead.
    """
    read = atoms.withColumn("atom_tokens", version_tokens("version"))
    return read.join(rule_keys(conformed_rules).hint("merge"), ["make", "model", "year"])


def _version_ok() -> Column:
    return version_matches(
        F.col("rule_version"), F.col("rule_tokens"), F.col("version"), F.col("atom_tokens")
    )


def match_non_pickup(atoms: DataFrame, conformed_rules: DataFrame) -> DataFrame:
    """All (atom, rule) pairs under the non-pickup condition; sizes returned, not compared.

    Atoms need make, model, year, body and version. A rule with no bodies captures every body.
    """
    joined = _by_model_and_year(atoms, non_pickup_rules(conformed_rules))
    body_ok = (F.size("bodies") == 0) | F.array_contains("bodies", F.col("body"))
    return joined.filter(body_ok & _version_ok()).drop(
        "rule_version", "rule_tokens", "atom_tokens", "bodies", "cabs", "rule_bed"
    )


def match_pickup(atoms: DataFrame, conformed_rules: DataFrame, strict: bool) -> DataFrame:
    """All (pickup atom, rule) pairs under the strict (merge) or the audit matcher.

    Strict: the atom's cab must be among the rule's cabs and beds must pass the bed test, a
    blank matching only a blank. Audit: a blank atom cab or bed matches any rule, rules with a
    blank size count, and a blank body on either side, or atom body '*', matches any body.
    """
    return match_cabs_and_beds(
        atoms, pickup_rules(conformed_rules, with_blank_size=not strict), strict
    )


def match_cabs_and_beds(atoms: DataFrame, conformed_rules: DataFrame, strict: bool) -> DataFrame:
    """``match_pickup`` for rules known to be pickup rules, even with a blank cab and bed."""
    joined = _by_model_and_year(atoms, conformed_rules)
    cab, bed = F.col("cab"), F.col("bed")
    if strict:
        cab_ok = F.array_contains("cabs", cab) | ((cab == F.lit("")) & (F.size("cabs") == 0))
        bed_ok = bed_matches(bed, F.col("rule_bed"))
        cond = cab_ok & bed_ok
    else:
        cab_ok = (cab == F.lit("")) | F.array_contains("cabs", cab)
        bed_ok = (bed == F.lit("")) | bed_matches(bed, F.col("rule_bed"))
        body = F.col("body") if "body" in atoms.columns else F.lit("")
        body_ok = (
            (body == F.lit(""))
            | (body == F.lit("*"))
            | (F.size("bodies") == 0)
            | F.array_contains("bodies", body)
        )
        cond = cab_ok & bed_ok & body_ok
    return joined.filter(cond & _version_ok()).drop(
        "rule_version", "rule_tokens", "atom_tokens", "bodies", "cabs", "rule_bed"
    )


def atoms_in_scope(atoms: DataFrame, conformed_rules: DataFrame) -> DataFrame:
    """Distinct non-pickup atoms captured by at least one rule, with rule counts."""
    key = ["make", "model", "year", "body", "version", "size"]
    pairs = match_non_pickup(atoms.select(*key).distinct(), conformed_rules)
    return pairs.groupBy(*key).agg(
        F.count_distinct("rule_id").alias("n_rules"),
        F.count_distinct(F.when(F.col("rule_size") == F.col("size"), F.col("rule_id"))).alias(
            "n_same_size"
        ),
    )


def verdict(hits: Column, same_size_hits: Column) -> Column:
    """MISS without hits; OK for one hit of the atom's size; SIZE_MISMATCH if none has it; else MULTI."""
    return (
        F.when(hits == 0, F.lit("MISS"))
        .when((hits == 1) & (same_size_hits == 1), F.lit("OK"))
        .when(same_size_hits == 0, F.lit("SIZE_MISMATCH"))
        .otherwise(F.lit("MULTI"))
    )


AUDIT_ATOM_KEY = ["make", "model", "year", "version", "body", "cab", "bed", "size"]


def atom_verdicts(atoms: DataFrame, conformed_rules: DataFrame, pickup: bool) -> DataFrame:
    """Hit rule_ids, hit sizes and the count of same-size hits per distinct atom that has a hit."""
    atoms = atoms.select(*AUDIT_ATOM_KEY).distinct()
    if pickup:
        pairs = match_pickup(atoms, conformed_rules, strict=False)
    else:
        pairs = match_non_pickup(atoms, conformed_rules)
    return pairs.groupBy(*AUDIT_ATOM_KEY).agg(
        F.array_sort(F.collect_set("rule_id")).alias("rule_ids"),
        F.array_sort(F.collect_set("rule_size")).alias("sizes"),
        F.count_distinct(F.when(F.col("rule_size") == F.col("size"), F.col("rule_id"))).alias(
            "same_size"
        ),
    )


def with_verdicts(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Attach hits, verdict, rule_ids and sizes to atom lines; lines without hits are MISS."""
    joined = lines.join(verdicts, AUDIT_ATOM_KEY, "left")
    rule_ids = F.coalesce(F.col("rule_ids"), F.array().cast("array<bigint>"))
    hits = F.size(rule_ids).cast("bigint")
    return joined.select(
        *[c for c in lines.columns],
        hits.alias("hits"),
        verdict(hits, F.coalesce(F.col("same_size"), F.lit(0))).alias("verdict"),
        rule_ids.alias("rule_ids"),
        F.coalesce(F.col("sizes"), F.array().cast("array<string>")).alias("sizes"),
    )
