"""Audit jobs: check a hand-kept rule table against every fact of the size sheet.

The audit answers, for each atom line of the delivered atom table, how many rules capture it
and whether exactly one rule of its own size does. Matching is an equi-join on
(make, model, year) after exploding each rule's models and years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangefit.functions.text import clean
from rangefit.operators import match
from rangefit.operators.conform import conform_atom_sheet
from rangefit.operators.conform import conform_rule_sheet as conform_rules
from rangefit.operators.runs import lossless_non_pickup_rules, rule_year_cuts, split_runs_at_bounds
from rangefit.operators import expand
from rangefit.operators.report import with_line_numbers
from rangefit.plans.sheet import atom_order, atoms_with_kind, delivered_atoms, sized_rows
from rangefit.session import written
from rangefit.sources.releases import default_folder, new_release
from rangefit.sources.sinks import write_tsv
from rangefit.sources.tables import read_sheet_tsv, read_table
from rangefit.vocab import NON_PICKUP, PICKUP

NON_PICKUP_ATOM = ["make", "model", "year", "body", "version", "size"]
PICKUP_ATOM = ["car", "make", "model", "year", "version", "cab", "bed", "size"]


def conformed_rules(spark: SparkSession, root: str) -> DataFrame:
    return conform_rules(read_table(spark, root, "rule_sheets"))


def conform_rule_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The rule table with cleaned text and parsed year, model, body and cab sets."""
    return conformed_rules(spark, root)


def match_non_pickup_atoms(spark: SparkSession, root: str) -> DataFrame:
    """All (non-pickup atom, rule) pairs under the non-pickup matcher."""
    atoms = expand.non_pickup_atoms(sized_rows(spark, root)).select(*NON_PICKUP_ATOM)
    pairs = match.match_non_pickup(atoms, conformed_rules(spark, root))
    return pairs.select(*NON_PICKUP_ATOM, "rule_id", "rule_size")


def _match_pickup(spark: SparkSession, root: str, strict: bool) -> DataFrame:
    atoms = expand.pickup_atoms(sized_rows(spark, root))
    pairs = match.match_pickup(atoms, conformed_rules(spark, root), strict=strict)
    return pairs.select(*PICKUP_ATOM, "rule_id", "rule_size")


def match_pickup_atoms_strict(spark: SparkSession, root: str) -> DataFrame:
    """All (pickup atom, rule) pairs under the strict matcher used to validate merges."""
    return _match_pickup(spark, root, strict=True)


def match_pickup_atoms_audit(spark: SparkSession, root: str) -> DataFrame:
    """All (pickup atom, rule) pairs under the audit's lenient pickup matcher."""
    return _match_pickup(spark, root, strict=False)


def scorecard_of(rules: DataFrame, captured: DataFrame) -> DataFrame:
    """Per rule(rule_id, sheet, size): how its captured facts(rule_id, size) are sized."""
    by_size = captured.groupBy("rule_id", F.col("size").alias("found")).agg(F.count(F.lit(1)).alias("n"))
    own = rules.join(by_size, "rule_id", "left").groupBy("rule_id", "sheet", "size").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("atoms"),
        F.coalesce(F.sum(F.when(F.col("found") == F.col("size"), F.col("n"))), F.lit(0)).alias("same_size"),
        F.min(F.when(F.col("n").isNotNull(), F.struct((-F.col("n")).alias("n"), "found"))).alias("main"),
    )
    status = (
        F.when(F.col("atoms") == 0, "unused")
        .when(F.col("atoms") == F.col("same_size"), "right")
        .when(F.col("same_size") == 0, "wrong")
        .otherwise("mixed")
    )
    return own.select(
        "rule_id", "sheet", "atoms", "same_size", status.alias("status"), F.col("main.found").alias("main_size")
    )


def rule_sheet_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per rule of the rule table: facts captured, facts sized rightly, and their commonest size."""
    non_pickup = match_non_pickup_atoms(spark, root).select("rule_id", *NON_PICKUP_ATOM).distinct()
    pickup = match_pickup_atoms_audit(spark, root).select("rule_id", *PICKUP_ATOM[1:]).distinct()
    captured = non_pickup.select("rule_id", "size").unionByName(pickup.select("rule_id", "size"))
    rules = read_table(spark, root, "rule_sheets").select("rule_id", "sheet", clean("backsize").alias("size"))
    return scorecard_of(rules, captured)


def atoms_in_rule_scope(spark: SparkSession, root: str) -> DataFrame:
    """Non-pickup atoms captured by at least one rule, with how many rules and same-size rules."""
    atoms = expand.non_pickup_atoms(sized_rows(spark, root))
    return match.atoms_in_scope(atoms, conformed_rules(spark, root))


def _is_pickup_line() -> F.Column:
    return (F.col("cab") != F.lit("")) | (F.col("bed") != F.lit(""))


def _verdicts_of_both_classes(atoms: DataFrame, rules: DataFrame) -> DataFrame:
    """The hits of each distinct atom; one with a cab or bed is matched as a pickup."""
    distinct = atoms.select(*match.AUDIT_ATOM_KEY).distinct()
    return match.atom_verdicts(distinct.filter(~_is_pickup_line()), rules, pickup=False).unionByName(
        match.atom_verdicts(distinct.filter(_is_pickup_line()), rules, pickup=True)
    )


def judged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every atom line of the delivered atom table with its audit verdict and line number.

    Verdicts are computed once per distinct atom (lines repeating an atom share it), joined back
    onto the atom rows, and only then numbered in delivery order, so the atom table is built and
    sorted once for both audit classes.
    """
    rules = conformed_rules(spark, root)
    atoms = atoms_with_kind(spark, root)
    verdicts = _verdicts_of_both_classes(atoms, rules)
    return with_line_numbers(match.with_verdicts(atoms, verdicts), atom_order())


def write_audit(audit: DataFrame, path: str) -> None:
    """Write the check dataset as headered TSV in line order."""
    write_tsv(audit, path, order_by=["line_no"])


def _audit_of_class(spark: SparkSession, root: str, pickup: bool) -> DataFrame:
    """Number all lines, then judge and deliver those of one class."""
    lines = delivered_atoms(atoms_with_kind(spark, root))
    lines = lines.filter(_is_pickup_line() if pickup else ~_is_pickup_line())
    verdicts = match.atom_verdicts(lines, conformed_rules(spark, root), pickup)
    checked = written(match.with_verdicts(lines, verdicts), "checked-lines")
    job = "pickup-check" if pickup else "non-pickup-check"
    with new_release(spark, default_folder(spark, root, job)) as folder:
        write_audit(checked, f"{folder}/check")
    return checked.select("line_no", "hits", "verdict", "rule_ids", "sizes")


def audit_non_pickup_rules(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per atom line with blank cab and bed under the non-pickup matcher, written as TSV too."""
    return _audit_of_class(spark, root, pickup=False)


def audit_pickup_rules(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per atom line with a cab or bed under the audit's pickup matcher, written as TSV too."""
    return _audit_of_class(spark, root, pickup=True)


def audit_verdict_summary(spark: SparkSession, root: str) -> DataFrame:
    """Atom lines per (kind, make, verdict).

    Lines that repeat one atom share its verdict, so this counts lines per distinct atom and
    never needs the line numbering sort.
    """
    rules = conformed_rules(spark, root)
    counted = atoms_with_kind(spark, root).groupBy(*match.AUDIT_ATOM_KEY).agg(
        F.count(F.lit(1)).alias("_lines")
    )
    parts = []
    for kind, pickup in ((NON_PICKUP, False), (PICKUP, True)):
        mine = counted.filter(_is_pickup_line() if pickup else ~_is_pickup_line())
        judged = match.with_verdicts(mine, match.atom_verdicts(mine, rules, pickup))
        parts.append(judged.select(F.lit(kind).alias("kind"), "make", "verdict", "_lines"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("kind", "make", "verdict").agg(F.sum("_lines").cast("bigint").alias("atoms"))


def rule_sheet_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of rules of different size capturing a common atom, with the shared atom count.

    Atoms are first grouped by the exact set of rules capturing them, so a pair is emitted
    once per distinct rule set (weighted by its atoms) rather than once per atom.
    """
    pairs = match_non_pickup_atoms(spark, root)
    per_atom = pairs.groupBy(*NON_PICKUP_ATOM).agg(
        F.array_sort(F.collect_set(F.struct("rule_id", "rule_size"))).alias("hits")
    ).filter(F.size("hits") >= 2)
    per_set = per_atom.groupBy("hits").agg(F.count(F.lit(1)).alias("n"))
    a = per_set.select("hits", "n", F.posexplode("hits").alias("at", "a"))
    later = F.slice("hits", F.col("at") + 2, F.size("hits"))
    pairs = a.select("n", "a", F.explode(later).alias("b")).filter(F.col("a.rule_size") != F.col("b.rule_size"))
    return pairs.groupBy(
        F.col("a.rule_id").alias("rule_a"), F.col("b.rule_id").alias("rule_b")
    ).agg(F.sum("n").cast("bigint").alias("shared"))


def split_runs_at_rule_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Lossless non-pickup runs cut at every start and end + 1 of the rule table's rules."""
    runs = lossless_non_pickup_rules(expand.non_pickup_atom_rows(sized_rows(spark, root)))
    rules = conformed_rules(spark, root).filter(
        (F.size("cabs") == 0) & (F.col("bed") == F.lit(""))
    )
    return split_runs_at_bounds(runs, rule_year_cuts(rules)).select(
        "make", "model", "body", "version", "size", "year_start", "year_end"
    )


def audit_rule_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Whole audit: one verdict row per atom line with the atom's columns, written as TSV too."""
    checked = judged_lines(spark, root).select(
        "line_no", "hits", "verdict", "rule_ids", "sizes", "kind", *match.AUDIT_ATOM_KEY
    )
    with new_release(spark, default_folder(spark, root, "check")) as folder:
        write_tsv(checked, f"{folder}/check")
    return checked


def audit_files(
    spark: SparkSession, atoms_path: str, rules_path: str, out: str, encoding: str = "utf-8"
) -> DataFrame:
    """Check a delivered atom file against a rule file, and write the check file under ``out``.

    Both are headered tab-separated text; a folder of such files counts as one. Returns per line of
    the atom file its verdict and the lines of the rules that capture it, by their number in the rule file.
    """
    sheets = [read_sheet_tsv(spark, path, encoding, line_numbers=True) for path in (atoms_path, rules_path)]
    atoms = conform_atom_sheet(sheets[0])
    rules = written(conform_rules(sheets[1].withColumnRenamed("line_no", "rule_id")), "conformed-rules")
    checked = written(match.with_verdicts(atoms, _verdicts_of_both_classes(atoms, rules)), "checked-lines")
    checked = checked.withColumnRenamed("rule_ids", "rule_lines")
    with new_release(spark, out) as folder:
        write_audit(checked, f"{folder}/check")
    return checked.select("line_no", "hits", "verdict", "rule_lines")
