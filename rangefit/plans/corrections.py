"""Jobs that help to correct the tables: misspelt names, wrong rules, and what decides a size."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangefit.functions.text import clean
from rangefit.operators import expand
from rangefit.operators.runs import lossless_runs, render_years
from rangefit.plans import adapter, audit
from rangefit.plans.sheet import sized_rows
from rangefit.session import written
from rangefit.sources.releases import default_folder, new_release
from rangefit.sources.sinks import write_tsv
from rangefit.sources.tables import read_table
from rangefit.vocab import NON_PICKUP, PICKUP


def nearest_names(rejects: DataFrame, facts: DataFrame) -> DataFrame:
    """Per distinct rejected name, the catalog name of its make with the fewest edits to it.

    ``rejects`` holds stage, make and model, ``facts`` the lower-cased catalogs. Names that the catalog has
    are matched by equality; only the others are compared with the names of their make.
    """
    place = ["stage", "make"]
    names = rejects.groupBy("stage", F.lower("make").alias("make"), F.lower("model").alias("model"))
    names = written(names.agg(F.count(F.lit(1)).alias("rejects")), "rejected-names")
    known = facts.select(F.col("source").alias("stage"), "make", F.col("model").alias("nearest")).distinct()
    # written out, the names have a known size, by which Spark decides how to join them
    known = written(known, "catalog-names")
    known_too = known.withColumn("distance", F.lit(0))
    right = names.join(known_too, (names.model == known_too.nearest) & (names.make == known_too.make) & (names.stage == known_too.stage))
    right = right.select(*[names[c] for c in names.columns], "nearest", "distance")
    other = names.join(right.select(*place, "model"), [*place, "model"], "left_anti").join(known, place, "left")
    edits = F.struct(F.levenshtein("model", "nearest").alias("distance"), "nearest")
    best = other.groupBy(*place, "model", "rejects").agg(F.min(F.when(F.col("nearest").isNotNull(), edits)).alias("best"))
    return right.unionByName(best.select(*place, "model", "rejects", "best.nearest", "best.distance"))


def nearest_catalog_names(spark: SparkSession, root: str) -> DataFrame:
    """For each name that the adapter rejects, the most similar name in the catalog that lacks it."""
    return nearest_names(adapter.adapter_rejects(spark, root), adapter.catalog_facts(spark, root))


SIZE_COLUMNS = ["make", "model", "years", "body", "version", "cab", "bed"]


#: Distinct rows of the sheet in one task of ``deciding_columns``, each counted for up to 64 sets.
ROWS_A_TASK = 20_000


def _pairs(n: str) -> Column:
    return (F.col(n) * (F.col(n) - 1) / 2).cast("decimal(38, 0)")


def _equal_pairs(counted: DataFrame, lead: str, others: list[str], decided: str, bits: dict[str, int]) -> DataFrame:
    """Pairs of rows equal in each set that holds ``lead`` and any of the others, and of those equal in ``decided``.

    Rows equal in such a set are equal in ``lead``. So they are shuffled by it once, as they are, and
    the sets are formed and counted where the rows lie.
    """
    always = sum(bits.values()) - sum(bits[c] for c in (lead, *others))
    sets = [always + sum(bits[c] for c in out) for k in range(len(others) + 1) for out in combinations(others, k)]
    near = counted.repartition(counted.count() // ROWS_A_TASK + 1, lead)
    cells = near.withColumn("left_out", F.explode(F.array(*map(F.lit, sets)))).select(
        lead,
        "left_out",
        *[F.when(F.col("left_out").bitwiseAND(F.lit(bits[c])) == 0, F.col(c)).alias(c) for c in others],
        decided,
        "n",
    )
    key = [lead, "left_out", *others]
    cells = cells.groupBy(*key, decided).agg(F.sum("n").cast("decimal(19, 0)").alias("n"))
    groups = cells.groupBy(*key).agg(
        F.sum("n").cast("decimal(19, 0)").alias("rows"), F.sum(_pairs("n")).cast("decimal(38, 0)").alias("same")
    )
    return groups.groupBy("left_out").agg(
        F.sum(_pairs("rows")).cast("bigint").alias("pairs"), F.sum("same").cast("bigint").alias("same_size")
    )


def deciding_columns(rows: DataFrame, columns: list[str], decided: str) -> DataFrame:
    """For every set of the columns: of the pairs of rows equal in them, how many are equal in ``decided``.

    ``share`` is their share, null without pairs; ``minimal`` tells whether every set with one
    column less has a lower share. Rows are counted per distinct combination first. The column with
    most values leads: all sets that hold it are counted, then it is dropped and the next one leads,
    over far fewer distinct rows.
    """
    counted = written(rows.groupBy(*columns, decided).agg(F.count(F.lit(1)).alias("n")), "distinct-rows")
    # a column that isn't in a set has its bit in ``left_out``
    bits = {c: 1 << (len(columns) - k) for k, c in enumerate(columns)}
    values = counted.agg(*[F.approx_count_distinct(c) for c in columns]).first()
    leads = [c for _, c in sorted(zip(values, columns, strict=True), key=lambda x: -x[0])]
    totals = []
    for k, lead in enumerate(leads):
        others = leads[k + 1 :]
        totals.append(_equal_pairs(counted, lead, others, decided, bits))
        if others:
            counted = written(counted.groupBy(*others, decided).agg(F.sum("n").alias("n")), "distinct-rows")
    total = reduce(DataFrame.unionByName, totals)
    total = written(total, "column-sets")
    smaller = F.explode(
        F.filter(F.transform(F.array(*map(F.lit, bits.values())), lambda b: F.col("left_out") + b), lambda x: x < sum(bits.values()))
    )
    below = total.select("left_out", "pairs", "same_size", smaller.alias("less")).where(
        F.col("left_out").bitwiseAND(F.col("less")) == F.col("left_out")
    )
    less = total.select(F.col("left_out").alias("less"), F.col("pairs").alias("p"), F.col("same_size").alias("s"))
    exact = [F.col(c).cast("decimal(19, 0)") for c in ("s", "pairs", "same_size", "p")]
    worse = below.join(less, "less").groupBy("left_out").agg(F.bool_and(exact[0] * exact[1] < exact[2] * exact[3]).alias("adds"))
    names = [F.when(F.col("left_out").bitwiseAND(F.lit(b)) == 0, c) for c, b in bits.items()]
    share = F.when(F.col("pairs") > 0, F.col("same_size") / F.col("pairs"))
    return total.join(worse, "left_out", "left").select(
        F.concat_ws("+", *names).alias("column_set"),
        "pairs",
        "same_size",
        share.alias("share"),
        (share.isNotNull() & F.coalesce("adds", F.lit(True))).alias("minimal"),
    )


def size_deciding_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the size sheet decide the size: for every set, how often equal rows agree on it."""
    return deciding_columns(sized_rows(spark, root), SIZE_COLUMNS, "size")


FACT = ["kind", "make", "model", "year", "version", "body", "cab", "bed", "size"]


def kept_rules(statuses: DataFrame, captured: DataFrame) -> DataFrame:
    """rule_id of the rules that size all their facts rightly and share none with another such rule."""
    right = statuses.where("status = 'right'").select("rule_id")
    theirs = captured.join(right, "rule_id")
    shared = theirs.groupBy(*FACT).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return right.join(theirs.join(shared, FACT, "left_semi").select("rule_id").distinct(), "rule_id", "left_anti")


def repair_rule_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The rule table, corrected: rules that are right stay, exact rules take over all other facts.

    The result and the dropped rules with their status are delivered as TSV.
    """
    blank = F.lit("")
    facts = written(expand.atoms_of_both_kinds(sized_rows(spark, root)).select(*FACT).distinct(), "facts")
    plain = audit.match_non_pickup_atoms(spark, root).select(
        "rule_id", F.lit(NON_PICKUP).alias("kind"), *audit.NON_PICKUP_ATOM, blank.alias("cab"), blank.alias("bed")
    )
    pickup = audit.match_pickup_atoms_audit(spark, root).select(
        "rule_id", F.lit(PICKUP).alias("kind"), *audit.PICKUP_ATOM[1:], blank.alias("body")
    )
    captured = written(plain.unionByName(pickup).select("rule_id", *FACT).distinct(), "captured-facts")
    sheet = read_table(spark, root, "rule_sheets")
    cells = ["kind", "make", "model", "year", "version", "const", "cab", "bed", "backsize"]
    sheet = sheet.select("rule_id", "sheet", *[clean(c).alias(c) for c in cells])
    rules = sheet.select("rule_id", "sheet", F.col("backsize").alias("size"))
    statuses = written(audit.scorecard_of(rules, captured.select("rule_id", "size")), "rule-statuses")
    kept = written(kept_rules(statuses, captured), "kept-rules")
    rest = facts.join(captured.join(kept, "rule_id", "left_semi"), FACT, "left_anti")
    new = lossless_runs(rest, [c for c in FACT if c != "year"]).select(
        F.lit(None).cast("bigint").alias("rule_id"), "kind", "make", "model",
        render_years(F.col("year_start"), F.col("year_end")).alias("year"),
        "version", F.col("body").alias("const"), "cab", "bed", F.col("size").alias("backsize"),
    )
    result = written(sheet.join(kept, "rule_id", "left_semi").select("rule_id", *cells).unionByName(new), "repaired-rules")
    dropped = sheet.join(kept, "rule_id", "left_anti").join(statuses.select("rule_id", "status"), "rule_id")
    with new_release(spark, default_folder(spark, root, "repaired-rules")) as folder:
        write_tsv(result, f"{folder}/rules", ["make", "model", "year", "rule_id"])
        write_tsv(dropped, f"{folder}/dropped", ["rule_id"])
    return result
