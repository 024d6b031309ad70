"""Add-batch jobs: fold narrow add-batches into the sheet and see what they change.

An add-batch line restates one vehicle (kind, make, model, years, body, version, cab, bed,
car) with a size. Per vehicle the latest edit wins and replaces every sheet row of that
vehicle. The winner is chosen with a max over (edited_at, received_at, update_id), an
aggregate Spark combines map-side, so a vehicle edited very often never gathers its edits in
one task.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangefit.operators import conform, expand, families, runs
from rangefit.operators.conform import resolve_update_aliases as resolve
from rangefit.plans.sheet import family_dimension, sized_rows
from rangefit.session import cut_lineage, new_table_path, written
from rangefit.sources.releases import default_folder, new_release
from rangefit.sources.tables import read_table
from rangefit.streaming.updates import update_atoms
from rangefit.vocab import PICKUP

VEHICLE_KEY = ["kind", "make", "model", "years", "body", "version", "cab", "bed", "car"]
MERGED_COLUMNS = ["source", "id", *VEHICLE_KEY, "size"]
ATOM_KEY = ["kind", "make", "model", "year", "version", "body", "cab", "bed", "size"]


def resolve_update_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Add-batch lines in standard fields, one row per update_id."""
    return resolve(read_table(spark, root, "size_updates"))


def routed_updates(updates: DataFrame) -> DataFrame:
    """Distinct add-batch lines, conformed and routed as one table, with their edit times."""
    times = updates.select("update_id", "edited_at", "received_at").dropDuplicates(["update_id"])
    lines = resolve(updates).join(times, "update_id")
    return conform.route_kind(lines)


def merge_updates(sized: DataFrame, routed: DataFrame) -> DataFrame:
    """Sheet rows and winning update lines after the upsert, one layout for both."""
    winners = (
        routed.filter(F.col("size") != F.lit(""))
        .groupBy(*VEHICLE_KEY)
        .agg(F.max(F.struct("edited_at", "received_at", "update_id", "size")).alias("w"))
        .select(
            F.lit("update").alias("source"),
            F.col("w.update_id").alias("id"),
            *VEHICLE_KEY,
            F.col("w.size").alias("size"),
        )
    )
    kept = sized.join(winners.select(*VEHICLE_KEY), VEHICLE_KEY, "left_anti").select(
        F.lit("sheet").alias("source"), F.col("row_id").alias("id"), *VEHICLE_KEY, "size"
    )
    return kept.unionByName(winners)


def merged_rows(spark: SparkSession, root: str) -> DataFrame:
    return merge_updates(sized_rows(spark, root), routed_updates(read_table(spark, root, "size_updates")))


def apply_size_updates(spark: SparkSession, root: str) -> DataFrame:
    """Current sized rows: per vehicle the latest edit wins over the sheet. Delivered as a table."""
    with new_release(spark, default_folder(spark, root, "merged-sheet")) as folder:
        merged_rows(spark, root).select(*MERGED_COLUMNS).write.parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")


def as_sized(merged: DataFrame) -> DataFrame:
    """Merged rows in the layout the atom builders take (no explicit start year)."""
    return merged.select(
        F.col("id").alias("row_id"), *VEHICLE_KEY, "size", F.lit("").alias("start_year")
    )


def changed_atoms(sized: DataFrame, merged_sized: DataFrame, by_car: bool = False) -> DataFrame:
    """Atoms only after the upsert ('added') or only before it ('removed').

    With ``by_car``, a pickup fact under another car name is another fact, as it is in the rules.

    Both sides are tagged and grouped once by atom: an atom seen on one side only is a change.
    One shuffle, where two anti-joins would scan and shuffle each side twice.
    """
    key = [*ATOM_KEY, "car"] if by_car else ATOM_KEY

    def side(rows: DataFrame, after: int) -> DataFrame:
        atoms = expand.atom_rows_both(rows)
        if by_car:
            atoms = atoms.withColumn("car", F.when(F.col("kind") == F.lit(PICKUP), F.col("car")))
        return atoms.select(*key, F.lit(after).alias("_after"))

    tagged = side(sized, 0).unionByName(side(merged_sized, 1))
    sides = tagged.groupBy(*key).agg(F.min("_after").alias("_lo"), F.max("_after").alias("_hi"))
    return sides.filter(F.col("_lo") == F.col("_hi")).select(
        *ATOM_KEY, F.when(F.col("_hi") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


def atoms_changed_by_updates(spark: SparkSession, root: str) -> DataFrame:
    """Atoms the add-batches add ('added') or remove ('removed') from the sheet's facts."""
    sized = sized_rows(spark, root)
    merged = merge_updates(sized, routed_updates(read_table(spark, root, "size_updates")))
    return changed_atoms(sized, as_sized(merged))


RULE_COLUMNS = [
    "kind", "car", "make", "model", "body", "version", "cab", "bed", "size", "year_start", "year_end",
]


def lossless_both(sized: DataFrame) -> DataFrame:
    """Lossless rules of both kinds in one layout."""
    return runs.lossless_both_kinds(expand.atom_rows_both(sized)).select(*RULE_COLUMNS)


RULE_FAMILY = ["kind", "make", "family"]


def touched_families(changed: DataFrame, dim: DataFrame) -> DataFrame:
    """Families that an added or removed atom belongs to."""
    return families.with_family(changed.select("kind", "make", "model"), dim).select(*RULE_FAMILY).distinct()


def rebuilt_rules(merged_sized: DataFrame, touched: DataFrame, dim: DataFrame) -> DataFrame:
    """Rules of the touched families with their family; only their merged rows are expanded again."""
    models = F.when(F.col("kind") == F.lit(PICKUP), F.array("model_cell")).otherwise(
        expand.model_tokens(F.col("model_cell"))
    )
    by_model = merged_sized.withColumnRenamed("model", "model_cell").withColumn("model", F.explode(models))
    rows = families.with_family(by_model, dim).join(touched, RULE_FAMILY, "left_semi")
    sized = rows.select(
        "row_id", "kind", "make", F.col("model_cell").alias("model"), "years", "body", "version",
        "cab", "bed", "car", "size", "start_year",
    ).distinct()
    rules = families.with_family(lossless_both(sized), dim)
    return rules.join(touched, RULE_FAMILY, "left_semi").select("family", *RULE_COLUMNS)


def upsert_rules(rules: DataFrame, touched: DataFrame, path: str) -> None:
    """Replace the touched families' rules in the rule table at ``path``; others stay as they are.

    The table only grows: each upsert adds its families' rules under its time, and
    ``current_rules`` reads each family's latest. A family left without rules gets a row without a
    size. Repeating an upsert, also after a stop, changes nothing for readers.
    """
    empty = touched.join(rules, RULE_FAMILY, "left_anti")
    both = rules.unionByName(empty, allowMissingColumns=True)
    both.withColumn("upserted", F.lit(time.time_ns())).write.mode("append").parquet(path)


def current_rules(spark: SparkSession, path: str) -> DataFrame:
    """The rule table at ``path``: per family, the rules of its latest upsert."""
    rows = spark.read.parquet(path)
    latest = rows.groupBy(*RULE_FAMILY).agg(F.max("upserted").alias("upserted"))
    now = rows.join(latest, [*RULE_FAMILY, "upserted"], "left_semi")
    return now.where(F.col("size").isNotNull()).select(*RULE_COLUMNS)


def start_rule_table(sized: DataFrame, dim: DataFrame, path: str) -> None:
    """Put the lossless rules of a sheet into the rule table at ``path``."""
    rules = families.with_family(lossless_both(sized), dim).select("family", *RULE_COLUMNS)
    upsert_rules(rules, rules.select(*RULE_FAMILY).distinct(), path)


def refresh_rule_table(sized: DataFrame, merged: DataFrame, dim: DataFrame, path: str) -> None:
    """Bring the rule table of ``sized`` to the state of ``merged``, redoing only touched families."""
    changed = changed_atoms(sized, merged, by_car=True)
    touched = written(touched_families(changed, dim), "touched-families")
    upsert_rules(rebuilt_rules(merged, touched, dim), touched, path)


def refresh_lossless_rules(spark: SparkSession, root: str) -> DataFrame:
    """Lossless rules of both kinds after the add-batches: a rule table whose touched families are redone.

    The sized sheet and the merged rows feed several branches, so both are cut from their lineage.
    """
    dim = family_dimension(spark, root)
    sized = cut_lineage(sized_rows(spark, root))
    merged = cut_lineage(
        as_sized(merge_updates(sized, routed_updates(read_table(spark, root, "size_updates"))))
    )
    table = new_table_path(spark, "rule-table")
    start_rule_table(sized, dim, table)
    refresh_rule_table(sized, merged, dim, table)
    return current_rules(spark, table)


def atom_size_history(spark: SparkSession, root: str) -> DataFrame:
    """Per atom key, the size changes the add-batches made in edit order."""
    from rangefit.streaming.updates import update_atoms

    atoms = update_atoms(read_table(spark, root, "size_updates"))
    return size_history(atoms)


def size_history(update_atoms: DataFrame) -> DataFrame:
    """Rows where an atom key's size differs from its previous edit's, numbered from 1."""
    from pyspark.sql import Window

    key = ["kind", "make", "model", "year", "version", "body", "cab", "bed"]
    order = Window.partitionBy(*key).orderBy("edited_at", "received_at", "update_id", "size")
    marked = update_atoms.withColumn("previous_size", F.lag("size").over(order))
    changes = marked.filter(F.col("previous_size").isNull() | (F.col("previous_size") != F.col("size")))
    numbered = changes.withColumn(
        "seq",
        F.row_number().over(
            Window.partitionBy(*key).orderBy("edited_at", "received_at", "update_id", "size")
        ).cast("int"),
    )
    return numbered.select(*key, "seq", "size", "previous_size", "update_id", "edited_at")


def sizes_at_month_ends(lines: DataFrame, year: int) -> DataFrame:
    """Per month and atom key: the size known by the month's end, and the one edited by then.

    ``lines`` are the atoms of add-batch lines with their times in UTC. Of the lines received (or
    edited) before the end, the latest edit wins. One aggregation that Spark combines before the
    shuffle finds all winners, so a key edited very often never gathers its edits.
    """
    ends = [F.to_timestamp(F.lit(f"{year + m // 12}-{m % 12 + 1:02}-01 00:00:00+00:00")) for m in range(1, 13)]
    edit = F.struct("edited_at", "received_at", "update_id", "size")

    def winner(time: str, end: Column) -> Column:
        return F.max(F.when(F.col(time) < end, edit))["size"]

    months = [
        F.struct(
            F.lit(f"{year}-{m:02}").alias("month"),
            winner("received_at", end).alias("known_size"),
            winner("edited_at", end).alias("edited_size"),
        )
        for m, end in enumerate(ends, 1)
    ]
    key = ATOM_KEY[:-1]
    found = lines.groupBy(*key).agg(F.array(*months).alias("months"))
    found = found.select(*key, F.inline("months"))
    return found.where("known_size is not null or edited_size is not null").select(
        "month", *key, "known_size", "edited_size"
    )


def month_end_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size of every updated fact at each month end of 2026, as known then and as edited by then."""
    return sizes_at_month_ends(update_atoms(read_table(spark, root, "size_updates")), 2026)
