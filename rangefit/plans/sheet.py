"""Jobs over the size sheet: cleaning, routing, expansion and lossless compression.

Every job takes a SparkSession and the folder holding the Parquet tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangefit.functions.text import clean
from rangefit.functions.versions import door_column_key, door_key, version_tokens
from rangefit.operators import conform, expand, families, runs
from rangefit.operators.report import with_line_numbers
from rangefit.sources.releases import default_folder, new_release
from rangefit.sources.sinks import write_tsv
from rangefit.sources.tables import read_table
from rangefit.vocab import PICKUP


def sized_rows(spark: SparkSession, root: str) -> DataFrame:
    return conform.ingest_size_sheet(read_table(spark, root, "size_rows"))


def clean_size_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every standard text cell of the sheet cleaned."""
    return conform.clean_size_cells(read_table(spark, root, "size_rows"))


def ingest_size_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Sized rows, conformed, cleaned and routed to pickup or non-pickup."""
    return sized_rows(spark, root)


def input_violations(spark: SparkSession, root: str) -> DataFrame:
    """Sized rows that would abort compression."""
    return conform.input_violations(sized_rows(spark, root))


def rows_without_years(spark: SparkSession, root: str) -> DataFrame:
    """Sized rows whose year text names no readable year."""
    return conform.rows_without_years(sized_rows(spark, root))


def unsized_rows_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Unfinished work per make: rows without a size and rows sized as no size fits."""
    return conform.unsized_rows_by_make(read_table(spark, root, "size_rows"))


def explode_years(spark: SparkSession, root: str) -> DataFrame:
    """One row per sheet row and year it names."""
    return expand.explode_years(read_table(spark, root, "size_rows"))


def explode_models(spark: SparkSession, root: str) -> DataFrame:
    """One row per sized non-pickup row and family member of its model cell."""
    return expand.explode_models(sized_rows(spark, root))


def explode_body_cab_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Body tokens of non-pickup rows and cab tokens of pickup rows."""
    return expand.explode_body_cab_tokens(sized_rows(spark, root))


def version_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Version base flag and tokens per sized row."""
    return expand.version_scopes(sized_rows(spark, root))


def door_keys(spark: SparkSession, root: str) -> DataFrame:
    """Door key per sized non-pickup row."""
    return expand.door_keys(sized_rows(spark, root))


def resolve_door_keys(spark: SparkSession, root: str) -> DataFrame:
    """Door key per measured vehicle: from its door column, else from its version text."""
    rows = read_table(spark, root, "measured_rows")
    column = door_column_key(clean("doors"))
    written = door_key(version_tokens(clean("version")))
    return rows.select("measure_id", F.when(column != F.lit(""), column).otherwise(written).alias("door_key"))


def non_pickup_atoms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-pickup facts with their least start year."""
    return expand.non_pickup_atoms(sized_rows(spark, root))


def pickup_atoms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pickup facts."""
    return expand.pickup_atoms(sized_rows(spark, root))


def lossless_non_pickup_rules(spark: SparkSession, root: str) -> DataFrame:
    """Maximal consecutive-year runs of non-pickup facts."""
    return runs.lossless_non_pickup_rules(expand.non_pickup_atom_rows(sized_rows(spark, root)))


def lossless_pickup_rules(spark: SparkSession, root: str) -> DataFrame:
    """Maximal consecutive-year runs of pickup facts."""
    return runs.lossless_pickup_rules(expand.pickup_atom_rows(sized_rows(spark, root)))


def atoms_with_kind(spark: SparkSession, root: str) -> DataFrame:
    return expand.atoms_of_both_kinds(sized_rows(spark, root))


def atom_order() -> list:
    """Delivery order of atoms: pickups first, then make, model, year, size, body, cab, bed, version."""
    return [
        F.when(F.col("kind") == F.lit(PICKUP), F.lit(0)).otherwise(F.lit(1)),
        "make", "model", "year", "size", "body", "cab", "bed", "version",
    ]


def delivered_atoms(atoms: DataFrame) -> DataFrame:
    """Atoms of both kinds in delivery order with the line numbers that audits point to."""
    return with_line_numbers(atoms, atom_order()).select(
        "line_no", "kind", "make", "model", "year", "version", "body", "cab", "bed", "size"
    )


def atom_delivery_order(spark: SparkSession, root: str) -> DataFrame:
    """Atoms of both kinds in delivery order with their line numbers."""
    return delivered_atoms(atoms_with_kind(spark, root))


def delivered_non_pickup(rules: DataFrame) -> DataFrame:
    """Non-pickup rules in delivery layout and order: car is make and model, const the body."""
    numbered = with_line_numbers(
        rules, ["make", "model", "year_start", "size", "body", "version", "year_end"]
    )
    return numbered.select(
        "line_no",
        F.concat_ws(" ", "make", "model").alias("car"),
        "make",
        "model",
        runs.render_years(F.col("year_start"), F.col("year_end")).alias("year"),
        "version",
        F.col("body").alias("const"),
        F.col("size").alias("backsize"),
    )


def render_non_pickup_lossless(spark: SparkSession, root: str) -> DataFrame:
    """Lossless non-pickup rules as delivered, written as headered TSV too."""
    table = delivered_non_pickup(lossless_non_pickup_rules(spark, root))
    with new_release(spark, default_folder(spark, root, "non-pickup-lossless")) as folder:
        write_tsv(table, f"{folder}/rules")
    return table


def delivered_pickup(rules: DataFrame) -> DataFrame:
    """Pickup rules in delivery layout and order; an unmerged rule keeps the sheet's car text."""
    numbered = with_line_numbers(
        rules, ["car", "make", "model", "year_start", "year_end", "version", "cab", "bed", "size"]
    )
    return numbered.select(
        "line_no",
        "car",
        "make",
        "model",
        runs.render_years(F.col("year_start"), F.col("year_end")).alias("year"),
        "version",
        "cab",
        "bed",
        F.col("size").alias("backsize"),
    )


def render_pickup_lossless(spark: SparkSession, root: str) -> DataFrame:
    """Lossless pickup rules as delivered, written as headered TSV too."""
    table = delivered_pickup(lossless_pickup_rules(spark, root))
    with new_release(spark, default_folder(spark, root, "pickup-lossless")) as folder:
        write_tsv(table, f"{folder}/rules")
    return table


def year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per (kind, make, model): distinct years, runs and contiguous or has_gaps."""
    return runs.year_coverage(atoms_with_kind(spark, root), ["kind", "make", "model"])


def hide_sole_body(spark: SparkSession, root: str) -> DataFrame:
    """Lossless non-pickup rules with the body blanked for models with a single body."""
    return runs.hide_sole_body(lossless_non_pickup_rules(spark, root)).select(
        "make", "model", "body", "version", "size", "year_start", "year_end"
    )


def pickup_size_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Atoms of another size inside a multi-run pickup key's span."""
    sized = sized_rows(spark, root)
    return runs.pickup_size_conflicts(
        runs.lossless_pickup_rules(expand.pickup_atom_rows(sized)), expand.pickup_atoms(sized)
    )


def close_pickup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Pickup gap closing, all or nothing per key."""
    sized = sized_rows(spark, root)
    rules = runs.lossless_pickup_rules(expand.pickup_atom_rows(sized))
    conflicts = runs.pickup_size_conflicts(rules, expand.pickup_atoms(sized))
    return runs.close_pickup_gaps(rules, conflicts)


def family_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Family lists as one row per (make, model) key."""
    return families.family_dimension(read_table(spark, root, "family_lists"))


def family_list_problems(spark: SparkSession, root: str) -> DataFrame:
    """Skipped and overridden family listings."""
    return families.family_list_problems(read_table(spark, root, "family_lists"))


def model_families(spark: SparkSession, root: str) -> DataFrame:
    """Family key of each atom model."""
    dim = family_dimension(spark, root)
    return families.model_families(atoms_with_kind(spark, root), dim)


def lossless_rules_with_kind(spark: SparkSession, root: str) -> DataFrame:
    """Both lossless tables in one layout: non-pickups with blank car, cab, bed; pickups with blank body."""
    return runs.lossless_both_kinds(expand.atom_rows_both(sized_rows(spark, root)))


def family_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lossless rules, models and sizes per merge family."""
    return families.family_run_counts(
        lossless_rules_with_kind(spark, root), family_dimension(spark, root)
    )


def entry_lossless_view(spark: SparkSession, root: str) -> DataFrame:
    """Fewest exact year ranges per size on the size view derived from line items and parts."""
    from rangefit.plans.view import entry_lossless_view as run

    return run(spark, root)
