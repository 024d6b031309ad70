"""Row expansion: sheet rows → atomic facts ("this vehicle-year takes this size")."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangefit.functions.text import clean, split_distinct
from rangefit.functions.versions import door_key, has_base, version_tokens
from rangefit.functions.years import year_bound, year_list
from rangefit.operators.conform import row_start_year
from rangefit.vocab import NON_PICKUP, PICKUP

NON_PICKUP_ATOM_KEY = ["make", "model", "year", "body", "version", "size"]
PICKUP_ATOM_KEY = ["car", "make", "model", "year", "version", "cab", "bed", "size"]


def explode_into(df: DataFrame, name: str, array_col: str) -> DataFrame:
    """One row per element of ``array_col`` as column ``name``; rows with an empty array vanish.

    Written as an outer explode plus a null filter: an inner explode makes the optimizer add a
    non-empty-array filter below it that re-evaluates the whole array expression per row.
    """
    return df.withColumn(name, F.explode_outer(array_col)).filter(F.col(name).isNotNull())


def _or_blank(tokens: Column) -> Column:
    """A token list, or [''] when it is empty, so a row without tokens still gives one row."""
    return F.when(F.size(tokens) == 0, F.array(F.lit(""))).otherwise(tokens)


def explode_years(rows: DataFrame, id_col: str = "row_id", years_col: str = "years") -> DataFrame:
    """One row per (id, distinct year) named by the cleaned year text; rows naming none vanish."""
    years = rows.select(F.col(id_col), year_list(clean(years_col)).alias("_years"))
    return explode_into(years, "year", "_years").drop("_years")


def model_tokens(model: Column) -> Column:
    """Family members of a non-pickup model cell: '|' pieces, trimmed, distinct; '/' never splits."""
    return _or_blank(split_distinct(model, r"\|"))


def slash_tokens(text: Column) -> Column:
    """Distinct '/' pieces of a body or cab cell, or [''] when there are none."""
    return _or_blank(split_distinct(text, "/"))


def explode_models(sized: DataFrame) -> DataFrame:
    """One row per (row_id, model) of sized non-pickup rows."""
    rows = sized.filter(F.col("kind") == F.lit(NON_PICKUP)).select(
        "row_id", model_tokens(F.col("model")).alias("_models")
    )
    return explode_into(rows, "model", "_models").drop("_models")


def explode_body_cab_tokens(sized: DataFrame) -> DataFrame:
    """Body tokens of non-pickup rows and cab tokens of pickup rows, one row per (row_id, token)."""
    source = F.when(F.col("kind") == F.lit(PICKUP), F.col("cab")).otherwise(F.col("body"))
    rows = sized.select("row_id", "kind", slash_tokens(source).alias("_tokens"))
    return explode_into(rows, "token", "_tokens").drop("_tokens")


def version_scopes(sized: DataFrame) -> DataFrame:
    """Each sized row's version as a base flag and ordered tokens."""
    v = F.col("version")
    return sized.select(
        "row_id", "version", has_base(v).alias("has_base"), version_tokens(v).alias("tokens")
    )


def door_keys(sized: DataFrame) -> DataFrame:
    """Door key ('2', '4', '2/4' or '') of sized non-pickup rows, read from version tokens."""
    return sized.filter(F.col("kind") == F.lit(NON_PICKUP)).select(
        "row_id", door_key(version_tokens(F.col("version"))).alias("door_key")
    )


def non_pickup_atom_rows(sized: DataFrame) -> DataFrame:
    """Models × years × bodies of each sized non-pickup row, before de-duplication."""
    rows = sized.filter(F.col("kind") == F.lit(NON_PICKUP))
    years = year_list(F.col("years"))
    return (
        rows.select(
            "row_id",
            "make",
            "version",
            "size",
            row_start_year(F.col("start_year"), F.col("years")).alias("start_year"),
            model_tokens(F.col("model")).alias("_models"),
            years.alias("_years"),
            slash_tokens(F.col("body")).alias("_bodies"),
        )
        .transform(lambda d: explode_into(d, "model", "_models"))
        .transform(lambda d: explode_into(d, "year", "_years"))
        .transform(lambda d: explode_into(d, "body", "_bodies"))
        .select("row_id", "make", "model", "year", "body", "version", "size", "start_year")
    )


def non_pickup_atoms(sized: DataFrame) -> DataFrame:
    """Distinct non-pickup facts, each with the least start year of the rows giving it."""
    return (
        non_pickup_atom_rows(sized)
        .groupBy(*NON_PICKUP_ATOM_KEY)
        .agg(F.min("start_year").alias("start_year"))
    )


def pickup_atom_rows(sized: DataFrame) -> DataFrame:
    """Years × cabs of each sized pickup row; model and bed stay whole."""
    rows = sized.filter(F.col("kind") == F.lit(PICKUP))
    return (
        rows.select(
            "row_id",
            "car",
            "make",
            "model",
            "version",
            "bed",
            "size",
            year_list(F.col("years")).alias("_years"),
            slash_tokens(F.col("cab")).alias("_cabs"),
        )
        .transform(lambda d: explode_into(d, "year", "_years"))
        .transform(lambda d: explode_into(d, "cab", "_cabs"))
        .select("row_id", *PICKUP_ATOM_KEY)
    )


def pickup_atoms(sized: DataFrame) -> DataFrame:
    """Distinct pickup facts; two car spellings give two atoms."""
    return pickup_atom_rows(sized).select(*PICKUP_ATOM_KEY).distinct()


ATOM_COLUMNS = ["kind", "make", "model", "year", "version", "body", "cab", "bed", "size"]


def atom_rows_both(sized: DataFrame) -> DataFrame:
    """Atom rows of both kinds in one pass over the sized rows, before de-duplication.

    Each row picks its own expansion: non-pickups split models, years and bodies and have a
    blank car, cab and bed; pickups keep the whole model and split years and cabs, with a
    blank body. One scan and one explode chain serve both kinds.
    """
    pickup = F.col("kind") == F.lit(PICKUP)
    return (
        sized.select(
            "row_id",
            "kind",
            F.when(pickup, F.col("car")).otherwise(F.lit("")).alias("car"),
            "make",
            "version",
            F.when(pickup, F.col("bed")).otherwise(F.lit("")).alias("bed"),
            "size",
            F.when(pickup, F.lit(None).cast("int")).otherwise(year_bound(F.col("start_year"))).alias("_start"),
            F.when(pickup, F.array(F.col("model"))).otherwise(model_tokens(F.col("model"))).alias("_models"),
            year_list(F.col("years")).alias("_years"),
            F.when(pickup, F.array(F.lit(""))).otherwise(slash_tokens(F.col("body"))).alias("_bodies"),
            F.when(pickup, slash_tokens(F.col("cab"))).otherwise(F.array(F.lit(""))).alias("_cabs"),
        )
        .withColumn(
            "start_year",
            F.when(F.col("kind") == F.lit(PICKUP), F.lit(None).cast("int")).otherwise(
                F.coalesce(F.col("_start"), F.array_min("_years"))
            ),
        )
        .transform(lambda d: explode_into(d, "model", "_models"))
        .transform(lambda d: explode_into(d, "year", "_years"))
        .transform(lambda d: explode_into(d, "body", "_bodies"))
        .transform(lambda d: explode_into(d, "cab", "_cabs"))
        .select(
            "row_id", "kind", "car", "make", "model", "year", "body", "version", "cab", "bed",
            "size", "start_year",
        )
    )


ATOM_COLUMNS = ["kind", "make", "model", "year", "version", "body", "cab", "bed", "size"]


def atoms_of_both_kinds(sized: DataFrame) -> DataFrame:
    """Atoms of both kinds in one table: non-pickups with blank cab and bed, pickups with blank body.

    Pickup atoms lose their car here, so two car spellings of one fact give two equal rows.
    One distinct over (car, atom) serves both kinds, since non-pickups carry a blank car.
    """
    return atom_rows_both(sized).select("car", *ATOM_COLUMNS).distinct().select(*ATOM_COLUMNS)


def adapter_candidates(sized_with_submodels: DataFrame) -> DataFrame:
    """(year, make, submodel, size) candidates from each sized row's submodel list and years.

    Entries are ';' or '；' separated 'make|model' pairs split at the first '|'; entries without
    '|' or with a blank part are dropped. Case is kept.
    """
    entries = F.split(clean("submodels"), "[;；]")
    parsed = F.transform(
        entries,
        lambda e: F.struct(
            clean(F.regexp_extract(e, r"^([^|]*)\|", 1)).alias("make"),
            clean(F.regexp_extract(e, r"^[^|]*\|(.*)$", 1)).alias("model"),
            e.contains("|").alias("ok"),
        ),
    )
    kept = F.filter(
        parsed, lambda s: s["ok"] & (s["make"] != F.lit("")) & (s["model"] != F.lit(""))
    )
    return (
        sized_with_submodels.select(
            "size", kept.alias("_entries"), year_list(F.col("years")).alias("_years")
        )
        .transform(lambda d: explode_into(d, "_e", "_entries"))
        .transform(lambda d: explode_into(d, "year", "_years"))
        .select("year", F.col("_e.make").alias("make"), F.col("_e.model").alias("model"), "size")
        .distinct()
    )
