"""Conform raw sheets to standard columns, clean their cells and route rows by kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangefit.functions.text import clean, split_distinct
from rangefit.functions.years import year_bound, year_list
from rangefit.vocab import (
    NO_SIZE,
    NON_PICKUP,
    PICKUP,
    SHEET_ALIASES,
    SHEET_DERIVED,
    SHEET_HEADERS,
    SHEET_TEXT_COLUMNS,
)


def conform_columns(
    df: DataFrame,
    headers: dict[str, str] | None = None,
    aliases: dict[str, list[str]] | None = None,
    derived: dict[str, tuple[list[str], str]] | None = None,
    text_columns: list[str] | None = None,
    constants: dict[str, str] | None = None,
) -> DataFrame:
    """Map a sheet onto standard column names.

    Headers in the delivered layout are renamed. For each standard column only the first
    alias present counts: it supplies a missing column or fills blank cells. An absent column
    is derived by joining the non-blank cells of its sources when they all exist, else it is ''.
    Existing columns are otherwise never changed. ``constants`` give a column that the sheet
    doesn't have the same text in every row.
    """
    headers = SHEET_HEADERS if headers is None else headers
    aliases = SHEET_ALIASES if aliases is None else aliases
    derived = SHEET_DERIVED if derived is None else derived
    text_columns = SHEET_TEXT_COLUMNS if text_columns is None else text_columns

    renames = {c: headers[c] for c in df.columns if c in headers and headers[c] not in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    fixed = {c: F.lit(text) for c, text in (constants or {}).items() if c not in df.columns}
    df = df.withColumns(fixed) if fixed else df
    present = set(df.columns)
    adds: dict[str, Column] = {}
    for name, names in aliases.items():
        source = next((a for a in names if a in present), None)
        if source is None:
            continue
        if name in present:
            adds[name] = F.when(clean(name) == F.lit(""), F.col(source)).otherwise(F.col(name))
        else:
            adds[name] = F.col(source)
    if adds:
        df = df.withColumns(adds)
    present = set(df.columns)
    adds = {}
    for name, (sources, sep) in derived.items():
        if name not in present and all(s in present for s in sources):
            adds[name] = F.concat_ws(sep, *[F.nullif(clean(s), F.lit("")) for s in sources])
    for name in text_columns:
        if name not in present and name not in adds:
            adds[name] = F.lit("")
    return df.withColumns(adds) if adds else df


def clean_size_cells(rows: DataFrame) -> DataFrame:
    """Every standard text cell of the sheet cleaned; one row per sheet row."""
    rows = conform_columns(rows, aliases={}, derived={})
    return rows.select("row_id", *[clean(c).alias(c) for c in SHEET_TEXT_COLUMNS])


def is_pickup_category(category: Column) -> Column:
    """A pickup category still names 皮卡 once every 非皮卡 is deleted."""
    return F.replace(category, F.lit(NON_PICKUP), F.lit("")).contains(PICKUP)


def route_kind(df: DataFrame) -> DataFrame:
    """Add ``kind``: table-wide routing of cleaned rows.

    If any row has a pickup category, exactly those rows are pickups. Otherwise rows with a
    cab or bed are. The switch is one scalar aggregate over the whole table, evaluated once as
    a scalar subquery, so no row leaves its partition.
    """
    pickup_cat = is_pickup_category(F.col("category"))
    any_pickup_category = df.select(
        F.coalesce(F.bool_or(pickup_cat), F.lit(False)).alias("any")
    ).scalar()
    by_cab_bed = (F.col("cab") != F.lit("")) | (F.col("bed") != F.lit(""))
    pickup = F.when(any_pickup_category, pickup_cat).otherwise(by_cab_bed)
    return df.withColumn("kind", F.when(pickup, F.lit(PICKUP)).otherwise(F.lit(NON_PICKUP)))


def cleaned_rows(rows: DataFrame, drop_no_size: bool = False, **profile) -> DataFrame:
    """All sheet rows, conformed and cleaned, with their size and kind (sized or not).

    ``profile`` goes to ``conform_columns``. With ``drop_no_size``, rows of vehicles that no size
    fits are left out before the rows are routed.
    """
    rows = conform_columns(rows, **profile)
    final_size = clean("final_size")
    size = F.when(final_size != F.lit(""), final_size).otherwise(clean("matched_size"))
    df = rows.select(
        F.col("row_id"),
        clean("make").alias("make"),
        clean("model").alias("model"),
        clean("years").alias("years"),
        clean("body").alias("body"),
        clean("version").alias("version"),
        size.alias("size"),
        clean("cab").alias("cab"),
        clean("bed_ft").alias("bed"),
        clean("car").alias("car"),
        clean("start_year").alias("start_year"),
        clean("category").alias("category"),
    )
    return route_kind(df.filter(F.col("size") != F.lit(NO_SIZE)) if drop_no_size else df)


INGEST_COLUMNS = [
    "row_id",
    "kind",
    "make",
    "model",
    "years",
    "body",
    "version",
    "size",
    "cab",
    "bed",
    "car",
    "start_year",
]


def ingest_size_sheet(rows: DataFrame, drop_no_size: bool = False, **profile) -> DataFrame:
    """Sized sheet rows, cleaned and routed. Nothing is split or parsed; repeats stay.

    ``profile`` maps foreign columns: see ``conform_columns``.
    """
    return cleaned_rows(rows, drop_no_size, **profile).filter(F.col("size") != F.lit("")).select(*INGEST_COLUMNS)


def row_start_year(start_year: Column, years: Column) -> Column:
    """Explicit start year when it reads as a year bound, else the least year of the range."""
    return F.coalesce(year_bound(start_year), F.array_min(year_list(years)))


def input_violations(sized: DataFrame) -> DataFrame:
    """Sized rows that must stop a compression run: blank years, or a non-pickup with no start year."""
    blank_years = F.col("years") == F.lit("")
    no_start = (F.col("kind") == F.lit(NON_PICKUP)) & row_start_year(
        F.col("start_year"), F.col("years")
    ).isNull()
    return sized.select(
        "row_id",
        "kind",
        F.when(blank_years, F.lit("blank_years"))
        .when(no_start, F.lit("no_start_year"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())


def rows_without_years(sized: DataFrame) -> DataFrame:
    """Sized rows whose non-blank year text names no readable year; they give no atom."""
    return sized.filter(
        (F.col("years") != F.lit("")) & (F.size(year_list(F.col("years"))) == 0)
    ).select("row_id", "kind", "years")


def unsized_rows_by_make(rows: DataFrame) -> DataFrame:
    """Per cleaned make: sheet rows, rows without a size and rows sized as no size fits."""
    rows = conform_columns(rows)
    final_size = clean("final_size")
    size = F.when(final_size != F.lit(""), final_size).otherwise(clean("matched_size"))
    return (
        rows.select(clean("make").alias("make"), size.alias("size"))
        .groupBy("make")
        .agg(
            F.count(F.lit(1)).alias("sheet_rows"),
            F.count_if(F.col("size") == F.lit("")).alias("blank_size"),
            F.count_if(F.col("size") == F.lit(NO_SIZE)).alias("no_size"),
        )
    )


def resolve_update_aliases(updates: DataFrame) -> DataFrame:
    """Add-batch lines in standard fields, one row per distinct update_id.

    The narrow layout has no model column (model_name stands for it) and a blank final size
    (the corresponding size stands for it). Car is taken as given, never rebuilt. Redelivered
    copies share their update_id and cells, so any one of them stands for all.
    """
    rows = conform_columns(updates, derived={})
    final_size = clean("final_size")
    size = F.when(final_size != F.lit(""), final_size).otherwise(clean("matched_size"))
    return rows.select(
        "update_id",
        clean("make").alias("make"),
        clean("model").alias("model"),
        clean("years").alias("years"),
        clean("body").alias("body"),
        clean("version").alias("version"),
        size.alias("size"),
        clean("category").alias("category"),
        clean("cab").alias("cab"),
        clean("bed_ft").alias("bed"),
        clean("car").alias("car"),
    ).dropDuplicates(["update_id"])


#: The columns of delivered rule and atom tables, and other names they go by, in any case.
_DELIVERED = {
    "make": ["make", "brand"],
    "model": ["model"],
    "year": ["year"],
    "version": ["version"],
    "const": ["const"],
    "cab": ["cab"],
    "bed": ["bed", "bed_ft"],
    "backsize": ["backsize"],
}


def _delivered_cells(table: DataFrame) -> dict[str, Column]:
    """Each delivered column's cleaned text; '' where the table lacks it."""
    lower = {c.lower(): c for c in table.columns}
    found = {name: next((lower[n] for n in names if n in lower), None) for name, names in _DELIVERED.items()}
    return {name: clean(F.col(f"`{c}`")) if c else F.lit("") for name, c in found.items()}


def conform_atom_sheet(atoms: DataFrame) -> DataFrame:
    """The lines of a delivered atom table(line_no, ...) as atoms; a year that isn't a number is null."""
    cells = _delivered_cells(atoms)
    return atoms.select(
        "line_no",
        *[cells[c].alias(c) for c in ("make", "model")],
        cells["year"].try_cast("int").alias("year"),
        cells["version"].alias("version"),
        cells["const"].alias("body"),
        *[cells[c].alias(c) for c in ("cab", "bed")],
        cells["backsize"].alias("size"),
    )


def conform_rule_sheet(rules: DataFrame) -> DataFrame:
    """An external rule table in auditable form: cleaned text, parsed years, model/body/cab sets.

    Accepts BRAND for MAKE and BED_FT for BED in any case; missing columns read as ''.
    """
    lower = {c.lower(): c for c in rules.columns}
    cells = _delivered_cells(rules)
    model = cells["model"]
    models = F.array_distinct(
        F.filter(F.concat(F.array(model), split_distinct(model, "/")), lambda m: m != F.lit(""))
    )
    return rules.select(
        F.col(f"`{lower['rule_id']}`").alias("rule_id") if "rule_id" in lower else F.monotonically_increasing_id().alias("rule_id"),
        cells["make"].alias("make"),
        models.alias("models"),
        year_list(cells["year"]).alias("years"),
        cells["version"].alias("version"),
        split_distinct(cells["const"], "/").alias("bodies"),
        split_distinct(cells["cab"], "/").alias("cabs"),
        cells["bed"].alias("bed"),
        cells["backsize"].alias("size"),
    )
