"""Merging rules beyond lossless: token unions, merge candidates and greedy high compression.

A merged rule spans the year hull of its inputs, unites their models (in family order),
bodies (natural order), versions (as one scope) and, for pickups, cabs (first seen) and beds
(as an envelope). High compression accepts a merge only when every checked atom still hits
exactly one rule of its own size; it runs per (make, family) on executors.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangefit.functions.beds import bed_envelope, bed_span
from rangefit.functions.text import format_number, natural_sorted, to_number, trim_space
from rangefit.functions.versions import has_base, version_tokens
from rangefit.operators import greedy
from rangefit.operators.families import with_family
from rangefit.vocab import NON_PICKUP, PICKUP


def union_version_scope(versions: Column) -> Column:
    """Render an array of version texts as one scope: natural token union, 'Incl: ' if any has the base."""
    tokens = natural_sorted(F.array_distinct(F.flatten(F.transform(versions, version_tokens))))
    base = F.exists(versions, has_base)
    joined = F.array_join(tokens, "/")
    return (
        F.when(F.size(tokens) == 0, F.lit(""))
        .when(base, F.concat(F.lit("Incl: "), joined))
        .otherwise(joined)
    )


def union_body_tokens(atoms: DataFrame) -> DataFrame:
    """Per (make, model): distinct non-blank bodies in natural order, and joined by '/'."""
    bodies = natural_sorted(F.filter(F.collect_set("body"), lambda b: b != F.lit("")))
    return (
        atoms.groupBy("make", "model")
        .agg(bodies.alias("bodies"))
        .select("make", "model", "bodies", F.array_join("bodies", "/").alias("rendered"))
    )


def union_versions(atoms: DataFrame) -> DataFrame:
    """Per (make, model): version tokens in natural order, base flag and the rendered scope."""
    grouped = atoms.groupBy("make", "model").agg(F.collect_set("version").alias("_v"))
    tokens = natural_sorted(F.array_distinct(F.flatten(F.transform("_v", version_tokens))))
    return grouped.select(
        "make",
        "model",
        F.exists("_v", has_base).alias("has_base"),
        tokens.alias("tokens"),
        union_version_scope(F.col("_v")).alias("scope"),
    )


def bed_envelopes(pickup_atom_rows: DataFrame) -> DataFrame:
    """Per (make, model, cab) of pickup atoms with a bed: number range, then labels by first appearance.

    Input rows carry row_id so labels keep sheet order; numbers and labels aggregate apart and
    join on the group key, so no group is ever gathered whole.
    """
    rows = pickup_atom_rows.filter(F.col("bed") != F.lit(""))
    pieces = rows.select(
        "make",
        "model",
        "cab",
        "row_id",
        F.posexplode(F.transform(F.split("bed", "/"), lambda p: trim_space(p))).alias("pos", "piece"),
    ).filter(F.col("piece") != F.lit(""))
    lo = to_number(trim_space(F.regexp_extract("piece", r"^([^-]*)-", 1)))
    hi = to_number(trim_space(F.regexp_extract("piece", r"^[^-]*-(.*)$", 1)))
    is_range = F.col("piece").contains("-") & lo.isNotNull() & hi.isNotNull()
    num = to_number(F.col("piece"))
    typed = pieces.select(
        "make",
        "model",
        "cab",
        "row_id",
        "pos",
        "piece",
        F.when(is_range, F.array(lo, hi)).when(num.isNotNull(), F.array(num)).alias("nums"),
    )
    key = ["make", "model", "cab"]
    numbers = (
        typed.filter(F.col("nums").isNotNull())
        .select(*key, F.explode("nums").alias("n"))
        .groupBy(*key)
        .agg(F.min("n").alias("bed_lo"), F.max("n").alias("bed_hi"))
    )
    first_seen = (
        typed.filter(F.col("nums").isNull())
        .groupBy(*key, "piece")
        .agg(F.min(F.struct("row_id", "pos")).alias("first"))
        .groupBy(*key)
        .agg(F.array_sort(F.collect_list(F.struct("first", "piece"))).alias("_labels"))
    )
    groups = typed.select(*key).distinct()
    out = groups.join(numbers, key, "left").join(first_seen, key, "left")
    span = F.when(
        F.col("bed_lo").isNotNull(),
        F.when(F.col("bed_lo") == F.col("bed_hi"), format_number(F.col("bed_lo"))).otherwise(
            F.concat(format_number(F.col("bed_lo")), F.lit("-"), format_number(F.col("bed_hi")))
        ),
    )
    labels = F.coalesce(F.transform("_labels", lambda s: s["piece"]), F.array().cast("array<string>"))
    envelope = F.array_join(F.concat(F.filter(F.array(span), lambda x: x.isNotNull()), labels), "/")
    return out.select(*key, "bed_lo", "bed_hi", envelope.alias("envelope"))


def _models_in_family_order(left: Column, right: Column, lpos: Column, rpos: Column) -> Column:
    big = F.lit(2**31 - 1)
    items = F.array(
        F.struct(F.coalesce(lpos, big).alias("p"), F.lit(0).alias("i"), left.alias("m")),
        F.struct(F.coalesce(rpos, big).alias("p"), F.lit(1).alias("i"), right.alias("m")),
    )
    return F.array_distinct(F.transform(F.array_sort(items), lambda s: s["m"]))


def merge_candidates(rules: DataFrame, families: DataFrame) -> DataFrame:
    """Every unordered pair of equal-size lossless non-pickup rules in one (make, family).

    left is the pair's rule earlier by (year_start, year_end, model, size, body, version). The
    pair count is quadratic in a family's rule count, which family_run_counts reports ahead.
    """
    fam = with_family(rules, families)
    key = ["make", "family", "size"]
    cols = ["model", "body", "version", "year_start", "year_end", "position"]
    left = fam.select(*key, *[F.col(c).alias(f"l_{c}") for c in cols])
    right = fam.select(*key, *[F.col(c).alias(f"r_{c}") for c in cols])
    order_l = F.struct("l_year_start", "l_year_end", "l_model", "l_body", "l_version")
    order_r = F.struct("r_year_start", "r_year_end", "r_model", "r_body", "r_version")
    pairs = left.join(right, key).filter(order_l < order_r)
    bodies = natural_sorted(
        F.array_distinct(F.filter(F.array("l_body", "r_body"), lambda b: b != F.lit("")))
    )
    return pairs.select(
        *key,
        F.col("l_model").alias("left_model"),
        F.col("l_body").alias("left_body"),
        F.col("l_version").alias("left_version"),
        F.col("l_year_start").alias("left_start"),
        F.col("r_model").alias("right_model"),
        F.col("r_body").alias("right_body"),
        F.col("r_version").alias("right_version"),
        F.col("r_year_start").alias("right_start"),
        F.least("l_year_start", "r_year_start").alias("year_start"),
        F.greatest("l_year_end", "r_year_end").alias("year_end"),
        _models_in_family_order(
            F.col("l_model"), F.col("r_model"), F.col("l_position"), F.col("r_position")
        ).alias("models"),
        bodies.alias("bodies"),
        union_version_scope(F.array("l_version", "r_version")).alias("version"),
    )


def pickup_merge_candidates(rules: DataFrame, families: DataFrame) -> DataFrame:
    """Every unordered pair of equal-size lossless pickup rules in one (make, family), with its merge.

    left is earlier by (year_start, year_end, version, cab, bed, size, car, model). The merged
    rule unites cabs in first-seen order and spans the pair's bed envelope.
    """
    fam = with_family(rules, families)
    key = ["make", "family", "size"]
    cols = ["car", "model", "version", "cab", "bed", "year_start", "year_end", "position"]
    left = fam.select(*key, *[F.col(c).alias(f"l_{c}") for c in cols])
    right = fam.select(*key, *[F.col(c).alias(f"r_{c}") for c in cols])
    order_l = F.struct("l_year_start", "l_year_end", "l_version", "l_cab", "l_bed", "l_car", "l_model")
    order_r = F.struct("r_year_start", "r_year_end", "r_version", "r_cab", "r_bed", "r_car", "r_model")
    pairs = left.join(right, key).filter(order_l < order_r)
    models = _models_in_family_order(
        F.col("l_model"), F.col("r_model"), F.col("l_position"), F.col("r_position")
    )
    cabs = F.array_distinct(F.filter(F.array("l_cab", "r_cab"), lambda c: c != F.lit("")))
    return pairs.select(
        *key,
        *[F.col(f"l_{c}").alias(f"left_{c}") for c in ("car", "model", "version", "cab", "bed")],
        F.col("l_year_start").alias("left_start"),
        *[F.col(f"r_{c}").alias(f"right_{c}") for c in ("car", "model", "version", "cab", "bed")],
        F.col("r_year_start").alias("right_start"),
        F.least("l_year_start", "r_year_start").alias("year_start"),
        F.greatest("l_year_end", "r_year_end").alias("year_end"),
        models.alias("models"),
        cabs.alias("cabs"),
        bed_envelope(F.array("l_bed", "r_bed")).alias("bed"),
        union_version_scope(F.array("l_version", "r_version")).alias("version"),
    )


HIGH_SCHEMA = T.StructType(
    [
        T.StructField("row_type", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("car", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("cab", T.StringType()),
        T.StructField("bed", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("year_start", T.IntegerType()),
        T.StructField("year_end", T.IntegerType()),
        T.StructField("attempt_no", T.IntegerType()),
    ]
    + [
        T.StructField(f, T.IntegerType() if f == "atom_year" else T.StringType())
        for f in greedy.LOG_FIELDS
        if f != "attempt_no"
    ]
)

_RULE_COLUMNS = ["car", "model", "body", "version", "cab", "bed", "size", "year_start", "year_end"]


def _family_of(rules_pdf: pd.DataFrame, atoms_pdf: pd.DataFrame, pickup: bool):
    """One family's rules, atoms and model positions, for work on the executors."""
    listed = rules_pdf[rules_pdf["position"].notna()]
    positions = {str(m).lower(): float(p) for m, p in zip(listed["model"], listed["position"], strict=True)}
    rules = [
        greedy.Rule(r.car, r.model, r.body, r.version, r.cab, r.bed, r.size, int(r.year_start), int(r.year_end))
        for r in rules_pdf.itertuples(index=False)
    ]
    return rules, greedy.Atoms(atoms_pdf, pickup, greedy.Lexicon.of(rules_pdf, atoms_pdf)), positions


def _parsed_texts() -> list:
    """What the version and bed of a rule or atom mean."""
    span = bed_span(F.array("bed"))
    return [
        version_tokens("version").alias("version_tokens"),
        *[span[c].alias(f"bed_{c}") for c in ("low", "high", "labels")],
    ]


#: Rows of a family's output that are sent to Spark at a time.
_ROWS_SENT = 10_000


def _family_job(pickup: bool, with_log: bool):
    kind = PICKUP if pickup else NON_PICKUP
    schema = pa.schema(
        [(f.name, pa.int32() if f.dataType == T.IntegerType() else pa.string()) for f in HIGH_SCHEMA.fields]
    )

    def run(key: tuple[pa.Scalar, ...], rules_of: pa.Table, atoms_of: pa.Table) -> pa.Table:
        if not rules_of.num_rows:
            return schema.empty_table()
        make, family = (k.as_py() for k in key)
        rules, atoms, positions = _family_of(rules_of.to_pandas(), atoms_of.to_pandas(), pickup)
        final, log = greedy.search_merges(make, rules, atoms, positions, pickup, with_log)
        columns = {name: [getattr(r, name) for r in final] for name in _RULE_COLUMNS[:-2]}
        columns |= {"year_start": [r.start for r in final], "year_end": [r.end for r in final]}
        parts = []
        for row_type, part in (("rule", pa.table(columns)), ("log", log)):
            same = {"row_type": row_type, "kind": kind, "make": make, "family": family}
            parts.append(
                pa.table(
                    [
                        part[f.name].cast(f.type) if f.name in part.column_names
                        else pa.repeat(pa.scalar(same.get(f.name), f.type), part.num_rows)
                        for f in schema
                    ],
                    schema=schema,
                )
            )
        return pa.Table.from_batches(pa.concat_tables(parts).to_batches(max_chunksize=_ROWS_SENT), schema)

    return run


def family_partitions(spark) -> int:
    """Tasks for per-family Python work: the shuffle setting, at least sixteen per core.

    Family costs are very uneven (a few families hold most rules), so many small tasks let the
    scheduler hand the next task to whichever core frees up first.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 16 * spark.sparkContext.defaultParallelism)


def high_compress(
    rules: DataFrame, atoms: DataFrame, families: DataFrame, pickup: bool, with_log: bool = True
) -> DataFrame:
    """Greedy validated merging per (make, family): final rules and log rows, tagged by row_type.

    Rules and atoms are shuffled by (make, family) and cogrouped, so each family is compressed
    by one Python task on Arrow batches while families run in parallel. Families holding a
    single rule cannot merge and bypass Python entirely.
    """
    blank = F.lit("")
    rules_n = with_family(rules, families).select(
        "make",
        "family",
        "position",
        F.col("car") if "car" in rules.columns else blank.alias("car"),
        "model",
        F.col("body") if "body" in rules.columns else blank.alias("body"),
        "version",
        F.col("cab") if "cab" in rules.columns else blank.alias("cab"),
        F.col("bed") if "bed" in rules.columns else blank.alias("bed"),
        "size",
        "year_start",
        "year_end",
    )
    rules_n = rules_n.withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("make", "family"))
    )
    single = rules_n.filter(F.col("_n") == 1).select(
        F.lit("rule").alias("row_type"),
        F.lit(PICKUP if pickup else NON_PICKUP).alias("kind"),
        "make",
        "family",
        *_RULE_COLUMNS,
    )
    multi = rules_n.filter(F.col("_n") > 1).drop("_n")
    atom_cols = ["make", "model", "year", "body", "version", "cab", "bed", "size"]
    atoms_n = with_family(
        atoms.select(
            "make",
            "model",
            "year",
            F.col("body") if "body" in atoms.columns else blank.alias("body"),
            "version",
            F.col("cab") if "cab" in atoms.columns else blank.alias("cab"),
            F.col("bed") if "bed" in atoms.columns else blank.alias("bed"),
            "size",
        ).distinct(),
        families,
    ).select("family", *atom_cols)
    fams = multi.select(F.col("make").alias("_fm"), F.col("family").alias("_ff")).distinct()
    atoms_n = atoms_n.join(
        fams, (atoms_n["make"] == fams["_fm"]) & (atoms_n["family"] == fams["_ff"]), "left_semi"
    )
    # The per-family work is compute-bound, not byte-bound: fix the partition count so that
    # adaptive coalescing cannot pack all families into a handful of tasks. Both sides use the
    # same hash partitioning on (make, family), so the cogroup adds no further shuffle. Both
    # sides descend from one scan; fresh aliases keep the cogroup's columns unambiguous.
    parts = family_partitions(rules.sparkSession)
    parsed = _parsed_texts()
    multi = multi.select(*[F.col(c).alias(c) for c in multi.columns], *parsed).repartition(
        parts, "make", "family"
    )
    atoms_n = atoms_n.select(*[F.col(c).alias(c) for c in atoms_n.columns], *parsed).repartition(
        parts, "make", "family"
    )
    merged = (
        multi.groupBy("make", "family")
        .cogroup(atoms_n.groupBy("make", "family"))
        .applyInArrow(_family_job(pickup, with_log), HIGH_SCHEMA)
    )
    filled = single.select(
        *[F.col(f.name) if f.name in single.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in HIGH_SCHEMA.fields]
    )
    return merged.unionByName(filled)


def high_rules(tagged: DataFrame) -> DataFrame:
    """The final rules of a high compression run."""
    return tagged.filter(F.col("row_type") == F.lit("rule")).select(
        "kind", "make", "family", *_RULE_COLUMNS
    )


LOG_COLUMNS = [
    "kind",
    "stage",
    "make",
    "family",
    "attempt_no",
    "left_model",
    "right_model",
    "merged_model",
    "size",
    "left_years",
    "right_years",
    "merged_years",
    "left_body",
    "right_body",
    "merged_body",
    "left_version",
    "right_version",
    "merged_version",
    "left_cab",
    "right_cab",
    "merged_cab",
    "left_bed",
    "right_bed",
    "merged_bed",
    "result",
    "reason",
    "atom_model",
    "atom_year",
    "atom_body",
    "atom_version",
    "atom_cab",
    "atom_bed",
    "atom_size",
]


def merge_log(tagged: DataFrame) -> DataFrame:
    """One row per merge attempt, retries included; stage 'pairwise'."""
    return tagged.filter(F.col("row_type") == F.lit("log")).withColumn(
        "stage", F.lit("pairwise")
    ).select(*LOG_COLUMNS)
