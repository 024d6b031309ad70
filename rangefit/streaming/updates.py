"""Streaming jobs over add-batch files: per-file arrival monitor, atoms per line, latest sizes.

Each job reads the add-batch folder as a file stream, so a new file is picked up by the next
trigger; progress and aggregation state live in the query's checkpoint, so a stopped job
resumes where it left off. A line may land long after newer ones, and again as a copy, so the ids
of all lines are kept as state: nothing is dropped for being late, and no line counts twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangefit.functions.beds import bed_matches
from rangefit.functions.text import clean
from rangefit.functions.versions import version_matches, version_tokens
from rangefit.functions.years import year_list
from rangefit.operators.conform import conform_columns, conform_rule_sheet, is_pickup_category
from rangefit.operators.expand import explode_into, model_tokens, slash_tokens
from rangefit.operators.match import verdict
from rangefit.session import written
from rangefit.sources.tables import read_table
from rangefit.vocab import NON_PICKUP, PICKUP

FACT_KEY = ["kind", "make", "model", "year", "version", "body", "cab", "bed"]
EDIT = ["edited_at", "received_at", "update_id", "size"]
ATOM_COLUMNS = ["update_id", "kind", "make", "model", "year", "version", "body", "cab", "bed", "size"]


def line_kind(category: Column, cab: Column, bed: Column) -> Column:
    """Route one line on its own: a pickup category, or a blank category with a cab or bed."""
    pickup = is_pickup_category(category) | (
        (category == F.lit("")) & ((cab != F.lit("")) | (bed != F.lit("")))
    )
    return F.when(pickup, F.lit(PICKUP)).otherwise(F.lit(NON_PICKUP))


def update_atoms(updates: DataFrame) -> DataFrame:
    """Atoms of each add-batch line built from that line alone, with its edit and receive times.

    Works on a batch or a streaming DataFrame; callers de-duplicate redelivered lines.
    """
    rows = conform_columns(updates, derived={})
    final_size = clean("final_size")
    size = F.when(final_size != F.lit(""), final_size).otherwise(clean("matched_size"))
    cab, bed, category = clean("cab"), clean("bed_ft"), clean("category")
    kind = line_kind(category, cab, bed)
    is_pickup = kind == F.lit(PICKUP)
    lines = rows.select(
        "update_id",
        "edited_at",
        "received_at",
        kind.alias("kind"),
        clean("make").alias("make"),
        clean("model").alias("model_cell"),
        clean("version").alias("version"),
        size.alias("size"),
        year_list(clean("years")).alias("_years"),
        F.when(is_pickup, F.array(clean("model"))).otherwise(model_tokens(clean("model"))).alias("_models"),
        F.when(is_pickup, F.array(F.lit(""))).otherwise(slash_tokens(clean("body"))).alias("_bodies"),
        F.when(is_pickup, slash_tokens(cab)).otherwise(F.array(F.lit(""))).alias("_cabs"),
        F.when(is_pickup, bed).otherwise(F.lit("")).alias("bed"),
    ).filter(F.col("size") != F.lit(""))
    return (
        lines.transform(lambda d: explode_into(d, "model", "_models"))
        .transform(lambda d: explode_into(d, "year", "_years"))
        .transform(lambda d: explode_into(d, "body", "_bodies"))
        .transform(lambda d: explode_into(d, "cab", "_cabs"))
        .select(*ATOM_COLUMNS, "edited_at", "received_at")
    )


def _paths(spark: SparkSession, source: str, job: str) -> tuple[str, str]:
    """Checkpoint and output folders of a job for one source, under the shared checkpoint folder."""
    from rangefit.session import ensure_checkpoint_dir

    base = ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = f"{base.rstrip('/')}/rangefit-streams/{job}-{tag}"
    return f"{root}/checkpoint", f"{root}/table"


def read_updates_stream(spark: SparkSession, source: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The add-batch folder (or file pattern) as a file stream.

    A trigger takes all waiting files up to a total size. Each trigger writes state for every
    partition, so a backlog of many small files would cost far more than its lines.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(source)


def _distinct_lines(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["update_id"])


def _append(path: str):
    """Add each batch's changed rows; a batch repeated after a stop adds rows that are there already."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    return write


def late_lines_query(stream: DataFrame, checkpoint: str, table: str):
    """Per src_file: distinct lines, lines received over a day after their edit, lag and arrival span.

    Each trigger adds the files it changed; ``late_lines`` reads where they stand.
    """
    lines = _distinct_lines(stream)
    lag_micros = F.unix_micros("received_at") - F.unix_micros("edited_at")
    per_file = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag_micros > F.lit(24 * 3600 * 1_000_000)).alias("late_lines"),
        F.max(F.expr("(unix_micros(received_at) - unix_micros(edited_at)) div 1000000"))
        .cast("bigint")
        .alias("max_lag_seconds"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (
        per_file.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append(table))
        .trigger(availableNow=True)
        .start()
    )


def late_lines(table: DataFrame) -> DataFrame:
    """One row per src_file: all its figures only ever grow, but for the first arrival."""
    grown = [F.max(c).alias(c) for c in ("lines", "late_lines", "max_lag_seconds")]
    span = [F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received")]
    return table.groupBy("src_file").agg(*grown, *span)


def atoms_query(stream: DataFrame, checkpoint: str, table: str):
    """Append the atoms of every new distinct line to a Parquet table (exactly once per line)."""
    atoms = update_atoms(_distinct_lines(stream)).select(*ATOM_COLUMNS)
    return (
        atoms.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .trigger(availableNow=True)
        .start()
    )


def latest_sizes_query(stream: DataFrame, checkpoint: str, table: str):
    """Follow, per atom key, the latest edit (ties: received_at, update_id, size).

    Each trigger adds the keys it changed; ``latest_sizes`` reads where they stand.
    """
    latest = update_atoms(stream).groupBy(*FACT_KEY).agg(F.max(F.struct(*EDIT)).alias("edit"))
    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append(table))
        .trigger(availableNow=True)
        .start()
    )


def latest_sizes(table: DataFrame) -> DataFrame:
    """The current size of each atom key."""
    latest = table.groupBy(*FACT_KEY).agg(F.max("edit").alias("edit"))
    return latest.select(*FACT_KEY, "edit.size", "edit.update_id", "edit.edited_at")


def rules_by_year(rules: DataFrame) -> DataFrame:
    """The conformed rules of each (make, model, year), for a look-up per atom.

    A rule table names a model's year in a few rules, so the lists stay short at any size.
    """
    with_cab = (F.size("cabs") > 0) | (F.col("bed") != F.lit(""))
    usable = rules.where(with_cab | (F.col("size") != F.lit("")))
    usable = usable.withColumn("tokens", version_tokens("version"))
    rule = F.struct("rule_id", "version", "tokens", "bodies", "cabs", "bed", "size")
    keyed = usable.select("make", rule.alias("rule"), F.explode("models").alias("model"), "years")
    keyed = keyed.withColumn("year", F.explode("years"))
    return keyed.groupBy("make", "model", "year").agg(F.collect_set("rule").alias("rules"))


def audited_atoms(atoms: DataFrame, by_year: DataFrame) -> DataFrame:
    """Each atom with the number of rules that capture it and its verdict; no row meets another."""
    cab, bed, body = F.col("cab"), F.col("bed"), F.col("body")
    plain = (cab == F.lit("")) & (bed == F.lit(""))

    def captures(rule: Column) -> Column:
        rule_plain = (F.size(rule["cabs"]) == 0) & (rule["bed"] == F.lit(""))
        any_body = F.size(rule["bodies"]) == 0
        cab_fits = (cab == F.lit("")) | F.array_contains(rule["cabs"], cab)
        bed_fits = (bed == F.lit("")) | bed_matches(bed, rule["bed"])
        body_fits = any_body | F.array_contains(rule["bodies"], body)
        free_body = ~plain & body.isin("", "*")
        return (
            (plain == rule_plain)
            & (body_fits | free_body)
            & (plain | (cab_fits & bed_fits))
            & version_matches(rule["version"], rule["tokens"], F.col("version"), F.col("_tokens"))
        )

    found = atoms.withColumn("_tokens", version_tokens("version")).join(by_year, ["make", "model", "year"], "left")
    hits = F.filter(F.coalesce("rules", F.array()), captures)
    same = F.size(F.filter("_hits", lambda rule: rule["size"] == F.col("size")))
    count = F.size("_hits").cast("bigint")
    return found.withColumn("_hits", hits).select(
        *ATOM_COLUMNS, count.alias("hits"), verdict(count, same).alias("verdict")
    )


def audit_query(stream: DataFrame, by_year: DataFrame, checkpoint: str, table: str):
    """Append a verdict for each atom of every new distinct line (exactly once per line)."""
    audited = audited_atoms(update_atoms(_distinct_lines(stream)).select(*ATOM_COLUMNS), by_year)
    return (
        audited.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .trigger(availableNow=True)
        .start()
    )


def _run(spark: SparkSession, root: str, job: str, start) -> DataFrame:
    # A glob lets the file source watch one table file as well as a folder of batch files.
    source = f"{root.rstrip('/')}/size_updates[.]parquet"
    checkpoint, table = _paths(spark, source, job)
    query = start(read_updates_stream(spark, source), checkpoint, table)
    query.awaitTermination()
    return spark.read.parquet(table)


def late_update_lines(spark: SparkSession, root: str) -> DataFrame:
    """Streaming monitor of add-batch files, read back as a table once caught up."""
    return late_lines(_run(spark, root, "late-update-lines", late_lines_query))


def stream_update_atoms(spark: SparkSession, root: str) -> DataFrame:
    """Atoms of every add-batch line, appended as files land, read back once caught up."""
    return _run(spark, root, "update-atoms", atoms_query)


def stream_latest_atom_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Current size per atom key from the add-batch stream, read back once caught up."""
    return latest_sizes(_run(spark, root, "latest-atom-sizes", latest_sizes_query))


def stream_audit_updates(spark: SparkSession, root: str) -> DataFrame:
    """Does the rule table size each new fact rightly? One verdict per atom of every add-batch line."""
    rules = written(rules_by_year(conform_rule_sheet(read_table(spark, root, "rule_sheets"))), "rules-by-year")

    def start(stream: DataFrame, checkpoint: str, table: str):
        return audit_query(stream, rules, checkpoint, table)

    return _run(spark, root, "audit-updates", start)
