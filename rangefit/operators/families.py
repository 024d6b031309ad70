"""Model families: models allowed to share a rule, such as N3, NS3 and NR3."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangefit.functions.text import clean, trim_space


def _family_lines(family_lists: DataFrame) -> DataFrame:
    pieces = F.filter(
        F.transform(F.split(clean("models"), r"\|"), lambda p: trim_space(p)),
        lambda p: p != F.lit(""),
    )
    return family_lists.select(
        "list_no", clean("make").alias("make"), pieces.alias("pieces")
    ).withColumn(
        "skip",
        F.when(F.col("make") == F.lit(""), F.lit("blank_make")).when(
            F.size("pieces") < 2, F.lit("short_list")
        ),
    )


def family_dimension(family_lists: DataFrame) -> DataFrame:
    """One row per (make_key, model_key) with its family key, position and winning line.

    Lines with a blank make or fewer than two models are skipped; when a model is listed on
    several lines the line with the greatest list_no wins.
    """
    lines = _family_lines(family_lists).filter(F.col("skip").isNull())
    exploded = lines.select(
        "list_no",
        F.lower("make").alias("make_key"),
        F.array_join("pieces", "|").alias("family"),
        F.posexplode("pieces").alias("position", "model"),
    ).withColumn("model_key", F.lower("model"))
    best = exploded.groupBy("make_key", "model_key").agg(
        F.max_by(
            F.struct("family", "position", "list_no"),
            F.struct(F.col("list_no"), -F.col("position")),
        ).alias("w")
    )
    return best.select(
        "make_key",
        "model_key",
        F.col("w.family").alias("family"),
        F.col("w.position").cast("int").alias("position"),
        F.col("w.list_no").alias("list_no"),
    )


def family_list_problems(family_lists: DataFrame) -> DataFrame:
    """Skipped lines ('blank_make', 'short_list') and listings overridden by a later line."""
    lines = _family_lines(family_lists)
    skipped = lines.filter(F.col("skip").isNotNull()).select(
        "list_no", F.col("skip").alias("problem"), F.lit("").alias("model")
    )
    kept = lines.filter(F.col("skip").isNull()).select(
        "list_no",
        F.lower("make").alias("make_key"),
        F.explode(F.array_distinct(F.transform("pieces", lambda p: F.lower(p)))).alias("model"),
    )
    last = kept.groupBy("make_key", "model").agg(F.max("list_no").alias("_last"))
    overridden = (
        kept.join(last, ["make_key", "model"])
        .filter(F.col("list_no") < F.col("_last"))
        .select("list_no", F.lit("overridden").alias("problem"), "model")
    )
    return skipped.unionByName(overridden).distinct()


def with_family(df: DataFrame, families: DataFrame) -> DataFrame:
    """Attach family and position by case-insensitive (make, model); unlisted models are their own family.

    The family dimension is a small, fixed list; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    dim = families.select("make_key", "model_key", "family", "position")
    keyed = df.withColumn("make_key", F.lower("make")).withColumn("model_key", F.lower("model"))
    joined = keyed.join(dim, ["make_key", "model_key"], "left")
    return joined.withColumn("family", F.coalesce(F.col("family"), F.col("model"))).drop(
        "make_key", "model_key"
    )


def model_families(atoms_by_kind: DataFrame, families: DataFrame) -> DataFrame:
    """Distinct (kind, make, model) of the atoms with family and position."""
    models = atoms_by_kind.select("kind", "make", "model").distinct()
    return with_family(models, families).select("kind", "make", "model", "family", "position")


def family_run_counts(rules_by_kind: DataFrame, families: DataFrame) -> DataFrame:
    """Per (kind, make, family): lossless rules, distinct models and distinct sizes."""
    return (
        with_family(rules_by_kind, families)
        .groupBy("kind", "make", "family")
        .agg(
            F.count(F.lit(1)).alias("rules"),
            F.count_distinct("model").alias("models"),
            F.count_distinct("size").alias("sizes"),
        )
    )
