"""A size sheet derived from the order tables, for the entry job and for timing.

Parts stand for vehicles: brand is the make, name the model, type the body; a line item's ship
year is the model year, its line status chooses the base or the 'Sport' version, and the part
size gives the product size. The compression then runs on this view as on any sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangefit.operators.runs import lossless_runs
from rangefit.sources.tables import read_table

VIEW_KEY = ["make", "model", "body", "version", "year"]


def lineitem_part_facts(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """(make, model, body, version, year, size) facts of line items joined to their parts.

    Line items are first reduced to distinct (part, year, version) so the join with parts
    carries at most a few rows per part instead of every line item.
    """
    items = (
        lineitem.filter(F.col("l_shipdate").isNotNull())
        .select(
            F.col("l_partkey").alias("p_partkey"),
            F.year("l_shipdate").alias("year"),
            F.when(F.col("l_linestatus") == F.lit("F"), F.lit("")).otherwise(F.lit("Sport")).alias("version"),
        )
        .distinct()
    )
    parts = part.filter(F.col("p_size").isNotNull()).select(
        "p_partkey",
        F.col("p_brand").alias("make"),
        F.col("p_name").alias("model"),
        F.coalesce(F.col("p_type"), F.lit("")).alias("body"),
        F.concat(F.lit("S"), F.floor(F.col("p_size") / F.lit(17)).cast("bigint").cast("string")).alias("size"),
    )
    return items.join(parts, "p_partkey").select(*VIEW_KEY, "size")


def lossless_view_rules(facts: DataFrame) -> DataFrame:
    """Greatest size per (make, model, body, version, year), then maximal year runs per size."""
    one_size = facts.groupBy(*VIEW_KEY).agg(F.max("size").alias("size"))
    return lossless_runs(one_size, ["make", "model", "body", "version", "size"])


def entry_lossless_view(spark: SparkSession, root: str) -> DataFrame:
    """Fewest exact year ranges per size on the lineitem ⋈ part size view."""
    facts = lineitem_part_facts(read_table(spark, root, "lineitem"), read_table(spark, root, "part"))
    return lossless_view_rules(facts)
