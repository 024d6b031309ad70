"""The corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangefit.llm import (
    decontaminate,
    extraction,
    fingerprint,
    lines,
    neardup,
    packing,
    phrases,
    privacy,
    quality,
    rules,
    sharding,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their sequence and place, for sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learnt from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out)
    model = quality.train(docs, labels)
    scored = quality.score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many recur elsewhere and go, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = lines.drop_repeated_lines(docs)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what the quality rules count, and whether they keep it."""
    verdicts = rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return verdicts.drop("lang")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return neardup.duplicate_groups(_table(spark, folder, "documents"))


def shard_placements(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, out of 64."""
    return sharding.assign_shards(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited text and to the next document."""
    return fingerprint.fingerprint_with_next(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document."""
    docs = _table(spark, folder, "documents")
    return decontaminate.find_leaks(docs, _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts, and all spans as kind:start:end."""
    found = privacy.find_personal_data(_table(spark, folder, "documents"))
    every = F.array_join(F.filter(F.array("base", "added"), lambda x: x != ""), ",")
    return found.select(
        "doc_id",
        *[f"n_{kind}" for kind in privacy.KINDS],
        F.sha2("base", 256).alias("base_sha256"),
        every.alias("spans"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each page."""
    return extraction.extract_main_text(_table(spark, folder, "pages"))
