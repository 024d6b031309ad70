"""Removing lines that recur across documents, against levelled sorted runs of line hashes.

Batches of documents are taken in descending order of doc_id. The lines of a batch are
anti-joined with the runs: lines not met before become a new sorted run, the rest are recorded as
repeats of a known line. Runs gather in levels; when a level is full, its runs are merged into one
of the next level, so a batch meets few runs however many came before. Since larger ids come
first, the first document that brings a line is the one that keeps it.

Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangefit.session import new_table_path, written

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4

#: Runs that a level holds before they are merged into one of the next level.
FANOUT = 2

KEY = ["h1", "h2"]
RUN_SCHEMA = "h1 long, h2 int, keeper long, n_docs long"
REPEAT_SCHEMA = "h1 long, h2 int, n_docs long"

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, and with A-Z in lower case."""
    key = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(key) == F.length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, _UPPER, _UPPER.lower()))


def _hashes(key: Column) -> Column:
    """96 bits that stand for a key."""
    return F.struct(F.xxhash64(key).alias("h1"), F.hash(key).alias("h2"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The distinct (h1, h2, doc_id) of all lines whose key has at least ``min_chars``."""
    line = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.explode(_lines(F.col("text"))).alias("line")
    )
    long_enough = line.where(F.length(F.btrim("line", F.lit(_SPACE))) >= min_chars)
    keyed = long_enough.select("doc_id", _hashes(line_key(F.col("line"))).alias("k"))
    return keyed.select("k.h1", "k.h2", "doc_id").distinct()


class LineRuns:
    """Sorted runs of line hashes in the shared folder, by level; no two runs share a line."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark = spark
        self.fanout = fanout
        self.root = new_table_path(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.repeats: list[str] = []
        self.count = 0

    def _path(self, name: str) -> str:
        self.count += 1
        return f"{self.root}/{name}-{self.count}"

    def known(self) -> DataFrame:
        """All lines met so far: h1, h2, the document that keeps them, and its batch's count."""
        paths = [p for level in self.levels for p in level]
        reader = self.spark.read.schema(RUN_SCHEMA)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], RUN_SCHEMA)

    def add(self, lines: DataFrame) -> None:
        """Take in the distinct (h1, h2, doc_id) of a batch whose ids are below all earlier ones."""
        batch = lines.groupBy(*KEY).agg(
            F.max("doc_id").alias("keeper"), F.count(F.lit(1)).alias("n_docs")
        )
        known = self.known().select(*KEY)
        run, repeats = self._path("run"), self._path("repeats")
        fresh = batch.join(known, KEY, "left_anti").select(*KEY, "keeper", "n_docs")
        fresh.sortWithinPartitions(*KEY).write.parquet(run)
        if any(self.levels):
            again = batch.join(known, KEY, "left_semi").select(*KEY, "n_docs")
            again.write.parquet(repeats)
            self.repeats.append(repeats)
        self.levels[0].append(run)
        self._compact()

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) > self.fanout:
            merged = self._path("run")
            runs = self.spark.read.schema(RUN_SCHEMA).parquet(*self.levels[level])
            runs.repartition(*KEY).sortWithinPartitions(*KEY).write.parquet(merged)
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(merged)

    def repeated(self, min_docs: int) -> DataFrame:
        """h1, h2 and keeper of the lines found in at least ``min_docs`` documents."""
        runs = self.known()
        if not self.repeats:
            return runs.where(F.col("n_docs") >= min_docs).select(*KEY, "keeper")
        later = self.spark.read.schema(REPEAT_SCHEMA).parquet(*self.repeats)
        more = later.groupBy(*KEY).agg(F.sum("n_docs").alias("later"))
        total = F.col("n_docs") + F.coalesce("later", F.lit(0))
        return runs.join(more, KEY, "left").where(total >= min_docs).select(*KEY, "keeper")


def repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES
) -> DataFrame:
    """doc_id and the array ``lost`` of line hashes that the document must give up."""
    spark = docs.sparkSession
    bounds = docs.agg(
        F.percentile_approx(
            F.col("doc_id").cast("long"), [k / batches for k in range(1, batches)], 1000
        )
    ).first()[0]
    cuts = sorted(set(bounds or []))
    path = new_table_path(spark, "document-lines")
    batch = reduce(lambda n, c: n + (F.col("doc_id") >= c).cast("int"), cuts, F.lit(0))
    lines = document_lines(docs, min_chars).withColumn("batch", batch)
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("h1 long, h2 int, doc_id long, batch int").parquet(path)
    runs = LineRuns(spark)
    for k in range(len(cuts), -1, -1):
        runs.add(lines.where(F.col("batch") == k).drop("batch"))
    # read back, both sides of the join are dealt out anew, so Spark can split a very common line
    repeated = written(runs.repeated(min_docs), "repeated-lines")
    lost = lines.join(repeated, KEY).where(F.col("doc_id") != F.col("keeper"))
    return lost.groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("lost"))


def _kept_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Each row of the documents as ``row``, its number of lines, and the lines it keeps."""
    lost = repeated_lines(docs, min_chars, min_docs)
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    joined = row.join(lost, "doc_id", "left")
    lines = _lines(F.col("row.text"))
    kept = F.when(F.col("lost").isNull(), lines).otherwise(
        F.filter(
            lines,
            lambda x: (F.length(F.btrim(x, F.lit(_SPACE))) < min_chars)
            | ~F.array_contains(F.col("lost"), _hashes(line_key(x))),
        )
    )
    return joined.select("row", F.size(lines).cast("long").alias("n"), kept.alias("kept"))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """doc_id, text without repeated lines, n_lines (before) and n_dropped of every row.

    Lines of at least ``min_chars`` characters found in at least ``min_docs`` documents stay only
    in the largest doc_id that has them, there in every place. Null text counts as one empty
    line. Rows that share a doc_id are one document; rows without a doc_id keep all lines and do
    not count as documents.
    """
    return _kept_lines(docs, min_chars, min_docs).select(
        "row.doc_id",
        F.array_join("kept", "\n").alias("text"),
        F.col("n").alias("n_lines"),
        (F.col("n") - F.size("kept")).alias("n_dropped"),
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with repeated lines taken out of ``text``.

    A column ``n_chars`` is kept up to date.
    """
    cut = _kept_lines(docs, MIN_CHARS, MIN_DOCS).withColumn("text", F.array_join("kept", "\n"))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return cut.select(
        *[new.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema]
    )
