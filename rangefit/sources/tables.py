"""Readers for the tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangefit.functions.text import clean
from rangefit.session import written
from rangefit.sources.charsets import BYTES, decode_cells


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_sheet_tsv(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    multi_line: bool = False,
    line_numbers: bool = False,
) -> DataFrame:
    """A headered tab-separated sheet with every column as text.

    'NA' and similar stay text; empty cells are ''. Headers are cleaned (BOM, padding) so the
    conform step can map them. Rows get a ``row_id`` in
    file order unless the sheet has one. ``encoding`` may be 'utf-8', 'utf-8-sig' or 'gbk'. Quoted
    cells spanning lines need ``multi_line=True``, which reads each file in one task.

    With ``line_numbers``, rows get their ``line_no`` instead of a ``row_id``: the header is line 1, and
    the numbers run on through the files of a folder as if they shared one header. Every row must be
    one line, and no line may be empty.
    """
    gbk = encoding.lower() == "gbk"
    df = (
        spark.read.option("sep", "\t")
        .option("header", "true")
        .option("inferSchema", "false")
        .option("encoding", BYTES if gbk else "utf-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    headers = [h.encode("latin-1").decode("gbk", "replace") if gbk else h for h in df.columns]
    headers = [h.replace("\ufeff", "").replace("\u200b", "").strip() for h in headers]
    place = {"_file": "_metadata.file_path", "_block": "_metadata.file_block_start"} if line_numbers else {}
    cells = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(h) for c, h in zip(df.columns, headers, strict=True)]
    df = df.select(*cells, *[F.col(c).alias(name) for name, c in place.items()])
    if gbk:
        df = decode_cells(df, "gbk", headers)
    if line_numbers:
        return _with_file_lines(df)
    return df if "row_id" in headers else df.withColumn("row_id", F.monotonically_increasing_id())


def _with_file_lines(rows: DataFrame) -> DataFrame:
    """Replace _file and _block, which say where a row was read, by its line number.

    Each block of a file is read in order by one task, so only the blocks' row counts are summed.
    """
    rows = written(rows.withColumn("_at", F.monotonically_increasing_id()), "sheet-lines")
    blocks = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 2).alias("_shift")
    )
    placed = rows.join(F.broadcast(starts), ["_file", "_block"])
    return placed.withColumn("line_no", F.col("_at") + F.col("_shift")).drop("_file", "_block", "_at", "_shift")


__all__ = ["read_table", "read_sheet_tsv", "clean"]
