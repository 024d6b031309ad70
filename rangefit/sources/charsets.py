"""Text in charsets that Spark's readers and functions don't take by themselves.

In GBK no byte of a longer character equals a tab, a quote or a line end. A file can therefore be read
or written as ISO-8859-1, one character per byte, and its cells be turned into text afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTES = "ISO-8859-1"
_SETTINGS = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")


@contextmanager
def _every_charset(spark: SparkSession) -> Iterator[None]:
    """Columns selected in this block may name any charset of the JVM, and replace what it lacks.

    A column keeps these settings from when it is selected, so they are put back at once.
    """
    before = {k: v for k, v in spark.conf.getAll.items() if k in _SETTINGS}
    try:
        for key in _SETTINGS:
            spark.conf.set(key, "true")
        yield
    finally:
        for key in _SETTINGS:
            if key in before:
                spark.conf.set(key, before[key])
            else:
                spark.conf.unset(key)


def _recoded(rows: DataFrame, source: str, target: str, columns: list[str]) -> DataFrame:
    def recode(name: str) -> Column:
        return F.decode(F.encode(F.col(f"`{name}`"), source), target).alias(name)

    with _every_charset(rows.sparkSession):
        return rows.select([recode(c) if c in columns else F.col(f"`{c}`") for c in rows.columns])


def decode_cells(rows: DataFrame, charset: str, columns: list[str]) -> DataFrame:
    """Turn columns read byte by byte into text; bytes that aren't valid become U+FFFD."""
    return _recoded(rows, BYTES, charset, columns)


def encode_cells(rows: DataFrame, charset: str, columns: list[str]) -> DataFrame:
    """Turn text into columns to be written byte by byte; characters the charset lacks become '?'."""
    return _recoded(rows, charset, BYTES, columns)
