"""Shared fixtures: one local Spark session, the test table folders and a DuckDB oracle runner."""

from __future__ import annotations

import math
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "size_rows",
    "size_updates",
    "family_lists",
    "submodel_catalog",
    "fitment_catalog",
    "rule_sheets",
    "lineitem",
    "part",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rangefit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rangefit-test-ckpt-"))
    yield session
    session.stop()


def plain_tokens(version: str) -> frozenset[str]:
    """The tokens of a version text, read without Spark."""
    text = re.sub(r"\b(incl|Incl|INCL|excl|Excl|EXCL|exp|Exp|EXP)\s*:", "", version)
    found = re.findall(r"(?:\b[A-Za-z]\s*/\s*[A-Za-z]\b|[^/])+", text)
    return frozenset(re.sub(r"\s*/\s*", "/", t.strip()) for t in found) - {""}


class _Read(dict):
    def __init__(self, read):
        super().__init__()
        self.read = read

    def __missing__(self, text):
        return self.setdefault(text, self.read(text))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    cols = spark_df.columns
    a = rows_of_spark(spark_df)
    b = rows_of_duck(con, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if a != b:
        sa, sb = set(a), set(b)
        only_a = sorted(sa - sb, key=repr)[:5]
        only_b = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(f"rows differ; only in spark: {only_a}; only in sql: {only_b}")
