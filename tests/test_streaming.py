"""Streaming jobs: final results equal the batch answer, and a rerun counts nothing twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rangefit.operators import match
from rangefit.operators.conform import conform_rule_sheet
from rangefit.streaming import updates as streams
from rangefit.sources.tables import read_table


def test_late_lines_match_batch_and_rerun_is_stable(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    first = {r.src_file: r for r in streams.late_update_lines(spark, root).collect()}
    again = {r.src_file: r for r in streams.late_update_lines(spark, root).collect()}
    assert first == again
    raw = read_table(spark, root, "size_updates").dropDuplicates(["update_id"])
    lag = F.unix_micros("received_at") - F.unix_micros("edited_at")
    batch = raw.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > F.lit(86_400_000_000)).alias("late_lines"),
    )
    for r in batch.collect():
        assert (first[r.src_file].lines, first[r.src_file].late_lines) == (r.lines, r.late_lines)
    assert len(first) == batch.count()


def test_latest_sizes_match_batch(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = streams.stream_latest_atom_sizes(spark, root)
    atoms = streams.update_atoms(read_table(spark, root, "size_updates"))
    key = ["kind", "make", "model", "year", "version", "body", "cab", "bed"]
    batch = atoms.groupBy(*key).agg(
        F.max(F.struct("edited_at", "received_at", "update_id", "size")).alias("w")
    ).select(*key, F.col("w.size").alias("size"), F.col("w.update_id").alias("update_id"))
    assert got.select(*key, "size", "update_id").exceptAll(batch).count() == 0
    assert batch.exceptAll(got.select(*key, "size", "update_id")).count() == 0


def test_update_atoms_count_each_line_once(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = streams.stream_update_atoms(spark, root)
    assert got.count() == got.distinct().count()
    batch = streams.update_atoms(read_table(spark, root, "size_updates")).select(*streams.ATOM_COLUMNS).distinct()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def _land(updates, folder, name: str, where: str) -> None:
    updates.where(where).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_lines_that_land_last_count_however_old_they_are(spark, data_root, tmp_path):
    """The oldest lines land after newer ones, one file lands twice, and the job stops between."""
    updates = read_table(spark, os.path.join(data_root, "sf0.001"), "size_updates")
    cut = updates.approxQuantile("update_id", [0.3, 0.6], 0.0)
    source = f"{tmp_path}/in/*"
    waves = [[("new", f"update_id > {cut[1]}")],
             [("middle", f"update_id > {cut[0]} AND update_id <= {cut[1]}"), ("again", f"update_id > {cut[1]}")],
             [("old", f"update_id <= {cut[0]}")]]
    jobs = {"lines": streams.late_lines_query, "atoms": streams.atoms_query, "sizes": streams.latest_sizes_query}
    for wave in waves:
        for name, where in wave:
            _land(updates, f"{tmp_path}/in", name, where)
        for job, start in jobs.items():
            stream = streams.read_updates_stream(spark, source)
            start(stream, f"{tmp_path}/{job}-progress", f"{tmp_path}/{job}").awaitTermination()
    lines = streams.late_lines(spark.read.parquet(f"{tmp_path}/lines")).agg(F.sum("lines")).first()[0]
    assert lines == updates.select("update_id").distinct().count()
    atoms = spark.read.parquet(f"{tmp_path}/atoms")
    every = streams.update_atoms(updates.dropDuplicates(["update_id"]))
    want = every.select(*streams.ATOM_COLUMNS)
    assert atoms.exceptAll(want).count() == 0 and want.exceptAll(atoms).count() == 0
    sizes = streams.latest_sizes(spark.read.parquet(f"{tmp_path}/sizes"))
    assert sizes.count() == every.select("kind", "make", "model", "year", "version", "body", "cab", "bed").distinct().count()


def test_small_files_that_wait_are_read_together(spark, tmp_path):
    for day in range(1, 4):
        line = f"SELECT {day}L AS update_id, 'add-{day}.tsv' AS src_file, TIMESTAMP '2026-01-0{day}' AS edited_at"
        spark.sql(line).withColumn("received_at", F.col("edited_at")).coalesce(1).write.parquet(f"{tmp_path}/in/{day}")
    stream = streams.read_updates_stream(spark, f"{tmp_path}/in/*")
    query = streams.late_lines_query(stream, f"{tmp_path}/progress", f"{tmp_path}/lines")
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [3]
    assert streams.late_lines(spark.read.parquet(f"{tmp_path}/lines")).count() == 3


@pytest.mark.parametrize("start", [streams.atoms_query, streams.latest_sizes_query])
def test_a_backlog_of_files_takes_one_trigger(spark, data_root, tmp_path, start):
    updates = read_table(spark, os.path.join(data_root, "sf0.001"), "size_updates").limit(30)
    for part in range(3):
        _land(updates, f"{tmp_path}/in", str(part), f"update_id % 3 = {part}")
    query = start(streams.read_updates_stream(spark, f"{tmp_path}/in/*"), f"{tmp_path}/progress", f"{tmp_path}/out")
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [30]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_verdicts_equal_those_of_the_matchers(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = streams.stream_audit_updates(spark, root)
    rules = conform_rule_sheet(read_table(spark, root, "rule_sheets"))
    lines = read_table(spark, root, "size_updates").dropDuplicates(["update_id"])
    atoms = streams.update_atoms(lines).select(*streams.ATOM_COLUMNS)
    has_cab = (F.col("cab") != "") | (F.col("bed") != "")
    verdicts = match.atom_verdicts(atoms.where(~has_cab), rules, False).unionByName(
        match.atom_verdicts(atoms.where(has_cab), rules, True)
    )
    want = match.with_verdicts(atoms, verdicts).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.select("verdict").distinct().count() > 1
