"""Hand-worked cases of version text, labelled steps, add-batches, sheets as text and numbering."""

from __future__ import annotations

from rangefit.functions.versions import door_column_key, door_key, version_tokens
from rangefit.plans import audit, updates
from rangefit.sources import read_sheet_tsv
from rangefit.vocab import PICKUP

RULE = "make string, model string, body string, version string, size string, year_start int, year_end int"
ATOM = "make string, model string, year int, body string, version string, size string"
SIZED = (
    "row_id long, kind string, car string, make string, model string, years string, body string, "
    "version string, cab string, bed string, size string, start_year string"
)


def test_version_text(spark):
    cases = {
        "K / T": ["K/T"], "K/T/V": ["K/T", "V"], "Incl: GT/RS/GT": ["GT", "RS"], "Sport K/T/ X": ["Sport K/T", "X"],
        "EXCL :A/BC": ["A", "BC"], "": [], " / ": [], "a/b c/d": ["a/b c/d"], "Fincl: x": ["Fincl: x"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.t for r in df.select("v", version_tokens("v").alias("t")).collect()}
    assert got == cases
    doors = {"2dr Sport": "2", "2-door/4-door": "2/4", "Sport": "", "4  -  Door": "4", "12dr": "", "4drs": ""}
    df = spark.createDataFrame([(k,) for k in doors], "v string")
    assert {r.v: r.d for r in df.select("v", door_key(version_tokens("v")).alias("d")).collect()} == doors


def test_new_car_names_and_piped_pickups_reach_the_refreshed_rules(spark, tmp_path):
    def row(i: int, car: str, model: str, size: str) -> tuple:
        return (i, PICKUP, car, "M", model, "2010", "", "", "Crew", "5.5", size, "")

    before = spark.createDataFrame([row(1, "M A", "A", "S"), row(2, "M B", "B|C", "S")], SIZED)
    after = spark.createDataFrame(
        [row(1, "M A", "A", "S"), row(3, "M  A new", "A", "S"), row(2, "M B", "B|C", "L")], SIZED
    )
    families = spark.createDataFrame([], "make_key string, model_key string, family string, position int")
    table = f"{tmp_path}/rules"
    updates.start_rule_table(before, families, table)
    without_a = after.where("model <> 'A'")
    # the second refresh repeats the first, and the last leaves a family without rules
    for old, new, rules in ((before, after, 3), (before, after, 3), (after, without_a, 1)):
        updates.refresh_rule_table(old, new, families, table)
        got, want = updates.current_rules(spark, table), updates.lossless_both(new)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and want.count() == rules


def test_text_sheets_bring_row_ids(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("﻿make\tmodel\nNA\tx\n\ty\n", "utf-8")
    rows = read_sheet_tsv(spark, str(tmp_path)).collect()
    assert [(r.make, r.model) for r in rows] == [("NA", "x"), ("", "y")]
    assert len({r.row_id for r in rows}) == 2


def test_door_columns(spark):
    cases = {"2": "2", "4": "4", "4-door": "4", "2 DR": "2", "4门": "4", "2/4": "2/4", "4 doors, 2 doors": "2/4",
             "24": "", "5": "", "n/a": "", "4dr": "4"}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    assert {r.d: r.k for r in df.select("d", door_column_key(df["d"]).alias("k")).collect()} == cases


def test_scorecard_counts_facts_by_size(spark):
    rules = spark.createDataFrame([(1, "a", "S"), (2, "a", "M"), (3, "b", "S"), (4, "b", "")], "rule_id long, sheet string, size string")
    facts = [(1, "S"), (1, "S"), (2, "T"), (2, "L"), (3, "S"), (3, "L"), (3, "L")]
    got = audit.scorecard_of(rules, spark.createDataFrame(facts, "rule_id long, size string")).collect()
    assert sorted(tuple(r)[:1] + tuple(r)[2:5] + (r.main_size or "-",) for r in got) == [
        (1, 2, 2, "right", "S"), (2, 2, 0, "wrong", "L"), (3, 3, 1, "mixed", "L"), (4, 0, 0, "unused", "-")]
