"""Staged pickup compression on hand-built rows: gap closing and bed merging, with conflicts."""

from __future__ import annotations

from rangefit.operators import runs
from rangefit.plans.staged import merge_pickup_beds

ATOM = "car string, make string, model string, year int, version string, cab string, bed string, size string"


def atoms_df(spark, rows):
    return spark.createDataFrame([("Make T", "Make", "T", y, "", cab, bed, size) for y, cab, bed, size in rows], ATOM)


def staged_rules(spark, rows):
    atoms = atoms_df(spark, rows)
    lossless = runs.lossless_pickup_rules(atoms)
    conflicts = runs.pickup_size_conflicts(lossless, atoms)
    closed = runs.close_pickup_gaps(lossless, conflicts).drop("closed")
    rules, log = merge_pickup_beds(closed, atoms)
    return sorted(
        (r.bed, r.size, r.year_start, r.year_end) for r in rules.collect()
    ), closed


def test_gap_closes_without_conflict(spark):
    rules, _ = staged_rules(spark, [(2010, "Crew", "6.5", "S"), (2012, "Crew", "6.5", "S")])
    assert rules == [("6.5", "S", 2010, 2012)]


def test_gap_stays_with_conflict(spark):
    rows = [(2010, "Crew", "6.5", "S"), (2012, "Crew", "6.5", "S"), (2011, "Crew", "6.5", "M")]
    rules, _ = staged_rules(spark, rows)
    assert rules == [("6.5", "M", 2011, 2011), ("6.5", "S", 2010, 2010), ("6.5", "S", 2012, 2012)]


def test_beds_unite_into_envelope(spark):
    rules, _ = staged_rules(spark, [(2010, "Crew", "5.5", "S"), (2011, "Crew", "8", "S")])
    assert rules == [("5.5-8", "S", 2010, 2011)]


def test_beds_stay_apart_with_conflict(spark):
    rows = [(2010, "Crew", "5.5", "S"), (2011, "Crew", "8", "S"), (2010, "Crew", "6.5", "M")]
    rules, _ = staged_rules(spark, rows)
    assert ("5.5", "S", 2010, 2010) in rules and ("8", "S", 2011, 2011) in rules
