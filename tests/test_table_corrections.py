"""Jobs that help to correct the tables, against plain computations on the small tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import UTC, datetime
from fractions import Fraction
from itertools import combinations

import pytest

from rangefit.operators import expand
from rangefit.plans import audit, corrections, sheet, updates
from rangefit.sources.tables import read_table
from rangefit.streaming.updates import update_atoms

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@FOLDERS
def test_deciding_columns_equal_counted_pairs(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    names = corrections.SIZE_COLUMNS
    rows = [tuple(r) for r in sheet.sized_rows(spark, root).select(*names, "size").collect()]

    def pairs(keys) -> int:
        return sum(n * (n - 1) // 2 for n in Counter(keys).values())

    want = {}
    for k in range(1, len(names) + 1):
        for chosen in combinations(range(len(names)), k):
            total = pairs(tuple(r[i] for i in chosen) for r in rows)
            want[chosen] = (total, pairs((r[-1], *[r[i] for i in chosen]) for r in rows))
    share = {c: Fraction(same, total) if total else None for c, (total, same) in want.items()}
    got = {r.column_set: r for r in corrections.size_deciding_columns(spark, root).collect()}
    assert len(got) == 127
    for chosen, (total, same) in want.items():
        r = got["+".join(names[i] for i in chosen)]
        adds = share[chosen] is not None and all(
            share[less] < share[chosen] for less in combinations(chosen, len(chosen) - 1) if less
        )
        assert (r.pairs, r.same_size, r.minimal) == (total, same, adds)
        assert r.share == (same / total if total else None)


@FOLDERS
def test_month_ends_equal_a_replay(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    lines = defaultdict(list)
    key = updates.ATOM_KEY[:-1]
    atoms = update_atoms(read_table(spark, root, "size_updates"))
    for r in atoms.selectExpr(*key, "size", "update_id", "unix_micros(edited_at) e", "unix_micros(received_at) r").collect():
        lines[tuple(r[c] for c in key)].append((r.e, r.r, r.update_id, r["size"]))
    want = set()
    for m in range(1, 13):
        end = datetime(2026 + m // 12, m % 12 + 1, 1, tzinfo=UTC).timestamp() * 1_000_000
        for fact, all_edits in lines.items():
            known = max((x for x in all_edits if x[1] < end), default=(None,))[-1]
            edited = max((x for x in all_edits if x[0] < end), default=(None,))[-1]
            if known or edited:
                want.add((f"2026-{m:02}", *fact, known, edited))
    got = updates.month_end_sizes(spark, root).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


@FOLDERS
def test_repaired_rules_hold_each_fact_once(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rules = corrections.repair_rule_sheets(spark, root).collect()
    facts = {tuple(r) for r in expand.atoms_of_both_kinds(sheet.sized_rows(spark, root)).select(*corrections.FACT).distinct().collect()}
    held = Counter()
    for r in rules:
        if r.rule_id is None:
            years = [int(y) for y in r.year.split("-")]
            for year in range(years[0], years[-1] + 1):
                held[r.kind, r.make, r.model, year, r.version, r.const, r.cab, r.bed, r.backsize] += 1
    new = set(held)
    kept = {r.rule_id for r in rules} - {None}
    for r in audit.match_non_pickup_atoms(spark, root).distinct().collect():
        if r.rule_id in kept:
            held["非皮卡", r.make, r.model, r.year, r.version, r.body, "", "", r.size] += 1
    for r in audit.match_pickup_atoms_audit(spark, root).drop("car").distinct().collect():
        if r.rule_id in kept:
            held["皮卡", r.make, r.model, r.year, r.version, "", r.cab, r.bed, r.size] += 1
    assert set(held) == facts and set(held.values()) == {1} and new
    status = {r.rule_id: r.status for r in audit.rule_sheet_scorecard(spark, root).collect()}
    assert all(status[k] == "right" for k in kept)


def test_column_sets_are_counted_where_the_rows_lie(spark, monkeypatch):
    """A row counts for many sets; shuffling it for each of them takes many times the table's size."""
    monkeypatch.setattr(corrections, "ROWS_A_TASK", 1)
    counted = spark.createDataFrame([("a", "x", "S", 2), ("a", "y", "S", 1), ("b", "x", "M", 1)], "make string, body string, size string, n long")
    pairs = corrections._equal_pairs(counted, "make", ["body"], "size", {"make": 4, "body": 2})
    assert sorted(map(tuple, pairs.collect())) == [(0, 1, 1), (2, 3, 3)]
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning(") == 2
