"""The audit against a direct row-by-row evaluation of the matching rules in Python."""

from __future__ import annotations

import os
import re

import pytest

from conftest import assert_same, duck, plain_tokens
from rangefit.plans import audit, audit_sql, sheet


def _version_ok(rule_version: str, atom_version: str) -> bool:
    atom_tokens = plain_tokens(atom_version)
    rule_tokens = plain_tokens(rule_version)
    if rule_version == "":
        return atom_version == ""
    if rule_version.lower().startswith("incl:"):
        return atom_version == "" or bool(atom_tokens & rule_tokens)
    return bool(atom_tokens & rule_tokens)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (audit.conform_rule_sheet, audit_sql.CONFORM_RULE_SHEET_SQL),
        (audit.split_runs_at_rule_bounds, audit_sql.SPLIT_RUNS_AT_RULE_BOUNDS_SQL),
        (audit.match_non_pickup_atoms, audit_sql.MATCH_NON_PICKUP_ATOMS_SQL),
        (audit.atoms_in_rule_scope, audit_sql.ATOMS_IN_RULE_SCOPE_SQL),
        (audit.rule_sheet_overlaps, audit_sql.RULE_SHEET_OVERLAPS_SQL),
        (audit.audit_non_pickup_rules, audit_sql.AUDIT_NON_PICKUP_RULES_SQL),
        (sheet.version_scopes, audit_sql.VERSION_SCOPES_SQL),
        (sheet.door_keys, audit_sql.DOOR_KEYS_SQL),
    ],
    ids=[
        "conform_rule_sheet",
        "split_runs_at_rule_bounds",
        "match_non_pickup",
        "atoms_in_scope",
        "overlaps",
        "audit_np",
        "version_scopes",
        "door_keys",
    ],
)
def test_rule_sheet_jobs_match_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize(
    "job",
    [
        audit.atoms_in_rule_scope,
        audit.audit_non_pickup_rules,
        audit.audit_verdict_summary,
        audit.match_non_pickup_atoms,
        audit.rule_sheet_scorecard,
        audit.audit_rule_sheets,
    ],
)
def test_rules_by_model_and_year_are_never_broadcast(spark, tmp_path, job):
    """Few bytes of rules name many models and years, which don't fit on one machine."""
    rules = "(0L, 'a.tsv', '', '', 'Aro', 'M1/M2', '1990-2020', '', '', '', '', 'S1')"
    columns = "rule_id, sheet, kind, car, make, model, year, version, const, cab, bed, backsize"
    spark.sql(f"SELECT * FROM VALUES {rules} AS t({columns})").write.parquet(f"{tmp_path}/rule_sheets.parquet")
    cells = ["car", "make", "model", "start_year", "years", "body", "version", "category", "cab", "bed_ft"]
    row = {c: "" for c in cells} | {"make": "Aro", "model": "M1", "years": "1990-2020"}
    row |= {"final_size": "S1", "matched_size": "", "src_file": "a.tsv"}
    sheet_rows = spark.createDataFrame([row]).selectExpr("0L AS row_id", "2L AS line_no", "*")
    sheet_rows.write.parquet(f"{tmp_path}/size_rows.parquet")
    result = job(spark, str(tmp_path))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastHashJoin \[make#\d+, model#\d+, year#\d+\]", plan)
    assert result.count() > 0


def test_overlaps_pair_the_rules_of_a_set_without_a_join(spark, data_root):
    """A set is paired within its own row; joining sets to themselves gathered them on one machine."""
    pairs = audit.rule_sheet_overlaps(spark, os.path.join(data_root, "sf0.001"))
    assert "Join [hits#" not in pairs._jdf.queryExecution().executedPlan().toString()
