"""Sheet jobs against their reference SQL on the small and the odd (dirty) tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, duck
from rangefit.plans import sheet, sheet_sql, view

CASES = [
    (sheet.clean_size_cells, sheet_sql.CLEAN_SIZE_CELLS_SQL),
    (sheet.ingest_size_sheet, sheet_sql.INGEST_SIZE_SHEET_SQL),
    (sheet.explode_years, sheet_sql.EXPLODE_YEARS_SQL),
    (sheet.explode_models, sheet_sql.EXPLODE_MODELS_SQL),
    (sheet.explode_body_cab_tokens, sheet_sql.EXPLODE_BODY_CAB_TOKENS_SQL),
    (sheet.non_pickup_atoms, sheet_sql.NON_PICKUP_ATOMS_SQL),
    (sheet.pickup_atoms, sheet_sql.PICKUP_ATOMS_SQL),
    (sheet.lossless_non_pickup_rules, sheet_sql.LOSSLESS_NON_PICKUP_RULES_SQL),
    (sheet.lossless_pickup_rules, sheet_sql.LOSSLESS_PICKUP_RULES_SQL),
    (sheet.input_violations, sheet_sql.INPUT_VIOLATIONS_SQL),
    (sheet.rows_without_years, sheet_sql.ROWS_WITHOUT_YEARS_SQL),
    (sheet.unsized_rows_by_make, sheet_sql.UNSIZED_ROWS_BY_MAKE_SQL),
    (sheet.family_dimension, sheet_sql.FAMILY_DIMENSION_SQL),
    (sheet.model_families, sheet_sql.MODEL_FAMILIES_SQL),
    (sheet.year_coverage, sheet_sql.YEAR_COVERAGE_SQL),
    (view.entry_lossless_view, sheet_sql.ENTRY_LOSSLESS_VIEW_SQL),
    (sheet.atom_delivery_order, sheet_sql.ATOM_DELIVERY_ORDER_SQL),
    (sheet.render_non_pickup_lossless, sheet_sql.RENDER_NON_PICKUP_LOSSLESS_SQL),
    (sheet.render_pickup_lossless, sheet_sql.RENDER_PICKUP_LOSSLESS_SQL),
    (sheet.hide_sole_body, sheet_sql.HIDE_SOLE_BODY_SQL),
    (sheet.family_list_problems, sheet_sql.FAMILY_LIST_PROBLEMS_SQL),
    (sheet.family_run_counts, sheet_sql.FAMILY_RUN_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    if job is view.entry_lossless_view and not os.path.exists(os.path.join(root, "part.parquet")):
        pytest.skip("no order tables here")
    assert_same(job(spark, root), duck(root), sql)
