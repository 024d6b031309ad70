"""Add-batch jobs against their reference SQL, and the change set against a recomputation."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, duck
from rangefit.plans import updates, updates_sql

CASES = [
    (updates.apply_size_updates, updates_sql.APPLY_SIZE_UPDATES_SQL),
    (updates.resolve_update_aliases, updates_sql.RESOLVE_UPDATE_ALIASES_SQL),
    (updates.atoms_changed_by_updates, updates_sql.ATOMS_CHANGED_BY_UPDATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_updates_match_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_atoms_match_sql(spark, data_root, folder):
    from rangefit.streaming import updates as streams

    root = os.path.join(data_root, folder)
    assert_same(streams.stream_update_atoms(spark, root), duck(root), updates_sql.STREAM_UPDATE_ATOMS_SQL)


def test_refresh_equals_full_rebuild(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    refreshed = updates.refresh_lossless_rules(spark, root)
    merged = updates.as_sized(updates.merged_rows(spark, root))
    rebuilt = updates.lossless_both(merged)
    assert refreshed.exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(refreshed).count() == 0
