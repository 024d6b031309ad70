"""Reference SQL (DuckDB dialect) for conforming rule tables and cutting runs at rule bounds."""

from __future__ import annotations

from rangefit.plans.sheet_sql import (
    CLEANED_ROWS,
    NON_PICKUP_ATOMS_CTE,
    _runs,
    clean,
    trim_space,
    year_list,
)


def _ordered_distinct(x: str) -> str:
    """Distinct elements of a list, first occurrences kept in order."""
    return f"list_filter({x}, lambda v, i: list_position({x}, v) = i)"


def _pieces(x: str) -> str:
    split = f"list_transform(string_split({x}, '/'), lambda p: {trim_space('p')})"
    return _ordered_distinct(f"list_filter({split}, lambda p: p <> '')")


RULES_CTE = f"""
rules AS (
  SELECT rule_id, {clean('make')} AS make,
         {_ordered_distinct(f"list_filter(list_concat([{clean('model')}], {_pieces(clean('model'))}), lambda p: p <> '')")} AS models,
         {year_list(clean('year'))} AS years, {clean('version')} AS version,
         {_pieces(clean('const'))} AS bodies, {_pieces(clean('cab'))} AS cabs,
         {clean('bed')} AS bed, {clean('backsize')} AS size
  FROM rule_sheets
)"""

CONFORM_RULE_SHEET_SQL = f"""
WITH {RULES_CTE}
SELECT rule_id, make, models, years, version, bodies, cabs, bed, size FROM rules"""

SPLIT_RUNS_AT_RULE_BOUNDS_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}, {RULES_CTE},
runs AS ({_runs('np_atoms', ['make', 'model', 'body', 'version', 'size'])}),
rule_years AS (
  SELECT rule_id, make, m.model, y.year FROM rules, unnest(models) AS m(model), unnest(years) AS y(year)
  WHERE len(cabs) = 0 AND bed = ''
),
rule_runs AS ({_runs('rule_years', ['rule_id', 'make', 'model'])}),
cuts AS (
  SELECT DISTINCT make, model, year_start AS cut FROM rule_runs
  UNION SELECT DISTINCT make, model, year_end + 1 FROM rule_runs
),
bounds AS (
  SELECT r.make, r.model, r.body, r.version, r.size, r.year_start, r.year_end,
         list_sort(list(c.cut) FILTER (WHERE c.cut > r.year_start AND c.cut <= r.year_end)) AS inner_cuts
  FROM runs r JOIN cuts c ON r.make = c.make AND r.model = c.model
  GROUP BY ALL
)
SELECT make, model, body, version, size,
       CAST(starts[i] AS INTEGER) AS year_start, CAST(ends[i] AS INTEGER) AS year_end
FROM (
  SELECT *, list_concat([year_start], inner_cuts) AS starts,
         list_concat(list_transform(inner_cuts, lambda c: c - 1), [year_end]) AS ends
  FROM bounds
), range(1, len(starts) + 1) AS t(i)"""


def version_tokens(v: str) -> str:
    """Ordered distinct version tokens: longest stretches without a slash, save one in 'K/T'."""
    labels = "|".join(["incl", "Incl", "INCL", "excl", "Excl", "EXCL", "exp", "Exp", "EXP"])
    unlabelled = rf"regexp_replace({v}, '\b({labels})\s*:', '', 'g')"
    stretches = rf"regexp_extract_all({unlabelled}, '(\b[A-Za-z]\s*/\s*[A-Za-z]\b|[^/])+')"
    tidy = rf"list_transform({stretches}, lambda p: regexp_replace({trim_space('p')}, '\s*/\s*', '/'))"
    return _ordered_distinct(f"list_filter({tidy}, lambda p: p <> '')")


def version_match(rule_v: str, atom_v: str) -> str:
    overlap = f"len(list_intersect({version_tokens(rule_v)}, {version_tokens(atom_v)})) > 0"
    return (
        f"(CASE WHEN {rule_v} = '' THEN {atom_v} = '' "
        f"WHEN lower({rule_v}) LIKE 'incl:%' THEN ({atom_v} = '' OR {overlap}) ELSE {overlap} END)"
    )


MATCH_NON_PICKUP_ATOMS_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}, {RULES_CTE},
keys AS (
  SELECT rule_id, make, m.model, y.year, version AS rule_version, bodies, size AS rule_size
  FROM rules, unnest(models) AS m(model), unnest(years) AS y(year)
  WHERE len(cabs) = 0 AND bed = '' AND size <> ''
)
SELECT DISTINCT a.make, a.model, a.year, a.body, a.version, a.size, k.rule_id, k.rule_size
FROM np_atoms a JOIN keys k ON a.make = k.make AND a.model = k.model AND a.year = k.year
WHERE (len(k.bodies) = 0 OR list_contains(k.bodies, a.body))
  AND {version_match('k.rule_version', 'a.version')}"""

ATOMS_IN_RULE_SCOPE_SQL = f"""
WITH pairs AS ({MATCH_NON_PICKUP_ATOMS_SQL})
SELECT make, model, year, body, version, size, count(DISTINCT rule_id) AS n_rules,
       count(DISTINCT rule_id) FILTER (WHERE rule_size = size) AS n_same_size
FROM pairs GROUP BY make, model, year, body, version, size"""

RULE_SHEET_OVERLAPS_SQL = f"""
WITH pairs AS ({MATCH_NON_PICKUP_ATOMS_SQL})
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS shared
FROM pairs a JOIN pairs b
  ON a.make = b.make AND a.model = b.model AND a.year = b.year AND a.body = b.body
 AND a.version = b.version AND a.size = b.size
WHERE a.rule_id < b.rule_id AND a.rule_size <> b.rule_size
GROUP BY 1, 2"""


def _non_pickup_audit_sql() -> str:
    from rangefit.plans.sheet_sql import ATOM_DELIVERY_ORDER_SQL

    return f"""
WITH {RULES_CTE},
lines AS (SELECT * FROM ({ATOM_DELIVERY_ORDER_SQL}) WHERE cab = '' AND bed = ''),
keys AS (
  SELECT rule_id, make, m.model, y.year, version AS rule_version, bodies, size AS rule_size
  FROM rules, unnest(models) AS m(model), unnest(years) AS y(year)
  WHERE len(cabs) = 0 AND bed = '' AND size <> ''
),
hits AS (
  SELECT l.line_no, k.rule_id, k.rule_size, l.size
  FROM lines l JOIN keys k ON l.make = k.make AND l.model = k.model AND l.year = k.year
  WHERE {version_match('k.rule_version', 'l.version')}
    AND (len(k.bodies) = 0 OR list_contains(k.bodies, l.body))
),
per_line AS (
  SELECT line_no, count(DISTINCT rule_id) AS hits,
         count(DISTINCT rule_id) FILTER (WHERE rule_size = size) AS same,
         list_sort(list(DISTINCT rule_id)) AS rule_ids, list_sort(list(DISTINCT rule_size)) AS sizes
  FROM hits GROUP BY line_no
)
SELECT l.line_no, coalesce(p.hits, 0) AS hits,
       CASE WHEN coalesce(p.hits, 0) = 0 THEN 'MISS'
            WHEN p.hits = 1 AND p.same = 1 THEN 'OK'
            WHEN p.same = 0 THEN 'SIZE_MISMATCH' ELSE 'MULTI' END AS verdict,
       coalesce(p.rule_ids, CAST([] AS BIGINT[])) AS rule_ids,
       coalesce(p.sizes, CAST([] AS VARCHAR[])) AS sizes
FROM lines l LEFT JOIN per_line p USING (line_no)"""


AUDIT_NON_PICKUP_RULES_SQL = _non_pickup_audit_sql()

VERSION_SCOPES_SQL = f"""
WITH {CLEANED_ROWS}
SELECT row_id, version, (version = '' OR lower(version) LIKE 'incl:%') AS has_base,
       {version_tokens('version')} AS tokens
FROM sized"""

DOOR_KEYS_SQL = f"""
WITH {CLEANED_ROWS}
SELECT row_id,
       array_to_string(list_sort(list_distinct(flatten(list_transform({version_tokens('version')},
         lambda t: regexp_extract_all(lower(t), '\\b([24])\\s*(?:-| )?\\s*(?:door|dr)\\b', 1))))), '/') AS door_key
FROM sized WHERE kind = '非皮卡'"""
