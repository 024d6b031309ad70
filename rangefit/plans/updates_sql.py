"""Reference SQL (DuckDB dialect) for the add-batch jobs, used as independent test oracles."""

from __future__ import annotations

from rangefit.plans.sheet_sql import CLEANED_ROWS, _pickup_category, _size, clean, tokens, year_list

UPDATES_CTE = f"""
u_lines AS (
  SELECT update_id, any_value(edited_at) AS edited_at, any_value(received_at) AS received_at,
         any_value({clean('make')}) AS make, any_value({clean('model_name')}) AS model,
         any_value({clean('years')}) AS years, any_value({clean('body')}) AS body,
         any_value({clean('version')}) AS version,
         any_value({_size('final_size', 'matched_size')}) AS size,
         any_value({clean('category')}) AS category, any_value({clean('cab')}) AS cab,
         any_value({clean('bed_ft')}) AS bed, any_value({clean('car')}) AS car
  FROM size_updates GROUP BY update_id
),
u_switch AS (
  SELECT coalesce(bool_or({_pickup_category('category')}), false) AS any_pickup FROM u_lines
),
u_routed AS (
  SELECT u.*,
         CASE WHEN (CASE WHEN s.any_pickup THEN {_pickup_category('u.category')}
                         ELSE (u.cab <> '' OR u.bed <> '') END)
              THEN '皮卡' ELSE '非皮卡' END AS kind
  FROM u_lines u, u_switch s
),
winners AS (
  SELECT kind, make, model, years, body, version, cab, bed, car,
         arg_max(update_id, (edited_at, received_at, update_id)) AS id,
         arg_max(size, (edited_at, received_at, update_id)) AS size
  FROM u_routed WHERE size <> ''
  GROUP BY kind, make, model, years, body, version, cab, bed, car
),
merged AS (
  SELECT 'sheet' AS source, s.row_id AS id, s.kind, s.make, s.model, s.years, s.body, s.version,
         s.cab, s.bed, s.car, s.size
  FROM sized s
  WHERE NOT EXISTS (
    SELECT 1 FROM winners w WHERE w.kind = s.kind AND w.make = s.make AND w.model = s.model
      AND w.years = s.years AND w.body = s.body AND w.version = s.version AND w.cab = s.cab
      AND w.bed = s.bed AND w.car = s.car)
  UNION ALL
  SELECT 'update', id, kind, make, model, years, body, version, cab, bed, car, size FROM winners
)"""

APPLY_SIZE_UPDATES_SQL = f"""
WITH {CLEANED_ROWS}, {UPDATES_CTE}
SELECT source, id, kind, make, model, years, body, version, cab, bed, car, size FROM merged"""

RESOLVE_UPDATE_ALIASES_SQL = f"""
WITH {UPDATES_CTE}
SELECT update_id, make, model, years, body, version, size, category, cab, bed, car FROM u_lines"""


def _atoms_of(source: str) -> str:
    """Distinct atoms (kind, make, model, year, version, body, cab, bed, size) of routed rows."""
    return f"""
    SELECT DISTINCT kind, make, m.model, y.year, version, b.body, c.cab,
           CASE WHEN kind = '皮卡' THEN bed ELSE '' END AS bed, size
    FROM {source},
         unnest(CASE WHEN kind = '皮卡' THEN [model] ELSE {tokens('model', '[|]')} END) AS m(model),
         unnest({year_list('years')}) AS y(year),
         unnest(CASE WHEN kind = '皮卡' THEN [''] ELSE {tokens('body', '/')} END) AS b(body),
         unnest(CASE WHEN kind = '皮卡' THEN {tokens('cab', '/')} ELSE [''] END) AS c(cab)"""


STREAM_UPDATE_ATOMS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT update_id, {clean('make')} AS make, {clean('model_name')} AS model,
         {clean('version')} AS version, {_size('final_size', 'matched_size')} AS size,
         {clean('years')} AS years, {clean('body')} AS body, {clean('cab')} AS cab,
         {clean('bed_ft')} AS bed, {clean('category')} AS category
  FROM size_updates
),
routed AS (
  SELECT *, CASE WHEN {_pickup_category('category')} OR (category = '' AND (cab <> '' OR bed <> ''))
                 THEN '皮卡' ELSE '非皮卡' END AS kind
  FROM lines WHERE size <> ''
)
SELECT DISTINCT update_id, kind, make, m.model, y.year, version, b.body, c.cab,
       CASE WHEN kind = '皮卡' THEN bed ELSE '' END AS bed, size
FROM routed,
     unnest(CASE WHEN kind = '皮卡' THEN [model] ELSE {tokens('model', '[|]')} END) AS m(model),
     unnest({year_list('years')}) AS y(year),
     unnest(CASE WHEN kind = '皮卡' THEN [''] ELSE {tokens('body', '/')} END) AS b(body),
     unnest(CASE WHEN kind = '皮卡' THEN {tokens('cab', '/')} ELSE [''] END) AS c(cab)"""

ATOMS_CHANGED_BY_UPDATES_SQL = f"""
WITH {CLEANED_ROWS}, {UPDATES_CTE},
before AS ({_atoms_of('sized')}),
after AS ({_atoms_of('merged')})
SELECT *, 'added' AS change FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM before EXCEPT SELECT * FROM after)"""
