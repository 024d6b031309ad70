"""Reference SQL (DuckDB dialect) for the adapter jobs, used as independent test oracles."""

from __future__ import annotations

from rangefit.plans.sheet_sql import _size, clean, year_list

CANDIDATES_CTE = f"""
src AS (
  SELECT {year_list(clean('years'))} AS yrs,
         regexp_split_to_array({clean('submodels')}, '[;；]') AS entries,
         {_size('final_size', 'matched_size')} AS size
  FROM size_rows
),
parsed AS (
  SELECT y.year, {clean("regexp_extract(e.entry, '^([^|]*)[|]', 1)")} AS make,
         {clean("regexp_extract(e.entry, '^[^|]*[|](.*)$', 1)")} AS model, size,
         contains(e.entry, '|') AS ok
  FROM src, unnest(entries) AS e(entry), unnest(yrs) AS y(year)
  WHERE size <> ''
),
cands AS (SELECT DISTINCT year, make, model, size FROM parsed WHERE ok AND make <> '' AND model <> ''),
facts AS (
  SELECT DISTINCT 'submodel' AS source, CAST(year AS INTEGER) AS year,
         lower({clean('make')}) AS make, lower({clean('model')}) AS model FROM submodel_catalog
  UNION
  SELECT DISTINCT 'fitment', CAST(year AS INTEGER), lower({clean('make')}), lower({clean('model')}) FROM fitment_catalog
),
good AS (SELECT * FROM facts WHERE year IS NOT NULL AND make <> '' AND model <> ''),
judged AS (
  SELECT c.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM good g WHERE g.source = 'submodel' AND g.year = c.year
                          AND g.make = lower(c.make) AND g.model = lower(c.model)) THEN 'submodel'
         WHEN NOT EXISTS (SELECT 1 FROM good g WHERE g.source = 'fitment' AND g.year = c.year
                          AND g.make = lower(c.make) AND g.model = lower(c.model)) THEN 'fitment'
         ELSE '' END AS stage
  FROM cands c
)"""

ADAPTER_CANDIDATES_SQL = f"WITH {CANDIDATES_CTE} SELECT year, make, model, size FROM cands"

CATALOG_FACTS_SQL = f"WITH {CANDIDATES_CTE} SELECT source, year, make, model FROM good"

BUILD_ADAPTER_SQL = f"WITH {CANDIDATES_CTE} SELECT year, make, model, size FROM judged WHERE stage = ''"

ADAPTER_REJECTS_SQL = f"WITH {CANDIDATES_CTE} SELECT year, make, model, size, stage FROM judged WHERE stage <> ''"

ADAPTER_COVERAGE_BY_MAKE_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT make, count(*) AS candidates, count(*) FILTER (WHERE stage = '') AS kept,
       count(*) FILTER (WHERE stage = 'submodel') AS no_submodel,
       count(*) FILTER (WHERE stage = 'fitment') AS no_fitment
FROM judged GROUP BY make"""
