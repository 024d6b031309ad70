"""Reference SQL (DuckDB dialect) for the sheet jobs, used as independent test oracles.

Each constant states, in plain SQL over the raw tables, what the Spark job of the same name
computes. Tables are referenced by name (size_rows, family_lists, lineitem, part, ...). The
cell grammar (cleaning, year lists, model and body tokens) is spelled out once below and
inlined into each query.
"""

from __future__ import annotations

# A decimal number as sheets write it (guards number parsing).
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_space(x: str) -> str:
    """Outer Unicode white space trimmed."""
    return f"regexp_replace({x}, '^\\p{{Z}}+|\\p{{Z}}+$', '', 'g')"


def clean(x: str) -> str:
    """Null to '', NBSP to space, category-C characters deleted, outer white space trimmed."""
    inner = f"regexp_replace(replace(coalesce(CAST({x} AS VARCHAR), ''), chr(160), ' '), '\\p{{C}}', '', 'g')"
    return trim_space(inner)


def year_bound(b: str) -> str:
    """Integer part of a decimal number, else the first four consecutive digits."""
    return (
        f"coalesce(CASE WHEN regexp_full_match({b}, '{_NUMBER}') "
        f"THEN try_cast(trunc(try_cast({b} AS DOUBLE)) AS INTEGER) END, "
        f"try_cast(nullif(regexp_extract({b}, '([0-9]{{4}})', 1), '') AS INTEGER))"
    )


def year_list(x: str) -> str:
    """Ascending distinct years named by cleaned year text."""
    lo = year_bound(trim_space("string_split(p, '-')[1]"))
    hi_raw = year_bound(trim_space("string_split(p, '-')[2]"))
    hi = f"(CASE WHEN len(string_split(p, '-')) >= 2 THEN {hi_raw} ELSE {lo} END)"
    part = (
        f"CASE WHEN {lo} IS NOT NULL AND {hi} IS NOT NULL "
        f"THEN range(least({lo}, {hi}), greatest({lo}, {hi}) + 1) ELSE [] END"
    )
    return (
        f"CAST(list_sort(list_distinct(flatten(list_transform("
        f"regexp_split_to_array({x}, '[/,，;]'), lambda p: {part})))) AS INTEGER[])"
    )


def tokens(x: str, sep_regex: str) -> str:
    """Distinct trimmed non-blank pieces of x split on a regex, or [''] when there are none."""
    pieces = (
        f"list_distinct(list_filter(list_transform(regexp_split_to_array({x}, '{sep_regex}'), "
        f"lambda t: {trim_space('t')}), lambda t: t <> ''))"
    )
    return f"(CASE WHEN len({pieces}) = 0 THEN [''] ELSE {pieces} END)"


def _size(final: str, matched: str) -> str:
    return f"CASE WHEN {clean(final)} <> '' THEN {clean(final)} ELSE {clean(matched)} END"


def _pickup_category(c: str) -> str:
    return f"contains(replace({c}, '非皮卡', ''), '皮卡')"


CLEANED_ROWS = f"""
cleaned AS (
  SELECT row_id, {clean('make')} AS make, {clean('model')} AS model, {clean('years')} AS years,
         {clean('body')} AS body, {clean('version')} AS version,
         {_size('final_size', 'matched_size')} AS size, {clean('cab')} AS cab,
         {clean('bed_ft')} AS bed, {clean('car')} AS car, {clean('start_year')} AS start_year,
         {clean('category')} AS category
  FROM size_rows
),
switch AS (
  SELECT coalesce(bool_or({_pickup_category('category')}), false) AS any_pickup FROM cleaned
),
sized AS (
  SELECT c.row_id,
         CASE WHEN (CASE WHEN s.any_pickup THEN {_pickup_category('c.category')}
                         ELSE (c.cab <> '' OR c.bed <> '') END)
              THEN '皮卡' ELSE '非皮卡' END AS kind,
         c.make, c.model, c.years, c.body, c.version, c.size, c.cab, c.bed, c.car, c.start_year
  FROM cleaned c, switch s
  WHERE c.size <> ''
)"""

NON_PICKUP_ATOMS_CTE = f"""
np_rows AS (
  SELECT row_id, make, version, size,
         coalesce({year_bound('start_year')}, list_min({year_list('years')})) AS start_year,
         {tokens('model', '[|]')} AS models, {year_list('years')} AS yrs,
         {tokens('body', '/')} AS bodies
  FROM sized WHERE kind = '非皮卡'
),
np_atoms AS (
  SELECT make, m.model, y.year, b.body, version, size, min(start_year) AS start_year
  FROM np_rows, unnest(models) AS m(model), unnest(yrs) AS y(year), unnest(bodies) AS b(body)
  GROUP BY ALL
)"""

PICKUP_ATOMS_CTE = f"""
p_rows AS (
  SELECT car, make, model, version, bed, size, {year_list('years')} AS yrs,
         {tokens('cab', '/')} AS cabs
  FROM sized WHERE kind = '皮卡'
),
p_atoms AS (
  SELECT DISTINCT car, make, model, y.year, version, c.cab, bed, size
  FROM p_rows, unnest(yrs) AS y(year), unnest(cabs) AS c(cab)
)"""


def _runs(source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
    SELECT {k}, min(year) AS year_start, max(year) AS year_end
    FROM (SELECT {k}, year, year - row_number() OVER (PARTITION BY {k} ORDER BY year) AS grp
          FROM (SELECT DISTINCT {k}, year FROM {source}))
    GROUP BY {k}, grp"""


CLEAN_SIZE_CELLS_SQL = f"""
SELECT row_id, {clean('car')} AS car, {clean('years')} AS years, {clean('body')} AS body,
       {clean('version')} AS version, {clean('final_size')} AS final_size,
       {clean('category')} AS category, {clean('cab')} AS cab, {clean('bed_ft')} AS bed_ft,
       {clean('matched_size')} AS matched_size, {clean('make')} AS make,
       {clean('model')} AS model, {clean('start_year')} AS start_year
FROM size_rows"""

INGEST_SIZE_SHEET_SQL = f"""
WITH {CLEANED_ROWS}
SELECT row_id, kind, make, model, years, body, version, size, cab, bed, car, start_year FROM sized"""

EXPLODE_YEARS_SQL = f"""
SELECT DISTINCT row_id, y.year
FROM size_rows, unnest({year_list(clean('years'))}) AS y(year)"""

EXPLODE_MODELS_SQL = f"""
WITH {CLEANED_ROWS}
SELECT row_id, m.model FROM sized, unnest({tokens('model', '[|]')}) AS m(model)
WHERE kind = '非皮卡'"""

EXPLODE_BODY_CAB_TOKENS_SQL = f"""
WITH {CLEANED_ROWS}
SELECT row_id, kind, t.token
FROM sized, unnest({tokens("CASE WHEN kind = '皮卡' THEN cab ELSE body END", '/')}) AS t(token)"""

NON_PICKUP_ATOMS_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}
SELECT make, model, year, body, version, size, start_year FROM np_atoms"""

PICKUP_ATOMS_SQL = f"""
WITH {CLEANED_ROWS}, {PICKUP_ATOMS_CTE}
SELECT car, make, model, year, version, cab, bed, size FROM p_atoms"""

LOSSLESS_NON_PICKUP_RULES_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}
{_runs('np_atoms', ['make', 'model', 'body', 'version', 'size'])}"""

LOSSLESS_PICKUP_RULES_SQL = f"""
WITH {CLEANED_ROWS}, {PICKUP_ATOMS_CTE}
{_runs('p_atoms', ['car', 'make', 'model', 'version', 'cab', 'bed', 'size'])}"""

INPUT_VIOLATIONS_SQL = f"""
WITH {CLEANED_ROWS}
SELECT row_id, kind,
       CASE WHEN years = '' THEN 'blank_years' ELSE 'no_start_year' END AS reason
FROM sized
WHERE years = ''
   OR (kind = '非皮卡' AND {year_bound('start_year')} IS NULL AND len({year_list('years')}) = 0)"""

ROWS_WITHOUT_YEARS_SQL = f"""
WITH {CLEANED_ROWS}
SELECT row_id, kind, years FROM sized WHERE years <> '' AND len({year_list('years')}) = 0"""

UNSIZED_ROWS_BY_MAKE_SQL = f"""
SELECT {clean('make')} AS make, count(*) AS sheet_rows,
       count(*) FILTER (WHERE ({_size('final_size', 'matched_size')}) = '') AS blank_size,
       count(*) FILTER (WHERE ({_size('final_size', 'matched_size')}) = '无可用尺码') AS no_size
FROM size_rows GROUP BY 1"""

FAMILY_DIMENSION_CTE = f"""
fam_lines AS (
  SELECT list_no, {clean('make')} AS make,
         list_filter(list_transform(string_split({clean('models')}, '|'), lambda p: {trim_space('p')}),
                     lambda p: p <> '') AS pieces
  FROM family_lists
),
fam_exploded AS (
  SELECT list_no, lower(make) AS make_key, array_to_string(pieces, '|') AS family,
         CAST(i - 1 AS INTEGER) AS position, lower(pieces[i]) AS model_key
  FROM fam_lines, range(1, len(pieces) + 1) AS r(i)
  WHERE make <> '' AND len(pieces) >= 2
),
fam_dim AS (
  SELECT make_key, model_key, family, position, list_no
  FROM fam_exploded
  QUALIFY row_number() OVER (PARTITION BY make_key, model_key ORDER BY list_no DESC, position ASC) = 1
)"""

FAMILY_DIMENSION_SQL = f"""
WITH {FAMILY_DIMENSION_CTE}
SELECT * FROM fam_dim"""

MODEL_FAMILIES_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}, {PICKUP_ATOMS_CTE}, {FAMILY_DIMENSION_CTE},
models AS (
  SELECT DISTINCT '非皮卡' AS kind, make, model FROM np_atoms
  UNION SELECT DISTINCT '皮卡', make, model FROM p_atoms
)
SELECT m.kind, m.make, m.model, coalesce(f.family, m.model) AS family, f.position
FROM models m LEFT JOIN fam_dim f ON lower(m.make) = f.make_key AND lower(m.model) = f.model_key"""

YEAR_COVERAGE_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}, {PICKUP_ATOMS_CTE},
atoms AS (
  SELECT '非皮卡' AS kind, make, model, year FROM np_atoms
  UNION SELECT '皮卡', make, model, year FROM p_atoms
),
runs AS ({_runs('atoms', ['kind', 'make', 'model'])})
SELECT kind, make, model,
       (SELECT list_sort(list_distinct(list(a.year))) FROM atoms a
        WHERE a.kind = r.kind AND a.make = r.make AND a.model = r.model) AS years,
       string_agg(CASE WHEN year_start = year_end THEN CAST(year_start AS VARCHAR)
                       ELSE year_start || '-' || year_end END, ';' ORDER BY year_start) AS runs,
       CASE WHEN count(*) = 1 THEN 'contiguous' ELSE 'has_gaps' END AS coverage
FROM runs r GROUP BY kind, make, model"""

SIZE_CONFLICT_KEYS_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}, {PICKUP_ATOMS_CTE},
atoms AS (
  SELECT '非皮卡' AS kind, '' AS car, make, model, year, body, version, '' AS cab, '' AS bed, size FROM np_atoms
  UNION ALL
  SELECT '皮卡', car, make, model, year, '', version, cab, bed, size FROM p_atoms
)
SELECT kind, car, make, model, year, body, version, cab, bed,
       list_sort(list_distinct(list(size))) AS sizes, count(DISTINCT size) AS n_sizes
FROM atoms GROUP BY kind, car, make, model, year, body, version, cab, bed
HAVING count(DISTINCT size) >= 2"""

# Every size_rows column but row identity and position (row_id, src_file, line_no).
_SHEET_CELLS = (
    "car, generation, years, body, version, final_size, category, cab, bed_ft, length_in, "
    "width_in, height_in, length_cm, width_cm, height_cm, matched_size, length_margin, "
    "final_margin, no_size_reason, make, model, start_year, submodels, ref_vehicle, notes, status"
)

DUPLICATE_SHEET_LINES_SQL = f"""
WITH g AS (
  SELECT min(row_id) AS first_row_id, count(*) AS copies, list_sort(list(row_id)) AS row_ids
  FROM size_rows
  GROUP BY {_SHEET_CELLS}
)
SELECT first_row_id, copies, row_ids FROM g WHERE copies >= 2"""

COMPRESSION_RATIO_BY_MAKE_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}, {PICKUP_ATOMS_CTE},
rows_ AS (SELECT kind, make, count(*) AS sized_rows FROM sized GROUP BY kind, make),
atoms AS (
  SELECT '非皮卡' AS kind, make, count(*) AS atoms FROM np_atoms GROUP BY make
  UNION ALL SELECT '皮卡', make, count(*) FROM p_atoms GROUP BY make
),
np_rules AS ({_runs('np_atoms', ['make', 'model', 'body', 'version', 'size'])}),
p_rules AS ({_runs('p_atoms', ['car', 'make', 'model', 'version', 'cab', 'bed', 'size'])}),
rules AS (
  SELECT '非皮卡' AS kind, make, count(*) AS rules FROM np_rules GROUP BY make
  UNION ALL SELECT '皮卡', make, count(*) FROM p_rules GROUP BY make
)
SELECT r.kind, r.make, r.sized_rows, coalesce(a.atoms, 0) AS atoms, coalesce(u.rules, 0) AS rules,
       CASE WHEN coalesce(u.rules, 0) = 0 THEN NULL ELSE a.atoms / u.rules END AS atoms_per_rule
FROM rows_ r LEFT JOIN atoms a USING (kind, make) LEFT JOIN rules u USING (kind, make)"""

ENTRY_LOSSLESS_VIEW_SQL = f"""
WITH v AS (
  SELECT p_brand AS make, p_name AS model, coalesce(p_type, '') AS body,
         CASE WHEN l_linestatus = 'F' THEN '' ELSE 'Sport' END AS version,
         CAST(year(l_shipdate) AS INTEGER) AS year, 'S' || CAST(p_size // 17 AS VARCHAR) AS size
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE l_shipdate IS NOT NULL AND p_size IS NOT NULL
),
k AS (SELECT make, model, body, version, year, max(size) AS size FROM v GROUP BY ALL)
{_runs('k', ['make', 'model', 'body', 'version', 'size'])}"""

YEAR_CROSS_FLAGS_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE},
per_year AS (
  SELECT make, model, year, count(DISTINCT (body, size)) AS n
  FROM np_atoms WHERE version = '' GROUP BY make, model, year
)
SELECT make, model, bool_or(n > 1) AS year_cross, count(*) FILTER (WHERE n > 1) AS years_crossed
FROM per_year GROUP BY make, model"""

_BOTH_ATOMS = """
both_atoms AS (
  SELECT '皮卡' AS kind, make, model, year, version, '' AS body, cab, bed, size
  FROM (SELECT DISTINCT car, make, model, year, version, cab, bed, size FROM p_atoms)
  UNION ALL
  SELECT '非皮卡', make, model, year, version, body, '' AS cab, '' AS bed, size FROM np_atoms
)"""

ATOM_DELIVERY_ORDER_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}, {PICKUP_ATOMS_CTE}, {_BOTH_ATOMS}
SELECT CAST(row_number() OVER (
         ORDER BY CASE WHEN kind = '皮卡' THEN 0 ELSE 1 END, make, model, year, size, body, cab, bed, version
       ) + 1 AS BIGINT) AS line_no,
       kind, make, model, year, version, body, cab, bed, size
FROM both_atoms"""

RENDER_NON_PICKUP_LOSSLESS_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE},
r AS ({_runs('np_atoms', ['make', 'model', 'body', 'version', 'size'])})
SELECT CAST(row_number() OVER (ORDER BY make, model, year_start, size, body, version) + 1 AS BIGINT) AS line_no,
       concat_ws(' ', make, model) AS car, make, model,
       CASE WHEN year_start = year_end THEN CAST(year_start AS VARCHAR) ELSE year_start || '-' || year_end END AS year,
       version, body AS const, size AS backsize
FROM r"""

RENDER_PICKUP_LOSSLESS_SQL = f"""
WITH {CLEANED_ROWS}, {PICKUP_ATOMS_CTE},
r AS ({_runs('p_atoms', ['car', 'make', 'model', 'version', 'cab', 'bed', 'size'])})
SELECT CAST(row_number() OVER (ORDER BY car, make, model, year_start, year_end, version, cab, bed, size) + 1 AS BIGINT) AS line_no,
       car, make, model,
       CASE WHEN year_start = year_end THEN CAST(year_start AS VARCHAR) ELSE year_start || '-' || year_end END AS year,
       version, cab, bed, size AS backsize
FROM r"""

HIDE_SOLE_BODY_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE},
r AS ({_runs('np_atoms', ['make', 'model', 'body', 'version', 'size'])}),
sole AS (SELECT make, model FROM r GROUP BY make, model HAVING count(DISTINCT body) = 1)
SELECT r.make, r.model, CASE WHEN s.make IS NOT NULL THEN '' ELSE r.body END AS body,
       r.version, r.size, r.year_start, r.year_end
FROM r LEFT JOIN sole s ON r.make = s.make AND r.model = s.model"""

PICKUP_CAR_SPELLINGS_SQL = f"""
WITH {CLEANED_ROWS}, {PICKUP_ATOMS_CTE},
facts AS (SELECT make, model, year, version, cab, bed, size, count(*) AS cars FROM p_atoms GROUP BY ALL),
shared AS (SELECT make, model, count(*) FILTER (WHERE cars > 1) AS shared FROM facts GROUP BY make, model),
per_model AS (
  SELECT make, model, list_sort(list_distinct(list(car))) AS cars, count(*) AS atoms
  FROM p_atoms GROUP BY make, model
)
SELECT p.make, p.model, p.cars, p.atoms, coalesce(s.shared, 0) AS shared
FROM per_model p LEFT JOIN shared s USING (make, model)
WHERE len(p.cars) >= 2"""

FAMILY_LIST_PROBLEMS_SQL = f"""
WITH {FAMILY_DIMENSION_CTE},
kept AS (
  SELECT DISTINCT list_no, lower(make) AS make_key, lower(p.piece) AS model
  FROM fam_lines, unnest(pieces) AS p(piece)
  WHERE make <> '' AND len(pieces) >= 2
),
last AS (SELECT make_key, model, max(list_no) AS last_no FROM kept GROUP BY ALL)
SELECT list_no, CASE WHEN make = '' THEN 'blank_make' ELSE 'short_list' END AS problem, '' AS model
FROM fam_lines WHERE make = '' OR len(pieces) < 2
UNION
SELECT k.list_no, 'overridden', k.model FROM kept k JOIN last l USING (make_key, model)
WHERE k.list_no < l.last_no"""

FAMILY_RUN_COUNTS_SQL = f"""
WITH {CLEANED_ROWS}, {NON_PICKUP_ATOMS_CTE}, {PICKUP_ATOMS_CTE}, {FAMILY_DIMENSION_CTE},
rules AS (
  SELECT '非皮卡' AS kind, make, model, size
  FROM ({_runs('np_atoms', ['make', 'model', 'body', 'version', 'size'])})
  UNION ALL
  SELECT '皮卡', make, model, size
  FROM ({_runs('p_atoms', ['car', 'make', 'model', 'version', 'cab', 'bed', 'size'])})
)
SELECT r.kind, r.make, coalesce(f.family, r.model) AS family, count(*) AS rules,
       count(DISTINCT r.model) AS models, count(DISTINCT r.size) AS sizes
FROM rules r LEFT JOIN fam_dim f ON lower(r.make) = f.make_key AND lower(r.model) = f.model_key
GROUP BY 1, 2, 3"""
