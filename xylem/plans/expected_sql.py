"""Expected results as DuckDB SQL, for the queries whose result plain SQL can state.

Each ``*_SQL`` constant is one DuckDB query over views named after the input
tables (``workbook_cells``, ``workbook_files``, ``tree_measurements``) and
computes what the library query of the same name returns.  The shared rules
(trimming, squish, number parsing, equation rewriting, layout discovery)
are written once below as SQL fragments and common table expressions.  The
test suite runs both engines and compares the results.

DuckDB's regular expressions have no look-behind, so word-level rewrites
split the text into alternating word and non-word runs and map the runs.
"""

from __future__ import annotations

MAIN = "'Ecuaciones_asignadas'"
LEVEL = "'NivelesdeAsignación'"
SOURCE = "'Referencias'"

# One Unicode white-space character (the White_Space property).
_WS = r"[\t\n\v\f\r \x{85}\p{Z}]"
_WORD_RUNS = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+"
_PLAIN = r"[+-]?[0-9]+(\.[0-9]+)?"
_UNSIGNED = r"[0-9]+(\.[0-9]+)?"


def trim_blank(x: str) -> str:
    return f"nullif(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def squish(x: str) -> str:
    return f"trim(regexp_replace({x}, '{_WS}+', ' ', 'g'))"


def parse_level(x: str) -> str:
    s = squish(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{_PLAIN}') "
            f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)")


def plain_decimal(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_PLAIN}') THEN TRY_CAST({x} AS DOUBLE) END)"


def range_bound(x: str, side: str) -> str:
    s = squish(x)
    usable = f"({s} IS NOT NULL AND {s} NOT IN ('NA', 'N/A', 'na', 'n/a') AND instr({s}, '-') > 0)"
    part = (f"trim(substr({s}, 1, instr({s}, '-') - 1))" if side == "min"
            else f"trim(substr({s}, instr({s}, '-') + 1))")
    return f"(CASE WHEN {usable} THEN {plain_decimal(part)} END)"


def normalize(x: str) -> str:
    runs = f"regexp_extract_all({squish(f'lower({x})')}, '{_WORD_RUNS}')"
    mapped = ("list_transform(" + runs + ", lambda t: CASE "
              "WHEN t IN ('diametro', 'diámetro', 'diam', 'dn', 'dap') THEN 'diam' "
              "WHEN t IN ('altura', 'alt', 'ht') THEN 'alt' ELSE t END)")
    return f"(CASE WHEN {x} IS NOT NULL THEN array_to_string({mapped}, '') END)"


def to_numpy(x: str) -> str:
    t = f"regexp_extract_all({x}, '{_WORD_RUNS}')"

    def is_call(i):
        return (f"({t}[{i}] IN ('exp', 'ln', 'potencia', 'pow', 'raiz', 'sqrt', 'abs') "
                f"AND regexp_matches(coalesce({t}[{i} + 1], ''), '^ *\\(') "
                f"AND NOT (coalesce({t}[{i} - 1], '') = '.' "
                f"AND suffix(coalesce({t}[{i} - 2], ''), 'np')))")
    name = (f"CASE {t}[i] WHEN 'exp' THEN 'np.exp' WHEN 'ln' THEN 'np.log' "
            f"WHEN 'potencia' THEN 'np.power' WHEN 'pow' THEN 'np.power' "
            f"WHEN 'raiz' THEN 'np.sqrt' WHEN 'sqrt' THEN 'np.sqrt' WHEN 'abs' THEN 'np.abs' END")
    body = (f"list_transform(range(1, len({t}) + 1), lambda i: CASE "
            f"WHEN {is_call('i')} THEN {name} "
            f"WHEN i > 1 AND {is_call('i - 1')} THEN regexp_replace({t}[i], '^ +', '') "
            f"ELSE {t}[i] END)")
    return f"(CASE WHEN {x} IS NOT NULL THEN array_to_string({body}, '') END)"


# --------------------------------------------------------------------------
# Common table expressions
# --------------------------------------------------------------------------

SCAN_CTE = f"""scan AS (
  SELECT workbook_id, sheet, row_no, col_no, {trim_blank('value')} AS value
  FROM workbook_cells WHERE sheet IN ({MAIN}, {LEVEL}, {SOURCE}))"""

LAYOUT_CTES = SCAN_CTE + f""",
cells_v AS (
  SELECT workbook_id, sheet, row_no, col_no,
         CASE WHEN sheet IN ({MAIN}, {LEVEL}, {SOURCE}) THEN {trim_blank('value')} END AS v
  FROM workbook_cells),
profile AS (
  SELECT workbook_id, sheet, col_no, max(row_no) AS max_row,
    max(CASE WHEN row_no = 1 THEN {squish('v')} END) AS h1,
    max(CASE WHEN row_no = 2 THEN {squish('v')} END) AS h2,
    count(*) FILTER (WHERE row_no >= 3 AND v IS NOT NULL) AS n_values,
    sum(CASE WHEN row_no >= 3 AND v IS NOT NULL THEN length({squish('v')}) END) AS sum_len,
    count(*) FILTER (WHERE row_no >= 3 AND v IS NOT NULL
                     AND regexp_full_match({squish('v')}, '{_UNSIGNED}')) AS n_numeric
  FROM cells_v GROUP BY workbook_id, sheet, col_no),
presence AS (
  SELECT workbook_id, bool_or(sheet = {MAIN}) AS has_main, bool_or(sheet = {LEVEL}) AS has_level,
         bool_or(sheet = {SOURCE}) AS has_source
  FROM profile GROUP BY workbook_id),
main_stats AS (
  SELECT workbook_id, max(max_row) AS max_row, max(col_no) AS max_col,
         count(*) FILTER (WHERE (col_no BETWEEN 1 AND 8 AND h1 IS NOT NULL)
                          OR (col_no IN (9, 10) AND h2 IS NOT NULL)) AS n_header
  FROM profile WHERE sheet = {MAIN} GROUP BY workbook_id),
lvl_hdr AS (
  SELECT workbook_id, col_no, h2 AS header, lower(h2) AS h, n_values, sum_len, n_numeric
  FROM profile WHERE sheet = {LEVEL} AND n_values > 0),
lvl_pick AS (
  SELECT workbook_id,
    CASE WHEN count(*) FILTER (WHERE contains(h, 'nivel') AND contains(h, 'asign')) = 1
           THEN min(col_no) FILTER (WHERE contains(h, 'nivel') AND contains(h, 'asign'))
         WHEN count(*) FILTER (WHERE contains(h, 'nivel')) = 1
           THEN min(col_no) FILTER (WHERE contains(h, 'nivel')) END AS level_col
  FROM lvl_hdr GROUP BY workbook_id),
lvl_cand AS (
  SELECT x.workbook_id, list(x.col_no ORDER BY x.col_no) AS desc_candidates
  FROM lvl_hdr x LEFT JOIN lvl_pick p USING (workbook_id)
  WHERE contains(x.h, 'descrip') AND (p.level_col IS NULL OR x.col_no <> p.level_col)
  GROUP BY x.workbook_id),
levels_choice AS (
  SELECT s.workbook_id, p.level_col, coalesce(c.desc_candidates, []::INTEGER[]) AS desc_candidates
  FROM (SELECT DISTINCT workbook_id FROM profile WHERE sheet = {LEVEL}) s
  LEFT JOIN lvl_pick p USING (workbook_id) LEFT JOIN lvl_cand c USING (workbook_id)),
cand AS (
  SELECT workbook_id, len(desc_candidates) AS n_cand, unnest(desc_candidates) AS col_no
  FROM levels_choice WHERE level_col IS NOT NULL AND len(desc_candidates) >= 1),
scored AS (
  SELECT c.workbook_id, c.col_no, c.n_cand,
    CASE WHEN h.n_values > 0 THEN h.sum_len / h.n_values - 100.0 * (h.n_numeric / h.n_values)
         ELSE '-inf'::DOUBLE END AS score
  FROM cand c LEFT JOIN lvl_hdr h USING (workbook_id, col_no)),
picked AS (
  SELECT workbook_id, first(col_no ORDER BY score DESC, col_no ASC) AS desc_col,
         CASE WHEN max(n_cand) > 1 THEN max(score) END AS score
  FROM scored GROUP BY workbook_id),
choice AS (
  SELECT l.workbook_id, l.level_col, p.desc_col FROM levels_choice l JOIN picked p USING (workbook_id)),
lvl_rows AS (
  SELECT s.workbook_id, s.row_no,
    max(CASE WHEN s.col_no = c.level_col THEN s.value END) AS lv,
    max(CASE WHEN s.col_no = c.desc_col THEN {squish('s.value')} END) AS ds
  FROM scan s JOIN choice c USING (workbook_id)
  WHERE s.sheet = {LEVEL} AND s.row_no >= 3 AND (s.col_no = c.level_col OR s.col_no = c.desc_col)
  GROUP BY s.workbook_id, s.row_no),
text_desc AS (
  SELECT workbook_id, count(*) FILTER (WHERE {parse_level('lv')} IS NOT NULL AND ds IS NOT NULL
                                       AND NOT regexp_full_match(ds, '{_UNSIGNED}')) AS n_text_desc
  FROM lvl_rows GROUP BY workbook_id),
src AS (
  SELECT workbook_id,
    count(*) FILTER (WHERE contains(lower(h1), 'fuente')) AS n_s,
    min(col_no) FILTER (WHERE contains(lower(h1), 'fuente')) AS c_s,
    count(*) FILTER (WHERE contains(lower(h1), 'refer')) AS n_l,
    min(col_no) FILTER (WHERE contains(lower(h1), 'refer')) AS c_l
  FROM profile WHERE sheet = {SOURCE} GROUP BY workbook_id),
summary AS (
  SELECT p.workbook_id, p.has_main, p.has_level, p.has_source, lc.level_col,
    coalesce(lc.desc_candidates, []::INTEGER[]) AS desc_candidates,
    CASE WHEN src.n_s = 1 THEN src.c_s END AS source_col,
    CASE WHEN src.n_l = 1 THEN src.c_l END AS label_col,
    pk.desc_col, pk.score,
    list_filter([
      CASE WHEN NOT (p.has_main AND p.has_level AND p.has_source) THEN 'missing_sheet' END,
      CASE WHEN coalesce(p.has_main AND m.max_row < 3, false) THEN 'main_too_few_rows' END,
      CASE WHEN coalesce(p.has_main AND m.max_col <> 10, false) THEN 'main_not_10_columns' END,
      CASE WHEN coalesce(p.has_main AND m.n_header < 10, false) THEN 'main_blank_header' END,
      CASE WHEN coalesce(p.has_level AND lc.level_col IS NULL, false) THEN 'level_column' END,
      CASE WHEN coalesce(p.has_level AND len(coalesce(lc.desc_candidates, []::INTEGER[])) = 0, false)
           THEN 'description_column' END,
      CASE WHEN coalesce(p.has_level AND pk.desc_col IS NOT NULL
                         AND coalesce(td.n_text_desc, 0) = 0, false) THEN 'numeric_descriptions' END,
      CASE WHEN coalesce(p.has_source AND NOT (src.n_s = 1 AND src.n_l = 1), false)
           THEN 'source_columns' END], lambda x: x IS NOT NULL) AS problems
  FROM presence p LEFT JOIN main_stats m USING (workbook_id)
  LEFT JOIN levels_choice lc USING (workbook_id) LEFT JOIN picked pk USING (workbook_id)
  LEFT JOIN src USING (workbook_id) LEFT JOIN text_desc td USING (workbook_id))"""

CATALOG_CTES = LAYOUT_CTES + f""",
valid AS (
  SELECT workbook_id, level_col, desc_col, source_col, label_col FROM summary WHERE len(problems) = 0),
rows AS (
  SELECT s.workbook_id, s.sheet, s.row_no,
    {", ".join(f"max(CASE WHEN s.col_no = {i} THEN s.value END) AS c{i}" for i in range(1, 11))},
    max(CASE WHEN s.col_no = v.level_col THEN s.value END) AS level_text,
    max(CASE WHEN s.col_no = v.desc_col THEN s.value END) AS desc_text,
    max(CASE WHEN s.col_no = v.source_col THEN s.value END) AS key_text,
    max(CASE WHEN s.col_no = v.label_col THEN s.value END) AS label_text
  FROM scan s JOIN valid v USING (workbook_id)
  WHERE (s.sheet = {MAIN} AND s.row_no >= 3 AND s.col_no <= 10)
     OR (s.sheet = {LEVEL} AND s.row_no >= 3 AND (s.col_no = v.level_col OR s.col_no = v.desc_col))
     OR (s.sheet = {SOURCE} AND s.row_no >= 2 AND (s.col_no = v.source_col OR s.col_no = v.label_col))
  GROUP BY s.workbook_id, s.sheet, s.row_no),
levels AS (
  SELECT workbook_id, row_no, {parse_level('level_text')} AS nivel_asignacion,
         {squish('desc_text')} AS nivel_asignacion_desc
  FROM rows WHERE sheet = {LEVEL} AND {parse_level('level_text')} IS NOT NULL),
refs AS (
  SELECT workbook_id, row_no, {squish('key_text')} AS fuente_clave,
         {squish('label_text')} AS fuente_referencia
  FROM rows WHERE sheet = {SOURCE} AND {squish('key_text')} IS NOT NULL AND {squish('key_text')} <> ''),
eqrows AS (
  SELECT workbook_id, row_no, {squish('c1')} AS estado, {squish('c2')} AS clave_umafor,
    {squish('c3')} AS cveecon4, {squish('c4')} AS nombrecientifico_apg_raw,
    {parse_level('c5')} AS nivel_asignacion, {squish('c6')} AS clave_ecuacion,
    {squish('c7')} AS ecuacion_raw, {squish('c8')} AS fuente_clave,
    {squish('c9')} AS dbh_range_cm_raw, {squish('c10')} AS height_range_m_raw
  FROM rows WHERE sheet = {MAIN}),
joined AS (
  SELECT e.*, l.nivel_asignacion_desc, l.row_no AS level_row_no,
         r.fuente_referencia, r.row_no AS ref_row_no
  FROM eqrows e
  LEFT JOIN levels l ON l.workbook_id = e.workbook_id AND l.nivel_asignacion = e.nivel_asignacion
  LEFT JOIN refs r ON r.workbook_id = e.workbook_id AND r.fuente_clave = e.fuente_clave),
catalog0 AS (
  SELECT *, {normalize('ecuacion_raw')} AS ecuacion_normalizada FROM joined
  WHERE NOT (estado IS NULL AND clave_umafor IS NULL AND cveecon4 IS NULL AND ecuacion_raw IS NULL)),
catalog AS (
  SELECT workbook_id, row_no, estado, clave_umafor, cveecon4, nombrecientifico_apg_raw,
    nivel_asignacion, clave_ecuacion, ecuacion_raw, fuente_clave, dbh_range_cm_raw,
    height_range_m_raw, 'VRTAcc_m3' AS response_variable, ecuacion_normalizada,
    {to_numpy('ecuacion_normalizada')} AS ecuacion_numpy,
    {range_bound('dbh_range_cm_raw', 'min')} AS dbh_min_cm,
    {range_bound('dbh_range_cm_raw', 'max')} AS dbh_max_cm,
    {range_bound('height_range_m_raw', 'min')} AS alt_min_m,
    {range_bound('height_range_m_raw', 'max')} AS alt_max_m,
    CASE WHEN ecuacion_raw IS NULL THEN 'missing_equation' ELSE 'ok' END AS parse_status,
    CAST(NULL AS VARCHAR) AS parse_notes, nivel_asignacion_desc, fuente_referencia
  FROM catalog0)"""

CURRENT_CTE = """current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY record_id
      ORDER BY received_at DESC, diam_cm IS NULL, diam_cm DESC, alt_m DESC NULLS LAST,
               remarks ASC NULLS FIRST, workbook_id ASC NULLS FIRST, plot_id ASC NULLS FIRST,
               tree_no ASC NULLS FIRST, estado ASC NULLS FIRST, clave_umafor ASC NULLS FIRST,
               cveecon4 ASC NULLS FIRST, taxon ASC NULLS FIRST, measured_at ASC NULLS FIRST) AS rn
    FROM tree_measurements) WHERE rn = 1)"""

REASONS_CTE = CURRENT_CTE + f""",
checked AS (
  SELECT *, list_filter([
    CASE WHEN {squish('workbook_id')} IS NULL OR {squish('workbook_id')} = '' THEN 'missing_workbook' END,
    CASE WHEN {squish('taxon')} IS NULL OR {squish('taxon')} = '' THEN 'missing_taxon' END,
    CASE WHEN diam_cm IS NULL OR isnan(diam_cm) OR isinf(diam_cm) OR diam_cm <= 0 THEN 'bad_diameter' END,
    CASE WHEN alt_m IS NOT NULL AND (isnan(alt_m) OR isinf(alt_m) OR alt_m <= 0) THEN 'bad_height' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM current)"""

DELIVERY_CTES = CATALOG_CTES + """,
log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY workbook_id ORDER BY received_at) AS rn
    FROM workbook_files) WHERE rn = 1),
flagged AS (
  SELECT l.*, (v.workbook_id IS NOT NULL) AS is_valid
  FROM log l LEFT JOIN (SELECT workbook_id FROM summary WHERE len(problems) = 0) v USING (workbook_id)),
in_force AS (
  SELECT file_name, first(workbook_id ORDER BY received_at DESC, workbook_id DESC) AS workbook_id
  FROM flagged WHERE is_valid GROUP BY file_name)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}\n"


_CATALOG_COLUMNS = """workbook_id, row_no, estado, clave_umafor, cveecon4, nombrecientifico_apg_raw,
  nivel_asignacion, clave_ecuacion, ecuacion_raw, fuente_clave, dbh_range_cm_raw,
  height_range_m_raw, response_variable, ecuacion_normalizada, ecuacion_numpy, dbh_min_cm,
  dbh_max_cm, alt_min_m, alt_max_m, parse_status, parse_notes, nivel_asignacion_desc,
  fuente_referencia"""

WORKBOOK_SCAN_SQL = _with(SCAN_CTE, "SELECT * FROM scan")

SQUISHED_CELLS_SQL = _with(SCAN_CTE, f"""SELECT workbook_id, sheet, row_no, col_no,
  {squish('value')} AS value_squished FROM scan WHERE value IS NOT NULL""")

SHEET_TABLE_SQL = _with(SCAN_CTE, "SELECT workbook_id, sheet, row_no, "
                        + ", ".join(f"max(CASE WHEN col_no = {i} THEN value END) AS c{i}"
                                    for i in range(1, 12))
                        + " FROM scan GROUP BY workbook_id, sheet, row_no")

LAYOUT_PROBLEMS_SQL = _with(LAYOUT_CTES, "SELECT workbook_id, unnest(problems) AS problem FROM summary")

RECONSTRUCTED_HEADERS_SQL = _with(LAYOUT_CTES, f"""SELECT p.workbook_id, p.col_no,
  CASE WHEN p.col_no <= 8 THEN p.h1 ELSE p.h2 END AS header_name
FROM profile p JOIN summary s USING (workbook_id)
WHERE p.sheet = {MAIN} AND p.col_no BETWEEN 1 AND 10 AND s.has_main
  AND NOT list_has_any(s.problems, ['main_too_few_rows', 'main_not_10_columns', 'main_blank_header'])""")

NON_EMPTY_LEVEL_COLUMNS_SQL = _with(LAYOUT_CTES, "SELECT workbook_id, col_no, header FROM lvl_hdr")

LOOKUP_COLUMNS_SQL = _with(LAYOUT_CTES, """SELECT workbook_id, level_col, desc_candidates,
  source_col, label_col FROM summary WHERE has_level AND has_source""")

DESCRIPTION_CHOICE_SQL = _with(LAYOUT_CTES, """SELECT workbook_id, desc_col, score
FROM summary WHERE desc_col IS NOT NULL AND has_source""")

CLEAN_LEVELS_SQL = _with(CATALOG_CTES, "SELECT * FROM levels")
CLEAN_REFERENCES_SQL = _with(CATALOG_CTES, "SELECT * FROM refs")
CLEAN_EQUATION_ROWS_SQL = _with(CATALOG_CTES, "SELECT * FROM eqrows")

NORMALIZED_EQUATIONS_SQL = _with(CATALOG_CTES, f"""SELECT DISTINCT ecuacion_raw,
  {normalize('ecuacion_raw')} AS ecuacion_normalizada FROM eqrows WHERE ecuacion_raw IS NOT NULL""")

NUMPY_EQUATIONS_SQL = _with(CATALOG_CTES + f""",
norm AS (SELECT DISTINCT {normalize('ecuacion_raw')} AS ecuacion_normalizada
         FROM eqrows WHERE ecuacion_raw IS NOT NULL)""",
                            f"""SELECT ecuacion_normalizada, {to_numpy('ecuacion_normalizada')} AS ecuacion_numpy
FROM norm""")

PARSED_RANGES_SQL = _with(CATALOG_CTES + """,
texts AS (SELECT dbh_range_cm_raw AS range_raw FROM eqrows UNION
          SELECT height_range_m_raw FROM eqrows)""",
                          f"""SELECT range_raw, {range_bound('range_raw', 'min')} AS range_min,
  {range_bound('range_raw', 'max')} AS range_max FROM texts WHERE range_raw IS NOT NULL""")

ROWS_WITH_LEVELS_SQL = _with(CATALOG_CTES, """SELECT e.*, l.nivel_asignacion_desc, l.row_no AS level_row_no
FROM eqrows e LEFT JOIN levels l
  ON l.workbook_id = e.workbook_id AND l.nivel_asignacion = e.nivel_asignacion""")

ROWS_WITH_REFERENCES_SQL = _with(CATALOG_CTES, """SELECT e.*, r.fuente_referencia, r.row_no AS ref_row_no
FROM eqrows e LEFT JOIN refs r ON r.workbook_id = e.workbook_id AND r.fuente_clave = e.fuente_clave""")

INGEST_DIAGNOSTICS_SQL = _with(CATALOG_CTES, """SELECT v.workbook_id,
  coalesce((SELECT count(*) FROM levels l WHERE l.workbook_id = v.workbook_id), 0)::BIGINT AS n_levels,
  coalesce((SELECT count(*) FROM refs r WHERE r.workbook_id = v.workbook_id), 0)::BIGINT AS n_references,
  coalesce(j.n_joined, 0)::BIGINT AS n_joined,
  coalesce(j.n_missing_reference, 0)::BIGINT AS n_missing_reference,
  coalesce(j.n_missing_level_desc, 0)::BIGINT AS n_missing_level_desc,
  coalesce(j.n_dropped_blank, 0)::BIGINT AS n_dropped_blank,
  (coalesce(j.n_joined, 0) - coalesce(j.n_dropped_blank, 0))::BIGINT AS n_written
FROM valid v LEFT JOIN (
  SELECT workbook_id, count(*) AS n_joined,
    count(*) FILTER (WHERE fuente_referencia IS NULL) AS n_missing_reference,
    count(*) FILTER (WHERE nivel_asignacion_desc IS NULL) AS n_missing_level_desc,
    count(*) FILTER (WHERE estado IS NULL AND clave_umafor IS NULL AND cveecon4 IS NULL
                     AND ecuacion_raw IS NULL) AS n_dropped_blank
  FROM joined GROUP BY workbook_id) j USING (workbook_id)""")

CATALOG_ROWS_SQL = _with(CATALOG_CTES, f"SELECT {_CATALOG_COLUMNS} FROM catalog")

USABLE_EQUATIONS_BY_STATE_LEVEL_SQL = _with(CATALOG_CTES, """SELECT estado, nivel_asignacion_desc,
  count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE parse_status = 'ok')::BIGINT AS n_ok,
  min(dbh_min_cm) AS min_dbh_cm, max(dbh_max_cm) AS max_dbh_cm
FROM catalog GROUP BY estado, nivel_asignacion_desc""")

APPLICATION_IDS_SQL = _with(CATALOG_CTES, """SELECT row_number() OVER (
    ORDER BY workbook_id, row_no, nivel_asignacion_desc ASC NULLS FIRST,
             fuente_referencia ASC NULLS FIRST)::BIGINT AS equation_application_id,
  workbook_id, row_no, nivel_asignacion_desc, fuente_referencia FROM catalog""")

LEVEL_DIMENSION_SQL = _with(CATALOG_CTES, """SELECT DISTINCT nivel_asignacion, nivel_asignacion_desc
FROM catalog""")

SOURCE_DIMENSION_SQL = _with(CATALOG_CTES, """SELECT DISTINCT fuente_clave, fuente_referencia
FROM catalog""")

FOREIGN_KEY_PROBLEMS_SQL = _with(CATALOG_CTES, """SELECT workbook_id, 'nivel_asignacion' AS fk,
  CAST(nivel_asignacion AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM catalog c WHERE nivel_asignacion IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM levels l WHERE l.workbook_id = c.workbook_id AND l.nivel_asignacion = c.nivel_asignacion)
GROUP BY workbook_id, nivel_asignacion
UNION ALL
SELECT workbook_id, 'fuente_clave', fuente_clave, count(*)::BIGINT
FROM catalog c WHERE fuente_clave IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM refs r WHERE r.workbook_id = c.workbook_id AND r.fuente_clave = c.fuente_clave)
GROUP BY workbook_id, fuente_clave""")

CSV_ROUNDTRIP_SQL = CATALOG_ROWS_SQL
EXPORTED_CATALOG_SQL = CATALOG_ROWS_SQL

SOURCE_USAGE_SQL = _with(CATALOG_CTES, """SELECT workbook_id, fuente_clave, count(*)::BIGINT AS n_rows,
  count(DISTINCT ecuacion_normalizada)::BIGINT AS n_equations,
  bool_or(fuente_referencia IS NOT NULL) AS resolved
FROM catalog GROUP BY workbook_id, fuente_clave""")

LEVEL_USAGE_SQL = _with(CATALOG_CTES, """SELECT workbook_id, nivel_asignacion, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE parse_status = 'ok')::BIGINT AS n_ok,
  bool_or(nivel_asignacion_desc IS NOT NULL) AS described
FROM catalog GROUP BY workbook_id, nivel_asignacion""")

EQUATION_KEY_CONFLICTS_SQL = _with(CATALOG_CTES, """SELECT workbook_id, clave_ecuacion,
  count(DISTINCT ecuacion_normalizada)::BIGINT AS n_formulas,
  list_sort(list_distinct(list(ecuacion_normalizada))) AS formulas, count(*)::BIGINT AS n_rows
FROM catalog WHERE clave_ecuacion IS NOT NULL GROUP BY workbook_id, clave_ecuacion
HAVING count(DISTINCT ecuacion_normalizada) >= 2""")

DUPLICATE_CATALOG_ROWS_SQL = _with(CATALOG_CTES, """SELECT workbook_id, min(row_no) AS first_row_no,
  count(*)::BIGINT AS n_rows, list_sort(list(row_no)) AS row_nos
FROM eqrows WHERE NOT (estado IS NULL AND clave_umafor IS NULL AND cveecon4 IS NULL AND ecuacion_raw IS NULL)
GROUP BY workbook_id, estado, clave_umafor, cveecon4, nombrecientifico_apg_raw, nivel_asignacion,
  clave_ecuacion, ecuacion_raw, fuente_clave, dbh_range_cm_raw, height_range_m_raw
HAVING count(*) >= 2""")

LOOKUP_KEY_FANOUT_SQL = _with(CATALOG_CTES, """SELECT l.workbook_id, 'level' AS lookup,
  CAST(l.nivel_asignacion AS VARCHAR) AS key_value, l.n_entries,
  (SELECT count(*) FROM eqrows e WHERE e.workbook_id = l.workbook_id
     AND e.nivel_asignacion = l.nivel_asignacion)::BIGINT AS n_equation_rows
FROM (SELECT workbook_id, nivel_asignacion, count(*)::BIGINT AS n_entries FROM levels
      GROUP BY ALL HAVING count(*) >= 2) l
UNION ALL
SELECT r.workbook_id, 'source', r.fuente_clave, r.n_entries,
  (SELECT count(*) FROM eqrows e WHERE e.workbook_id = r.workbook_id
     AND e.fuente_clave = r.fuente_clave)::BIGINT
FROM (SELECT workbook_id, fuente_clave, count(*)::BIGINT AS n_entries FROM refs
      GROUP BY ALL HAVING count(*) >= 2) r""")

RANGE_ANOMALIES_SQL = _with(CATALOG_CTES + """,
main_rows AS (SELECT DISTINCT workbook_id, row_no, dbh_range_cm_raw, height_range_m_raw,
                dbh_min_cm, dbh_max_cm, alt_min_m, alt_max_m FROM catalog),
ranges AS (
  SELECT workbook_id, row_no, 'dbh' AS which, dbh_range_cm_raw AS range_raw,
         dbh_min_cm AS lo, dbh_max_cm AS hi FROM main_rows WHERE dbh_range_cm_raw IS NOT NULL
  UNION ALL
  SELECT workbook_id, row_no, 'height', height_range_m_raw, alt_min_m, alt_max_m
  FROM main_rows WHERE height_range_m_raw IS NOT NULL),
flagged AS (
  SELECT workbook_id, row_no, which, range_raw,
    CASE WHEN lo IS NULL AND hi IS NULL THEN 'unparsed' WHEN lo IS NULL THEN 'open_min'
         WHEN hi IS NULL THEN 'open_max' WHEN lo > hi THEN 'reversed' END AS anomaly
  FROM ranges)""", "SELECT * FROM flagged WHERE anomaly IS NOT NULL")

CURRENT_MEASUREMENTS_SQL = _with(CURRENT_CTE, "SELECT * FROM current")

ACCEPTED_MEASUREMENTS_SQL = _with(REASONS_CTE, "SELECT * EXCLUDE (reasons) FROM checked WHERE len(reasons) = 0")

QUARANTINED_MEASUREMENTS_SQL = _with(REASONS_CTE, """SELECT record_id, plot_id, tree_no, received_at, reasons
FROM checked WHERE len(reasons) > 0""")

DUPLICATE_MEASUREMENTS_SQL = """SELECT record_id, count(*)::BIGINT AS n_rows,
  count(DISTINCT (record_id, workbook_id, plot_id, tree_no, estado, clave_umafor, cveecon4, taxon,
                  diam_cm, alt_m, measured_at, received_at, remarks))::BIGINT AS n_versions,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM tree_measurements GROUP BY record_id HAVING count(*) >= 2
"""

LATE_MEASUREMENTS_SQL = _with(CURRENT_CTE, """SELECT strftime(measured_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
  count(*)::BIGINT AS n_records,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(measured_at) > 30 * 86400000000)::BIGINT AS n_late,
  max(floor((epoch_us(received_at) - epoch_us(measured_at)) / 86400000000.0))::BIGINT AS max_delay_days
FROM current GROUP BY month""")

UPSERT_BY_FILE_SQL = _with(DELIVERY_CTES, f"""SELECT f.file_name, {_CATALOG_COLUMNS.replace('workbook_id,', 'c.workbook_id,', 1)}
FROM catalog c JOIN in_force f ON f.workbook_id = c.workbook_id""")

LATEST_DELIVERIES_SQL = _with(DELIVERY_CTES, """SELECT g.file_name, g.n_deliveries, g.n_contents,
  g.latest_workbook_id, g.latest_received_at, g.latest_valid, f.workbook_id AS current_workbook_id
FROM (SELECT file_name, count(DISTINCT workbook_id)::BIGINT AS n_deliveries,
        count(DISTINCT content_sha256)::BIGINT AS n_contents,
        first(workbook_id ORDER BY received_at DESC, workbook_id DESC) AS latest_workbook_id,
        max(received_at) AS latest_received_at,
        first(is_valid ORDER BY received_at DESC, workbook_id DESC) AS latest_valid
      FROM flagged GROUP BY file_name) g
LEFT JOIN in_force f USING (file_name)""")

SNAPSHOT_AT_LAST_DELIVERY_SQL = _with(DELIVERY_CTES, """SELECT i.file_name, i.workbook_id,
  l.received_at, coalesce((SELECT count(*) FROM catalog c WHERE c.workbook_id = i.workbook_id), 0)::BIGINT AS n_rows
FROM in_force i JOIN log l USING (workbook_id)""")

REDELIVERY_DIFF_SQL = _with(DELIVERY_CTES + """,
ordered AS (
  SELECT file_name, workbook_id, content_sha256,
    lag(workbook_id) OVER (PARTITION BY file_name ORDER BY received_at, workbook_id) AS old_workbook_id,
    lag(content_sha256) OVER (PARTITION BY file_name ORDER BY received_at, workbook_id) AS old_sha
  FROM flagged WHERE is_valid),
pairs AS (SELECT file_name, old_workbook_id, workbook_id AS new_workbook_id,
                 old_sha = content_sha256 AS same_content FROM ordered WHERE old_workbook_id IS NOT NULL),
counted AS (
  SELECT workbook_id, estado, clave_umafor, cveecon4, nombrecientifico_apg_raw, nivel_asignacion,
    clave_ecuacion, ecuacion_raw, fuente_clave, dbh_range_cm_raw, height_range_m_raw, count(*) AS n
  FROM eqrows GROUP BY ALL),
sides AS (
  SELECT p.file_name, p.new_workbook_id, c.* EXCLUDE (workbook_id, n), c.n AS n_new, 0 AS n_old
  FROM pairs p JOIN counted c ON c.workbook_id = p.new_workbook_id
  UNION ALL
  SELECT p.file_name, p.new_workbook_id, c.* EXCLUDE (workbook_id, n), 0, c.n
  FROM pairs p JOIN counted c ON c.workbook_id = p.old_workbook_id),
per_value AS (
  SELECT file_name, new_workbook_id, sum(n_new) AS n_new, sum(n_old) AS n_old
  FROM sides GROUP BY file_name, new_workbook_id, estado, clave_umafor, cveecon4,
    nombrecientifico_apg_raw, nivel_asignacion, clave_ecuacion, ecuacion_raw, fuente_clave,
    dbh_range_cm_raw, height_range_m_raw),
diff AS (
  SELECT file_name, new_workbook_id, sum(greatest(n_new - n_old, 0)) AS n_added,
         sum(greatest(n_old - n_new, 0)) AS n_removed
  FROM per_value GROUP BY file_name, new_workbook_id)""",
                            """SELECT p.file_name, p.old_workbook_id, p.new_workbook_id,
  coalesce(d.n_added, 0)::BIGINT AS n_added, coalesce(d.n_removed, 0)::BIGINT AS n_removed, p.same_content
FROM pairs p LEFT JOIN diff d USING (file_name, new_workbook_id)""")

TAXON_NAME_VARIANTS_SQL = _with(CATALOG_CTES + f""",
names AS (
  SELECT nombrecientifico_apg_raw AS name, 1 AS c, 0 AS m FROM eqrows
  WHERE nombrecientifico_apg_raw IS NOT NULL
  UNION ALL
  SELECT taxon, 0, 1 FROM tree_measurements WHERE taxon IS NOT NULL),
per_spelling AS (SELECT name, sum(c) AS c, sum(m) AS m FROM names GROUP BY name)""",
                                f"""SELECT lower({squish('name')}) AS taxon_folded, count(*)::BIGINT AS n_variants,
  list_sort(list(name)) AS variants, sum(c)::BIGINT AS n_catalog_rows, sum(m)::BIGINT AS n_measurement_rows
FROM per_spelling GROUP BY taxon_folded HAVING count(*) >= 2""")

UNIT_STATE_CONFLICTS_SQL = _with(CATALOG_CTES + ",\n" + CURRENT_CTE + f""",
pairs AS (
  SELECT {squish('clave_umafor')} AS u, lower({squish('estado')}) AS e FROM eqrows
  UNION ALL
  SELECT {squish('clave_umafor')}, lower({squish('estado')}) FROM current),
per_pair AS (SELECT u, e, count(*) AS n FROM pairs WHERE u IS NOT NULL AND e IS NOT NULL GROUP BY u, e)""",
                                 """SELECT u AS clave_umafor, count(*)::BIGINT AS n_states, list_sort(list(e)) AS states,
  sum(n)::BIGINT AS n_rows FROM per_pair GROUP BY u HAVING count(*) >= 2""")

PRIMARY_KEY_PROBLEMS_SQL = _with(CATALOG_CTES + """,
keyed AS (
  SELECT 'assignment_level' AS table_name, CAST(nivel_asignacion AS VARCHAR) AS key_value
  FROM (SELECT DISTINCT nivel_asignacion, nivel_asignacion_desc FROM catalog)
  UNION ALL
  SELECT 'source_reference', fuente_clave
  FROM (SELECT DISTINCT fuente_clave, fuente_referencia FROM catalog)
  UNION ALL
  SELECT 'clean_levels', workbook_id || '|' || CAST(nivel_asignacion AS VARCHAR) FROM levels
  UNION ALL
  SELECT 'clean_references', workbook_id || '|' || fuente_clave FROM refs)""",
                                 """SELECT table_name, key_value,
  CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem,
  count(*)::BIGINT AS n_rows
FROM keyed GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1""")

# Query name -> SQL stating its expected result.
ORACLE_SQL = {
    "workbook_scan": WORKBOOK_SCAN_SQL,
    "squish_strings": SQUISHED_CELLS_SQL,
    "sheet_table": SHEET_TABLE_SQL,
    "validate_workbook_layout": LAYOUT_PROBLEMS_SQL,
    "reconstruct_headers": RECONSTRUCTED_HEADERS_SQL,
    "drop_empty_columns": NON_EMPTY_LEVEL_COLUMNS_SQL,
    "detect_lookup_columns": LOOKUP_COLUMNS_SQL,
    "pick_description_column": DESCRIPTION_CHOICE_SQL,
    "clean_levels": CLEAN_LEVELS_SQL,
    "clean_references": CLEAN_REFERENCES_SQL,
    "clean_equation_rows": CLEAN_EQUATION_ROWS_SQL,
    "normalize_equation": NORMALIZED_EQUATIONS_SQL,
    "to_numpy_expression": NUMPY_EQUATIONS_SQL,
    "parse_applicability_ranges": PARSED_RANGES_SQL,
    "join_levels": ROWS_WITH_LEVELS_SQL,
    "join_references": ROWS_WITH_REFERENCES_SQL,
    "ingest_diagnostics": INGEST_DIAGNOSTICS_SQL,
    "ingest_workbooks": CATALOG_ROWS_SQL,
    "usable_equations_by_state_level": USABLE_EQUATIONS_BY_STATE_LEVEL_SQL,
    "assign_application_ids": APPLICATION_IDS_SQL,
    "extract_level_dimension": LEVEL_DIMENSION_SQL,
    "extract_source_dimension": SOURCE_DIMENSION_SQL,
    "check_foreign_keys": FOREIGN_KEY_PROBLEMS_SQL,
    "check_primary_keys": PRIMARY_KEY_PROBLEMS_SQL,
    "csv_staging_roundtrip": CSV_ROUNDTRIP_SQL,
    "export_catalog_parquet": EXPORTED_CATALOG_SQL,
    "source_usage_counts": SOURCE_USAGE_SQL,
    "level_usage_counts": LEVEL_USAGE_SQL,
    "equation_key_conflicts": EQUATION_KEY_CONFLICTS_SQL,
    "duplicate_catalog_rows": DUPLICATE_CATALOG_ROWS_SQL,
    "lookup_key_fanout": LOOKUP_KEY_FANOUT_SQL,
    "range_anomalies": RANGE_ANOMALIES_SQL,
    "taxon_name_variants": TAXON_NAME_VARIANTS_SQL,
    "umafor_state_conflicts": UNIT_STATE_CONFLICTS_SQL,
    "current_measurements": CURRENT_MEASUREMENTS_SQL,
    "intake_measurements": ACCEPTED_MEASUREMENTS_SQL,
    "quarantined_measurements": QUARANTINED_MEASUREMENTS_SQL,
    "duplicate_measurement_report": DUPLICATE_MEASUREMENTS_SQL,
    "late_measurements_report": LATE_MEASUREMENTS_SQL,
    "upsert_catalog_by_file": UPSERT_BY_FILE_SQL,
    "latest_deliveries": LATEST_DELIVERIES_SQL,
    "catalog_snapshot_as_of": SNAPSHOT_AT_LAST_DELIVERY_SQL,
    "redelivery_diff": REDELIVERY_DIFF_SQL,
    "stream_measurement_intake": ACCEPTED_MEASUREMENTS_SQL,
    "stream_workbook_ingest": UPSERT_BY_FILE_SQL,
}
