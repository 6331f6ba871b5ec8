"""DuckDB SQL stating what the loading and profiling jobs return, over tables registered as
views by name. Keys are plain ``row_number()`` over the natural-key order. Used by the tests."""

from __future__ import annotations

LINES = "(SELECT DISTINCT * FROM sample_sheet)"

NORMALIZE_PROJECTS_SQL = """
SELECT row_number() OVER (ORDER BY project_name) AS project_id, project_name
FROM (SELECT DISTINCT project AS project_name FROM sample_sheet WHERE project IS NOT NULL)"""

NORMALIZE_TREATMENTS_SQL = """
SELECT row_number() OVER (ORDER BY treatment_name) AS treatment_id, treatment_name
FROM (SELECT DISTINCT treatment AS treatment_name FROM sample_sheet WHERE treatment IS NOT NULL)"""

_SUBJECT_KEYS = """
subject_keys AS (
  SELECT row_number() OVER (ORDER BY subject NULLS FIRST, project NULLS FIRST, condition NULLS FIRST,
                                     age NULLS FIRST, sex NULLS FIRST) AS subject_id, *
  FROM (SELECT DISTINCT project, subject, condition, age, sex FROM sample_sheet WHERE subject IS NOT NULL)
),
project_keys AS (""" + NORMALIZE_PROJECTS_SQL + """)"""

NORMALIZE_SUBJECTS_SQL = f"""
WITH {_SUBJECT_KEYS}
SELECT s.subject_id, p.project_id, s.subject AS subject_name, s.age, s.sex, s.condition
FROM subject_keys s LEFT JOIN project_keys p ON s.project = p.project_name"""

_LINE_KEYS = f"""
line_keys AS (
  SELECT row_number() OVER (ORDER BY sample NULLS FIRST, sheet, line_no) AS sample_id, *
  FROM {LINES}
)"""

NORMALIZE_SAMPLES_SQL = f"""
WITH {_SUBJECT_KEYS},
treatment_keys AS ({NORMALIZE_TREATMENTS_SQL}),
{_LINE_KEYS}
SELECT l.sample_id, s.subject_id, t.treatment_id, l.response, l.sample AS sample_name, l.sample_type,
  l.time_from_treatment_start
FROM line_keys l
LEFT JOIN subject_keys s ON l.subject IS NOT NULL AND l.subject = s.subject
  AND l.project IS NOT DISTINCT FROM s.project AND l.condition IS NOT DISTINCT FROM s.condition
  AND l.age IS NOT DISTINCT FROM s.age AND l.sex IS NOT DISTINCT FROM s.sex
LEFT JOIN treatment_keys t ON l.treatment = t.treatment_name"""

NORMALIZE_CELL_COUNTS_SQL = f"""
WITH {_LINE_KEYS}
SELECT sample_id AS cell_count_id, sample_id, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM line_keys"""

SURROGATE_KEYS_SQL = """
SELECT subject_name,
  (SELECT coalesce(max(subject_id), 0) FROM subjects) + row_number() OVER (ORDER BY subject_name) AS subject_id
FROM (SELECT DISTINCT subject AS subject_name FROM sample_sheet WHERE subject IS NOT NULL
      EXCEPT SELECT subject_name FROM subjects WHERE subject_name IS NOT NULL)"""

STORED_NAME_MATCHES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{kind}' AS kind, i.name, i.sheet_lines, s.stored_rows
FROM (SELECT {col} AS name, count(*) AS sheet_lines FROM {LINES} WHERE {col} IS NOT NULL GROUP BY {col}) i
JOIN (SELECT {scol} AS name, count(*) AS stored_rows FROM {table} WHERE {scol} IS NOT NULL GROUP BY {scol}) s
  ON i.name = s.name"""
    for kind, col, table, scol in [
        ("project", "project", "projects", "project_name"),
        ("treatment", "treatment", "treatments", "treatment_name"),
        ("subject", "subject", "subjects", "subject_name"),
        ("sample", "sample", "samples", "sample_name"),
    ]
)

_STORED_TUPLES = """
stored AS (
  SELECT su.subject_name, p.project_name AS project, su.condition, su.age, su.sex
  FROM subjects su LEFT JOIN projects p ON su.project_id = p.project_id
)"""

_TOO_LONG = " OR ".join(
    f"length(rtrim({c}, ' ')) > {n}"
    for c, n in [
        ("project", 50),
        ("subject", 50),
        ("condition", 50),
        ("treatment", 50),
        ("sample", 50),
        ("sample_type", 50),
        ("sex", 1),
        ("response", 1),
    ]
)

_OUT_OF_RANGE = " OR ".join(
    f"{p} NOT BETWEEN -2147483648 AND 2147483647" for p in ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
)

BATCH_VIOLATIONS_SQL = f"""
WITH lines AS {LINES}, {_STORED_TUPLES},
tuples AS (
  SELECT DISTINCT sheet, subject, project, condition, age, sex FROM lines WHERE subject IS NOT NULL
  UNION
  SELECT DISTINCT l.sheet, l.subject, st.project, st.condition, st.age, st.sex
  FROM (SELECT DISTINCT sheet, subject FROM lines WHERE subject IS NOT NULL) l
  JOIN stored st ON st.subject_name = l.subject
),
conflicted AS (SELECT sheet, subject FROM tuples GROUP BY sheet, subject HAVING count(*) > 1)
SELECT sheet, line_no, 'null_name' AS rule FROM lines WHERE project IS NULL OR subject IS NULL OR treatment IS NULL
UNION ALL SELECT sheet, line_no, 'too_long' FROM lines WHERE coalesce({_TOO_LONG}, false)
UNION ALL SELECT sheet, line_no, 'out_of_range' FROM lines WHERE coalesce({_OUT_OF_RANGE}, false)
UNION ALL SELECT l.sheet, l.line_no, 'subject_conflict' FROM lines l JOIN conflicted c
  ON l.sheet = c.sheet AND l.subject = c.subject"""

SUBJECT_CONFLICTS_SQL = f"""
WITH lines AS {LINES}, {_STORED_TUPLES},
incoming AS (SELECT subject AS subject_name, project, condition, age, sex FROM lines WHERE subject IS NOT NULL),
names AS (SELECT DISTINCT subject_name FROM incoming),
both_sides AS (
  SELECT subject_name, project, condition, age, sex, 1 AS line, 0 AS stored FROM incoming
  UNION ALL
  SELECT st.subject_name, st.project, st.condition, st.age, st.sex, 0, 1 FROM stored st
  WHERE st.subject_name IN (SELECT subject_name FROM names)
)
SELECT subject_name, count(DISTINCT (project, condition, age, sex)) AS variants,
  sum(line) AS sheet_lines, sum(stored) AS stored_rows
FROM both_sides GROUP BY subject_name HAVING count(DISTINCT (project, condition, age, sex)) > 1"""

SAMPLE_NAME_COLLISIONS_SQL = f"""
SELECT sample, count(*) AS lines,
  count(DISTINCT (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)) AS count_variants
FROM {LINES} WHERE sample IS NOT NULL GROUP BY sample
HAVING count(DISTINCT (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)) > 1"""

CATEGORY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, CAST(length({c}) AS INTEGER) AS chars
FROM sample_sheet GROUP BY {c}"""
    for c in ("project", "condition", "sex", "treatment", "response", "sample_type")
)

SHEET_QUALITY_REPORT_SQL = """
WITH per_line AS (
  SELECT sheet, line_no, count(*) AS copies, min(received_at) AS received,
    max(CASE WHEN b_cell IS NULL OR cd8_t_cell IS NULL OR cd4_t_cell IS NULL OR nk_cell IS NULL
             OR monocyte IS NULL THEN 1 ELSE 0 END) AS has_null,
    max(CASE WHEN b_cell = 0 AND cd8_t_cell = 0 AND cd4_t_cell = 0 AND nk_cell = 0 AND monocyte = 0
             THEN 1 ELSE 0 END) AS all_zero
  FROM sample_sheet GROUP BY sheet, line_no
),
per_sheet AS (SELECT sheet, min(received) AS first_received FROM per_line GROUP BY sheet)
SELECT l.sheet, sum(l.copies) AS rows, count(*) AS lines, sum(l.copies) - count(*) AS replayed,
  min(l.received) AS first_received, max(l.received) AS last_received,
  count(*) FILTER (WHERE l.received > s.first_received + INTERVAL 24 HOUR) AS late_lines,
  sum(l.has_null) AS null_count_lines, sum(l.all_zero) AS zero_total_lines
FROM per_line l JOIN per_sheet s ON l.sheet = s.sheet GROUP BY l.sheet"""

COHORT_SIZES_SQL = f"""
SELECT project, condition, treatment, sample_type, response, count(*) AS lines,
  count(DISTINCT sample) AS samples, count(DISTINCT subject) AS subjects
FROM {LINES} GROUP BY project, condition, treatment, sample_type, response"""

STREAM_COHORT_COUNTS_SQL = f"""
SELECT project, condition, count(*) AS lines, count(DISTINCT subject) AS subjects
FROM {LINES} GROUP BY project, condition"""

STREAM_QUARANTINE_SQL = f"""
WITH lines AS {LINES}
SELECT sheet, line_no, 'null_name' AS rule FROM lines WHERE project IS NULL OR subject IS NULL OR treatment IS NULL
UNION ALL SELECT sheet, line_no, 'too_long' FROM lines WHERE coalesce({_TOO_LONG}, false)
UNION ALL SELECT sheet, line_no, 'out_of_range' FROM lines WHERE coalesce({_OUT_OF_RANGE}, false)"""

CATALOG_LOAD_SQL = f"""
WITH p AS ({NORMALIZE_PROJECTS_SQL}),
t AS ({NORMALIZE_TREATMENTS_SQL}),
s AS ({NORMALIZE_SUBJECTS_SQL}),
sa AS ({NORMALIZE_SAMPLES_SQL}),
c AS ({NORMALIZE_CELL_COUNTS_SQL})
SELECT 'projects' AS table_name, count(*) AS rows, count(DISTINCT project_id) AS distinct_keys,
  0 AS orphan_references FROM p
UNION ALL
SELECT 'treatments', count(*), count(DISTINCT treatment_id), 0 FROM t
UNION ALL
SELECT 'subjects', count(*), count(DISTINCT subject_id),
  (SELECT count(*) FROM s WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM p)) FROM s
UNION ALL
SELECT 'samples', count(*), count(DISTINCT sample_id),
  (SELECT count(*) FROM sa WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM s))
  + (SELECT count(*) FROM sa WHERE treatment_id IS NOT NULL AND treatment_id NOT IN (SELECT treatment_id FROM t))
FROM sa
UNION ALL
SELECT 'cell_counts', count(*), count(DISTINCT cell_count_id),
  (SELECT count(*) FROM c WHERE sample_id IS NOT NULL AND sample_id NOT IN (SELECT sample_id FROM sa)) FROM c"""

_CODED = ("condition", "sex", "treatment", "response", "sample_type")

HARMONIZE_SHEET_SQL = "WITH " + ", ".join(
    f"""{c}_counts AS (SELECT {c} AS v, lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13))) AS k, count(*) AS n
       FROM sample_sheet WHERE {c} IS NOT NULL GROUP BY 1, 2),
    {c}_common AS (SELECT a.v, (SELECT b.v FROM {c}_counts b WHERE b.k = a.k ORDER BY b.n DESC, b.v LIMIT 1) AS common FROM {c}_counts a)"""
    for c in _CODED
) + " SELECT s.* REPLACE (" + ", ".join(f"{c}_common.common AS {c}" for c in _CODED) + ") FROM sample_sheet s " + " ".join(
    f"LEFT JOIN {c}_common ON s.{c} = {c}_common.v" for c in _CODED
)
