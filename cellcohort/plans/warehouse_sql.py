"""DuckDB SQL stating what the warehouse, loading and integrity jobs return, over tables
registered as views by name. Used by the tests as an independent check."""

from __future__ import annotations

from cellcohort.plans.sheets_sql import POPULATIONS, TOTAL, _compare, _long

BASELINE_JOIN = """
FROM samples s
JOIN subjects su ON s.subject_id = su.subject_id
JOIN projects p ON su.project_id = p.project_id
JOIN treatments t ON s.treatment_id = t.treatment_id
WHERE t.treatment_name = 'tr1' AND su.condition = 'melanoma' AND s.sample_type = 'PBMC'
  AND s.time_from_treatment_start = 0"""

SUBJECTS_PER_CONDITION_SQL = """
SELECT condition, count(DISTINCT subject_id) AS number_of_subjects FROM subjects GROUP BY condition"""

SUBJECTS_PER_CONDITION_BY_PROJECT_SQL = """
SELECT p.project_name, su.condition, count(DISTINCT su.subject_id) AS number_of_subjects
FROM subjects su JOIN projects p ON su.project_id = p.project_id
GROUP BY p.project_name, su.condition"""

SAMPLES_PER_SUBJECT_SQL = """
SELECT subject_id, count(*) AS samples, count(DISTINCT time_from_treatment_start) AS time_points,
  min(time_from_treatment_start) AS first_time, max(time_from_treatment_start) AS last_time
FROM samples WHERE subject_id IS NOT NULL GROUP BY subject_id"""

BASELINE_SAMPLES_SQL = f"""
SELECT su.subject_name, s.sample_name, su.age, su.sex, s.response, p.project_name {BASELINE_JOIN}"""

BASELINE_BY_PROJECT_SQL = f"SELECT p.project_name, count(s.sample_name) AS sample_count {BASELINE_JOIN} GROUP BY p.project_name"

BASELINE_BY_RESPONSE_SQL = f"SELECT s.response, count(s.sample_name) AS sample_count {BASELINE_JOIN} GROUP BY s.response"

BASELINE_BY_SEX_SQL = f"SELECT su.sex, count(su.sex) AS sample_count {BASELINE_JOIN} GROUP BY su.sex"

WAREHOUSE_WIDE_SQL = """
SELECT c.cell_count_id, c.sample_id, p.project_name AS project, su.subject_name AS subject, su.condition,
  su.age, su.sex, t.treatment_name AS treatment, s.response, s.sample_name AS sample, s.sample_type,
  s.time_from_treatment_start, c.b_cell, c.cd8_t_cell, c.cd4_t_cell, c.nk_cell, c.monocyte
FROM cell_counts c
JOIN samples s ON c.sample_id = s.sample_id
LEFT JOIN subjects su ON s.subject_id = su.subject_id
LEFT JOIN projects p ON su.project_id = p.project_id
LEFT JOIN treatments t ON s.treatment_id = t.treatment_id"""

WAREHOUSE_RELATIVE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT c.cell_count_id, s.sample_name AS sample, {TOTAL.replace('(', '(c.').replace(' + ', ' + c.')} AS total_count,
       '{p}' AS population, c.{p} AS count,
       CAST(c.{p} AS DOUBLE) / NULLIF({TOTAL.replace('(', '(c.').replace(' + ', ' + c.')}, 0) * 100 AS percentage
FROM cell_counts c JOIN samples s ON c.sample_id = s.sample_id"""
    for p in POPULATIONS
)

_WAREHOUSE_COHORT = """(SELECT s.response, c.b_cell, c.cd8_t_cell, c.cd4_t_cell, c.nk_cell, c.monocyte
  FROM samples s
  JOIN cell_counts c ON s.sample_id = c.sample_id
  JOIN subjects su ON s.subject_id = su.subject_id
  JOIN projects p ON su.project_id = p.project_id
  JOIN treatments t ON s.treatment_id = t.treatment_id
  WHERE t.treatment_name = 'tr1' AND su.condition = 'melanoma' AND s.sample_type = 'PBMC' {extra})"""

COMPARE_COUNTS_WAREHOUSE_SQL = _compare(_long(_WAREHOUSE_COHORT.format(extra=""), "response"), label=False)

COMPARE_BASELINE_COHORT_SQL = _compare(
    _long(_WAREHOUSE_COHORT.format(extra="AND s.time_from_treatment_start = 0"), "response"), label=False
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences
FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"""
    for t, c in [
        ("projects", "project_id"),
        ("treatments", "treatment_id"),
        ("subjects", "subject_id"),
        ("samples", "sample_id"),
        ("cell_counts", "cell_count_id"),
        ("projects", "project_name"),
        ("subjects", "subject_name"),
        ("treatments", "treatment_name"),
    ]
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_id, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t, k, c in [
        ("projects", "project_id", "project_id"),
        ("projects", "project_id", "project_name"),
        ("treatments", "treatment_id", "treatment_id"),
        ("treatments", "treatment_id", "treatment_name"),
        ("subjects", "subject_id", "subject_id"),
        ("subjects", "subject_id", "subject_name"),
        ("samples", "sample_id", "sample_id"),
        ("cell_counts", "cell_count_id", "cell_count_id"),
    ]
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS table_name, CAST(c.{ck} AS BIGINT) AS row_id, '{col}' AS column_name,
       CAST(c.{col} AS BIGINT) AS missing_id
FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})"""
    for child, ck, col, parent, pk in [
        ("subjects", "subject_id", "project_id", "projects", "project_id"),
        ("samples", "sample_id", "subject_id", "subjects", "subject_id"),
        ("samples", "sample_id", "treatment_id", "treatments", "treatment_id"),
        ("cell_counts", "cell_count_id", "sample_id", "samples", "sample_id"),
    ]
)

CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_id, '{c}' AS column_name, {c} AS value
FROM {t} WHERE length(rtrim({c}, ' ')) > {n}"""
        for t, k, c, n in [
            ("projects", "project_id", "project_name", 50),
            ("subjects", "subject_id", "subject_name", 50),
            ("subjects", "subject_id", "condition", 50),
            ("subjects", "subject_id", "sex", 1),
            ("treatments", "treatment_id", "treatment_name", 50),
            ("samples", "sample_id", "sample_name", 50),
            ("samples", "sample_id", "sample_type", 50),
            ("samples", "sample_id", "response", 1),
        ]
    ]
    + [
        f"""SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value
FROM {t} WHERE {c} NOT BETWEEN -2147483648 AND 2147483647"""
        for t, k, c in [("subjects", "subject_id", "age"), ("samples", "sample_id", "time_from_treatment_start")]
        + [("cell_counts", "cell_count_id", p) for p in POPULATIONS]
    ]
)

SAMPLES_COUNT_ROWS_SQL = """
SELECT s.sample_id, count(c.sample_id) AS count_rows
FROM samples s LEFT JOIN cell_counts c ON s.sample_id = c.sample_id
GROUP BY s.sample_id HAVING count(c.sample_id) <> 1"""

CASCADE_DELETE_PROJECTS_SQL = """
WITH dp AS (SELECT DISTINCT project_id FROM projects WHERE project_id = 1),
ds AS (SELECT DISTINCT subject_id FROM subjects WHERE project_id IN (SELECT project_id FROM dp)),
dsa AS (SELECT DISTINCT sample_id FROM samples WHERE subject_id IN (SELECT subject_id FROM ds)),
dc AS (SELECT DISTINCT cell_count_id FROM cell_counts WHERE sample_id IN (SELECT sample_id FROM dsa))
SELECT 'projects' AS table_name, project_id AS row_id FROM dp
UNION ALL SELECT 'subjects', subject_id FROM ds
UNION ALL SELECT 'samples', sample_id FROM dsa
UNION ALL SELECT 'cell_counts', cell_count_id FROM dc"""

CASCADE_DELETE_SUBJECTS_SQL = """
WITH ds AS (SELECT DISTINCT subject_id FROM subjects WHERE condition = 'healthy'),
dsa AS (SELECT DISTINCT sample_id FROM samples WHERE subject_id IN (SELECT subject_id FROM ds)),
dc AS (SELECT DISTINCT cell_count_id FROM cell_counts WHERE sample_id IN (SELECT sample_id FROM dsa))
SELECT 'subjects' AS table_name, subject_id AS row_id FROM ds
UNION ALL SELECT 'samples', sample_id FROM dsa
UNION ALL SELECT 'cell_counts', cell_count_id FROM dc"""

CASCADE_DELETE_SAMPLES_SQL = """
WITH dsa AS (SELECT DISTINCT sample_id FROM samples WHERE sample_type = 'bone_marrow'),
dc AS (SELECT DISTINCT cell_count_id FROM cell_counts WHERE sample_id IN (SELECT sample_id FROM dsa))
SELECT 'samples' AS table_name, sample_id AS row_id FROM dsa
UNION ALL SELECT 'cell_counts', cell_count_id FROM dc"""

DELETE_TREATMENTS_SET_NULL_SQL = """
WITH dt AS (SELECT DISTINCT treatment_id FROM treatments WHERE treatment_name = 'tr2')
SELECT 'treatments' AS table_name, treatment_id AS row_id, 'deleted' AS action FROM dt
UNION ALL
SELECT 'samples', sample_id, 'nulled' FROM samples WHERE treatment_id IN (SELECT treatment_id FROM dt)"""


def _migrated(table: str, key: str, name: str | None, orphan: str) -> str:
    """Two views: the rows of ``table`` with the reason for refusal, and the copied rows."""
    null_name = f"WHEN {name} IS NULL THEN 'null_name'" if name else ""
    again = f"row_number() OVER (PARTITION BY reason, {name} ORDER BY {key}) > 1" if name else "false"
    return f"""
{table}_1 AS (
  SELECT *, CASE {null_name} WHEN {key} IN (SELECT row_id FROM domains WHERE table_name = '{table}') THEN 'out_of_domain'
    WHEN {orphan} THEN 'no_parent' END AS reason FROM {table}
),
{table}_2 AS (
  SELECT * REPLACE (CASE WHEN reason IS NULL AND {again} THEN 'duplicate_name' ELSE reason END AS reason) FROM {table}_1
)"""


def _orphan(column: str, parent: str, key: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent}_2 WHERE reason IS NULL))"


MIGRATE_WAREHOUSE_SQL = f"WITH domains AS ({CHECK_DOMAINS_SQL})," + ",".join([
    _migrated("projects", "project_id", "project_name", "false"),
    _migrated("treatments", "treatment_id", "treatment_name", "false"),
    _migrated("subjects", "subject_id", "subject_name", _orphan("project_id", "projects", "project_id")),
    _migrated("samples", "sample_id", None, _orphan("subject_id", "subjects", "subject_id") + " OR "
              + _orphan("treatment_id", "treatments", "treatment_id")),
    _migrated("cell_counts", "cell_count_id", None, _orphan("sample_id", "samples", "sample_id")),
]) + "\nUNION ALL\n".join(
    f"\nSELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_id, reason FROM {t}_2 WHERE reason IS NOT NULL"
    for t, k in [("projects", "project_id"), ("treatments", "treatment_id"), ("subjects", "subject_id"),
                 ("samples", "sample_id"), ("cell_counts", "cell_count_id")]
)
