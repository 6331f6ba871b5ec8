"""DuckDB SQL stating what the sheet jobs return, over tables registered as views by name.

Used by the tests to check each job against an independent engine. The
t-test p-value here uses the finite series of the Student-t distribution for
integer degrees of freedom (Abramowitz and Stegun 26.7.3 and 26.7.4), not
the incomplete beta function the Spark jobs use.
"""

from __future__ import annotations

POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

TOTAL = "(b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte)"

DEFAULT_COHORT = "treatment = 'tr1' AND condition = 'melanoma' AND sample_type = 'PBMC'"


def _long(source: str, ids: str, value: str = "{p}") -> str:
    """One row per source row and population: ids, population, v."""
    parts = [
        f"SELECT {ids.replace('{p}', p)}, '{p}' AS population, CAST({value.format(p=p)} AS DOUBLE) AS v FROM {source}"
        for p in POPULATIONS
    ]
    return "\nUNION ALL\n".join(parts)


def _t_test(long_cte: str, keys: str) -> str:
    """CTEs ending in ``res`` (keys, population, n_a, n_b, df, t, p) from a long CTE with response and v."""
    k = f"{keys}, " if keys else ""
    return f"""
agg AS (
  SELECT {k}population,
    count(*) FILTER (WHERE response = 'n') AS n_a,
    count(*) FILTER (WHERE response = 'y') AS n_b,
    count(v) FILTER (WHERE response = 'n') AS nv_a,
    count(v) FILTER (WHERE response = 'y') AS nv_b,
    avg(v) FILTER (WHERE response = 'n') AS mean_a,
    avg(v) FILTER (WHERE response = 'y') AS mean_b,
    var_pop(v) FILTER (WHERE response = 'n') AS var_a,
    var_pop(v) FILTER (WHERE response = 'y') AS var_b
  FROM {long_cte}
  GROUP BY {k}population
),
tt AS (
  SELECT *, CAST(n_a + n_b - 2 AS BIGINT) AS df,
    (n_a * var_a + n_b * var_b) / NULLIF(n_a + n_b - 2, 0) AS sp2,
    (nv_a = n_a AND nv_b = n_b AND n_a >= 1 AND n_b >= 1 AND n_a + n_b - 2 >= 1) AS ok
  FROM agg
),
t2 AS (
  SELECT *, CASE WHEN ok AND sp2 > 0
    THEN (mean_a - mean_b) / sqrt(sp2 * (1.0 / n_a + 1.0 / n_b)) END AS t
  FROM tt
),
t3 AS (SELECT *, atan(abs(t) / sqrt(df)) AS th FROM t2),
res AS (
  SELECT *, CASE
    WHEN NOT ok THEN NULL
    WHEN t IS NOT NULL THEN greatest(0, 1 - CASE WHEN df % 2 = 0
      THEN sin(th) * list_sum([exp(lgamma(k + 0.5) - lgamma(k + 1) - lgamma(0.5))
                               * pow(cos(th), 2 * k) FOR k IN range(df // 2)])
      ELSE 2 / pi() * (th + sin(th) * coalesce(
             list_sum([exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5))
                       * pow(cos(th), 2 * k + 1) FOR k IN range((df - 1) // 2)]), 0))
      END)
    WHEN sp2 = 0 AND mean_a <> mean_b THEN 0.0
  END AS p
  FROM t3
)"""


def _compare(long_cte_sql: str, keys: str = "", label: bool = True) -> str:
    k = f"{keys}, " if keys else ""
    lab = ", population || chr(10) || 'p=' || coalesce(CAST(pr AS VARCHAR), 'nan') AS label" if label else ""
    return f"""
WITH cohort_long AS ({long_cte_sql}),
{_t_test("cohort_long", keys)},
rounded AS (SELECT *, round_even(p * 10000, 0) / 10000 AS pr FROM res)
SELECT {k}population, n_a AS n_no, n_b AS n_yes, t AS t_statistic, pr AS p_value,
       coalesce(pr < 0.05, false) AS significant{lab}
FROM rounded"""


RELATIVE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT sample, {TOTAL} AS total_count, '{p}' AS population, {p} AS count,
       CAST({p} AS DOUBLE) / NULLIF({TOTAL}, 0) * 100 AS percentage FROM sample_sheet"""
    for p in POPULATIONS
)

TOTAL_COUNTS_SQL = f"SELECT sheet, line_no, sample, {TOTAL} AS total_count FROM sample_sheet"

WIDE_PERCENTAGES_SQL = f"""SELECT sheet, line_no, sample, {TOTAL} AS total_count, """ + ", ".join(
    f"CAST({p} AS DOUBLE) / NULLIF({TOTAL}, 0) * 100 AS {p}" for p in POPULATIONS
) + " FROM sample_sheet"

UNPIVOT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT sheet, line_no, sample, response, '{p}' AS population, {p} AS count FROM sample_sheet"
    for p in POPULATIONS
)

COHORT_FILTER_SQL = f"""SELECT sheet, line_no, sample, response, time_from_treatment_start,
  b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM sample_sheet WHERE {DEFAULT_COHORT}"""

GROUP_MOMENTS_SQL = f"""WITH l AS ({_long(f"(SELECT * FROM sample_sheet WHERE {DEFAULT_COHORT})", "response")})
SELECT response, population, count(v) AS n, avg(v) AS mean, var_samp(v) AS variance
FROM l WHERE response IS NOT NULL GROUP BY response, population"""

TWO_SAMPLE_T_TEST_SQL = f"""
WITH cohort_long AS ({_long(f"(SELECT * FROM sample_sheet WHERE {DEFAULT_COHORT})", "response")}),
{_t_test("cohort_long", "")}
SELECT population, n_a, n_b, df, t AS t_statistic, p AS p_value FROM res"""

COMPARE_COUNTS_SQL = _compare(_long(f"(SELECT * FROM sample_sheet WHERE {DEFAULT_COHORT})", "response"))

COMPARE_PERCENTAGES_SQL = _compare(
    _long(
        f"(SELECT * FROM sample_sheet WHERE {DEFAULT_COHORT})",
        "response",
        "CAST({p} AS DOUBLE) / NULLIF(" + TOTAL + ", 0) * 100",
    )
)

COMPARE_ALL_COHORTS_SQL = _compare(
    _long(
        "(SELECT * FROM sample_sheet WHERE condition IS NOT NULL AND treatment IS NOT NULL AND sample_type IS NOT NULL)",
        "condition, treatment, sample_type, response",
    ),
    "condition, treatment, sample_type",
    label=False,
)

SCREEN_COHORTS_SQL = f"""
WITH cohort_long AS (SELECT * FROM ({_long(
    "(SELECT * FROM sample_sheet WHERE condition IS NOT NULL AND treatment IS NOT NULL AND sample_type IS NOT NULL)",
    "condition, treatment, sample_type, CASE WHEN {p} IS NOT NULL THEN response END AS response",
)})),
{_t_test("cohort_long", "condition, treatment, sample_type")},
members AS (SELECT p, count(*) OVER () AS m, count(*) OVER (ORDER BY p) AS r FROM res WHERE p IS NOT NULL),
adjusted AS (SELECT DISTINCT p, least(1, min(m * p / r) OVER (ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS q FROM members),
lowest AS (SELECT p, min(q) AS q FROM adjusted GROUP BY p)
SELECT condition, treatment, sample_type, population, n_a AS n_no, n_b AS n_yes, t AS t_statistic,
       round_even(res.p * 10000, 0) / 10000 AS p_value, round_even(q * 10000, 0) / 10000 AS adjusted_p_value,
       coalesce(round_even(q * 10000, 0) / 10000 < 0.05, false) AS significant
FROM res LEFT JOIN lowest ON res.p = lowest.p"""

COMPARE_BY_PROJECT_SQL = _compare(
    _long(f"(SELECT * FROM sample_sheet WHERE {DEFAULT_COHORT} AND project IS NOT NULL)", "project, response"),
    "project",
    label=False,
)

COMPARE_BY_TIMEPOINT_SQL = _compare(
    _long(
        f"(SELECT * FROM sample_sheet WHERE {DEFAULT_COHORT} AND time_from_treatment_start IS NOT NULL)",
        "time_from_treatment_start, response",
    ),
    "time_from_treatment_start",
    label=False,
)


def _box(value: str) -> str:
    return f"""
WITH l AS ({_long(f"(SELECT * FROM sample_sheet WHERE {DEFAULT_COHORT} AND response IS NOT NULL)", "response", value)}),
v AS (SELECT * FROM l WHERE v IS NOT NULL),
q AS (
  SELECT population, response, count(*) AS n,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY population, response
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.population, f.response, f.n,
  least(min(v.v) FILTER (WHERE v.v >= f.lo), f.q1) AS low_whisker,
  f.q1, f.median, f.q3,
  greatest(max(v.v) FILTER (WHERE v.v <= f.hi), f.q3) AS high_whisker,
  count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS outliers
FROM f JOIN v ON v.population = f.population AND v.response = f.response
GROUP BY f.population, f.response, f.n, f.q1, f.median, f.q3"""


BOX_SUMMARY_SQL = _box("{p}")

BOX_SUMMARY_PERCENTAGES_SQL = _box("CAST({p} AS DOUBLE) / NULLIF(" + TOTAL + ", 0) * 100")

BOX_POINTS_SQL = f"""
WITH l AS ({_long(f"(SELECT * FROM sample_sheet WHERE {DEFAULT_COHORT} AND response IS NOT NULL)", "sheet, line_no, sample, response")}),
v AS (SELECT * FROM l WHERE v IS NOT NULL),
q AS (
  SELECT population, response, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY population, response
)
SELECT v.sheet, v.line_no, v.sample, v.population, v.response, CAST(v.v AS BIGINT) AS value,
  (v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
FROM v JOIN q ON v.population = q.population AND v.response = q.response"""

RESPONDER_SHARE_BY_TREATMENT_SQL = """
SELECT treatment,
  count(*) FILTER (WHERE response = 'y') AS responders,
  count(*) FILTER (WHERE response = 'n') AS non_responders,
  CAST(count(*) FILTER (WHERE response = 'y') AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE response IN ('y', 'n')), 0) AS responder_share
FROM sample_sheet WHERE treatment IS NOT NULL GROUP BY treatment"""

FREQUENCY_SUMMARY_SQL = f"""
WITH l AS ({_long("sample_sheet", "condition, treatment, response", "CAST({p} AS DOUBLE) / NULLIF(" + TOTAL + ", 0) * 100")})
SELECT condition, treatment, response, population, count(v) AS n, avg(v) AS mean_percentage,
  stddev_samp(v) AS sd_percentage, min(v) AS min_percentage, max(v) AS max_percentage
FROM l GROUP BY condition, treatment, response, population"""

BASELINE_FROM_SHEET_SQL = f"""
SELECT DISTINCT sheet, line_no, subject, sample, age, sex, response, project
FROM sample_sheet WHERE {DEFAULT_COHORT} AND time_from_treatment_start = 0"""

DEDUPLICATE_SHEET_SQL = "SELECT DISTINCT * FROM sample_sheet"

STREAM_RELATIVE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT sheet, line_no, sample, {TOTAL} AS total_count, '{p}' AS population, {p} AS count,
       CAST({p} AS DOUBLE) / NULLIF({TOTAL}, 0) * 100 AS percentage FROM (SELECT DISTINCT * FROM sample_sheet)"""
    for p in POPULATIONS
)

STREAM_COMPARE_COUNTS_SQL = _compare(
    _long(f"(SELECT DISTINCT * FROM sample_sheet WHERE {DEFAULT_COHORT})", "response")
)


FREQUENCY_CHANGE_FROM_BASELINE_SQL = f"""
WITH w AS (
  SELECT project, subject, sheet, line_no, sample, treatment, response, time_from_treatment_start,
    {", ".join(f"CAST({p} AS DOUBLE) / NULLIF({TOTAL}, 0) * 100 AS {p}" for p in POPULATIONS)}
  FROM (SELECT DISTINCT * FROM sample_sheet)
  WHERE project IS NOT NULL AND subject IS NOT NULL AND time_from_treatment_start IS NOT NULL
),
b AS (
  SELECT project, subject, {", ".join(f"avg({p}) AS b_{p}" for p in POPULATIONS)}
  FROM w WHERE time_from_treatment_start = 0 GROUP BY project, subject
)
{" UNION ALL ".join(
    f"""SELECT w.project, w.subject, sheet, line_no, sample, treatment, response, time_from_treatment_start,
  '{p}' AS population, b.b_{p} AS baseline_percentage, w.{p} AS percentage, w.{p} - b.b_{p} AS change
FROM w JOIN b ON w.project = b.project AND w.subject = b.subject WHERE time_from_treatment_start > 0
"""
    for p in POPULATIONS
)}"""


COMPARE_COUNTS_PER_SUBJECT_SQL = _compare(
    "SELECT * FROM ("
    + _long(
        f"""(SELECT project, subject, response, {", ".join(f"avg({p}) AS {p}" for p in POPULATIONS)}
  FROM (SELECT DISTINCT * FROM sample_sheet WHERE {DEFAULT_COHORT}
        AND project IS NOT NULL AND subject IS NOT NULL AND response IN ('y', 'n'))
  GROUP BY project, subject, response)""",
        "response",
    )
    + ") WHERE v IS NOT NULL"
)


COMPARE_PERCENTAGES_PER_SUBJECT_SQL = _compare(
    "SELECT * FROM ("
    + _long(
        f"""(SELECT project, subject, response,
    {", ".join(f"avg(CAST({p} AS DOUBLE) / NULLIF({TOTAL}, 0) * 100) AS {p}" for p in POPULATIONS)}
  FROM (SELECT DISTINCT * FROM sample_sheet WHERE {DEFAULT_COHORT}
        AND project IS NOT NULL AND subject IS NOT NULL AND response IN ('y', 'n'))
  GROUP BY project, subject, response)""",
        "response",
    )
    + ") WHERE v IS NOT NULL"
)

RESPONSE_CUTOFFS_SQL = f"""
WITH l AS ({_long(f"(SELECT * FROM sample_sheet WHERE {DEFAULT_COHORT})", "response",
                  "CAST({p} AS DOUBLE) / NULLIF(" + TOTAL + ", 0) * 100")}),
v AS (
  SELECT population, v, count(*) FILTER (WHERE response = 'n') AS a, count(*) FILTER (WHERE response = 'y') AS b
  FROM l WHERE v IS NOT NULL AND response IN ('n', 'y') GROUP BY population, v
),
c AS (
  SELECT *, sum(a) OVER up AS from_a, sum(b) OVER up AS from_b,
    sum(a) OVER (PARTITION BY population) AS n_a, sum(b) OVER (PARTITION BY population) AS n_b
  FROM v WINDOW up AS (PARTITION BY population ORDER BY v DESC)
),
best AS (
  SELECT population, n_a, n_b, v AS cutoff, from_a / n_a AS no_share, from_b / n_b AS yes_share
  FROM c QUALIFY row_number() OVER (PARTITION BY population ORDER BY abs(from_b * n_a - from_a * n_b) DESC, v) = 1
),
area AS (SELECT population, sum(b * (n_a - from_a + a / 2)) / any_value(n_a * n_b) AS auc FROM c GROUP BY population)
SELECT p.population, CAST(coalesce(n_a, 0) AS BIGINT) AS n_no, CAST(coalesce(n_b, 0) AS BIGINT) AS n_yes,
  CASE WHEN n_a * n_b > 0 THEN auc END AS auc, CASE WHEN n_a * n_b > 0 THEN cutoff END AS cutoff,
  CASE WHEN n_a * n_b > 0 THEN yes_share END AS yes_share, CASE WHEN n_a * n_b > 0 THEN no_share END AS no_share
FROM (SELECT unnest({list(POPULATIONS)}) AS population) p LEFT JOIN best USING (population) LEFT JOIN area USING (population)"""
