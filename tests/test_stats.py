"""The t-test, its reporting, group moments and box statistics."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcohort.functions.stats import format_p_label, round_half_even, significant, two_sided_p
from cellcohort.operators import stats
from cellcohort.plans import sheets
from cellcohort.schema import POPULATIONS

WIDE = "response string, b_cell bigint, cd8_t_cell bigint, cd4_t_cell bigint, nk_cell bigint, monocyte bigint"

# Made-up cells per microlitre: the arms differ clearly in b_cell, and not in monocyte.
SIX = [
    ("y", 412, 95, 701, 33, 58),
    ("y", 398, 134, 655, 47, 71),
    ("y", 431, 88, 689, 29, 64),
    ("n", 287, 141, 612, 52, 66),
    ("n", 301, 120, 698, 38, 57),
    ("n", 275, 99, 640, 61, 70),
]


def student_p(t: float, df: int) -> float:
    """Two-sided Student-t p by the finite series for integer df (independent of the JVM path)."""
    th = math.atan(abs(t) / math.sqrt(df))
    if df % 2 == 0:
        s = sum(
            math.exp(math.lgamma(k + 0.5) - math.lgamma(k + 1) - math.lgamma(0.5)) * math.cos(th) ** (2 * k)
            for k in range(df // 2)
        )
        return max(0.0, 1 - math.sin(th) * s)
    s = sum(
        math.exp(math.lgamma(k + 1) + math.lgamma(1.5) - math.lgamma(k + 1.5)) * math.cos(th) ** (2 * k + 1)
        for k in range((df - 1) // 2)
    )
    return max(0.0, 1 - 2 / math.pi * (th + math.sin(th) * s))


def by_population(df):
    return {r["population"]: r for r in df.collect()}


def test_six_sample_cohort(spark):
    out = by_population(stats.compare_response(spark.createDataFrame(SIX, WIDE)))
    for p, r in out.items():
        no, yes = ([row[1 + POPULATIONS.index(p)] for row in SIX if row[0] == arm] for arm in "ny")
        pooled = (np.var(no, ddof=1) + np.var(yes, ddof=1)) / 2
        t = (np.mean(no) - np.mean(yes)) / math.sqrt(pooled * 2 / 3)
        assert (r["n_no"], r["n_yes"]) == (3, 3)
        assert r["t_statistic"] == pytest.approx(t)
        assert r["p_value"] == pytest.approx(round(student_p(t, 4), 4), abs=1e-9)
        assert r["significant"] is (r["p_value"] < 0.05)
        assert r["label"] == f"{p}\np={r['p_value']}"
    assert out["b_cell"]["significant"] and not out["monocyte"]["significant"]


def test_p_value_matches_series(spark):
    rng = random.Random(7)
    cases = [(rng.uniform(-6, 6), rng.randint(1, 400)) for _ in range(40)] + [(0.0, 5), (30.0, 3), (2.0, 1)]
    df = spark.createDataFrame(cases, "t double, df long")
    got = df.select("t", "df", two_sided_p("t", "df").alias("p")).collect()
    for r in got:
        assert r["p"] == pytest.approx(student_p(r["t"], r["df"]), abs=1e-9)


def test_swapping_arms_negates_t_and_keeps_p(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ny"), *[rng.randint(0, 1000) for _ in range(5)]) for _ in range(40)]
    df = spark.createDataFrame(rows, WIDE)
    a = by_population(stats.t_test(df))
    b = by_population(stats.t_test(df, arms=("y", "n")))
    for p in a:
        assert a[p]["t_statistic"] == pytest.approx(-b[p]["t_statistic"])
        assert a[p]["p_value"] == pytest.approx(b[p]["p_value"])


def _one(spark, rows):
    df = spark.createDataFrame([(r, v, v, v, v, v) for r, v in rows], WIDE)
    return by_population(stats.compare_response(df))["b_cell"]


def test_missing_arm_gives_null(spark):
    r = _one(spark, [("n", 1), ("n", 2), ("n", 5)])
    assert r["t_statistic"] is None and r["p_value"] is None and r["significant"] is False
    assert r["label"] == "b_cell\np=nan"


def test_null_value_in_an_arm_gives_null(spark):
    r = _one(spark, [("n", 1), ("n", None), ("y", 5), ("y", 7)])
    assert r["n_no"] == 2 and r["p_value"] is None


def test_arms_of_one_and_three_give_finite_p(spark):
    r = _one(spark, [("n", 1), ("y", 5), ("y", 7), ("y", 8)])
    assert r["p_value"] is not None and 0 <= r["p_value"] <= 1


def test_arms_of_one_and_one_give_null(spark):
    r = _one(spark, [("n", 1), ("y", 5)])
    assert r["p_value"] is None


def test_constant_arms(spark):
    differ = _one(spark, [("n", 1), ("n", 1), ("y", 5), ("y", 5)])
    assert differ["t_statistic"] is None and differ["p_value"] == 0.0 and differ["significant"] is True
    same = _one(spark, [("n", 5), ("n", 5), ("y", 5), ("y", 5)])
    assert same["t_statistic"] is None and same["p_value"] is None


def test_other_responses_are_ignored(spark):
    r = _one(spark, [("n", 1), ("n", 2), ("y", 5), ("y", 7), ("Y", 100), (None, 3)])
    assert (r["n_no"], r["n_yes"]) == (2, 2)


def test_rounding_flag_and_label(spark):
    df = spark.createDataFrame([(0.04996,), (0.00049999,), (0.05,), (0.0,), (1.0,), (0.123456,), (None,)], "p double")
    rows = df.select(
        round_half_even("p").alias("r"), significant(round_half_even("p")).alias("s"), format_p_label(F.lit("x"), round_half_even("p")).alias("l")
    ).collect()
    assert [r["r"] for r in rows] == [0.05, 0.0005, 0.05, 0.0, 1.0, 0.1235, None]
    assert [r["s"] for r in rows] == [False, True, False, True, False, False, False]
    assert [r["l"] for r in rows] == ["x\np=0.05", "x\np=0.0005", "x\np=0.05", "x\np=0.0", "x\np=1.0", "x\np=0.1235", "x\np=nan"]


def test_group_moments_match_numpy(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["n", "y", "Y", None]), *[rng.choice([None, rng.randint(0, 500)]) for _ in range(5)]) for _ in range(60)]
    out = stats.group_moments(spark.createDataFrame(rows, WIDE)).collect()
    for r in out:
        idx = ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"].index(r["population"]) + 1
        vals = [row[idx] for row in rows if row[0] == r["response"] and row[idx] is not None]
        assert r["n"] == len(vals)
        assert r["mean"] == pytest.approx(np.mean(vals))
        if len(vals) >= 2:
            assert r["variance"] == pytest.approx(np.var(vals, ddof=1))
        else:
            assert r["variance"] is None


LONG = "population string, response string, value double"


def test_box_of_three_zeros_and_a_hundred(spark):
    df = spark.createDataFrame([("b", "y", v) for v in (0.0, 0.0, 0.0, 100.0)], LONG)
    r = stats.box_summary(df).first()
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (4, 0.0, 0.0, 25.0)
    assert r["high_whisker"] == 25.0 and r["low_whisker"] == 0.0 and r["outliers"] == 1


def _numpy_box(vals):
    v = np.array(sorted(vals))
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    low = min(v[v >= lo].min(), q1)
    high = max(v[v <= hi].max(), q3)
    return q1, med, q3, low, high, int(((v < lo) | (v > hi)).sum())


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_exact_box_matches_numpy_with_a_hot_group(spark, partitions):
    rng = random.Random(partitions)
    rows = [("hot", "y", float(rng.randint(0, 50))) for _ in range(600)]
    rows += [("cold", rng.choice("ny"), float(rng.choice([rng.randint(0, 100), 5000]))) for _ in range(80)]
    rows += [("cold", "n", None), ("cold", None, 3.0)]
    df = spark.createDataFrame(rows, LONG).repartition(partitions)
    out = {(r["population"], r["response"]): r for r in stats.box_summary(df).collect()}
    for (pop, resp), r in out.items():
        vals = [v for p, a, v in rows if p == pop and a == resp and v is not None]
        q1, med, q3, low, high, outl = _numpy_box(vals)
        assert r["n"] == len(vals)
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert (r["low_whisker"], r["high_whisker"], r["outliers"]) == pytest.approx((low, high, outl))


def test_approx_box_ranks_within_bound(spark):
    rng = random.Random(5)
    vals = [float(rng.randint(0, 10**6)) for _ in range(3000)]
    df = spark.createDataFrame([("p", "y", v) for v in vals], LONG)
    r = stats.box_summary(df, exact=False).first()
    s = sorted(vals)
    n = len(s)
    for q, got in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
        ranks = [i + 1 for i, v in enumerate(s) if v == got]
        assert ranks, "an approximate quantile is a value of the group"
        assert min(abs(k - ((n - 1) * q + 1)) for k in ranks) <= 0.01 * n + 1


def test_box_points_flag_the_summary_outliers(spark, data_root):
    d = f"{data_root}/sf0.001"
    points = sheets.box_points(spark, d)
    summary = sheets.box_summary(spark, d)
    flagged = {(r["population"], r["response"]): r["c"] for r in points.groupBy("population", "response").agg(F.count_if("is_outlier").alias("c")).collect()}
    for r in summary.collect():
        assert flagged[(r["population"], r["response"])] == r["outliers"]


def test_compare_plan_has_no_python_and_pushes_the_cohort_filter(spark, data_root):
    df = sheets.compare_counts(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "PushedFilters" in plan and "EqualTo(treatment,tr1)" in plan


def _rank_sum_by_hand(a: list[float], b: list[float]) -> tuple[float, float, float]:
    """U of arm a, continuity-corrected z and two-sided p, by sorting in plain Python."""
    values = sorted(a + b)
    ranks: dict[float, float] = {}
    i = 0
    while i < len(values):
        j = i
        while j < len(values) and values[j] == values[i]:
            j += 1
        ranks[values[i]] = (i + 1 + j) / 2
        i = j
    n_a, n_b, n = len(a), len(b), len(a) + len(b)
    u = sum(ranks[v] for v in a) - n_a * (n_a + 1) / 2
    ties = sum(c**3 - c for c in Counter(values).values())
    sd = math.sqrt(n_a * n_b / 12 * ((n + 1) - ties / (n * (n - 1))))
    shift = u - n_a * n_b / 2
    z = math.copysign(max(abs(shift) - 0.5, 0.0), shift) / sd
    return u, z, math.erfc(abs(z) / math.sqrt(2))


def test_rank_sum_matches_hand_computation_with_ties(spark):
    a = [3.0, 3.0, 5.0, 9.0, 9.0, 9.0, 12.0, 1.0]
    b = [2.0, 3.0, 9.0, 14.0, 15.0, 20.0, 20.0]
    rows = [("x", "n", v) for v in a] + [("x", "y", v) for v in b] + [("x", "n", None), ("x", "maybe", 4.0)]
    df = spark.createDataFrame(rows, "population string, response string, value double")
    r = stats.rank_sum_test(df).first()
    u, z, p = _rank_sum_by_hand(a, b)
    assert (r["n_a"], r["n_b"]) == (8, 7)
    assert r["u_statistic"] == pytest.approx(u)
    assert r["z_statistic"] == pytest.approx(z, rel=1e-12)
    assert r["p_value"] == pytest.approx(p, rel=1e-9)


def test_rank_sum_cohort_matches_hand_computation(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    cohort = (
        spark.read.parquet(f"{tables_dir}/sample_sheet.parquet")
        .where("treatment = 'tr1' AND condition = 'melanoma' AND sample_type = 'PBMC'")
        .collect()
    )
    got = {r["population"]: r for r in sheets.compare_counts_rank_sum(spark, tables_dir).collect()}
    for pop in ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"):
        a = [float(r[pop]) for r in cohort if r["response"] == "n" and r[pop] is not None]
        b = [float(r[pop]) for r in cohort if r["response"] == "y" and r[pop] is not None]
        u, z, p = _rank_sum_by_hand(a, b)
        assert got[pop]["u_statistic"] == pytest.approx(u)
        assert got[pop]["p_value"] == pytest.approx(p, rel=1e-9, abs=1e-300)


def test_welch_matches_numpy_and_incomplete_beta(spark):
    rng = random.Random(7)
    a = [rng.gauss(10, 1) for _ in range(12)]
    b = [rng.gauss(11, 4) for _ in range(30)]
    rows = [("x", "n", v) for v in a] + [("x", "y", v) for v in b] + [("x", "y", None)]
    r = stats.welch_t_test(spark.createDataFrame(rows, "population string, response string, value double")).first()
    va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    assert (r["n_a"], r["n_b"]) == (12, 30)
    assert r["t_statistic"] == pytest.approx(t, rel=1e-9)
    assert r["df"] == pytest.approx(dof, rel=1e-9)
    want_p = spark.range(1).select(two_sided_p(F.lit(t), F.lit(dof)).alias("p")).first()["p"]
    assert r["p_value"] == pytest.approx(want_p, rel=1e-12)
    assert 0 < r["p_value"] < 1


def test_welch_degenerate_arms_give_null(spark):
    rows = [("x", "n", 1.0), ("x", "y", 2.0), ("x", "y", 3.0), ("z", "n", 5.0), ("z", "n", 5.0), ("z", "y", 5.0), ("z", "y", 5.0)]
    got = {r["population"]: r for r in stats.welch_t_test(spark.createDataFrame(rows, "population string, response string, value double")).collect()}
    assert got["x"]["p_value"] is None and got["z"]["p_value"] is None


def test_change_by_response_matches_hand_computation(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    pops = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
    lines = {}
    for r in (
        spark.read.parquet(f"{tables_dir}/sample_sheet.parquet")
        .where("treatment = 'tr1' AND condition = 'melanoma' AND sample_type = 'PBMC'")
        .collect()
    ):
        lines[(r["sheet"], r["line_no"])] = r

    def pct(r, p):
        counts = [r[q] for q in pops]
        if any(c is None for c in counts) or sum(counts) == 0:
            return None
        return r[p] / sum(counts) * 100

    keyed = [r for r in lines.values() if r["project"] and r["subject"] and r["time_from_treatment_start"] is not None]
    baseline: dict = {}
    for r in keyed:
        if r["time_from_treatment_start"] == 0:
            for p in pops:
                v = pct(r, p)
                if v is not None:
                    baseline.setdefault((r["project"], r["subject"], p), []).append(v)
    arms: dict = {}
    for r in keyed:
        t = r["time_from_treatment_start"]
        if t <= 0 or r["response"] not in ("n", "y"):
            continue
        for p in pops:
            base = baseline.get((r["project"], r["subject"], p))
            v = pct(r, p)
            if base and v is not None:
                arms.setdefault((t, p, r["response"]), []).append(v - sum(base) / len(base))
    got = {(r["time_from_treatment_start"], r["population"]): r for r in sheets.frequency_change_by_response(spark, tables_dir).collect()}
    assert set(got) == {(t, p) for t, p, _ in arms}
    checked = 0
    for (t, p), r in got.items():
        a, b = arms.get((t, p, "n"), []), arms.get((t, p, "y"), [])
        assert (r["n_no"], r["n_yes"]) == (len(a), len(b))
        if len(a) >= 2 and len(b) >= 2:
            va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
            assert r["t_statistic"] == pytest.approx((np.mean(a) - np.mean(b)) / math.sqrt(va + vb), rel=1e-6)
            checked += 1
    assert checked > 0


@pytest.mark.parametrize(
    "job, pushed",
    [
        (sheets.compare_counts_per_subject, "EqualTo(treatment,tr1)"),
        (sheets.compare_counts_welch, "EqualTo(treatment,tr1)"),
        (sheets.frequency_change_from_baseline, "PushedFilters: [IsNotNull(time_from_treatment_start)"),
    ],
)
def test_added_comparisons_stay_in_the_jvm_and_push_filters(spark, data_root, job, pushed):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert pushed in plan


def test_equal_constant_arms_of_different_size_have_no_p(spark):
    rows = [(arm, 7, 11, 13, 17, 19) for arm, n in (("n", 2), ("y", 13)) for _ in range(n)]
    share = {p: F.col(p) / F.lit(67) * 100 for p in ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")}
    out = stats.compare_response(spark.createDataFrame(rows, WIDE), value=share).collect()
    assert all(r["p_value"] is None and not r["significant"] for r in out)
