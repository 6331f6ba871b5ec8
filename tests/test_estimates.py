"""Jobs whose output is an estimate or a copy: approximate counts and quantiles, the JDBC copy, the model."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from cellcohort.plans import loading, modeling, sheets, warehouse
from cellcohort.schema import POPULATIONS


def _duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sample_sheet AS SELECT * FROM read_parquet('{tables_dir}/sample_sheet.parquet')")
    con.execute(f"CREATE VIEW subjects AS SELECT * FROM read_parquet('{tables_dir}/subjects.parquet')")
    return con.execute(sql).fetchall()


def _within_rank(values: list[float], got: float, q: float) -> bool:
    """True when ``got`` is a value of the sorted group whose rank is within 0.01 n + 1 of (n - 1) q + 1."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(k - ((n - 1) * q + 1)) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    exact = {
        r[0]: (r[1], r[2])
        for r in _duck(
            tables_dir,
            "SELECT project, count(DISTINCT sample), count(DISTINCT subject) FROM sample_sheet GROUP BY project",
        )
    }
    got = {r["project"]: (r["approx_samples"], r["approx_subjects"]) for r in loading.approx_cohort_sizes(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for project, (samples, subjects) in exact.items():
        for want, est in ((samples, got[project][0]), (subjects, got[project][1])):
            assert abs(est - want) <= 0.05 * want, (project, want, est)
    exact_subjects = dict(_duck(tables_dir, "SELECT condition, count(DISTINCT subject_id) FROM subjects GROUP BY condition"))
    approx = {r["condition"]: r["approx_subjects"] for r in warehouse.approx_subjects_per_condition(spark, tables_dir).collect()}
    assert set(approx) == set(exact_subjects)
    for condition, want in exact_subjects.items():
        assert abs(approx[condition] - want) <= 0.05 * want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_frequency_quantiles_within_rank_bound(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    total = " + ".join(POPULATIONS)
    groups: dict[tuple, list[float]] = {}
    for p in POPULATIONS:
        sql = (
            f"SELECT condition, {p} / ({total}) * 100 FROM sample_sheet "
            f"WHERE {p} IS NOT NULL AND ({total}) IS NOT NULL AND ({total}) <> 0"
        )
        for condition, v in _duck(tables_dir, sql):
            groups.setdefault((condition, p), []).append(v)
    rows = sheets.approx_frequency_quantiles(spark, tables_dir).collect()
    assert {(r["condition"], r["population"]) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r["condition"], r["population"])])
        assert r["n"] == len(values)
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert any(_within_rank(values, v, q) for v in values if abs(v - got) <= 1e-9 * max(1.0, abs(v)))


def test_approx_box_summary_follows_its_quartiles(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    exact = {(r["population"], r["response"]): r for r in sheets.box_summary(spark, tables_dir).collect()}
    points = sheets.box_points(spark, tables_dir).collect()
    values: dict[tuple, list[float]] = {}
    for r in points:
        values.setdefault((r["population"], r["response"]), []).append(float(r["value"]))
    for r in sheets.approx_box_summary(spark, tables_dir).collect():
        key = (r["population"], r["response"])
        vs = sorted(values[key])
        assert r["n"] == exact[key]["n"] == len(vs)
        for q, got in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert _within_rank(vs, got, q)
        iqr = r["q3"] - r["q1"]
        lo, hi = r["q1"] - 1.5 * iqr, r["q3"] + 1.5 * iqr
        inside = [v for v in vs if lo <= v <= hi]
        assert r["low_whisker"] == min(min(inside), r["q1"])
        assert r["high_whisker"] == max(max(inside), r["q3"])
        assert r["outliers"] == len(vs) - len(inside)


def test_response_model_scores_every_treated_line_and_beats_the_base_rate_on_new_subjects(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    features = modeling.response_features(spark.read.parquet(f"{tables_dir}/sample_sheet.parquet"))
    scored = modeling.response_prediction(spark, tables_dir)
    assert scored.count() == features.count()
    assert scored.where("response is null and predicted_response is not null").count() > 0
    split = features.join(scored.select("sheet", "line_no", "used_in_fit"), ["sheet", "line_no"]).where("label is not null")
    sides = split.groupBy("project", "subject").agg(F.count_distinct("used_in_fit").alias("n"))
    assert sides.where("n > 1").count() == 0
    stats = scored.where("not used_in_fit and response in ('y', 'n')").agg(
        F.avg((F.col("predicted_response") == F.col("response")).cast("double")).alias("accuracy"),
        F.avg((F.col("response") == "y").cast("double")).alias("share_y"),
    ).first()
    assert stats["accuracy"] > max(stats["share_y"], 1 - stats["share_y"])
    bounds = scored.agg(F.min("probability_yes"), F.max("probability_yes")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
