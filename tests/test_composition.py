"""Row totals, percentages and the long form."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from cellcohort.operators import composition
from cellcohort.operators.longitudinal import change_from_baseline
from cellcohort.plans import sheets

COUNTS = "sample string, b_cell bigint, cd8_t_cell bigint, cd4_t_cell bigint, nk_cell bigint, monocyte bigint"


def test_two_samples_give_ten_rows_in_column_order(spark):
    df = spark.createDataFrame(
        [("vial1", 310, 45, 520, 18, 107), ("vial2", 64, 0, 911, 250, 75)], COUNTS
    )
    out = composition.relative_frequencies(df, ["sample"])
    assert out.columns == ["sample", "total_count", "population", "count", "percentage"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "bigint", "string", "bigint", "double"]
    rows = out.collect()
    assert len(rows) == 10
    totals = {r["sample"]: r["total_count"] for r in rows}
    assert totals == {"vial1": 1000, "vial2": 1300}
    b1 = next(r for r in rows if r["sample"] == "vial1" and r["population"] == "b_cell")
    assert b1["percentage"] == 310 / 1000 * 100


def test_divides_before_multiplying(spark):
    df = spark.createDataFrame([("s", 28, 72, 0, 0, 0)], COUNTS)
    row = composition.relative_frequencies(df, ["sample"]).where("population = 'b_cell'").first()
    assert row["percentage"] == 28 / 100 * 100


def test_null_count_blanks_total_and_all_percentages(spark):
    df = spark.createDataFrame([("s", 1, None, 3, 4, 5)], COUNTS)
    rows = composition.relative_frequencies(df, ["sample"]).collect()
    assert len(rows) == 5
    assert all(r["total_count"] is None and r["percentage"] is None for r in rows)
    assert sorted((r["population"], r["count"]) for r in rows)[2] == ("cd8_t_cell", None)


def test_zero_total_gives_null_percentages(spark):
    df = spark.createDataFrame([("s", 0, 0, 0, 0, 0)], COUNTS)
    rows = composition.relative_frequencies(df, ["sample"]).collect()
    assert all(r["total_count"] == 0 and r["percentage"] is None for r in rows)


def test_totals_past_32_bits_are_exact(spark):
    big = 2**31 + 5
    df = spark.createDataFrame([("s", big, big, big, 1, 2)], COUNTS)
    row = composition.total_counts(df, ["sample"]).first()
    assert row["total_count"] == 3 * big + 3


def test_repeated_row_gives_one_set_per_row(spark):
    df = spark.createDataFrame([("s", 1, 2, 3, 4, 5)] * 2, COUNTS)
    assert composition.relative_frequencies(df, ["sample"]).count() == 10


def test_wide_percentages_match_long(spark):
    df = spark.createDataFrame([("a", 1, 2, 3, 4, 5), ("b", 0, 0, 0, 0, 0)], COUNTS)
    wide = {r["sample"]: r for r in composition.wide_percentages(df, ["sample"]).collect()}
    long = composition.relative_frequencies(df, ["sample"]).collect()
    for r in long:
        assert wide[r["sample"]][r["population"]] == r["percentage"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(*[st.integers(min_value=0, max_value=10**12)] * 5), min_size=1, max_size=6))
def test_percentages_sum_to_100(spark, rows):
    df = spark.createDataFrame([(f"s{i}", *r) for i, r in enumerate(rows)], COUNTS)
    sums = composition.relative_frequencies(df, ["sample"]).groupBy("sample", "total_count").sum("percentage").collect()
    for r in sums:
        if r["total_count"]:
            assert math.isclose(r["sum(percentage)"], 100.0, rel_tol=1e-9)
        else:
            assert r["sum(percentage)"] is None


def test_relative_frequencies_plan_has_no_shuffle_and_prunes_columns(spark, data_root, scratch):
    df = sheets.relative_frequencies(spark, f"{data_root}/sf0.001", f"{scratch}/out")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "notes" not in read_schema and "subject" not in read_schema


def test_change_from_baseline_averages_baselines_and_skips_subjects_without_one(spark):
    ddl = (
        "project string, subject string, sheet string, line_no int, sample string, treatment string, "
        "response string, time_from_treatment_start int, b_cell bigint, cd8_t_cell bigint, cd4_t_cell bigint, "
        "nk_cell bigint, monocyte bigint"
    )
    rows = [
        ("p1", "s1", "a", 2, "x1", "tr1", "y", 0, 10, 20, 30, 20, 20),
        ("p1", "s1", "a", 3, "x2", "tr1", "y", 0, 30, 20, 10, 20, 20),
        ("p1", "s1", "a", 4, "x3", "tr1", "y", 7, 50, 10, 10, 10, 20),
        ("p1", "s1", "a", 5, "x4", "tr1", "y", 14, None, 10, 10, 10, 20),  # a missing count
        ("p2", "s1", "b", 2, "y1", "tr1", "n", 7, 1, 1, 1, 1, 1),  # same name, other project: no baseline
        ("p1", "s2", "b", 3, "z1", "tr1", "n", 0, 0, 0, 0, 0, 0),  # all-zero baseline
        ("p1", "s2", "b", 4, "z2", "tr1", "n", 21, 1, 1, 1, 1, 1),
    ]
    out = change_from_baseline(spark.createDataFrame(rows, ddl))
    got = {(r["sample"], r["population"]): (r["baseline_percentage"], r["percentage"], r["change"]) for r in out.collect()}
    assert len(got) == 15
    assert got[("x3", "b_cell")] == (20.0, 50.0, 30.0)
    assert got[("x3", "cd4_t_cell")] == (20.0, 10.0, -10.0)
    assert got[("x4", "b_cell")] == (20.0, None, None)
    assert got[("z2", "b_cell")] == (None, 20.0, None)
