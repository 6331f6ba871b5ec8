"""The comparison by chance arms, against the t-test and under changes that must not matter."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcohort.operators.resampling import resampled_differences
from cellcohort.operators.stats import t_test
from cellcohort.plans import sheets
from cellcohort.schema import POPULATIONS


@pytest.fixture(scope="module")
def units(spark):
    # Made-up subjects: "x" differs clearly between the arms, "y" slightly, "z" not at all, "gone" is never there.
    draw = np.random.default_rng(4)
    rows = []
    for k in range(400):
        arm, noise = k % 3 == 0, draw.normal(size=3).tolist()
        rows.append((k, arm, noise[0] + arm, noise[1] + 0.2 * arm, None if k % 7 == 0 else noise[2], None))
    return spark.createDataFrame([*rows, (400, None, 9.0, 9.0, 9.0, 9.0)], "id int, arm boolean, x double, y double, z double, gone double")


def test_chance_agrees_with_the_t_test(units):
    found = {r.name: r for r in resampled_differences(units, ["id"], "arm", ["x", "y", "z", "gone"], repeats=4_000).collect()}
    arms = units.withColumn("response", F.when(F.col("arm"), "y").otherwise("n")).where("arm is not null")
    for name in "xyz":
        rows, r = arms.dropna(subset=[name]), found[name]
        tested = t_test(rows, populations=[name]).first()
        means = {a.arm: a.mean for a in rows.groupBy("arm").agg(F.avg(name).alias("mean")).collect()}
        assert r.difference == pytest.approx(means[True] - means[False], abs=1e-5)
        assert {r.n_true, r.n_false} == {tested.n_a, tested.n_b}
        assert r.p_value == pytest.approx(tested.p_value, abs=0.03) and r.p_value <= r.adjusted_p_value <= 1
    assert found["x"].p_value == 1 / 4_001
    assert (found["gone"].n_true, found["gone"].difference, found["gone"].p_value, found["gone"].adjusted_p_value) == (0, None, None, None)


def test_result_follows_from_the_seed_alone(units):
    run = lambda df, seed: sorted(resampled_differences(df, ["id"], "arm", ["x", "y", "z"], repeats=300, seed=seed).collect())
    once = run(units, 1)
    assert once == run(units.repartition(7), 1) == run(units.orderBy(F.desc("id")).coalesce(1), 1)
    assert once != run(units, 2)


def test_an_arm_without_units_has_no_chance(spark, units):
    alone = resampled_differences(units.where("arm"), ["id"], "arm", ["x"], repeats=50).first()
    assert (alone.n_false, alone.n_true, alone.difference, alone.p_value) == (0, 134, None, None)
    assert resampled_differences(units.limit(0), ["id"], "arm", ["x"], repeats=50).where("p_value is not null").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_subject_of_the_cohort_counts_once(spark, data_root, folder):
    found = {r.population: r for r in sheets.resampled_comparison(spark, f"{data_root}/{folder}", repeats=100).collect()}
    cohort = sheets.select_cohort(sheets.sample_sheet(spark, f"{data_root}/{folder}")).dropna(subset=["project", "subject", *POPULATIONS])
    for arm, n in (("y", "n_yes"), ("n", "n_no")):
        subjects = cohort.where(F.col("response") == arm).where(" + ".join(POPULATIONS) + " > 0").select("project", "subject").distinct().count()
        assert {r[n] for r in found.values()} == {subjects}
    assert set(found) == set(POPULATIONS)
