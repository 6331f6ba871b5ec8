"""Global ordering, dense keys, cascading deletes and the warehouse rules on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cellcohort.operators import integrity
from cellcohort.operators.ranking import dense_keys, ordered_positions


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_keys_do_not_depend_on_partitioning(spark, partitions):
    names = ["b", "a", None, "B", "ä", "a2", "c"]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(partitions)
    got = {r["name"]: r["k"] for r in dense_keys(df, ["name"], "k", start_after=100, partitions=partitions).collect()}
    # NULLs first, then code-point order.
    assert got == {None: 101, "B": 102, "a": 103, "a2": 104, "b": 105, "c": 106, "ä": 107}


def test_weighted_positions_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 50), rng.randint(1, 4)) for _ in range(600)]
    rows += [(f"g{i % 7}", rng.randint(0, 50), rng.randint(1, 4)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, w int").repartition(9)
    placed = ordered_positions(df, ["g"], ["v"], "w", partitions=9).collect()
    by_group: dict[str, list] = {}
    for r in placed:
        by_group.setdefault(r["g"], []).append(r)
    for g, rs in by_group.items():
        rs.sort(key=lambda r: r["_first"])
        assert rs[0]["_first"] == 1
        for prev, cur in zip(rs, rs[1:]):
            assert cur["_first"] == prev["_last"] + 1, "positions are contiguous"
            assert cur["v"] >= prev["v"], "positions follow the order column"
        for r in rs:
            assert r["_last"] - r["_first"] + 1 == r["w"]
        assert rs[-1]["_last"] == sum(w for gr, _, w in rows if gr == g)


def _tables(spark):
    # Made-up warehouse rows with one orphan and NULL references.
    return {
        "projects": spark.createDataFrame([(1, "p1"), (2, "p2")], "project_id bigint, project_name string"),
        "treatments": spark.createDataFrame([(1, "tr1"), (2, "tr2")], "treatment_id bigint, treatment_name string"),
        "subjects": spark.createDataFrame(
            [(10, 1, "s10", 40, "F", "melanoma"), (11, 2, "s11", 50, "M", "lung"), (12, None, "s12", 60, "F", "healthy")],
            "subject_id bigint, project_id bigint, subject_name string, age int, sex string, condition string",
        ),
        "samples": spark.createDataFrame(
            [(100, 10, 1, "y", "x1", "PBMC", 0), (101, 11, 2, "n", "x2", "tumor", 7), (102, None, 2, None, "x3", "PBMC", 0),
             (103, 99, 1, "y", "x4", "PBMC", 0)],
            "sample_id bigint, subject_id bigint, treatment_id bigint, response string, sample_name string, "
            "sample_type string, time_from_treatment_start int",
        ),
        "cell_counts": spark.createDataFrame(
            [(1000, 100, 1, 2, 3, 4, 5), (1001, 101, 1, 2, 3, 4, 5), (1002, 100, 1, 1, 1, 1, 1), (1003, None, 0, 0, 0, 0, 0)],
            "cell_count_id bigint, sample_id bigint, b_cell bigint, cd8_t_cell bigint, cd4_t_cell bigint, "
            "nk_cell bigint, monocyte bigint",
        ),
    }


def test_cascade_delete_removes_descendants_and_leaves_no_new_orphans(spark):
    tables = _tables(spark)
    listing, remaining = integrity.cascade_delete(tables, "projects", F.col("project_id") == 1)
    assert sorted(map(tuple, listing.collect())) == [
        ("cell_counts", 1000), ("cell_counts", 1002), ("projects", 1), ("samples", 100), ("subjects", 10)
    ]
    assert sorted(r["subject_id"] for r in remaining["subjects"].collect()) == [11, 12]
    assert sorted(r["sample_id"] for r in remaining["samples"].collect()) == [101, 102, 103]
    assert sorted(r["cell_count_id"] for r in remaining["cell_counts"].collect()) == [1001, 1003]
    before = {tuple(r) for r in integrity.check_foreign_keys(tables).collect()}
    after = {tuple(r) for r in integrity.check_foreign_keys(remaining).collect()}
    assert after <= before, "a delete never creates an orphan"


def test_delete_set_null_keeps_samples(spark):
    tables = _tables(spark)
    listing, updated = integrity.delete_set_null(tables, F.col("treatment_name") == "tr2")
    assert sorted(map(tuple, listing.collect())) == [("samples", 101, "nulled"), ("samples", 102, "nulled"), ("treatments", 2, "deleted")]
    samples = {r["sample_id"]: r["treatment_id"] for r in updated["samples"].collect()}
    assert samples == {100: 1, 101: None, 102: None, 103: 1}
    assert [r["treatment_id"] for r in updated["treatments"].collect()] == [1]


def test_rule_checks_find_each_kind(spark):
    tables = _tables(spark)
    orphans = {tuple(r) for r in integrity.check_foreign_keys(tables).collect()}
    assert orphans == {("samples", 103, "subject_id", 99)}
    counts = {r["sample_id"]: r["count_rows"] for r in integrity.samples_count_rows(tables["samples"], tables["cell_counts"]).collect()}
    assert counts == {100: 2, 102: 0, 103: 0}
