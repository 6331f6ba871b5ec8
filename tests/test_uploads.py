"""Uploaded files into the stored tables and into analyses, against plain readings of the same files."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cellcohort.operators import composition, stats
from cellcohort.operators.cohort import select_cohort
from cellcohort.plans import uploads
from cellcohort.schema import POPULATIONS, SHEET_COLUMNS
from cellcohort.sources.sheet_files import file_errors, parse_files
from cellcohort.sources.tables import read_table

ADDED = ["new_projects", "new_treatments", "new_subjects", "new_samples"]


def _made_up_files(spark):
    """Uploads made up for the tests: each line has its own subject, named after the file."""
    head = ",".join(SHEET_COLUMNS)

    def line(subject: str, age: str = "50", count: str = "10", response: str = "y") -> str:
        return f"prjNew,{subject},melanoma,{age},F,tr1,{response},s-{subject},PBMC,0,{count},20,30,40,50"

    day = datetime.datetime(2025, 3, 1)
    contents = [
        ("a.csv", f"{head}\n{line('a1')}\n{line('a2', response='n')}\n"),
        ("a.csv", f"{head}\n{line('a1')}\n{line('a2', response='n')}\n"),  # the first upload again
        ("b.csv", f"{head}\n{line('b1', age='fifty')}\n"),
        ("c.csv", f"{head}\n{line('c1', count='2147483648')}\n"),
        ("d.csv", f"{head}\n{line('d1', age='7.0')}\n{line('d2', age='NA')}\n"),
        ("e.csv", head),
        ("f.csv", ""),
        ("g.csv", f"{head}\n{line('a1', age='51')}\n"),  # contradicts the first upload
    ]
    rows = [(i, name, day + datetime.timedelta(hours=i), text) for i, (name, text) in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, received_at timestamp, content string")


def test_each_upload_is_analysed_by_itself(spark, data_root, scratch):
    files = read_table(spark, f"{data_root}/sf0.001", "sheet_files").unionByName(
        _made_up_files(spark).withColumn("file_id", F.col("file_id") + 10**9), allowMissingColumns=True
    )
    got = uploads.analyze_uploads(spark, files, scratch)
    readable = files.count() - file_errors(files).count()
    assert got.count() == readable * len(POPULATIONS) == got.select("file_id", "population").distinct().count()
    assert spark.read.parquet(f"{scratch}/unreadable_files").count() == files.count() - readable
    columns = ["population", "n_no", "n_yes", "t_statistic", "p_value", "significant", "label"]
    rows = parse_files(files)
    largest = [r.file_id for r in rows.groupBy("file_id").count().orderBy(F.desc("count"), "file_id").limit(2).collect()]
    for file_id in [*largest, 10**9, 10**9 + 5]:
        alone = stats.compare_response(select_cohort(rows.where(F.col("file_id") == file_id)).select("response", *POPULATIONS))
        mine = got.where(F.col("file_id") == file_id)
        assert sorted(map(str, mine.select(columns).collect())) == sorted(map(str, alone.select(columns).collect()))
    written = spark.read.option("header", True).csv(f"{scratch}/relative_frequencies")
    assert written.columns == composition.relative_frequencies(rows, ["file_id", "sample"]).columns
    assert written.count() == rows.count() * len(POPULATIONS)
