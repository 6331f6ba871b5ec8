"""Jobs over the stored warehouse tables: cohort queries, breakdowns and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.functions.sketches import approx_distinct
from cellcohort.operators import composition, stats
from cellcohort.operators import warehouse as wh
from cellcohort.schema import BASELINE_TIME, POPULATIONS
from cellcohort.sources.tables import read_table, warehouse


def subjects_per_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct stored subjects per condition."""
    return wh.subjects_per_condition(read_table(spark, tables_dir, "subjects"))


def approx_subjects_per_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stored subjects per condition, from HyperLogLog sketches."""
    subjects = read_table(spark, tables_dir, "subjects")
    return subjects.groupBy("condition").agg(approx_distinct("subject_id").alias("approx_subjects"))


def subjects_per_condition_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored subjects per project name and condition."""
    return wh.subjects_per_condition_by_project(
        read_table(spark, tables_dir, "subjects"), read_table(spark, tables_dir, "projects")
    )


def samples_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored subject id: samples, distinct time points, first and last time."""
    return wh.samples_per_subject(read_table(spark, tables_dir, "samples"))


def baseline_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored baseline samples with subject, demographics, response and project."""
    return wh.baseline_samples(warehouse(spark, tables_dir))


def baseline_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline samples (non-NULL names) per project name."""
    return wh.breakdown(baseline_samples(spark, tables_dir), "project_name", "sample_name")


def baseline_by_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline samples (non-NULL names) per response."""
    return wh.breakdown(baseline_samples(spark, tables_dir), "response", "sample_name")


def baseline_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline samples per sex, counting non-NULL sex values, so a NULL group reports 0."""
    return wh.breakdown(baseline_samples(spark, tables_dir), "sex", "sex")


def warehouse_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tables rejoined into the flat one-row-per-count-row form."""
    return wh.flatten(warehouse(spark, tables_dir))


def warehouse_relative_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative frequencies of every stored count row whose sample exists, with its sample name."""
    tables = warehouse(spark, tables_dir)
    rows = tables["cell_counts"].join(tables["samples"].select("sample_id", F.col("sample_name").alias("sample")), "sample_id")
    return composition.relative_frequencies(rows, ["cell_count_id", "sample"])


def compare_counts_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-cohort responder comparison on counts over the stored tables."""
    rows = wh.cohort_samples(warehouse(spark, tables_dir), with_counts=True)
    return stats.compare_response(rows.select("response", *POPULATIONS), label=False)


def compare_baseline_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The responder comparison on counts for the stored baseline cohort (time 0)."""
    rows = wh.cohort_samples(warehouse(spark, tables_dir), time=BASELINE_TIME, with_counts=True)
    return stats.compare_response(rows.select("response", *POPULATIONS), label=False)
