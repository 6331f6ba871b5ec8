"""Queries over the five keyed warehouse tables: flattening, baseline cohort, breakdowns.

Joins are plain equi-joins. ``projects`` and ``treatments`` are small, so
Catalyst and adaptive execution broadcast them by their measured size;
``subjects``, ``samples`` and ``cell_counts`` grow with the data and join by
shuffle, with adaptive skew handling for hot keys. Filters are applied to
each table before its join so they reach the scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.schema import BASELINE_TIME, DEFAULT_COHORT, POPULATIONS


def flatten(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per cell_counts row whose sample exists, in the flat sheet form.

    Columns: cell_count_id, sample_id, project, subject, condition, age, sex,
    treatment, response, sample, sample_type, time_from_treatment_start and
    the five counts. A missing subject, project or treatment leaves NULLs.
    """
    counts = tables["cell_counts"].select("cell_count_id", "sample_id", *POPULATIONS)
    samples = tables["samples"]
    subjects = tables["subjects"].select(
        F.col("subject_id").alias("_subject_id"),
        F.col("project_id").alias("_project_id"),
        F.col("subject_name").alias("subject"),
        "condition",
        "age",
        "sex",
    )
    projects = tables["projects"].select(F.col("project_id").alias("_pid"), F.col("project_name").alias("project"))
    treatments = tables["treatments"].select(
        F.col("treatment_id").alias("_tid"), F.col("treatment_name").alias("treatment")
    )
    joined = (
        counts.join(samples, "sample_id", "inner")
        .join(subjects, F.col("subject_id") == F.col("_subject_id"), "left")
        .join(projects, F.col("_project_id") == F.col("_pid"), "left")
        .join(treatments, F.col("treatment_id") == F.col("_tid"), "left")
    )
    return joined.select(
        "cell_count_id",
        "sample_id",
        "project",
        "subject",
        "condition",
        "age",
        "sex",
        "treatment",
        "response",
        F.col("sample_name").alias("sample"),
        "sample_type",
        "time_from_treatment_start",
        *POPULATIONS,
    )


def cohort_samples(
    tables: Mapping[str, DataFrame],
    cohort: Mapping[str, object] | None = None,
    time: int | None = None,
    with_counts: bool = False,
) -> DataFrame:
    """Inner join of samples, subjects, projects and treatments, restricted to a cohort.

    ``cohort`` holds treatment, condition and sample_type (default tr1,
    melanoma, PBMC); ``time`` adds an equality on time_from_treatment_start.
    Rows with a NULL or unmatched key drop out. With ``with_counts`` the
    cell_counts rows are joined too, one output row per count row.
    """
    cohort = dict(DEFAULT_COHORT if cohort is None else cohort)
    treatments = tables["treatments"].where(F.col("treatment_name") == cohort["treatment"]).select("treatment_id")
    subjects = tables["subjects"].where(F.col("condition") == cohort["condition"]).select(
        "subject_id", "project_id", "subject_name", "age", "sex"
    )
    projects = tables["projects"].select("project_id", "project_name")
    samples = tables["samples"].where(F.col("sample_type") == cohort["sample_type"])
    if time is not None:
        samples = samples.where(F.col("time_from_treatment_start") == time)
    samples = samples.select("sample_id", "subject_id", "treatment_id", "response", "sample_name")
    joined = samples.join(treatments, "treatment_id").join(subjects, "subject_id").join(projects, "project_id")
    if with_counts:
        counts = tables["cell_counts"].select("sample_id", *POPULATIONS)
        joined = joined.join(counts, "sample_id")
    return joined


def baseline_samples(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The stored baseline samples (default cohort at time 0): one row per sample."""
    return cohort_samples(tables, time=BASELINE_TIME).select(
        "subject_name", "sample_name", "age", "sex", "response", "project_name"
    )


def breakdown(df: DataFrame, key: str, counted: str) -> DataFrame:
    """Per ``key`` value (NULL its own group): ``sample_count``, the non-NULL values of ``counted``."""
    return df.groupBy(key).agg(F.count(counted).alias("sample_count"))


def subjects_per_condition(subjects: DataFrame) -> DataFrame:
    """Distinct subject ids per condition; conditions compare exactly, NULL is a group."""
    return subjects.groupBy("condition").agg(F.count_distinct("subject_id").alias("number_of_subjects"))


def subjects_per_condition_by_project(subjects: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct subject ids per (project_name, condition), over subjects with a known project."""
    joined = subjects.select("subject_id", "project_id", "condition").join(
        projects.select("project_id", "project_name"), "project_id"
    )
    return joined.groupBy("project_name", "condition").agg(F.count_distinct("subject_id").alias("number_of_subjects"))


def samples_per_subject(samples: DataFrame) -> DataFrame:
    """Per non-NULL subject_id of samples: sample rows, distinct time points and their span."""
    t = "time_from_treatment_start"
    return (
        samples.where(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_distinct(t).alias("time_points"),
            F.min(t).alias("first_time"),
            F.max(t).alias("last_time"),
        )
    )
