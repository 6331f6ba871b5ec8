"""Normalize sheet lines into the five keyed warehouse tables.

Keys are dense ranks in natural-key order (NULLs first, strings by code
point), computed by ``ranking.dense_keys`` without a single-task sort, so they
are the same whatever the partitioning or arrival order. A sheet line is
keyed once and both its samples row and its cell_counts row are projected
from it, so lines sharing a sample name keep their own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.operators.ranking import dense_keys
from cellcohort.schema import POPULATIONS

SUBJECT_TUPLE = ["project", "subject", "condition", "age", "sex"]


def lines(sheet: DataFrame) -> DataFrame:
    """One row per (sheet, line_no); replays of a line are identical."""
    return sheet.dropDuplicates(["sheet", "line_no"])


def name_dimension(sheet: DataFrame, column: str, key: str, name: str, start_after: int = 0) -> DataFrame:
    """Distinct non-NULL values of ``column`` as ``(key, name)``, keyed in code-point order."""
    names = sheet.where(F.col(column).isNotNull()).select(F.col(column).alias(name)).distinct()
    return dense_keys(names, [name], key, start_after)


def projects(sheet: DataFrame) -> DataFrame:
    """The projects dimension of a fresh load: project_id, project_name."""
    return name_dimension(sheet, "project", "project_id", "project_name")


def treatments(sheet: DataFrame) -> DataFrame:
    """The treatments dimension of a fresh load: treatment_id, treatment_name."""
    return name_dimension(sheet, "treatment", "treatment_id", "treatment_name")


def subject_tuples(sheet: DataFrame) -> DataFrame:
    """Distinct (project, subject, condition, age, sex) with a non-NULL subject, keyed.

    Keys follow (subject, project, condition, age, sex), NULLs first.
    """
    tuples = sheet.where(F.col("subject").isNotNull()).select(*SUBJECT_TUPLE).distinct()
    return dense_keys(tuples, ["subject", "project", "condition", "age", "sex"], "subject_id")


def subjects(sheet: DataFrame, project_dim: DataFrame | None = None, keyed: DataFrame | None = None) -> DataFrame:
    """The subjects table of a fresh load, with project_id looked up by project name."""
    project_dim = projects(sheet) if project_dim is None else project_dim
    keyed = subject_tuples(sheet) if keyed is None else keyed
    joined = keyed.join(project_dim, keyed["project"] == project_dim["project_name"], "left")
    return joined.select(
        "subject_id", "project_id", F.col("subject").alias("subject_name"), "age", "sex", "condition"
    )


def keyed_lines(sheet: DataFrame) -> DataFrame:
    """Distinct sheet lines with ``sample_id``: rank by (sample, sheet, line_no), NULLs first.

    Keeps the line key and the columns the samples and cell_counts tables take.
    """
    needed = ["sheet", "line_no", *SUBJECT_TUPLE, "treatment", "response", "sample", "sample_type",
              "time_from_treatment_start", *POPULATIONS]
    return dense_keys(lines(sheet).select(*needed), ["sample", "sheet", "line_no"], "sample_id")


def samples(
    sheet: DataFrame,
    keyed: DataFrame | None = None,
    subject_keys: DataFrame | None = None,
    treatment_dim: DataFrame | None = None,
) -> DataFrame:
    """The samples table of a fresh load: one row per sheet line, referring to its subject and treatment."""
    keyed = keyed_lines(sheet) if keyed is None else keyed
    subject_keys = subject_tuples(sheet) if subject_keys is None else subject_keys
    treatment_dim = treatments(sheet) if treatment_dim is None else treatment_dim
    s = subject_keys.select(*[F.col(c).alias(f"_s_{c}") for c in SUBJECT_TUPLE], F.col("subject_id"))
    cond = None
    for c in SUBJECT_TUPLE:
        part = keyed[c].eqNullSafe(s[f"_s_{c}"])
        cond = part if cond is None else cond & part
    with_subject = keyed.join(s, cond & keyed["subject"].isNotNull(), "left")
    with_treatment = with_subject.join(
        treatment_dim, with_subject["treatment"] == treatment_dim["treatment_name"], "left"
    )
    return with_treatment.select(
        "sample_id",
        "subject_id",
        "treatment_id",
        "response",
        F.col("sample").alias("sample_name"),
        "sample_type",
        "time_from_treatment_start",
    )


def cell_counts(sheet: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """The cell_counts table of a fresh load: each line's counts under its own sample_id."""
    keyed = keyed_lines(sheet) if keyed is None else keyed
    return keyed.select(
        F.col("sample_id").alias("cell_count_id"), "sample_id", *[F.col(p).cast("bigint").alias(p) for p in POPULATIONS]
    )


def new_subject_keys(sheet: DataFrame, stored_subjects: DataFrame) -> DataFrame:
    """Keys for subject names new to the store, continuing after the largest stored subject_id."""
    names = sheet.where(F.col("subject").isNotNull()).select(F.col("subject").alias("subject_name")).distinct()
    stored = stored_subjects.where(F.col("subject_name").isNotNull()).select("subject_name").distinct()
    new = names.join(stored, "subject_name", "left_anti")
    top = stored_subjects.agg(F.max("subject_id")).first()[0] or 0
    keyed = dense_keys(new, ["subject_name"], "subject_id", int(top))
    return keyed.select("subject_name", "subject_id")


def fresh_load(sheet: DataFrame) -> dict[str, DataFrame]:
    """All five tables of a fresh load of ``sheet``, keyed consistently with one another.

    Each dimension and the keyed lines are computed once and shared by the
    tables that refer to them.
    """
    project_dim = projects(sheet)
    treatment_dim = treatments(sheet)
    subject_keys = subject_tuples(sheet)
    keyed = keyed_lines(sheet)
    return {
        "projects": project_dim,
        "treatments": treatment_dim,
        "subjects": subjects(sheet, project_dim, subject_keys),
        "samples": samples(sheet, keyed, subject_keys, treatment_dim),
        "cell_counts": cell_counts(sheet, keyed),
    }
