"""Mending sheet lines before a load: one set of attributes per subject, unloadable lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.operators.profiling import line_rules, stored_subject_tuples
from cellcohort.schema import SUBJECT_ATTRIBUTES


def repair_lines(lines: DataFrame, subjects: DataFrame, projects: DataFrame) -> DataFrame:
    """``lines`` (distinct ones) with ``status`` and ``rules``; kept and changed lines load without a refused sheet.

    A subject gets the project, condition, age and sex of its stored row, or else those on most of its lines that break
    no rule of their own; ties go to the first in ascending order, NULLs first. Lines that still break a rule are ``set_aside`` as
    uploaded, with these ``rules``; so are all lines of a subject whose stored rows disagree. The others are ``changed`` or ``kept``.
    """
    own = F.struct(*SUBJECT_ATTRIBUTES)
    stored = stored_subject_tuples(subjects, projects).where(F.col("subject_name").isNotNull()).groupBy("subject_name").agg(
        F.min(own).alias("_stored"), (F.min(own) != F.max(own)).alias("_disagree")
    )
    loadable = line_rules(lines).where(F.size("_rules") == 0)
    counted = loadable.groupBy("subject", own.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    common = counted.groupBy(F.col("subject").alias("_subject")).agg(F.min_by("_t", F.struct(-F.col("_n"), F.col("_t"))).alias("_common"))
    found = lines.join(stored, F.col("subject") == F.col("subject_name"), "left").join(common, F.col("subject") == F.col("_subject"), "left")
    found = found.withColumns({
        "_own": own,
        "_mended": F.when(F.coalesce("_disagree", F.lit(False)), own).otherwise(F.coalesce("_stored", "_common", own)),
    })
    mended = found.withColumns({c: F.col(f"_mended.{c}") for c in SUBJECT_ATTRIBUTES})
    conflict = F.when(F.col("_disagree"), F.array(F.lit("subject_conflict"))).otherwise(F.array().cast("array<string>"))
    judged = line_rules(mended).withColumn("rules", F.concat("_rules", conflict))
    aside = F.size("rules") > 0
    status = F.when(aside, "set_aside").when(F.col("_own").eqNullSafe(F.col("_mended")), "kept").otherwise("changed")
    final = {c: F.when(aside, F.col(f"_own.{c}")).otherwise(F.col(c)).alias(c) for c in SUBJECT_ATTRIBUTES}
    return judged.select(*[final.get(c, F.col(c)) for c in lines.columns], status.alias("status"), "rules")
