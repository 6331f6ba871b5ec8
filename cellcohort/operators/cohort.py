"""Cohort selection: exact, case-sensitive equality filters that Catalyst pushes to the scan."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.schema import BASELINE_TIME, DEFAULT_COHORT


def cohort_condition(equals: Mapping[str, object]) -> Column:
    """AND of ``column == value``; a NULL column never matches."""
    return reduce(and_, [F.col(c) == F.lit(v) for c, v in equals.items()])


def select_cohort(df: DataFrame, equals: Mapping[str, object] | None = None) -> DataFrame:
    """Rows of ``df`` whose columns equal the given values exactly (default: tr1, melanoma, PBMC)."""
    return df.where(cohort_condition(DEFAULT_COHORT if equals is None else equals))


def baseline_condition(
    treatment: str = "treatment",
    time: str = "time_from_treatment_start",
    cohort: Mapping[str, object] | None = None,
) -> Column:
    """The baseline cohort: the default cohort at time zero; ``treatment`` names the treatment column."""
    equals = dict(DEFAULT_COHORT if cohort is None else cohort)
    equals[treatment] = equals.pop("treatment")
    equals[time] = BASELINE_TIME
    return cohort_condition(equals)
