"""Composition of a sample: row totals, percentages, and the long (unpivoted) form.

All of these are narrow projections and an ``Expand``: no shuffle, one pass
over the scan, and Catalyst prunes every column not named here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.functions.counts import percentage, total_count
from cellcohort.schema import POPULATIONS


def with_total(df: DataFrame, populations: Sequence[str] = POPULATIONS, name: str = "total_count") -> DataFrame:
    """Add the row total of the population counts (NULL if any count is NULL)."""
    return df.withColumn(name, total_count(populations))


def total_counts(df: DataFrame, ids: Sequence[str], populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """``ids`` plus ``total_count`` per input row."""
    return df.select(*ids, total_count(populations).alias("total_count"))


def wide_percentages(df: DataFrame, ids: Sequence[str], populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """``ids``, ``total_count`` and each population as a percentage of the total, side by side."""
    totalled = total_counts_keep(df, ids, populations)
    return totalled.select(
        *ids, "total_count", *[percentage(F.col(p), F.col("total_count")).alias(p) for p in populations]
    )


def total_counts_keep(df: DataFrame, ids: Sequence[str], populations: Sequence[str]) -> DataFrame:
    """``ids``, the population counts as bigint, and their ``total_count``."""
    return df.select(
        *ids, *[F.col(p).cast("bigint").alias(p) for p in populations], total_count(populations).alias("total_count")
    )


def unpivot_counts(
    df: DataFrame,
    ids: Sequence[str],
    populations: Sequence[str] = POPULATIONS,
    variable: str = "population",
    value: str = "count",
) -> DataFrame:
    """One row per input row and population: ``ids``, ``variable``, ``value``; NULL counts kept."""
    return df.select(*ids, *[F.col(p).cast("bigint").alias(p) for p in populations]).unpivot(
        list(ids), list(populations), variable, value
    )


def relative_frequencies(
    df: DataFrame,
    ids: Sequence[str] = ("sample",),
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Long relative frequencies: ``ids, total_count, population, count, percentage``.

    Every input row gives one row per population, repeated rows included.
    The percentage divides first and then multiplies by 100, unrounded; it is
    NULL when the total is NULL or 0.
    """
    long = unpivot_counts(total_counts_keep(df, ids, populations), [*ids, "total_count"], populations)
    return long.withColumn("percentage", percentage(F.col("count"), F.col("total_count")))


def long_percentages(
    df: DataFrame,
    ids: Sequence[str],
    populations: Sequence[str] = POPULATIONS,
    value: str = "value",
) -> DataFrame:
    """One row per input row and population with the percentage as ``value``."""
    wide = wide_percentages(df, ids, populations)
    return wide.drop("total_count").unpivot(list(ids), list(populations), "population", value)
