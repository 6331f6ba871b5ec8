"""One spelling for values that differ only in case and in white space at their ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.operators.ranking import join_small
from cellcohort.session import checkpoint_dir


def spelling_key(value: Column | str) -> Column:
    """What all variants of a value share: lower case, without spaces, tabs and line breaks at both ends."""
    return F.lower(F.btrim(value, F.lit(" \t\r\n")))


def rare_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The spellings to replace: ``column``, ``spelling`` and ``common``, the one most rows carry among its variants.

    Ties go to the first in code-point order. All columns are counted in one pass.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in columns])
    counts = df.select(F.inline(pairs)).where(F.col("spelling").isNotNull()).groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("key", spelling_key("spelling"))
    common = counts.groupBy("column", "key").agg(F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("common"))
    return counts.join(common, ["column", "key"]).where("spelling != common").select("column", "spelling", "common")


def harmonize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with each value of ``columns`` in its commonest spelling; NULL stays, and a second run changes nothing."""
    checkpoint_dir(df.sparkSession)
    rare = rare_spellings(df, columns).checkpoint(eager=True)
    rows = rare.count()
    found = df
    for c in columns:
        spellings = rare.where(F.col("column") == c).select(F.col("spelling").alias(c), F.col("common").alias("_common"))
        found = join_small(found, spellings, [c], "left", rows).withColumn(c, F.coalesce("_common", c)).drop("_common")
    return found.select(df.columns)
