"""Distinct-count estimates from mergeable HyperLogLog sketches.

Each task builds a fixed-size sketch per group and the shuffle carries only
sketches, so a group of any size costs the same. The sketch (Apache
DataSketches HLL, built into Spark) keeps exact hash lists while a group is
small, so small groups are counted exactly; with ``lg_k = 14`` large groups
have a relative standard error of about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 14


def approx_distinct(c: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` in a group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")
