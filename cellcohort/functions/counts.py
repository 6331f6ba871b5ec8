"""Row totals and relative frequencies of the population counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcohort.schema import POPULATIONS


def total_count(populations: Sequence[str] = POPULATIONS) -> Column:
    """Sum of the population counts of a row, as bigint.

    One NULL count makes the total NULL: a missing count is never read as 0.
    """
    return reduce(add, [F.col(c).cast("bigint") for c in populations])


def percentage(count: Column | str, total: Column | str) -> Column:
    """``count / total * 100``, dividing first; NULL when the total is NULL or 0."""
    count = F.col(count) if isinstance(count, str) else count
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(count.cast("double"), total.cast("double")) * F.lit(100.0)
