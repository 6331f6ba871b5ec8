"""Comparing two arms by dealing their subjects anew, which needs no assumption about how values are spread."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values are summed as whole millionths, so that sums do not depend on the order of rows.
UNIT = 1_000_000
#: Rows that a task deals at once in all repeats.
ROWS_AT_ONCE = 1_000


def _draws(rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """A uniform 64-bit number for each row and repeat, from their hashes alone."""
    x = rows[:, None] ^ repeats
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def resampled_differences(
    units: DataFrame, key: Sequence[str], arm: str, values: Sequence[str], repeats: int = 2_000, seed: int = 0
) -> DataFrame:
    """Per value column: does its mean differ more between the arms than when units are dealt to arms by chance?

    ``units`` has one row per independent unit, named by ``key``; ``arm`` is a boolean. Each repeat puts every unit
    into the true arm with that arm's overall share. All repeats are summed in one pass over the rows, and the draws follow
    from ``key`` and ``seed``, so the result does not depend on partitions or lost tasks.

    Columns: ``name``, ``n_false``, ``n_true``, ``difference`` (true minus false), ``p_value``, and ``adjusted_p_value``: how often
    chance gives any of the columns so large a difference for its spread. A null value is left out of its column, a
    row without an arm everywhere. Where an arm has no values, the last three are null.
    """
    rows = units.where(F.col(arm).isNotNull()).select(
        F.xxhash64(*key).alias("unit"), F.col(arm).alias("arm"), *[F.round(F.col(v) * UNIT).alias(f"v{n}") for n, v in enumerate(values)]
    )
    share = rows.agg(F.avg(F.col("arm").cast("int"))).first()[0] or 0.0
    limit = np.uint64(min(int(share * 2**64), 2**64 - 1))
    starts = np.random.default_rng(seed).integers(0, 2**64, repeats + 1, np.uint64)
    names = list(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, repeats + 1, len(names)), np.int64)  # values and their number: in the true arm, in both
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            dealt = _draws(batch.column(0).to_numpy().view(np.uint64), starts) < limit
            dealt[:, 0] = batch.column(1).to_numpy(zero_copy_only=False)  # repeat 0 is what was observed
            found = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[2:]])
            there = ~np.isnan(found)
            for n, x in enumerate((np.nan_to_num(found), there.astype(float))):  # whole numbers, exact as doubles
                sums[n] += (dealt.T.astype(float) @ x).astype(np.int64)
                sums[n + 2] += x.sum(axis=0).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(repeats + 1), len(names))), pa.array(names * (repeats + 1)), *(pa.array(x.ravel()) for x in sums)],
            names=["repeat", "name", "sum_true", "n_true", "sum_all", "n_all"],
        )

    schema = "repeat bigint, name string, sum_true bigint, n_true bigint, sum_all bigint, n_all bigint"
    summed = rows.mapInArrow(run, schema).groupBy("repeat", "name").agg(
        *[F.sum(c).alias(c) for c in ("sum_true", "n_true", "sum_all", "n_all")]
    )
    n_false = F.col("n_all") - F.col("n_true")
    apart = F.try_divide("sum_true", "n_true") - F.try_divide(F.col("sum_all") - F.col("sum_true"), n_false)
    # From here on there is one row for each repeat and name, however many units there are.
    by_name, by_repeat = Window.partitionBy("name"), Window.partitionBy("repeat")
    observed, size = F.col("repeat") == 0, F.abs("difference")
    rated = (
        summed.select("repeat", "name", n_false.alias("n_false"), "n_true", (apart / UNIT).alias("difference"))
        .withColumn("spread", F.sqrt(F.avg(F.when(~observed, F.col("difference") ** 2)).over(by_name)))
        .withColumn("relative", F.try_divide(size, "spread"))
        .withColumn("largest", F.max("relative").over(by_repeat))
        .withColumns({f"seen_{c}": F.max(F.when(observed, x)).over(by_name) for c, x in (("size", size), ("relative", F.col("relative")))})
    )

    def chance(drawn: Column, seen: str) -> Column:
        """The share of repeats at least as far apart; one that leaves an arm empty counts as such."""
        hits = F.count_if(~observed & F.coalesce(drawn >= F.col(seen), F.lit(True)))
        return F.when(F.max(seen).isNotNull(), (1 + hits) / (repeats + 1))

    return rated.groupBy("name").agg(
        *[F.max(F.when(observed, F.col(c))).alias(c) for c in ("n_false", "n_true", "difference")],
        chance(size, "seen_size").alias("p_value"),
        chance(F.col("largest"), "seen_relative").alias("adjusted_p_value"),
    )
