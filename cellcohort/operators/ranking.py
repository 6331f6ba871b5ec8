"""Global ordered positions without a single-task sort.

A global ``row_number()`` runs in one task, and a window per group runs each
group in one task, which fails when one group holds a large share of rows.
Here the rows are range-partitioned on ``(group, order)``, each partition
numbers its own rows (weighted), and a small table of per-partition totals
supplies each partition's offset within every group. The range-partitioned
frame is checkpointed once, so counting and numbering see the same
partitioning even if tasks are retried.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellcohort.session import checkpoint_dir

# Above this many rows a lookup table is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    """Equality on ``cols`` where NULL equals NULL."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in cols])


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", rows: int | None = None) -> DataFrame:
    """Join a lookup table on null-safe keys; broadcast it only when its row count is within bounds."""
    rows = small.count() if rows is None else rows
    right = F.broadcast(small) if rows <= BROADCAST_ROW_LIMIT else small
    renamed = right.select(*[F.col(c).alias(f"__k_{c}") for c in on], *[c for c in small.columns if c not in on])
    cond = reduce(and_, [big[c].eqNullSafe(renamed[f"__k_{c}"]) for c in on]) if on else F.lit(True)
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"__k_{c}" for c in on])


def _running_weight(group_cols: Sequence[str], weight: str, out: str):
    """Per-partition function: cumulative weight within each run of equal group keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key: tuple | None = None
        carry = 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{out: pd.Series([], dtype="int64")})
                continue
            w = pdf[weight].astype("int64")
            if group_cols:
                changed = pd.Series(False, index=pdf.index)
                for c in group_cols:
                    s = pdf[c]
                    prev = s.shift()
                    same = (s == prev) | (s.isna() & prev.isna())
                    changed |= ~same
                first_key = tuple(None if pd.isna(v) else v for v in pdf.iloc[0][list(group_cols)])
                changed.iloc[0] = first_key != carry_key
                segment = changed.cumsum()
                cum = w.groupby(segment).cumsum()
                if not changed.iloc[0]:
                    cum = cum + carry * (segment == segment.iloc[0])
                last = pdf.iloc[-1][list(group_cols)]
                carry_key = tuple(None if pd.isna(v) else v for v in last)
            else:
                cum = w.cumsum() + carry
            carry = int(cum.iloc[-1])
            yield pdf.assign(**{out: cum.astype("int64")})

    return run


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_first`` and ``_last``: the 1-based positions a row spans within its group.

    Rows are ordered by ``order_cols`` ascending, NULLs first, strings by code
    point. A row with weight w spans w consecutive positions (default 1). The
    positions do not depend on the input's partitioning or row order; rows that
    tie on every order column get consecutive positions in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = [*group_cols, *order_cols]
    n = partitions
    weight = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    ranged = (
        df.withColumn("_w", weight)
        .repartitionByRange(*([n] if n else []), *[F.col(k).asc_nulls_first() for k in keys])
        .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
        .withColumn("_part", F.spark_partition_id())
    )
    schema = StructType([*ranged.schema.fields, StructField("_cum", LongType())])
    numbered = ranged.mapInPandas(_running_weight(group_cols, "_w", "_cum"), schema).checkpoint(eager=True)
    chunks = numbered.groupBy("_part", *group_cols).agg(F.max("_cum").alias("_chunk"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "_part", *group_cols, F.coalesce(F.sum("_chunk").over(before), F.lit(0)).cast("bigint").alias("_offset")
    )
    placed = join_small(numbered, offsets, ["_part", *group_cols])
    return placed.select(
        *df.columns,
        (F.col("_offset") + F.col("_cum") - F.col("_w") + 1).alias("_first"),
        (F.col("_offset") + F.col("_cum")).alias("_last"),
    )


def dense_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    key: str,
    start_after: int | F.Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number distinct rows of ``df`` 1, 2, ... in ``order_cols`` order (NULLs first), plus ``start_after``.

    ``df`` must hold no two rows equal on ``order_cols``; the numbers are then
    a pure function of the rows, whatever their partitioning.
    """
    checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    # After the range sort, an id's low 33 bits are the row's place in its partition, the rest is the partition.
    numbered = (
        df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
        .select("*", F.monotonically_increasing_id().alias("_id")).checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_id", 33))
    )
    sizes = numbered.groupBy("_part").count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    offset = start_after if isinstance(start_after, F.Column) else F.lit(int(start_after))
    return join_small(numbered, offsets, ["_part"]).select(
        (F.col("_offset") + place + offset).cast("bigint").alias(key), *df.columns
    )
